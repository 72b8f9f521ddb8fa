"""Scoring with saved model parameters as plain column expressions.

A saved model is a handful of numbers, so scoring needs no join and no
Python: the parameters become literals and every prediction is a codegen'd
expression over the input columns, for tables and streams alike.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelflow.functions.rounding import round2


def linear_score(model: dict, xs: list[Column]) -> Column:
    out = F.lit(float(model["intercept"]))
    for w, x in zip(model["coefficients"], xs):
        out = out + F.lit(float(w)) * x.cast("double")
    return out


def predict_like(model: dict, user: Column, movie: Column) -> Column:
    """1 when the modelled probability exceeds 0.5 (log-odds above 0), else 0."""
    if model.get("constant_label") is not None:
        return F.lit(int(model["constant_label"]))
    return F.when(linear_score(model, [user, movie]) > 0, F.lit(1)).otherwise(F.lit(0))


def predict_rating(model: dict, user: Column, movie: Column, rounded: bool = True) -> Column:
    """Predicted rating, rounded to 2 decimals on its exact value and never clamped."""
    raw = linear_score(model, [user, movie])
    return round2(raw) if rounded else raw


def scaled(model: dict, xs: list[Column]) -> list[Column]:
    """Features divided by the fitted standard deviations; a zero deviation gives 0."""
    out = []
    for s, x in zip(model["scale"], xs):
        out.append(F.lit(0.0) if not s else x.cast("double") / F.lit(float(s)))
    return out


def assign_segment(model: dict, user: Column, movie: Column, rating: Column) -> Column:
    """Number of the nearest centre in scaled space; ties go to the lower number."""
    z = scaled(model, [user, movie, rating])
    best, best_d = F.lit(0), None
    dists = []
    for center in model["centers"]:
        d = F.lit(0.0)
        for c, x in zip(center, z):
            d = d + (x - F.lit(float(c))) * (x - F.lit(float(c)))
        dists.append(d)
    best_d = dists[0]
    for i, d in enumerate(dists[1:], start=1):
        best = F.when(d < best_d, F.lit(i)).otherwise(best)
        best_d = F.least(best_d, d)
    return best.cast("int")
