"""Linear and logistic regression on any number of feature columns, for many groups of rows at once.

Every step is one grouped aggregation of a few sums over all rows. The sums of
a group, whose number grows only with the features, come back to Spark's driver
and are solved there, as MLlib's own solvers do with their gradients.

Features are centred and scaled with figures over all rows first, so large
numbers such as ids and epoch seconds lose no precision; coefficients are
returned in the features' own units.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelflow.operators.models import local_frame

FLAT = 1e-12          # share of the overall variance below which a feature counts as constant in a group
CONVERGED = 1e-6      # of the largest change in a Newton step; the error left after it is about its square
DIVERGED = 1e6        # classes that the features separate have no best fit; the steps stop here
MAX_STEPS = 30


def linear(intercept: Column, coefficients: Column, features: Sequence[str]) -> Column:
    """The fitted value, from a column of coefficients in the order of ``features``."""
    return reduce(Column.__add__, [coefficients[i] * F.col(f).cast("double") for i, f in enumerate(features)], intercept)


class Scale:
    """Mean and deviation of some columns, the features first, by which fits bring them to mean 0 and deviation 1."""

    def __init__(self, mean: Sequence[float], deviation: Sequence[float]):
        self.mean, self.deviation = np.array(mean, float), np.array(deviation, float)

    def in_own_units(self, weights: np.ndarray) -> tuple[float, list[float]]:
        """Intercept and coefficients of weights on the scaled features, the first of which is the intercept."""
        n = len(weights) - 1
        coefficients = weights[1:] / self.deviation[:n]
        return float(weights[0] - coefficients @ self.mean[:n]), coefficients.tolist()


def _scaled(rows: DataFrame, names: Sequence[str]) -> tuple[Scale, list[Column]]:
    """The scale of these columns of ``rows``, and the scaled columns."""
    found = rows.agg(F.count("*"), *[f(F.col(n).cast("double")) for n in names for f in (F.avg, F.stddev_pop)]).first()
    scale = Scale([found[1 + 2 * i] or 0.0 for i in range(len(names))], [found[2 + 2 * i] or 1.0 for i in range(len(names))])
    return scale, [(F.col(n).cast("double") - float(m)) / float(s) for n, m, s in zip(names, scale.mean, scale.deviation)]


def _products(columns: Sequence[Column], weight: Column | None = None) -> list[Column]:
    """Sums of the products of all pairs of columns, each pair once."""
    return [F.sum(a * b if weight is None else a * b * weight) for i, a in enumerate(columns) for b in columns[i:]]


def _symmetric(sums: Sequence[float], size: int) -> np.ndarray:
    out = np.zeros((size, size))
    out[np.triu_indices(size)] = sums
    return out + np.triu(out, 1).T


def _fits(rows: DataFrame, group: str, found: list[tuple]) -> DataFrame:
    names = [group, "n_train", "intercept", "coefficients", "constant_label"]
    columns = {name: [row[i] for row in found] for i, name in enumerate(names)}
    columns["constant_label"] = pd.array(columns["constant_label"], dtype="Int32")
    return local_frame(rows.sparkSession, columns, f"{group} {rows.schema[group].dataType.simpleString()}, n_train long, intercept double, "
                                                   "coefficients array<double>, constant_label int")


def solve_least_squares(sums: Sequence[float], scale: Scale) -> tuple[int, float, list[float]]:
    """(rows, intercept, coefficients) from the sums of the products of 1, the scaled features and the scaled target, each pair once."""
    size = len(scale.mean) + 1
    moments = _symmetric(sums, size)
    n, means = moments[0, 0], moments[0, 1:] / moments[0, 0]
    spread = moments[1:, 1:] - n * np.outer(means, means)
    varies = np.flatnonzero(np.diag(spread)[:-1] > FLAT * n)
    weights = np.zeros(size - 1)
    if len(varies):
        own = np.sqrt(np.diag(spread)[varies])
        weights[1 + varies] = np.linalg.lstsq(spread[np.ix_(varies, varies)] / np.outer(own, own), spread[varies, -1] / own, rcond=1e-10)[0] / own
    weights[0] = means[-1] - weights[1:] @ means[:-1]
    intercept, coefficients = scale.in_own_units(weights * scale.deviation[-1])
    return int(round(n)), intercept + float(scale.mean[-1]), coefficients


def least_squares(rows: DataFrame, group: str, features: Sequence[str], target: str) -> DataFrame:
    """Least squares of ``target`` with an intercept: (group, n_train, intercept, coefficients, constant_label, which is null).

    A feature that is constant in a group has coefficient 0, and features that
    determine each other share theirs. The columns must not be null.
    """
    scale, columns = _scaled(rows, [*features, target])
    found = [(key, *solve_least_squares(sums, scale), None) for key, *sums in rows.groupBy(group).agg(*_products([F.lit(1.0), *columns])).collect()]
    return _fits(rows, group, found)


def newton(counts: dict[int, tuple[int, int]], size: int, sums: Callable[[dict[int, np.ndarray]], Iterable[tuple[int, Sequence[float]]]],
           scale: Scale, first: dict[int, Sequence[float]] | None = None) -> dict[int, tuple[int, float, list[float], int | None]]:
    """Logistic fits of many groups by Newton's method: (rows, intercept, coefficients, constant label) by group.

    ``counts`` has each group's rows and those with label 1. ``sums`` gets the
    present weights of the groups that still move, and returns for each the
    sums of the gradient and of the upper half of the Hessian. ``first`` has
    these sums for the weights at the start, where every row of a group has
    the group's share of label 1 as its chance, if they are known already.
    """
    weights = {key: np.r_[np.log(ones / (n - ones)), np.zeros(size - 1)] for key, (n, ones) in counts.items() if 0 < ones < n}
    open_ = set(weights)
    for number in range(MAX_STEPS):
        if not open_:
            break
        known = [(key, first[key]) for key in sorted(open_)] if first and not number else None
        for key, found in known or sums({key: weights[key] for key in sorted(open_)}):
            step = np.linalg.lstsq(_symmetric(found[size:], size), np.array(found[:size]), rcond=1e-12)[0]
            if np.isfinite(step).all() and abs(step).max() < DIVERGED:
                weights[key] = weights[key] + step
            if not CONVERGED < abs(step).max() < DIVERGED:
                open_.discard(key)
    return {key: (n, *scale.in_own_units(weights.get(key, np.zeros(size))), None if key in weights else int(ones > 0))
            for key, (n, ones) in counts.items()}


def logistic(rows: DataFrame, group: str, features: Sequence[str], label: str) -> DataFrame:
    """Logistic regression of a 0/1 ``label`` with an intercept and no penalty: (group, n_train, intercept, coefficients, constant_label).

    A group whose labels are all equal has no best fit; it gets that label as
    ``constant_label``. The columns must not be null.
    """
    scale, scaled = _scaled(rows, features)
    y, size = F.col(label).cast("double"), len(features) + 1
    columns, names = [F.lit(1.0), *scaled], [f"__w{i}" for i in range(size)]
    counts = {r[0]: (r[1], r[2]) for r in rows.groupBy(group).agg(F.count("*"), F.sum(y)).collect()}
    kind = rows.schema[group].dataType.simpleString()

    def sums(weights: dict[int, np.ndarray]) -> Iterator[tuple[int, Sequence[float]]]:
        current = local_frame(rows.sparkSession, {group: list(weights)} | {name: [float(w[i]) for w in weights.values()] for i, name in enumerate(names)},
                              f"{group} {kind}, " + ", ".join(f"{name} double" for name in names))
        odds = reduce(Column.__add__, [F.col(name) * c for name, c in zip(names, columns)])
        chance = 1.0 / (1.0 + F.exp(-F.greatest(F.lit(-35.0), F.least(F.lit(35.0), odds))))
        joined = rows.join(F.broadcast(current), group).withColumn("__p", chance)
        p = F.col("__p")
        for key, *found in joined.groupBy(group).agg(*[F.sum((y - p) * c) for c in columns], *_products(columns, p * (1 - p))).collect():
            yield key, found

    return _fits(rows, group, [(key, *fit) for key, fit in newton(counts, size, sums, scale).items()])
