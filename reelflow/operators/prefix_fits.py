"""Least squares, logistic regression and k-means of very many nested sets at once, on :mod:`reelflow.operators.prefix_sets`.

The methods are those of :mod:`reelflow.operators.regression` and
:mod:`reelflow.operators.models`; here their sums come from packed blocks.
Arguments named ``columns`` are lines of a block's ``columns``.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelflow.functions.array_hashes import uniform_of
from reelflow.functions.holdout import salted
from reelflow.operators.models import Centres, cluster_centres
from reelflow.operators.prefix_sets import Block, least, sums
from reelflow.operators.regression import Scale, newton, solve_least_squares

Spread = tuple[int, np.ndarray, np.ndarray]  # rows, means, and sums of squared deviations from the means


def spreads(rows: DataFrame, columns: Sequence[str], sets: Sequence[int]) -> dict[int, Spread]:
    """The spread of each of these sets that has rows, joined from those of the rows that each ``set_no`` adds."""
    new = (rows.groupBy("set_no").agg(F.count("*"), *[F.avg(F.col(c).cast("double")) for c in columns], *[F.var_pop(F.col(c).cast("double")) for c in columns])
           .collect())
    added = {r[0]: (r[1], np.array(r[2:2 + len(columns)]), r[1] * np.array(r[2 + len(columns):])) for r in new}
    n, mean, square = 0, np.zeros(len(columns)), np.zeros(len(columns))
    out, wanted = {}, set(sets)
    for set_no in sorted(added.keys() | wanted):
        if set_no in added:
            more, own_mean, own_square = added[set_no]
            apart = own_mean - mean
            square = square + own_square + (apart**2 * (n * more / (n + more)) if n else 0)
            mean = mean + apart * (more / (n + more))
            n += more
        if n and set_no in wanted:
            out[set_no] = n, mean, square
    return out


def scale_of(spread: Spread, columns: Sequence[int]) -> Scale:
    n, mean, square = spread
    deviation = np.sqrt(square / n)
    return Scale(mean[columns], np.where(deviation > 0, deviation, 1.0)[columns])


def _with_products(block: Block, scale: Scale, columns: Sequence[int]) -> tuple[np.ndarray, np.ndarray]:
    """1 and the scaled columns of a block, and the products of each pair of these; kept with the block for its next set."""
    if not hasattr(block, "products"):
        lines = np.vstack([np.ones(len(block.seq)), (block.columns[columns] - scale.mean[:, None]) / scale.deviation[:, None]])
        block.products = lines, np.stack([a * b for i, a in enumerate(lines) for b in lines[i:]])
    return block.products


def _fitted(block: Block, n: int, intercept: float, coefficients: Sequence[float], columns: Sequence[int]) -> np.ndarray:
    out = np.full(n, intercept)
    for c, at in zip(coefficients, columns):
        out += c * block.columns[at, :n]
    return out


def rating_fits(blocks: DataFrame, sets: Sequence[int], scale: Scale, features: Sequence[int], target: int) -> tuple[dict, dict]:
    """Least squares on the rows not held out: ({set: (rows, intercept, coefficients)}, {set: (held-out rows, sum of squared errors)})."""
    columns, size = [*features, target], len(features) + 2

    def moments(block: Block, n: int, place: int) -> np.ndarray:
        return _with_products(block, scale, columns)[1][:, :n] @ (1.0 - block.held(place, n))

    def errors(block: Block, n: int, given: tuple) -> np.ndarray:
        place, intercept, coefficients = given
        held = block.held(place, n).astype(float)
        return np.array([held.sum(), held @ (_fitted(block, n, intercept, coefficients, features) - block.columns[target, :n]) ** 2])

    places = {s: i for i, s in enumerate(sets)}
    fits = {s: solve_least_squares(found, scale) for s, found in sums(blocks, places, moments, size * (size + 1) // 2).items() if found[0]}
    nothing = (0, np.nan, [np.nan] * len(features))
    return fits, sums(blocks, {s: (i, *fits.get(s, nothing)[1:]) for s, i in places.items()}, errors, 2)


def like_fits(blocks: DataFrame, sets: Sequence[int], scale: Scale, features: Sequence[int], rating: int, liked_from: float) -> tuple[dict, dict]:
    """Logistic regression on the rows not held out: ({set: (rows, intercept, coefficients, constant label)}, {set: (held-out rows, right ones)})."""
    size = len(features) + 1
    places = {s: i for i, s in enumerate(sets)}

    def moments(block: Block, n: int, place: int) -> np.ndarray:
        lines, products = _with_products(block, scale, features)
        train = 1.0 - block.held(place, n)
        return np.r_[lines[:, :n] @ (train * (block.columns[rating, :n] >= liked_from)), products[:, :n] @ train]

    def first_sums(found: np.ndarray) -> np.ndarray:
        liked, products = found[:size], found[size:]
        chance = liked[0] / products[0]
        return np.r_[liked - chance * products[:size], chance * (1.0 - chance) * products]

    def step(block: Block, n: int, given: tuple) -> np.ndarray:
        place, weights = given
        lines, products = _with_products(block, scale, features)
        odds = -weights @ lines[:, :n]
        chance = 1.0 / (1.0 + np.exp(np.clip(odds, -35.0, 35.0, out=odds), out=odds))
        train = 1.0 - block.held(place, n)
        return np.r_[lines[:, :n] @ (((block.columns[rating, :n] >= liked_from) - chance) * train), products[:, :n] @ (chance * (1.0 - chance) * train)]

    def right(block: Block, n: int, given: tuple) -> np.ndarray:
        place, intercept, coefficients, label = given
        held = block.held(place, n).astype(float)
        guess = _fitted(block, n, intercept, coefficients, features) > 0 if label is None else bool(label)
        return np.array([held.sum(), held @ (guess == (block.columns[rating, :n] >= liked_from))])

    length = size + size * (size + 1) // 2
    found = {s: own for s, own in sums(blocks, places, moments, length).items() if own[size]}
    fits = newton({s: (int(own[size]), int(own[0])) for s, own in found.items()}, size,
                  lambda weights: sums(blocks, {s: (places[s], w) for s, w in weights.items()}, step, length).items(), scale,
                  {s: first_sums(own) for s, own in found.items()})
    nothing = (0, np.nan, [np.nan] * len(features), None)
    return fits, sums(blocks, {s: (i, *fits.get(s, nothing)[1:]) for s, i in places.items()}, right, 2)


def _scaled(block: Block, n: int, deviations: np.ndarray) -> np.ndarray:
    """The first columns of a block, each divided by its deviation; 0 where that is 0."""
    return np.stack([x[:n] / s if s else np.zeros(n) for x, s in zip(block.columns, deviations)])


def _nearest(points: np.ndarray, centres: Centres) -> tuple[np.ndarray, np.ndarray]:
    """Place of the nearest centre, ties to the lower, and the squared distance to it."""
    n = points.shape[1]
    at, best, distance, part = np.zeros(n, np.int32), np.full(n, np.inf), np.empty(n), np.empty(n)
    for i, centre in enumerate(centres):
        distance.fill(0.0)
        for x, c in zip(points, centre):
            np.subtract(x, c, part)
            np.multiply(part, part, part)
            np.add(distance, part, distance)
        np.maximum(at, (distance < best) * np.int32(i), at)  # i is larger than all places before
        np.minimum(best, distance, best)
    return at.astype(np.intp), best


def _sums_by_nearest(block: Block, n: int, deviations: np.ndarray, centres: Centres, k: int) -> np.ndarray:
    """:func:`_by_cluster` of the scaled points and their nearest centres, by products of matrices.

    Only how much nearer a centre is than the first one is worked out. That
    needs no squares of the points, which could be too large to tell centres apart.
    """
    if not hasattr(block, "lines"):
        block.lines = np.vstack([np.ones(len(block.seq)), block.columns[:len(deviations)]])
    lines, own = block.lines[:, :n], np.array(centres)
    scale = np.r_[1.0, np.where(deviations > 0, deviations, np.inf)]
    apart = own - own[0]
    farther = np.c_[(apart * (own + own[0])).sum(1), -2.0 * apart] / scale @ lines
    nearest = farther == farther.min(0)
    if np.count_nonzero(nearest) > n:  # of equally near centres, the first counts
        nearest &= nearest.cumsum(0) == 1
    out = np.zeros((k, len(scale)))
    out[:len(own)] = nearest @ lines.T / scale
    return out


def _by_cluster(points: np.ndarray, at: np.ndarray, k: int) -> np.ndarray:
    """Rows and sum of the points of each cluster."""
    return np.stack([np.bincount(at, minlength=k), *[np.bincount(at, x, k) for x in points]], axis=1)


def segment_fits(blocks: DataFrame, deviations: dict[int, np.ndarray], seed: int, k: int, max_iter: int = 20, tol: float = 1e-4
                 ) -> tuple[dict[int, Centres], dict[int, tuple[int, float | None]]]:
    """k-means on the first columns, divided by each set's ``deviations``: ({set: centres}, {set: (rows, silhouette)}).

    The seeds are ``seed`` plus the set's number. The silhouette is null for fewer than two clusters.
    """
    d = len(next(iter(deviations.values()), ()))
    spark = blocks.sparkSession
    table = spark.createDataFrame([(s,) for s in deviations], "set_no int")
    hashes = {r[0]: [h % 2**64 for h in r[1:]] for r in table.select("set_no", *[salted(F.col("set_no") + seed, f"k-means init {n}") for n in range(1, k + 1)]).collect()}

    def first(block: Block, n: int, given: tuple) -> np.ndarray:
        own, salt = given
        chance = uniform_of(salt, block.seq[:n])
        at = int(np.argmin(chance))
        return np.r_[chance[at], [x[at] / s if s else 0.0 for x, s in zip(block.columns, own)]]

    def draw(block: Block, n: int, given: tuple) -> np.ndarray | None:
        own, salt, centres = given
        points = _scaled(block, n, own)
        distance = _nearest(points, centres)[1]
        race = np.full(n, np.inf)
        np.divide(-np.log(uniform_of(salt, block.seq[:n])), distance, out=race, where=distance > 0)
        at = int(np.argmin(race))
        return np.r_[race[at], points[:, at]] if race[at] < np.inf else None

    def means(block: Block, n: int, given: tuple) -> np.ndarray:
        own, centres = given
        return _sums_by_nearest(block, n, own, centres, k).ravel()

    def squares(block: Block, n: int, given: tuple) -> np.ndarray:
        own, centres = given
        points = _scaled(block, n, own)
        return _by_cluster(np.vstack([points, (points**2).sum(0)]), _nearest(points, centres)[0], k).ravel()

    def closeness(block: Block, n: int, given: tuple) -> np.ndarray:
        own, centres, rows, clusters = given
        points = _scaled(block, n, own)
        at, every = _nearest(points, centres)[0], np.arange(n)
        apart = (points**2).sum(0) + clusters[:, -1:] - 2 * (clusters[:, :-1] @ points)  # mean squared distance to each cluster's rows
        inside = apart[at, every] * rows[at] / np.maximum(rows[at] - 1, 1)
        apart[at, every] = np.inf
        apart[rows == 0] = np.inf
        outside = apart.min(0)
        larger = np.maximum(inside, outside)
        score = np.divide(outside - inside, larger, out=np.zeros(n), where=larger > 0)
        return np.array([score[rows[at] > 1].sum()])

    def moved(centres: dict[int, Centres]) -> Iterator[tuple]:
        for s, found in sums(blocks, {s: (deviations[s], c) for s, c in centres.items()}, means, k * (d + 1)).items():
            for i, (n, *total) in enumerate(found.reshape(k, -1)):
                if n:
                    yield s, i, [float(x / n) for x in total]

    start = least(blocks, {s: (own, hashes[s][0]) for s, own in deviations.items()}, first, d + 1)
    centres = cluster_centres({s: c[1:].tolist() for s, c in start.items()},
                              lambda n, now: {s: c[1:].tolist() for s, c in least(blocks, {s: (deviations[s], hashes[s][n - 1], c) for s, c in now.items()}, draw, d + 1).items()},
                              moved, k, max_iter, tol)
    clusters = {s: found.reshape(k, -1) for s, found in sums(blocks, {s: (deviations[s], c) for s, c in centres.items()}, squares, k * (d + 2)).items()}
    given = {s: (deviations[s], centres[s], c[:, 0], c[:, 1:] / np.maximum(c[:, :1], 1)) for s, c in clusters.items() if (c[:, 0] > 0).sum() > 1}
    scores = sums(blocks, given, closeness, 1)
    return centres, {s: (int(c[:, 0].sum()), float(scores[s][0] / c[:, 0].sum()) if s in scores else None) for s, c in clusters.items()}


def rows_by_cluster(blocks: DataFrame, models: dict[int, tuple[np.ndarray, Centres]], column: int, name: str) -> DataFrame:
    """How many rows of each value of an integer column lie in each cluster: set_no, the column, cluster_id, n, and first, the least ``seq``.

    ``models`` has each set's deviations and centres. A value may occur once for every task that has rows of it.
    """
    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts = [Block(*row) for batch in batches for row in batch.itertuples(index=False)]
        if not parts:
            return
        every = Block(*[np.concatenate([getattr(p, a) for p in parts], axis=-1).tobytes() for a in ("set_no", "seq", "columns")])
        values, own = np.unique(every.columns[column], return_inverse=True)
        for set_no, (deviations, centres) in models.items():
            n, k = every.upto(set_no), len(centres)
            if n:
                cell = own[:n] * k + _nearest(_scaled(every, n, deviations), centres)[0]
                first = np.zeros(len(values) * k, np.int64)
                first[cell[::-1]] = every.seq[:n][::-1]  # the earliest row is written last
                counts = np.bincount(cell, minlength=len(first))
                found = np.flatnonzero(counts)
                yield pd.DataFrame({"set_no": np.int32(set_no), name: values[found // k].astype(np.int64), "cluster_id": (found % k).astype(np.int32),
                                    "n": counts[found], "first": first[found]})

    return blocks.mapInPandas(counted, f"set_no int, {name} long, cluster_id int, n long, first long")
