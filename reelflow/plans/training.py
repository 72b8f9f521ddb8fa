"""Expanding-window retraining: a like, a rating and a segment model per batch prefix.

Set N is all rows of the first N batch files; sets under ``min_rows`` rows
are skipped but keep their number. For every trained set:

* like    - unpenalised logistic regression of (rating >= 4) on userId and
            movieId, fitted on rows not held out under seed 99 + N, accuracy
            on the held-out rows;
* rating  - least squares of rating on userId and movieId, seed 199 + N, RMSE
            of unrounded predictions on the held-out rows;
* segment - 5-means on userId, movieId and rating, each divided by its sample
            standard deviation over the set, seed 299 + N, silhouette.

All sets are fitted together (see :mod:`reelflow.operators.prefix_sets`): each
row is stored once and read in every set containing it, so the work, but not
the storage, is the sum of the set sizes, which the per-set hash split makes
unavoidable; choose ``sets`` to train only some of them.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelflow.operators import batching as B
from reelflow.operators import prefix_fits as PF
from reelflow.operators import prefix_sets as PS
from reelflow.operators import regression as RG
from reelflow.session import run_dir
from reelflow.sources import model_store
from reelflow.streaming.sinks import read_micro_batches, write_micro_batch

LIKE_SEED, RATING_SEED, SEGMENT_SEED = 99, 199, 299
K = 5
FEATURES = ("userId", "movieId")
SEGMENT_FEATURES = ("userId", "movieId", "rating")
SETS_PER_WAVE = 1000  # sets trained at once; each has a bit for each of its rows until its wave is done
METRICS = {"like": "accuracy", "rating": "rmse", "segment": "silhouette"}

METRICS_SCHEMA = "set_no int, total_rows bigint, task string, metric string, value double"
DETAILS_SCHEMA = "set_no int, task string, n_train bigint, n_test bigint, value double"


@dataclass
class TrainingRun:
    metrics: DataFrame      # set_no, total_rows, task, metric, value
    models: DataFrame       # rows of model_store.MODEL_SCHEMA
    skipped: DataFrame      # set_no, total_rows of sets under the minimum size
    user_clusters: DataFrame | None = None  # rows of each user in each segment, see prefix_fits.rows_by_cluster
    details: DataFrame | None = None      # per set and task: n_train, n_test, metric value
    cached: list | None = None            # intermediate caches, released by release()

    def release(self) -> None:
        """Drop the run's cached intermediates once its outputs have been written."""
        for df in self.cached or []:
            df.unpersist()


def numbered_rows(batches: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(files summary, batch rows with their file's set number and seq).

    The summary has one row per batch file and is used several times (set
    range, row numbering, totals), so it is cached.
    """
    files = B.file_summary(batches).persist()
    rows = B.number_batch_rows(batches, files)
    return files, rows


def _chosen(files: DataFrame, min_rows: int, sets: list[int] | None = None) -> dict[int, int]:
    """Total rows of the sets to train, in order: those large enough, of the sets asked for."""
    pick = files.where(F.col("total_rows") >= min_rows)
    if sets is not None:
        pick = pick.where(F.col("set_no").isin([int(s) for s in sets]))
    return dict(sorted(map(tuple, pick.select("set_no", "total_rows").collect())))


def fit_rating(rows: DataFrame, features: tuple[str, ...] = FEATURES) -> tuple[DataFrame, DataFrame]:
    """(least squares per set on rows not ``held_rating``, rmse per set on the others with n_test)."""
    fitted = RG.least_squares(rows.where(~F.col("held_rating")), "set_no", features, "rating")
    error = RG.linear(F.col("intercept"), F.col("coefficients"), features) - F.col("rating")
    test = (rows.where(F.col("held_rating")).join(F.broadcast(fitted.drop("n_train")), "set_no", "left")
            .groupBy("set_no").agg(F.count(F.lit(1)).alias("n_test"), F.sqrt(F.avg(error ** 2)).alias("rmse")))
    return fitted, test


def fit_like(rows: DataFrame, features: tuple[str, ...] = FEATURES) -> tuple[DataFrame, DataFrame]:
    """(logistic model of ``label`` per set on rows not ``held_like``, accuracy per set on the others with n_test)."""
    fitted = RG.logistic(rows.where(~F.col("held_like")), "set_no", features, "label")
    liked = F.when(RG.linear(F.col("intercept"), F.col("coefficients"), features) > 0, 1).when(F.col("intercept").isNotNull(), 0)
    right = F.coalesce(F.col("constant_label"), liked) == F.col("label")
    test = (rows.where(F.col("held_like")).join(F.broadcast(fitted.drop("n_train")), "set_no", "left")
            .groupBy("set_no").agg(F.count(F.lit(1)).alias("n_test"), F.avg(right.cast("double")).alias("accuracy")))
    return fitted, test


@dataclass
class _Packed:
    """The usable rows of all sets to train, each stored once."""
    blocks: DataFrame
    columns: list[str]
    spreads: dict[int, PF.Spread]

    def places(self, names: tuple[str, ...]) -> list[int]:
        return [self.columns.index(n) for n in names]


def _pack(rows: DataFrame, chosen: dict[int, int], features: tuple[str, ...], together: str = "seq") -> _Packed:
    columns = list(dict.fromkeys([*SEGMENT_FEATURES, *features]))
    usable = rows.where(B.usable(columns)).where(F.col("set_no") <= max(chosen))
    return _Packed(PS.pack(usable, columns, max(chosen.values()), together), columns, PF.spreads(usable, columns, list(chosen)))


def _fit(spark: SparkSession, packed: _Packed, chosen: dict[int, int], tasks, features: tuple[str, ...]) -> TrainingRun:
    """Fit and evaluate these sets on rows that are packed already."""
    sets = [s for s in chosen if s in packed.spreads]  # those with a usable row
    at, target = packed.places(features), packed.columns.index("rating")
    models, details, clusters = [], [], None

    def regression(task: str, seed: int, fits: dict, tests: dict, value: Callable[[float, float], float]) -> None:
        for s, (n, intercept, coefficients, *label) in fits.items():
            models.append((task, s, s + seed, n, list(features), None, intercept, coefficients, label[0] if label else None, None))
        for s, (n_test, total) in tests.items():
            details.append((s, task, fits[s][0] if s in fits else None, int(n_test), value(total, n_test) if n_test and s in fits else None))

    if "rating" in tasks and sets:
        held = PS.with_held_out(packed.blocks, sets, RATING_SEED)
        scale = PF.scale_of(packed.spreads[sets[-1]], [*at, target])
        regression("rating", RATING_SEED, *PF.rating_fits(held, sets, scale, at, target), lambda total, n: float(np.sqrt(total / n)))
        held.unpersist()
    if "like" in tasks and sets:
        held = PS.with_held_out(packed.blocks, sets, LIKE_SEED)
        scale = PF.scale_of(packed.spreads[sets[-1]], at)
        regression("like", LIKE_SEED, *PF.like_fits(held, sets, scale, at, target, B.LIKE_THRESHOLD), lambda total, n: float(total / n))
        held.unpersist()
    if "segment" in tasks and sets:
        deviations = {s: np.sqrt(square[:len(SEGMENT_FEATURES)] / max(n - 1, 1)) for s, (n, _, square) in packed.spreads.items() if s in chosen}
        centres, scores = PF.segment_fits(packed.blocks, deviations, SEGMENT_SEED, K)
        for s, own in centres.items():
            models.append(("segment", s, s + SEGMENT_SEED, scores[s][0], list(SEGMENT_FEATURES), deviations[s].tolist(), None, None, None, own))
            details.append((s, "segment", scores[s][0], 0, scores[s][1]))
        clusters = PF.rows_by_cluster(packed.blocks, {s: (deviations[s], own) for s, own in centres.items()}, packed.columns.index("userId"), "userId")
    values = {(s, task): value for s, task, _, _, value in details}
    metrics = [(s, total, task, METRICS[task], values.get((s, task))) for s, total in chosen.items() for task in tasks]
    return TrainingRun(spark.createDataFrame(metrics, METRICS_SCHEMA), spark.createDataFrame(models, model_store.MODEL_SCHEMA), None, clusters,
                       spark.createDataFrame(details, DETAILS_SCHEMA))


def train_sets(spark: SparkSession, batches: DataFrame, store: str | None = None, sets: list[int] | None = None,
               min_rows: int = B.DEFAULT_MIN_ROWS, tasks=("like", "rating", "segment"),
               files_and_rows: tuple[DataFrame, DataFrame] | None = None, features: tuple[str, ...] = FEATURES) -> TrainingRun:
    """Train, evaluate and (when ``store`` is given) save the model sets.

    ``features`` are the columns that the like and rating models learn from.

    All of them are trained at once; :func:`train_in_waves` bounds their number.
    ``files_and_rows`` stay cached for their owner to release.
    """
    files, rows = files_and_rows or numbered_rows(batches)
    cached = [] if files_and_rows else [files]
    skipped = files.select("set_no", "total_rows").where(F.col("total_rows") < min_rows)
    chosen = _chosen(files, min_rows, sets)
    if not chosen:
        return TrainingRun(spark.createDataFrame([], METRICS_SCHEMA), spark.createDataFrame([], model_store.MODEL_SCHEMA), skipped, cached=cached)
    packed = _pack(rows, chosen, features)
    run = _fit(spark, packed, chosen, tasks, features)
    run.skipped, run.cached = skipped, [*cached, packed.blocks]
    if store:
        model_store.save_models(run.models, store)
    return run


def train_in_waves(spark: SparkSession, files: DataFrame, rows: DataFrame, store: str | None = None,
                   sets: list[int] | None = None, min_rows: int = B.DEFAULT_MIN_ROWS,
                   tasks=("like", "rating", "segment"), sets_per_wave: int = SETS_PER_WAVE,
                   keep: Callable[[TrainingRun, int], None] | None = None, together: str = "seq") -> tuple[DataFrame, DataFrame]:
    """Train all sets, or ``sets``, a fixed number at a time; returns their metrics and fit details.

    A wave's results are written and its hold-out flags released before the
    next one starts, so storage grows with the rows and not with the number of
    sets. ``keep`` gets each wave's run, with the wave's number, before that.
    Rows equal in the column ``together`` are kept in one task.
    """
    chosen = _chosen(files, min_rows, sets)
    out = run_dir(spark, "training_waves")
    if chosen:
        packed, numbers = _pack(rows, chosen, FEATURES, together), list(chosen)
        for number, first in enumerate(range(0, len(numbers), sets_per_wave)):
            run = _fit(spark, packed, {s: chosen[s] for s in numbers[first:first + sets_per_wave]}, tasks, FEATURES)
            if store:
                model_store.save_models(run.models, store)
            write_micro_batch(run.metrics, f"{out}/metrics", number)
            write_micro_batch(run.details, f"{out}/details", number)
            if keep is not None:
                keep(run, number)
        packed.blocks.unpersist()
    return (read_micro_batches(spark, f"{out}/metrics", METRICS_SCHEMA),
            read_micro_batches(spark, f"{out}/details", DETAILS_SCHEMA))
