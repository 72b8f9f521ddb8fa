"""Model jobs over the batch files: metrics per set, single fits, saving, loading.

Each job reads the whole ``rating_batches`` table. Jobs that need "the newest
model set" train only that set (every set is fitted independently, so this
equals the set produced by a full retraining run) and score through the
saved copy, exactly as a scorer loading the model store would.
"""

from __future__ import annotations

import logging

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelflow.functions.holdout import held_out
from reelflow.operators import batching as B
from reelflow.operators import enrich as E
from reelflow.operators import models as MD
from reelflow.operators import regression as RG
from reelflow.operators.pipelines import params_from_pipeline, pipeline_for
from reelflow.operators.sequence import two_level_running_total
from reelflow.plans import training as TR
from reelflow.session import run_dir
from reelflow.sources import csv_files, model_store
from reelflow.sources.quarantine import write_rejects
from reelflow.sources.tables import read_table


log = logging.getLogger(__name__)


def _batches(spark, data_dir) -> DataFrame:
    return read_table(spark, data_dir, "rating_batches")


def train_model_sets(spark: SparkSession, data_dir: str, sets: list[int] | None = None,
                     store: str | None = None, out: str | None = None) -> DataFrame:
    """Fit, evaluate and save the like, rating and segment models of every trainable set."""
    return train_and_save(spark, _batches(spark, data_dir), sets, store, out)


def train_from_batch_files(spark: SparkSession, folder: str, sets: list[int] | None = None,
                           store: str | None = None, out: str | None = None) -> DataFrame:
    """:func:`train_model_sets` on a folder of batch CSV files, as ingestion writes them."""
    return train_and_save(spark, csv_files.read_batch_files(spark, folder), sets, store, out)


def train_and_save(spark: SparkSession, batches: DataFrame, sets: list[int] | None = None, store: str | None = None,
                   out: str | None = None) -> DataFrame:
    """Write the model store, the metrics and the skipped sets under ``out`` (a fresh folder by default).

    Returns the metrics.
    """
    out = out or run_dir(spark, "train_model_sets")
    files, rows = TR.numbered_rows(batches)
    metrics, _ = TR.train_in_waves(spark, files, rows, store or f"{out}/models", sets)
    (files.where(F.col("total_rows") < B.DEFAULT_MIN_ROWS).select("set_no", "total_rows")
     .write.mode("overwrite").parquet(f"{out}/skipped_sets"))
    files.unpersist()
    skipped = (spark.read.parquet(f"{out}/skipped_sets")
               .agg(F.count("*").alias("n"), F.min("set_no").alias("lo"), F.max("set_no").alias("hi")).first())
    if skipped.n:
        log.info("%s sets between %s and %s skipped for holding under the minimum size; see %s/skipped_sets",
                 skipped.n, skipped.lo, skipped.hi, out)
    metrics.write.mode("overwrite").parquet(f"{out}/metrics")
    return spark.read.parquet(f"{out}/metrics")


def _task_metric(spark: SparkSession, data_dir: str, task: str) -> tuple[DataFrame, DataFrame]:
    files, rows = TR.numbered_rows(_batches(spark, data_dir))
    metrics, details = TR.train_in_waves(spark, files, rows, tasks=(task,))
    files.unpersist()
    return metrics.select("set_no").distinct(), details


def like_accuracy_by_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out accuracy of the like classifier for every trained set."""
    trained, d = _task_metric(spark, data_dir, "like")
    return (trained.join(d, "set_no", "left")
            .select("set_no", F.coalesce("n_test", F.lit(0)).cast("long").alias("n_test"),
                    F.col("value").alias("accuracy")))


def rating_rmse_by_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out RMSE of the rating regressor for every trained set."""
    trained, d = _task_metric(spark, data_dir, "rating")
    return (trained.join(d, "set_no", "left")
            .select("set_no", F.coalesce("n_train", F.lit(0)).cast("long").alias("n_train"),
                    F.coalesce("n_test", F.lit(0)).cast("long").alias("n_test"), F.col("value").alias("rmse")))


def segment_silhouette_by_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silhouette of the 5-means rating segments for every trained set."""
    trained, d = _task_metric(spark, data_dir, "segment")
    return (trained.join(d, "set_no", "left")
            .select("set_no", F.coalesce("n_train", F.lit(0)).cast("long").alias("n_rows"),
                    F.col("value").alias("silhouette")))


def rating_regressor_by_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares coefficients of every set, all usable rows, in one pass.

    Per-file moment sums are accumulated with running sums over the files,
    so set N's fit costs nothing beyond its file's rows.
    """
    batches = _batches(spark, data_dir)
    files = B.file_summary(batches).select("file_name", "set_no", "run_start", "batch_no")
    rows = batches.where(B.usable())
    shift_row = rows.agg(F.avg("userId"), F.avg("movieId"), F.avg("rating")).first()
    shift = tuple(float(v or 0.0) for v in shift_row)
    per_file = rows.groupBy("file_name").agg(*MD.moment_sums(TR.FEATURES, "rating", shift))
    per_file = files.join(per_file, "file_name", "left").fillna(0, subset=list(MD.MOMENTS))
    running = two_level_running_total(
        per_file, ["run_start", "batch_no", "file_name"],
        [F.col("run_start"), F.floor(F.col("batch_no") / B.FILES_PER_BLOCK)],
        values={c: f"cum_{c}" for c in MD.MOMENTS})
    cum = running.select("set_no", *[F.col(f"cum_{c}").cast("double").alias(c) for c in MD.MOMENTS])
    fit = MD.ols_from_moments(cum, "set_no", shift)
    return (fit.where(F.col("fitted") & (F.col("n_train") >= 3))
            .select(F.col("set_no").cast("int"), F.col("n_train").cast("long").alias("n_rows"), "intercept",
                    F.col("w1").alias("w_user"), F.col("w2").alias("w_movie")))


def _full_set(spark, data_dir):
    """(usable rows of all batch files, number of files); the rows are written, since fits read them many times."""
    files, rows = TR.numbered_rows(_batches(spark, data_dir))
    path = run_dir(spark, "full_set")
    rows.where(B.usable()).write.parquet(path)
    n_files = files.count()
    files.unpersist()
    return spark.read.parquet(path), n_files


def _terms(fitted: DataFrame) -> DataFrame:
    return fitted.select(F.explode(F.array(
        F.struct(F.lit("intercept").alias("term"), F.col("intercept").alias("coef")),
        F.struct(F.lit("userId").alias("term"), F.col("coefficients")[0].alias("coef")),
        F.struct(F.lit("movieId").alias("term"), F.col("coefficients")[1].alias("coef")))).alias("t"), "n_train") \
        .select("t.term", "t.coef", F.col("n_train").cast("long"))


def fit_rating_regressor(spark: SparkSession, data_dir: str, seed: int | None = None) -> DataFrame:
    """Least squares of rating on userId and movieId over the training split of all files."""
    rows, n_files = _full_set(spark, data_dir)
    seed = TR.RATING_SEED + n_files if seed is None else seed
    train = rows.where(~held_out(seed, F.col("seq"))).withColumn("g", F.lit(1))
    return _terms(RG.least_squares(train, "g", TR.FEATURES, "rating"))


def fit_like_classifier(spark: SparkSession, data_dir: str, seed: int | None = None) -> DataFrame:
    """Unpenalised logistic regression of the like label over the training split of all files."""
    rows, n_files = _full_set(spark, data_dir)
    seed = TR.LIKE_SEED + n_files if seed is None else seed
    train = (rows.where(~held_out(seed, F.col("seq")))
             .select("userId", "movieId", B.like_flag(F.col("rating")).cast("double").alias("label")).persist(StorageLevel.MEMORY_AND_DISK))
    n = train.count()
    fitted = params_from_pipeline("like", pipeline_for("like", label="label").fit(train)) if n else None
    train.unpersist()
    coefs = [fitted["intercept"], *fitted["coefficients"]] if fitted else [None] * 3
    return spark.createDataFrame([(t, c, n) for t, c in zip(("intercept", *TR.FEATURES), coefs)], "term string, coef double, n_train long")


def fit_rating_segments(spark: SparkSession, data_dir: str, seed: int | None = None,
                        store: str | None = None) -> DataFrame:
    """5-means segments of the usable batch rows; the centres and scaling are saved."""
    rows, n_files = _full_set(spark, data_dir)
    seed = TR.SEGMENT_SEED + n_files if seed is None else seed
    rows = rows.select("file_name", "line_in_file", *TR.SEGMENT_FEATURES)
    n = rows.count()
    if not n:
        return rows.select("file_name", "line_in_file", F.lit(None).cast("int").alias("cluster_id"))
    fitted = pipeline_for("segment", seed).fit(rows)
    model = {"set_no": n_files, "seed": seed, "n_train": n} | params_from_pipeline("segment", fitted)
    store = store or f"{run_dir(spark, 'fit_rating_segments')}/models"
    model_store.save_models(spark.createDataFrame([model], model_store.MODEL_SCHEMA), store)
    return fitted.transform(rows).select("file_name", "line_in_file", "cluster_id")


def _newest_set(files: DataFrame, min_rows: int = B.DEFAULT_MIN_ROWS) -> int | None:
    row = files.where(F.col("total_rows") >= min_rows).agg(F.max("set_no").alias("s")).first()
    return row["s"]


def train_newest(spark: SparkSession, batches: DataFrame, store: str, pinned: int | None = None,
                 tasks=("like", "rating", "segment")) -> int | None:
    """Train and save the newest trainable set (or ``pinned``); returns its number or None."""
    files, rows = TR.numbered_rows(batches)
    target = pinned if pinned is not None else _newest_set(files)
    if target is None:
        files.unpersist()
        return None
    run = TR.train_sets(spark, batches, store=store, sets=[target], tasks=tasks, files_and_rows=(files, rows))
    trained = run.metrics.select("set_no").distinct().collect()
    run.release()
    files.unpersist()
    return target if trained else None


def save_model_sets(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Train and save every trainable set; one row per saved (task, set_no) with its path."""
    store = store or f"{run_dir(spark, 'save_model_sets')}/models"
    files, rows = TR.numbered_rows(_batches(spark, data_dir))
    TR.train_in_waves(spark, files, rows, store)
    files.unpersist()
    return model_store.saved_models(spark, store)


def load_newest_model_set(spark: SparkSession, data_dir: str, pinned: int | None = None,
                          store: str | None = None) -> DataFrame:
    """The set each task's scorer loads: ``pinned`` when saved, else the newest trained set."""
    store = store or f"{run_dir(spark, 'load_newest_model_set')}/models"
    batches = _batches(spark, data_dir)
    train_newest(spark, batches, store)
    if pinned is not None:
        train_newest(spark, batches, store, pinned=pinned)
    models = model_store.load_model_set(spark, store, pinned)
    rows = [(t, m["set_no"] if m else None) for t, m in models.items()]
    return spark.createDataFrame(rows, "task string, set_no int")


def ratings_to_model_sets(spark: SparkSession, data_dir: str, batch_size: int = 1000,
                          out: str | None = None) -> DataFrame:
    """End to end: enrich ratings, cut 1,000-event batches, train and save a set per prefix."""
    out = out or run_dir(spark, "ratings_to_model_sets")
    ratings = read_table(spark, data_dir, "ratings")
    movies = read_table(spark, data_dir, "movie_catalogue")
    _, rejected = E.split_valid(ratings)
    write_rejects(rejected, f"{out}/rejected_ratings")
    events = E.to_events(ratings, movies).withColumn(
        "set_no", (F.floor(F.col("seq") / batch_size) + 1).cast("int"))
    events = events.persist(StorageLevel.MEMORY_AND_DISK)
    batch_rows = (events.withColumn("file_name", F.format_string("rating_batch_0_%d.csv", F.col("set_no")))
                  .withColumn("line_in_file", (F.pmod(F.col("seq"), F.lit(batch_size)) + 1).cast("int")))
    csv_files.write_batch_files(batch_rows, f"{out}/batches")
    per_batch = events.groupBy("set_no").agg(F.count(F.lit(1)).alias("n_rows"))
    files = two_level_running_total(per_batch, ["set_no"], [F.floor(F.col("set_no") / B.FILES_PER_BLOCK)],
                                    values={"n_rows": "total_rows"}).persist()
    rows = events.select("set_no", "seq", "userId", "movieId", "rating")
    metrics, _ = TR.train_in_waves(spark, files, rows, f"{out}/models")
    files.unpersist()
    events.unpersist()
    metrics.write.mode("overwrite").parquet(f"{out}/metrics")
    return spark.read.parquet(f"{out}/metrics")


# Expected results as SQL (DuckDB dialect) for the least-squares jobs; tests compare with it.

_SEQ_ROWS = """
WITH files AS (
  SELECT file_name,
         CAST(regexp_extract(file_name, '^(.*)_([0-9]+)_([0-9]+)\\.csv$', 2) AS BIGINT) AS run_start,
         CAST(regexp_extract(file_name, '^(.*)_([0-9]+)_([0-9]+)\\.csv$', 3) AS INTEGER) AS batch_no,
         COUNT(*) AS n_rows
  FROM rating_batches GROUP BY file_name),
sets AS (SELECT *, CAST(ROW_NUMBER() OVER (ORDER BY run_start, batch_no, file_name) AS INTEGER) AS set_no,
                SUM(n_rows) OVER (ORDER BY run_start, batch_no, file_name) AS total_rows FROM files),
seqd AS (SELECT b.*, s.set_no,
                ROW_NUMBER() OVER (ORDER BY s.set_no, b.line_in_file) - 1 AS seq
         FROM rating_batches b JOIN sets s USING (file_name)),
usable AS (SELECT set_no, seq, CAST(userId AS DOUBLE) AS u, CAST(movieId AS DOUBLE) AS m, rating AS r FROM seqd
           WHERE userId IS NOT NULL AND movieId IS NOT NULL AND rating IS NOT NULL)
"""

_HELD = "CAST(('0x' || substr(md5(CAST({seed} AS VARCHAR) || ':' || CAST({seq} AS VARCHAR)), 1, 8)) AS BIGINT) % 100 >= 80"


def _ols(source: str, group: str) -> str:
    return f"""
SELECT {group}, COUNT(*) AS n,
       (covar_pop(m, m) * covar_pop(u, r) - covar_pop(u, m) * covar_pop(m, r))
         / (covar_pop(u, u) * covar_pop(m, m) - covar_pop(u, m) * covar_pop(u, m)) AS w1,
       (covar_pop(u, u) * covar_pop(m, r) - covar_pop(u, m) * covar_pop(u, r))
         / (covar_pop(u, u) * covar_pop(m, m) - covar_pop(u, m) * covar_pop(u, m)) AS w2,
       avg(r) AS ar, avg(u) AS au, avg(m) AS am,
       covar_pop(u, u) AS cuu, covar_pop(m, m) AS cmm, covar_pop(u, m) AS cum
FROM {source} GROUP BY {group}"""


FIT_RATING_REGRESSOR_SQL = _SEQ_ROWS + f"""
, nf AS (SELECT COUNT(*) AS nf FROM files),
train AS (SELECT 1 AS g, u, m, r FROM usable, nf WHERE NOT ({_HELD.format(seed='199 + nf', seq='seq')})),
fit AS ({_ols('train', 'g')})
SELECT 'intercept' AS term, ar - w1 * au - w2 * am AS coef, CAST(n AS BIGINT) AS n_train FROM fit
UNION ALL SELECT 'userId', w1, CAST(n AS BIGINT) FROM fit
UNION ALL SELECT 'movieId', w2, CAST(n AS BIGINT) FROM fit
"""

RATING_REGRESSOR_BY_SET_SQL = _SEQ_ROWS + f"""
, prefix AS (SELECT s.set_no AS n_set, x.u, x.m, x.r FROM sets s JOIN usable x ON x.set_no <= s.set_no),
fit AS ({_ols('prefix', 'n_set')})
SELECT n_set AS set_no, CAST(n AS BIGINT) AS n_rows, ar - w1 * au - w2 * am AS intercept, w1 AS w_user, w2 AS w_movie
FROM fit WHERE n >= 3 AND cuu > 0 AND cmm > 0 AND cuu * cmm - cum * cum > 1e-9 * cuu * cmm
"""

_PER_SET_SPLIT = _SEQ_ROWS + f"""
, trained AS (SELECT set_no AS n_set, total_rows FROM sets WHERE total_rows >= 100),
prefix AS (SELECT t.n_set, x.u, x.m, x.r, {_HELD.format(seed='199 + t.n_set', seq='x.seq')} AS held
           FROM trained t JOIN usable x ON x.set_no <= t.n_set),
fit AS ({_ols('(SELECT * FROM prefix WHERE NOT held)', 'n_set')}),
coef AS (SELECT n_set, ar - w1 * au - w2 * am AS b, w1, w2, n FROM fit)
"""

RATING_RMSE_BY_SET_SQL = _PER_SET_SPLIT + """
SELECT t.n_set AS set_no, CAST(COALESCE(c.n, 0) AS BIGINT) AS n_train,
       CAST(COUNT(p.r) AS BIGINT) AS n_test,
       sqrt(avg((c.b + c.w1 * p.u + c.w2 * p.m - p.r) * (c.b + c.w1 * p.u + c.w2 * p.m - p.r))) AS rmse
FROM trained t LEFT JOIN coef c USING (n_set) LEFT JOIN prefix p ON p.n_set = t.n_set AND p.held
GROUP BY t.n_set, c.n
"""

PREDICT_RATINGS_SQL = _PER_SET_SPLIT + """
, newest AS (SELECT * FROM coef WHERE n_set = (SELECT max(n_set) FROM trained))
SELECT line_no, userId, movieId,
       CAST(printf('%.2f', b + w1 * userId + w2 * movieId) AS DOUBLE) AS predicted_rating
FROM ratings, newest WHERE userId IS NOT NULL AND movieId IS NOT NULL
"""


def model_set_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per trained set: total rows and the three metrics side by side."""
    return metrics_by_set(train_model_sets(spark, data_dir))


def metrics_by_set(metrics: DataFrame) -> DataFrame:
    """The metrics table with one row per set and one column per metric."""
    return (metrics.groupBy("set_no", "total_rows")
            .agg(F.max(F.when(F.col("task") == "like", F.col("value"))).alias("accuracy"),
                 F.max(F.when(F.col("task") == "rating", F.col("value"))).alias("rmse"),
                 F.max(F.when(F.col("task") == "segment", F.col("value"))).alias("silhouette")))


def segment_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Centres of the newest segment model in raw units, with the number of rows in each."""
    batches = _batches(spark, data_dir)
    files, rows = TR.numbered_rows(batches)
    newest = _newest_set(files)
    if newest is None:
        files.unpersist()
        return spark.createDataFrame([], "set_no int, cluster_id int, userId double, movieId double, "
                                         "rating double, n_rows bigint")
    run = TR.train_sets(spark, batches, sets=[newest], tasks=("segment",), files_and_rows=(files, rows))
    if run.user_clusters is None:  # no row of the set is usable
        run.user_clusters = spark.createDataFrame([], "set_no int, cluster_id int, n long")
    sizes = run.user_clusters.groupBy("set_no", "cluster_id").agg(F.sum("n").alias("n_rows"))
    model = run.models.select("set_no", "scale", F.posexplode("centers").alias("cluster_id", "c"))
    raw = [(F.col("c")[i] * F.col("scale")[i]).alias(name) for i, name in enumerate(TR.SEGMENT_FEATURES)]
    path = run_dir(spark, "segment_centres")
    (model.select("set_no", F.col("cluster_id").cast("int"), *raw)
     .join(sizes, ["set_no", "cluster_id"], "left")
     .select("set_no", "cluster_id", *TR.SEGMENT_FEATURES,
             F.coalesce(F.col("n_rows"), F.lit(0)).cast("long").alias("n_rows"))
     .write.parquet(path))
    run.release()
    files.unpersist()
    return spark.read.parquet(path)
