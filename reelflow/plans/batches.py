"""Batch-file jobs: counts, set numbering, running totals, labels, split, scaling, CSV."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelflow.functions.batch_names import batch_number, run_start
from reelflow.functions.holdout import held_out
from reelflow.operators import batching as B
from reelflow.operators.features import scale_by_std
from reelflow.session import run_dir
from reelflow.sources import csv_files
from reelflow.sources.tables import read_table


def _batches(spark, data_dir) -> DataFrame:
    return read_table(spark, data_dir, "rating_batches")


def batch_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, likes and missing ratings of every batch file."""
    return (_batches(spark, data_dir).groupBy("file_name")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.sum(B.like_flag(F.col("rating"))).cast("bigint").alias("n_likes"),
                 F.sum(F.col("rating").isNull().cast("int")).cast("bigint").alias("n_null_rating")))


def running_batch_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files in numeric order with the running total of rows after each."""
    files = B.file_summary(_batches(spark, data_dir))
    return files.select("set_no", "file_name", "n_rows", "total_rows")


def trainable_sets(spark: SparkSession, data_dir: str, min_rows: int = B.DEFAULT_MIN_ROWS) -> DataFrame:
    """Which cumulative sets hold at least ``min_rows`` rows."""
    files = B.trainable(B.file_summary(_batches(spark, data_dir)), min_rows)
    return files.select("set_no", "total_rows", "trainable")


def name_ordered_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Legacy text-order set numbers next to the numeric order."""
    batches = _batches(spark, data_dir)
    numeric = B.file_summary(batches, "numeric").select("file_name", F.col("set_no").alias("numeric_set_no"),
                                                        "n_rows")
    by_name = B.file_summary(batches, "name").select("file_name", "set_no")
    return by_name.join(numeric, "file_name").select("file_name", "set_no", "numeric_set_no", "n_rows")


def labelled_prefix_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size and like balance of every cumulative training set."""
    files = B.file_summary(_batches(spark, data_dir))
    return files.select(
        "set_no", "total_rows", F.col("usable_total").alias("usable_rows"),
        F.col("usable_likes_total").alias("likes"),
        F.when(F.col("usable_total") > 0, F.col("usable_likes_total") / F.col("usable_total"))
        .alias("like_share"))


def batch_summary(spark: SparkSession, data_dir: str, min_rows: int = B.DEFAULT_MIN_ROWS) -> DataFrame:
    """Per file: rows, likes, running total and whether its set can train."""
    files = B.trainable(B.file_summary(_batches(spark, data_dir)), min_rows)
    return files.select("set_no", "file_name", "n_rows", "n_likes", "total_rows", "trainable")


def numbered_batch_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    batches = _batches(spark, data_dir)
    return B.number_batch_rows(batches, B.file_summary(batches))


def holdout_split(spark: SparkSession, data_dir: str, seed: int = 100) -> DataFrame:
    """Seeded md5 80/20 split of the batch rows, independent of partitioning."""
    rows = numbered_batch_rows(spark, data_dir)
    return rows.select("file_name", "line_in_file", "seq", held_out(seed, F.col("seq")).alias("held_out"))


def random_split_variant(spark: SparkSession, data_dir: str, seed: int | None = None,
                         train_fraction: float = 0.8) -> DataFrame:
    """The seeded ``randomSplit`` 80/20 split, kept as an option next to the hash split.

    Its result depends on the partitioning of the input, which is why the
    hash split is the default. The seed defaults to 99 plus the number of
    files, the like classifier's seed for the full set.
    """
    batches = _batches(spark, data_dir)
    if seed is None:
        seed = 99 + batches.select("file_name").distinct().count()
    # randomSplit sorts each partition by all its columns, so it gets only those that tell rows apart.
    ordered = B.number_batch_rows(batches.select("file_name", "line_in_file"), B.file_summary(batches))
    ordered = ordered.select("file_name", "line_in_file", "seq")
    train, test = ordered.randomSplit([train_fraction, 1.0 - train_fraction], seed=seed)
    return train.withColumn("held_out", F.lit(False)).unionByName(test.withColumn("held_out", F.lit(True)))


def label_likes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch rows with label_like and without the unused event time."""
    return (_batches(spark, data_dir).drop("timestamp")
            .withColumn("label_like", B.like_flag(F.col("rating")).cast("int"))
            .select("file_name", "line_in_file", "userId", "movieId", "rating", "title", "label_like"))


def scale_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """userId, movieId and rating divided by their sample standard deviation, not centred."""
    rows = _batches(spark, data_dir).where(B.usable())
    scaled = scale_by_std(rows, ["userId", "movieId", "rating"], ["user_scaled", "movie_scaled", "rating_scaled"])
    return scaled.select("file_name", "line_in_file", "user_scaled", "movie_scaled", "rating_scaled")


def read_batch_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch rows tagged with run start, batch number and numeric set number."""
    batches = _batches(spark, data_dir)
    files = B.file_summary(batches).select("file_name", "set_no")
    return (batches.join(files, "file_name")
            .select("file_name", "line_in_file", run_start(F.col("file_name")).alias("run_start"),
                    batch_number(F.col("file_name")).alias("batch_no"), "set_no",
                    "userId", "movieId", "rating", "timestamp", "title"))


def batch_csv_round_trip(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Write every batch file as CSV and read it back with declared types."""
    folder = folder or f"{run_dir(spark, 'batch_csv_round_trip')}/batches"
    csv_files.write_batch_files(_batches(spark, data_dir), folder)
    return csv_files.read_batch_files(spark, folder)


def without_replays(batches: DataFrame, out: str) -> DataFrame:
    """Write ``batches`` without the rows that a later run consumed again to ``out/clean``.

    Returns one row for each run: run_start, n_rows, n_replayed and n_kept.
    """
    B.mark_replayed(batches).where("not replayed").select(batches.columns).write.mode("overwrite").parquet(f"{out}/clean")
    kept = batches.sparkSession.read.schema(batches.schema).parquet(f"{out}/clean")
    both = batches.select("file_name", F.lit(0).alias("kept")).union(kept.select("file_name", F.lit(1)))
    return (both.groupBy(run_start(F.col("file_name")).alias("run_start"))
            .agg(F.sum(1 - F.col("kept")).alias("n_rows"), F.sum(1 - 2 * F.col("kept")).alias("n_replayed"), F.sum("kept").alias("n_kept")))


def drop_replayed_rows(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """:func:`without_replays` on all batch files, so that training counts no event twice."""
    return without_replays(_batches(spark, data_dir), out or run_dir(spark, "drop_replayed_rows"))


# Expected results as SQL (DuckDB dialect) for the jobs above; tests compare with it.

_FILES = """
WITH files AS (
  SELECT file_name,
         CAST(regexp_extract(file_name, '^(.*)_([0-9]+)_([0-9]+)\\.csv$', 2) AS BIGINT) AS run_start,
         CAST(regexp_extract(file_name, '^(.*)_([0-9]+)_([0-9]+)\\.csv$', 3) AS INTEGER) AS batch_no,
         COUNT(*) AS n_rows,
         SUM(CASE WHEN rating >= 4.0 THEN 1 ELSE 0 END) AS n_likes,
         SUM(CASE WHEN userId IS NOT NULL AND movieId IS NOT NULL AND rating IS NOT NULL THEN 1 ELSE 0 END) AS n_usable,
         SUM(CASE WHEN userId IS NOT NULL AND movieId IS NOT NULL AND rating >= 4.0 THEN 1 ELSE 0 END) AS n_usable_likes
  FROM rating_batches GROUP BY file_name),
sets AS (
  SELECT *, CAST(ROW_NUMBER() OVER (ORDER BY run_start, batch_no, file_name) AS INTEGER) AS set_no
  FROM files),
totals AS (
  SELECT *, SUM(n_rows) OVER (ORDER BY set_no) AS total_rows,
            SUM(n_usable) OVER (ORDER BY set_no) AS usable_rows,
            SUM(n_usable_likes) OVER (ORDER BY set_no) AS likes
  FROM sets)
"""

BATCH_ROW_COUNTS_SQL = """
SELECT file_name, CAST(COUNT(*) AS BIGINT) AS n_rows,
       CAST(SUM(CASE WHEN rating >= 4.0 THEN 1 ELSE 0 END) AS BIGINT) AS n_likes,
       CAST(SUM(CASE WHEN rating IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS n_null_rating
FROM rating_batches GROUP BY file_name
"""

RUNNING_BATCH_TOTALS_SQL = _FILES + """
SELECT set_no, file_name, CAST(n_rows AS BIGINT) AS n_rows, CAST(total_rows AS BIGINT) AS total_rows FROM totals
"""

TRAINABLE_SETS_SQL = _FILES + """
SELECT set_no, CAST(total_rows AS BIGINT) AS total_rows, total_rows >= 100 AS trainable FROM totals
"""

NAME_ORDERED_SETS_SQL = _FILES + """
SELECT file_name, CAST(ROW_NUMBER() OVER (ORDER BY file_name COLLATE C) AS INTEGER) AS set_no,
       set_no AS numeric_set_no, CAST(n_rows AS BIGINT) AS n_rows FROM totals
"""

LABELLED_PREFIX_STATS_SQL = _FILES + """
SELECT set_no, CAST(total_rows AS BIGINT) AS total_rows, CAST(usable_rows AS BIGINT) AS usable_rows,
       CAST(likes AS BIGINT) AS likes,
       CASE WHEN usable_rows > 0 THEN CAST(likes AS DOUBLE) / usable_rows END AS like_share
FROM totals
"""

BATCH_SUMMARY_SQL = _FILES + """
SELECT set_no, file_name, CAST(n_rows AS BIGINT) AS n_rows, CAST(n_likes AS BIGINT) AS n_likes,
       CAST(total_rows AS BIGINT) AS total_rows, total_rows >= 100 AS trainable
FROM totals
"""

SEQ_ROWS_SQL = _FILES + """
, seqd AS (
  SELECT b.*, t.set_no,
         CAST(ROW_NUMBER() OVER (ORDER BY t.set_no, b.line_in_file) - 1 AS BIGINT) AS seq
  FROM rating_batches b JOIN totals t USING (file_name))
"""

HOLDOUT_SPLIT_SQL = SEQ_ROWS_SQL + """
SELECT file_name, line_in_file, seq,
       CAST(('0x' || substr(md5('100:' || CAST(seq AS VARCHAR)), 1, 8)) AS BIGINT) % 100 >= 80 AS held_out
FROM seqd
"""

LABEL_LIKES_SQL = """
SELECT file_name, line_in_file, userId, movieId, rating, title,
       CAST(CASE WHEN rating >= 4.0 THEN 1 ELSE 0 END AS INTEGER) AS label_like
FROM rating_batches
"""

SCALE_FEATURES_SQL = """
WITH u AS (SELECT * FROM rating_batches WHERE userId IS NOT NULL AND movieId IS NOT NULL AND rating IS NOT NULL),
s AS (SELECT stddev_samp(userId) AS su, stddev_samp(movieId) AS sm, stddev_samp(rating) AS sr FROM u)
SELECT file_name, line_in_file,
       CASE WHEN su IS NULL OR su = 0 THEN 0.0 ELSE userId / su END AS user_scaled,
       CASE WHEN sm IS NULL OR sm = 0 THEN 0.0 ELSE movieId / sm END AS movie_scaled,
       CASE WHEN sr IS NULL OR sr = 0 THEN 0.0 ELSE rating / sr END AS rating_scaled
FROM u, s
"""

READ_BATCH_FILES_SQL = _FILES + """
SELECT b.file_name, b.line_in_file, t.run_start, t.batch_no, t.set_no,
       b.userId, b.movieId, b.rating, b.timestamp, b.title
FROM rating_batches b JOIN totals t USING (file_name)
"""

BATCH_CSV_ROUND_TRIP_SQL = """
SELECT file_name, line_in_file, userId, movieId, rating, timestamp, title FROM rating_batches
"""

DROP_REPLAYED_ROWS_SQL = """
WITH runs AS (
  SELECT *, CAST(regexp_extract(file_name, '_([0-9]+)_[0-9]+\\.csv$', 1) AS BIGINT) AS run_start FROM rating_batches),
marked AS (
  SELECT run_start, run_start > MIN(run_start) OVER (PARTITION BY userId, movieId, rating, timestamp, title) AS replayed FROM runs)
SELECT run_start, COUNT(*) AS n_rows, COUNT(*) FILTER (replayed) AS n_replayed, COUNT(*) FILTER (NOT replayed) AS n_kept
FROM marked GROUP BY run_start
"""
