"""Batch files: ordering, numbering, per-file counts, running totals and sets.

Set N is the union of the first N batch files (duplicates kept). Files are
ordered numerically by (run start, batch number) parsed from the file name;
``order="name"`` gives the legacy plain text order, where batch 10 sorts
before batch 2.
"""

from __future__ import annotations

from os.path import commonprefix

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelflow.functions import batch_names
from reelflow.operators.sequence import two_level_running_total
from reelflow.schemas import EVENT_FIELDS

DEFAULT_BATCH_SIZE = 1000
DEFAULT_MIN_ROWS = 100
LIKE_THRESHOLD = 4.0
FILES_PER_BLOCK = 4096


def like_flag(rating: Column, threshold: float = LIKE_THRESHOLD) -> Column:
    """1 when rating >= threshold, else 0; a null rating is 0."""
    return F.when(rating >= F.lit(threshold), 1).otherwise(0)


def usable(df_cols=("userId", "movieId", "rating")) -> Column:
    """Rows every model can use: ids and rating present."""
    cond = None
    for c in df_cols:
        cond = F.col(c).isNotNull() if cond is None else cond & F.col(c).isNotNull()
    return cond


def with_name_parts(df: DataFrame, file_col: str = "file_name") -> DataFrame:
    return df.withColumns({
        "run_start": batch_names.run_start(F.col(file_col)),
        "batch_no": batch_names.batch_number(F.col(file_col)),
    })


def _order(order: str) -> list[str]:
    if order == "numeric":
        return ["run_start", "batch_no", "file_name"]
    if order == "name":
        return ["file_name"]
    raise ValueError(f"order must be 'numeric' or 'name', not {order!r}")


def _block(per_file: DataFrame, order: str) -> list[Column]:
    """Blocks of consecutive files: of names, the three characters after the part that all of them share."""
    if order == "numeric":
        return [F.col("run_start"), F.floor(F.col("batch_no") / FILES_PER_BLOCK)]
    ends = per_file.agg(F.min("file_name"), F.max("file_name")).first()
    return [F.substring(F.col("file_name"), 1, len(commonprefix([name or "" for name in ends])) + 3)]


def file_summary(batches: DataFrame, order: str = "numeric", threshold: float = LIKE_THRESHOLD) -> DataFrame:
    """One row per batch file with counts, its set number and running totals.

    Columns: file_name, run_start, batch_no, n_rows, n_likes, n_null_rating,
    n_usable, n_usable_likes, set_no (1-based position in ``order``),
    total_rows (rows in files 1..set_no), rows_before, usable_total.
    """
    per_file = (batches
                .groupBy("file_name")
                .agg(F.count(F.lit(1)).alias("n_rows"),
                     F.sum(like_flag(F.col("rating"), threshold)).cast("bigint").alias("n_likes"),
                     F.sum(F.col("rating").isNull().cast("int")).cast("bigint").alias("n_null_rating"),
                     F.sum(usable().cast("int")).cast("bigint").alias("n_usable"),
                     F.sum(F.when(usable(), like_flag(F.col("rating"), threshold)).otherwise(0))
                     .cast("bigint").alias("n_usable_likes")))
    per_file = with_name_parts(per_file).withColumn("__one", F.lit(1))
    out = two_level_running_total(
        per_file, _order(order), _block(per_file, order),
        values={"__one": "set_no", "n_rows": "total_rows", "n_usable": "usable_total",
                "n_usable_likes": "usable_likes_total"},
        exclusive={"n_rows": "rows_before"})
    return out.withColumn("set_no", F.col("set_no").cast("int")).drop("__one")


def number_batch_rows(batches: DataFrame, files: DataFrame) -> DataFrame:
    """Attach the file's set_no and a 0-based ``seq`` in (file order, line_in_file) order."""
    w = Window.partitionBy("file_name").orderBy("line_in_file")
    keyed = files.select("file_name", "set_no", "rows_before")
    return (batches.join(keyed, "file_name", "inner")
            .withColumn("seq", (F.col("rows_before") + F.row_number().over(w) - 1).cast("bigint"))
            .drop("rows_before"))


def cut_batches(df: DataFrame, seq_col: str = "seq", size: int = DEFAULT_BATCH_SIZE) -> DataFrame:
    """Count-based tumbling windows: batch_no = seq div size + 1, line_in_batch = seq mod size + 1."""
    if size <= 0:
        raise ValueError("batch size must be positive")
    return df.withColumns({
        "batch_no": (F.floor(F.col(seq_col) / size) + 1).cast("int"),
        "line_in_batch": (F.pmod(F.col(seq_col), F.lit(size)) + 1).cast("int"),
    })


def trainable(files: DataFrame, min_rows: int = DEFAULT_MIN_ROWS) -> DataFrame:
    """Mark sets with at least ``min_rows`` rows; smaller sets keep their number."""
    return files.withColumn("trainable", F.col("total_rows") >= F.lit(min_rows))


def mark_replayed(rows: DataFrame) -> DataFrame:
    """Add ``run_start`` and ``replayed``: whether an earlier run holds a row with the same event, nulls included.

    Events are compared through the first run of each that occurs in several,
    so an event that very many rows repeat is aggregated before it is joined.
    """
    rows = rows.withColumn("run_start", batch_names.run_start(F.col("file_name")))
    runs = (rows.groupBy(*EVENT_FIELDS).agg(F.min("run_start").alias("__first"), F.max("run_start").alias("__last")).where("__first < __last")
            .select("__first", *[F.col(c).alias(f"__{c}") for c in EVENT_FIELDS]))
    same = [F.col(c).eqNullSafe(F.col(f"__{c}")) for c in EVENT_FIELDS]
    return (rows.join(runs, same, "left").withColumn("replayed", F.coalesce(F.col("run_start") > F.col("__first"), F.lit(False)))
            .select(*rows.columns, "replayed"))
