"""Helpers shared by the corpus operators: input tables, folds, joins with small tables, stored steps."""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelflow import session
from reelflow.session import run_dir
from reelflow.sources.tables import read_table

#: Words are separated by the six ASCII white-space characters and nothing else.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

#: A table of numbers is sent to every executor up to this many bytes; a larger one is joined by a shuffle.
BROADCAST_BYTES = 64 << 20

#: Rows that Spark hands to Python at once, where the session keeps Spark's own number. Texts are long, so that one is too many.
ROWS_AT_ONCE = 1_000
_ROWS_SETTING, _ROWS_DEFAULT = "spark.sql.execution.arrow.maxRecordsPerBatch", "10000"


def share_code(spark: SparkSession) -> None:
    """Send this package to the executors' Python, once for each application, in case it isn't installed there.

    Also lowers the session's number of rows that Python gets at once, unless it was changed before.
    """
    if spark.conf.get(_ROWS_SETTING) == _ROWS_DEFAULT:
        spark.conf.set(_ROWS_SETTING, str(ROWS_AT_ONCE))
    session.share_code(spark)


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")


def fold(column: str, parts: int) -> Column:
    """The row's fold, from 0 to ``parts - 1``: a checksum of the value as text. A null value is in fold 1."""
    return F.coalesce(F.pmod(F.crc32(F.col(column).cast("string").cast("binary")), F.lit(parts)), F.lit(1))


def free_name(df: DataFrame, name: str) -> str:
    """``name``, followed by as many underscores as it takes to differ from all columns of ``df``."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def sets_aside(*names: str) -> Callable:
    """For a stage that adds columns of these names on its way: the documents' own columns of such names come through unchanged."""

    def around(stage: Callable[[SparkSession, DataFrame, str], DataFrame]) -> Callable[[SparkSession, DataFrame, str], DataFrame]:
        @wraps(stage)
        def run(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
            aside = {c: free_name(docs, f"own_{c}") for c in docs.columns if c.lower() in names}
            return stage(spark, docs.withColumnsRenamed(aside), data_dir).withColumnsRenamed({new: old for old, new in aside.items()})

        return run

    return around


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared work folder and read it back, so that later steps never repeat the work."""
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def small_side(df: DataFrame, bytes_per_row: int | Column) -> DataFrame:
    """Mark ``df`` for broadcast when its size is below the bound: the sum of ``bytes_per_row``, a number or an expression."""
    size = bytes_per_row if isinstance(bytes_per_row, Column) else F.lit(bytes_per_row)
    return F.broadcast(df) if (df.agg(F.sum(size.cast("long"))).first()[0] or 0) <= BROADCAST_BYTES else df
