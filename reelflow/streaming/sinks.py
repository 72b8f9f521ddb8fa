"""Idempotent micro-batch sinks and the row-count ledger.

Every ``foreachBatch`` handler writes its output under
``<folder>/batch_id=<id>`` with overwrite, so a micro-batch replayed after a
failure rewrites exactly its own output and nothing is duplicated. The
ledger records how many rows each micro-batch numbered; the rows before a
micro-batch are the sum over earlier ids, which a replay reads unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


def write_micro_batch(df: DataFrame, folder: str, batch_id: int, fmt: str = "parquet") -> None:
    df.write.mode("overwrite").format(fmt).save(f"{folder}/batch_id={batch_id}")


def read_micro_batches(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """All micro-batch outputs of ``folder`` (empty when none was written)."""
    try:
        return spark.read.parquet(folder).drop("batch_id")
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return spark.createDataFrame([], schema)
        raise


def rows_before(spark: SparkSession, ledger: str, batch_id: int) -> int:
    """Rows numbered by micro-batches with a smaller id."""
    counts = read_micro_batches_with_id(spark, ledger)
    if counts is None:
        return 0
    row = counts.where(F.col("batch_id") < batch_id).agg(F.sum("n_rows").alias("n")).first()
    return int(row["n"] or 0)


def read_micro_batches_with_id(spark: SparkSession, folder: str) -> DataFrame | None:
    try:
        return spark.read.parquet(folder)
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return None
        raise


def record_rows(spark: SparkSession, ledger: str, batch_id: int, n_rows: int) -> None:
    spark.createDataFrame([(batch_id, n_rows)], "batch_id long, n_rows long").drop("batch_id") \
        .write.mode("overwrite").parquet(f"{ledger}/batch_id={batch_id}")


def drain(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query: it stops by itself once the input is consumed."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
