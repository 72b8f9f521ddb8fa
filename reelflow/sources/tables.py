"""The Parquet tables of a data folder, read in batch or as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = ("ratings", "movie_catalogue", "rating_messages", "rating_batches", "score_requests")


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def stream_table(spark: SparkSession, data_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream one table of a data folder, whether it is a single file or a folder of files.

    The schema is taken from the batch reader so nothing is inferred per
    micro-batch.
    """
    path = table_path(data_dir, name)
    table = spark.read.parquet(path)
    if not any(file.endswith(f"/{name}.parquet") for file in table.inputFiles()):
        return stream_folder(spark, path, table.schema, max_files_per_trigger)
    # A stream's path must be a folder, so a single file is picked out of the folder that holds it.
    reader = spark.readStream.schema(table.schema).option("pathGlobFilter", f"{name}.parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(data_dir)


def stream_folder(spark: SparkSession, folder: str, schema, max_files_per_trigger: int | None = None,
                  fmt: str = "parquet") -> DataFrame:
    """Stream every file of a folder (new files are picked up as they land)."""
    reader = spark.readStream.schema(schema).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(folder)
