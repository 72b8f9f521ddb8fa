"""Topic jobs: replay, object filter, typed decoding, schema conformance, batch files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelflow.functions.batch_names import batch_file_name
from reelflow.operators import messages as M
from reelflow.operators.batching import cut_batches
from reelflow.operators.sequence import number_rows
from reelflow.schemas import EVENT_FIELDS
from reelflow.session import parallelism, run_dir
from reelflow.sources import csv_files
from reelflow.sources.quarantine import write_rejects
from reelflow.sources.tables import read_table

DEFAULT_PREFIX = "rating_batch"


def _messages(spark, data_dir) -> DataFrame:
    return M.distinct_messages(read_table(spark, data_dir, "rating_messages"))


def replay_topic_from_earliest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct message from the earliest offset, with its value as UTF-8 text."""
    msgs = M.classify(_messages(spark, data_dir))
    return msgs.select("partition", "offset", "timestamp", "value_text")


def keep_object_messages(spark: SparkSession, data_dir: str, quarantine: str | None = None) -> DataFrame:
    """Kept/rejected decision per message; rejects go to a quarantine table."""
    msgs = M.classify(_messages(spark, data_dir))
    quarantine = quarantine or f"{run_dir(spark, 'keep_object_messages')}/rejected_messages"
    write_rejects(msgs.where(~F.col("kept")).select("partition", "offset", "reason", "value_text"),
                  quarantine)
    return msgs.select("partition", "offset", "kept", "reason")


def decode_event_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rating records of the kept messages, by exact key name."""
    return M.decode(M.classify(_messages(spark, data_dir)))


def conform_message_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Column list fixed by the first non-empty event object on the topic."""
    return M.conformed_columns(M.classify(_messages(spark, data_dir)))


def batch_records(spark: SparkSession, messages: DataFrame, size: int = 1000) -> DataFrame:
    """Kept messages decoded and cut into batches in (partition, offset) order.

    The decoded records are stored, since numbering reads them several times.
    """
    path = run_dir(spark, "decoded_messages")
    M.decode(M.classify(messages)).write.parquet(path)
    numbered = number_rows(spark.read.parquet(path), ["offset"], "offset", "record_no", group_cols=["partition"],
                           parallelism=parallelism(spark))
    return cut_batches(numbered, "record_no", size)


def write_batches(records: DataFrame, folder: str, prefix: str, run_start: int) -> DataFrame:
    """Write batch CSV files named <prefix>_<run_start>_<batch_no>.csv; returns the rows written."""
    named = records.withColumn("file_name", batch_file_name(prefix, run_start, F.col("batch_no")))
    csv_files.write_batch_files(named, folder, "file_name", "line_in_batch")
    return named


def write_batch_files(spark: SparkSession, data_dir: str, prefix: str = DEFAULT_PREFIX,
                      run_start: int = 1751328000, folder: str | None = None, size: int = 1000) -> DataFrame:
    """Write the consumed topic records as batch CSV files; one row per written file."""
    folder = folder or f"{run_dir(spark, 'write_batch_files')}/batches"
    records = batch_records(spark, _messages(spark, data_dir), size)
    write_batches(records, folder, prefix, run_start)
    # Other runs may have left files in the folder; this run's are numbered from 1 without a gap.
    last = records.agg(F.max("batch_no")).first()[0] or 0
    numbers = spark.range(1, last + 1).select(batch_file_name(prefix, run_start, F.col("id")).alias("file_name"))
    written = csv_files.read_batch_files(spark, folder).join(numbers, "file_name", "left_semi")
    return (written.groupBy("file_name").agg(F.count(F.lit(1)).cast("int").alias("n_rows"))
            .withColumn("batch_no", F.regexp_extract("file_name", r"_([0-9]+)\.csv$", 1).cast("int"))
            .select("batch_no", "file_name", "n_rows"))


# Expected results as SQL (DuckDB dialect) for the topic jobs; tests compare with it.

_CLASSIFIED = """
WITH m AS (SELECT partition, "offset", any_value(timestamp) AS timestamp, any_value(value) AS value
           FROM rating_messages GROUP BY partition, "offset"),
t AS (SELECT partition, "offset", timestamp, TRY(decode(value)) AS value_text FROM m),
c AS (SELECT *, CASE WHEN value_text IS NOT NULL AND json_valid(value_text) THEN json_type(value_text) END AS kind
      FROM t)
"""


def _int_field(key: str, sql_type: str) -> str:
    return (f"CASE WHEN json_type(value_text, '$.{key}') IN ('BIGINT', 'UBIGINT') "
            f"THEN TRY_CAST(json_extract_string(value_text, '$.{key}') AS {sql_type}) END AS {key}")


_DECODED = f"""
SELECT partition, "offset",
       {_int_field('userId', 'INTEGER')},
       {_int_field('movieId', 'INTEGER')},
       CASE WHEN json_type(value_text, '$.rating') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN CAST(json_extract_string(value_text, '$.rating') AS DOUBLE) END AS rating,
       {_int_field('timestamp', 'BIGINT')},
       CASE WHEN json_type(value_text, '$.title') = 'VARCHAR'
            THEN json_extract_string(value_text, '$.title') END AS title
FROM c WHERE kind = 'OBJECT'
"""

REPLAY_TOPIC_FROM_EARLIEST_SQL = _CLASSIFIED + """
SELECT partition, "offset", CAST(timestamp AS TIMESTAMP) AS timestamp, value_text FROM c
"""

KEEP_OBJECT_MESSAGES_SQL = _CLASSIFIED + """
SELECT partition, "offset", COALESCE(kind = 'OBJECT', false) AS kept,
       CASE WHEN kind IS NULL THEN 'not_json' WHEN kind <> 'OBJECT' THEN 'not_object' END AS reason
FROM c
"""

DECODE_EVENT_MESSAGES_SQL = _CLASSIFIED + _DECODED

CONFORM_MESSAGE_SCHEMA_SQL = _CLASSIFIED + """
, first_keys AS (SELECT json_keys(value_text) AS keys FROM c
                 WHERE kind = 'OBJECT' AND len(json_keys(value_text)) > 0
                 ORDER BY partition, "offset" LIMIT 1)
SELECT CAST(i AS INTEGER) AS ordinal, keys[i] AS "column"
FROM (SELECT keys, unnest(range(1, len(keys) + 1)) AS i FROM first_keys)
"""

WRITE_BATCH_FILES_SQL = _CLASSIFIED + """
, numbered AS (SELECT ROW_NUMBER() OVER (ORDER BY partition, "offset") - 1 AS k FROM c WHERE kind = 'OBJECT')
SELECT CAST(k // 1000 + 1 AS INTEGER) AS batch_no,
       'rating_batch_1751328000_' || CAST(k // 1000 + 1 AS VARCHAR) || '.csv' AS file_name,
       CAST(COUNT(*) AS INTEGER) AS n_rows
FROM numbered GROUP BY k // 1000
"""

INGESTED_RECORDS_SQL = _CLASSIFIED + """
, d AS (""" + _DECODED + """),
numbered AS (SELECT *, ROW_NUMBER() OVER (ORDER BY partition, "offset") - 1 AS k FROM d)
SELECT partition, "offset", CAST(k // 1000 + 1 AS INTEGER) AS batch_no, CAST(k % 1000 + 1 AS INTEGER) AS line_in_batch,
       userId, movieId, rating, timestamp, title
FROM numbered
"""

DRAINED_BATCHES_SQL = _CLASSIFIED + """
, numbered AS (SELECT ROW_NUMBER() OVER (ORDER BY partition, "offset") - 1 AS k FROM c WHERE kind = 'OBJECT')
SELECT CAST(k // 1000 + 1 AS INTEGER) AS batch_no, CAST(COUNT(*) AS INTEGER) AS n_rows
FROM numbered GROUP BY k // 1000
"""

STREAM_MESSAGE_REJECTS_SQL = _CLASSIFIED + """
SELECT partition, "offset", CASE WHEN kind IS NULL THEN 'not_json' ELSE 'not_object' END AS reason, value_text
FROM c WHERE kind IS NULL OR kind <> 'OBJECT'
"""
