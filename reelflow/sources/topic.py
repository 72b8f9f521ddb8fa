"""The rating-event topic.

Offline the topic is a Parquet log with the columns a Kafka source delivers
(partition, offset, timestamp, value, topic). With Spark's Kafka connector on
the class path the same jobs can read and write a real topic through
:func:`kafka_source` and :func:`publish_kafka`; that path needs a broker and is
not exercised by the test suite.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelflow.schemas import TOPIC_LOG

DEFAULT_TOPIC = "rating-events"


def log_messages(events: DataFrame, topic: str = DEFAULT_TOPIC, partitions: int = 1, seq_col: str = "seq") -> DataFrame:
    """Encoded events (``value``) as messages of a topic log, in ``seq`` order.

    Messages are unkeyed. With one partition the offset is ``seq``; with
    several, event ``seq`` goes to partition ``seq mod partitions`` at offset
    ``seq div partitions``, so each partition keeps publication order.
    """
    return events.select(
        F.pmod(F.col(seq_col), F.lit(partitions)).cast("int").alias("partition"),
        F.floor(F.col(seq_col) / partitions).cast("bigint").alias("offset"),
        F.current_timestamp().alias("timestamp"),
        F.col("value").cast("binary").alias("value"),
        F.lit(topic).alias("topic"))


def publish_log(events: DataFrame, folder: str, topic: str = DEFAULT_TOPIC, partitions: int = 1,
                seq_col: str = "seq", mode: str = "append") -> DataFrame:
    """Append encoded events to a Parquet topic log and return the written messages."""
    msgs = log_messages(events, topic, partitions, seq_col)
    msgs.write.mode(mode).parquet(folder)
    return msgs


def read_log(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(TOPIC_LOG).parquet(folder)


def kafka_source(spark: SparkSession, servers: str, topic: str, streaming: bool = True) -> DataFrame:
    """Read the topic from the earliest offset when no checkpoint exists."""
    reader = spark.readStream if streaming else spark.read
    return (reader.format("kafka").option("kafka.bootstrap.servers", servers)
            .option("subscribe", topic).option("startingOffsets", "earliest").load()
            .select("partition", "offset", "timestamp", "value", "topic"))


def publish_kafka(events: DataFrame, servers: str, topic: str) -> None:
    """Publish encoded events as unkeyed messages."""
    (events.select(F.col("value").cast("binary").alias("value"))
     .write.format("kafka").option("kafka.bootstrap.servers", servers).option("topic", topic).save())
