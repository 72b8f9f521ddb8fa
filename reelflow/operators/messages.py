"""Topic messages: de-duplication, object filter, typed decoding, encoding.

A message is identified by (partition, offset); exported logs can hold the
same message twice, so copies count once. A message is kept when its value
is UTF-8 text holding exactly one JSON object ('{}' included); everything else
is rejected with a reason instead of ending the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelflow.functions import json_values as J
from reelflow.schemas import EVENT_FIELDS

NOT_JSON = "not_json"
NOT_OBJECT = "not_object"


def distinct_messages(log: DataFrame) -> DataFrame:
    """One row per (partition, offset)."""
    return log.dropDuplicates(["partition", "offset"])


def classify(messages: DataFrame) -> DataFrame:
    """Add value_text, the parsed ``__json`` VARIANT, kept and reason."""
    text = J.utf8_text(F.col("value"))
    return (J.accepting_repeated_keys(messages)
            .withColumn("value_text", text)
            .withColumn("__json", J.parse(F.col("value_text")))
            .withColumn("__kind", J.kind_of(F.col("__json"), F.col("value_text")))
            .withColumn("kept", F.coalesce(F.col("__kind") == "object", F.lit(False)))
            .withColumn("reason", F.when(F.col("__kind").isNull(), F.lit(NOT_JSON))
                        .when(F.col("__kind") != "object", F.lit(NOT_OBJECT)))
            .drop("__kind"))


def decode(classified: DataFrame) -> DataFrame:
    """Typed event fields of the kept messages, matched by exact key name."""
    kept = classified.where(F.col("kept"))
    return kept.select("partition", "offset", *J.event_fields(F.col("__json")))


def conformed_columns(classified: DataFrame) -> DataFrame:
    """Columns fixed by the first kept object with at least one key, in text key order.

    Returns (ordinal, column). Empty objects before it are skipped; later
    objects cannot change the list.
    """
    keyed = (classified.where(F.col("kept"))
             .select("partition", "offset", F.json_object_keys("value_text").alias("keys"))
             .where(F.size("keys") > 0))
    first = keyed.agg(F.min_by("keys", F.struct("partition", "offset")).alias("keys"))
    return (first.select(F.posexplode("keys").alias("pos", "column"))
            .select((F.col("pos") + 1).cast("int").alias("ordinal"), "column"))


def encode(events: DataFrame) -> DataFrame:
    """UTF-8 JSON object per event with every key present (nulls written as null)."""
    payload = F.to_json(F.struct(*[F.col(c) for c in EVENT_FIELDS]), {"ignoreNullFields": "false"})
    return events.withColumn("value", F.encode(payload, "UTF-8"))
