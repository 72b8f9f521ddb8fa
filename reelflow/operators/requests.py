"""Scoring requests: body classification, flattening and per-element validation.

A body is one JSON object or an array of them; a lone object counts as an
array of one. A bad body rejects the request; a bad element rejects only that
element, and the rest are still scored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelflow.functions import json_values as J

TASKS = ("like", "rating", "segment")
BAD_BODY = "invalid_body"


def classify_bodies(requests: DataFrame) -> DataFrame:
    """Add ``__json``, kind ('object', 'array' or 'invalid') and n_elements."""
    v = J.parse(F.col("body"))
    d = J.accepting_repeated_keys(requests).withColumn("__json", v).withColumn("__k", J.kind_of(F.col("__json"), F.col("body")))
    kind = F.when(F.col("__k").isin("object", "array"), F.col("__k")).otherwise(F.lit("invalid"))
    n = (F.when(F.col("__k") == "object", F.lit(1))
         .when(F.col("__k") == "array",
               F.size(F.try_variant_get(F.col("__json"), "$", "array<variant>")))
         .otherwise(F.lit(0)))
    return d.withColumn("kind", kind).withColumn("n_elements", n.cast("int")).drop("__k")


def _element_reason(is_object: Column, user: Column, movie: Column, rating: Column, task: Column) -> Column:
    return (F.when(~is_object, F.lit("element is not an object"))
            .when(user.isNull(), F.lit("userId is not a 32-bit integer"))
            .when(movie.isNull(), F.lit("movieId is not a 32-bit integer"))
            .when((task == "segment") & rating.isNull(), F.lit("rating is not a number")))


def parse_requests(requests: DataFrame) -> DataFrame:
    """One row per element of a good body, or one row (pos null) per bad body.

    Columns: request_id, task, pos, valid, userId, movieId, rating, reason.
    ``rating`` is only read for task 'segment'.
    """
    classified = classify_bodies(requests)
    bad = (classified.where(F.col("kind") == "invalid")
           .select("request_id", "task", F.lit(None).cast("int").alias("pos"),
                   F.lit(False).alias("valid"), F.lit(None).cast("int").alias("userId"),
                   F.lit(None).cast("int").alias("movieId"), F.lit(None).cast("double").alias("rating"),
                   F.lit(BAD_BODY).alias("reason")))
    elements = F.when(F.col("kind") == "object", F.array(F.col("__json"))).otherwise(
        F.try_variant_get(F.col("__json"), "$", "array<variant>"))
    exploded = (classified.where(F.col("kind") != "invalid")
                .select("request_id", "task", F.posexplode(elements).alias("pos", "__e"))
                .select("request_id", "task", "pos", J.is_object(F.col("__e")).alias("__obj"),
                        J.int32_field(F.col("__e"), "userId").alias("__u"),
                        J.int32_field(F.col("__e"), "movieId").alias("__m"),
                        F.when(F.col("task") == "segment", J.number_field(F.col("__e"), "rating")).alias("__r")))
    reason = _element_reason(F.col("__obj"), F.col("__u"), F.col("__m"), F.col("__r"), F.col("task"))
    good = (exploded.withColumn("reason", reason)
            .select("request_id", "task", F.col("pos").cast("int").alias("pos"), F.col("reason").isNull().alias("valid"),
                    F.when(F.col("reason").isNull(), F.col("__u")).alias("userId"),
                    F.when(F.col("reason").isNull(), F.col("__m")).alias("movieId"),
                    F.when(F.col("reason").isNull(), F.col("__r")).alias("rating"),
                    "reason"))
    return good.unionByName(bad)
