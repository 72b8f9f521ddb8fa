"""Ingestion jobs: validate ratings, clean catalogue ids, enrich, encode and publish.

Every job reads whole tables; numbering in file order runs through the
bucketed numbering of :mod:`reelflow.operators.sequence`, never through a
single-task window.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelflow.functions import json_values as J
from reelflow.operators import enrich as E
from reelflow.operators import messages as M
from reelflow.operators import requests as R
from reelflow.operators.batching import cut_batches
from reelflow.operators.sequence import number_rows
from reelflow.schemas import EVENT_FIELDS
from reelflow.session import parallelism, run_dir
from reelflow.sources import topic as topic_io
from reelflow.sources.quarantine import write_rejects
from reelflow.sources.tables import read_table

log = logging.getLogger(__name__)


def _ratings(spark, data_dir):
    return read_table(spark, data_dir, "ratings")


def _movies(spark, data_dir):
    return read_table(spark, data_dir, "movie_catalogue")


def arrival_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gap-free 0-based arrival number of every ratings row, in line_no order."""
    ratings = _ratings(spark, data_dir).select("line_no")
    return number_rows(ratings, ["line_no"], "line_no", "seq", parallelism=parallelism(spark))


def count_batches(spark: SparkSession, data_dir: str, size: int = 1000) -> DataFrame:
    """Cut ratings, in file order, into consecutive batches of ``size`` rows."""
    numbered = arrival_sequence(spark, data_dir)
    return cut_batches(numbered, "seq", size).select("line_no", "batch_no", "line_in_batch")


def validate_ratings(ratings: DataFrame) -> DataFrame:
    """Every ratings row with reject_reason: null, or 'missing <first null field>'."""
    return ratings.select("line_no", "userId", "movieId", "rating", "timestamp",
                          E.missing_reason().alias("reject_reason"))


def read_ratings(spark: SparkSession, ratings: DataFrame, quarantine: str | None = None) -> DataFrame:
    """Validate loaded ratings and write the rejected rows to ``quarantine``."""
    checked = validate_ratings(ratings)
    if quarantine:
        write_rejects(checked.where(F.col("reject_reason").isNotNull()), quarantine)
    return checked


def clean_catalogue_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue ids read leniently as numbers; non-numbers become null."""
    movies = _movies(spark, data_dir).select("line_no", "id")
    return E.clean_ids(movies).select("line_no", "id", "id_value")


def enrich_ratings_with_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every ratings row left-joined to the catalogue rows matching its movieId."""
    joined = E.enrich(_ratings(spark, data_dir), _movies(spark, data_dir))
    return joined.select("line_no", "movieId", "catalogue_line_no", "title")


def typed_event_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Joined rating rows that cannot become typed events, with the failing field."""
    joined = E.enrich(_ratings(spark, data_dir), _movies(spark, data_dir))
    return (joined.withColumn("reason", E.missing_reason())
            .where(F.col("reason").isNotNull())
            .select("line_no", "catalogue_line_no", "reason"))


def enrichment_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row of match statistics between valid ratings and the catalogue."""
    valid, _ = E.split_valid(_ratings(spark, data_dir))
    cat = E.matchable_catalogue(_movies(spark, data_dir))
    # Matches per movie id first, so the per-rating join stays one row per rating.
    per_movie = cat.groupBy("movie_key").agg(
        F.count(F.lit(1)).alias("n_match"),
        F.sum(F.col("cat_title").isNull().cast("int")).alias("n_null_title"))
    if E.fits_in(per_movie, E.BROADCAST_MAX_ROWS):
        per_movie = F.broadcast(per_movie)
    rated = valid.join(per_movie, valid["movieId"] == per_movie["movie_key"], "left")
    n_match = F.coalesce(F.col("n_match"), F.lit(0))
    return rated.agg(
        F.count(F.lit(1)).alias("n_ratings"),
        F.sum(F.greatest(n_match, F.lit(1))).alias("n_events"),
        F.sum((n_match == 0).cast("int")).alias("n_unmatched"),
        F.sum(F.when(n_match == 0, 1).otherwise(F.col("n_null_title"))).alias("n_unknown_title"),
        F.sum((n_match >= 2).cast("int")).alias("n_multi_match"),
    ).select(*[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
               for c in ["n_ratings", "n_events", "n_unmatched", "n_unknown_title", "n_multi_match"]]
             ).withColumn("n_extra_events", F.col("n_events") - F.col("n_ratings"))


def rating_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rating events of the valid ratings, numbered ``seq`` in file order."""
    return E.to_events(_ratings(spark, data_dir), _movies(spark, data_dir), parallelism(spark))


def publish_events(spark: SparkSession, ratings: DataFrame, movies: DataFrame, topic_folder: str,
                   quarantine: str, partitions: int = 1) -> tuple[DataFrame, dict]:
    """Enrich, reject, encode and publish; returns (cached events, counts read/rejected/published)."""
    valid, rejected = E.split_valid(ratings)
    write_rejects(rejected, quarantine)
    events = E.to_events(ratings, movies, parallelism(spark)).persist()
    topic_io.publish_log(M.encode(events), topic_folder, partitions=partitions)
    counts = ratings.agg(F.count(F.lit(1)).alias("read"),
                         F.sum(E.missing_reason().isNotNull().cast("int")).alias("rejected")).first()
    published = topic_io.read_log(spark, topic_folder).count()
    report = {"read": counts["read"], "rejected": counts["rejected"] or 0, "published": published}
    log.info("ratings read %(read)d, rejected %(rejected)d, events published %(published)d", report)
    return events, report


def publish_rating_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich ratings and publish them as JSON events on a topic log; returns the events."""
    out = run_dir(spark, "publish_rating_events")
    events, _ = publish_events(spark, _ratings(spark, data_dir), _movies(spark, data_dir),
                               f"{out}/topic", f"{out}/rejected_ratings")
    events.select("seq", *EVENT_FIELDS).write.parquet(f"{out}/events")
    events.unpersist()
    return spark.read.parquet(f"{out}/events")


def encode_events_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each enriched event as the UTF-8 JSON value of a topic message."""
    return M.encode(rating_events(spark, data_dir)).select("seq", "value")


def event_json_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode events as JSON messages and decode them again by key name."""
    encoded = M.encode(rating_events(spark, data_dir)).select("seq", "value")
    v = J.parse(J.utf8_text(F.col("value")))
    return encoded.select("seq", *J.event_fields(v))


def intake_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts in, kept, rejected and out of every intake step."""
    ratings = _ratings(spark, data_dir)
    cov = enrichment_coverage(spark, data_dir).select("n_events")
    r = (ratings.agg(F.count(F.lit(1)).alias("n_in"),
                     F.sum(E.missing_reason().isNull().cast("int")).alias("n_kept"))
         .crossJoin(cov)
         .select(F.lit("ratings").alias("stage"), "n_in", "n_kept", F.col("n_events").alias("n_out")))
    msgs = M.classify(M.distinct_messages(read_table(spark, data_dir, "rating_messages")))
    m = msgs.agg(F.count(F.lit(1)).alias("n_in"), F.sum(F.col("kept").cast("int")).alias("n_kept")) \
        .select(F.lit("messages").alias("stage"), "n_in", "n_kept", F.col("n_kept").alias("n_out"))
    reqs = R.classify_bodies(read_table(spark, data_dir, "score_requests"))
    b = reqs.agg(F.count(F.lit(1)).alias("n_in"),
                 F.sum((F.col("kind") != "invalid").cast("int")).alias("n_kept")) \
        .select(F.lit("request_bodies").alias("stage"), "n_in", "n_kept", F.col("n_kept").alias("n_out"))
    elems = R.parse_requests(read_table(spark, data_dir, "score_requests")).where(F.col("pos").isNotNull())
    e = elems.agg(F.count(F.lit(1)).alias("n_in"), F.sum(F.col("valid").cast("int")).alias("n_kept")) \
        .select(F.lit("request_elements").alias("stage"), "n_in", "n_kept", F.col("n_kept").alias("n_out"))
    out = r.unionByName(m).unionByName(b).unionByName(e)
    return out.select("stage",
                      F.coalesce(F.col("n_in"), F.lit(0)).cast("bigint").alias("n_in"),
                      F.coalesce(F.col("n_kept"), F.lit(0)).cast("bigint").alias("n_kept"),
                      (F.coalesce(F.col("n_in"), F.lit(0)) - F.coalesce(F.col("n_kept"), F.lit(0)))
                      .cast("bigint").alias("n_rejected"),
                      F.coalesce(F.col("n_out"), F.lit(0)).cast("bigint").alias("n_out"))


# Expected results as SQL (DuckDB dialect, tables registered as views by name) stating
# what several of the jobs above return; the tests compare the jobs with it.

_NUMERIC_ID = r"""CASE WHEN regexp_matches(regexp_replace(id, '^\s+|\s+$', '', 'g'),
                       '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$')
           AND TRY_CAST(regexp_replace(id, '^\s+|\s+$', '', 'g') AS DECIMAL(28, 9))
             = TRY_CAST(regexp_replace(id, '^\s+|\s+$', '', 'g') AS DECIMAL(38, 18))
          THEN TRY_CAST(regexp_replace(id, '^\s+|\s+$', '', 'g') AS DECIMAL(28, 9)) END"""

ARRIVAL_SEQUENCE_SQL = """
SELECT line_no, CAST(ROW_NUMBER() OVER (ORDER BY line_no) - 1 AS BIGINT) AS seq FROM ratings
"""

COUNT_BATCHES_SQL = """
SELECT line_no, CAST(k // 1000 + 1 AS INTEGER) AS batch_no, CAST(k % 1000 + 1 AS INTEGER) AS line_in_batch
FROM (SELECT line_no, ROW_NUMBER() OVER (ORDER BY line_no) - 1 AS k FROM ratings)
"""

CLEAN_CATALOGUE_IDS_SQL = f"""
SELECT line_no, id, {_NUMERIC_ID} AS id_value FROM movie_catalogue
"""

_MATCHED = f"""
WITH cat AS (SELECT line_no AS catalogue_line_no, title AS cat_title, {_NUMERIC_ID} AS id_value
             FROM movie_catalogue),
joined AS (SELECT r.*, c.catalogue_line_no, c.cat_title
           FROM ratings r LEFT JOIN cat c ON c.id_value = r.movieId)
"""

ENRICH_RATINGS_WITH_TITLES_SQL = _MATCHED + """
SELECT line_no, movieId, catalogue_line_no, COALESCE(cat_title, 'Unknown') AS title FROM joined
"""

TYPED_EVENT_REJECTS_SQL = _MATCHED + """
SELECT line_no, catalogue_line_no,
       CASE WHEN userId IS NULL THEN 'missing userId' WHEN movieId IS NULL THEN 'missing movieId'
            WHEN rating IS NULL THEN 'missing rating' ELSE 'missing timestamp' END AS reason
FROM joined
WHERE userId IS NULL OR movieId IS NULL OR rating IS NULL OR timestamp IS NULL
"""

ENRICHMENT_COVERAGE_SQL = _MATCHED + """
, valid AS (SELECT * FROM joined
            WHERE userId IS NOT NULL AND movieId IS NOT NULL AND rating IS NOT NULL AND timestamp IS NOT NULL),
per_rating AS (SELECT line_no, COUNT(catalogue_line_no) AS n_match,
                      SUM(CASE WHEN catalogue_line_no IS NULL OR cat_title IS NULL THEN 1 ELSE 0 END) AS n_unknown
               FROM valid GROUP BY line_no)
SELECT CAST(COUNT(*) AS BIGINT) AS n_ratings,
       CAST(SUM(GREATEST(n_match, 1)) AS BIGINT) AS n_events,
       CAST(SUM(CASE WHEN n_match = 0 THEN 1 ELSE 0 END) AS BIGINT) AS n_unmatched,
       CAST(SUM(n_unknown) AS BIGINT) AS n_unknown_title,
       CAST(SUM(CASE WHEN n_match >= 2 THEN 1 ELSE 0 END) AS BIGINT) AS n_multi_match,
       CAST(SUM(GREATEST(n_match, 1)) - COUNT(*) AS BIGINT) AS n_extra_events
FROM per_rating
"""

RATING_EVENTS_SQL = _MATCHED + """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY line_no, catalogue_line_no NULLS FIRST) - 1 AS BIGINT) AS seq,
       userId, movieId, rating, timestamp, COALESCE(cat_title, 'Unknown') AS title
FROM joined
WHERE userId IS NOT NULL AND movieId IS NOT NULL AND rating IS NOT NULL AND timestamp IS NOT NULL
"""

PUBLISH_RATING_EVENTS_SQL = RATING_EVENTS_SQL
EVENT_JSON_ROUND_TRIP_SQL = RATING_EVENTS_SQL

INTAKE_RECONCILIATION_SQL = """
WITH cat AS (SELECT """ + _NUMERIC_ID + """ AS id_value FROM movie_catalogue),
per_movie AS (SELECT id_value, COUNT(*) AS n FROM cat WHERE id_value IS NOT NULL GROUP BY id_value),
r AS (SELECT r.*, COALESCE(p.n, 0) AS n_match FROM ratings r LEFT JOIN per_movie p ON p.id_value = r.movieId),
m AS (SELECT partition, "offset", any_value(value) AS value FROM rating_messages GROUP BY partition, "offset"),
mt AS (SELECT TRY(decode(value)) AS t FROM m),
b AS (SELECT task, body, CASE WHEN json_valid(body) THEN json_type(body) END AS k FROM score_requests),
el AS (SELECT task, body AS e FROM b WHERE k = 'OBJECT'
       UNION ALL
       SELECT task, CAST(json_extract(body, '$[' || CAST(i AS VARCHAR) || ']') AS VARCHAR)
       FROM (SELECT task, body, unnest(range(CAST(json_array_length(body) AS BIGINT))) AS i FROM b WHERE k = 'ARRAY')),
ev AS (SELECT json_type(e) = 'OBJECT'
          AND COALESCE(json_type(e, '$.userId') IN ('BIGINT', 'UBIGINT')
                       AND TRY_CAST(json_extract_string(e, '$.userId') AS INTEGER) IS NOT NULL, false)
          AND COALESCE(json_type(e, '$.movieId') IN ('BIGINT', 'UBIGINT')
                       AND TRY_CAST(json_extract_string(e, '$.movieId') AS INTEGER) IS NOT NULL, false)
          AND (task <> 'segment' OR COALESCE(json_type(e, '$.rating') IN ('BIGINT', 'UBIGINT', 'DOUBLE'), false)) AS ok
       FROM el),
stages AS (
  SELECT 'ratings' AS stage, COUNT(*) AS n_in,
         SUM(CASE WHEN userId IS NOT NULL AND movieId IS NOT NULL AND rating IS NOT NULL AND timestamp IS NOT NULL
                  THEN 1 ELSE 0 END) AS n_kept,
         SUM(CASE WHEN userId IS NOT NULL AND movieId IS NOT NULL AND rating IS NOT NULL AND timestamp IS NOT NULL
                  THEN GREATEST(n_match, 1) ELSE 0 END) AS n_out
  FROM r
  UNION ALL
  SELECT 'messages', COUNT(*), SUM(CASE WHEN t IS NOT NULL AND json_valid(t) AND json_type(t) = 'OBJECT' THEN 1 ELSE 0 END), NULL
  FROM mt
  UNION ALL
  SELECT 'request_bodies', COUNT(*), SUM(CASE WHEN k IN ('OBJECT', 'ARRAY') THEN 1 ELSE 0 END), NULL FROM b
  UNION ALL
  SELECT 'request_elements', COUNT(*), SUM(CASE WHEN ok THEN 1 ELSE 0 END), NULL FROM ev)
SELECT stage, CAST(n_in AS BIGINT) AS n_in, CAST(COALESCE(n_kept, 0) AS BIGINT) AS n_kept,
       CAST(n_in - COALESCE(n_kept, 0) AS BIGINT) AS n_rejected,
       CAST(COALESCE(n_out, n_kept, 0) AS BIGINT) AS n_out
FROM stages
"""

VALIDATED_RATINGS_SQL = """
SELECT line_no, userId, movieId, rating, timestamp,
       CASE WHEN userId IS NULL THEN 'missing userId' WHEN movieId IS NULL THEN 'missing movieId'
            WHEN rating IS NULL THEN 'missing rating' WHEN timestamp IS NULL THEN 'missing timestamp' END
         AS reject_reason
FROM ratings
"""

CATALOGUE_TITLES_SQL = """
SELECT line_no, id, title FROM movie_catalogue
"""
