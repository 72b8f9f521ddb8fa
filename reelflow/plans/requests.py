"""Request-log jobs: body classification and parsing into typed request records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelflow.operators import requests as R
from reelflow.session import run_dir
from reelflow.sources.quarantine import write_rejects
from reelflow.sources.tables import read_table


def flatten_request_bodies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kind of every request body ('object', 'array', 'invalid') and its element count."""
    reqs = R.classify_bodies(read_table(spark, data_dir, "score_requests"))
    return reqs.select("request_id", "kind", "n_elements")


def parse_score_requests(spark: SparkSession, data_dir: str, quarantine: str | None = None) -> DataFrame:
    """Typed request records; invalid bodies and elements also go to a quarantine table."""
    parsed = R.parse_requests(read_table(spark, data_dir, "score_requests"))
    quarantine = quarantine or f"{run_dir(spark, 'parse_score_requests')}/rejected_requests"
    write_rejects(parsed.where(~F.col("valid")), quarantine)
    return parsed


# Expected results as SQL (DuckDB dialect) for the request jobs; tests compare with it.

FLATTEN_REQUEST_BODIES_SQL = """
SELECT request_id,
       CASE WHEN k = 'OBJECT' THEN 'object' WHEN k = 'ARRAY' THEN 'array' ELSE 'invalid' END AS kind,
       CAST(CASE WHEN k = 'OBJECT' THEN 1 WHEN k = 'ARRAY' THEN json_array_length(body) ELSE 0 END AS INTEGER)
         AS n_elements
FROM (SELECT *, CASE WHEN json_valid(body) THEN json_type(body) END AS k FROM score_requests)
"""

_ELEMENTS = """
WITH b AS (SELECT request_id, task, body, CASE WHEN json_valid(body) THEN json_type(body) END AS k
           FROM score_requests),
el AS (SELECT request_id, task, 0 AS pos, body AS e FROM b WHERE k = 'OBJECT'
       UNION ALL
       SELECT request_id, task, i AS pos, CAST(json_extract(body, '$[' || CAST(i AS VARCHAR) || ']') AS VARCHAR) AS e
       FROM (SELECT request_id, task, body, unnest(range(CAST(json_array_length(body) AS BIGINT))) AS i
             FROM b WHERE k = 'ARRAY')),
chk AS (SELECT *,
          CASE WHEN json_type(e) <> 'OBJECT' THEN 'element is not an object'
               WHEN NOT COALESCE(json_type(e, '$.userId') IN ('BIGINT', 'UBIGINT')
                                 AND TRY_CAST(json_extract_string(e, '$.userId') AS INTEGER) IS NOT NULL, false)
                 THEN 'userId is not a 32-bit integer'
               WHEN NOT COALESCE(json_type(e, '$.movieId') IN ('BIGINT', 'UBIGINT')
                                 AND TRY_CAST(json_extract_string(e, '$.movieId') AS INTEGER) IS NOT NULL, false)
                 THEN 'movieId is not a 32-bit integer'
               WHEN task = 'segment' AND NOT COALESCE(json_type(e, '$.rating') IN ('BIGINT', 'UBIGINT', 'DOUBLE'), false)
                 THEN 'rating is not a number' END AS reason
        FROM el)
"""

PARSE_SCORE_REQUESTS_SQL = _ELEMENTS + """
SELECT request_id, task, CAST(pos AS INTEGER) AS pos, reason IS NULL AS valid,
       CASE WHEN reason IS NULL THEN CAST(json_extract_string(e, '$.userId') AS INTEGER) END AS userId,
       CASE WHEN reason IS NULL THEN CAST(json_extract_string(e, '$.movieId') AS INTEGER) END AS movieId,
       CASE WHEN reason IS NULL AND task = 'segment' THEN CAST(json_extract_string(e, '$.rating') AS DOUBLE) END AS rating,
       reason
FROM chk
UNION ALL
SELECT request_id, task, NULL, false, NULL, NULL, NULL, 'invalid_body'
FROM b WHERE k IS NULL OR k NOT IN ('OBJECT', 'ARRAY')
"""

VALID_REQUESTS_SQL = _ELEMENTS + """
, valid AS (SELECT request_id, task, CAST(pos AS INTEGER) AS pos,
                   CAST(json_extract_string(e, '$.userId') AS INTEGER) AS userId,
                   CAST(json_extract_string(e, '$.movieId') AS INTEGER) AS movieId,
                   CASE WHEN task = 'segment' THEN CAST(json_extract_string(e, '$.rating') AS DOUBLE) END AS rating
            FROM chk WHERE reason IS NULL)
"""
