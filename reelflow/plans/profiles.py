"""Rating profiles of users, the inputs of user segmentation, and of movies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelflow.operators.batching import like_flag, usable
from reelflow.operators.enrich import UNKNOWN_TITLE, matchable_catalogue
from reelflow.sources.tables import read_table


def rating_profiles(ratings: DataFrame) -> DataFrame:
    """n_ratings, avg_rating, rating_std (population) and like_share per user.

    A plain grouped aggregate: partial aggregation runs before the shuffle, so
    a very active user costs one small partial row per task, not a hot group.
    """
    return (ratings.where(usable())
            .groupBy("userId")
            .agg(F.count(F.lit(1)).alias("n_ratings"),
                 F.avg("rating").alias("avg_rating"),
                 F.stddev_pop("rating").alias("rating_std"),
                 F.avg(like_flag(F.col("rating"))).alias("like_share")))


def user_rating_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return rating_profiles(read_table(spark, data_dir, "ratings"))


# Expected results as SQL (DuckDB dialect) for user_rating_profiles.
USER_RATING_PROFILES_SQL = """
SELECT userId, CAST(COUNT(*) AS BIGINT) AS n_ratings, AVG(rating) AS avg_rating,
       stddev_pop(rating) AS rating_std, AVG(CASE WHEN rating >= 4.0 THEN 1.0 ELSE 0.0 END) AS like_share
FROM ratings WHERE userId IS NOT NULL AND movieId IS NOT NULL AND rating IS NOT NULL
GROUP BY userId
"""


def movie_rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raters, mean rating and share of likes of every rated movie, with its title.

    Ratings are summed up before they meet the catalogue, so that an id listed
    twice changes no count. The title is the first one that the catalogue has
    for the id, or 'Unknown'.
    """
    rated = (read_table(spark, data_dir, "ratings").where(usable()).groupBy("movieId")
             .agg(F.count(F.lit(1)).alias("n_ratings"), F.count_distinct("userId").alias("n_users"),
                  F.avg("rating").alias("avg_rating"), F.avg(like_flag(F.col("rating"))).alias("like_share")))
    titles = (matchable_catalogue(read_table(spark, data_dir, "movie_catalogue")).where("cat_title IS NOT NULL")
              .groupBy("movie_key").agg(F.min_by("cat_title", "catalogue_line_no").alias("title")))
    return (rated.join(titles, rated["movieId"] == titles["movie_key"], "left")
            .select("movieId", F.coalesce("title", F.lit(UNKNOWN_TITLE)).alias("title"), "n_ratings", "n_users", "avg_rating", "like_share"))


# Expected results as SQL (DuckDB dialect) for movie_rating_summary.
MOVIE_RATING_SUMMARY_SQL = r"""
WITH ids AS (SELECT line_no, title, regexp_replace(id, '^\s+|\s+$', '', 'g') AS id FROM movie_catalogue WHERE title IS NOT NULL),
titles AS (SELECT TRY_CAST(id AS DOUBLE) AS movie, arg_min(title, line_no) AS title FROM ids
           WHERE regexp_full_match(id, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') GROUP BY 1),
rated AS (SELECT movieId, COUNT(*) AS n_ratings, COUNT(DISTINCT userId) AS n_users, AVG(rating) AS avg_rating,
                 AVG(CASE WHEN rating >= 4.0 THEN 1.0 ELSE 0.0 END) AS like_share
          FROM ratings WHERE userId IS NOT NULL AND movieId IS NOT NULL AND rating IS NOT NULL GROUP BY movieId)
SELECT movieId, COALESCE(title, 'Unknown') AS title, n_ratings, n_users, avg_rating, like_share
FROM rated LEFT JOIN titles ON movieId = movie
"""
