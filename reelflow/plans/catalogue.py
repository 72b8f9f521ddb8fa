"""Catalogue and ratings read from their CSV files with declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelflow.operators.enrich import movie_titles
from reelflow.plans.ingest import read_ratings
from reelflow.sources import csv_files


def read_movie_catalogue_csv(spark: SparkSession, path: str) -> DataFrame:
    """line_no, id and title of a catalogue CSV, every value as exact text."""
    return movie_titles(csv_files.read_movies_csv(spark, path))


def read_ratings_csv_file(spark: SparkSession, path: str, quarantine: str | None = None) -> DataFrame:
    """Ratings CSV read with the declared schema; every row marked valid or rejected with a reason."""
    return read_ratings(spark, csv_files.read_ratings_csv(spark, path), quarantine)


def catalogue_as_text(movies: DataFrame) -> DataFrame:
    """All catalogue columns as text, the form a catalogue CSV holds."""
    return movies.select(*[F.col(c).cast("string").alias(c) for c in movies.columns])
