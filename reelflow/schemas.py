"""Declared schemas of every input and output record, so nothing is inferred."""

from pyspark.sql import types as T

RATINGS_CSV = T.StructType([
    T.StructField("userId", T.IntegerType()),
    T.StructField("movieId", T.IntegerType()),
    T.StructField("rating", T.DoubleType()),
    T.StructField("timestamp", T.LongType()),
])

# The ratings table carries the file line number in front of the CSV columns.
RATINGS = T.StructType([T.StructField("line_no", T.LongType())] + RATINGS_CSV.fields)

# Catalogue columns are all read as text: ids may be dates, junk or padded.
CATALOGUE_COLUMNS = ["line_no", "id", "imdb_id", "title", "original_title", "original_language",
                     "release_date", "genres", "overview", "popularity", "vote_count"]

EVENT_FIELDS = ["userId", "movieId", "rating", "timestamp", "title"]
EVENT = T.StructType([
    T.StructField("userId", T.IntegerType()),
    T.StructField("movieId", T.IntegerType()),
    T.StructField("rating", T.DoubleType()),
    T.StructField("timestamp", T.LongType()),
    T.StructField("title", T.StringType()),
])

BATCH_ROWS = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_in_file", T.IntegerType()),
] + EVENT.fields)

TOPIC_LOG = T.StructType([
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
])

SCORE_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("task", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

METRICS = T.StructType([
    T.StructField("set_no", T.IntegerType()),
    T.StructField("total_rows", T.LongType()),
    T.StructField("task", T.StringType()),
    T.StructField("metric", T.StringType()),
    T.StructField("value", T.DoubleType()),
])
