"""reelflow: rating ingestion, batching, per-prefix model training and scoring on Spark.

The package turns a ratings file and a movie catalogue into typed JSON rating
events, cuts the event stream into fixed-size batches, trains a like classifier,
a rating regressor and a k-means segmenter on every growing prefix of batches,
and scores tables, request logs and streams with the saved models.

Layout:
  sources/    table, CSV, topic-log and model-store readers and writers
  functions/  column expressions (lenient ids, JSON typing, hash split, rounding)
  operators/  DataFrame -> DataFrame building blocks (numbering, enrichment, ...)
  plans/      whole jobs over the tables of a data folder, one per named query
  streaming/  Structured Streaming versions of the jobs
"""

__version__ = "0.1.0"
