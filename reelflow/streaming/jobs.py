"""Streaming jobs over the tables of a data folder.

Sources are the Parquet tables read as file streams (a topic log stands in
for the broker; :func:`reelflow.sources.topic.kafka_source` gives the same
columns from a real topic). Every job runs with ``trigger(availableNow=True)``:
it consumes what is available, in micro-batches, and stops by itself; its
checkpoint lets a later run continue where this one stopped.
"""

from __future__ import annotations

import time

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelflow.functions.batch_names import batch_file_name
from reelflow.operators import batching as B
from reelflow.operators import enrich as E
from reelflow.operators import messages as M
from reelflow.operators import requests as R
from reelflow.operators import scoring as S
from reelflow.operators.sequence import number_rows, two_level_running_total
from reelflow.plans import models as MS
from reelflow.plans import training as TR
from reelflow.plans.scoring import newest_models, score_all_tasks
from reelflow.schemas import EVENT_FIELDS
from reelflow.session import parallelism, run_dir
from reelflow.sources import csv_files, model_store
from reelflow.sources import topic as topic_io
from reelflow.sources.tables import read_table, stream_table
from reelflow.streaming.sinks import drain, read_micro_batches, read_micro_batches_with_id, record_rows, rows_before, write_micro_batch

DEFAULT_PREFIX = "rating_batch"


def _start(stream: DataFrame, handler, checkpoint: str):
    return (stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


# ---------------------------------------------------------------- topic messages

def message_stream(spark: SparkSession, source: DataFrame) -> DataFrame:
    """Distinct (partition, offset) messages of a topic stream, classified.

    The de-duplication is Spark's stateful ``dropDuplicates``: a copy of a
    message arriving in a later micro-batch, or after a restart, is dropped.
    """
    return M.classify(source.dropDuplicates(["partition", "offset"]))


DECODED_SCHEMA = ("partition int, offset bigint, userId int, movieId int, rating double, "
                  "timestamp bigint, title string")
REJECT_SCHEMA = "partition int, offset bigint, reason string, value_text string"


def decode_stream(spark: SparkSession, source: DataFrame, out: str) -> None:
    """Decode kept messages to ``out/decoded`` and quarantine the rest in ``out/rejects``."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        write_micro_batch(M.decode(batch), f"{out}/decoded", batch_id)
        write_micro_batch(batch.where(~F.col("kept")).select("partition", "offset", "reason", "value_text"),
                          f"{out}/rejects", batch_id)
        batch.unpersist()
    drain(_start(message_stream(spark, source), handle, f"{out}/checkpoint"))


def stream_decode_messages(spark: SparkSession, data_dir: str, out: str | None = None,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    out = out or run_dir(spark, "stream_decode_messages")
    decode_stream(spark, stream_table(spark, data_dir, "rating_messages", max_files_per_trigger), out)
    return read_micro_batches(spark, f"{out}/decoded", DECODED_SCHEMA)


def stream_message_rejects(spark: SparkSession, data_dir: str, out: str | None = None,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    out = out or run_dir(spark, "stream_message_rejects")
    decode_stream(spark, stream_table(spark, data_dir, "rating_messages", max_files_per_trigger), out)
    return read_micro_batches(spark, f"{out}/rejects", REJECT_SCHEMA)


LEDGER_SCHEMA = ("batch_no int, n_rows bigint, first_partition int, first_offset bigint, run_start bigint, closed_upto bigint, closing int")
BATCHED_SCHEMA = f"{DECODED_SCHEMA}, batch_no int, line_in_batch int, file_name string"


def batch_ledger(spark: SparkSession, out: str) -> DataFrame:
    """One row per written batch: its rows, its first message, and the closing that wrote it last."""
    try:
        closings = spark.read.parquet(f"{out}/ledger")
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], LEDGER_SCHEMA)
    columns = [c.split()[0] for c in LEDGER_SCHEMA.split(", ")]
    return closings.groupBy("batch_no").agg(F.max_by(F.struct(*columns[1:]), "closing").alias("b")).select("batch_no", "b.*")


def close_batches(spark: SparkSession, out: str, prefix: str = DEFAULT_PREFIX, run_start: int | None = None,
                  size: int = 1000) -> DataFrame:
    """Write the batch files of all records ingested so far, numbered in (partition, offset) order.

    Runs once the input is drained, so the short last batch is written too. A
    ledger keeps what earlier closings wrote. Batches before the first new
    record keep their files; those from there on are numbered and written
    again, which gives the batches of one uninterrupted run however the
    partitions arrive. Files are named after the start of the first closing, or
    ``run_start``, in epoch seconds.
    """
    records = read_micro_batches_with_id(spark, f"{out}/decoded")
    if records is None:
        return spark.createDataFrame([], BATCHED_SCHEMA)
    ledger = batch_ledger(spark, out)
    last = ledger.agg(F.max("closed_upto").alias("upto"), F.max("run_start").alias("run_start"), F.max("closing").alias("closing")).first()
    place = F.struct("partition", "offset")
    new = records.where(F.col("batch_id") > (-1 if last.upto is None else last.upto)).agg(F.min(place).alias("first"), F.max("batch_id").alias("upto")).first()
    if new.first is not None:
        start = F.struct("first_partition", "first_offset")
        reached = ledger.where(start <= F.struct(F.lit(new.first.partition), F.lit(new.first.offset).cast("bigint"))).agg(F.max(F.struct(start.alias("start"), "batch_no")).alias("b")).first().b
        if reached is not None:
            records = records.where(place >= F.struct(F.lit(reached.start.first_partition), F.lit(reached.start.first_offset).cast("bigint")))
        closing = 0 if last.closing is None else last.closing + 1
        run_start = last.run_start or run_start or int(time.time())
        numbered = B.cut_batches(number_rows(records.drop("batch_id"), ["offset"], "offset", "record_no", group_cols=["partition"],
                                             parallelism=parallelism(spark)), "record_no", size)
        batch_no = (F.col("batch_no") + (reached.batch_no - 1 if reached else 0)).cast("int")
        numbered = numbered.withColumn("batch_no", batch_no).withColumn("file_name", batch_file_name(prefix, run_start, F.col("batch_no")))
        path = f"{out}/batched/closing={closing}"
        numbered.drop("record_no").write.mode("overwrite").parquet(path)
        written = spark.read.parquet(path)
        csv_files.write_batch_files(written, f"{out}/batches", "file_name", "line_in_batch")
        # The ledger comes last: a closing that fails before is done again as a whole.
        (written.groupBy("batch_no").agg(F.count("*").alias("n_rows"), F.min(place).alias("first"))
         .select("batch_no", "n_rows", F.col("first.partition").alias("first_partition"), F.col("first.offset").alias("first_offset"),
                 F.lit(run_start).cast("bigint").alias("run_start"), F.lit(new.upto).cast("bigint").alias("closed_upto"))
         .write.mode("overwrite").parquet(f"{out}/ledger/closing={closing}"))
        ledger = batch_ledger(spark, out)
    return (spark.read.parquet(f"{out}/batched").join(ledger.select("batch_no", "closing"), ["batch_no", "closing"])
            .select(*[c.split()[0] for c in BATCHED_SCHEMA.split(", ")]))


def ingest(spark: SparkSession, source: DataFrame, out: str, prefix: str = DEFAULT_PREFIX,
           run_start: int | None = None, size: int = 1000) -> DataFrame:
    """Consume the topic from the earliest offset (or the checkpoint), then close the batches."""
    decode_stream(spark, source, out)
    batched = close_batches(spark, out, prefix, run_start, size)
    return batched.select("partition", "offset", "batch_no", "line_in_batch", *EVENT_FIELDS)


def ingest_topic_to_batches(spark: SparkSession, data_dir: str, out: str | None = None,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the topic into numbered 1,000-record batch files; returns the batched records."""
    out = out or run_dir(spark, "ingest_topic_to_batches")
    return ingest(spark, stream_table(spark, data_dir, "rating_messages", max_files_per_trigger), out)


def drain_and_flush_tail(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Consume everything available, close the short last batch; one row per written batch."""
    out = out or run_dir(spark, "drain_and_flush_tail")
    batched = ingest(spark, stream_table(spark, data_dir, "rating_messages"), out)
    files = csv_files.read_batch_files(spark, f"{out}/batches")
    del batched
    return (files.groupBy("file_name").agg(F.count(F.lit(1)).cast("int").alias("n_rows"))
            .select(F.regexp_extract("file_name", r"_([0-9]+)\.csv$", 1).cast("int").alias("batch_no"), "n_rows"))


def train_from_topic(spark: SparkSession, source: DataFrame, out: str, size: int = 1000) -> DataFrame:
    """Consume the topic into batch files under ``out``, then train from those files alone.

    Rejected messages, batch files, saved models and metrics lie under ``out``.
    Run again on the same folder, it reads only new messages, adds their
    batches and trains all sets on the files as they are then. Returns one row
    per trained set with its three metrics.
    """
    ingest(spark, source, out, size=size)
    return MS.metrics_by_set(MS.train_from_batch_files(spark, f"{out}/batches", store=f"{out}/models", out=f"{out}/training"))


def topic_to_model_sets(spark: SparkSession, data_dir: str, out: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """The whole way from the rating topic to evaluated model sets, through the written batch files."""
    out = out or run_dir(spark, "topic_to_model_sets")
    return train_from_topic(spark, stream_table(spark, data_dir, "rating_messages", max_files_per_trigger), out)


# ---------------------------------------------------------------- ratings streams

def count_batches_stream(spark: SparkSession, source: DataFrame, out: str, size: int = 1000) -> DataFrame:
    """Number streamed ratings in line_no order and cut count batches.

    Micro-batches may arrive in any order. They are recorded by their id, so
    a replay changes nothing, and all recorded rows are numbered once the
    input is drained.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        write_micro_batch(batch.select("line_no"), f"{out}/lines", batch_id)
    drain(_start(source, handle, f"{out}/checkpoint"))
    lines = read_micro_batches(spark, f"{out}/lines", "line_no bigint")
    numbered = number_rows(lines, ["line_no"], "line_no", "k", parallelism=parallelism(spark))
    return B.cut_batches(numbered, "k", size).select("line_no", "batch_no", "line_in_batch")


def stream_count_batches(spark: SparkSession, data_dir: str, size: int = 1000, out: str | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    out = out or run_dir(spark, "stream_count_batches")
    return count_batches_stream(spark, stream_table(spark, data_dir, "ratings", max_files_per_trigger), out, size)


def enrich_stream(spark: SparkSession, source: DataFrame, movies: DataFrame, out: str) -> DataFrame:
    """Typed rating events of a ratings stream, published to a topic log as they arrive.

    A micro-batch publishes under its id, so neither a replay nor a restart
    repeats an event. Events are numbered in file order once the input is
    drained, however the rows were grouped; offsets follow their arrival.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        valid, rejected = E.split_valid(batch)
        write_micro_batch(rejected, f"{out}/rejected_ratings", batch_id)
        write_micro_batch(batch, f"{out}/ratings", batch_id)
        before = rows_before(spark, f"{out}/ledger", batch_id)
        events = E.to_events(batch, movies, parallelism(spark)).withColumn("seq", F.col("seq") + F.lit(before))
        events = events.persist(StorageLevel.MEMORY_AND_DISK)
        write_micro_batch(topic_io.log_messages(M.encode(events)), f"{out}/topic", batch_id)
        record_rows(spark, f"{out}/ledger", batch_id, events.count())
        events.unpersist()
        batch.unpersist()
    drain(_start(source, handle, f"{out}/checkpoint"))
    ratings = read_micro_batches(spark, f"{out}/ratings", source.schema)
    return E.to_events(ratings, movies, parallelism(spark)).select("seq", *EVENT_FIELDS)


def stream_enrich_ratings(spark: SparkSession, data_dir: str, out: str | None = None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    out = out or run_dir(spark, "stream_enrich_ratings")
    movies = read_table(spark, data_dir, "movie_catalogue")
    return enrich_stream(spark, stream_table(spark, data_dir, "ratings", max_files_per_trigger), movies, out)


def score_stream(spark: SparkSession, source: DataFrame, models: dict, task: str, out: str) -> DataFrame:
    """Append predictions of a ratings stream to a Parquet sink (exactly once via the checkpoint)."""
    model = models.get(task)
    if model is None:
        raise RuntimeError(f"no saved {task} model is available")
    u, m, r = F.col("userId"), F.col("movieId"), F.col("rating")
    has_ids = u.isNotNull() & m.isNotNull()
    if task == "like":
        scored = source.where(has_ids).select("line_no", "userId", "movieId",
                                              S.predict_like(model, u, m).alias("prediction_like"))
    elif task == "rating":
        scored = source.where(has_ids).select("line_no", "userId", "movieId",
                                              S.predict_rating(model, u, m).alias("predicted_rating"))
    else:
        scored = source.where(has_ids & r.isNotNull()).select(
            "line_no", "userId", "movieId", "rating", S.assign_segment(model, u, m, r).alias("cluster_id"))
    q = (scored.writeStream.format("parquet").option("path", f"{out}/predictions")
         .option("checkpointLocation", f"{out}/checkpoint").trigger(availableNow=True).start())
    drain(q)
    return spark.read.schema(scored.schema).parquet(f"{out}/predictions")


def _stream_scores(spark, data_dir, task, max_files_per_trigger=None):
    out = run_dir(spark, f"stream_{task}")
    models = newest_models(spark, data_dir, f"{out}/models", tasks=(task,))
    return score_stream(spark, stream_table(spark, data_dir, "ratings", max_files_per_trigger), models, task, out)


def stream_predict_likes(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stream_scores(spark, data_dir, "like")


def stream_predict_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stream_scores(spark, data_dir, "rating")


def stream_assign_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stream_scores(spark, data_dir, "segment")


# ---------------------------------------------------------------- requests

SCORED_REQUEST_SCHEMA = ("request_id bigint, pos int, task string, userId int, movieId int, rating double, "
                         "prediction_like int, predicted_rating double, cluster_id int")


def score_requests_stream(spark: SparkSession, source: DataFrame, models: dict, out: str) -> DataFrame:
    """Score requests of all three tasks as they arrive; rejects go to a quarantine folder."""
    for task in model_store.TASKS:
        if models.get(task) is None:
            raise RuntimeError(f"no saved {task} model is available")
    task = F.col("task")

    def handle(batch: DataFrame, batch_id: int) -> None:
        parsed = R.parse_requests(batch).withColumn(
            "reason", F.when(F.col("valid") & ~task.isin(*model_store.TASKS), F.lit("unknown task"))
            .otherwise(F.col("reason")))
        parsed = parsed.withColumn("valid", F.col("reason").isNull()).persist(StorageLevel.MEMORY_AND_DISK)
        write_micro_batch(parsed.where(~F.col("valid")), f"{out}/rejects", batch_id)
        write_micro_batch(score_all_tasks(parsed.where(F.col("valid")), models), f"{out}/scored", batch_id)
        parsed.unpersist()
    drain(_start(source, handle, f"{out}/checkpoint"))
    return read_micro_batches(spark, f"{out}/scored", SCORED_REQUEST_SCHEMA)


def stream_score_requests(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    out = run_dir(spark, "stream_score_requests")
    models = newest_models(spark, data_dir, f"{out}/models")
    source = stream_table(spark, data_dir, "score_requests", max_files_per_trigger)
    return score_requests_stream(spark, source, models, out)


# ---------------------------------------------------------------- batch files

SUMMARY_SCHEMA = ("set_no int, file_name string, n_rows bigint, n_likes bigint, total_rows bigint, "
                  "trainable boolean")


def batch_summary_stream(spark: SparkSession, source: DataFrame, out: str, min_rows: int = B.DEFAULT_MIN_ROWS
                         ) -> DataFrame:
    """Keep per-file counts, running totals and trainability current as batch files arrive.

    Per micro-batch only the new rows are counted; the per-file counts table
    (one row per file) is then renumbered and the summary replaced.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        counts = batch.groupBy("file_name").agg(
            F.count(F.lit(1)).alias("n_rows"), F.sum(B.like_flag(F.col("rating"))).cast("bigint").alias("n_likes"))
        write_micro_batch(counts, f"{out}/counts", batch_id)
        everything = (read_micro_batches(spark, f"{out}/counts", "file_name string, n_rows bigint, n_likes bigint")
                      .groupBy("file_name").agg(F.sum("n_rows").alias("n_rows"), F.sum("n_likes").alias("n_likes")))
        summary = summarize_counts(everything, min_rows)
        summary.write.mode("overwrite").parquet(f"{out}/summary/version={batch_id}")
    drain(_start(source, handle, f"{out}/checkpoint"))
    versions = spark.read.parquet(f"{out}/summary")
    latest = versions.agg(F.max("version")).first()[0]
    return versions.where(F.col("version") == latest).drop("version").select(
        *[c.split(" ")[0] for c in SUMMARY_SCHEMA.split(", ")])


def summarize_counts(per_file: DataFrame, min_rows: int) -> DataFrame:
    parts = B.with_name_parts(per_file).withColumn("__one", F.lit(1))
    out = two_level_running_total(parts, ["run_start", "batch_no", "file_name"],
                                  [F.col("run_start"), F.floor(F.col("batch_no") / B.FILES_PER_BLOCK)],
                                  values={"__one": "set_no", "n_rows": "total_rows"})
    return out.select(F.col("set_no").cast("int"), "file_name", F.col("n_rows").cast("long"),
                      F.col("n_likes").cast("long"), "total_rows",
                      (F.col("total_rows") >= min_rows).alias("trainable"))


def stream_batch_summary(spark: SparkSession, data_dir: str, out: str | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    out = out or run_dir(spark, "stream_batch_summary")
    return batch_summary_stream(spark, stream_table(spark, data_dir, "rating_batches", max_files_per_trigger), out)


METRICS_SCHEMA = "set_no int, total_rows bigint, task string, metric string, value double"


def set_contents(per_file: DataFrame) -> DataFrame:
    """(set_no, total_rows, content) from the counts and checksums of files; ``content`` changes with any row of the set."""
    parts = B.with_name_parts(per_file).withColumn("__one", F.lit(1))
    return two_level_running_total(parts, ["run_start", "batch_no", "file_name"], [F.col("run_start"), F.floor(F.col("batch_no") / B.FILES_PER_BLOCK)],
                                   values={"__one": "set_no", "n_rows": "total_rows", "checksum": "content"}).select("set_no", "total_rows", "content")


def retrain_stream(spark: SparkSession, source: DataFrame, out: str, min_rows: int = B.DEFAULT_MIN_ROWS
                   ) -> DataFrame:
    """Retrain and save the model set of every set whose rows a micro-batch changed.

    Rows received so far are kept per micro-batch, and so are the count and the
    checksum of each file's rows. A ledger says what each set held when it was
    last trained. So a file that arrives in parts, or late, has the sets that
    hold it trained again, the models and metrics end as those of one run over
    all files, and a restart trains no set twice. ``source`` is the batch rows
    with their place in the file, or :func:`csv_files.stream_batch_files`.
    """
    store = f"{out}/models"

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch if "line_in_file" in batch.columns else csv_files.number_lines(batch)
        write_micro_batch(batch, f"{out}/rows", batch_id)
        # Only this and earlier micro-batches: a replay sees what the first attempt saw.
        seen = F.col("batch_id") <= batch_id
        checksum = F.pmod(F.sum(F.xxhash64(*batch.columns).cast("decimal(38,0)")), F.lit(1 << 36)).cast("long")
        new = spark.read.schema(batch.schema).parquet(f"{out}/rows/batch_id={batch_id}")
        write_micro_batch(new.groupBy("file_name").agg(F.count("*").alias("n_rows"), checksum.alias("checksum")), f"{out}/files", batch_id)
        per_file = (spark.read.parquet(f"{out}/files").where(seen).groupBy("file_name")
                    .agg(F.sum("n_rows").alias("n_rows"), F.sum("checksum").alias("checksum")))
        changed = set_contents(per_file).where(F.col("total_rows") >= min_rows)
        done = read_micro_batches_upto(spark, f"{out}/trained", batch_id)
        if done is not None:
            last = done.groupBy("set_no").agg(F.max_by("content", "batch_id").alias("content"))
            changed = changed.join(last, ["set_no", "content"], "left_anti")
        write_micro_batch(changed, f"{out}/trained", batch_id)
        todo = [r["set_no"] for r in spark.read.parquet(f"{out}/trained/batch_id={batch_id}").select("set_no").collect()]
        if todo:
            files, numbered = TR.numbered_rows(spark.read.parquet(f"{out}/rows").where(seen).drop("batch_id"))
            metrics, _ = TR.train_in_waves(spark, files, numbered, store, todo, min_rows)
            write_micro_batch(metrics, f"{out}/metrics", batch_id)
            files.unpersist()
    drain(_start(source, handle, f"{out}/checkpoint"))
    metrics = read_micro_batches_with_id(spark, f"{out}/metrics")
    if metrics is None:
        return spark.createDataFrame([], METRICS_SCHEMA)
    newest = metrics.groupBy("set_no", "task").agg(F.max_by(F.struct("total_rows", "metric", "value"), "batch_id").alias("m"))
    return newest.select("set_no", "m.total_rows", "task", "m.metric", "m.value")


def read_micro_batches_upto(spark: SparkSession, folder: str, batch_id: int) -> DataFrame | None:
    """Outputs of micro-batches before ``batch_id`` (None when there are none)."""
    try:
        return spark.read.parquet(folder).where(F.col("batch_id") < batch_id)
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return None
        raise


def retrain_as_batches_close(spark: SparkSession, data_dir: str, out: str | None = None,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    out = out or run_dir(spark, "retrain_as_batches_close")
    return retrain_stream(spark, stream_table(spark, data_dir, "rating_batches", max_files_per_trigger), out)
