"""Scoring jobs: whole tables and request logs scored with the saved model set.

The model set is loaded once per run (a few numbers per task) and applied as
column expressions; request predictions are also written back as one JSON
array per request, in element order.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelflow.operators import requests as R
from reelflow.operators import scoring as S
from reelflow.operators.pipelines import pipeline_for
from reelflow.plans import training as TR
from reelflow.plans.models import train_newest
from reelflow.plans.profiles import rating_profiles
from reelflow.session import run_dir
from reelflow.sources import model_store
from reelflow.sources.quarantine import write_rejects
from reelflow.sources.tables import read_table

log = logging.getLogger(__name__)


def newest_models(spark: SparkSession, data_dir: str, store: str | None = None,
                  pinned: int | None = None, tasks=model_store.TASKS) -> dict[str, dict | None]:
    """Train and save the newest (or pinned) set from the batch files, then load it back.

    Only ``tasks`` are fitted; every task of a set is fitted independently,
    so the saved models equal those of a full retraining run.
    """
    store = store or f"{run_dir(spark, 'models')}/models"
    trained = train_newest(spark, read_table(spark, data_dir, "rating_batches"), store, pinned, tuple(tasks))
    if trained is None:
        return {t: None for t in model_store.TASKS}
    return {t: model_store.load_model(spark, store, t, trained) for t in model_store.TASKS}


def _require(models: dict, task: str) -> dict:
    model = models.get(task)
    if model is None:
        raise RuntimeError(f"no saved {task} model is available")
    return model


def score_ratings_table(ratings: DataFrame, models: dict, task: str) -> DataFrame:
    """Score every ratings row that has the inputs ``task`` needs."""
    model = _require(models, task)
    u, m, r = F.col("userId"), F.col("movieId"), F.col("rating")
    has_ids = u.isNotNull() & m.isNotNull()
    if task == "like":
        return ratings.where(has_ids).select("line_no", "userId", "movieId",
                                             S.predict_like(model, u, m).alias("prediction_like"))
    if task == "rating":
        return ratings.where(has_ids).select("line_no", "userId", "movieId",
                                             S.predict_rating(model, u, m).alias("predicted_rating"))
    return ratings.where(has_ids & r.isNotNull()).select(
        "line_no", "userId", "movieId", "rating", S.assign_segment(model, u, m, r).alias("cluster_id"))


def predict_likes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Like prediction for every ratings row with both ids, from the newest like model."""
    models = newest_models(spark, data_dir, tasks=("like",))
    return score_ratings_table(read_table(spark, data_dir, "ratings"), models, "like")


def predict_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted rating for every ratings row with both ids, rounded and not clamped."""
    models = newest_models(spark, data_dir, tasks=("rating",))
    return score_ratings_table(read_table(spark, data_dir, "ratings"), models, "rating")


def assign_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nearest centre of the newest segment model for every complete ratings row."""
    models = newest_models(spark, data_dir, tasks=("segment",))
    return score_ratings_table(read_table(spark, data_dir, "ratings"), models, "segment")


RESULT_COLUMN = {"like": "prediction_like", "rating": "predicted_rating", "segment": "cluster_id"}


def score_request_elements(valid: DataFrame, models: dict, task: str) -> DataFrame:
    """Predictions for valid request elements of one task."""
    model = _require(models, task)
    u, m = F.col("userId"), F.col("movieId")
    if task == "like":
        return valid.select("request_id", "pos", "userId", "movieId",
                            S.predict_like(model, u, m).alias("prediction_like"))
    if task == "rating":
        return valid.select("request_id", "pos", "userId", "movieId",
                            S.predict_rating(model, u, m).alias("predicted_rating"))
    return valid.select("request_id", "pos", "userId", "movieId", "rating",
                        S.assign_segment(model, u, m, F.col("rating")).alias("cluster_id"))


def envelopes(requests: DataFrame, parsed: DataFrame, scored: DataFrame, task: str) -> DataFrame:
    """One JSON array per request whose body parsed, predictions in pos order.

    Requests are bounded (a body holds at most a few hundred elements), so
    collecting one request's elements is a bounded group.
    """
    kept = R.classify_bodies(requests).where(F.col("kind") != "invalid").select("request_id")
    result_cols = [c for c in scored.columns if c not in ("request_id", "pos")]
    grouped = (scored.groupBy("request_id")
               .agg(F.sort_array(F.collect_list(F.struct("pos", *result_cols))).alias("items")))
    response = F.to_json(F.transform(F.coalesce(F.col("items"), F.array().cast(grouped.schema["items"].dataType)),
                                     lambda it: F.struct(*[it[c].alias(c) for c in result_cols])))
    return (kept.join(grouped, "request_id", "left")
            .select("request_id", F.coalesce(F.size("items"), F.lit(0)).cast("int").alias("n_results"),
                    response.alias("response")))


def score_requests(spark: SparkSession, requests: DataFrame, models: dict, task: str, out: str,
                   on_invalid: str = "reject") -> DataFrame:
    """Parse, quarantine, score and write envelopes for one task's requests.

    ``on_invalid="reject"`` (default) quarantines bad bodies and elements and
    scores the rest; ``"error"`` fails the run when any request is invalid.
    """
    mine = requests.where(F.col("task") == task)
    R.parse_requests(mine).write.mode("overwrite").parquet(f"{out}/parsed_requests")
    parsed = spark.read.parquet(f"{out}/parsed_requests")
    write_rejects(parsed.where(~F.col("valid")), f"{out}/rejected_requests")
    if on_invalid == "error":
        bad = spark.read.parquet(f"{out}/rejected_requests").limit(1).collect()
        if bad:
            raise ValueError(f"invalid request {bad[0]['request_id']}: {bad[0]['reason']}")
    elif on_invalid != "reject":
        raise ValueError("on_invalid must be 'reject' or 'error'")
    valid = parsed.where(F.col("valid"))
    scored = score_request_elements(valid, models, task)
    envelopes(mine, parsed, scored, task).write.mode("overwrite").json(f"{out}/responses")
    return scored


def score_with_saved_models(spark: SparkSession, data_dir: str, store: str, task: str,
                            pinned: int | None = None) -> DataFrame:
    """Score one task's requests with the models in ``store``, and train nothing.

    Uses set ``pinned`` where it is saved for the task, else the newest saved set.
    """
    models = model_store.load_model_set(spark, store, pinned)
    return score_requests(spark, read_table(spark, data_dir, "score_requests"), models, task,
                          run_dir(spark, "score_with_saved_models"))


def score_all_tasks(valid: DataFrame, models: dict) -> DataFrame:
    """Predictions for valid request elements of any task; only the column of its own task is filled in a row."""
    task, u, m = F.col("task"), F.col("userId"), F.col("movieId")
    return valid.select(
        "request_id", "pos", "task", "userId", "movieId", "rating",
        F.when(task == "like", S.predict_like(models["like"], u, m)).cast("int").alias("prediction_like"),
        F.when(task == "rating", S.predict_rating(models["rating"], u, m)).alias("predicted_rating"),
        F.when(task == "segment", S.assign_segment(models["segment"], u, m, F.col("rating"))).cast("int").alias("cluster_id"))


def score_from_store(spark: SparkSession, requests: DataFrame, store: str, out: str | None = None) -> DataFrame:
    """Score the requests of all tasks with the newest complete model set of ``store``, and train nothing.

    All tasks use the same set. Newer sets that lack a model are logged and
    written to ``out/incomplete_sets``, rejected bodies and elements with their
    reason to ``out/rejected_requests``. Without a complete set no request is
    scored.
    """
    out = out or run_dir(spark, "score_from_store")
    set_no, lacking = model_store.newest_complete_set(spark, store)
    spark.createDataFrame(lacking, "set_no int, missing_tasks array<string>").write.mode("overwrite").parquet(f"{out}/incomplete_sets")
    for newer, missing in lacking:
        log.warning("model set %s is not used, as it has no %s model", newer, " and no ".join(missing))
    parsed = R.parse_requests(requests)
    known = F.col("task").isin(*model_store.TASKS)
    reason = F.when(F.col("valid") & ~F.coalesce(known, F.lit(False)), F.lit("unknown task")).otherwise(F.col("reason"))
    parsed.withColumn("reason", reason).withColumn("valid", F.col("reason").isNull()).write.mode("overwrite").parquet(f"{out}/parsed_requests")
    parsed = spark.read.parquet(f"{out}/parsed_requests")
    write_rejects(parsed.where("not valid"), f"{out}/rejected_requests")
    if set_no is None:
        log.error("no model set in %s is complete; nothing scored", store)
        valid = parsed.limit(0)
        return valid.select("request_id", "pos", "task", F.lit(None).cast("int").alias("set_no"), "userId", "movieId", "rating",
                            *[F.lit(None).cast(kind).alias(c) for c, kind in (("prediction_like", "int"), ("predicted_rating", "double"), ("cluster_id", "int"))])
    models = {t: model_store.load_model(spark, store, t, set_no) for t in model_store.TASKS}
    scored = score_all_tasks(parsed.where("valid"), models)
    return scored.select("request_id", "pos", "task", F.lit(set_no).alias("set_no"), *scored.columns[3:])


def _score_task(spark, data_dir, task, pinned=None):
    out = run_dir(spark, f"score_{task}_requests")
    models = newest_models(spark, data_dir, f"{out}/models", pinned, tasks=(task,))
    return score_requests(spark, read_table(spark, data_dir, "score_requests"), models, task, out)


def score_like_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return _score_task(spark, data_dir, "like")


def score_rating_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return _score_task(spark, data_dir, "rating")


def score_segment_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return _score_task(spark, data_dir, "segment")


def score_with_pinned_set(spark: SparkSession, data_dir: str, pinned: int = 1) -> DataFrame:
    """Rating requests scored with set ``pinned``; no rows (and a logged failure) if it was skipped."""
    out = run_dir(spark, "score_with_pinned_set")
    models = newest_models(spark, data_dir, f"{out}/models", pinned, tasks=("rating",))
    if models.get("rating") is None:
        log.error("model set %s was not trained (under the minimum size); nothing scored", pinned)
        return spark.createDataFrame([], "request_id bigint, pos int, userId int, movieId int, "
                                         "predicted_rating double")
    return score_requests(spark, read_table(spark, data_dir, "score_requests"), models, "rating", out)


def write_prediction_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating predictions written back per request as one JSON array in element order."""
    out = run_dir(spark, "write_prediction_envelopes")
    models = newest_models(spark, data_dir, f"{out}/models", tasks=("rating",))
    requests = read_table(spark, data_dir, "score_requests")
    score_requests(spark, requests, models, "rating", out)
    return spark.read.schema("request_id bigint, n_results int, response string").json(f"{out}/responses")


def segment_users(spark: SparkSession, data_dir: str, seed: int = 299, k: int = TR.K) -> DataFrame:
    """Users (not single ratings) clustered into k segments by their rating profile."""
    profiles = rating_profiles(read_table(spark, data_dir, "ratings"))
    columns = ["userId", "n_ratings", "avg_rating", "like_share"]
    if profiles.isEmpty():
        return profiles.select(*columns, F.lit(None).cast("int").alias("cluster_id"))
    pipeline = pipeline_for("segment", seed, k, features=["n_ratings", "avg_rating", "rating_std", "like_share"])
    return pipeline.fit(profiles).transform(profiles).select(*columns, "cluster_id")
