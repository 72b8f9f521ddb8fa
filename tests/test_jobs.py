"""Whole jobs without an SQL statement of their result: round trips, laws and stream-versus-batch."""

import json

from pyspark.sql import functions as F

from conftest import data_dir
from reelflow.plans import batches, models, scoring, topic
from reelflow.plans import training as TR
from reelflow.plans.profiles import rating_profiles
from reelflow.sources import model_store
from reelflow.sources.tables import read_table
from reelflow.streaming import jobs as J


def test_envelopes_hold_predictions_in_element_order(spark):
    d = data_dir("sf0.001")
    env = {r.request_id: r for r in scoring.write_prediction_envelopes(spark, d).collect()}
    preds = scoring.score_rating_requests(spark, d).collect()
    by_request = {}
    for p in sorted(preds, key=lambda p: (p.request_id, p.pos)):
        by_request.setdefault(p.request_id, []).append(
            {"userId": p.userId, "movieId": p.movieId, "predicted_rating": p.predicted_rating})
    for rid, row in env.items():
        items = json.loads(row.response)
        assert row.n_results == len(items)
        assert items == by_request.get(rid, [])
    assert set(by_request) <= set(env)


def test_random_split_is_disjoint_and_complete(spark):
    d = data_dir("sf0.001")
    split = batches.random_split_variant(spark, d, seed=7)
    rows = split.collect()
    keys = [(r.file_name, r.line_in_file) for r in rows]
    assert len(keys) == len(set(keys)) == read_table(spark, d, "rating_batches").count()
    share = sum(r.held_out for r in rows) / len(rows)
    assert 0.1 < share < 0.3


def test_segment_users_laws(spark):
    d = data_dir("sf0.001")
    got = scoring.segment_users(spark, d).collect()
    profiles = {r.userId: r for r in rating_profiles(read_table(spark, d, "ratings")).collect()}
    assert {r.userId for r in got} == set(profiles)
    assert {r.cluster_id for r in got} <= set(range(5))
    seen = {}
    for r in got:
        p = profiles[r.userId]
        key = (p.n_ratings, p.avg_rating, p.rating_std, p.like_share)
        assert seen.setdefault(key, r.cluster_id) == r.cluster_id


def test_stream_scoring_equals_batch_scoring(spark):
    d = data_dir("sf0.001")
    streamed = J.stream_score_requests(spark, d)
    for task, col in [("like", "prediction_like"), ("rating", "predicted_rating")]:
        batch_job = scoring.score_like_requests if task == "like" else scoring.score_rating_requests
        want = {(r.request_id, r.pos): r[col] for r in batch_job(spark, d).collect()}
        got = {(r.request_id, r.pos): r[col] for r in streamed.where(F.col("task") == task).collect()}
        assert got == want
    seg = streamed.where(F.col("task") == "segment").collect()
    assert all(r.cluster_id is not None and r.prediction_like is None for r in seg)


def test_stream_predictions_equal_table_predictions(spark):
    d = data_dir("sf0.001")
    a = sorted(map(tuple, J.stream_predict_ratings(spark, d).collect()))
    b = sorted(map(tuple, scoring.predict_ratings(spark, d).collect()))
    assert a == b


def test_retraining_stream_equals_batch_training(spark):
    d = data_dir("sf0.001")
    streamed = {(r.set_no, r.task): r for r in J.retrain_as_batches_close(spark, d).collect()}
    batch = {(r.set_no, r.task): r for r in models.train_model_sets(spark, d).collect()}
    assert set(streamed) == set(batch)
    for key, r in batch.items():
        assert streamed[key].total_rows == r.total_rows
        assert abs(streamed[key].value - r.value) <= 1e-9


def test_pinned_set_scoring(spark):
    d = data_dir("sf0.001")
    chosen = {r.task: r.set_no for r in models.load_newest_model_set(spark, d, pinned=1).collect()}
    assert chosen == {"like": 1, "rating": 1, "segment": 1}
    newest = {r.task: r.set_no for r in models.load_newest_model_set(spark, d).collect()}
    assert set(newest.values()) == {3}
    assert scoring.score_with_pinned_set(spark, d, pinned=1).count() > 0


def test_ratings_to_model_sets_cuts_events_into_sets(spark):
    from reelflow.plans import ingest
    d = data_dir("sf0.001")
    n_events = ingest.rating_events(spark, d).count()
    got = models.ratings_to_model_sets(spark, d, batch_size=300).collect()
    sets = sorted({r.set_no for r in got})
    n_sets = -(-n_events // 300)
    assert sets == [s for s in range(1, n_sets + 1) if min(300 * s, n_events) >= 100]
    for r in got:
        assert r.total_rows == min(300 * r.set_no, n_events)
    assert {(r.task, r.metric) for r in got} == {("like", "accuracy"), ("rating", "rmse"), ("segment", "silhouette")}


def _cached(spark):
    return {rdd.id() for rdd in spark.sparkContext._jsc.sc().getRDDStorageInfo()}


def test_results_do_not_depend_on_the_size_of_a_wave_and_no_cache_remains(spark):
    before = _cached(spark)
    files, rows = TR.numbered_rows(read_table(spark, data_dir("sf0.001"), "rating_batches"))
    by_size = []
    for size in (1, 100):
        metrics, details = TR.train_in_waves(spark, files, rows, tasks=("rating",), sets_per_wave=size)
        assert details.count() == metrics.count() == 3
        by_size.append({(r.set_no, r.task): r.value for r in metrics.collect()})
    files.unpersist()
    assert by_size[0].keys() == by_size[1].keys()
    for key, value in by_size[0].items():
        assert abs(value - by_size[1][key]) <= 1e-9
    assert _cached(spark) <= before


def test_scoring_with_saved_models_trains_nothing_and_falls_back_to_the_newest_set(spark, scratch):
    d, store = data_dir("sf0.001"), f"{scratch}/models"
    files, rows = TR.numbered_rows(read_table(spark, d, "rating_batches"))
    TR.train_in_waves(spark, files, rows, store, [1, 3], tasks=("rating",))
    saved = set(map(tuple, model_store.saved_models(spark, store).collect()))
    by_pin = {pin: sorted(map(tuple, scoring.score_with_saved_models(spark, d, store, "rating", pin).collect())) for pin in (None, 1, 2)}
    assert by_pin[None] == by_pin[2] == sorted(map(tuple, scoring.score_rating_requests(spark, d).collect()))
    assert by_pin[1] == sorted(map(tuple, scoring.score_with_pinned_set(spark, d, 1).collect()))
    assert by_pin[1] != by_pin[2]
    assert set(map(tuple, model_store.saved_models(spark, store).collect())) == saved


def test_written_batch_files_are_those_of_the_run(spark, scratch):
    d = data_dir("sf0.001")
    first = topic.write_batch_files(spark, d, folder=scratch, size=50).count()
    again = topic.write_batch_files(spark, d, folder=scratch, run_start=1751328001).collect()
    shorter = topic.write_batch_files(spark, d, folder=scratch).collect()
    assert len(again) == len(shorter) < first
    assert {r.file_name for r in again}.isdisjoint(r.file_name for r in shorter)


def test_messages_are_decoded_once_for_their_batches(spark):
    read = spark.sparkContext.accumulator(0)

    def counted(parts):
        for part in parts:
            read.add(len(part))
            yield part

    columns = "partition int, offset long, value binary"
    messages = spark.createDataFrame([(i % 2, i, b'{"userId": 1}' if i else b"no json") for i in range(30)], columns)
    records = topic.batch_records(spark, messages.mapInPandas(counted, columns), 10)
    assert sorted(tuple(r) for r in records.groupBy("batch_no").count().collect()) == [(1, 10), (2, 10), (3, 9)]
    assert read.value == 30


def test_random_split_sorts_no_column_but_those_that_name_a_row(spark):
    split = batches.random_split_variant(spark, data_dir("sf0.001"))
    plan = split._jdf.queryExecution().optimizedPlan().toString()
    sorts = [line for line in plan.splitlines() if "Sort [" in line]
    assert sorts and not any(name in line for line in sorts for name in ("title", "userId", "rating#", "timestamp"))
    assert split.count() == split.select("seq").distinct().count() == read_table(spark, data_dir("sf0.001"), "rating_batches").count()
