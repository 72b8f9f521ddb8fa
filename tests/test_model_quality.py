"""Model quality jobs, replayed rows and scoring from a store, over small tables made up for these tests."""

import random

import pytest

from reelflow.operators import messages as M
from reelflow.operators import requests as R
from reelflow.plans import batches, scoring
from reelflow.plans import training as TR
from reelflow.sources import model_store

ROWS = "file_name string, line_in_file int, userId int, movieId int, rating double, timestamp long, title string"


def _batches(n_files=3, n=60):
    draw = random.Random(9)
    return [(f"rating_batch_9_{b}.csv", j, draw.randint(1, 40), draw.randint(1, 70), draw.randint(1, 10) / 2, draw.randint(1, 10**9) if j % 9 else None, "t")
            for b in range(1, n_files + 1) for j in range(1, n + 1)]


def test_clean_batches_keep_repeats_within_a_run(spark, scratch):
    event = (1, 2, None, 5, " T")
    rows = [("rating_batch_10_1.csv", 1, *event), ("rating_batch_10_1.csv", 2, *event), ("rating_batch_20_1.csv", 1, *event), ("rating_batch_20_1.csv", 2, 1, 2, None, 5, "t"),
            ("rating_batch_9_1.csv", 1, 1, 2, None, 5, "t")]
    got = batches.without_replays(spark.createDataFrame(rows, ROWS), scratch)
    assert sorted(map(tuple, got.collect())) == [(9, 1, 0, 1), (10, 2, 0, 2), (20, 2, 2, 0)]
    assert sorted(map(str, map(tuple, spark.read.parquet(f"{scratch}/clean").collect()))) == sorted(map(str, [rows[0], rows[1], rows[4]]))


def test_scoring_skips_an_incomplete_newest_set(spark, scratch):
    table, store = spark.createDataFrame(_batches(), ROWS), f"{scratch}/models"
    TR.train_sets(spark, table, store, sets=[2]).release()
    TR.train_sets(spark, table, store, sets=[3], tasks=("rating", "segment")).release()
    before = sorted(r.path for r in model_store.saved_models(spark, store).collect())
    asked = [(1, "like", '{"userId": 1, "userId": 3, "movieId": 4}'), (2, "rating", '[{"userId": 3, "movieId": 4}, {"userId": "3", "movieId": 4}]'),
             (3, "segment", '{"userId": 3, "movieId": 4, "rating": 2}'), (4, "other", '{"userId": 3, "movieId": 4}'), (5, "like", "{")]
    requests = spark.createDataFrame(asked, "request_id long, task string, body string")
    got = {r.request_id: r for r in scoring.score_from_store(spark, requests, store, scratch).collect()}
    assert set(got) == {1, 2, 3} and {r.set_no for r in got.values()} == {2} and got[1].userId == 3
    assert [sum(r[c] is not None for c in ("prediction_like", "predicted_rating", "cluster_id")) for r in got.values()] == [1, 1, 1]
    assert [tuple(r) for r in spark.read.parquet(f"{scratch}/incomplete_sets").collect()] == [(3, ["like"])]
    assert {r.request_id for r in spark.read.parquet(f"{scratch}/rejected_requests").collect()} == {2, 4, 5}
    assert sorted(r.path for r in model_store.saved_models(spark, store).collect()) == before
    assert scoring.score_from_store(spark, requests, f"{scratch}/none").count() == 0


def test_objects_that_repeat_a_key_are_kept(spark):
    values = ['{"userId": 1, "userId": 2, "movieId": 3}', '{"a": 1} {"a": 2}', "{}"]
    log = spark.createDataFrame([(0, i, v.encode()) for i, v in enumerate(values)], "partition int, offset long, value binary")
    found = M.classify(log)
    assert [r.kept for r in found.orderBy("offset").collect()] == [True, False, True]
    assert M.decode(found).where("offset = 0").first().userId == 2
    assert [r.kind for r in R.classify_bodies(spark.createDataFrame([(1, "like", values[0])], "request_id long, task string, body string")).collect()] == ["object"]
