import math
import random

import pytest
from pyspark.ml.evaluation import ClusteringEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F

from reelflow.operators import models as MD
from reelflow.operators import regression as RG
from reelflow.operators.pipelines import params_from_pipeline, pipeline_for
from reelflow.operators import scoring as S
from reelflow.plans import training as TR
from reelflow.sources import model_store


def _points(spark, n=2000, seed=7):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        u, m = rnd.randint(1, 600), rnd.randint(1, 5000)
        p = 1 / (1 + math.exp(-(-1.0 + 0.002 * u + 0.0002 * m)))
        rating = 0.5 * rnd.randint(1, 10)
        rows.append((1 + i % 3, i, u, m, rating, 1 if rnd.random() < p else 0))
    return spark.createDataFrame(rows, "g int, seq long, userId int, movieId int, rating double, label int")


def test_least_squares_exact_plane(spark):
    rows = [(1, u, m, 1 + 0.1 * u + 0.01 * m) for u in range(1, 30) for m in range(1, 40, 3)]
    df = spark.createDataFrame(rows, "g int, userId int, movieId int, rating double")
    fit = RG.least_squares(df, "g", ("userId", "movieId"), "rating").first()
    model = {"intercept": fit.intercept, "coefficients": fit.coefficients}
    pred = spark.range(1).select(S.predict_rating(model, F.lit(100), F.lit(100))).first()[0]
    assert pred == 12.0


def test_least_squares_matches_mllib(spark):
    df = _points(spark)
    mine = {r.g: r for r in RG.least_squares(df, "g", ("userId", "movieId"), "rating").collect()}
    for g in (1, 2):
        part = df.where(F.col("g") == g)
        theirs = params_from_pipeline("rating", pipeline_for("rating").fit(part))
        assert mine[g].coefficients[0] == pytest.approx(theirs["coefficients"][0], rel=1e-8, abs=1e-12)
        assert mine[g].coefficients[1] == pytest.approx(theirs["coefficients"][1], rel=1e-8, abs=1e-12)
        assert mine[g].intercept == pytest.approx(theirs["intercept"], rel=1e-9)


def test_logistic_matches_mllib(spark):
    df = _points(spark, 3000)
    mine = {r.g: r for r in RG.logistic(df, "g", ("userId", "movieId"), "label").collect()}
    for g in (1, 3):
        part = df.where(F.col("g") == g)
        pipe = pipeline_for("like", label="label")
        pipe.getStages()[2].setTol(1e-10).setMaxIter(200)
        theirs = params_from_pipeline("like", pipe.fit(part))
        assert mine[g].coefficients[0] == pytest.approx(theirs["coefficients"][0], rel=1e-5)
        assert mine[g].coefficients[1] == pytest.approx(theirs["coefficients"][1], rel=1e-5)
        assert mine[g].intercept == pytest.approx(theirs["intercept"], rel=1e-5)


def test_logistic_single_class_predicts_that_class(spark):
    df = spark.createDataFrame([(1, u, u * 2, 1) for u in range(10)], "g int, userId int, movieId int, label int")
    fit = RG.logistic(df, "g", ("userId", "movieId"), "label").first()
    assert fit.constant_label == 1
    model = {"intercept": fit.intercept, "coefficients": fit.coefficients, "constant_label": fit.constant_label}
    assert spark.range(1).select(S.predict_like(model, F.lit(5), F.lit(5))).first()[0] == 1


def test_kmeans_laws_and_silhouette(spark):
    df = _points(spark, 1500).withColumn("g", F.lit(1))
    zs = ["userId", "movieId", "rating"]
    scaled = df.select("g", "seq", *[(F.col(c) / F.lit(s)).alias(c) for c, s in zip(zs, (170.0, 1400.0, 1.4))])
    centers = MD.kmeans(scaled, "g", "seq", zs, 5, F.lit(301))
    assigned = MD.with_nearest(scaled.join(centers, "g"), F.col("centers"), [F.col(z) for z in zs], 5, "cluster_id")
    ids = {r.cluster_id for r in assigned.select("cluster_id").distinct().collect()}
    assert ids <= set(range(5)) and len(ids) == 5
    # near a fixed point: each row is about as close to its own cluster mean as to any other
    means = {r.cluster_id: [r[z] for z in zs] for r in assigned.groupBy("cluster_id").agg(
        *[F.avg(z).alias(z) for z in zs]).collect()}
    rows = assigned.select("cluster_id", *zs).collect()
    worse = 0
    for r in rows:
        d = {c: sum((r[z] - mu[i]) ** 2 for i, z in enumerate(zs)) for c, mu in means.items()}
        worse += d[r.cluster_id] > min(d.values()) + 1e-3
    assert worse <= len(rows) * 0.01
    mine = MD.silhouette(assigned, "g", zs, "cluster_id").first().silhouette
    vec = VectorAssembler(inputCols=zs, outputCol="features").transform(assigned)
    theirs = ClusteringEvaluator(predictionCol="cluster_id", distanceMeasure="squaredEuclidean").evaluate(vec)
    assert mine == pytest.approx(theirs, rel=1e-9)


def test_mllib_segment_pipeline_scores_like_the_store(spark):
    df = _points(spark, 800).where(F.col("g") == 1)
    fitted = pipeline_for("segment", seed=5).fit(df)
    params = params_from_pipeline("segment", fitted)
    theirs = [r.cluster_id for r in fitted.transform(df).orderBy("seq").collect()]
    mine = [r[0] for r in df.orderBy("seq").select(
        S.assign_segment(params, F.col("userId"), F.col("movieId"), F.col("rating"))).collect()]
    assert mine == theirs


def test_kmeans_fewer_distinct_points_than_k(spark):
    df = spark.createDataFrame([(1, i, float(i % 2)) for i in range(20)], "g int, seq long, x double")
    centers = MD.kmeans(df, "g", "seq", ["x"], 5, F.lit(3)).first().centers
    assert sorted(c[0] for c in centers) == [0.0, 1.0]


def test_expanded_sets_train_every_prefix(spark):
    rows = [(f"rating_batch_9_{b}.csv", j + 1, 1 + (j * 7) % 50, 1 + (j * 13) % 70, 0.5 * (1 + (j * b) % 10), 0, "t")
            for b in (1, 2, 3) for j in range(60)]
    batches = spark.createDataFrame(rows, "file_name string, line_in_file int, userId int, movieId int, "
                                          "rating double, timestamp long, title string")
    run = TR.train_sets(spark, batches)
    got = {(r.set_no, r.task): r for r in run.metrics.collect()}
    assert sorted({s for s, _ in got}) == [2, 3]
    assert got[(2, "rating")].total_rows == 120
    single = TR.train_sets(spark, batches, sets=[3]).metrics.collect()
    for r in single:
        assert r.value == pytest.approx(got[(3, r.task)].value, rel=1e-9)


def test_model_store_round_trip(spark, scratch):
    rows = [(f"rating_batch_9_{b}.csv", j + 1, 1 + (j * 7) % 50, 1 + (j * 13) % 70, 0.5 * (1 + (j * b) % 10), 0, "t")
            for b in (1, 2) for j in range(100)]
    batches = spark.createDataFrame(rows, "file_name string, line_in_file int, userId int, movieId int, "
                                          "rating double, timestamp long, title string")
    store = f"{scratch}/models"
    run = TR.train_sets(spark, batches, store=store)
    saved = {(r.task, r.set_no) for r in model_store.saved_models(spark, store).collect()}
    assert saved == {(t, s) for t in model_store.TASKS for s in (1, 2)}
    TR.train_sets(spark, batches, store=store, sets=[2])  # retraining overwrites set 2 only
    assert {(r.task, r.set_no) for r in model_store.saved_models(spark, store).collect()} == saved
    models = model_store.load_model_set(spark, store)
    assert {m["set_no"] for m in models.values()} == {2}
    in_memory = {r.task: r.asDict() for r in run.models.where(F.col("set_no") == 2).collect()}
    probe = spark.range(1, 40).select(F.col("id").cast("int").alias("u"), (F.col("id") * 3).cast("int").alias("m"),
                                      (F.col("id") % 10 * 0.5).alias("r"))
    for task, fn in [("like", lambda md: S.predict_like(md, F.col("u"), F.col("m"))),
                     ("rating", lambda md: S.predict_rating(md, F.col("u"), F.col("m"))),
                     ("segment", lambda md: S.assign_segment(md, F.col("u"), F.col("m"), F.col("r")))]:
        a = [r[0] for r in probe.select(fn(models[task])).collect()]
        b = [r[0] for r in probe.select(fn(in_memory[task])).collect()]
        assert a == b
    pinned = model_store.choose_sets(spark, store, pinned=1).collect()
    assert {r.set_no for r in pinned} == {1}
    assert {r.set_no for r in model_store.choose_sets(spark, store, pinned=9).collect()} == {2}
    assert model_store.choose_sets(spark, f"{scratch}/absent").where(F.col("set_no").isNotNull()).count() == 0


def test_three_features_match_mllib(spark):
    df = _points(spark, 3000).withColumn("timestamp", 900_000_000 + F.col("seq") * 7919 % 500_000_000)
    features = ["userId", "movieId", "timestamp"]
    for task, fit in (("rating", RG.least_squares(df, "g", features, "rating")), ("like", RG.logistic(df, "g", features, "label"))):
        mine = {r.g: r for r in fit.collect()}
        pipe = pipeline_for(task, label="label", features=features)
        theirs = params_from_pipeline(task, pipe.fit(df.where("g = 2")))
        assert mine[2].coefficients == pytest.approx(theirs["coefficients"], rel=1e-4, abs=1e-13)
        assert mine[2].intercept == pytest.approx(theirs["intercept"], rel=1e-4)


def test_constant_and_dependent_features(spark):
    df = spark.createDataFrame([(1, float(x), 5.0, 2.0 * x + 1, 3.0 * x - 4, x % 3 == 0) for x in range(30)], "g int, a double, b double, c double, y double, z boolean")
    fit = RG.least_squares(df, "g", ["a", "b", "c"], "y").first()
    assert fit.coefficients[1] == 0 and fit.intercept + 10 * fit.coefficients[0] + 21 * fit.coefficients[2] == pytest.approx(26)
    like = RG.logistic(df, "g", ["a", "b", "c"], "z").first()
    alone = RG.logistic(df, "g", ["a"], "z").first()
    assert like.intercept + 10 * like.coefficients[0] + 5 * like.coefficients[1] + 21 * like.coefficients[2] == pytest.approx(alone.intercept + 10 * alone.coefficients[0], rel=1e-6)


def test_segments_do_not_depend_on_the_number_of_sets_trained_together(spark):
    points = spark.range(0, 600 * 12).select((F.col("id") % 600).cast("int").alias("g"), F.floor(F.col("id") / 600).alias("k"),
                                             (F.col("id") * 7919 % 1009 / 100.0).alias("x"), (F.col("id") * 104729 % 997 / 100.0).alias("y"))
    fit = lambda df: MD.kmeans(df, "g", "k", ["x", "y"], 3, F.col("g") + 5)
    together = {r.g: r.centers for r in fit(points).collect()}
    alone = fit(points.where("g = 17")).first()
    assert together[17] == alone.centers
