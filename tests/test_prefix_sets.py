"""Sums and fits over nested sets, against the same on rows copied into every set that holds them."""

import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelflow.functions import array_hashes
from reelflow.functions.array_hashes import HeldOut, uniform_of
from reelflow.functions.holdout import held_out, salted, uniform
from reelflow.operators import models as MD
from reelflow.operators import prefix_fits as PF
from reelflow.operators import prefix_sets as PS
from reelflow.operators import regression as RG

SEQ = [*range(120), 999, 1000, 1001, 123_456, 9_999_999, 10_000_000, 2**40 + 3]


def test_array_hashes_equal_those_of_columns(spark):
    rows = spark.createDataFrame([(s,) for s in SEQ], "seq long")
    seq = np.array(SEQ)
    for seed in (7, 99, 12_345):
        got = rows.select("seq", held_out(seed, F.col("seq")), uniform(seed, "a", F.col("seq")), salted(seed, "a")).orderBy("seq").collect()
        assert HeldOut(seq).under(seed, len(seq)).tolist() == [r[1] for r in got]
        assert HeldOut(seq).under(seed, 15).tolist() == [r[1] for r in got[:15]]
        assert uniform_of(got[0][3] % 2**64, seq).tolist() == [r[2] for r in got]


def test_row_numbers_of_any_length_are_hashed_at_once(monkeypatch):
    passes, digest = [], array_hashes._first_word
    monkeypatch.setattr(array_hashes, "_first_word", lambda words, n: passes.append(n) or digest(words, n))
    seq = np.array(SEQ)
    held = HeldOut(seq).under(99, len(seq))
    assert passes == [len(seq)]
    assert held.tolist() == [int(hashlib.md5(f"99:{s}".encode()).hexdigest()[:8], 16) % 100 >= 80 for s in SEQ]


def test_nearest_centre_is_the_lower_of_equally_near_ones():
    points = np.array([[0.0, 1.0, 2.0, 5.0], [0.0, 0.0, 0.0, 1.0]])
    at, distance = PF._nearest(points, [[2.0, 0.0], [0.0, 0.0], [2.0, 0.0], [5.0, 3.0]])
    assert (at.tolist(), distance.tolist()) == ([1, 0, 0, 3], [0.0, 1.0, 0.0, 4.0])


def test_many_sets_keep_each_row_once(spark):
    rows = spark.range(3000).select(F.floor(F.col("id") / 10 + 1).cast("int").alias("set_no"), F.col("id").alias("seq"), (F.col("id") % 7).alias("x"))
    blocks = PS.pack(rows, ["x"], 3000)
    assert sum(len(r.seq) for r in blocks.collect()) == 8 * 3000
    got = PS.sums(blocks, {s: None for s in range(1, 301)}, lambda block, n, _: np.array([n, block.columns[0, :n].sum()]), 2)
    blocks.unpersist()
    assert {s: tuple(v) for s, v in got.items()} == {s: (10 * s, sum(i % 7 for i in range(10 * s))) for s in range(1, 301)}


def test_segments_equal_those_of_copied_rows(spark):
    draw = random.Random(3)
    rows = spark.createDataFrame([(1 + i // 50, i, draw.randint(1, 90), 4, draw.randint(1, 10) / 2) for i in range(200)], "set_no int, seq long, a int, b int, c double")
    names, sets = ["a", "b", "c"], [2, 4]
    deviations = {s: np.sqrt(square / (n - 1)) for s, (n, _, square) in PF.spreads(rows, names, sets).items()}
    assert [d[1] for d in deviations.values()] == [0, 0]
    blocks = PS.pack(rows, names, 200)
    centres, scores = PF.segment_fits(blocks, deviations, 5, 3)
    blocks.unpersist()
    for s in sets:
        own = rows.where(F.col("set_no") <= s).select(F.lit(s).alias("g"), "seq", *[(F.col(n) / float(d) if d else F.lit(0.0)).alias(n) for n, d in zip(names, deviations[s])])
        want = MD.kmeans(own, "g", "seq", names, 3, F.col("g") + 5)
        assert np.array(centres[s]) == pytest.approx(np.array(want.first().centers))
        assigned = MD.with_nearest(own.join(want, "g"), F.col("centers"), [F.col(n) for n in names], 3, "at")
        silhouette = MD.silhouette(assigned, "g", names, "at", 3).first()
        assert scores[s] == (silhouette.n_rows, pytest.approx(silhouette.silhouette))


def test_sums_by_nearest_centre_need_no_distances(monkeypatch):
    columns = np.array([[1e6, 1e6 + 1, 1e6 + 2, 1e6 + 5], [0.0, 0.0, 0.0, 1.0], [3.0, 3.0, 3.0, 3.0]])
    block, deviations = PS.Block(np.ones(4, np.int32).tobytes(), np.arange(4).tobytes(), columns.tobytes()), np.array([2.0, 0.5, 0.0])
    centres = (np.array([[1e6 + 2, 0, 0], [1e6, 0, 0], [1e6 + 2, 0, 0], [1e6 + 5, 1, 0]]) / [2.0, 0.5, 1.0]).tolist()
    points = PF._scaled(block, 4, deviations)
    want = PF._by_cluster(points, PF._nearest(points, centres)[0], 5)
    monkeypatch.setattr(PF, "_nearest", None)
    got = PF._sums_by_nearest(block, 4, deviations, centres, 5)
    assert got[:, 0].tolist() == [2, 1, 0, 1, 0]
    assert got == pytest.approx(want)


def test_like_models_need_few_passes(spark, monkeypatch):
    draw = random.Random(4)
    rows = spark.createDataFrame([(1 + i // 100, i, draw.randint(1, 90), draw.randint(1, 50), draw.randint(1, 10) / 2) for i in range(400)],
                                 "set_no int, seq long, a int, b int, c double")
    names, sets, passes, sums = ["a", "b", "c"], [2, 4], [], PF.sums
    monkeypatch.setattr(PF, "sums", lambda *given: passes.append(1) or sums(*given))
    held = PS.with_held_out(PS.pack(rows, names, 400), sets, 99)
    fits, tests = PF.like_fits(held, sets, PF.scale_of(PF.spreads(rows, names, sets)[4], [0, 1]), [0, 1], 2, 4.0)
    held.unpersist()
    assert len(passes) <= 5  # one before the steps, and one after
    for s in sets:
        own = rows.where((F.col("set_no") <= s) & ~held_out(99 + s, F.col("seq"))).select(F.lit(s).alias("g"), "a", "b", (F.col("c") >= 4).cast("int").alias("y"))
        want = RG.logistic(own, "g", ["a", "b"], "y").first()
        assert (fits[s][0], fits[s][0] + tests[s][0]) == (want.n_train, 100 * s)
        assert [fits[s][1], *fits[s][2]] == pytest.approx([want.intercept, *want.coefficients], rel=1e-6)
