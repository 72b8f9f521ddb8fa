import hashlib
import random

from pyspark.sql import functions as F

from reelflow.functions import batch_names, holdout, json_values as J, rounding


def test_json_kinds(spark):
    # made-up message values, including malformed ones
    values = ['{"a": 1}', " {} ", "5", "[]", "null", '"ok"', "{bad", "", None, '{"a":1} x', "[1] 2", "true",
              '{"userId": 1, "title": "cut', '{"a":1} {"b":2}', '{"a":1}}', "[1] [2]", "[1],[2]"]
    expect = ["object", "object", "scalar", "array", "scalar", "scalar", None, None, None, None, None, "scalar", None, None, None, None, None]
    df = spark.createDataFrame([(v,) for v in values], "t string")
    got = [r[0] for r in df.select(J.kind_of(J.parse(F.col("t")))).collect()]
    assert got == expect


def test_typed_fields(spark):
    # made-up event objects with wrong types and out-of-range values
    rows = ['{"userId": 1, "movieId": 2, "rating": 4, "timestamp": 5, "title": "caf\\u00e9 \\"x\\"\\n"}',
            '{"userId": "1", "movieId": 2147483648, "rating": null, "timestamp": 1.5, "title": 3}',
            '{"movieId": -2147483648, "rating": 3.7, "extra": true, "title": ""}']
    df = spark.createDataFrame([(r,) for r in rows], "t string")
    got = df.select(*J.event_fields(J.parse(F.col("t")))).collect()
    assert tuple(got[0]) == (1, 2, 4.0, 5, 'café "x"\n')
    assert tuple(got[1]) == (None, None, None, None, None)
    assert tuple(got[2]) == (None, -2147483648, 3.7, None, "")


def test_utf8_text(spark):
    df = spark.createDataFrame([(bytearray(b"\xff{}"),), (bytearray("{}".encode()),), (None,)], "v binary")
    assert [r[0] for r in df.select(J.utf8_text(F.col("v"))).collect()] == [None, "{}", None]


def test_round2_on_exact_binary_value(spark):
    values = [2.675, 0.125, 0.375, -2.675, 12.0, 1e10 + 0.005] + [random.uniform(-50, 50) for _ in range(3000)]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r[0] for r in df.select(rounding.round2(F.col("x"))).collect()]
    assert got[:3] == [2.67, 0.12, 0.38]
    assert got == [round(v, 2) for v in values]


def test_holdout_hash_matches_md5_rule(spark):
    df = spark.range(0, 500).select(F.col("id").alias("seq"))
    got = df.select("seq", holdout.held_out(100, F.col("seq")).alias("h")).collect()
    for r in got:
        h = int(hashlib.md5(f"100:{r.seq}".encode()).hexdigest()[:8], 16)
        assert r.h == (h % 100 >= 80)
    share = sum(r.h for r in got) / len(got)
    assert 0.15 < share < 0.25


def test_batch_names(spark):
    df = spark.createDataFrame([("rating_batch_1748823615_10.csv",), ("a_b_1_2.csv",), ("junk.csv",)], "f string")
    got = df.select(batch_names.name_prefix(F.col("f")), batch_names.run_start(F.col("f")),
                    batch_names.batch_number(F.col("f"))).collect()
    assert tuple(got[0]) == ("rating_batch", 1748823615, 10)
    assert tuple(got[1]) == ("a_b", 1, 2)
    assert tuple(got[2])[1:] == (None, None)
    made = spark.range(1).select(batch_names.batch_file_name("rating_batch", 17, F.lit(3))).first()[0]
    assert made == "rating_batch_17_3.csv"
