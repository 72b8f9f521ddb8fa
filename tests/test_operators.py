import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from reelflow.operators import batching as B
from reelflow.operators import messages as M
from reelflow.operators import requests as R
from reelflow.operators.features import scale_by_std
from reelflow.operators.sequence import number_rows


def test_number_rows_matches_global_row_number(spark):
    keys = random.sample(range(1, 10_000_000), 5000)  # sparse, unordered keys
    df = spark.createDataFrame([(k,) for k in keys], "line_no long").repartition(7)
    got = {r.line_no: r.seq for r in number_rows(df, ["line_no"], "line_no", parallelism=3).collect()}
    assert got == {k: i for i, k in enumerate(sorted(keys))}


def test_number_rows_keeps_null_keys_first(spark):
    df = spark.createDataFrame([(5,), (None,), (2,)], "k long")
    got = {r.k: r.seq for r in number_rows(df, ["k"], "k").collect()}
    assert got == {None: 0, 2: 1, 5: 2}


def test_number_rows_independent_of_partitioning(spark):
    df = spark.range(0, 3000).select((F.col("id") * 3).alias("k"), (F.col("id") % 2).alias("t"))
    a = number_rows(df.repartition(1), ["k"], "k").orderBy("k").collect()
    b = number_rows(df.repartition(9), ["k"], "k").orderBy("k").collect()
    assert a == b


def test_number_rows_with_groups_and_tiebreak(spark):
    rows = [(p, o, c) for p in (0, 1) for o in range(50) for c in ((None, 2, 1) if o % 10 == 0 else (None,))]
    df = spark.createDataFrame(rows, "p int, o long, c long")
    got = number_rows(df, ["o", "c"], "o", "seq", group_cols=["p"]).collect()
    w = Window.orderBy("p", F.col("o"), F.col("c").asc_nulls_first())
    want = df.withColumn("seq", F.row_number().over(w) - 1).collect()
    assert {(r.p, r.o, r.c): r.seq for r in got} == {(r.p, r.o, r.c): r.seq for r in want}


def test_count_batches_sizes(spark):
    for n, sizes in [(0, []), (999, [999]), (1000, [1000]), (2500, [1000, 1000, 500])]:
        df = spark.range(n).select(F.col("id").alias("line_no"))
        cut = B.cut_batches(number_rows(df, ["line_no"], "line_no"), "seq", 1000)
        got = [r["count"] for r in cut.groupBy("batch_no").count().orderBy("batch_no").collect()]
        assert got == sizes


def _batch_rows(spark, sizes, names=None):
    names = names or [f"rating_batch_1000_{i + 1}.csv" for i in range(len(sizes))]
    rows = [(name, j + 1, 1, 1, 4.0 if j % 2 else 3.0, 0, "t") for name, n in zip(names, sizes) for j in range(n)]
    return spark.createDataFrame(rows, "file_name string, line_in_file int, userId int, movieId int, rating double, "
                                       "timestamp long, title string")


def test_trainable_sets_carry_rows(spark):
    files = B.trainable(B.file_summary(_batch_rows(spark, [60, 39, 1])), 100).orderBy("set_no").collect()
    assert [(r.total_rows, r.trainable) for r in files] == [(60, False), (99, False), (100, True)]


def test_numeric_and_name_order(spark):
    names = ["rating_batch_5_1.csv", "rating_batch_5_2.csv", "rating_batch_5_10.csv"]
    batches = _batch_rows(spark, [3, 3, 3], names)
    numeric = {r.file_name: r.set_no for r in B.file_summary(batches).collect()}
    by_name = {r.file_name: r.set_no for r in B.file_summary(batches, "name").collect()}
    assert [numeric[n] for n in names] == [1, 2, 3]
    assert [by_name[n] for n in names] == [1, 3, 2]


def test_unparseable_file_names_are_kept(spark):
    batches = _batch_rows(spark, [2, 2], ["rating_batch_1_1.csv", "odd name.csv"])
    files = B.file_summary(batches).collect()
    assert sorted(r.set_no for r in files) == [1, 2]
    assert max(r.total_rows for r in files) == 4


def test_like_labels(spark):
    df = spark.createDataFrame([(3.5,), (4.0,), (5.0,), (None,), (5.5,), (3.25,)], "rating double")
    assert [r[0] for r in df.select(B.like_flag(F.col("rating"))).collect()] == [0, 1, 1, 0, 1, 0]


def test_scaling_without_centring(spark):
    df = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0), (3.0, 5.0)], "a double, b double")
    got = scale_by_std(df, ["a", "b"], ["sa", "sb"]).orderBy("a").collect()
    assert [r.sa for r in got] == [1.0, 2.0, 3.0]
    assert [r.sb for r in got] == [0.0, 0.0, 0.0]


def test_message_filter_keeps_every_good_message(spark):
    # made-up topic values, several of them deliberately broken
    values = ["5", "[]", "null", "{bad", '{"userId": 1}', "{}", '{"userId": 2}']
    log = spark.createDataFrame([(0, i, bytearray(v.encode())) for i, v in enumerate(values)] + [(0, 4, b'{"userId": 1}')],
                                "partition int, offset long, value binary")
    c = M.classify(M.distinct_messages(log)).orderBy("offset").collect()
    assert [r.kept for r in c] == [False, False, False, False, True, True, True]
    assert [r.reason for r in c][:4] == ["not_object", "not_object", "not_object", "not_json"]


def test_conformed_columns_skip_empty_objects(spark):
    values = ["{}", '{"a": 1, "b": 2}', '{"b": 3, "c": 4}']
    log = spark.createDataFrame([(0, i, bytearray(v.encode())) for i, v in enumerate(values)],
                                "partition int, offset long, value binary")
    got = M.conformed_columns(M.classify(log)).orderBy("ordinal").collect()
    assert [(r.ordinal, r.column) for r in got] == [(1, "a"), (2, "b")]


def test_request_parsing(spark):
    # made-up request bodies
    bodies = [(1, "like", '{"userId": 1, "movieId": 2}'),
              (2, "like", '[{"userId": 1, "movieId": 2}, {"userId": 3}]'),
              (3, "like", "[]"),
              (4, "rating", '[{"userId": "1", "movieId": 2}, {"movieId": 2, "userId": 5, "x": 1}]'),
              (5, "segment", '{"userId": 1, "movieId": 2, "rating": 4, "extra": "y"}'),
              (6, "segment", '{"userId": 1, "movieId": 2, "rating": "4"}'),
              (7, "like", "not json")]
    df = spark.createDataFrame(bodies, "request_id long, task string, body string")
    parsed = {(r.request_id, r.pos): r for r in R.parse_requests(df).collect()}
    assert parsed[(1, 0)].valid and parsed[(2, 0)].valid and not parsed[(2, 1)].valid
    assert not any(k[0] == 3 for k in parsed)
    assert not parsed[(4, 0)].valid and parsed[(4, 1)].valid and parsed[(4, 1)].userId == 5
    assert parsed[(5, 0)].valid and parsed[(5, 0)].rating == 4.0
    assert not parsed[(6, 0)].valid
    assert not parsed[(7, None)].valid and parsed[(7, None)].reason
    kinds = {r.request_id: (r.kind, r.n_elements) for r in R.classify_bodies(df).collect()}
    assert kinds[1] == ("object", 1) and kinds[2] == ("array", 2) and kinds[3] == ("array", 0)
    assert kinds[7] == ("invalid", 0)
