from pathlib import Path

from pyspark.sql import functions as F

from reelflow.operators import messages as M
from reelflow.schemas import RATINGS, TOPIC_LOG
from reelflow.sources.tables import read_table, stream_folder
from reelflow.streaming import jobs as J
from conftest import data_dir


def _split_files(df, folder, order_col, pieces):
    """Write ``df`` as ``pieces`` files in ``order_col`` order, one append per file."""
    bounds = df.approxQuantile(order_col, [i / pieces for i in range(1, pieces)], 0.0)
    lo = None
    for hi in bounds + [None]:
        part = df
        if lo is not None:
            part = part.where(F.col(order_col) > lo)
        if hi is not None:
            part = part.where(F.col(order_col) <= hi)
        part.coalesce(1).write.mode("append").parquet(folder)
        lo = hi


def test_stream_count_batches_any_trigger_size(spark, scratch):
    ratings = read_table(spark, data_dir("sf0.001"), "ratings")
    _split_files(ratings, f"{scratch}/src", "line_no", 4)
    expected = {r.line_no: i for i, r in enumerate(ratings.orderBy("line_no").collect())}
    for per_trigger in (1, 3):
        got = J.count_batches_stream(spark, stream_folder(spark, f"{scratch}/src", RATINGS, per_trigger),
                                     f"{scratch}/out{per_trigger}", size=100).collect()
        assert {r.line_no: (r.batch_no - 1) * 100 + r.line_in_batch - 1 for r in got} == expected


def test_stream_count_batches_restart(spark, scratch):
    ratings = read_table(spark, data_dir("sf0.001"), "ratings")
    first = ratings.where(F.col("line_no") <= 1500)
    first.coalesce(1).write.parquet(f"{scratch}/src")
    out = f"{scratch}/out"
    J.count_batches_stream(spark, stream_folder(spark, f"{scratch}/src", RATINGS), out, size=1000)
    ratings.where(F.col("line_no") > 1500).coalesce(1).write.mode("append").parquet(f"{scratch}/src")
    got = J.count_batches_stream(spark, stream_folder(spark, f"{scratch}/src", RATINGS), out, size=1000).collect()
    assert len(got) == ratings.count()
    assert sorted((r.batch_no - 1) * 1000 + r.line_in_batch - 1 for r in got) == list(range(len(got)))


def test_stream_decode_drops_repeats_across_micro_batches(spark, scratch):
    log = read_table(spark, data_dir("odd"), "rating_messages").select(*[f.name for f in TOPIC_LOG.fields])
    log.coalesce(1).write.parquet(f"{scratch}/topic")
    log.limit(50).coalesce(1).write.mode("append").parquet(f"{scratch}/topic")  # a repeated export
    J.decode_stream(spark, stream_folder(spark, f"{scratch}/topic", TOPIC_LOG, 1), f"{scratch}/out")
    got = spark.read.parquet(f"{scratch}/out/decoded").drop("batch_id")
    want = M.decode(M.classify(M.distinct_messages(log)))
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0


def test_ingestion_resume_equals_one_run(spark, scratch):
    log = read_table(spark, data_dir("sf0.001"), "rating_messages").select(*[f.name for f in TOPIC_LOG.fields])
    lo, hi = log.agg(F.min("timestamp"), F.max("timestamp")).first()
    cut = lo + (hi - lo) / 3
    topic = f"{scratch}/topic"
    log.where(F.col("timestamp") < F.lit(cut)).write.parquet(topic)
    J.ingest(spark, stream_folder(spark, topic, TOPIC_LOG), f"{scratch}/run", size=100)
    log.where(F.col("timestamp") >= F.lit(cut)).write.mode("append").parquet(topic)
    resumed = J.ingest(spark, stream_folder(spark, topic, TOPIC_LOG), f"{scratch}/run", size=100)
    log.write.parquet(f"{scratch}/whole")
    once = J.ingest(spark, stream_folder(spark, f"{scratch}/whole", TOPIC_LOG), f"{scratch}/once", size=100)
    assert sorted(map(tuple, resumed.collect()), key=str) == sorted(map(tuple, once.collect()), key=str)


def test_closing_again_leaves_unchanged_batch_files_alone(spark, scratch):
    topic, out = f"{scratch}/topic", f"{scratch}/run"
    message = '{"userId": 1, "movieId": 2, "rating": 3, "timestamp": 4, "title": "t"}'.encode()
    log = lambda places: spark.createDataFrame([(p, o, None, message, "t") for p, o in places], TOPIC_LOG).coalesce(1)
    files = lambda: {f: f.stat().st_mtime_ns for f in Path(f"{out}/batches").rglob("part-*.csv")}
    log([(p, o) for p in (0, 1) for o in range(25)]).write.parquet(topic)
    J.ingest(spark, stream_folder(spark, topic, TOPIC_LOG), out, size=10)
    first = files()
    assert len(first) == 5 and J.ingest(spark, stream_folder(spark, topic, TOPIC_LOG), out, size=10).count() == 50 and files() == first
    log([(0, o) for o in range(25, 40)] + [(1, 25)]).write.mode("append").parquet(topic)
    got = J.ingest(spark, stream_folder(spark, topic, TOPIC_LOG), out, size=10).collect()
    places = [(0, o) for o in range(40)] + [(1, o) for o in range(26)]
    assert {(r.partition, r.offset): (r.batch_no, r.line_in_batch) for r in got} == {p: (i // 10 + 1, i % 10 + 1) for i, p in enumerate(places)}
    kept = {f for f in files() if f in first and files()[f] == first[f]}
    assert len(files()) == 7 and {f.parent.name[-6:] for f in kept} == {"_1.csv", "_2.csv"}
    assert {r.run_start for r in J.batch_ledger(spark, out).collect()} == {int(f.parent.name.split("_")[-2]) for f in files()}


def test_stream_batch_summary_matches_batch(spark, scratch):
    from reelflow.plans import batches as PB
    from reelflow.schemas import BATCH_ROWS
    rows = read_table(spark, data_dir("sf0.01"), "rating_batches")
    names = sorted((r.file_name for r in rows.select("file_name").distinct().collect()), reverse=True)
    for name in names:
        rows.where(F.col("file_name") == name).coalesce(1).write.mode("append").parquet(f"{scratch}/src")
    got = J.batch_summary_stream(spark, stream_folder(spark, f"{scratch}/src", BATCH_ROWS, 3), f"{scratch}/out")
    want = PB.batch_summary(spark, data_dir("sf0.01"))
    assert sorted(got.collect()) == sorted(want.collect())


def test_retraining_as_files_arrive_one_by_one_and_after_restart(spark, scratch):
    from reelflow.plans import models
    from reelflow.schemas import BATCH_ROWS
    rows = read_table(spark, data_dir("sf0.001"), "rating_batches")
    names = sorted(r.file_name for r in rows.select("file_name").distinct().collect())
    src, out = f"{scratch}/src", f"{scratch}/out"
    for name in names[:2]:
        rows.where(F.col("file_name") == name).coalesce(1).write.mode("append").parquet(src)
    first = J.retrain_stream(spark, stream_folder(spark, src, BATCH_ROWS, 1), out).collect()
    assert sorted({r.set_no for r in first}) == [1, 2]
    rows.where(F.col("file_name") == names[2]).coalesce(1).write.mode("append").parquet(src)
    final = J.retrain_stream(spark, stream_folder(spark, src, BATCH_ROWS, 1), out).collect()
    keys = [(r.set_no, r.task) for r in final]
    assert len(keys) == len(set(keys)) == 9
    batch = {(r.set_no, r.task): r for r in models.train_model_sets(spark, data_dir("sf0.001")).collect()}
    for r in final:
        assert r.total_rows == batch[(r.set_no, r.task)].total_rows
        assert abs(r.value - batch[(r.set_no, r.task)].value) <= 1e-9


def test_a_file_that_arrives_in_parts_is_trained_as_a_whole(spark, scratch):
    from reelflow.plans import models
    from reelflow.schemas import BATCH_ROWS
    rows = read_table(spark, data_dir("sf0.001"), "rating_batches")
    rows = rows.where(F.col("file_name") == rows.agg(F.min("file_name")).first()[0])
    for part in ("line_in_file % 2 = 0", "line_in_file % 2 = 1"):
        rows.where(part).coalesce(1).write.mode("append").parquet(f"{scratch}/src")
    got = {r.task: r for r in J.retrain_stream(spark, stream_folder(spark, f"{scratch}/src", BATCH_ROWS, 1), f"{scratch}/out").collect()}
    want = models.train_and_save(spark, rows, out=f"{scratch}/whole").collect()
    assert len(want) == len(got) == 3
    assert all(got[r.task].total_rows == r.total_rows and abs(got[r.task].value - r.value) <= 1e-9 for r in want)


def test_streams_read_tables_stored_as_folders_in_any_file_order(spark, scratch):
    ratings = read_table(spark, data_dir("sf0.001"), "ratings")
    middle = ratings.agg(F.percentile_approx("line_no", 0.5)).first()[0]
    ratings.where(F.col("line_no") > middle).coalesce(1).write.parquet(f"{scratch}/ratings.parquet")
    ratings.where(F.col("line_no") <= middle).coalesce(1).write.mode("append").parquet(f"{scratch}/ratings.parquet")
    got = J.stream_count_batches(spark, scratch, size=100, max_files_per_trigger=1)
    want = J.stream_count_batches(spark, data_dir("sf0.001"), size=100)
    assert sorted(got.collect()) == sorted(want.collect()) and got.count() == ratings.count()


def test_enriching_again_publishes_nothing_twice(spark, scratch):
    for _ in range(2):
        events = J.stream_enrich_ratings(spark, data_dir("sf0.001"), out=f"{scratch}/out").count()
        assert spark.read.parquet(f"{scratch}/out/topic").count() == events > 0


def test_model_sets_from_a_topic_that_arrives_in_parts(spark, scratch):
    log = read_table(spark, data_dir("sf0.001"), "rating_messages").select(*[f.name for f in TOPIC_LOG.fields])
    topic = f"{scratch}/topic"
    log.where("offset < 200").write.parquet(topic)
    first = J.train_from_topic(spark, stream_folder(spark, topic, TOPIC_LOG), f"{scratch}/run", size=400)
    before = {r.set_no: r.total_rows for r in first.collect()}
    log.where("offset >= 200").write.mode("append").parquet(topic)
    resumed = {r.set_no: r for r in J.train_from_topic(spark, stream_folder(spark, topic, TOPIC_LOG), f"{scratch}/run", size=400).collect()}
    log.write.parquet(f"{scratch}/whole")
    once = {r.set_no: r for r in J.train_from_topic(spark, stream_folder(spark, f"{scratch}/whole", TOPIC_LOG), f"{scratch}/once", size=400).collect()}
    assert resumed.keys() == once.keys() and max(before.values()) < max(r.total_rows for r in once.values())
    for n, r in once.items():
        assert resumed[n].total_rows == r.total_rows
        assert all(abs(resumed[n][m] - r[m]) <= 1e-9 for m in ("accuracy", "rmse", "silhouette"))
