"""Shards by metadata over small tables made up for these tests."""

import random
from collections import Counter, defaultdict
from zlib import crc32

import pytest
from pyspark.sql import functions as F

from reelflow.llm import sharding

DOCS = "doc_id long, text string, lang string, source string, shard string"


@pytest.fixture(scope="module")
def rows():
    """A source with a third of the rows, a text with hundreds of copies, null and empty values, and a repeated row."""
    draw = random.Random(5)
    texts = ["copy " * 20 if i % 3 == 0 else "é" * draw.randint(0, 400) for i in range(900)]
    made = [(i, t, draw.choice(("en", "de", None)), "hot" if i % 3 else f"s{i % 17}", "a column of the user's") for i, t in enumerate(texts)]
    return [*made, (900, None, None, None, None), (901, "", "en", "hot", None), (None, "no id", "en", "hot", None), made[5], made[5]]


def test_shards_hold_equal_bytes(spark, rows):
    got = sharding.shard_by_metadata(spark.createDataFrame(rows, DOCS), 6).collect()
    size = lambda text: len((text or "").encode()) + 1
    assert Counter((r.doc_id, r["size"], r.text_crc32) for r in got) == Counter((i, size(t), crc32((t or "").encode())) for i, t, *_ in rows)
    shards = defaultdict(list)
    for r in got:
        shards[r.shard].append(r)
    wanted = sum(r["size"] for r in got) / 6
    assert sorted(shards) == list(range(6)) and all(abs(sum(r["size"] for r in own) - wanted) < 0.04 * wanted for own in shards.values())
    assert all(sorted(r.slot for r in own) == list(range(len(own))) for own in shards.values())
    again = sharding.shard_by_metadata(spark.createDataFrame(rows[::-1], DOCS).repartition(7), 6).collect()
    assert sorted(map(str, again)) == sorted(map(str, got))


def test_a_cut_follows_the_widest_dimension(spark):
    docs = spark.createDataFrame([(i, "x", i / 1000, float(i % 2)) for i in range(100)] + [(100, "x", 9.0, 0.5)], "doc_id long, text string, narrow double, wide double")
    got = sharding.shard_by_metadata(docs, 2, dimensions=[F.log("narrow"), F.col("wide")]).collect()
    # Numbers reach from 0 to 1 on both, but the first has a far value and a missing one, the logarithm of 0.
    assert Counter(r.shard for r in got) in ({0: 50, 1: 51}, {0: 51, 1: 50})
    got = sharding.shard_by_metadata(docs.where("doc_id < 100"), 2, dimensions=[F.lit(None).cast("double"), F.col("wide")]).collect()
    assert all(r.shard == r.doc_id % 2 for r in got)


def test_target_bytes_and_empty_tables(spark, rows):
    docs = spark.createDataFrame(rows, DOCS)
    total = sum(len((t or "").encode()) + 1 for _, t, *_ in rows)
    assert sharding.shard_by_metadata(docs, target_bytes=total // 2 + 1).agg(F.max("shard")).first()[0] == 1
    assert sharding.shard_by_metadata(docs.limit(0), 2).count() == 0
    assert {r.shard for r in sharding.shard_by_metadata(docs, target_bytes=1 << 40).collect()} == {0}


def test_written_shards_keep_rows_and_columns(spark, rows, scratch):
    docs = spark.createDataFrame(rows, DOCS)
    column = sharding.write_shards(docs, f"{scratch}/shards", 2)
    read = spark.read.parquet(f"{scratch}/shards")
    assert column == "shard_" and {r[0] for r in read.select(column).distinct().collect()} == {0, 1}
    assert Counter(map(tuple, read.select(docs.columns).collect())) == Counter(rows)
