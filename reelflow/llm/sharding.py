"""Shards of about equal bytes, cut by metadata as the leaves of a k-d tree.

Documents are points whose dimensions are their metadata. The tree divides the
node's documents at the weighted median of the dimension in which they spread
widest, and so on until a leaf holds the bytes of one shard. Documents that are
alike in language, source and length so end up in the same or in nearby shards.

A median is found by sums over bins: first over bins of the dimension, then,
inside the bin that holds the median, over bins of the texts' checksums, and
inside that over bins of the rows' hashes. Each is one aggregation for all
nodes of a level, and a value that a third of all rows share is divided like
any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelflow.llm.tables import documents, free_name, small_side, stored

SHARDS = 16
BINS = 4096            # of a dimension, and of the rows with one text
TEXT_BINS = 1 << 16
ROWS_PER_BLOCK = 1024  # documents of a shard that one task numbers, about


def text_size(text: str = "text") -> Column:
    """UTF-8 bytes of the text and one more; 1 for a null text."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long")


def metadata(docs: DataFrame) -> list[Column]:
    """The dimensions of documents: language, source and length, by its logarithm."""
    return [F.col("lang"), F.col("source"), F.log(text_size().cast("double"))]


def keyed(docs: DataFrame, dimensions: list[Column], also: list[Column]) -> DataFrame:
    """What the tree needs to know of each row, with the columns ``also``.

    A dimension reads from 0 to 1: a number by its place between the least and
    the greatest, any other value by its hash. A missing number is at 0.
    """
    axes, crc = _axes(dimensions), F.crc32(F.coalesce("text", F.lit("")).cast("binary"))
    kinds = {f.name: f.dataType for f in docs.select(*[d.alias(x) for x, d in zip(axes, dimensions)]).schema}
    numbers = [x for x in axes if isinstance(kinds[x], T.NumericType)]
    values = [F.nanvl(d.cast("double"), F.lit(None)) if x in numbers else F.pmod(F.xxhash64(d), F.lit(1 << 31)) / float(1 << 31)
              for x, d in zip(axes, dimensions)]
    rows = stored(docs.select(*also, text_size().alias("size"), crc.alias("text_crc32"),
                              F.pmod(F.xxhash64(F.lit(1), crc), F.lit(TEXT_BINS)).cast("int").alias("text_bin"),
                              F.pmod(F.xxhash64(F.lit(2), "doc_id", crc), F.lit(BINS)).cast("int").alias("row_bin"),
                              *[v.alias(x) for x, v in zip(axes, values)]), "shard-keys")
    ends = rows.agg(F.count("*"), *[f(x).alias(f"{n}_{x}") for x in numbers for n, f in (("low", F.min), ("high", F.max))]).first()
    low = {x: ends[f"low_{x}"] or 0.0 for x in numbers}
    width = {x: (ends[f"high_{x}"] or 0.0) - low[x] or 1.0 for x in numbers}
    return rows.withColumns({x: F.coalesce((F.col(x) - low[x]) / width[x], F.lit(0.0)) for x in numbers})


def _axes(dimensions: list[Column]) -> list[str]:
    return [f"x{i}" for i in range(len(dimensions))]


def _bin(axes: list[str]) -> Column:
    """The row's bin on the widest dimension of its node."""
    x = F.element_at(F.array(*axes), F.col("axis") + 1)
    return F.when(F.col("width") > 0, F.least(F.lit(BINS - 1), F.floor((x - F.col("low")) / F.col("width") * BINS))).otherwise(0).cast("int")


def _median(rows: DataFrame, nodes: DataFrame, place: str) -> DataFrame:
    """``nodes`` with the bin ``place`` in which their lower side ends, the bin's bytes, and how many of these it takes."""
    sums = rows.groupBy("shard", place).agg(F.sum("size").alias("bytes"))
    before = F.sum("bytes").over(Window.partitionBy("shard").orderBy(place)) - F.col("bytes")
    ends = (sums.withColumn("before", before).join(F.broadcast(nodes.select("shard", "lower")), "shard")
            .where("before < lower and lower <= before + bytes").select("shard", place, "bytes", (F.col("lower") - F.col("before")).alias("lower")))
    return stored(nodes.drop("lower", "bytes").join(F.broadcast(ends), "shard"), "shard-medians")


def next_level(rows: DataFrame, axes: list[str]) -> DataFrame:
    """``rows`` with the first shard of their node and its number of shards (``shard``, ``span``), after dividing every node in two."""
    ranges = rows.where("span > 1").groupBy("shard", "span").agg(
        F.sum("size").alias("total"), *[f(x).alias(f"{n}_{x}") for x in axes for n, f in (("low", F.min), ("high", F.max))])
    widest = F.array_max(F.array(*[F.struct((F.col(f"high_{x}") - F.col(f"low_{x}")).alias("width"), F.lit(-i).alias("at"), F.col(f"low_{x}").alias("low"))
                                   for i, x in enumerate(axes)]))
    half = F.floor(F.col("span") / 2).cast("int")
    lower = F.greatest(F.lit(1), F.round(F.col("total") * (half / F.col("span")))).cast("long")
    nodes = stored(ranges.withColumn("w", widest).select("shard", half.alias("half"), (1 - F.col("w.at")).alias("axis"), "w.low", "w.width", lower.alias("lower")), "shard-nodes")

    # A node is divided for every two shards at most, so the tables of nodes stay below the number of shards.
    x = F.element_at(F.array(*axes), F.col("axis"))
    place = F.when(F.col("width") > 0, F.least(F.lit(BINS - 1), F.floor((x - F.col("low")) / F.col("width") * BINS))).otherwise(0).cast("int")
    binned = stored(rows.join(F.broadcast(nodes.drop("lower")), "shard", "left").withColumn("bin", place).drop("axis", "low", "width"), "shard-bins")
    nodes = nodes.select("shard", "lower")
    inside = binned.where("span > 1")
    for at in ("bin", "text_bin", "row_bin"):
        nodes = _median(inside, nodes, at)
        inside = inside.join(F.broadcast(nodes.select("shard", at)), ["shard", at])
    last = F.when(F.col("lower") * 2 >= F.col("bytes"), F.col("row_bin")).otherwise(F.col("row_bin") - 1)
    cuts = nodes.select("shard", F.struct("bin", "text_bin", last.alias("row_bin")).alias("cut"))
    upper = F.coalesce(F.struct("bin", "text_bin", "row_bin") > F.col("cut"), F.lit(False))
    return (binned.join(F.broadcast(cuts), "shard", "left")
            .select(*[c for c in rows.columns if c not in ("shard", "span")], F.when(upper, F.col("shard") + F.col("half")).otherwise(F.col("shard")).alias("shard"),
                    F.when(upper, F.col("span") - F.col("half")).otherwise(F.coalesce("half", F.lit(1))).alias("span")))


def shard_by_metadata(docs: DataFrame, shards: int | None = None, target_bytes: int = 1 << 28, dimensions: list[Column] | None = None,
                      also: tuple[str, ...] = ()) -> DataFrame:
    """The shard of every row of ``docs`` (doc_id, text, lang, source): ``also``, doc_id, size, text_crc32, shard and slot.

    There are ``shards`` shards, or as many as leave each about
    ``target_bytes``. ``slot`` numbers the rows of a shard from 0, in an order
    that only the rows decide. Copies of a text with the same metadata share a
    shard, unless a cut falls on them. Null texts are empty, and missing metadata is a
    value like any other. Rows with equal doc_id and text stay together; of
    such rows any may come first. No rows give no shards.
    """
    dimensions = dimensions or metadata(docs)
    axes = _axes(dimensions)
    rows = keyed(docs, dimensions, [F.col(c) for c in ("doc_id", *also)])
    if shards is None:
        shards = max(1, -(-(rows.agg(F.sum("size")).first()[0] or 0) // target_bytes))
    kept = ("doc_id", *also, "size", "text_crc32")
    rows = rows.withColumns({"shard": F.lit(0), "span": F.lit(shards)})
    for _ in range((shards - 1).bit_length()):
        rows = next_level(rows, axes)
    placed = stored(rows.select(*kept, "shard"), "shard-rows")
    counts = placed.groupBy("shard").agg(F.ceil(F.count("*") / ROWS_PER_BLOCK).alias("blocks"))
    order = F.xxhash64(F.lit(3), "doc_id", "text_crc32")
    blocked = placed.join(F.broadcast(counts), "shard").withColumn("order", order).withColumn("block", F.pmod("order", "blocks")).drop("blocks")
    sizes = blocked.groupBy("shard", "block").agg(F.count("*").alias("n"))
    before = sizes.select("shard", "block", (F.sum("n").over(Window.partitionBy("shard").orderBy("block")) - F.col("n")).alias("before"))
    inside = F.row_number().over(Window.partitionBy("shard", "block").orderBy("order", "doc_id", "text_crc32")) - 1
    return (blocked.withColumn("inside", inside).join(small_side(before, 24), ["shard", "block"])
            .select(*also, "doc_id", "size", "text_crc32", "shard", (F.col("before") + F.col("inside")).cast("long").alias("slot")))


def write_shards(docs: DataFrame, folder: str, shards: int | None = None, target_bytes: int = 1 << 28) -> str:
    """Write ``docs`` to ``folder``, a subfolder for each shard, with the rows in the order of their slots.

    Returns the name of the column that tells the shard: ``shard``, followed by
    underscores if ``docs`` has such a column itself.
    """
    spark = docs.sparkSession
    row, shard, slot = (free_name(docs, name) for name in ("row_id", "shard", "slot"))
    kept = stored(docs.withColumn(row, F.monotonically_increasing_id()), "shard-texts")
    places = shard_by_metadata(kept.select("doc_id", "text", "lang", "source", F.col(row).alias("row_id")), shards, target_bytes, also=("row_id",))
    named = places.select(F.col("row_id").alias(row), F.col("shard").alias(shard), F.col("slot").alias(slot))
    (kept.join(named, row).repartitionByRange(shard, slot).sortWithinPartitions(shard, slot).drop(row, slot)
     .write.partitionBy(shard).parquet(folder))
    return shard


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 16 shards of about equal bytes: doc_id, size, text_crc32, law, shard, slot and grown_shard, which this law leaves null."""
    placed = shard_by_metadata(documents(spark, data_dir), SHARDS)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
