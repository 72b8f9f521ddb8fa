"""Mix of sources by target weight, as weighted fair queueing of their documents.

Each source is a queue of its documents in a shuffled order. A document's
virtual finish time is the number of its source's words up to its end, divided
by the source's target. All queues are served together in the order of these
times until the total budget is spent. The targets add up to the budget, so
that happens at time 1; the document in service then is taken in part. A
source whose target is above its size is queued again, up to ``MAX_REPEATS``
times in all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelflow.llm.tables import WORD_PATTERN, documents, small_side, stored

WEIGHTS = (1, 2, 3)      # of the sources in the order of their names, repeating
MAX_REPEATS = 3
ROWS_PER_BLOCK = 4096    # documents of a source whose running sum one task takes, about


def source_targets(sizes: DataFrame) -> DataFrame:
    """Targets of ``sizes`` (source, source_size), a row for each source, which share the sum of all sizes by weight.

    A target stops at ``MAX_REPEATS`` times its source's size and the others
    share the rest. So sources fill up in the order of that limit per weight,
    and the first that stays below its limit sets the share for a unit of
    weight.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, WEIGHTS)), (F.row_number().over(by_name) - 1) % len(WEIGHTS) + 1)
    limits = sizes.withColumn("weight", weight).withColumn("limit", F.col("source_size") * MAX_REPEATS)
    by_fill = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before, everything = by_fill.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    filled = limits.select("*", F.coalesce(F.sum("limit").over(before), F.lit(0)).alias("full"),
                           (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0))).alias("open_weight"),
                           F.sum("source_size").over(everything).alias("budget"))
    share = (F.col("budget") - F.col("full")) / F.col("open_weight")
    level = F.max(F.when(share * F.col("weight") <= F.col("limit"), share)).over(everything)
    return filled.select("source", "source_size", F.least(F.col("limit").cast("double"), level * F.col("weight")).alias("target"))


def schedule(docs: DataFrame, seed: int = 0, also: tuple[str, ...] = ()) -> DataFrame:
    """The queue of ``docs`` (doc_id, source, text): one row per document.

    Returns the columns ``also``, doc_id, source, size, source_size, target, ``before`` (words of its
    source queued ahead), ``finish`` (virtual finish time of its first pass)
    and ``taken`` (words that the mix takes from it over all passes). Null
    texts have size 0, and a null source is a source of its own.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast("long")
    rows = stored(docs.select(*also, "doc_id", "source", size.alias("size")).withColumn("place", F.xxhash64(F.lit(seed), "doc_id", "size")), "mix-sizes")
    totals = rows.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("rows"))
    targets = source_targets(totals.select("source", "source_size")).withColumnRenamed("source", "own")

    # Running sums by blocks of the shuffled order: a source is never summed in one task.
    blocks = F.pow(F.lit(2.0), F.ceil(F.log2(F.lit(1) + F.col("rows") / ROWS_PER_BLOCK)))
    cut = totals.select(F.col("source").alias("own"), (F.lit(2.0**64) / blocks).alias("width"))
    blocked = (rows.join(cut, rows["source"].eqNullSafe(cut["own"])).drop("own")
               .withColumn("block", F.floor((F.col("place").cast("double") + F.lit(2.0**63)) / F.col("width"))))
    sums = blocked.groupBy("source", "block").agg(F.sum("size").alias("block_size"))
    ahead = sums.select(F.col("source").alias("own"), F.col("block").alias("own_block"), (F.sum("block_size").over(
        Window.partitionBy("source").orderBy("block")) - F.col("block_size")).alias("ahead"))
    within = Window.partitionBy("source", "block").orderBy("place", "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    summed = blocked.withColumn("inside", F.sum("size").over(within) - F.col("size"))
    placed = (summed.join(ahead, summed["source"].eqNullSafe(ahead["own"]) & (summed["block"] == ahead["own_block"])).drop("own", "own_block")
              .join(targets, F.col("source").eqNullSafe(F.col("own"))).withColumn("before", F.col("ahead") + F.col("inside")))
    return (placed.withColumn("finish", (F.col("before") + F.col("size")) / F.greatest("target", F.lit(1e-9)))
            .withColumn("taken", sum((_served(n) for n in range(MAX_REPEATS)), F.lit(0)))
            .select(*also, "doc_id", "source", "size", "source_size", "target", "before", "finish", "taken"))


def _served(repeat: int) -> F.Column:
    """Words taken from a document in a pass over its source: up to all, as far as the target reaches."""
    left = F.round("target").cast("long") - F.col("source_size") * repeat - F.col("before")
    return F.greatest(F.lit(0), F.least(F.col("size"), left))


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mix over all documents: doc_id, size, source_size, target, taken and finish, in the order of service."""
    return schedule(documents(spark, data_dir)).select("doc_id", "size", "source_size", "target", "taken", "finish").orderBy("finish", "doc_id")


def mixed_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The mixed corpus: a row for each time that a document is taken, sorted over all sources by finish time.

    Adds ``mix_repeat``, ``mix_finish`` and ``mix_words`` to the columns of
    ``docs``. A document that the budget cuts short has its first
    ``mix_words`` words, with single blanks between them, as text.
    """
    kept = stored(docs.withColumn("mix_row", F.monotonically_increasing_id()), "mix-texts")
    served = F.array(*(F.struct(F.lit(n).alias("mix_repeat"), _served(n).alias("mix_words"),
                                (F.col("finish") + F.col("source_size") * n / F.greatest("target", F.lit(1e-9))).alias("mix_finish"))
                       for n in range(MAX_REPEATS)))
    passes = stored(schedule(kept, also=("mix_row",)).select("mix_row", F.col("size").alias("mix_size"), F.explode(served).alias("pass"))
                    .select("mix_row", "mix_size", "pass.*").where("mix_words > 0"), "mix-passes")
    start = F.array_join(F.slice(F.regexp_extract_all("text", F.lit(WORD_PATTERN), F.lit(0)), 1, F.col("mix_words").cast("int")), " ")
    return (kept.join(small_side(passes, 64), "mix_row").withColumn("text", F.when(F.col("mix_words") < F.col("mix_size"), start).otherwise(F.col("text")))
            .select(*docs.columns, "mix_repeat", "mix_finish", "mix_words").orderBy("mix_finish"))
