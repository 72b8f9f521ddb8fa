r"""Benchmark passages in training documents, found with a positional inverted index.

The index holds a posting (term, document, position) for every training word
that also occurs in the benchmark. Each window of benchmark words is looked up
by its two rarest terms: their posting lists, shifted by the terms' places in
the item, are intersected, which leaves the few places of documents where an
item may lie. There the postings of all the item's terms are compared.

A window whose words are all in place is an exact phrase match. One with at
least ``NEAR`` of them in place is a proximity match, reported but not counted
as contamination.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelflow.llm.tables import documents, small_side, stored
from reelflow.sources.tables import read_table

WINDOW = 13
NEAR = 0.75
WORST_SHARE = 20   # a document is contaminated when at least one word in WORST_SHARE is in a benchmark window
_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_WORD_ANY_CASE = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_DOC = ["doc", "text_id"]


def _terms(text: str) -> Column:
    """Hashes of the words, with A to Z in lower case and no other letter changed."""
    plain = F.length(text) == F.octet_length(text)
    lower = F.when(plain, F.lower(text)).otherwise(F.translate(text, _UPPER, _LOWER))
    return F.regexp_extract_all(lower, F.lit(_WORD), F.lit(0))


def _keyed(docs: DataFrame) -> DataFrame:
    """Documents are told apart by hashes of id and text, which are never null, so that repeated and missing ids do no harm."""
    return docs.select("doc_id", "text", F.xxhash64("doc_id").alias("doc"), F.xxhash64("text").alias("text_id"))


def item_terms(benchmark: DataFrame) -> DataFrame:
    """(item, item_id, width, at, term) for every word of the benchmark; ``item`` tells rows with equal ids apart."""
    words = (benchmark.select("item_id", F.xxhash64("item_id", "text").alias("item"), _terms("text").alias("words")).distinct()
             .withColumn("width", F.least(F.lit(WINDOW), F.size("words"))))
    return words.select("item", "item_id", "width", F.posexplode("words").alias("at", "word")).withColumn("term", F.xxhash64("word")).drop("word")


def postings(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """The positional index of ``docs`` (doc_id, text) for the given terms: term, doc, text_id and place."""
    words = _keyed(docs).select(*_DOC, F.posexplode(_terms("text")).alias("place", "word"))
    vocabulary = small_side(terms.select("term").distinct(), 32)
    return words.select(*_DOC, "place", F.xxhash64("word").alias("term")).join(vocabulary, "term")


def _rarest_two(items: DataFrame, index: DataFrame) -> DataFrame:
    """(item, at, term) of the two rarest terms of every window; none of windows with a term that no document has."""
    counted = items.join(index.groupBy("term").count(), "term", "left").withColumn("count", F.coalesce("count", F.lit(0)))
    starts = counted.withColumn("start", F.explode(F.sequence(F.greatest(F.lit(0), F.col("at") - WINDOW + 1), F.col("at"))))
    whole = starts.groupBy("item", "start").agg(
        F.count("*").alias("n"), F.min("width").alias("width"), F.min("count").alias("least"),
        F.slice(F.sort_array(F.collect_list(F.struct("count", "at", "term"))), 1, 2).alias("rarest")).where("n = width and least > 0")
    return whole.select("item", "width", F.explode("rarest").alias("r")).select("item", "width", "r.at", "r.term").distinct()


def benchmark_matches(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Document words that benchmark windows match: doc, text_id, item_id, place, ``exact`` and ``near``."""
    items = stored(item_terms(benchmark), "benchmark-terms")
    index = stored(postings(docs, items), "benchmark-postings")
    shift = (F.col("place") - F.col("at")).alias("shift")
    rare = _rarest_two(items, index)
    found = (index.join(small_side(rare, 48), "term").select(*_DOC, "item", "width", "at", shift)
             .groupBy(*_DOC, "item", "shift").agg(F.count("*").alias("n"), F.min("width").alias("width"))
             .where("n >= least(2, width)").select(*_DOC, "item", "shift"))
    expected = stored(found.join(items, "item").withColumn("place", F.col("shift") + F.col("at")).where("place >= 0"), "benchmark-places")
    in_place = small_side(expected, 96).join(index, [*_DOC, "place", "term"]).distinct()
    line = Window.partitionBy(*_DOC, "item", "shift").orderBy("at")
    ahead = in_place.withColumn("together", F.count("*").over(line.rangeBetween(0, WINDOW - 1)))
    behind = line.rangeBetween(1 - WINDOW, 0)
    return ahead.select(*_DOC, "item_id", "place", F.max(F.col("together") == F.col("width")).over(behind).alias("exact"),
                        F.max(F.col("together") >= NEAR * F.col("width")).over(behind).alias("near"))


def contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row for every row of ``docs`` (doc_id, text): how much of it benchmark windows match.

    Returns doc_id, doc and text_id (hashes of the id and the text), n_words, n_hit, n_items, items_sha256 (of the
    items' ids), contaminated, and n_near_items, the items with a proximity
    match only. Null and empty texts have no words and match nothing. Rows
    without a doc_id are searched like all others.
    """
    matches = stored(benchmark_matches(docs, benchmark), "benchmark-matches")
    by_item = matches.groupBy(*_DOC, "item_id").agg(F.max("exact").alias("exact"), F.max("near").alias("near"))
    items = by_item.groupBy(*_DOC).agg(
        F.count_if("exact").alias("n_items"), F.count_if(F.col("near") & ~F.col("exact")).alias("n_near_items"),
        F.array_join(F.sort_array(F.collect_list(F.when(F.col("exact"), F.col("item_id").cast("string")))), ",").alias("ids"))
    hits = matches.where("exact").groupBy(*_DOC).agg(F.count_distinct("place").alias("n_hit"))
    none = F.lit(0).cast("long")
    return (_keyed(docs).select("doc_id", *_DOC, F.coalesce(F.regexp_count("text", F.lit(_WORD_ANY_CASE)), F.lit(0)).cast("long").alias("n_words"))
            .join(items, _DOC, "left").join(hits, _DOC, "left")
            .select("doc_id", *_DOC, "n_words", F.coalesce("n_hit", none).alias("n_hit"), F.coalesce("n_items", none).alias("n_items"),
                    F.sha2(F.coalesce("ids", F.lit("")), 256).alias("items_sha256"),
                    F.coalesce((F.col("n_hit") > 0) & (WORST_SHARE * F.col("n_hit") >= F.col("n_words")), F.lit(False)).alias("contaminated"),
                    F.coalesce("n_near_items", none).alias("n_near_items")))


def find_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark contamination of every document."""
    return contamination(documents(spark, data_dir).select("doc_id", "text"), read_table(spark, data_dir, "benchmark")).drop(*_DOC)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents that aren't contaminated by the benchmark."""
    found = contamination(docs.select("doc_id", "text"), read_table(spark, data_dir, "benchmark"))
    bad = small_side(stored(found.where("contaminated").select(*_DOC).distinct(), "benchmark-contaminated"), 24)
    return docs.join(bad, (F.xxhash64(docs["doc_id"]) == bad["doc"]) & (F.xxhash64(docs["text"]) == bad["text_id"]), "left_anti")
