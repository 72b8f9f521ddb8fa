"""Near-duplicate documents by MinHash bands and odd sketches.

A document is the set of its runs of a few words. MinHash samples of the set
are cut into bands, as many as the wanted similarity needs; documents that agree on a band may be alike.
The samples are also folded into an odd sketch, a bitmap that holds for each
bit whether an odd number of samples fell on it. Samples that two documents
share cancel out when their sketches are combined by XOR, so the number of
bits left tells how many samples differ, most precisely for documents that
are much alike. Pairs that pass this test are compared on their full sets.

Documents with equal sets stand for each other. Those that bands connect form
families, which are compared in parts of bounded size. Within a part, a pair
that other links already connect is not compared, so that a large group of
copies costs one link for each document.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelflow.llm.components import connected_components
from reelflow.llm.tables import documents, share_code, small_side, stored
from reelflow.llm.word_hashes import WordHashes, run_hashes, scramble, text_words

ROWS = 5                 # samples in a band
MISSED = 1e-6            # chance that two documents at the threshold miss each other in all bands
SKETCH_BITS = 1024
PART_SHINGLES = 1 << 19  # shingles of a family that are compared at once, about
_WORDS = WordHashes()


class Likeness:
    """Compares texts by their runs of ``shingle`` words, which are alike from ``similar`` per cent of the union in common."""

    def __init__(self, shingle: int, similar: int):
        self.shingle, self.similar = shingle, similar
        share = similar / 100
        self.bands = math.ceil(math.log(MISSED) / math.log(1 - share ** ROWS))
        self.hashes = self.bands * ROWS
        draw = np.random.default_rng(7)
        self.factors = draw.integers(0, 2**63, self.hashes, np.uint64) * np.uint64(2) + np.uint64(1)
        self.masks = draw.integers(0, 2**63, self.hashes, np.uint64)
        # Samples that may differ in a pair that is compared: the average at the threshold and over five deviations more.
        differing = math.ceil(self.hashes * (1 - share) + 5.6 * math.sqrt(self.hashes * share * (1 - share)))
        # Bits that differ, on average, between sketches of which so many samples differ, and four deviations more.
        self.most_bits = SKETCH_BITS / 2 * (1 - math.exp(-4 * differing / SKETCH_BITS)) + 0.4 * differing

    def shingles(self, text: str | None) -> np.ndarray:
        """Sorted hashes of the distinct runs of words; of the whole text if it is shorter than one, and none without words."""
        words = text_words(text, lower=True)
        return np.unique(run_hashes(_WORDS.of(words), min(self.shingle, len(words)))) if words else np.zeros(0, np.uint64)

    def samples(self, own: np.ndarray) -> np.ndarray:
        """The MinHash samples of a set that isn't empty."""
        least = np.full(self.hashes, np.iinfo(np.uint64).max, np.uint64)
        for at in range(0, len(own), 2048):
            part = (own[None, at:at + 2048] ^ self.masks[:, None]) * self.factors[:, None]
            np.minimum(least, part.min(axis=1), out=least)
        return least

    def odd_sketch(self, sample: np.ndarray) -> np.ndarray:
        """Parity of the number of samples on each bit."""
        bit = scramble(sample ^ self.factors) % np.uint64(SKETCH_BITS)
        return np.packbits(np.bincount(bit.astype(np.int64), minlength=SKETCH_BITS) & 1)

    def signatures(self, texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            own = self.shingles(text)
            if len(own):
                sample = self.samples(own)
                folded = scramble(sample.reshape(self.bands, ROWS) * self.factors[:ROWS]).sum(axis=1, dtype=np.uint64)
                bands = scramble(folded + self.masks[:self.bands]).view(np.int64)
                same = (int(own.sum(dtype=np.uint64).view(np.int64)), int(np.bitwise_xor.reduce(scramble(own)).view(np.int64)))
                rows.append((len(own), *same, bands, self.odd_sketch(sample).tobytes()))
            else:
                rows.append((0, 0, 0, None, None))
        return pd.DataFrame(rows, columns=["n_shingles", "set_a", "set_b", "bands", "sketch"])

    def links(self, part: pd.DataFrame) -> pd.DataFrame:
        """Links that connect all alike documents of a part: between its two sides, or within it if it has one."""
        ids, side = part["node"].to_numpy(), part["side"].to_numpy()
        sketches = np.frombuffer(b"".join(part["sketch"]), np.uint64).reshape(len(part), -1)
        own = [self.shingles(t) for t in part["text"]]
        _, group = np.unique(ids, return_inverse=True)
        one_side, found = (side == side[0]).all(), []
        for i in range(len(part) - 1):
            apart = group[i + 1:] != group[i]
            if not one_side:
                apart &= side[i + 1:] != side[i]
            others = i + 1 + np.flatnonzero(apart)
            bits = np.bitwise_count(sketches[others] ^ sketches[i]).sum(axis=1)
            near = bits <= self.most_bits
            for j in others[near][np.argsort(bits[near], kind="stable")]:
                if group[i] != group[j]:
                    at = np.searchsorted(own[i], own[j])
                    common = int((own[i].take(at, mode="clip") == own[j]).sum())
                    if 100 * common >= self.similar * (len(own[i]) + len(own[j]) - common):
                        found.append((ids[i], ids[j]))
                        group[group == group[j]] = group[i]
        return pd.DataFrame(found, columns=["a", "b"], dtype="int64")


def near_duplicates(docs: DataFrame, shingle: int = 3, similar: int = 85) -> DataFrame:
    """One row for every row of ``docs`` (doc_id, text): doc_id, n_shingles, component_id and kept.

    Two documents are linked when their runs of ``shingle`` words have at least
    ``similar`` per cent of their union in common.

    ``component_id`` is the smallest doc_id that links lead to, and ``kept``
    tells that it is the document's own. Texts without words are linked with
    nothing. Rows without a doc_id link no others; they have no component and
    are kept. Repeated rows get equal results.
    """
    spark = docs.sparkSession
    share_code(spark)
    likeness = Likeness(shingle, similar)

    @F.pandas_udf("n_shingles long, set_a long, set_b long, bands array<long>, sketch binary")
    def signature(texts: pd.Series) -> pd.DataFrame:
        return likeness.signatures(texts)

    def linked(part: pd.DataFrame) -> pd.DataFrame:
        return likeness.links(part)

    signed = stored(docs.select(F.col("doc_id").cast("long").alias("doc_id"), signature("text").alias("s")).select("doc_id", "s.*"), "near-signatures")
    usable = signed.where("doc_id is not null and n_shingles > 0")
    sets = stored(usable.groupBy("set_a", "set_b", "n_shingles").agg(
        F.min_by(F.struct("doc_id", "bands", "sketch"), "doc_id").alias("first")).select("set_a", "set_b", "n_shingles", "first.*"), "near-sets")

    banded = sets.select("doc_id", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.min("doc_id").alias("hub"), F.max("doc_id").alias("last")).where("hub < last").drop("last")
    families = stored(connected_components(banded.join(shared, "band").select(F.col("doc_id").alias("a"), F.col("hub").alias("b"))), "near-families")

    members = sets.join(families, sets["doc_id"] == families["node"]).select("node", "component", "n_shingles", "sketch")
    parts = members.groupBy("component").agg(F.ceil(F.sum("n_shingles") / PART_SHINGLES).cast("int").alias("parts"))
    placed = stored(members.join(parts, "component").withColumn("own", F.pmod(F.xxhash64("node"), "parts").cast("int")), "near-members")
    texts = docs.select(F.col("doc_id").cast("long").alias("node"), "text").join(small_side(placed, 200), "node")
    # Each part meets itself and every other part of its family once.
    pairs = (texts.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
             .select("node", "text", "sketch", "component", F.col("own").alias("side"),
                     F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high")))
    links = pairs.groupBy("component", "low", "high").applyInPandas(linked, "a long, b long")
    found = connected_components(links)
    named = (sets.join(found, sets["doc_id"] == found["node"], "left")
             .select("set_a", "set_b", "n_shingles", F.coalesce("component", "doc_id").alias("set_component")))
    return (signed.join(named, ["set_a", "set_b", "n_shingles"], "left")
            .withColumn("component_id", F.when(F.col("n_shingles") > 0, F.when(F.col("doc_id").isNotNull(), F.col("set_component"))).otherwise(F.col("doc_id")))
            .select("doc_id", "n_shingles", "component_id", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)).alias("kept")))


def find_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents: doc_id, n_shingles, component_id and kept."""
    return near_duplicates(documents(spark, data_dir).select("doc_id", "text"))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document with the smallest doc_id of every group of near-duplicates, and all that are like no other.

    Documents are alike from 80 per cent of their runs of five words in common,
    which also finds a copy with a fifth more text.

    Rows that repeat a doc_id count as one document. Those without one stay.
    """
    found = stored(near_duplicates(docs.select("doc_id", "text"), shingle=5, similar=80), "near-kept")
    dropped = found.where("not kept").select(F.col("doc_id")).distinct()
    repeated = found.where("kept and doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id")
    kept = docs.join(small_side(dropped, 16), "doc_id", "left_anti")
    repeated = small_side(repeated, 16)
    return (kept.join(repeated, "doc_id", "left_anti").select(docs.columns)
            .unionByName(kept.join(repeated, "doc_id", "left_semi").select(docs.columns).dropDuplicates(["doc_id"])))
