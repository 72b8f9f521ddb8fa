"""Removal of passages that repeat across documents, found by fixed-block anchors.

Every document is cut into blocks of ``BLOCK`` words, without overlap, and the
blocks are indexed. A passage of ``2 * BLOCK`` words holds a whole block of
its own document wherever it starts, so two documents that share one find
each other when every run of ``BLOCK`` words of each is looked up in the index.
Around the hits, windows of ``2 * BLOCK`` words are compared over the whole
corpus. Adjoining repeated windows make up the maximal repeat. All but the
document with the smallest doc_id lose its words.

A Bloom filter that grows with the number of blocks picks the runs to look up.
It may let a run through that has no block, never the reverse, and a join with
the blocks drops such runs before any window is made of them. At
``MOST_FILTER_BITS`` it stops growing, as every Python worker holds it, and
lets more runs through.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelflow.llm.tables import documents, share_code, small_side, stored
from reelflow.llm.word_hashes import WordHashes, run_hashes, scramble, text_words

BLOCK = 25
WINDOW = 2 * BLOCK
BITS_PER_BLOCK = 12    # bits of the filter for each block, at least, which lets about one run in a hundred through by chance
MOST_FILTER_BITS = 30  # the filter has 2**MOST_FILTER_BITS bits at most
_PROBES = tuple(np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9))
_HASHES = WordHashes()
_DOC = ["doc_id", "text_id"]  # rows are told apart by id and a hash of the text, as several may lack an id or share one


def _cells(hashes: np.ndarray, log_bits: int) -> list[np.ndarray]:
    """The places of each hash in a filter of ``2**log_bits`` bits."""
    return [(scramble(hashes * p) >> np.uint64(64 - log_bits)).astype(np.int64) for p in _PROBES]


def _has(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    found = np.ones(len(hashes), bool)
    for cell in _cells(hashes, len(bits).bit_length() + 2):
        found &= (bits[cell >> 3] >> (cell & 7).astype(np.uint8)) & 1 == 1
    return found


def _blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = [(doc, run_hashes(_HASHES.of(words), BLOCK)[::BLOCK])
                for doc, text in zip(batch["doc_id"], batch["text"]) if len(words := text_words(text)) >= WINDOW]
        if rows:
            yield pd.DataFrame({"block": np.concatenate([h for _, h in rows]).view(np.int64),
                                "doc_id": np.repeat([d for d, _ in rows], [len(h) for _, h in rows])})


def _filter(blocks: DataFrame) -> np.ndarray:
    """A Bloom filter of the column ``block``. The driver receives its bits and no rows."""
    log_bits = min(MOST_FILTER_BITS, max(16, (BITS_PER_BLOCK * blocks.count()).bit_length()))

    def cells(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            cell = np.concatenate(_cells(batch["block"].to_numpy(np.int64).view(np.uint64), log_bits))
            yield pd.DataFrame({"place": (cell >> 6).astype(np.int32), "bits": np.uint64(1) << (cell & 63).astype(np.uint64)}).astype({"bits": np.int64})

    parts = blocks.select("block").mapInPandas(cells, "place int, bits long").groupBy("place").agg(F.bit_or("bits").alias("bits")).toArrow().to_pandas()
    filled = np.zeros(1 << (log_bits - 6), np.int64)
    filled[parts["place"].to_numpy()] = parts["bits"].to_numpy()
    return filled.view(np.uint8)


def repeated_windows(docs: DataFrame) -> DataFrame:
    """Windows of ``docs`` (doc_id, text_id, text) whose words also start in a document with a smaller doc_id: doc_id, text_id and place."""
    spark = docs.sparkSession
    share_code(spark)
    blocks = stored(docs.mapInPandas(_blocks, "block long, doc_id long").groupBy("block")
                    .agg((F.min("doc_id") < F.max("doc_id")).alias("shared")), "passage-blocks")
    # A run that is itself a block of its document needs another document's block.
    index = spark.sparkContext.broadcast((_filter(blocks), _filter(blocks.where("shared"))))

    def likely(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        every, shared = index.value
        for batch in batches:
            rows = []
            for doc, text_id, text in zip(batch["doc_id"], batch["text_id"], batch["text"]):
                if len(words := text_words(text)) >= WINDOW:
                    runs = run_hashes(_HASHES.of(words), BLOCK)
                    hit = _has(every, runs)
                    hit[::BLOCK] = _has(shared, runs[::BLOCK])
                    place = np.flatnonzero(hit)
                    rows.append((doc, text_id, place, runs[place]))
            if rows:
                docs_, texts, places, runs = zip(*rows)
                sizes = [len(p) for p in places]
                yield pd.DataFrame({"block": np.concatenate(runs).view(np.int64), "doc_id": np.repeat(docs_, sizes), "text_id": np.repeat(texts, sizes),
                                    "place": np.concatenate(places).astype(np.int32)})

    def windows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            heads, tails, places = [], [], []
            for text, hits in zip(batch["text"], batch["hits"]):
                runs = run_hashes(_HASHES.of(text_words(text)), BLOCK)
                hit = np.zeros(len(runs), bool)
                hit[hits] = True
                before = np.concatenate([[0], np.cumsum(hit)])
                n = len(runs) - BLOCK
                place = np.flatnonzero(before[BLOCK + 1:BLOCK + 1 + n] > before[:n])
                heads.append(runs[place])
                tails.append(runs[place + BLOCK])
                places.append(place)
            if places:
                sizes = [len(p) for p in places]
                found = pd.DataFrame({"head": np.concatenate(heads).view(np.int64), "tail": np.concatenate(tails).view(np.int64),
                                      "doc_id": np.repeat(batch["doc_id"].to_numpy(), sizes), "text_id": np.repeat(batch["text_id"].to_numpy(), sizes),
                                      "place": np.concatenate(places).astype(np.int32)})
                # Repeats of a document in the same batch are certain. They are dealt by text and place, as a very common window would fill one task.
                found["known"] = found["doc_id"] > found.groupby(["head", "tail"])["doc_id"].transform("min")
                found["head"] = found["head"].where(~found["known"], found["text_id"] ^ found["place"])
                yield found

    looked_up = docs.mapInPandas(likely, "block long, doc_id long, text_id long, place int").join(blocks, "block")
    hits = stored(looked_up.where(F.col("shared") | (F.col("place") % BLOCK != 0)).groupBy(*_DOC).agg(F.collect_list("place").alias("hits")), "passage-hits")
    docs = docs.join(small_side(hits, 56 + 4 * F.size("hits")), _DOC).select(*_DOC, "text", "hits")
    found = docs.mapInPandas(windows, "head long, tail long, doc_id long, text_id long, place int, known boolean")
    # The places move once, sorted, so that disk use grows with the texts and no group has to fit in memory.
    so_far = Window.partitionBy("head", "tail", "known").orderBy("doc_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return found.withColumn("first", F.first("doc_id").over(so_far)).where(F.col("known") | (F.col("doc_id") > F.col("first"))).select(*_DOC, "place")


def _covered(places: pd.Series) -> pd.Series:
    """Start and end, in turn, of the words that windows at these places cover."""
    out = []
    for own in places:
        own = np.unique(own)
        new = np.flatnonzero(np.diff(own) > WINDOW) + 1
        out.append(np.column_stack([own[np.r_[0, new]], own[np.r_[new - 1, len(own) - 1]] + WINDOW]).ravel().astype(np.int32))
    return pd.Series(out, dtype=object)


def _cut(texts: pd.Series, copies: pd.Series, covered: pd.Series) -> pd.DataFrame:
    rows = []
    for text, copy, spans in zip(texts, copies, covered):
        words = text_words(text)
        if copy and len(words) >= WINDOW:
            kept = []
        elif spans is not None and len(spans):
            edges = [0, *spans, len(words)]
            kept = [w for a, b in zip(edges[::2], edges[1::2]) for w in words[a:b]]
        else:
            kept = words
        rows.append((len(words), len(words) - len(kept), b" ".join(kept).decode("utf-8", "surrogatepass")))
    return pd.DataFrame(rows, columns=["n_words", "n_removed", "kept"])


def without_repeats(docs: DataFrame) -> DataFrame:
    """Every row of ``docs`` (doc_id, text) with ``passages``: n_words, n_removed and the kept words, joined by blanks.

    A null or empty text has no words. Repeated rows have the same doc_id and
    so keep their words. A null doc_id counts as the largest; rows without
    one take no words from each other.
    """
    share_code(docs.sparkSession)
    doc_id, text_id = F.coalesce("doc_id", F.lit(2**63 - 1)).cast("long"), F.xxhash64("text")
    own = docs.select(doc_id.alias("doc_id"), text_id.alias("text_id"), "text")
    # Of equal texts only the first is searched. The others repeat it whole.
    same = own.select(*_DOC, F.md5(F.col("text").cast("binary")).alias("digest")).where("text is not null")
    first = same.groupBy("text_id", "digest").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last")
    copies = stored(same.join(first, ["text_id", "digest"]).where("doc_id > first").select(*_DOC).distinct(), "passage-copies")
    copies = small_side(copies, 24).withColumn("copy", F.lit(True))
    covered = stored(repeated_windows(own.join(copies, _DOC, "left_anti")).groupBy(*_DOC)
                     .agg(F.collect_list("place").alias("places"))
                     .select(*_DOC, F.pandas_udf(_covered, "array<int>")("places").alias("covered")), "passage-repeats")
    covered = small_side(covered, 56 + 4 * F.size("covered"))
    marked = docs.withColumns({"passage_doc": doc_id, "passage_text": text_id})
    for side in (copies, covered):
        marked = marked.join(side.withColumnsRenamed({"doc_id": "passage_doc", "text_id": "passage_text"}), ["passage_doc", "passage_text"], "left")
    cut = F.pandas_udf(_cut, "n_words long, n_removed long, kept string")
    return marked.withColumn("passages", cut("text", "copy", "covered")).drop("passage_doc", "passage_text", "copy", "covered")


def remove_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages it repeats: doc_id, n_words, n_removed and a digest of the kept text."""
    found = without_repeats(documents(spark, data_dir).select("doc_id", "text"))
    return found.select("doc_id", "passages.n_words", "passages.n_removed", F.sha2("passages.kept", 256).alias("kept_sha256"))
