"""Short codes for vectors: each part of a vector is replaced by the nearest entry of a codebook.

Nearest entries are found by Orchard's search. Every entry has a list of all
others by distance. The search follows the list of the best entry so far,
starts anew on the list of any better one it meets, skips those it has
measured, and stops where the list goes beyond twice the distance to the best:
nothing further on can be nearer.

Components are whole numbers and sums are exact, so results don't depend on
how rows are spread over tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelflow.llm.tables import share_code, small_side, stored
from reelflow.sources.tables import read_table

PARTS, ENTRIES, ROUNDS, SCALE = 4, 256, 4, 1024
LARGEST = 1 << 24  # of a scaled component, so that squared distances of some hundred components fit 64 bits
_AT_ONCE = 16      # neighbours that one step of a search looks at
_VECTORS = 4096    # searched together


class OrchardSearch:
    """Finds the nearest of ``entries``, a row of whole numbers each; the first of several."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        apart = np.stack([((entries - e) ** 2).sum(axis=1) for e in entries])
        self.neighbours = np.argsort(apart, axis=1, kind="stable")
        self.distances = np.take_along_axis(apart, self.neighbours, axis=1)

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each vector the index of its entry and the squared distance."""
        best, least = np.zeros(len(vectors), np.int64), ((vectors - self.entries[0]) ** 2).sum(axis=1)
        visited = np.zeros((len(vectors), len(self.entries)), bool)
        visited[:, 0] = True
        at, open_ = np.zeros(len(vectors), np.int64), np.arange(len(vectors))
        while len(open_):
            places = at[open_, None] + np.arange(_AT_ONCE)
            inside = places < len(self.entries)
            lists, places = best[open_, None], np.minimum(places, len(self.entries) - 1)
            # Distances are squared, so twice the distance is four times the number.
            inside &= self.distances[lists, places] <= 4 * least[open_, None]
            found = self.neighbours[lists, places]
            row, column = np.nonzero(inside & ~visited[open_[:, None], found])
            who, entry = open_[row], found[row, column]
            visited[who, entry] = True
            distance = ((vectors[who] - self.entries[entry]) ** 2).sum(axis=1)
            order = np.lexsort((entry, distance, who))
            who, entry, distance = who[order], entry[order], distance[order]
            first = np.r_[True, who[1:] != who[:-1]] if len(who) else np.zeros(0, bool)
            who, entry, distance = who[first], entry[first], distance[first]
            better = (distance < least[who]) | ((distance == least[who]) & (entry < best[who]))
            at[open_] += _AT_ONCE
            moved = who[better]
            best[moved], least[moved], at[moved] = entry[better], distance[better], 0
            again = np.zeros(len(vectors), bool)
            again[moved] = True
            open_ = open_[inside[:, -1] | again[open_]]
        return best, least


def scaled_vectors(table: DataFrame, vector: str) -> DataFrame:
    """Adds ``parts``, the vector's components as whole numbers, and leaves out rows that can't have it.

    These are rows whose vector is null, empty or holds null or non-finite
    components. Components stop at 2**24 either way after scaling.
    """
    finite = F.forall(vector, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    whole = F.transform(vector, lambda x: F.greatest(F.lit(-LARGEST), F.least(F.lit(LARGEST), F.floor(x.cast("double") * SCALE))).cast("int"))
    return table.where(finite & (F.size(vector) > 0)).withColumn("parts", whole)


def first_codebooks(vectors: DataFrame, parts: int, entries: int) -> np.ndarray:
    """The parts of the vectors with the smallest ids, as (part, entry, component)."""
    rows = vectors.where("vec_id is not null").orderBy("vec_id", "parts").select("parts").limit(entries).collect()
    width = len(rows[0].parts) if rows else 0
    if width % parts:
        raise ValueError(f"vectors of {width} components can't be cut into {parts} equal parts")
    same = [r.parts for r in rows if len(r.parts) == width]
    return np.array(same, np.int64).reshape(len(same), parts, width // parts).transpose(1, 0, 2)


def _codes(batch: pa.RecordBatch, searches: list[OrchardSearch]) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """For some rows at a time: the first one's place, their parts, codes and squared distances."""
    width = searches[0].entries.shape[1]
    vectors = batch.column("parts").flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(batch.num_rows, len(searches), width)
    for start in range(0, len(vectors), _VECTORS):
        some = vectors[start:start + _VECTORS]
        found = [search.nearest(some[:, p]) for p, search in enumerate(searches)]
        yield start, some, np.stack([f[0] for f in found], 1), np.stack([f[1] for f in found], 1)


def refined(vectors: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """The codebooks after one round: each entry becomes the mean, rounded down, of the parts nearest to it."""
    n_parts, n_entries, width = codebooks.shape

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        searches = [OrchardSearch(book) for book in codebooks]
        total, count = np.zeros((n_parts, n_entries, width), np.int64), np.zeros((n_parts, n_entries), np.int64)
        for batch in batches:
            for _, some, codes, _ in _codes(batch, searches):
                for p in range(n_parts):
                    np.add.at(total[p], codes[:, p], some[:, p])
                    count[p] += np.bincount(codes[:, p], minlength=n_entries)
        part, entry = np.nonzero(count)
        yield pa.RecordBatch.from_pydict({"part": part, "entry": entry, "n": count[part, entry], "total": list(total[part, entry])},
                                         pa.schema([("part", pa.int64()), ("entry", pa.int64()), ("n", pa.int64()), ("total", pa.list_(pa.int64()))]))

    found = (vectors.select("parts").mapInArrow(sums, "part long, entry long, n long, total array<long>")
             .groupBy("part", "entry").agg(F.sum("n").alias("n"), *[F.sum(F.col("total")[i]).alias(f"c{i}") for i in range(width)]))
    new = codebooks.copy()
    for part, entry, n, *total in found.collect():  # as many rows as the codebooks have entries, at most
        new[part, entry] = [t // n for t in total]
    return new


def compress(table: DataFrame, vector: str = "embedding", parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> tuple[DataFrame, np.ndarray]:
    """Codes of the vectors of ``table`` (vec_id, label and ``vector``), and the codebooks.

    The codes have vec_id, label, code (two hex digits for each part) and
    error, the squared distance between the vector and what its code stands
    for. Codebooks start as the vectors with the smallest ids and are refined
    ``rounds`` times. Left out are rows without a usable vector, see
    :func:`scaled_vectors`, and those of another length than the vector with
    the smallest id. Repeated rows count, and are coded, each time. Rows
    without an id are coded but start no codebook; if no row has an id, there
    are no codes.
    """
    share_code(table.sparkSession)
    vectors = scaled_vectors(table.select("vec_id", "label", F.col(vector).alias("vector")), "vector").drop("vector")
    codebooks = first_codebooks(vectors, parts, entries)
    schema = "vec_id long, label long, code string, error long"
    if not codebooks.size:
        return table.sparkSession.createDataFrame([], schema), codebooks
    vectors = stored(vectors.where(F.size("parts") == codebooks.shape[0] * codebooks.shape[2]), "whole-vectors")
    for _ in range(rounds):
        codebooks = refined(vectors, codebooks)

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        searches = [OrchardSearch(book) for book in codebooks]
        for batch in batches:
            for start, some, codes, distance in _codes(batch, searches):
                rows = batch.slice(start, len(some))
                yield pa.RecordBatch.from_arrays([rows.column("vec_id").cast(pa.int64()), rows.column("label").cast(pa.int64()),
                                                  pa.array([bytes(c).hex() for c in codes.astype(np.uint8)]), pa.array(distance.sum(axis=1))],
                                                 ["vec_id", "label", "code", "error"])

    return vectors.mapInArrow(coded, schema), codebooks


def codebook_digest(codebooks: np.ndarray) -> str:
    """SHA-256 of all components as text, by part, entry and place."""
    return hashlib.sha256(",".join(map(str, codebooks.ravel())).encode()).hexdigest()


def with_label_error(codes: DataFrame) -> DataFrame:
    """Adds ``label_error``, the error summed over the rows with the same label; those without one count together."""
    by_label = codes.groupBy(F.col("label").alias("own")).agg(F.sum("error").alias("label_error"))
    return codes.join(small_side(by_label, 24), F.col("label").eqNullSafe(F.col("own"))).drop("own")


def compress_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes of all embeddings: vec_id, code, error, label_error and codebooks_sha256."""
    codes, codebooks = compress(read_table(spark, data_dir, "embeddings"))
    return (with_label_error(stored(codes, "vector-codes"))
            .select("vec_id", "code", "error", "label_error", F.lit(codebook_digest(codebooks)).alias("codebooks_sha256")))
