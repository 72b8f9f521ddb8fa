"""Sums over very many nested sets of rows, of which each holds all rows of the one before.

Set N is the rows whose own ``set_no`` is at most N. Copying a row into every
set that holds it would take the sum of all set sizes in memory and shuffles.
Here each row is kept once, in blocks of packed columns sorted by ``set_no``,
so that a set's share of a block is its first rows. A task goes over its
blocks once for every set and hands on one row of sums for each set.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from typing import Any

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelflow.functions.array_hashes import HeldOut
from reelflow.session import parallelism, share_code

BLOCK_ROWS = 16_384         # the columns of a block fit a processor's cache
ROWS_PER_TASK = 200_000     # at most, about; a task may hold all its rows
SMALL_TASK = 4_000          # rows below which a further task costs more than it saves
_PACKED = "set_no binary, seq binary, columns binary, held binary"


class Block:
    """Some rows, sorted by ``set_no``: ``seq``, and ``columns`` with one line for each column."""

    def __init__(self, set_no: bytes, seq: bytes, columns: bytes, held: bytes | None = None):
        self.set_no, self.seq = np.frombuffer(set_no, np.int32), np.frombuffer(seq, np.int64)
        self.columns = np.frombuffer(columns, np.float64).reshape(-1, len(self.seq))
        self._held = None if held is None else np.frombuffer(held, np.uint8).reshape(-1, -(-len(self.seq) // 8))

    def upto(self, set_no: int) -> int:
        """How many rows of the block belong to this set; they are its first."""
        return int(np.searchsorted(self.set_no, set_no, "right"))

    def held(self, place: int, n: int) -> np.ndarray:
        """Which of the first ``n`` rows are held out, as 1 or 0, in the set at this place of those given to :func:`with_held_out`."""
        return np.unpackbits(self._held[place], count=n)


def _blocks(batches: Iterator[pd.DataFrame]) -> Iterator[Block]:
    for batch in batches:
        for row in batch.itertuples(index=False):
            yield Block(*row)


def pack(rows: DataFrame, columns: Sequence[str], n_rows: int, together: str = "seq") -> DataFrame:
    """Cached blocks of ``rows`` (set_no, seq and numeric ``columns``, without nulls), of which there are about ``n_rows``.

    Rows that are equal in the column ``together`` go to the same task. The caller unpersists the blocks.
    """
    share_code(rows.sparkSession)
    slots = parallelism(rows.sparkSession)
    parts = max(1, min(2 * slots, n_rows // SMALL_TASK), -(-n_rows // ROWS_PER_TASK))

    def packed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting, n = [], 0

        def block() -> pd.DataFrame:
            both = pd.concat(waiting)
            values = np.ascontiguousarray(both[list(columns)].to_numpy(np.float64).T)
            return pd.DataFrame([(both["set_no"].to_numpy(np.int32).tobytes(), both["seq"].to_numpy(np.int64).tobytes(), values.tobytes(), None)],
                                columns=["set_no", "seq", "columns", "held"])

        for batch in batches:
            waiting.append(batch)
            n += len(batch)
            if n >= BLOCK_ROWS:
                yield block()
                waiting, n = [], 0
        if n:
            yield block()

    return (rows.select("set_no", "seq", *columns).repartition(parts, together).sortWithinPartitions("set_no", "seq")
            .mapInPandas(packed, _PACKED).persist(StorageLevel.MEMORY_AND_DISK))


def with_held_out(blocks: DataFrame, sets: Sequence[int], seed: int) -> DataFrame:
    """The blocks with one bit for each row and set that says whether the row is held out under ``seed`` plus the set's number."""
    def marked(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                block = Block(*row[:3])
                rule, held = HeldOut(block.seq), np.zeros((len(sets), -(-len(block.seq) // 8)), np.uint8)
                for place, set_no in enumerate(sets):
                    if n := block.upto(set_no):
                        bits = np.packbits(rule.under(seed + set_no, n))
                        held[place, :len(bits)] = bits
                yield pd.DataFrame([(*row[:3], held.tobytes())], columns=["set_no", "seq", "columns", "held"])

    return blocks.mapInPandas(marked, _PACKED).persist(StorageLevel.MEMORY_AND_DISK)


def _per_set(blocks: DataFrame, given: dict[int, Any], one: Callable[[Block, int, Any], np.ndarray | None], size: int,
             join: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> DataFrame:
    names = [f"v{i}" for i in range(size)]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: dict[int, np.ndarray] = {}
        for block in _blocks(batches):
            for set_no, own in given.items():
                n = block.upto(set_no)
                if n and (new := one(block, n, own)) is not None:
                    found[set_no] = join(found[set_no], new) if set_no in found else new
        if found:
            out = pd.DataFrame(np.stack(list(found.values())), columns=names)
            out.insert(0, "set_no", np.fromiter(found, np.int32))
            yield out

    return blocks.mapInPandas(run, "set_no int, " + ", ".join(f"{name} double" for name in names))


def sums(blocks: DataFrame, given: dict[int, Any], one: Callable[[Block, int, Any], np.ndarray], size: int) -> dict[int, np.ndarray]:
    """Per set, the sum over all blocks of ``one(block, n, given[set])``, ``size`` numbers about the block's first ``n`` rows."""
    table = _per_set(blocks, given, one, size, np.add)
    return {r[0]: np.array(r[1:]) for r in table.groupBy("set_no").agg(*[F.sum(c) for c in table.columns[1:]]).collect()}


def least(blocks: DataFrame, given: dict[int, Any], one: Callable[[Block, int, Any], np.ndarray | None], size: int) -> dict[int, np.ndarray]:
    """Like :func:`sums`, but of the blocks' results the one with the smallest first number."""
    table = _per_set(blocks, given, one, size, lambda a, b: b if b[0] < a[0] else a)
    return {r[0]: np.array(r[1]) for r in table.groupBy("set_no").agg(F.min(F.struct(*table.columns[1:]))).collect()}
