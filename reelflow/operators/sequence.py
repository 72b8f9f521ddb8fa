"""Gap-free global numbering and running totals without a single-task window.

A window with ORDER BY but no PARTITION BY moves every row to one task. Here
rows are cut into buckets by a monotone function of the order key, each bucket
is counted, the (small, bounded) table of bucket counts is turned into
offsets, and every row gets ``offset + row_number() within its bucket``.

Bucket count and bucket size are both bounded: the bucket width is chosen so
that there are at most ``MAX_BUCKETS`` buckets per group, and because the key
is unique within a group a bucket never holds more than ``width`` rows. The
offsets table is therefore safe to broadcast. The result depends only on the
data, never on how it is split into files or partitions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

MAX_BUCKETS = 1 << 16          # offsets table stays under a few MB
MIN_WIDTH = 1 << 10
TARGET_ROWS_PER_BUCKET = 1 << 20


def _bucket_width(df: DataFrame, group_cols: list[str], key_col: str, parallelism: int) -> tuple[int, int]:
    """(width, key minimum) so every group splits into at most MAX_BUCKETS buckets."""
    spans = df.groupBy(*group_cols).agg(F.min(key_col).alias("lo"), F.max(key_col).alias("hi"))
    row = spans.agg(F.min("lo").alias("lo"), F.sum(F.col("hi") - F.col("lo") + 1).alias("span"),
                    F.max(F.col("hi") - F.col("lo") + 1).alias("widest")).first()
    if row is None or row["span"] is None:
        return 1, 0
    span, widest = int(row["span"]), int(row["widest"])
    wanted = min(MAX_BUCKETS, max(4 * parallelism, math.ceil(span / TARGET_ROWS_PER_BUCKET)))
    width = max(MIN_WIDTH, math.ceil(span / wanted), math.ceil(widest / MAX_BUCKETS))
    return width, int(row["lo"])


def running_total(df: DataFrame, order_cols: list[Column | str], value: str, out: str,
                  inclusive: bool = True) -> DataFrame:
    """Running sum of ``value`` in ``order_cols`` order over a small table.

    Only for tables whose row count is bounded (bucket or block summaries);
    the window has no partition key by design.
    """
    end = 0 if inclusive else -1
    w = Window.orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, end)
    return df.withColumn(out, F.coalesce(F.sum(value).over(w), F.lit(0)).cast("bigint"))


def number_rows(df: DataFrame, order_cols: list[str], key_col: str, name: str = "seq",
                group_cols: list[str] | None = None, parallelism: int = 8) -> DataFrame:
    """Add ``name``: 0-based position of each row in ``group_cols + order_cols`` order.

    ``key_col`` is a numeric column, monotone in the order and unique within
    a group (for example a line number, or an offset within a topic
    partition); it is used to cut buckets. ``order_cols`` may add
    tie-breakers after ``key_col`` (for example a catalogue line number when a
    rating fans out to several events).
    """
    group_cols = list(group_cols or [])
    width, lo = _bucket_width(df, group_cols, key_col, parallelism)
    # A null key sorts first, so it gets a bucket below every real one.
    bucket = F.coalesce(F.floor((F.col(key_col) - F.lit(lo)) / F.lit(width)).cast("bigint"), F.lit(-1).cast("bigint"))
    b = df.withColumn("__bucket", bucket)
    bucket_cols = group_cols + ["__bucket"]
    counts = b.groupBy(*bucket_cols).agg(F.count(F.lit(1)).alias("__n"))
    offsets = running_total(counts, [F.col(c).asc_nulls_first() for c in bucket_cols],
                            "__n", "__offset", inclusive=False).drop("__n")
    w = Window.partitionBy(*bucket_cols).orderBy(*[F.col(c).asc_nulls_first() for c in order_cols])
    return (b.join(F.broadcast(offsets), bucket_cols, "inner")
            .withColumn(name, (F.col("__offset") + F.row_number().over(w) - 1).cast("bigint"))
            .drop("__bucket", "__offset"))


def two_level_running_total(df: DataFrame, order_cols: list[str], block_cols: list[Column],
                            values: dict[str, str], exclusive: dict[str, str] | None = None) -> DataFrame:
    """Running sums over an ordered summary table that may itself be large.

    Rows are grouped into blocks (``block_cols``, monotone in the order, each
    block bounded in size); block totals get a running sum over the small
    block table, and rows a running sum within their block. ``values`` maps
    input column -> inclusive running-sum column; ``exclusive`` likewise for
    sums of earlier rows only.
    """
    exclusive = exclusive or {}
    names = [f"__blk{i}" for i in range(len(block_cols))]
    d = df.withColumns(dict(zip(names, block_cols)))
    sums = sorted(set(values) | set(exclusive))
    blocks = d.groupBy(*names).agg(*[F.sum(c).alias(f"__tot_{c}") for c in sums])
    wb = Window.orderBy(*[F.col(n).asc_nulls_last() for n in names]).rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select(*names, *[F.coalesce(F.sum(f"__tot_{c}").over(wb), F.lit(0)).alias(f"__pre_{c}")
                                     for c in sums])
    wi = Window.partitionBy(*names).orderBy(*[F.col(c).asc_nulls_last() for c in order_cols])
    inc = wi.rowsBetween(Window.unboundedPreceding, 0)
    # Null-safe: a row whose block key is null (say an unparseable name) is kept.
    blocks = blocks.select(*[F.col(n).alias(n + "_b") for n in names], *[f"__pre_{c}" for c in sums])
    cond = [d[n].eqNullSafe(blocks[n + "_b"]) for n in names]
    out = d.join(blocks, cond, "inner").drop(*[n + "_b" for n in names])
    integral = {f.name for f in df.schema.fields if isinstance(f.dataType, T.IntegralType)}

    def typed(c: Column, src: str) -> Column:
        return c.cast("bigint") if src in integral else c.cast("double")

    for src, dst in values.items():
        out = out.withColumn(dst, typed(F.col(f"__pre_{src}") + F.sum(src).over(inc), src))
    for src, dst in exclusive.items():
        out = out.withColumn(dst, typed(F.col(f"__pre_{src}") + F.sum(src).over(inc) - F.col(src), src))
    return out.drop(*names, *[f"__pre_{c}" for c in sums])


def sum_below(df: DataFrame, value: str, weight: str, out: str, blocks: int = 1024) -> DataFrame:
    """Add ``out``: the sum of ``weight`` over all rows with a lower ``value``, which no two rows share.

    The blocks of the running sum end at approximate quantiles, so they are
    about equally large however the values are spread.
    """
    bounds = sorted(set(df.approxQuantile(value, [i / blocks for i in range(1, blocks)], 1 / (2 * blocks))))
    block = F.size(F.filter(F.lit(bounds), lambda bound: bound <= F.col(value))) if bounds else F.lit(0)
    return two_level_running_total(df, [value], [block], values={}, exclusive={weight: out})
