"""Seeded hash split that does not depend on partitioning.

A row numbered ``seq`` is held out under seed ``S`` when the first 8 hex digits
of md5('S:seq'), read as an integer, modulo 100 are at least 80. Because the
decision depends only on (seed, seq), any partitioning gives the same split,
unlike ``randomSplit``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HOLDOUT_PERCENT_FROM = 80  # buckets 80..99 of 100 are held out: an 80/20 split


def hash_bucket(seed: Column | int, seq: Column) -> Column:
    """Integer 0..99 from md5('<seed>:<seq>')."""
    seed_col = seed if isinstance(seed, Column) else F.lit(seed)
    digest = F.md5(F.concat(seed_col.cast("string"), F.lit(":"), seq.cast("string")))
    return F.pmod(F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint"), F.lit(100))


def held_out(seed: Column | int, seq: Column) -> Column:
    return hash_bucket(seed, seq) >= HOLDOUT_PERCENT_FROM


def salted(seed: Column | int, salt: str, *key: Column) -> Column:
    """64-bit hash of (seed, salt, key)."""
    seed_col = seed if isinstance(seed, Column) else F.lit(seed)
    return F.xxhash64(seed_col.cast("bigint"), F.lit(salt), *key)


def uniform(seed: Column | int, salt: str, key: Column) -> Column:
    """Deterministic pseudo-random number in (0, 1] from (seed, salt, key)."""
    return (F.pmod(salted(seed, salt, key), F.lit(1 << 52)).cast("double") + 1.0) / float(1 << 52)
