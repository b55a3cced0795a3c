"""Deterministic shard numbers for routing rows to a fixed number of workers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def key_shard(key: Column | str, n: int, seed: int = 42) -> Column:
    """Shard in ``0..n-1`` from a 64-bit hash of the key; equal keys share a shard and a null key
    goes to shard 0."""
    k = F.col(key) if isinstance(key, str) else key
    return F.when(k.isNull(), F.lit(0)).otherwise(F.pmod(F.xxhash64(k, F.lit(seed)), F.lit(n))).cast("int")


def row_shard(*cols: Column | str, n: int, seed: int = 7) -> Column:
    """Shard in ``0..n-1`` from a hash of a row's identifying columns: spreads rows evenly when the
    identity is unique, without any ordering or shuffle."""
    cs = [F.col(c) if isinstance(c, str) else c for c in cols]
    return F.pmod(F.xxhash64(*cs, F.lit(seed)), F.lit(n)).cast("int")
