"""Compact summaries: distinct-count sketches, count-min sketches, quantiles and sampling.

Every summary is built with map-side combining, so no raw row crosses the network to build it,
and its size is fixed by its parameters rather than by the data.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Count-min sketch shape: ``depth`` hash rows of ``width`` counters. With width 8192 the expected
# overcount per row is below 0.00034 of the total; the minimum over 5 rows exceeds 0.001 of the
# total with probability below 3e-5 per key.
CMS_DEPTH = 5
CMS_WIDTH = 8192
CMS_SEED = 1013

TRACKED_ITEMS = 10_000

# HLL sketch sizes: relative standard error about 1.04 / sqrt(2^lg_k).
HLL_LG_K_TIGHT = 16  # about 0.4%
HLL_LG_K = 14  # about 0.8%


def distinct_estimate(col: str | Column, lg_k: int = HLL_LG_K) -> Column:
    """Aggregate: estimated number of distinct non-null values, from a mergeable HLL sketch."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(col, lg_k)).cast("bigint")


def _cms_cells(key: Column, depth: int, width: int, seed: int) -> list[Column]:
    return [F.pmod(F.xxhash64(key, F.lit(seed + i)), F.lit(width)).cast("int") for i in range(depth)]


def count_min_sketch(
    df: DataFrame, key: str, depth: int = CMS_DEPTH, width: int = CMS_WIDTH, seed: int = CMS_SEED
) -> DataFrame:
    """The sketch as a table ``(_row, _col, _cnt)`` of at most depth * width cells: each key
    adds one to one cell per row."""
    cells = F.array(*_cms_cells(F.col(key), depth, width, seed))
    return (
        df.select(F.posexplode(cells).alias("_row", "_col"))
        .groupBy("_row", "_col")
        .agg(F.count(F.lit(1)).alias("_cnt"))
    )


def cms_estimate(
    df: DataFrame,
    key: str,
    sketch: DataFrame,
    name: str = "estimate",
    depth: int = CMS_DEPTH,
    width: int = CMS_WIDTH,
    seed: int = CMS_SEED,
) -> DataFrame:
    """Adds ``name``: the sketch's estimate for each row's key, the least of its ``depth`` cells.
    Never below the true count. The sketch has a fixed size, so each row probe is a broadcast hash
    lookup and the rows are not shuffled."""
    out = df
    probes = _cms_cells(F.col(key), depth, width, seed)
    names = []
    for i, probe in enumerate(probes):
        cell = F.broadcast(
            sketch.where(F.col("_row") == F.lit(i)).select(F.col("_col").alias(f"_c{i}"), F.col("_cnt").alias(f"_n{i}"))
        )
        out = out.withColumn(f"_p{i}", probe).join(cell, F.col(f"_p{i}") == F.col(f"_c{i}"), "left")
        names.append(f"_n{i}")
    est = F.least(*[F.coalesce(F.col(n), F.lit(0)) for n in names]).cast("bigint")
    drop = [f"_p{i}" for i in range(depth)] + [f"_c{i}" for i in range(depth)] + names
    return out.withColumn(name, est).drop(*drop)


def heavy_hitters(df: DataFrame, key: str, share: float, tracked: int = TRACKED_ITEMS) -> DataFrame:
    """``(key, n_estimate)`` for every key that makes up at least ``share`` of all rows, found in one
    aggregate whose size is set by ``tracked``. Estimates are never too low, and too high by at most
    3.5 / ``tracked`` of all rows, so a key just short of ``share`` may be reported too."""
    # Fewer than 2 / share keys can reach half the share, so none that reaches it is cut off.
    top = F.call_function("approx_top_k", F.col(key), F.lit(math.ceil(2 / share)), F.lit(tracked))
    found = df.agg(top.alias("top"), F.count(F.lit(1)).alias("total")).select("total", F.inline("top"))
    return found.where(F.col("count") >= F.col("total") * share).select(F.col("item").alias(key), F.col("count").alias("n_estimate"))


def quantiles(col: str | Column, probabilities: list[float], accuracy: int = 10_000) -> Column:
    """Aggregate: approximate quantiles as an array; the rank error is at most 1/accuracy of the
    rows and each value is one that occurs."""
    return F.percentile_approx(col, probabilities, accuracy)


def bernoulli_sample(df: DataFrame, id_cols: list[str], fraction: float, seed: int = 2026) -> DataFrame:
    """Keep each row independently with probability ``fraction``, decided by a hash of its
    identity: the same rows are kept on any rerun, retry or partitioning."""
    scale = 1 << 30
    h = F.pmod(F.xxhash64(*[F.col(c) for c in id_cols], F.lit(seed)), F.lit(scale))
    return df.where(h < F.lit(int(fraction * scale)))
