"""Running values along an order within groups, without sending a group to one task.

``Window.partitionBy(g).orderBy(o)`` sorts each group in a single task, so a hot key or an
unpartitioned numbering puts the whole load on one core. Here each group is cut into chunks by a
column that does not decrease along the order (a file name, an offset divided by a chunk size).
Each (group, chunk) is numbered by a window, the per-chunk totals (a small table) are summed over
earlier chunks, and the prefix is joined back on (group, chunk). The big side keeps the hash
partitioning the window gave it, so the join adds no second shuffle of the rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CHUNK = "_chunk"
_BEFORE = "_before"
_LOCAL = "_local"


def _agg(how: str, value: Column) -> Column:
    if how == "count":
        return F.count(F.lit(1))
    if how == "sum":
        return F.sum(value)
    if how == "max":
        return F.max(value)
    raise ValueError(f"unknown running aggregate {how!r}")


def running(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str | Column],
    chunk: Column,
    name: str,
    how: str = "count",
    value: str | Column | None = None,
    inclusive: bool = True,
) -> DataFrame:
    """Add ``name``: the running ``how`` ('count', 'sum' or 'max' of ``value``) over the rows of
    the same group that come before each row in ``order_cols`` order, the row itself included when
    ``inclusive``.

    ``chunk`` must be non-null and must not decrease along ``order_cols`` within a group; group
    columns must be non-null. ``order_cols`` must order a group's rows totally, so the result does
    not depend on partitioning. A running count over an inclusive frame is a 1-based row number.
    """
    group_cols = list(group_cols)
    val = F.col(value) if isinstance(value, str) else value
    if how != "count" and val is None:
        raise ValueError("value is required for sum and max")
    x = df.withColumn(CHUNK, chunk)
    end = Window.currentRow if inclusive else -1
    w_local = Window.partitionBy(*group_cols, CHUNK).orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, end)
    x = x.withColumn(_LOCAL, _agg(how, val if val is not None else F.lit(1)).over(w_local))

    per_chunk = x.groupBy(*group_cols, CHUNK).agg(_agg(how, val if val is not None else F.lit(1)).alias("_chunk_total"))
    w_chunks = Window.orderBy(CHUNK) if not group_cols else Window.partitionBy(*group_cols).orderBy(CHUNK)
    prefix_how = "max" if how == "max" else "sum"
    prefix = per_chunk.select(
        *group_cols,
        CHUNK,
        _agg(prefix_how, F.col("_chunk_total")).over(w_chunks.rowsBetween(Window.unboundedPreceding, -1)).alias(_BEFORE),
    )
    joined = x.join(prefix, on=[*group_cols, CHUNK], how="left")
    if how == "max":
        out = F.greatest(F.col(_LOCAL), F.col(_BEFORE))
    else:
        out = F.col(_LOCAL) + F.coalesce(F.col(_BEFORE), F.lit(0))
    if how == "count":
        out = out.cast("bigint")
    return joined.withColumn(name, out).drop(CHUNK, _LOCAL, _BEFORE)


def row_number(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str | Column],
    chunk: Column,
    name: str = "n",
) -> DataFrame:
    """Add ``name``: the 1-based BIGINT position of each row within its group in ``order_cols``
    order. See ``running`` for what ``chunk`` must satisfy."""
    return running(df, group_cols, order_cols, chunk, name, how="count")


def chunk_of(col: str | Column, size: int) -> Column:
    """Chunk number of a non-negative integer ordering column: ``floor(col / size)``."""
    c = F.col(col) if isinstance(col, str) else col
    return F.floor(c / F.lit(size)).cast("bigint")


def neighbour(df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str], chunk: Column, name: str, value: Column, step: int = 1) -> DataFrame:
    """Add ``name``: ``value`` of the next row of the same group (``step`` 1) or the previous one (-1) in
    ``order_cols`` order, if it lies in the same chunk or the one beside it, else null.

    ``chunk`` is as for ``running``, an integer. Only the edge row of each chunk is carried to its neighbour,
    so a group with most of the rows is sorted by many tasks."""
    x = df.withColumn(CHUNK, chunk)
    boxed = F.struct(value.alias("v"))  # tells a null value from no row
    w = Window.partitionBy(*group_cols, CHUNK).orderBy(*order_cols)
    x = x.withColumn(_LOCAL, (F.lead if step > 0 else F.lag)(boxed).over(w))
    edge = (F.min_by if step > 0 else F.max_by)(boxed, F.struct(*order_cols))
    edges = df.withColumn(CHUNK, chunk - F.lit(step)).groupBy(*group_cols, CHUNK).agg(edge.alias(_BEFORE))
    joined = x.join(edges, on=[*group_cols, CHUNK], how="left")
    return joined.withColumn(name, F.coalesce(_LOCAL, _BEFORE)["v"]).drop(CHUNK, _LOCAL, _BEFORE)


def even_chunks(df: DataFrame, col: str, chunks: int = 256, sample: int = 10_000) -> Column:
    """A chunk number for the text column ``col``, which holds each text once. It doesn't decrease along the
    texts and gives every chunk about as many, whatever prefixes they share. Boundaries are taken from the
    ``sample`` texts with the smallest hash, which is all that the driver sees; the result of ``running``
    doesn't depend on them."""
    rows = df.select(col).where(F.col(col).isNotNull()).orderBy(F.xxhash64(col), col).limit(sample).collect()
    found = sorted(r[0] for r in rows)
    bounds = found[:: max(1, -(-len(found) // chunks))][1:]
    if not bounds:
        return F.lit(0).cast("bigint")
    # A binary search in the sorted boundaries: how many are not above the value.
    steps = F.array(*(F.lit(1 << k) for k in reversed(range(len(bounds).bit_length()))))
    listed = F.lit(bounds)
    further = lambda at, step: F.when(F.try_element_at(listed, at + step) <= F.col(col), at + step).otherwise(at)
    return F.aggregate(steps, F.lit(0), further).cast("bigint")
