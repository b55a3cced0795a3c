"""Numbered batches over a partitioned log and running totals committed per batch.

A batch takes at most ``take`` rows from each log partition in offset order: the row ranked r
within its partition belongs to batch ``txid = (r - 1) div take + 1``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.functions.hashing import row_shard
from rivulet.operators.sequence import chunk_of, row_number, running

GLOBAL_COUNT = "GLOBAL-COUNT"
ROWS_PER_TAKE = 3
OFFSETS_PER_CHUNK = 1 << 20
TXIDS_PER_CHUNK = 1 << 20


def assign_batches(
    positions: DataFrame,
    take: int = ROWS_PER_TAKE,
    part: str = "partition",
    off: str = "offset",
    offsets_per_chunk: int = OFFSETS_PER_CHUNK,
) -> DataFrame:
    """Adds ``txid`` to distinct log positions. The rank within a partition is computed in offset
    chunks, so a large partition is numbered by many tasks."""
    ranked = row_number(positions, [part], [off], chunk_of(off, offsets_per_chunk), "_rank")
    return ranked.withColumn("txid", (F.floor((F.col("_rank") - 1) / F.lit(take)) + 1).cast("bigint")).drop("_rank")


def partial_counts(batched: DataFrame, shards: int = 5, off: str = "offset", part: str = "partition") -> DataFrame:
    """``(txid, shard, n)``: each batch's rows counted on ``shards`` workers; rows are spread by a
    hash of their position, and empty shards give no row."""
    return (
        batched.withColumn("shard", row_shard(part, off, n=shards))
        .groupBy("txid", "shard")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def batch_totals(partials: DataFrame) -> DataFrame:
    """``(txid, n)``: partial counts summed per batch."""
    return partials.groupBy("txid").agg(F.sum("n").cast("bigint").alias("n"))


def running_totals(totals: DataFrame, base: int = 0, txids_per_chunk: int = TXIDS_PER_CHUNK) -> DataFrame:
    """``(txid, n, total)``: ``total`` = ``base`` + n summed over txids up to this one. The prefix
    sum runs in txid chunks rather than in one unpartitioned window."""
    out = running(totals, [], ["txid"], chunk_of("txid", txids_per_chunk), "total", how="sum", value="n")
    return out.select("txid", "n", (F.col("total") + F.lit(base)).cast("bigint").alias("total"))


def global_count_row(positions: DataFrame, name: str = GLOBAL_COUNT, take: int = ROWS_PER_TAKE) -> DataFrame:
    """The single ``(name, total, txid)`` row of distinct log positions: how many there are and their last
    batch, which is that of the longest partition; no row when empty."""
    return (
        partition_summary(positions, take)
        .agg(F.sum("positions").cast("bigint").alias("total"), F.max("batches").alias("txid"))
        .where(F.col("txid").isNotNull())
        .select(F.lit(name).alias("name"), "total", "txid")
    )


def stored_state(ledger: DataFrame, name: str = GLOBAL_COUNT) -> DataFrame:
    """One ``(txid, total)`` row: the counter's last stored commit, or none when never committed.
    Names compare exactly; replayed copies of a commit agree."""
    return (
        ledger.where(F.col("name") == F.lit(name))
        .agg(F.max_by(F.struct("txid", "total"), "txid").alias("s"))
        .where(F.col("s").isNotNull())
        .select("s.txid", "s.total")
    )


def compact_ledger(ledger: DataFrame) -> DataFrame:
    """One row per counter name: its largest txid, the total stored with it, the earliest commit
    time of that txid and the number of commits of the name."""
    per_txid = ledger.groupBy("name", "txid").agg(
        F.any_value("total").alias("total"),
        F.min("committed_at").alias("committed_at"),
        F.count(F.lit(1)).alias("_rows"),
    )
    return per_txid.groupBy("name").agg(
        F.max_by(F.struct("txid", "total", "committed_at"), "txid").alias("s"),
        F.sum("_rows").cast("bigint").alias("commits"),
    ).select("name", "s.txid", "s.total", "s.committed_at", "commits")


def next_offsets(entries: DataFrame) -> DataFrame:
    """``(partition, next)``: where each log partition goes on after the ``entries`` of a run."""
    return entries.select(F.explode("next_offsets").alias("partition", "next")).groupBy("partition").agg(F.max("next").alias("next"))


def uncounted(log: DataFrame, offsets: DataFrame) -> DataFrame:
    """The log's rows from each partition's next offset on, all rows of a partition without one."""
    ahead = log.join(offsets, "partition", "left").where(F.col("next").isNull() | (F.col("offset") >= F.col("next")))
    return ahead.select("partition", "offset")


def next_batches(fresh: DataFrame, offsets: DataFrame, txid: int = 0, total: int = 0, run: int = 1, take: int = ROWS_PER_TAKE, shards: int = 5) -> DataFrame:
    """The ``fresh`` rows of a log in batches after ``txid`` and ``total``, each taking up to ``take`` rows of
    every partition that has some: ``(txid, n, total, run, next_offsets)``. An entry names the next offset of
    the partitions that its batch read, and the first entry also those of all others, from ``offsets``. So one
    run's entries are enough to go on from."""
    batched = assign_batches(fresh.distinct(), take).withColumn("txid", F.col("txid") + F.lit(txid))
    shard = row_shard("partition", "offset", n=shards).alias("shard")
    partial = batched.groupBy("txid", "partition", shard).agg(F.count(F.lit(1)).alias("n"), (F.max("offset") + 1).alias("next"))
    carried = offsets.select(F.lit(txid + 1).alias("txid"), "partition", F.lit(0).alias("n"), "next")
    each = partial.drop("shard").unionByName(carried).groupBy("txid", "partition").agg(F.sum("n").alias("n"), F.max("next").alias("next"))
    reached = F.map_from_entries(F.collect_list(F.struct("partition", "next")))
    sums = each.groupBy("txid").agg(F.sum("n").cast("bigint").alias("n"), reached.alias("next_offsets"))
    out = running(sums, [], ["txid"], chunk_of("txid", TXIDS_PER_CHUNK), "total", how="sum", value="n")
    return out.select("txid", "n", (F.col("total") + F.lit(total)).alias("total"), F.lit(run).alias("run"), "next_offsets")


def redeliveries(log: DataFrame, keys: list[str]) -> DataFrame:
    """Positions present in two or more rows, with ``copies``."""
    return (
        log.groupBy(*keys).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") >= 2)
    )


def partition_summary(positions: DataFrame, take: int = ROWS_PER_TAKE) -> DataFrame:
    """Per partition: distinct positions, offset range and ``ceil(positions / take)`` batches."""
    return positions.groupBy("partition").agg(
        F.count(F.lit(1)).alias("positions"),
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
    ).withColumn("batches", F.ceil(F.col("positions") / F.lit(take)).cast("bigint"))

