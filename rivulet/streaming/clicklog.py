"""Click-log lines as a stream: visits by event time with no lateness limit, kept as mergeable
fragments, and hourly hits per host closed by a watermark.

Redelivered copies of a line are dropped by a de-duplication on (file, line_no) kept in state.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.operators.clicklog import VISIT_GAP_SECONDS, hits, join_visits, visits
from rivulet.streaming.runner import drain, read_parquet_or_empty

VISIT_SCHEMA = "session_id STRING, visit_start TIMESTAMP, visit_end TIMESTAMP, hits BIGINT, batch BIGINT"


def timed_hits(lines: DataFrame) -> DataFrame:
    """Distinct lines that are hits with a valid time: ``(file, line_no, host, session_id, time)``."""
    once = lines.dropDuplicates(["file", "line_no"])
    return hits(once).where(F.col("time").isNotNull()).select("file", "line_no", "host", "session_id", "time")


def merge_visits(current: DataFrame, fresh: DataFrame, gap_seconds: int = VISIT_GAP_SECONDS) -> DataFrame:
    """Visits of the union of two sets of hits, from the visits of each: intervals of the same
    session that overlap or lie within the gap are joined. Adding hits only closes gaps, so no
    existing visit is ever split."""
    parts = current.unionByName(fresh).select(
        "session_id", F.unix_micros("visit_start").alias("start"), F.unix_micros("visit_end").alias("end"), "hits"
    )
    return join_visits(parts, gap_seconds)


def run_session_visits(lines: DataFrame, out: str, checkpoint: str) -> None:
    """Keep the visits of every session in ``out`` as micro-batches arrive. Each micro-batch cuts
    its own new hits into visits and writes them as fragments to its folder ``batch=<id>``
    (replaced on a rerun); nothing written before is read, so a micro-batch costs what its own hits
    cost. Visits of different micro-batches that overlap or lie within the gap are joined when the
    table is read (``read_visits``) or compacted (``compact_visits``): joining visits is
    associative, so fragments can be merged in any grouping."""

    def write(batch: DataFrame, batch_id: int) -> None:
        visits(batch).write.mode("overwrite").parquet(os.path.join(out, f"batch={batch_id}"))

    drain(timed_hits(lines).writeStream.foreachBatch(write), checkpoint)


def read_visits(spark: SparkSession, out: str) -> DataFrame:
    """The visits ``(session_id, visit_start, visit_end, hits)`` of everything ingested so far."""
    fragments = read_parquet_or_empty(spark, out, VISIT_SCHEMA).drop("batch")
    empty = spark.createDataFrame([], fragments.schema)
    return merge_visits(empty, fragments)


def compact_visits(spark: SparkSession, out: str, compacted: str) -> None:
    """Write the merged visits of all fragments under ``out`` to ``compacted``."""
    read_visits(spark, out).write.parquet(compacted)


def hourly_host_hits(lines: DataFrame, delay: str = "1 hour") -> DataFrame:
    """Hits per host and hour of logged time; an hour is closed and written once the newest time
    seen is ``delay`` past its end, and later lines for it are dropped."""
    h = hits(lines).where(F.col("time").isNotNull()).withWatermark("time", delay)
    h = h.dropDuplicatesWithinWatermark(["file", "line_no"])
    return h.groupBy("host", F.window("time", "1 hour")).agg(F.count(F.lit(1)).alias("hits")).select(
        "host", F.col("window.start").alias("hour"), "hits"
    )


def run_hourly_host_hits(lines: DataFrame, out: str, checkpoint: str, delay: str = "1 hour") -> None:
    drain(hourly_host_hits(lines, delay).writeStream.format("parquet").outputMode("append"), checkpoint, path=out)

