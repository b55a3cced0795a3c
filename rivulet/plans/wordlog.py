"""Jobs over the partitioned word log: numbered batches, per-batch counts and the global total.
A row is one (partition, offset); redelivered copies count once."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rivulet.operators import batches
from rivulet.session import new_run_dir
from rivulet.sinks import ledger, tables
from rivulet.sources.tables import distinct_positions, read_table


def _batched(spark: SparkSession, root: str) -> DataFrame:
    return batches.assign_batches(distinct_positions(read_table(spark, root, "word_log")))


def _totals(spark: SparkSession, root: str) -> DataFrame:
    return batches.batch_totals(batches.partial_counts(_batched(spark, root)))


def word_log_batches(spark: SparkSession, root: str) -> DataFrame:
    """Each position with its batch number."""
    return _batched(spark, root).select("txid", "partition", "offset", "word")


def batch_partial_count(spark: SparkSession, root: str) -> DataFrame:
    """Each batch counted on five workers: (txid, shard, n)."""
    return batches.partial_counts(_batched(spark, root))


def batch_total(spark: SparkSession, root: str) -> DataFrame:
    """Rows per batch: (txid, n)."""
    return _totals(spark, root)


def running_global_count(spark: SparkSession, root: str) -> DataFrame:
    """Batch sizes with the running total after each batch: (txid, n, total)."""
    return batches.running_totals(_totals(spark, root))


def global_count(spark: SparkSession, root: str) -> DataFrame:
    """The single GLOBAL-COUNT row: total rows and the last batch."""
    return batches.global_count_row(distinct_positions(read_table(spark, root, "word_log")))


def word_log_batch_words(spark: SparkSession, root: str) -> DataFrame:
    """Positions per word within each batch."""
    return _batched(spark, root).groupBy("txid", "word").agg(F.count(F.lit(1)).alias("n"))


def word_log_redeliveries(spark: SparkSession, root: str) -> DataFrame:
    """Positions delivered more than once, with copies."""
    return batches.redeliveries(read_table(spark, root, "word_log"), ["partition", "offset"])


def word_log_word_count(spark: SparkSession, root: str) -> DataFrame:
    """Distinct positions per exact word (null its own group)."""
    return distinct_positions(read_table(spark, root, "word_log")).groupBy("word").agg(
        F.count(F.lit(1)).alias("n")
    )


def partition_batch_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per partition: positions, offset range and batches taken part in."""
    return batches.partition_summary(distinct_positions(read_table(spark, root, "word_log")))


def run_ledger_compaction(stored: DataFrame, root: str) -> int:
    """Rewrite a ledger as its compacted rows, one per counter name, into the next version under
    ``root``; readers see the previous version until it is complete. Returns the version."""
    return tables.write_version(batches.compact_ledger(stored), root)


COMPACTED_LEDGER = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("txid", T.LongType()),
        T.StructField("total", T.LongType()),
        T.StructField("committed_at", T.TimestampType()),
        T.StructField("commits", T.LongType()),
    ]
)


def ledger_compaction(spark: SparkSession, root: str) -> DataFrame:
    """The stored count ledger compacted to one current row per counter name, as rewritten."""
    out = os.path.join(new_run_dir(spark, "ledger_compaction"), "ledger")
    run_ledger_compaction(read_table(spark, root, "count_ledger"), out)
    return tables.read_current(spark, out, COMPACTED_LEDGER)


# ---- the same results stated in SQL (DuckDB, tables as views named after them) -----------------

_SQL_BATCHES = """
WITH pos AS (
  SELECT partition, "offset", any_value(word) AS word FROM word_log GROUP BY partition, "offset"),
batches AS (
  SELECT (row_number() OVER (PARTITION BY partition ORDER BY "offset") - 1) // 3 + 1 AS txid, *
  FROM pos)
"""

WORD_LOG_BATCHES_SQL = _SQL_BATCHES + 'SELECT txid, partition, "offset", word FROM batches'

BATCH_TOTAL_SQL = _SQL_BATCHES + "SELECT txid, count(*) AS n FROM batches GROUP BY txid"

RUNNING_GLOBAL_COUNT_SQL = _SQL_BATCHES + """
SELECT txid, count(*) AS n, (sum(count(*)) OVER (ORDER BY txid))::BIGINT AS total
FROM batches GROUP BY txid"""

GLOBAL_COUNT_SQL = _SQL_BATCHES + """
SELECT 'GLOBAL-COUNT' AS name, count(*) AS total, max(txid) AS txid FROM batches HAVING count(*) > 0"""

WORD_LOG_BATCH_WORDS_SQL = _SQL_BATCHES + "SELECT txid, word, count(*) AS n FROM batches GROUP BY txid, word"

WORD_LOG_REDELIVERIES_SQL = """
SELECT partition, "offset", count(*) AS copies FROM word_log
GROUP BY partition, "offset" HAVING count(*) >= 2"""

WORD_LOG_WORD_COUNT_SQL = _SQL_BATCHES + "SELECT word, count(*) AS n FROM pos GROUP BY word"

PARTITION_BATCH_SUMMARY_SQL = _SQL_BATCHES + """
SELECT partition, count(*) AS positions, min("offset") AS first_offset, max("offset") AS last_offset,
       ceil(count(*) / 3)::BIGINT AS batches
FROM pos GROUP BY partition"""

LEDGER_COMPACTION_SQL = """
WITH last AS (SELECT name, max(txid) AS txid, count(*) AS commits FROM count_ledger GROUP BY name)
SELECT l.name, l.txid, any_value(c.total) AS total, min(c.committed_at) AS committed_at, l.commits
FROM last l JOIN count_ledger c ON c.name = l.name AND c.txid = l.txid
GROUP BY l.name, l.txid, l.commits"""

GLOBAL_COUNT_RESUME_SQL = _SQL_BATCHES + """
, stored AS (
  SELECT max(txid) AS t0, max_by(total, txid) AS s0 FROM count_ledger WHERE name = 'GLOBAL-COUNT'),
per_txid AS (SELECT txid, count(*) AS n FROM batches GROUP BY txid)
SELECT txid, n, (coalesce((SELECT s0 FROM stored), 0)
                 + sum(n) OVER (ORDER BY txid))::BIGINT AS total
FROM per_txid WHERE txid > coalesce((SELECT t0 FROM stored), 0)"""


# ---- committed totals -------------------------------------------------------------------------

def commit_new_batches(spark: SparkSession, totals: DataFrame, stored: DataFrame, ledger_dir: str) -> None:
    """Commit the batches after the counter's last stored txid, in txid order, continuing its
    stored total: one ledger entry ``(txid, n, total)`` per new txid. Batches at or before the
    stored txid were committed already and add nothing, so running this again changes nothing."""
    state = batches.stored_state(stored).first()
    last_txid, last_total = (state["txid"], state["total"]) if state else (0, 0)
    fresh = totals.where(F.col("txid") > F.lit(last_txid))
    ledger.commit_entries(
        batches.running_totals(fresh, base=last_total), ledger_dir, batches.GLOBAL_COUNT, last_txid + 1
    )


def run_transactional_count(spark: SparkSession, word_log: DataFrame, ledger_dir: str) -> DataFrame:
    """Count the rows of the log that the ledger in ``ledger_dir`` doesn't cover, in batches that each take
    the next rows of every partition, and add one entry per batch with the running total. Every partition's
    next offset is stored with the commits and later runs go on from there, so the log may grow between
    runs, however unevenly; a partition's new rows must have higher offsets than its counted ones. A run
    that finds no new row adds nothing. The one GLOBAL-COUNT row (total and last txid) is then rewritten as
    the next version of ``<ledger_dir>_global``. Returns every entry ``(txid, n, total, run)``."""
    last = ledger.read_last_commit(spark, ledger_dir)
    state = last.orderBy(F.desc("txid")).first()
    if state and state["next_offsets"] is None:
        raise ValueError(f"the ledger {ledger_dir} doesn't say where the log's partitions go on")
    txid, total, run = (state["txid"], state["total"], state["run"]) if state else (0, 0, 0)
    offsets = batches.next_offsets(last)
    fresh = batches.uncounted(word_log, offsets)
    if not fresh.isEmpty():
        ledger.commit_entries(batches.next_batches(fresh, offsets, txid, total, run + 1), ledger_dir, batches.GLOBAL_COUNT, txid + 1)
    tables.write_version(current_global_count(spark, ledger_dir), ledger_dir + "_global")
    return _entries(spark, ledger_dir)


GLOBAL_ROW = T.StructType(
    [T.StructField("name", T.StringType()), T.StructField("total", T.LongType()), T.StructField("txid", T.LongType())]
)


def read_global_row(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """The GLOBAL-COUNT row kept beside a ledger by ``run_transactional_count``."""
    return tables.read_current(spark, ledger_dir + "_global", GLOBAL_ROW)


def run_global_count_resume(spark: SparkSession, word_log: DataFrame, stored: DataFrame, ledger_dir: str) -> DataFrame:
    """Restart the count from a stored ledger: read its last GLOBAL-COUNT commit first, then commit
    only the later batches into ``ledger_dir``. Returns the newly committed ``(txid, n, total)``."""
    totals = batches.batch_totals(batches.partial_counts(batches.assign_batches(distinct_positions(word_log))))
    commit_new_batches(spark, totals, stored, ledger_dir)
    return _entries(spark, ledger_dir).drop("run")


def current_global_count(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """The one GLOBAL-COUNT row ``(name, total, txid)`` of a ledger: its last commit."""
    return batches.stored_state(ledger.as_stored_totals(ledger.read_last_commit(spark, ledger_dir))).select(
        F.lit(batches.GLOBAL_COUNT).alias("name"), "total", "txid"
    )


def _entries(spark: SparkSession, ledger_dir: str) -> DataFrame:
    entries = ledger.read_entries(spark, ledger_dir)
    return entries.where(F.col("name") == F.lit(batches.GLOBAL_COUNT)).select("txid", "n", "total", "run")


def transactional_count_job(spark: SparkSession, root: str) -> DataFrame:
    """The transactional count over the word log into a fresh ledger: (txid, n, total)."""
    return run_transactional_count(spark, read_table(spark, root, "word_log"), new_run_dir(spark, "transactional_count")).drop("run")


def global_count_resume_job(spark: SparkSession, root: str) -> DataFrame:
    """The count resumed after the stored ledger's last GLOBAL-COUNT commit: new (txid, n, total)."""
    return run_global_count_resume(
        spark,
        read_table(spark, root, "word_log"),
        read_table(spark, root, "count_ledger"),
        new_run_dir(spark, "global_count_resume"),
    )
