"""A global count committed exactly once per micro-batch.

Each micro-batch is one transaction: ``txid = batch id + 1``. It counts its new log positions
(redelivered positions are dropped by a de-duplication kept in state) and replaces the ledger
folder ``txid=<txid>`` with that count. A micro-batch that is run again after a failure gets the
same id and the same rows, so it rewrites the same entry and the stored total never grows twice.
Totals are the running sum over the entries in txid order.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.operators.batches import GLOBAL_COUNT, running_totals
from rivulet.streaming.runner import drain, read_parquet_or_empty

ENTRY_SCHEMA = "n BIGINT, txid BIGINT"


def distinct_positions(positions: DataFrame) -> DataFrame:
    """The word-log stream with redelivered positions dropped (ids kept in state)."""
    return positions.dropDuplicates(["partition", "offset"])


def commit_micro_batch(batch: DataFrame, batch_id: int, ledger_dir: str) -> None:
    """Replace the ledger entry of transaction ``batch_id + 1`` with the batch's row count."""
    batch.agg(F.count(F.lit(1)).alias("n")).write.mode("overwrite").parquet(
        os.path.join(ledger_dir, f"txid={batch_id + 1}")
    )


def run_stream_global_count(positions: DataFrame, ledger_dir: str, checkpoint: str) -> None:
    """Commit one ledger entry per micro-batch of the word-log stream ``positions``."""
    writer = distinct_positions(positions).writeStream.foreachBatch(
        lambda df, bid: commit_micro_batch(df, bid, ledger_dir)
    )
    drain(writer, checkpoint)


def read_running_totals(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """``(txid, total)`` after each committed micro-batch."""
    entries = read_parquet_or_empty(spark, ledger_dir, ENTRY_SCHEMA)
    return running_totals(entries.select("txid", "n")).select("txid", "total")


def read_global_count(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """The one ``(name, total, txid)`` row after the last commit; none before the first."""
    entries = read_parquet_or_empty(spark, ledger_dir, ENTRY_SCHEMA)
    return (
        entries.agg(F.sum("n").cast("bigint").alias("total"), F.max("txid").alias("txid"), F.count(F.lit(1)).alias("_k"))
        .where(F.col("_k") > 0)
        .select(F.lit(GLOBAL_COUNT).alias("name"), "total", "txid")
    )
