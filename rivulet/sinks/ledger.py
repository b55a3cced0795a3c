"""An append-only ledger of committed totals, one entry per transaction id.

Entries are written in one folder per commit, named by the first txid it holds (the txid after the
last stored one) and replaced as a whole, so writing the same commit again leaves the ledger as it
was. A reader sees whole commits only: those that Spark has marked as finished.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.sinks.tables import finished_folders, read_finished
from rivulet.sources.tables import COUNT_LEDGER

SCHEMA = "name STRING, txid BIGINT, n BIGINT, total BIGINT, committed_at TIMESTAMP, run INT, next_offsets MAP<INT, BIGINT>"
PROGRESS = ["run", "next_offsets"]


def commit_entries(entries: DataFrame, ledger_dir: str, name: str, first_txid: int) -> str:
    """Append ``(txid, n, total)`` rows, all with txid >= ``first_txid``, under counter ``name`` as
    one commit; returns the commit folder. An empty commit leaves an empty folder. Entries may also say
    which ``run`` made them and, in ``next_offsets``, where each log partition goes on after them."""
    folder = os.path.join(ledger_dir, f"commit={first_txid:020d}")
    (
        entries.select(
            F.lit(name).alias("name"), "txid", "n", "total", F.current_timestamp().alias("committed_at"), *[c for c in PROGRESS if c in entries.columns]
        )
        .write.mode("overwrite")
        .parquet(folder)
    )
    return folder


def read_entries(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """Every committed entry ``(name, txid, n, total, committed_at, run, next_offsets)``, the last two
    null where they weren't given; empty for a new ledger."""
    return read_finished(spark, ledger_dir, "commit", SCHEMA)


def read_last_commit(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """The entries of the last commit alone, so that going on from it costs the same however long the ledger is."""
    folders = finished_folders(spark, ledger_dir, "commit")
    return spark.read.schema(SCHEMA).parquet(folders[max(folders)]) if folders else spark.createDataFrame([], SCHEMA)


def as_stored_totals(entries: DataFrame) -> DataFrame:
    """Entries in the stored-ledger shape ``(name, txid, total, committed_at)``."""
    return entries.select(*[f.name for f in COUNT_LEDGER.fields])

