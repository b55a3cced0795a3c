"""Ingesting the sentence feed as a stream: each msg_id stored once, exactly once.

A streaming aggregation keyed by msg_id keeps, in the checkpointed state store, each message's
earliest emission and its text (of the deliveries that have one, the earliest), each with the time of
the micro-batch that brought it. A micro-batch stores a row for every message that it found or
changed, whatever the order in which deliveries arrive; nothing already stored is read. Each
micro-batch writes its rows to its own ``batch=<id>`` folder, replacing it, so a micro-batch run again
after a failure rewrites the same rows; ``read_messages`` keeps the latest row of a message.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.sources.tables import read_table_stream
from rivulet.streaming.runner import drain, read_parquet_or_empty

MESSAGE_SCHEMA = "msg_id BIGINT, emitted_at TIMESTAMP, sentences STRING"


def message_state(stream: DataFrame) -> DataFrame:
    """Per msg_id: earliest emission and preferred text, each with the micro-batch time it came, and
    the time of the latest delivery."""
    timed = stream.withColumn("_now", F.current_timestamp())
    text = F.struct(F.col("sentences").isNull().alias("lost"), F.col("emitted_at"), F.col("_now"), F.col("sentences"))
    return timed.groupBy("msg_id").agg(
        F.min(F.struct("emitted_at", "_now")).alias("_first"), F.min(text).alias("_text"), F.max("_now").alias("_last_seen")
    )


def new_rows(updated: DataFrame) -> DataFrame:
    """From one micro-batch of updated message states, the messages that it found or changed."""
    changed = (F.col("_first._now") == F.col("_last_seen")) | (F.col("_text._now") == F.col("_last_seen"))
    return updated.where(changed).select("msg_id", F.col("_first.emitted_at").alias("emitted_at"), F.col("_text.sentences").alias("sentences"))


def store_batch(updated: DataFrame, batch_id: int, store: str) -> None:
    """Write a micro-batch's rows to ``store/batch=<id>``, in place of any that are there."""
    new_rows(updated).write.mode("overwrite").parquet(os.path.join(store, f"batch={batch_id}"))


def run_sentence_ingest(spark: SparkSession, root: str, store: str, checkpoint: str, files_per_trigger: int | None = None) -> None:
    """Ingest the sentence feed under ``root`` into ``store`` until the available input is used."""
    stream = read_table_stream(spark, root, "sentence_feed", files_per_trigger)
    drain(message_state(stream).writeStream.outputMode("update").foreachBatch(lambda df, i: store_batch(df, i, store)), checkpoint)


def read_messages(spark: SparkSession, store: str) -> DataFrame:
    """The ingested messages ``(msg_id, emitted_at, sentences)``, one row per msg_id."""
    rows = read_parquet_or_empty(spark, store, f"{MESSAGE_SCHEMA}, batch BIGINT")
    latest = rows.groupBy("msg_id").agg(F.max_by(F.struct("emitted_at", "sentences"), "batch").alias("m"))
    return latest.select("msg_id", "m.emitted_at", "m.sentences")
