"""Per-minute message and token counts over the sentence feed as a stream.

The stream is ingested exactly once by msg_id (see ``streaming.messages``). Windows are counted from the
stored messages, so each is timed by its earliest emission and counted once, in whatever order its
deliveries arrived.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.functions.clicklog import floor_time
from rivulet.functions.text import token_count
from rivulet.streaming.messages import read_messages, run_sentence_ingest

MINUTE_MICROS = 60_000_000


def window_counts(msgs: DataFrame, micros: int = MINUTE_MICROS) -> DataFrame:
    """Messages and tokens per tumbling window of emission time, aligned to the epoch (UTC)."""
    return msgs.groupBy(floor_time("emitted_at", micros).alias("window_start")).agg(
        F.count(F.lit(1)).alias("messages"), F.sum(token_count("sentences")).cast("bigint").alias("tokens")
    )


def run_tokens_per_minute(spark: SparkSession, root: str, out: str, checkpoint: str, files_per_trigger: int | None = None) -> None:
    """Ingest the messages whose windows ``read_window_counts`` counts into ``out``."""
    run_sentence_ingest(spark, root, out, checkpoint, files_per_trigger)


def read_window_counts(spark: SparkSession, out: str) -> DataFrame:
    """``(window_start, messages, tokens)`` of what has been ingested so far."""
    return window_counts(read_messages(spark, out))
