"""A sentence source that emits one fixed sentence at a steady pace, for demos and load tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def rate_sentences(spark: SparkSession, text: str = "i love xxxx", per_batch: int = 1) -> DataFrame:
    """An endless stream ``(msg_id, emitted_at, sentences)`` of ``text``, ``per_batch`` rows per
    micro-batch, each with a new id; pace it with the writer's trigger, e.g.
    ``trigger(processingTime="3 seconds")`` for one sentence every three seconds. The id is the
    source's row number, so a replay after a restart from the checkpoint keeps a message's id."""
    return (
        spark.readStream.format("rate-micro-batch")
        .option("rowsPerBatch", per_batch)
        .load()
        .select(F.col("value").alias("msg_id"), F.col("timestamp").alias("emitted_at"), F.lit(text).alias("sentences"))
    )
