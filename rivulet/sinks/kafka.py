"""Writing records to Kafka with Spark's Kafka sink.

The producer waits for all in-sync replicas (``acks=all``), so an acknowledged record survives a
broker loss. Spark's Kafka sink is at-least-once: a retried task or micro-batch may write a
record again, so consumers that need exactly-once delivery deduplicate on a record id (see
``streaming.log_filter``)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter


def producer_options(brokers: str, acks: str = "all") -> dict[str, str]:
    """Options for ``format("kafka")``; keys and values are written as given (strings or bytes)."""
    return {"kafka.bootstrap.servers": brokers, "kafka.acks": acks}


def source_options(brokers: str, topic: str, starting: str = "earliest") -> dict[str, str]:
    """Options for reading one topic with ``format("kafka")`` from the oldest (or latest) offset.
    On restart a streaming query resumes from its checkpoint and ignores ``starting``; it fails if
    the topic no longer holds the records that come next."""
    return {
        "kafka.bootstrap.servers": brokers,
        "subscribe": topic,
        "startingOffsets": starting,
        "failOnDataLoss": "true",
    }


def write_batch(records: DataFrame, brokers: str) -> None:
    """Write a batch of ``(topic, key, value)`` rows to Kafka."""
    records.selectExpr("topic", "CAST(key AS STRING) AS key", "CAST(value AS STRING) AS value").write.format(
        "kafka"
    ).options(**producer_options(brokers)).save()


def stream_writer(records: DataFrame, brokers: str, checkpoint: str) -> DataStreamWriter:
    """A streaming writer of ``(topic, key, value)`` rows to Kafka with a checkpoint."""
    return (
        records.selectExpr("topic", "CAST(key AS STRING) AS key", "CAST(value AS STRING) AS value")
        .writeStream.format("kafka")
        .options(**producer_options(brokers))
        .option("checkpointLocation", checkpoint)
    )
