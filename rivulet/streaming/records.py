"""Streams of Kafka-shaped records: the WARN filter from one topic to another, and windowed
WARN counts with a watermark.

The source is either Kafka itself (``kafka_stream``) or any stream with Kafka's record columns
(``topic, partition, offset, timestamp, key, value``), such as files of read records. A record is
one (topic, partition, offset); a record read again is dropped by a de-duplication on those
columns kept in the state store.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.operators.records import decode_lines, filter_contains, to_topic
from rivulet.sinks.kafka import source_options, stream_writer, write_batch
from rivulet.streaming.runner import drain, read_parquet_or_empty

SOURCE_TOPIC = "mylog"
ALERT_TOPIC = "mylog_ERROR"
NEEDLE = "WARN"
ALERT_SCHEMA = "topic STRING, key STRING, value STRING"


def kafka_stream(spark: SparkSession, brokers: str, topic: str = SOURCE_TOPIC, starting: str = "earliest") -> DataFrame:
    """Records of one topic read from Kafka, from the oldest retained offset on a first start."""
    return spark.readStream.format("kafka").options(**source_options(brokers, topic, starting)).load()


def topic_lines(records: DataFrame, topic: str = SOURCE_TOPIC) -> DataFrame:
    """Distinct records of ``topic`` with their text as ``line``. Decoding replaces bad bytes and
    never fails."""
    return decode_lines(records.where(F.col("topic") == F.lit(topic)).dropDuplicates(["topic", "partition", "offset"]))


def warn_alerts(records: DataFrame, topic: str = SOURCE_TOPIC, alert_topic: str = ALERT_TOPIC) -> DataFrame:
    """Distinct records of ``topic`` whose UTF-8 text contains WARN, as ``(topic, key, value)``
    rows for ``alert_topic`` with a null key."""
    kept = filter_contains(topic_lines(records, topic), "line", NEEDLE)
    return to_topic(kept, alert_topic, value="line")


def run_log_filter(records: DataFrame, out: str, checkpoint: str, brokers: str | None = None) -> None:
    """Copy the WARN records to the alert topic: to Kafka when ``brokers`` is given (producer
    acks from all replicas), else into the parquet folder ``out``, whose file sink commits each
    micro-batch exactly once with the checkpoint."""
    alerts = warn_alerts(records)
    if brokers:
        drain(stream_writer(alerts, brokers, checkpoint), checkpoint)
    else:
        drain(alerts.writeStream.format("parquet").outputMode("append"), checkpoint, path=out)


def read_alerts(spark: SparkSession, out: str) -> DataFrame:
    """The alert records written to the parquet folder ``out``."""
    return read_parquet_or_empty(spark, out, ALERT_SCHEMA)


def warn_window_counts(
    records: DataFrame, window: str = "5 minutes", delay: str = "10 minutes", topic: str = SOURCE_TOPIC
) -> DataFrame:
    """WARN records of ``topic`` per event-time window of record time. Records later than the
    watermark ``delay`` behind the newest time seen are dropped; a window is written once, when the
    watermark passes its end."""
    mine = records.where(F.col("topic") == F.lit(topic)).withWatermark("timestamp", delay)
    mine = mine.dropDuplicatesWithinWatermark(["topic", "partition", "offset"])
    warn = filter_contains(decode_lines(mine), "line", NEEDLE)
    return warn.groupBy(F.window("timestamp", window)).agg(F.count(F.lit(1)).alias("warn_records")).select(
        F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), "warn_records"
    )


def run_warn_window_counts(records: DataFrame, out: str, checkpoint: str) -> None:
    """Write closed WARN window counts to the parquet folder ``out``."""
    drain(warn_window_counts(records).writeStream.format("parquet").outputMode("append"), checkpoint, path=out)


DELIVERY_SCHEMA = "topic STRING, key STRING, value STRING, source_partition INT, source_offset BIGINT, batch BIGINT"


def deliver_alerts(batch: DataFrame, batch_id: int, out: str, brokers: str | None = None) -> None:
    """Deliver one micro-batch of alerts exactly once.

    The batch's rows replace the folder ``out/batch=<id>``: a micro-batch run again after a failure
    has the same id and the same rows, so the table ends with each record once. With ``brokers``
    the rows are also produced to Kafka, keyed by their source partition and offset, and a marker
    ``out/_delivered/batch=<id>`` is written after the send; a rerun whose marker exists skips the
    send. A failure between the send and the marker can resend one batch, whose records carry the
    same keys, so a consumer or a compacted topic keeps each once."""
    spark = batch.sparkSession
    target = os.path.join(out, f"batch={batch_id}")
    batch.write.mode("overwrite").parquet(target)
    if brokers:
        marker = os.path.join(out, "_delivered", f"batch={batch_id}")
        if read_parquet_or_empty(spark, marker, "n BIGINT").count() == 0:
            sent = spark.read.parquet(target).select(
                "topic",
                F.concat_ws(":", F.lit(SOURCE_TOPIC), F.col("source_partition"), F.col("source_offset")).alias("key"),
                "value",
            )
            write_batch(sent, brokers)
            spark.createDataFrame([(1,)], "n BIGINT").write.mode("overwrite").parquet(marker)


def run_log_filter_exactly_once(records: DataFrame, out: str, checkpoint: str, brokers: str | None = None) -> None:
    """The WARN filter delivered exactly once per record across failures and restarts."""
    mine = records.where(F.col("topic") == F.lit(SOURCE_TOPIC)).dropDuplicates(["topic", "partition", "offset"])
    kept = filter_contains(decode_lines(mine), "line", NEEDLE)
    alerts = kept.select(
        F.lit(ALERT_TOPIC).alias("topic"),
        F.lit(None).cast("string").alias("key"),
        F.col("line").alias("value"),
        F.col("partition").alias("source_partition"),
        F.col("offset").alias("source_offset"),
    )
    drain(alerts.writeStream.foreachBatch(lambda df, bid: deliver_alerts(df, bid, out, brokers)), checkpoint)


def read_delivered(spark: SparkSession, out: str) -> DataFrame:
    """Delivered alerts ``(topic, key, value, source_partition, source_offset)``."""
    return read_parquet_or_empty(spark, out, DELIVERY_SCHEMA).drop("batch")
