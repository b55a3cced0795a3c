"""Streaming jobs run over the tables under ``root`` read as file streams, each in a fresh run
folder under the shared checkpoint folder. Every function drains its stream (all input available
now), then returns the job's output table as a batch DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.session import new_run_dir
from rivulet.sources.tables import read_table_stream
from rivulet.streaming import archive, calls, clicklog, ledger, messages, overdue, records, sentences, words
from rivulet.streaming.runner import read_parquet_or_empty


def _dirs(spark: SparkSession, job: str) -> tuple[str, str]:
    run = new_run_dir(spark, job)
    return os.path.join(run, "out"), os.path.join(run, "checkpoint")


def sentence_ingest(spark: SparkSession, root: str) -> DataFrame:
    """The feed ingested once per msg_id: (msg_id, emitted_at, sentences)."""
    out, ck = _dirs(spark, "sentence_ingest")
    messages.run_sentence_ingest(spark, root, out, ck)
    return messages.read_messages(spark, out)


def source_sentences(spark: SparkSession, root: str) -> DataFrame:
    """The feed as a replayable stream source, one (msg_id, sentences) row per message."""
    return sentence_ingest(spark, root).select("msg_id", "sentences")


def stream_replay(spark: SparkSession, root: str) -> DataFrame:
    """The ingestion run, stopped, and run again on the same checkpoint: the second run finds
    nothing new, so the table holds each message once."""
    out, ck = _dirs(spark, "stream_replay")
    messages.run_sentence_ingest(spark, root, out, ck)
    messages.run_sentence_ingest(spark, root, out, ck)
    return messages.read_messages(spark, out)


def word_count_job(spark: SparkSession, root: str) -> DataFrame:
    """Per-word totals kept in checkpointed state: (word, n)."""
    out, ck = _dirs(spark, "word_count_job")
    words.run_word_count(spark, root, out, ck)
    return words.read_word_totals(spark, out)


def live_word_count_job(spark: SparkSession, root: str) -> DataFrame:
    """Word totals of the texts in Kafka topic mylog, kept by a stream that goes on running when no
    input is left; it is stopped here once all records are counted: (word, n)."""
    out, ck = _dirs(spark, "live_word_count_job")
    texts = records.topic_lines(read_table_stream(spark, root, "kafka_records")).select(F.col("line").alias("text"))
    query = words.start_word_count(texts, out, ck)
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    return words.read_word_totals(spark, out)


def word_count_console_job(spark: SparkSession, root: str) -> DataFrame:
    """Every occurrence with its word's count so far and its report line, from the feed read as a
    stream: (msg_id, pos, word, n, line)."""
    out, ck = _dirs(spark, "word_count_console_job")
    words.run_running_word_count(spark, root, out, ck)
    return words.read_report(spark, out).drop("range")


def log_filter_job(spark: SparkSession, root: str) -> DataFrame:
    """WARN records of mylog copied to the alert topic folder: (topic, key, value)."""
    out, ck = _dirs(spark, "log_filter_job")
    records.run_log_filter(read_table_stream(spark, root, "kafka_records"), out, ck)
    return records.read_alerts(spark, out)


def log_filter_exactly_once(spark: SparkSession, root: str) -> DataFrame:
    """The WARN filter run, stopped and run again on one checkpoint, delivered once per record:
    (topic, key, value, source_partition, source_offset)."""
    out, ck = _dirs(spark, "log_filter_exactly_once")
    for _ in range(2):
        records.run_log_filter_exactly_once(read_table_stream(spark, root, "kafka_records"), out, ck)
    return records.read_delivered(spark, out)


def stream_warn_window_counts(spark: SparkSession, root: str) -> DataFrame:
    """Closed five-minute WARN counts under a ten-minute watermark."""
    out, ck = _dirs(spark, "stream_warn_window_counts")
    records.run_warn_window_counts(read_table_stream(spark, root, "kafka_records"), out, ck)
    return read_parquet_or_empty(spark, out, "window_start TIMESTAMP, window_end TIMESTAMP, warn_records BIGINT")


def request_reply_job(spark: SparkSession, root: str) -> DataFrame:
    """Answers keyed by request id: (request_id, result, status, return_info)."""
    out, ck = _dirs(spark, "request_reply_job")
    calls.run_request_reply(read_table_stream(spark, root, "requests"), out, ck)
    return calls.read_responses(spark, out)


def stream_request_dedup_watermark(spark: SparkSession, root: str) -> DataFrame:
    """Answers with request ids forgotten ten minutes behind the newest receive time."""
    out, ck = _dirs(spark, "stream_request_dedup_watermark")
    calls.run_request_reply_watermark(read_table_stream(spark, root, "requests"), out, ck)
    return calls.read_timed_responses(spark, out)


def stream_session_visits(spark: SparkSession, root: str) -> DataFrame:
    """Visits built from the line stream: (session_id, visit_start, visit_end, hits)."""
    out, ck = _dirs(spark, "stream_session_visits")
    clicklog.run_session_visits(read_table_stream(spark, root, "track_lines"), out, ck)
    finished = os.path.join(os.path.dirname(out), "visits")
    clicklog.compact_visits(spark, out, finished)
    return spark.read.parquet(finished)


def stream_hourly_hits_watermark(spark: SparkSession, root: str) -> DataFrame:
    """Closed hourly hit counts per host: (host, hour, hits)."""
    out, ck = _dirs(spark, "stream_hourly_hits_watermark")
    clicklog.run_hourly_host_hits(read_table_stream(spark, root, "track_lines"), out, ck)
    return read_parquet_or_empty(spark, out, "host STRING, hour TIMESTAMP, hits BIGINT")


def stream_tokens_per_minute(spark: SparkSession, root: str) -> DataFrame:
    """Messages and tokens per minute of first emission: (window_start, messages, tokens)."""
    out, ck = _dirs(spark, "stream_tokens_per_minute")
    sentences.run_tokens_per_minute(spark, root, out, ck)
    return sentences.read_window_counts(spark, out)


def stream_global_count(spark: SparkSession, root: str) -> DataFrame:
    """Running total after each committed micro-batch of the word log: (txid, total)."""
    out, ck = _dirs(spark, "stream_global_count")
    ledger.run_stream_global_count(read_table_stream(spark, root, "word_log"), out, ck)
    return ledger.read_running_totals(spark, out)


def overdue_call_job(spark: SparkSession, root: str) -> DataFrame:
    """Calls without an answer within thirty seconds, whatever their function: (request_id, func, received_at)."""
    out, ck = _dirs(spark, "overdue_call_job")
    overdue.run_overdue_calls(read_table_stream(spark, root, "requests"), read_table_stream(spark, root, "answers_sent"), out, ck)
    return overdue.read_overdue(spark, out)


OVERDUE_CALL_SQL = """
WITH c AS (SELECT request_id, arg_min(coalesce(func, chr(0)), received_at) AS func, min(received_at) AS received_at FROM requests GROUP BY request_id)
SELECT request_id, nullif(func, chr(0)) AS func, received_at FROM c WHERE NOT EXISTS (
  SELECT 1 FROM answers_sent a WHERE a.request_id = c.request_id AND a.sent_at BETWEEN c.received_at AND c.received_at + INTERVAL 30 SECOND)"""


def topic_archive_job(spark: SparkSession, root: str) -> DataFrame:
    """All Kafka records archived once each, as the account of their offset ranges: (topic, partition,
    first_offset, last_offset, value_bytes)."""
    out, _ = _dirs(spark, "topic_archive_job")
    archive.run_topic_archive(read_table_stream(spark, root, "kafka_records"), out)
    return archive.read_account(spark, out)


TOPIC_ARCHIVE_SQL = """
WITH r AS (SELECT topic, partition, "offset", coalesce(octet_length(any_value(value)), 0) AS size FROM kafka_records GROUP BY topic, partition, "offset"),
     g AS (SELECT *, "offset" - row_number() OVER (PARTITION BY topic, partition ORDER BY "offset") AS run FROM r)
SELECT topic, partition, min("offset") AS first_offset, max("offset") AS last_offset, sum(size)::BIGINT AS value_bytes
FROM g GROUP BY topic, partition, run"""
