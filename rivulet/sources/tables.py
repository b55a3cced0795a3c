"""Declared schemas and readers for the tables the jobs work on.

Each table is read with its schema declared, never inferred, so a missing or retyped column
fails at once. The ``distinct_*`` helpers collapse redelivered copies: every table names the
columns that identify a row, and rows equal in those columns are copies of one record.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

TRACK_LINES = T.StructType(
    [
        T.StructField("file", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("log", T.StringType()),
    ]
)

SENTENCE_FEED = T.StructType(
    [
        T.StructField("msg_id", T.LongType()),
        T.StructField("emitted_at", T.TimestampType()),
        T.StructField("sentences", T.StringType()),
    ]
)

KAFKA_RECORDS = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
    ]
)

WORD_LOG = T.StructType(
    [
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("word", T.StringType()),
    ]
)

REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("func", T.StringType()),
        T.StructField("args", T.StringType()),
        T.StructField("return_info", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

COUNT_LEDGER = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("txid", T.LongType()),
        T.StructField("total", T.LongType()),
        T.StructField("committed_at", T.TimestampType()),
    ]
)

READER_OFFSETS = T.StructType(
    [
        T.StructField("group_id", T.StringType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("committed_offset", T.LongType()),
        T.StructField("committed_at", T.TimestampType()),
    ]
)

ANSWERS_SENT = T.StructType([T.StructField("request_id", T.LongType()), T.StructField("sent_at", T.TimestampType())])

SITE_HITS = T.StructType(
    [
        T.StructField("hit_id", T.LongType()),
        T.StructField("session_id", T.StringType()),
        T.StructField("hit_at", T.TimestampType()),
        T.StructField("path", T.StringType()),
    ]
)

SESSION_REVIEWS = T.StructType(
    [
        T.StructField("session_id", T.StringType()),
        T.StructField("verdict", T.StringType()),
        T.StructField("reviewed_at", T.TimestampType()),
    ]
)

SCHEMAS: dict[str, T.StructType] = {
    "track_lines": TRACK_LINES,
    "sentence_feed": SENTENCE_FEED,
    "kafka_records": KAFKA_RECORDS,
    "word_log": WORD_LOG,
    "requests": REQUESTS,
    "count_ledger": COUNT_LEDGER,
    "reader_offsets": READER_OFFSETS,
    "answers_sent": ANSWERS_SENT,
    "site_hits": SITE_HITS,
    "session_reviews": SESSION_REVIEWS,
}

# Columns that identify one record; rows equal in them are redelivered copies.
IDENTITY: dict[str, list[str]] = {
    "track_lines": ["file", "line_no"],
    "sentence_feed": ["msg_id"],
    "kafka_records": ["topic", "partition", "offset"],
    "word_log": ["partition", "offset"],
    "requests": ["request_id"],
}


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under ``root``: a ``<name>.parquet`` file or folder."""
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Batch read of one table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder on its own file system, local or shared; raises if it is absent."""
    p = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(p):
        raise FileNotFoundError(path)
    return fs.getFileStatus(p).isDirectory()


def read_table_stream(spark: SparkSession, root: str, name: str, files_per_trigger: int | None = None) -> DataFrame:
    """The same table read as a file stream: every parquet file of ``<name>.parquet`` (a file or a
    folder of files) is picked up once, in modification-time order, and tracked by the checkpoint."""
    path = table_path(root, name)
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    if is_folder(spark, path):
        return reader.parquet(path)
    # A file stream watches a folder; restrict it to the one table file.
    return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path) or ".")


# Copies of a line, record or position are identical rows, so a plain DISTINCT collapses them.
# It plans as a hash aggregate with no aggregate functions, where a de-duplication on the identity
# columns alone would keep the other columns through a sort-based aggregate.


def distinct_lines(track_lines: DataFrame) -> DataFrame:
    """One row per (file, line_no)."""
    return track_lines.distinct()


def distinct_records(kafka_records: DataFrame) -> DataFrame:
    """One row per (topic, partition, offset)."""
    return kafka_records.distinct()


def distinct_positions(word_log: DataFrame) -> DataFrame:
    """One row per (partition, offset)."""
    return word_log.distinct()


def messages(sentence_feed: DataFrame) -> DataFrame:
    """One row per msg_id, timed by its earliest emission. Replays carry the same sentence; should
    a delivery have lost its text (null), the text of the earliest delivery that has one is kept."""
    return sentence_feed.groupBy("msg_id").agg(
        F.min("emitted_at").alias("emitted_at"),
        F.min_by("sentences", F.struct(F.col("sentences").isNull(), F.col("emitted_at"))).alias("sentences"),
    )


def message_lengths(sentence_feed: DataFrame) -> DataFrame:
    """One ``(msg_id, emitted_at, tokens, text_lost)`` row per msg_id: earliest emission, token
    count and whether every delivery's text is null. Tokens are counted before replays are
    collapsed, so only four small columns are shuffled, through a hash aggregate; a delivery with
    text counts over one whose text was lost, as in ``messages``."""
    from rivulet.functions.text import token_count

    return sentence_feed.groupBy("msg_id").agg(
        F.min("emitted_at").alias("emitted_at"),
        F.max(token_count("sentences")).alias("tokens"),
        F.min(F.col("sentences").isNull().cast("int")).cast("boolean").alias("text_lost"),
    )


def message_texts(sentence_feed: DataFrame) -> DataFrame:
    """One (msg_id, sentences) row per msg_id that has a text, when the emission time is not needed.
    Replays carry the same sentence, so a plain DISTINCT collapses them."""
    return sentence_feed.where(F.col("sentences").isNotNull()).select("msg_id", "sentences").distinct()


def calls(requests: DataFrame) -> DataFrame:
    """One row per request_id with its first receive time and number of deliveries.
    Retries and copies share func, args and return_info."""
    return requests.groupBy("request_id").agg(
        F.any_value("func", True).alias("func"),
        F.any_value("args", True).alias("args"),
        F.any_value("return_info", True).alias("return_info"),
        F.min("received_at").alias("received_at"),
        F.max("received_at").alias("last_received_at"),
        F.count(F.lit(1)).alias("deliveries"),
    )
