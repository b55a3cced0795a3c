"""Word counts over streams of text.

``start_word_count`` keeps one count per word in the checkpointed state store (no expiry) and writes
the words whose count changed in each micro-batch; the table's current totals are the latest row
per word. ``run_running_word_count`` reports every occurrence with its word's count so far.

Each msg_id of the sentence feed counts once: a streaming de-duplication on msg_id keeps every id
seen in state. Deliveries whose text is null add no word, so they are dropped before it; a replay
that carries the text is then the one kept.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from rivulet.functions.text import tokens
from rivulet.operators.words import split_words
from rivulet.sinks import tables
from rivulet.sources.tables import read_table_stream
from rivulet.streaming.runner import drain, read_parquet_or_empty, start

UPDATES_SCHEMA = "word STRING, n BIGINT, batch BIGINT"
MESSAGES_PER_RANGE = 1 << 20
MESSAGE_SCHEMA = "msg_id BIGINT, sentences STRING, batch BIGINT, range BIGINT"
COUNTED_SCHEMA = "msg_id BIGINT, pos INT, word STRING, n BIGINT, through BIGINT, range BIGINT"


def _distinct_messages(spark: SparkSession, root: str, files_per_trigger: int | None) -> DataFrame:
    stream = read_table_stream(spark, root, "sentence_feed", files_per_trigger)
    return stream.where(F.col("sentences").isNotNull()).dropDuplicates(["msg_id"]).select("msg_id", "sentences")


def start_word_count(texts: DataFrame, out: str, checkpoint: str, once: bool = False) -> StreamingQuery:
    """Start counting every word of the stream ``texts(text)`` into ``out``, where
    ``read_word_totals`` finds the totals at any time. The stream may come from Kafka, the paced
    source or a table. It runs until ``stop()`` is called on the query, or with ``once`` until the
    input available now is counted; started again with the same checkpoint, it goes on where it was."""
    counts = texts.select(F.explode(tokens("text")).alias("word")).groupBy("word").count()

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.select("word", F.col("count").alias("n")).write.mode("overwrite").parquet(
            os.path.join(out, f"batch={batch_id}")
        )

    return start(counts.writeStream.outputMode("update").foreachBatch(write), checkpoint, once)


def run_word_count(spark: SparkSession, root: str, out: str, checkpoint: str, files_per_trigger: int | None = None) -> None:
    """Count every word of the sentence feed's available messages into ``out``."""
    texts = _distinct_messages(spark, root, files_per_trigger).select(F.col("sentences").alias("text"))
    start_word_count(texts, out, checkpoint, once=True).awaitTermination()


COMPACTED_SCHEMA = T.StructType(
    [
        T.StructField("word", T.StringType()),
        T.StructField("n", T.LongType()),
        T.StructField("covered", T.LongType()),
    ]
)


def read_word_totals(spark: SparkSession, out: str) -> DataFrame:
    """Current ``(word, n)``: the latest total of each word, from the last compacted snapshot
    (``compact_word_totals``) and the micro-batch folders written after it; earlier folders are
    pruned by their batch number and not read."""
    snapshot = tables.read_current(spark, out + "_compacted", COMPACTED_SCHEMA)
    covered = snapshot.agg(F.max("covered")).first()[0]
    updates = read_parquet_or_empty(spark, out, UPDATES_SCHEMA)
    if covered is not None:
        updates = updates.where(F.col("batch") > F.lit(covered))
    rows = snapshot.select("word", "n", F.col("covered").alias("batch")).unionByName(updates)
    return rows.groupBy("word").agg(F.max_by("n", "batch").alias("n"))


def compact_word_totals(spark: SparkSession, out: str) -> None:
    """Write the current totals as the next snapshot version beside ``out``, noting the last
    micro-batch it covers, so later reads skip the folders it replaces. Safe while the stream
    runs: only finished micro-batches are covered, and later ones are read on top. Nothing is deleted."""
    snapshot = tables.read_current(spark, out + "_compacted", COMPACTED_SCHEMA)
    previous = snapshot.agg(F.max("covered")).first()[0]
    covered = max(map(int, tables.finished_folders(spark, out, "batch")), default=None)
    if covered is None or covered == previous:
        return
    updates = read_parquet_or_empty(spark, out, UPDATES_SCHEMA).where(F.col("batch") > F.lit(-1 if previous is None else previous))
    rows = snapshot.select("word", "n", F.col("covered").alias("batch")).unionByName(
        updates.where(F.col("batch") <= F.lit(covered))
    )
    current = rows.groupBy("word").agg(F.max_by("n", "batch").alias("n"))
    tables.write_version(current.withColumn("covered", F.lit(covered).cast("bigint")), out + "_compacted")


def _range(msg_id: str) -> Column:
    return F.floor(F.col(msg_id) / F.lit(MESSAGES_PER_RANGE)).cast("bigint").alias("range")


def run_running_word_count(
    spark: SparkSession, root: str, out: str, checkpoint: str, files_per_trigger: int | None = None
) -> None:
    """Report each word occurrence of the sentence feed with that word's count so far in
    (msg_id, pos) order, in whatever order messages arrive.

    The stream stores each message once, in ``out/messages``, divided into ranges of ids. Once the available
    input is drained, the ranges that got new messages are numbered anew, each from 1, in ``out/counted``,
    and their totals per word go to ``out/totals``. What earlier ranges add to a count is looked up when the
    report is read, so a late message leaves the other ranges as they are. The report's lines in
    ``out/text`` do change from its range on, and are written from there on."""

    def write(batch: DataFrame, batch_id: int) -> None:
        split = batch.select("*", _range("msg_id")).hint("rebalance", "range")
        split.write.mode("overwrite").partitionBy("range").parquet(os.path.join(out, "messages", f"batch={batch_id}"))

    drain(_distinct_messages(spark, root, files_per_trigger).writeStream.foreachBatch(write), checkpoint)
    messages = read_parquet_or_empty(spark, os.path.join(out, "messages"), MESSAGE_SCHEMA)
    done = max(map(int, tables.finished_folders(spark, os.path.join(out, "totals"), "through")), default=-1)
    touched = messages.where(F.col("batch") > F.lit(done)).groupBy("range").agg(F.max("batch").alias("last"))
    first, last = touched.agg(F.min("range"), F.max("last")).first()
    if last is None:
        return
    words = split_words(messages.join(touched, "range", "left_semi")).withColumn("range", _range("msg_id"))
    place = F.row_number().over(Window.partitionBy("word", "range").orderBy("msg_id", "pos")).cast("bigint")
    counted = os.path.join(out, "counted", f"through={last}")
    words.withColumn("n", place).hint("rebalance", "range").write.mode("overwrite").partitionBy("range").parquet(counted)
    totals = spark.read.schema(COUNTED_SCHEMA).parquet(counted).groupBy("range", "word").agg(F.max("n").alias("n"))
    totals.write.mode("overwrite").parquet(os.path.join(out, "totals", f"through={last}"))
    lines = read_report(spark, out, first).select("range", "line").hint("rebalance", "range")
    lines.write.mode("overwrite").partitionBy("range").text(os.path.join(out, "text", f"through={last}"))


def _current(rows: DataFrame) -> DataFrame:
    """Of each range's rows, those written last."""
    latest = rows.groupBy("range").agg(F.max("through").alias("through"))
    return rows.join(latest, ["range", "through"]).drop("through")


def read_report(spark: SparkSession, out: str, first_range: int | None = None) -> DataFrame:
    """Every reported occurrence ``(msg_id, pos, word, n, line, range)`` from a range of message ids on."""
    folders = tables.finished_folders(spark, os.path.join(out, "totals"), "through")
    if not folders:
        return spark.createDataFrame([], "msg_id BIGINT, pos INT, word STRING, n BIGINT, line STRING, range BIGINT")
    finished = F.col("through").isin([int(k) for k in folders])
    totals = _current(spark.read.schema("range BIGINT, word STRING, n BIGINT, through BIGINT").parquet(os.path.join(out, "totals")).where(finished))
    earlier = Window.partitionBy("word").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    before = totals.select("word", "range", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    counted = spark.read.schema(COUNTED_SCHEMA).parquet(os.path.join(out, "counted")).where(finished)
    if first_range is not None:
        counted = counted.where(F.col("range") >= first_range)
    n = F.col("n") + F.col("before")
    return _current(counted).join(before, ["word", "range"]).select("msg_id", "pos", "word", n.alias("n"), F.concat("word", F.lit(" : "), n.cast("string")).alias("line"), "range")


def read_report_lines(spark: SparkSession, out: str) -> DataFrame:
    """The lines ``value`` of the report's text files."""
    return _current(spark.read.schema("value STRING, through BIGINT, range BIGINT").text(os.path.join(out, "text"))).select("value")
