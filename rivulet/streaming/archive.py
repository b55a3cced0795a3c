"""An archive of Kafka records, each stored once in whatever order they arrive.

What is archived is known by an account of offset ranges, so the state grows with the gaps in the archive
and not with its records. A micro-batch is held against the account, its new records are written, and the
ranges that they fill are joined to it. Offsets are worked on in slots of ``SLOT``, so that a topic
partition with most of the records is shared by many tasks.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rivulet.functions.clicklog import day_of
from rivulet.sinks import tables
from rivulet.streaming.runner import drain

SLOT = 1 << 20
SOURCE = ["topic", "partition"]
RECORD_SCHEMA = "topic STRING, partition INT, offset BIGINT, timestamp TIMESTAMP, key BINARY, value BINARY"
ACCOUNT_SCHEMA = "topic STRING, partition INT, first_offset BIGINT, last_offset BIGINT, value_bytes BIGINT"


def _slot(offset):
    return F.floor(offset / F.lit(SLOT)).cast("bigint")


def new_records(records: DataFrame, account: DataFrame) -> DataFrame:
    """The records that lie in no range of the account, each once."""
    spans = account.select(*SOURCE, "first_offset", "last_offset", F.explode(F.sequence(_slot(F.col("first_offset")), _slot(F.col("last_offset")))).alias("slot"))
    known = spans.select(*SOURCE, "slot", F.greatest("first_offset", F.col("slot") * SLOT).alias("offset"), F.col("last_offset").alias("until"))
    rows = records.withColumns({"slot": _slot(F.col("offset")), "until": F.col("offset"), "record": F.lit(True)})
    order = Window.partitionBy(*SOURCE, "slot").orderBy("offset", F.col("record").asc_nulls_first())
    covered = F.max("until").over(order.rowsBetween(Window.unboundedPreceding, -1))
    swept = rows.unionByName(known, allowMissingColumns=True).withColumn("covered", covered)
    fresh = swept.where(F.col("record") & (F.col("covered").isNull() | (F.col("covered") < F.col("offset"))))
    return fresh.select(*records.columns)


def filled_ranges(records: DataFrame) -> DataFrame:
    """The unbroken ranges of offsets that distinct records fill, cut where a slot ends."""
    rows = records.select(*SOURCE, "offset", _slot(F.col("offset")).alias("slot"), F.coalesce(F.octet_length("value"), F.lit(0)).alias("size"))
    place = F.row_number().over(Window.partitionBy(*SOURCE, "slot").orderBy("offset"))
    runs = rows.withColumn("run", F.col("offset") - place).groupBy(*SOURCE, "slot", "run")
    ranges = runs.agg(F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset"), F.sum("size").alias("value_bytes"))
    return ranges.drop("slot", "run")


def joined_ranges(ranges: DataFrame) -> DataFrame:
    """Ranges that touch, made one."""
    order = Window.partitionBy(*SOURCE).orderBy("first_offset")
    begins = F.coalesce(F.lag("last_offset").over(order) + 1 < F.col("first_offset"), F.lit(True))
    numbered = ranges.withColumn("begins", begins.cast("int")).withColumn("run", F.sum("begins").over(order))
    return numbered.groupBy(*SOURCE, "run").agg(
        F.min("first_offset").alias("first_offset"), F.max("last_offset").alias("last_offset"), F.sum("value_bytes").alias("value_bytes")
    ).drop("run")


def archive_batch(batch: DataFrame, batch_id: int, out: str) -> None:
    """Add a micro-batch to the archive. It goes on from the account that the one before left, so running it
    again writes the same rows in place of its own."""
    spark = batch.sparkSession
    before = {int(k): path for k, path in tables.finished_folders(spark, os.path.join(out, "account"), "batch").items() if int(k) < batch_id}
    account = spark.read.schema(ACCOUNT_SCHEMA).parquet(before[max(before)]) if before else spark.createDataFrame([], ACCOUNT_SCHEMA)
    folder = os.path.join(out, "records", f"batch={batch_id}")
    # The topic stays a column too: a folder name can't tell an empty one from none.
    split = new_records(batch, account).withColumns({"of_topic": F.col("topic"), "day": day_of("timestamp")})
    split.write.mode("overwrite").partitionBy("of_topic", "day").parquet(folder)
    filled = filled_ranges(spark.read.schema(RECORD_SCHEMA).parquet(folder))
    joined_ranges(account.unionByName(filled)).write.mode("overwrite").parquet(os.path.join(out, "account", f"batch={batch_id}"))


def run_topic_archive(records: DataFrame, out: str) -> None:
    """Archive the available records of a stream under ``out``, which also keeps the checkpoint, since the
    archive and the stream's progress belong together."""
    drain(records.writeStream.foreachBatch(lambda df, i: archive_batch(df, i, out)), os.path.join(out, "checkpoint"))


def read_account(spark: SparkSession, out: str) -> DataFrame:
    """``(topic, partition, first_offset, last_offset, value_bytes)``: the ranges archived so far."""
    folders = tables.finished_folders(spark, os.path.join(out, "account"), "batch")
    return spark.read.schema(ACCOUNT_SCHEMA).parquet(folders[max(folders, key=int)]) if folders else spark.createDataFrame([], ACCOUNT_SCHEMA)


def read_archive(spark: SparkSession, out: str) -> DataFrame:
    """The archived records; ``of_topic`` and ``day`` name the folders, so filters on them skip the others."""
    return tables.read_finished(spark, os.path.join(out, "records"), "batch", RECORD_SCHEMA + ", of_topic STRING, day DATE")
