"""Calls without an answer in time, from the stream of calls and the stream of answers.

Both are read by one query with one checkpoint. Each micro-batch stores only what judging needs: a call's
earliest receipt, and the first and last answer time of each call in every stretch of ``WAIT`` length. The
span in which an answer counts touches two stretches: it covers the first from the receipt on and the
second up to its end, so these two times decide, however often a call was answered. Earliest and latest
don't depend on the order of rows, nor do they change when a row comes again. So neither stream needs to
wait for the other, nothing is dropped for lateness, and a repeated micro-batch does no harm.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.sinks import tables
from rivulet.streaming.runner import drain

WAIT = 30_000_000  # microseconds
PART_SCHEMA = "request_id BIGINT, stretch BIGINT, call STRUCT<us: BIGINT, func: STRING>, first_sent BIGINT, last_sent BIGINT"
OVERDUE_SCHEMA = "request_id BIGINT, func STRING, received_at TIMESTAMP"


def _stretch(us):
    return F.floor(us / F.lit(WAIT)).cast("bigint")


def parts(events: DataFrame) -> DataFrame:
    """Calls and answers, or parts made of them, in one row per call and one per call and stretch of answers."""
    return events.groupBy("request_id", "stretch").agg(F.min("call").alias("call"), F.min("first_sent").alias("first_sent"), F.max("last_sent").alias("last_sent"))


def run_overdue_calls(calls: DataFrame, answers: DataFrame, out: str, checkpoint: str) -> None:
    """Read the streams ``calls(request_id, func, received_at)`` and ``answers(request_id, sent_at)`` to their
    end and write the overdue calls as the next version of the table ``out/overdue``, each once. Answers
    found by a later run take their calls off the list again."""
    call = F.struct(F.unix_micros("received_at").alias("us"), "func")
    none = F.lit(None).cast("bigint")
    called = calls.select("request_id", none.alias("stretch"), call.alias("call"), none.alias("first_sent"), none.alias("last_sent"))
    sent = F.unix_micros("sent_at")
    answered = answers.select("request_id", _stretch(sent).alias("stretch"), F.lit(None).cast("struct<us: bigint, func: string>").alias("call"), sent.alias("first_sent"), sent.alias("last_sent"))

    def write(batch: DataFrame, batch_id: int) -> None:
        parts(batch).write.mode("overwrite").parquet(os.path.join(out, "parts", f"batch={batch_id}"))

    drain(called.unionByName(answered).writeStream.foreachBatch(write), checkpoint)
    stored = tables.read_finished(calls.sparkSession, os.path.join(out, "parts"), "batch", PART_SCHEMA)
    tables.write_version(overdue(parts(stored)), os.path.join(out, "overdue"))


def overdue(found: DataFrame) -> DataFrame:
    """The calls among ``found`` parts that no answer followed within ``WAIT``: ``(request_id, func, received_at)``."""
    calls = found.where("stretch IS NULL").select("request_id", "call.us", "call.func")
    answers = found.where("stretch IS NOT NULL").select(F.col("request_id").alias("to"), "stretch", "first_sent", "last_sent")
    begun = _stretch(F.col("us"))
    in_time = ((F.col("stretch") == begun) & (F.col("last_sent") >= F.col("us"))) | (
        (F.col("stretch") == begun + 1) & (F.col("first_sent") <= F.col("us") + WAIT)
    )
    late = calls.join(answers, (F.col("request_id") == F.col("to")) & in_time, "left_anti")
    return late.select("request_id", "func", F.timestamp_micros("us").alias("received_at"))


def read_overdue(spark: SparkSession, out: str) -> DataFrame:
    """The overdue calls ``(request_id, func, received_at)`` after the last run."""
    return tables.read_current(spark, os.path.join(out, "overdue"), OVERDUE_SCHEMA)
