"""Jobs over Kafka records: decoding, the WARN filter, level and component counts, and offset
checks. A record is one (topic, partition, offset); re-read copies count once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.functions.clicklog import hour_of
from rivulet.operators import batches, records
from rivulet.sources.tables import distinct_records, read_table

SOURCE_TOPIC = "mylog"
ALERT_TOPIC = "mylog_ERROR"
NEEDLE = "WARN"


def _records(spark: SparkSession, root: str, *cols: str) -> DataFrame:
    """Distinct records with only ``cols`` beside their identity. Copies are identical, so
    selecting first keeps unneeded payloads out of the de-duplication shuffle."""
    keep = ["topic", "partition", "offset", *cols]
    return distinct_records(read_table(spark, root, "kafka_records").select(*keep))


def _topic_lines(spark: SparkSession, root: str, topic: str = SOURCE_TOPIC) -> DataFrame:
    raw = read_table(spark, root, "kafka_records").where(F.col("topic") == F.lit(topic))
    return records.decode_lines(distinct_records(raw))


def kafka_line_decode(spark: SparkSession, root: str) -> DataFrame:
    """Topic mylog as text lines keyed by (partition, offset)."""
    return _topic_lines(spark, root).select("partition", "offset", "line")


def warn_line_filter(spark: SparkSession, root: str) -> DataFrame:
    """Decoded mylog lines containing the literal WARN."""
    kept = records.filter_contains(_topic_lines(spark, root), "line", NEEDLE)
    return kept.select("partition", "offset", F.col("line").alias("message"))


def alert_messages(spark: SparkSession, root: str) -> DataFrame:
    """The WARN lines of mylog in producer shape for topic mylog_ERROR: (topic, key, value)."""
    kept = records.filter_contains(_topic_lines(spark, root), "line", NEEDLE)
    return records.to_topic(kept, ALERT_TOPIC, value="line")


def _topic_raw(spark: SparkSession, root: str, topic: str = SOURCE_TOPIC) -> DataFrame:
    raw = read_table(spark, root, "kafka_records").where(F.col("topic") == F.lit(topic))
    return records.decode_lines(raw)


def kafka_level_counts(spark: SparkSession, root: str) -> DataFrame:
    """mylog records per level as written. The level is parsed before copies are collapsed, so
    only (partition, offset, level) is shuffled."""
    levels = records.with_level(_topic_raw(spark, root)).select("partition", "offset", "level").distinct()
    return levels.groupBy("level").agg(F.count(F.lit(1)).alias("records"))


def component_warn_hours(spark: SparkSession, root: str) -> DataFrame:
    """mylog records and WARN records per component and hour of record time. Component, hour and
    the WARN test are computed before copies are collapsed, so whole lines are not shuffled."""
    parsed = records.with_component(_topic_raw(spark, root)).where(F.col("component").isNotNull())
    slim = parsed.select(
        "partition",
        "offset",
        "component",
        hour_of("timestamp").alias("hour"),
        F.col("line").contains(F.lit(NEEDLE)).alias("_warn"),
    ).distinct()
    return slim.groupBy("component", "hour").agg(
        F.count(F.lit(1)).alias("records"), F.count_if("_warn").alias("warn_records")
    )


def duplicate_records(spark: SparkSession, root: str) -> DataFrame:
    """Records read more than once, with their number of copies."""
    return batches.redeliveries(read_table(spark, root, "kafka_records"), ["topic", "partition", "offset"])


def late_records(spark: SparkSession, root: str) -> DataFrame:
    """Records timestamped earlier than a lower offset of their partition."""
    return records.late_records(_records(spark, root, "timestamp"))


def kafka_partition_offsets(spark: SparkSession, root: str) -> DataFrame:
    """Offset range, record count, gaps and resume offset per topic partition."""
    return records.partition_offsets(_records(spark, root))


def kafka_key_counts(spark: SparkSession, root: str) -> DataFrame:
    """Records per topic and key bytes."""
    return records.key_counts(_records(spark, root, "key"))


def kafka_decode_errors(spark: SparkSession, root: str) -> DataFrame:
    """Records whose value is not valid UTF-8, as their original bytes. The test runs before
    copies are collapsed, so only the invalid records are shuffled."""
    bad = records.decode_errors(read_table(spark, root, "kafka_records"))
    return distinct_records(bad)


# ---- the same results stated in SQL (DuckDB, tables as views named after them) -----------------
# DuckDB cannot decode invalid UTF-8 with replacement, so the statements that need the text of
# every record are omitted; the tests check those against a decoding done in Python.

_SQL_RECORDS = """
WITH recs AS (
  SELECT topic, partition, "offset", any_value("timestamp") AS ts, any_value(key) AS key,
         any_value(value) AS value
  FROM kafka_records GROUP BY topic, partition, "offset")
"""

DUPLICATE_RECORDS_SQL = """
SELECT topic, partition, "offset", count(*) AS copies FROM kafka_records
GROUP BY topic, partition, "offset" HAVING count(*) >= 2"""

LATE_RECORDS_SQL = _SQL_RECORDS + """
SELECT topic, partition, "offset", ts AS "timestamp", lateness_us FROM (
  SELECT *, epoch_us(max(ts) OVER (PARTITION BY topic, partition ORDER BY "offset"
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
            - epoch_us(ts) AS lateness_us
  FROM recs) WHERE lateness_us > 0"""

KAFKA_PARTITION_OFFSETS_SQL = _SQL_RECORDS + """
SELECT topic, partition, min("offset") AS first_offset, max("offset") AS last_offset,
       count(*) AS records, max("offset") - min("offset") + 1 - count(*) AS missing,
       max("offset") + 1 AS next_offset
FROM recs GROUP BY topic, partition"""

KAFKA_KEY_COUNTS_SQL = _SQL_RECORDS + "SELECT topic, key, count(*) AS records FROM recs GROUP BY topic, key"


def log_template_mining(spark: SparkSession, root: str) -> DataFrame:
    """mylog lines grouped into message templates (variable parts masked), with line counts."""
    return records.template_counts(_topic_lines(spark, root))

KAFKA_DECODE_ERRORS_SQL = _SQL_RECORDS + """
SELECT topic, partition, "offset", value FROM recs
WHERE value IS NOT NULL AND try(decode(value)) IS NULL"""


LAG_BLOCK = 1 << 16


def kafka_consumer_lag(spark: SparkSession, root: str) -> DataFrame:
    """Records that each topic partition holds beyond a reader group's latest commit:
    ``(group_id, topic, partition, committed_offset, lag)``. Whole blocks of offsets beyond the position
    are summed from their counts; only the block that holds the position is looked into."""
    last = read_table(spark, root, "reader_offsets").groupBy("group_id", "topic", "partition").agg(
        F.max(F.struct("committed_at", "committed_offset")).alias("c")
    )
    last = last.select("group_id", "topic", "partition", F.col("c.committed_offset").alias("committed_offset"))
    at = F.coalesce("committed_offset", F.lit(-(2**62)))
    last = last.withColumn("at", at).withColumn("block", F.floor(F.col("at") / LAG_BLOCK))
    held = _records(spark, root).withColumn("block", F.floor(F.col("offset") / LAG_BLOCK))
    whole = held.groupBy("topic", "partition", "block").agg(F.count(F.lit(1)).alias("records"))
    keys, one = ["topic", "partition"], ["group_id", "topic", "partition"]
    beyond = last.join(whole.withColumnRenamed("block", "b"), keys).where("b > block").groupBy(one).agg(F.sum("records").alias("n"))
    inside = last.join(held, [*keys, "block"]).where("offset >= at").groupBy(one).agg(F.count(F.lit(1)).alias("n"))
    lag = beyond.union(inside).groupBy(one).agg(F.sum("n").alias("lag"))
    return last.join(lag, one, "left").select(*one, "committed_offset", F.coalesce("lag", F.lit(0)).alias("lag"))


KAFKA_CONSUMER_LAG_SQL = """
WITH p AS (SELECT group_id, topic, partition, arg_max(struct_pack(o := committed_offset), committed_at).o AS committed_offset
           FROM reader_offsets GROUP BY ALL),
     r AS (SELECT DISTINCT topic, partition, "offset" FROM kafka_records)
SELECT p.*, (SELECT count(*) FROM r WHERE r.topic = p.topic AND r.partition = p.partition
             AND (p.committed_offset IS NULL OR r."offset" >= p.committed_offset)) AS lag
FROM p
"""
