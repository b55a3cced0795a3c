"""Operators over Kafka-shaped records ``(topic, partition, offset, timestamp, key, value)``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.functions.binary import decode_utf8, is_utf8
from rivulet.functions.clicklog import hour_of
from rivulet.operators.sequence import chunk_of, running

# A parsed log line starts '<date> <time>.<millis> <LEVEL> [<component>]'.
LINE_HEAD = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3} ([^ ]+) \["
LINE_HEAD_WITH_COMPONENT = LINE_HEAD + r"([^\]]*)\]"
OFFSETS_PER_CHUNK = 1 << 20


def decode_lines(records: DataFrame, name: str = "line") -> DataFrame:
    """Adds ``name``: the value decoded as UTF-8 with replacement (never fails)."""
    return records.withColumn(name, decode_utf8("value"))


def filter_contains(df: DataFrame, col: str, needle: str) -> DataFrame:
    """Rows whose text contains ``needle`` literally (case-sensitive, no pattern syntax).
    Null text is dropped."""
    return df.where(F.col(col).contains(F.lit(needle)))


def with_level(lines: DataFrame, col: str = "line") -> DataFrame:
    """Adds ``level``: the token after the timestamp of a parsed line, exact; null otherwise."""
    return lines.withColumn(
        "level", F.when(F.col(col).rlike(LINE_HEAD), F.regexp_extract(col, LINE_HEAD, 1))
    )


def with_component(lines: DataFrame, col: str = "line") -> DataFrame:
    """Adds ``component``: the bracketed text after the level of a parsed line; null otherwise."""
    return lines.withColumn(
        "component",
        F.when(F.col(col).rlike(LINE_HEAD_WITH_COMPONENT), F.regexp_extract(col, LINE_HEAD_WITH_COMPONENT, 2)),
    )


def level_counts(lines: DataFrame) -> DataFrame:
    """Records per level (null level included)."""
    return with_level(lines).groupBy("level").agg(F.count(F.lit(1)).alias("records"))


def component_warn_hours(lines: DataFrame, needle: str = "WARN") -> DataFrame:
    """Per component and UTC hour of record time: records and those whose text contains
    ``needle``."""
    return (
        with_component(lines)
        .where(F.col("component").isNotNull())
        .groupBy("component", hour_of("timestamp").alias("hour"))
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.count_if(F.col("line").contains(F.lit(needle))).alias("warn_records"),
        )
    )


def decode_errors(records: DataFrame) -> DataFrame:
    """Records whose non-null value is not valid UTF-8."""
    return records.where(F.col("value").isNotNull() & ~is_utf8("value")).select(
        "topic", "partition", "offset", "value"
    )


def partition_offsets(records: DataFrame) -> DataFrame:
    """Per topic partition: first and last offset, distinct records, missing offsets in the
    range and the next offset to read."""
    return (
        records.groupBy("topic", "partition")
        .agg(
            F.min("offset").alias("first_offset"),
            F.max("offset").alias("last_offset"),
            F.count(F.lit(1)).alias("records"),
        )
        .withColumn("missing", F.col("last_offset") - F.col("first_offset") + 1 - F.col("records"))
        .withColumn("next_offset", F.col("last_offset") + 1)
    )


def late_records(records: DataFrame, offsets_per_chunk: int = OFFSETS_PER_CHUNK) -> DataFrame:
    """Records whose timestamp is earlier than the latest timestamp at a lower offset of the same
    topic partition, with ``lateness_us``."""
    prev = running(
        records.select("topic", "partition", "offset", "timestamp"),
        ["topic", "partition"],
        ["offset"],
        chunk_of("offset", offsets_per_chunk),
        "_prev_max",
        how="max",
        value="timestamp",
        inclusive=False,
    )
    lateness = F.unix_micros("_prev_max") - F.unix_micros("timestamp")
    return prev.where(lateness > 0).select(
        "topic", "partition", "offset", "timestamp", lateness.alias("lateness_us")
    )


def key_counts(records: DataFrame) -> DataFrame:
    """Records per topic and exact key bytes (null keys one group)."""
    return records.groupBy("topic", "key").agg(F.count(F.lit(1)).alias("records"))


def to_topic(messages: DataFrame, topic: str, value: str = "message") -> DataFrame:
    """Kafka producer shape ``(topic, key, value)``: a fixed topic, a null key and the text value."""
    return messages.select(
        F.lit(topic).alias("topic"), F.lit(None).cast("string").alias("key"), F.col(value).alias("value")
    )


# Variable parts of a log message, masked in this order to form its template: the line head
# (time), UUIDs, IPv4 addresses, hex ids, quoted strings, key=value values, paths and numbers.
TEMPLATE_MASKS = [
    (r"^\s*[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?\s*", ""),
    (r"\b[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}\b", "<UUID>"),
    (r"\b[0-9]{1,3}(\.[0-9]{1,3}){3}(:[0-9]+)?\b", "<IP>"),
    (r"\b0x[0-9a-fA-F]+\b|\b[0-9a-fA-F]*[0-9][0-9a-fA-F]*[a-fA-F][0-9a-fA-F]*\b", "<HEX>"),
    (r"\"[^\"]*\"|'[^']*'", "<STR>"),
    (r"=[^\s,;]+", "=<*>"),
    (r"(/[^\s/]+)+/?", "<PATH>"),
    (r"[-+]?\b[0-9]+(\.[0-9]+)?\b", "<NUM>"),
]


def message_template(line: str = "line"):
    """A whole log message with its variable parts masked (see ``TEMPLATE_MASKS``) and runs of white
    space, line breaks included, collapsed."""
    t = F.col(line)
    for pattern, mask in TEMPLATE_MASKS:
        t = F.regexp_replace(t, pattern, mask)
    return F.trim(F.regexp_replace(t, r"\s+", " "))


def template_counts(lines: DataFrame) -> DataFrame:
    """Lines per message template. Lines are grouped by level, component, number of message tokens
    after masking and their first two tokens, which tell unlike messages apart; within a group, a
    token position that holds more than one value becomes ``<*>``. Output: ``(template, level, component, tokens, lines, example)``."""
    head = r"^\s*[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3} [^ ]+ \[[^\]]*\]\s*"
    parsed = with_component(with_level(lines.where(F.col("line").isNotNull())))
    body = F.when(F.col("component").isNotNull(), F.regexp_replace("line", head, "")).otherwise(F.col("line"))
    masked = parsed.withColumn("_body", body).withColumn("_t", F.split(message_template("_body"), " "))
    groups = ["level", "component", "tokens", "_lead"]
    masked = masked.withColumn("tokens", F.size("_t")).withColumn("_lead", F.concat_ws(" ", F.slice("_t", 1, 2)))
    per_pos = (
        masked.select(*groups, F.posexplode("_t").alias("pos", "tok"))
        .groupBy(*groups, "pos")
        .agg(F.min("tok").alias("_lo"), F.max("tok").alias("_hi"))
        .withColumn("tok", F.when(F.col("_lo") == F.col("_hi"), F.col("_lo")).otherwise(F.lit("<*>")))
    )
    shapes = per_pos.groupBy(*groups).agg(
        F.concat_ws(" ", F.transform(F.array_sort(F.collect_list(F.struct("pos", "tok"))), lambda x: x["tok"])).alias("_shape")
    )
    shapes = shapes.select(*[F.col(g).alias(f"_s_{g}") for g in groups], "_shape")
    counts = masked.groupBy(*groups).agg(F.count(F.lit(1)).alias("lines"), F.min("line").alias("example"))
    prefix = F.concat_ws(" ", F.col("level"), F.concat(F.lit("["), F.col("component"), F.lit("]")))
    # Unparsed lines have a null level and component; they still form groups.
    same_group = [counts[g].eqNullSafe(shapes[f"_s_{g}"]) for g in groups]
    joined = counts.join(shapes, same_group[0] & same_group[1] & same_group[2] & same_group[3], "left")
    return joined.select(
        F.when(F.col("component").isNotNull(), F.concat_ws(" ", prefix, F.col("_shape")))
        .otherwise(F.col("_shape"))
        .alias("template"),
        "level",
        "component",
        F.col("tokens").cast("int").alias("tokens"),
        "lines",
        "example",
    )
