"""Click-log operators over distinct lines ``(file, line_no, log)``.

A *hit* is a line with at least two TAB-separated fields after trailing TABs are removed; its
host is field 1, its session id field 2 and its time field 3 (one trailing CR removed), valid only
as an exact 'YYYY-MM-DD HH:MM:SS' calendar time in UTC.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rivulet.functions.clicklog import (
    has_session,
    host_of,
    hour_of,
    parse_log_time,
    session_id_of,
    time_text_of,
)
from rivulet.operators.sequence import chunk_of, running

VISIT_GAP_SECONDS = 30 * 60
LINES_PER_CHUNK = 1 << 20


def with_session_id(lines: DataFrame) -> DataFrame:
    """Adds ``session_id``: field 2, or null for a line with fewer than two fields or a null line."""
    return lines.withColumn("session_id", session_id_of("log"))


def hits(lines: DataFrame) -> DataFrame:
    """Lines that are hits, with ``host``, ``session_id``, ``time_text`` and ``time`` (null when
    not a valid time)."""
    return (
        lines.where(has_session("log"))
        .withColumn("host", host_of("log"))
        .withColumn("session_id", session_id_of("log"))
        .withColumn("time_text", time_text_of("log"))
        .withColumn("time", parse_log_time("time_text"))
    )


def session_hits(h: DataFrame) -> DataFrame:
    """Per session: hits, distinct hosts, first and last valid time."""
    return h.groupBy("session_id").agg(
        F.count(F.lit(1)).alias("hits"),
        F.count_distinct("host").alias("hosts"),
        F.min("time").alias("first_seen"),
        F.max("time").alias("last_seen"),
    )


def session_totals(h: DataFrame) -> DataFrame:
    """Per session: its hit count."""
    return h.groupBy("session_id").agg(F.count(F.lit(1)).alias("hits"))


def host_traffic(h: DataFrame) -> DataFrame:
    """Per host: hits, distinct sessions, hits without a valid time."""
    return h.groupBy("host").agg(
        F.count(F.lit(1)).alias("hits"),
        F.count_distinct("session_id").alias("sessions"),
        F.count_if(F.col("time").isNull()).alias("untimed"),
    )


def hourly_host_hits(h: DataFrame) -> DataFrame:
    """Per host and UTC hour of the logged time: hits with a valid time."""
    return (
        h.where(F.col("time").isNotNull())
        .groupBy("host", hour_of("time").alias("hour"))
        .agg(F.count(F.lit(1)).alias("hits"))
    )


def invalid_time_lines(h: DataFrame) -> DataFrame:
    """Hits whose time field is missing or not a valid time."""
    return h.where(F.col("time").isNull()).select("file", "line_no", "time_text")


def quarantine(lines: DataFrame) -> DataFrame:
    """Lines from which no session id can be taken, with ``reason`` 'null_line' or 'no_session'."""
    return lines.where(~has_session("log")).select(
        "file",
        "line_no",
        "log",
        F.when(F.col("log").isNull(), F.lit("null_line")).otherwise(F.lit("no_session")).alias("reason"),
    )


def file_line_counts(track_lines: DataFrame) -> DataFrame:
    """Per file over the raw table: rows, distinct lines, copies, null lines, hit lines and the
    largest line number. Copies are identical rows, so what is counted is taken from each
    before they are grouped, and no line's text is shuffled."""
    flags = track_lines.select("file", "line_no", F.col("log").isNull().alias("_null"), has_session("log").alias("_hit"))
    per_line = flags.groupBy("file", "line_no", "_null", "_hit").agg(F.count(F.lit(1)).alias("_rows"))
    return per_line.groupBy("file").agg(
        F.sum("_rows").alias("rows"),
        F.count(F.lit(1)).alias("lines"),
        (F.sum("_rows") - F.count(F.lit(1))).alias("copies"),
        F.count_if("_null").alias("null_lines"),
        F.count_if("_hit").alias("hits"),
        F.max("line_no").alias("max_line_no"),
    )


def late_lines(h: DataFrame, lines_per_chunk: int = LINES_PER_CHUNK) -> DataFrame:
    """Hits whose valid time is earlier than the latest valid time of an earlier line of the same
    file, with ``lateness_s`` in whole seconds."""
    timed = h.where(F.col("time").isNotNull()).select("file", "line_no", "time")
    prev = running(
        timed,
        ["file"],
        ["line_no"],
        chunk_of("line_no", lines_per_chunk),
        "_prev_max",
        how="max",
        value="time",
        inclusive=False,
    )
    lateness = F.unix_seconds("_prev_max") - F.unix_seconds("time")
    return prev.where(lateness > 0).select("file", "line_no", lateness.cast("bigint").alias("lateness_s"))


def visits(h: DataFrame, gap_seconds: int = VISIT_GAP_SECONDS) -> DataFrame:
    """Per session, hits with a valid time sorted by time and cut where the gap to the previous hit
    exceeds ``gap_seconds``: ``(session_id, visit_start, visit_end, hits)``.

    Hits are counted per session and time first. Logged times are whole seconds, so even a session
    with a large share of all hits has at most one row to sort per second that the log covers."""
    t = F.unix_micros("time")
    timed = h.where(F.col("time").isNotNull()).groupBy("session_id", t.alias("start")).agg(F.count(F.lit(1)).alias("hits"))
    return join_visits(timed.withColumn("end", F.col("start")), gap_seconds)


def join_visits(parts: DataFrame, gap_seconds: int = VISIT_GAP_SECONDS) -> DataFrame:
    """Visits from parts of visits ``(session_id, start, end, hits)``, times in microseconds: parts
    of a session that overlap or lie within the gap belong to one visit."""
    w = Window.partitionBy("session_id").orderBy("start", "end")
    last_end = F.max("end").over(w.rowsBetween(Window.unboundedPreceding, -1))
    starts = F.when(last_end.isNull() | (F.col("start") - last_end > gap_seconds * 1_000_000), 1).otherwise(0)
    visit = F.sum("_starts").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (
        parts.withColumn("_starts", starts)
        .withColumn("_visit", visit)
        .groupBy("session_id", "_visit")
        .agg(
            F.timestamp_micros(F.min("start")).alias("visit_start"),
            F.timestamp_micros(F.max("end")).alias("visit_end"),
            F.sum("hits").alias("hits"),
        )
        .drop("_visit")
    )


def crawler_scores(h: DataFrame) -> DataFrame:
    """Per session, features that separate automated crawlers from people, and a score in [0, 1].

    Features: hits; active hours between first and last valid time; hits per active hour; the
    coefficient of variation of gaps between consecutive hits (crawlers request at steady
    intervals); distinct hosts; share of hits without a valid time. Hits are
    counted per second first, so a hot session has at most one row to sort per second of the log; the
    gaps between hits of one second are zero.

    The score weighs four parts, each in [0, 1]: volume (0.35; a thousand hits or more scores 1,
    on a log scale), sustained rate (0.25; five hits an active hour or more scores 1), persistence
    (0.2; active a day or more scores 1) and regularity (0.2; one minus the gap variation, trusted
    in proportion to the number of gaps up to twenty)."""
    timed = h.where(F.col("time").isNotNull()).groupBy("session_id", F.unix_seconds("time").alias("t")).agg(F.count(F.lit(1)).alias("_hits"))
    gap = F.col("t") - F.lag("t").over(Window.partitionBy("session_id").orderBy("t"))
    gaps = timed.withColumn("gap", gap).groupBy("session_id").agg(
        (F.sum("_hits") - 1).alias("_k"),
        F.sum("gap").cast("double").alias("_s"),
        F.sum(F.col("gap") * F.col("gap")).cast("double").alias("_s2"),
    )
    base = h.groupBy("session_id").agg(
        F.count(F.lit(1)).alias("hits"),
        F.count_distinct("host").alias("hosts"),
        (F.count_if(F.col("time").isNull()) / F.count(F.lit(1))).alias("untimed_share"),
        ((F.unix_seconds(F.max("time")) - F.unix_seconds(F.min("time"))) / F.lit(3600.0)).alias("active_hours"),
    )
    k = F.coalesce(F.col("_k"), F.lit(0))
    mean = F.col("_s") / F.col("_k")
    var = F.greatest(F.col("_s2") / F.col("_k") - mean * mean, F.lit(0.0))
    cv = F.when((k >= 2) & (mean > 0), F.sqrt(var) / mean)
    hours = F.coalesce(F.col("active_hours"), F.lit(0.0))
    rate = F.col("hits") / F.greatest(hours, F.lit(1.0))
    s_volume = F.least(F.log10(F.col("hits").cast("double")) / F.lit(3.0), F.lit(1.0))
    s_rate = F.least(rate / F.lit(5.0), F.lit(1.0))
    s_persist = F.least(hours / F.lit(24.0), F.lit(1.0))
    s_regular = F.coalesce(F.greatest(F.lit(1.0) - cv, F.lit(0.0)), F.lit(0.0)) * F.least(k / F.lit(20.0), F.lit(1.0))
    score = F.lit(0.35) * s_volume + F.lit(0.25) * s_rate + F.lit(0.2) * s_persist + F.lit(0.2) * s_regular
    return base.join(gaps, "session_id", "left").select(
        "session_id",
        "hits",
        "hosts",
        "untimed_share",
        hours.alias("active_hours"),
        rate.alias("hits_per_hour"),
        cv.alias("gap_cv"),
        score.alias("score"),
    )
