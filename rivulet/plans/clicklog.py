"""Jobs over click-log lines: session extraction, traffic counts, visits, routing and checks.

Every job first collapses redelivered copies to one row per (file, line_no).
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.functions.clicklog import extra_of, has_session, host_of, hour_of, parse_log_time, session_id_of, time_text_of
from rivulet.operators import clicklog, routing, sketches
from rivulet.operators.sequence import chunk_of
from rivulet.session import new_run_dir
from rivulet.sinks import tables
from rivulet.sources.tables import TRACK_LINES, distinct_lines, read_table


def _lines(spark: SparkSession, root: str) -> DataFrame:
    return distinct_lines(read_table(spark, root, "track_lines"))


def _hits(spark: SparkSession, root: str) -> DataFrame:
    # Copies of a line are identical, so their parsed fields are too: parse before collapsing
    # copies and shuffle only the parsed fields, not whole lines.
    parsed = clicklog.hits(read_table(spark, root, "track_lines"))
    return parsed.select("file", "line_no", "host", "session_id", "time_text", "time").distinct()


def run_track_line_ingest(lines: DataFrame, table: str) -> None:
    """Load lines ``(file, line_no, log)`` into ``table``, each (file, line_no) once: redelivered
    copies collapse and lines already loaded are skipped, so loading the same files again adds
    no rows. ``lines`` may come from ``sources.text_files.read_text_lines``."""
    tables.append_new(distinct_lines(lines.select("file", "line_no", "log")), table, ["file", "line_no"])


def track_line_ingest(spark: SparkSession, root: str) -> DataFrame:
    """The click-log lines loaded twice into a fresh table, which holds each line once."""
    table = os.path.join(new_run_dir(spark, "track_line_ingest"), "lines")
    for _ in range(2):
        run_track_line_ingest(read_table(spark, root, "track_lines"), table)
    return tables.read_table_folder(spark, table, TRACK_LINES).select("file", "line_no", "log")


def extract_session_id(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct line with its session id (field 2, or null)."""
    return clicklog.with_session_id(_lines(spark, root)).select("file", "line_no", "log", "session_id")


def run_track_line_quarantine(lines: DataFrame, good: str, quarantine: str) -> None:
    """Write distinct lines with a session id to ``good`` and the others, with the reason
    'null_line' or 'no_session', to ``quarantine``."""
    once = clicklog.with_session_id(distinct_lines(lines))
    reason = F.when(F.col("log").isNull(), F.lit("null_line")).otherwise(F.lit("no_session"))
    tables.split_write(once, ~has_session("log"), good, quarantine, reason)


def track_line_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Lines without a session id, with the reason, as written to the quarantine table."""
    run = new_run_dir(spark, "track_line_quarantine")
    good, bad = os.path.join(run, "lines"), os.path.join(run, "quarantine")
    run_track_line_quarantine(read_table(spark, root, "track_lines"), good, bad)
    return spark.read.parquet(bad).select("file", "line_no", "log", "reason")


def session_hits(spark: SparkSession, root: str) -> DataFrame:
    """Per session: hits, hosts, first and last valid time."""
    return clicklog.session_hits(_hits(spark, root))


def top_sessions(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The k sessions with most hits, ranked, ties by session id."""
    from pyspark.sql import Window

    totals = clicklog.session_totals(_hits(spark, root))
    top = totals.orderBy(F.col("hits").desc(), F.col("session_id").asc()).limit(k)
    w = Window.orderBy(F.col("hits").desc(), F.col("session_id").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "session_id", "hits")


def session_skew(spark: SparkSession, root: str) -> DataFrame:
    """The hottest session, its hits, all hits, distinct sessions and its share of hits."""
    totals = clicklog.session_totals(_hits(spark, root))
    # Smallest (-hits, session_id) is the most hits, ties to the smallest session id.
    one = totals.agg(
        F.min(F.struct((-F.col("hits")).alias("neg"), F.col("session_id"))).alias("top"),
        F.sum("hits").cast("bigint").alias("all_hits"),
        F.count(F.lit(1)).alias("sessions"),
    ).where(F.col("sessions") > 0)
    return one.select(
        F.col("top.session_id").alias("session_id"),
        (-F.col("top.neg")).cast("bigint").alias("hits"),
        "all_hits",
        "sessions",
        ((-F.col("top.neg")) / F.col("all_hits")).cast("double").alias("share"),
    )


def host_traffic(spark: SparkSession, root: str) -> DataFrame:
    """Per host: hits, sessions and hits without a valid time."""
    return clicklog.host_traffic(_hits(spark, root))


def hourly_host_hits(spark: SparkSession, root: str) -> DataFrame:
    """Per host and hour of logged time: hits."""
    return clicklog.hourly_host_hits(_hits(spark, root))


def run_time_quarantine(lines: DataFrame, good: str, quarantine: str) -> None:
    """Write hits with a valid time to ``good`` and hits without one to ``quarantine``."""
    h = clicklog.hits(distinct_lines(lines)).select("file", "line_no", "host", "session_id", "time_text", "time")
    tables.split_write(h, F.col("time").isNull(), good, quarantine)


def invalid_time_lines(spark: SparkSession, root: str) -> DataFrame:
    """Hits without a valid time, with their time text, as written to the quarantine table."""
    run = new_run_dir(spark, "invalid_time_lines")
    good, bad = os.path.join(run, "timed"), os.path.join(run, "quarantine")
    run_time_quarantine(read_table(spark, root, "track_lines"), good, bad)
    return spark.read.parquet(bad).select("file", "line_no", "time_text")


def session_visits(spark: SparkSession, root: str) -> DataFrame:
    """Visits: runs of a session's hits with no gap above thirty minutes."""
    return clicklog.visits(_hits(spark, root))


def late_track_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lines logged earlier than a line written before them in the same file."""
    return clicklog.late_lines(_hits(spark, root))


def file_line_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per file: rows, distinct lines, copies, null lines, hit lines and the last line number."""
    return clicklog.file_line_counts(read_table(spark, root, "track_lines"))


def sample_track_lines(spark: SparkSession, root: str, fraction: float = 0.01) -> DataFrame:
    """Each distinct line kept independently with probability ``fraction``."""
    return sketches.bernoulli_sample(_lines(spark, root), ["file", "line_no"], fraction).select(
        "file", "line_no", "log"
    )


def approx_session_hits(spark: SparkSession, root: str) -> DataFrame:
    """Every session's hits estimated from a count-min sketch; never an undercount."""
    h = _hits(spark, root).select("session_id")
    sketch = sketches.count_min_sketch(h, "session_id")
    ids = h.distinct()
    return sketches.cms_estimate(ids, "session_id", sketch, "hits_estimate")


def approx_sessions_per_host(spark: SparkSession, root: str) -> DataFrame:
    """Per host: exact hits and an estimate of distinct sessions."""
    return _hits(spark, root).groupBy("host").agg(
        F.count(F.lit(1)).alias("hits"), sketches.distinct_estimate("session_id").alias("sessions_estimate")
    )


def approx_hourly_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Per hour of logged time: exact hits and an estimate of distinct sessions."""
    timed = _hits(spark, root).where(F.col("time").isNotNull())
    return timed.groupBy(hour_of("time").alias("hour")).agg(
        F.count(F.lit(1)).alias("hits"), sketches.distinct_estimate("session_id").alias("sessions_estimate")
    )


def session_shard_rebalance(spark: SparkSession, root: str, shards: int = 8) -> DataFrame:
    """Sessions placed greedily on ``shards`` workers, heaviest first, to balance hit load."""
    totals = clicklog.session_totals(_hits(spark, root))
    return routing.balance_by_load(totals, "session_id", "hits", shards).select("session_id", "hits", "shard")


# ---- distribution of lines over workers -------------------------------------------------------

def _kept(lines: DataFrame) -> DataFrame:
    return clicklog.with_session_id(distinct_lines(lines).where(F.col("log").isNotNull()))


def _kept_lines(spark: SparkSession, root: str) -> DataFrame:
    return _kept(read_table(spark, root, "track_lines"))


_ORDER = ["file", "line_no"]


def _chunk(lines_per_chunk: int = clicklog.LINES_PER_CHUNK) -> Column:
    # Lines are numbered by many tasks, each with a stretch of one file.
    return F.struct("file", chunk_of("line_no", lines_per_chunk).alias("part"))


def run_click_log_report(lines: DataFrame, out: str, shards: int = 2, lines_per_chunk: int = clicklog.LINES_PER_CHUNK) -> None:
    """Deal lines ``(file, line_no, log)`` evenly over ``shards`` workers, which number what they
    receive in (file, line_no) order. Writes the numbered lines to the table ``out/lines`` and each
    worker's report, a text line per received line, to ``out/report/shard=<worker>``. Null lines are
    skipped. ``lines`` may come from ``sources.text_files.read_text_lines``."""
    dealt = routing.route_balanced(_kept(lines.select("file", "line_no", "log")), _ORDER, _chunk(lines_per_chunk), shards)
    dealt.write.partitionBy("shard").parquet(os.path.join(out, "lines"))
    numbered = read_numbered_lines(lines.sparkSession, out)
    numbered.select("shard", _report_line().alias("line")).write.partitionBy("shard").text(os.path.join(out, "report"))


def _report_line() -> Column:
    return F.concat(F.lit("lines :"), F.col("n").cast("string"), F.lit(" session_id: "), F.col("log"))


def read_numbered_lines(spark: SparkSession, out: str) -> DataFrame:
    """The lines written by ``run_click_log_report``: ``(file, line_no, log, session_id, shard, n)``."""
    schema = "file STRING, line_no BIGINT, log STRING, session_id STRING, shard INT, n BIGINT"
    return spark.read.schema(schema).parquet(os.path.join(out, "lines")).select("file", "line_no", "log", "session_id", "shard", "n")


def click_log_distribution_job(spark: SparkSession, root: str, shards: int = 2) -> DataFrame:
    """Lines dealt evenly over ``shards`` workers in (file, line_no) order, numbered per worker and
    reported by each."""
    out = new_run_dir(spark, "click_log_distribution_job")
    run_click_log_report(read_table(spark, root, "track_lines"), out, shards)
    return read_numbered_lines(spark, out)


def click_log_report_job(spark: SparkSession, root: str) -> DataFrame:
    """The report lines of two workers, as written: ``(worker, n, report)``."""
    lines = click_log_distribution_job(spark, root)
    return lines.select(F.col("shard").alias("worker"), "n", _report_line().alias("report"))


HITS = "file STRING, line_no BIGINT, host STRING, session_id STRING, hit_time TIMESTAMP, extra STRING, day DATE"


def run_click_log_load(lines: DataFrame, out: str) -> None:
    """Load lines ``(file, line_no, log)`` into two tables: ``out/hits``, typed and split by the UTC
    day of the logged time, and ``out/rejects``, the lines without a valid time as they are. Lines
    loaded before are skipped. ``lines`` may come from ``sources.text_files.read_text_lines``."""
    parsed = distinct_lines(lines.select("file", "line_no", "log")).withColumn("hit_time", parse_log_time(time_text_of("log")))
    day = F.date_from_unix_date(F.floor(F.unix_seconds("hit_time") / 86_400).cast("int"))
    hits = parsed.where(F.col("hit_time").isNotNull()).select(
        *_ORDER, host_of("log").alias("host"), session_id_of("log").alias("session_id"), "hit_time", extra_of("log").alias("extra"), day.alias("day")
    )
    tables.append_new(hits, os.path.join(out, "hits"), _ORDER, split_by="day")
    tables.append_new(parsed.where(F.col("hit_time").isNull()).select(*_ORDER, "log"), os.path.join(out, "rejects"), _ORDER)


def click_log_load_job(spark: SparkSession, root: str) -> DataFrame:
    """The hits of the click log as loaded: ``(file, line_no, host, session_id, hit_time, day, extra)``."""
    out = new_run_dir(spark, "click_log_load_job")
    run_click_log_load(read_table(spark, root, "track_lines"), out)
    hits = tables.read_table_folder(spark, os.path.join(out, "hits"), HITS)
    return hits.select("file", "line_no", "host", "session_id", "hit_time", "day", "extra")


def click_log_keyed_job(spark: SparkSession, root: str, shards: int = 2) -> DataFrame:
    """Lines routed by session id (null to worker 0), numbered per worker in (file, line_no) order."""
    routed = routing.route_by_key(_kept_lines(spark, root), "session_id", shards)
    out = routing.number_within_shard(routed, _ORDER, _chunk())
    return out.select("file", "line_no", "log", "session_id", "shard", "n")


def click_log_broadcast_job(spark: SparkSession, root: str, shards: int = 2) -> DataFrame:
    """Every line sent to each worker; all workers number the lines alike."""
    numbered = routing.number_in_order(_kept_lines(spark, root), _ORDER, _chunk(), "n")
    out = routing.route_to_all(numbered, shards)
    return out.select("shard", "file", "line_no", "log", "session_id", "n")


def click_log_global_job(spark: SparkSession, root: str) -> DataFrame:
    """All lines to worker 0, numbered in (file, line_no) order."""
    numbered = routing.number_in_order(_kept_lines(spark, root), _ORDER, _chunk(), "n")
    return routing.route_to_one(numbered).select("file", "line_no", "log", "session_id", "shard", "n")


def non_null_lines(spark: SparkSession, root: str) -> DataFrame:
    """Distinct lines whose text is not null; empty lines are kept."""
    return _lines(spark, root).where(F.col("log").isNotNull()).select("file", "line_no", "log")


def lines_per_shard(spark: SparkSession, root: str, shards: int = 2) -> DataFrame:
    """Non-null lines each worker receives under balanced routing, showing its balance. Lines are
    dealt in turn, so their number alone tells each worker's share."""
    lines = read_table(spark, root, "track_lines").where(F.col("log").isNotNull()).select("file", "line_no").distinct()
    total = routing.route_to_all(lines.agg(F.count(F.lit(1)).alias("total")), shards)
    share = F.ceil((F.col("total") - F.col("shard")) / shards).cast("bigint")
    return total.select("shard", share.alias("n")).where("n > 0")


# ---- the same results stated in SQL (DuckDB, tables as views named after them) -----------------

_SQL_LINES = r"""
WITH lines AS (
  SELECT file, line_no, any_value(log) AS log FROM track_lines GROUP BY file, line_no),
fields AS (
  SELECT *, string_split(rtrim(log, chr(9)), chr(9)) AS fs FROM lines),
hits AS (
  SELECT file, line_no, log, fs, fs[1] AS host, fs[2] AS session_id, tt AS time_text,
         CASE WHEN regexp_full_match(tt, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                   AND substr(tt, 12, 2) <= '23' AND substr(tt, 15, 2) <= '59'
                   AND substr(tt, 18, 2) <= '59'
              THEN try_strptime(tt, '%Y-%m-%d %H:%M:%S') END AS time
  FROM (SELECT *, regexp_replace(fs[3], '\r$', '') AS tt FROM fields WHERE len(fs) >= 2))
"""

EXTRACT_SESSION_ID_SQL = _SQL_LINES + (
    "SELECT file, line_no, log, CASE WHEN len(fs) >= 2 THEN fs[2] END AS session_id FROM fields"
)

TRACK_LINE_INGEST_SQL = _SQL_LINES + "SELECT file, line_no, log FROM lines"

TRACK_LINE_QUARANTINE_SQL = _SQL_LINES + """
SELECT file, line_no, log, CASE WHEN log IS NULL THEN 'null_line' ELSE 'no_session' END AS reason
FROM fields WHERE log IS NULL OR len(fs) < 2"""

SESSION_HITS_SQL = _SQL_LINES + """
SELECT session_id, count(*) AS hits, count(DISTINCT host) AS hosts,
       min(time) AS first_seen, max(time) AS last_seen
FROM hits GROUP BY session_id"""

TOP_SESSIONS_SQL = _SQL_LINES + """
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY count(*) DESC, encode(session_id))::INT AS rank, session_id,
         count(*) AS hits
  FROM hits GROUP BY session_id) WHERE rank <= 20"""

SESSION_SKEW_SQL = _SQL_LINES + """
, s AS (SELECT session_id, count(*) AS hits FROM hits GROUP BY session_id)
SELECT session_id, hits, (SELECT sum(hits) FROM s)::BIGINT AS all_hits,
       (SELECT count(*) FROM s) AS sessions, hits / (SELECT sum(hits) FROM s) AS share
FROM s ORDER BY hits DESC, encode(session_id) LIMIT 1"""

HOST_TRAFFIC_SQL = _SQL_LINES + """
SELECT host, count(*) AS hits, count(DISTINCT session_id) AS sessions,
       count(*) FILTER (WHERE time IS NULL) AS untimed
FROM hits GROUP BY host"""

HOURLY_HOST_HITS_SQL = _SQL_LINES + """
SELECT host, date_trunc('hour', time) AS hour, count(*) AS hits
FROM hits WHERE time IS NOT NULL GROUP BY 1, 2"""

INVALID_TIME_LINES_SQL = _SQL_LINES + "SELECT file, line_no, time_text FROM hits WHERE time IS NULL"

SESSION_VISITS_SQL = _SQL_LINES + """
, t AS (SELECT session_id, time FROM hits WHERE time IS NOT NULL),
g AS (SELECT *, CASE WHEN lag(time) OVER w IS NULL
                      OR time - lag(time) OVER w > INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS new_visit
      FROM t WINDOW w AS (PARTITION BY session_id ORDER BY time)),
v AS (SELECT *, sum(new_visit) OVER (PARTITION BY session_id ORDER BY time
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS visit
      FROM g)
SELECT session_id, min(time) AS visit_start, max(time) AS visit_end, count(*) AS hits
FROM v GROUP BY session_id, visit"""

LATE_TRACK_LINES_SQL = _SQL_LINES + """
SELECT file, line_no, lateness_s FROM (
  SELECT file, line_no,
         (epoch(max(time) OVER (PARTITION BY file ORDER BY line_no
                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
          - epoch(time))::BIGINT AS lateness_s
  FROM hits WHERE time IS NOT NULL) WHERE lateness_s > 0"""

FILE_LINE_COUNTS_SQL = r"""
WITH per_line AS (
  SELECT file, line_no, count(*) AS r, any_value(log) AS log FROM track_lines GROUP BY 1, 2)
SELECT file, sum(r)::BIGINT AS rows, count(*) AS lines, (sum(r) - count(*))::BIGINT AS copies,
       count(*) FILTER (WHERE log IS NULL) AS null_lines,
       count(*) FILTER (WHERE len(string_split(rtrim(log, chr(9)), chr(9))) >= 2) AS hits,
       max(line_no) AS max_line_no
FROM per_line GROUP BY file"""

CLICK_LOG_GLOBAL_JOB_SQL = _SQL_LINES + """
SELECT file, line_no, log, CASE WHEN len(fs) >= 2 THEN fs[2] END AS session_id, 0 AS shard,
       row_number() OVER (ORDER BY encode(file), line_no) AS n
FROM fields WHERE log IS NOT NULL"""

CLICK_LOG_BROADCAST_JOB_SQL = _SQL_LINES + """
SELECT s.shard::INT AS shard, file, line_no, log, session_id, n FROM (
  SELECT file, line_no, log, CASE WHEN len(fs) >= 2 THEN fs[2] END AS session_id,
         row_number() OVER (ORDER BY encode(file), line_no) AS n
  FROM fields WHERE log IS NOT NULL) l, range(2) s(shard)"""

CLICK_LOG_LOAD_JOB_SQL = _SQL_LINES + """
SELECT h.file, h.line_no, h.host, h.session_id, h.time AS hit_time, h.time::DATE AS day,
       CASE WHEN len(h.fs) > 3 THEN array_to_string(h.fs[4:], chr(9)) END AS extra
FROM hits h WHERE h.time IS NOT NULL"""

CLICK_LOG_DISTRIBUTION_JOB_SQL = _SQL_LINES + """
SELECT file, line_no, log, session_id, ((g - 1) % 2)::INT AS shard, ((g - 1) // 2 + 1) AS n FROM (
  SELECT file, line_no, log, CASE WHEN len(fs) >= 2 THEN fs[2] END AS session_id,
         row_number() OVER (ORDER BY encode(file), line_no) AS g
  FROM fields WHERE log IS NOT NULL)"""

CLICK_LOG_REPORT_JOB_SQL = f"""
SELECT shard AS worker, n, 'lines :' || n || ' session_id: ' || log AS report
FROM ({CLICK_LOG_DISTRIBUTION_JOB_SQL})"""

NON_NULL_LINES_SQL = _SQL_LINES + "SELECT file, line_no, log FROM lines WHERE log IS NOT NULL"

LINES_PER_SHARD_SQL = _SQL_LINES + """
SELECT ((g - 1) % 2)::INT AS shard, count(*) AS n FROM (
  SELECT row_number() OVER (ORDER BY encode(file), line_no) AS g FROM lines WHERE log IS NOT NULL)
GROUP BY 1"""


def crawler_session_detection(spark: SparkSession, root: str) -> DataFrame:
    """Sessions scored by how likely they come from an automated crawler, highest first."""
    return clicklog.crawler_scores(_hits(spark, root))


def session_bounce_rate(spark: SparkSession, root: str) -> DataFrame:
    """Share of visits with a single hit, per host and UTC day of the visit's first hit:
    ``(host, day, visits, bounces, bounce_rate)``."""
    h = _hits(spark, root).where(F.col("time").isNotNull())
    first = h.groupBy("session_id", F.col("time").alias("visit_start")).agg(F.min(F.struct("file", "line_no", "host")).alias("f"))
    each = clicklog.visits(h).join(first, ["session_id", "visit_start"])
    day = F.date_from_unix_date(F.floor(F.unix_seconds("visit_start") / 86_400).cast("int"))
    return each.groupBy(F.col("f.host").alias("host"), day.alias("day")).agg(
        F.count(F.lit(1)).alias("visits"), F.count_if(F.col("hits") == 1).alias("bounces"), (F.count_if(F.col("hits") == 1) / F.count(F.lit(1))).alias("bounce_rate")
    )
