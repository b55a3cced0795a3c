"""Jobs over the parsed hits of one site. A hit more than thirty minutes after the previous one of its
session starts a new visit. Sessions are cut into stretches of time, so that one with most of the hits is
worked on by many tasks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.functions.clicklog import day_of
from rivulet.operators.clicklog import VISIT_GAP_SECONDS
from rivulet.operators.sequence import chunk_of, neighbour, running
from rivulet.sources.tables import read_table

GAP = VISIT_GAP_SECONDS * 1_000_000
STRETCH = 2 * GAP  # at least GAP, so that a visit's next hit is in this stretch or the next


def page_hits(spark: SparkSession, root: str) -> DataFrame:
    """Distinct hits that have a path, with their time in microseconds as ``us``."""
    hits = read_table(spark, root, "site_hits").where(F.col("path").isNotNull()).distinct()
    return hits.withColumn("us", F.unix_micros("hit_at"))


def _beside(hits: DataFrame, name: str, value, step: int = 1) -> DataFrame:
    return neighbour(hits, ["session_id"], ["us", "hit_id"], chunk_of("us", STRETCH), name, value, step)


def page_flow(spark: SparkSession, root: str) -> DataFrame:
    """Moves from one page to the next within a visit: ``(from_path, to_path, moves, sessions)``. Hits
    without a path are left out first, and loading a page again is a move to itself."""
    step = _beside(page_hits(spark, root), "to", F.struct("path", "us")).where(F.col("to.us") - F.col("us") <= GAP)
    # Two steps, so that the moves of one busy pair of pages are counted by many tasks.
    per_session = step.groupBy(F.col("path").alias("from_path"), F.col("to.path").alias("to_path"), "session_id").agg(F.count(F.lit(1)).alias("moves"))
    return per_session.groupBy("from_path", "to_path").agg(F.sum("moves").alias("moves"), F.count(F.lit(1)).alias("sessions"))


PAGE_FLOW_SQL = """
WITH h AS (SELECT DISTINCT * FROM site_hits WHERE path IS NOT NULL),
     s AS (SELECT session_id, path AS from_path, hit_at, lead(path) OVER w AS to_path, lead(hit_at) OVER w AS nxt
           FROM h WINDOW w AS (PARTITION BY session_id ORDER BY hit_at, hit_id))
SELECT from_path, to_path, count(*) AS moves, count(DISTINCT session_id) AS sessions
FROM s WHERE nxt - hit_at <= INTERVAL 30 MINUTE GROUP BY ALL
"""


def site_page_report(spark: SparkSession, root: str) -> DataFrame:
    """Each page's use per UTC day: ``(path, day, views, visits, entries, exits, view_us)``, without the
    sessions whose latest review calls them a crawler. A hit is viewed until the next one of its visit."""
    verdict = read_table(spark, root, "session_reviews").groupBy("session_id").agg(F.max_by("verdict", "reviewed_at").alias("verdict"))
    hits = page_hits(spark, root).join(verdict.where("verdict = 'crawler'"), "session_id", "left_anti")
    hits = _beside(_beside(hits, "after", F.col("us")), "before", F.col("us"), -1)
    goes_on, came = (F.coalesce(c <= GAP, F.lit(False)) for c in (F.col("after") - F.col("us"), F.col("us") - F.col("before")))
    hits = hits.withColumn("entry", F.when(~came, F.col("us"))).withColumn("view_us", F.when(goes_on, F.col("after") - F.col("us")))
    hits = running(hits, ["session_id"], ["us", "hit_id"], chunk_of("us", STRETCH), "visit", how="max", value="entry")
    per_visit = hits.groupBy("path", day_of("hit_at").alias("day"), "session_id", "visit").agg(
        F.count(F.lit(1)).alias("views"), F.count("entry").alias("entries"), F.count("view_us").alias("left_by"), F.sum("view_us").alias("view_us")
    )
    return per_visit.groupBy("path", "day").agg(
        F.sum("views").alias("views"),
        F.count(F.lit(1)).alias("visits"),
        F.sum("entries").alias("entries"),
        F.sum(F.col("views") - F.col("left_by")).alias("exits"),
        F.coalesce(F.sum("view_us"), F.lit(0)).cast("bigint").alias("view_us"),
    )


SITE_PAGE_REPORT_SQL = """
WITH v AS (SELECT session_id, arg_max(coalesce(verdict, ''), reviewed_at) AS verdict FROM session_reviews GROUP BY session_id),
     h AS (SELECT DISTINCT * FROM site_hits WHERE path IS NOT NULL
           AND session_id NOT IN (SELECT session_id FROM v WHERE verdict = 'crawler')),
     s AS (SELECT *, epoch_us(hit_at) AS us, epoch_us(lead(hit_at) OVER w) AS after, epoch_us(lag(hit_at) OVER w) AS before
           FROM h WINDOW w AS (PARTITION BY session_id ORDER BY hit_at, hit_id)),
     t AS (SELECT *, coalesce(us - before > 1800000000, true) AS enters, coalesce(after - us > 1800000000, true) AS leaves FROM s),
     u AS (SELECT *, sum(enters::INT) OVER (PARTITION BY session_id ORDER BY hit_at, hit_id) AS visit FROM t)
SELECT path, hit_at::DATE AS day, count(*) AS views, count(DISTINCT (session_id, visit)) AS visits,
       count(*) FILTER (enters) AS entries, count(*) FILTER (leaves) AS exits,
       coalesce(sum(after - us) FILTER (NOT leaves), 0)::BIGINT AS view_us
FROM u GROUP BY ALL
"""
