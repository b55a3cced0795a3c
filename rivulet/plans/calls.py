"""Jobs over received calls: intake, answers, quarantine and delivery statistics."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.functions.clicklog import hour_of
from rivulet.operators import calls as ops
from rivulet.operators.sequence import chunk_of, running
from rivulet.session import new_run_dir
from rivulet.sinks import tables
from rivulet.sources.tables import calls as distinct_calls
from rivulet.sources.tables import read_table

FUNCTION = "exclaimation"


def _calls(spark: SparkSession, root: str, func: str | None = FUNCTION) -> DataFrame:
    raw = read_table(spark, root, "requests")
    if func is not None:
        raw = ops.select_function(raw, func)
    return distinct_calls(raw)


def request_intake(spark: SparkSession, root: str) -> DataFrame:
    """Calls to the function, once per request id, with their first receive time."""
    return _calls(spark, root).select("request_id", "args", "return_info", "received_at")


def add_int_args(spark: SparkSession, root: str) -> DataFrame:
    """Every call (any function) answered with the 32-bit sum of its first two arguments."""
    return ops.answers_per_request(read_table(spark, root, "requests"))


def request_responses(spark: SparkSession, root: str) -> DataFrame:
    """Answers to the function's calls, keyed by request id, with the return address."""
    return ops.add_int_args(_calls(spark, root)).select("request_id", "result", "status", "return_info")


def run_request_quarantine(requests: DataFrame, answers: str, quarantine: str, func: str = FUNCTION) -> None:
    """Answer the calls of ``func`` into ``answers`` and set the bad ones aside, with their
    arguments and return address, in ``quarantine``."""
    answered = ops.add_int_args(distinct_calls(ops.select_function(requests, func))).select(
        "request_id", "args", "return_info", "result", "status"
    )
    tables.split_write(answered, F.col("status") == F.lit(ops.BAD_REQUEST), answers, quarantine)


def request_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """The function's calls whose arguments are not two valid 32-bit integers, as written to the
    quarantine table."""
    run = new_run_dir(spark, "request_quarantine")
    good, bad = os.path.join(run, "answers"), os.path.join(run, "quarantine")
    run_request_quarantine(read_table(spark, root, "requests"), good, bad)
    return spark.read.parquet(bad).select("request_id", "args", "return_info")


def request_status_summary(spark: SparkSession, root: str) -> DataFrame:
    """Answered and bad calls to the function."""
    mine = ops.select_function(read_table(spark, root, "requests"), FUNCTION)
    return ops.status_summary(ops.answers_per_request(mine))


def calls_per_function(spark: SparkSession, root: str) -> DataFrame:
    """Calls, deliveries and retried calls per exact function name."""
    return ops.calls_per_function(read_table(spark, root, "requests"))


def retried_calls(spark: SparkSession, root: str) -> DataFrame:
    """Calls received more than once, with first and last receive time."""
    return ops.retried_calls(read_table(spark, root, "requests"))


# ---- the same results stated in SQL (DuckDB, tables as views named after them) -----------------

_SQL_ANSWERS = r"""
WITH calls AS (
  SELECT request_id, any_value(func) AS func, any_value(args) AS args,
         any_value(return_info) AS return_info, min(received_at) AS received_at
  FROM requests GROUP BY request_id),
toks AS (
  SELECT *, CASE WHEN args IS NULL THEN []::VARCHAR[]
                 WHEN args = '' THEN ['']
                 WHEN rtrim(args, ' ') = '' THEN []::VARCHAR[]
                 ELSE string_split(rtrim(args, ' '), ' ') END AS t
  FROM calls),
parsed AS (
  SELECT *,
         CASE WHEN regexp_full_match(t[1], '[+-]?[0-9]+') THEN try_cast(t[1] AS INTEGER) END AS a,
         CASE WHEN regexp_full_match(t[2], '[+-]?[0-9]+') THEN try_cast(t[2] AS INTEGER) END AS b
  FROM toks),
answers AS (
  SELECT *,
         CASE WHEN len(t) >= 2 AND a IS NOT NULL AND b IS NOT NULL
              THEN ((a::BIGINT + b + 6442450944) % 4294967296 - 2147483648)::VARCHAR END AS result
  FROM parsed)
"""

ADD_INT_ARGS_SQL = _SQL_ANSWERS + """
SELECT request_id, result, CASE WHEN result IS NULL THEN 'bad_request' ELSE 'ok' END AS status
FROM answers"""

REQUEST_INTAKE_SQL = _SQL_ANSWERS + """
SELECT request_id, args, return_info, received_at FROM calls WHERE func = 'exclaimation'"""

REQUEST_REPLY_SQL = _SQL_ANSWERS + """
SELECT request_id, result, CASE WHEN result IS NULL THEN 'bad_request' ELSE 'ok' END AS status,
       return_info
FROM answers WHERE func = 'exclaimation'"""

REQUEST_QUARANTINE_SQL = _SQL_ANSWERS + """
SELECT request_id, args, return_info FROM answers WHERE func = 'exclaimation' AND result IS NULL"""

REQUEST_STATUS_SUMMARY_SQL = _SQL_ANSWERS + """
SELECT CASE WHEN result IS NULL THEN 'bad_request' ELSE 'ok' END AS status, count(*) AS calls
FROM answers WHERE func = 'exclaimation' GROUP BY 1"""

CALLS_PER_FUNCTION_SQL = """
WITH per_call AS (SELECT func, request_id, count(*) AS r FROM requests GROUP BY func, request_id)
SELECT func, count(*) AS calls, sum(r)::BIGINT AS deliveries, count(*) FILTER (WHERE r >= 2) AS retried
FROM per_call GROUP BY func"""

RETRIED_CALLS_SQL = """
SELECT request_id, count(*) AS deliveries, min(received_at) AS first_received,
       max(received_at) AS last_received
FROM requests GROUP BY request_id HAVING count(*) >= 2"""


def answer_audit_job(spark: SparkSession, root: str) -> DataFrame:
    """Calls never answered or answered more than once, and answers to unknown calls:
    ``(request_id, problem, answers, first_sent, last_sent)``."""
    called = read_table(spark, root, "requests").select("request_id", F.lit(True).alias("called"), F.lit(None).cast("timestamp").alias("sent_at"))
    sent = read_table(spark, root, "answers_sent").select("request_id", F.lit(False).alias("called"), "sent_at")
    each = called.union(sent).distinct().groupBy("request_id").agg(
        F.max("called").alias("called"), F.count("sent_at").alias("answers"), F.min("sent_at").alias("first_sent"), F.max("sent_at").alias("last_sent")
    )
    problem = F.when(~F.col("called"), "unknown_call").when(F.col("answers") == 0, "unanswered").when(F.col("answers") > 1, "answered_again")
    return each.select("request_id", problem.alias("problem"), "answers", "first_sent", "last_sent").where(F.col("problem").isNotNull())


ANSWER_AUDIT_SQL = """
WITH a AS (SELECT request_id, count(DISTINCT sent_at) AS answers, min(sent_at) AS first_sent, max(sent_at) AS last_sent
           FROM answers_sent GROUP BY request_id),
     r AS (SELECT DISTINCT request_id FROM requests)
SELECT coalesce(r.request_id, a.request_id) AS request_id,
       CASE WHEN r.request_id IS NULL THEN 'unknown_call' WHEN a.answers IS NULL THEN 'unanswered' ELSE 'answered_again' END AS problem,
       coalesce(answers, 0) AS answers, first_sent, last_sent
FROM r FULL JOIN a ON r.request_id = a.request_id
WHERE r.request_id IS NULL OR coalesce(a.answers, 0) != 1
"""


def request_latency(spark: SparkSession, root: str) -> DataFrame:
    """Time from a call's first receipt to its first answer after it, per function and hour of receipt:
    ``(func, hour, calls, answered, median_us, p95_us, max_us)``. Answers before the receipt are clock
    errors and don't count."""
    calls = read_table(spark, root, "requests").groupBy("request_id").agg(F.min(F.struct("received_at", "func")).alias("c"))
    sent = read_table(spark, root, "answers_sent").distinct()
    wait = F.unix_micros("sent_at") - F.unix_micros("c.received_at")
    first = calls.join(sent, "request_id", "left").groupBy("request_id", "c").agg(F.min(F.when(wait >= 0, wait)).alias("us"))
    group = [F.col("c.func").alias("func"), hour_of("c.received_at").alias("hour")]
    counts = first.groupBy(*group, "us").agg(F.count(F.lit(1)).alias("n")).withColumn("key", F.coalesce(F.concat(F.lit("="), "func"), F.lit("")))
    sums = counts.groupBy("key", "func", "hour").agg(
        F.sum("n").alias("calls"), F.coalesce(F.sum(F.when(F.col("us").isNotNull(), F.col("n"))), F.lit(0)).alias("answered"), F.max("us").alias("max_us")
    )
    # A busy function's latencies are counted up in slices of about a second, by many tasks.
    upto = running(counts.where("us IS NOT NULL").select("key", "hour", "us", "n"), ["key", "hour"], ["us"], chunk_of("us", 1 << 20), "upto", how="sum", value="n")
    least = lambda percent: F.min(F.when(F.col("upto") * 100 >= F.col("answered") * percent, F.col("us")))
    ranks = upto.join(sums.select("key", "hour", "answered"), ["key", "hour"]).groupBy("key", "hour").agg(least(50).alias("median_us"), least(95).alias("p95_us"))
    return sums.join(ranks, ["key", "hour"], "left").select("func", "hour", "calls", "answered", "median_us", "p95_us", "max_us")


REQUEST_LATENCY_SQL = """
WITH c AS (SELECT request_id, arg_min(func, received_at) AS func, min(received_at) AS received_at FROM
           (SELECT request_id, received_at, any_value(func) AS func FROM requests GROUP BY ALL) GROUP BY request_id),
     l AS (SELECT c.*, (SELECT min(epoch_us(a.sent_at) - epoch_us(c.received_at)) FROM answers_sent a
                        WHERE a.request_id = c.request_id AND a.sent_at >= c.received_at) AS us FROM c)
SELECT func, date_trunc('hour', received_at) AS hour, count(*) AS calls, count(us) AS answered,
       quantile_disc(us, 0.5) AS median_us, quantile_disc(us, 0.95) AS p95_us, max(us) AS max_us
FROM l GROUP BY ALL
"""
