"""Estimates stay within their stated bounds against exact answers on the sf0.01 tables."""

import math
import os

import pytest
from pyspark.sql import functions as F

from rivulet.plans import clicklog
from tests.conftest import data_root

ROOTS = ["sf0.01", "odd"]


def _within(est, exact, rel):
    return abs(est - exact) <= (1 if exact < 20 else rel * exact)


@pytest.mark.parametrize("folder", ROOTS)
def test_sessions_per_host_and_hour(spark, folder):
    root = os.path.join(data_root(), folder)
    exact = {r.host: r.sessions for r in clicklog.host_traffic(spark, root).collect()}
    for r in clicklog.approx_sessions_per_host(spark, root).collect():
        assert _within(r.sessions_estimate, exact[r.host], 0.05)
    hits = clicklog._hits(spark, root).where(F.col("time").isNotNull())
    from rivulet.functions.clicklog import hour_of

    exact_h = {r.hour: r.s for r in hits.groupBy(hour_of("time").alias("hour")).agg(F.count_distinct("session_id").alias("s")).collect()}
    for r in clicklog.approx_hourly_sessions(spark, root).collect():
        assert _within(r.sessions_estimate, exact_h[r.hour], 0.05)


@pytest.mark.parametrize("folder", ROOTS)
def test_session_hits_never_undercount(spark, folder):
    root = os.path.join(data_root(), folder)
    exact = {r.session_id: r.hits for r in clicklog.session_hits(spark, root).collect()}
    total = sum(exact.values())
    est = {r.session_id: r.hits_estimate for r in clicklog.approx_session_hits(spark, root).collect()}
    assert set(est) == set(exact)
    assert all(est[s] >= exact[s] for s in exact)
    close = sum(1 for s in exact if est[s] <= exact[s] + 0.001 * total)
    assert close >= 0.99 * len(exact)


def test_sample_size_and_identity(spark):
    root = os.path.join(data_root(), "sf0.01")
    lines = clicklog.track_line_ingest(spark, root)
    n = lines.count()
    s = clicklog.sample_track_lines(spark, root)
    k = s.count()
    assert abs(k - 0.01 * n) <= 4 * math.sqrt(0.01 * n) + 5
    assert s.select("file", "line_no").distinct().count() == k
    cond = (s.file == lines.file) & (s.line_no == lines.line_no) & s.log.eqNullSafe(lines.log)
    assert s.join(lines, cond, "left_anti").count() == 0
    again = {(r.file, r.line_no) for r in clicklog.sample_track_lines(spark, root).collect()}
    assert again == {(r.file, r.line_no) for r in s.collect()}
