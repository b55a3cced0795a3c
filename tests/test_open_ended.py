"""Jobs whose output is not fixed by a rule, checked on inputs with a known answer."""

import datetime as dt
import os
import random

from pyspark.sql import functions as F

from rivulet.operators.clicklog import crawler_scores, hits
from rivulet.operators.records import template_counts
from rivulet.plans import clicklog
from tests.conftest import data_root

T0 = dt.datetime(2026, 3, 2, 0, 0, 0)


def _line(host, session, t):
    return f"{host}\t{session}\t{t.strftime('%Y-%m-%d %H:%M:%S')}"


def test_crawler_outscores_people(spark):
    # Made-up sessions: one requests a page every 90 seconds for two days; people visit a few
    # times with irregular gaps.
    rnd = random.Random(3)
    rows = [("c.log", i, _line("www.example.com", "BOT", T0 + dt.timedelta(seconds=90 * i))) for i in range(1900)]
    n = len(rows)
    for p in range(40):
        start = T0 + dt.timedelta(hours=rnd.randint(0, 40))
        for k in range(rnd.randint(1, 12)):
            start += dt.timedelta(seconds=rnd.randint(5, 900))
            rows.append(("p.log", n, _line("www.example.com", f"P{p}", start)))
            n += 1
    lines = spark.createDataFrame(rows, "file string, line_no bigint, log string")
    scores = {r.session_id: r.score for r in crawler_scores(hits(lines)).collect()}
    assert max(scores, key=scores.get) == "BOT"
    assert scores["BOT"] > 0.9
    assert all(v < 0.6 for k, v in scores.items() if k != "BOT")


def test_hot_session_ranks_first_on_the_tables(spark):
    root = os.path.join(data_root(), "sf0.01")
    top = clicklog.crawler_session_detection(spark, root).orderBy(F.desc("score")).first()
    assert top.session_id == clicklog.session_skew(spark, root).first().session_id


def test_templates_mask_variable_parts(spark):
    # Made-up log lines: two message shapes with varying numbers, ids and words.
    lines = []
    for i in range(30):
        lines.append(f"2026-03-02 00:00:{i:02d}.000 INFO [cart] order {1000 + i} paid in {i * 3} ms by 10.0.0.{i}")
        lines.append(f"2026-03-02 00:01:{i:02d}.000 WARN [auth] login failed user=u{i} word{i % 4}")
    lines.append("no header here 42")
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    out = {r.template: r.lines for r in template_counts(df).collect()}
    assert out["INFO [cart] order <NUM> paid in <NUM> ms by <IP>"] == 30
    assert out["WARN [auth] login failed user=<*> <*>"] == 30
    assert out["no header here <NUM>"] == 1
    assert sum(out.values()) == len(lines)
