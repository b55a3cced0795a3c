"""Learnt crawler scores against staff verdicts that training didn't see."""

import os

from pyspark.sql import functions as F

from rivulet.plans import crawlers
from rivulet.sources.tables import read_table
from tests.conftest import data_root


def test_scores_agree_with_held_out_verdicts(spark):
    root = os.path.join(data_root(), "sf0.1")
    scores = crawlers.site_crawlers(spark, root).checkpoint()
    assert scores.count() == read_table(spark, root, "site_hits").select("session_id").distinct().count()
    verdict = read_table(spark, root, "session_reviews").groupBy("session_id").agg(F.max_by("verdict", "reviewed_at").alias("verdict"))
    seen = scores.where("held_out").join(verdict, "session_id").where("verdict != 'unsure'").collect()
    bad, good = ([r.score for r in seen if r.verdict == v] for v in ("crawler", "person"))
    assert len(bad) > 20 and len(good) > 20
    ranked = sum((b > g) + (b == g) / 2 for b in bad for g in good) / (len(bad) * len(good))
    right = sum(r.crawler == (r.verdict == "crawler") for r in seen) / len(seen)
    assert ranked > 0.97 and right > 0.95


def test_scores_without_verdicts_to_learn_from(spark):
    root = os.path.join(data_root(), "odd")
    hits, reviews = (read_table(spark, root, t) for t in ("site_hits", "session_reviews"))
    persons = crawlers.crawler_scores(hits, reviews.where("verdict = 'person'"))
    assert {(r.score, r.crawler) for r in persons.collect()} == {(0.0, False)}
    assert {(r.score, r.crawler) for r in crawlers.crawler_scores(hits, reviews.limit(0)).collect()} == {(0.0, False)}
    assert crawlers.crawler_scores(hits.limit(0), reviews).count() == 0
    assert all(0 <= r.score <= 1 for r in crawlers.crawler_scores(hits, reviews).collect())
