"""Crawlers among a site's visitors, by a classifier that learns from staff verdicts on some sessions."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.operators.sequence import chunk_of, neighbour
from rivulet.plans.site import STRETCH
from rivulet.session import shared_dir
from rivulet.sources.tables import read_table

TRAINING_SESSIONS = 200_000  # reviewed sessions that the classifier learns from, at most


def held_out(session_id: str | Column) -> Column:
    """Whether a session's verdict is kept from training, so that it can judge the scores: a fifth are."""
    return F.pmod(F.xxhash64(session_id), F.lit(5)) == 0


def session_habits(hits: DataFrame) -> DataFrame:
    """How each session of ``site_hits`` behaves, one row of numbers each: how much it views, how many pages,
    how often the same one again, and how long and how even its pauses are."""
    hits = hits.distinct().withColumn("us", F.unix_micros("hit_at"))
    after = neighbour(hits, ["session_id"], ["us", "hit_id"], chunk_of("us", STRETCH), "after", F.struct("us", "path"))
    pause = (F.col("after.us") - F.col("us")) / 1e6
    # Per page first, so that distinct pages need no set of a session's pages.
    per_page = after.withColumn("pause", pause).groupBy("session_id", "path").agg(
        F.count(F.lit(1)).alias("n"),
        F.count("pause").alias("pauses"),
        F.sum("pause").alias("sum"),
        F.sum(F.col("pause") * F.col("pause")).alias("squares"),
        F.count_if(F.col("pause") < 3).alias("hasty"),
        F.count_if(F.col("after.path") == F.col("path")).alias("again"),
        F.min("us").alias("first"),
        F.max("us").alias("last"),
    )
    s = per_page.groupBy("session_id").agg(
        *(F.sum(c).alias(c) for c in ("n", "pauses", "sum", "squares", "hasty", "again")),
        F.count("path").alias("pages"),
        F.max("n").alias("most"),
        ((F.max("last") - F.min("first")) / 3.6e9).alias("hours"),
    )
    some = F.greatest("pauses", F.lit(1))
    mean = F.coalesce("sum", F.lit(0.0)) / some
    spread = F.sqrt(F.greatest(F.coalesce("squares", F.lit(0.0)) / some - mean * mean, F.lit(0.0)))
    return s.select(
        "session_id",
        F.log1p("n").alias("hits"),
        (F.col("pages") / F.col("n")).alias("variety"),
        (F.col("most") / F.col("n")).alias("favourite"),
        (F.col("again") / some).alias("reloads"),
        (F.col("hasty") / some).alias("hasty"),
        F.log1p(mean).alias("pause"),
        (spread / (mean + 1)).alias("unevenness"),
        F.log1p("hours").alias("hours"),
    )


def crawler_scores(hits: DataFrame, reviews: DataFrame) -> DataFrame:
    """``(session_id, held_out, score, crawler)`` for every session of ``hits``: how likely it is a crawler,
    from 0 to 1, and whether that is at least a half. Boosted trees learn from the sessions whose latest
    review says 'crawler' or 'person', except those that are ``held_out``. If only one of these verdicts
    occurs, all sessions get it; if none does, they count as persons."""
    shared_dir(hits.sparkSession)  # checkpoints go there
    habits = session_habits(hits).checkpoint()
    verdict = reviews.groupBy("session_id").agg(F.max_by("verdict", "reviewed_at").alias("verdict")).where("verdict IN ('crawler', 'person')")
    known = habits.join(verdict.where(~held_out("session_id")), "session_id").withColumn("label", (F.col("verdict") == "crawler").cast("double"))
    known = known.orderBy(F.xxhash64(F.lit(1), "session_id"), "session_id").limit(TRAINING_SESSIONS).checkpoint()
    labels = [r.label for r in known.select("label").distinct().collect()]
    if len(labels) < 2:
        return habits.select("session_id", held_out("session_id").alias("held_out"), F.lit(max(labels, default=0.0)).alias("score"), F.lit(1.0 in labels).alias("crawler"))
    columns = [c for c in habits.columns if c != "session_id"]
    model = Pipeline(stages=[VectorAssembler(inputCols=columns, outputCol="features"), GBTClassifier(maxDepth=4, maxIter=20, seed=3)]).fit(known)
    score = vector_to_array("probability")[1]
    scored = model.transform(habits).select("session_id", held_out("session_id").alias("held_out"), score.alias("score"))
    return scored.withColumn("crawler", F.col("score") >= 0.5)


def site_crawlers(spark: SparkSession, root: str) -> DataFrame:
    """Every session of ``site_hits`` with its crawler score, learnt from ``session_reviews``."""
    return crawler_scores(read_table(spark, root, "site_hits"), read_table(spark, root, "session_reviews"))
