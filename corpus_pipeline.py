"""Turns raw documents into token ids for training, stage by stage.

Each stage takes ``(spark, docs, sf_dir)``, with ``docs`` as the stage before left them and ``sf_dir`` the
folder of the tables, and returns the documents it keeps; the last one returns their tokens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm import bpe, credentials, minhash, mixing, toxicity
from rivulet.llm.storage import stored

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def _keyed(docs: DataFrame) -> DataFrame:
    """``docs`` stored with a key of its own, ``row``, for every row: ``doc_id`` may be null or repeated."""
    return stored(docs.select(F.monotonically_increasing_id().alias("row"), *COLUMNS), "keyed")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are not rejected as toxic by a classifier learnt from ``labels``."""
    docs = docs.select(COLUMNS)
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").select(F.col("doc_id").alias("id"), "toxic")
    model = toxicity.fitted(docs.select(F.col("doc_id").alias("id"), "text"), labels)
    return toxicity.without_toxic(docs, model)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates: the one with the smallest id, or any if none has an id."""
    docs = _keyed(docs)
    groups = stored(minhash.near_duplicates(docs.select(F.col("row").alias("id"), "text")).select(F.col("id").alias("row"), "component_id"), "groups")
    several = groups.where("row != component_id").select("component_id").distinct()
    members = stored(groups.join(several, "component_id", "left_semi").join(docs.select("row", "doc_id"), "row"), "members")
    first = members.groupBy("component_id").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row")).alias("first"))
    repeats = stored(members.join(first, "component_id").where("row != first.row").select("row"), "repeats")
    return docs.join(repeats, "row", "left_anti").select(COLUMNS)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with the credentials in their texts replaced by a mark."""
    found = credentials.with_secrets(docs.select(COLUMNS))
    text = credentials.redacted(F.col("row.text"), F.concat("base", "linked"))
    out = found.select("row.*", text.alias("clean"))
    return out.withColumn("n_chars", F.when(F.col("text") == F.col("clean"), F.col("n_chars")).otherwise(F.length("clean"))).withColumn("text", F.col("clean")).select(COLUMNS)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document as often as its source's target weight asks for: not at all, once or twice. Documents
    may lack an id or share one; those with the same id and text are taken equally often."""
    docs = docs.select(F.xxhash64("doc_id", "text").alias("key"), *COLUMNS)
    mixed = mixing.mix(docs.select(F.col("key").alias("id"), "source", mixing.word_count(F.col("text")).alias("size")))
    copies = stored(mixed.select(F.col("id").alias("key"), F.col("source").alias("of"), F.col("copies").cast("int").alias("copies")), "copies")
    # The decisions grow with the documents, so they are merged with them rather than broadcast.
    both = docs.join(copies.hint("merge"), (docs.key == copies.key) & docs.source.eqNullSafe(F.col("of")))
    return both.withColumn("copy", F.explode(F.array_repeat(F.lit(1), F.col("copies")))).select(COLUMNS)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """``(doc_id, ids)``: the token ids of every document."""
    return bpe.encode(docs.select(F.col("doc_id").alias("id"), "text"), bpe.vocabulary(spark)).withColumnRenamed("id", "doc_id")


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("secrets", redact_secrets),
    ("mixing", mix_sources),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``, each stored before the next reads it."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
