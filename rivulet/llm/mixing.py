"""Mixing sources to target weights by pivotal dependent rounding.

A document of a source that should give ``c`` times its words is taken ``floor(c)`` times, and once
more with the probability left over. Those probabilities are settled in pairs: one of the two
hands its mass to the other at random until one is 0 or 1, so the expected copies stay as they
were and the number taken hardly varies. Pairs are neighbours in size, which keeps the words taken
as close to the target as the number of copies. Documents of a source are settled in chunks of
bounded size; the one unsettled document left in each chunk goes on to the next level of a
reduction tree, until one is left per source.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from rivulet.llm.storage import stored

WEIGHTS = (3, 1, 2)
CHUNK_ROWS = 10_000
FAN_IN = 1_000


def word_count(text: Column) -> Column:
    """Runs of characters other than ASCII white space; none for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, share: float = 1.5, most: float = 2.0, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """``(source, source_size, target)`` from rows ``(source, size)``. Sources in code-point order,
    null last, get ``weights`` in turn and divide ``share`` times all sizes by them. A target above
    ``most`` times its source's size stops there and the excess goes to the others by weight. Works
    on one row per source: in order of limit per unit of weight, those that stop are the first."""
    one = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    one = one.withColumn("w", F.element_at(F.array(*map(F.lit, weights)), (turn % len(weights) + 1).cast("int")).cast("double"))
    one = one.withColumn("cap", F.col("source_size") * most)
    # In this order the sources that stop come first; the level at the first that doesn't is final.
    order, all_ = Window.orderBy(F.col("cap") / F.col("w"), "source"), Window.partitionBy()
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    level = (F.sum("source_size").over(all_) * share - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) / (
        F.sum("w").over(all_) - F.coalesce(F.sum("w").over(before), F.lit(0.0))
    )
    one = one.withColumn("level", level).withColumn("turn", F.row_number().over(order))
    final = F.min(F.when(F.col("level") * F.col("w") < F.col("cap"), F.struct("turn", "level"))).over(all_)["level"]
    one = one.withColumn("final", final)
    target = F.coalesce(F.least("cap", F.col("final") * F.col("w")), F.col("cap"))
    return one.select("source", "source_size", target.alias("target"))


def settle(p: np.ndarray, draw: np.random.Generator) -> tuple[np.ndarray, int]:
    """Pivotal rounding of probabilities in the given order: all but at most one become 0 or 1; also
    returns the index of the one that did not, or -1."""
    p, u, held = p.copy(), draw.random(len(p)), -1
    for i in range(len(p)):
        if not 1e-12 < p[i] < 1 - 1e-12:
            p[i] = round(p[i])
        elif held < 0:
            held = i
        else:
            a, b = p[held], p[i]
            if a + b < 1:
                stays = u[i] < a / (a + b)
                p[held], p[i] = (a + b, 0.0) if stays else (0.0, a + b)
            else:
                stays = u[i] >= (1 - b) / (2 - a - b)
                p[held], p[i] = (a + b - 1, 1.0) if stays else (1.0, a + b - 1)
            held = held if stays else i
            if not 1e-12 < p[held] < 1 - 1e-12:
                p[held] = round(p[held])
                held = -1
    return p, held


def mix(sizes: DataFrame, seed: int = 0, **shares) -> DataFrame:
    """How often to take each document: ``(id, source, size, source_size, target, copies)`` from
    rows ``(id, source, size)``. ``copies`` is the target over the source's size, rounded down or
    up. Rows that repeat an id within a source are one document with their sizes summed. A null
    source is a source; documents of size 0 are rounded like others; an empty table gives no rows.
    Every choice is drawn from the seed, the source and the ids, so reruns agree."""
    sizes = stored(sizes.groupBy("id", "source").agg(F.sum("size").alias("size")), "sizes")
    targets = source_targets(sizes, **shares)
    counts = sizes.groupBy("source").agg(F.count(F.lit(1)).alias("rows"))
    per_source = stored(targets.join(counts.toDF("s", "rows"), F.col("source").eqNullSafe(F.col("s"))).drop("s"), "targets")
    chunks = F.ceil(F.col("rows") / CHUNK_ROWS)
    pending = (
        sizes.join(per_source.withColumnRenamed("source", "s"), F.col("source").eqNullSafe(F.col("s")))
        .withColumn("copies", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0))
        .select("id", "source", "size", "source_size", "target", "copies", F.pmod(F.xxhash64(F.lit(seed), "id"), chunks).alias("chunk"))
        .withColumn("open", F.lit(True))
    )
    left = per_source.agg(F.max(chunks)).first()[0] or 1
    schema, done, level = pending.schema, None, 0

    def settled(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["size", "id"], kind="stable").reset_index(drop=True)
        start = int(pd.util.hash_pandas_object(group[["id"]].astype(str), index=False).sum() % 2**63)
        whole = np.floor(group["copies"].to_numpy())
        p, held = settle(group["copies"].to_numpy() - whole, np.random.default_rng([seed, level, start]))
        if last and held >= 0:
            p[held], held = float(np.random.default_rng([seed, level, start, 1]).random() < p[held]), -1
        return group.assign(copies=whole + p, open=np.arange(len(group)) == held)

    while True:
        last = left == 1
        out = stored(pending.groupBy("source", "chunk").applyInPandas(settled, schema), "mixed")
        done = out.where("not open") if done is None else done.union(out.where("not open"))
        if last:
            return done.select("id", "source", "size", "source_size", "target", F.round("copies").cast("long").alias("copies"))
        pending, left, level = out.where("open").withColumn("chunk", F.expr(f"chunk div {FAN_IN}")), -(-left // FAN_IN), level + 1


def document_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words the mix takes from each of all ``documents``, repeats counted."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    mixed = mix(docs.select(F.col("doc_id").alias("id"), "source", word_count(F.col("text")).alias("size")))
    return mixed.select(F.col("id").alias("doc_id"), "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source", "copies")
