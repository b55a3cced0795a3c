"""Near-duplicate documents by MinHash and an LSH forest.

Every text becomes a set of word shingles and 64 MinHash values. Each of 8 trees reads 8 of them as
a label and sorts the documents by it: the neighbours of a document in that order share the longest
prefix with it, so the depth at which two are compared follows how crowded their region is. Close
neighbours whose whole signatures agree well enough are candidates, and links are confirmed on full
shingle sets. In a crowded region many edited copies may be linked only through the text they come
from, which can't be next to all of them. Its signature is what most of the region agrees on, so the
most typical documents of each such region are neighbours of all in it. Equal sets are one document
throughout, which keeps a text with many copies cheap.

Where a region has more documents than are compared as neighbours, as with texts from one template, the
forest alone could miss links. All documents of such regions are therefore also joined on their rarest
shingles, which finds every link among them.

A large family of near copies needs few links to hang together. So the nearest neighbours of three
trees are confirmed first, and of all other candidates only those between groups still apart.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from rivulet.llm.components import connected_components
from rivulet.llm.rare_join import similar_candidates
from rivulet.llm.shingles import shingle_sets
from rivulet.llm.storage import stored

TREES = DEPTH = 8
NEIGHBOURS = 3
FIRST_TREES = 3
REGION_DEPTHS = (2, 5)
VOTERS = 15
TYPICAL = 3
HEAVY_REGION = 1_000_000
BROADCAST_ROWS = 2_000_000

_FACTORS = np.random.default_rng(11).integers(0, 2**63, (TREES * DEPTH, 1), dtype=np.uint64) * 2 + 1


def signature(shingles: np.ndarray) -> np.ndarray:
    """The 64 MinHash values of a non-empty set, of 32 bits each."""
    low = np.full(len(_FACTORS), np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(shingles), 1024):
        np.minimum(low, (_FACTORS * shingles[at : at + 1024]).min(axis=1), out=low)
    return (low >> 32).astype(np.uint32)


def signatures(docs: DataFrame, width: int) -> DataFrame:
    """``(id, n_shingles, digest, labels, low, high)`` per row of ``docs(id, text)``: the set's size
    and digest, the forest's labels, and two bits of each MinHash value to compare signatures by."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n, digest, labels, bits = [], [], [], []
            for s in shingle_sets(batch.column(1), width):
                n.append(len(s))
                digest.append(hashlib.blake2b(s.tobytes(), digest_size=16).digest())
                v = signature(s) if len(s) else np.zeros(TREES * DEPTH, np.uint32)
                labels.append(v.astype(">u4").tobytes())
                bits.append(np.packbits([v & 1, v >> 1 & 1], axis=1).view(np.int64).ravel())
            bits = np.array(bits, np.int64).reshape(-1, 2)
            columns = pa.array(n, pa.int64()), pa.array(digest, pa.binary()), pa.array(labels, pa.binary()), pa.array(bits[:, 0]), pa.array(bits[:, 1])
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["id", "n_shingles", "digest", "labels", "low", "high"])

    schema = f"id {docs.schema['id'].dataType.simpleString()}, n_shingles BIGINT, digest BINARY, labels BINARY, low BIGINT, high BIGINT"
    return docs.select("id", "text").mapInArrow(run, schema)


def full_sets(docs: DataFrame, ids: DataFrame, width: int) -> DataFrame:
    """``(id, shingles)`` of the documents in ``ids(id)``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 200):
                part = batch.slice(at, 200)
                sets = pa.array([s.view(np.int64) for s in shingle_sets(part.column(1), width)], pa.list_(pa.int64()))
                yield pa.RecordBatch.from_arrays([part.column(0), sets], ["id", "shingles"])

    few = ids.count() <= BROADCAST_ROWS  # at most 32 MB of ids; beyond that texts are shuffled
    wanted = docs.select("id", "text").join(F.broadcast(ids) if few else ids, "id", "left_semi")
    return stored(wanted.mapInArrow(run, "id BIGINT, shingles ARRAY<BIGINT>").dropDuplicates(["id"]), "sets")


def _agreement(a: tuple[Column, Column], b: tuple[Column, Column]) -> Column:
    """In how many MinHash values two signatures agree, by two bits of each."""
    return F.bit_count(F.bitwise_not(a[0].bitwiseXOR(b[0]).bitwiseOR(a[1].bitwiseXOR(b[1]))))


def _alike(a, b, percent: int) -> Column:
    """Whether two sets may be alike enough. Sets alike in a share s agree in s + (1 - s) / 4 of the
    values, give or take 0.045; four times that is allowed for."""
    least = int(TREES * DEPTH * (0.25 + 0.75 * percent / 100 - 0.18))
    size = a["n_shingles"], b["n_shingles"]
    return (_agreement((a["low"], a["high"]), (b["low"], b["high"])) >= least) & (F.least(*size) * 100 >= F.greatest(*size) * percent)


def _majority(lists: str) -> Column:
    """The bits that most of a list of longs have."""
    ones = f"aggregate({lists}, 0, (n, x) -> n + cast(shiftright(x, i) & 1 as int))"
    return F.expr(f"aggregate(sequence(0, 63), 0L, (bits, i) -> bits | if({ones} * 2 > size({lists}), shiftleft(1L, i), 0L))")


def crowded_regions(rows: DataFrame) -> DataFrame:
    """``(tree, region, m, low, high)`` for each document ``m`` of a region with more documents than are
    compared as neighbours; ``low`` and ``high`` are what most signatures there agree on."""
    regions = F.array(*(F.substring("label", 1, 4 * d) for d in REGION_DEPTHS))
    members = rows.select("tree", F.explode(regions).alias("region"), F.struct("id", "n_shingles", "low", "high").alias("m"))
    voter = F.pmod(F.xxhash64(F.lit(1), "m.id"), F.lit(VOTERS))
    votes = members.groupBy("tree", "region", voter.alias("voter")).agg(F.count(F.lit(1)).alias("n"), F.min("m").alias("m"))
    votes = votes.groupBy("tree", "region").agg(F.sum("n").alias("n"), F.collect_list("m.low").alias("lows"), F.collect_list("m.high").alias("highs"))
    crowded = stored(votes.where(F.col("n") > NEIGHBOURS + 1).select("tree", "region", _majority("lows").alias("low"), _majority("highs").alias("high")), "regions")
    return stored(members.join(crowded, ["tree", "region"]), "members")


def typical_pairs(members: DataFrame, percent: int) -> DataFrame:
    """Pairs of each document in a crowded region with the region's most typical ones."""
    agrees = _agreement((F.col("m.low"), F.col("m.high")), (F.col("low"), F.col("high")))
    part = F.pmod(F.xxhash64("tree", "m.id"), F.lit(TYPICAL))
    best = stored(members.groupBy("tree", "region", part.alias("part")).agg(F.max(F.struct(agrees.alias("agrees"), (-F.col("m.id")).alias("first"), "m")).alias("best")).select("tree", "region", F.col("best.m").alias("o")), "typical")
    pairs = members.select("tree", "region", "m").join(best, ["tree", "region"]).where("m.id != o.id")
    return pairs.where(_alike(F.col("m"), F.col("o"), percent)).select(F.col("m.id").alias("id"), F.col("o.id").alias("near"), F.lit(True).alias("first"))


def neighbours(sets: DataFrame, percent: int) -> tuple[DataFrame, DataFrame]:
    """Candidate pairs ``(a, b, first)`` among ``sets(id, n_shingles, labels, low, high)``, where
    ``first`` marks the pairs to confirm first, and the documents ``(id)`` of crowded regions."""
    label = F.substring(F.col("labels"), F.col("tree") * (4 * DEPTH) + 1, F.lit(4 * DEPTH))
    rows = sets.withColumn("tree", F.explode(F.sequence(F.lit(0), F.lit(TREES - 1)))).select("tree", label.alias("label"), "id", "n_shingles", "low", "high")
    members = crowded_regions(rows)
    region = F.substring("label", 1, 4)
    # Regions too large for one task are sorted apart by two more hashes; each holds over
    # HEAVY_REGION rows, so there are few. Their documents are crowded, so no link depends on it.
    heavy = rows.groupBy("tree", region.alias("region")).count().where(F.col("count") > HEAVY_REGION).select("tree", "region", F.lit(12).alias("deeper"))
    rows = rows.withColumn("region", region).join(F.broadcast(heavy), ["tree", "region"], "left")
    rows = rows.withColumn("region", F.when(F.col("deeper").isNull(), F.col("region")).otherwise(F.substring("label", 1, 12)))
    order = Window.partitionBy("tree", "region").orderBy("label", "id").rowsBetween(-NEIGHBOURS, -1)
    rows = rows.withColumn("m", F.struct("id", "n_shingles", "low", "high"))
    rows = rows.withColumn("seen", F.collect_list("m").over(order))
    near = F.transform("seen", lambda o, i: F.struct(o.alias("o"), (i + 1 == F.size("seen")).alias("next")))
    close = rows.select("id", "tree", F.explode(F.filter(near, lambda x: _alike(x["o"], F.col("m"), percent))).alias("x"))
    close = close.select("id", F.col("x.o.id").alias("near"), (F.col("x.next") & (F.col("tree") < FIRST_TREES)).alias("first"))
    close = close.union(typical_pairs(members, percent))
    pairs = close.groupBy(F.least("id", "near").alias("a"), F.greatest("id", "near").alias("b")).agg(F.max("first").alias("first"))
    return stored(pairs, "pairs"), stored(members.select("m.id").distinct(), "crowded")


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``(id, n_shingles, component_id, kept)`` for every row of ``docs(id, text)``: documents are
    linked when their intersection holds at least ``percent`` in a hundred of their union's
    shingles, ``component_id`` is the smallest id reachable by links, and ``kept`` marks it. Null and
    empty texts are linked with nothing. Rows that repeat an id have a row each; an empty table gives
    none. ``id`` is a BIGINT, other columns are ignored."""
    docs = docs.select("id", "text")
    signed = stored(signatures(docs, width), "signatures")
    some = signed.where("n_shingles > 0")
    sets = stored(some.groupBy("digest", "n_shingles", "labels", "low", "high").agg(F.min("id").alias("id")), "distinct-sets")
    pairs, crowded = neighbours(sets, percent)
    ids = stored(pairs.select(F.explode(F.array("a", "b")).alias("id")).union(crowded).distinct(), "candidates")
    full = full_sets(docs, ids, width)

    def confirmed(pairs: DataFrame) -> DataFrame:
        a, b = full.toDF("a", "in_a"), full.toDF("b", "in_b")
        common = F.size(F.array_intersect("in_a", "in_b"))
        both = pairs.join(a, "a").join(b, "b").select("a", "b", common.alias("common"), (F.size("in_a") + F.size("in_b")).alias("sum"))
        return both.where(F.col("common") * 100 >= (F.col("sum") - F.col("common")) * percent).select("a", "b")

    links = stored(confirmed(pairs.where("first")), "links")
    group = stored(connected_components(links), "groups")
    at = lambda c: group.toDF(c, f"group_{c}")
    apart = pairs.where("not first").join(at("a"), "a", "left").join(at("b"), "b", "left")
    apart = apart.where(F.coalesce("group_a", "a") != F.coalesce("group_b", "b")).select("a", "b")
    signs = sets.join(group, "id", "left").select("id", F.coalesce("component_id", "id").alias("group"), F.struct("n_shingles", "low", "high").alias("m"))
    crowd = full.join(crowded, "id", "left_semi").withColumnRenamed("shingles", "elements")
    apart = apart.union(similar_candidates(crowd, signs, percent, lambda a, b: _alike(a, b, percent))).distinct()
    group = stored(connected_components(links.union(stored(confirmed(apart), "links"))), "groups")
    named = stored(sets.join(group, "id", "left").select("digest", F.coalesce("component_id", "id").alias("component_id")), "named")
    out = signed.join(named, "digest", "left").withColumn("component_id", F.coalesce("component_id", "id"))
    return out.select("id", "n_shingles", "component_id", (F.col("id") == F.col("component_id")).alias("kept"))


def document_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of all ``documents``, on shingles of four words."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select(F.col("doc_id").alias("id"), "text")
    return near_duplicates(docs, width=4).withColumnRenamed("id", "doc_id")
