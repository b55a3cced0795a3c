"""Near-duplicate vectors by a forest of random-projection trees.

A tree splits the vectors again and again at the median of a random projection; those close to a
split go to both sides. Similar vectors so share a leaf in most trees, and are compared only there,
exactly. The splits are fitted on a bounded sample: down to nodes with few sampled vectors each split
has its own median, and below that the node's sample gives the medians of further directions, so
leaves stay small however many vectors there are. Crowds of close vectors are taken out first: a ball around
each is widened by the largest angle of a link, so that it holds every partner of the vectors in its core, and
is compared exactly, in blocks. The cores need no tree. Where what remains still crowds, so that a split would
run through many close pairs, a tree splits beside the crowd or not at all, and the large leaf is compared in
blocks too, in every tree. Equal vectors are one vector throughout.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm.components import connected_components
from rivulet.llm.storage import stored

TREES = 8
SPILL = 0.12  # in standard deviations of a random unit vector's projection
LEAF_ROWS = 400
SAMPLE_ROWS = 20_000
SAMPLE_LEAF = 40
BLOCK_ROWS = 1500
CROWDED = 0.15  # of a node's vectors near a split: about 0.1 where they point anywhere
CORE = np.arccos(0.955)  # angle between the centre of a crowd and those in its core
CROWD_SAMPLE = 100  # sampled vectors by which a crowd is known
CROWD_SEEDS = 1000


class Crowds:
    """Balls around crowds among the unit vectors ``sample`` of ``total`` ones, for links of a cosine of at
    least ``least``. A crowd with many others around its core is left to the trees."""

    def __init__(self, sample: np.ndarray, total: int, least: float):
        self.core, self.reach = np.cos(CORE), np.cos(min(np.pi, CORE + np.arccos(least))) - 1e-9
        self.centres = np.zeros((0, sample.shape[1]))
        enough = max(CROWD_SAMPLE, 2 * LEAF_ROWS * len(sample) / max(1, total))
        near = sample[:CROWD_SEEDS] @ sample.T >= 2 * self.core - 1  # twice as far, squared, as from the centre
        left = np.ones(len(sample), bool)
        while len(near):
            counts = near @ left.astype(np.float32)
            seed = counts.argmax()
            if counts[seed] < enough:
                break
            centre = sample[near[seed] & left].mean(axis=0)
            at = sample @ (centre / np.linalg.norm(centre))
            core = left & (at >= self.core)
            if core.sum() >= max(enough, (at >= self.reach).sum() / 2):
                self.centres = np.vstack([self.centres, centre / np.linalg.norm(centre)])
                left &= ~core
            near[seed] = False

    def balls(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Pairs of a row of ``vectors`` and a ball that it is in, and for each row whether it is in a core."""
        at = vectors @ self.centres.T
        return *np.nonzero(at >= self.reach), (at >= self.core).any(axis=1)


def _split(at: np.ndarray, spill: float) -> float:
    """Where to split projections: at the median, or else at the quantile nearest to it that few are close
    to, for the size of the smaller side. Infinite, so that all go left, if there is none."""
    for share in (0.5, 0.4, 0.6, 0.3, 0.7, 0.2, 0.8, 0.1, 0.9) if len(at) else ():
        split = np.quantile(at, share)
        if (np.abs(at - split) <= spill).mean() <= CROWDED * 2 * min(share, 1 - share):
            return split
    return np.inf


class Tree:
    """Random splits down to ``depth`` levels, fitted on the unit vectors ``sample`` of ``total`` ones. Nodes
    with fewer than LEAF_ROWS of all vectors stay whole."""

    def __init__(self, sample: np.ndarray, depth: int, seed: int, total: float):
        width = sample.shape[1]
        self.spill = SPILL / np.sqrt(width)
        self.directions = np.random.default_rng([seed, width]).normal(size=(width, depth))
        self.directions /= np.linalg.norm(self.directions, axis=0)
        at = sample @ self.directions
        self.own = min(depth, max(0, int(np.log2(max(1, len(sample) / SAMPLE_LEAF)))))
        nodes = np.zeros(len(sample), np.int64)
        self.splits = []
        small = LEAF_ROWS * len(sample) / max(1, total)
        for level in range(self.own):
            sizes = np.bincount(nodes, minlength=2**level)
            split = np.array([_split(at[nodes == n, level], self.spill) if sizes[n] > small else np.inf for n in range(2**level)])
            self.splits.append(split)
            nodes = 2 * nodes + (at[:, level] > split[nodes])
        self.deeper = np.array([[_split(at[nodes == n, k], self.spill) for k in range(self.own, depth)] for n in range(2**self.own)]).reshape(2**self.own, -1)

    def leaves(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of a row of ``vectors`` and a leaf that it is in."""
        at = vectors @ self.directions
        rows, nodes = np.arange(len(vectors)), np.zeros(len(vectors), np.int64)
        for level in range(at.shape[1]):
            split = self.splits[level][nodes] if level < self.own else self.deeper[nodes >> (level - self.own), level - self.own]
            off = at[rows, level] - split
            left, right = off <= self.spill, off > -self.spill
            rows, nodes = np.concatenate([rows[left], rows[right]]), np.concatenate([2 * nodes[left], 2 * nodes[right] + 1])
        return rows, nodes


def forest_leaves(trees: list[Tree], vectors: np.ndarray, crowds: Crowds | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of a row of ``vectors`` and a leaf of the forest, by row and leaf. Balls around crowds are leaves
    with negative numbers, and vectors in their cores are in no others."""
    row, ball, core = crowds.balls(vectors) if crowds else (np.zeros(0, int), np.zeros(0, int), np.zeros(len(vectors), bool))
    rows, leaves, others = [row], [-1 - ball], np.flatnonzero(~core)
    for t, tree in enumerate(trees):
        row, leaf = tree.leaves(vectors[others])
        rows.append(others[row])
        leaves.append(leaf * len(trees) + t)
    row, leaf = np.concatenate(rows), np.concatenate(leaves)
    order = np.lexsort((leaf, row))
    return row[order], leaf[order]


def unit_rows(vectors: list | np.ndarray, width: int) -> np.ndarray:
    """Vectors as rows of length 1 in double precision, shorter ones filled up with zeros."""
    out = np.zeros((len(vectors), width))
    for row, v in zip(out, vectors, strict=True):
        row[: len(v)] = v
    out /= np.abs(out).max(axis=1, keepdims=True)
    return out / np.linalg.norm(out, axis=1, keepdims=True)


def _groups(linked: np.ndarray) -> np.ndarray:
    """For each row of a symmetric boolean matrix, the smallest row connected to it."""
    label = np.arange(len(linked))
    while True:
        lower = np.minimum(label, np.where(linked, label, len(label)).min(axis=1, initial=len(label)))
        lower = lower[lower]
        if (lower == label).all():
            return label
        label = lower


def near_duplicate_vectors(rows: DataFrame, least: float = 0.95) -> DataFrame:
    """``(id, n_links, component_id, kept)`` for every row of ``rows(id, embedding)``: how many others
    have a cosine of at least ``least`` with it, the smallest id reachable by such links, and whether
    that is its own. Vectors that are null, zero or hold null or non-finite components link with
    nothing; shorter ones count as filled up with zeros. An empty table gives no rows."""
    rows = rows.select("id", "embedding")
    odd = lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf"))
    fit = F.col("embedding").isNotNull() & ~F.exists("embedding", odd) & F.exists("embedding", lambda c: c != 0)
    copies = rows.where(fit).groupBy("embedding").agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("copies"))
    vectors = stored(copies, "vectors")
    n, width = vectors.agg(F.count(F.lit(1)), F.coalesce(F.max(F.size("embedding")), F.lit(1))).first()
    sample = unit_rows([r.embedding for r in vectors.orderBy(F.xxhash64(F.lit(1), "id")).limit(SAMPLE_ROWS).collect()], width)
    crowds = Crowds(sample, n, least)
    others = sample[~crowds.balls(sample)[2]]
    n_others = n * len(others) / max(1, len(sample))
    depth = max(0, int(np.ceil(np.log2(max(1, n_others / LEAF_ROWS)))))
    trees = [Tree(others, depth, seed, n_others) for seed in range(TREES)]

    def leaves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, leaf = forest_leaves(trees, unit_rows([v.as_py() for v in batch.column(1)], width), crowds)
            ends = np.searchsorted(row, np.arange(len(batch) + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.ListArray.from_arrays(ends, pa.array(leaf))], ["id", "embedding", "copies", "leaves"])

    placed = stored(vectors.select("id", F.col("embedding").cast("array<double>").alias("embedding"), "copies").mapInArrow(leaves, "id BIGINT, embedding ARRAY<DOUBLE>, copies BIGINT, leaves ARRAY<BIGINT>"), "placed")
    each = placed.withColumn("leaf", F.explode("leaves"))
    sizes = stored(each.groupBy("leaf").agg(F.ceil(F.count(F.lit(1)) / BLOCK_ROWS).alias("blocks")).where("blocks > 1"), "large-leaves")
    blocks = F.coalesce("blocks", F.lit(1))
    each = each.join(sizes, "leaf", "left").withColumn("own", F.pmod(F.xxhash64("id"), blocks)).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)))
    each = each.select("leaf", F.least("own", "other").alias("one"), F.greatest("own", "other").alias("two"), "own", "id", "copies", "embedding", "leaves")

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        """Links within a leaf, or between two of its blocks. A pair that shares several leaves counts
        in the first. One row per vector with a link: its links here, and the smallest row it hangs
        together with here."""
        unit, ids, own = unit_rows(group["embedding"].to_numpy(), width), group["id"].to_numpy(), group["own"].to_numpy()
        close = np.zeros((len(ids), len(ids)), bool)
        for at in range(0, len(ids), 512):
            close[at : at + 512] = unit[at : at + 512] @ unit.T >= least
        np.fill_diagonal(close, False)
        if group["one"].iat[0] != group["two"].iat[0]:
            close &= own[:, None] != own
        some = np.flatnonzero(close.any(axis=1))
        close = close[np.ix_(some, some)]
        leaf = group["leaf"].iat[0]
        lists = [x[x < leaf] for x in group["leaves"].to_numpy()[some]]
        _, at = np.unique(np.concatenate([*lists, np.zeros(0, np.int64)]), return_inverse=True)
        member = np.zeros((len(some), int(at.max(initial=-1)) + 1), np.float32)
        member[np.repeat(np.arange(len(some)), [len(x) for x in lists]), at] = 1
        first = close & (member @ member.T == 0)
        return pd.DataFrame({"a": ids[some], "b": ids[some][_groups(close)], "links": first @ group["copies"].to_numpy()[some]})

    found = stored(each.groupBy("leaf", "one", "two").applyInPandas(compare, "a BIGINT, b BIGINT, links BIGINT"), "links")
    links = found.groupBy(F.col("a").alias("id")).agg(F.sum("links").alias("links"))
    groups = connected_components(found.select("a", "b"))
    named = vectors.join(links, "id", "left").join(groups, "id", "left")
    named = stored(named.select("embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component_id", "id").alias("component_id")), "named")
    out = rows.join(named, "embedding", "left").withColumn("component_id", F.coalesce("component_id", "id"))
    return out.select("id", F.coalesce("n_links", F.lit(0)).alias("n_links"), "component_id", (F.col("id") == F.col("component_id")).alias("kept"))


def embedding_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of all ``embeddings``."""
    rows = spark.read.parquet(f"{root}/embeddings.parquet").select(F.col("vec_id").alias("id"), "embedding")
    return near_duplicate_vectors(rows).withColumnRenamed("id", "vec_id")
