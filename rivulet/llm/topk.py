"""Exact top-k search by distributed selection on score histograms.

Queries and rows are grouped into blocks, and every block of queries meets every block of rows;
scores are matrix products and are never stored. First the queries meet a small part of the rows, and
histograms of these scores give each query a score that at least k rows reach. Then they meet all rows,
once, and only scores that high are looked at: a block returns its k best of them for each query, of
equal ones those with the smallest ids. Blocks are large, so that tables of any size are copied a few
times only, and small integers are multiplied in the fastest numbers that hold every sum exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from rivulet.llm.storage import stored

BLOCK_ROWS = 2**18
BLOCK_SCORES = 2**28  # smaller blocks of rows share the work out, up to SPREAD of them
SPREAD = 64
FIRST_PART = 32  # the first histograms are of one row in so many
BINS = 1024
AT_ONCE = 256, 4096  # queries and rows per matrix product


def integer_vectors(rows: DataFrame, scale: int = 256) -> DataFrame:
    """``(id, v)`` with ``floor(scale * x)`` for each component of ``rows(id, embedding)``; vectors that
    are null or hold null or non-finite components are left out."""
    bad = lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf"))
    whole = F.transform("embedding", lambda c: F.floor(c.cast("double") * scale).cast("long"))
    return rows.where(F.col("embedding").isNotNull() & ~F.exists("embedding", bad)).select("id", whole.alias("v"))


def _matrix(vectors: pa.ChunkedArray, width: int, number: type) -> np.ndarray:
    """Vectors as rows, shorter ones filled up with zeros."""
    out, at = np.zeros((len(vectors), width), number), 0
    for chunk in vectors.chunks:
        lengths = chunk.value_lengths().to_numpy()
        out[at : at + len(chunk)][np.arange(width) < lengths[:, None]] = chunk.flatten().to_numpy()
        at += len(chunk)
    return out


def _best(query: np.ndarray, at: np.ndarray, score: np.ndarray, k: int) -> np.ndarray:
    """Places of each query's ``k`` highest scores, ties to the smaller ``at``, by query and rank."""
    order = np.lexsort((at, -score, query))
    query = query[order]
    return order[np.arange(len(order)) - np.searchsorted(query, query) < k]


def exact_top_k(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """``(query_id, rank, id, score)``: for each of ``queries(id, v)`` the ``k`` rows of
    ``vectors(id, v)`` with the highest inner product, ties to the smaller id, without rows of the
    query's own id. All rows where there are fewer than ``k``. Vectors are arrays of BIGINT, shorter
    ones count as filled up with zeros; rows that repeat an id are candidates each, but one query.
    Scores must fit in 64 bits."""
    spark = vectors.sparkSession
    vectors, queries = stored(vectors.select("id", "v"), "vectors"), stored(queries.select("id", "v").dropDuplicates(["id"]), "queries")
    norm = F.aggregate("v", F.lit(0.0), lambda s, x: s + x.cast("double") * x)
    n_rows, longest, width = vectors.agg(F.count(F.lit(1)), F.sqrt(F.max(norm)), F.max(F.size("v"))).first()
    n_queries, longest_query = queries.agg(F.count(F.lit(1)), F.sqrt(F.max(norm))).first()
    if not n_rows or not n_queries:
        return spark.createDataFrame([], "query_id BIGINT, rank INT, id BIGINT, score BIGINT")
    width, most = max(width, 1), int(longest * longest_query) + 1
    number = np.float32 if most < 2**24 else np.float64 if most < 2**53 else np.int64
    if max(longest, longest_query) < 2**15:
        vectors, queries = (df.withColumn("v", F.col("v").cast("array<smallint>")) for df in (vectors, queries))
    nq = -(-n_queries // BLOCK_ROWS)
    nr = max(-(-n_rows // BLOCK_ROWS), min(SPREAD, n_rows * n_queries // (nq * BLOCK_SCORES)))
    step = most // (BINS // 2 - 1) + 1

    def meet(rows: DataFrame, nr: int, asked: DataFrame, report, schema: str) -> DataFrame:
        """``report(ids, row_ids, low, products)`` for some queries at a time and a block of rows in the order of
        their ids; ``products`` gives the place of the first row and the scores of some rows at a time."""

        def run(rows: pa.Table, asked: pa.Table) -> pa.Table:
            rows = rows.sort_by("id")
            row_ids, right = rows["id"].to_numpy(), _matrix(rows["v"], width, number)

            def products(left: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
                for at in range(0, len(right), AT_ONCE[1]):
                    yield at, left @ right[at : at + AT_ONCE[1]].T

            found = [pa.RecordBatch.from_arrays([pa.array([], pa.int64())] * 3, names)]
            for at in range(0, len(asked) if len(rows) else 0, AT_ONCE[0]):
                some = asked.slice(at, AT_ONCE[0])
                columns = report(some["id"].to_numpy(), row_ids, some["low"].to_numpy(), products(_matrix(some["v"], width, number)))
                found.append(pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names))
            return pa.Table.from_batches(found)

        names = [c.split()[0] for c in schema.split(", ")]
        block = lambda n: F.pmod(F.xxhash64("id"), F.lit(n).cast("long"))
        every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
        rows = rows.select(block(nr).alias("r"), every(nq).alias("q"), "id", "v")
        asked = asked.select(every(nr).alias("r"), block(nq).alias("q"), "id", "v", "low")
        return rows.groupBy("r", "q").cogroup(asked.groupBy("r", "q")).applyInArrow(lambda a, b: run(a.select(["id", "v"]), b), schema)

    def count(ids, row_ids, low, products) -> tuple[np.ndarray, ...]:
        """Histograms of the scores, from the highest range down to that in which the k-th lies."""
        counts = np.zeros((len(ids), BINS), np.int64)
        for at, scores in products:
            bins = scores.astype(np.int64) // step + BINS // 2 + BINS * np.arange(len(ids))[:, None]
            other = ids[:, None] != row_ids[at : at + scores.shape[1]]
            counts += np.bincount(bins[other], minlength=counts.size).reshape(counts.shape)
        above = counts[:, ::-1].cumsum(axis=1)[:, ::-1] - counts
        query, bins = np.nonzero((counts > 0) & (above < k))
        return ids[query], bins - BINS // 2, counts[query, bins]

    def select(ids, row_ids, low, products) -> tuple[np.ndarray, ...]:
        """The k best scores from ``low`` on."""
        low, found = low.astype(number), []
        for at, scores in products:
            some = np.flatnonzero(scores.max(axis=1) >= low)
            query, row = np.nonzero(scores[some] >= low[some, None])
            query = some[query]
            other = ids[query] != row_ids[at + row]
            query, row = query[other], row[other]
            score = scores[query, row]
            best = _best(query, row, score, k)
            query, row, score = query[best], row[best], score[best]
            found.append((query, at + row, score))
            # Later rows have larger ids: once k are found, only higher scores than theirs matter.
            last = np.flatnonzero(np.arange(len(query)) - np.searchsorted(query, query) == k - 1)
            low[query[last]] = score[last] + 1
        query, row, score = (np.concatenate(c) for c in zip(*found, strict=True))
        best = _best(query, row, score, k)
        return ids[query[best]], row_ids[row[best]], score[best].astype(np.int64)

    part = vectors.where(F.pmod(F.xxhash64(F.lit(1), "id"), F.lit(FIRST_PART)) == 0)
    counts = meet(part, -(-nr // FIRST_PART), queries.withColumn("low", F.lit(-most)), count, "id BIGINT, bin BIGINT, n BIGINT")
    above = F.sum("n").over(Window.partitionBy("id").orderBy(F.desc("bin")))
    reached = counts.groupBy("id", "bin").agg(F.sum("n").alias("n")).withColumn("reached", above).where(F.col("reached") >= k)
    lows = reached.groupBy("id").agg((F.max("bin") * step).alias("low"))
    asked = queries.join(lows, "id", "left").withColumn("low", F.coalesce("low", F.lit(-most)))
    best = meet(vectors, nr, asked, select, "query_id BIGINT, id BIGINT, score BIGINT")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")


def embedding_top_5(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest of all ``embeddings`` by integer inner product for every fiftieth vector."""
    rows = spark.read.parquet(f"{root}/embeddings.parquet").select(F.col("vec_id").alias("id"), "embedding")
    vectors = integer_vectors(rows)
    return exact_top_k(vectors, vectors.where("id % 50 = 0"), 5).withColumnRenamed("id", "vec_id")
