"""Principal components of integer vectors, and the vectors whitened along them.

The covariance matrix is never built. A block Jacobi-Davidson search works with its products with a
few directions at a time, each of them one pass over the table: every task multiplies its own
centred rows, and Spark adds up the results. The best components within the directions seen so far
(Rayleigh-Ritz) are improved by solving their correction equations roughly with MINRES; components
whose residual is down to rounding are locked and leave the search. What reaches the driver has one
value per dimension and direction, however many vectors there are.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm.storage import stored
from rivulet.llm.topk import integer_vectors

INNER_STEPS = 10
SUBSPACE = 6  # directions kept per wanted component before the search restarts from the best ones
ROUNDING = 64 * np.finfo(float).eps

SCHEMA = "id BIGINT, component INT, n BIGINT, deviation DECIMAL(38,0), whitened DOUBLE, explained DOUBLE, identity_error DOUBLE"


def _matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Vectors as rows of integers, shorter ones filled up with zeros."""
    lengths = vectors.value_lengths().to_numpy()
    out = np.zeros((len(lengths), width), np.int64)
    out[np.arange(width) < lengths[:, None]] = vectors.flatten().to_numpy()
    return out


def _total(vectors: DataFrame, width: int, part: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The sum over all vectors of the matrix that ``part`` gives for some of them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [part(_matrix(b.column(0), width)) for b in batches if len(b)]
        if parts:
            sums = np.sum(parts, axis=0)
            i, j = (at.ravel().astype(np.int32) for at in np.indices(sums.shape))
            yield pa.RecordBatch.from_arrays([pa.array(i), pa.array(j), pa.array(sums.ravel())], ["i", "j", "v"])

    cells = vectors.select("v").mapInArrow(run, f"i INT, j INT, v {kind}").groupBy("i", "j").agg(F.sum("v").alias("v")).toPandas()
    out = np.zeros((cells["i"].max() + 1, cells["j"].max() + 1), cells["v"].dtype)
    out[cells["i"], cells["j"]] = cells["v"]
    return out


def _orthogonal(new: np.ndarray, *old: np.ndarray) -> np.ndarray:
    """Directions that span ``new`` at right angles to the orthonormal columns of ``old``; those
    that add nothing are left out."""
    base = np.hstack(old)
    for column in new.T:
        size = np.linalg.norm(column)
        for _ in range(2):
            column = column - base @ (base.T @ column)
        if np.linalg.norm(column) > 1e-10 * size:
            column = column / np.linalg.norm(column)
            base = np.column_stack([base, column - base @ (base.T @ column)])
    return base[:, sum(o.shape[1] for o in old) :]


def minres(product: Callable[[np.ndarray], np.ndarray], shifts: np.ndarray, fixed: np.ndarray, right: np.ndarray, steps: int) -> np.ndarray:
    """Rough solutions ``t`` of ``(V - shift) t = right``, column by column, all at right angles to
    ``fixed``: after each product with V, the t that leaves the smallest residual."""
    outside = lambda x: x - fixed @ (fixed.T @ x)
    right = outside(right)
    sizes = np.linalg.norm(right, axis=0)
    steps = min(steps, right.shape[0] - fixed.shape[1])
    seen = [right / sizes]
    h = np.zeros((right.shape[1], steps + 1, steps))
    for k in range(steps):
        new = outside(product(seen[k]) - shifts * seen[k])
        for _ in range(2):
            for i, old in enumerate(seen):
                along = (old * new).sum(axis=0)
                h[:, i, k] += along
                new = new - along * old
        h[:, k + 1, k] = np.linalg.norm(new, axis=0)
        seen.append(new / np.maximum(h[:, k + 1, k], np.finfo(float).tiny))
    basis = np.stack(seen[:steps], axis=2)
    first = np.eye(steps + 1)[0]
    return np.column_stack([basis[:, c] @ np.linalg.lstsq(h[c], sizes[c] * first, rcond=None)[0] for c in range(len(sizes))])


def leading_components(product: Callable[[np.ndarray], np.ndarray], width: int, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` largest eigenvalues of a symmetric matrix, which ``product`` multiplies with
    columns, and their eigenvectors as columns."""
    wanted = min(wanted, width)
    locked, values, largest = np.zeros((width, 0)), [], 0.0
    basis = _orthogonal(np.random.default_rng(5).normal(size=(width, min(width, 2 * wanted))), locked)
    image = product(basis)
    best, tries = np.inf, 0
    while len(values) < wanted:
        value, turn = np.linalg.eigh((basis.T @ image + image.T @ basis) / 2)
        basis, image, value = basis @ turn[:, ::-1], image @ turn[:, ::-1], value[::-1]
        largest = max(largest, value[0])
        left = min(wanted - len(values), len(value))
        residual = image[:, :left] - basis[:, :left] * value[:left]
        residual -= locked @ (locked.T @ residual)
        size = np.linalg.norm(residual, axis=0)
        # Rounding may keep the last residual just above the bound: then it no longer shrinks.
        tries = 0 if size[0] < best / 2 else tries + 1
        best = min(best, size[0])
        done = 0
        while done < left and (size[done] <= ROUNDING * largest or basis.shape[1] + len(values) == width or (done == 0 and tries > 4)):
            done += 1
        if done:
            locked, values = np.hstack([locked, basis[:, :done]]), [*values, *value[:done]]
            basis, image, best, tries = basis[:, done:], image[:, done:], np.inf, 0
        if len(values) == wanted:
            break
        rest = slice(done, left)
        if basis.shape[1] > SUBSPACE * wanted:
            basis, image = basis[:, : 2 * wanted], image[:, : 2 * wanted]
        fixed = np.hstack([locked, basis[:, : left - done]])
        open_ = size[rest] > 0
        steps = minres(product, value[rest][open_], fixed, -residual[:, rest][:, open_], INNER_STEPS)
        new = _orthogonal(steps, locked, basis)
        if not new.shape[1]:
            new = _orthogonal(np.random.default_rng(len(values)).normal(size=(width, wanted)), locked, basis)
        basis, image = np.hstack([basis, new]), np.hstack([image, product(new)])
    order = np.argsort(values)[::-1]
    return np.array(values)[order], locked[:, order]


def whitened(rows: DataFrame, wanted: int = 8) -> DataFrame:
    """``(id, component, n, deviation, whitened, explained, identity_error)`` for each row of
    ``rows(id, v)`` and each of the ``wanted`` components with the largest variance, numbered from 1.

    ``whitened`` is the centred vector's part along the component over its standard deviation,
    ``explained`` the component's share of all variance. ``n`` is the number of vectors, ``deviation``
    the exact squared length of n times the vector less the sum of all, and ``identity_error`` the
    largest difference between the covariance of all ``whitened`` columns and the identity.

    Vectors are arrays of BIGINT, shorter ones count as filled up with zeros; null ones are left out.
    Rows that repeat count each. Components without variance can't be scaled and are left out, so
    equal vectors, a single one or an empty table give no rows. The driver holds a few columns of
    the vectors' width."""
    vectors = stored(rows.where("v is not null").select("id", "v"), "vectors")
    n, width = vectors.agg(F.count(F.lit(1)), F.max(F.size("v"))).first()
    empty = rows.sparkSession.createDataFrame([], SCHEMA)
    if not n or not width:
        return empty
    sums = [int(s) for s in _total(vectors, width, lambda x: x.sum(axis=0, keepdims=True), "BIGINT")[0]]
    whole = np.array([s // n for s in sums])
    rest = np.array([s % n for s in sums])
    centred = lambda x: (x - whole) - rest / n

    variance = _total(vectors, width, lambda x: (centred(x) ** 2).sum(axis=0, keepdims=True), "DOUBLE").sum() / n
    if not variance:
        return empty

    def product(columns: np.ndarray) -> np.ndarray:
        def part(x: np.ndarray) -> np.ndarray:
            c = centred(x)
            return c.T @ (c @ columns)

        return _total(vectors, width, part, "DOUBLE") / n

    values, components = leading_components(product, width, wanted)
    real = values > ROUNDING * width * variance
    values, components = values[real], components[:, real]
    scaled = components / np.sqrt(values)

    def squares(x: np.ndarray) -> np.ndarray:
        z = centred(x) @ scaled
        return z.T @ z

    error = float(np.abs(_total(vectors, width, squares, "DOUBLE") / n - np.eye(len(values))).max())
    k = len(values)

    def deviations(x: np.ndarray) -> pa.Array:
        """Exact sums of squares, in Python's integers where they may not fit in 64 bits."""
        x = x - whole
        if (float(np.abs(x).max()) + 1) ** 2 * float(n) ** 2 * width < 2**62:
            return pa.array(((n * x - rest) ** 2).sum(axis=1)).cast(pa.decimal128(38, 0))
        big = (n * x.astype(object) - rest.astype(object)) ** 2
        return pa.array(map(str, big.sum(axis=1))).cast(pa.decimal128(38, 0))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            x = _matrix(batch.column(1), width)
            row = pa.array(np.repeat(np.arange(len(x)), k))
            each = lambda v: pa.array(np.tile(v, len(x)))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).take(row),
                    each(np.arange(1, k + 1, dtype=np.int32)),
                    pa.array(np.full(len(row), n)),
                    deviations(x).take(row),
                    pa.array((centred(x) @ scaled).ravel()),
                    each(values / variance),
                    pa.array(np.full(len(row), error)),
                ],
                ["id", "component", "n", "deviation", "whitened", "explained", "identity_error"],
            )

    return vectors.mapInArrow(run, SCHEMA)


def embedding_whitening(spark: SparkSession, root: str) -> DataFrame:
    """All ``embeddings``, in steps of 1/1024, whitened along their eight leading components."""
    rows = spark.read.parquet(f"{root}/embeddings.parquet").select(F.col("vec_id").alias("id"), "embedding")
    shifted = integer_vectors(rows, 1024).select("id", F.transform("v", lambda x: x + 100_000).alias("v"))
    return whitened(shifted).withColumnRenamed("id", "vec_id").withColumn("deviation", F.col("deviation").cast("long"))
