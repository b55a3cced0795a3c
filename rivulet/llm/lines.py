"""Lines that many documents repeat, such as menus and licences, found and taken out.

Only hashes of lines travel. They are dealt out by ranges of (hash, document, position) and sorted, so
that each task reads a stretch of this order, in which equal lines stand together and the first
occurrence comes first. A line that fills many tasks is no trouble: a task settles the lines whose
rows it has all of, and leaves the two at its edges open; those are settled together, at most two per
task. What comes back is a compressed bitmap per document that says which lines to keep.
"""

from __future__ import annotations

import itertools
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rivulet.llm.storage import stored

BLANK = " \t\n\v\f\r"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
LINE = ["h1", "h2"]  # two hashes of 64 bits tell lines apart
DOC = ["id", "version"]


def line_keys(text: Column) -> Column:
    """The lines of ``text`` as they are compared: without white space at the ends, A-Z lowered. Null
    is one empty line."""
    lines = F.split(F.coalesce(text, F.lit("")), "\n", -1)
    return F.transform(lines, lambda line: F.translate(F.btrim(line, F.lit(BLANK)), CAPITALS, CAPITALS.lower()))


def version(text: Column) -> Column:
    """Tells apart documents that share an id."""
    return F.xxhash64(F.coalesce(text, F.lit("")))


class _Run:
    """A stretch of equal lines that goes on in the next batch: how many documents it has so far, and
    its rows until it is known that all of them go."""

    def __init__(self, edge: bool):
        self.edge, self.docs, self.last, self.rows = edge, 0, None, []


def _settled(batches: Iterator[pa.RecordBatch], least: int) -> Iterator[pa.RecordBatch]:
    """The rows of lines found in ``least`` documents or more, and, marked ``open``, all rows of the
    first and the last line, of which other tasks may have more."""
    run, key, first = None, None, True

    def out(rows: list[pa.RecordBatch], is_open: bool) -> Iterator[pa.RecordBatch]:
        for r in rows:
            if len(r):
                yield pa.RecordBatch.from_arrays([*r.columns, pa.array(np.full(len(r), is_open))], [*r.schema.names, "open"])

    for batch in batches:
        if not len(batch):
            continue
        h1, h2, ids, versions = (batch.column(c).fill_null(0).to_numpy() for c in range(4))
        nulls = batch.column(2).is_null().to_numpy(zero_copy_only=False)
        line = np.ones(len(batch), bool)
        line[1:] = (h1[1:] != h1[:-1]) | (h2[1:] != h2[:-1])
        doc = line.copy()
        doc[1:] |= (ids[1:] != ids[:-1]) | (versions[1:] != versions[:-1]) | (nulls[1:] != nulls[:-1])
        starts = np.flatnonzero(line)
        ends = np.append(starts[1:], len(batch))
        docs = np.add.reduceat(doc, starts)
        at = lambda i: (ids[i], versions[i], nulls[i])
        # The first run may continue the last one of the batch before.
        if run and key == (h1[0], h2[0]):
            same = run.last == at(0)
        else:
            if run:
                yield from out(run.rows, run.edge) if run.edge or run.docs >= least else ()
            run, same = _Run(edge=first), False
        first = False
        run.docs += int(docs[0]) - same
        run.rows.append(batch.slice(0, ends[0]))
        if len(starts) > 1:
            if run.edge or run.docs >= least:
                yield from out(run.rows, run.edge)
            whole = np.repeat(docs[1:-1] >= least, ends[1:-1] - starts[1:-1])
            middle = batch.slice(ends[0], starts[-1] - ends[0])
            yield from out([middle.filter(pa.array(whole))], False)
            run = _Run(edge=False)
            run.docs, run.rows = int(docs[-1]), [batch.slice(starts[-1])]
        run.last, key = at(-1), (h1[-1], h2[-1])
        if run.edge:  # open whatever follows, so nothing needs to wait
            yield from out(run.rows, True)
            run.rows = []
    if run:
        yield from out(run.rows, True)


def _bitmap(lines: int, dropped: np.ndarray) -> bytes:
    keep = np.ones(lines, bool)
    keep[dropped] = False
    return zlib.compress(np.packbits(keep).tobytes())


def keep_bitmaps(docs: DataFrame, least: int = 10, keep_first: bool = False) -> DataFrame:
    """``(id, version, n_dropped, keep)`` for each document of ``docs(id, text)`` that loses lines:
    those found in at least ``least`` documents, empty ones never. With ``keep_first``, the occurrence
    with the smallest id and position stays.

    ``keep`` has one bit per line, 1 to keep it, compressed with zlib. ``version`` is a hash of the
    text; rows that repeat both id and text count as one document. Null ids are allowed."""
    lines = docs.select("id", version(F.col("text")).alias("version"), F.posexplode(line_keys(F.col("text"))).alias("pos", "line"), F.size(F.split("text", "\n", -1)).alias("lines"))
    rows = lines.where("line != ''").select(F.xxhash64("line").alias("h1"), F.xxhash64(F.lit(1), "line").alias("h2"), *DOC, "pos", "lines")
    rows = stored(rows, "line-hashes")  # ranges are drawn from one pass over the rows and dealt in another
    order = [*LINE, *DOC, "pos"]
    schema = "h1 BIGINT, h2 BIGINT, id BIGINT, version BIGINT, pos INT, lines INT"
    by_line = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    found = stored(by_line.mapInArrow(lambda b: _settled(b, least), f"{schema}, open BOOLEAN"), "repeated-lines")
    # At most two lines per task are open, so this table is small however large the input is.
    each = found.where("open").groupBy(*LINE, *DOC).agg(F.lit(1).alias("one"))
    edges = F.broadcast(each.groupBy(*LINE).count().where(F.col("count") >= least).select(*LINE))
    dropped = found.where("not open").unionByName(found.where("open").join(edges, LINE, "left_semi"))
    if keep_first:
        first = dropped.groupBy(*LINE).agg(F.min(F.struct(*DOC, "pos")).alias("first"))
        dropped = dropped.join(first, LINE).where(F.struct(*DOC, "pos") != F.col("first"))
    per_doc = dropped.groupBy(*DOC).agg(F.any_value("lines").alias("lines"), F.collect_set("pos").alias("dropped"))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            gone = [batch.column(3)[i].values.to_numpy() for i in range(len(batch))]
            keep = [_bitmap(n, d) for n, d in zip(batch.column(2).to_pylist(), gone, strict=True)]
            sizes = pa.array([len(d) for d in gone], pa.int64())
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], sizes, pa.array(keep, pa.binary())], [*DOC, "n_dropped", "keep"])

    return per_doc.mapInArrow(pack, "id BIGINT, version BIGINT, n_dropped BIGINT, keep BINARY")


@F.pandas_udf(T.StringType())
def kept_lines(text: pd.Series, keep: pd.Series) -> pd.Series:
    """The lines of each text that its bitmap keeps, joined again; null without a bitmap."""

    def one(t: str | None, bits: bytes | None) -> str | None:
        if bits is None:
            return None
        kept = np.unpackbits(np.frombuffer(zlib.decompress(bits), np.uint8))
        return "\n".join(itertools.compress((t or "").split("\n"), kept))

    return pd.Series([one(t, b) for t, b in zip(text, keep, strict=True)], dtype=object)


def without_repeated_lines(docs: DataFrame, least: int = 10, keep_first: bool = False) -> DataFrame:
    """``(id, n_lines, n_dropped, text)`` for every row of ``docs(id, text)``, with the lines taken out
    that ``keep_bitmaps`` marks. A null or empty text is one empty line and stays; a text that loses
    all lines is empty. An empty table gives no rows; other columns are ignored."""
    docs = docs.select("id", "text")
    marks = stored(keep_bitmaps(docs, least, keep_first), "keep-bitmaps").toDF("of", "at", "n_dropped", "keep")
    rows = docs.withColumn("version", version(F.col("text")))
    marked = rows.join(marks, F.col("id").eqNullSafe(F.col("of")) & (F.col("version") == F.col("at")), "left")
    # Only texts that lose lines go through Python.
    cut = kept_lines(F.when(F.col("keep").isNotNull(), F.col("text")), "keep")
    text = F.coalesce(F.col("text"), F.lit(""))
    return marked.select(
        "id",
        F.size(F.split(text, "\n", -1)).cast("long").alias("n_lines"),
        F.coalesce("n_dropped", F.lit(0)).cast("long").alias("n_dropped"),
        F.when(F.col("keep").isNull(), text).otherwise(cut).alias("text"),
    )


def document_lines(spark: SparkSession, root: str) -> DataFrame:
    """All ``documents`` without the lines that ten or more of them share, as counts and a digest."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select(F.col("doc_id").alias("id"), "text")
    out = without_repeated_lines(docs)
    return out.select(F.col("id").alias("doc_id"), "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
