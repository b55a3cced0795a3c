"""Token sequences of fixed length, packed best-fit decreasing.

Documents longer than a sequence are cut into whole sequences and a rest, so nothing is lost. The
pieces of a few million tokens at a time are placed from the longest to the shortest, each into the
open sequence where it leaves the least room, which a segment tree over free room finds in a few
steps. Every task packs what it reads; nothing is shuffled, and only its last sequences are less full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm.bpe import _packed, tokenizer, vocabulary

LENGTH = 2048
POOL_TOKENS = 4_000_000
COLUMNS = "pack_id BIGINT, ids BINARY, ends ARRAY<INT>, resets ARRAY<INT>, doc_ids ARRAY<BIGINT>, doc_starts ARRAY<BIGINT>"


class Room:
    """Open bins by free room, in a segment tree that knows which ranges of room have any."""

    def __init__(self, most: int):
        self.base = 1 << most.bit_length()
        self.count = [0] * (2 * self.base)
        self.bins: list[list[int]] = [[] for _ in range(most + 1)]

    def add(self, room: int, which: int) -> None:
        self.bins[room].append(which)
        at = self.base + room
        while at:
            self.count[at] += 1
            at >>= 1

    def take(self, size: int) -> tuple[int, int] | None:
        """Remove a bin with the least room of at least ``size``; returns the room and the bin."""
        at = self.base + size
        if not self.count[at]:
            while at > 1 and (at & 1 or not self.count[at + 1]):
                at >>= 1
            if at <= 1:
                return None
            at += 1
            while at < self.base:
                at = 2 * at if self.count[2 * at] else 2 * at + 1
        room = at - self.base
        while at:
            self.count[at] -= 1
            at >>= 1
        return room, self.bins[room].pop()


def best_fit_decreasing(sizes: np.ndarray, length: int) -> list[list[int]]:
    """The pieces in each bin of ``length``, for pieces of 1 to ``length``."""
    room, bins = Room(length), []
    for i in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[i])
        left, which = room.take(size) or (length, len(bins))
        if which == len(bins):
            bins.append([])
        bins[which].append(i)
        if left > size:
            room.add(left - size, which)
    return bins


def pack(docs: DataFrame, vocabulary, length: int = LENGTH, pad: int = 0) -> DataFrame:
    """Rows of ``COLUMNS``, each a sequence of ``length`` tokens from ``docs(id, text)``. ``ids`` holds them
    as little-endian unsigned 32-bit integers, filled up with ``pad``; the rows' ``ids`` joined are a
    matrix of ids. ``ends`` are the cumulative lengths of the segments, from 0 on; ``resets`` the places
    where positions start from 0 again. Segment ``i`` is the part of document ``doc_ids[i]`` from its
    token ``doc_starts[i]`` on. Null and empty texts have no tokens and so no segment."""

    def packed(pieces: list[tuple], first: int) -> pa.RecordBatch:
        bins = best_fit_decreasing(np.array([len(p[2]) for p in pieces]), length)
        rows = []
        for i, members in enumerate(bins):
            parts = [pieces[m] for m in members]
            ends = np.cumsum([0, *(len(p[2]) for p in parts)]).tolist()
            fill = np.full(length - ends[-1], pad, np.uint32)
            ids = np.concatenate([*(p[2] for p in parts), fill]).astype("<u4").tobytes()
            rows.append((first + i, ids, ends, ends[:-1], [p[0] for p in parts], [p[1] for p in parts]))
        kinds = pa.int64(), pa.binary(), pa.list_(pa.int32()), pa.list_(pa.int32()), pa.list_(pa.int64()), pa.list_(pa.int64())
        names = [c.split()[0] for c in COLUMNS.split(", ")]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), kinds, strict=True)], names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split = tokenizer(vocabulary.value, _packed)
        pieces, size, made = [], 0, TaskContext.get().partitionId() << 40
        for batch in batches:
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                ids = np.frombuffer(b"".join(split(text.as_py() or "")), np.uint32)
                pieces += [(doc, at, ids[at : at + length]) for at in range(0, len(ids), length)]
                size += len(ids)
                if size >= POOL_TOKENS:
                    out = packed(pieces, made)
                    yield out
                    pieces, size, made = [], 0, made + len(out)
        if pieces:
            yield packed(pieces, made)

    return docs.select("id", "text").mapInArrow(run, COLUMNS)


def document_packs(spark: SparkSession, root: str) -> DataFrame:
    """All ``documents`` as packed sequences of 2048 tokens."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select(F.col("doc_id").alias("id"), "text")
    return pack(docs, vocabulary(spark))
