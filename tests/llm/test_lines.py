"""Repeated lines against a count in plain Python."""

import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from rivulet.llm import lines
from rivulet.llm.lines import keep_bitmaps, without_repeated_lines

ASCII = {c: c + 32 for c in range(65, 91)}


def expected(docs, least, keep_first):
    key = lambda line: line.strip(" \t\n\v\f\r").translate(ASCII)
    where = defaultdict(set)
    for i, text in docs:
        for at, line in enumerate((text or "").split("\n")):
            where[key(line)].add((i, text, at))
    gone = {k for k, v in where.items() if k and len({d[:2] for d in v}) >= least}
    first = {k: min(((i, at) for i, _, at in where[k]), default=None) for k in gone} if keep_first else {}
    out = []
    for i, text in docs:
        every = (text or "").split("\n")
        kept = [line for at, line in enumerate(every) if key(line) not in gone or first.get(key(line)) == (i, at)]
        out.append((i, len(every), len(every) - len(kept), "\n".join(kept)))
    return sorted(out, key=repr)


@pytest.mark.parametrize("keep_first", [False, True])
def test_repeated_lines_equal_a_plain_count(spark, keep_first):
    draw = random.Random(6)
    common = [f"Line {k}" for k in range(12)]
    docs = [(i, "\n".join(draw.choices([*common[: 1 + i % 12], f"own {i}", "", " \t", "Share this"], k=draw.randrange(1, 12)))) for i in range(200)]
    docs += [(900, None), (901, ""), (902, "\n"), (903, "  SHARE this\r\nÉtude"), (904, "long\n" * 5000 + "share this"), (905, "share this"), (906, " Share this")]
    df = spark.createDataFrame([(*d, "other") for d in docs], "id BIGINT, text STRING, version STRING")
    got = sorted(map(tuple, without_repeated_lines(df, 10, keep_first).collect()), key=repr)
    assert got == expected(docs, 10, keep_first)


def test_documents_without_an_id_or_with_a_repeated_one(spark):
    docs = [(None, f"footer\nrow {i}") for i in range(6)] + [(1, f"footer\nrow {i}") for i in range(4)] + [(1, "footer\nrow 0")] * 3
    docs += [(None, "twice\nfooter")] * 2 + [(i, "nine times") for i in range(9)] + [(3, "nine times")]
    df = spark.createDataFrame(docs, "id BIGINT, text STRING")
    got = sorted(map(tuple, without_repeated_lines(df).collect()), key=repr)
    assert got == expected(docs, 10, False)
    assert ("footer" not in "".join(r[3] for r in got)) and sum(r[3] == "nine times" for r in got) == 10


def test_no_documents(spark):
    assert without_repeated_lines(spark.createDataFrame([], "id BIGINT, text STRING")).collect() == []


def test_bitmaps_have_a_bit_per_line(spark):
    df = spark.createDataFrame([(i, f"a\n{i}\na") for i in range(10)], "id BIGINT, text STRING")
    for r in keep_bitmaps(df).collect():
        assert r.n_dropped == 2 and list(np.unpackbits(np.frombuffer(zlib.decompress(r.keep), np.uint8))[:3]) == [0, 1, 0]


@pytest.mark.parametrize("size", [1, 2, 3, 7, 1000])
def test_runs_of_equal_lines_across_batches(size):
    draw = random.Random(size)
    rows = sorted((draw.choice([3, 3, 3, 4, 5, 6, 7, 8, 9]), 0, draw.choice([1, 2, 3, 4]), 0, at, 99) for at in range(60))
    table = pa.table(list(map(pa.array, zip(*rows, strict=True))), names=["h1", "h2", "id", "version", "pos", "lines"])
    got = [tuple(r.values()) for b in lines._settled(iter(table.to_batches(size)), 3) for r in b.to_pylist()]
    count = {h: len({r[2] for r in rows if r[0] == h}) for h in {r[0] for r in rows}}
    edges = {rows[0][0], rows[-1][0]}
    assert got == [(*r, r[0] in edges) for r in rows if r[0] in edges or count[r[0]] >= 3]
