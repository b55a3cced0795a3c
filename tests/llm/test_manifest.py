"""The Merkle manifest against a direct construction in Python."""

import hashlib
import random
import zlib

import pytest

from rivulet.llm.manifest import document_manifest, folded, manifest, siblings
from tests.conftest import data_root


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def tree(leaves):
    """The top of the tree over ``leaves`` and, for each leaf, its siblings upwards."""
    proofs, under, nodes = [[] for _ in leaves], [[i] for i in range(len(leaves))], leaves
    while len(nodes) > 1:
        runs = range(0, len(nodes), 16)
        for start in runs:
            for at in range(start, min(start + 16, len(nodes))):
                others = [h for k, h in enumerate(nodes[start : start + 16], start) if k != at]
                for leaf in under[at]:
                    proofs[leaf] += others
        under = [sum(under[s : s + 16], []) for s in runs]
        nodes = [sha("".join(nodes[s : s + 16])) for s in runs]
    return nodes[0], proofs


def expected(rows):
    """Per row of (group, key, text): leaf, subroot, root, siblings."""
    groups = {}
    for r in sorted(rows, key=lambda r: (r[0] is not None, (r[0] or "").encode(), r[1] is not None, r[1] or 0, sha(r[2]))):
        groups.setdefault(r[0], []).append(r)
    tops = {g: tree([sha(r[2]) for r in of]) for g, of in groups.items()}
    root, above = tree([top for top, _ in tops.values()])
    return sorted(
        (repr((g, r[1])), sha(r[2]), top, root, "".join(proof + up))
        for (g, (top, proofs)), up in zip(tops.items(), above, strict=True)
        for r, proof in zip(groups[g], proofs, strict=True)
    )


@pytest.mark.parametrize("sizes", [[1], [5], [1, 16, 17, 300], [4097, 2], [1] * 40, []])
def test_manifest_equals_a_direct_construction(spark, sizes):
    draw = random.Random(4)
    names = [None, "", *(f"g{i}" for i in range(40)), "é"]
    rows = [(names[i], k, f"text {draw.random()}") for i, size in enumerate(sizes) for k in draw.sample(range(-9, 10_000), size)]
    if len(sizes) == 4:
        rows += [("g0", None, "no key"), ("g0", None, "no key either"), ("g0", 3, "again"), ("g0", 3, "again")]
    draw.shuffle(rows)
    df = spark.createDataFrame([(g, k, sha(t), (g, k)) for g, k, t in rows], "group STRING, key BIGINT, leaf STRING, row STRUCT<g: STRING, k: BIGINT>")
    got = manifest(df)
    got = got.select("row", "leaf", "subroot", "root", siblings(got.path).alias("others"), folded(got.leaf, got.path).alias("again")).collect()
    assert all(r.again == r.root for r in got)
    assert sorted((repr((r.row.g, r.row.k)), r.leaf, r.subroot, r.root, "".join(r.others)) for r in got) == (expected(rows) if rows else [])


def test_documents_that_were_altered_do_not_verify(spark):
    root = f"{data_root()}/sf0.001"
    docs = {r.doc_id: r for r in spark.read.parquet(f"{root}/documents.parquet").collect()}
    entry = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    leaf = lambda r: "".join(map(entry, [r.doc_id, r.source, r.lang, r.n_chars, r.text]))
    want = {repr((r.source, r.doc_id)): x for r, x in zip(sorted(docs.values(), key=lambda r: repr((r.source, r.doc_id))), expected([(r.source, r.doc_id, leaf(r)) for r in docs.values()]), strict=True)}
    got = document_manifest(spark, root).collect()
    assert len(got) == len(docs)
    for r in got:
        d = docs[r.doc_id]
        _, own, subroot, top, proof = want[repr((d.source, d.doc_id))]
        assert (r.leaf, r.subroot, r.root, r.proof_sha256) == (own, subroot, top, sha(proof))
        altered = zlib.crc32(str(r.doc_id).encode()) % 5 == 0 and any("A" <= c <= "Z" for c in d.text or "")
        assert r.verified == (not altered) == (r.folded_root == r.root)
    assert not all(r.verified for r in got)
