"""Near-duplicate texts and vectors, and exact top-k search, against brute force."""

import itertools
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from rivulet.llm import embeddings, rare_join, topk
from rivulet.llm.components import connected_components
from rivulet.llm.embeddings import near_duplicate_vectors
from rivulet.llm.minhash import near_duplicates
from rivulet.llm.topk import exact_top_k, integer_vectors


def groups(ids, links):
    """Smallest id reachable from each id."""
    label = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(label[a], label[b])
            if label[a] != low or label[b] != low:
                label[a] = label[b] = low
                changed = True
    return label


@pytest.mark.parametrize("shape", ["chain", "star", "cliques"])
def test_components(spark, shape):
    draw = random.Random(3)
    ids = draw.sample(range(10_000), 300)
    edges = {
        "chain": list(zip(sorted(ids), sorted(ids)[1:], strict=False)),
        "star": [(ids[0], i) for i in ids] + [(None, 3)],
        "cliques": [p for k in range(0, 300, 6) for p in itertools.combinations(ids[k : k + 6], 2)],
    }[shape]
    got = {r.id: r.component_id for r in connected_components(spark.createDataFrame(edges, "a BIGINT, b BIGINT")).collect()}
    assert got == groups(ids, [e for e in edges if None not in e])


def test_components_of_no_edges(spark):
    assert connected_components(spark.createDataFrame([], "a BIGINT, b BIGINT")).collect() == []


def shingle_set(text, width):
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "").replace("\t", " ").replace("\n", " ").split(" ")
    words = [w for w in words if w]
    return {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


def brute_force(texts, width):
    sets = {i: shingle_set(t, width) for i, t in texts}
    ids = sorted(sets)
    links = [(a, b) for a, b in itertools.combinations(ids, 2) if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) and sets[b]]
    label = groups(ids, links)
    return {i: (len(sets[i]), label[i], label[i] == i) for i in ids}


@pytest.mark.parametrize("width", [4, 5])
def test_near_duplicate_texts(spark, width):
    """Copies, near copies of one text at many distances, unrelated and odd texts."""
    draw = random.Random(width)
    vocabulary = [f"w{i}" for i in range(500)]
    texts = []
    for _ in range(40):
        base = draw.choices(vocabulary, k=draw.choice([6, 30, 120, 400]))
        for _ in range(draw.choice([1, 2, 8])):
            copy = list(base)
            for _ in range(draw.randint(0, max(1, len(base) // 40))):
                copy[draw.randrange(len(copy))] = draw.choice(vocabulary)
            texts.append(draw.choice([" ", "  ", "\n", " \t"]).join(copy))
    texts += [None, "", " \n ", "one", "ONE", "one two three", "One Two Three ", "É é", "é é", "x " * 70_000, "word" * 50_000]
    rows = list(enumerate(texts, 5))
    out = near_duplicates(spark.createDataFrame(rows, "id BIGINT, text STRING").withColumnRenamed("x", "y"), width)
    got = {r.id: (r.n_shingles, r.component_id, r.kept) for r in out.collect()}
    assert got == brute_force(rows, width)


def test_large_group_of_near_copies_is_one(spark):
    draw = random.Random(1)
    base = [f"w{i}" for i in range(200)]
    rows = []
    for i in range(1500):
        copy = list(base)
        for _ in range(3):
            copy[draw.randrange(200)] = f"x{draw.randrange(10_000)}"
        rows.append((i, " ".join(copy if i % 3 else base)))
    out = near_duplicates(spark.createDataFrame(rows, "id BIGINT, text STRING"))
    assert {r.component_id for r in out.collect()} == {0}


def test_links_among_many_texts_of_one_template(spark):
    """Texts alike at 0.75 crowd out the few pairs that are alike at 0.82; each pair is still found."""
    template = " ".join(f"t{i}" for i in range(300))
    tail = lambda i, frm: " ".join(f"u{i}x{k}" for k in range(frm, 50))
    shared = lambda i: " ".join(f"u{i}x{k}" for k in range(20))
    rows = [(i, f"{template} {shared(i % 3900)} {tail(i, 20)}") for i in range(4000)]
    out = near_duplicates(spark.createDataFrame(rows, "id BIGINT, text STRING"))
    assert {r.id: r.component_id for r in out.collect()} == {i: i % 3900 for i in range(4000)}


@pytest.mark.parametrize("task_rows", [5_000, 3])
def test_similar_sets_by_rare_elements(spark, monkeypatch, task_rows):
    """Against all pairs: families of sets that share frequent elements, with groups known beforehand."""
    monkeypatch.setattr(rare_join, "TASK_ROWS", task_rows)
    draw = random.Random(task_rows)
    common = [draw.sample(range(60), 30) for _ in range(4)]
    sets = {i: {*draw.sample(draw.choice(common), draw.randint(20, 30)), *draw.sample(range(100, 400), draw.randint(0, 6))} for i in range(150)}
    group = {i: draw.choice([i, 0, 1]) for i in sets}
    alike = {(a, b) for a, b in itertools.combinations(sets, 2) if group[a] != group[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])}
    table = spark.createDataFrame([(i, list(s)) for i, s in sets.items()], "id BIGINT, elements ARRAY<BIGINT>")
    groups = spark.createDataFrame([(i, group[i], (len(s),)) for i, s in sets.items()], "id BIGINT, group BIGINT, m STRUCT<n_shingles: BIGINT>")
    got = {(r.a, r.b) for r in rare_join.similar_candidates(table, groups, 80, lambda a, b: F.lit(True)).collect()}
    assert alike and alike <= got
    assert all(group[a] != group[b] for a, b in got)


def test_no_texts(spark):
    assert near_duplicates(spark.createDataFrame([], "id BIGINT, text STRING")).collect() == []


def test_near_duplicate_vectors(spark):
    draw = np.random.default_rng(5)
    base = draw.normal(size=(1200, 16))
    near = base[:300] + draw.normal(size=(300, 16)) * draw.choice([0.02, 0.1, 0.2], (300, 1))
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(np.concatenate([base, near, base[:40], base[:20] * 3]))]
    odd = [None, [], [0.0] * 16, [math.nan] + [1.0] * 15, [None] + [1.0] * 15, [math.inf] * 16]
    rows += [(len(rows) + i, v) for i, v in enumerate(odd)]
    got = {r.id: r for r in near_duplicate_vectors(spark.createDataFrame(rows, "id BIGINT, embedding ARRAY<FLOAT>")).collect()}
    ok = np.array([np.float32(v) for _, v in rows[: -len(odd)]], np.float64)
    ok /= np.linalg.norm(ok, axis=1, keepdims=True)
    close = ok @ ok.T >= 0.95
    np.fill_diagonal(close, False)
    links = close.sum(axis=1)
    found = np.array([got[i].n_links for i in range(len(ok))])
    assert (found <= links).all() and found.sum() >= 0.97 * links.sum()
    label = groups(range(len(ok)), np.argwhere(close).tolist())
    assert sum(got[i].component_id == label[i] for i in label) >= 0.97 * len(label)
    for i, _ in rows[-len(odd) :]:
        assert (got[i].n_links, got[i].component_id, got[i].kept) == (0, i, True)


def test_vectors_that_hardly_differ_are_compared_in_blocks(spark):
    draw = np.random.default_rng(6)
    v = 1 + draw.normal(size=(2000, 4)) * 1e-4
    rows = [(i, x.tolist()) for i, x in enumerate(v)]
    got = near_duplicate_vectors(spark.createDataFrame(rows, "id BIGINT, embedding ARRAY<DOUBLE>")).collect()
    assert {(r.n_links, r.component_id) for r in got} == {(1999, 0)}


@pytest.mark.parametrize("k", [1, 5, 3000])
def test_top_k(spark, k):
    """Many ties, odd vectors, and fewer rows than asked for."""
    draw = np.random.default_rng(k)
    v = draw.integers(-2, 3, (900, 4)) / 256 * draw.choice([1, 1, 40], (900, 1))
    rows = [(i, x.tolist()) for i, x in enumerate(v)] + [(901, None), (902, [math.nan] * 4), (903, [None, 1.0, 1.0, 1.0])]
    ints = integer_vectors(spark.createDataFrame(rows, "id BIGINT, embedding ARRAY<DOUBLE>"))
    got = {(r.query_id, r.rank): (r.id, r.score) for r in exact_top_k(ints, ints.where("id % 90 = 0"), k).collect()}
    whole = np.floor(v * 256).astype(int)
    want = {}
    for q in range(0, 900, 90):
        scores = whole @ whole[q]
        best = sorted((i for i in range(900) if i != q), key=lambda i: (-scores[i], i))[:k]
        want |= {(q, r): (i, scores[i]) for r, i in enumerate(best, 1)}
    assert got == want


@pytest.mark.parametrize("size", [1, 3_000, 10**8])
def test_top_k_in_many_blocks(spark, monkeypatch, size):
    """Every kind of number, with copies that fill several blocks."""
    for name, value in {"BLOCK_ROWS": 200, "BLOCK_SCORES": 2_000, "SPREAD": 9, "FIRST_PART": 3, "AT_ONCE": (16, 32)}.items():
        monkeypatch.setattr(topk, name, value)
    v = np.random.default_rng(1).integers(-9, 10, (1500, 3)) * size
    v[::2] = v[0]
    rows = spark.createDataFrame([(i, x.tolist()) for i, x in enumerate(v)], "id BIGINT, v ARRAY<BIGINT>")
    got = {(r.query_id, r.rank): (r.id, r.score) for r in exact_top_k(rows, rows.where("id % 5 = 0"), 4).collect()}
    want = {}
    for q in range(0, 1500, 5):
        scores = v @ v[q]
        best = [i for i in np.lexsort((np.arange(1500), -scores)) if i != q][:4]
        want |= {(q, r): (i, scores[i]) for r, i in enumerate(best, 1)}
    assert got == want


def test_top_k_of_nothing(spark):
    none = spark.createDataFrame([], "id BIGINT, v ARRAY<BIGINT>")
    assert exact_top_k(none, none, 5).collect() == []


def test_deep_trees_keep_the_links_of_a_crowd():
    # A third of the made-up vectors lie close together; the trees are as deep as for a million or more.
    draw, width, n = np.random.default_rng(2), 64, 12_000
    vectors = draw.normal(size=(n, width))
    vectors[: n // 3] = 1 / 8 + draw.normal(size=(n // 3, width)) * 0.22 / 8
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    for total, depth in (1_000_000, 12), (100_000_000, 18):
        trees = [embeddings.Tree(vectors, depth, seed, total) for seed in range(embeddings.TREES)]
        row, leaf = embeddings.forest_leaves(trees, vectors)
        assert np.bincount(row[row < n // 3]).mean() < 20
        leaves = [set(x) for x in np.split(leaf, np.searchsorted(row, np.arange(1, n)))]
        a, b = draw.integers(0, n // 3, (2, 20_000))
        linked = np.flatnonzero((a != b) & ((vectors[a] * vectors[b]).sum(axis=1) >= 0.95))[:5_000]
        assert np.mean([not leaves[i].isdisjoint(leaves[j]) for i, j in zip(a[linked], b[linked])]) > 0.97


def test_no_link_of_a_crowd_is_lost():
    """Of made-up vectors a third lie close together, with some partners farther out; trees are as deep as for 100 million."""
    draw, width, n = np.random.default_rng(8), 64, 9_000
    vectors = draw.normal(size=(n, width))
    vectors[::3] = 1 / 8 + draw.normal(size=(n // 3, width)) * 0.22 / 8
    vectors[1:600:3] = vectors[:600:3] + draw.normal(size=(200, width)) * 0.28 / 8
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    crowds = embeddings.Crowds(vectors, 100_000_000, 0.95)
    core = crowds.balls(vectors)[2]
    assert core[::3].mean() > 0.99 and not core[2::3].any()
    trees = [embeddings.Tree(vectors[~core], 18, seed, 70_000_000) for seed in range(embeddings.TREES)]
    row, leaf = embeddings.forest_leaves(trees, vectors, crowds)
    leaves = [set(x) for x in np.split(leaf, np.searchsorted(row, np.arange(1, n)))]
    a, b = np.nonzero(np.triu(vectors @ vectors.T >= 0.95, 1) & (core[:, None] | core))
    assert len(a) > 100_000 and (b % 3 == 1).any()
    assert not any(leaves[i].isdisjoint(leaves[j]) for i, j in zip(a, b))
