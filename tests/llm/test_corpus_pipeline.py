"""Stages of the corpus pipeline on invented documents without ids or with repeated ones."""

import random

import corpus_pipeline

SCHEMA = "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"


def documents(spark, rows):
    return spark.createDataFrame([(i, t, "en", "web", len(t)) for i, t in rows], SCHEMA)


def prose(draw, n=40):
    return ["".join(draw.choices(["ta", "re", "mo", "li", "su", "ne"], k=3)) for _ in range(n)]


def test_toxic_documents_without_an_id_or_with_a_repeated_one(spark, scratch):
    draw = random.Random(1)
    toxic = lambda: " ".join([*prose(draw), *["grumblewort"] * 4])
    clean = lambda: " ".join(prose(draw))
    rows = [(i, clean() if i % 3 else toxic()) for i in range(300)]
    spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(300)], "doc_id BIGINT, toxic INT").write.parquet(f"{scratch}/labels.parquet")
    odd = [(None, toxic()), (None, clean()), (1000, toxic()), (1000, clean())]
    left = corpus_pipeline.drop_toxic(spark, documents(spark, rows + odd), scratch).collect()
    assert sorted(r.text for r in left) == sorted(t for _, t in rows + odd if "grumblewort" not in t)


def test_near_duplicates_without_an_id_or_with_a_repeated_one(spark, scratch):
    draw = random.Random(2)
    a, b, c, d = (" ".join(prose(draw, 100)) for _ in range(4))
    rows = [(None, a), (None, a + " end"), (7, b), (7, b), (7, b + " end"), (None, c), (9, c), (4, c + " end"), (7, d)]
    left = corpus_pipeline.drop_near_duplicates(spark, documents(spark, rows), scratch).collect()
    assert sorted((r.doc_id or 0, r.text[:50]) for r in left) == sorted([(0, a[:50]), (7, b[:50]), (4, c[:50]), (7, d[:50])])


def test_secrets_are_replaced(spark):
    # The credentials are made up for this test.
    text = "Écrit: password = 'hunter2hunter2' end"
    rows = [(1, text), (None, None), (3, "nothing here"), (3, "")]
    docs = spark.createDataFrame([(i, t, "en", "web", None if t is None else len(t)) for i, t in rows], SCHEMA)
    left = {(r.doc_id, r.text, r.n_chars) for r in corpus_pipeline.redact_secrets(spark, docs, "").collect()}
    clean = "Écrit: [SECRET]' end"
    assert left == {(1, clean, len(clean)), (None, None, None), (3, "nothing here", 12), (3, "", 0)}


def test_sources_are_mixed_without_ids_or_with_repeated_ones(spark):
    draw = random.Random(3)
    texts = {(source, i): " ".join(prose(draw, draw.randrange(5, 60))) for source in ("a", "b", None) for i in range(300)}
    rows = [(None if i % 3 == 0 else i % 50, t, "en", source, len(t)) for (source, i), t in texts.items()]
    taken = corpus_pipeline.mix_sources(spark, spark.createDataFrame(rows, SCHEMA), "").collect()
    times = {r: 0 for r in rows}
    for r in taken:
        times[tuple(r)] += 1
    assert max(times.values()) <= 2
    size = {s: sum(len(r[1].split()) for r in rows if r[3] == s) for s in ("a", "b", None)}
    total = 1.5 * sum(size.values())
    for source, share in ("a", 3), ("b", 1), (None, 2):
        target = min(total * share / 6, 2 * size[source])
        assert sum(len(r.text.split()) for r in taken if r.source == source) > 0.9 * target


def test_whole_pipeline_and_no_documents(spark, scratch):
    draw = random.Random(4)
    kept = [(i, " ".join(prose(draw))) for i in range(60)]
    documents(spark, [*kept, (60, kept[0][1])]).write.parquet(f"{scratch}/full/documents.parquet")
    documents(spark, []).write.parquet(f"{scratch}/none/documents.parquet")
    for folder in "full", "none":
        spark.createDataFrame([(i, 0) for i in range(60)], "doc_id BIGINT, toxic INT").write.parquet(f"{scratch}/{folder}/labels.parquet")
    tokens = corpus_pipeline.run(spark, f"{scratch}/full").collect()
    assert {r.doc_id for r in tokens} <= set(range(60)) and all(len(r.ids) for r in tokens) and len(tokens) >= 60
    assert corpus_pipeline.run(spark, f"{scratch}/none").collect() == []
