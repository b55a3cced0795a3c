"""Operators on hand-made inputs: the request adder, the WARN filter, batches and their ledger,
the running-number operator and the load balancer, each against a brute-force version."""

import random
from collections import Counter

from pyspark.sql import functions as F

from rivulet.operators import batches, records, sequence
from rivulet.operators.sequence import chunk_of, running
from rivulet.plans.wordlog import commit_new_batches
from rivulet.sinks import ledger


def test_warn_filter_cases(spark):
    values = [b"WARN disk low", b"WARNING retry", b"INFO flag=NOWARN", b"WARN \xff", b"warn lower case",
              b"ERROR failed", b"", None, b"Warn mixed"]
    df = spark.createDataFrame(
        [("mylog", 0, i, bytearray(v) if v is not None else None) for i, v in enumerate(values)],
        "topic string, partition int, offset bigint, value binary",
    )
    kept = records.filter_contains(records.decode_lines(df), "line", "WARN")
    assert sorted(r.offset for r in kept.collect()) == [0, 1, 2, 3]
    assert kept.where(F.col("offset") == 3).first().line == "WARN �"


def _word_log(spark):
    # A made-up log as (partition, offset, word).
    parts = {0: "oak elm oak", 1: "fir oak elm fir fir oak ash", 2: "elm elm oak fir"}
    rows = [(p, o, w) for p, ws in parts.items() for o, w in enumerate(ws.split())]
    return spark.createDataFrame(rows, "partition int, offset bigint, word string")


def test_batches_and_totals(spark):
    b = batches.assign_batches(_word_log(spark))
    totals = batches.batch_totals(batches.partial_counts(b))
    run = {r.txid: (r.n, r.total) for r in batches.running_totals(totals).collect()}
    assert run == {1: (9, 9), 2: (4, 13), 3: (1, 14)}
    g = batches.global_count_row(_word_log(spark)).collect()
    assert [(r.name, r.total, r.txid) for r in g] == [("GLOBAL-COUNT", 14, 3)]
    wc = {r.word: r.n for r in b.groupBy("word").count().withColumnRenamed("count", "n").collect()}
    assert wc == {"oak": 5, "elm": 4, "fir": 4, "ash": 1}


def test_ledger_replay_changes_nothing(spark, scratch):
    b = batches.assign_batches(_word_log(spark))
    totals = batches.batch_totals(batches.partial_counts(b))
    path = scratch + "/ledger"

    def stored():
        return ledger.as_stored_totals(ledger.read_entries(spark, path))

    # Deliver txids 1, 2, then 2 again, then 3.
    commit_new_batches(spark, totals.where("txid <= 2"), stored(), path)
    commit_new_batches(spark, totals.where("txid = 2"), stored(), path)
    commit_new_batches(spark, totals, stored(), path)
    commit_new_batches(spark, totals, stored(), path)
    got = sorted((r.txid, r.total) for r in ledger.read_entries(spark, path).collect())
    assert got == [(1, 9), (2, 13), (3, 14)]


def test_running_is_independent_of_chunking(spark):
    rnd = random.Random(5)
    rows = [(rnd.choice("abc"), i, rnd.randint(0, 50)) for i in range(400)]
    df = spark.createDataFrame(rows, "g string, o bigint, v bigint")
    for size in (1, 7, 1000):
        n = running(df, ["g"], ["o"], chunk_of("o", size), "n")
        mx = running(df, ["g"], ["o"], chunk_of("o", size), "m", how="max", value="v", inclusive=False)
        got_n = {r.o: r.n for r in n.collect()}
        got_m = {r.o: r.m for r in mx.collect()}
        seen, best = {}, {}
        for g, o, v in sorted(rows, key=lambda r: r[1]):
            seen[g] = seen.get(g, 0) + 1
            assert got_n[o] == seen[g]
            assert got_m[o] == best.get(g)
            best[g] = max(best.get(g, v), v)


def _greedy(weights, n):
    loads, out = [0] * n, {}
    for key, w in sorted(weights.items(), key=lambda kv: (-kv[1], kv[0].encode())):
        k = min(range(n), key=lambda i: (loads[i], i))
        out[key] = k
        loads[k] += w
    return out


def test_versioned_rewrite_reads_latest_complete_version(spark, scratch):
    from rivulet.sinks import tables

    root = scratch + "/ledger"
    a = spark.createDataFrame([("GLOBAL-COUNT", 3)], "name string, txid bigint")
    b = spark.createDataFrame([("GLOBAL-COUNT", 4), ("other", 1)], "name string, txid bigint")
    assert tables.read_current(spark, root, a.schema).count() == 0
    assert tables.write_version(a, root) == 1
    assert tables.write_version(b, root) == 2
    assert sorted(tuple(r) for r in tables.read_current(spark, root, a.schema).collect()) == [("GLOBAL-COUNT", 4), ("other", 1)]


def test_append_new_loads_each_key_once(spark, scratch):
    from rivulet.sinks import tables

    path = scratch + "/t"
    rows = spark.createDataFrame([("f", 1, "a"), ("f", 2, None)], "file string, line_no bigint, log string")
    tables.append_new(rows, path, ["file", "line_no"])
    tables.append_new(rows.union(spark.createDataFrame([("g", 1, "b")], rows.schema)), path, ["file", "line_no"])
    assert tables.read_table_folder(spark, path, rows.schema).count() == 3


def test_transactional_count_keeps_the_global_row(spark, scratch):
    from rivulet.plans.wordlog import read_global_row, run_transactional_count

    path = scratch + "/ledger"
    for _ in range(2):
        entries = run_transactional_count(spark, _word_log(spark), path)
    assert sorted((r.txid, r.n, r.total) for r in entries.collect()) == [(1, 9, 9), (2, 4, 13), (3, 1, 14)]
    assert [tuple(r) for r in read_global_row(spark, path).collect()] == [("GLOBAL-COUNT", 14, 3)]


def test_transactional_count_of_a_log_that_grows(spark, scratch):
    from rivulet.plans.wordlog import read_global_row, run_transactional_count

    def grown(*lengths):
        # A made-up log with copies; a partition of length 0 isn't there yet.
        rows = [(p, o, None) for p, n in enumerate(lengths) for o in [*range(n), *range(0, n, 2)]]
        return spark.createDataFrame(rows, "partition int, offset bigint, word string")

    path, seen, positions = scratch + "/ledger", {}, [0, 0, 0, 0]
    for run, lengths in enumerate([(7, 2, 0, 1), (7, 3, 10, 1), (7, 3, 10, 1), (8, 30, 11, 5)], 1):
        got = {r.txid: r[1:] for r in run_transactional_count(spark, grown(*lengths), path).collect()}
        assert seen.items() <= got.items()
        new, total = [], sum(positions)
        while positions != list(lengths):
            n = [min(3, end - at) for at, end in zip(positions, lengths)]
            positions = [at + k for at, k in zip(positions, n)]
            total += sum(n)
            new.append((sum(n), total))
        assert [got[t][:2] for t in sorted(got.keys() - seen.keys())] == new
        assert sorted(got) == list(range(1, len(got) + 1))
        seen = got
        assert [tuple(r) for r in read_global_row(spark, path).collect()] == [("GLOBAL-COUNT", sum(lengths), len(got))]
    assert {r[2] for r in seen.values()} == {1, 2, 3}  # the third run found nothing and counts as none


def test_even_chunks_of_keys_with_a_common_prefix(spark):
    keys = spark.range(5000).select(F.format_string("visitor-%05d-é", "id").alias("key"))
    chunk = sequence.even_chunks(keys, "key", chunks=50, sample=2000)
    got = [(r.key, r.chunk) for r in keys.select("key", chunk.alias("chunk")).orderBy("key").collect()]
    assert [c for _, c in got] == sorted(c for _, c in got)
    sizes = Counter(c for _, c in got)
    assert len(sizes) == 50 and max(sizes.values()) < 250
    assert [r[0] for r in keys.limit(1).select(sequence.even_chunks(keys.limit(0), "key")).collect()] == [0]
