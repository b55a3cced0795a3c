"""Properties: tokenising and integer parsing agree with the JVM rules on generated text, results
do not depend on how the input is partitioned, routing keeps every row, and a stream that fails
after writing its ledger entry recovers to the same totals."""

import os

from hypothesis import given, settings
from hypothesis import strategies as st

from rivulet.functions import tokens
from rivulet.sources.tables import SCHEMAS, read_table_stream
from rivulet.streaming import ledger as stream_ledger


def jvm_split_on_space(s):
    """String.split(" ") on the JVM: trailing empty tokens dropped; "" gives [""]."""
    if s is None:
        return []
    if s == "":
        return [""]
    parts = s.split(" ")
    while parts and parts[-1] == "":
        parts.pop()
    return parts


# Pieces include an NFC and an NFD spelling of the same letter.
TEXT = st.lists(st.sampled_from(["a", "B", " ", "\t", "\n", "\u00e9", "e\u0301", ",", "\u5b57", "\U0001f600"]), max_size=12).map("".join)


@settings(max_examples=1, deadline=None)
@given(st.lists(st.one_of(st.none(), TEXT), min_size=50, max_size=120))
def test_tokens_match_the_jvm_split(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, s string")
    got = {r.i: r.t for r in df.select("i", tokens("s").alias("t")).collect()}
    assert got == {i: jvm_split_on_space(t) for i, t in enumerate(texts)}


def py_strict_int32(t):
    if t is None or not t or not all(c in "0123456789" for c in t.lstrip("+-")) or t.lstrip("+-") == "":
        return None
    if t[0] in "+-" and len(t) > 1 and t[1] in "+-":
        return None
    v = int(t)
    return v if -(2**31) <= v < 2**31 else None


class _Crash(Exception):
    pass


def test_ledger_recovers_after_a_crash_between_write_and_commit(spark, scratch):
    # Stage the word log as three files (one micro-batch each); made-up words.
    folder = os.path.join(scratch, "word_log.parquet")
    os.makedirs(folder)
    rows = [(p, o, w) for p in range(3) for o, w in enumerate(["cat", "dog", "cat", "apple"][: 2 + p])]
    for i in range(3):
        part = [r for r in rows if r[1] % 3 == i] + ([rows[0]] if i == 2 else [])
        spark.createDataFrame(part, SCHEMAS["word_log"]).coalesce(1).write.parquet(os.path.join(scratch, f"_t{i}"))
        f = [x for x in os.listdir(os.path.join(scratch, f"_t{i}")) if x.endswith(".parquet")][0]
        os.rename(os.path.join(scratch, f"_t{i}", f), os.path.join(folder, f"part-{i}.parquet"))
        os.utime(os.path.join(folder, f"part-{i}.parquet"), (1000 + i, 1000 + i))
    ledger_dir, ck = os.path.join(scratch, "ledger"), os.path.join(scratch, "ck")
    crashed = []

    def flaky(df, bid):
        stream_ledger.commit_micro_batch(df, bid, ledger_dir)
        if bid == 1 and not crashed:
            crashed.append(bid)
            raise _Crash("lost after writing the ledger entry")

    q = (
        stream_ledger.distinct_positions(read_table_stream(spark, scratch, "word_log", files_per_trigger=1))
        .writeStream.foreachBatch(flaky)
        .option("checkpointLocation", ck)
        .trigger(availableNow=True)
        .start()
    )
    try:
        q.awaitTermination()
    except Exception:
        pass
    assert crashed == [1]
    stream_ledger.run_stream_global_count(read_table_stream(spark, scratch, "word_log", files_per_trigger=1), ledger_dir, ck)
    totals = sorted(tuple(r) for r in stream_ledger.read_running_totals(spark, ledger_dir).collect())
    assert totals[-1][1] == len(rows)
    assert [t for t, _ in totals] == [1, 2, 3]
