"""Streaming jobs over small made-up tables staged as several files, read one file per
micro-batch: results equal the batch rule, and restarts on the same checkpoint add nothing."""

import datetime as dt
import os
import random
import time

from pyspark.sql import functions as F

from rivulet.operators.clicklog import hits, visits
from rivulet.sources.tables import SCHEMAS, read_table_stream
from rivulet.streaming import archive, clicklog, messages, overdue, records, words
from tests.frames import assert_same_rows, rows_of_spark

T0 = dt.datetime(2026, 3, 2, 0, 0, tzinfo=dt.timezone.utc)


def stage(spark, root, name, parts, start=0):
    """Write each list of rows as one parquet file of table ``name`` under ``root``, oldest first;
    files are numbered from ``start``."""
    folder = os.path.join(root, f"{name}.parquet")
    for i, rows in enumerate(parts, start):
        tmp = os.path.join(root, f"_tmp_{name}_{i}")
        spark.createDataFrame(rows, SCHEMAS[name]).coalesce(1).write.parquet(tmp)
        os.makedirs(folder, exist_ok=True)
        for f in os.listdir(tmp):
            if f.endswith(".parquet"):
                dst = os.path.join(folder, f"part-{i:03d}.parquet")
                os.rename(os.path.join(tmp, f), dst)
                stamp = time.time() - 1000 + i * 10
                os.utime(dst, (stamp, stamp))


def feed_parts():
    # Made-up sentence feed: replays in later files, an exact copy, blank and null texts, and a
    # delivery whose text was lost (null) next to its replay.
    def t(m):
        return T0 + dt.timedelta(minutes=m)

    return [
        [(1, t(0), "a b a"), (2, t(1), ""), (3, t(2), "  "), (4, t(3), None), (5, t(4), "i love xxxx")],
        [(6, t(5), "b a  c"), (1, t(9), "a b a"), (7, t(6), None), (8, t(7), "Ab ab ab,")],
        [(9, t(61), "i love xxxx"), (7, t(62), "x y"), (6, t(5), "b a  c"), (10, t(63), "a\tb a")],
    ]


def test_ingest_restart_neither_loses_nor_repeats(spark, scratch):
    parts = feed_parts()
    stage(spark, scratch, "sentence_feed", parts[:1])
    store, ck = os.path.join(scratch, "store"), os.path.join(scratch, "ck")
    messages.run_sentence_ingest(spark, scratch, store, ck, files_per_trigger=1)
    stage(spark, scratch, "sentence_feed", parts[1:], start=1)
    messages.run_sentence_ingest(spark, scratch, store, ck, files_per_trigger=1)
    got = messages.read_messages(spark, store)
    assert got.count() == got.select("msg_id").distinct().count() == 10
    m1 = got.where("msg_id = 1").select(F.unix_micros("emitted_at").alias("t"), "sentences").first()
    assert m1.t == int(T0.timestamp()) * 1_000_000 and m1.sentences == "a b a"
    assert got.where("msg_id = 7").first().sentences == "x y"


def test_foreach_batch_rerun_is_idempotent(spark, scratch):
    now = T0 + dt.timedelta(hours=1)
    # Made-up message states of one micro-batch: two new messages, a pure replay, a completion.
    updated = spark.createDataFrame(
        [
            (1, (T0, now), (False, T0, now, "a b"), now),
            (2, (T0, now), (True, T0, now, None), now),
            (3, (T0, T0), (False, T0, T0, "x"), now),
            (4, (T0, T0), (False, T0, now, "y"), now),
        ],
        "msg_id bigint, _first struct<emitted_at: timestamp, _now: timestamp>, "
        "_text struct<lost: boolean, emitted_at: timestamp, _now: timestamp, sentences: string>, _last_seen timestamp",
    )
    store = os.path.join(scratch, "store")
    messages.store_batch(updated, 0, store)
    messages.store_batch(updated, 0, store)
    got = {r.msg_id: r.sentences for r in messages.read_messages(spark, store).collect()}
    assert got == {1: "a b", 2: None, 4: "y"}


def track_parts():
    # Made-up click-log lines; the third file repeats a line and brings a late hit.
    def line(h, s, m):
        return f"{h}\t{s}\t{(T0 + dt.timedelta(minutes=m)).strftime('%Y-%m-%d %H:%M:%S')}"

    return [
        [("f1", 1, line("h1", "S1", 0)), ("f1", 2, line("h1", "S1", 20)), ("f1", 3, line("h1", "S2", 5)),
         ("f1", 4, None), ("f1", 5, "h1\t")],
        [("f2", 1, line("h1", "S1", 100)), ("f2", 2, line("h2", "S1", 130)), ("f2", 3, line("h1", "S2", 36))],
        [("f1", 2, line("h1", "S1", 20)), ("f3", 1, line("h1", "S1", 50)), ("f3", 2, line("h1", "S1", 80)),
         ("f3", 3, "h1\tS3\t2026-32-07 09:07:52")],
    ]


def test_session_visits_over_micro_batches(spark, scratch):
    stage(spark, scratch, "track_lines", track_parts())
    out, ck = os.path.join(scratch, "v"), os.path.join(scratch, "v_ck")
    stream = read_table_stream(spark, scratch, "track_lines", files_per_trigger=1)
    clicklog.run_session_visits(stream, out, ck)
    got = rows_of_spark(clicklog.read_visits(spark, out))
    lines = spark.read.schema(SCHEMAS["track_lines"]).parquet(os.path.join(scratch, "track_lines.parquet")).distinct()
    want = rows_of_spark(visits(hits(lines)))
    assert_same_rows(got, want, "visits")
    # S1: hits at 0, 20, 50, 80, 100, 130 minutes join into one visit once the late ones arrive.
    s1 = [r for r in got if r[0] == "S1"]
    assert len(s1) == 1 and s1[0][3] == 6


def test_log_filter_restart_adds_nothing(spark, scratch):
    # Made-up Kafka records: a re-read copy, other topics, bad bytes and look-alike levels.
    def rec(o, v, topic="mylog"):
        ts = T0 + dt.timedelta(minutes=o)
        return (topic, 0, o, ts, None, bytearray(v) if v is not None else None)

    parts = [
        [rec(1, b"x WARN a"), rec(2, b"x INFO b"), rec(3, b"WARN\xff"), rec(4, None)],
        [rec(5, b"NOWARN"), rec(1, b"x WARN a"), rec(6, b"warn"), rec(7, b"WARN", "auditlog")],
    ]
    stage(spark, scratch, "kafka_records", parts)
    out, ck = os.path.join(scratch, "k"), os.path.join(scratch, "k_ck")
    for _ in range(2):
        records.run_log_filter(read_table_stream(spark, scratch, "kafka_records", files_per_trigger=1), out, ck)
    got = sorted(r.value for r in records.read_alerts(spark, out).collect())
    assert got == sorted(["x WARN a", "WARN�", "NOWARN"])
    assert {(r.topic, r.key) for r in records.read_alerts(spark, out).collect()} == {("mylog_ERROR", None)}


def test_alert_delivery_rerun_is_idempotent(spark, scratch):
    rows = [("mylog_ERROR", None, "x WARN a", 0, 1), ("mylog_ERROR", None, "WARNING b", 0, 2)]
    batch = spark.createDataFrame(rows, "topic string, key string, value string, source_partition int, source_offset bigint")
    out = os.path.join(scratch, "alerts")
    records.deliver_alerts(batch, 3, out)
    records.deliver_alerts(batch, 3, out)
    assert records.read_delivered(spark, out).count() == 2


def test_compaction_leaves_out_an_unfinished_micro_batch(spark, scratch):
    out = os.path.join(scratch, "wc")
    totals = lambda: {r.word: r.n for r in words.read_word_totals(spark, out).collect()}
    put = lambda k, *rows: spark.createDataFrame(rows, "word string, n bigint").coalesce(1).write.mode("overwrite").parquet(os.path.join(out, f"batch={k}"))
    put(0, ("oak", 1), ("elm", 2))
    put(1, ("elm", 3))
    os.remove(os.path.join(out, "batch=1", "_SUCCESS"))  # as if another file of this micro-batch were still to come
    words.compact_word_totals(spark, out)
    put(1, ("elm", 3), ("oak", 7))
    assert totals() == {"oak": 7, "elm": 3}
    words.compact_word_totals(spark, out)
    assert totals() == {"oak": 7, "elm": 3}


def test_visit_fragments_compact_to_the_same_visits(spark, scratch):
    stage(spark, scratch, "track_lines", track_parts())
    out, ck = os.path.join(scratch, "v"), os.path.join(scratch, "v_ck")
    clicklog.run_session_visits(read_table_stream(spark, scratch, "track_lines", files_per_trigger=1), out, ck)
    compacted = os.path.join(scratch, "visits")
    clicklog.compact_visits(spark, out, compacted)
    assert_same_rows(rows_of_spark(spark.read.parquet(compacted)), rows_of_spark(clicklog.read_visits(spark, out)), "compacted")


def test_overdue_calls_whatever_comes_first(spark, scratch):
    # Made-up calls, some received again, and answers early, in time, late, at the very limits, or none.
    draw = random.Random(5)
    at = lambda s: T0 + dt.timedelta(seconds=s)
    called, sent = {}, {}
    for i in range(300):
        called[i] = sorted(draw.sample(range(0, 400), draw.choice([1, 1, 2, 3])))
        sent[i] = [called[i][0] + d for d in draw.sample([-40, -1, 0, 7, 29, 30, 31, 60, 200], draw.choice([0, 1, 2]))]
    calls_in = [(i, None if i % 9 == 0 else "f", "1 2", "back", at(s)) for i, times in called.items() for s in times]
    answers_in = [(i, at(s)) for i, times in sent.items() for s in [*times, *times[:1]]] + [(999, at(5))]
    draw.shuffle(calls_in)
    draw.shuffle(answers_in)
    out, ck = os.path.join(scratch, "late"), os.path.join(scratch, "late_ck")
    # The first run finds all answers but only half of the calls; the third finds nothing new.
    for start, some_calls, some_answers in (0, [calls_in[:250]], [answers_in[:200], answers_in[200:]]), (2, [calls_in[250:]], []), (3, [], []):
        stage(spark, scratch, "requests", some_calls, start)
        stage(spark, scratch, "answers_sent", some_answers, start)
        streams_in = (read_table_stream(spark, scratch, t, 1) for t in ("requests", "answers_sent"))
        overdue.run_overdue_calls(*streams_in, out, ck)
    got = sorted((r.request_id, r.func) for r in overdue.read_overdue(spark, out).collect())
    late = [i for i in called if not any(0 <= s - called[i][0] <= 30 for s in sent[i])]
    assert got == [(i, None if i % 9 == 0 else "f") for i in late]


def test_archive_of_records_in_any_order(spark, scratch, monkeypatch):
    monkeypatch.setattr(archive, "SLOT", 16)
    # Made-up records of two topics with a gap each, null and broken values, and copies in later files.
    draw = random.Random(6)
    rows = [(t, p, o, T0 + dt.timedelta(hours=o), None, None if o % 7 == 0 else b"\xff" * (o % 5)) for t in ("a", "b/ c") for p in (0, 1) for o in range(90) if o not in (33, 64 + p)]
    arriving = rows + draw.sample(rows, 120)
    draw.shuffle(arriving)
    out = os.path.join(scratch, "archive")
    for start, some in (0, [arriving[:150], arriving[150:300]]), (2, [arriving[300:]]), (3, []):
        stage(spark, scratch, "kafka_records", some, start)
        archive.run_topic_archive(read_table_stream(spark, scratch, "kafka_records", 1), out)
    kept = archive.read_archive(spark, out)
    assert_same_rows(rows_of_spark(kept.drop("of_topic", "day")), rows_of_spark(spark.createDataFrame(rows, SCHEMAS["kafka_records"])), "archive")
    assert {(r.of_topic, str(r.day)) for r in kept.collect()} == {(t, f"2026-03-0{d}") for t in ("a", "b/ c") for d in range(2, 6)}
    ranges = {(r.topic, r.partition, r.first_offset, r.last_offset) for r in archive.read_account(spark, out).collect()}
    assert ranges == {(t, p, *r) for t in ("a", "b/ c") for p in (0, 1) for r in ((0, 32), (34, 63 + p), (65 + p, 89))}
    # A micro-batch that is run again, as after a failure, changes nothing.
    archive.archive_batch(spark.createDataFrame(arriving[300:], SCHEMAS["kafka_records"]), 2, out)
    assert archive.read_archive(spark, out).count() == len(rows)
