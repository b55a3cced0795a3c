"""Streams over folders on a file system given by its scheme, deliveries in any order, and tables with
unfinished writes. All rows are made up for the tests."""

import datetime as dt
import os

import pytest

from rivulet.operators.clicklog import crawler_scores
from rivulet.operators.records import template_counts
from rivulet.sinks import ledger, tables
from rivulet.sources.tables import SCHEMAS, read_table_stream
from rivulet.streaming import messages, sentences


def write_files(spark, folder, name, parts):
    """One parquet file per part, in order of modification time."""
    target = os.path.join(folder, f"{name}.parquet")
    os.makedirs(target)
    for i, rows in enumerate(parts):
        spark.createDataFrame(rows, SCHEMAS[name]).coalesce(1).write.parquet(os.path.join(folder, f"made-{name}-{i}"))
        made = os.path.join(folder, f"made-{name}-{i}")
        file = next(f for f in os.listdir(made) if f.endswith(".parquet"))
        os.rename(os.path.join(made, file), os.path.join(target, f"{i}.parquet"))
        os.utime(os.path.join(target, f"{i}.parquet"), (1000 + i, 1000 + i))


def at(minute):
    return dt.datetime(2026, 3, 2, 1, minute)


def test_messages_whose_replays_come_first(spark, scratch):
    parts = [[(1, at(30), "late copy"), (2, at(5), None)], [(1, at(1), "late copy"), (2, at(7), "text")], [(1, at(40), "late copy"), (2, at(6), "text")]]
    write_files(spark, scratch, "sentence_feed", parts)
    root = f"file://{scratch}"
    out, checkpoint = f"{scratch}/out", f"{scratch}/checkpoint"
    for _ in range(2):
        messages.run_sentence_ingest(spark, root, out, checkpoint, files_per_trigger=1)
    got = sorted(map(tuple, messages.read_messages(spark, out).collect()))
    assert got == [(1, at(1), "late copy"), (2, at(5), "text")]
    assert sorted(map(tuple, sentences.read_window_counts(spark, out).collect())) == [(at(1), 1, 2), (at(5), 1, 1)]


def test_missing_table_is_an_error(spark, scratch):
    with pytest.raises(FileNotFoundError):
        read_table_stream(spark, scratch, "sentence_feed")


def test_unfinished_writes_are_not_read(spark, scratch):
    rows = spark.createDataFrame([(1,), (2,)], "a INT")
    path = f"{scratch}/versions"
    assert tables.write_version(rows.limit(0), path) == 1
    assert tables.read_current(spark, path, rows.schema).count() == 0
    assert tables.write_version(rows, path) == 2
    assert tables.write_version(rows.limit(1), path) == 3
    os.remove(f"{path}/version=3/_SUCCESS")
    assert tables.read_current(spark, path, rows.schema).count() == 2
    assert tables.write_version(rows.limit(0), path) == 4
    assert tables.read_current(spark, path, rows.schema).count() == 0


def test_unfinished_commit_is_written_again(spark, scratch):
    entries = spark.createDataFrame([(1, 3, 3), (2, 3, 6)], "txid BIGINT, n BIGINT, total BIGINT")
    folder = ledger.commit_entries(entries, f"{scratch}/ledger", "c", 1)
    os.remove(f"{folder}/_SUCCESS")
    assert ledger.read_entries(spark, f"{scratch}/ledger").count() == 0
    ledger.commit_entries(entries, f"{scratch}/ledger", "c", 1)
    assert ledger.read_entries(spark, f"{scratch}/ledger").count() == 2


def test_slow_steady_crawler_is_regular(spark):
    start = dt.datetime(2026, 3, 2)
    hits = [("slow", "h", start + dt.timedelta(minutes=15 * i)) for i in range(50)]
    row = crawler_scores(spark.createDataFrame(hits, "session_id STRING, host STRING, time TIMESTAMP")).first()
    assert row.gap_cv == 0 and row.score > 0.5


def test_unlike_messages_stay_apart(spark):
    head = "2026-03-02 01:00:00.000 WARN [disk] "
    lines = [head + m for m in ("volume full at 91 percent", "volume full at 99 percent", "fan stopped near rack 7", "volume full\n at 3 percent")]
    got = {r.template: r.lines for r in template_counts(spark.createDataFrame([(x,) for x in lines], "line STRING")).collect()}
    assert got == {"WARN [disk] volume full at <NUM> percent": 3, "WARN [disk] fan stopped near rack <NUM>": 1}
