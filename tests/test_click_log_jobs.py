"""Click-log text files loaded into tables and reported by workers."""

import os

from pyspark.sql import functions as F

from rivulet.plans import clicklog
from rivulet.sinks import tables
from rivulet.sources.text_files import read_text_lines

# Made-up click-log lines: a late hit, further fields, missing and impossible times, blank lines.
LINES = [
    "www.example.com\tS1\t2026-03-02 10:00:00",
    "www.example.com\tS2\t2026-03-01 23:59:59\ta\t\tb\t\t",
    "",
    "shop.example.com\tS1\t2026-02-30 10:00:00",
    "shop.example.com\tS3\t2026-03-02 11:00:00\r",
    "shop.example.com\tS3",
    "no fields",
]


def text_file(folder, name, lines):
    path = os.path.join(folder, name)
    with open(path, "w", newline="") as f:
        f.writelines(line + "\n" for line in lines)
    return path


def test_report_of_a_file_numbered_in_several_parts(spark, scratch):
    lines = read_text_lines(spark, [text_file(scratch, "a.log", LINES * 3), text_file(scratch, "b.log", LINES)])
    out = os.path.join(scratch, "out")
    clicklog.run_click_log_report(lines, out, shards=2, lines_per_chunk=4)
    got = clicklog.read_numbered_lines(spark, out).orderBy("file", "line_no").collect()
    assert [(r.shard, r.n) for r in got] == [(i % 2, i // 2 + 1) for i in range(28)]
    for shard in range(2):
        report = spark.read.text(os.path.join(out, "report", f"shard={shard}"), lineSep="\n")
        want = [f"lines :{r.n} session_id: {r.log}" for r in got if r.shard == shard]
        assert sorted(r.value for r in report.collect()) == sorted(want)


def test_load_splits_hits_by_day_and_keeps_rejects(spark, scratch):
    files = [text_file(scratch, "a.log", LINES), text_file(scratch, "b.log", LINES[:2])]
    out = os.path.join(scratch, "out")
    for some in files[:1], files[1:], files:
        clicklog.run_click_log_load(read_text_lines(spark, some), out)
    hits = tables.read_table_folder(spark, os.path.join(out, "hits"), clicklog.HITS)
    rejects = tables.read_table_folder(spark, os.path.join(out, "rejects"), "file STRING, line_no BIGINT, log STRING")
    got = hits.where(F.col("file").endswith("a.log")).orderBy("line_no").collect()
    assert [(r.line_no, r.session_id, str(r.day), r.extra) for r in got] == [
        (1, "S1", "2026-03-02", None), (2, "S2", "2026-03-01", "a\t\tb"), (5, "S3", "2026-03-02", None)
    ]
    assert hits.count() == 5
    assert {(r.line_no, r.log) for r in rejects.collect()} == {(i + 1, LINES[i]) for i in (2, 3, 5, 6)}
