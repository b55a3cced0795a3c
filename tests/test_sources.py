"""Readers: text files with line numbers, and the rate-driven sentence source."""

import os

import pytest
from pyspark.errors import AnalysisException
from rivulet.sources.text_files import read_text_lines


def test_line_numbers_across_splits(spark, scratch):
    # Made-up click-log files, large enough to be cut into several splits.
    files = {}
    for k in range(3):
        lines = [f"www.example.com\tS{i % 17}\t2026-03-02 00:{i % 60:02d}:00" + ("\r" if i % 11 == 0 else "") for i in range(2000 + 37 * k)]
        lines[5] = ""
        lines[9] = "h\tçé\t-"
        path = os.path.join(scratch, f"track-{k}.log")
        with open(path, "w", encoding="utf-8", newline="") as f:
            f.write("\n".join(lines) + "\n")
        files[path] = lines
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "7000")
        df = read_text_lines(spark, scratch)
        assert df.rdd.getNumPartitions() > 3
        got = {(r.file, r.line_no): r.log for r in df.collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    want = {("file:" + p, i + 1): line for p, lines in files.items() for i, line in enumerate(lines)}
    assert got == want


def test_missing_path_fails_at_once(spark, scratch):
    with pytest.raises(AnalysisException):
        read_text_lines(spark, os.path.join(scratch, "nope.log"))


def test_kafka_options():
    from rivulet.sinks.kafka import producer_options, source_options

    assert producer_options("b1:9092,b2:9092") == {"kafka.bootstrap.servers": "b1:9092,b2:9092", "kafka.acks": "all"}
    src = source_options("b1:9092", "mylog")
    assert src["subscribe"] == "mylog" and src["startingOffsets"] == "earliest"
