"""Column functions on hand-made edge cases."""

import datetime as dt

from pyspark.sql import functions as F

from rivulet.functions import (
    decode_utf8,
    is_utf8,
    parse_log_time,
    session_id_of,
    time_text_of,
    tokens,
)
from rivulet.functions.clicklog import hour_of


def _one_col(spark, values, typ="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {typ}")


def test_tokens_follow_single_space_split(spark):
    cases = {
        "a  b": ["a", "", "b"],
        " a": ["", "a"],
        "a  ": ["a"],
        "": [""],
        "  ": [],
        "a\tb\nc": ["a\tb\nc"],
        "A a a,": ["A", "a", "a,"],
        None: [],
        "x \n": ["x", "\n"],
    }
    rows = _one_col(spark, list(cases)).select("v", tokens("v").alias("t")).collect()
    assert {r.v: r.t for r in rows} == cases


def test_session_id_is_second_tab_field(spark):
    cases = {
        "h\ts": "s",
        "h\t\tt": "",
        "h\t": None,
        "h": None,
        "": None,
        None: None,
        "h\t K1\tt": " K1",
        "h\ts\tt\t\t": "s",
        "h\ts\r": "s\r",
    }
    rows = _one_col(spark, list(cases)).select("v", session_id_of("v").alias("s")).collect()
    assert {r.v: r.s for r in rows} == cases


def test_log_time_accepts_only_exact_calendar_times(spark):
    ok = dt.datetime(2026, 3, 2, 9, 7, 52, tzinfo=dt.timezone.utc)
    cases = {
        "h\ts\t2026-03-02 09:07:52": ok,
        "h\ts\t2026-03-02 09:07:52\r": ok,
        "h\ts\t2026-32-07 09:07:52": None,
        "h\ts\t2026-02-30 09:07:52": None,
        "h\ts\t2026-03-02 24:00:00": None,
        "h\ts\t2026-03-02 23:59:60": None,
        "h\ts\t2026-03-02T09:07:52Z": None,
        "h\ts\t-": None,
        "h\ts\t1772442472": None,
        "h\ts\t2026-03-02 09:07:52 ": None,
        "h\ts\t2026-3-2 09:07:52": None,
        "h\ts": None,
    }
    df = _one_col(spark, list(cases)).select("v", F.unix_micros(parse_log_time(time_text_of("v"))).alias("t"))
    got = {r.v: r.t for r in df.collect()}
    want = {k: (int(v.timestamp()) * 1_000_000 if v else None) for k, v in cases.items()}
    assert got == want


def test_hour_is_utc_whatever_the_session_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        df = spark.sql("SELECT timestamp_micros(1772442472000000) AS t").select(F.unix_micros(hour_of("t")).alias("h"))
        assert df.first().h == 1772442472000000 - (1772442472000000 % 3_600_000_000)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_decode_replaces_bad_bytes(spark):
    values = [b"WARN disk low", b"WARN \xff", b"a\xe2\x82b", b"", None]
    df = spark.createDataFrame([(bytearray(v) if v is not None else None,) for v in values], "v binary")
    rows = df.select(decode_utf8("v").alias("s"), is_utf8("v").alias("ok")).collect()
    assert [r.s for r in rows] == [v.decode("utf-8", "replace") if v is not None else None for v in values]
    assert [r.ok for r in rows] == [True, False, False, True, None]
