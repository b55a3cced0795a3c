"""Jobs without an SQL restatement, checked against plain Python over the same rows."""

import os
import re
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from rivulet.plans import calls, clicklog, kafka, streams, wordlog
from tests.conftest import data_root

FOLDERS = ["sf0.01", "odd"]
HEAD = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3} ([^ ]+) \[")
HEAD_COMPONENT = re.compile(HEAD.pattern + r"([^\]]*)\]")


def _records(root):
    rows = pq.read_table(os.path.join(root, "kafka_records.parquet")).to_pylist()
    seen = {}
    for r in rows:
        seen[(r["topic"], r["partition"], r["offset"])] = r
    return list(seen.values())


def _decode(v):
    return None if v is None else bytes(v).decode("utf-8", "replace")


@pytest.mark.parametrize("folder", FOLDERS)
def test_kafka_decoding_jobs(spark, folder):
    root = os.path.join(data_root(), folder)
    recs = _records(root)
    mylog = [r for r in recs if r["topic"] == "mylog"]
    lines = {(r["partition"], r["offset"]): _decode(r["value"]) for r in mylog}

    got = {(r.partition, r.offset): r.line for r in kafka.kafka_line_decode(spark, root).collect()}
    assert got == lines

    warn = {k: v for k, v in lines.items() if v is not None and "WARN" in v}
    got = {(r.partition, r.offset): r.message for r in kafka.warn_line_filter(spark, root).collect()}
    assert got == warn

    alerts = Counter(r.value for r in streams.log_filter_job(spark, root).collect())
    assert alerts == Counter(warn.values())

    sent = Counter((r.topic, r.key, r.value) for r in kafka.alert_messages(spark, root).collect())
    assert sent == Counter(("mylog_ERROR", None, v) for v in warn.values())
    assert Counter((r.topic, r.key, r.value) for r in streams.log_filter_exactly_once(spark, root).collect()) == sent

    levels = Counter()
    for v in lines.values():
        m = HEAD.match(v) if v is not None else None
        levels[m.group(1) if m else None] += 1
    assert {r.level: r.records for r in kafka.kafka_level_counts(spark, root).collect()} == dict(levels)

    comp = defaultdict(lambda: [0, 0])
    for r in mylog:
        v = _decode(r["value"])
        m = HEAD_COMPONENT.match(v) if v is not None else None
        if m:
            ts = r["timestamp"]
            hour = ts.replace(minute=0, second=0, microsecond=0, tzinfo=None)
            comp[(m.group(2), hour)][0] += 1
            comp[(m.group(2), hour)][1] += "WARN" in v
    got = {(r.component, r.hour.replace(tzinfo=None)): [r.records, r.warn_records] for r in kafka.component_warn_hours(spark, root).collect()}
    assert got == dict(comp)

    bad = {(r["topic"], r["partition"], r["offset"]): bytes(r["value"]) for r in recs if r["value"] is not None and _invalid(r["value"])}
    got = {(r.topic, r.partition, r.offset): bytes(r.value) for r in kafka.kafka_decode_errors(spark, root).collect()}
    assert got == bad


def _invalid(v):
    try:
        bytes(v).decode("utf-8")
        return False
    except UnicodeDecodeError:
        return True


def _session(log):
    if log is None:
        return None
    fields = log.rstrip("\t").split("\t")
    return fields[1] if len(fields) >= 2 else None


def test_keyed_routing_laws(spark):
    root = os.path.join(data_root(), "sf0.01")
    rows = clicklog.click_log_keyed_job(spark, root).collect()
    lines = {(r["file"], r["line_no"]): r["log"] for r in pq.read_table(os.path.join(root, "track_lines.parquet")).to_pylist()}
    kept = {k: v for k, v in lines.items() if v is not None}
    assert {(r.file, r.line_no) for r in rows} == set(kept)
    shard_of = {}
    for r in rows:
        assert r.session_id == _session(r.log)
        if r.session_id is None:
            assert r.shard == 0
        assert shard_of.setdefault(r.session_id, r.shard) == r.shard
    for s in (0, 1):
        mine = sorted((r for r in rows if r.shard == s), key=lambda r: (r.file.encode(), r.line_no))
        assert [r.n for r in mine] == list(range(1, len(mine) + 1))


def test_session_rebalance_is_the_greedy_assignment(spark):
    root = os.path.join(data_root(), "sf0.01")
    hits = {r.session_id: r.hits for r in clicklog.session_hits(spark, root).collect()}
    loads, want = [0] * 8, {}
    for s, h in sorted(hits.items(), key=lambda kv: (-kv[1], kv[0].encode())):
        k = min(range(8), key=lambda i: (loads[i], i))
        want[s] = k
        loads[k] += h
    got = {r.session_id: (r.hits, r.shard) for r in clicklog.session_shard_rebalance(spark, root).collect()}
    assert got == {s: (hits[s], want[s]) for s in hits}
    assert max(loads) <= sum(hits.values()) / 8 + max(hits.values())


def test_watermarked_streams_never_exceed_the_batch_counts(spark):
    root = os.path.join(data_root(), "sf0.01")
    batch = {(r.host, r.hour): r.hits for r in clicklog.hourly_host_hits(spark, root).collect()}
    for r in streams.stream_hourly_hits_watermark(spark, root).collect():
        assert r.hits <= batch[(r.host, r.hour)]
    warn = [r for r in streams.stream_warn_window_counts(spark, root).collect()]
    assert all(r.warn_records > 0 for r in warn)
    answered = streams.stream_request_dedup_watermark(spark, root)
    assert answered.select("request_id").distinct().count() == _calls_to_function(spark, root)


def _calls_to_function(spark, root):
    return calls.request_intake(spark, root).count()


@pytest.mark.parametrize("folder", FOLDERS)
def test_partial_counts_of_batches(spark, folder):
    root = os.path.join(data_root(), folder)
    at = {(r["partition"], r["offset"]) for r in pq.read_table(os.path.join(root, "word_log.parquet")).to_pylist()}
    rank, sizes = Counter(), Counter()
    for partition, _ in sorted(at):
        sizes[rank[partition] // 3 + 1] += 1
        rank[partition] += 1
    shards = defaultdict(dict)
    for r in wordlog.batch_partial_count(spark, root).collect():
        assert 0 <= r.shard < 5 and r.n > 0 and r.shard not in shards[r.txid]
        shards[r.txid][r.shard] = r.n
    assert {t: sum(n.values()) for t, n in shards.items()} == dict(sizes)
    by_shard = Counter(s for n in shards.values() for s in n for _ in range(n[s]))
    assert max(by_shard.values()) < 1.5 * min(by_shard.values()) or len(at) < 500
