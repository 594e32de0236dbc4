"""Published topics, document stores and merged change sets, restarts and crashes included."""

from __future__ import annotations

import datetime as dt
import glob
import json
import os

import pytest
from pyspark.sql import functions as F

from compare import assert_same_multiset, spark_rows
from fonda.operators.registrations import latest_registration
from fonda.plans import inputs, streams
from fonda.sinks.commits import AlreadyCommittedError, CommitLog
from fonda.sinks.documents import DocumentStore
from fonda.streaming import state
from fonda.streaming.publish import publish_batch, read_published
from test_streaming import ONE_FILE_PER_BATCH, topics as topics

T0 = dt.datetime(2025, 3, 1)


def test_commits_appear_once(spark, scratch_dir):
    log = CommitLog(spark, f"{scratch_dir}/log")
    assert log.last() == (-1, {}) and log.entries() == []
    log.add(2, {"a": "é"})
    log.add(11, {"b": 1})
    with pytest.raises(AlreadyCommittedError):
        log.add(2, {"a": "x"})
    assert log.numbers() == [2, 11] and log.last() == (11, {"b": 1}) and log.read(2) == {"a": "é"}
    assert sorted(map(str, log.entries())) == sorted(["{'a': 'é'}", "{'b': 1}"])


def test_published_registrations_keep_order_across_restarts(spark, sf001, topics, scratch_dir):
    root, rest = topics
    run = os.path.join(scratch_dir, "run")
    streams.event_message_encode(spark, root, run_dir=run, options=ONE_FILE_PER_BATCH)
    rest()
    encoded = streams.event_message_encode(spark, root, run_dir=run, options=ONE_FILE_PER_BATCH)
    log = inputs.registration_log(spark, sf001).collect()
    want = {(r.partition, r.offset): {"user_id": r.user_id, "name": r.name, "register_date": r.register_date} for r in log}
    got = {(r.source_partition, r.source_offset): (bytes(r.key).decode(), json.loads(bytes(r.value))) for r in encoded.collect()}
    assert {k: v for k, (_, v) in got.items()} == want and all(key == v["user_id"] for key, v in got.values())
    sent = sorted(read_published(spark, f"{run}/topic").collect(), key=lambda r: (r.partition, r.offset))
    assert len(sent) == len(want)
    partitions, last = {}, {}
    for r in sent:
        assert r.offset == last.get(r.partition, (-1,))[0] + 1
        # The topic is split by time, so messages of one partition are in order of arrival.
        assert last.get(r.partition, (-1, T0))[1] <= r.timestamp
        last[r.partition] = (r.offset, r.timestamp)
        assert partitions.setdefault(bytes(r.key), r.partition) == r.partition
    assert len(last) > 1


def test_a_repeated_batch_is_published_once(spark, scratch_dir):
    rows = [(T0, b"u1", b"{}", 0, i) for i in range(5)]
    batch = spark.createDataFrame(rows, "timestamp timestamp, key binary, value binary, source_partition int, source_offset long")
    for number in (0, 0, 1):
        publish_batch(batch, number, f"{scratch_dir}/topic", "stream")
    assert sorted(r.offset for r in read_published(spark, f"{scratch_dir}/topic").collect()) == list(range(10))
    with pytest.raises(ValueError):
        publish_batch(batch, 2, f"{scratch_dir}/topic", "another stream")
    assert read_published(spark, f"{scratch_dir}/none").count() == 0


def test_documents_rewrite_only_touched_buckets(spark, scratch_dir):
    store = DocumentStore(spark, f"{scratch_dir}/docs", "k STRING, text STRING, n INT, at TIMESTAMP", "k", ["at", "n"], buckets=8)
    assert store.read().count() == 0 and store.read().columns == ["k", "text", "n", "at"]
    odd = ['line\nbreak "q" é🙂\\', "", None, " pad "]
    first = [(f"k{i}", odd[i % 4], i, T0 + dt.timedelta(microseconds=i)) for i in range(40)]
    frame = spark.createDataFrame([*first, (None, "x", 1, T0), ("k1", "older", 0, T0)], store.schema)
    assert store.upsert(frame) == list(range(8))
    assert sorted(map(tuple, store.read().collect())) == sorted(first)
    before = store.commits.last()[1]["buckets"]
    change = spark.createDataFrame([("k3", "new", 3, T0 + dt.timedelta(days=1)), ("k3", "late", 9, T0)], store.schema)
    for _ in range(2):
        touched = store.upsert(change)
        assert len(touched) == 1
        now = {r.k: r.text for r in store.read().collect()}
        assert len(now) == 40 and now["k3"] == "new" and now["k5"] == first[5][1]
    after = store.commits.last()[1]["buckets"]
    assert [b for b in before if before[b] != after[b]] == [str(touched[0])]
    assert store.upsert(change.where("false")) == []


def test_registration_documents_equal_latest_registrations(spark, sf001, topics, scratch_dir):
    root, rest = topics
    run = os.path.join(scratch_dir, "run")
    streams.run_registration_log(spark, root, run, ONE_FILE_PER_BATCH)
    rest()
    streams.run_registration_log(spark, root, run, ONE_FILE_PER_BATCH)
    want = latest_registration(inputs.registration_log(spark, sf001))
    got = streams.registration_documents(spark, run).read().select(*want.columns)
    assert_same_multiset(spark_rows(got, want.columns), spark_rows(want, want.columns))


def test_merged_changes_bound_what_is_read(spark, scratch_dir, monkeypatch):
    """Every batch changes a few of 50 keys; a merge breaks off in between."""
    out, now = f"{scratch_dir}/users", {}
    broken = CommitLog.add
    for batch in range(30):
        keys = range(50) if batch == 0 else [batch % 50, (7 * batch) % 50, None]
        rows = [(k, f"v{batch}") for k in dict.fromkeys(keys)]
        now.update(rows)
        spark.createDataFrame(rows, "k int, v string").coalesce(1).write.mode("overwrite").parquet(f"{out}/_batch={batch}")
        if batch == 12:
            monkeypatch.setattr(CommitLog, "add", lambda *_: 1 / 0)
            monkeypatch.setattr(state, "MOST_SETS", 1)
            with pytest.raises(ZeroDivisionError):
                state.compact(spark, out, ["k"])
            monkeypatch.setattr(CommitLog, "add", broken)
            monkeypatch.setattr(state, "MOST_SETS", 50)
        else:
            state.compact(spark, out, ["k"])
        if batch % 5 == 0 or batch == 29:
            current = state.read_changes(spark, out, ["k"], "k int, v string")
            assert dict(map(tuple, current.collect())) == now
    read = {f.split("/_batch=")[-1].split("/")[0] for f in current.inputFiles() if "/_batch=" in f}
    assert len(read) < 20 and len(glob.glob(f"{out}/_batch=*")) == 30
    assert state.read_changes(spark, f"{scratch_dir}/none", ["k"], "k int, v string").where(F.col("k") > 0).count() == 0
