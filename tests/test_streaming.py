"""Streaming jobs: results independent of micro-batch boundaries and restarts.

Each topic is split into four Parquet files; the first run sees two of them
(one file per micro-batch), the second run resumes from the same checkpoint
after the other two arrive. The final state must equal the batch job over
the whole table.
"""

from __future__ import annotations

import os
import shutil
import time

import pytest

from compare import assert_same_multiset, spark_rows
from fonda.operators.registrations import latest_registration
from fonda.plans import inputs, jobs, streams

ONE_FILE_PER_BATCH = {"maxFilesPerTrigger": "1"}


def _split_topic(spark, src_root, name, dest_root):
    staged = os.path.join(dest_root, "staged", name)
    (
        spark.read.parquet(f"{src_root}/{name}.parquet")
        .repartitionByRange(4, "timestamp", "partition", "offset")
        .write.parquet(staged)
    )
    return sorted(f for f in os.listdir(staged) if f.endswith(".parquet")), staged


def _deliver(files, staged, topic_dir):
    os.makedirs(topic_dir, exist_ok=True)
    for f in files:
        # A file stream takes files by age, so each is a second younger than the last.
        age = time.time() - 100 + len(os.listdir(topic_dir))
        shutil.copy(os.path.join(staged, f), os.path.join(topic_dir, f))
        os.utime(os.path.join(topic_dir, f), (age, age))


@pytest.fixture()
def topics(spark, sf001, scratch_dir):
    """A lake root whose two topics arrive in two deliveries."""
    root = os.path.join(scratch_dir, "lake")
    parts = {}
    for name in ("registration_messages", "search_messages"):
        files, staged = _split_topic(spark, sf001, name, scratch_dir)
        assert len(files) == 4
        parts[name] = (files, staged, os.path.join(root, f"{name}.parquet"))
        _deliver(files[:2], staged, parts[name][2])

    def deliver_rest():
        for files, staged, topic_dir in parts.values():
            _deliver(files[2:], staged, topic_dir)

    return root, deliver_rest


def _twice(spark, job, root, deliver_rest, scratch_dir):
    run = os.path.join(scratch_dir, "run")
    job(spark, root, run_dir=run, options=ONE_FILE_PER_BATCH).count()
    deliver_rest()
    return job(spark, root, run_dir=run, options=ONE_FILE_PER_BATCH)


def test_registration_log_survives_restart(spark, sf001, topics, scratch_dir):
    root, rest = topics
    got = _twice(spark, streams.registration_stream_ingest, root, rest, scratch_dir)
    want = inputs.registration_log(spark, sf001)
    cols = want.columns
    assert_same_multiset(spark_rows(got, cols), spark_rows(want, cols))


def test_search_log_survives_restart(spark, sf001, topics, scratch_dir):
    root, rest = topics
    got = _twice(spark, streams.search_stream_ingest, root, rest, scratch_dir)
    want = jobs.search_log(spark, sf001)
    cols = want.columns
    assert_same_multiset(spark_rows(got, cols), spark_rows(want, cols))
    folders = [d for d in os.listdir(os.path.join(scratch_dir, "run", "log")) if d.startswith("event_day=")]
    assert len(folders) > 50


def test_registration_upsert_equals_batch(spark, sf001, topics, scratch_dir):
    root, rest = topics
    got = _twice(spark, streams.registration_stream_upsert, root, rest, scratch_dir)
    want = latest_registration(inputs.registration_log(spark, sf001))
    cols = want.columns
    assert_same_multiset(spark_rows(got, cols), spark_rows(want, cols))


def test_daily_registrations_equal_batch(spark, sf001, topics, scratch_dir):
    root, rest = topics
    got = _twice(spark, streams.streaming_daily_registrations, root, rest, scratch_dir)
    want = jobs.kpi_daily_registrations(spark, sf001)
    cols = want.columns
    assert_same_multiset(spark_rows(got, cols), spark_rows(want, cols))


def test_searches_by_user_theme_equal_batch(spark, sf001, topics, scratch_dir):
    root, rest = topics
    got = _twice(spark, streams.streaming_searches_by_user_theme, root, rest, scratch_dir)
    want = jobs.kpi_searches_by_user_theme(spark, sf001)
    cols = want.columns
    assert_same_multiset(spark_rows(got, cols), spark_rows(want, cols))


def test_sessions_equal_batch(spark, sf001, topics, scratch_dir):
    root, rest = topics
    got = _twice(spark, streams.streaming_user_sessions, root, rest, scratch_dir)
    want = jobs.user_search_sessions(spark, sf001)
    cols = want.columns
    assert_same_multiset(spark_rows(got, cols), spark_rows(want, cols))


def test_hourly_volume_equals_brute_force(spark, sf001, topics, scratch_dir):
    from collections import Counter

    root, rest = topics
    got = _twice(spark, streams.streaming_hourly_search_volume, root, rest, scratch_dir)
    times = (
        jobs.search_log(spark, sf001)
        .selectExpr("try_cast(search_date AS timestamp_ntz) AS t")
        .where("t IS NOT NULL")
        .collect()
    )
    want = Counter(r.t.replace(minute=0, second=0, microsecond=0) for r in times)
    assert_same_multiset(spark_rows(got, ["window_start", "searches"]), list(want.items()))
