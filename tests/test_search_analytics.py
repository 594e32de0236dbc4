"""Search analytics against plain-Python versions over the collected silver rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter, defaultdict

import pytest

from compare import assert_same_multiset, spark_rows
from fonda.operators.sessions import user_search_sessions
from fonda.plans import inputs, jobs


@pytest.fixture(scope="module")
def silver(spark, sf001):
    return inputs.searches(spark, sf001).collect()


def test_sessions_equal_brute_force(spark, sf001, silver):
    by_user = defaultdict(list)
    for r in silver:
        if r.user_id is not None and r.timestamp is not None:
            by_user[r.user_id].append((r.timestamp, r.search_theme))
    want = []
    for user, items in by_user.items():
        items.sort(key=lambda x: x[0])
        sessions = [[items[0]]]
        for prev, item in zip(items, items[1:]):
            if item[0] - prev[0] > dt.timedelta(minutes=30):
                sessions.append([])
            sessions[-1].append(item)
        for s in sessions:
            themes = sorted({t for _, t in s if t is not None}, key=lambda t: t.encode("utf-8"))
            want.append((user, s[0][0], s[-1][0], len(s), themes))
    got = jobs.user_search_sessions(spark, sf001)
    assert_same_multiset(spark_rows(got, ["user_id", "session_start", "session_end", "searches", "themes"]), want)


def test_sessions_small_cases(spark):
    # Made-up searches: an exact 30-minute gap, equal times, a hot user crossing hours.
    t = dt.datetime(2025, 3, 1, 9, 50)
    rows = [
        ("u1", t, "pizza"), ("u1", t + dt.timedelta(minutes=30), "sushi"),
        ("u1", t + dt.timedelta(minutes=60, seconds=1), None), ("u1", t + dt.timedelta(minutes=60, seconds=1), "Pizza"),
        ("u2", t, None),
    ] + [("hot", t + dt.timedelta(minutes=7 * i), "tacos") for i in range(40)]
    df = spark.createDataFrame(rows, "user_id string, timestamp timestamp_ntz, search_theme string")
    got = sorted(tuple(r) for r in user_search_sessions(df).collect())
    assert got == sorted([
        ("u1", t, t + dt.timedelta(minutes=30), 2, ["pizza", "sushi"]),
        ("u1", t + dt.timedelta(minutes=60, seconds=1), t + dt.timedelta(minutes=60, seconds=1), 2, ["Pizza"]),
        ("u2", t, t, 1, []),
        ("hot", t, t + dt.timedelta(minutes=7 * 39), 40, ["tacos"]),
    ])


def test_density_grid_equals_brute_force(spark, sf001, silver):
    cells = defaultdict(list)
    for r in silver:
        c = r.coordinates
        if c is not None and c.latitude is not None and c.longitude is not None:
            cells[(math.floor(c.latitude * 100), math.floor(c.longitude * 100))].append(r)
    want = []
    for (a, b), rs in cells.items():
        themes = Counter(r.search_theme for r in rs if r.search_theme is not None)
        top = min(themes, key=lambda t: (-themes[t], t.encode("utf-8"))) if themes else None
        want.append((a, b, len(rs), len({r.user_id for r in rs if r.user_id is not None}), top))
    got = jobs.search_density_grid(spark, sf001)
    assert_same_multiset(spark_rows(got, ["cell_lat", "cell_lon", "searches", "users", "top_theme"]), want)


def test_retention_equals_brute_force(spark, sf001, silver):
    regs = {r.user_id: r.timestamp for r in inputs.registrations(spark, sf001).collect() if r.timestamp is not None}

    def monday(ts):
        d = ts.date()
        return d - dt.timedelta(days=d.weekday())

    cohort = {u: monday(ts) for u, ts in regs.items()}
    sizes = Counter(cohort.values())
    active = defaultdict(set)
    for r in silver:
        if r.user_id in cohort and r.timestamp is not None:
            off = (monday(r.timestamp) - cohort[r.user_id]).days // 7
            if off >= 0:
                active[(cohort[r.user_id], off)].add(r.user_id)
    want = [(c, o, sizes[c], len(us), len(us) / sizes[c]) for (c, o), us in active.items()]
    got = jobs.weekly_retention_cohorts(spark, sf001)
    assert_same_multiset(
        spark_rows(got, ["cohort_week", "week_offset", "cohort_users", "active_users", "retention"]), want
    )


def test_impossible_travel_equals_walk_through_each_users_searches(spark, sf001):
    from test_geo import _hav

    users = defaultdict(list)
    for r in jobs.silver_searches_build(spark, sf001).collect():
        if r.user_id is not None and r.timestamp and r.coordinates.latitude is not None and r.coordinates.longitude is not None:
            users[r.user_id].append((r.timestamp, r.coordinates.latitude, r.coordinates.longitude))
    want = []
    for user, searches in users.items():
        searches.sort()
        jumps = []
        for a, b in zip(searches, searches[1:]):
            km, hours = _hav(a[1:], b[1:]), (b[0] - a[0]).total_seconds() / 3600
            if km > 1 and km > 150 * hours:
                jumps.append(b[0])
        if jumps:
            want.append((user, len(searches), len(jumps), len(jumps) / len(searches), min(jumps), max(jumps)))
    got = jobs.impossible_travel_users(spark, sf001)
    assert want and sorted(map(tuple, got.collect())) == sorted(want)


def test_schema_inventory_of_made_up_messages(spark):
    from fonda.operators.messages import message_schema_inventory
    from fonda.schemas import MESSAGE

    values = [b'{"a": 1, "b": {"c": null, "a": [{"x": 1}]}}', b'{"a": "x", "a": true}', b'{"a": NaN}', b"[1]", b"", None, b"\xff", b'{"user_id": 2.5, "A": {}}']
    times = [dt.datetime(2025, 3, 1, 0, i) for i in range(len(values))]
    rows = spark.createDataFrame([(0, i, t, v) for i, (t, v) in enumerate(zip(times, values))], MESSAGE)
    got = {tuple(r)[1:4] + (r.declared,) for r in message_schema_inventory({"search": rows}).collect()}
    assert got == {
        ("a", "number", 1, False), ("b", "object", 1, False), ("b.c", "null", 1, False), ("b.a", "array", 1, False), ("a", "boolean", 1, False),
        ("user_id", "number", 1, True), ("A", "object", 1, False),
    }
