"""Reports against plain-Python versions over the collected silver rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from compare import assert_same_multiset, spark_rows
from fonda.operators.guide import restaurant_guide
from fonda.plans import inputs, jobs, streams


def check(got, want) -> None:
    want = list(want)
    assert want
    assert_same_multiset(spark_rows(got, got.columns), want)


def fold(text: str) -> str:
    return text.lower().strip()


@pytest.fixture(scope="module")
def searches(spark, sf001):
    return inputs.searches(spark, sf001).collect()


@pytest.fixture(scope="module")
def log(spark, sf001):
    return inputs.search_log(spark, sf001).collect()


@pytest.fixture(scope="module")
def registered(spark, sf001):
    return {r.user_id: r.timestamp for r in inputs.registrations(spark, sf001).collect()}


@pytest.fixture(scope="module")
def restaurants(spark, sf001):
    return inputs.restaurants(spark, sf001).collect()


def test_theme_reports(spark, sf001, searches):
    themes, days, hours = defaultdict(list), Counter(), Counter()
    for r in searches:
        if r.search_theme is not None:
            themes[r.search_theme].append(r)
            days[r.date, r.search_theme] += r.date is not None
            hours[r.search_theme, r.timestamp and r.timestamp.hour] += r.timestamp is not None
    check(
        jobs.search_theme_totals(spark, sf001),
        [(t, len(rows), sum(r.timestamp is not None for r in rows), len({r.user_id for r in rows} - {None})) for t, rows in themes.items()],
    )
    check(jobs.daily_searches_by_theme(spark, sf001), [(*k, n) for k, n in days.items() if n])
    timed = Counter(r.search_theme for r in searches if r.timestamp)
    check(jobs.search_hour_of_day_profile(spark, sf001), [(*k, n, n / timed[k[0]]) for k, n in hours.items() if n])


def test_user_reports(spark, sf001, searches, registered):
    counts, users, days = defaultdict(Counter), defaultdict(list), defaultdict(list)
    for r in searches:
        if r.date is not None:
            days[r.date].append(r.user_id)
        if r.user_id is not None:
            users[r.user_id].append(r)
            if r.search_theme is not None:
                counts[r.search_theme][r.user_id] += r.timestamp is not None
    check(jobs.daily_active_searchers(spark, sf001), [(d, len(u), len(set(u) - {None})) for d, u in days.items()])
    ranked = {t: sorted(c.items(), key=lambda x: (-x[1], x[0]))[:5] for t, c in counts.items()}
    check(jobs.top_searchers_per_theme(spark, sf001), [(t, i + 1, u, n) for t, top in ranked.items() for i, (u, n) in enumerate(top)])
    own = defaultdict(dict)
    for theme, c in counts.items():
        for user, n in c.items():
            own[user][theme] = n
    check(jobs.top_theme_per_user(spark, sf001), [(u, *min(c.items(), key=lambda x: (-x[1], x[0]))) for u, c in own.items()])
    check(jobs.unregistered_searchers(spark, sf001), [(u, len(rows)) for u, rows in users.items() if u not in registered])
    summary, early = [], []
    for user, rows in users.items():
        times = [r.timestamp for r in rows if r.timestamp]
        summary.append((user, len(rows), len({r.search_theme for r in rows} - {None}), min(times, default=None), max(times, default=None), user in registered))
        before = [t for t in times if registered.get(user) and t < registered[user]]
        if before:
            early.append((user, registered[user], len(before), min(before)))
    check(jobs.user_search_summary(spark, sf001), summary)
    check(jobs.searches_before_registration(spark, sf001), early)
    most = Counter({u: len(rows) for u, rows in users.items()})
    check(jobs.approx_top_searchers(spark, sf001), [(u, n) for u, n in most.items() if n >= 0.01 * sum(most.values())])


def test_theme_pairs(spark, sf001, searches):
    held = defaultdict(set)
    for r in searches:
        if r.user_id is not None and r.search_theme is not None and fold(r.search_theme):
            held[r.user_id].add(fold(r.search_theme))
    holders = Counter(t for s in held.values() for t in s)
    shared = Counter(p for s in held.values() for p in combinations(sorted(s), 2))
    check(jobs.theme_affinity_pairs(spark, sf001), [(a, b, n, n / (holders[a] + holders[b] - n)) for (a, b), n in shared.items()])


def test_message_reports(spark, sf001, log):
    lags, keys, spellings = Counter(), defaultdict(list), defaultdict(Counter)
    for r in log:
        if r.theme is not None:
            spellings[fold(r.theme)][r.theme] += 1
        if r.search_date is not None:
            keys[r.route_user, r.route_date, r.route_time].append(r)
            try:
                day = dt.datetime.fromisoformat(r.search_date.replace("Z", "")).date()
            except ValueError:
                continue
            lags[(r.arrival.date() - day).days] += 1
    check(jobs.search_arrival_lag(spark, sf001), lags.items())
    last = {k: max(rows, key=lambda r: (r.arrival, r.partition, r.offset)).theme for k, rows in keys.items()}
    check(
        jobs.search_key_conflicts(spark, sf001),
        [(*k, len(rows), len({r.theme for r in rows}), last[k]) for k, rows in keys.items() if len({r.theme for r in rows}) > 1],
    )
    check(jobs.theme_label_variants(spark, sf001), [(t, len(c), sum(c.values())) for t, c in spellings.items() if len(c) > 1])


def test_registration_reports(spark, sf001, registered):
    days = Counter(t.date() for t in registered.values() if t)
    total, running = 0, []
    for day in sorted(days):
        total += days[day]
        running.append((day, days[day], total))
    check(jobs.cumulative_registrations(spark, sf001), running)
    check(streams.registered_user_ids(spark, sf001), [(u,) for u in registered])
    versions = defaultdict(list)
    for r in inputs.registration_log(spark, sf001).collect():
        versions[r.user_id].append(r)
    want = []
    for user, rows in versions.items():
        if len({(r.name, r.register_date) for r in rows}) > 1:
            final = max(rows, key=lambda r: (r.arrival, r.partition, r.offset))
            want.append((user, len(rows), len({r.register_date for r in rows}), final.name, final.register_date))
    check(jobs.registration_conflicts(spark, sf001), want)


def test_restaurant_rankings(spark, sf001, restaurants):
    entries = defaultdict(list)
    for r in inputs.cuisines(spark, sf001).collect():
        entries[r.type].append(r)

    def best(r):
        return (r.rating is None, -(r.rating or 0), r.restaurant_id, r.type)

    check(
        jobs.kpi_top_per_cuisine(spark, sf001),
        [(t, r.restaurant_id, r.name, r.rating) for t, rows in entries.items() for r in sorted(rows, key=best)[:5]],
    )
    every = sorted((r for rows in entries.values() for r in rows), key=best)[:10]
    check(jobs.kpi_top_overall(spark, sf001), [(r.restaurant_id, r.name, r.type, r.rating) for r in every])
    top = sorted(restaurants, key=lambda r: (r.rating is None, -(r.rating or 0), r.restaurant_id))[:10]
    check(jobs.top_rated_restaurants(spark, sf001), [(r.restaurant_id, r.name, r.type, r.rating, r.source) for r in top])
    names = defaultdict(Counter)
    for r in restaurants:
        if r.source in ("Yelp", "Foursquare") and r.name and fold(r.name):
            names[fold(r.name)][r.source] += 1
    check(jobs.provider_name_overlap(spark, sf001), [(n, c["Yelp"], c["Foursquare"]) for n, c in names.items() if len(c) == 2])
    lacking = Counter()
    columns = ["name", "direction", "number", "email", "rating", "comments", "open_hours", "type", "key_words", "photo_urls"]
    for r in restaurants:
        lacking.update({(r.source, c): int(not r[c]) for c in columns})
    rows = Counter(r.source for r in restaurants)
    check(jobs.listing_quality_profile(spark, sf001), [(s, c, rows[s], n) for (s, c), n in lacking.items()])


def test_sketches_are_near_the_exact_counts(spark, sf001, searches):
    users, days = defaultdict(set), defaultdict(set)
    for r in searches:
        if r.user_id is not None:
            users[r.search_theme].add(r.user_id)
            days[r.date].add(r.user_id)
    for got, exact in ((jobs.approx_distinct_searchers_per_theme, users), (jobs.approx_daily_active_searchers, days)):
        rows = got(spark, sf001).collect()
        assert {r[0] for r in rows} == set(exact) - {None}
        assert all(abs(r[1] - len(exact[r[0]])) <= max(1, 0.05 * len(exact[r[0]])) for r in rows)


def test_demand_map_merges_small_groups(spark, sf001, searches):
    left, want = defaultdict(list), []
    for r in searches:
        lat, lon = r.coordinates.latitude, r.coordinates.longitude
        if None not in (r.user_id, r.timestamp, r.search_theme, lat, lon) and fold(r.search_theme):
            day = r.timestamp.date()
            key = (day - dt.timedelta(days=day.weekday()), fold(r.search_theme), math.floor(lat * 100), math.floor(lon * 100))
            left[key].append(r.user_id)
    for level in range(4):
        wider = defaultdict(list)
        for (week, theme, a, b), users in left.items():
            if len(set(users)) >= 10:
                want.append((week, theme, level, a, b, len(users), len(set(users))))
            else:
                wider[week, theme, a // 2, b // 2] += users
        left = wider
    check(jobs.demand_map_release(spark, sf001), want)


def test_guide_ranks_by_standing(spark):
    # Made-up places: ratings on two scales, one place without any, one without a cuisine.
    rows = [("a", "A", 4.0, 9.0, ["x", "y"]), ("b", "B", 4.0, None, ["x"]), ("c", None, 3.0, 1.0, ["x"]), ("d", "D", None, None, ["x"]), ("e", "E", 5.0, None, [])]
    places = spark.createDataFrame(rows, "place_id string, name string, yelp_rating double, foursquare_rating double, cuisines array<string>")
    # Of four places that Yelp rates, one is below a and b, which are level; two places have the other rating.
    a, b, c = round((0.5 + 0.75) / 2, 6), 0.5, round((0.125 + 0.25) / 2, 6)
    check(restaurant_guide(places), [("x", 1, "a", "A", a), ("y", 1, "a", "A", a), ("x", 2, "b", "B", b), ("x", 3, "c", None, c)])
