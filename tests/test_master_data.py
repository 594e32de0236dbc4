"""Business matching, master records, rating history and repairs, on made-up rows."""

from __future__ import annotations

import datetime as dt

from fonda.operators.matching import master_records, matched_businesses
from fonda.operators.reviews import review_repeats_by_restaurant
from fonda.operators.searches import canonical_themes
from fonda.operators.trends import cuisine_rating_trend
from fonda.plans import jobs, layers
from fonda.schemas import RESTAURANT
from fonda.sources.messages import repaired_searches
from fonda.sinks.tables import publish_files, read_current


def test_businesses_match_through_clusters(spark):
    rows = "business_id string, restaurant_id string"
    yelp = spark.createDataFrame([("y1", "a"), ("y1", "b"), ("y2", "c")], rows)
    foursquare = spark.createDataFrame([("f1", "b"), ("f1", "d"), ("f2", "e")], rows)
    clusters = spark.createDataFrame([("a", "a"), ("b", "a"), ("c", "c"), ("d", "a"), ("e", "e")], "restaurant_id string, cluster_id string")
    assert [tuple(r) for r in matched_businesses(yelp, foursquare, clusters).collect()] == [("y1", "f1")]


def test_master_record_takes_the_agreed_values(spark):
    def row(id, source, **given):
        empty = {"name": "", "direction": "", "number": "0", "email": "", "rating": 0.0, "comments": None, "open_hours": "", "type": "", "key_words": [], "photo_urls": None}
        return {"restaurant_id": id, "source": source} | empty | given

    rows = [
        row("a", "Yelp", name="Bar Sol", rating=4.0, type="Tapas, Pizza"),
        row("b", "Yelp", name="bar sol", rating=3.0, number="931234567", type="pizza"),
        row("c", "Foursquare", name="bar sol", rating=0.0),
        row("d", "OpenData", name="Other"),
    ]
    silver = spark.createDataFrame([tuple(r[f.name] for f in RESTAURANT.fields) for r in rows], RESTAURANT)
    clusters = spark.createDataFrame([("a", "a"), ("b", "a"), ("c", "a"), ("d", "d")], "restaurant_id string, cluster_id string")
    got = {r.place_id: r for r in master_records(silver, clusters).collect()}
    sol = got["a"]
    assert (sol.name, sol.number, sol.email, sol.comments) == ("bar sol", "931234567", None, None)
    assert (sol.yelp_rating, sol.foursquare_rating, sol.listings) == (3.5, None, 3)
    assert (sol.cuisines, sol.sources) == (["pizza", "tapas"], ["Foursquare", "Yelp"])
    assert (got["d"].cuisines, got["d"].number, got["d"].listings) == ([], None, 1)


def test_master_records_hold_every_silver_row(spark, sf0001):
    total = layers.restaurant_master_build(spark, sf0001).agg({"listings": "sum"}).first()[0]
    assert total == jobs.silver_with_areas(spark, sf0001).count()


def brute_force_trend(calls):
    """Ask for each week and business which state is the latest before the week's end."""
    seen = [(at, i, -p, b) for i, (at, businesses) in enumerate(calls) for p, b in enumerate(businesses) if b[0]]
    monday = [at.date() - dt.timedelta(days=at.weekday()) for at, *_ in seen]
    week, out = min(monday), {}
    while week <= max(monday):
        end = dt.datetime.combine(week, dt.time()) + dt.timedelta(days=7)
        for id in {b[0] for at, _, _, b in seen if at < end}:
            _, rating, types = max(s for s in seen if s[0] < end and s[3][0] == id)[3]
            for cuisine in types.lower().split(","):
                out.setdefault((week, cuisine.strip()), []).append(rating or 0.0)
        week += dt.timedelta(days=7)
    return {k: (len(v), sum(v) / len(v)) for k, v in out.items()}


def test_rating_trend_equals_brute_force(spark):
    calls = [
        (dt.datetime(2025, 3, 3, 9), [("a", 4.0, "Pizza,pizza"), ("b", 3.5, "Sushi"), ("", 1.0, "x")]),
        (dt.datetime(2025, 3, 9, 23, 59), [("a", 4.5, "Pizza"), ("a", 1.0, "Pizza")]),
        (dt.datetime(2025, 3, 26, 9), [("b", 2.0, "Pizza"), ("c", 5.0, "")]),
        (dt.datetime(2025, 4, 9, 9), [("a", 4.5, "Tapas")]),
    ]
    element = "struct<{0} string, rating double, categories array<struct<{1} string>>>"
    rows = [(i, at, [(b[0], b[1], [(b[2],)]) for b in businesses]) for i, (at, businesses) in enumerate(calls)]
    yelp = spark.createDataFrame(rows, f"response_id long, requested_at timestamp, businesses array<{element.format('id', 'title')}>")
    foursquare = spark.createDataFrame([], f"response_id long, requested_at timestamp, results array<{element.format('fsq_id', 'name')}>")
    got = cuisine_rating_trend(yelp, foursquare).collect()
    assert {r.source for r in got} == {"Yelp"}
    assert {(r.week_start, r.type): (r.restaurant_count, r.avg_rating) for r in got} == brute_force_trend(calls)


def test_repeated_reviews_are_counted_per_day(spark):
    rows = [("A", ["x", "x", "x", None]), ("A", ["x", "y", None, None]), ("A ", ["", "", " ", "z"])]
    samples = spark.createDataFrame(rows, "restaurant string, reviews array<string>")
    got = {r.restaurant: tuple(r)[1:] for r in review_repeats_by_restaurant(samples).collect()}
    assert got == {"A": (2, 8, 2, 1, 0.25), "A ": (1, 4, 1, 1, 0.25)}


def test_theme_map_has_each_spelling_once(spark):
    log = spark.createDataFrame([("Pizza",), ("pizza\t",), ("Pizza",), (" ",), (None,)], "theme string")
    assert {tuple(r) for r in canonical_themes(log).collect()} == {("Pizza", "pizza"), ("pizza\t", "pizza"), (" ", "")}


def test_only_dates_with_a_space_are_repaired(spark, scratch_dir):
    # Made-up search messages.
    dates = ["2025-03-01 10:00:00", "2025-03-01 10:00:00.5", "2025-03-01", "2025-02-30 10:00:00", "2025-03-01  10:00:00", "2025-03-01T10:00:00", "2025-03-01 10:00:00\\n"]
    rows = [(0, i, dt.datetime(2025, 3, 2), bytearray(f'{{"user_id": "u", "search_date": "{d}"}}'.encode())) for i, d in enumerate(dates)]
    messages = spark.createDataFrame(rows, "partition int, offset long, timestamp timestamp, value binary")
    got = {r.offset: (r.search_date, r.route_date, r.route_time) for r in repaired_searches(messages).collect()}
    assert got == {0: ("2025-03-01T10:00:00", "2025-03-01", "10:00:00"), 1: ("2025-03-01T10:00:00.5", "2025-03-01", "10:00:00.5")}

    from fonda.sources.messages import quarantine, valid_searches

    log, held = f"{scratch_dir}/log", f"{scratch_dir}/quarantine"
    publish_files(valid_searches(messages), log)
    publish_files(quarantine(None, messages), held)
    for _ in range(2):
        layers.replay_quarantine(spark, log, held)
        assert sorted(r.offset for r in read_current(spark, log).collect()) == [0, 1, 5]
        assert sorted(r.offset for r in read_current(spark, held).collect()) == [2, 3, 4, 6]
