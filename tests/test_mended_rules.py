"""Rules that depend on partitions, time zones and odd texts, on made-up rows."""

from __future__ import annotations

import datetime as dt

import pytest

from fonda.operators.registrations import registration_to_first_search
from fonda.operators.register import coordinate
from fonda.operators.reviews import dense_index
from fonda.operators.sessions import user_search_sessions
from fonda.plans import incremental
from fonda.schemas import LISTING_COLUMNS
from fonda.sinks.csv import read_csv_dataset, write_csv_dataset


@pytest.mark.parametrize("buckets", [4, 8, 16])
def test_row_numbers_follow_the_order(spark, buckets):
    corpus = spark.range(60_000).selectExpr("(id * 7919) % 1000003 AS review_id", "concat('text ', (id * 7919) % 1000003) AS Review")
    rows = dense_index(corpus, "review_id", "Review", buckets).orderBy("row_no").collect()
    assert [r.row_no for r in rows] == list(range(60_000))
    ids = [int(r.text.split()[1]) for r in rows]
    assert ids == sorted(ids)


@pytest.fixture()
def madrid(spark):
    spark.conf.set("spark.sql.session.timeZone", "Europe/Madrid")
    yield
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_durations_ignore_clock_changes(spark, madrid):
    # The clocks in Madrid skip the hour from 2:00 on 30 March 2025.
    times = [dt.datetime(2025, 3, 30, 1, 50), dt.datetime(2025, 3, 30, 3, 5)]
    searches = spark.createDataFrame([("u", t, "pizza") for t in times], "user_id string, timestamp timestamp_ntz, search_theme string")
    assert user_search_sessions(searches).count() == 2
    registrations = spark.createDataFrame([("u", "Ana", dt.datetime(2025, 3, 30, 1, 0))], "user_id string, user_name string, timestamp timestamp_ntz")
    late = searches.where("timestamp > timestamp_ntz '2025-03-30 02:00:00'")
    assert registration_to_first_search(late, registrations).first().seconds_to_first_search == 7500.0


def test_csv_keeps_odd_texts(spark, scratch_dir):
    rows = [(i, t) for i, t in enumerate(["\\N", "", None, "null", "a\nb"])]
    frame = spark.createDataFrame(rows, "i int, t string")
    write_csv_dataset(frame, f"{scratch_dir}/t.csv")
    got = [tuple(r) for r in read_csv_dataset(spark, f"{scratch_dir}/t.csv", frame.schema).collect()]
    assert sorted(got) == rows


def test_coordinates_are_numbers(spark):
    frame = spark.createDataFrame([("41,5",), ("NaN",), ("Infinity",), ("",), (None,)], "c string")
    assert [r[0] for r in frame.select(coordinate("c")).collect()] == [41.5, None, None, None, None]


def test_a_source_that_loses_its_last_row_leaves_nothing_behind(spark, scratch_dir):
    def listing(name):
        row = {c: None for c in LISTING_COLUMNS} | {"name": name}
        return spark.createDataFrame([tuple(row[c] for c in LISTING_COLUMNS)], schema)

    from fonda.operators.restaurants import merge_listings
    from fonda.schemas import RESTAURANT

    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for c in LISTING_COLUMNS for f in RESTAURANT.fields if f.name == c)
    table = f"{scratch_dir}/restaurants"
    incremental.write_silver_restaurants(merge_listings({"Yelp": listing("Bar Sol")}), table)
    new = {"Foursquare": listing("Bar Sol").union(listing("Bar Luna"))}
    assert incremental.merge_new_listings(spark, new, table) == {"appended": 1, "moved": 1}
    assert incremental.merge_new_listings(spark, new, table) == {"appended": 0, "moved": 0}
    got = sorted((r.name, r.source) for r in incremental.read_silver_restaurants(spark, table).collect())
    assert got == [("Bar Luna", "Foursquare"), ("Bar Sol", "Foursquare")]
