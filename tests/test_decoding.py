"""Message decoding, routing and time parsing on made-up messages."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from fonda.functions.time import parse_ntz
from fonda.operators.registrations import silver_registrations
from fonda.operators.searches import silver_searches
from fonda.schemas import MESSAGE
from fonda.sources.messages import decode_registrations, decode_searches

T0 = dt.datetime(2025, 3, 1, 12, 0, 0)


def _messages(spark, values):
    rows = [(0, i, T0 + dt.timedelta(minutes=i), v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, MESSAGE)


def test_parse_ntz_variants(spark):
    texts = [
        "2025-03-01T10:11:12.123456", "2025-03-01T10:11:12", "2025-03-01T10:11:12Z",
        "2025-03-01T10:11:12+02:00", "2025-03-01", "2025-02-30T10:00:00", "01/03/2025 10:00", None,
    ]
    got = [r[0] for r in spark.createDataFrame([(t,) for t in texts], "t string").select(parse_ntz(F.col("t"))).collect()]
    assert got == [
        dt.datetime(2025, 3, 1, 10, 11, 12, 123456), dt.datetime(2025, 3, 1, 10, 11, 12),
        dt.datetime(2025, 3, 1, 10, 11, 12), dt.datetime(2025, 3, 1, 10, 11, 12),
        dt.datetime(2025, 3, 1), None, None, None,
    ]


def test_search_reasons_and_routing(spark):
    # Made-up search payloads, broken ones included.
    values = [
        b'{"user_id": "u1", "coordinates": {"latitude": 40.1, "longitude": -3.7}, "theme": "pizza", "search_date": "2025-03-01T10:00:00"}',
        b'{bad',
        b'',
        b'null',
        "{\"user_id\": \"u2\"}".encode("utf-16"),
        b'{"user_id": null, "theme": " Pizza", "search_date": null}',
        b'{"user_id": "u3", "search_date": "2025-03-01 10:00:00"}',
        b'{"user_id": "u4", "coordinates": {"latitude": 40.2}, "search_date": "2025-03-02T09:30:00Z"}',
        None,
    ]
    got = decode_searches(_messages(spark, values)).orderBy("offset").collect()
    reasons = [r.reason for r in got]
    assert reasons == [None, "malformed", "malformed", "malformed", "malformed", None, "bad_search_date", None, "malformed"]
    assert (got[0].route_user, got[0].route_date, got[0].route_time) == ("u1", "2025-03-01", "10:00:00")
    assert got[5].route_user == "unknown" and got[5].user_id is None
    assert got[5].route_date == "2025-03-01" and got[5].route_time == "12:05:00.000000"
    assert (got[7].latitude, got[7].longitude, got[7].route_time) == (40.2, None, "09:30:00Z")


def test_last_arrival_wins_and_undated_never_merge(spark):
    values = [
        b'{"user_id": "u1", "theme": "pizza", "search_date": "2025-03-01T10:00:00"}',
        b'{"user_id": "u1", "theme": "sushi", "search_date": "2025-03-01T10:00:00"}',
        b'{"user_id": "u1", "theme": "pizza", "search_date": "2025-03-01T10:00:00"}',
        b'{"user_id": "u2", "theme": "tacos"}',
        b'{"user_id": "u2", "theme": "tacos"}',
    ]
    log = decode_searches(_messages(spark, values)).where("reason IS NULL").withColumn("arrival", F.col("arrival"))
    rows = sorted((r.user_id, r.search_theme, r.timestamp) for r in silver_searches(log).collect())
    assert rows == [("u1", "pizza", dt.datetime(2025, 3, 1, 10)), ("u2", "tacos", None), ("u2", "tacos", None)]


def test_registrations_last_arrival(spark):
    values = [
        b'{"user_id": "u1", "name": "Ana", "register_date": "2025-03-05T10:00:00"}',
        b'{"user_id": "u1", "name": "Ana B", "register_date": "2025-03-01T09:00:00"}',
        b'{"name": "no id"}',
        b'{"user_id": "u2", "name": " Bo\\t", "register_date": "05/03/2025 10:00"}',
    ]
    decoded = decode_registrations(_messages(spark, values))
    assert [r.reason for r in decoded.orderBy("offset").collect()] == [None, None, "missing_user_id", None]
    silver = {r.user_id: r for r in silver_registrations(decoded.where("reason IS NULL")).collect()}
    assert silver["u1"].user_name == "Ana B" and silver["u1"].timestamp == dt.datetime(2025, 3, 1, 9)
    assert silver["u2"].user_name == " Bo\t" and silver["u2"].timestamp is None


def test_kpis_accept_event_field_names(spark):
    from fonda.operators.registrations import kpi_daily_registrations
    from fonda.operators.searches import kpi_searches_by_user_theme

    regs = spark.createDataFrame(
        [("u1", "2025-03-01T10:00:00"), ("u2", "2025-03-01"), ("u3", None)], "user_id string, register_date string"
    )
    assert [tuple(r) for r in kpi_daily_registrations(regs).collect()] == [(dt.date(2025, 3, 1), 2)]
    searches = spark.createDataFrame([("u1", "pizza", T0)], "user_id string, theme string, timestamp timestamp_ntz")
    assert [tuple(r) for r in kpi_searches_by_user_theme(searches).collect()] == [("pizza", "u1", 1)]


def test_validity_is_judged_apart_from_field_types(spark):
    # Made-up payloads: mistyped fields, text after the object, two objects, single quotes.
    values = [
        b'{"user_id": "u1", "coordinates": {"latitude": "north", "longitude": 2}, "search_date": "2025-03-01T10:00:00"}',
        b'{"user_id": "u1", "coordinates": "here", "search_date": "2025-03-01T10:00:00"}',
        b'{"user_id": "u"} junk',
        b'{"user_id": "u"}, {"user_id": "v"}',
        b"{'user_id': 'u'}",
        b'[{"user_id": "u"}]',
        b' {"user_id": "u"}\n',
        b'{"user_id": "old", "user_id": "new", "coordinates": {"latitude": 1, "latitude": 2}}',
    ]
    got = decode_searches(_messages(spark, values)).orderBy("offset").collect()
    assert [r.reason for r in got] == [None, None, "malformed", "malformed", "malformed", "malformed", None, None]
    assert (got[7].user_id, got[7].latitude) == ("new", 2.0)
    assert (got[0].latitude, got[0].longitude) == (None, 2.0) and got[1].latitude is None
