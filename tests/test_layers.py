"""Writing the lake's layers: versions, catalog tables, golden KPIs, CSV round trips."""

from __future__ import annotations

import os

import pytest

from compare import assert_same_multiset, spark_rows
from fonda.operators.register import open_data_register_history
from fonda.plans import jobs, layers
from fonda.schemas import RESTAURANT
from fonda.sinks.csv import read_csv_dataset, write_csv_dataset
from fonda.sinks.tables import EmptySnapshotError, publish_files, publish_table, read_current, set_current
from fonda.sources.tables import read_table


def test_csv_round_trip_keeps_odd_text(spark, scratch_dir):
    # Made-up rows with the text a CSV writer tends to break.
    rows = [
        ("id1", 'Café "Central", Bar\n2nd line', " padded\t", "", None, 4.5, "", "", "a, b", ["a", None], []),
        ("id2", "", "", "", "", 0.0, "", "", "", [], None),
        ("id3", "back\\slash \\\"q\\\"", " nbsp ", None, "x@y", None, None, None, None, None, ["u"]),
    ]
    cols = [f.name for f in RESTAURANT.fields if f.name != "source"]
    df = spark.createDataFrame([r + ("Yelp",) for r in rows], RESTAURANT)
    write_csv_dataset(df, f"{scratch_dir}/r.csv")
    back = read_csv_dataset(spark, f"{scratch_dir}/r.csv", RESTAURANT)
    names = cols + ["source"]
    assert_same_multiset(spark_rows(back, names), spark_rows(df, names))


def test_restaurants_csv_reload_equals_silver(spark, sf001):
    got = layers.restaurants_csv_reload(spark, sf001)
    want = jobs.silver_restaurants_build(spark, sf001)
    cols = want.columns
    assert_same_multiset(spark_rows(got, cols), spark_rows(want, cols), digits=12)


def test_versions_refuse_empty_unless_forced(spark, scratch_dir):
    base = f"{scratch_dir}/snap"
    publish_files(spark.range(5), base)
    with pytest.raises(EmptySnapshotError):
        publish_files(spark.range(0), base)
    assert read_current(spark, base).count() == 5
    publish_files(spark.range(0), base, force=True)
    assert read_current(spark, base).count() == 0


def test_catalog_publish_replaces(spark, sf0001, scratch_dir):
    first = layers.listing_catalog_publish(spark, sf0001, table="test_yelp_listings", out=scratch_dir)
    n = first.count()
    again = layers.listing_catalog_publish(spark, sf0001, table="test_yelp_listings", out=scratch_dir)
    assert again.count() == n
    want = jobs.yelp_listing_ingest(spark, sf0001)
    assert_same_multiset(spark_rows(spark.table("test_yelp_listings"), want.columns), spark_rows(want, want.columns))
    publish_table(spark.range(3), "test_other_table", f"{scratch_dir}/other")
    publish_table(spark.createDataFrame([("a", 1.5)], "name string, score double"), "test_other_table", f"{scratch_dir}/other")
    assert [r.asDict() for r in spark.table("test_other_table").collect()] == [{"name": "a", "score": 1.5}]
    assert spark.table("test_yelp_listings").count() == n


def test_missing_source_is_skipped_and_reported(spark, sf0001, scratch_dir):
    lake = os.path.join(scratch_dir, "lake")
    layers.ingest_listing_snapshots(spark, sf0001, lake)
    # Point the open-data source at a version folder that does not exist.
    base = os.path.join(lake, "raw", "open_data_listings")
    set_current(spark, base, os.path.join(base, "v-missing"))
    report = layers.build_silver_restaurants(spark, lake)
    assert [r[1] for r in report if r[4] == "skipped"] == ["OpenData"]
    silver = read_current(spark, os.path.join(lake, "silver", "restaurants"))
    assert silver.where("source = 'OpenData'").count() == 0
    assert silver.count() > 0


def test_golden_tables_equal_kpis_and_are_sorted(spark, sf001, scratch_dir):
    lake = os.path.join(scratch_dir, "lake")
    report = layers.golden_kpis_build(spark, sf001, out=lake).collect()
    assert {r.dataset for r in report if r.step == "golden"} == set(layers.GOLDEN_KPIS)
    stats = read_current(spark, f"{lake}/golden/kpi_cuisine_stats")
    want = jobs.kpi_cuisine_stats(spark, sf001)
    assert_same_multiset(spark_rows(stats, want.columns), spark_rows(want, want.columns))
    counts = [r.restaurant_count for r in stats.collect()]
    assert counts == sorted(counts, reverse=True)
    daily = [r.register_date for r in read_current(spark, f"{lake}/golden/kpi_daily_registrations").collect()]
    assert daily == sorted(daily)
    kpi4 = read_current(spark, f"{lake}/golden/kpi_searches_by_user_theme")
    want4 = jobs.kpi_searches_by_user_theme(spark, sf001)
    assert_same_multiset(spark_rows(kpi4, want4.columns), spark_rows(want4, want4.columns))


def test_damaged_file_is_set_aside_and_repaired(spark, sf0001, scratch_dir):
    lake = os.path.join(scratch_dir, "lake")
    layers.ingest_listing_snapshots(spark, sf0001, lake)
    want = jobs.yelp_listing_ingest(spark, sf0001)
    base = os.path.join(lake, "raw", "yelp_listings")
    publish_files(want.repartition(4), base)
    assert layers.repair_listing_snapshot(spark, sf0001, lake) == {}
    files = sorted(f.removeprefix("file://") for f in read_current(spark, base).inputFiles())
    # Made-up damage: a file cut off halfway, and one with altered bytes inside.
    data = open(files[0], "rb").read()
    open(files[0], "wb").write(data[: len(data) // 2])
    data = bytearray(open(files[1], "rb").read())
    data[len(data) // 3 : len(data) // 3 + 40] = bytes(40)
    open(files[1], "wb").write(data)
    for f in files[:2]:
        crc = os.path.join(os.path.dirname(f), f".{os.path.basename(f)}.crc")
        if os.path.exists(crc):
            os.remove(crc)
    spark.catalog.clearCache()
    report = layers.build_silver_restaurants(spark, lake)
    assert {r[2].removeprefix("file://") for r in report if r[4] == "damaged"} == set(files[:2])
    assert read_current(spark, os.path.join(lake, "silver", "restaurants")).where("source = 'Yelp'").count() > 0
    set_current(spark, base, os.path.dirname(files[0]))
    damage = layers.repair_listing_snapshot(spark, sf0001, lake)
    assert len(damage) == 2 and all(damage.values())
    got = read_current(spark, base)
    assert_same_multiset(spark_rows(got, want.columns), spark_rows(want, want.columns))


def test_audit_balances_and_names_losses(spark, sf001, scratch_dir):
    lake = os.path.join(scratch_dir, "lake")
    audit = {r.source: r for r in layers.lake_layer_audit(spark, sf001, out=lake).collect()}
    assert set(audit) == {"Foursquare", "Yelp", "OpenData", "search", "registration"}
    assert all(r.balanced and r.received > 0 and r.merged > 0 for r in audit.values())
    assert audit["search"].silver == jobs.silver_searches_build(spark, sf001).count()
    assert audit["search"].rejected == jobs.message_quarantine(spark, sf001).where("topic = 'search'").count()
    snapshot = os.path.join(lake, "raw", "yelp_listings")
    publish_files(read_current(spark, snapshot).limit(10), snapshot)
    again = {r.source: r.balanced for r in layers.audit_layers(spark, sf001, lake, f"{lake}/events").collect()}
    assert again == {s: s != "Yelp" for s in again}


def test_register_history_grows_by_new_versions_only(spark, sf001, scratch_dir):
    register = read_table(spark, sf001, "city_listings")
    base = os.path.join(scratch_dir, "raw", "register_versions")
    first = layers.merge_register(spark, register.where("modified < '2025-04'"), base)
    files = set(read_current(spark, base).inputFiles())
    got = layers.open_data_register_history(spark, sf001, out=scratch_dir)
    assert first > 0 and files < set(read_current(spark, base).inputFiles())
    want = open_data_register_history(register)
    assert_same_multiset(spark_rows(got, want.columns), spark_rows(want, want.columns))
    assert layers.merge_register(spark, register, base) == 0
