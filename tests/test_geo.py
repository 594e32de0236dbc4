"""Nearest places: the grid rounds against an all-pairs brute force."""

from __future__ import annotations

import json
import math
import os
import random
import subprocess
import sys
from collections import defaultdict

from compare import assert_same_multiset, spark_rows
from fonda.operators import geo, register
from fonda.operators.geo import nearest_places
from fonda.operators.searches import theme_access_by_area
from fonda.plans import inputs, jobs
from fonda.sources.tables import read_table

R = 6371.0088


def _hav(a, b):
    p1, p2 = math.radians(a[0]), math.radians(b[0])
    dl = math.radians(b[1]) - math.radians(a[1])
    h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(dl / 2) ** 2
    return 2 * R * math.asin(min(1.0, math.sqrt(h)))


def brute(points, places, k):
    out = []
    for pid, lat, lon in points:
        ranked = sorted(((_hav((lat, lon), (pl[1], pl[2])), pl[0]) for pl in places))
        out += [(pid, i + 1, pid_, d) for i, (d, pid_) in enumerate(ranked[:k])]
    return out


def test_small_cases(spark):
    # Made-up places: two tied at equal distance, one far away, one on the antimeridian.
    places = [("b", 40.0, -3.0), ("a", 40.0, -3.0), ("c", 40.001, -3.0), ("d", -33.0, 151.0), ("e", 0.0, 179.999)]
    points = [(1, 40.0, -3.0), (2, 40.0005, -3.0), (3, 0.0, -179.999), (4, 89.9, 0.0), (5, 40.0, -3.0)]
    got = nearest_places(
        spark.createDataFrame(points, "pid int, lat double, lon double"),
        spark.createDataFrame(places, "place_id string, lat double, lon double"),
        k=3,
    )
    assert_same_multiset(spark_rows(got, ["pid", "rank", "place_id", "distance_km"]), brute(points, places, 3))


def test_fewer_places_than_k(spark):
    places = [("only", 41.0, 2.0)]
    points = [(1, 41.1, 2.1)]
    got = nearest_places(
        spark.createDataFrame(points, "pid int, lat double, lon double"),
        spark.createDataFrame(places, "place_id string, lat double, lon double"),
        k=3,
    )
    assert_same_multiset(spark_rows(got, ["pid", "rank", "place_id", "distance_km"]), brute(points, places, 3))


def test_searches_against_brute_force(spark, sf0001):
    located = inputs.search_log(spark, sf0001, with_arrival=False).where("latitude IS NOT NULL AND longitude IS NOT NULL")
    points = [((r.partition, r.offset), r.latitude, r.longitude) for r in located.collect()]
    places = [
        (r.register_id, r.latitude, r.longitude)
        for r in register.open_data_register_latest(read_table(spark, sf0001, "city_listings"))
        .where("latitude IS NOT NULL AND longitude IS NOT NULL").collect()
    ]
    want = [(pid[0], pid[1], rank, place, d) for pid, rank, place, d in brute(points, places, 3)]
    got = jobs.nearest_listings_to_searches(spark, sf0001)
    assert_same_multiset(spark_rows(got, ["partition", "offset", "rank", "register_id", "distance_km"]), want)


def test_places_across_the_meridian_are_near(spark):
    # Made-up places on both sides of the 180th meridian, and some far ones.
    rng = random.Random(14)
    places = [(f"p{i}", rng.uniform(-1, 1), rng.choice([-1, 1]) * rng.uniform(179, 180)) for i in range(300)]
    places += [(f"far{i}", rng.uniform(-80, 80), rng.uniform(-180, 180)) for i in range(40)]
    points = [(i, rng.uniform(-1, 1), rng.choice([-1, 1]) * rng.uniform(179.9, 180)) for i in range(60)]
    points += [(100 + i, rng.uniform(-90, 90), rng.uniform(-180, 180)) for i in range(40)]
    got = nearest_places(
        spark.createDataFrame(points, "pid int, lat double, lon double"),
        spark.createDataFrame(places, "place_id string, lat double, lon double"),
    )
    assert_same_multiset(spark_rows(got, ["pid", "rank", "place_id", "distance_km"]), brute(points, places, 3))


def test_theme_access_equals_brute_force(spark, sf0001):
    searches = jobs.silver_searches_build(spark, sf0001).where("coordinates.latitude IS NOT NULL AND coordinates.longitude IS NOT NULL").collect()
    offers = defaultdict(list)
    for r in register.open_data_register_latest(read_table(spark, sf0001, "city_listings")).where("latitude IS NOT NULL AND longitude IS NOT NULL").collect():
        offers[(r.activity or "").lower().strip()].append((r.latitude, r.longitude))
    cells = defaultdict(list)
    for r in searches:
        theme = (r.search_theme or "").lower().strip()
        at = (r.coordinates.latitude, r.coordinates.longitude)
        if theme:
            cells[(math.floor(at[0] * 100), math.floor(at[1] * 100), theme)].append(min((_hav(at, p) for p in offers[theme]), default=None))
    want = [(*c, len(d), None if None in d else sum(d) / len(d), None if None in d else max(d)) for c, d in cells.items()]
    got = jobs.theme_access_by_area(spark, sf0001)
    assert_same_multiset(spark_rows(got, got.columns), want)
    assert any(r[4] is None for r in want) and any(r[4] for r in want)


def test_theme_access_reads_the_searches_once(spark, scratch_dir):
    # Made-up searches: one spot twice, a theme that no place offers, and rows that don't count.
    rows = [(40.001, "Tapas "), (40.001, "tapas"), (40.002, "TAPAS"), (40.001, "sushi"), (None, "tapas"), (40.0, " "), (40.0, None)]
    spark.createDataFrame([((lat, -3.0), theme) for lat, theme in rows], "coordinates struct<latitude: double, longitude: double>, search_theme string").write.parquet(f"{scratch_dir}/searches")
    places = spark.createDataFrame([("a", "Tapas", 40.001, -3.0), ("b", None, 40.0, -3.0)], "place_id string, activity string, lat double, lon double")
    got = theme_access_by_area(spark.read.parquet(f"{scratch_dir}/searches"), places)
    km = _hav((40.002, -3.0), (40.001, -3.0))
    assert_same_multiset(spark_rows(got, got.columns), [(4000, -300, "tapas", 3, km / 3, km), (4000, -300, "sushi", 1, None, None)])
    # The result is made from what the search for places has kept, not from the table again.
    assert "Relation [" not in got._jdf.queryExecution().optimizedPlan().toString()


def test_dense_cells_with_several_lists(spark, monkeypatch):
    # Made-up places: a dense centre, many places at one spot, and far ones.
    monkeypatch.setattr(geo, "LIST_LENGTH", 20)
    rng = random.Random(5)
    places = [(f"p{i}", 40 + rng.gauss(0, 0.001), -3 + rng.gauss(0, 0.001)) for i in range(300)]
    places += [(f"same{i}", 40.0, -3.0) for i in range(50)]
    places += [(f"far{i}", rng.uniform(-80, 80), rng.uniform(-180, 180)) for i in range(30)]
    points = [(i, 40 + rng.gauss(0, 0.002), -3 + rng.gauss(0, 0.002)) for i in range(80)] + [(100, 40.0, -3.0)]
    points += [(200 + i, rng.uniform(-90, 90), rng.uniform(-180, 180)) for i in range(20)]
    got = nearest_places(
        spark.createDataFrame(points, "pid int, lat double, lon double"),
        spark.createDataFrame(places, "place_id string, lat double, lon double"),
    )
    assert_same_multiset(spark_rows(got, ["pid", "rank", "place_id", "distance_km"]), brute(points, places, 3))


SHUFFLED_ROWS = """
import sys
from pyspark.sql import SparkSession, functions as F
from fonda.operators.geo import nearest_places
from fonda.operators.searches import theme_access_by_area

spark = SparkSession.builder.master("local[2]").config(map={
    "spark.ui.enabled": "false", "spark.eventLog.enabled": "true", "spark.eventLog.dir": sys.argv[1],
    "spark.eventLog.rolling.enabled": "false", "spark.eventLog.compress": "false", "spark.checkpoint.dir": sys.argv[1] + "/checkpoints",
    "spark.sql.shuffle.partitions": "4", "spark.sql.autoBroadcastJoinThreshold": "-1",
}).getOrCreate()
spots = lambda n, seed: spark.range(n).select("id", F.rand(seed).alias("lat"), F.rand(seed + 1).alias("lon"))
near = nearest_places(spots(20000, 1).withColumnRenamed("id", "pid"), spots(100, 3).select(F.col("id").cast("string").alias("place_id"), "lat", "lon"))
assert near.count() == 60000
spark.stop()
"""


def test_searches_are_shuffled_once_a_round(scratch_dir):
    # Joins that are too large to broadcast: 20,000 searches, few of which need a second round.
    root = os.path.dirname(os.path.dirname(os.path.abspath(geo.__file__)))
    env = os.environ | {"PYTHONPATH": os.pathsep.join([os.path.dirname(root), os.environ.get("PYTHONPATH", "")])}
    subprocess.run([sys.executable, "-c", SHUFFLED_ROWS, scratch_dir], env=env, check=True, timeout=300)
    rows = 0
    for name in os.listdir(scratch_dir):
        if os.path.isfile(path := os.path.join(scratch_dir, name)) and not name.startswith("."):
            with open(path) as log:
                ended = [json.loads(line) for line in log if '"SparkListenerTaskEnd"' in line]
            rows += sum(task["Task Metrics"]["Shuffle Write Metrics"]["Shuffle Records Written"] for task in ended)
    assert 20000 <= rows < 50000
