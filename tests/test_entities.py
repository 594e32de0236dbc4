"""Entity resolution against a brute-force union-find over all pairs."""

from __future__ import annotations

import re

from compare import assert_same_multiset, spark_rows
from fonda.operators.components import connected_components
from fonda.operators.entities import resolve_restaurants
from fonda.plans import jobs

_WS = "".join(chr(c) for c in range(0x110000) if chr(c).isspace())


def _fold(s):
    return None if s is None else s.lower().strip(_WS)


def _phone(s):
    if s is None:
        return None
    d = re.sub(r"[^0-9]", "", s)
    if len(d) > 9 and d.startswith("0034"):
        return d[4:]
    if len(d) > 9 and d.startswith("34"):
        return d[2:]
    return d


def brute_force(rows):
    ids = [r[0] for r in rows]
    parent = {i: i for i in ids}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    keys = [(r[0], _fold(r[1]), _phone(r[2]), _fold(r[3])) for r in rows]
    for i, a in enumerate(keys):
        for b in keys[i + 1:]:
            if not a[1] or a[1] != b[1]:
                continue
            phone = a[2] is not None and a[2] == b[2] and len(a[2]) >= 6
            addr = bool(a[3]) and a[3] == b[3]
            if phone or addr:
                ra, rb = find(a[0]), find(b[0])
                parent[max(ra, rb)] = min(ra, rb)
    clusters = {}
    for i in ids:
        clusters.setdefault(find(i), []).append(i)
    out = []
    for members in clusters.values():
        cid = min(members)
        out += [(m, cid, len(members)) for m in members]
    return out


def test_small_cases(spark):
    # Made-up listings: case and space variants, phone prefixes, a chain.
    rows = [
        ("r1", "Bar Sol", "+34 931 234 567", "Carrer A 1"),
        ("r2", " bar sol\t", "931234567", "other"),
        ("r3", "BAR SOL", "", "carrer b 2"),
        ("r4", "bar sol", "0034931234999", " Carrer B 2 "),
        ("r5", "Bar Sol", "0034931234999", ""),
        ("r6", "", "931234567", "Carrer A 1"),
        ("r7", "Other", "12345", "x"),
        ("r8", "other", "12345", "y"),
        ("r9", None, None, None),
    ]
    df = spark.createDataFrame(rows, "restaurant_id string, name string, number string, direction string")
    got = spark_rows(resolve_restaurants(df), ["restaurant_id", "cluster_id", "cluster_size"])
    assert_same_multiset(got, brute_force(rows))
    assert dict((r[0], r[1]) for r in got)["r2"] == "r1"


def test_silver_clusters_equal_brute_force(spark, sf001):
    silver = jobs.silver_restaurants_build(spark, sf001)
    rows = [tuple(r) for r in silver.select("restaurant_id", "name", "number", "direction").collect()]
    got = spark_rows(jobs.restaurant_entity_resolution(spark, sf001), ["restaurant_id", "cluster_id", "cluster_size"])
    assert_same_multiset(got, brute_force(rows))


def test_long_chains_are_one_component(spark):
    n = 300
    edges = spark.createDataFrame([(i, i + 1) for i in range(n)] + [(1000, 1001), (1001, 1001), (None, 5)], "a int, b int")
    got = {r.id: r.component for r in connected_components(edges, "a", "b").collect()}
    assert got == {**{i: 0 for i in range(n + 1)}, 1000: 1000, 1001: 1000}
    assert connected_components(edges.where("a < 0"), "a", "b").count() == 0
