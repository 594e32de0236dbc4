"""Exact k-nearest places to each located search, without a cross join.

Places are bucketed into a square grid. Each round lists, for every cell, the
places of the 3 x 3 cells around it, joins every unresolved search with the list
of its own cell (an equi-join on the cell key) and keeps its k nearest places.
So a search is shuffled once a round, and its candidates never are. A search is
resolved when its k-th candidate is strictly nearer than any point outside the
3 x 3 box could be, or when the box already holds every place; the others go to
the next round with cells three times wider. Each round is exact, so the union
is exact.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fonda.session import checkpoint_dir

EARTH_RADIUS_KM = 6371.0088
#: Places around a cell beyond which they are dealt to several lists of about this length.
LIST_LENGTH = 1000


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance on a sphere of radius 6371.0088 km."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dp = p2 - p1
    dl = F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dp / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.least(F.lit(1.0), F.sqrt(a)))


def _safe_km(lat: Column, lon: Column, ci: Column, cj: Column, size: float) -> Column:
    """A lower bound of the distance from the point to anything outside the
    3 x 3 cell box around its cell."""
    lat_lo, lat_hi = (ci - 1) * size, (ci + 2) * size
    lon_lo, lon_hi = (cj - 1) * size, (cj + 2) * size
    d_lat = F.least(lat - lat_lo, lat_hi - lat)
    d_lon = F.least(lon - lon_lo, lon_hi - lon, F.lit(90.0))
    lat_km = F.lit(EARTH_RADIUS_KM) * F.radians(d_lat)
    # Distance to a meridian great circle: R * asin(cos(lat) * sin(d_lon)).
    lon_km = F.lit(EARTH_RADIUS_KM) * F.asin(
        F.least(F.lit(1.0), F.abs(F.cos(F.radians(lat))) * F.sin(F.radians(d_lon)))
    )
    return F.least(lat_km, lon_km)


def _place_lists(places: DataFrame, by: list[str], size: float, whole: bool) -> tuple[DataFrame, bool]:
    """For each cell the places of the 3 x 3 cells around it, and whether any has several lists.

    Columns: by, ci, cj, lists (how many the cell has), around (place_id, lat, lon).
    ``whole``: the only cell is the globe.
    """
    key = [*by, "ci", "cj"]
    if whole:
        cells = places.withColumns({"ci": F.lit(0), "cj": F.lit(0)})
    else:
        # Places within two cells of the 180th meridian stand on both of its sides.
        lon, edge = F.col("lon"), F.lit(180.0 - 2 * size)
        sides = F.array(lon, F.when(lon >= edge, lon - 360), F.when(lon <= -edge, lon + 360))
        cells = places.withColumn("lon", F.explode(F.array_compact(sides))).withColumns(
            {"ci": F.floor(F.col("lat") / size), "cj": F.floor(F.col("lon") / size)}
        )
    fullest = cells.groupBy(*key).count().agg(F.max("count")).first()[0]
    if not whole:
        steps = F.array(*[F.struct(F.lit(a).alias("i"), F.lit(b).alias("j")) for a in (-1, 0, 1) for b in (-1, 0, 1)])
        cells = cells.withColumn("step", F.explode(steps)).withColumns(
            {"ci": F.col("ci") + F.col("step.i"), "cj": F.col("cj") + F.col("step.j")}
        )
    several = fullest * (1 if whole else 9) > LIST_LENGTH
    if several:
        counts = cells.groupBy(*key).agg(F.ceil(F.count(F.lit(1)) / LIST_LENGTH).alias("lists"))
        cells = cells.join(counts, key).withColumn("list", F.pmod(F.xxhash64("place_id"), F.col("lists")))
    else:
        cells = cells.withColumns({"lists": F.lit(1), "list": F.lit(0)})
    around = F.collect_list(F.struct("place_id", "lat", "lon")).alias("around")
    return cells.groupBy(*key, "lists", "list").agg(around).drop("list"), several


def nearest_places(
    points: DataFrame,
    places: DataFrame,
    k: int = 3,
    cell_degrees: float | None = None,
    growth: int = 3,
    places_per_cell: float = 2.0,
) -> DataFrame:
    """For each point, its k nearest places by haversine distance.

    ``points``: (pid: struct or scalar id, lat, lon), one row per pid; ``places``: (place_id,
    lat, lon), one row per place. Ties go to the smaller place_id.
    Output: pid, rank (1..min(k, places)), place_id, distance_km.

    If both tables have a column ``by``, a point only meets places with its own
    value of it; points without such a place have no row. Coordinates beyond the
    180th meridian are near those before it.

    The first cell size is chosen so that a cell of the places' bounding box
    holds about ``places_per_cell`` places, so the candidates per point stay
    constant as the register grows denser.
    """
    checkpoint_dir(points.sparkSession)
    by = ["by"] if "by" in places.columns else []
    places = places.select("place_id", *by, "lat", "lon").checkpoint()
    ext = places.agg(
        F.count(F.lit(1)).alias("n"),
        (F.max("lat") - F.min("lat")).alias("dlat"),
        (F.max("lon") - F.min("lon")).alias("dlon"),
    ).first()
    total = ext.n
    if by:
        points = points.join(places.select("by").distinct(), "by", "left_semi")
    if cell_degrees is None:
        area = (ext.dlat or 0.0) * (ext.dlon or 0.0)
        cell_degrees = math.sqrt(area * places_per_cell / total) if total and area > 0 else 0.01
        cell_degrees = min(1.0, max(1e-4, cell_degrees))
    want = min(k, total)
    point = ["pid", *by, "lat", "lon"]
    pending = points.select(*point)
    results = []
    size = cell_degrees
    while total > 0:
        whole = size > 180.0
        lists, several = _place_lists(places, by, size, whole)
        cell = [F.lit(0) if whole else F.floor(F.col(c) / size) for c in ("lat", "lon")]
        distances = F.transform("around", lambda place: F.struct(
            haversine_km(F.col("lat"), F.col("lon"), place["lat"], place["lon"]).alias("distance_km"), place["place_id"].alias("place_id")
        ))
        found = (
            pending.select(*point, cell[0].alias("ci"), cell[1].alias("cj"))
            .join(lists, [*by, "ci", "cj"], "inner" if whole else "left")
            .select(*point, "lists", F.slice(F.sort_array(distances), 1, want).alias("top"))
            .checkpoint()
        )
        if several:
            nearest = F.slice(F.sort_array(F.flatten(F.collect_list("top"))), 1, want)
            parts = found.where("lists > 1").groupBy(*point, "lists").agg(nearest.alias("top"))
            found = found.where("lists = 1 OR lists IS NULL").unionByName(parts)
        # Resolved: the box held every place, or the k-th is nearer than
        # anything outside the box can be. The globe as one cell holds all.
        safe = _safe_km(F.col("lat"), F.col("lon"), F.floor(F.col("lat") / size), F.floor(F.col("lon") / size), size)
        kth = F.get("top", F.lit(want - 1))["distance_km"]
        done = F.lit(True) if whole else F.coalesce(kth.isNotNull() if total <= k else kth < safe, F.lit(False))
        results.append(found.where(done).select("pid", F.posexplode("top").alias("before", "place")))
        pending = found.where(~done).select(*point)
        if whole or pending.isEmpty():
            break
        # Boxes that reach around the globe would hold a place twice.
        size = size * growth if size * growth < 60 else 400.0
    if not results:
        return points.where(F.lit(False)).select(
            "pid", F.lit(0).alias("rank"), F.lit(None).cast("string").alias("place_id"),
            F.lit(None).cast("double").alias("distance_km"),
        )
    out = results[0]
    for r in results[1:]:
        out = out.unionByName(r)
    return out.select("pid", (F.col("before") + 1).alias("rank"), "place.place_id", "place.distance_km")
