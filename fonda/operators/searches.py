"""Silver searches and the search analytics built on them.

Repeated messages are resolved last-arrival-wins per routing key
(route_user, route_date, route_time), as a keyed store overwrite would;
messages without a search_date never merge.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fonda.functions.text import fold_key
from fonda.functions.time import parse_ntz, utc_date, wall_micros
from fonda.operators.geo import haversine_km, nearest_places
from fonda.session import checkpoint_dir
from fonda.sources.messages import arrival_order

SEARCH_COLUMNS = ["user_id", "coordinates", "search_theme", "timestamp", "date"]


def _route_group(log: DataFrame) -> list[Column]:
    # A message without a search_date is its own group: its position joins the key.
    own = F.col("search_date").isNull()
    return [
        F.col("route_user"),
        F.col("route_date"),
        F.col("route_time"),
        F.when(own, F.col("partition")).alias("_p"),
        F.when(own, F.col("offset")).alias("_o"),
    ]


def latest_per_key(log: DataFrame) -> DataFrame:
    """The last-arriving message of each routing key.

    ``log`` is the landed search log with ``arrival``. A hash aggregate with
    ``max_by``: partial aggregation collapses redeliveries map-side, and a hot
    user still spreads over many keys because the key includes the time.
    """
    return latest_per_key_with_group(log).drop("_p", "_o")


def latest_per_key_with_group(log: DataFrame) -> DataFrame:
    """:func:`latest_per_key` keeping the group columns ``_p`` and ``_o``
    (the position of a message without a search_date, else null), so that
    the result can be maintained and resolved by key from a stream."""
    payload = F.struct(
        "route_user", "route_date", "route_time", "user_id", "theme", "latitude",
        "longitude", "search_date", "partition", "offset",
    )
    return (
        log.groupBy(*_route_group(log))
        .agg(F.max_by(payload, arrival_order()).alias("m"))
        .select("_p", "_o", "m.*")
    )


def search_latest_per_key(log: DataFrame) -> DataFrame:
    return latest_per_key(log).select(
        "route_user", "route_date", "route_time", "user_id", "theme", "partition", "offset"
    )


def to_silver_searches(latest: DataFrame) -> DataFrame:
    """Type the winning messages into silver search rows."""
    return latest.select(
        "user_id",
        F.struct(
            F.col("latitude").alias("latitude"), F.col("longitude").alias("longitude")
        ).alias("coordinates"),
        F.col("theme").alias("search_theme"),
        parse_ntz(F.col("search_date")).alias("timestamp"),
        F.col("route_date").try_cast("date").alias("date"),
    )


def silver_searches(log: DataFrame) -> DataFrame:
    """One typed row per search after last-arrival-wins resolution."""
    return to_silver_searches(latest_per_key(log))


def kpi_searches_by_user_theme(searches: DataFrame) -> DataFrame:
    """KPI 4: timed searches per (theme, user); a group can count 0.

    A table that still names the theme ``theme`` is read as ``search_theme``.
    """
    if "search_theme" not in searches.columns and "theme" in searches.columns:
        searches = searches.withColumnRenamed("theme", "search_theme")
    return (
        searches.where(F.col("search_theme").isNotNull() & F.col("user_id").isNotNull())
        .groupBy("search_theme", "user_id")
        .agg(F.count("timestamp").alias("searches_count"))
    )


def search_theme_totals(searches: DataFrame) -> DataFrame:
    """Searches, timed searches and distinct users per exact theme."""
    return (
        searches.where(F.col("search_theme").isNotNull())
        .groupBy("search_theme")
        .agg(
            F.count(F.lit(1)).alias("searches"),
            F.count("timestamp").alias("timed"),
            F.count_distinct("user_id").alias("users"),
        )
    )


def daily_searches_by_theme(searches: DataFrame) -> DataFrame:
    """Searches per event date and exact theme, late arrivals on their own date."""
    return (
        searches.where(F.col("date").isNotNull() & F.col("search_theme").isNotNull())
        .groupBy("date", "search_theme")
        .agg(F.count(F.lit(1)).alias("searches"))
    )


def daily_active_searchers(searches: DataFrame) -> DataFrame:
    """Searches and distinct searching users per event date."""
    return (
        searches.where(F.col("date").isNotNull())
        .groupBy("date")
        .agg(F.count(F.lit(1)).alias("searches"), F.count_distinct("user_id").alias("searchers"))
    )


def search_hour_of_day_profile(searches: DataFrame) -> DataFrame:
    """Searches per theme and hour of day, with each hour's share of the theme."""
    counts = (
        searches.where(F.col("search_theme").isNotNull() & F.col("timestamp").isNotNull())
        .groupBy("search_theme", F.hour("timestamp").alias("hour"))
        .agg(F.count(F.lit(1)).alias("searches"))
    )
    # At most 24 rows per theme: the theme-wide window is small.
    w = Window.partitionBy("search_theme")
    return counts.select(
        "search_theme", "hour", "searches",
        (F.col("searches") / F.sum("searches").over(w)).alias("share"),
    )


def theme_access_by_area(searches: DataFrame, places: DataFrame, cells_per_degree: int = 100) -> DataFrame:
    """How far the searchers of each map cell are from the nearest place that
    offers their theme, whatever the case and surrounding white space.

    ``places``: (place_id, activity, lat, lon). Distances are null for a theme that
    no place offers. Searches from one spot for one theme are measured once.
    """
    lat, lon = F.col("coordinates.latitude"), F.col("coordinates.longitude")
    wanted = searches.select(lat.alias("lat"), lon.alias("lon"), fold_key(F.col("search_theme")).alias("by")).where(
        "lat IS NOT NULL AND lon IS NOT NULL AND by <> ''"
    )
    checkpoint_dir(searches.sparkSession)
    # Read by every round of the search for places, and for the totals.
    spots = wanted.groupBy("lat", "lon", "by").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    points = spots.select(F.struct("lat", "lon", "by", "n").alias("pid"), "lat", "lon", "by")
    offered = places.select("place_id", "lat", "lon", fold_key(F.col("activity")).alias("by"))
    near = nearest_places(points, offered, k=1).select("pid.*", "distance_km")
    cells = [F.floor(F.col(c) * float(cells_per_degree)).cast("int").alias(f"cell_{c}") for c in ("lat", "lon")]
    area = [*cells, F.col("by").alias("theme")]
    # Either all searches for a theme have a nearest place or none has.
    distances = near.groupBy(*area).agg(
        (F.sum(F.col("distance_km") * F.col("n")) / F.sum("n")).alias("mean_distance_km"),
        F.max("distance_km").alias("max_distance_km"),
    )
    return spots.groupBy(*area).agg(F.sum("n").alias("searches")).join(distances, ["cell_lat", "cell_lon", "theme"], "left")


def impossible_travel_users(searches: DataFrame, least_km: float = 1.0, most_km_h: float = 150.0) -> DataFrame:
    """Users whose searches jump farther than anybody travels in the time between them.

    Each search is compared with the user's previous one by time, latitude and
    longitude. Users are cut into days, so no task orders all of a busy user's
    searches: the first search of a day follows the last of the day before it.
    """
    place = F.struct(
        "timestamp", F.col("coordinates.latitude").alias("lat"), F.col("coordinates.longitude").alias("lon")
    )
    located = searches.where(F.col("user_id").isNotNull() & F.col("timestamp").isNotNull()).select("user_id", place.alias("at")).where(
        "at.lat IS NOT NULL AND at.lon IS NOT NULL"
    )
    located = located.withColumn("day", F.to_date("at.timestamp"))
    days = located.groupBy("user_id", "day").agg(F.max("at").alias("last"))
    before = F.lag("last").over(Window.partitionBy("user_id").orderBy("day"))
    days = days.select("user_id", "day", before.alias("last"))
    earlier = F.lag("at").over(Window.partitionBy("user_id", "day").orderBy("at"))
    moves = located.withColumn("same_day", earlier).join(days, ["user_id", "day"]).select(
        "user_id", "at", F.coalesce("same_day", "last").alias("from")
    )
    km = haversine_km(F.col("from.lat"), F.col("from.lon"), F.col("at.lat"), F.col("at.lon"))
    hours = (wall_micros(F.col("at.timestamp")) - wall_micros(F.col("from.timestamp"))) / 3.6e9
    jump = F.coalesce((km > least_km) & (km > most_km_h * hours), F.lit(False))
    jumped = F.when(jump, F.col("at.timestamp"))
    return (
        moves.groupBy("user_id")
        .agg(
            F.count(F.lit(1)).alias("searches"), F.count(jumped).alias("jumps"), (F.count(jumped) / F.count(F.lit(1))).alias("jump_share"),
            F.min(jumped).alias("first_jump"), F.max(jumped).alias("last_jump"),
        )
        .where("jumps > 0")
    )


def search_density_grid(searches: DataFrame, cells_per_degree: int = 100) -> DataFrame:
    """Searches, distinct users and the most frequent theme per map cell."""
    located = searches.where(
        F.col("coordinates.latitude").isNotNull() & F.col("coordinates.longitude").isNotNull()
    ).select(
        F.floor(F.col("coordinates.latitude") * float(cells_per_degree)).cast("int").alias("cell_lat"),
        F.floor(F.col("coordinates.longitude") * float(cells_per_degree)).cast("int").alias("cell_lon"),
        "user_id",
        "search_theme",
    )
    cell = ["cell_lat", "cell_lon"]
    stats = located.groupBy(*cell).agg(
        F.count(F.lit(1)).alias("searches"), F.count_distinct("user_id").alias("users")
    )
    theme_counts = located.where(F.col("search_theme").isNotNull()).groupBy(*cell, "search_theme").agg(
        F.count(F.lit(1)).alias("n")
    )
    top = theme_counts.groupBy(*cell).agg(
        F.min_by("search_theme", F.struct(-F.col("n"), F.col("search_theme"))).alias("top_theme")
    )
    return stats.join(top, cell, "left").select(*cell, "searches", "users", "top_theme")


def top_searchers_per_theme(kpi4: DataFrame, k: int = 5) -> DataFrame:
    """The k users with the most searches per theme, ties by user id.

    ``row_number() <= k`` becomes a partial WindowGroupLimit, so a theme with
    millions of users ships only k rows per input partition.
    """
    w = Window.partitionBy("search_theme").orderBy(F.desc("searches_count"), F.asc("user_id"))
    return (
        kpi4.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("search_theme", F.col("rank").cast("int").alias("rank"), "user_id", "searches_count")
    )


def top_theme_per_user(kpi4: DataFrame) -> DataFrame:
    """Each user's theme with the most searches, ties to the smallest theme."""
    best = F.min_by(
        F.struct("search_theme", "searches_count"),
        F.struct(-F.col("searches_count"), F.col("search_theme")),
    )
    return kpi4.groupBy("user_id").agg(best.alias("b")).select("user_id", "b.search_theme", "b.searches_count")


def theme_affinity_pairs(searches: DataFrame) -> DataFrame:
    """Pairs of folded themes held by the same users, with a Jaccard index.

    A user's distinct theme set is bounded by the number of themes, so pairs
    are generated per user from that set; no join of all users is made.
    """
    held = (
        searches.where(F.col("user_id").isNotNull() & F.col("search_theme").isNotNull())
        .select("user_id", fold_key(F.col("search_theme")).alias("t"))
        .where(F.col("t") != "")
        .distinct()
    )
    holders = held.groupBy("t").agg(F.count(F.lit(1)).alias("n"))
    sets = held.groupBy("user_id").agg(F.array_sort(F.collect_list("t")).alias("s")).where(F.size("s") > 1)
    # One theme after the other, so a user with very many themes never fills an array with pairs.
    firsts = sets.select("s", F.posexplode("s").alias("i", "a"))
    pairs = firsts.select(F.col("a").alias("theme_a"), F.explode(F.slice("s", F.col("i") + 2, F.size("s"))).alias("theme_b"))
    shared = pairs.groupBy("theme_a", "theme_b").agg(
        F.count(F.lit(1)).alias("shared_users")
    )
    # Theme counts are one row per theme; AQE broadcasts them when small.
    ha = holders.select(F.col("t").alias("theme_a"), F.col("n").alias("na"))
    hb = holders.select(F.col("t").alias("theme_b"), F.col("n").alias("nb"))
    return shared.join(ha, "theme_a").join(hb, "theme_b").select(
        "theme_a", "theme_b", "shared_users",
        (F.col("shared_users") / (F.col("na") + F.col("nb") - F.col("shared_users"))).alias("jaccard"),
    )


def cuisine_demand_supply(searches: DataFrame, cuisines: DataFrame) -> DataFrame:
    """Searches per folded theme beside restaurant entries of that cuisine."""
    demand = (
        searches.select(fold_key(F.col("search_theme")).alias("theme"))
        .where(F.col("theme").isNotNull() & (F.col("theme") != ""))
        .groupBy("theme")
        .agg(F.count(F.lit(1)).alias("searches"))
    )
    supply = cuisines.groupBy(F.col("type").alias("theme")).agg(F.count(F.lit(1)).alias("restaurant_entries"))
    return demand.join(supply, "theme", "left").select(
        "theme", "searches", F.coalesce("restaurant_entries", F.lit(0)).cast("bigint").alias("restaurant_entries")
    )


def search_arrival_lag(log: DataFrame) -> DataFrame:
    """Messages per whole-day lag between event date and UTC arrival date."""
    ts = parse_ntz(F.col("search_date"))
    return (
        log.where(ts.isNotNull())
        .select(F.date_diff(utc_date(F.col("arrival")), F.to_date(ts)).cast("int").alias("lag_days"))
        .groupBy("lag_days")
        .agg(F.count(F.lit(1)).alias("messages"))
    )


def search_key_conflicts(log: DataFrame) -> DataFrame:
    """Routing keys sent with more than one distinct theme (null counts as one)."""
    keyed = log.where(F.col("search_date").isNotNull())
    g = keyed.groupBy("route_user", "route_date", "route_time").agg(
        F.count(F.lit(1)).alias("messages"),
        (F.count_distinct("theme") + F.max(F.col("theme").isNull().cast("int"))).alias("themes"),
        F.max_by("theme", arrival_order()).alias("final_theme"),
    )
    return g.where(F.col("themes") > 1).select(
        "route_user", "route_date", "route_time", "messages", F.col("themes").cast("bigint"), "final_theme"
    )


def theme_label_variants(log: DataFrame) -> DataFrame:
    """Folded themes that arrive in more than one raw spelling."""
    g = (
        log.where(F.col("theme").isNotNull())
        .groupBy(fold_key(F.col("theme")).alias("theme_key"))
        .agg(F.count_distinct("theme").alias("variants"), F.count(F.lit(1)).alias("messages"))
    )
    return g.where(F.col("variants") >= 2)


def canonical_themes(log: DataFrame) -> DataFrame:
    """Each theme spelling in the log with its folded theme, for grouping spellings."""
    spellings = log.where(F.col("theme").isNotNull()).select(F.col("theme").alias("search_theme")).distinct()
    return spellings.withColumn("canonical_theme", fold_key(F.col("search_theme")))


def approx_distinct_searchers_per_theme(searches: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct users per exact theme (1% standard error)."""
    return (
        searches.where(F.col("search_theme").isNotNull() & F.col("user_id").isNotNull())
        .groupBy("search_theme")
        .agg(F.approx_count_distinct("user_id", rsd).alias("approx_users"))
    )


def approx_daily_active_searchers(searches: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct users per event date."""
    return (
        searches.where(F.col("date").isNotNull() & F.col("user_id").isNotNull())
        .groupBy("date")
        .agg(F.approx_count_distinct("user_id", rsd).alias("approx_searchers"))
    )


def approx_top_searchers(searches: DataFrame, share: float = 0.01) -> DataFrame:
    """Users holding at least ``share`` of all searches, with their counts.

    Counts come from a partial-then-final aggregate (exact, so within any
    error bound). The per-user counts are checkpointed once; the total is
    their sum, so the searches are read a single time.
    """
    from fonda.session import checkpoint_dir

    checkpoint_dir(searches.sparkSession)
    counts = (
        searches.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("approx_searches"))
        .checkpoint()
    )
    total = counts.agg(F.sum("approx_searches")).first()[0] or 0
    return counts.where(F.col("approx_searches") >= F.lit(share * total)).select("user_id", "approx_searches")


def approx_searches_per_user_quantiles(kpi4: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Quantiles of searches per user, per theme and overall (theme null)."""
    per_user = kpi4.groupBy("user_id").agg(F.sum("searches_count").alias("searches_count"))
    values = kpi4.select("search_theme", "searches_count").unionByName(
        per_user.select(F.lit(None).cast("string").alias("search_theme"), "searches_count")
    )
    return values.groupBy("search_theme").agg(
        F.count(F.lit(1)).alias("users"),
        F.percentile_approx("searches_count", 0.5, accuracy).cast("bigint").alias("q50"),
        F.percentile_approx("searches_count", 0.9, accuracy).cast("bigint").alias("q90"),
        F.percentile_approx("searches_count", 0.99, accuracy).cast("bigint").alias("q99"),
        F.max("searches_count").alias("max_count"),
    )
