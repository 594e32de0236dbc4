"""Silver registrations and the user analytics that join them with searches.

One row per user: the registration that arrived last wins, whatever its
register_date, as a keyed store overwrite would.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fonda.functions.time import parse_ntz, wall_micros
from fonda.sources.messages import arrival_order


def latest_registration(log: DataFrame) -> DataFrame:
    """The last-arriving registration of each user_id, as sent.

    Columns: user_id, name, register_date, partition, offset.
    """
    payload = F.struct("name", "register_date", "partition", "offset")
    return (
        log.groupBy("user_id")
        .agg(F.max_by(payload, arrival_order()).alias("m"))
        .select("user_id", "m.name", "m.register_date", "m.partition", "m.offset")
    )


def type_registrations(latest: DataFrame) -> DataFrame:
    """Type the winning registrations: user_id, user_name, timestamp (zone-less)."""
    return latest.select(
        "user_id",
        F.col("name").alias("user_name"),
        parse_ntz(F.col("register_date")).alias("timestamp"),
    )


def silver_registrations(log: DataFrame) -> DataFrame:
    """One typed row per user: user_id, user_name, timestamp (zone-less)."""
    return type_registrations(latest_registration(log))


def kpi_daily_registrations(registrations: DataFrame) -> DataFrame:
    """KPI 5: users per registration day; days without registrations are absent.

    The registration time is ``timestamp`` (silver) or, in tables that kept
    the event's own name, ``register_date`` (parsed as in silver).
    """
    if "timestamp" in registrations.columns:
        ts = F.col("timestamp")
    else:
        ts = parse_ntz(F.col("register_date").cast("string"))
    return (
        registrations.where(ts.isNotNull())
        .groupBy(F.to_date(ts).alias("register_date"))
        .agg(F.count(F.lit(1)).alias("user_count"))
    )


def cumulative_registrations(kpi5: DataFrame) -> DataFrame:
    """Daily registrations with the running total.

    The input has one row per day, so an unpartitioned running window over it
    stays small whatever the number of users.
    """
    w = Window.orderBy("register_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return kpi5.select(
        "register_date", "user_count", F.sum("user_count").over(w).alias("cumulative_users")
    )


def registration_conflicts(log: DataFrame) -> DataFrame:
    """Users registered more than once with a different name or date."""
    g = log.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_distinct(F.struct("name", "register_date")).alias("_versions"),
        (F.count_distinct("register_date") + F.max(F.col("register_date").isNull().cast("int"))).alias("dates"),
        F.max_by(F.struct("name", "register_date"), arrival_order()).alias("f"),
    )
    return g.where(F.col("_versions") > 1).select(
        "user_id",
        "messages",
        F.col("dates").cast("bigint"),
        F.col("f.name").alias("final_name"),
        F.col("f.register_date").alias("final_register_date"),
    )


def unregistered_searchers(searches: DataFrame, registrations: DataFrame) -> DataFrame:
    """Searching users with no registration, and their search rows.

    Searches are counted per user first (partial aggregation absorbs a hot
    user), then anti-joined with the registered ids.
    """
    counts = (
        searches.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("searches"))
    )
    return counts.join(registrations.select("user_id"), "user_id", "left_anti")


def user_search_summary(searches: DataFrame, registrations: DataFrame) -> DataFrame:
    """One profile row per searching user."""
    prof = (
        searches.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            F.count(F.lit(1)).alias("searches"),
            F.count_distinct("search_theme").alias("themes"),
            F.min("timestamp").alias("first_search"),
            F.max("timestamp").alias("last_search"),
        )
    )
    reg = registrations.select("user_id", F.lit(True).alias("_r"))
    return prof.join(reg, "user_id", "left").select(
        "user_id", "searches", "themes", "first_search", "last_search",
        F.coalesce("_r", F.lit(False)).alias("registered"),
    )


def _registered(registrations: DataFrame) -> DataFrame:
    return registrations.where(F.col("timestamp").isNotNull()).select(
        "user_id", F.col("timestamp").alias("registered_at")
    )


def searches_before_registration(searches: DataFrame, registrations: DataFrame) -> DataFrame:
    """Registered users with searches strictly before their registration time.

    Searches join the one-row-per-user registrations on user_id; the join is
    many-to-one, so a hot user's searches are split by AQE skew handling
    rather than paired with each other.
    """
    timed = searches.where(F.col("user_id").isNotNull() & F.col("timestamp").isNotNull()).select(
        "user_id", "timestamp"
    )
    j = timed.join(_registered(registrations), "user_id").where(F.col("timestamp") < F.col("registered_at"))
    return j.groupBy("user_id", "registered_at").agg(
        F.count(F.lit(1)).alias("early_searches"), F.min("timestamp").alias("first_search")
    )


def registration_to_first_search(searches: DataFrame, registrations: DataFrame) -> DataFrame:
    """Time from registration to the user's first search at or after it."""
    timed = searches.where(F.col("user_id").isNotNull() & F.col("timestamp").isNotNull()).select(
        "user_id", "timestamp"
    )
    reg = _registered(registrations)
    first = (
        timed.join(reg, "user_id")
        .where(F.col("timestamp") >= F.col("registered_at"))
        .groupBy("user_id")
        .agg(F.min("timestamp").alias("first_search_at"))
    )
    out = reg.join(first, "user_id", "left")
    secs = (wall_micros(F.col("first_search_at")) - wall_micros(F.col("registered_at"))) / 1e6
    return out.select(
        "user_id", "registered_at", "first_search_at",
        F.when(F.col("first_search_at").isNotNull(), secs).cast("double").alias("seconds_to_first_search"),
    )


def weekly_retention_cohorts(searches: DataFrame, registrations: DataFrame) -> DataFrame:
    """Weekly registration cohorts and the share active in each later week.

    Searches are first reduced to distinct (user, week) pairs, so a hot user
    contributes one row per week to the join.
    """
    reg = _registered(registrations).select(
        "user_id", F.date_trunc("week", "registered_at").cast("date").alias("cohort_week")
    )
    sizes = reg.groupBy("cohort_week").agg(F.count(F.lit(1)).alias("cohort_users"))
    weeks = (
        searches.where(F.col("user_id").isNotNull() & F.col("timestamp").isNotNull())
        .select("user_id", F.date_trunc("week", "timestamp").cast("date").alias("week"))
        .distinct()
    )
    active = (
        weeks.join(reg, "user_id")
        .select("cohort_week", (F.date_diff("week", "cohort_week") / 7).cast("int").alias("week_offset"))
        .where(F.col("week_offset") >= 0)
        .groupBy("cohort_week", "week_offset")
        .agg(F.count(F.lit(1)).alias("active_users"))
    )
    return active.join(sizes, "cohort_week").select(
        "cohort_week", "week_offset", "cohort_users", "active_users",
        (F.col("active_users") / F.col("cohort_users")).alias("retention"),
    )
