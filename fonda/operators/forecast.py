"""Daily search demand per theme for the coming week.

A seasonal average: the forecast for a future day is the weighted mean count of
the same weekday over all weeks of history, each week counting ``fade`` times as
much as the one after it and days without a search as 0. The lowest and highest
of the weeks give a range.
History is reduced to counts per (theme, date) first, so the work after the
first aggregation is proportional to themes x days, not to searches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fonda.functions.text import fold_key


def daily_theme_counts(searches: DataFrame) -> DataFrame:
    return (
        searches.where(F.col("date").isNotNull() & F.col("search_theme").isNotNull())
        .select("date", fold_key(F.col("search_theme")).alias("theme"))
        .where(F.col("theme") != "")
        .groupBy("theme", "date")
        .agg(F.count(F.lit(1)).alias("searches"))
    )


def forecast_theme_demand(searches: DataFrame, horizon: int = 7, fade: float = 0.7,
                          last_date=None) -> DataFrame:
    """Columns: theme, date, forecast (double), low, high (bigint), history_end.

    ``last_date`` ends the history (default: the latest event date present).
    """
    daily = daily_theme_counts(searches)
    if last_date is not None:
        daily = daily.where(F.col("date") <= F.lit(last_date).cast("date"))
    first, latest = daily.agg(F.min("date"), F.max("date")).first()
    latest = last_date or latest
    weeks = (latest - first).days // 7 + 1 if first else 1
    end = F.lit(latest).cast("date")
    window = daily
    per_week = window.select(
        "theme", F.dayofweek("date").alias("dow"),
        F.floor(F.datediff(end, F.col("date")) / 7).alias("wk"), "searches",
    )
    # The weeks in which a (theme, weekday) had no search count as 0.
    stats = per_week.groupBy("theme", "dow").agg(
        F.sum(F.col("searches") * F.pow(F.lit(fade), F.col("wk"))).alias("_sum"),
        F.count(F.lit(1)).alias("_weeks_seen"),
        F.min("searches").alias("_min"),
        F.max("searches").alias("_max"),
    )
    future = (
        daily.select("theme").distinct()
        .select("theme", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("h"))
        .select("theme", F.date_add(end, F.col("h")).alias("date"))
        .withColumn("dow", F.dayofweek("date"))
    )
    return future.join(stats, ["theme", "dow"], "left").select(
        "theme",
        "date",
        (F.coalesce("_sum", F.lit(0.0)) / sum(fade**k for k in range(weeks))).alias("forecast"),
        F.when(F.coalesce("_weeks_seen", F.lit(0)) < weeks, F.lit(0)).otherwise(F.col("_min")).cast("bigint").alias("low"),
        F.coalesce("_max", F.lit(0)).cast("bigint").alias("high"),
        end.alias("history_end"),
    )
