"""Gap-based sessionization of each user's searches, safe under user skew.

A plain ``Window.partitionBy(user)`` would put a user holding a tenth of all
searches into one task. Instead each user's timeline is cut into time buckets
(an hour by default): the gap test and the running session count run inside
(user, bucket) windows, and only the small per-bucket summaries (last time,
number of session starts) are carried across buckets with a window over
bucket rows, which number at most one per bucket of the user's history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fonda.functions.time import wall_micros


def user_search_sessions(
    searches: DataFrame, gap_minutes: float = 30.0, bucket: str = "hour"
) -> DataFrame:
    """Sessions of each user's searches separated by more than ``gap`` of inactivity.

    Input: silver searches; rows with null user_id or timestamp are ignored.
    A gap of exactly ``gap`` stays in the session; equal times never split.
    Output: user_id, session_start, session_end, searches, themes (distinct
    non-null themes sorted in binary order).
    """
    gap_us = int(gap_minutes * 60 * 1_000_000)
    rows = searches.where(F.col("user_id").isNotNull() & F.col("timestamp").isNotNull()).select(
        "user_id",
        "timestamp",
        "search_theme",
        F.date_trunc(bucket, "timestamp").cast("timestamp_ntz").alias("_b"),
        wall_micros(F.col("timestamp")).alias("_us"),
    )
    in_bucket = Window.partitionBy("user_id", "_b").orderBy("_us")
    rows = rows.withColumn("_prev", F.lag("_us").over(in_bucket))

    buckets = rows.groupBy("user_id", "_b").agg(F.max("_us").alias("_last"))
    by_user = Window.partitionBy("user_id").orderBy("_b")
    buckets = buckets.withColumn("_before", F.lag("_last").over(by_user))

    rows = rows.join(buckets.select("user_id", "_b", "_before"), ["user_id", "_b"])
    prev = F.coalesce("_prev", "_before")
    rows = rows.withColumn(
        "_start", (prev.isNull() | ((F.col("_us") - prev) > F.lit(gap_us))).cast("int")
    )
    # Starts up to and including this time within the bucket (a range frame,
    # so tied times share one count).
    upto = Window.partitionBy("user_id", "_b").orderBy("_us").rangeBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    rows = rows.withColumn("_k", F.sum("_start").over(upto))

    starts = rows.groupBy("user_id", "_b").agg(F.sum("_start").alias("_n"))
    prior = Window.partitionBy("user_id").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    starts = starts.withColumn("_offset", F.coalesce(F.sum("_n").over(prior), F.lit(0)))
    rows = rows.join(starts.select("user_id", "_b", "_offset"), ["user_id", "_b"])

    # One group per session; partial aggregation keeps a long session cheap.
    return (
        rows.groupBy("user_id", (F.col("_offset") + F.col("_k")).alias("_session"))
        .agg(
            F.min("timestamp").alias("session_start"),
            F.max("timestamp").alias("session_end"),
            F.count(F.lit(1)).alias("searches"),
            F.array_sort(F.collect_set("search_theme")).alias("themes"),
        )
        .select("user_id", "session_start", "session_end", "searches", "themes")
    )
