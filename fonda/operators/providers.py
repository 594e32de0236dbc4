"""Monitoring and history of the provider search responses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fonda.functions.time import utc_date


def _calls(yelp: DataFrame, foursquare: DataFrame) -> DataFrame:
    # Only the array's size is needed; -1 marks a null array.
    y = yelp.select(
        F.lit("Yelp").alias("source"), "city", "requested_at", "status",
        F.coalesce(F.size("businesses"), F.lit(-1)).alias("n"),
    )
    f = foursquare.select(
        F.lit("Foursquare").alias("source"), F.col("near").alias("city"), "requested_at", "status",
        F.coalesce(F.size("results"), F.lit(-1)).alias("n"),
    )
    return y.unionByName(f)


def provider_call_health(yelp: DataFrame, foursquare: DataFrame) -> DataFrame:
    """Per provider, city and UTC day: calls, failed, empty and listings returned."""
    calls = _calls(yelp, foursquare)
    failed = (F.col("status") != 200) | (F.col("n") < 0)
    empty = (F.col("status") == 200) & (F.col("n") == 0)
    return calls.groupBy("source", "city", utc_date(F.col("requested_at")).alias("day")).agg(
        F.count(F.lit(1)).alias("calls"),
        F.count_if(failed).alias("failed"),
        F.count_if(empty).alias("empty"),
        F.sum(F.greatest(F.col("n"), F.lit(0))).cast("bigint").alias("listings"),
    )


def _elements(yelp: DataFrame, foursquare: DataFrame) -> DataFrame:
    """Every array element with its response: source, provider_id, name,
    rating, city, requested_at, response_id and its position in the array."""
    y = yelp.select(
        "response_id", "requested_at", "city", F.posexplode("businesses").alias("pos", "e")
    ).select(
        F.lit("Yelp").alias("source"), F.col("e.id").alias("provider_id"), F.col("e.name").alias("name"),
        F.col("e.rating").alias("rating"), "city", "requested_at", "response_id", "pos",
    )
    f = foursquare.select(
        "response_id", "requested_at", F.col("near").alias("city"), F.posexplode("results").alias("pos", "e")
    ).select(
        F.lit("Foursquare").alias("source"), F.col("e.fsq_id").alias("provider_id"), F.col("e.name").alias("name"),
        F.col("e.rating").alias("rating"), "city", "requested_at", "response_id", "pos",
    )
    return y.unionByName(f)


def provider_listing_latest(yelp: DataFrame, foursquare: DataFrame) -> DataFrame:
    """Latest state of each provider business with first/last seen and counts.

    The latest element wins: greatest requested_at, then response_id, then the
    first in array order.
    """
    e = _elements(yelp, foursquare).where(F.col("provider_id").isNotNull() & (F.col("provider_id") != ""))
    order = F.struct(F.col("requested_at"), F.col("response_id"), -F.col("pos"))
    g = e.groupBy("source", "provider_id").agg(
        F.max_by(F.struct("name", "rating", "city"), order).alias("w"),
        F.min("requested_at").alias("first_seen"),
        F.max("requested_at").alias("last_seen"),
        F.count_distinct("response_id").alias("times_seen"),
        F.count_distinct("rating").alias("_ratings"),
    )
    return g.select(
        "source", "provider_id", "w.name", "w.rating", "w.city", "first_seen", "last_seen", "times_seen",
        F.greatest(F.col("_ratings") - 1, F.lit(0)).cast("bigint").alias("rating_changes"),
    )


def listing_rating_changes(yelp: DataFrame, foursquare: DataFrame) -> DataFrame:
    """Businesses seen with at least two distinct ratings across snapshots."""
    e = _elements(yelp, foursquare).where(F.col("provider_id").isNotNull())
    g = e.groupBy(F.col("source").alias("provider"), F.col("provider_id").alias("business_id")).agg(
        F.count_distinct("rating").alias("ratings"),
        F.min("rating").alias("min_rating"),
        F.max("rating").alias("max_rating"),
        F.min("requested_at").alias("first_seen"),
        F.max("requested_at").alias("last_seen"),
    )
    return g.where(F.col("ratings") >= 2)


# Reference SQL (DuckDB, raw tables as views, session time zone UTC) stating
# what provider_call_health returns; the tests compare the job with it.
PROVIDER_CALL_HEALTH_SQL = """
WITH calls AS (
    SELECT 'Yelp' AS source, city, requested_at, status, len(businesses) AS n FROM yelp_responses
    UNION ALL
    SELECT 'Foursquare', near, requested_at, status, len(results) FROM foursquare_responses
)
SELECT source, city, CAST(timezone('UTC', requested_at) AS DATE) AS day,
       count(*) AS calls,
       count(*) FILTER (WHERE status <> 200 OR n IS NULL) AS failed,
       count(*) FILTER (WHERE status = 200 AND n = 0) AS empty,
       coalesce(sum(n), 0) AS listings
FROM calls
GROUP BY ALL
"""
