"""Provider businesses and master records on top of entity resolution.

A cluster of silver rows is one real restaurant. Businesses are matched through
the clusters their listings fall into, and a master record takes for each
column the value that most rows of the cluster agree on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fonda.functions.stats import exact_mean
from fonda.functions.text import row_id, strip_unicode
from fonda.schemas import LISTING_COLUMNS

#: Text columns of which a master record has the most frequent value.
AGREED = ("name", "direction", "number", "email", "comments", "open_hours")


def business_rows(listings: DataFrame, id: str) -> DataFrame:
    """(business_id, restaurant_id): the silver rows that a provider's listings
    become. ``listings`` has the business id in column ``id``; null and empty ids
    are left out."""
    if "photo_urls" not in listings.columns:
        listings = listings.withColumn("photo_urls", F.lit(None).cast("array<string>"))
    rows = listings.where(F.col(id) != "").select(F.col(id).alias("business_id"), row_id(LISTING_COLUMNS).alias("restaurant_id"))
    return rows.distinct()


def matched_businesses(yelp: DataFrame, foursquare: DataFrame, clusters: DataFrame) -> DataFrame:
    """(yelp_id, fsq_id) of the businesses that share a cluster, each pair once.

    The businesses come from :func:`business_rows`. A cluster holds one
    restaurant or a chain with one phone, so its pairs are few."""

    def placed(rows: DataFrame, name: str) -> DataFrame:
        return rows.join(clusters, "restaurant_id").select("cluster_id", F.col("business_id").alias(name)).distinct()

    return placed(yelp, "yelp_id").join(placed(foursquare, "fsq_id"), "cluster_id").select("yelp_id", "fsq_id").distinct()


def master_records(restaurants: DataFrame, clusters: DataFrame) -> DataFrame:
    """One record per cluster of silver rows.

    Each column of AGREED has its most frequent value in the cluster, the least
    one of several; null, '' and the phone '0' don't count. Ratings are means on
    each provider's own scale without the 0.0 of missing ones.
    """
    rows = restaurants.join(clusters.select("restaurant_id", "cluster_id"), "restaurant_id")
    pieces = F.transform(F.split(F.lower("type"), ","), strip_unicode)
    values = [F.struct(F.lit(c).alias("column"), F.col(c).alias("value")) for c in (*AGREED, "source")]
    cuisines = F.transform(F.array_distinct(pieces), lambda p: F.struct(F.lit("type").alias("column"), p.alias("value")))
    counts = (
        rows.select("cluster_id", F.explode(F.concat(F.array(*values), F.coalesce(cuisines, F.array().cast("array<struct<column:string,value:string>>")))).alias("v"))
        .select("cluster_id", "v.column", "v.value")
        .where((F.col("value") != "") & ~((F.col("column") == "number") & (F.col("value") == "0")))
        .groupBy("cluster_id", "column", "value")
        .agg(F.count(F.lit(1)).alias("n"))
    )

    def of(column: str):
        return F.when(F.col("column") == column, F.col("value"))

    agreed = [F.min_by("value", F.when(F.col("column") == c, F.struct(-F.col("n"), F.col("value")))).alias(c) for c in AGREED]
    texts = counts.groupBy("cluster_id").agg(
        *agreed, F.array_sort(F.collect_list(of("type"))).alias("cuisines"), F.array_sort(F.collect_list(of("source"))).alias("sources")
    )

    def rating(source: str):
        return exact_mean(F.when((F.col("source") == source) & (F.col("rating") != 0.0), F.col("rating")))

    numbers = rows.groupBy("cluster_id").agg(
        rating("Yelp").alias("yelp_rating"), rating("Foursquare").alias("foursquare_rating"), F.count(F.lit(1)).alias("listings")
    )
    return texts.join(numbers, "cluster_id").select(
        F.col("cluster_id").alias("place_id"), *AGREED, "yelp_rating", "foursquare_rating", "cuisines", "sources", "listings"
    )
