"""Shared derivations from the raw tables of a lake root.

Each function takes (spark, root) and returns a lazy DataFrame; nothing is
collected, so the jobs that compose them remain one Catalyst plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fonda.operators.registrations import silver_registrations
from fonda.operators.restaurants import merge_listings, restaurant_cuisines
from fonda.operators.searches import silver_searches
from fonda.sources.listings import foursquare_listings, open_data_listings, yelp_listings
from fonda.sources.messages import valid_registrations, valid_searches
from fonda.sources.tables import read_table


def listing_sources(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The three raw listing sources, in merge order."""
    return {
        "Foursquare": foursquare_listings(read_table(spark, root, "foursquare_responses")),
        "Yelp": yelp_listings(read_table(spark, root, "yelp_responses"), read_table(spark, root, "yelp_details")),
        "OpenData": open_data_listings(read_table(spark, root, "city_listings")),
    }


def restaurants(spark: SparkSession, root: str) -> DataFrame:
    """Silver restaurants computed from the raw tables."""
    return merge_listings(listing_sources(spark, root))


def cuisines(spark: SparkSession, root: str, with_source: bool = False) -> DataFrame:
    return restaurant_cuisines(restaurants(spark, root), with_source=with_source)


def registration_log(spark: SparkSession, root: str) -> DataFrame:
    return valid_registrations(read_table(spark, root, "registration_messages"))


def search_log(spark: SparkSession, root: str, with_arrival: bool = True) -> DataFrame:
    return valid_searches(read_table(spark, root, "search_messages"), with_arrival=with_arrival)


def searches(spark: SparkSession, root: str) -> DataFrame:
    """Silver searches computed from the raw messages."""
    return silver_searches(search_log(spark, root))


def registrations(spark: SparkSession, root: str) -> DataFrame:
    """Silver registrations computed from the raw messages."""
    return silver_registrations(registration_log(spark, root))
