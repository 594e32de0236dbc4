"""Query jobs: each takes (spark, root) and returns the result DataFrame.

``root`` is the folder (or URI) holding the raw tables as ``<name>.parquet``.
The jobs compose the operators lazily; callers decide whether to collect,
write or stream the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fonda.operators import messages as msg_ops
from fonda.operators import matching, providers, register, registrations as reg_ops, release
from fonda.operators import restaurants as rest_ops
from fonda.operators import reviews as review_ops
from fonda.operators import searches as search_ops
from fonda.operators import trends
from fonda.operators.sessions import user_search_sessions as _sessions
from fonda.plans import inputs
from fonda.sources import listings
from fonda.sources.messages import quarantine
from fonda.sources.tables import read_table

# ---- listings -------------------------------------------------------------


def yelp_listing_ingest(spark: SparkSession, root: str) -> DataFrame:
    return listings.yelp_listings(read_table(spark, root, "yelp_responses"), read_table(spark, root, "yelp_details"))


def foursquare_listing_ingest(spark: SparkSession, root: str) -> DataFrame:
    return listings.foursquare_listings(read_table(spark, root, "foursquare_responses"))


def foursquare_detailed_listing_ingest(spark: SparkSession, root: str) -> DataFrame:
    return listings.foursquare_listings_detailed(read_table(spark, root, "foursquare_responses"))


def open_data_listing_ingest(spark: SparkSession, root: str) -> DataFrame:
    return listings.open_data_listings(read_table(spark, root, "city_listings"))


def yelp_photo_urls(spark: SparkSession, root: str) -> DataFrame:
    ids = (
        listings.yelp_elements(read_table(spark, root, "yelp_responses"))
        .select("id")
        .where(F.col("id").isNotNull())
        .distinct()
    )
    return listings.yelp_photo_urls(ids, read_table(spark, root, "yelp_details"))


def foursquare_photo_urls(spark: SparkSession, root: str) -> DataFrame:
    ids = (
        listings.foursquare_elements(read_table(spark, root, "foursquare_responses"))
        .select("fsq_id")
        .where(F.col("fsq_id").isNotNull())
        .distinct()
    )
    return listings.foursquare_photo_urls(ids, read_table(spark, root, "foursquare_photos"))


def silver_restaurants_build(spark: SparkSession, root: str) -> DataFrame:
    return inputs.restaurants(spark, root)


def restaurant_cuisines(spark: SparkSession, root: str) -> DataFrame:
    return inputs.cuisines(spark, root)


def kpi_cuisine_stats(spark: SparkSession, root: str) -> DataFrame:
    return rest_ops.kpi_cuisine_stats(inputs.cuisines(spark, root))


def kpi_cuisine_stats_by_source(spark: SparkSession, root: str) -> DataFrame:
    return rest_ops.kpi_cuisine_stats_by_source(inputs.cuisines(spark, root, with_source=True))


def kpi_top_per_cuisine(spark: SparkSession, root: str) -> DataFrame:
    return rest_ops.kpi_top_per_cuisine(inputs.cuisines(spark, root))


def kpi_top_overall(spark: SparkSession, root: str) -> DataFrame:
    return rest_ops.kpi_top_overall(inputs.cuisines(spark, root))


def top_rated_restaurants(spark: SparkSession, root: str) -> DataFrame:
    return rest_ops.top_rated_restaurants(inputs.restaurants(spark, root))


def kpi_source_rating(spark: SparkSession, root: str) -> DataFrame:
    return rest_ops.kpi_source_rating(inputs.restaurants(spark, root))


def kpi_type_summary(spark: SparkSession, root: str) -> DataFrame:
    return rest_ops.kpi_type_summary(inputs.restaurants(spark, root))


def restaurants_scored(spark: SparkSession, root: str) -> DataFrame:
    return rest_ops.restaurants_scored(inputs.restaurants(spark, root))


def listing_quality_profile(spark: SparkSession, root: str) -> DataFrame:
    return rest_ops.listing_quality_profile(inputs.restaurants(spark, root))


def rating_histogram_by_source(spark: SparkSession, root: str) -> DataFrame:
    return rest_ops.rating_histogram_by_source(inputs.restaurants(spark, root))


def provider_name_overlap(spark: SparkSession, root: str) -> DataFrame:
    return rest_ops.provider_name_overlap(inputs.restaurants(spark, root))


def cuisine_pairs(spark: SparkSession, root: str) -> DataFrame:
    return rest_ops.cuisine_pairs(inputs.cuisines(spark, root))


def approx_rating_quantiles_by_cuisine(spark: SparkSession, root: str) -> DataFrame:
    return rest_ops.approx_rating_quantiles_by_cuisine(inputs.cuisines(spark, root))


def cuisine_demand_supply(spark: SparkSession, root: str) -> DataFrame:
    return search_ops.cuisine_demand_supply(inputs.searches(spark, root), inputs.cuisines(spark, root))


def provider_call_health(spark: SparkSession, root: str) -> DataFrame:
    return providers.provider_call_health(
        read_table(spark, root, "yelp_responses"), read_table(spark, root, "foursquare_responses")
    )


def provider_listing_latest(spark: SparkSession, root: str) -> DataFrame:
    return providers.provider_listing_latest(
        read_table(spark, root, "yelp_responses"), read_table(spark, root, "foursquare_responses")
    )


def listing_rating_changes(spark: SparkSession, root: str) -> DataFrame:
    return providers.listing_rating_changes(
        read_table(spark, root, "yelp_responses"), read_table(spark, root, "foursquare_responses")
    )


def cuisine_rating_trend(spark: SparkSession, root: str) -> DataFrame:
    return trends.cuisine_rating_trend(read_table(spark, root, "yelp_responses"), read_table(spark, root, "foursquare_responses"))


def open_data_register_latest(spark: SparkSession, root: str) -> DataFrame:
    return register.open_data_register_latest(read_table(spark, root, "city_listings"))


# ---- reviews --------------------------------------------------------------


def review_sample_ingest(spark: SparkSession, root: str) -> DataFrame:
    return review_ops.sample_reviews(
        read_table(spark, root, "review_requests"), read_table(spark, root, "review_corpus")
    )


def review_sample_profile(spark: SparkSession, root: str) -> DataFrame:
    return review_ops.review_sample_profile(review_sample_ingest(spark, root))


def review_sample_by_restaurant_quality(spark: SparkSession, root: str) -> DataFrame:
    return review_ops.review_repeats_by_restaurant(review_sample_ingest(spark, root))


# ---- events ---------------------------------------------------------------


def registration_messages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "registration_messages")


def search_messages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "search_messages")


def registration_log(spark: SparkSession, root: str) -> DataFrame:
    """The landed registration log (batch form of the registration stream)."""
    return inputs.registration_log(spark, root)


def search_log(spark: SparkSession, root: str) -> DataFrame:
    """The landed search log (batch form of the search stream)."""
    return inputs.search_log(spark, root, with_arrival=False)


def message_quarantine(spark: SparkSession, root: str) -> DataFrame:
    return quarantine(registration_messages(spark, root), search_messages(spark, root))


def search_latest_per_key(spark: SparkSession, root: str) -> DataFrame:
    return search_ops.search_latest_per_key(inputs.search_log(spark, root))


def silver_searches_build(spark: SparkSession, root: str) -> DataFrame:
    return inputs.searches(spark, root)


def silver_registrations_build(spark: SparkSession, root: str) -> DataFrame:
    return inputs.registrations(spark, root)


def registration_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return reg_ops.registration_conflicts(inputs.registration_log(spark, root))


def kpi_searches_by_user_theme(spark: SparkSession, root: str) -> DataFrame:
    return search_ops.kpi_searches_by_user_theme(inputs.searches(spark, root))


def kpi_daily_registrations(spark: SparkSession, root: str) -> DataFrame:
    return reg_ops.kpi_daily_registrations(inputs.registrations(spark, root))


def cumulative_registrations(spark: SparkSession, root: str) -> DataFrame:
    return reg_ops.cumulative_registrations(kpi_daily_registrations(spark, root))


def search_theme_totals(spark: SparkSession, root: str) -> DataFrame:
    return search_ops.search_theme_totals(inputs.searches(spark, root))


def daily_searches_by_theme(spark: SparkSession, root: str) -> DataFrame:
    return search_ops.daily_searches_by_theme(inputs.searches(spark, root))


def daily_active_searchers(spark: SparkSession, root: str) -> DataFrame:
    return search_ops.daily_active_searchers(inputs.searches(spark, root))


def search_hour_of_day_profile(spark: SparkSession, root: str) -> DataFrame:
    return search_ops.search_hour_of_day_profile(inputs.searches(spark, root))


def search_density_grid(spark: SparkSession, root: str) -> DataFrame:
    return search_ops.search_density_grid(inputs.searches(spark, root))


def top_searchers_per_theme(spark: SparkSession, root: str) -> DataFrame:
    return search_ops.top_searchers_per_theme(kpi_searches_by_user_theme(spark, root))


def top_theme_per_user(spark: SparkSession, root: str) -> DataFrame:
    return search_ops.top_theme_per_user(kpi_searches_by_user_theme(spark, root))


def theme_affinity_pairs(spark: SparkSession, root: str) -> DataFrame:
    return search_ops.theme_affinity_pairs(inputs.searches(spark, root))


def search_arrival_lag(spark: SparkSession, root: str) -> DataFrame:
    return search_ops.search_arrival_lag(inputs.search_log(spark, root))


def search_key_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return search_ops.search_key_conflicts(inputs.search_log(spark, root))


def theme_label_variants(spark: SparkSession, root: str) -> DataFrame:
    return search_ops.theme_label_variants(inputs.search_log(spark, root))


def approx_distinct_searchers_per_theme(spark: SparkSession, root: str) -> DataFrame:
    return search_ops.approx_distinct_searchers_per_theme(inputs.searches(spark, root))


def approx_daily_active_searchers(spark: SparkSession, root: str) -> DataFrame:
    return search_ops.approx_daily_active_searchers(inputs.searches(spark, root))


def approx_top_searchers(spark: SparkSession, root: str) -> DataFrame:
    return search_ops.approx_top_searchers(inputs.searches(spark, root))


def approx_searches_per_user_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return search_ops.approx_searches_per_user_quantiles(kpi_searches_by_user_theme(spark, root))


def user_search_sessions(spark: SparkSession, root: str) -> DataFrame:
    return _sessions(inputs.searches(spark, root))


def user_search_summary(spark: SparkSession, root: str) -> DataFrame:
    return reg_ops.user_search_summary(inputs.searches(spark, root), inputs.registrations(spark, root))


def unregistered_searchers(spark: SparkSession, root: str) -> DataFrame:
    return reg_ops.unregistered_searchers(inputs.searches(spark, root), inputs.registrations(spark, root))


def searches_before_registration(spark: SparkSession, root: str) -> DataFrame:
    return reg_ops.searches_before_registration(inputs.searches(spark, root), inputs.registrations(spark, root))


def registration_to_first_search(spark: SparkSession, root: str) -> DataFrame:
    return reg_ops.registration_to_first_search(inputs.searches(spark, root), inputs.registrations(spark, root))


def weekly_retention_cohorts(spark: SparkSession, root: str) -> DataFrame:
    return reg_ops.weekly_retention_cohorts(inputs.searches(spark, root), inputs.registrations(spark, root))


def redelivered_messages(spark: SparkSession, root: str) -> DataFrame:
    return msg_ops.redelivered_messages(registration_messages(spark, root), search_messages(spark, root))


def topic_quality_by_hour(spark: SparkSession, root: str) -> DataFrame:
    return msg_ops.topic_quality_by_hour(registration_messages(spark, root), search_messages(spark, root))


# ---- geography ------------------------------------------------------------


def _register_places(spark: SparkSession, root: str) -> DataFrame:
    """(place_id, activity, lat, lon) of the register's places that have coordinates."""
    return (
        register.open_data_register_latest(read_table(spark, root, "city_listings"))
        .where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
        .select(F.col("register_id").alias("place_id"), "activity", F.col("latitude").alias("lat"), F.col("longitude").alias("lon"))
    )


def theme_access_by_area(spark: SparkSession, root: str) -> DataFrame:
    """Distance from searchers to the nearest register place with their theme, by map cell."""
    return search_ops.theme_access_by_area(inputs.searches(spark, root), _register_places(spark, root))


def impossible_travel_users(spark: SparkSession, root: str) -> DataFrame:
    """Users who search from places that they can't have travelled between."""
    return search_ops.impossible_travel_users(inputs.searches(spark, root))


def demand_map_release(spark: SparkSession, root: str) -> DataFrame:
    """Search demand by week, theme and area, no row with fewer than ten people."""
    return release.demand_map(inputs.searches(spark, root))


def message_schema_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Every field and type that the messages of both topics carry, and since when."""
    return msg_ops.message_schema_inventory({
        "search": read_table(spark, root, "search_messages"), "registration": read_table(spark, root, "registration_messages")
    })


def nearest_listings_to_searches(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    """The k nearest register places to every located search message."""
    from fonda.operators.geo import nearest_places

    located = inputs.search_log(spark, root, with_arrival=False).where(
        F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    )
    points = located.select(F.struct("partition", "offset").alias("pid"), "latitude", "longitude")
    points = points.withColumnRenamed("latitude", "lat").withColumnRenamed("longitude", "lon")
    near = nearest_places(points, _register_places(spark, root).drop("activity"), k=k)
    return near.select(
        F.col("pid.partition").alias("partition"),
        F.col("pid.offset").alias("offset"),
        "rank",
        F.col("place_id").alias("register_id"),
        "distance_km",
    )


def restaurant_entity_resolution(spark: SparkSession, root: str) -> DataFrame:
    """Clusters of silver rows describing the same place."""
    from fonda.operators.entities import resolve_restaurants

    return resolve_restaurants(inputs.restaurants(spark, root))


def _foursquare_calls(spark: SparkSession, root: str) -> DataFrame:
    """All Foursquare search calls, those made area by area included."""
    return read_table(spark, root, "foursquare_responses").unionByName(read_table(spark, root, "foursquare_area_responses"))


def silver_with_areas(spark: SparkSession, root: str) -> DataFrame:
    """Silver restaurants that also hold the listings of the area calls."""
    sources = inputs.listing_sources(spark, root)
    return rest_ops.merge_listings(sources | {"Foursquare": listings.foursquare_listings(_foursquare_calls(spark, root))})


def provider_listing_match(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of Yelp and Foursquare businesses that are one restaurant."""
    from fonda.operators.entities import resolve_restaurants

    yelp = listings.yelp_listings(read_table(spark, root, "yelp_responses"), read_table(spark, root, "yelp_details"), with_id=True)
    foursquare = listings.foursquare_listings(_foursquare_calls(spark, root), with_id=True)
    return matching.matched_businesses(
        matching.business_rows(yelp, "id"), matching.business_rows(foursquare, "fsq_id"), resolve_restaurants(silver_with_areas(spark, root))
    )


def restaurant_master(spark: SparkSession, root: str) -> DataFrame:
    """One record per real restaurant."""
    from fonda.operators.entities import resolve_restaurants

    silver = silver_with_areas(spark, root)
    return matching.master_records(silver, resolve_restaurants(silver))


def user_theme_recommendation(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    """Up to k unsearched themes per searching user, from all users' counts."""
    from fonda.operators.recommend import recommend_themes

    return recommend_themes(inputs.searches(spark, root), k=k)


def theme_demand_forecast(spark: SparkSession, root: str, horizon: int = 7) -> DataFrame:
    """Forecast searches per theme for each of the next ``horizon`` days."""
    from fonda.operators.forecast import forecast_theme_demand

    return forecast_theme_demand(inputs.searches(spark, root), horizon=horizon)
