"""Incremental maintenance of the silver tables.

Searches: the silver table is stored partitioned by ``date``; an update
recomputes only the dates that new messages touch, from the landed log
(partitioned by ``event_day``, so only those days are read), and replaces
just those partitions with a dynamic partition overwrite. A search key's
messages share one route_date, so recomputing a date from all its messages
gives exactly the rows a full rebuild would.

Restaurants: the silver table is stored in buckets by a hash of
``restaurant_id``, itself a hash of the row's values. New provider responses are
flattened, deduplicated and matched to the table by that id: rows not yet
present are added, and a row now also held by a source earlier in the merge
order takes that source. A row never leaves its bucket, so only the buckets
with changes are rewritten, and a rerun finds nothing to change.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fonda.functions.text import row_id
from fonda.operators.restaurants import conform_listing
from fonda.operators.searches import silver_searches
from fonda.schemas import LISTING_COLUMNS, RESTAURANT, SEARCH, SOURCE_ORDER
from fonda.session import scratch_path

SEARCH_TABLE = SEARCH


def _silver_date(route_date: str = "route_date"):
    return F.col(route_date).try_cast("date")


def touched_dates(new_messages: DataFrame) -> list[dt.date | None]:
    """The silver dates (None for undated) that new messages fall on.

    One value per calendar day, so the list is bounded by the span of event
    dates, not by the number of messages.
    """
    return [r[0] for r in new_messages.select(_silver_date().alias("d")).distinct().collect()]


def write_silver_searches(searches: DataFrame, table_path: str) -> None:
    """Write silver searches partitioned by date, replacing only the dates present."""
    (
        searches.hint("rebalance", "date").write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("date")
        .parquet(table_path)
    )


def update_silver_searches(log: DataFrame, new_messages: DataFrame, table_path: str) -> list:
    """Fold newly landed messages into the silver searches table at ``table_path``.

    ``log`` is the whole landed log (with ``arrival`` and, when landed by the
    stream, the ``event_day`` folder column), ``new_messages`` the part landed
    since the last update. Returns the dates rewritten.
    """
    dates = touched_dates(new_messages)
    if not dates:
        return []
    known = [d for d in dates if d is not None]
    day = F.col("event_day") if "event_day" in log.columns else F.col("route_date")
    cond = day.try_cast("date").isin(known) if known else F.lit(False)
    if None in dates:
        cond = cond | day.try_cast("date").isNull()
    write_silver_searches(silver_searches(log.where(cond)), table_path)
    return dates


def read_silver_searches(spark: SparkSession, table_path: str) -> DataFrame:
    return spark.read.schema(SEARCH_TABLE).parquet(table_path).select("user_id", "coordinates", "search_theme", "timestamp", "date")


#: Buckets of the restaurants table; a table keeps the number it was written with.
BUCKETS = 64


def write_silver_restaurants(restaurants: DataFrame, table_path: str) -> None:
    """Write restaurants by bucket, replacing only the buckets present."""
    (
        restaurants.withColumn("bucket", F.pmod(F.xxhash64("restaurant_id"), F.lit(BUCKETS)).cast("int"))
        .hint("rebalance", "bucket")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("bucket")
        .parquet(table_path)
    )


def _stored_restaurants(spark: SparkSession, table_path: str) -> DataFrame:
    return spark.read.schema(f"{RESTAURANT.toDDL()}, bucket INT").parquet(table_path)


def read_silver_restaurants(spark: SparkSession, table_path: str) -> DataFrame:
    return _stored_restaurants(spark, table_path).select(*[f.name for f in RESTAURANT.fields])


def merge_new_listings(spark: SparkSession, new_sources: dict[str, DataFrame], table_path: str) -> dict[str, int]:
    """Merge listing rows of new responses into the silver table at ``table_path``.

    ``new_sources`` maps a source name to its new listing rows. Returns how
    many rows were appended and moved.
    """
    ranks = {n: (SOURCE_ORDER.index(n) if n in SOURCE_ORDER else len(SOURCE_ORDER)) for n in new_sources}
    parts = [conform_listing(df).withColumn("_rank", F.lit(ranks[n])) for n, df in new_sources.items()]
    if not parts:
        return {"appended": 0, "moved": 0}
    u = parts[0]
    for p in parts[1:]:
        u = u.unionByName(p)
    order = F.array(*[F.lit(n) for n in SOURCE_ORDER])
    cand = (
        u.groupBy(*LISTING_COLUMNS).agg(F.min("_rank").alias("_rank"))
        .select(row_id(LISTING_COLUMNS).alias("restaurant_id"), *LISTING_COLUMNS, "_rank")
    )
    existing = read_silver_restaurants(spark, table_path).select(
        "restaurant_id", F.array_position(order, F.col("source")).cast("int").alias("_old")
    )
    matched = cand.join(existing, "restaurant_id", "left")
    # Materialise the changes and the new buckets before touching the table they are read from.
    run = scratch_path(spark, f"restaurant-merge-{uuid.uuid4().hex}")
    matched.where(F.col("_old").isNull() | (F.col("_rank") + 1 < F.col("_old"))).select(
        "restaurant_id", *LISTING_COLUMNS, F.element_at(order, F.col("_rank") + 1).alias("source"),
        F.col("_old").isNotNull().alias("_moved"),
    ).write.parquet(f"{run}/changes")
    changes = spark.read.parquet(f"{run}/changes")
    counts = {moved: n for moved, n in changes.groupBy("_moved").count().collect()}
    if counts:
        bucket = F.pmod(F.xxhash64("restaurant_id"), F.lit(BUCKETS)).cast("int")
        touched = [r[0] for r in changes.select(bucket).distinct().collect()]
        kept = (
            _stored_restaurants(spark, table_path)
            .where(F.col("bucket").isin(touched))
            .drop("bucket")
            .join(changes.select("restaurant_id"), "restaurant_id", "left_anti")
        )
        kept.unionByName(changes.drop("_moved")).write.parquet(f"{run}/buckets")
        write_silver_restaurants(spark.read.parquet(f"{run}/buckets"), table_path)
    return {"appended": counts.get(False, 0), "moved": counts.get(True, 0)}
