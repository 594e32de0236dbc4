"""Entity resolution of silver restaurant rows: connected components of links.

Two rows link when their name keys are equal (and not '') and either their
phone keys (at least 6 digits) or their address keys (not '') are equal. Each
(name, phone) and (name, address) key is a group whose members are all
linked, so instead of emitting pairs, which grows quadratically in a large
group, every row is linked to the least id of each of its groups. These links
have the same connected components.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fonda.functions.text import fold_key
from fonda.operators.components import connected_components


def phone_key(number: Column) -> Column:
    """Digits of the number; a leading '0034' or '34' is removed when the
    digits are more than 9."""
    digits = F.regexp_replace(number, r"[^0-9]", "")
    long = F.length(digits) > 9
    return (
        F.when(long & digits.startswith("0034"), F.regexp_replace(digits, "^0034", ""))
        .when(long & digits.startswith("34"), F.regexp_replace(digits, "^34", ""))
        .otherwise(digits)
    )


def link_groups(restaurants: DataFrame) -> DataFrame:
    """(restaurant_id, group) memberships; a group is a name key with a phone
    or address key. Groups of one row are dropped, since they link nothing."""
    keys = restaurants.select(
        "restaurant_id",
        fold_key(F.col("name")).alias("n"),
        phone_key(F.col("number")).alias("p"),
        fold_key(F.col("direction")).alias("a"),
    ).where(F.col("n").isNotNull() & (F.col("n") != ""))
    by_phone = keys.where(F.length("p") >= 6).select(
        "restaurant_id", F.concat(F.lit("p\u0000"), "n", F.lit("\u0000"), "p").alias("grp")
    )
    by_address = keys.where(F.col("a").isNotNull() & (F.col("a") != "")).select(
        "restaurant_id", F.concat(F.lit("a\u0000"), "n", F.lit("\u0000"), "a").alias("grp")
    )
    members = by_phone.unionByName(by_address).distinct()
    sizes = members.groupBy("grp").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
    return members.join(sizes.select("grp"), "grp", "left_semi")


def resolve_restaurants(restaurants: DataFrame) -> DataFrame:
    """cluster_id (least restaurant_id of the component) and cluster_size per row."""
    ids = restaurants.select("restaurant_id").distinct()
    members = link_groups(restaurants)
    hubs = members.groupBy("grp").agg(F.min("restaurant_id").alias("hub"))
    found = connected_components(members.join(hubs, "grp"), "restaurant_id", "hub")
    out = ids.join(found.withColumnRenamed("id", "restaurant_id"), "restaurant_id", "left").select(
        "restaurant_id", F.coalesce("component", "restaurant_id").alias("cluster_id")
    )
    sizes = out.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("cluster_size"))
    return out.join(sizes, "cluster_id").select("restaurant_id", "cluster_id", "cluster_size")
