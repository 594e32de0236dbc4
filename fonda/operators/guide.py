"""Ranking real restaurants by one score, whatever scale a provider rates on."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def standings(values: DataFrame, group: str, value: str) -> DataFrame:
    """Per group and distinct value: how many rows have it (``same``), a lower one
    (``lower``) and a higher one (``higher``).

    Rows are counted by value first, so the windows only run over distinct values.
    """
    counts = values.groupBy(group, value).agg(F.count(F.lit(1)).alias("same"))
    upto = F.sum("same").over(Window.partitionBy(group).orderBy(value))
    whole = F.sum("same").over(Window.partitionBy(group))
    return counts.select(group, value, "same", (upto - F.col("same")).alias("lower"), (whole - upto).alias("higher"))


def restaurant_guide(places: DataFrame) -> DataFrame:
    """(cuisine, place_rank, place_id, name, score) from master records.

    A place's standing with a provider is the share of the provider's rated places
    below it, plus half of those that are level with it. The score is the mean of
    its standings; places that share a score share a rank. Places without a rating
    or a cuisine have no row.
    """
    rated = places.select(
        "place_id", F.inline(F.array(*[F.struct(F.lit(c).alias("provider"), F.round(c, 4).alias("rating")) for c in ("yelp_rating", "foursquare_rating")]))
    ).where("rating IS NOT NULL")
    standing = (F.col("lower") + F.col("same") / 2) / (F.col("lower") + F.col("same") + F.col("higher"))
    scores = (
        rated.join(standings(rated, "provider", "rating").withColumn("standing", standing), ["provider", "rating"])
        .groupBy("place_id").agg(F.round(F.avg("standing"), 6).alias("score"))
    )
    entries = places.join(scores, "place_id").select(F.explode("cuisines").alias("cuisine"), "place_id", "name", "score")
    ranks = standings(entries, "cuisine", "score").select("cuisine", "score", (F.col("higher") + 1).alias("place_rank"))
    return entries.join(ranks, ["cuisine", "score"]).select("cuisine", "place_rank", "place_id", "name", "score")
