"""Weekly history of the cuisine ratings, as the providers' listings stood.

A business counts in every week from its first appearance on, so the naive
table has a row per business and week. Here a business only adds a row where
its state changes: it enters the count of its cuisines in one week and leaves
it in the week of its next state. Running sums over a cuisine's weeks give the
counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fonda.functions.text import join_labels, strip_unicode
from fonda.functions.time import utc_date


def _weekly_states(responses: DataFrame, source: str, array: str, id: str, label: str) -> DataFrame:
    """The last state of each business in every week in which a call returned it."""
    day = utc_date(F.col("requested_at"))
    elements = responses.select("requested_at", "response_id", F.date_sub(day, F.weekday(day)).alias("week_start"), F.posexplode(array).alias("pos", "e"))
    state = F.struct(
        join_labels(F.transform("e.categories", lambda c: c[label])).alias("type"),
        F.coalesce(F.col("e.rating").cast("decimal(20,6)"), F.lit(0).cast("decimal(20,6)")).alias("rating"),
    )
    return (
        elements.where(F.col(f"e.{id}") != "")
        .groupBy(F.lit(source).alias("source"), F.col(f"e.{id}").alias("id"), "week_start")
        .agg(F.max_by(state, F.struct("requested_at", "response_id", -F.col("pos"))).alias("state"))
    )


def cuisine_rating_trend(yelp: DataFrame, foursquare: DataFrame) -> DataFrame:
    """(source, week_start, type, restaurant_count, avg_rating) for every week from
    a source's first to its last; weeks start on Monday, UTC."""
    states = _weekly_states(yelp, "Yelp", "businesses", "id", "title").unionByName(
        _weekly_states(foursquare, "Foursquare", "results", "fsq_id", "name")
    )
    last = states.groupBy("source").agg(F.max("week_start").alias("last_week"))
    following = F.lead("week_start").over(Window.partitionBy("source", "id").orderBy("week_start"))
    steps = F.array(
        F.struct(F.col("week_start").alias("week"), F.lit(1).alias("sign")),
        F.struct(F.col("until").alias("week"), F.lit(-1).alias("sign")),
    )
    changes = (
        states.withColumn("until", following)
        .select("source", "state.rating", F.explode(F.split(F.lower("state.type"), ",")).alias("piece"), steps.alias("steps"))
        .select("source", strip_unicode(F.col("piece")).alias("type"), "rating", F.inline("steps"))
        .where("week is not null")
        .groupBy("source", "type", "week")
        .agg(F.sum("sign").alias("n"), F.sum(F.col("rating") * F.col("sign")).alias("total"))
    )
    ordered = Window.partitionBy("source", "type").orderBy("week")
    running = changes.select(
        "source", "type", "week", F.sum("n").over(ordered).alias("n"), F.sum("total").over(ordered).alias("total"), F.lead("week").over(ordered).alias("until")
    ).where("n > 0")
    # One row a source.
    spans = running.join(F.broadcast(last), "source")
    weeks = F.sequence("week", F.coalesce(F.date_sub("until", 7), "last_week"), F.expr("interval 7 days"))
    return spans.select(
        "source",
        F.explode(weeks).alias("week_start"),
        "type",
        F.col("n").cast("bigint").alias("restaurant_count"),
        (F.col("total").cast("double") / F.col("n")).alias("avg_rating"),
    )
