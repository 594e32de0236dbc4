"""The city's open register of eating places: current state and history."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fonda.functions.time import parse_ntz

REGISTER_TEXT = [
    "name", "street", "street_number", "district", "postcode", "phone", "email", "activity",
]
REGISTER_ALL = ["register_id", *REGISTER_TEXT, "latitude", "longitude", "modified"]


def coordinate(c: str):
    """Register text coordinate to a number; a decimal comma reads as a point.
    Anything else, the texts NaN and Infinity included, is null."""
    number = F.replace(F.col(c), F.lit(","), F.lit(".")).try_cast("double")
    return F.when(F.abs(number) < float("inf"), number)


def open_data_register_latest(register: DataFrame) -> DataFrame:
    """One current row per register_id: greatest modified wins, ties broken by
    the text columns in binary order; unreadable times lose to readable ones."""
    ts = parse_ntz(F.col("modified"))
    order = F.struct(
        ts.isNotNull(), ts, *[F.col(c) for c in REGISTER_TEXT], F.col("latitude"), F.col("longitude")
    )
    payload = F.struct(*[F.col(c) for c in REGISTER_TEXT], "latitude", "longitude", ts.alias("modified"))
    g = register.groupBy("register_id").agg(
        F.max_by(payload, order).alias("w"),
        F.count_distinct(F.struct(*[F.col(c) for c in REGISTER_ALL[1:]])).alias("_v"),
    )
    return g.select(
        "register_id",
        *[F.col(f"w.{c}").alias(c) for c in REGISTER_TEXT],
        coordinate("w.latitude").alias("latitude"),
        coordinate("w.longitude").alias("longitude"),
        F.col("w.modified").alias("modified"),
        F.col("_v").alias("versions"),
    )


def open_data_register_history(register: DataFrame) -> DataFrame:
    """Validity intervals of every distinct version of each place.

    valid_to is the next greater valid_from of the same place; versions sharing
    a valid_from share valid_to. The window runs per register_id, whose
    versions are few.
    """
    versions = register.select(*REGISTER_ALL).distinct().withColumn("valid_from", parse_ntz(F.col("modified")))
    starts = (
        versions.where(F.col("valid_from").isNotNull())
        .select("register_id", "valid_from")
        .distinct()
    )
    w = Window.partitionBy("register_id").orderBy("valid_from")
    starts = starts.select(
        "register_id", "valid_from", F.lead("valid_from").over(w).alias("valid_to")
    )
    out = versions.join(starts, ["register_id", "valid_from"], "left")
    return out.select(
        "register_id",
        *REGISTER_TEXT,
        coordinate("latitude").alias("latitude"),
        coordinate("longitude").alias("longitude"),
        "valid_from",
        "valid_to",
        (F.col("valid_from").isNotNull() & F.col("valid_to").isNull()).alias("is_current"),
    )
