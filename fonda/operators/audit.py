"""Accounting for raw records through the stored layers of the lake."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SOURCES = ["Foursquare", "Yelp", "OpenData", "search", "registration"]
STAGES = ["received", "rejected", "landed", "silver", "golden"]
#: Per silver table, which rows the KPIs count.
COUNTED = {
    "restaurants": "type IS NOT NULL",
    "searches": "user_id IS NOT NULL AND search_theme IS NOT NULL AND timestamp IS NOT NULL",
    "registrations": "timestamp IS NOT NULL",
}


def rows(table: DataFrame, stage: str, source: str | Column, n: Column | None = None) -> DataFrame:
    """(source, stage, n): how many records a stored table holds, by source."""
    source = F.lit(source) if isinstance(source, str) else source
    return table.groupBy(source.alias("source")).agg(F.coalesce(n if n is not None else F.count("*"), F.lit(0)).cast("long").alias("n")).select(
        "source", F.lit(stage).alias("stage"), "n"
    )


def silver_rows(table: DataFrame, name: str, source: str | Column) -> DataFrame:
    """The rows of a silver table, and those of them that the KPIs count."""
    return rows(table, "silver", source).union(rows(table.where(COUNTED[name]), "golden", source))


def layer_balance(parts: list[DataFrame]) -> DataFrame:
    """One row per source with its records at every stage, from (source, stage, n) tables.

    ``merged`` is what silver has less than landed. A source balances if every
    received record was either rejected or landed, and no later layer has more
    rows than the one before. A source without records has zeros.
    """
    counts = reduce(DataFrame.union, parts)
    spark = counts.sparkSession
    every = spark.createDataFrame([(s, None, 0) for s in SOURCES], "source string, stage string, n long")
    totals = counts.union(every).groupBy("source").agg(
        *[F.coalesce(F.sum(F.when(F.col("stage") == s, F.col("n"))), F.lit(0)).alias(s) for s in STAGES]
    )
    balanced = (F.col("received") == F.col("rejected") + F.col("landed")) & (F.col("golden") <= F.col("silver")) & (F.col("silver") <= F.col("landed"))
    return totals.select(
        "source", "received", "rejected", "landed", (F.col("landed") - F.col("silver")).alias("merged"), "silver", "golden", balanced.alias("balanced")
    )
