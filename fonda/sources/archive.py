"""Reading raw searches that were archived as JSON in folders by date.

The archive holds one JSON object a line, as the search came off the bus, in
folders named ``date=<day>``. How many objects share a file is open.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fonda.functions.time import parse_ntz
from fonda.schemas import SEARCH, SEARCH_EVENT
from fonda.sinks.tables import file_system


def read_search_archive(spark: SparkSession, path: str) -> DataFrame:
    """Archived searches in the columns of the silver table.

    ``date`` comes from the folder, whatever the object says, and is null if the
    folder names no valid day. Absent or mistyped fields are null and unknown
    ones are ignored. An archive that is empty or missing has no rows.
    """
    fs, folder = file_system(spark, path)
    if not fs.exists(folder):
        return spark.createDataFrame([], SEARCH)
    raw = spark.read.schema(f"{SEARCH_EVENT}, date STRING").json(path)
    return raw.select(
        "user_id",
        F.struct(F.col("coordinates.latitude"), F.col("coordinates.longitude")).alias("coordinates"),
        F.col("theme").alias("search_theme"),
        parse_ntz(F.col("search_date")).alias("timestamp"),
        F.col("date").try_cast("date").alias("date"),
    )
