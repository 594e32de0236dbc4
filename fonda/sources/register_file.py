"""Reading the city register from the CSV files that the city publishes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

#: Values may hold line breaks, commas and doubled quotes, and keep their spaces.
OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "maxCharsPerColumn": "-1",
    "mode": "FAILFAST",
}


def read_register(spark: SparkSession, path: str, encoding: str = "UTF-8") -> DataFrame:
    """The register as text columns named by the header line; an empty value is null.

    ``path`` is a file or a folder of files with equal headers, in any encoding
    that Spark reads (UTF-8, UTF-16, UTF-32, ISO-8859-1). A file is read by one task, since a quoted value may span lines.
    """
    return spark.read.options(**OPTIONS).option("encoding", encoding).csv(path)
