"""Reading the raw input tables of the lake.

A raw table is one Parquet dataset named ``<root>/<name>.parquet``; the root
is a parameter (a local folder, HDFS or object-store URI).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one raw table; column pruning and filters reach the Parquet scan."""
    return spark.read.parquet(table_path(root, name))
