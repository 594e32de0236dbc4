"""Headed CSV export of datasets and reading the exports back.

Arrays and structs are written as JSON text. Quotes are doubled inside
quoted values, surrounding white space is kept, a null is an empty field and
'' is written as ``""``, so reading back with :func:`read_csv_dataset`
recovers the rows exactly, line breaks inside values included. Each task
writes its own part file with a header: a large dataset is never funnelled
through one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructType

WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "emptyValue": '""',
    "nullValue": "",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}

#: What an empty field is read as before it becomes null; no text has these control characters.
NULL = "\u0000null\u0000"

READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "emptyValue": "",
    "nullValue": NULL,
    "mode": "FAILFAST",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def _nested(dt) -> bool:
    return isinstance(dt, (ArrayType, StructType, MapType))


def to_csv_columns(df: DataFrame) -> DataFrame:
    """Nested columns as JSON text, null elements kept."""
    return df.select(
        *[F.to_json(F.col(f.name)).alias(f.name) if _nested(f.dataType) else F.col(f.name) for f in df.schema.fields]
    )


def write_csv_dataset(df: DataFrame, path: str) -> None:
    to_csv_columns(df).write.mode("overwrite").options(**WRITE_OPTIONS).csv(path)


def read_csv_dataset(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a CSV export back into ``schema``; nested columns are parsed from JSON."""
    flat = ", ".join(f"`{f.name}` {'STRING' if _nested(f.dataType) else f.dataType.simpleString()}" for f in schema.fields)
    raw = spark.read.options(**READ_OPTIONS).schema(flat).csv(path)
    return raw.select(
        *[F.from_json(F.col(f.name), f.dataType).alias(f.name) if _nested(f.dataType) else F.col(f.name) for f in schema.fields]
    )
