"""Finding Parquet files that can't be read to their end.

All files are read once, in parallel, by Spark's own readers told to pass over
damage. A file is sound if all the rows that its footer promises could be
decoded. Only damaged files are then opened one by one, to say what is wrong.
"""

from __future__ import annotations

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

#: Pages carry checksums, so altered bytes count as damage, too.
OPTIONS = {"ignoreCorruptFiles": "true", "parquet.page.verify-checksum.enabled": "true"}


def _why(files: DataFrame) -> str:
    try:
        files.write.format("noop").mode("overwrite").save()
    except (PySparkException, Py4JJavaError) as e:
        lines = [line.strip() for line in str(e).splitlines() if line.strip()]
        causes = [line for line in lines if line.startswith("Caused by:")]
        return (causes or lines)[-1]
    return "rows are missing"


def damaged_files(spark: SparkSession, paths: list[str]) -> dict[str, str]:
    """The damaged files under some paths, each with what is wrong with it."""
    # Merged from all files, as any one of them may be the damaged one.
    schema = spark.read.options(**OPTIONS, mergeSchema="true").parquet(*paths).schema
    files = spark.read.schema(schema).options(**OPTIONS).parquet(*paths)
    path = F.input_file_name()
    # Without a column to decode, a count comes from the footer.
    promised = files.groupBy(path.alias("file")).count()
    # A hash of all columns, which a condition asks for, makes Spark decode every page.
    hashed = files.select(path.alias("file"), F.xxhash64(*schema.names).alias("h"))
    decoded = hashed.groupBy("file").agg(F.count("*").alias("n"), F.bit_xor("h").alias("h")).where("h IS NOT NULL")
    whole = promised.join(decoded, "file").where("count = n").select("file")
    listed = spark.createDataFrame([(f,) for f in files.inputFiles()], "file string")
    lost = [r[0] for r in listed.join(whole, "file", "left_anti").orderBy("file").collect()]
    strict = {**OPTIONS, "ignoreCorruptFiles": "false"}
    return {f: _why(spark.read.schema(schema).options(**strict).parquet(f)) for f in lost if not _empty(spark, f, schema)}


def _empty(spark: SparkSession, file: str, schema: StructType) -> bool:
    """Whether a file is sound but has no rows, so that no count names it."""
    try:
        return spark.read.schema(schema).option("ignoreCorruptFiles", "false").parquet(file).count() == 0
    except (PySparkException, Py4JJavaError):
        return False
