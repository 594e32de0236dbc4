"""Publishing a dataset as a new version, so readers never see a mix.

Every write goes to a fresh version folder under the dataset's base path;
only after it has completed is the dataset switched to it, by replacing a
catalog view (a metadata change) or by writing the ``_CURRENT``
marker file that :func:`read_current` follows. Old versions are left in
place for readers still holding them and for a retention job to clear.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession

CURRENT = "_CURRENT"


class EmptySnapshotError(RuntimeError):
    """Raised instead of replacing a dataset with zero rows."""


def file_system(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def write_text(spark: SparkSession, path: str, text: str) -> None:
    fs, p = file_system(spark, path)
    out = fs.create(p, True)
    out.write(bytearray(text.encode("utf-8")))
    out.close()


def read_text(spark: SparkSession, path: str) -> str | None:
    fs, p = file_system(spark, path)
    if not fs.exists(p):
        return None
    jvm = spark.sparkContext._jvm
    stream = fs.open(p)
    try:
        return jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def new_version_path(base: str) -> str:
    return f"{base.rstrip('/')}/v{int(time.time() * 1000):013d}-{uuid.uuid4().hex[:8]}"


def write_version(
    df: DataFrame,
    base: str,
    force: bool = False,
    partition_by: list[str] | None = None,
    sort_within: list | None = None,
) -> tuple[str, int]:
    """Write ``df`` as a new version of the dataset at ``base``.

    Returns (version path, rows). The row count comes from the written
    files' footers, not a second pass over the input. With zero rows and
    ``force`` unset the version is not made current and EmptySnapshotError
    is raised, so a failed upstream fetch never blanks a dataset.
    """
    spark = df.sparkSession
    path = new_version_path(base)
    # Rows of one partition value gather in few tasks, so files follow the data's size.
    w = df.hint("rebalance", *partition_by) if partition_by else df
    if sort_within:
        w = w.sortWithinPartitions(*sort_within)
    writer = w.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    rows = spark.read.parquet(path).count()
    if rows == 0 and not force:
        raise EmptySnapshotError(f"refusing to replace {base} with an empty snapshot (pass force=True)")
    return path, rows


def set_current(spark: SparkSession, base: str, *paths: str) -> None:
    """Make ``paths`` (a version folder, or several folders and files) the current
    version of the dataset at ``base``. Also a rollback."""
    write_text(spark, f"{base.rstrip('/')}/{CURRENT}", "\n".join(paths))


def publish_files(df: DataFrame, base: str, force: bool = False, **kw) -> tuple[str, int]:
    """Write a new version and point ``<base>/_CURRENT`` at it."""
    path, rows = write_version(df, base, force=force, **kw)
    set_current(df.sparkSession, base, path)
    return path, rows


def current_paths(spark: SparkSession, base: str) -> list[str]:
    return (read_text(spark, f"{base.rstrip('/')}/{CURRENT}") or "").split("\n")


def read_current(spark: SparkSession, base: str) -> DataFrame:
    """The current version of a dataset written by :func:`publish_files`."""
    paths = current_paths(spark, base)
    if paths == [""]:
        raise FileNotFoundError(f"no current version under {base}")
    return spark.read.parquet(*paths)


def publish_table(df: DataFrame, table: str, base: str, force: bool = False, **kw) -> tuple[str, int]:
    """Create or replace the catalog table ``table`` with the rows and columns of ``df``.

    The rows land in a new version folder first. The name is a view of that
    folder, and is moved to the new one together with its columns in one catalog
    change, so a reader resolves either the old or the new contents, never a mix.
    An external table of this name makes way for the view; its files stay.
    """
    spark = df.sparkSession
    path, rows = write_version(df, base, force=force, **kw)
    if spark.catalog.tableExists(table) and spark.catalog.getTable(table).tableType == "EXTERNAL":
        spark.sql(f"DROP TABLE {table}")
    spark.sql(f"CREATE OR REPLACE VIEW {table} AS SELECT * FROM parquet.`{path}`")
    return path, rows
