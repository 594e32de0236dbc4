"""A store of JSON documents, one per key, that takes updates by the batch.

Documents lie in a fixed number of buckets by the hash of their key, one JSON
object a line. An update rewrites only the buckets that hold its keys::

    <base>/files/<version>/bucket=<n>/*.json
    <base>/commits/<number>          which version holds each bucket now

A new version counts once its entry is in the log of commits, so readers see all
of an update or nothing, and files that a reader still uses stay in place. Of
several documents with one key the newest stays. Repeating an update changes
nothing, which is what a stream needs that starts again after a failure.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fonda.sinks.commits import CommitLog
from fonda.sinks.tables import new_version_path

BUCKETS = 64
#: Instants keep their microseconds. Damaged documents stop the reader instead of turning null.
OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "mode": "FAILFAST"}


class DocumentStore:
    """Documents of one schema (DDL) by ``key``; the greatest ``newest`` columns win."""

    def __init__(self, spark: SparkSession, base: str, schema: str, key: str, newest: list[str], buckets: int = BUCKETS):
        self.spark, self.base, self.schema = spark, base.rstrip("/"), schema
        self.key, self.newest, self.buckets = key, newest, buckets
        self.commits = CommitLog(spark, f"{self.base}/commits")

    def _read(self, paths: list[str]) -> DataFrame:
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).options(**OPTIONS).json(paths)

    def read(self) -> DataFrame:
        """All documents as of the last commit; none, but all columns, for a new store."""
        return self._read(sorted(self.commits.last()[1].get("buckets", {}).values()))

    def upsert(self, documents: DataFrame) -> list[int]:
        """Add or replace documents; returns the buckets that were rewritten.

        ``documents`` may hold a key several times. Rows without a key are left out.
        """
        number, state = self.commits.last()
        count, held = state.get("count", self.buckets), state.get("buckets", {})
        bucket = F.pmod(F.xxhash64(self.key), F.lit(count)).cast("int")
        columns = self._read([]).columns
        newest = F.max_by(F.struct(*columns), F.struct(*self.newest)).alias("d")

        def latest(rows: DataFrame) -> DataFrame:
            return rows.groupBy(self.key).agg(newest).select("d.*")

        documents = latest(documents.where(F.col(self.key).isNotNull()).select(*columns)).persist()
        touched = sorted(r[0] for r in documents.select(bucket).distinct().collect())
        path = new_version_path(f"{self.base}/files")
        if touched:
            old = self._read([held[str(b)] for b in touched if str(b) in held])
            merged = latest(old.unionByName(documents)).withColumn("bucket", bucket)
            # All of a bucket goes to one task, so it is one file.
            merged.repartition(len(touched), "bucket").write.partitionBy("bucket").options(**OPTIONS).json(path)
        documents.unpersist()
        if not touched:
            return []
        self.commits.add(number + 1, {"count": count, "buckets": held | {str(b): f"{path}/bucket={b}" for b in touched}})
        return touched
