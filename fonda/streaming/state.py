"""Keyed state maintained from a stream: last arrival per key, counts per window.

A streaming aggregation keeps one state row per key in the state store
(partitioned by key across the cluster, checkpointed with the query). In
update mode each micro-batch emits only the keys it changed; ``foreachBatch``
writes them as one change set per batch id, overwriting that batch's folder,
so a replayed batch after a failure rewrites the same files and nothing is
counted twice. The current table is the newest change of every key
(:func:`read_changes`).

Once the change sets hold more rows than the table had when they were last
merged, they are merged again into a new base (:func:`compact`). So reading the
table takes work in proportion to its keys, not to the stream's history, and
merging adds no more than a constant share to the writing. A merge that breaks
off leaves a folder that nobody reads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fonda.sinks.commits import CommitLog
from fonda.sinks.tables import file_system, new_version_path

BATCH = "_batch"
#: Most change sets between two merges, so that small ones don't pile up.
MOST_SETS = 50


def write_changes(changes: DataFrame, out: str, checkpoint: str, keys: list[str], trigger: dict | None = None) -> StreamingQuery:
    """Start writing an update-mode aggregation's changed rows, one folder per batch."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out.rstrip('/')}/{BATCH}={batch_id}")
        compact(batch.sparkSession, out, keys)

    return (
        changes.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(write_batch)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def _bases(spark: SparkSession, out: str) -> CommitLog:
    return CommitLog(spark, f"{out.rstrip('/')}/_bases")


def _sets_after(spark: SparkSession, out: str, base: int) -> list[int]:
    """The ids of complete change sets that are newer than a base."""
    fs, folder = file_system(spark, out)
    if not fs.exists(folder):
        return []
    names = [status.getPath().getName() for status in fs.listStatus(folder)]
    ids = sorted(int(n.removeprefix(f"{BATCH}=")) for n in names if n.startswith(f"{BATCH}="))
    jvm = spark.sparkContext._jvm
    done = [i for i in ids if i > base and fs.exists(jvm.org.apache.hadoop.fs.Path(folder, f"{BATCH}={i}/_SUCCESS"))]
    return done


def _latest(spark: SparkSession, out: str, keys: list[str], base: int, state: dict, sets: list[int]) -> DataFrame | None:
    parts = [spark.read.parquet(state["path"]).withColumn(BATCH, F.lit(base))] if state else []
    if sets:
        folder = out.rstrip("/")
        parts.append(spark.read.option("basePath", folder).parquet(*[f"{folder}/{BATCH}={i}" for i in sets]))
    if not parts:
        return None
    changes = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    cols = [c for c in changes.columns if c not in keys and c != BATCH]
    latest = changes.groupBy(*keys).agg(F.max_by(F.struct(*cols), F.col(BATCH)).alias("_row"))
    return latest.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in cols])


def compact(spark: SparkSession, out: str, keys: list[str]) -> bool:
    """Merge the change sets into a new base if they have outgrown the last one."""
    bases = _bases(spark, out)
    base, state = bases.last()
    sets = _sets_after(spark, out, base)
    if len(sets) < 2:
        return False
    folder = out.rstrip("/")
    changed = spark.read.parquet(*[f"{folder}/{BATCH}={i}" for i in sets]).count()
    if changed <= state.get("rows", 0) and len(sets) <= MOST_SETS:
        return False
    path = new_version_path(f"{folder}/_merged")
    _latest(spark, out, keys, base, state, sets).write.parquet(path)
    bases.add(sets[-1], {"path": path, "rows": spark.read.parquet(path).count()})
    return True


def read_changes(spark: SparkSession, out: str, keys: list[str], schema: str) -> DataFrame:
    """The current table: for every key, its row from the newest change set.

    ``schema`` is the DDL of the changed rows, used when no batch has landed.
    A hash-partitioned aggregate on the key; each key has at most one row per
    change set, so no group grows with the stream's volume.
    """
    base, state = _bases(spark, out).last()
    latest = _latest(spark, out, keys, base, state, _sets_after(spark, out, base))
    return spark.createDataFrame([], schema) if latest is None else latest
