"""Publishing a stream of messages to an outgoing topic kept as files.

The topic has the shape of a message bus: numbered partitions, and in each of
them offsets that rise without gaps. A key always goes to the same partition, and
messages keep the order in which they came, across micro-batches too. Each
micro-batch is written to a folder of its own and counts once it is committed
with the partitions' next offsets; a batch that is repeated after a failure
finds its commit, or writes anew from the same offsets. So every message is
published exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fonda.sinks.commits import CommitLog
from fonda.sinks.tables import new_version_path

PARTITIONS = 8
PUBLISHED = (
    "partition INT, offset BIGINT, timestamp TIMESTAMP, key BINARY, value BINARY, source_partition INT, source_offset BIGINT"
)


def publish_batch(messages: DataFrame, batch: int, topic: str, owner: str, partitions: int = PARTITIONS) -> None:
    """Append one batch to the topic, unless it is there already.

    ``messages`` has the columns of PUBLISHED but partition and offset. ``owner``
    names the stream that writes the topic: numbers of another one's batches
    would mean other messages.
    """
    commits = CommitLog(messages.sparkSession, f"{topic.rstrip('/')}/commits")
    last, state = commits.last()
    if state and state["owner"] != owner:
        raise ValueError(f"{topic} belongs to {state['owner']}")
    if batch <= last:
        return
    ends = state.get("ends", [0] * partitions)
    order = Window.partitionBy("partition").orderBy("timestamp", "source_partition", "source_offset")
    start = F.element_at(F.array(*map(F.lit, ends)), F.col("partition") + 1)
    numbered = messages.withColumn("partition", F.pmod(F.xxhash64("key"), F.lit(len(ends))).cast("int")).withColumn(
        "offset", (start + F.row_number().over(order) - 1).cast("long")
    )
    path = new_version_path(f"{topic.rstrip('/')}/messages")
    numbered.select(*[c.split()[0] for c in PUBLISHED.split(", ")]).write.parquet(path)
    written = messages.sparkSession.read.schema(PUBLISHED).parquet(path)
    for partition, end in written.groupBy("partition").agg(F.max("offset") + 1).collect():
        ends[partition] = end
    commits.add(batch, {"owner": owner, "path": path, "ends": ends})


def publish_messages(
    messages: DataFrame, topic: str, checkpoint: str, partitions: int = PARTITIONS, trigger: dict | None = None
) -> StreamingQuery:
    """Start publishing a stream of messages (see :func:`publish_batch`) to the folder ``topic``."""
    return (
        messages.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(lambda batch, number: publish_batch(batch, number, topic, checkpoint, partitions))
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def read_published(spark: SparkSession, topic: str) -> DataFrame:
    """All committed messages of a topic."""
    paths = [entry["path"] for entry in CommitLog(spark, f"{topic.rstrip('/')}/commits").entries()]
    return spark.read.schema(PUBLISHED).parquet(*paths) if paths else spark.createDataFrame([], PUBLISHED)
