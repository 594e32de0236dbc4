"""Landing the message topics as append-only logs, and publishing events.

The same decoding expressions as the batch path (``fonda.sources.messages``)
run inside a micro-batch query: no shuffle, progress kept in a checkpoint,
each micro-batch written idempotently, so a restart neither loses nor repeats
a message.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fonda.schemas import MESSAGE
from fonda.sinks.documents import DocumentStore


def encode_registrations(log: DataFrame) -> DataFrame:
    """Registrations as outgoing bus messages keyed by user.

    value is UTF-8 JSON with exactly user_id, name and register_date, a null
    written as JSON null; key is the user_id, so one user's messages go to one
    partition and keep their order.
    """
    payload = F.to_json(F.struct("user_id", "name", "register_date"), {"ignoreNullFields": "false"})
    return log.select(
        F.col("partition").alias("source_partition"),
        F.col("offset").alias("source_offset"),
        F.col("arrival").alias("timestamp"),
        F.encode("user_id", "UTF-8").alias("key"),
        F.encode(payload, "UTF-8").alias("value"),
    )


def read_topic(spark: SparkSession, source: str, fmt: str = "parquet", options: dict | None = None) -> DataFrame:
    """Open a topic as a stream of ``(partition, offset, timestamp, value)`` rows.

    ``fmt='kafka'`` reads a broker (``source`` is the topic; pass
    ``kafka.bootstrap.servers`` in ``options``) from the earliest offset; a
    file format reads message files dropped into the folder ``source``. A
    micro-batch takes all there is, unless ``options`` set a limit such as
    ``maxFilesPerTrigger``.
    """
    opts = dict(options or {})
    if fmt == "kafka":
        opts.setdefault("subscribe", source)
        opts.setdefault("startingOffsets", "earliest")
        return (
            spark.readStream.format("kafka").options(**opts).load()
            .select("partition", "offset", "timestamp", "value")
        )
    return spark.readStream.format(fmt).schema(MESSAGE).options(**opts).load(source)


def topic_path(root: str, name: str) -> str:
    """A streamable path for the raw table ``<root>/<name>.parquet``.

    A file stream source needs a folder or a glob; the one-letter character
    class makes the exact name a glob, so a single Parquet file and a folder
    of Parquet files both work.
    """
    return f"{root.rstrip('/')}/[{name[0]}]{name[1:]}.parquet"


def land_log(
    decoded: DataFrame,
    columns: list[str],
    out: str,
    checkpoint: str,
    partition_by: str | None = None,
    trigger: dict | None = None,
):
    """Start an append-only Parquet log of the valid decoded messages.

    The file sink commits each micro-batch's files in its metadata log only
    once, so readers of ``out`` see every message exactly once across
    restarts. ``partition_by`` names a column whose value picks the folder.
    """
    rows = decoded.where(F.col("reason").isNull()).select(*columns)
    w = rows.writeStream.format("parquet").option("path", out).option("checkpointLocation", checkpoint)
    if partition_by:
        w = w.partitionBy(partition_by)
    return w.trigger(**(trigger or {"availableNow": True})).start()


def land_documents(decoded: DataFrame, store: DocumentStore, checkpoint: str, trigger: dict | None = None):
    """Start keeping one document per key from the valid decoded messages. A batch
    that is repeated after a failure leaves the store as it is."""
    return (
        decoded.where(F.col("reason").isNull()).writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(lambda batch, _: store.upsert(batch))
        .trigger(**(trigger or {"availableNow": True})).start()
    )


def land_quarantine(decoded: DataFrame, topic: str, out: str, checkpoint: str, trigger: dict | None = None):
    """Start the quarantine log of a topic: undecodable messages and their reason."""
    bad = decoded.where(F.col("reason").isNotNull()).select(
        F.lit(topic).alias("topic"), "partition", "offset", "reason", "value"
    )
    return (
        bad.writeStream.format("parquet").option("path", out).option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True})).start()
    )
