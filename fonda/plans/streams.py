"""Streaming jobs over the message topics.

Each job reads a topic as a file stream (the same code reads Kafka through
``fonda.streaming.ingest.read_topic``), runs until the input available at
start is consumed (``availableNow``; a long-running deployment passes a
processing-time trigger instead) and returns what it maintains, read back as
a batch DataFrame. Outputs and checkpoints live in ``run_dir``, by default a
new folder under the shared checkpoint folder; starting a job again with the
same ``run_dir`` resumes from its checkpoint, neither losing nor repeating a
message.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fonda.functions.time import parse_ntz
from fonda.operators.registrations import kpi_daily_registrations, latest_registration, type_registrations
from fonda.operators.searches import kpi_searches_by_user_theme, latest_per_key_with_group, to_silver_searches
from fonda.operators.sessions import user_search_sessions
from fonda.session import scratch_path
from fonda.sources.messages import SEARCH_LOG_COLUMNS, decode_registrations, decode_searches
from fonda.sinks.documents import DocumentStore
from fonda.streaming.ingest import encode_registrations, land_documents, land_log, land_quarantine, read_topic, topic_path
from fonda.streaming.publish import publish_messages, read_published
from fonda.streaming.state import read_changes, write_changes

REGISTRATION_LOG = "user_id STRING, name STRING, register_date STRING, partition INT, offset BIGINT, arrival TIMESTAMP"
SEARCH_LOG = (
    "user_id STRING, latitude DOUBLE, longitude DOUBLE, theme STRING, search_date STRING, "
    "route_user STRING, route_date STRING, route_time STRING, partition INT, offset BIGINT, "
    "arrival TIMESTAMP, event_day STRING"
)
QUARANTINE = "topic STRING, partition INT, offset BIGINT, reason STRING, value BINARY"
REGISTRATION_STATE = "user_id STRING, name STRING, register_date STRING, partition INT, offset BIGINT"
SEARCH_STATE = (
    "_p INT, _o BIGINT, route_user STRING, route_date STRING, route_time STRING, user_id STRING, "
    "theme STRING, latitude DOUBLE, longitude DOUBLE, search_date STRING, partition INT, offset BIGINT"
)
SEARCH_KEYS = ["route_user", "route_date", "route_time", "_p", "_o"]
HOURLY = "window_start TIMESTAMP_NTZ, searches BIGINT"


def new_run_dir(spark: SparkSession, name: str) -> str:
    return scratch_path(spark, f"streams/{name}-{uuid.uuid4().hex}")


def _await(*queries) -> None:
    for q in queries:
        q.awaitTermination()


def _topic(spark: SparkSession, root: str, name: str, options: dict | None) -> DataFrame:
    return read_topic(spark, topic_path(root, name), options=options)


def registration_documents(spark: SparkSession, run_dir: str) -> DocumentStore:
    """The store of one registration document per user, the last to arrive."""
    return DocumentStore(spark, f"{run_dir}/documents", REGISTRATION_LOG, "user_id", ["arrival", "partition", "offset"])


def run_registration_log(spark: SparkSession, root: str, run_dir: str, options: dict | None = None) -> str:
    """Land valid registrations as a log and as documents by user, and quarantine
    the rest; returns the log path."""
    decoded = decode_registrations(_topic(spark, root, "registration_messages", options))
    cols = [f.split()[0] for f in REGISTRATION_LOG.split(", ")]
    _await(
        land_log(decoded, cols, f"{run_dir}/log", f"{run_dir}/checkpoints/log"),
        land_documents(decoded, registration_documents(spark, run_dir), f"{run_dir}/checkpoints/documents"),
        land_quarantine(decoded, "registration", f"{run_dir}/quarantine", f"{run_dir}/checkpoints/quarantine"),
    )
    return f"{run_dir}/log"


def run_search_log(spark: SparkSession, root: str, run_dir: str, options: dict | None = None) -> str:
    """Land valid searches in the folder of their route_date; quarantine the rest."""
    decoded = decode_searches(_topic(spark, root, "search_messages", options)).withColumn(
        "event_day", F.col("route_date")
    )
    _await(
        land_log(
            decoded, [*SEARCH_LOG_COLUMNS, "arrival", "event_day"], f"{run_dir}/log",
            f"{run_dir}/checkpoints/log", partition_by="event_day",
        ),
        land_quarantine(decoded, "search", f"{run_dir}/quarantine", f"{run_dir}/checkpoints/quarantine"),
    )
    return f"{run_dir}/log"


def registration_stream_ingest(spark: SparkSession, root: str, run_dir: str | None = None,
                               options: dict | None = None) -> DataFrame:
    """The landed registration log after consuming the topic."""
    run = run_dir or new_run_dir(spark, "registration-log")
    return spark.read.schema(REGISTRATION_LOG).parquet(run_registration_log(spark, root, run, options))


def registered_user_ids(spark: SparkSession, root: str, run_dir: str | None = None, options: dict | None = None) -> DataFrame:
    """The ids of all users with a registration document, after consuming the topic."""
    run = run_dir or new_run_dir(spark, "registration-log")
    run_registration_log(spark, root, run, options)
    return registration_documents(spark, run).read().select("user_id")


def run_registration_publishing(spark: SparkSession, root: str, run_dir: str, options: dict | None = None) -> str:
    """Publish every valid registration to an outgoing topic of files; returns its path."""
    decoded = decode_registrations(_topic(spark, root, "registration_messages", options))
    encoded = encode_registrations(decoded.where(F.col("reason").isNull()))
    _await(publish_messages(encoded, f"{run_dir}/topic", f"{run_dir}/checkpoints/topic"))
    return f"{run_dir}/topic"


def event_message_encode(spark: SparkSession, root: str, run_dir: str | None = None,
                         options: dict | None = None) -> DataFrame:
    """The messages published for the registration topic, with the positions they came from."""
    topic = run_registration_publishing(spark, root, run_dir or new_run_dir(spark, "registration-topic"), options)
    return read_published(spark, topic).select("source_partition", "source_offset", "key", "value")


def search_stream_ingest(spark: SparkSession, root: str, run_dir: str | None = None,
                         options: dict | None = None) -> DataFrame:
    """The landed search log after consuming the topic (routing columns included)."""
    run = run_dir or new_run_dir(spark, "search-log")
    log = spark.read.schema(SEARCH_LOG).parquet(run_search_log(spark, root, run, options))
    return log.select(*SEARCH_LOG_COLUMNS)


def run_registration_state(spark: SparkSession, root: str, run_dir: str, options: dict | None = None) -> str:
    """Maintain the last-arriving registration per user; returns the change-set path."""
    decoded = decode_registrations(_topic(spark, root, "registration_messages", options))
    valid = decoded.where(F.col("reason").isNull())
    _await(write_changes(latest_registration(valid), f"{run_dir}/users", f"{run_dir}/checkpoints/users", ["user_id"]))
    return f"{run_dir}/users"


def registration_stream_upsert(spark: SparkSession, root: str, run_dir: str | None = None,
                               options: dict | None = None) -> DataFrame:
    """One row per user, the last arrival winning, maintained from the stream."""
    run = run_dir or new_run_dir(spark, "registration-upsert")
    return read_changes(spark, run_registration_state(spark, root, run, options), ["user_id"], REGISTRATION_STATE)


def streaming_daily_registrations(spark: SparkSession, root: str, run_dir: str | None = None,
                                  options: dict | None = None) -> DataFrame:
    """KPI 5 over the per-user state kept by the registration stream: a replacing
    registration moves its user, since only the user's current row counts."""
    return kpi_daily_registrations(type_registrations(registration_stream_upsert(spark, root, run_dir, options)))


def run_search_state(spark: SparkSession, root: str, run_dir: str, options: dict | None = None) -> str:
    """Maintain the last-arriving search per routing key; returns the change-set path."""
    decoded = decode_searches(_topic(spark, root, "search_messages", options))
    valid = decoded.where(F.col("reason").isNull())
    _await(write_changes(latest_per_key_with_group(valid), f"{run_dir}/keys", f"{run_dir}/checkpoints/keys", SEARCH_KEYS))
    return f"{run_dir}/keys"


def search_state(spark: SparkSession, root: str, run_dir: str | None = None,
                 options: dict | None = None) -> DataFrame:
    """Silver searches as maintained from the search stream."""
    run = run_dir or new_run_dir(spark, "search-state")
    latest = read_changes(spark, run_search_state(spark, root, run, options), SEARCH_KEYS, SEARCH_STATE)
    return to_silver_searches(latest)


def streaming_searches_by_user_theme(spark: SparkSession, root: str, run_dir: str | None = None,
                                     options: dict | None = None) -> DataFrame:
    """KPI 4 over the per-key search state: a resent search moves its count."""
    return kpi_searches_by_user_theme(search_state(spark, root, run_dir, options))


def streaming_user_sessions(spark: SparkSession, root: str, run_dir: str | None = None,
                            options: dict | None = None, gap_minutes: float = 30.0) -> DataFrame:
    """Sessions over the per-key search state, so late messages join, extend or
    bridge sessions and a replaced search counts once with its new theme."""
    return user_search_sessions(search_state(spark, root, run_dir, options), gap_minutes=gap_minutes)


def streaming_hourly_search_volume(spark: SparkSession, root: str, run_dir: str | None = None,
                                   options: dict | None = None) -> DataFrame:
    """Messages per event-time hour, every valid message counted, kept with no
    lateness limit: the state holds one count per hour, so it stays small."""
    run = run_dir or new_run_dir(spark, "hourly-volume")
    decoded = decode_searches(_topic(spark, root, "search_messages", options))
    timed = decoded.where(F.col("reason").isNull()).select(parse_ntz(F.col("search_date")).alias("t"))
    counts = (
        timed.where(F.col("t").isNotNull())
        .groupBy(F.window("t", "1 hour").alias("w"))
        .agg(F.count(F.lit(1)).alias("searches"))
        .select(F.col("w.start").alias("window_start"), "searches")
    )
    _await(write_changes(counts, f"{run}/hours", f"{run}/checkpoints/hours", ["window_start"]))
    return read_changes(spark, f"{run}/hours", ["window_start"], HOURLY)
