"""Monitoring of the message topics: redeliveries, quality per hour, and the fields that messages carry."""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fonda.functions.time import utc_hour
from fonda.sources.messages import decode_registrations, decode_searches


def _topics(registrations: DataFrame, searches: DataFrame) -> DataFrame:
    return registrations.select(F.lit("registration").alias("topic"), "*").unionByName(
        searches.select(F.lit("search").alias("topic"), "*")
    )


def redelivered_messages(registrations: DataFrame, searches: DataFrame) -> DataFrame:
    """Payloads whose exact bytes occur in more than one message of a topic."""
    g = _topics(registrations, searches).groupBy("topic", "value").agg(
        F.count(F.lit(1)).alias("copies"),
        F.min("timestamp").alias("first_arrival"),
        F.max("timestamp").alias("last_arrival"),
    )
    return g.where(F.col("copies") > 1)


def topic_quality_by_hour(registrations: DataFrame, searches: DataFrame) -> DataFrame:
    """Per topic and UTC arrival hour: messages, undecodable ones and redeliveries.

    A redelivery is a message whose bytes equal those of an earlier arrival of
    the same topic. Rather than a window over each payload (one payload, such
    as an empty one, may recur very often), the first arrival of each payload
    is found by an aggregate, combined map-side, and every other copy counts
    as a redelivery. Each message is decoded once, in the same pass.
    """
    def decoded(df: DataFrame, topic: str, decode) -> DataFrame:
        return decode(df).select(
            F.lit(topic).alias("topic"), "partition", "offset", F.col("arrival").alias("timestamp"), "value",
            F.col("reason").isNotNull().alias("_invalid"),
        )

    msgs = decoded(registrations, "registration", decode_registrations).unionByName(
        decoded(searches, "search", decode_searches)
    )
    firsts = msgs.groupBy(F.col("topic").alias("_t"), F.col("value").alias("_v")).agg(
        F.min(F.struct("timestamp", "partition", "offset")).alias("_first")
    )
    # A null payload is a value too: its copies match null-safely.
    same = (F.col("topic") == F.col("_t")) & F.col("value").eqNullSafe(F.col("_v"))
    marked = msgs.join(firsts, same).select(
        "topic", "timestamp", "_invalid",
        (F.struct("timestamp", "partition", "offset") != F.col("_first")).alias("_redelivered"),
    )
    return marked.groupBy("topic", utc_hour(F.col("timestamp")).alias("hour")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(F.col("_invalid")).alias("invalid"),
        F.count_if(F.col("_redelivered")).alias("redelivered"),
    )


# Reference SQL (DuckDB, raw tables as views) stating what
# redelivered_messages returns; the tests compare the job with it.
REDELIVERED_MESSAGES_SQL = """
WITH m AS (
    SELECT 'registration' AS topic, value, "timestamp" FROM registration_messages
    UNION ALL
    SELECT 'search', value, "timestamp" FROM search_messages
)
SELECT topic, value, count(*) AS copies, min("timestamp") AS first_arrival, max("timestamp") AS last_arrival
FROM m
GROUP BY topic, value
HAVING count(*) > 1
"""


#: Fields that the payload schemas of each topic declare.
DECLARED_FIELDS = {
    "search": ["user_id", "coordinates", "coordinates.latitude", "coordinates.longitude", "theme", "search_date"],
    "registration": ["user_id", "name", "register_date"],
}
_TYPES = {str: "string", int: "number", float: "number", bool: "boolean", dict: "object", list: "array", type(None): "null"}


def _no_number(name: str) -> None:
    raise ValueError(f"{name} is no JSON")


def json_fields(text: bytes | None) -> set[tuple[str, str]]:
    """(field, type) of all fields of a JSON object, those of nested objects named
    ``outer.inner``. Arrays are not entered, and the last value of a repeated name
    counts. Anything but a JSON object in UTF-8 has no fields."""
    try:
        found = json.loads((text or b"").decode("utf-8"), parse_int=float, parse_constant=_no_number)
    except (ValueError, RecursionError):
        return set()
    fields, open_ = set(), [("", found)] if isinstance(found, dict) else []
    while open_:
        path, value = open_.pop()
        for name, inner in value.items():
            fields.add((path + name, _TYPES[type(inner)]))
            if isinstance(inner, dict):
                open_.append((f"{path}{name}.", inner))
    return fields


def _count_fields(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts: dict[tuple[str, str], list[int]] = {}
        for value, at in zip(batch["value"].to_pylist(), batch["at"].to_pylist()):
            for key in json_fields(value):
                n, first, last = counts.get(key, (0, at, at))
                counts[key] = (n + 1, min(first, at), max(last, at))
        rows = [(f.encode("utf-8", "replace").decode(), t, *c) for (f, t), c in counts.items()]
        columns = zip(*rows) if rows else [[]] * 5
        kinds = [pa.string(), pa.string(), pa.int64(), pa.int64(), pa.int64()]
        names = ["field", "type", "n", "first", "last"]
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=names)


def message_schema_inventory(topics: dict[str, DataFrame]) -> DataFrame:
    """Every field and type that the messages of each topic carry: in how many
    messages, when first and last, and whether the declared schema knows the field.
    Each batch is counted where it is read, so only counts are shuffled."""
    parts = []
    for topic, messages in topics.items():
        found = messages.select("value", F.unix_micros("timestamp").alias("at")).mapInArrow(
            _count_fields, "field string, type string, n long, first long, last long"
        )
        parts.append(found.select(F.lit(topic).alias("topic"), "*", F.col("field").isin(DECLARED_FIELDS.get(topic, [])).alias("declared")))
    return reduce(DataFrame.union, parts).groupBy("topic", "field", "type").agg(
        F.sum("n").alias("messages"),
        F.timestamp_micros(F.min("first")).alias("first_arrival"),
        F.timestamp_micros(F.max("last")).alias("last_arrival"),
        F.bool_or("declared").alias("declared"),
    )
