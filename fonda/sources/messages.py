"""Decoding bus messages into registrations and searches.

A message is a Kafka-shaped row ``(partition, offset, timestamp, value)``, so the
same expressions work on a Kafka stream, a file stream and a batch table.
Decoding never fails: a message that cannot be used gets a quarantine reason
instead (see :func:`decode_registrations` and :func:`decode_searches`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fonda.functions.time import parse_ntz, utc_date, utc_time_text

#: Fields of the payloads. All are read as text, so that none makes an object invalid.
REGISTRATION_FIELDS = "user_id STRING, name STRING, register_date STRING"
SEARCH_FIELDS = "user_id STRING, coordinates STRUCT<latitude: STRING, longitude: STRING>, theme STRING, search_date STRING"
#: Only what the JSON standard allows.
JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

REASON_MALFORMED = "malformed"
REASON_MISSING_USER = "missing_user_id"
REASON_BAD_DATE = "bad_search_date"


def _with_parsed(messages: DataFrame, fields: str) -> tuple[DataFrame, Column, Column]:
    """Parse each message's UTF-8 JSON bytes once.

    Returns (messages with the payload struct ``_j``, payload column,
    is-a-JSON-object flag). Whether a message is valid doesn't depend on its
    fields' types: a field of another type is converted, or null. If an object
    repeats a name, the last value counts. The text is parsed as the only element
    of an array, so anything after the object makes it invalid. The parse runs
    inside a one-element generator: filters on what is derived from it stay above
    it instead of being pushed down with the parse inlined, so the JSON is parsed
    once per message.
    """
    text = F.col("value").cast("string")
    whole = F.when(F.is_valid_utf8(text), F.concat(F.lit("["), text, F.lit("]")))
    objects = F.from_json(whole, f"array<struct<{fields}>>", JSON_OPTIONS)
    parsed = messages.select("*", F.inline(F.array(F.struct(objects.alias("_v")))))
    one = F.coalesce(F.size("_v") == 1, F.lit(False))
    return parsed.withColumn("_j", F.when(one, F.col("_v")[0])).drop("_v"), F.col("_j"), F.col("_j").isNotNull()


def decode_registrations(messages: DataFrame) -> DataFrame:
    """Decode registration messages.

    Columns: the payload fields (text as sent, absent or JSON null as null),
    ``partition``, ``offset``, ``arrival`` and ``reason``, null for a valid
    message, else 'malformed' or 'missing_user_id'.
    """
    messages, parsed, is_object = _with_parsed(messages, REGISTRATION_FIELDS)
    reason = (
        F.when(~is_object, F.lit(REASON_MALFORMED))
        .when(parsed["user_id"].isNull(), F.lit(REASON_MISSING_USER))
    )
    return messages.select(
        parsed["user_id"].alias("user_id"),
        parsed["name"].alias("name"),
        parsed["register_date"].alias("register_date"),
        "partition",
        "offset",
        F.col("timestamp").alias("arrival"),
        reason.alias("reason"),
        "value",
    )


def valid_registrations(messages: DataFrame) -> DataFrame:
    """The landed registration log: valid messages only, redeliveries kept."""
    return (
        decode_registrations(messages)
        .where(F.col("reason").isNull())
        .select("user_id", "name", "register_date", "partition", "offset", "arrival")
    )


def _one_t(c: Column) -> Column:
    # Exactly one 'T' in the text.
    return (F.length(c) - F.length(F.replace(c, F.lit("T"), F.lit("")))) == 1


def decode_searches(messages: DataFrame) -> DataFrame:
    """Decode search messages and derive their routing key.

    route_user is user_id or 'unknown'; route_date and route_time split
    search_date at its 'T', or, when search_date is null, give the UTC date and
    time of arrival. Routing never fills payload columns. ``reason`` is null for
    a valid message, else 'malformed' or 'bad_search_date'.
    """
    messages, parsed, is_object = _with_parsed(messages, SEARCH_FIELDS)
    sd = parsed["search_date"]
    reason = (
        F.when(~is_object, F.lit(REASON_MALFORMED))
        .when(sd.isNotNull() & ~_one_t(sd), F.lit(REASON_BAD_DATE))
    )
    arrival = F.col("timestamp")
    return messages.select(
        parsed["user_id"].alias("user_id"),
        parsed["coordinates"]["latitude"].try_cast("double").alias("latitude"),
        parsed["coordinates"]["longitude"].try_cast("double").alias("longitude"),
        parsed["theme"].alias("theme"),
        sd.alias("search_date"),
        F.coalesce(parsed["user_id"], F.lit("unknown")).alias("route_user"),
        F.when(sd.isNull(), F.date_format(utc_date(arrival), "yyyy-MM-dd"))
        .otherwise(F.split_part(sd, F.lit("T"), F.lit(1)))
        .alias("route_date"),
        F.when(sd.isNull(), utc_time_text(arrival))
        .otherwise(F.split_part(sd, F.lit("T"), F.lit(2)))
        .alias("route_time"),
        "partition",
        "offset",
        arrival.alias("arrival"),
        reason.alias("reason"),
        "value",
    )


SEARCH_LOG_COLUMNS = [
    "user_id",
    "latitude",
    "longitude",
    "theme",
    "search_date",
    "route_user",
    "route_date",
    "route_time",
    "partition",
    "offset",
]


def valid_searches(messages: DataFrame, with_arrival: bool = False) -> DataFrame:
    """The landed search log: valid messages with routing columns."""
    cols = SEARCH_LOG_COLUMNS + (["arrival"] if with_arrival else [])
    return decode_searches(messages).where(F.col("reason").isNull()).select(*cols)


def repaired_searches(messages: DataFrame) -> DataFrame:
    """Rows of the search log for messages that were only rejected because their
    search_date has a space instead of 'T'. Other bad dates stay rejected."""
    date = F.col("search_date")
    spaced = date.rlike(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?\z") & parse_ntz(date).isNotNull()
    return (
        decode_searches(messages)
        .where((F.col("reason") == REASON_BAD_DATE) & spaced)
        .withColumns({"route_date": F.split_part(date, F.lit(" "), F.lit(1)), "route_time": F.split_part(date, F.lit(" "), F.lit(2))})
        .withColumn("search_date", F.replace(date, F.lit(" "), F.lit("T")))
        .select(*SEARCH_LOG_COLUMNS)
    )


def quarantine(registrations: DataFrame | None, searches: DataFrame | None) -> DataFrame:
    """Every message that cannot be decoded into a usable event, with its reason.

    Columns: topic, partition, offset, reason, value (the raw bytes).
    """
    parts = []
    if registrations is not None:
        parts.append(
            decode_registrations(registrations)
            .where(F.col("reason").isNotNull())
            .select(F.lit("registration").alias("topic"), "partition", "offset", "reason", "value")
        )
    if searches is not None:
        parts.append(
            decode_searches(searches)
            .where(F.col("reason").isNotNull())
            .select(F.lit("search").alias("topic"), "partition", "offset", "reason", "value")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def arrival_order(prefix: str = "") -> Column:
    """Arrival order of a message: timestamp, then partition, then offset."""
    ts = "arrival" if not prefix else f"{prefix}arrival"
    return F.struct(F.col(ts), F.col(f"{prefix}partition"), F.col(f"{prefix}offset"))
