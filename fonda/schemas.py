"""Declared schemas of every dataset, so that empty inputs keep their columns."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

MESSAGE = StructType(
    [
        StructField("partition", IntegerType()),
        StructField("offset", LongType()),
        StructField("timestamp", TimestampType()),
        StructField("value", BinaryType()),
    ]
)

# Payload of a registration message.
REGISTRATION_EVENT = "user_id STRING, name STRING, register_date STRING"

# Payload of a search message.
SEARCH_EVENT = (
    "user_id STRING, coordinates STRUCT<latitude: DOUBLE, longitude: DOUBLE>, "
    "theme STRING, search_date STRING"
)

# The ten listing columns shared by every listing source, in silver order.
LISTING_COLUMNS = [
    "name",
    "direction",
    "number",
    "email",
    "rating",
    "comments",
    "open_hours",
    "type",
    "key_words",
    "photo_urls",
]

LISTING = StructType(
    [
        StructField("name", StringType()),
        StructField("direction", StringType()),
        StructField("number", StringType()),
        StructField("email", StringType()),
        StructField("rating", DoubleType()),
        StructField("comments", StringType()),
        StructField("open_hours", StringType()),
        StructField("type", StringType()),
        StructField("key_words", ArrayType(StringType())),
        StructField("photo_urls", ArrayType(StringType())),
    ]
)

RESTAURANT = StructType(
    [StructField("restaurant_id", StringType())]
    + list(LISTING.fields)
    + [StructField("source", StringType())]
)

SEARCH = (
    "user_id STRING, coordinates STRUCT<latitude: DOUBLE, longitude: DOUBLE>, "
    "search_theme STRING, timestamp TIMESTAMP_NTZ, date DATE"
)

REGISTRATION = "user_id STRING, user_name STRING, timestamp TIMESTAMP_NTZ"

# Listing sources in merge order; the first holding a row names its source.
SOURCE_ORDER = ["Foursquare", "Yelp", "OpenData"]
