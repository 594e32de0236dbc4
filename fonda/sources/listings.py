"""Flattening provider search responses and the city register into listing rows.

Each provider call is stored as one row holding its result array; a listing is
one array element. ``inline_outer`` is not used: a failed call (null array) or
an empty result gives no listing rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fonda.functions.text import join_labels, join_nonempty

LISTING_NO_PHOTOS = [
    "name",
    "direction",
    "number",
    "email",
    "rating",
    "comments",
    "open_hours",
    "type",
    "key_words",
]


def yelp_elements(responses: DataFrame, *extra: str) -> DataFrame:
    """One row per element of ``businesses``; repeats stay. ``extra`` response
    columns (e.g. requested_at) are carried along."""
    return responses.select(*extra, F.explode("businesses").alias("b")).select(*extra, "b.*")


def foursquare_elements(responses: DataFrame, *extra: str) -> DataFrame:
    """One row per element of ``results``; repeats stay."""
    return responses.select(*extra, F.explode("results").alias("r")).select(*extra, "r.*")


def _titles(arr: str, field: str) -> Column:
    # Labels in order, a missing label kept as null; [] when the array is null.
    return F.coalesce(F.transform(F.col(arr), lambda x: x[field]), F.array().cast("array<string>"))


def normalize_yelp(businesses: DataFrame) -> DataFrame:
    """Yelp business rows to listing columns (without photo_urls); keeps ``id``."""
    loc = F.col("location")
    return businesses.select(
        "id",
        F.coalesce("name", F.lit("")).alias("name"),
        join_nonempty([loc.address1, loc.city, loc.state, loc.zip_code, loc.country]).alias("direction"),
        F.coalesce("phone", F.lit("")).alias("number"),
        F.lit("").alias("email"),
        F.coalesce(F.col("rating").cast("double"), F.lit(0.0)).alias("rating"),
        F.lit("").alias("comments"),
        F.lit("").alias("open_hours"),
        join_labels(F.transform("categories", lambda x: x["title"])).alias("type"),
        _titles("categories", "title").alias("key_words"),
    )


def normalize_foursquare(places: DataFrame) -> DataFrame:
    """Foursquare place rows to listing columns; ``type`` lists every category.

    The phone is always text, a missing one written '0'; the 0-10 rating is
    not rescaled. Keeps ``fsq_id``.
    """
    loc = F.col("location")
    return places.select(
        "fsq_id",
        F.coalesce("name", F.lit("")).alias("name"),
        join_nonempty([loc.address, loc.locality, loc.region, loc.postcode, loc.country]).alias("direction"),
        F.coalesce(F.col("tel").cast("string"), F.lit("0")).alias("number"),
        F.lit("").alias("email"),
        F.coalesce(F.col("rating").cast("double"), F.lit(0.0)).alias("rating"),
        F.lit("").alias("comments"),
        F.lit("").alias("open_hours"),
        join_labels(F.transform("categories", lambda x: x["name"])).alias("type"),
        _titles("categories", "name").alias("key_words"),
    )


def normalize_foursquare_detailed(places: DataFrame) -> DataFrame:
    """Variant that keeps email, description and opening hours, and takes the
    first category as the cuisine ('' when there is none)."""
    loc = F.col("location")
    return places.select(
        F.coalesce("name", F.lit("")).alias("name"),
        join_nonempty([loc.address, loc.locality, loc.postcode, loc.country]).alias("direction"),
        F.coalesce(F.col("tel").cast("string"), F.lit("0")).alias("number"),
        F.coalesce("email", F.lit("")).alias("email"),
        F.coalesce(F.col("rating").cast("double"), F.lit(0.0)).alias("rating"),
        F.coalesce("description", F.lit("")).alias("comments"),
        F.coalesce(F.col("hours.display"), F.lit("")).alias("open_hours"),
        F.coalesce(F.try_element_at(F.col("categories"), F.lit(1))["name"], F.lit("")).alias("type"),
        _titles("categories", "name").alias("key_words"),
    )


# Default mapping of the city register onto listing columns: the address is
# street, number, postcode and district.
OPEN_DATA_MAPPING = {
    "name": "name",
    "direction": ["street", "street_number", "postcode", "district"],
    "number": "phone",
    "email": "email",
    "type": "activity",
}


def normalize_open_data(register: DataFrame, mapping: dict | None = None) -> DataFrame:
    """City register rows (all text) to listing columns.

    Values are kept exactly; the register has no rating, so it is 0.0.
    ``key_words`` is [activity] when the activity is neither null nor ''.
    """
    m = dict(OPEN_DATA_MAPPING, **(mapping or {}))
    t = F.col(m["type"])
    return register.select(
        F.coalesce(F.col(m["name"]), F.lit("")).alias("name"),
        join_nonempty([F.col(c) for c in m["direction"]]).alias("direction"),
        F.coalesce(F.col(m["number"]), F.lit("")).alias("number"),
        F.coalesce(F.col(m["email"]), F.lit("")).alias("email"),
        F.lit(0.0).alias("rating"),
        F.lit("").alias("comments"),
        F.lit("").alias("open_hours"),
        F.coalesce(t, F.lit("")).alias("type"),
        F.when(t.isNotNull() & (t != ""), F.array(t))
        .otherwise(F.array().cast("array<string>"))
        .alias("key_words"),
    )


def latest_lookup(lookups: DataFrame, key: str) -> DataFrame:
    """The photo lookup with the latest ``fetched_at`` per key (one row per key);
    of lookups at the same time, the greatest list of photos.

    A partial-then-final hash aggregate, so a key with many lookups is combined
    map-side before the shuffle.
    """
    return lookups.groupBy(key).agg(F.max_by("photos", F.struct("fetched_at", "photos")).alias("photos"))


def yelp_photo_urls(business_ids: DataFrame, details: DataFrame, n: int = 1) -> DataFrame:
    """For each business id, the first n URLs of its latest lookup, [] when none.

    ``business_ids`` holds distinct non-null ``id`` values. A missing lookup never
    drops the business (left join).
    """
    photos = latest_lookup(details, "id")
    return business_ids.join(photos, "id", "left").select(
        "id",
        F.coalesce(F.slice("photos", 1, n), F.array().cast("array<string>")).alias("photo_urls"),
    )


def foursquare_photo_urls(place_ids: DataFrame, photos: DataFrame, n: int = 1) -> DataFrame:
    """For each place id, URLs prefix + 'original' + suffix of the first n photos
    of its latest lookup (null when a part is null), [] when none."""
    latest = latest_lookup(photos, "fsq_id")
    urls = F.transform(
        F.slice("photos", 1, n), lambda p: F.concat(p["prefix"], F.lit("original"), p["suffix"])
    )
    return place_ids.join(latest, "fsq_id", "left").select(
        "fsq_id", F.coalesce(urls, F.array().cast("array<string>")).alias("photo_urls")
    )


def yelp_listings(responses: DataFrame, details: DataFrame, n_photos: int = 1, with_id: bool = False) -> DataFrame:
    """Raw Yelp listing snapshot: every business of every response with its first
    photo URL(s) attached, and on demand its ``id``."""
    rows = normalize_yelp(yelp_elements(responses))
    photos = latest_lookup(details, "id").select(
        "id", F.slice("photos", 1, n_photos).alias("_p")
    )
    return rows.join(photos, "id", "left").select(
        *(["id"] if with_id else []),
        *LISTING_NO_PHOTOS,
        F.coalesce("_p", F.array().cast("array<string>")).alias("photo_urls"),
    )


def foursquare_listings(responses: DataFrame, with_id: bool = False) -> DataFrame:
    """Raw Foursquare listing snapshot (no photo column), on demand with ``fsq_id``."""
    return normalize_foursquare(foursquare_elements(responses)).select(*(["fsq_id"] if with_id else []), *LISTING_NO_PHOTOS)


def foursquare_listings_detailed(responses: DataFrame) -> DataFrame:
    """Detailed Foursquare listing variant."""
    return normalize_foursquare_detailed(foursquare_elements(responses))


def open_data_listings(register: DataFrame, mapping: dict | None = None) -> DataFrame:
    """The city register as the third listing source."""
    return normalize_open_data(register, mapping)
