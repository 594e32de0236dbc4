"""Silver restaurants and the cuisine KPIs built on them.

The silver table is the UNION DISTINCT of the three listing sources; each
distinct row keeps the first source (Foursquare, Yelp, OpenData) that holds it
and gets an id hashed from its own values, so ids survive reruns and skipped
sources.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fonda.functions.stats import exact_mean
from fonda.functions.text import fold_key, row_id, strip_unicode
from fonda.schemas import LISTING, LISTING_COLUMNS, SOURCE_ORDER


def conform_listing(df: DataFrame) -> DataFrame:
    """Bring a listing source to the ten listing columns and types.

    The phone is cast to text *before* any union (a union of a numeric and a
    text phone would otherwise coerce to a number); a missing photo_urls
    column becomes null.
    """
    cols = []
    for f in LISTING.fields:
        if f.name in df.columns:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return df.select(*cols)


def merge_listings(sources: dict[str, DataFrame]) -> DataFrame:
    """Union the sources by name and drop rows equal in all ten listing columns.

    ``sources`` maps a source name ('Foursquare', 'Yelp', 'OpenData') to its
    listing rows. Equality compares arrays by value and order and treats null
    as equal to null. Output: restaurant_id, the listing columns, source.
    """
    if not sources:
        raise ValueError("no listing source to merge")
    names = sorted(sources, key=lambda n: (SOURCE_ORDER.index(n) if n in SOURCE_ORDER else len(SOURCE_ORDER), n))
    parts = [conform_listing(sources[n]).withColumn("_rank", F.lit(i)) for i, n in enumerate(names)]
    u = parts[0]
    for p in parts[1:]:
        u = u.unionByName(p)
    # An integer min keeps a fixed-width buffer, so this plans as a partial
    # hash aggregate that drops duplicates map-side before the shuffle.
    dedup = u.groupBy(*LISTING_COLUMNS).agg(F.min("_rank").alias("_rank"))
    source = F.element_at(F.array(*[F.lit(n) for n in names]), F.col("_rank") + 1)
    return dedup.select(row_id(LISTING_COLUMNS).alias("restaurant_id"), *LISTING_COLUMNS, source.alias("source"))


def restaurant_cuisines(restaurants: DataFrame, with_source: bool = False) -> DataFrame:
    """One row per cuisine named in a restaurant's ``type``.

    Null types are dropped, '' kept. The type is lower-cased, split at every
    comma and each piece stripped of Unicode white space; empty and repeated
    pieces stay; '/' and '&' do not split.
    """
    extra = ["source"] if with_source else []
    return (
        restaurants.where(F.col("type").isNotNull())
        .select(
            "restaurant_id",
            "name",
            "rating",
            *extra,
            F.explode(F.split(F.lower("type"), ",")).alias("_piece"),
        )
        .select("restaurant_id", "name", strip_unicode(F.col("_piece")).alias("type"), "rating", *extra)
    )


def kpi_cuisine_stats(cuisines: DataFrame) -> DataFrame:
    """KPI 1: entries and mean rating per cuisine (a missing rating's 0.0 counts)."""
    return cuisines.groupBy("type").agg(
        F.count(F.lit(1)).alias("restaurant_count"), exact_mean("rating").alias("avg_rating")
    )


def kpi_cuisine_stats_by_source(cuisines_with_source: DataFrame) -> DataFrame:
    """KPI 1 split by listing source."""
    return cuisines_with_source.groupBy("source", "type").agg(
        F.count(F.lit(1)).alias("restaurant_count"), exact_mean("rating").alias("avg_rating")
    )


def _best_first():
    # A total order: rating (nulls last), then id and type as tie-breaks.
    return [F.desc_nulls_last("rating"), F.asc("restaurant_id"), F.asc("type")]


def kpi_top_per_cuisine(cuisines: DataFrame, k: int = 5) -> DataFrame:
    """KPI 2: the k best-rated entries of each cuisine; ties never add rows.

    ``row_number() <= k`` plans as a partial WindowGroupLimit before the
    shuffle, so a cuisine holding most rows only ships its local top k.
    """
    w = Window.partitionBy("type").orderBy(*_best_first())
    return (
        cuisines.withColumn("_rn", F.row_number().over(w))
        .where(F.col("_rn") <= k)
        .select("type", "restaurant_id", "name", "rating")
    )


def kpi_top_overall(cuisines: DataFrame, k: int = 10) -> DataFrame:
    """KPI 3: the k best-rated restaurant-cuisine entries (TakeOrderedAndProject)."""
    return cuisines.orderBy(*_best_first()).limit(k).select("restaurant_id", "name", "type", "rating")


def top_rated_restaurants(restaurants: DataFrame, k: int = 10) -> DataFrame:
    """The k best-rated silver rows, each at most once, on each provider's own scale."""
    return (
        restaurants.orderBy(F.desc_nulls_last("rating"), F.asc("restaurant_id"))
        .limit(k)
        .select("restaurant_id", "name", "type", "rating", "source")
    )


def kpi_source_rating(restaurants: DataFrame) -> DataFrame:
    """Mean rating and number of silver rows per source."""
    return restaurants.groupBy("source").agg(
        exact_mean("rating").alias("avg_rating"), F.count(F.lit(1)).alias("total_restaurants")
    )


def kpi_type_summary(restaurants: DataFrame) -> DataFrame:
    """Count and mean per whole type text, flagging exactly one most popular row.

    The flag is a comparison with the single best row (largest count, then
    highest mean, then smallest type), found by a global top-1 rather than a
    window over all groups.
    """
    stats = restaurants.where(F.col("type").isNotNull()).groupBy("type").agg(
        F.count(F.lit(1)).alias("restaurant_count"), exact_mean("rating").alias("average_rating")
    )
    best = stats.orderBy(
        F.desc("restaurant_count"), F.desc_nulls_last("average_rating"), F.asc("type")
    ).limit(1).select(F.col("type").alias("_best"))
    # One row: broadcasting it is bounded by construction.
    return stats.join(F.broadcast(best), F.col("type") == F.col("_best"), "left").select(
        "type",
        "restaurant_count",
        "average_rating",
        F.col("_best").isNotNull().alias("most_popular"),
    )


def restaurants_scored(restaurants: DataFrame) -> DataFrame:
    """Silver rows for the dashboard with source and a popularity score (= rating)."""
    return restaurants.select(
        *[c for c in LISTING_COLUMNS if c != "photo_urls"],
        "source",
        F.col("rating").alias("popularity_score"),
    )


def listing_quality_profile(restaurants: DataFrame) -> DataFrame:
    """Per source and listing column, rows lacking a value (null, '', [] or 0.0).

    One pass: a single aggregate of ten conditional counts, then an unpivot.
    """
    def missing(c: str):
        col = F.col(c)
        if c in ("key_words", "photo_urls"):
            cond = col.isNull() | (F.size(col) == 0)
        elif c == "rating":
            cond = col.isNull() | (col == 0.0)
        else:
            cond = col.isNull() | (col == "")
        return F.count_if(cond).alias(c)

    agg = restaurants.groupBy("source").agg(F.count(F.lit(1)).alias("rows"), *[missing(c) for c in LISTING_COLUMNS])
    return agg.unpivot(["source", "rows"], LISTING_COLUMNS, "column_name", "missing").select(
        "source", "column_name", "rows", F.col("missing").cast("bigint").alias("missing")
    )


def rating_histogram_by_source(restaurants: DataFrame) -> DataFrame:
    """Silver rows per (source, exact rating)."""
    return restaurants.groupBy("source", "rating").agg(F.count(F.lit(1)).alias("restaurants"))


def provider_name_overlap(restaurants: DataFrame) -> DataFrame:
    """Folded names listed by both providers, with each provider's row count."""
    keyed = restaurants.where(F.col("source").isin("Yelp", "Foursquare")).select(
        fold_key(F.col("name")).alias("name_key"), "source"
    ).where(F.col("name_key") != "")
    counts = keyed.groupBy("name_key").agg(
        F.count_if(F.col("source") == "Yelp").alias("yelp_rows"),
        F.count_if(F.col("source") == "Foursquare").alias("foursquare_rows"),
    )
    return counts.where((F.col("yelp_rows") > 0) & (F.col("foursquare_rows") > 0))


def cuisine_pairs(cuisines: DataFrame) -> DataFrame:
    """How many silver rows list two cuisines together.

    Per row the distinct non-empty cuisines are collected (bounded by the
    length of one type text), and pairs are generated inside that row only.
    """
    sets = (
        cuisines.where(F.col("type") != "")
        .groupBy("restaurant_id")
        .agg(F.array_sort(F.collect_set("type")).alias("s"))
        .where(F.size("s") > 1)
    )
    pairs = sets.select(
        F.explode(
            F.flatten(
                F.transform(
                    F.sequence(F.lit(1), F.size("s") - 1),
                    lambda i: F.transform(
                        F.slice("s", i + 1, F.size("s")),
                        lambda b: F.struct(F.element_at("s", i).alias("a"), b.alias("b")),
                    ),
                )
            )
        ).alias("p")
    )
    return pairs.groupBy(F.col("p.a").alias("cuisine_a"), F.col("p.b").alias("cuisine_b")).agg(
        F.count(F.lit(1)).alias("restaurants")
    )


def approx_rating_quantiles_by_cuisine(cuisines: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and p90 rating per cuisine.

    ``percentile_approx`` keeps a mergeable quantile sketch per group; a rank
    error of 1/accuracy of the rows is far inside one percent, and each
    answer is a rating actually present.
    """
    return cuisines.groupBy("type").agg(
        F.count(F.lit(1)).alias("rows"),
        F.percentile_approx("rating", 0.5, accuracy).alias("median_rating"),
        F.percentile_approx("rating", 0.9, accuracy).alias("p90_rating"),
    )


# Reference SQL (DuckDB, raw tables as views) stating the silver restaurants
# and the KPIs over them from the raw listing tables: flatten the three
# sources, keep one row per distinct ten listing columns with the first source
# holding it, split the cuisine text and aggregate. The white-space class is
# Unicode White_Space plus the four information separators.
SILVER_RESTAURANTS_CTE = r"""
WITH yelp_photos AS (
    SELECT id, arg_max(photos, fetched_at) AS photos FROM yelp_details GROUP BY id
), yelp AS (
    SELECT b.id AS id,
           coalesce(b.name, '') AS name,
           array_to_string(list_filter([b.location.address1, b.location.city, b.location.state,
                                        b.location.zip_code, b.location.country],
                                       lambda x: x IS NOT NULL AND x <> ''), ', ') AS direction,
           coalesce(b.phone, '') AS number,
           coalesce(CAST(b.rating AS DOUBLE), 0.0) AS rating,
           coalesce(array_to_string(list_transform(b.categories, lambda c: coalesce(c.title, '')), ', '), '') AS type,
           coalesce(list_transform(b.categories, lambda c: c.title), []) AS key_words
    FROM (SELECT unnest(businesses) AS b FROM yelp_responses)
), listings AS (
    SELECT name, direction, number, '' AS email, rating, '' AS comments, '' AS open_hours, type,
           key_words, coalesce(p.photos[1:1], []) AS photo_urls, 2 AS source_rank
    FROM yelp LEFT JOIN yelp_photos p USING (id)
    UNION ALL
    SELECT coalesce(r.name, ''),
           array_to_string(list_filter([r.location.address, r.location.locality, r.location.region,
                                        r.location.postcode, r.location.country],
                                       lambda x: x IS NOT NULL AND x <> ''), ', '),
           coalesce(CAST(r.tel AS VARCHAR), '0'), '', coalesce(CAST(r.rating AS DOUBLE), 0.0), '', '',
           coalesce(array_to_string(list_transform(r.categories, lambda c: coalesce(c.name, '')), ', '), ''),
           coalesce(list_transform(r.categories, lambda c: c.name), []), NULL, 1
    FROM (SELECT unnest(results) AS r FROM foursquare_responses)
    UNION ALL
    SELECT coalesce(name, ''),
           array_to_string(list_filter([street, street_number, postcode, district],
                                       lambda x: x IS NOT NULL AND x <> ''), ', '),
           coalesce(phone, ''), coalesce(email, ''), 0.0, '', '', coalesce(activity, ''),
           CASE WHEN activity IS NOT NULL AND activity <> '' THEN [activity] ELSE [] END, NULL, 3
    FROM city_listings
), silver AS (
    SELECT name, direction, number, email, rating, comments, open_hours, type, key_words, photo_urls,
           ['Foursquare', 'Yelp', 'OpenData'][min(source_rank)] AS source
    FROM listings
    GROUP BY ALL
), cuisines AS (
    SELECT regexp_replace(unnest(string_split(lower(type), ',')),
                          '^[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{1C}-\x{1F}\x{0B}]+|[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{1C}-\x{1F}\x{0B}]+$', '', 'g') AS type,
           rating, source, name, direction, number, email, comments, open_hours, key_words, photo_urls,
           silver.type AS whole_type
    FROM silver
    WHERE type IS NOT NULL
)
"""

KPI_CUISINE_STATS_SQL = SILVER_RESTAURANTS_CTE + """
SELECT type, count(*) AS restaurant_count, avg(rating) AS avg_rating FROM cuisines GROUP BY type
"""

KPI_CUISINE_STATS_BY_SOURCE_SQL = SILVER_RESTAURANTS_CTE + """
SELECT source, type, count(*) AS restaurant_count, avg(rating) AS avg_rating FROM cuisines GROUP BY ALL
"""

KPI_SOURCE_RATING_SQL = SILVER_RESTAURANTS_CTE + """
SELECT source, avg(rating) AS avg_rating, count(*) AS total_restaurants FROM silver GROUP BY source
"""

RATING_HISTOGRAM_BY_SOURCE_SQL = SILVER_RESTAURANTS_CTE + """
SELECT source, rating, count(*) AS restaurants FROM silver GROUP BY ALL
"""

KPI_TYPE_SUMMARY_SQL = SILVER_RESTAURANTS_CTE + """
, stats AS (
    SELECT type, count(*) AS restaurant_count, avg(rating) AS average_rating
    FROM silver WHERE type IS NOT NULL GROUP BY type
)
SELECT type, restaurant_count, average_rating,
       row_number() OVER (ORDER BY restaurant_count DESC, average_rating DESC, type) = 1 AS most_popular
FROM stats
"""

CUISINE_PAIRS_SQL = SILVER_RESTAURANTS_CTE + """
, sets AS (
    SELECT DISTINCT name, direction, number, email, rating, comments, open_hours, key_words, photo_urls,
           whole_type, type
    FROM cuisines WHERE type <> ''
)
SELECT a.type AS cuisine_a, b.type AS cuisine_b, count(*) AS restaurants
FROM sets a JOIN sets b
  ON a.name IS NOT DISTINCT FROM b.name AND a.direction IS NOT DISTINCT FROM b.direction
 AND a.number IS NOT DISTINCT FROM b.number AND a.email IS NOT DISTINCT FROM b.email
 AND a.rating IS NOT DISTINCT FROM b.rating AND a.comments IS NOT DISTINCT FROM b.comments
 AND a.open_hours IS NOT DISTINCT FROM b.open_hours AND a.key_words IS NOT DISTINCT FROM b.key_words
 AND a.photo_urls IS NOT DISTINCT FROM b.photo_urls AND a.whole_type = b.whole_type
 AND a.type < b.type
GROUP BY ALL
"""
