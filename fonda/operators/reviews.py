"""Sampling review texts for requested restaurants and run days.

Each (restaurant, run day) draws n reviews with replacement from the whole
corpus. Draw i takes corpus row ``h mod N``, where h is the unsigned integer of
the first 8 hex digits of MD5(restaurant|YYYY-MM-DD|i) and rows are numbered
0..N-1 by ascending review_id. The draws are an equi-join on that row number,
so the corpus is never collected and no request is paired with every review.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fonda.functions.text import strip_unicode
from fonda.session import checkpoint_dir


def review_text_column(corpus: DataFrame) -> str:
    """The corpus column holding the text: 'Review', else 'text', else an error."""
    for c in ("Review", "text"):
        if c in corpus.columns:
            return c
    raise ValueError("review corpus has neither a 'Review' nor a 'text' column")


def dense_index(corpus: DataFrame, order_col: str, text_col: str, buckets: int | None = None) -> DataFrame:
    """Number rows 0..N-1 by ascending ``order_col`` without a global window.

    Rows are range-partitioned by the key into ``buckets`` ranges (default:
    the session's shuffle partitions, sized for the cluster's data); each
    range numbers its rows with a window inside the range, and range offsets
    come from a prefix sum over the per-range counts (one row per range, so
    broadcasting them is bounded). Ranges are drawn from samples, so the
    numbered keys are checkpointed: ranges drawn twice could differ.
    """
    if buckets is None:
        buckets = int(corpus.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    checkpoint_dir(corpus.sparkSession)
    keyed = corpus.select(F.col(order_col).alias("_k"), F.col(text_col).alias("text"))
    part = keyed.select("_k").repartitionByRange(buckets, "_k").withColumn("_bucket", F.spark_partition_id())
    local = part.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_bucket").orderBy("_k")) - 1
    ).checkpoint()
    counts = local.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_bucket", F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_off"))
    return local.join(F.broadcast(offsets), "_bucket").join(keyed, "_k").select(
        (F.col("_off") + F.col("_local")).alias("row_no"), "text"
    )


def sample_reviews(requests: DataFrame, corpus: DataFrame, n: int = 10) -> DataFrame:
    """n reviews per distinct (restaurant, run_date), drawn with replacement.

    Output: restaurant, slug (spaces to '_'), reviews (in draw order; a null
    text stays a null element), date. An empty corpus is an error.
    """
    text_col = review_text_column(corpus)
    size = corpus.count()
    if size == 0:
        raise ValueError("review corpus is empty")
    index = dense_index(corpus, "review_id", text_col)
    keys = (
        requests.where(F.col("restaurant").isNotNull())
        .select("restaurant", F.col("run_date").alias("date"))
        .distinct()
    )
    draws = keys.select("restaurant", "date", F.explode(F.sequence(F.lit(1), F.lit(n))).alias("i"))
    seed = F.concat_ws("|", F.col("restaurant"), F.date_format("date", "yyyy-MM-dd"), F.col("i").cast("string"))
    h = F.conv(F.substring(F.md5(seed), 1, 8), 16, 10).cast("bigint")
    draws = draws.withColumn("row_no", F.pmod(h, F.lit(size)))
    picked = draws.join(index, "row_no")
    return (
        picked.groupBy("restaurant", "date")
        .agg(F.array_sort(F.collect_list(F.struct("i", "text"))).alias("_d"))
        .select(
            "restaurant",
            F.replace(F.col("restaurant"), F.lit(" "), F.lit("_")).alias("slug"),
            F.transform("_d", lambda d: d["text"]).alias("reviews"),
            "date",
        )
    )


def review_repeats_by_restaurant(samples: DataFrame) -> DataFrame:
    """Per restaurant, how many draws repeat a text already drawn on the same day.

    A high share tells that the corpus is too small for the samples."""
    texts = F.filter("reviews", lambda r: r.isNotNull())
    days = samples.select(
        "restaurant", F.size("reviews").alias("draws"), (F.size(texts) - F.size(F.array_distinct(texts))).alias("repeats")
    )
    return days.groupBy("restaurant").agg(
        F.count(F.lit(1)).alias("days"),
        F.sum("draws").alias("draws"),
        F.sum("repeats").alias("repeated_draws"),
        F.count_if(F.col("repeats") > 0).alias("days_with_repeats"),
        F.try_divide(F.sum("repeats"), F.sum("draws")).alias("repeat_share"),
    )


def review_sample_profile(samples: DataFrame) -> DataFrame:
    """Per run day: restaurants sampled, draws, distinct texts and empty ones."""
    per_day = samples.groupBy(F.col("date").alias("run_date")).agg(
        F.count_distinct("restaurant").alias("restaurants"),
        F.sum(F.size("reviews")).cast("bigint").alias("draws"),
    )
    texts = samples.select(F.col("date").alias("run_date"), F.explode("reviews").alias("r"))
    per_text = texts.groupBy("run_date").agg(
        F.count_distinct("r").alias("distinct_reviews"),
        F.count_if(F.col("r").isNull() | (strip_unicode(F.col("r")) == "")).alias("empty_reviews"),
    )
    return per_day.join(per_text, "run_date", "left").select(
        "run_date", "restaurants", "draws",
        F.coalesce("distinct_reviews", F.lit(0)).alias("distinct_reviews"),
        F.coalesce("empty_reviews", F.lit(0)).alias("empty_reviews"),
    )
