"""Review sampling against the draw rule computed in plain Python."""

from __future__ import annotations

import hashlib

from compare import assert_same_multiset, spark_rows
from fonda.plans import jobs
from fonda.sources.tables import read_table


def test_sample_equals_rule(spark, sf001):
    corpus = sorted(read_table(spark, sf001, "review_corpus").select("review_id", "Review").collect())
    texts = [r.Review for r in corpus]
    keys = {
        (r.restaurant, r.run_date)
        for r in read_table(spark, sf001, "review_requests").select("restaurant", "run_date").collect()
        if r.restaurant is not None
    }
    want = []
    for restaurant, day in keys:
        draws = []
        for i in range(1, 11):
            h = int(hashlib.md5(f"{restaurant}|{day.isoformat()}|{i}".encode("utf-8")).hexdigest()[:8], 16)
            draws.append(texts[h % len(texts)])
        want.append((restaurant, restaurant.replace(" ", "_"), draws, day))
    got = jobs.review_sample_ingest(spark, sf001)
    assert_same_multiset(spark_rows(got, ["restaurant", "slug", "reviews", "date"]), want)
