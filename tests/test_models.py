"""Recommendation and forecast: brute-force checks of their rules."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

from compare import assert_same_multiset, spark_rows
from fonda.functions.text import fold_key
from fonda.operators.forecast import forecast_theme_demand
from fonda.plans import inputs, jobs
from pyspark.sql import functions as F


def test_forecast_equals_seasonal_average(spark, sf001):
    searches = inputs.searches(spark, sf001)
    got = forecast_theme_demand(searches)
    rows = (
        searches.where("date IS NOT NULL AND search_theme IS NOT NULL")
        .select("date", fold_key(F.col("search_theme")).alias("theme"))
        .where("theme != ''")
        .collect()
    )
    end = max(r.date for r in rows)
    weeks = (end - min(r.date for r in rows)).days // 7 + 1
    weights = [0.7**w for w in range(weeks)]
    counts = defaultdict(int)
    for r in rows:
        counts[(r.theme, r.date)] += 1
    want = []
    for theme in {r.theme for r in rows}:
        for h in range(1, 8):
            day = end + dt.timedelta(days=h)
            past = [counts.get((theme, day - dt.timedelta(days=7 * w)), 0) for w in range(1, weeks + 1)]
            want.append((theme, day, sum(p * w for p, w in zip(past, weights)) / sum(weights), min(past), max(past)))
    assert_same_multiset(spark_rows(got, ["theme", "date", "forecast", "low", "high"]), want)


def test_recommendations_are_unsearched_and_ranked(spark, sf001):
    k = 3
    recs = jobs.user_theme_recommendation(spark, sf001, k=k).collect()
    searches = inputs.searches(spark, sf001)
    seen = defaultdict(set)
    for r in (
        searches.where("user_id IS NOT NULL AND search_theme IS NOT NULL")
        .select("user_id", fold_key(F.col("search_theme")).alias("theme")).where("theme != ''").collect()
    ):
        seen[r.user_id].add(r.theme)
    themes = set().union(*seen.values())
    by_user = defaultdict(list)
    for r in recs:
        assert r.theme not in seen[r.user_id]
        by_user[r.user_id].append(r)
    for user, themes_seen in seen.items():
        expected = min(k, len(themes - themes_seen))
        got = sorted(by_user.get(user, []), key=lambda r: r.rank)
        assert [r.rank for r in got] == list(range(1, expected + 1))
        scores = [r.score for r in got]
        assert scores == sorted(scores, reverse=True)
