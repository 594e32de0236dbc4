"""Jobs against reference SQL run by DuckDB over the same raw tables."""

from __future__ import annotations

import datetime as dt

import pytest

from compare import assert_same_multiset, duck_rows, spark_rows
from fonda.operators.messages import REDELIVERED_MESSAGES_SQL
from fonda.operators.providers import PROVIDER_CALL_HEALTH_SQL
from fonda.operators.restaurants import (
    CUISINE_PAIRS_SQL,
    KPI_CUISINE_STATS_BY_SOURCE_SQL,
    KPI_CUISINE_STATS_SQL,
    KPI_SOURCE_RATING_SQL,
    KPI_TYPE_SUMMARY_SQL,
    RATING_HISTOGRAM_BY_SOURCE_SQL,
)
from fonda.plans import jobs

CASES = {
    "provider_call_health": (jobs.provider_call_health, PROVIDER_CALL_HEALTH_SQL),
    "redelivered_messages": (jobs.redelivered_messages, REDELIVERED_MESSAGES_SQL),
    "kpi_cuisine_stats": (jobs.kpi_cuisine_stats, KPI_CUISINE_STATS_SQL),
    "kpi_cuisine_stats_by_source": (jobs.kpi_cuisine_stats_by_source, KPI_CUISINE_STATS_BY_SOURCE_SQL),
    "kpi_source_rating": (jobs.kpi_source_rating, KPI_SOURCE_RATING_SQL),
    "rating_histogram_by_source": (jobs.rating_histogram_by_source, RATING_HISTOGRAM_BY_SOURCE_SQL),
    "kpi_type_summary": (jobs.kpi_type_summary, KPI_TYPE_SUMMARY_SQL),
    "cuisine_pairs": (jobs.cuisine_pairs, CUISINE_PAIRS_SQL),
}


def _utc_naive(rows):
    out = []
    for row in rows:
        out.append(tuple(
            v.astimezone(dt.timezone.utc).replace(tzinfo=None) if isinstance(v, dt.datetime) and v.tzinfo else v
            for v in row
        ))
    return out


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, sf001, name):
    job, sql = CASES[name]
    cols, want = duck_rows(sf001, sql)
    got = spark_rows(job(spark, sf001), cols)
    assert_same_multiset(_utc_naive(got), _utc_naive(want))
