"""Physical plan checks: no Python row functions, no cartesian products, pushed filters,
pruned scans, and map-side combining before shuffles of the skewed city key."""

from __future__ import annotations

import contextlib
import io

import pytest

from stratus.plans import checks, reports, responses, staging, star
from stratus.sources.tables import read_responses

QUERIES = [star.latest_city_observations, star.star_join_wide, responses.fact_flatten,
           staging.history_rejects, staging.staging_upsert_table,
           checks.fact_quality_report, reports.daily_city_temperature,
           reports.observation_gaps, reports.reading_corrections,
           reports.approx_distinct_cities_daily, reports.unpolled_watch_cities]


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.mark.parametrize("query", QUERIES, ids=[q.__name__ for q in QUERIES])
def test_no_python_and_no_cartesian(spark, sf001, query):
    text = _plan(query(spark, sf001))
    for forbidden in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
                      "BroadcastNestedLoopJoin"):
        assert forbidden not in text


def test_landing_date_filter_reaches_the_scan(spark, sf001):
    batch = staging.landed_on(read_responses(spark, sf001), "2025-06-10")
    text = _plan(batch)
    assert "PushedFilters: [IsNotNull(landed_at), GreaterThanOrEqual(landed_at" in text


def test_scan_reads_only_needed_columns(spark, sf001):
    text = _plan(reports.late_landing_report(spark, sf001))
    assert "ReadSchema: struct<ingest_seq:bigint,city_id:bigint,retrieved_at:timestamp_ntz," \
           "landed_at:timestamp_ntz>" in text


def test_latest_pick_combines_before_the_city_shuffle(spark, sf001):
    text = _plan(star.latest_city_observations(spark, sf001))
    assert "partial_max" in text
