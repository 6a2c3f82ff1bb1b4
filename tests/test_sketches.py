"""The two sketch-based reports against exact answers computed by brute force."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from conftest import data_root
from stratus.operators.quality import in_range
from stratus.plans import reports
from stratus.plans.responses import distinct_observations
from stratus.sources.tables import read_responses


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def data_dir(request):
    path = f"{data_root()}/{request.param}"
    if not os.path.isdir(path):
        pytest.skip(f"no data set {request.param}")
    return path


def test_quantiles_within_rank_bound(spark, data_dir):
    got = {r["city_id"]: r for r in reports.city_temperature_quantiles(spark, data_dir).collect()}
    temps = (distinct_observations(read_responses(spark, data_dir))
             .filter(F.col("temperature").isNotNull() & in_range(F.col("temperature"), -80, 150))
             .groupBy("city_id").agg(F.sort_array(F.collect_list("temperature")).alias("t")))
    exact = {r["city_id"]: r["t"] for r in temps.collect()}
    assert set(got) == set(exact)
    for city, values in exact.items():
        n = len(values)
        assert got[city]["n"] == n
        slack = max(1, math.ceil(0.01 * n))
        for q, column in ((0.5, "p50"), (0.9, "p90")):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got[city][column]]
            assert ranks and min(abs(r - target) for r in ranks) <= slack, (city, q)


def test_approx_distinct_within_bound(spark, data_dir):
    got = {r["landing_date"]: r for r in reports.approx_distinct_cities_daily(spark, data_dir)
           .collect()}
    usable = (reports.usable_responses(read_responses(spark, data_dir))
              .dropDuplicates(["ingest_seq"])
              .groupBy(F.to_date("landed_at").alias("d"))
              .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("city_id").alias("cities")))
    exact = {r["d"]: r for r in usable.collect()}
    assert set(got) == set(exact)
    for day, row in exact.items():
        assert got[day]["usable_rows"] == row["rows"]
        if row["cities"] < 100:
            assert got[day]["approx_cities"] == row["cities"]
        else:
            assert abs(got[day]["approx_cities"] - row["cities"]) <= 0.05 * row["cities"]
