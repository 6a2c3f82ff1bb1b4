"""Temperature forecasts: held-out error, and what they may depend on."""

from __future__ import annotations

import math

from builders import city_list, city_record
from pyspark.sql import functions as F

from stratus.plans.forecast import CUT, forecast, temperature_forecast
from stratus.plans.responses import distinct_observations
from stratus.sources.catalog import city_dimension
from stratus.sources.tables import read_responses

SCHEMA = "city_id long, datetime_id long, temperature double"


def test_error_is_well_below_that_of_city_means(spark, sf001):
    rows = temperature_forecast(spark, sf001).collect()
    earlier = distinct_observations(read_responses(spark, sf001)).filter(
        (F.col("datetime_id") < CUT) & F.col("temperature").between(-80, 150))
    means = {r[0]: r[1] for r in earlier.groupBy("city_id").agg(F.avg("temperature")).collect()}
    assert all(r["datetime_id"] >= CUT and math.isfinite(r["forecast"]) for r in rows)
    known = [r for r in rows if r["city_id"] in means]
    error = sum(abs(r["forecast"] - r["temperature"]) for r in known)
    plain = sum(abs(means[r["city_id"]] - r["temperature"]) for r in known)
    assert len(known) > 200 and error < 0.6 * plain


def test_unknown_cities_and_empty_past(spark):
    cities = city_dimension(city_list(spark, [city_record(1, "Alpha"), city_record(2, "Beta"), city_record(3, "Gamma", country="FR")]))
    past = spark.createDataFrame([(1, 3600 * h, 50.0 + h % 24) for h in range(96)], SCHEMA)  # made up
    wanted = spark.createDataFrame([(c, CUT, None) for c in (1, 2, 3, 4)], SCHEMA)
    found = {r["city_id"]: r["forecast"] for r in forecast(past, wanted, cities).collect()}
    assert len(found) == 4 and all(45 < v < 75 for v in found.values())
    nothing = forecast(past.limit(0), wanted, cities).collect()
    assert [r["forecast"] for r in nothing] == [35.0] * 4
