"""Temperature forecasts from earlier observations: a level per city and a course of the day.

The model has three small tables. The course of the day is the mean deviation from a city's
average for each UTC hour, by itself and for each band of longitude. The level of a city is its
average temperature without that course. Means of few readings are drawn towards the wider group
(the band towards all cities, a city towards its country), so a city or band without any
readings gets the value of that group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.plans.checks import TEMPERATURE_RANGE
from stratus.plans.responses import distinct_observations
from stratus.sources.catalog import city_dimension
from stratus.sources.tables import read_responses, read_table

CUT = 1750550400  # 2025-06-22 00:00:00 UTC
LONGITUDE_BAND = 30
# How many readings the wider group counts for in a mean.
BAND_WEIGHT, CITY_WEIGHT = 50, 1
# The forecast if nothing at all was observed before.
NO_OBSERVATIONS = sum(TEMPERATURE_RANGE) / 2


def _drawn(total: Column, n: Column, wider: Column, weight: int) -> Column:
    """The mean of ``n`` readings, drawn towards that of a wider group."""
    return (F.coalesce(total, F.lit(0.0)) + weight * wider) / (F.coalesce(n, F.lit(0)) + weight)


def forecast(earlier: DataFrame, wanted: DataFrame, cities: DataFrame) -> DataFrame:
    """``wanted`` with the expected temperature of its ``city_id`` at its ``datetime_id``.

    ``earlier`` holds city_id, datetime_id and temperature; ``cities`` is the city dimension.
    The result is never NULL, whatever a city has been observed or catalogued.
    """
    places = cities.select("city_id", "country", F.floor(F.col("longitude") / LONGITUDE_BAND).alias("band"))

    def placed(rows: DataFrame) -> DataFrame:
        hour = F.pmod(F.floor(F.col("datetime_id") / 3600), F.lit(24)).alias("hour")
        return rows.join(places, "city_id", "left").select(
            *rows.columns, F.coalesce("country", F.lit("")).alias("country"), F.coalesce("band", F.lit(99)).alias("band"), hour)

    past = placed(earlier)
    means = past.groupBy("city_id").agg(F.avg("temperature").alias("mean"))
    deviation = (F.col("temperature") - F.col("mean")).alias("deviation")
    by_band = past.join(means, "city_id").select("band", "hour", deviation).groupBy("band", "hour").agg(
        F.sum("deviation").alias("total"), F.count("*").alias("n"))
    by_hour = by_band.groupBy("hour").agg((F.sum("total") / F.sum("n")).alias("course"))

    def with_course(rows: DataFrame) -> DataFrame:
        joined = rows.join(by_hour, "hour", "left").join(by_band, ["band", "hour"], "left")
        course = _drawn(F.col("total"), F.col("n"), F.coalesce("course", F.lit(0.0)), BAND_WEIGHT)
        return joined.select(*rows.columns, course.alias("expected_course"))

    level = F.col("temperature") - F.col("expected_course")
    levels = with_course(past).groupBy("city_id", "country").agg(F.sum(level).alias("city_total"), F.count("*").alias("city_n"))
    countries = levels.groupBy("country").agg((F.sum("city_total") / F.sum("city_n")).alias("country_level"))
    overall = levels.agg((F.sum("city_total") / F.sum("city_n")).alias("level")).first()["level"]
    wider = F.coalesce("country_level", F.lit(NO_OBSERVATIONS if overall is None else overall))
    expected = _drawn(F.col("city_total"), F.col("city_n"), wider, CITY_WEIGHT) + F.col("expected_course")
    return (with_course(placed(wanted)).join(levels.drop("country"), "city_id", "left").join(countries, "country", "left")
            .select(*wanted.columns, expected.alias("forecast")))


def temperature_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecasts for all readings from the cut on, beside what was observed."""
    readings = distinct_observations(read_responses(spark, data_dir)).select("city_id", "datetime_id", "temperature")
    # Kept in one place: the model reads the past several times.
    readings = readings.filter(F.col("temperature").between(*TEMPERATURE_RANGE)).persist()
    return forecast(readings.filter(F.col("datetime_id") < CUT), readings.filter(F.col("datetime_id") >= CUT),
                    city_dimension(read_table(spark, data_dir, "city_list")))
