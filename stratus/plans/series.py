"""Time series per city: spells of hot days and a regular hourly temperature series."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratus.functions.time import utc_from_epoch
from stratus.plans.reports import DAILY_CITY_TEMPERATURE_SQL, daily_city_temperature, plausible_observations
from stratus.plans.responses import DISTINCT_OBSERVATIONS_SQL

HOUR = 3600


def spells(days: DataFrame, threshold: float, shortest: int) -> DataFrame:
    """Runs of at least ``shortest`` consecutive dates with ``max_temperature`` >= ``threshold``.

    Only a city's hot days are ordered, at most one row per date.
    """
    hot = days.filter(F.col("max_temperature") >= threshold)
    position = F.row_number().over(Window.partitionBy("city_id").orderBy("day"))
    # Consecutive dates lie equally far from their position, so they share this date.
    runs = hot.withColumn("_run", F.date_sub("day", position))
    peak = F.min(F.struct((-F.col("max_temperature")).alias("neg"), "day")).alias("_peak")
    return (runs.groupBy("city_id", "_run")
            .agg(F.min("day").alias("first_day"), F.max("day").alias("last_day"),
                 F.count(F.lit(1)).alias("days"), peak)
            .filter(F.col("days") >= shortest)
            .select("city_id", "first_day", "last_day", "days",
                    (-F.col("_peak.neg")).alias("peak_temperature"),
                    F.col("_peak.day").alias("peak_day")))


def heat_spells(spark: SparkSession, data_dir: str, threshold: float = 90.0,
                shortest: int = 3) -> DataFrame:
    """Heat spells per city from its daily highest temperatures."""
    return spells(daily_city_temperature(spark, data_dir), threshold, shortest)


def hourly_series(observations: DataFrame, first: int, last: int) -> DataFrame:
    """Per city and full hour from ``first`` to ``last`` (epoch seconds) the latest
    observation known by then, from the hour that the city's first one is known.

    Observations are first reduced to one per hour, which combines before the shuffle, and
    each is then repeated until the next one takes over; no city's raw rows are ordered.
    """
    at = F.col("datetime_id")
    past = F.pmod(at, F.lit(HOUR))
    known_from = F.when(at <= first, F.lit(first)).otherwise(
        at - past + F.when(past > 0, HOUR).otherwise(0)).cast("bigint")
    newest = (observations.filter(at <= last).withColumn("_from", known_from)
              .groupBy("city_id", "_from")
              .agg(F.max(F.struct("datetime_id", "temperature")).alias("_o")))
    following = F.lead("_from").over(Window.partitionBy("city_id").orderBy("_from"))
    until = F.coalesce(following - HOUR, F.lit(last).cast("bigint"))
    hours = newest.select("city_id", "_o", "_from", until.alias("_until")).select(
        "city_id", "_o.*", F.explode(F.sequence("_from", "_until", F.lit(HOUR).cast("bigint"))).alias("_hour"))
    return hours.select("city_id", utc_from_epoch(F.col("_hour")).alias("hour"), "datetime_id",
                        "temperature", (F.col("_hour") - at).alias("age_seconds"))


def hourly_city_series(spark: SparkSession, data_dir: str,
                       first: dt.datetime = dt.datetime(2025, 6, 1),
                       last: dt.datetime = dt.datetime(2025, 6, 28, 23)) -> DataFrame:
    """Regular hourly temperature series of every city, between two full hours (UTC)."""
    low, high = (int(t.replace(tzinfo=dt.timezone.utc).timestamp()) for t in (first, last))
    return hourly_series(plausible_observations(spark, data_dir), low, high)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

HEAT_SPELLS_SQL = f"""
WITH hot AS (SELECT city_id, day, max_temperature AS t FROM ({DAILY_CITY_TEMPERATURE_SQL}) d
             WHERE max_temperature >= 90),
starts AS (SELECT *, CASE WHEN lag(day) OVER w = day - 1 THEN 0 ELSE 1 END AS s FROM hot
           WINDOW w AS (PARTITION BY city_id ORDER BY day)),
runs AS (SELECT *, sum(s) OVER (PARTITION BY city_id ORDER BY day) AS run FROM starts)
SELECT city_id, min(day) AS first_day, max(day) AS last_day, count(*) AS days,
  max(t) AS peak_temperature, first(day ORDER BY t DESC, day) AS peak_day
FROM runs GROUP BY city_id, run HAVING count(*) >= 3
"""

HOURLY_CITY_SERIES_SQL = f"""
WITH o AS (SELECT city_id, datetime_id, temperature FROM ({DISTINCT_OBSERVATIONS_SQL}) d
           WHERE temperature BETWEEN -80 AND 150),
h AS (SELECT city_id, unnest(range(1748736000, 1751151600 + 1, 3600)) AS hour
      FROM (SELECT DISTINCT city_id FROM o) c)
SELECT h.city_id, make_timestamp(h.hour * 1000000) AS hour, o.datetime_id, o.temperature,
  h.hour - o.datetime_id AS age_seconds
FROM h ASOF JOIN o ON h.city_id = o.city_id AND h.hour >= o.datetime_id
"""
