"""Star-schema reads and dimension rows: latest observations, wide fact rows, calendars."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.functions.json import first_weather, is_json_object, parse_payload, strict_cast
from stratus.functions.time import calendar_columns, local_from_epoch, utc_from_epoch
from stratus.plans.responses import (FACT_FLATTEN_SQL, distinct_observations, fact_rows,
                                     kept_responses_sql)
from stratus.sources.catalog import CITY_DIMENSION_SQL, city_dimension
from stratus.sources.tables import read_responses, read_table


def calendar_rows(ids: DataFrame, zone: str | None = None) -> DataFrame:
    """Time-dimension rows for a DataFrame of distinct ``datetime_id`` (epoch seconds).

    ``observed_at`` is the UTC wall-clock time, or the time in ``zone`` when given.
    """
    seconds = F.col("datetime_id")
    at = utc_from_epoch(seconds) if zone is None else local_from_epoch(seconds, zone)
    with_at = ids.select("datetime_id", at.alias("observed_at"))
    return with_at.select("datetime_id", "observed_at", *calendar_columns(F.col("observed_at")))


def latest_observations(responses: DataFrame, cities: DataFrame) -> DataFrame:
    """Latest usable observation per city, joined to the city dimension.

    Only the winning response of each city is parsed: the pick by
    (retrieved_at, ingest_seq) runs first, combining map-side.
    """
    # The pick is conditional rather than filtered: a filter on the object test would
    # be pushed into the scan, while the aggregate's own input runs after any spread.
    rows = responses.filter(F.col("status") == 200).select(
        "city_id", is_json_object(F.col("body")).alias("_kept"),
        F.struct("retrieved_at", "ingest_seq", "body").alias("_row"))
    latest = (rows.groupBy("city_id")
              .agg(F.max(F.when(F.col("_kept"), F.col("_row"))).alias("_pick"))
              .filter(F.col("_pick").isNotNull())
              .select("city_id", F.col("_pick.retrieved_at").alias("retrieved_at"),
                      F.col("_pick.body").alias("body")))
    parsed = latest.select("city_id", "retrieved_at",
                           parse_payload(F.col("body")).alias("_doc"))
    doc = F.col("_doc")
    readings = parsed.select(
        "city_id", "retrieved_at",
        strict_cast(doc["dt"], "bigint", "dt").alias("datetime_id"),
        strict_cast(doc["main"]["temp"], "double", "main.temp").alias("temperature"),
        strict_cast(doc["main"]["humidity"], "int", "main.humidity").alias("humidity"),
        first_weather(doc)["main"].alias("weather_main"),
    )
    timed = readings.select("*", utc_from_epoch(F.col("datetime_id")).alias("observed_at"))
    return timed.join(cities, on="city_id", how="inner").select(
        "city_id", "city_name", "state", "country", "latitude", "longitude",
        "datetime_id", "observed_at",
        F.to_date("observed_at").alias("date"), F.hour("observed_at").alias("hour"),
        "temperature", "humidity", "weather_main", "retrieved_at",
    )


def latest_city_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest usable observation per polled city with place and calendar attributes.

    The answer to "what is the weather now in each city?": per city the kept
    response with the greatest (retrieved_at, ingest_seq), read through the city
    dimension (cities missing from the catalog drop out).
    """
    cities = city_dimension(read_table(spark, data_dir, "city_list"))
    return latest_observations(read_responses(spark, data_dir), cities)


def star_join(facts: DataFrame, cities: DataFrame, times: DataFrame) -> DataFrame:
    """Each fact row with its city and calendar attributes; orphans drop out."""
    return (facts.join(cities, on="city_id", how="inner")
            .join(times, on="datetime_id", how="inner")
            .select("city_id", "city_name", "state", "country", "datetime_id", "date",
                    "hour", "temperature", "humidity", "weather_main"))


def star_join_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the star schema: stored facts joined to the city and time dimensions."""
    return star_join(read_table(spark, data_dir, "weather_facts"),
                     city_dimension(read_table(spark, data_dir, "city_list")),
                     read_table(spark, data_dir, "time_dim"))


def time_dimension_local(spark: SparkSession, data_dir: str,
                         zone: str = "America/Chicago") -> DataFrame:
    """Calendar attributes of every observed time in a named zone.

    Two instants can share ``observed_at`` when clocks fall back; ``datetime_id``
    stays unique.  The session time zone plays no part.
    """
    ids = (fact_rows(read_responses(spark, data_dir))
           .select("datetime_id").filter(F.col("datetime_id").isNotNull()).distinct())
    return calendar_rows(ids, zone)


def observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct observations (first landed reading per city and time) of the responses."""
    return distinct_observations(read_responses(spark, data_dir))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for the queries above.

LATEST_CITY_OBSERVATIONS_SQL = f"""
WITH latest AS (
  SELECT * FROM ({kept_responses_sql()}) k
  QUALIFY row_number() OVER (PARTITION BY city_id ORDER BY retrieved_at DESC, ingest_seq DESC) = 1),
obs AS (
  SELECT city_id, retrieved_at,
    CAST(json_extract_string(doc, '$.dt') AS BIGINT) AS datetime_id,
    CAST(json_extract_string(doc, '$.main.temp') AS DOUBLE) AS temperature,
    CAST(json_extract_string(doc, '$.main.humidity') AS INTEGER) AS humidity,
    json_extract_string(doc, '$.weather[0].main') AS weather_main
  FROM latest)
SELECT o.city_id, d.city_name, d.state, d.country, d.latitude, d.longitude, o.datetime_id,
  make_timestamp(o.datetime_id * 1000000) AS observed_at,
  CAST(make_timestamp(o.datetime_id * 1000000) AS DATE) AS date,
  CAST(hour(make_timestamp(o.datetime_id * 1000000)) AS INTEGER) AS hour,
  o.temperature, o.humidity, o.weather_main, o.retrieved_at
FROM obs o JOIN ({CITY_DIMENSION_SQL}) d ON o.city_id = d.city_id
"""

STAR_JOIN_WIDE_SQL = f"""
SELECT f.city_id, c.city_name, c.state, c.country, f.datetime_id, t.date, t.hour,
  f.temperature, f.humidity, f.weather_main
FROM weather_facts f
JOIN ({CITY_DIMENSION_SQL}) c ON f.city_id = c.city_id
JOIN time_dim t ON f.datetime_id = t.datetime_id
"""

TIME_DIMENSION_LOCAL_SQL = f"""
WITH ids AS (SELECT DISTINCT datetime_id FROM ({FACT_FLATTEN_SQL}) f
             WHERE datetime_id IS NOT NULL),
loc AS (SELECT datetime_id,
          CAST(timezone('America/Chicago', make_timestamptz(datetime_id * 1000000)) AS TIMESTAMP)
            AS observed_at
        FROM ids)
SELECT datetime_id, observed_at, CAST(observed_at AS DATE) AS date,
  CAST(hour(observed_at) AS INTEGER) AS hour, CAST(day(observed_at) AS INTEGER) AS day,
  CAST(month(observed_at) AS INTEGER) AS month, CAST(year(observed_at) AS INTEGER) AS year
FROM loc
"""
