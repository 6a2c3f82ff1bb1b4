"""Versions of observations: what the newest known readings were at any past time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratus import schemas
from stratus.functions.json import parse_payload
from stratus.plans.facts import FACT_KEY
from stratus.plans.responses import fact_select_sql, flatten
from stratus.plans.staging import HISTORY_APPEND_SQL, history_rows

_MEASURES = [c for c in schemas.FACT_COLUMNS if c not in FACT_KEY]


def observation_versions(history: DataFrame) -> DataFrame:
    """Each observation's distinct readings with the time span in which they were the newest.

    A version starts at the first retrieval of an observation and at every one whose readings
    differ from those before it; NULL equals NULL, and a return to earlier values is a new
    version.  ``valid_to`` is NULL for the newest.  Only the fetches of one observation are
    ordered together, not those of a city.
    """
    docs = history.select("city_id", "retrieved_at", parse_payload(F.col("weather_json")).alias("_doc"))
    rows = flatten(docs, ["city_id", "retrieved_at"]).filter(F.col("datetime_id").isNotNull())
    fetches = Window.partitionBy(*FACT_KEY).orderBy("retrieved_at")
    readings = F.struct(*_MEASURES)
    changed = F.row_number().over(fetches) == 1
    changed |= ~F.lag(readings).over(fetches).eqNullSafe(readings)
    starts = rows.withColumn("_changed", changed).filter(F.col("_changed"))
    return starts.select(*FACT_KEY, F.col("retrieved_at").alias("valid_from"),
                         F.lead("retrieved_at").over(fetches).alias("valid_to"), *_MEASURES)


def known_at(versions: DataFrame, at) -> DataFrame:
    """The fact table as a report of that time would have read it."""
    past = (F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at))
    return versions.filter(past).select(*schemas.FACT_COLUMNS)


def fact_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """All versions of all observations in the history of landed responses."""
    return observation_versions(history_rows(spark, data_dir))


# Reference SQL (DuckDB).
FACT_VERSIONS_SQL = f"""
WITH flat AS (SELECT city_id, retrieved_at, {fact_select_sql("try_cast(weather_json AS JSON)")} FROM ({HISTORY_APPEND_SQL}) h),
marked AS (
  SELECT *, row_number() OVER w = 1 OR
    lag(row({", ".join(_MEASURES)})) OVER w IS DISTINCT FROM row({", ".join(_MEASURES)}) AS changed
  FROM flat WHERE datetime_id IS NOT NULL
  WINDOW w AS (PARTITION BY city_id, datetime_id ORDER BY retrieved_at))
SELECT city_id, datetime_id, retrieved_at AS valid_from,
  lead(retrieved_at) OVER (PARTITION BY city_id, datetime_id ORDER BY retrieved_at) AS valid_to, {", ".join(_MEASURES)}
FROM marked WHERE changed
"""
