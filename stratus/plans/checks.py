"""The staging gate and the fact gate, with the row-level reports behind them.

The staging gate checks the whole staging snapshot: not empty, has cities, and
every document carries ``main``, ``wind`` and ``weather``; freshness is reported
but never fails.  The fact gate checks the stored fact table: duplicate keys,
temperature and humidity ranges, and rows without a city or time parent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.functions.json import REQUIRED_KEYS, top_level_keys
from stratus.operators.quality import in_range, missing_any_key, ordered_report
from stratus.plans.staging import STAGING_UPSERT_SQL, staging_upsert_table
from stratus.sources.catalog import CITY_DIMENSION_SQL, city_dimension
from stratus.sources.tables import read_table

# Plausible ranges (Fahrenheit, percent); the bounds themselves pass.
TEMPERATURE_RANGE = (-80.0, 150.0)
HUMIDITY_RANGE = (0, 100)

FACT_CHECKS = [("Duplicate records", "duplicates"),
               ("Temperature out of range", "temperature_bad"),
               ("Humidity out of range", "humidity_bad"),
               ("Orphan records", "orphans")]


def stage_report(staging: DataFrame) -> DataFrame:
    """One row: counts of the staging gate and the first failing check (or NULL)."""
    missing = missing_any_key(top_level_keys(F.col("weather_json")), REQUIRED_KEYS)
    totals = staging.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct("city_id").alias("distinct_cities"),
        F.max("retrieved_at").alias("latest_retrieved_at"),
        F.count_if(missing).alias("missing_key_rows"))
    failed = (F.when(F.col("row_count") == 0, F.lit("empty"))
              .when(F.col("distinct_cities") == 0, F.lit("no_cities"))
              .when(F.col("missing_key_rows") > 0, F.lit("bad_records")))
    return totals.select(
        F.col("row_count").cast("bigint"), F.col("distinct_cities").cast("bigint"),
        "latest_retrieved_at", F.col("missing_key_rows").cast("bigint"),
        failed.alias("failed_check"), failed.isNull().alias("passed"))


def stage_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The staging gate over the snapshot after upserting all landed responses."""
    return stage_report(staging_upsert_table(spark, data_dir))


def parent_flags(facts: DataFrame, cities: DataFrame, times: DataFrame) -> DataFrame:
    """Fact rows with ``missing_city`` and ``missing_time`` flags (left joins)."""
    city_ids = cities.select("city_id").distinct().withColumn("_city", F.lit(True))
    time_ids = times.select("datetime_id").distinct().withColumn("_time", F.lit(True))
    return (facts.join(city_ids, "city_id", "left").join(time_ids, "datetime_id", "left")
            .withColumn("missing_city", F.col("_city").isNull())
            .withColumn("missing_time", F.col("_time").isNull())
            .drop("_city", "_time"))


def range_flags(facts: DataFrame) -> DataFrame:
    """Fact rows with ``temperature_bad`` and ``humidity_bad`` flags."""
    return facts.select(
        "*",
        (~in_range(F.col("temperature"), *TEMPERATURE_RANGE)).alias("temperature_bad"),
        (~in_range(F.col("humidity"), *HUMIDITY_RANGE)).alias("humidity_bad"))


def fact_report(facts: DataFrame, cities: DataFrame, times: DataFrame) -> DataFrame:
    """The four fact checks in order, each with its count, from one aggregate."""
    flagged = range_flags(parent_flags(facts, cities, times))
    counts = flagged.agg(
        (F.count(F.lit(1)) - F.count_distinct("city_id", "datetime_id")).alias("duplicates"),
        F.count_if("temperature_bad").alias("temperature_bad"),
        F.count_if("humidity_bad").alias("humidity_bad"),
        F.count_if(F.col("missing_city") | F.col("missing_time")).alias("orphans"))
    return ordered_report(counts, FACT_CHECKS)


def _fact_inputs(spark: SparkSession, data_dir: str):
    return (read_table(spark, data_dir, "weather_facts"),
            city_dimension(read_table(spark, data_dir, "city_list")),
            read_table(spark, data_dir, "time_dim"))


def fact_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fact gate over the stored fact table."""
    return fact_report(*_fact_inputs(spark, data_dir))


def fact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact keys stored more than once, with their number of copies."""
    facts = read_table(spark, data_dir, "weather_facts")
    return (facts.groupBy("city_id", "datetime_id").agg(F.count(F.lit(1)).alias("copies"))
            .filter(F.col("copies") > 1))


def fact_range_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored fact rows with a temperature or humidity outside the plausible range."""
    flagged = range_flags(read_table(spark, data_dir, "weather_facts"))
    return flagged.filter(F.col("temperature_bad") | F.col("humidity_bad")).select(
        "city_id", "datetime_id", "temperature", "humidity", "temperature_bad", "humidity_bad")


def fact_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored fact rows without a parent city or time (both flags on one row)."""
    flagged = parent_flags(*_fact_inputs(spark, data_dir))
    return flagged.filter(F.col("missing_city") | F.col("missing_time")).select(
        "city_id", "datetime_id", "missing_city", "missing_time")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for the queries above.

STAGE_QUALITY_REPORT_SQL = f"""
WITH s AS ({STAGING_UPSERT_SQL}),
k AS (SELECT *, json_keys(try_cast(weather_json AS JSON)) AS keys FROM s),
c AS (SELECT count(*) AS row_count, count(DISTINCT city_id) AS distinct_cities,
        max(retrieved_at) AS latest_retrieved_at,
        count(*) FILTER (WHERE NOT (coalesce(list_contains(keys, 'main'), false)
                                    AND coalesce(list_contains(keys, 'wind'), false)
                                    AND coalesce(list_contains(keys, 'weather'), false)))
          AS missing_key_rows
      FROM k),
f AS (SELECT *, CASE WHEN row_count = 0 THEN 'empty' WHEN distinct_cities = 0 THEN 'no_cities'
                     WHEN missing_key_rows > 0 THEN 'bad_records' END AS failed_check FROM c)
SELECT CAST(row_count AS BIGINT) AS row_count, CAST(distinct_cities AS BIGINT) AS distinct_cities,
  latest_retrieved_at, CAST(missing_key_rows AS BIGINT) AS missing_key_rows, failed_check,
  failed_check IS NULL AS passed
FROM f
"""

_FACT_FLAGS_SQL = f"""
SELECT f.*,
  coalesce(f.temperature < -80 OR f.temperature > 150, false) AS temperature_bad,
  coalesce(f.humidity < 0 OR f.humidity > 100, false) AS humidity_bad,
  NOT EXISTS (SELECT 1 FROM ({CITY_DIMENSION_SQL}) d WHERE d.city_id = f.city_id) AS missing_city,
  NOT EXISTS (SELECT 1 FROM time_dim t WHERE t.datetime_id = f.datetime_id) AS missing_time
FROM weather_facts f
"""

FACT_QUALITY_REPORT_SQL = f"""
WITH g AS ({_FACT_FLAGS_SQL}),
c AS (SELECT count(*) - (SELECT count(*) FROM (SELECT DISTINCT city_id, datetime_id
                                               FROM weather_facts)) AS dup,
        count(*) FILTER (WHERE temperature_bad) AS t,
        count(*) FILTER (WHERE humidity_bad) AS h,
        count(*) FILTER (WHERE missing_city OR missing_time) AS o
      FROM g),
r AS (SELECT 1 AS position, 'Duplicate records' AS check_name, dup AS value FROM c
      UNION ALL SELECT 2, 'Temperature out of range', t FROM c
      UNION ALL SELECT 3, 'Humidity out of range', h FROM c
      UNION ALL SELECT 4, 'Orphan records', o FROM c)
SELECT CAST(position AS INTEGER) AS position, check_name, CAST(value AS BIGINT) AS value,
  value = 0 AS passed,
  coalesce(position = (SELECT min(position) FROM r WHERE value > 0), false) AS first_failure
FROM r
"""

FACT_DUPLICATES_SQL = """
SELECT city_id, datetime_id, count(*) AS copies FROM weather_facts
GROUP BY city_id, datetime_id HAVING count(*) > 1
"""

FACT_RANGE_VIOLATIONS_SQL = f"""
SELECT city_id, datetime_id, temperature, humidity, temperature_bad, humidity_bad
FROM ({_FACT_FLAGS_SQL}) g WHERE temperature_bad OR humidity_bad
"""

FACT_ORPHANS_SQL = f"""
SELECT city_id, datetime_id, missing_city, missing_time
FROM ({_FACT_FLAGS_SQL}) g WHERE missing_city OR missing_time
"""
