"""Reports by place: regional totals, and the nearest observed city of every other one."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.operators.quality import in_range
from stratus.plans.checks import TEMPERATURE_RANGE
from stratus.plans.star import (LATEST_CITY_OBSERVATIONS_SQL, STAR_JOIN_WIDE_SQL,
                                latest_city_observations, star_join_wide)
from stratus.session import new_work_dir
from stratus.sources.catalog import CITY_DIMENSION_SQL, city_dimension
from stratus.sources.store import TableStore
from stratus.sources.tables import read_table

EARTH_RADIUS_KM = 6371.0


def regional_daily_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily temperatures by state, by country and overall, from the star schema.

    Rows are reduced to one per date and city first. A city lies in one state, so cities
    add up, and the three levels are formed from the small result.
    """
    t = F.col("temperature")
    valid = F.when(t.isNotNull() & in_range(t, *TEMPERATURE_RANGE), t)
    per_city = star_join_wide(spark, data_dir).groupBy("date", "country", "state", "city_id").agg(
        F.count(F.lit(1)).alias("_rows"), F.min(valid).alias("_min"), F.max(valid).alias("_max"),
        F.sum(valid).alias("_sum"), F.count(valid).alias("_valid"))
    keys = [F.col(c) for c in ("date", "country", "state")]
    level = (F.when(F.grouping("country") == 1, "all").when(F.grouping("state") == 1, "country")
             .otherwise("state"))
    return per_city.groupingSets([keys, keys[:2], keys[:1]], *keys).agg(
        level.alias("level"), F.sum("_rows").alias("fact_rows"), F.count("city_id").alias("cities"),
        F.min("_min").alias("min_temperature"), F.max("_max").alias("max_temperature"),
        F.try_divide(F.sum("_sum"), F.sum("_valid")).alias("avg_temperature"),
    ).select("level", "date", "country", "state", "fact_rows", "cities", "min_temperature",
             "max_temperature", "avg_temperature")


# The sphere is cut into cubes, with edges halved from level to level: from 4 radii, one cube
# that holds the whole sphere, down to about 25 km.
CUBE_LEVELS = 11


def sphere_point() -> list[Column]:
    """The point of latitude and longitude on the unit sphere, moved to positive coordinates."""
    lat, lon = F.radians("latitude"), F.radians("longitude")
    return [F.cos(lat) * F.cos(lon) + 1, F.cos(lat) * F.sin(lon) + 1, F.sin(lat) + 1]


def _in_cubes(cities: DataFrame) -> DataFrame:
    """Every city once per level, with its cube (``x``, ``y``, ``z``)."""
    levels = cities.withColumn("level", F.explode(F.sequence(F.lit(0), F.lit(CUBE_LEVELS - 1))))
    edge = F.lit(4.0) / F.pow(F.lit(2.0), F.col("level"))
    return levels.select("*", *[F.floor(a / edge).alias(n) for a, n in zip(sphere_point(), "xyz")])


def distance_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance (haversine) between two points given in degrees."""
    def half_sine(a: Column, b: Column) -> Column:
        return F.pow(F.sin(F.radians(a - b) / 2), F.lit(2.0))

    h = half_sine(lat1, lat2) + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * half_sine(lon1, lon2)
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(h, F.lit(1.0))))


def nearest(cities: DataFrame, observed: DataFrame) -> DataFrame:
    """For every row of ``cities`` the nearest of ``observed``, ties by the smallest id.

    The smallest cube around a city that holds an observed one bounds the distance by its
    diagonal. All candidates within that bound lie in the cube of twice the edge or in those
    next to it, so only these are compared, at any distance and across the 180th meridian.
    """
    targets = _in_cubes(observed)
    cube = ["level", "x", "y", "z"]
    bound = (_in_cubes(cities).join(targets.select(*cube).distinct(), cube, "left_semi")
             .groupBy("city_id", "latitude", "longitude")
             .agg(F.greatest(F.max("level") - 1, F.lit(0)).alias("level")))
    edge = F.lit(4.0) / F.pow(F.lit(2.0), F.col("level"))
    around = bound.select("*", *[F.floor(a / edge).alias(n) for a, n in zip(sphere_point(), "xyz")])
    for axis in "xyz":
        around = around.withColumn(axis, F.explode(F.array(*[F.col(axis) + d for d in (-1, 0, 1)])))
    near = targets.select(*cube, F.col("city_id").alias("nearest_city_id"), F.col("latitude").alias("_lat"),
                          F.col("longitude").alias("_lon"))
    km = distance_km(F.col("latitude"), F.col("longitude"), F.col("_lat"), F.col("_lon"))
    return (around.join(near, cube).groupBy("city_id")
            .agg(F.min(F.struct(km.alias("distance_km"), "nearest_city_id")).alias("_n"))
            .select("city_id", "_n.nearest_city_id", "_n.distance_km"))


def nearest_observed_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every catalog city without observations the nearest city that has one, and its
    latest reading. Cities with impossible coordinates are left out on both sides."""
    store = TableStore(spark, new_work_dir(spark, "nearest_observed_city"))
    # Stored, as three steps read it and it takes a pass over all responses.
    folder = store.write_snapshot(latest_city_observations(spark, data_dir), "latest")
    latest = spark.read.parquet(folder)
    on_earth = F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180)
    cities = city_dimension(read_table(spark, data_dir, "city_list"))
    others = cities.join(latest, "city_id", "left_anti").filter(on_earth)
    place = ["city_id", "latitude", "longitude"]
    found = nearest(others.select(*place), latest.filter(on_earth).select(*place))
    readings = latest.select(F.col("city_id").alias("nearest_city_id"), "datetime_id", "temperature")
    return found.join(readings, "nearest_city_id").select(
        "city_id", "nearest_city_id", "distance_km", "datetime_id", "temperature")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

REGIONAL_DAILY_ROLLUP_SQL = f"""
WITH s AS (SELECT *, CASE WHEN temperature BETWEEN -80 AND 150 THEN temperature END AS t
           FROM ({STAR_JOIN_WIDE_SQL}) w)
SELECT 'state' AS level, date, country, state, count(*) AS fact_rows,
  count(DISTINCT city_id) AS cities, min(t) AS min_temperature, max(t) AS max_temperature,
  avg(t) AS avg_temperature FROM s GROUP BY date, country, state
UNION ALL
SELECT 'country', date, country, NULL, count(*), count(DISTINCT city_id), min(t), max(t), avg(t)
FROM s GROUP BY date, country
UNION ALL
SELECT 'all', date, NULL, NULL, count(*), count(DISTINCT city_id), min(t), max(t), avg(t)
FROM s GROUP BY date
"""

NEAREST_OBSERVED_CITY_SQL = f"""
WITH l AS (SELECT * FROM ({LATEST_CITY_OBSERVATIONS_SQL}) a),
o AS (SELECT * FROM l WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180),
c AS (SELECT * FROM ({CITY_DIMENSION_SQL}) d
      WHERE city_id NOT IN (SELECT city_id FROM l)
        AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180),
p AS (SELECT c.city_id, o.city_id AS nearest_city_id, o.datetime_id, o.temperature,
        2 * 6371.0 * asin(sqrt(least(1.0, pow(sin(radians(c.latitude - o.latitude) / 2), 2)
          + cos(radians(c.latitude)) * cos(radians(o.latitude))
          * pow(sin(radians(c.longitude - o.longitude) / 2), 2)))) AS distance_km
      FROM c CROSS JOIN o)
SELECT city_id, nearest_city_id, distance_km, datetime_id, temperature FROM p
QUALIFY row_number() OVER (PARTITION BY city_id ORDER BY distance_km, nearest_city_id) = 1
"""
