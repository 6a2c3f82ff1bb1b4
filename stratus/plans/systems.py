"""Weather systems: wet observations joined by closeness in place and time.

Comparing observations in pairs would grow with the square of a busy region. Time is cut
into slots as long as the longest step, and the sphere into cubes whose diagonal is the
longest distance, so all observations of one cube and slot are linked anyway and form one
node. Only nodes are compared and joined, through the first and last observation that
each city has in a slot.
"""

from __future__ import annotations

import math
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.operators.components import connected_components, stored
from stratus.plans.regions import EARTH_RADIUS_KM, distance_km, sphere_point
from stratus.plans.responses import distinct_observations
from stratus.sources.catalog import city_dimension
from stratus.sources.tables import read_responses, read_table

#: Condition codes of thunderstorms, drizzle, rain and snow.
WET_CODES = (200, 699)
STEP_SECONDS = 3 * 3600
STEP_KM = 300.0
CUBE = ["x", "y", "z"]
POINT = ["_px", "_py", "_pz"]


def _city_slots(observations: DataFrame, cities: DataFrame, seconds: int, edge: float) -> DataFrame:
    """Per city and time slot its first and last observation and their number, with the
    city's cube and ``node``: the first (datetime_id, city_id) of the cube in that slot."""
    places = cities.select("city_id", "latitude", "longitude",
                           *[p.alias(n) for p, n in zip(sphere_point(), POINT)])
    places = places.select("*", *[F.floor(F.col(p) / edge).alias(n) for p, n in zip(POINT, CUBE)])
    at = F.col("datetime_id")
    slots = observations.groupBy("city_id", F.expr(f"(datetime_id - pmod(datetime_id, {seconds})) div {seconds}").alias("slot")).agg(
        F.min(at).alias("first"), F.max(at).alias("last"), F.count(at).alias("n"))
    placed = stored(slots.join(places, "city_id"), "wet-slots")
    nodes = placed.groupBy("slot", *CUBE).agg(F.min(F.struct("first", "city_id")).alias("node"))
    return stored(placed.join(nodes, ["slot", *CUBE]), "wet-nodes")


def _links(slots: DataFrame, seconds: int, km: float, edge: float, chord: float) -> DataFrame:
    """The pairs of nodes (a, b) with a link between any of their observations.

    Each city looks into the cubes within its reach, in its own slot and the next one. In one
    slot all times are close enough, and one direction is enough.
    """
    steps = [(*cube, later) for cube in product(range(-2, 3), repeat=3) for later in (0, 1)
             if later or cube > (0, 0, 0)]
    offsets = F.array(*[F.struct(*[F.lit(v).alias(n) for v, n in zip(s, [*CUBE, "later"])]) for s in steps])
    cities = slots.select("city_id", *CUBE, *POINT).distinct()
    around = cities.select("city_id", *POINT, *CUBE, F.explode(offsets).alias("_s")).select(
        "city_id", *POINT, "_s.later", *[(F.col(n) + F.col(f"_s.{n}")).alias(n) for n in CUBE])
    gaps = [F.greatest(F.col(n) * edge - F.col(p), F.col(p) - (F.col(n) + 1) * edge, F.lit(0.0)) for n, p in zip(CUBE, POINT)]
    near = around.filter(sum(g * g for g in gaps) <= chord * chord * (1 + 1e-9)).drop(*POINT)
    near = near.join(cities.select(*CUBE).distinct(), CUBE, "left_semi")
    left = slots.select("city_id", "slot", F.col("last").alias("_last"), F.col("node").alias("a"),
                        F.col("latitude").alias("_lat"), F.col("longitude").alias("_lon"))
    left = left.join(near, "city_id").withColumn("slot", F.col("slot") + F.col("later"))
    right = slots.select("slot", *CUBE, "first", "latitude", "longitude", F.col("node").alias("b"))
    close = ((F.col("first") - F.col("_last") <= seconds)
             & (distance_km(F.col("latitude"), F.col("longitude"), F.col("_lat"), F.col("_lon")) <= km))
    return left.join(right, ["slot", *CUBE]).filter(close).select("a", "b").distinct()


def weather_systems(observations: DataFrame, cities: DataFrame, seconds: int = STEP_SECONDS,
                    km: float = STEP_KM) -> DataFrame:
    """Join observations at most ``seconds`` and ``km`` apart, directly or through others.

    ``observations`` has distinct (city_id, datetime_id) rows, ``cities`` one latitude and
    longitude per city; observations of other cities are left out. One row per system: its
    first observation, last time, number of observations and cities. Distances up to a
    quarter of the globe are supported.
    """
    chord = 2 * math.sin(km / EARTH_RADIUS_KM / 2)
    edge = chord / 1.74  # a little more than the root of three, so that rounding does no harm
    slots = _city_slots(observations, cities, seconds, edge)
    roots = connected_components(_links(slots, seconds, km, edge, chord))
    joined = slots.join(roots, "node", "left").withColumn("system", F.coalesce("root", "node"))
    per_city = joined.groupBy("system", "city_id").agg(F.max("last").alias("last"), F.sum("n").alias("n"))
    return per_city.groupBy("system").agg(
        F.max("last").alias("last_datetime_id"), F.sum("n").alias("observations"), F.count("city_id").alias("cities"),
    ).select(F.col("system.first").alias("first_datetime_id"), F.col("system.city_id").alias("first_city_id"),
             "last_datetime_id", "observations", "cities")


def rain_systems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rain, snow and thunderstorms of all responses as systems that move over the map.

    The first landed reading of each observation counts. Cities with impossible coordinates
    are left out.
    """
    wet = distinct_observations(read_responses(spark, data_dir)).filter(F.col("weather_id").between(*WET_CODES))
    cities = city_dimension(read_table(spark, data_dir, "city_list")).filter(
        F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180))
    return weather_systems(wet.select("city_id", "datetime_id"), cities)
