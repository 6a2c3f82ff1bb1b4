"""Weather systems against a comparison of all pairs."""

from __future__ import annotations

import math
import random

import pytest

from stratus.plans import systems
from stratus.plans.responses import distinct_observations
from stratus.sources.catalog import city_dimension
from stratus.sources.tables import read_responses, read_table


def km(a, b):
    (lat1, lon1), (lat2, lon2) = [tuple(map(math.radians, p)) for p in (a, b)]
    h = math.sin((lat1 - lat2) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lon1 - lon2) / 2) ** 2
    return 2 * 6371 * math.asin(math.sqrt(min(1, h)))


def by_pairs(observed, places):
    observed = sorted((t, c) for c, t in observed if c in places)
    root = {o: o for o in observed}

    def find(o):
        while root[o] != o:
            o = root[o]
        return o

    for i, a in enumerate(observed):
        for b in observed[i + 1:]:
            if b[0] - a[0] > 10800:
                break
            if km(places[a[1]], places[b[1]]) <= 300:
                low, high = sorted((find(a), find(b)))
                root[high] = low
    found = {}
    for o in observed:
        found.setdefault(find(o), []).append(o)
    return sorted((*first, max(t for t, _ in own), len(own), len({c for _, c in own})) for first, own in found.items())


def compare(spark, observed, places):
    rows = spark.createDataFrame(observed, "city_id long, datetime_id long")
    cities = spark.createDataFrame([(c, *p) for c, p in places.items()], "city_id long, latitude double, longitude double")
    got = sorted(map(tuple, systems.weather_systems(rows, cities).collect()))
    assert got == by_pairs(observed, places)
    return got


@pytest.mark.parametrize("centre", [(50, 8), (0, 180), (89, 0)], ids=["land", "date line", "pole"])
def test_random_observations_around_borders(spark, centre):
    rng = random.Random(str(centre))
    places = {}
    for city in range(60):
        lat = max(-90.0, min(90.0, centre[0] + rng.uniform(-12, 12)))
        places[city] = (lat, (centre[1] + rng.uniform(-12, 12) + 180) % 360 - 180)
    # Times lie before and after 1970, many of them exactly one step apart.
    observed = {(rng.randrange(62), rng.randrange(-40, 40) * 5400 + rng.choice((0, 0, 1))) for _ in range(260)}
    assert len(compare(spark, sorted(observed), places)) > 5


def test_a_long_chain_is_one_system_and_a_second_more_parts_it(spark):
    chain = [(1, step * 10800) for step in range(40)]
    assert compare(spark, chain, {1: (10.0, 10.0)}) == [(0, 1, 39 * 10800, 40, 1)]
    assert len(compare(spark, chain + [(1, 40 * 10800 + 1)], {1: (10.0, 10.0)})) == 2


def test_no_observations(spark):
    assert compare(spark, [], {1: (10.0, 10.0)}) == []


def test_all_responses(spark, sf0001):
    cities = city_dimension(read_table(spark, sf0001, "city_list")).collect()
    places = {c["city_id"]: (c["latitude"], c["longitude"]) for c in cities
              if -90 <= c["latitude"] <= 90 and -180 <= c["longitude"] <= 180}
    rows = distinct_observations(read_responses(spark, sf0001)).collect()
    wet = [(r["city_id"], r["datetime_id"]) for r in rows if r["weather_id"] is not None and 200 <= r["weather_id"] <= 699]
    got = sorted(map(tuple, systems.rain_systems(spark, sf0001).collect()))
    assert got == by_pairs(wet, places) and got
