"""Fact repair, the field inventory, staging drift and heat spells on built rows with expected values."""

from __future__ import annotations

import datetime as dt
import tempfile

from builders import ResponseRows, city_list, city_record
from stratus import schemas
from stratus.plans.regions import nearest
from stratus.plans.repair import FACT_REJECTS, repair_facts
from stratus.plans.responses import path_inventory
from stratus.plans.series import hourly_series, spells
from stratus.sources.catalog import city_dimension
from stratus.sources.store import TableStore
from stratus.streaming.incremental import divergence


def _fact(city, second, temperature=50.0, humidity=50):
    return (city, second, temperature, *[None] * 4, humidity, *[None] * 8)


def test_repair_keeps_one_good_row_per_key_and_quarantines_the_rest(spark):
    rows = [_fact(1, 3600), _fact(1, 3600), _fact(1, 3600, 40.0), _fact(1, 7200, 150.5), _fact(1, 7200, None),
            _fact(2, 3600, humidity=101), _fact(9, 3600)]
    facts = spark.createDataFrame(rows, schemas.FACT)
    cities = city_dimension(city_list(spark, [city_record(1, "One"), city_record(2, "Two")]))
    store = TableStore(spark, tempfile.mkdtemp(prefix="stratus-repair-"))
    times = spark.createDataFrame([], schemas.TIME_DIM)
    repaired = repair_facts(store, facts, times, cities)
    first = sorted(repaired.collect())
    assert [(r.city_id, r.datetime_id, r.temperature) for r in first] == [(1, 3600, 40.0), (1, 7200, None)]
    rejects = store.read_snapshot("fact_rejects", FACT_REJECTS).collect()
    assert sorted((r.city_id, r.reason, r.copies) for r in rejects) == [
        (1, "duplicate_key", 2), (1, "temperature_range", 1), (2, "humidity_range", 1), (9, "unknown_city", 1)]
    assert store.read_snapshot("time_dim_added", schemas.TIME_DIM).count() == 2
    assert sorted(repair_facts(store, repaired, times, cities).collect()) == first


def test_inventory_lists_every_path_once_per_document_and_type(spark):
    r = ResponseRows()
    r.add(1, '{"a": {"b": "1", "b": 2}, "w": [{"id": 1}, {"id": null}, []], "e": {}}')
    r.add(1, '{"a": true, "w": []}')
    r.add(1, '{"a": 1}', status=404)
    r.add(1, "[1]")
    r.rows.append(r.rows[0])
    got = {(x.path, x.json_type): x.documents for x in path_inventory(r.frame(spark)).collect()}
    assert got == {("a", "object"): 1, ("a", "boolean"): 1, ("a.b", "number"): 1, ("w", "array"): 2,
                   ("w[]", "object"): 1, ("w[]", "array"): 1, ("w[].id", "number"): 1, ("w[].id", "null"): 1,
                   ("e", "object"): 1}


def test_staging_is_in_step_with_the_newest_equal_document_only(spark):
    early, late = dt.datetime(2024, 3, 1), dt.datetime(2024, 3, 2)

    def row(city, text, at):
        return city, "", "", "", None, None, text, at

    staging = spark.createDataFrame([row(1, "{}", late), row(2, "{}", early), row(3, "{} ", late), row(4, "{}", late)],
                                    schemas.STAGING)
    history = spark.createDataFrame([row(1, "{}", early), row(1, "{}", late), row(2, "{}", early), row(2, "{}", late),
                                     row(3, "{}", late), row(5, "{}", late)], schemas.STAGING)
    got = sorted((r.city_id, r.in_step) for r in divergence(staging, history).collect())
    assert got == [(1, True), (2, False), (3, False), (4, False), (5, False)]


def test_spells_cross_month_ends_and_stop_at_missing_days(spark):
    hot = [dt.date(2024, 2, 28) + dt.timedelta(days=d) for d in (0, 1, 2, 4, 5)]
    days = spark.createDataFrame([(1, d, 90.0 + (i in (1, 2))) for i, d in enumerate(hot)] + [(1, dt.date(2024, 3, 2), 89.9)],
                                 "city_id bigint, day date, max_temperature double")
    assert [tuple(r) for r in spells(days, 90.0, 3).collect()] == [
        (1, hot[0], hot[2], 3, 91.0, hot[1])]


def test_hourly_series_carries_the_latest_known_observation(spark):
    seen = spark.createDataFrame([(1, -50, 1.0), (1, 3601, 2.0), (1, 7200, 3.0), (2, 10801, 4.0)],
                                 "city_id bigint, datetime_id bigint, temperature double")
    got = sorted((r.city_id, r.hour.hour, r.temperature, r.age_seconds) for r in hourly_series(seen, 0, 10800).collect())
    assert got == [(1, 0, 1.0, 50), (1, 1, 1.0, 3650), (1, 2, 3.0, 0), (1, 3, 3.0, 3600)]


def test_nearest_city_across_the_date_line_and_far_away(spark):
    place = "city_id bigint, latitude double, longitude double"
    cities = spark.createDataFrame([(1, 0.0, 179.9), (2, -89.0, 10.0), (3, 45.0, 10.0)], place)
    observed = spark.createDataFrame([(10, 0.0, -179.9), (11, 0.0, 170.0), (13, 45.0, 10.0), (12, 45.0, 10.0)], place)
    got = {r.city_id: (r.nearest_city_id, round(r.distance_km, 1)) for r in nearest(cities, observed).collect()}
    assert got[1] == (10, 22.2) and got[3] == (12, 0.0) and got[2][0] == 11
    assert nearest(cities, observed.limit(0)).count() == 0
