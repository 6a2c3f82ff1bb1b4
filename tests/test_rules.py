"""Rules on small built inputs: JSON semantics, casts, keys, ranges, parents, calendars."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from builders import ResponseRows, city_list, city_record, payload
from stratus import schemas
from stratus.functions.json import is_json_object
from stratus.operators.layout import PARTITION_BYTES, distinct_by_day
from stratus.operators.quality import QualityCheckFailed, enforce
from stratus.plans.checks import fact_report, stage_report
from stratus.plans.responses import cast_failures, fact_rows, kept_documents
from stratus.plans.staging import split_history, staging_batch, upsert_staging
from stratus.plans.star import calendar_rows
from stratus.sources.catalog import city_dimension, staged_cities


def _staging(spark, rows):
    empty = spark.createDataFrame([], schemas.STAGING)
    return upsert_staging(empty, staging_batch(rows.frame(spark)))


def test_json_object_test(spark):
    texts = ['{"a": 1}', '  {"a": 2}\n', "{}", '{"a": 1', '{"a": 1} junk', "[1]", '"s"', "",
             None, "<html></html>", '{"a": 1}],{"b": 2}', '{"a": 1}},{"b": 2}', '{"a": 1}}],[{"b": 2}',
             '{"a": NaN}', '{"a": "]}"}', '{"a": [{"b": 1}], "a": 2}']
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(is_json_object(F.col("t"))).collect()]
    assert got == [True] * 3 + [False] * 11 + [True] * 2


def test_quoted_number_casts_and_missing_paths_are_null(spark):
    rows = (ResponseRows()
            .add(1, payload(main_update={"humidity": "60"}))
            .add(2, payload(main=None, weather=[]))
            .add(3, payload(main={}, drop=["wind"]))
            .add(4, payload(weather=[{"id": 800, "main": "Clear", "description": "sky"},
                                     {"id": 701, "main": "Mist", "description": "mist"}])))
    got = {r["city_id"]: r for r in fact_rows(rows.frame(spark)).collect()}
    assert got[1]["humidity"] == 60 and got[1]["pressure"] == 1012
    assert got[2]["temperature"] is None and got[2]["humidity"] is None
    assert got[2]["weather_id"] is None and got[2]["weather_main"] is None
    assert got[3]["temp_max"] is None and got[3]["wind_speed"] is None
    assert got[4]["weather_id"] == 800 and got[4]["weather_main"] == "Clear"
    assert got[1]["visibility"] == 9000 and got[1]["wind_gust"] == 8.25


@pytest.mark.parametrize("bad", [60.0, 60.5, True, 3000000000, "abc"])
def test_inexact_int_fails_the_flatten(spark, bad):
    rows = ResponseRows().add(1, payload(main_update={"humidity": bad}))
    with pytest.raises(Exception, match="main.humidity"):
        fact_rows(rows.frame(spark)).collect()


def test_staging_freezes_place_and_batch_wins(spark):
    first = ResponseRows().add(1, payload(drop=["sys"]))
    staged = _staging(spark, first)
    assert staged.first()["country"] is None
    later = ResponseRows().add(1, payload(coord={"lat": 26.0, "lon": -80.5},
                                          main_update={"temp": 99.0}),
                               retrieved_at=dt.datetime(2024, 1, 1), city_name="Other")
    merged = upsert_staging(staged, staging_batch(later.frame(spark))).first()
    assert merged["country"] is None and merged["lat"] == 25.25
    assert merged["city_name"] == "City 1"
    assert '"temp": 99.0' in merged["weather_json"]
    assert merged["retrieved_at"] == dt.datetime(2024, 1, 1)


def test_null_envelope_fails_staging_but_only_rejects_in_history(spark):
    rows = ResponseRows().add(1, payload(sys=None)).add(2, payload())
    with pytest.raises(Exception, match="sys or coord"):
        _staging(spark, rows).collect()
    history, rejects = split_history(rows.frame(spark))
    assert [r["city_id"] for r in history.collect()] == [2]
    assert [(r["city_id"], r["reason"]) for r in rejects.collect()] == [(1, "bad_envelope")]


def test_history_reasons_and_duplicate_keys(spark):
    at = dt.datetime(2024, 3, 1, 0, 5)
    rows = (ResponseRows()
            .add(1, payload(), retrieved_at=at)
            .add(1, payload(main_update={"temp": 71.0}), retrieved_at=at)   # same key, later seq
            .add(1, payload(), retrieved_at=at + dt.timedelta(hours=1))     # same payload again
            .add(2, None, status=None, error="timeout")
            .add(3, '{"cod": 404}', status=404)
            .add(4, '{"main": {"temp": 1', status=200)
            .add(5, "", status=200))
    rows.add(1, payload(), retrieved_at=at, seq=1)  # a replayed landing of seq 1
    history, rejects = split_history(rows.frame(spark))
    assert history.count() == 2
    reasons = {r["ingest_seq"]: r["reason"] for r in rejects.collect()}
    assert reasons == {2: "duplicate_key", 4: "transport_error", 5: "http_status",
                       6: "undecodable", 7: "undecodable"}
    assert history.count() + rejects.count() == 7


def test_range_bounds_and_nulls(spark):
    def fact(i, temp, hum):
        return (i, 1709164800, temp, None, None, None, None, hum, None, None, None, None,
                None, None, None, None)
    facts = spark.createDataFrame(
        [fact(1, -80.0, 0), fact(2, 150.0, 100), fact(3, None, None),
         fact(4, -80.01, 50), fact(5, 150.01, -1), fact(6, 20.0, 101)], schemas.FACT)
    cities = spark.createDataFrame([(i, "c", "", "US", 0.0, 0.0) for i in range(1, 7)],
                                   schemas.CITY_DIM)
    times = calendar_rows(spark.createDataFrame([(1709164800,)], "datetime_id bigint"))
    report = {r["check_name"]: r for r in fact_report(facts, cities, times).collect()}
    assert report["Temperature out of range"]["value"] == 2
    assert report["Humidity out of range"]["value"] == 2
    assert report["Duplicate records"]["passed"] and report["Orphan records"]["passed"]
    assert report["Temperature out of range"]["first_failure"]


def test_duplicates_fail_first_and_orphans_count_once(spark):
    def fact(city, t, temp=50.0):
        return (city, t, temp) + (None,) * 13
    facts = spark.createDataFrame(
        [fact(1, 100), fact(1, 100), fact(1, 100, 200.0), fact(9, 999)], schemas.FACT)
    cities = spark.createDataFrame([(1, "c", "", "US", 0.0, 0.0)], schemas.CITY_DIM)
    times = calendar_rows(spark.createDataFrame([(100,)], "datetime_id bigint"))
    report = fact_report(facts, cities, times)
    values = {r["check_name"]: r["value"] for r in report.collect()}
    assert values == {"Duplicate records": 2, "Temperature out of range": 1,
                      "Humidity out of range": 0, "Orphan records": 1}
    with pytest.raises(QualityCheckFailed) as failed:
        enforce(report)
    assert failed.value.check == "Duplicate records" and failed.value.value == 2


def test_stage_report_key_presence(spark):
    staged = _staging(spark, ResponseRows()
                      .add(1, payload(main=None))
                      .add(2, payload(drop=["main", "wind"]))
                      .add(3, payload(weather=[])))
    report = stage_report(staged).first()
    assert report["missing_key_rows"] == 1 and report["failed_check"] == "bad_records"
    empty = stage_report(spark.createDataFrame([], schemas.STAGING)).first()
    assert empty["failed_check"] == "empty" and empty["latest_retrieved_at"] is None


def test_daylight_saving_repeat_in_local_time(spark):
    ids = spark.createDataFrame([(1730615400,), (1730619000,)], "datetime_id bigint")
    rows = calendar_rows(ids, "America/Chicago").orderBy("datetime_id").collect()
    assert [r["observed_at"] for r in rows] == [dt.datetime(2024, 11, 3, 1, 30)] * 2
    assert [r["hour"] for r in rows] == [1, 1]
    utc = calendar_rows(ids).orderBy("datetime_id").collect()
    assert utc[0]["observed_at"] == dt.datetime(2024, 11, 3, 6, 30)


def test_catalog_first_record_wins_and_state_rules(spark):
    records = [city_record(1, "Alpha", state="AA"), city_record(2, "Beta"),
               city_record(3, "Gamma", state=None), city_record(1, "Other", state="ZZ"),
               '{"id": 4.0, "name": "Delta", "country": "US", "coord": {"lon": 1.5, "lat": 2.5}}']
    dim = {r["city_id"]: r for r in city_dimension(city_list(spark, records)).collect()}
    assert dim[1]["city_name"] == "Alpha" and dim[1]["state"] == "AA"
    assert dim[2]["state"] == "" and dim[3]["state"] is None
    assert dim[4]["latitude"] == 2.5 and len(dim) == 4


def test_catalog_without_coord_fails_and_null_name_fails_the_dimension(spark):
    bad = city_list(spark, ['{"id": 1, "name": "A", "country": "US"}'])
    with pytest.raises(Exception, match="missing coord"):
        staged_cities(bad).collect()
    nameless = city_list(spark, [city_record(1, None)])
    assert staged_cities(nameless).first()["city_name"] is None
    with pytest.raises(Exception, match="city_name is NULL"):
        city_dimension(nameless).collect()


def test_cast_errors_are_reported_not_raised(spark):
    rows = (ResponseRows()
            .add(1, payload(main_update={"humidity": 60.5, "pressure": "1012"}))
            .add(2, payload(dt="abc", weather=[{"id": True, "main": 5}]))
            .add(3, payload())
            .add(4, payload(main_update={"humidity": "60.5", "pressure": "true"}, visibility={"m": "1"}))
            .add(5, payload(visibility=[1, "a"], clouds={"all": '[1]'}, weather=[{"id": 'say "a"\n'}])))
    got = sorted((r["city_id"], r["path"], r["raw_value"])
                 for r in cast_failures(kept_documents(rows.frame(spark))).collect())
    assert got == [(1, "main.humidity", "60.5"), (2, "dt", '"abc"'),
                   (2, "weather[0].id", "true"),
                   (4, "main.humidity", '"60.5"'), (4, "main.pressure", '"true"'), (4, "visibility", '{"m":"1"}'),
                   (5, "clouds.all", '"[1]"'), (5, "visibility", '[1,"a"]'), (5, "weather[0].id", '"say \\"a\\"\\n"')]


def test_catalog_file_keeps_order_and_text(spark, tmp_path):
    import json
    from stratus.sources.catalog import read_catalog_file
    first = [city_record(1, "Alpha", state="AA"), city_record(2, "Bêta")]
    second = [city_record(1, "Other"), {"id": 3.0, "name": "Gamma", "state": None,
                                        "country": "US", "coord": {"lon": 1, "lat": 2}}]
    (tmp_path / "a.json").write_text(json.dumps(first, ensure_ascii=False))
    (tmp_path / "b.json").write_text(json.dumps(second))
    rows = read_catalog_file(spark, str(tmp_path)).orderBy("pos").collect()
    assert [r["pos"] for r in rows] == [0, 1, 2, 3]
    dim = {r["city_id"]: r for r in city_dimension(read_catalog_file(spark, str(tmp_path)))
           .collect()}
    assert dim[1]["city_name"] == "Alpha" and dim[2]["city_name"] == "Bêta"
    assert dim[2]["state"] == "" and dim[3]["state"] is None


def test_catalog_lines_are_read_by_several_tasks_in_order(spark, tmp_path):
    import json
    from stratus.sources.catalog import read_catalog_file, write_catalog_file
    records = [json.dumps(city_record(i, f"Made-up City {i}, [x]"), indent=1 if i == 7 else None) for i in range(3_000)]
    listed = city_list(spark, records).repartition(5)
    write_catalog_file(listed, str(tmp_path / "cities"))
    text = "".join(p.read_text() for p in sorted((tmp_path / "cities").glob("part-*")))
    assert json.loads(text) == [json.loads(r) for r in records]
    (tmp_path / "cities.json").write_text(text)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "50000")
    try:
        for path in ("cities", "cities.json"):
            assert spark.read.text(str(tmp_path / path)).rdd.getNumPartitions() > 3
            rows = read_catalog_file(spark, str(tmp_path / path)).orderBy("pos").collect()
            assert [r["pos"] for r in rows] == list(range(3_000))
            assert [json.loads(r["record"]) for r in rows] == [json.loads(r) for r in records]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_column_default_only_fills_an_omitted_column(spark):
    from stratus.operators.constraints import with_default
    df = spark.createDataFrame([(1, None)], "id int, load_time timestamp_ntz")
    assert with_default(df, "load_time", F.lit(0)).first()["load_time"] is None
    filled = with_default(df.drop("load_time"), "load_time", F.lit("x"))
    assert filled.first()["load_time"] == "x"


def test_cast_error_report_ignores_refused_bodies(spark, tmp_path):
    from stratus.plans.responses import payload_cast_errors
    rows = (ResponseRows()
            .add(1, payload(main_update={"humidity": 60.5}))
            .add(2, '{"main": {"humidity": 70.5}, "dt": 1', status=200)   # cut off
            .add(3, payload(main_update={"humidity": 80.5}), status=500))
    rows.frame(spark).write.parquet(str(tmp_path / "responses.parquet"))
    got = [(r["city_id"], r["path"]) for r in payload_cast_errors(spark, str(tmp_path)).collect()]
    assert got == [(1, "main.humidity")]


def test_copies_are_dropped_by_the_shuffle_that_lays_out_the_days(spark):
    rows = spark.createDataFrame([(k % 10, k % 10 // 5, "text") for k in range(40)], "k LONG, day LONG, text STRING")
    distinct = distinct_by_day(rows, "day", "k", 2)
    assert distinct._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    assert sorted(distinct.collect()) == [(k, k // 5, "text") for k in range(10)]


def test_a_large_batch_is_laid_out_in_more_partitions(spark):
    rows = spark.createDataFrame([(k % 10, k % 10 // 5, "text") for k in range(40)], "k LONG, day LONG, text STRING")
    distinct = distinct_by_day(rows, "day", "k", 2, 900 * PARTITION_BYTES)
    assert distinct.rdd.getNumPartitions() == 900
    assert sorted(distinct.collect()) == [(k, k // 5, "text") for k in range(10)]


def test_the_object_test_skips_members(spark):
    rows = spark.createDataFrame([('{"a": {"b": [1]}}',), ("[{}]",), ("{} x",)], "body STRING")
    tested = rows.select(is_json_object(F.col("body")).alias("is_object"))
    assert "MapType" not in tested._jdf.queryExecution().optimizedPlan().toString()
    assert [r["is_object"] for r in tested.collect()] == [True, False, False]
