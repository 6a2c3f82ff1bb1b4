"""The keyed fetch with an injected transport (no network), and landing."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from stratus import schemas
from stratus.plans.staging import split_history, staging_batch
from stratus.sources.fetch import fetch, land, request_url

# Invented responses keyed by the requested city id.
FAKE = {1: (200, '{"dt": 1, "main": {"temp": 1.5}, "wind": {}, "weather": []}', None),
        2: (404, '{"cod": "404"}', None)}


def make_transport():
    """A transport answering from FAKE; built in a function so it ships to executors by value."""
    answers = dict(FAKE)

    def transport(url: str):
        city = int(url.split("id=")[1].split("&")[0])
        if city == 3:
            raise TimeoutError("no answer")
        assert url.endswith("&appid=test-key")
        return answers[city]
    return transport


def _keys(spark):
    return spark.createDataFrame([(1, "One", "AA"), (2, "Two", None), (3, "Three", "CC")],
                                 "city_id bigint, city_name string, state string")


def test_tolerant_fetch_records_transport_errors(spark):
    keys = _keys(spark)
    got = fetch(keys, request_url("https://example.invalid/w?id=%d", F.col("city_id")),
                make_transport(), on_error="record", partitions=2,
                secret_suffix="&appid=test-key")
    rows = {r["city_id"]: r for r in got.collect()}
    assert rows[1]["status"] == 200 and rows[2]["status"] == 404
    assert rows[3]["status"] is None and "no answer" in rows[3]["error"]
    assert all(r["retrieved_at"] is not None for r in rows.values())
    assert "appid" not in " ".join(got.columns)


def test_strict_fetch_fails_on_transport_error(spark):
    got = fetch(_keys(spark), request_url("https://example.invalid/w?id=%d", F.col("city_id")),
                make_transport(), on_error="fail", secret_suffix="&appid=test-key")
    with pytest.raises(Exception, match="no answer"):
        got.collect()


def test_landed_rows_feed_staging_and_history(spark):
    path = tempfile.mkdtemp(prefix="stratus-land-") + "/landed"
    got = fetch(_keys(spark), request_url("https://example.invalid/w?id=%d", F.col("city_id")),
                make_transport(), on_error="record", secret_suffix="&appid=test-key")
    assert land(got, path, first_seq=100) == 3
    landed = spark.read.schema(schemas.RESPONSES).parquet(path)
    assert sorted(r["ingest_seq"] >= 100 for r in landed.collect()) == [True] * 3
    assert staging_batch(landed).count() == 1
    history, rejects = split_history(landed)
    assert history.count() == 1
    assert sorted(r["reason"] for r in rejects.collect()) == ["http_status", "transport_error"]


def _flaky():
    """A made-up service: city c fails c times, and notes how many requests were open at once."""
    import time
    asked, state = {}, {"open": 0, "most": 0}

    def transport(url: str):
        city = int(url.split("id=")[1])
        asked[city] = asked.get(city, 0) + 1
        state["open"] += 1
        state["most"] = max(state["most"], state["open"])
        time.sleep(0.01)
        state["open"] -= 1
        if city == 9:
            return 503, "", None
        if asked[city] <= city:
            return (200, '{"cut":', None) if asked[city] % 2 else (None, None, "no answer")
        return 200, '{"most": %d}' % state["most"], None
    return transport


def test_failed_requests_are_repeated_and_open_ones_are_bounded(spark):
    import datetime as dt
    import json
    from stratus.sources.fetch import Retries
    keys = spark.createDataFrame([(i, "made up", None) for i in [0] * 30 + [1, 2, 3, 9]], "city_id bigint, city_name string, state string")
    start = dt.datetime(2024, 1, 1)
    got = fetch(keys, request_url("https://example.invalid/w?id=%d", F.col("city_id")), _flaky(), on_error="record",
                partitions=1, open_requests=4, at=start, retries=Retries(times=2, pause_seconds=60, growth=2)).collect()
    rows = {r["city_id"]: r for r in got}
    assert [(rows[c]["attempts"], rows[c]["status"]) for c in (0, 1, 2, 3, 9)] == [(1, 200), (2, 200), (3, 200), (3, 200), (1, 503)]
    assert [(rows[c]["retrieved_at"] - start).total_seconds() for c in (0, 1, 2, 3)] == [0, 60, 180, 180]
    assert rows[3]["body"] == '{"cut":'
    assert json.loads(rows[2]["body"])["most"] == 4


def test_real_pauses_are_waited_for(spark):
    import time
    from stratus.sources.fetch import Retries
    keys = spark.createDataFrame([(1, "made up", None)], "city_id bigint, city_name string, state string")
    began = time.monotonic()
    row = fetch(keys, request_url("https://example.invalid/w?id=%d", F.col("city_id")), _flaky(), on_error="fail",
                partitions=1, retries=Retries(times=1, pause_seconds=2)).first()
    assert row["attempts"] == 2 and row["status"] == 200 and time.monotonic() - began >= 2
