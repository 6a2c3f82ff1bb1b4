"""Small input tables built in tests.  All values are invented for the tests."""

from __future__ import annotations

import copy
import datetime as dt
import json

from stratus import schemas

# A complete weather document (invented values).
BASE_PAYLOAD = {
    "dt": 1709164800, "coord": {"lat": 25.25, "lon": -80.5}, "sys": {"country": "US"},
    "main": {"temp": 70.5, "feels_like": 69.0, "temp_min": 67.5, "temp_max": 73.5,
             "pressure": 1012, "humidity": 60},
    "visibility": 9000, "wind": {"speed": 5.5, "deg": 120, "gust": 8.25},
    "clouds": {"all": 20},
    "weather": [{"id": 801, "main": "Clouds", "description": "thin cloud"}],
}


def payload(**changes) -> dict:
    """The base payload with top-level keys replaced (``None`` values stay JSON null);
    pass ``drop=[...]`` to remove keys and ``main={...}`` to merge into ``main``."""
    doc = copy.deepcopy(BASE_PAYLOAD)
    for key in changes.pop("drop", []):
        doc.pop(key, None)
    main = changes.pop("main_update", None)
    if main:
        doc["main"].update(main)
    doc.update(changes)
    return doc


def body(doc) -> str:
    return doc if isinstance(doc, str) else json.dumps(doc)


class ResponseRows:
    """Builds landed response rows with increasing ingest_seq."""

    def __init__(self):
        self.rows = []
        self.seq = 0

    def add(self, city_id, doc=None, status=200, retrieved_at=None, landed_at=None,
            city_name=None, state="ST", error=None, seq=None):
        if seq is None:
            self.seq += 1
            seq = self.seq
        retrieved_at = retrieved_at or dt.datetime(2024, 2, 29, 0, 1) + dt.timedelta(seconds=seq)
        landed_at = landed_at or retrieved_at + dt.timedelta(seconds=30)
        text = None if doc is None else body(doc)
        self.rows.append((seq, city_id, city_name or f"City {city_id}", state, status, text,
                          error, retrieved_at, landed_at))
        return self

    def frame(self, spark):
        return spark.createDataFrame(self.rows, schemas.RESPONSES)


def city_record(city_id, name, state="absent", country="US", lon=-80.5, lat=25.25, **extra):
    rec = {"id": city_id, "name": name, "country": country, "coord": {"lon": lon, "lat": lat}}
    if state != "absent":
        rec["state"] = state
    rec.update(extra)
    return rec


def city_list(spark, records):
    rows = [(i, r if isinstance(r, str) else json.dumps(r)) for i, r in enumerate(records)]
    return spark.createDataFrame(rows, schemas.CITY_LIST)
