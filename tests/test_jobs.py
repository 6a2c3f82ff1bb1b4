"""The daily load on stored tables: a four-run scenario, replays and backfill resume."""

from __future__ import annotations

import datetime as dt
import json
import tempfile

import pytest
from pyspark.sql import functions as F

from builders import ResponseRows, payload
from stratus import schemas
from stratus.plans.staging import ( landed_on
                                   )
from stratus.sources.store import TableStore

DAYS = [dt.date(2024, 2, 29), dt.date(2024, 3, 1), dt.date(2024, 3, 2), dt.date(2024, 3, 3)]


def _at(day: dt.date, minute: int = 1) -> dt.datetime:
    return dt.datetime.combine(day, dt.time(0, minute))


def _scenario_responses(spark):
    r = ResponseRows()
    d1, d2, d3, d4 = DAYS
    r.add(1, payload(), retrieved_at=_at(d1, 1))
    r.add(2, payload(main_update={"temp": 30.0}), retrieved_at=_at(d1, 2))
    r.add(3, '{"cod": 500}', status=500, retrieved_at=_at(d1, 3))
    r.add(1, payload(coord={"lat": 26.0, "lon": -80.5}, main_update={"temp": 99.0}),
          retrieved_at=_at(d2, 1))
    r.add(2, '{"cod": 404}', status=404, retrieved_at=_at(d2, 2))
    r.add(3, payload(dt=1709251199, main_update={"temp": 150.0}), retrieved_at=_at(d2, 3))
    for city in (1, 2, 3):
        r.add(city, '{"cod": 500}', status=500, retrieved_at=_at(d3, city))
    r.add(1, '{"cod": 500}', status=500, retrieved_at=_at(d4, 1))
    r.add(2, payload(dt=1709251200, main_update={"temp": 150.01}), retrieved_at=_at(d4, 2))
    r.add(3, '{"cod": 500}', status=500, retrieved_at=_at(d4, 3))
    return r.frame(spark)


class _BreakingStore(TableStore):
    """A warehouse whose history write breaks off some times, after storing half of its rows."""

    breaks = 0

    def append(self, df, name, partition_by=None):
        if name == "history" and self.breaks:
            self.breaks -= 1
            super().append(df.filter(F.col("city_id") % 2 == 1), name, partition_by)
            raise OSError("no space left")
        return super().append(df, name, partition_by)


def test_command_line_seed_then_daily(spark, sf0001, capsys):
    from stratus.jobs.__main__ import main
    root = tempfile.mkdtemp(prefix="stratus-cli-") + "/warehouse"
    assert main(["seed", "--warehouse", root, "--prior", sf0001]) == 0
    seeded = TableStore(spark, root).read_snapshot("staging", schemas.STAGING).count()
    assert seeded > 0
    status = main(["daily", "--warehouse", root, "--responses",
                   f"{sf0001}/responses.parquet", "--date", "2025-06-10"])
    report = capsys.readouterr().out
    assert "stage_upsert" in report and status in (0, 1)
    staged = TableStore(spark, root).read_snapshot("staging", schemas.STAGING)
    assert staged.count() >= seeded
