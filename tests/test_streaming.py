"""Incremental loads: landing files arrive over time, the stream restarts, batches replay."""

from __future__ import annotations

import tempfile

from builders import ResponseRows, payload
from pyspark.sql import functions as F

from stratus import schemas
from stratus.operators.layout import dealt, spread
from stratus.plans.staging import STAGING_COLUMNS, stored_history
from stratus.sources.store import TableStore
from stratus.streaming.incremental import (IncrementalLoad, landed_stream,
                                           run_incremental_load, stream_staging_batch)


def _landings(spark):
    """Three landing files of one small feed (invented rows)."""
    rows = ResponseRows()
    rows.add(1, payload(main_update={"temp": 10.0}))
    rows.add(2, payload(drop=["sys"]))
    rows.add(1, payload(main_update={"temp": 11.0}))
    first = rows.frame(spark)
    rows.rows.clear()
    rows.add(3, payload(dt=1709168400))
    rows.add(1, '{"main": {"temp": 1', status=200)
    rows.add(2, payload(main_update={"temp": 12.0}, dt=1709168400))
    second = rows.frame(spark)
    rows.rows.clear()
    rows.add(1, payload(main_update={"temp": 13.0}, dt=1709172000))
    rows.add(4, None, status=None, error="timeout")
    third = rows.frame(spark)
    return [first, second, third]


def _staged(spark):
    return spark.createDataFrame(
        [(2, "Prior", None, None, None, None, '{"dt": 1}', None)], schemas.STAGING)


def _rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_restart_reads_only_new_files_and_matches_one_pass(spark):
    landing = tempfile.mkdtemp(prefix="stratus-landing-")
    work = tempfile.mkdtemp(prefix="stratus-inc-")
    files = _landings(spark)
    load = IncrementalLoad(TableStore(spark, work))
    load.seed(_staged(spark))
    for i, frame in enumerate(files):
        frame.coalesce(1).write.parquet(f"{landing}/part={i}")
        stream = landed_stream(spark, landing)
        result = run_incremental_load(spark, stream, load, f"{work}/_checkpoint")
    history_rows = load.store.read("history", schemas.HISTORY).count()

    once_dir = tempfile.mkdtemp(prefix="stratus-once-")
    once = IncrementalLoad(TableStore(spark, once_dir))
    once.seed(_staged(spark))
    once.process(files[0].unionByName(files[1]).unionByName(files[2]), 0)
    assert _rows(result, STAGING_COLUMNS) == _rows(once.staging(), STAGING_COLUMNS)
    assert history_rows == once.store.read("history", schemas.HISTORY).count() == 6
    staged = {r["city_id"]: r for r in result.collect()}
    assert staged[2]["city_name"] == "Prior" and '"temp": 12.0' in staged[2]["weather_json"]
    assert '"temp": 13.0' in staged[1]["weather_json"]


def test_replayed_batch_changes_nothing(spark):
    files = _landings(spark)
    load = IncrementalLoad(TableStore(spark, tempfile.mkdtemp(prefix="stratus-replay-")))
    load.seed(_staged(spark))
    load.process(files[0], 0)
    load.process(files[1], 1)
    before = (_rows(load.staging(), STAGING_COLUMNS),
              load.store.read("history", schemas.HISTORY).count())
    load.process(files[1], 1)
    after = (_rows(load.staging(), STAGING_COLUMNS),
             load.store.read("history", schemas.HISTORY).count())
    assert before == after


def test_file_and_table_folder_load_alike(spark, tmp_path):
    """A table in one file, in a folder of part files, and in folders inside that one."""
    from stratus.streaming.incremental import incremental_load, staging_history_divergence, streaming_fact_load
    files = _landings(spark)
    every = files[0].unionByName(files[1]).unionByName(files[2])
    found = {}
    for kind in ("file", "folder", "nested"):
        root = tmp_path / kind
        table = root / "responses.parquet"
        if kind == "file":
            every.coalesce(1).write.parquet(str(root / "once"))
            next((root / "once").glob("part-*.parquet")).rename(table)
        elif kind == "folder":
            every.repartition(3).write.parquet(str(table))
        else:
            for i, frame in enumerate(files):
                frame.coalesce(1).write.parquet(str(table / f"day={i}"))
        _staged(spark).write.parquet(str(root / "staged_weather.parquet"))
        spark.createDataFrame([], schemas.FACT).write.parquet(str(root / "weather_facts.parquet"))
        spark.createDataFrame([], schemas.TIME_DIM).write.parquet(str(root / "time_dim.parquet"))
        found[kind] = [sorted(map(repr, query(spark, str(root)).collect()))
                       for query in (incremental_load, staging_history_divergence, streaming_fact_load)]
    assert found["file"] == found["folder"] == found["nested"]
    assert [len(rows) for rows in found["file"]] == [3, 3, 5]


def test_documents_stay_in_place_while_the_newest_are_picked(spark):
    first, second, third = _landings(spark)
    batch = dealt(first.unionByName(second).unionByName(third).unionByName(third), "ingest_seq").persist()
    batch.count()
    summary = stream_staging_batch(batch)
    plan = summary._jdf.queryExecution().executedPlan().toString()
    documents = plan.split("ShuffledHashJoin")[1].split("InMemoryTableScan")[0]
    assert "Exchange" not in documents and "Sort" not in documents
    kept = batch.filter((F.col("status") == 200) & F.col("body").endswith("}"))
    newest = {r["city_id"]: r["ingest_seq"] for r in kept.orderBy("ingest_seq").collect()}
    assert {r["city_id"]: r["last_seq"] for r in summary.collect()} == newest
    assert summary.count() == 3
    batch.unpersist()


def test_history_computes_columns_before_rows_move(spark, tmp_path):
    load = IncrementalLoad(TableStore(spark, str(tmp_path)))
    load.seed(_staged(spark))
    load.process(_landings(spark)[0], 0)
    digest = F.sha2("weather_json", 256).alias("weather_json")
    narrow = stored_history(load.store, ["city_id", digest])
    assert "sha2" in narrow._jdf.queryExecution().optimizedPlan().toString().split("Join")[1]
    whole = stored_history(load.store).select("ingest_seq", "city_id", digest)
    assert sorted(map(tuple, narrow.collect())) == sorted(map(tuple, whole.collect())) != []


def test_partitions_grow_with_the_scan(spark):
    narrow = spark.range(100).repartition(3)
    assert spread(narrow, "id", 4).rdd.getNumPartitions() == 12
    assert spread(narrow, "id", 3).rdd.getNumPartitions() == 3
