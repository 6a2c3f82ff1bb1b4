"""Poll every watched city, land the replies and run the daily load on them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus import schemas
from stratus.functions.json import is_json_object, observed_text
from stratus.jobs.daily import AUDIT_STORED, FACTS_STORED, DailyLoadResult, run_daily_load
from stratus.plans.staging import stored_history
from stratus.sources.fetch import LANDED, Retries, Transport, poll
from stratus.sources.store import TableStore


def polled_replies(spark: SparkSession, landing_path: str) -> DataFrame:
    """The last reply of every polled city, with the requests it took and whether it is usable:
    status 200 and a JSON object."""
    replies = spark.read.schema(LANDED).parquet(landing_path)
    usable = F.coalesce((F.col("status") == 200) & is_json_object(F.col("body")), F.lit(False))
    return replies.select("city_id", "attempts", "status", "body", "retrieved_at", usable.alias("usable"))


def landed_replies(store: TableStore, landing_path: str) -> DataFrame:
    """All replies that polls have landed in a folder."""
    return store.spark.read.schema(schemas.RESPONSES).parquet(landing_path)


def poll_and_load(store: TableStore, watch_list: DataFrame, url_template: str, transport: Transport,
                  landing_path: str, secret_suffix: str = "", earlier: DataFrame | None = None,
                  at: dt.datetime | None = None, retries: Retries = Retries()) -> tuple[int, DailyLoadResult | None]:
    """Poll every watched city, land all replies, failed ones included, and load that day.

    See :func:`~stratus.sources.fetch.poll` for ``earlier``, ``at`` and ``retries``. Returns the number of
    replies and the outcome of the load, None when there was nothing to poll.
    """
    count, day = poll(watch_list, url_template, transport, landing_path, secret_suffix, earlier, at, retries)
    if day is None:
        return count, None
    replies = landed_replies(store, landing_path)
    return count, run_daily_load(store, replies, day, raise_on_failure=False)


def reply_outcomes(store: TableStore, replies: DataFrame) -> DataFrame:
    """Per reply, whether staging and history hold it, and whether the load of its landing
    date added the fact row of its observation."""
    staged = store.read_snapshot("staging", schemas.STAGING).select(
        "city_id", "retrieved_at", F.col("weather_json").alias("_staged"))
    history = stored_history(store).filter(F.col("ingest_seq").isNotNull()).select(
        "ingest_seq", F.lit(True).alias("_stored"))
    facts = store.read("facts", FACTS_STORED).select(
        "city_id", "datetime_id", F.col("landing_date").alias("_landed"), F.lit(True).alias("_added"))
    timed = replies.withColumn("datetime_id", observed_text(F.col("body")).try_cast("bigint"))
    timed = timed.withColumn("_landed", F.to_date("landed_at"))
    return (timed.join(staged, ["city_id", "retrieved_at"], "left").join(history, "ingest_seq", "left")
            .join(facts, ["city_id", "datetime_id", "_landed"], "left")
            .select("city_id", "ingest_seq", "status",
                    F.coalesce(F.col("_staged") == F.col("body"), F.lit(False)).alias("staged"),
                    F.coalesce("_stored", F.lit(False)).alias("in_history"),
                    F.coalesce("_added", F.lit(False)).alias("fact_added")))


def table_sizes(store: TableStore) -> DataFrame:
    """Number of rows of each of the seven tables of a warehouse."""
    tables = {
        "staging_cities": store.read("staged_cities", schemas.STAGED_CITIES),
        "dim_city": store.read("dim_city", schemas.CITY_DIM),
        "staging_weather": store.read_snapshot("staging", schemas.STAGING),
        "historical_weather": stored_history(store),
        "dim_datetime": store.read("time_dim", schemas.TIME_DIM),
        "fact_weather": store.read("facts", FACTS_STORED),
        "weather_load_audit": store.read("audit", AUDIT_STORED),
    }
    counts = [t.agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("rows"))
              for name, t in tables.items()]
    sizes = counts[0]
    for other in counts[1:]:
        sizes = sizes.unionByName(other)
    return sizes
