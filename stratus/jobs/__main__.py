"""Command line for the load jobs against a persistent warehouse folder.

    python -m stratus.jobs seed     --warehouse W --prior DIR | --catalog FILE
    python -m stratus.jobs poll     --warehouse W --watch-list PATH --landing FOLDER --url URL
    python -m stratus.jobs daily    --warehouse W --responses PATH --date 2025-06-10
    python -m stratus.jobs backfill --warehouse W --responses PATH
    python -m stratus.jobs stream   --warehouse W --landing FOLDER [--glob '*.parquet']

``seed`` starts a warehouse from an earlier deployment's tables (``city_list``,
``staged_weather``, ``weather_facts``, ``time_dim``, ``audit_log`` in DIR), or from a
JSON file of cities.  ``poll`` fetches every watched city, lands the responses and loads
that day; run it once a day.  URL holds ``%d`` for the city id; what the environment
variable ``STRATUS_URL_SUFFIX`` holds, such as an access key, is appended to each request
but never stored.  ``daily`` and ``poll`` exit with status 1 when a step fails, after that
step's writes.
"""

from __future__ import annotations

import argparse
import datetime as dt
import os
import sys

from pyspark.sql import SparkSession

from stratus import schemas
from stratus.jobs.daily import (DailyLoadResult, PriorState, backfill, run_daily_load,
                                seed_warehouse)
from stratus.jobs.polling import poll_and_load
from stratus.session import build_session
from stratus.sources.fetch import Retries, Transport, http_get
from stratus.sources.store import TableStore
from stratus.streaming.incremental import IncrementalLoad, landed_stream, run_incremental_load


def _show(spark: SparkSession, result: DailyLoadResult) -> int:
    """Print the steps of a load; the exit status is 1 when one failed."""
    result.report(spark).show(truncate=False)
    return 1 if result.failed_step else 0


def main(argv: list[str] | None = None, transport: Transport | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m stratus.jobs")
    parser.add_argument("command", choices=["seed", "poll", "daily", "backfill", "stream"])
    parser.add_argument("--warehouse", required=True, help="folder holding the stored tables")
    parser.add_argument("--prior", help="folder with the tables of an earlier deployment")
    parser.add_argument("--catalog", help="JSON file with an array of cities to start from")
    parser.add_argument("--watch-list", help="cities to poll (Parquet)")
    parser.add_argument("--url", help="request URL with %%d for the city id")
    parser.add_argument("--responses", help="landed responses (Parquet files or folder)")
    parser.add_argument("--date", help="landing date to load (UTC), YYYY-MM-DD")
    parser.add_argument("--landing", help="landing folder to poll into or to stream from")
    parser.add_argument("--retries", type=int, default=3, help="how often a failed request or run is repeated")
    parser.add_argument("--pause", type=float, default=300, help="seconds before each repetition")
    args = parser.parse_args(argv)

    spark = build_session("stratus-" + args.command)
    store = TableStore(spark, args.warehouse)
    if args.command == "seed":
        prior = (PriorState.from_catalog_file(spark, args.catalog) if args.catalog
                 else PriorState.from_folder(spark, args.prior))
        seed_warehouse(store, prior)
        return 0
    if args.command == "stream":
        load = IncrementalLoad(store)
        load.seed(spark.createDataFrame([], schemas.STAGING))
        stream = landed_stream(spark, args.landing)
        run_incremental_load(spark, stream, load, f"{args.warehouse}/_stream_checkpoint")
        return 0
    if args.command == "poll":
        watched = spark.read.schema(schemas.WATCH_LIST).parquet(args.watch_list)
        count, result = poll_and_load(store, watched, args.url, transport or http_get(), args.landing,
                                      os.environ.get("STRATUS_URL_SUFFIX", ""),
                                      retries=Retries(args.retries, args.pause))
        print(f"{count} responses landed")
        return 0 if result is None else _show(spark, result)
    responses = spark.read.schema(schemas.RESPONSES).parquet(args.responses)
    if args.command == "daily":
        day = dt.date.fromisoformat(args.date)
        return _show(spark, run_daily_load(store, responses, day, raise_on_failure=False))
    runs = backfill(store, responses, args.retries, args.pause).orderBy("run_date")
    runs.show(runs.count(), truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
