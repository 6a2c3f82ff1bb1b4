"""Keyed HTTP fetch on executors, and landing of the responses.

Keys are spread over tasks, and each task keeps several requests open at a time; the
product of both bounds the requests in flight.  Failed requests can be repeated after a
pause.  The request URL is built as a column from a template; a secret such as an API key
is added inside the task and never becomes a column.
Responses are landed to storage before anything reads them, because a
recomputed fetch would send its requests again and get different data.

``on_error="fail"`` aborts the job on a transport error (the strict staging
fetch); ``on_error="record"`` keeps the key with the error text and no status
(the tolerant history fetch, whose rows the history append then refuses).
"""

from __future__ import annotations

import datetime as dt
import json
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from stratus import schemas
from stratus.functions.time import ntz_literal

# (status, body, error) for one URL; status is None when the request failed in transport.
Transport = Callable[[str], tuple[int | None, str | None, str | None]]

FETCHED = ("city_id BIGINT, city_name STRING, state STRING, status INT, body STRING, "
           "error STRING, retrieved_at TIMESTAMP_NTZ, attempts INT")


@dataclass(frozen=True)
class Retries:
    """How often a failed request is repeated, and after which pauses.

    Only a missing answer and a reply of status 200 without a JSON object are repeated; any
    other status is final. Each pause is ``growth`` times the one before it.
    """

    times: int = 0
    pause_seconds: float = 300.0
    growth: float = 1.0

    def pauses(self) -> list[float]:
        return [self.pause_seconds * self.growth ** i for i in range(self.times)]


def is_answer(status: int | None, body: str | None) -> bool:
    """Whether a reply is final: a status other than 200, or a body that is a JSON object."""
    if status != 200:
        return status is not None
    try:
        return isinstance(json.loads(body or "", parse_constant=_refuse, strict=False), dict)
    except (ValueError, RecursionError):
        return False


def _refuse(constant: str) -> None:
    raise ValueError(f"{constant} is no JSON value")


# Landed replies also tell how many requests they took.
LANDED = schemas.RESPONSES + ", attempts INT"


def http_get(timeout: float | None = 10.0) -> Transport:
    """A transport doing a plain GET; HTTP error statuses are returned, not raised."""
    def get(url: str) -> tuple[int | None, str | None, str | None]:
        try:
            with urllib.request.urlopen(url, timeout=timeout) as resp:
                return resp.status, resp.read().decode("utf-8", "replace"), None
        except urllib.error.HTTPError as exc:
            return exc.code, exc.read().decode("utf-8", "replace"), None
    return get


def request_url(template: str, key: Column) -> Column:
    """The request URL for each key, e.g. ``template="https://host/weather?id=%d"``."""
    return F.format_string(template, key)


def fetch(keys: DataFrame, url: Column, transport: Transport, on_error: str = "fail",
          partitions: int = 8, secret_suffix: str = "", at: dt.datetime | None = None,
          open_requests: int = 8, retries: Retries = Retries()) -> DataFrame:
    """Fetch one response per key row (``city_id``, ``city_name``, ``state``).

    At most ``partitions * open_requests`` requests are open at once. Requests that failed
    are repeated together after each pause, so a task waits a few times, not once per key;
    the last reply is returned with the number of ``attempts``. ``secret_suffix`` (for
    example ``"&appid=..."``) is appended to each URL inside the task. ``retrieved_at`` is the
    executor's UTC clock when the response arrived. With ``at`` the clock is simulated: it
    starts there and the pauses only move it on.
    """
    if on_error not in ("fail", "record"):
        raise ValueError("on_error must be 'fail' or 'record'")
    requests = keys.select("city_id", "city_name", "state", url.alias("request_url"))

    def request(url: str, now: dt.datetime | None, last: bool) -> tuple:
        try:
            status, body, error = transport(url + secret_suffix)
        except Exception as exc:
            if on_error == "fail" and last:
                raise
            status, body, error = None, None, f"{type(exc).__name__}: {exc}"
        return status, body, error, now or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        with ThreadPoolExecutor(open_requests) as threads:
            for batch in batches:
                urls = batch["request_url"].tolist()
                replies: list[tuple] = [()] * len(urls)
                waiting, now = list(range(len(urls))), at
                for attempt, pause in enumerate([0.0, *retries.pauses()], 1):
                    if not waiting:
                        break
                    if at is None:
                        time.sleep(pause)
                    else:
                        now = now + dt.timedelta(seconds=pause)
                    last = attempt > retries.times
                    for i, reply in zip(waiting, threads.map(lambda i: request(urls[i], now, last), waiting)):
                        replies[i] = (*reply, attempt)
                    waiting = [i for i in waiting if not is_answer(*replies[i][:2])]
                found = pd.DataFrame(replies, columns=["status", "body", "error", "retrieved_at", "attempts"])
                found["status"] = found["status"].astype("Int32")
                yield pd.concat([batch[["city_id", "city_name", "state"]], found], axis=1)

    return requests.repartition(partitions).mapInPandas(run, FETCHED)


def land(fetched: DataFrame, landing_path: str, first_seq: int, at: dt.datetime | None = None) -> int:
    """Append fetched responses to a landing folder with ``ingest_seq`` and ``landed_at``.

    Sequence numbers start at ``first_seq`` (one above the largest already landed;
    a single lander is assumed) and increase with the task and row that fetched
    them; they are unique but may have gaps.  ``landed_at`` is the UTC clock at
    landing, or ``at`` when given.  The count comes from the write itself: counting again would fetch
    again.
    """
    now = at or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    landed = fetched.select(
        (F.lit(first_seq) + F.monotonically_increasing_id()).alias("ingest_seq"), "*",
        ntz_literal(now).alias("landed_at"))
    columns = [c.split()[0] for c in schemas.RESPONSES.split(", ")] + ["attempts"]
    written = Observation("landed")
    landed.select(*columns).observe(written, F.count(F.lit(1)).alias("rows")) \
        .write.mode("append").parquet(landing_path)
    return int(written.get.get("rows", 0))


def poll(watch_list: DataFrame, url_template: str, transport: Transport, landing_path: str,
         secret_suffix: str = "", earlier: DataFrame | None = None,
         at: dt.datetime | None = None, retries: Retries = Retries()) -> tuple[int, dt.date | None]:
    """Fetch every watched city and land its last reply after the responses already landed.

    Failed requests are landed with their error, all replies with the number of attempts.  ``earlier`` holds responses landed
    elsewhere, whose sequence numbers are continued, and ``at`` replaces the clock.
    Returns how many responses landed and on which UTC date; an empty watch list lands
    nothing and has no date.
    """
    spark = watch_list.sparkSession
    spark.createDataFrame([], LANDED).write.mode("ignore").parquet(landing_path)
    landed = spark.read.schema(schemas.RESPONSES).parquet(landing_path)
    numbered = landed if earlier is None else landed.unionByName(earlier)
    first_seq = (numbered.agg(F.max("ingest_seq")).first()[0] or 0) + 1
    fetched = fetch(watch_list, request_url(url_template, F.col("city_id")), transport,
                    on_error="record", secret_suffix=secret_suffix, at=at, retries=retries)
    count = land(fetched, landing_path, first_seq, at)
    new = spark.read.schema(schemas.RESPONSES).parquet(landing_path).where(
        F.col("ingest_seq") >= first_seq)
    return count, new.agg(F.max(F.to_date("landed_at"))).first()[0]
