"""Ingest: latest-state staging upsert, append-only history with a quarantine, audit rows.

Staging holds one row per city.  A batch updates a city's document and retrieval
time; the city's name, state, country and coordinates are frozen when the city is
first staged (NULLs included).  History keeps every accepted fetch, one row per
(city_id, retrieved_at); rejected rows go to a quarantine with their reason.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from stratus import schemas
from stratus.functions.json import cast_fails, exact, has_key, observed_text, strict_cast
from stratus.functions.time import hours_between, ntz_literal, utc_from_epoch
from stratus.operators.layout import distinct_by_day
from stratus.operators.merge import new_rows, upsert
from stratus.operators.select import first_per_key
from stratus.plans.responses import distinct_responses_sql, kept_responses_sql, with_document
from stratus.sources.store import TableStore
from stratus.session import new_work_dir
from stratus.sources.tables import read_responses, read_table

STAGING_COLUMNS = ["city_id", "city_name", "state", "country", "lat", "lon",
                   "weather_json", "retrieved_at"]
FROZEN = ["city_name", "state", "country", "lat", "lon"]
UPDATED = ["weather_json", "retrieved_at"]


def _bad_envelope(keys: Column, doc: Column) -> Column:
    """``sys`` or ``coord`` present but not an object (JSON null included)."""
    return ((has_key(keys, "sys") & doc["sys"].isNull())
            | (has_key(keys, "coord") & doc["coord"].isNull()))


def _coordinates(doc: Column) -> list[Column]:
    """``lat`` and ``lon`` of the document's ``coord``, NULL when absent."""
    return [strict_cast(doc["coord"]["lat"], "double", "coord.lat").alias("lat"),
            strict_cast(doc["coord"]["lon"], "double", "coord.lon").alias("lon")]


def landed_on(responses: DataFrame, day: dt.date | str) -> DataFrame:
    """Responses that reached storage on one UTC date.

    A half-open range on ``landed_at`` rather than a function of it, so the bounds
    reach the Parquet scan and skip row groups outside the day.
    """
    start = dt.date.fromisoformat(str(day))
    end = start + dt.timedelta(days=1)
    return responses.filter((F.col("landed_at") >= ntz_literal(start.isoformat()))
                            & (F.col("landed_at") < ntz_literal(end.isoformat())))


def staging_rows(responses: DataFrame) -> DataFrame:
    """Kept responses as staging rows, with ``ingest_seq``.

    ``country``, ``lat`` and ``lon`` come from the document; a kept body whose
    ``sys`` or ``coord`` is JSON null (or not an object) fails the query.
    """
    docs = with_document(responses).filter((F.col("status") == 200) & F.col("_is_object"))
    doc = F.col("_doc")
    bad = _bad_envelope(F.col("_keys"), doc)
    message = F.concat(F.lit("sys or coord is not an object in ingest_seq "),
                       F.col("ingest_seq").cast("string"))
    return docs.select(
        "city_id", "retrieved_at", "ingest_seq", "city_name", "state",
        F.when(bad, F.raise_error(message)).otherwise(doc["sys"]["country"]).alias("country"),
        *_coordinates(doc),
        F.col("body").alias("weather_json"),
    )


def staging_batch(responses: DataFrame) -> DataFrame:
    """One row per city of the batch: frozen columns of its first kept row, document
    and retrieval time of its last, by (retrieved_at, ingest_seq).

    Both picks are one map-side-combined aggregate, so a hot city is reduced
    before the shuffle.
    """
    rows = staging_rows(responses)
    order = [F.col("retrieved_at"), F.col("ingest_seq")]
    firsts = F.min(F.struct(*order, *[F.col(c) for c in FROZEN])).alias("_first")
    lasts = F.max(F.struct(*order, F.col("weather_json"))).alias("_last")
    return rows.groupBy("city_id").agg(firsts, lasts).select(
        "city_id", *[F.col(f"_first.{c}").alias(c) for c in FROZEN],
        F.col("_last.weather_json").alias("weather_json"),
        F.col("_last.retrieved_at").alias("retrieved_at"))


def upsert_staging(prior: DataFrame, batch: DataFrame) -> DataFrame:
    """The whole staging table after merging a :func:`staging_batch` summary."""
    merged = upsert(prior, batch, "city_id", FROZEN, UPDATED)
    return merged.select(*STAGING_COLUMNS)


def staging_upsert_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staging after upserting every landed response into the stored snapshot (lazy)."""
    batch = staging_batch(read_responses(spark, data_dir))
    return upsert_staging(read_table(spark, data_dir, "staged_weather"), batch)


def staging_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all landed responses into the latest-state staging table and store it.

    The new snapshot is written as a new version under the shared folder and read
    back; the previous version stays readable if the write fails.
    """
    store = TableStore(spark, new_work_dir(spark, "staging_upsert"))
    store.write_snapshot(staging_upsert_table(spark, data_dir), "staging")
    return store.read_snapshot("staging", schemas.STAGING)


# ---------------------------------------------------------------------------
# History

# A stored history row also knows the response and the landing date it came from.
HISTORY_STORED = schemas.HISTORY + ", ingest_seq BIGINT, status INT, landing_date DATE, retrieval_date DATE"
REJECTS_STORED = ("ingest_seq BIGINT, city_id BIGINT, status INT, retrieved_at TIMESTAMP_NTZ, "
                  "reason STRING, landing_date DATE")


def classify_history(responses: DataFrame, also: tuple[Column, ...] = ()) -> DataFrame:
    """Every response as a history row plus ``reason`` (NULL when accepted).

    ``also`` are more columns to compute from ``_keys`` and ``_doc`` of :func:`with_document`
    while the document is parsed. A filter on ``reason`` parses every document again for each
    of its conditions, unless the rows are persisted or aggregated first.

    Reasons, first applicable: transport_error, http_status (outside 200-399),
    undecodable (body not one JSON object), bad_envelope (sys or coord not an
    object), bad_coordinate (latitude or longitude not a number).  Repeated ``(city_id, retrieved_at)`` is resolved by :func:`split_history`.
    """
    docs = with_document(responses)
    doc, keys = F.col("_doc"), F.col("_keys")
    reason = (
        F.when(F.col("error").isNotNull() | F.col("status").isNull(), F.lit("transport_error"))
        .when(~F.col("status").between(200, 399), F.lit("http_status"))
        .when(~F.col("_is_object"), F.lit("undecodable"))
        .when(_bad_envelope(keys, doc), F.lit("bad_envelope"))
        .when(cast_fails(doc["coord"]["lat"], "double") | cast_fails(doc["coord"]["lon"], "double"),
              F.lit("bad_coordinate"))
    )
    accepted = reason.isNull()
    return docs.select(
        "ingest_seq", "city_id", "city_name", "state", "status",
        F.when(accepted, doc["sys"]["country"]).alias("country"),
        *[F.when(accepted, exact(doc["coord"][n], "double")).alias(n) for n in ("lat", "lon")],
        F.col("body").alias("weather_json"), "retrieved_at", F.to_date("landed_at").alias("landing_date"),
        reason.alias("reason"), *also)


def distinct_classified(rows: DataFrame) -> DataFrame:
    """One classified row per ingest_seq (replayed copies are identical).

    Later filters on ``reason`` apply to this aggregate's output, so Catalyst
    cannot push them below it and re-parse the documents inside the filter.
    """
    cols = [c for c in rows.columns if c != "ingest_seq"]
    return rows.groupBy("ingest_seq").agg(F.min(F.struct(*cols)).alias("_r")).select(
        "ingest_seq", *[F.col(f"_r.{c}").alias(c) for c in cols])


def split_history(responses: DataFrame, rows: DataFrame | None = None,
                  source: tuple[str, ...] = ()) -> tuple[DataFrame, DataFrame]:
    """(accepted history rows, rejected rows with reasons) of one batch.

    Among accepted rows sharing (city_id, retrieved_at) the smallest ingest_seq
    stays.  Replayed copies of an ingest_seq count once on both sides.  ``rows``
    may pass an already classified (for instance persisted) batch; ``source`` names
    columns of the response (ingest_seq, status, landing_date) to keep.
    """
    rows = classify_history(responses) if rows is None else rows
    per_seq = distinct_classified(rows)
    accepted = per_seq.filter(F.col("reason").isNull()).drop("reason")
    kept = first_per_key(accepted, ["city_id", "retrieved_at"], ["ingest_seq"])
    history = kept.select(*STAGING_COLUMNS, *source)
    firsts = kept.select("city_id", "retrieved_at", F.col("ingest_seq").alias("_first_seq"))
    columns = ["ingest_seq", "city_id", "status", "retrieved_at"]
    extra = [c for c in source if c not in columns]
    duplicates = (per_seq.filter(F.col("reason").isNull())
                  .select(*columns, *extra)
                  .join(firsts, on=["city_id", "retrieved_at"], how="inner")
                  .filter(F.col("ingest_seq") != F.col("_first_seq"))
                  .select(*columns, F.lit("duplicate_key").alias("reason"), *extra))
    refused = per_seq.filter(F.col("reason").isNotNull()).select(*columns, "reason", *extra)
    return history, refused.unionByName(duplicates)


def with_retrieval_date(history: DataFrame) -> DataFrame:
    """History rows with the UTC retrieval date used to partition the stored table."""
    return history.withColumn("retrieval_date", F.to_date("retrieved_at"))


def create_history(store: TableStore) -> None:
    """Create the history, partitioned by retrieval date, and its quarantine, by landing date."""
    store.create("history", HISTORY_STORED, ["retrieval_date"], laid_out=True)
    store.create("history_rejects", REJECTS_STORED, ["landing_date"])


def stored_history(store: TableStore, columns: list[str | Column] | None = None) -> DataFrame:
    """The accepted responses, of each (city_id, retrieved_at) the one that landed first.

    ``columns`` are read instead of all, beside ``ingest_seq``; what they compute is computed
    before any row is moved.

    A response that came in after a later one with its key is stored beside that one, which
    then stands in the quarantine; only sequence numbers are compared here, not documents.
    """
    late = stored_rejects(store).filter(F.col("reason") == "duplicate_key")
    rows = store.read("history", HISTORY_STORED)
    return new_rows(late, rows.select("ingest_seq", *columns) if columns else rows, ["ingest_seq"])


def stored_rejects(store: TableStore) -> DataFrame:
    """The quarantine, one row per refused response."""
    return store.read("history_rejects", REJECTS_STORED).dropDuplicates(["ingest_seq"])


def _decided(classified: DataFrame, held: DataFrame) -> DataFrame:
    """What becomes of every response of a batch, and of stored ones that give way to it.

    ``held`` is the stored history. Columns: ingest_seq, city_id, status, retrieved_at,
    landing_date, ``reason`` for the quarantine, and ``fresh`` for rows that the history lacks;
    rows that are stored already have neither. Documents take no part.
    """
    columns = ["ingest_seq", "city_id", "status", "retrieved_at", "landing_date"]
    batch = classified.select(*columns, "reason").dropDuplicates(["ingest_seq"]).withColumn("_stored", F.lit(False))
    stored = held.select(F.coalesce("ingest_seq", F.lit(-1)).alias("ingest_seq"), *columns[1:],
                         F.lit(None).cast("string").alias("reason"), F.lit(True).alias("_stored"))
    seq, key = F.col("ingest_seq"), Window.partitionBy("city_id", "retrieved_at")
    rows = batch.unionByName(stored).select(
        "*", F.min(F.when(F.col("reason").isNull(), seq)).over(key).alias("_first"),
        F.min(F.when(F.col("_stored"), seq)).over(key).alias("_held"))
    loses = seq > F.col("_first")
    holds = seq == F.col("_held")
    reason = F.coalesce("reason", F.when(loses & (~F.col("_stored") | holds), F.lit("duplicate_key")))
    fresh = ~F.col("_stored") & reason.isNull() & F.coalesce(~holds, F.lit(True))
    return rows.select(*columns, "_stored", reason.alias("reason"), fresh.alias("fresh")).filter(
        ~F.col("_stored") | F.col("reason").isNotNull()).drop("_stored")


def append_history(store: TableStore, batch: DataFrame, classified: DataFrame | None = None) -> int:
    """Append a batch to the stored history and its refused rows to the quarantine.

    Every distinct ``ingest_seq`` ends up in exactly one of the two. Of responses with one
    key the smallest ``ingest_seq`` is kept and the others are refused as ``duplicate_key``,
    in whatever order they arrive. A response that is already stored, in a replayed or resumed
    run, changes nothing. Only the retrieval days that the batch touches are read back from
    the history, and only its landing days from the quarantine. Returns the number of rows
    that the history has from the batch's landing days.

    Sequence numbers and keys decide; the documents are shuffled once, to the files they go to.
    ``classified`` may pass the batch already classified and persisted; it stays persisted.
    """
    create_history(store)
    own = classified is None
    if own:
        classified = classify_history(batch).persist()
    touched = classified.groupBy(F.to_date("retrieved_at").alias("retrieved"), "landing_date").agg(
        F.sum(F.octet_length("weather_json")).alias("size")).collect()
    retrieved = list({r["retrieved"] for r in touched})
    landed = F.col("landing_date").isin(list({r["landing_date"] for r in touched}))

    def history() -> DataFrame:
        return store.read("history", HISTORY_STORED).filter(F.col("retrieval_date").isin(retrieved))

    decided = _decided(classified, history()).persist()
    try:
        refused = decided.filter(F.col("reason").isNotNull()).select(
            "ingest_seq", "city_id", "status", "retrieved_at", "reason", "landing_date")
        known = store.read("history_rejects", REJECTS_STORED).filter(landed)
        store.append(new_rows(known, refused, ["ingest_seq"]), "history_rejects", ["landing_date"])
        # A hash table of the sequence numbers left out spares sorting the documents.
        left_out = decided.filter(~F.col("fresh") & F.coalesce(F.col("reason") == "duplicate_key", F.lit(True)))
        fresh = new_rows(left_out.select("ingest_seq").hint("shuffle_hash"), classified.filter(F.col("reason").isNull()), ["ingest_seq"]).select(
            *STAGING_COLUMNS, "ingest_seq", "status", "landing_date")
        fresh = distinct_by_day(with_retrieval_date(fresh), "retrieval_date", "ingest_seq", len(retrieved),
                                sum(r["size"] or 0 for r in touched))
        store.append(fresh, "history", ["retrieval_date"])
        return history().filter(landed).count()
    finally:
        decided.unpersist()
        if own:
            classified.unpersist()


def history_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append every accepted response to an empty history and return the stored rows.

    The history is written partitioned by retrieval date, the rejects to a
    quarantine table; the inserted count comes from the write itself.
    """
    store = TableStore(spark, new_work_dir(spark, "history_append"))
    append_history(store, read_responses(spark, data_dir))
    return stored_history(store).select(*STAGING_COLUMNS)


def history_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """The responses the history append refuses, one per ingest_seq, with the reason."""
    return split_history(read_responses(spark, data_dir))[1]


def history_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted history rows of all landed responses (lazy; nothing written)."""
    return split_history(read_responses(spark, data_dir))[0]


# ---------------------------------------------------------------------------
# Audit and freshness

def audit_row(audit: DataFrame, load_time: dt.datetime, city_count: int,
              records_inserted: int, status: str = "SUCCESS") -> DataFrame:
    """The next audit row: load id one above the largest so far (1 when empty)."""
    return audit.agg((F.coalesce(F.max("load_id"), F.lit(0)) + 1).alias("load_id")).select(
        "load_id", ntz_literal(load_time).alias("load_time"),
        F.lit(city_count).cast("int").alias("city_count"),
        F.lit(records_inserted).cast("int").alias("records_inserted"),
        F.lit(status).alias("status"))


def run_counts(batch: DataFrame) -> tuple[int, int]:
    """(cities upserted into staging, history rows accepted) for one batch."""
    # Every column is evaluated, so a batch that the upsert would refuse fails here, too.
    upserted = Observation("cities")
    summary = staging_batch(batch).observe(upserted, F.count(F.lit(1)).alias("rows"))
    summary.write.format("noop").mode("overwrite").save()
    inserted = split_history(batch)[0].count()
    return int(upserted.get.get("rows", 0)), inserted


def load_audit_append(spark: SparkSession, data_dir: str,
                      landing_date: str = "2025-06-01",
                      clock: dt.datetime = dt.datetime(2025, 6, 2, 0, 5)) -> DataFrame:
    """The audit table after recording one successful run of one landing date.

    Only the new row is written; the result is the given table together with it.
    """
    audit = read_table(spark, data_dir, "audit_log")
    cities, inserted = run_counts(landed_on(read_responses(spark, data_dir), landing_date))
    store = TableStore(spark, new_work_dir(spark, "load_audit_append"))
    store.append(audit_row(audit, clock, cities, inserted), "audit")
    return audit.unionByName(store.read("audit", schemas.AUDIT))


def freshness(staging: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Per staged city: age of its retrieval and of its observation at ``as_of``."""
    as_of_col = ntz_literal(as_of)
    parsed = staging.select(
        "city_id", "retrieved_at",
        observed_text(F.col("weather_json")).alias("_dt"))
    timed = parsed.select(
        "city_id", "retrieved_at",
        utc_from_epoch(strict_cast(F.col("_dt"), "bigint", "dt")).alias("observed_at"))
    return timed.select(
        "city_id", "retrieved_at", "observed_at",
        hours_between(F.col("retrieved_at"), as_of_col).alias("retrieval_age_hours"),
        hours_between(F.col("observed_at"), as_of_col).alias("observation_age_hours"),
        (hours_between(F.col("retrieved_at"), as_of_col) > 48).alias("stale"))


def staging_freshness(spark: SparkSession, data_dir: str,
                      as_of: dt.datetime = dt.datetime(2025, 6, 29)) -> DataFrame:
    """How stale each staged city is after upserting all landed responses."""
    return freshness(staging_upsert_table(spark, data_dir), as_of)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for the queries above.

def staging_after_upsert_sql(source: str = "responses") -> str:
    """The staging table after upserting the kept responses of ``source``."""
    kept = kept_responses_sql(source)
    return f"""
WITH kept AS ({kept}),
firsts AS (
  SELECT city_id, city_name, state, json_extract_string(doc, '$.sys.country') AS country,
    CAST(json_extract_string(doc, '$.coord.lat') AS DOUBLE) AS lat,
    CAST(json_extract_string(doc, '$.coord.lon') AS DOUBLE) AS lon
  FROM kept
  QUALIFY row_number() OVER (PARTITION BY city_id ORDER BY retrieved_at, ingest_seq) = 1),
lasts AS (
  SELECT city_id, body AS weather_json, retrieved_at FROM kept
  QUALIFY row_number() OVER (PARTITION BY city_id ORDER BY retrieved_at DESC, ingest_seq DESC) = 1),
b AS (SELECT * FROM firsts JOIN lasts USING (city_id))
SELECT coalesce(p.city_id, b.city_id) AS city_id,
  CASE WHEN p.city_id IS NOT NULL THEN p.city_name ELSE b.city_name END AS city_name,
  CASE WHEN p.city_id IS NOT NULL THEN p.state ELSE b.state END AS state,
  CASE WHEN p.city_id IS NOT NULL THEN p.country ELSE b.country END AS country,
  CASE WHEN p.city_id IS NOT NULL THEN p.lat ELSE b.lat END AS lat,
  CASE WHEN p.city_id IS NOT NULL THEN p.lon ELSE b.lon END AS lon,
  CASE WHEN b.city_id IS NOT NULL THEN b.weather_json ELSE p.weather_json END AS weather_json,
  CASE WHEN b.city_id IS NOT NULL THEN b.retrieved_at ELSE p.retrieved_at END AS retrieved_at
FROM staged_weather p FULL OUTER JOIN b ON p.city_id = b.city_id
"""


STAGING_UPSERT_SQL = staging_after_upsert_sql()


def classified_history_sql(source: str = "responses") -> str:
    """Each distinct response with its reject reason (NULL when accepted)."""
    return f"""
SELECT *, CASE
  WHEN error IS NOT NULL OR status IS NULL THEN 'transport_error'
  WHEN status NOT BETWEEN 200 AND 399 THEN 'http_status'
  WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'undecodable'
  WHEN (list_contains(json_keys(doc), 'sys')
        AND json_type(doc, '$.sys') IS DISTINCT FROM 'OBJECT')
    OR (list_contains(json_keys(doc), 'coord')
        AND json_type(doc, '$.coord') IS DISTINCT FROM 'OBJECT') THEN 'bad_envelope'
  END AS reason
FROM ({distinct_responses_sql(source)}) r
"""


def history_sql(source: str = "responses") -> str:
    """Accepted history rows of ``source``."""
    return f"""
SELECT city_id, city_name, state, json_extract_string(doc, '$.sys.country') AS country,
  CAST(json_extract_string(doc, '$.coord.lat') AS DOUBLE) AS lat,
  CAST(json_extract_string(doc, '$.coord.lon') AS DOUBLE) AS lon,
  body AS weather_json, retrieved_at
FROM ({classified_history_sql(source)}) c
WHERE reason IS NULL
QUALIFY row_number() OVER (PARTITION BY city_id, retrieved_at ORDER BY ingest_seq) = 1
"""


HISTORY_APPEND_SQL = history_sql()

HISTORY_REJECTS_SQL = f"""
WITH c AS ({classified_history_sql()}),
a AS (SELECT ingest_seq, city_id, status, retrieved_at,
        row_number() OVER (PARTITION BY city_id, retrieved_at ORDER BY ingest_seq) AS rn
      FROM c WHERE reason IS NULL)
SELECT ingest_seq, city_id, status, retrieved_at, reason FROM c WHERE reason IS NOT NULL
UNION ALL
SELECT ingest_seq, city_id, status, retrieved_at, 'duplicate_key' FROM a WHERE rn > 1
"""

LOAD_AUDIT_APPEND_SQL = f"""
WITH batch AS (SELECT * FROM responses WHERE CAST(landed_at AS DATE) = DATE '2025-06-01')
SELECT load_id, load_time, city_count, records_inserted, status FROM audit_log
UNION ALL
SELECT (SELECT coalesce(max(load_id), 0) + 1 FROM audit_log),
  TIMESTAMP '2025-06-02 00:05:00',
  CAST((SELECT count(DISTINCT city_id) FROM ({kept_responses_sql('batch')}) k) AS INTEGER),
  CAST((SELECT count(*) FROM ({history_sql('batch')}) h) AS INTEGER),
  'SUCCESS'
"""

STAGING_FRESHNESS_SQL = f"""
WITH s AS ({STAGING_UPSERT_SQL}),
t AS (SELECT city_id, retrieved_at,
        make_timestamp(CAST(json_extract_string(weather_json, '$.dt') AS BIGINT) * 1000000)
          AS observed_at
      FROM s)
SELECT city_id, retrieved_at, observed_at,
  (epoch_us(TIMESTAMP '2025-06-29 00:00:00') - epoch_us(retrieved_at)) / 3600e6
    AS retrieval_age_hours,
  (epoch_us(TIMESTAMP '2025-06-29 00:00:00') - epoch_us(observed_at)) / 3600e6
    AS observation_age_hours,
  (epoch_us(TIMESTAMP '2025-06-29 00:00:00') - epoch_us(retrieved_at)) / 3600e6 > 48 AS stale
FROM t
"""
