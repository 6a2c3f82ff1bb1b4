"""The whole load as a stream: every arriving batch goes through all steps of the daily load.

Two things differ from the daily load. Every good reply becomes a fact, not only the latest of
a city. And the gates look at arriving replies, not at whole tables: a bad reply is held back
in a quarantine with its reason, and neither it nor older bad rows stop the load.

What a batch stores depends only on the replies stored so far, not on their order. A reply that
lands late can turn out to be the first of its history key or its observation; it is then added
beside the later one, and readers take the first. Each step leaves out what is stored already,
so a batch that was interrupted or is replayed can run again.

Tables besides those of :mod:`stratus.jobs.daily`:

- ``readings``: every reply that passed the gates, without its document, by observation date;
- ``held_back``: the quarantine of the gates, by landing date.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus import schemas
from stratus.functions.json import (READINGS, REQUIRED_KEYS, cast_fails, exact, first_weather, has_key, observed_text,
                                    parse_payload)
from stratus.jobs.daily import AUDIT_STORED, FACTS_STORED, PriorState, seed_warehouse, with_observation_date
from stratus.operators.layout import dealt
from stratus.operators.merge import new_rows
from stratus.operators.select import first_per_key
from stratus.plans.checks import HUMIDITY_RANGE, TEMPERATURE_RANGE
from stratus.plans.facts import FACT_KEY
from stratus.plans.responses import FACT_FLATTEN_SQL, PAYLOAD_MISSING_KEYS_SQL, flatten
from stratus.plans.staging import (FROZEN, HISTORY_REJECTS_SQL, HISTORY_STORED, UPDATED, append_history, audit_row,
                                   classify_history, stored_history, stored_rejects)
from stratus.plans.star import calendar_rows
from stratus.session import new_work_dir
from stratus.sources.catalog import CITY_DIMENSION_SQL
from stratus.sources.store import TableStore
from stratus.sources.tables import table_path
from stratus.streaming.incremental import STREAM_STAGING, landed_stream, merge_stream_staging, summarize_staging

_REPLY = "ingest_seq BIGINT, city_id BIGINT, datetime_id BIGINT, retrieval_date DATE"
READINGS_STORED = _REPLY + ", obs_date DATE"
HELD_BACK_STORED = "ingest_seq BIGINT, city_id BIGINT, reason STRING, landing_date DATE"


def gate_columns() -> tuple[Column, Column]:
    """``datetime_id`` and ``held_back`` of a parsed document: why the gates refuse it, NULL for good ones.

    Reasons, first applicable: missing_key, uncastable_value, no_time, temperature_range,
    humidity_range.
    """
    doc, keys = F.col("_doc"), F.col("_keys")
    weather = first_weather(doc)
    missing = F.lit(False)
    for key in REQUIRED_KEYS:
        missing |= ~has_key(keys, key)
    uncastable = F.lit(False)
    for reading in READINGS:
        if reading.data_type != "string":
            uncastable |= cast_fails(reading.raw(doc, weather), reading.data_type)
    time = exact(doc["dt"], "bigint")
    reason = (F.when(missing, F.lit("missing_key"))
              .when(uncastable, F.lit("uncastable_value"))
              .when(time.isNull(), F.lit("no_time"))
              .when(~exact(doc["main"]["temp"], "double").between(*TEMPERATURE_RANGE), F.lit("temperature_range"))
              .when(~exact(doc["main"]["humidity"], "int").between(*HUMIDITY_RANGE), F.lit("humidity_range")))
    return time.alias("datetime_id"), reason.alias("held_back")


def gate(classified: DataFrame, cities: DataFrame) -> DataFrame:
    """Accepted replies of status 200 with ``datetime_id`` and ``reason``, NULL for good ones.

    ``classified`` has the :func:`gate_columns`, whose reasons come before ``unknown_city``.
    Documents are left out, and copies of a reply count once.
    """
    accepted = classified.filter(F.col("reason").isNull() & (F.col("status") == 200)).select(
        "ingest_seq", "city_id", "retrieved_at", "landing_date", "datetime_id", "held_back").dropDuplicates(["ingest_seq"])
    known = cities.select("city_id", F.lit(True).alias("_known"))
    return accepted.join(known, "city_id", "left").select(
        "ingest_seq", "city_id", "retrieved_at", "landing_date", "datetime_id",
        F.coalesce("held_back", F.when(F.col("_known").isNull(), F.lit("unknown_city"))).alias("reason"))


@dataclass
class ContinuousLoad:
    """A warehouse that a stream of landed responses keeps up to date."""

    store: TableStore

    def seed(self, prior: PriorState) -> None:
        """Start from an earlier deployment's tables, once."""
        seed_warehouse(self.store, prior)
        self.store.create("readings", READINGS_STORED, ["obs_date"])
        self.store.create("held_back", HELD_BACK_STORED, ["landing_date"])

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Take one micro-batch through all steps.

        A batch is known by its replies, as a new checkpoint counts batches from zero again;
        one that has an audit row is done already.
        """
        key = batch.select("ingest_seq").distinct().agg(F.bit_xor(F.xxhash64("ingest_seq"))).first()[0]
        if key is None or self._audited(key):
            return
        # Every document is parsed once, for the history, the gates and the staging table.
        replies = classify_history(dealt(batch, "ingest_seq"), gate_columns()).persist()
        gated = None
        try:
            append_history(self.store, batch, replies)
            gated = gate(replies, self.store.read("dim_city", schemas.CITY_DIM)).persist()
            self._hold_back(gated)
            good = gated.filter(F.col("reason").isNull())
            days = self._add_readings(good)
            self._add_times(good)
            self._add_facts(replies, good, days)
            cities = self._update_staging(replies, good)
            self._audit(replies, key, cities)
        finally:
            if gated is not None:
                gated.unpersist()
            replies.unpersist()

    def _audited(self, key: int) -> bool:
        return not self.store.read("audit", AUDIT_STORED).filter(F.col("batch_key") == key).isEmpty()

    def _hold_back(self, gated: DataFrame) -> None:
        bad = gated.filter(F.col("reason").isNotNull()).select("ingest_seq", "city_id", "reason", "landing_date")
        days = [r[0] for r in bad.select("landing_date").distinct().collect()]
        known = self.store.read("held_back", HELD_BACK_STORED).filter(F.col("landing_date").isin(days))
        self.store.append(new_rows(known, bad, ["ingest_seq"]), "held_back", ["landing_date"])

    def _add_readings(self, good: DataFrame) -> list[dt.date]:
        """Note the replies that passed; returns the observation dates that they touch."""
        rows = with_observation_date(good.select(
            "ingest_seq", "city_id", "datetime_id", F.to_date("retrieved_at").alias("retrieval_date")))
        days = [r[0] for r in rows.select("obs_date").distinct().collect()]
        known = self.store.read("readings", READINGS_STORED).filter(F.col("obs_date").isin(days))
        self.store.append(new_rows(known, rows, ["ingest_seq"]), "readings", ["obs_date"])
        return days

    def _add_times(self, good: DataFrame) -> None:
        times = good.select("datetime_id").distinct()
        known = self.store.read("time_dim", schemas.TIME_DIM)
        self.store.append(calendar_rows(new_rows(known, times, ["datetime_id"])), "time_dim")

    def _replaced(self, batch: DataFrame) -> DataFrame:
        """Observation keys of stored replies that gave way to one of this batch in the history."""
        days = [r[0] for r in batch.select(F.to_date("retrieved_at")).distinct().collect()]
        late = stored_rejects(self.store).filter(F.col("reason") == "duplicate_key").select("ingest_seq")
        rows = self.store.read("history", HISTORY_STORED).filter(F.col("retrieval_date").isin(days))
        keys = rows.join(late, "ingest_seq", "left_semi").select(
            "city_id", exact(observed_text(F.col("weather_json")), "bigint").alias("datetime_id"))
        return keys.filter(F.col("datetime_id").isNotNull())

    def _add_facts(self, batch: DataFrame, good: DataFrame, days: list[dt.date]) -> None:
        """Add the first reading of each observation that has none yet, from the history."""
        replaced = with_observation_date(self._replaced(batch)).persist()
        days = list({*days, *(r[0] for r in replaced.select("obs_date").distinct().collect())})
        touched = good.select(*FACT_KEY).unionByName(replaced.select(*FACT_KEY)).distinct()
        firsts = self._first_readings(days).join(touched, FACT_KEY, "left_semi")
        facts = self.store.read("facts", FACTS_STORED).filter(F.col("obs_date").isin(days))
        missing = new_rows(facts.filter(F.col("ingest_seq").isNull()), firsts, FACT_KEY)
        missing = new_rows(facts, missing, ["ingest_seq"]).select("ingest_seq", "retrieval_date").persist()
        retrieved = [r[0] for r in missing.select("retrieval_date").distinct().collect()]
        bodies = self.store.read("history", HISTORY_STORED).filter(F.col("retrieval_date").isin(retrieved)).join(
            missing.select("ingest_seq"), "ingest_seq", "left_semi")
        docs = bodies.select("ingest_seq", "city_id", "landing_date", parse_payload(F.col("weather_json")).alias("_doc"))
        rows = flatten(docs, ["ingest_seq", "city_id", "landing_date"])
        self.store.append(with_observation_date(rows.select(*schemas.FACT_COLUMNS, "landing_date", "ingest_seq")),
                          "facts", ["obs_date"])
        missing.unpersist()
        replaced.unpersist()

    def _first_readings(self, days: list[dt.date] | None = None) -> DataFrame:
        """Of each observation the accepted reply with the smallest sequence number."""
        readings = self.store.read("readings", READINGS_STORED)
        if days is not None:
            readings = readings.filter(F.col("obs_date").isin(days))
        return first_per_key(new_rows(stored_rejects(self.store), readings, ["ingest_seq"]), FACT_KEY, ["ingest_seq"])

    def _update_staging(self, batch: DataFrame, good: DataFrame) -> int:
        """Merge the good replies into the staging snapshot; returns how many cities they have."""
        rows = batch.select("ingest_seq", "city_id", *FROZEN).join(good.select("ingest_seq"), "ingest_seq", "left_semi")
        summary = summarize_staging(rows, batch.select("ingest_seq", "city_id", *UPDATED)).persist()
        prior = self.store.read_snapshot("staging", STREAM_STAGING)
        self.store.write_snapshot(merge_stream_staging(prior, summary), "staging")
        cities = summary.count()
        summary.unpersist()
        return cities

    def _audit(self, batch: DataFrame, key: int, cities: int) -> None:
        days = [r[0] for r in batch.select(F.to_date("retrieved_at")).distinct().collect()]
        history = self.store.read("history", HISTORY_STORED).filter(F.col("retrieval_date").isin(days))
        inserted = history.select("ingest_seq").join(batch.select("ingest_seq"), "ingest_seq", "left_semi").count()
        now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        row = audit_row(self.store.read("audit", AUDIT_STORED), now, cities, inserted)
        self.store.append(row.withColumn("batch_key", F.lit(key).cast("bigint")), "audit")

    def facts(self) -> DataFrame:
        """The fact table: earlier rows as they are, and one row per observation since."""
        facts = self.store.read("facts", FACTS_STORED)
        added = facts.join(self._first_readings().select("ingest_seq"), "ingest_seq", "left_semi")
        return facts.filter(F.col("ingest_seq").isNull()).unionByName(added).select(*schemas.FACT_COLUMNS)

    def outcomes(self) -> DataFrame:
        """What became of every reply: rejected, history_only, held_back, known or added."""
        refused = stored_rejects(self.store)
        none = F.lit(None).cast("bigint").alias("datetime_id")
        held = new_rows(refused, self.store.read("held_back", HELD_BACK_STORED), ["ingest_seq"])
        readings = new_rows(refused, self.store.read("readings", READINGS_STORED), ["ingest_seq"])
        added = self.store.read("facts", FACTS_STORED).filter(F.col("ingest_seq").isNotNull()).select(
            "ingest_seq", F.lit(True).alias("_added"))
        first = self._first_readings().select("ingest_seq").join(added, "ingest_seq")
        good = readings.join(first, "ingest_seq", "left").select(
            "ingest_seq", "city_id", F.when(F.col("_added"), F.lit("added")).otherwise(F.lit("known")).alias("outcome"), "datetime_id")
        other = stored_history(self.store).filter(F.col("status") != 200)
        return (good
                .unionByName(refused.select("ingest_seq", "city_id", F.lit("rejected").alias("outcome"), none))
                .unionByName(other.select("ingest_seq", "city_id", F.lit("history_only").alias("outcome"), none))
                .unionByName(held.select("ingest_seq", "city_id", F.lit("held_back").alias("outcome"), none)))


def run_continuous_load(stream: DataFrame, load: ContinuousLoad, checkpoint: str) -> None:
    """Load everything that landed since the last run."""
    (stream.writeStream.foreachBatch(load.process).option("checkpointLocation", checkpoint)
     .trigger(availableNow=True).start().awaitTermination())


def continuous_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all landed responses through the whole load; returns the outcome of every reply."""
    root = new_work_dir(spark, "continuous_load")
    load = ContinuousLoad(TableStore(spark, root))
    load.seed(PriorState.from_folder(spark, data_dir))
    run_continuous_load(landed_stream(spark, table_path(data_dir, "responses")), load, f"{root}/_checkpoint")
    return load.outcomes()


# Reference SQL (DuckDB): the outcome of every reply, from the input tables alone. It takes
# documents whose values all cast.
CONTINUOUS_LOAD_SQL = f"""
WITH refused AS ({HISTORY_REJECTS_SQL}), flat AS ({FACT_FLATTEN_SQL}), missing AS ({PAYLOAD_MISSING_KEYS_SQL}),
cities AS ({CITY_DIMENSION_SQL}),
good AS (
  SELECT *, row_number() OVER (PARTITION BY city_id, datetime_id ORDER BY ingest_seq) AS place FROM flat
  WHERE ingest_seq NOT IN (SELECT ingest_seq FROM refused) AND ingest_seq NOT IN (SELECT ingest_seq FROM missing)
    AND datetime_id IS NOT NULL AND coalesce(temperature BETWEEN {TEMPERATURE_RANGE[0]} AND {TEMPERATURE_RANGE[1]}, true)
    AND coalesce(humidity BETWEEN {HUMIDITY_RANGE[0]} AND {HUMIDITY_RANGE[1]}, true)
    AND city_id IN (SELECT city_id FROM cities))
SELECT r.ingest_seq, r.city_id,
  CASE WHEN r.ingest_seq IN (SELECT ingest_seq FROM refused) THEN 'rejected'
    WHEN r.status <> 200 THEN 'history_only'
    WHEN g.ingest_seq IS NULL THEN 'held_back'
    WHEN place > 1 OR EXISTS (SELECT 1 FROM weather_facts w WHERE w.city_id = g.city_id AND w.datetime_id = g.datetime_id)
      THEN 'known'
    ELSE 'added' END AS outcome,
  g.datetime_id
FROM (SELECT DISTINCT ON (ingest_seq) ingest_seq, city_id, status FROM responses) r LEFT JOIN good g USING (ingest_seq)
"""
