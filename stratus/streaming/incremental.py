"""Incremental loading with Structured Streaming.

Landed responses are read as a file stream (no watermark: a late row is loaded
like any other) and each micro-batch is merged into stored tables inside
``foreachBatch``.  The checkpoint records which files were processed, so a
restart rereads nothing; every write is keyed so that a replayed micro-batch
changes no table:

- staging keeps, per city, the sequence numbers of the rows that supplied its
  frozen and its updated columns, and a batch only wins with a smaller first or
  a larger last sequence number, so the result does not depend on how the
  stream is cut into batches;
- history and facts are appended with an anti-join on their keys.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus import schemas
from stratus.operators.layout import dealt, spread
from stratus.operators.merge import new_rows
from stratus.operators.select import first_per_key
from stratus.plans.facts import FACT_KEY
from stratus.plans.responses import (DISTINCT_OBSERVATIONS_SQL, flatten, kept_documents,
                                     kept_responses_sql)
from stratus.jobs.daily import with_observation_date
from stratus.plans.staging import (FROZEN, HISTORY_APPEND_SQL, STAGING_COLUMNS, UPDATED, append_history,
                                   create_history, staging_rows, stored_history)
from stratus.plans.star import calendar_rows
from stratus.session import new_work_dir
from stratus.sources.store import TableStore
from stratus.sources.tables import read_table, table_path

# Staging with the sequence numbers that make merges order-independent.
STREAM_STAGING = schemas.STAGING + ", first_seq BIGINT, last_seq BIGINT"
STREAM_FACTS = schemas.FACT + ", ingest_seq BIGINT, obs_date DATE"
# Landed files that one micro-batch reads; it bounds what a first run takes at once.
FILES_PER_BATCH = 1_000


def landed_stream(spark: SparkSession, path: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """A stream of landed responses: one Parquet file, or all those below a folder.

    ``path`` may be a table as Spark writes it, a landing folder with folders of any names
    inside, or a single file. Files are taken oldest first; no watermark is set, so late
    rows are kept.
    """
    return (spark.readStream.schema(schemas.RESPONSES)
            .option("recursiveFileLookup", "true")
            .option("pathGlobFilter", "*.parquet")
            .option("latestFirst", "false")
            .option("maxFilesPerTrigger", files_per_batch)
            .parquet(path))


def stream_staging_batch(batch: DataFrame) -> DataFrame:
    """Per city of a micro-batch: frozen columns of the smallest ingest_seq, document
    of the largest, with both sequence numbers.

    Sequence numbers are compared first, without the documents; only the chosen ones are
    then fetched. A batch that is partitioned on ingest_seq stays where it is.
    """
    documents = batch.select("city_id", "ingest_seq", F.col("body").alias("weather_json"), "retrieved_at")
    return summarize_staging(staging_rows(batch), documents)


def summarize_staging(rows: DataFrame, documents: DataFrame) -> DataFrame:
    """The summary of :func:`stream_staging_batch` from staging rows and their documents."""
    firsts = F.min(F.struct("ingest_seq", *FROZEN)).alias("_f")
    picks = rows.groupBy("city_id").agg(firsts, F.max("ingest_seq").alias("ingest_seq"))
    picks = picks.withColumnRenamed("city_id", "_city").hint("shuffle_hash")
    # The city is no join key, as the documents would then be moved. Copies of a row count once.
    same_city = F.col("city_id").eqNullSafe(F.col("_city"))
    lasts = F.max(F.when(same_city, F.struct(*UPDATED))).alias("_l")
    chosen = documents.join(picks, "ingest_seq").groupBy("_city", F.col("ingest_seq").alias("last_seq"))
    return chosen.agg(F.min("_f").alias("_f"), lasts).select(
        F.col("_city").alias("city_id"), *[F.col(f"_f.{c}").alias(c) for c in FROZEN],
        *[F.col(f"_l.{c}").alias(c) for c in UPDATED], F.col("_f.ingest_seq").alias("first_seq"), "last_seq")


def merge_stream_staging(target: DataFrame, batch: DataFrame) -> DataFrame:
    """Merge a micro-batch summary into the sequenced staging table.

    Frozen columns: a city staged before streaming began (NULL ``first_seq``)
    keeps them; otherwise the smaller ``first_seq`` wins.  Updated columns: the
    larger ``last_seq`` wins, and a batch always beats a pre-stream row.
    """
    cols = FROZEN + UPDATED + ["first_seq", "last_seq"]
    t = target.select("city_id", *[F.col(c).alias(f"_t_{c}") for c in cols],
                      F.lit(True).alias("_in_t"))
    b = batch.select("city_id", *[F.col(c).alias(f"_b_{c}") for c in cols],
                     F.lit(True).alias("_in_b"))
    j = t.join(b, "city_id", "full_outer")
    in_t = F.coalesce(F.col("_in_t"), F.lit(False))
    in_b = F.coalesce(F.col("_in_b"), F.lit(False))
    keep_t_frozen = in_t & (~in_b | F.col("_t_first_seq").isNull()
                            | (F.col("_t_first_seq") <= F.col("_b_first_seq")))
    take_b_update = in_b & (~in_t | F.col("_t_last_seq").isNull()
                            | (F.col("_b_last_seq") > F.col("_t_last_seq")))
    out = [F.col("city_id")]
    out += [F.when(keep_t_frozen, F.col(f"_t_{c}")).otherwise(F.col(f"_b_{c}")).alias(c)
            for c in FROZEN + ["first_seq"]]
    out += [F.when(take_b_update, F.col(f"_b_{c}")).otherwise(F.col(f"_t_{c}")).alias(c)
            for c in UPDATED + ["last_seq"]]
    return j.select(*out).select(*STAGING_COLUMNS, "first_seq", "last_seq")


@dataclass
class IncrementalLoad:
    """The stored tables of an incremental load and how to advance them."""

    store: TableStore

    def seed(self, staged: DataFrame) -> None:
        """Start staging from a prior snapshot (no sequence numbers), once."""
        if self.store.current_version("staging")[0] == 0:
            create_history(self.store)
            seeded = staged.select(*STAGING_COLUMNS, F.lit(None).cast("bigint").alias("first_seq"),
                                   F.lit(None).cast("bigint").alias("last_seq"))
            self.store.write_snapshot(seeded, "staging")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Merge one micro-batch: staging snapshot, then history (idempotent on replay)."""
        batch = dealt(batch, "ingest_seq").persist()
        try:
            # Joins know how the batch is partitioned only once it is cached.
            batch.count()
            prior = self.store.read_snapshot("staging", STREAM_STAGING)
            merged = merge_stream_staging(prior, stream_staging_batch(batch))
            self.store.write_snapshot(merged, "staging")
            append_history(self.store, batch)
        finally:
            batch.unpersist()

    def staging(self) -> DataFrame:
        return self.store.read_snapshot("staging", STREAM_STAGING).select(*STAGING_COLUMNS)


def run_incremental_load(spark: SparkSession, stream: DataFrame, load: IncrementalLoad,
                         checkpoint: str) -> DataFrame:
    """Process everything landed so far (``availableNow``) and return the staging table."""
    query = (stream.writeStream.foreachBatch(load.process)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return load.staging()


def _load_landed(spark: SparkSession, data_dir: str, name: str) -> IncrementalLoad:
    """Stream all landed responses of ``data_dir`` into a new warehouse."""
    root = new_work_dir(spark, name)
    load = IncrementalLoad(TableStore(spark, root))
    load.seed(read_table(spark, data_dir, "staged_weather"))
    stream = landed_stream(spark, table_path(data_dir, "responses"))
    run_incremental_load(spark, stream, load, f"{root}/_checkpoint")
    return load


def incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the landed responses into staging (on top of the stored snapshot) and history."""
    return _load_landed(spark, data_dir, "incremental_load").staging()


def divergence(staging: DataFrame, history: DataFrame) -> DataFrame:
    """Per city of either table, whether the staged document is the newest one in the history.

    The newest time per city comes from narrow columns; documents are compared only where
    city and time agree.
    """
    newest = history.groupBy("city_id").agg(F.max("retrieved_at").alias("newest_history_at"))
    staged = staging.select("city_id", F.col("retrieved_at").alias("staged_at"), "weather_json")
    equal = staged.join(history.select("city_id", F.col("retrieved_at").alias("staged_at"),
                                       F.col("weather_json").alias("_stored")), ["city_id", "staged_at"])
    equal = equal.filter(F.col("weather_json") == F.col("_stored")).select(
        "city_id", F.col("staged_at").alias("_equal_at"))
    return (staged.drop("weather_json").join(newest, "city_id", "full_outer")
            .join(equal, "city_id", "left")
            .select("city_id", "staged_at", "newest_history_at",
                    F.coalesce((F.col("staged_at") == F.col("newest_history_at"))
                               & F.col("_equal_at").isNotNull(), F.lit(False)).alias("in_step")))


def staging_history_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all landed responses as a stream, then find the cities whose staging and history
    drifted apart: a late reply replaced a newer one, or only earlier runs staged them.

    Documents are compared by their SHA-256, so none of them is moved."""
    load = _load_landed(spark, data_dir, "staging_history_divergence")
    digest = F.sha2("weather_json", 256).alias("weather_json")
    staged = load.staging().withColumn("weather_json", digest)
    return divergence(staged, stored_history(load.store, ["city_id", "retrieved_at", digest]))


# ---------------------------------------------------------------------------
# Facts as a stream

@dataclass
class StreamingFactLoad:
    """Facts and time dimension rows added by a stream on top of stored facts."""

    store: TableStore
    base_facts: DataFrame

    def __post_init__(self) -> None:
        self.store.create("stream_facts", STREAM_FACTS, ["obs_date"])
        self.store.create("time_dim", schemas.TIME_DIM)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Add the first reading of each new (city_id, datetime_id) and its time row.

        A reading that landed before the one already added goes in as well, and
        :meth:`added_facts` picks the first, so the order of arrival doesn't matter. Of the
        stored facts only the observation times that the micro-batch spans are read back.
        """
        flat = flatten(kept_documents(spread(batch, "ingest_seq")), ["ingest_seq", "city_id"])
        flat = flat.filter(F.col("datetime_id").isNotNull())
        # The documents are read once, so only their readings are cached.
        firsts = with_observation_date(
            first_per_key(flat, FACT_KEY, ["ingest_seq"])
            .select(*schemas.FACT_COLUMNS, "ingest_seq")).persist()
        try:
            days = [r[0] for r in firsts.select("obs_date").distinct().collect()]
            added = self.store.read("stream_facts", STREAM_FACTS).filter(
                F.col("obs_date").isin(days))
            low, high = firsts.agg(F.min("datetime_id"), F.max("datetime_id")).first()
            base = self.base_facts.filter(F.col("datetime_id").between(low, high))
            held = added.groupBy(*FACT_KEY).agg(F.min("ingest_seq").alias("_held"))
            earlier = new_rows(base, firsts, FACT_KEY).join(held, FACT_KEY, "left").filter(
                F.col("_held").isNull() | (F.col("ingest_seq") < F.col("_held"))).drop("_held")
            self.store.append(earlier, "stream_facts", ["obs_date"])
            times = firsts.select("datetime_id").distinct()
            time_dim = self.store.read("time_dim", schemas.TIME_DIM)
            self.store.append(calendar_rows(new_rows(time_dim, times, ["datetime_id"])),
                              "time_dim")
        finally:
            firsts.unpersist()

    def added_facts(self) -> DataFrame:
        """Of every added key the reading with the smallest ingest_seq."""
        added = self.store.read("stream_facts", STREAM_FACTS)
        return first_per_key(added, FACT_KEY, ["ingest_seq"]).select(*schemas.FACT_COLUMNS)


def streaming_fact_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream landed observations into fact rows; returns only the rows the stream added."""
    root = new_work_dir(spark, "streaming_fact_load")
    store = TableStore(spark, root)
    store.create("time_dim", schemas.TIME_DIM)
    store.append(read_table(spark, data_dir, "time_dim"), "time_dim")
    load = StreamingFactLoad(store, read_table(spark, data_dir, "weather_facts"))
    query = (landed_stream(spark, table_path(data_dir, "responses")).writeStream
             .foreachBatch(load.process)
             .option("checkpointLocation", f"{root}/_checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return load.added_facts()


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for the two streaming results.

INCREMENTAL_LOAD_SQL = f"""
WITH kept AS ({kept_responses_sql()}),
firsts AS (
  SELECT city_id, city_name, state, json_extract_string(doc, '$.sys.country') AS country,
    CAST(json_extract_string(doc, '$.coord.lat') AS DOUBLE) AS lat,
    CAST(json_extract_string(doc, '$.coord.lon') AS DOUBLE) AS lon
  FROM kept QUALIFY row_number() OVER (PARTITION BY city_id ORDER BY ingest_seq) = 1),
lasts AS (
  SELECT city_id, body AS weather_json, retrieved_at FROM kept
  QUALIFY row_number() OVER (PARTITION BY city_id ORDER BY ingest_seq DESC) = 1),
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

STAGING_HISTORY_DIVERGENCE_SQL = f"""
WITH s AS ({INCREMENTAL_LOAD_SQL}),
h AS (SELECT * FROM ({HISTORY_APPEND_SQL}) a
      QUALIFY row_number() OVER (PARTITION BY city_id ORDER BY retrieved_at DESC) = 1)
SELECT city_id, s.retrieved_at AS staged_at, h.retrieved_at AS newest_history_at,
  coalesce(s.retrieved_at = h.retrieved_at AND s.weather_json = h.weather_json, false) AS in_step
FROM s FULL JOIN h USING (city_id)
"""

STREAMING_FACT_LOAD_SQL = f"""
SELECT * EXCLUDE (ingest_seq) FROM ({DISTINCT_OBSERVATIONS_SQL}) o
WHERE NOT EXISTS (SELECT 1 FROM weather_facts w
                  WHERE w.city_id = o.city_id AND w.datetime_id = o.datetime_id)
"""
