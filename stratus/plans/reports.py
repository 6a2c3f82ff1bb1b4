"""Reports over landed responses, observations and history.

*Observations* are the distinct (city_id, datetime_id) readings, the first landed
(smallest ingest_seq) winning.  Each report is one or two aggregations with
map-side combining; none gathers a whole city into one task, so the city that
holds a large share of the rows costs no more than its share.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratus.functions.json import is_json_object, observed_text
from stratus.functions.time import epoch_seconds, seconds_between, utc_from_epoch
from stratus.operators.quality import in_range
from stratus.plans.checks import TEMPERATURE_RANGE
from stratus.plans.responses import (DISTINCT_OBSERVATIONS_SQL, FACT_FLATTEN_SQL, FACT_ROWS_SQL,
                                     distinct_observations, distinct_responses_sql, fact_rows)
from stratus.plans.staging import HISTORY_APPEND_SQL, HISTORY_REJECTS_SQL, split_history
from stratus.sources.tables import read_responses, read_table

# Rank accuracy of the quantile sketch: rank error at most n / accuracy, a tenth of the
# 1% of n that the report allows, with a sketch a tenth the size of the default.
QUANTILE_ACCURACY = 1_000


def _observations(spark: SparkSession, data_dir: str) -> DataFrame:
    return distinct_observations(read_responses(spark, data_dir))


def _plausible(df: DataFrame) -> DataFrame:
    t = F.col("temperature")
    return df.filter(t.isNotNull() & in_range(t, *TEMPERATURE_RANGE))


def plausible_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct observations whose temperature is known and plausible."""
    return _plausible(_observations(spark, data_dir))


def _utc_day(seconds_col: str = "datetime_id") -> F.Column:
    return F.to_date(utc_from_epoch(F.col(seconds_col)))


def daily_city_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per city and UTC day: observations, plausible readings and their min/max/avg."""
    obs = _observations(spark, data_dir).select(
        "city_id", _utc_day().alias("day"), "temperature")
    t = F.col("temperature")
    plausible = t.isNotNull() & in_range(t, *TEMPERATURE_RANGE)
    valid = F.when(plausible, t)
    return obs.groupBy("city_id", "day").agg(
        F.count(F.lit(1)).alias("observations"), F.count_if(plausible).alias("readings"),
        F.min(valid).alias("min_temperature"), F.max(valid).alias("max_temperature"),
        F.avg(valid).alias("avg_temperature"))


def hourly_condition_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct observations per UTC date, hour and main condition (NULL a group)."""
    obs = _observations(spark, data_dir).select(
        "city_id", utc_from_epoch(F.col("datetime_id")).alias("_at"), "weather_main")
    return obs.groupBy(F.to_date("_at").alias("day"), F.hour("_at").alias("hour"),
                       "weather_main").agg(
        F.count(F.lit(1)).alias("observations"), F.count_distinct("city_id").alias("cities"))


def city_temperature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per city: exact count and sketched median and 90th percentile of plausible temperatures.

    ``percentile_approx`` keeps a bounded sketch per city and merges sketches
    across partitions, so its memory does not grow with the city's row count.
    """
    obs = plausible_observations(spark, data_dir)
    q = F.percentile_approx("temperature", [0.5, 0.9], QUANTILE_ACCURACY)
    return obs.groupBy("city_id").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "city_id", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))


def usable_responses(responses: DataFrame) -> DataFrame:
    """Status 200 with a JSON object body."""
    return responses.filter((F.col("status") == 200) & is_json_object(F.col("body")))


def approx_distinct_cities_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landing date: usable rows and distinct cities.

    Rows are first counted per date and city, which combines before the shuffle, so the
    count of cities is exact at every size and no date's rows meet in one task.
    """
    rows = read_responses(spark, data_dir).filter(F.col("status") == 200).select(
        "ingest_seq", "city_id", F.to_date("landed_at").alias("landing_date"),
        is_json_object(F.col("body")).alias("_usable"))
    # Filtered above the de-duplication, so the object test is not pushed into the scan.
    usable = rows.dropDuplicates(["ingest_seq"]).filter(F.col("_usable"))
    cities = usable.groupBy("landing_date", "city_id").agg(F.count(F.lit(1)).alias("_rows"))
    return cities.groupBy("landing_date").agg(
        F.sum("_rows").alias("usable_rows"), F.count(F.lit(1)).alias("approx_cities"))


def hottest_observations_top_k(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` hottest plausible observations, ties by city_id then datetime_id.

    The ordered limit keeps ``k`` rows per partition before the final merge.
    """
    order = [F.col("temperature").desc(), F.col("city_id").asc(), F.col("datetime_id").asc()]
    top = (plausible_observations(spark, data_dir)
           .select("city_id", "datetime_id", "temperature", "weather_main")
           .orderBy(*order).limit(k))
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"),
                      "city_id", "datetime_id", "temperature", "weather_main")


# An observation this much older than its retrieval counts as stale.
STALE_LAG_SECONDS = 3600


def observation_lag_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per city: how far observation time trails retrieval time, and how often > 1 hour."""
    rows = fact_rows(read_responses(spark, data_dir)).filter(F.col("datetime_id").isNotNull())
    lag = (epoch_seconds(F.col("retrieved_at")) - F.col("datetime_id")).alias("lag")
    return rows.select("city_id", lag).groupBy("city_id").agg(
        F.count(F.lit(1)).alias("fetches"),
        F.count_if(F.col("lag") > STALE_LAG_SECONDS).alias("stale_fetches"),
        F.max("lag").alias("max_lag_seconds"), F.avg("lag").alias("avg_lag_seconds"))


def repeated_observation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per city: history rows, distinct observations, rows repeating one, rows without dt."""
    history = split_history(read_responses(spark, data_dir))[0]
    dt_value = observed_text(F.col("weather_json")).try_cast("bigint")
    rows = history.select("city_id", dt_value.alias("dt"))
    return rows.groupBy("city_id").agg(
        F.count(F.lit(1)).alias("history_rows"),
        F.count_distinct("dt").alias("observations"),
        (F.count("dt") - F.count_distinct("dt")).alias("repeated_rows"),
        F.count_if(F.col("dt").isNull()).alias("missing_dt"))


def reading_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observations fetched with differing temperatures: first kept and last dropped value."""
    rows = fact_rows(read_responses(spark, data_dir)).filter(F.col("datetime_id").isNotNull())
    groups = rows.groupBy("city_id", "datetime_id").agg(
        F.count(F.lit(1)).alias("fetches"),
        F.count_distinct("temperature").alias("distinct_temperatures"),
        F.min_by("temperature", "ingest_seq").alias("first_temperature"),
        F.max_by("temperature", "ingest_seq").alias("last_temperature"))
    return groups.filter(F.col("distinct_temperatures") >= 2)


def unpolled_watch_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Watched cities that never got a usable response, with attempts and last status."""
    responses = read_responses(spark, data_dir)
    per_city = (responses.select(
        "ingest_seq", "city_id", "retrieved_at", "status",
        ((F.col("status") == 200) & is_json_object(F.col("body"))).alias("_usable"))
        .dropDuplicates(["ingest_seq"])
        .groupBy("city_id").agg(
            F.count(F.lit(1)).alias("attempts"),
            F.max(F.struct("retrieved_at", "ingest_seq", "status")).alias("_last"),
            F.max(F.col("_usable").cast("int")).alias("_any_usable")))
    watch = read_table(spark, data_dir, "watch_list").select("city_id", "city_name")
    joined = watch.join(per_city, "city_id", "left")
    return joined.filter(F.coalesce(F.col("_any_usable"), F.lit(0)) == 0).select(
        "city_id", "city_name", F.coalesce(F.col("attempts"), F.lit(0)).alias("attempts"),
        F.col("_last.status").alias("last_status"))


# Width of the time slices that observation_gaps orders independently.
GAP_SLICE_SECONDS = 86_400


def observation_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per city with two or more observation times: the longest gap between consecutive times.

    Times are cut into day slices; consecutive gaps are found inside each
    (city, slice) and between the last time of one non-empty slice and the first
    of the next, so no task orders a whole city's history.
    """
    times = (fact_rows(read_responses(spark, data_dir))
             .select("city_id", F.col("datetime_id").alias("t"))
             .filter(F.col("t").isNotNull()).distinct()
             .withColumn("slice", F.floor(F.col("t") / GAP_SLICE_SECONDS)))
    inner_w = Window.partitionBy("city_id", "slice").orderBy("t")
    inner = (times.withColumn("prev", F.lag("t").over(inner_w))
             .filter(F.col("prev").isNotNull())
             .select("city_id", "prev", (F.col("t") - F.col("prev")).alias("gap")))
    slices = times.groupBy("city_id", "slice").agg(
        F.min("t").alias("first_t"), F.max("t").alias("last_t"), F.count(F.lit(1)).alias("n"))
    slice_w = Window.partitionBy("city_id").orderBy("slice")
    across = (slices.withColumn("prev", F.lag("last_t").over(slice_w))
              .filter(F.col("prev").isNotNull())
              .select("city_id", "prev", (F.col("first_t") - F.col("prev")).alias("gap")))
    best = inner.unionByName(across).groupBy("city_id").agg(
        F.max(F.struct("gap", (-F.col("prev")).alias("neg_prev"))).alias("_g"))
    counts = slices.groupBy("city_id").agg(F.sum("n").alias("observations"))
    return counts.join(best, "city_id", "inner").select(
        "city_id", F.col("observations").cast("bigint"),
        F.col("_g.gap").alias("longest_gap_seconds"),
        (-F.col("_g.neg_prev")).alias("gap_start"))


def history_daily_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC retrieval date of the history: rows, cities and payload bytes."""
    history = split_history(read_responses(spark, data_dir))[0]
    size = F.octet_length("weather_json")
    return history.groupBy(F.to_date("retrieved_at").alias("retrieval_date")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("city_id").alias("cities"),
        F.sum(size).cast("bigint").alias("payload_bytes"),
        F.max(size).cast("bigint").alias("max_payload_bytes"))


def condition_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Description spellings per condition code, with counts and the most common marked.

    Ties go to the smallest description by code point; NULL ranks last.
    """
    rows = fact_rows(read_responses(spark, data_dir)).filter(F.col("weather_id").isNotNull())
    groups = rows.groupBy("weather_id", "weather_description").agg(
        F.count(F.lit(1)).alias("rows"))
    description = F.col("weather_description")
    winner = groups.groupBy("weather_id").agg(F.min(F.struct(
        (-F.col("rows")).alias("_neg_rows"), description.isNull().alias("_is_null"),
        description.alias("_d"))).alias("_w"))
    return groups.join(winner, "weather_id").select(
        "weather_id", "weather_description", "rows",
        description.eqNullSafe(F.col("_w._d")).alias("most_common"))


def fetch_error_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per polled city: fetches that succeeded, failed by status, in transport, or were unreadable."""
    rows = read_responses(spark, data_dir).select(
        "ingest_seq", "city_id", "status",
        is_json_object(F.col("body")).alias("_object")).dropDuplicates(["ingest_seq"])
    status = F.col("status")
    return rows.groupBy("city_id").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if((status == 200) & F.col("_object")).alias("ok"),
        F.count_if((status == 200) & ~F.col("_object")).alias("unreadable"),
        F.count_if(status.isNotNull() & (status != 200)).alias("http_errors"),
        F.count_if(status.isNull()).alias("transport_errors"),
    ).withColumn("error_rate", (F.col("requests") - F.col("ok")) / F.col("requests"))


def late_landing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landing date: rows, rows retrieved on an earlier day, largest delay, cities."""
    rows = (read_responses(spark, data_dir)
            .select("ingest_seq", "city_id", "retrieved_at", "landed_at")
            .dropDuplicates(["ingest_seq"]))
    landing = F.to_date("landed_at")
    return rows.groupBy(landing.alias("landing_date")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.to_date("retrieved_at") < landing).alias("late_rows"),
        F.max(seconds_between(F.col("retrieved_at"), F.col("landed_at"))).alias("max_delay_seconds"),
        F.count_distinct("city_id").alias("cities"))


def quarantine_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landing date and reject reason: responses the history append refuses, and cities.

    Watches the quarantine: a jump in ``http_status`` or ``undecodable`` rows on a
    date points at the provider, ``duplicate_key`` at the poller.
    """
    responses = read_responses(spark, data_dir)
    rejects = split_history(responses)[1]
    landed = responses.select("ingest_seq", "landed_at").dropDuplicates(["ingest_seq"])
    return (rejects.join(landed, "ingest_seq")
            .groupBy(F.to_date("landed_at").alias("landing_date"), "reason")
            .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("city_id").alias("cities")))


def fact_coverage_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day from the first to the last stored fact: cities watched by then, and how
    many of them have a fact row that day.

    A city counts from the day it was added. Days without any fact row are listed, too.
    Watched counts are running totals over dates, so no city-by-day pairs are formed.
    """
    watch = read_table(spark, data_dir, "watch_list").select("city_id", "added_on")
    facts = read_table(spark, data_dir, "weather_facts").select("city_id", _utc_day().alias("day"))
    covered = (facts.join(watch, "city_id").filter(F.col("added_on") <= F.col("day"))
               .groupBy("day", "city_id").agg(F.lit(1).alias("_one"))
               .groupBy("day").agg(F.count("_one").alias("_covered")))
    span = facts.agg(F.min("day").alias("_first"), F.max("day").alias("_last"))
    days = span.filter(F.col("_first").isNotNull()).select(
        F.explode(F.sequence("_first", "_last")).alias("day"))
    added = watch.groupBy(F.col("added_on").alias("day")).agg(F.count(F.lit(1)).alias("_added"))
    running = (days.withColumn("_listed", F.lit(True)).join(added, "day", "full_outer")
               .withColumn("watched", F.coalesce(F.sum("_added").over(
                   Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)), F.lit(0))))
    out = running.filter("_listed").join(covered, "day", "left")
    count = F.coalesce("_covered", F.lit(0))
    return out.select("day", F.col("watched").cast("bigint").alias("watched_cities"),
                      count.cast("bigint").alias("covered_cities"),
                      (F.col("watched") - count).cast("bigint").alias("uncovered_cities"))


def missed_run_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days between the first and the last successful daily run that have none, how long the
    last success was ago, and the stored facts observed on them.

    Only dates are ordered, one row each.
    """
    runs = read_table(spark, data_dir, "audit_log").filter(F.col("status") == "SUCCESS")
    covered = runs.select(F.to_date("load_time").alias("_day")).filter(F.col("_day").isNotNull()).distinct()
    gaps = covered.withColumn("_next", F.lead("_day").over(Window.orderBy("_day"))).filter(
        F.datediff("_next", "_day") > 1)
    missed = gaps.select("_day", F.explode(F.sequence(
        F.date_add("_day", 1), F.date_sub("_next", 1))).alias("run_date"))
    facts = (read_table(spark, data_dir, "weather_facts")
             .groupBy(_utc_day().alias("run_date"), "city_id").agg(F.count(F.lit(1)).alias("_rows"))
             .groupBy("run_date").agg(F.sum("_rows").alias("_rows"), F.count("city_id").alias("_cities")))
    return missed.join(facts, "run_date", "left").select(
        "run_date", F.datediff("run_date", "_day").alias("days_since_success"),
        F.coalesce("_rows", F.lit(0)).cast("bigint").alias("fact_rows"),
        F.coalesce("_cities", F.lit(0)).cast("bigint").alias("cities"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for the exact reports above.  The two sketch-based
# reports (quantiles, approximate distinct cities) are tested by their error bounds.

DAILY_CITY_TEMPERATURE_SQL = f"""
WITH v AS (
  SELECT city_id, CAST(make_timestamp(datetime_id * 1000000) AS DATE) AS day,
    CASE WHEN temperature BETWEEN -80 AND 150 THEN temperature END AS t
  FROM ({DISTINCT_OBSERVATIONS_SQL}) o)
SELECT city_id, day, count(*) AS observations, count(t) AS readings,
  min(t) AS min_temperature, max(t) AS max_temperature, avg(t) AS avg_temperature
FROM v GROUP BY city_id, day
"""

HOURLY_CONDITION_COUNTS_SQL = f"""
WITH v AS (SELECT city_id, make_timestamp(datetime_id * 1000000) AS obs_at, weather_main
           FROM ({DISTINCT_OBSERVATIONS_SQL}) o)
SELECT CAST(obs_at AS DATE) AS day, CAST(hour(obs_at) AS INTEGER) AS hour, weather_main,
  count(*) AS observations, count(DISTINCT city_id) AS cities
FROM v GROUP BY ALL
"""

HOTTEST_OBSERVATIONS_TOP_K_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY temperature DESC, city_id, datetime_id) AS INTEGER)
    AS rank,
  city_id, datetime_id, temperature, weather_main
FROM ({DISTINCT_OBSERVATIONS_SQL}) o
WHERE temperature BETWEEN -80 AND 150
ORDER BY rank LIMIT 20
"""

OBSERVATION_LAG_REPORT_SQL = f"""
WITH v AS (SELECT city_id, epoch_us(retrieved_at) // 1000000 - datetime_id AS lag
           FROM ({FACT_ROWS_SQL}) f WHERE datetime_id IS NOT NULL)
SELECT city_id, count(*) AS fetches, count(*) FILTER (WHERE lag > 3600) AS stale_fetches,
  max(lag) AS max_lag_seconds, avg(lag) AS avg_lag_seconds
FROM v GROUP BY city_id
"""

REPEATED_OBSERVATION_REPORT_SQL = f"""
WITH v AS (SELECT city_id, CAST(json_extract_string(weather_json, '$.dt') AS BIGINT) AS dt
           FROM ({HISTORY_APPEND_SQL}) h)
SELECT city_id, count(*) AS history_rows, count(DISTINCT dt) AS observations,
  count(dt) - count(DISTINCT dt) AS repeated_rows,
  count(*) FILTER (WHERE dt IS NULL) AS missing_dt
FROM v GROUP BY city_id
"""

READING_CORRECTIONS_SQL = f"""
SELECT city_id, datetime_id, count(*) AS fetches,
  count(DISTINCT temperature) AS distinct_temperatures,
  first(temperature ORDER BY ingest_seq) AS first_temperature,
  first(temperature ORDER BY ingest_seq DESC) AS last_temperature
FROM ({FACT_FLATTEN_SQL}) f
WHERE datetime_id IS NOT NULL
GROUP BY city_id, datetime_id
HAVING count(DISTINCT temperature) >= 2
"""

UNPOLLED_WATCH_CITIES_SQL = f"""
WITH per AS (
  SELECT city_id, count(*) AS attempts,
    first(status ORDER BY retrieved_at DESC, ingest_seq DESC) AS last_status,
    bool_or(status = 200 AND json_type(doc) = 'OBJECT') AS any_usable
  FROM ({distinct_responses_sql()}) r GROUP BY city_id)
SELECT w.city_id, w.city_name, coalesce(p.attempts, 0) AS attempts,
  CAST(p.last_status AS INTEGER) AS last_status
FROM watch_list w LEFT JOIN per p ON w.city_id = p.city_id
WHERE NOT coalesce(p.any_usable, false)
"""

OBSERVATION_GAPS_SQL = f"""
WITH t AS (SELECT DISTINCT city_id, datetime_id AS t FROM ({FACT_FLATTEN_SQL}) f
           WHERE datetime_id IS NOT NULL),
g AS (SELECT city_id, lag(t) OVER (PARTITION BY city_id ORDER BY t) AS prev, t FROM t)
SELECT city_id, (SELECT count(*) FROM t t2 WHERE t2.city_id = g.city_id) AS observations,
  max(t - prev) AS longest_gap_seconds,
  first(prev ORDER BY t - prev DESC, prev) AS gap_start
FROM g WHERE prev IS NOT NULL GROUP BY city_id
"""

HISTORY_DAILY_VOLUME_SQL = f"""
SELECT CAST(retrieved_at AS DATE) AS retrieval_date, count(*) AS rows,
  count(DISTINCT city_id) AS cities, CAST(sum(strlen(weather_json)) AS BIGINT) AS payload_bytes,
  CAST(max(strlen(weather_json)) AS BIGINT) AS max_payload_bytes
FROM ({HISTORY_APPEND_SQL}) h GROUP BY ALL
"""

CONDITION_VARIANTS_SQL = f"""
WITH g AS (SELECT weather_id, weather_description, count(*) AS n
           FROM ({FACT_FLATTEN_SQL}) f WHERE weather_id IS NOT NULL GROUP BY ALL)
SELECT weather_id, weather_description, n AS "rows",
  row_number() OVER (PARTITION BY weather_id
                     ORDER BY n DESC, weather_description ASC NULLS LAST) = 1 AS most_common
FROM g
"""

FETCH_ERROR_RATES_SQL = f"""
WITH v AS (SELECT city_id, status, coalesce(json_type(doc) = 'OBJECT', false) AS obj
           FROM ({distinct_responses_sql()}) r)
SELECT city_id, count(*) AS requests,
  count(*) FILTER (WHERE status = 200 AND obj) AS ok,
  count(*) FILTER (WHERE status = 200 AND NOT obj) AS unreadable,
  count(*) FILTER (WHERE status IS NOT NULL AND status <> 200) AS http_errors,
  count(*) FILTER (WHERE status IS NULL) AS transport_errors,
  (count(*) - count(*) FILTER (WHERE status = 200 AND obj)) / count(*) AS error_rate
FROM v GROUP BY city_id
"""

LATE_LANDING_REPORT_SQL = f"""
SELECT CAST(landed_at AS DATE) AS landing_date, count(*) AS rows,
  count(*) FILTER (WHERE CAST(retrieved_at AS DATE) < CAST(landed_at AS DATE)) AS late_rows,
  max(CAST(floor((epoch_us(landed_at) - epoch_us(retrieved_at)) / 1e6) AS BIGINT))
    AS max_delay_seconds,
  count(DISTINCT city_id) AS cities
FROM ({distinct_responses_sql()}) r GROUP BY ALL
"""

QUARANTINE_DAILY_SUMMARY_SQL = f"""
WITH r AS ({HISTORY_REJECTS_SQL}),
l AS (SELECT DISTINCT ON (ingest_seq) ingest_seq, landed_at FROM responses)
SELECT CAST(l.landed_at AS DATE) AS landing_date, r.reason, count(*) AS "rows",
  count(DISTINCT r.city_id) AS cities
FROM r JOIN l ON r.ingest_seq = l.ingest_seq
GROUP BY ALL
"""

FACT_COVERAGE_BY_DAY_SQL = """
WITH f AS (SELECT city_id, CAST(make_timestamp(datetime_id * 1000000) AS DATE) AS day
           FROM weather_facts),
d AS (SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM f),
n AS (SELECT d.day,
        (SELECT count(*) FROM watch_list w WHERE w.added_on <= d.day) AS watched_cities,
        (SELECT count(DISTINCT f.city_id) FROM f JOIN watch_list w USING (city_id)
         WHERE f.day = d.day AND w.added_on <= d.day) AS covered_cities
      FROM d)
SELECT day, watched_cities, covered_cities, watched_cities - covered_cities AS uncovered_cities
FROM n
"""

MISSED_RUN_DAYS_SQL = """
WITH c AS (SELECT DISTINCT CAST(load_time AS DATE) AS d FROM audit_log
           WHERE status = 'SUCCESS' AND load_time IS NOT NULL),
days AS (SELECT CAST(unnest(generate_series(min(d), max(d), INTERVAL 1 DAY)) AS DATE) AS d FROM c),
f AS (SELECT CAST(make_timestamp(datetime_id * 1000000) AS DATE) AS d, count(*) AS n,
        count(DISTINCT city_id) AS cities FROM weather_facts GROUP BY 1)
SELECT days.d AS run_date,
  CAST(days.d - (SELECT max(d) FROM c WHERE c.d < days.d) AS INTEGER) AS days_since_success,
  coalesce(f.n, 0) AS fact_rows, coalesce(f.cities, 0) AS cities
FROM days LEFT JOIN f ON f.d = days.d WHERE days.d NOT IN (SELECT d FROM c)
"""
