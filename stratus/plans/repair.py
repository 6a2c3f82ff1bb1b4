"""Repair of a fact table whose stored rows fail the fact gate."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus import schemas
from stratus.operators.merge import new_rows
from stratus.operators.quality import QualityCheckFailed, in_range
from stratus.plans.checks import HUMIDITY_RANGE, TEMPERATURE_RANGE, fact_report
from stratus.plans.facts import FACT_KEY
from stratus.plans.star import calendar_rows
from stratus.session import new_work_dir
from stratus.sources.catalog import city_dimension
from stratus.sources.store import TableStore
from stratus.sources.tables import read_table

# Equal rows can't be told apart, so the quarantine holds them once, with their number.
FACT_REJECTS = schemas.FACT + ", reason STRING, copies BIGINT"


def split_facts(facts: DataFrame, cities: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(good fact rows, one per key; removed rows with ``reason`` and ``copies``).

    Reasons, first applicable: temperature_range, humidity_range, unknown_city,
    duplicate_key. Of several good rows with one key the smallest by its columns stays. The
    good rows and the sum of ``copies`` together equal the number of rows given.
    """
    # Equal rows are counted before the join, so a hot key is reduced map-side.
    counted = facts.groupBy(*schemas.FACT_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    known = counted.join(cities.select("city_id", F.lit(True).alias("_known")), "city_id", "left")
    reason = (F.when(~in_range(F.col("temperature"), *TEMPERATURE_RANGE), "temperature_range")
              .when(~in_range(F.col("humidity"), *HUMIDITY_RANGE), "humidity_range")
              .when(F.col("_known").isNull(), "unknown_city"))
    judged = known.select(*schemas.FACT_COLUMNS, "copies", reason.alias("reason"))
    good = judged.filter(F.col("reason").isNull())
    row = F.struct(*schemas.FACT_COLUMNS)
    kept = good.groupBy(*FACT_KEY).agg(F.min(row).alias("_kept"))
    spare = (good.join(kept, FACT_KEY)
             .withColumn("copies", F.col("copies") - F.when(row.eqNullSafe(F.col("_kept")), 1).otherwise(0))
             .filter(F.col("copies") > 0).withColumn("reason", F.lit("duplicate_key")))
    columns = [*schemas.FACT_COLUMNS, "reason", "copies"]
    removed = judged.filter(F.col("reason").isNotNull()).select(*columns).unionByName(spare.select(*columns))
    return kept.select("_kept.*"), removed


def repair_facts(store: TableStore, facts: DataFrame, time_dim: DataFrame, cities: DataFrame) -> DataFrame:
    """Write the repaired facts to ``store`` as a new version and return them.

    Removed rows go to ``fact_rejects``, and calendar rows that the time dimension lacks to
    ``time_dim_added``. The repaired table becomes current once it is complete; the one given
    isn't changed. Raises :class:`QualityCheckFailed` if the result fails the fact gate.
    """
    kept, removed = split_facts(facts, cities)
    store.write_snapshot(removed, "fact_rejects")
    store.write_snapshot(kept, "repaired_facts")
    repaired = store.read_snapshot("repaired_facts", schemas.FACT)
    times = repaired.select("datetime_id").distinct()
    store.write_snapshot(calendar_rows(new_rows(time_dim, times, ["datetime_id"])), "time_dim_added")
    calendar = time_dim.unionByName(store.read_snapshot("time_dim_added", schemas.TIME_DIM))
    failed = fact_report(repaired, cities, calendar).filter("first_failure").first()
    if failed is not None:
        raise QualityCheckFailed(failed["check_name"], int(failed["value"]))
    return repaired


def fact_table_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair the stored facts, so that later daily loads can pass the fact gate again."""
    store = TableStore(spark, new_work_dir(spark, "fact_table_repair"))
    return repair_facts(store, read_table(spark, data_dir, "weather_facts"),
                        read_table(spark, data_dir, "time_dim"),
                        city_dimension(read_table(spark, data_dir, "city_list")))
