"""Key, not-null and parent constraints, checked as DataFrame operations.

Parquet enforces none of them, so a batch is checked before it is written.  The
counts come from joins with presence flags and one aggregate, never a per-row loop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_default(df: DataFrame, column: str, value) -> DataFrame:
    """Fill a column the input omits with a default, such as the load clock.

    A column the input carries is kept as it is, NULLs included, as a database
    applies a column default only to an omitted column.
    """
    return df if column in df.columns else df.withColumn(column, value)


def violation_counts(batch: DataFrame, key: list[str], target: DataFrame | None = None,
                     parents: dict[str, tuple[DataFrame, str]] | None = None,
                     not_null: list[str] | None = None) -> DataFrame:
    """One row per constraint: ``(constraint_name, violations)``.

    - ``null_key``: rows with a NULL in any of ``not_null``;
    - ``duplicate_in_batch``: rows with a non-NULL key minus distinct such keys;
    - ``exists_in_target``: rows whose key occurs in ``target``;
    - one row per entry of ``parents`` (name -> (parent table, column)): rows with a
      non-NULL column value the parent lacks.
    """
    not_null = not_null or []
    parents = parents or {}
    flagged = batch
    if target is not None:
        keys = target.select(*key).distinct().withColumn("_in_target", F.lit(True))
        flagged = flagged.join(keys, on=key, how="left")
    for i, (name, (parent, column)) in enumerate(parents.items()):
        ids = parent.select(column).distinct().withColumn(f"_parent_{i}", F.lit(True))
        flagged = flagged.join(ids, on=column, how="left")

    key_present = F.lit(True)
    for c in key:
        key_present = key_present & F.col(c).isNotNull()
    null_any = F.lit(False)
    for c in not_null:
        null_any = null_any | F.col(c).isNull()

    aggs = [F.count_if(null_any).alias("null_key"),
            F.count_if(key_present).alias("_keyed"),
            F.count_distinct(*[F.col(c) for c in key]).alias("_distinct")]
    if target is not None:
        aggs.append(F.count_if(F.col("_in_target").isNotNull()).alias("exists_in_target"))
    for i, (name, (_, column)) in enumerate(parents.items()):
        aggs.append(F.count_if(F.col(column).isNotNull()
                               & F.col(f"_parent_{i}").isNull()).alias(name))
    totals = flagged.agg(*aggs).select(
        "*", (F.col("_keyed") - F.col("_distinct")).alias("duplicate_in_batch"))
    names = ["null_key", "duplicate_in_batch"]
    if target is not None:
        names.append("exists_in_target")
    names += list(parents)
    return totals.select(*[F.col(n).cast("bigint").alias(n) for n in names]).unpivot(
        [], names, "constraint_name", "violations")
