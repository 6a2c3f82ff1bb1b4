"""Quality gates: named counts computed in one pass, reported, then enforced.

A gate is an ordered list of named checks.  All counts come from one aggregate
(so a gate scans its input once), the report is a small DataFrame, and only that
report reaches the driver when :func:`enforce` raises on the first failure.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class QualityCheckFailed(RuntimeError):
    """A gate found a positive count; carries the check name and its count."""

    def __init__(self, check: str, value: int):
        super().__init__(f"quality check failed: {check} = {value}")
        self.check = check
        self.value = value


def in_range(value: Column, low: float, high: float) -> Column:
    """False only when the value lies outside [low, high]; bounds and NULL pass."""
    return F.coalesce(value.between(low, high), F.lit(True))


def missing_any_key(keys: Column, required: tuple[str, ...]) -> Column:
    """Whether a top-level key array lacks any of ``required`` (NULL keys lack all)."""
    wanted = F.array(*[F.lit(k) for k in required])
    return F.size(F.array_except(wanted, F.coalesce(keys, F.array().cast("array<string>")))) > 0


def ordered_report(counts: DataFrame, checks: list[tuple[str, str]]) -> DataFrame:
    """Turn a one-row DataFrame of counts into ``(position, check_name, value, passed,
    first_failure)``; ``checks`` maps report names to count columns, in order."""
    first_failed = F.coalesce(*[F.when(F.col(column) > 0, F.lit(i + 1))
                                for i, (_, column) in enumerate(checks)])
    stacked = counts.select(first_failed.alias("_first"), F.explode(F.array(*[
        F.struct(F.lit(i + 1).alias("position"), F.lit(name).alias("check_name"),
                 F.col(column).cast("bigint").alias("value"))
        for i, (name, column) in enumerate(checks)])).alias("_c")).select("_first", "_c.*")
    return stacked.select(
        F.col("position").cast("int").alias("position"), "check_name", "value",
        (F.col("value") == 0).alias("passed"),
        F.coalesce(F.col("position") == F.col("_first"), F.lit(False)).alias("first_failure"))


def enforce(report: DataFrame) -> DataFrame:
    """Raise :class:`QualityCheckFailed` for the first failing check of a report."""
    failed = (report.filter(~F.col("passed")).orderBy("position")
              .select("check_name", "value").limit(1).collect())
    if failed:
        raise QualityCheckFailed(failed[0]["check_name"], int(failed[0]["value"]))
    return report
