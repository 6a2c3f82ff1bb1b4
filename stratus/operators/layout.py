"""Partition layout helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: What one partition should hold at most when its rows are sorted.
PARTITION_BYTES = 128 << 20


def spread(df: DataFrame, key: str, min_partitions: int | None = None) -> DataFrame:
    """Hash-spread ``df`` on ``key`` when it has fewer partitions than the cluster's
    parallelism; otherwise return it unchanged.

    A source stored as a few large unsplittable files (one Parquet row group, say)
    scans as a few tasks, and every expensive per-row step after the scan (JSON
    parsing here) would then run on a few cores.  When the scan is already wide,
    no shuffle is added.  Spreading on a key that a later step groups or
    de-duplicates by lets that step reuse the partitioning.
    """
    wanted = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= wanted:
        return df
    return dealt(df, key, wanted)


def dealt(df: DataFrame, key: str, min_partitions: int | None = None) -> DataFrame:
    """``df`` hash-partitioned on ``key``, so that joins on it leave the rows where they are.

    A scan partition is a piece of compressed files, several times as large in memory. Each
    therefore makes four partitions, so their size stays the same when the input grows. Joins
    deal the rows anew if there are fewer partitions than the session's usual number.
    """
    wanted = min_partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(max(wanted, 4 * df.rdd.getNumPartitions()), key)


def distinct_by_day(df: DataFrame, day: str, key: str, days: int, size: int = 0) -> DataFrame:
    """One row per ``key``, in a layout to write by ``day``; all copies of a key have one day.

    One shuffle serves both: it deals each of the ``days`` to a share of the partitions, so
    that a partition holds few of them and a large day is spread. ``size`` is the number of
    bytes, if known; a large input gets more partitions than the session's usual number, as
    each is sorted in memory.
    """
    usual = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partitions = max(usual, size // PARTITION_BYTES)
    share = F.pmod(F.xxhash64(key), F.lit(max(1, 2 * partitions // max(1, days))))
    shared = df.withColumn("_share", share)
    shared = shared.repartition(partitions, day, "_share") if partitions > usual else shared.repartition(day, "_share")
    return shared.dropDuplicates([day, "_share", key]).drop("_share")
