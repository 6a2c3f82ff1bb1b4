"""Relational database tables through Spark's JDBC source.

Reads are split into ``num_partitions`` range queries on a numeric column, so a
large table is read in parallel rather than through one connection; writes
append.  Connection details are passed by the caller, never stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, url: str, table: str, properties: dict[str, str],
               partition_column: str | None = None, lower_bound: int | None = None,
               upper_bound: int | None = None, num_partitions: int | None = None) -> DataFrame:
    """Read a table, split on ``partition_column`` between the bounds when given."""
    if partition_column is None:
        return spark.read.jdbc(url, table, properties=properties)
    return spark.read.jdbc(url, table, column=partition_column, lowerBound=lower_bound,
                           upperBound=upper_bound, numPartitions=num_partitions,
                           properties=properties)


def append_table(df: DataFrame, url: str, table: str, properties: dict[str, str],
                 batch_size: int = 10_000) -> None:
    """Append rows in batched inserts (one connection per partition)."""
    options = dict(properties, batchsize=str(batch_size))
    df.write.jdbc(url, table, mode="append", properties=options)
