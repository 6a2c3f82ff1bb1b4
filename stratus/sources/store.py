"""A folder of Parquet tables that a load job reads and writes.

Append-only tables (history, facts, time dimension, audit, run log) only ever get
new files, so a failed write leaves them as they were.  The latest-state staging
table changes in place; each version is written to its own folder and becomes
current only when a row naming it is appended to the table's version log, so a
failed write leaves the previous version readable.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


_LOG_SCHEMA = "version BIGINT, path STRING"


def local_rows(spark: SparkSession, schema: str, row: tuple | None = None) -> DataFrame:
    """A table of one row, or none, that is part of the plan and needs no Python worker."""
    fields = T.StructType.fromDDL(schema).fields
    values = [F.lit(v).cast(f.dataType).alias(f.name) for v, f in zip(row or [None] * len(fields), fields)]
    rows = spark.sql("VALUES (0)").select(*values)
    return rows if row else rows.limit(0)


class TableStore:
    """Tables under one root folder, by name."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._versions: dict[str, tuple[int, str | None]] = {}
        self._created: set[str] = set()
        self._laid_out: set[str] = set()

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def create(self, name: str, schema: str, partition_by: list[str] | None = None, laid_out: bool = False) -> None:
        """Create the table empty if it does not exist yet (an existing one is untouched).

        Rows appended to a ``laid_out`` table come in the layout that its files should have.
        """
        if laid_out:
            self._laid_out.add(name)
        if name in self._created:
            return
        writer = local_rows(self.spark, schema).write.mode("ignore")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self.path(name))
        self._created.add(name)

    def read(self, name: str, schema: str) -> DataFrame:
        """The table's rows; an absent table is created empty first."""
        self.create(name, schema)
        return self.spark.read.schema(schema).parquet(self.path(name))

    def append(self, df: DataFrame, name: str, partition_by: list[str] | None = None) -> int:
        """Append rows and return how many the write itself produced."""
        if partition_by and name not in self._laid_out:
            # Rebalance on the partition columns: adaptive execution then writes files
            # of the advisory size per partition value, splitting a large day instead of
            # giving every task a small file in every day it holds.
            df = df.hint("rebalance", *partition_by)
        obs = Observation(f"append_{name}")
        observed = df.observe(obs, F.count(F.lit(1)).alias("rows"))
        writer = observed.write.mode("append")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self.path(name))
        return int(obs.get.get("rows", 0))

    def _log(self, name: str) -> DataFrame:
        return self.read(f"{name}/versions", _LOG_SCHEMA)

    def current_version(self, name: str) -> tuple[int, str | None]:
        """Number and folder of the committed version (0 and None when none).

        The log is read once per store; later commits through this store update the
        remembered version (one writer per table is assumed).
        """
        if name not in self._versions:
            row = self._log(name).orderBy(F.col("version").desc()).limit(1).collect()
            self._versions[name] = (int(row[0]["version"]), row[0]["path"]) if row else (0, None)
        return self._versions[name]

    def read_snapshot(self, name: str, schema: str) -> DataFrame:
        """The committed version of a snapshot table (empty when none)."""
        _, folder = self.current_version(name)
        if folder is None:
            return local_rows(self.spark, schema)
        return self.spark.read.schema(schema).parquet(folder)

    def write_snapshot(self, df: DataFrame, name: str) -> str:
        """Write a new version and commit it by appending to the version log."""
        version, _ = self.current_version(name)
        # Each attempt writes its own folder, so a retry after a failed write never
        # meets the folder that attempt left behind; only the log names the current one.
        folder = f"{self.path(name)}/v{version + 1:09d}-{uuid.uuid4().hex[:8]}"
        df.write.mode("errorifexists").parquet(folder)
        entry = local_rows(self.spark, _LOG_SCHEMA, (version + 1, folder))
        entry.write.mode("append").parquet(f"{self.path(name)}/versions")
        self._versions[name] = (version + 1, folder)
        return folder
