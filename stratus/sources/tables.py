"""Readers for the input tables, always with an explicit schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stratus import schemas
from stratus.operators.layout import spread


def table_path(data_dir: str, name: str) -> str:
    """Path of table ``name`` stored as ``<data_dir>/<name>.parquet``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the input tables of :data:`stratus.schemas.INPUT_TABLES`."""
    return spark.read.schema(schemas.INPUT_TABLES[name]).parquet(table_path(data_dir, name))


def read_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed API responses, spread on ``ingest_seq`` when the scan is narrow.

    Parsing the JSON bodies is the costly step of almost every query; see
    :func:`stratus.operators.layout.spread`.
    """
    return spread(read_table(spark, data_dir, "responses"), "ingest_seq")
