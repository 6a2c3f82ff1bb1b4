"""Landed responses: which to keep, and their typed fact readings.

A response is *kept* (usable) when its status is 200 and its body is one JSON
object.  Replayed landings repeat an ``ingest_seq`` with identical content; where
a result counts rows they are removed with a shuffle on ``ingest_seq``, which
spreads evenly whatever the city skew.  Where a result picks one row per key,
copies need no removal: the pick is the same either way.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.functions.json import (READINGS, REQUIRED_KEYS, cast_fails, first_weather, has_key,
                                    is_json_object, json_text, parse_payload, top_level_keys,
                                    typed_readings)
from stratus.operators.select import first_per_key
from stratus.sources.tables import read_responses


def with_document(responses: DataFrame, body: str = "body") -> DataFrame:
    """Add ``_keys`` (top-level keys), ``_is_object`` and ``_doc`` (parsed payload).

    The document is parsed in its own projection so later columns reuse one parse;
    Catalyst prunes the parse schema to the fields actually read.
    """
    keys = top_level_keys(F.col(body))
    return responses.select(
        "*",
        keys.alias("_keys"),
        is_json_object(F.col(body)).alias("_is_object"),
        parse_payload(F.col(body)).alias("_doc"),
    )


def is_kept() -> Column:
    """Status 200 with a body that is a JSON object."""
    return (F.col("status") == 200) & F.col("_is_object")


def kept_documents(responses: DataFrame, body: str = "body") -> DataFrame:
    """Kept responses with their parsed document (copies not removed)."""
    return with_document(responses, body).filter(is_kept())


def flatten(docs: DataFrame, keep: list[str]) -> DataFrame:
    """The ``keep`` columns plus ``datetime_id`` and the 14 typed readings.

    ``docs`` carries a parsed ``_doc``; any value that does not cast exactly to its
    column type fails the query.
    """
    with_item = docs.select(*keep, "_doc", first_weather(F.col("_doc")).alias("_w"))
    return with_item.select(*keep, *typed_readings(F.col("_doc"), F.col("_w")))


def fact_rows(responses: DataFrame) -> DataFrame:
    """One row per distinct kept response: ingest_seq, city_id, retrieved_at and readings.

    The object test and the parse run below the de-duplicating aggregate, the kept
    filter and the casts above it: Catalyst cannot push a filter on an aggregate's
    output down to the scan, so on a narrow input the key check runs after the spread
    instead of in the scan task, and a value of a refused body is never cast.
    """
    docs = with_document(responses.filter(F.col("status") == 200))
    cols = ["city_id", "retrieved_at", "_is_object", "_doc"]
    distinct = docs.groupBy("ingest_seq").agg(F.min(F.struct(*cols)).alias("_r")).select(
        "ingest_seq", *[F.col(f"_r.{c}").alias(c) for c in cols])
    kept = distinct.filter(F.col("_is_object"))
    return flatten(kept, ["ingest_seq", "city_id", "retrieved_at"])


def distinct_observations(responses: DataFrame) -> DataFrame:
    """One fact row per (city_id, datetime_id): the kept reading with the smallest ingest_seq.

    Rows without ``dt`` are dropped.  The pick is a map-side-combined aggregate, so
    the hot city and a much re-fetched observation do not land in one task whole.
    """
    docs = with_document(responses.filter(F.col("status") == 200))
    # A refused body gets no document, so none of its values is ever cast.
    safe = docs.select("ingest_seq", "city_id",
                       F.when(F.col("_is_object"), F.col("_doc")).alias("_doc"))
    flat = flatten(safe, ["ingest_seq", "city_id"])
    rest = [c for c in flat.columns if c not in ("city_id", "datetime_id")]
    # Conditional pick, filtered on the aggregate's output: a filter on datetime_id
    # (a grouping key) would be pushed below the aggregate into the scan.
    pick = F.min(F.when(F.col("datetime_id").isNotNull(), F.struct(*rest))).alias("_p")
    picked = flat.groupBy("city_id", "datetime_id").agg(pick).filter(F.col("_p").isNotNull())
    return picked.select("city_id", "datetime_id", *[F.col(f"_p.{c}").alias(c) for c in rest])


def fact_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each kept response flattened to the sixteen typed fact columns, keyed by ingest_seq.

    Values go through their JSON text and an exact cast: a quoted ``"60"`` gives 60,
    while ``60.5`` or ``true`` in an int column fails the query.  Absent paths, JSON
    null and an empty or non-array ``weather`` give NULL.
    """
    rows = fact_rows(read_responses(spark, data_dir))
    return rows.drop("retrieved_at")


def payload_missing_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept documents lacking a required top-level key (main, wind or weather).

    A key holding JSON null, ``{}`` or ``[]`` counts as present; names are case
    sensitive.  One row per response, with a flag per missing key.
    """
    body = F.col("body")
    docs = read_responses(spark, data_dir).filter(F.col("status") == 200).select(
        "ingest_seq", "city_id", is_json_object(body).alias("_kept"),
        *[(~has_key(top_level_keys(body), k)).alias(f"missing_{k}") for k in REQUIRED_KEYS])
    flags = [F.col(f"missing_{k}") for k in REQUIRED_KEYS]
    distinct = docs.groupBy("ingest_seq").agg(
        F.min(F.struct("city_id", "_kept", *flags)).alias("_r")).select("ingest_seq", "_r.*")
    # Filtered above the de-duplication, so the key checks are not pushed into the scan.
    any_missing = flags[0] | flags[1] | flags[2]
    return distinct.filter(F.col("_kept") & any_missing).drop("_kept")


def cast_failures(docs: DataFrame) -> DataFrame:
    """Per document, the readings whose JSON value does not cast exactly to its column.

    ``docs`` carries ``ingest_seq``, ``city_id``, ``body`` and a parsed ``_doc``.  The
    readings are checked inside one array and only the failing ones are
    exploded, so a clean document produces no rows.
    """
    with_item = docs.select("ingest_seq", "city_id", "body", "_doc",
                            first_weather(F.col("_doc")).alias("_w"))
    checks = [F.struct(F.lit(r.path).alias("path"),
                       r.raw(F.col("_doc"), F.col("_w")).alias("leaf"),
                       cast_fails(r.raw(F.col("_doc"), F.col("_w")), r.data_type).alias("bad"))
              for r in READINGS if r.data_type != "string"]
    failing = F.filter(F.array(*checks), lambda c: c["bad"])
    exploded = with_item.select("ingest_seq", "city_id", "body", F.explode(failing).alias("_c"))
    # The documents of failing values only are read again for their JSON text.
    text = F.coalesce(*[F.when(F.col("_c.path") == r.path, json_text(F.col("body"), r, F.col("_c.leaf")))
                        for r in READINGS if r.data_type != "string"])
    return exploded.select("ingest_seq", "city_id", "_c.path", text.alias("raw_value"))


def payload_cast_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine report of document values that cannot be cast exactly to their fact types.

    An empty result means :func:`fact_flatten` cannot fail on casts.
    """
    docs = with_document(read_responses(spark, data_dir).filter(F.col("status") == 200))
    # A refused body gets no document and so no failing readings; no filter on the
    # object test is needed, which would otherwise be pushed into the scan.
    docs = docs.select("ingest_seq", "city_id", "body",
                       F.when(F.col("_is_object"), F.col("_doc")).alias("_doc"))
    return cast_failures(docs).dropDuplicates(["ingest_seq", "path"])


_JSON_TYPES = {dict: "object", list: "array", str: "string", bool: "boolean", type(None): "null"}


def document_paths(body: str) -> set[tuple[str, str]]:
    """The distinct (path, JSON type) pairs inside one JSON object.

    Member names are joined by ``.``, and ``[]`` stands for any element of an array. Of a
    member named twice the last value counts.
    """
    found = set()
    # Numbers are only told apart from other values, so any length of them is fine.
    open_values = [("", json.loads(body, strict=False, parse_int=float))]
    while open_values:
        path, value = open_values.pop()
        if path:
            found.add((path, _JSON_TYPES.get(type(value), "number")))
        if isinstance(value, dict):
            open_values += [(f"{path}.{k}" if path else k, v) for k, v in value.items()]
        elif isinstance(value, list):
            open_values += [(f"{path}[]", v) for v in value]
    return found


def path_inventory(responses: DataFrame) -> DataFrame:
    """Every field of the kept documents with its types, documents and first and last retrieval.

    Nested documents of unknown shape are walked in Arrow batches, and each batch is reduced
    to its distinct paths before anything is shuffled.
    """
    rows = responses.filter(F.col("status") == 200).select(
        "ingest_seq", "retrieved_at", F.when(is_json_object(F.col("body")), F.col("body")).alias("body"))
    distinct = rows.dropDuplicates(["ingest_seq"]).select("retrieved_at", "body")

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            seen: dict[tuple[str, str], list] = {}
            for at, body in zip(batch["retrieved_at"], batch["body"]):
                for key in document_paths(body) if body is not None else ():
                    entry = seen.setdefault(key, [0, at, at])
                    entry[:] = entry[0] + 1, min(entry[1], at), max(entry[2], at)
            yield pd.DataFrame([(*key, *entry) for key, entry in seen.items()],
                               columns=["path", "json_type", "n", "first", "last"])

    counted = distinct.mapInPandas(
        count, "path STRING, json_type STRING, n BIGINT, first TIMESTAMP_NTZ, last TIMESTAMP_NTZ")
    return counted.groupBy("path", "json_type").agg(
        F.sum("n").alias("documents"), F.min("first").alias("first_retrieved_at"),
        F.max("last").alias("last_retrieved_at"))


def payload_path_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inventory of every field in the landed documents, to notice when the provider adds,
    drops or retypes one."""
    return path_inventory(read_responses(spark, data_dir))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, over the input tables registered as views by name).
# It states the same results from the source columns with DuckDB's own JSON
# functions, independently of the Spark code above.

def distinct_responses_sql(source: str = "responses") -> str:
    """Each ingest_seq once, with the body as JSON (NULL when it is not valid JSON)."""
    return f"SELECT DISTINCT ON (ingest_seq) *, try_cast(body AS JSON) AS doc FROM {source}"


def kept_responses_sql(source: str = "responses") -> str:
    """Kept responses: status 200 and a body that is one JSON object."""
    return (f"SELECT * FROM ({distinct_responses_sql(source)}) r "
            "WHERE status = 200 AND json_type(doc) = 'OBJECT'")


def _reading_sql(column: str, path: str, data_type: str, doc: str) -> str:
    text = f"json_extract_string({doc}, '$.{path}')"
    sql_type = {"bigint": "BIGINT", "double": "DOUBLE", "int": "INTEGER"}.get(data_type)
    return f"{text} AS {column}" if sql_type is None else f"CAST({text} AS {sql_type}) AS {column}"


def fact_select_sql(doc: str = "doc") -> str:
    """The 15 document readings as a DuckDB select list over JSON expression ``doc``."""
    return ",\n  ".join(_reading_sql(r.column, r.path, r.data_type, doc) for r in READINGS)


# Every distinct kept response with its retrieval time and typed readings.
FACT_ROWS_SQL = f"""
SELECT ingest_seq, city_id, retrieved_at,
  {fact_select_sql()}
FROM ({kept_responses_sql()}) k
"""

# fact_flatten: one row per kept response.
FACT_FLATTEN_SQL = f"SELECT * EXCLUDE (retrieved_at) FROM ({FACT_ROWS_SQL}) f"

# Distinct observations: per (city_id, datetime_id) the smallest ingest_seq.
DISTINCT_OBSERVATIONS_SQL = f"""
SELECT * FROM ({FACT_FLATTEN_SQL}) f
WHERE datetime_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY city_id, datetime_id ORDER BY ingest_seq) = 1
"""

PAYLOAD_MISSING_KEYS_SQL = f"""
WITH k AS (SELECT ingest_seq, city_id, json_keys(doc) AS keys FROM ({kept_responses_sql()}) r)
SELECT ingest_seq, city_id, NOT list_contains(keys, 'main') AS missing_main,
  NOT list_contains(keys, 'wind') AS missing_wind,
  NOT list_contains(keys, 'weather') AS missing_weather
FROM k
WHERE NOT (list_contains(keys, 'main') AND list_contains(keys, 'wind')
           AND list_contains(keys, 'weather'))
"""
