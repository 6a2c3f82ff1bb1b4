"""The city catalog file: one JSON object per city, in file order.

Each record is ``{"id", "name", "state"?, "country", "coord": {"lon", "lat"}}``,
sometimes with extra keys, which are ignored.  The first record of an id wins.
An id written ``123.0`` is the integer 123.  An absent ``state`` becomes the empty
string while JSON null stays NULL.  Coordinates are kept as exact decimals of the
JSON numbers.  A record lacking id, name, country or coord (with lon and lat)
fails the whole read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stratus.functions.json import JSON_NUMBER, JSON_OPTIONS, has_key, is_json_object, top_level_keys
from stratus.operators.select import first_per_key

_DEC = T.DecimalType(38, 18)

# A city record; coord is kept as text so its own keys can be checked.
CITY_RECORD_SCHEMA = T.StructType([
    T.StructField("id", _DEC),
    T.StructField("name", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("coord", T.StringType()),
])
# Read as text, so that a value that is no number is noticed.
COORD_SCHEMA = T.StructType([T.StructField(n, T.StringType()) for n in ("lon", "lat")])


def _catalog_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines that hold a record, without the array's own brackets and commas, and their place."""
    lines = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"),
        F.monotonically_increasing_id().alias("line"),
        F.regexp_extract("value", r"^[\s\[,]*(.*?)[\s,\]]*$", 1).alias("record"))
    return lines.filter(F.col("record") != "")


def _numbered(rows: DataFrame, part: list[str], order: str) -> DataFrame:
    """(pos, record) rows, numbered from 0 through all parts in order.

    Records are numbered inside their part, and only the number of records of each part is
    summed up in one task.
    """
    inside = F.row_number().over(Window.partitionBy(*part).orderBy(order))
    counts = rows.groupBy(*part).agg(F.count(F.lit(1)).alias("_n"))
    before = (F.sum("_n").over(Window.orderBy(*part)) - F.col("_n")).alias("_before")
    return rows.withColumn("_inside", inside).join(counts.select(*part, before), part).select(
        (F.col("_before") + F.col("_inside") - 1).cast("bigint").alias("pos"), "record")


def read_catalog_file(spark: SparkSession, path: str) -> DataFrame:
    """Read a catalog, a JSON array of city objects, as ``(pos, record)`` rows in file order.

    With one record a line, as :func:`write_catalog_file` stores them, files are split and read
    by many tasks.  If any line holds something else, each file is read whole in one task.
    Either way a record keeps its exact text (so an absent key stays absent), and positions of
    later files follow those of earlier ones.
    """
    lines = _catalog_lines(spark, path)
    if lines.filter(~is_json_object(F.col("record"))).isEmpty():
        return _numbered(lines, ["file", "start"], "line")
    files = spark.read.text(path, wholetext=True).select(F.input_file_name().alias("file"), "value")
    elements = files.select("file", F.posexplode(F.from_json("value", "array<string>", JSON_OPTIONS)).alias("line", "record"))
    return _numbered(elements, ["file"], "line")


def write_catalog_file(city_list: DataFrame, path: str) -> None:
    """Write ``(pos, record)`` rows as one JSON array in the order of ``pos``, a record a line.

    The array runs through the folder's part files, which many tasks write.
    """
    first, last = city_list.agg(F.min("pos"), F.max("pos")).first()
    # Line ends in a record can only be white space between its parts.
    text = F.translate("record", "\r\n", "  ")
    line = F.concat(F.when(F.col("pos") == first, F.lit("[")).otherwise(F.lit("")), text,
                    F.when(F.col("pos") == last, F.lit("]")).otherwise(F.lit(",")))
    city_list.repartitionByRange("pos").sortWithinPartitions("pos").select(line.alias("value")).write.text(path)


def _unreadable(degrees: Column) -> Column:
    return degrees.isNotNull() & (~degrees.rlike(JSON_NUMBER) | degrees.try_cast(_DEC).isNull())


def _problem(keys: Column, coord_keys: Column, city_id: Column, xy: Column) -> Column:
    """The first problem that makes a record unusable, else NULL."""
    return (
        F.when(keys.isNull(), F.lit("record is not a JSON object"))
        .when(~has_key(keys, "id"), F.lit("missing id"))
        .when(~has_key(keys, "name"), F.lit("missing name"))
        .when(~has_key(keys, "country"), F.lit("missing country"))
        .when(~has_key(keys, "coord"), F.lit("missing coord"))
        .when(~has_key(coord_keys, "lon") | ~has_key(coord_keys, "lat"),
              F.lit("coord lacks lon or lat"))
        .when(_unreadable(xy["lon"]) | _unreadable(xy["lat"]), F.lit("lon or lat is not a number"))
        .when(city_id.isNull(), F.lit("id is not an integral number"))
    )


def parse_city_records(city_list: DataFrame) -> DataFrame:
    """Typed city rows, one per catalog record, with ``pos`` kept.

    Fails the query (``raise_error``) on the first unusable record, so a write fed
    by it commits nothing.
    """
    parsed = city_list.select(
        "pos",
        top_level_keys(F.col("record")).alias("_keys"),
        F.from_json("record", CITY_RECORD_SCHEMA, JSON_OPTIONS).alias("_c"),
    ).select(
        "pos", "_keys", "_c",
        top_level_keys(F.col("_c.coord")).alias("_coord_keys"),
        F.from_json("_c.coord", COORD_SCHEMA, JSON_OPTIONS).alias("_xy"),
    )
    raw_id = F.col("_c.id")
    city_id = F.when(raw_id == F.floor(raw_id), raw_id.try_cast("bigint"))
    problem = _problem(F.col("_keys"), F.col("_coord_keys"), city_id, F.col("_xy"))
    message = F.concat(F.lit("city catalog record at pos "), F.col("pos").cast("string"),
                       F.lit(": "), problem)
    # A NULL id raises, so the checked id is never NULL; the coalesce states that to
    # the optimizer, which then adds no NOT NULL filter (a copy of this whole check)
    # below joins on city_id.
    checked = F.coalesce(F.when(problem.isNotNull(), F.raise_error(message)).otherwise(city_id),
                         F.lit(0).cast("bigint"))
    return parsed.select(
        "pos",
        checked.alias("city_id"),
        F.col("_c.name").alias("city_name"),
        F.when(has_key(F.col("_keys"), "state"), F.col("_c.state"))
        .otherwise(F.lit("")).alias("state"),
        F.col("_c.country").alias("country"),
        F.col("_xy.lon").try_cast(_DEC).alias("longitude"),
        F.col("_xy.lat").try_cast(_DEC).alias("latitude"),
    )


def staged_cities(city_list: DataFrame) -> DataFrame:
    """One row per city id, the record with the smallest ``pos`` winning."""
    first = first_per_key(parse_city_records(city_list), ["city_id"], ["pos"])
    return first.select("city_id", "city_name", "state", "country", "longitude", "latitude")


def city_dimension_rows(staged: DataFrame) -> DataFrame:
    """Project staged cities to the city dimension; a NULL name or country fails."""
    def required(name: str) -> Column:
        message = F.concat(F.lit(f"city {name} is NULL for city_id "),
                           F.col("city_id").cast("string"))
        return F.when(F.col(name).isNull(), F.raise_error(message)).otherwise(F.col(name))

    return staged.select(
        "city_id",
        required("city_name").alias("city_name"),
        "state",
        required("country").alias("country"),
        F.col("latitude").cast("double").alias("latitude"),
        F.col("longitude").cast("double").alias("longitude"),
    )


def city_dimension(city_list: DataFrame) -> DataFrame:
    """The city dimension built from the catalog alone (first record per id)."""
    return city_dimension_rows(staged_cities(city_list))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for the catalog rules above.

# Every catalog record, typed.
CITY_RECORDS_SQL = """
SELECT pos,
  CAST(CAST(json_extract_string(record, '$.id') AS DOUBLE) AS BIGINT) AS city_id,
  json_extract_string(record, '$.name') AS city_name,
  CASE WHEN list_contains(json_keys(record), 'state')
       THEN json_extract_string(record, '$.state') ELSE '' END AS state,
  json_extract_string(record, '$.country') AS country,
  CAST(json_extract_string(record, '$.coord.lon') AS DECIMAL(38,18)) AS longitude,
  CAST(json_extract_string(record, '$.coord.lat') AS DECIMAL(38,18)) AS latitude
FROM city_list
"""

# Staged cities: the first record of each id.
STAGED_CITIES_SQL = f"""
SELECT city_id, city_name, state, country, longitude, latitude
FROM ({CITY_RECORDS_SQL}) r
QUALIFY row_number() OVER (PARTITION BY city_id ORDER BY pos) = 1
"""

# The city dimension built from the catalog.
CITY_DIMENSION_SQL = f"""
SELECT city_id, city_name, state, country,
  CAST(latitude AS DOUBLE) AS latitude, CAST(longitude AS DOUBLE) AS longitude
FROM ({STAGED_CITIES_SQL}) s
"""
