"""JSON document expressions: object test, key presence, typed flattening.

Weather documents are parsed once with ``from_json`` into a struct whose leaves are
all strings.  Spark renders any JSON value under a string leaf as its JSON text, so
``"60"`` and ``60`` both give the text ``60``; an ANSI cast of that text then gives
exact semantics: ``60.5`` or ``true`` do not become an int.  Casting through text
instead of declaring typed leaves matters because a typed ``from_json`` leaf turns
a mistyped value into a silent NULL.

The list of top-level keys tells an absent key from a key holding JSON null, which a
parsed struct cannot.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

_S = T.StringType()


def _struct(leaf: T.DataType, *names: str) -> T.StructType:
    return T.StructType([T.StructField(n, leaf) for n in names])


def payload_schema(leaf: T.DataType) -> T.StructType:
    """The parts of a weather document that the loader reads, with leaves of one type."""
    return T.StructType([
        T.StructField("dt", leaf),
        T.StructField("coord", _struct(leaf, "lon", "lat")),
        T.StructField("sys", _struct(leaf, "country")),
        T.StructField("main", _struct(leaf, "temp", "feels_like", "temp_min", "temp_max",
                                      "pressure", "humidity")),
        T.StructField("visibility", leaf),
        T.StructField("wind", _struct(leaf, "speed", "deg", "gust")),
        T.StructField("clouds", _struct(leaf, "all")),
        T.StructField("weather", T.ArrayType(_S)),
    ])


# Read with string leaves, every value comes back as its JSON text.
PAYLOAD_SCHEMA = payload_schema(_S)

# One element of the weather array.  The array is parsed as array<string> and only
# element 0 is parsed again, so a malformed later element cannot null the first.
WEATHER_ITEM = ("id", "main", "description")

# Strict JSON: no single-quoted strings, no NaN or infinite numbers.
JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# The top-level keys a staged document must carry.
REQUIRED_KEYS = ("main", "wind", "weather")


def _objects(text: Column) -> Column:
    """The objects of a JSON array, NULL for other elements; their members are skipped, not read."""
    return F.from_json(text, "array<struct<other:string>>", JSON_OPTIONS)


def top_level_keys(doc_text: Column) -> Column:
    """Keys of the outermost JSON object; NULL when the text is not one strict JSON object.

    The text is read as the only element of an array, so single quotes, cut-off text and
    anything after the object make the whole unreadable.
    """
    alone = _objects(F.concat(F.lit("["), doc_text, F.lit("]")))
    return F.when((F.size(alone) == 1) & F.get(alone, 0).isNotNull(), F.json_object_keys(doc_text))


def is_json_object(doc_text: Column) -> Column:
    """True when the text is one complete JSON object (NULL and '' are not).

    A reader stops at the end of the outermost value, so text after the object could close
    the array of :func:`top_level_keys` and go unnoticed. The text is therefore also read as
    the value of a member: whatever follows the object can't fit into both.
    """
    alone = _objects(F.concat(F.lit("["), doc_text, F.lit("]")))
    member = _objects(F.concat(F.lit('[{"d":'), doc_text, F.lit("}]")))
    return F.coalesce((F.size(alone) == 1) & F.get(alone, 0).isNotNull() & (F.size(member) == 1), F.lit(False))


def has_key(keys: Column, key: str) -> Column:
    """Whether an array of top-level keys holds ``key`` (case sensitive)."""
    return F.coalesce(F.array_contains(keys, key), F.lit(False))


def parse_payload(doc_text: Column) -> Column:
    """Parse a weather document into :data:`PAYLOAD_SCHEMA` (string leaves)."""
    return F.from_json(doc_text, PAYLOAD_SCHEMA, JSON_OPTIONS)


def observed_text(doc_text: Column) -> Column:
    """The JSON text of a document's ``dt``; of a repeated member the last one, as everywhere."""
    return parse_payload(doc_text)["dt"]


def first_weather(doc: Column, leaf: T.DataType = _S) -> Column:
    """Element 0 of ``weather`` as a struct; NULL for an empty, absent or non-array value."""
    return F.from_json(F.get(doc["weather"], 0), _struct(leaf, *WEATHER_ITEM), JSON_OPTIONS)


# A JSON number; Spark's own cast to double also takes "1d", "0x1p3" or "NaN".
JSON_NUMBER = r"^-?(0|[1-9][0-9]*)([.][0-9]+)?([eE][+-]?[0-9]+)?$"


def exact(raw: Column, data_type: str) -> Column:
    """The value of a JSON text in ``data_type``, NULL where it has none."""
    cast = raw.try_cast(data_type)
    return F.when(raw.rlike(JSON_NUMBER), cast) if data_type == "double" else cast


def strict_cast(raw: Column, data_type: str, label: str) -> Column:
    """Cast JSON text exactly, failing the query on a value that does not fit.

    NULL stays NULL.  Uses ``try_cast`` plus ``raise_error`` so the behaviour does
    not depend on the session's ANSI setting.
    """
    cast = exact(raw, data_type)
    message = F.concat(F.lit(f"cannot cast {label} value '"), raw, F.lit(f"' to {data_type}"))
    return F.when(raw.isNotNull() & cast.isNull(), F.raise_error(message)).otherwise(cast)


def cast_fails(raw: Column, data_type: str) -> Column:
    """True when JSON text is present but does not cast exactly to ``data_type``."""
    return raw.isNotNull() & exact(raw, data_type).isNull()


@dataclass(frozen=True)
class Reading:
    """One typed fact column read from a weather document."""

    column: str
    path: str
    data_type: str

    def raw(self, doc: Column, weather: Column) -> Column:
        """The JSON text at this reading's path."""
        if self.path.startswith("weather[0]."):
            return weather[self.path.split(".", 1)[1]]
        node = doc
        for part in self.path.split("."):
            node = node[part]
        return node


# The fact columns read from a document, in table order, with their JSON paths.
READINGS = (
    Reading("datetime_id", "dt", "bigint"),
    Reading("temperature", "main.temp", "double"),
    Reading("feels_like", "main.feels_like", "double"),
    Reading("temp_min", "main.temp_min", "double"),
    Reading("temp_max", "main.temp_max", "double"),
    Reading("pressure", "main.pressure", "int"),
    Reading("humidity", "main.humidity", "int"),
    Reading("visibility", "visibility", "int"),
    Reading("wind_speed", "wind.speed", "double"),
    Reading("wind_deg", "wind.deg", "int"),
    Reading("wind_gust", "wind.gust", "double"),
    Reading("cloud_coverage", "clouds.all", "int"),
    Reading("weather_id", "weather[0].id", "int"),
    Reading("weather_main", "weather[0].main", "string"),
    Reading("weather_description", "weather[0].description", "string"),
)

READINGS_BY_COLUMN = {r.column: r for r in READINGS}


def typed_readings(doc: Column, weather: Column, columns: list[str] | None = None) -> list[Column]:
    """Strictly typed fact columns from a parsed document and its first weather item."""
    chosen = READINGS if columns is None else [READINGS_BY_COLUMN[c] for c in columns]
    out = []
    for r in chosen:
        raw = r.raw(doc, weather)
        value = raw if r.data_type == "string" else strict_cast(raw, r.data_type, r.path)
        out.append(value.alias(r.column))
    return out


# What a value that isn't a string can be read as; no string can.
_NOT_STRINGS = (T.DoubleType(), T.BooleanType(), T.ArrayType(_S), T.MapType(_S, _S))


def json_text(doc_text: Column, reading: Reading, leaf: Column) -> Column:
    """The JSON text of a reading whose string leaf is ``leaf``, with the quotes of a string.

    String leaves lose their quotes, so the document is read again with leaves of other
    types, which take ``60.5`` but not ``"60.5"``.
    """
    typed = []
    for data_type in _NOT_STRINGS:
        doc = F.from_json(doc_text, payload_schema(data_type), JSON_OPTIONS)
        typed.append(reading.raw(doc, first_weather(doc, data_type)).isNotNull())
    quoted = F.regexp_extract(F.to_json(F.array(leaf)), r"(?s)^\[(.*)\]$", 1)
    return F.when(typed[0] | typed[1] | typed[2] | typed[3], leaf).otherwise(quoted)
