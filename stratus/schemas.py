"""Schemas of the input and output tables, as Spark DDL strings.

Inputs are always read with these explicit schemas, never inferred, so a renamed
or retyped column fails at the scan instead of deep inside a plan.
"""

from __future__ import annotations

# Landed API responses: one row per fetch; a repeated ingest_seq is a replayed copy.
RESPONSES = (
    "ingest_seq BIGINT, city_id BIGINT, city_name STRING, state STRING, status INT, "
    "body STRING, error STRING, retrieved_at TIMESTAMP_NTZ, landed_at TIMESTAMP_NTZ"
)

# The city catalog file, one row per array element in file order.
CITY_LIST = "pos BIGINT, record STRING"

# Cities to poll.
WATCH_LIST = "city_id BIGINT, city_name STRING, state STRING, added_on DATE"

# Latest-state snapshot (one row per city) and append-only history share this layout.
STAGING = (
    "city_id BIGINT, city_name STRING, state STRING, country STRING, lat DOUBLE, "
    "lon DOUBLE, weather_json STRING, retrieved_at TIMESTAMP_NTZ"
)
HISTORY = STAGING

# Fact columns in table order.
FACT_COLUMNS = [
    "city_id", "datetime_id", "temperature", "feels_like", "temp_min", "temp_max",
    "pressure", "humidity", "visibility", "wind_speed", "wind_deg", "wind_gust",
    "cloud_coverage", "weather_id", "weather_main", "weather_description",
]
FACT = (
    "city_id BIGINT, datetime_id BIGINT, temperature DOUBLE, feels_like DOUBLE, "
    "temp_min DOUBLE, temp_max DOUBLE, pressure INT, humidity INT, visibility INT, "
    "wind_speed DOUBLE, wind_deg INT, wind_gust DOUBLE, cloud_coverage INT, "
    "weather_id INT, weather_main STRING, weather_description STRING"
)

TIME_DIM = (
    "datetime_id BIGINT, observed_at TIMESTAMP_NTZ, date DATE, hour INT, day INT, "
    "month INT, year INT"
)

AUDIT = (
    "load_id BIGINT, load_time TIMESTAMP_NTZ, city_count INT, records_inserted INT, "
    "status STRING"
)

STAGED_CITIES = (
    "city_id BIGINT, city_name STRING, state STRING, country STRING, "
    "longitude DECIMAL(38,18), latitude DECIMAL(38,18)"
)

CITY_DIM = (
    "city_id BIGINT, city_name STRING, state STRING, country STRING, latitude DOUBLE, "
    "longitude DOUBLE"
)

# Input tables by file name, for readers that take a data folder.
INPUT_TABLES = {
    "responses": RESPONSES,
    "city_list": CITY_LIST,
    "watch_list": WATCH_LIST,
    "staged_weather": STAGING,
    "weather_facts": FACT,
    "time_dim": TIME_DIM,
    "audit_log": AUDIT,
}
