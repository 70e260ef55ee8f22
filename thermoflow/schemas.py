"""Declared schemas of every table the jobs read or write.

Nothing is inferred: landed payloads, stored tables and marts all have a fixed
``StructType`` so that a drifting file fails loudly instead of silently changing
column types.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Provider labels as stored in the `source` column. They are hashed into the
# record key, so their exact spelling matters.
OPEN_METEO = "Open Meteo"
WEATHERAPI = "WeatherAPI.com"
TOMORROW = "Tomorrow.io"
SOURCES = (OPEN_METEO, WEATHERAPI, TOMORROW)

# Order in which feeds are listed when a batch is shown to a person.
FEED_RANK = {OPEN_METEO: 0, WEATHERAPI: 1, TOMORROW: 2}

PAYLOADS = StructType(
    [
        StructField("payload_id", LongType()),
        StructField("poll_id", LongType()),
        StructField("area", StringType()),
        StructField("source", StringType()),
        StructField("request_date", DateType()),
        StructField("fetched_at", TimestampNTZType()),
        StructField("landed_at", TimestampNTZType()),
        StructField("body", StringType()),
    ]
)

# The six columns of the raw, fact and staging tables, in stored order.
OBSERVATIONS = StructType(
    [
        StructField("id", StringType()),
        StructField("datetime", TimestampNTZType()),
        StructField("temperature", DoubleType()),
        StructField("area", StringType()),
        StructField("source", StringType()),
        StructField("created_at", TimestampNTZType()),
    ]
)
OBS_COLUMNS = [f.name for f in OBSERVATIONS.fields]

# Flattened feed rows: the observation columns plus where they came from.
FLAT_ROWS = StructType(
    [
        StructField("payload_id", LongType()),
        StructField("poll_id", LongType()),
        StructField("position", IntegerType()),
        StructField("id", StringType()),
        StructField("datetime", TimestampNTZType()),
        StructField("temperature", DoubleType()),
        StructField("area", StringType()),
        StructField("source", StringType()),
        StructField("created_at", TimestampNTZType()),
    ]
)

AREA_KEYS = StructType(
    [StructField("area_id", LongType()), StructField("area_name", StringType())]
)

LOCATIONS = StructType(
    [
        StructField("area", StringType()),
        StructField("latitude", DoubleType()),
        StructField("longitude", DoubleType()),
        StructField("timezone", StringType()),
    ]
)

PEOPLE = StructType(
    [
        StructField("id", LongType()),
        StructField("name", StringType()),
        StructField("age", IntegerType()),
    ]
)

PEOPLE_EXTRACT = StructType(
    [
        StructField("extract_id", LongType()),
        StructField("run_date", DateType()),
        StructField("name", StringType()),
        StructField("age", IntegerType()),
    ]
)

TABLES = {
    "payloads": PAYLOADS,
    "relayed_payloads": PAYLOADS,
    "readings": OBSERVATIONS,
    "fact_readings": OBSERVATIONS,
    "area_keys": AREA_KEYS,
    "locations": LOCATIONS,
    "people": PEOPLE,
    "people_extract": PEOPLE_EXTRACT,
}

# Only the parts of each provider body that the loader uses. Containers are
# declared as arrays of VARIANT so that a wrong element type is seen and named
# by validation instead of silently nulling the whole array.
BODY_SCHEMA = (
    "struct<"
    "hourly: struct<time: array<variant>, temperature_2m: array<variant>>, "
    "forecast: struct<forecastday: array<variant>>, "
    "data: struct<timelines: array<variant>>"
    ">"
)
