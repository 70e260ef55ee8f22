"""Hand-written landed payloads for tests (made up for the tests, not real responses)."""

from __future__ import annotations

import datetime as dt
import json

from thermoflow import schemas
from thermoflow.session import scratch_path

OM, WA, TM = schemas.OPEN_METEO, schemas.WEATHERAPI, schemas.TOMORROW

POLL1_AT = dt.datetime(2025, 3, 31, 0, 0, 0)
POLL2_AT = dt.datetime(2025, 3, 31, 1, 0, 0)

OM_1 = {"hourly": {"time": ["2025-03-30T23:00", "2025-03-31T00:00", "2025-04-01T00:00"],
                   "temperature_2m": [26, 25.5, 27.0]}}
WA_1 = {"forecast": {"forecastday": [
    {"hour": [{"time": "2025-03-30 22:00", "temp_c": 28.0},
              {"time": "2025-03-30 23:00", "temp_c": 27.0, "extra": 1}]},
    {"hour": [{"time": "2025-03-31 05:00", "temp_c": 99.0}]}]}}
TM_1 = {"data": {"timelines": [{"intervals": [
    {"startTime": "2025-03-31T17:00:00Z", "values": {"temperature": 26.5}},
    {"startTime": "2025-04-01T00:00:00Z", "values": {"temperature": 29}}]}]}}
OM_2 = {"hourly": {"time": ["2025-04-01T00:00", "2025-04-01T01:00"], "temperature_2m": [35.0, 25.0]}}

# Expected keys of poll 1: MD5 of time text, area and source.
POLL1_IDS = {
    "36301029477406c0be2ae501814c9543": (dt.datetime(2025, 3, 30, 23), 26.0, OM),
    "5ca4a44a98cde6a76b112ee82c886507": (dt.datetime(2025, 3, 31, 0), 25.5, OM),
    "e76988f8194315db0337a4ff9ce66389": (dt.datetime(2025, 4, 1, 0), 27.0, OM),
    "d85d8a6ab6af469928cf3ab00e7c7331": (dt.datetime(2025, 3, 30, 22), 28.0, WA),
    "3413cb1c38e917418091dfbf86f43e74": (dt.datetime(2025, 3, 30, 23), 27.0, WA),
    "bff37bc674ff72a6a4885bf54e154834": (dt.datetime(2025, 3, 31, 17), 26.5, TM),
    "fbcf59be9e0c16f18ad9d161a8ccf8ca": (dt.datetime(2025, 4, 1, 0), 29.0, TM),
}


def payload(pid, poll, source, body, at, area="Jakarta", landed=None, request_date=None):
    text = body if isinstance(body, str) or body is None else json.dumps(body)
    landed = landed or at + dt.timedelta(seconds=5)
    return (pid, poll, area, source, request_date, at, landed, text)


def golden_rows():
    """Two polls of one place: the second revises an hour and adds another."""
    return [
        payload(1, 1, OM, OM_1, POLL1_AT),
        payload(2, 1, WA, WA_1, POLL1_AT, request_date=dt.date(2025, 3, 30)),
        payload(3, 1, TM, TM_1, POLL1_AT),
        payload(4, 2, OM, OM_2, POLL2_AT),
        payload(5, 2, WA, WA_1, POLL2_AT, request_date=dt.date(2025, 3, 30)),
        payload(6, 2, TM, TM_1, POLL2_AT),
        # An exact re-delivery of payload 1.
        payload(1, 1, OM, OM_1, POLL1_AT),
    ]


def frame(spark, rows):
    return spark.createDataFrame(rows, schemas.PAYLOADS)


def write_tables(spark, payloads, readings, locations, **others):
    """A folder of tables with the given rows; tables not named are empty."""
    root = scratch_path(spark, "tables")
    rows = dict.fromkeys(("fact_readings", "area_keys", "people", "relayed_payloads"), [])
    rows |= {"payloads": payloads, "readings": readings, "locations": locations} | others
    for name, some in rows.items():
        spark.createDataFrame(some, schemas.TABLES[name]).write.parquet(f"{root}/{name}.parquet")
    return root
