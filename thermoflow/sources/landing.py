"""Request planning and the JSON feed connector that lands provider responses.

Each run asks, per place, for one parallel-array response, seven one-day
history responses (the seven days before the run's date) and one timeline
response. The request table is a DataFrame, so it scales with the place
list. Fetching is a side effect: it runs on the executors, one request per
row, with the partition count bounding concurrent calls, and its output must
be written (landed) before anything reads it, since Spark may re-run a task.
"""

from __future__ import annotations

import datetime as dt
import json
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from thermoflow import schemas

HISTORY_DAYS = 7

# Public endpoints of the three providers.
OPEN_METEO_URL = "https://api.open-meteo.com/v1/forecast"
WEATHERAPI_URL = "https://api.weatherapi.com/v1/history.json"
TOMORROW_URL = "https://api.tomorrow.io/v4/timelines"

# Responses land in the columns of the payloads table, with the error of a failed call.
LANDED = StructType([*schemas.PAYLOADS.fields, StructField("error", StringType())])


def lookback_requests(
    locations: DataFrame, as_of: dt.date | Column | None = None, history_days: int = HISTORY_DAYS
) -> DataFrame:
    """Nine requests per distinct place row for the run on ``as_of`` (UTC today).

    ``as_of`` may be a column of ``locations``, for places that are polled on different days.
    """
    if as_of is None:
        as_of = dt.datetime.now(dt.timezone.utc).date()
    day = F.col("_day")
    places = locations.select("area", "latitude", "longitude", "timezone", (as_of if isinstance(as_of, Column) else F.lit(as_of)).alias("_day")).distinct()
    history_dates = F.sequence(F.date_sub(day, history_days), F.date_sub(day, 1))
    feeds = F.array(
        F.struct(F.lit(schemas.OPEN_METEO).alias("source"), F.array(F.lit(None).cast("date")).alias("d")),
        F.struct(F.lit(schemas.WEATHERAPI).alias("source"), history_dates.alias("d")),
        F.struct(F.lit(schemas.TOMORROW).alias("source"), F.array(F.lit(None).cast("date")).alias("d")),
    )
    return places.select(
        "area", "latitude", "longitude", "timezone", F.inline(feeds)
    ).select(
        "area", "latitude", "longitude", "timezone", "source", F.explode("d").alias("request_date")
    )


def request_url(row: dict, keys: dict[str, str] | None = None) -> str:
    """URL of one request; API keys come from the transport, never the table."""
    keys = keys or {}
    lat, lon = row["latitude"], row["longitude"]
    src = row["source"]
    if src == schemas.OPEN_METEO:
        q = {
            "latitude": lat,
            "longitude": lon,
            "hourly": "temperature_2m",
            "past_days": HISTORY_DAYS,
            "timezone": row.get("timezone") or "UTC",
        }
        return f"{OPEN_METEO_URL}?{urllib.parse.urlencode(q)}"
    if src == schemas.WEATHERAPI:
        q = {"key": keys.get(src, ""), "q": f"{lat},{lon}", "dt": str(row["request_date"])}
        return f"{WEATHERAPI_URL}?{urllib.parse.urlencode(q)}"
    q = {
        "location": f"{lat},{lon}",
        "fields": "temperature",
        "timesteps": "1h",
        "units": "metric",
        "apikey": keys.get(src, ""),
    }
    return f"{TOMORROW_URL}?{urllib.parse.urlencode(q)}"


def http_transport(keys: dict[str, str] | None = None, timeout: float = 10.0) -> Callable[[dict], str]:
    """A transport that GETs each request's URL and returns the response text."""

    def fetch(row: dict) -> str:
        with urllib.request.urlopen(request_url(row, keys), timeout=timeout) as resp:
            return resp.read().decode("utf-8")

    return fetch


def with_ids(requests: DataFrame, run: str) -> DataFrame:
    """Give each request the ``payload_id`` and ``poll_id`` under which its response will land.

    A poll is one place row in one ``run``. Both ids are hashes of what is asked for, so a
    run that is planned again asks under the same ids.
    """
    place = [F.lit(run), "area", "latitude", "longitude", "timezone"]
    return requests.withColumns(
        {"poll_id": F.xxhash64(*place), "payload_id": F.xxhash64(*place, "source", "request_date")}
    )


def feed_scan(
    requests: DataFrame, transport: Callable[[dict], str], parallelism: int = 8, secrets: tuple[str, ...] = ()
) -> DataFrame:
    """One landed response per request row, fetched in parallel on the executors.

    ``requests`` carry their ids (``with_ids``). They are spread over ``parallelism``
    partitions (the bound on concurrent calls). A failed call lands a null body with its
    error text, in which ``secrets`` such as API keys are blotted out, so one bad provider
    never fails the scan. Write the result before reading it: re-running a task would fetch
    again.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = []
            for row in pdf.to_dict("records"):
                fetched = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
                body, error = None, None
                try:
                    body = transport(row)
                    json.loads(body)
                except Exception as exc:
                    # The call or the text failed; land what came back and why.
                    error = f"{type(exc).__name__}: {exc}"
                    for secret in filter(None, secrets):
                        error = error.replace(secret, "***")
                landed = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
                known = {c: row[c] for c in ("payload_id", "poll_id", "area", "source", "request_date")}
                out.append(known | {"fetched_at": fetched, "landed_at": landed, "body": body, "error": error})
            yield pd.DataFrame(out, columns=LANDED.fieldNames())

    return requests.repartition(parallelism, "payload_id").mapInPandas(run, LANDED)


def latest_answers(payloads: DataFrame) -> DataFrame:
    """The last recorded response to each request: area, source, request_date, body."""
    last = F.max_by("body", F.struct("fetched_at", -F.col("payload_id")))
    return payloads.groupBy("area", "source", "request_date").agg(last.alias("body"))


def replay(requests: DataFrame, payloads: DataFrame) -> DataFrame:
    """Land recorded responses in place of fetching: what ``feed_scan`` returns.

    The answer to a request is the last body recorded for its area, source and date; without
    one, or if it was null, a null body lands. For rehearsals and tests, and to load
    recorded responses again.
    """
    now = F.lit(dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)).cast("timestamp_ntz")
    asked = requests.select("payload_id", "poll_id", *(F.col(c).alias(f"_{c}") for c in ("area", "source", "request_date")))
    same = [F.col(f"_{c}").eqNullSafe(F.col(c)) for c in ("area", "source", "request_date")]
    found = latest_answers(payloads).withColumn("_recorded", F.lit(True))
    return asked.join(found, same[0] & same[1] & same[2], "left").select(
        "payload_id",
        "poll_id",
        *(F.col(f"_{c}").alias(c) for c in ("area", "source", "request_date")),
        now.alias("fetched_at"),
        now.alias("landed_at"),
        "body",
        F.when(F.col("_recorded").isNull(), "no recorded answer").alias("error"),
    )
