"""How far forecasts were from the temperatures observed later, and better ones made from that."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermoflow import schemas
from thermoflow.functions.calendar import is_number, wall_clock_literal
from thermoflow.operators.polls import earliest_poll_rows

#: The feeds that reach into the future, and the one that reports what was measured.
FORECASTING = (schemas.OPEN_METEO, schemas.TOMORROW)
OBSERVING = schemas.WEATHERAPI


#: How many pairs the figures of all leads weigh in those of one lead.
PRIOR_PAIRS = 20


def _forecasts(rows: DataFrame) -> DataFrame:
    """Delivered forecasts: numbers for hours after their delivery, with the whole days between."""
    ahead = F.col("source").isin(*FORECASTING) & (F.col("datetime") > F.col("created_at"))
    lead = F.extract(F.lit("DAY"), F.col("datetime") - F.col("created_at")).cast("int")
    return rows.where(ahead & is_number(F.col("temperature"))).withColumn("lead_days", lead)


def _errors(rows: DataFrame) -> DataFrame:
    """Each delivered forecast that an observation followed: source, lead_days, error."""
    observed = earliest_poll_rows(rows.where(F.col("source") == OBSERVING)).where(is_number(F.col("temperature")))
    observed = observed.select("area", "datetime", F.col("temperature").alias("observed"))
    forecasts = _forecasts(rows).select("source", "area", "datetime", "temperature", "lead_days")
    return forecasts.join(observed, ["area", "datetime"]).select(
        "source", "lead_days", (F.col("temperature") - F.col("observed")).alias("error")
    )


def forecast_error_by_lead(rows: DataFrame) -> DataFrame:
    """Mean error of each provider's forecasts by whole days between delivery and hour.

    ``rows`` are flattened feed rows in UTC with their ``poll_time``. Every delivered
    forecast of an hour after its ``created_at`` counts, so one hour may count several
    times. It is compared with the first observation of the same place and hour. Values
    that are null or NaN on either side are left out.
    """
    return _errors(rows).groupBy("source", "lead_days").agg(
        F.count("*").alias("n_pairs"), F.avg("error").alias("mean_error"), F.avg(F.abs("error")).alias("mean_abs_error")
    )


def blend_forecasts(rows: DataFrame, cutoff: dt.datetime) -> DataFrame:
    """One forecast a place and hour from the latest of each feed delivered from ``cutoff`` on.

    How each feed erred before ``cutoff``, by days ahead, tells what to take off its
    forecasts and how much to trust them: they weigh by the inverse of their squared
    error. A feed that nothing was learnt about is taken as it is and as off by one
    degree, so without lessons the blend is the plain mean. ``rows`` are flattened feed
    rows in UTC with their ``poll_time``.
    """
    since = F.col("created_at") >= wall_clock_literal(cutoff)
    errors = _errors(rows.where(~since))
    # Decimals add up to the same in any order, so that reruns agree to the last digit.
    total, squares = (F.sum(x.cast("decimal(28,9)")) for x in (F.col("error"), F.col("error") ** 2))
    sums = [F.count("*").alias("n"), total.alias("total"), squares.alias("squares")]
    by_lead = errors.groupBy("source", "lead_days").agg(*sums)
    by_feed = by_lead.groupBy("source").agg(*(F.sum(c).cast("double").alias(f"all_{c}") for c in ("n", "total", "squares")))
    by_lead = by_lead.withColumns({c: F.col(c).cast("double") for c in ("total", "squares")})

    latest = F.max(F.struct("created_at", "payload_id", "position", "temperature", "lead_days")).alias("latest")
    forecasts = _forecasts(rows.where(since)).groupBy("area", "datetime", "source").agg(latest)
    known = forecasts.select("area", "datetime", "source", "latest.temperature", "latest.lead_days")
    known = known.join(by_feed, "source", "left").join(by_lead, ["source", "lead_days"], "left")

    def mean(part: str):  # of one lead, drawn to that of all leads
        own, every = F.coalesce(part, F.lit(0)), F.col(f"all_{part}") / F.col("all_n")
        return (own + PRIOR_PAIRS * every) / (F.coalesce("n", F.lit(0)) + PRIOR_PAIRS)

    usual = F.coalesce(mean("total"), F.lit(0.0))
    spread = F.coalesce(F.greatest(mean("squares") - mean("total") ** 2, F.lit(1e-6)), F.lit(1.0))
    weighed = known.select("area", "datetime", "source", "temperature", usual.alias("usual"), (1 / spread).alias("weight"))
    one, other = (F.max(F.when(F.col("source") == s, F.col("temperature"))) for s in FORECASTING)
    blend = F.sum((F.col("temperature") - F.col("usual")) * F.col("weight")) / F.sum("weight")
    return weighed.groupBy("area", "datetime").agg(
        one.alias("open_meteo"), other.alias("tomorrow_io"), blend.alias("temperature")
    )
