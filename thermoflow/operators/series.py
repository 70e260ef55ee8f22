"""Hourly series of each place that have no holes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from thermoflow.functions.calendar import hour_start, is_number


def gap_free_series(readings: DataFrame) -> DataFrame:
    """One row for every hour of a place, from its first to its last known one.

    ``readings`` have an area, a datetime in UTC and a temperature. An hour is known if
    a reading with a number falls in it; its temperature is the mean of those readings.
    Hours between two known ones lie on the straight line between them. ``n_rows`` counts
    the readings behind an hour, and ``gap_hours`` the length of the gap that it is in.
    """
    known = (
        readings.where(is_number(F.col("temperature")))
        .groupBy("area", hour_start(F.col("datetime")).alias("hour"))
        .agg(F.avg("temperature").alias("from"), F.count("*").alias("n"))
    )
    in_turn = Window.partitionBy("area").orderBy("hour")
    following = F.lead("hour").over(in_turn)
    # Counted from the fields, since a difference of timestamps would go by the session's time zone.
    steps = F.date_diff(following.cast("date"), F.col("hour").cast("date")) * 24 + F.hour(following) - F.hour("hour")
    spans = known.select(
        "area", "hour", "from", "n", F.lead("from").over(in_turn).alias("to"), F.coalesce(steps, F.lit(1)).alias("steps")
    )
    # By days first, so that a gap of many years needs no long array.
    days = spans.withColumn("first", F.explode(F.sequence(F.lit(0), F.col("steps") - 1, F.lit(24))))
    hours = days.withColumn("step", F.explode(F.sequence("first", F.least(F.col("first") + 23, F.col("steps") - 1))))
    is_known = F.col("step") == 0
    between = F.col("from") + (F.col("to") - F.col("from")) * F.col("step") / F.col("steps")
    return hours.select(
        "area",
        (F.col("hour") + F.make_dt_interval(F.lit(0), F.col("step"))).alias("datetime"),
        F.when(is_known, F.col("from")).otherwise(between).alias("temperature"),
        F.when(is_known, F.col("n")).otherwise(0).alias("n_rows"),
        F.when(is_known, 0).otherwise(F.col("steps") - 1).cast("long").alias("gap_hours"),
    )
