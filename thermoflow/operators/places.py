"""Places that are stored under several spellings of one name."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from thermoflow.functions.text import fold_area
from thermoflow.operators.loads import rekey_rows


def place_names(readings: DataFrame) -> DataFrame:
    """The name that each spelling of a place goes by: area, folded, name.

    Spellings belong together if they differ only in case, surrounding white space or
    Unicode form. The one with the most readings gives the name; of equally frequent
    ones, the first in binary order.
    """
    spellings = readings.groupBy("area").agg(F.count("*").alias("n")).withColumn("folded", fold_area(F.col("area")))
    best = F.first("area").over(Window.partitionBy("folded").orderBy(F.desc("n"), "area"))
    return spellings.select("area", "folded", best.alias("name"))


def merge_places(readings: DataFrame, names: DataFrame) -> DataFrame:
    """Readings under their place's name, with ids to match.

    Of readings that share an id then, the one stored first stays whole. Spellings that
    ``names`` lacks stay as they are.
    """
    named = readings.join(names.select("area", "name"), "area", "left")
    return rekey_rows(named.withColumn("area", F.coalesce("name", "area")))


def merge_area_keys(area_keys: DataFrame, names: DataFrame) -> DataFrame:
    """One key a place: the smallest that one of its spellings had.

    A place without readings goes by its first spelling in binary order.
    """
    keys = area_keys.groupBy(fold_area(F.col("area_name")).alias("folded")).agg(
        F.min("area_id").alias("area_id"), F.min("area_name").alias("spelling")
    )
    return keys.join(names.select("folded", "name").distinct(), "folded", "left").select(
        "area_id", F.coalesce("name", "spelling").alias("area_name")
    )
