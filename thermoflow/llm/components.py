"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermoflow.session import scratch_path, write_stage


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach: columns node, component.

    ``links`` has the columns a and b. Each round ties the larger neighbours of
    every node to its smallest one, then the smaller ones, until all that is
    left are stars around the smallest nodes. Rounds grow with the logarithm of
    the longest path. Every round is written to the shared checkpoint folder;
    only its row count and checksum come to the driver. Joins are merge joins, as a
    broadcast of links would pass through the driver too, in every round.
    """
    spark = links.sparkSession
    folder = scratch_path(spark, "components")
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    links = write_stage(links, f"{folder}/links")  # each round reads them several times
    seen = None
    for number in range(1_000_000):
        links = write_stage(_tie_smaller(_tie_larger(links)), f"{folder}/{number}")
        state = tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())
        if state == seen:
            break
        seen = state
    return links.select(F.col("a").alias("node"), F.col("b").alias("component"))


def _tie_larger(links: DataFrame) -> DataFrame:
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    return both.where("b > a").join(least.hint("merge"), "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()


def _tie_smaller(links: DataFrame) -> DataFrame:
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    others = links.join(least.hint("merge"), "a").where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return others.unionByName(least.select("a", F.col("least").alias("b"))).distinct()
