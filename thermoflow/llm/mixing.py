"""Mix the sources of a corpus to target weights.

Each source is one long stream of words: its documents in shuffled order, then
all of them again. The stream is cut into blocks of equal length. A schedule of
slots says which source comes next: slot i stands for the fractional part of i
times the golden ratio, placed on the line on which every source has a stretch
as long as its target. These points fill the line evenly, so any run of slots
holds all sources in nearly their shares. A source's slots take its blocks in
turn, and the last one stops at the target. Sources that the points gave too few
slots get the missing ones at the end.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

WEIGHTS = (3.0, 1.0, 2.0)
BLOCK_WORDS = 128
GOLDEN = (math.sqrt(5) - 1) / 2
#: The line of targets is also cut into cells, so that slots find sources by an equality join.
CELLS = 1024
#: More slots than the targets fill, so that few sources lack any.
SPARE = 1.02


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = 1.5, most: float = 2.0) -> DataFrame:
    """How many words the mix takes from each source.

    ``sizes`` has source and size. Sources in code point order, null last, have
    the ``weights`` in turn and share ``share`` times all words. No target exceeds
    ``most`` times its source; what is left over goes to the others by weight.
    One row a source goes through one task.
    """
    number = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (number % len(weights) + 1).cast("int"))
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size")).select("*", number.alias("part"), weight.alias("weight"))
    # Sources fill up in order of size by weight. Each row has the level at which
    # all sources from it on would share what the fuller ones leave.
    fill = Window.orderBy(F.col("source_size") / F.col("weight"), "part")
    every = Window.partitionBy()
    full_before = most * (F.sum("source_size").over(fill) - F.col("source_size"))
    open_weight = F.sum("weight").over(every) - F.sum("weight").over(fill) + F.col("weight")
    level = (share * F.sum("source_size").over(every) - full_before) / open_weight
    return (
        sources.withColumn("level", level)
        .withColumn("target", F.least(most * F.col("source_size"), F.max("level").over(every) * F.col("weight")).cast("double"))
        .withColumn("line_end", F.sum("target").over(Window.orderBy("part")))
        .select("part", "source", "source_size", "target", (F.col("line_end") - F.col("target")).alias("line_start"), "line_end")
    )


def _running(rows: DataFrame, groups: int, value: str, order: list, key) -> DataFrame:
    """Add ``before``: the sum of ``value`` over earlier rows of the same part.

    Rows are summed within ``groups`` groups given by ``key``, which ascends with
    the order, and then over groups, so that a large part isn't one task.
    """
    rows = rows.withColumn("group", key)
    sums = rows.groupBy("part", "group").agg(F.sum(value).alias("sum"))
    ahead = sums.select("part", "group", (F.sum("sum").over(Window.partitionBy("part").orderBy("group")) - F.col("sum")).alias("ahead"))
    own = F.sum(value).over(Window.partitionBy("part", "group").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0))
    return rows.withColumn("own", own - F.col(value)).join(ahead, ["part", "group"]).withColumn("before", F.col("own") + F.col("ahead")).drop("group", "own", "ahead")


def schedule(targets: DataFrame, n_slots: int, block_words: int = BLOCK_WORDS) -> DataFrame:
    """The source of each slot and the block it takes: slot, part, block.

    Every source gets a slot for each block up to its target. Those that the
    first ``n_slots`` slots lack follow them, one of each source in turn.
    """
    every = Window.partitionBy()
    targets = targets.withColumn("total", F.max("line_end").over(every)).withColumn("parts", F.max("part").over(every) + 1)
    cell = F.explode(F.sequence(F.floor(F.col("line_start") / F.col("total") * CELLS), F.floor(F.col("line_end") / F.col("total") * CELLS)))
    stretches = targets.where("target > 0").select("part", "line_start", "line_end", "total", cell.alias("cell"))
    point = (F.col("id") + 0.5) * GOLDEN % 1
    slots = targets.sparkSession.range(n_slots).select(F.col("id").alias("slot"), point.alias("point"), F.floor(point * CELLS).alias("cell"))
    at = F.col("point") * F.col("total")
    placed = slots.join(stretches, "cell").where((at >= F.col("line_start")) & (at < F.col("line_end"))).select("slot", "part", F.lit(1).alias("one"))
    groups = math.isqrt(n_slots) + 1
    given = _running(placed, groups, "one", ["slot"], F.floor(F.col("slot") / groups)).select("slot", "part", F.col("before").alias("block"))
    counts = placed.groupBy("part").agg(F.count("*").alias("had"))
    needed = F.ceil(F.round("target") / block_words)
    short = targets.join(counts, "part", "left").withColumn("had", F.coalesce("had", F.lit(0))).where(F.col("had") < needed)
    missing = short.select("part", "parts", "had", F.explode(F.sequence("had", needed - 1)).alias("block"))
    later = n_slots + F.col("part") + (F.col("block") - F.col("had")) * F.col("parts")
    return given.unionByName(missing.select(later.alias("slot"), "part", "block"))


def mix(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = 1.5, most: float = 2.0, block_words: int = BLOCK_WORDS) -> DataFrame:
    """Mix ``docs`` (doc_id, source, size in words).

    Returns at least one row per input row: doc_id, source, size, source_size,
    target, place (of the document in its source), and for each slot that takes
    part of the document: slot, words taken, and turn, how often its source had been used
    up before. All three are null for a document
    that the mix leaves out. Null sizes count as 0. Reruns give the same mix.
    """
    docs = docs.select("doc_id", "source", F.coalesce("size", F.lit(0)).cast("long").alias("size"))
    targets = source_targets(docs, weights, share, most)
    n_docs, n_words = docs.agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()
    slots = schedule(targets, math.ceil(SPARE * share * n_words / block_words) + 64, block_words)
    parts = targets.select("part", F.col("source").alias("name"), "source_size", "target")
    known = docs.join(parts, F.col("source").eqNullSafe(F.col("name"))).drop("name").withColumn("order", F.xxhash64("doc_id"))
    groups = math.isqrt(n_docs) + 1
    spread = F.floor((F.col("order") / 2.0**64 + 0.5) * groups)
    placed = _running(known, groups, "size", ["order", "doc_id"], spread).withColumnRenamed("before", "place")
    # Where each pass over the source has the document, up to the target.
    stop = F.round("target").cast("long")
    begins = F.transform(F.sequence(F.lit(0), F.lit(math.ceil(most) - 1)), lambda n: n * F.col("source_size") + F.col("place"))
    begin = F.explode_outer(F.when(F.col("size") > 0, F.filter(begins, lambda b: b < stop))).alias("begin")
    copies = placed.select("*", begin).withColumn("end", F.least(F.col("begin") + F.col("size"), stop))
    block = F.explode_outer(F.sequence(F.floor(F.col("begin") / block_words), F.floor((F.col("end") - 1) / block_words))).alias("block")
    words = F.least("end", (F.col("block") + 1) * block_words) - F.greatest("begin", F.col("block") * block_words)
    taken = copies.select("*", block).withColumn("words", words).join(slots, ["part", "block"], "left")
    return taken.select("doc_id", "source", "size", "source_size", "target", "place", "slot", F.floor(F.col("begin") / F.col("source_size")).alias("turn"), F.when(F.col("slot").isNotNull(), F.col("words")).alias("words"))


def words_taken(mixed: DataFrame, most: float = 2.0) -> DataFrame:
    """One row per document of a mix, with the words ``taken``, repeats counted.

    ``slots`` has the first slot of each time that the mix takes the document, in order.
    Documents written in this order are mixed all the way. ``most`` is that of the mix.
    """
    keys = ["doc_id", "source", "size", "source_size", "target", "place"]
    return mixed.groupBy(*keys).agg(
        F.coalesce(F.sum("words"), F.lit(0)).cast("long").alias("taken"),
        F.array_compact(F.array(*(F.min(F.when(F.col("turn") == n, F.col("slot"))) for n in range(math.ceil(most))))).alias("slots"),
    ).drop("place")
