"""Leave out stored rows that cannot match a batch, before they are shuffled.

A load compares the keys of one batch with those of all history. Nearly all stored
keys match nothing, so sending them across the cluster is wasted. The batch's keys are
therefore hashed into a bitmap first (a Bloom filter with one hash), and only stored
rows whose bit is set go on to the exact join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: The bitmap has at most this many words of 64 bits (some 30 MB when broadcast),
#: whatever the size of the batch. A batch of 10 million keys sets 14% of the bits.
WORDS = 1 << 20


def _word_and_mask(key: Column) -> tuple[Column, Column]:
    hashed = F.xxhash64(key)
    bit = F.shiftrightunsigned(hashed, 58)
    return hashed.bitwiseAND(F.lit(WORDS - 1)), F.call_function("shiftleft", F.lit(1).cast("long"), bit.cast("int"))


def may_match(stored: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Rows of ``stored`` whose ``key`` may occur in ``batch``: all that do, and few others.

    ``batch`` is read once more for this, so it should be a written table. Null keys
    match null keys.
    """
    word, mask = _word_and_mask(F.col(key))
    words = batch.select(word.alias("_word"), mask.alias("_mask")).groupBy("_word").agg(F.bit_or("_mask").alias("_bits"))
    hit = (word == F.col("_word")) & (mask.bitwiseAND(F.col("_bits")) != 0)
    return stored.join(F.broadcast(words), hit, "left_semi")
