"""Near-duplicate texts by SimHash fingerprints that differ in a few bits.

To find fingerprints within ``max_bits`` of each other, each is cut into so few
segments that one of them must differ by a bit at most. Every segment is indexed
once for each of its bits, with that bit left out, so such neighbours share a
key. Equal keys are joined and the full distance is checked within the join.
Equal fingerprints are merged before, so copies never meet each other.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermoflow.llm.components import connected_components
from thermoflow.session import scratch_path, write_stage

SEED = 42
BLOCK = 1 << 16


def fingerprint(text: str, shingle_words: int) -> int:
    """The fingerprint of one text, as a signed 64-bit number.

    Words are runs without ASCII white space, with A-Z in lower case. A bit is
    set if it is in more than half of the hashes of the shingles, repeats
    included. A text with fewer words is one shingle; one without words gives 0.
    """
    words = text.encode().lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle_words + 1)
    ones = np.zeros(64, np.int64)
    for at in range(0, n, BLOCK):
        some = words[at : at + BLOCK + shingle_words - 1]
        parts = zip(*(some[i:] for i in range(shingle_words))) if len(words) >= shingle_words else [some]
        hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(p), SEED) for p in parts), np.uint64)
        ones += np.unpackbits(hashes.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > n).tobytes(), "big", signed=True)


def simhash(text: Column, shingle_words: int = 3) -> Column:
    """The fingerprint of each text; a null text counts as an empty one."""

    @F.arrow_udf("long")
    def simhash_fingerprint(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint(t.as_py() or "", shingle_words) for t in texts], pa.int64())

    return simhash_fingerprint(text)


def _close_pairs(prints: DataFrame, max_bits: int) -> DataFrame:
    """Pairs a, b of ids whose distinct fingerprints differ by at most ``max_bits``.

    A pair that is alike in several segments comes once for each.
    """
    n = max_bits // 2 + 1
    bounds = [64 * i // n for i in range(n + 1)]
    keys = [
        F.struct(F.lit(bit).alias("bit"), F.lit(segment).alias("segment"), F.col("fingerprint").bitwiseAND(F.lit(_mask(low, high) & ~_mask(bit, bit + 1))).alias("rest"))
        for segment, (low, high) in enumerate(zip(bounds, bounds[1:]))
        for bit in range(low, high)
    ]
    indexed = prints.select("id", "fingerprint", F.explode(F.array(*keys)).alias("key")).select("id", "fingerprint", "key.*")
    a, b = indexed.alias("a"), indexed.alias("b")
    differ = F.col("a.fingerprint").bitwiseXOR(F.col("b.fingerprint"))
    # Equal segments share all keys of the segment, and count by the first.
    masks = F.array(*(F.lit(_mask(low, high)) for low, high in zip(bounds, bounds[1:])))
    lows = F.array(*map(F.lit, bounds[:-1]))
    once = (differ.bitwiseAND(masks[F.col("a.segment")]) != 0) | (F.col("a.bit") == lows[F.col("a.segment")])
    same_key = (F.col("a.bit") == F.col("b.bit")) & (F.col("a.rest") == F.col("b.rest"))
    return a.join(b.hint("merge"), same_key & (F.col("a.id") < F.col("b.id")) & once & (F.bit_count(differ) <= max_bits)).select(
        F.col("a.id").alias("a"), F.col("b.id").alias("b")
    )


def _mask(low: int, high: int) -> int:
    """The bits from ``low`` up to ``high``, as a signed 64-bit number."""
    mask = (1 << high) - (1 << low)
    return mask - (1 << 64) if mask >> 63 else mask


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """Groups of near-duplicates among ``docs`` (doc_id, text).

    Returns one row per input row: doc_id, fingerprint, component_id. The
    component_id is the smallest doc_id that can be reached by steps between
    fingerprints at most ``max_bits`` apart. Texts without words all have
    fingerprint 0 and are linked like any others.
    """
    folder = scratch_path(docs.sparkSession, "simhash")
    prints = write_stage(docs.select("doc_id", simhash(F.col("text"), shingle_words).alias("fingerprint")), f"{folder}/prints")
    distinct = write_stage(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("id")), f"{folder}/distinct")
    linked = connected_components(_close_pairs(distinct, max_bits))
    # Merge joins, since broadcast groups would all pass through the driver.
    groups = distinct.join(linked.hint("merge"), distinct["id"] == linked["node"], "left").select(
        "fingerprint", F.coalesce("component", "id").alias("component_id")
    )
    return prints.join(groups.hint("merge"), "fingerprint").select("doc_id", "fingerprint", "component_id")
