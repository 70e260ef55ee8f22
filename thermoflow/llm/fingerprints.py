"""Document fingerprints from closed syncmers.

A run of characters is an anchor if the smallest hash among its inner runs, half
as long, is at its first or last place. That depends on nothing outside the
run, so an anchor survives any edit that doesn't touch it. A fingerprint keeps
the anchors with the smallest hashes, in text order; two are alike as far as
they share anchors in the same order.
"""

from __future__ import annotations

import bisect
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Characters of an anchor by the least length of a text. Inner runs are half as long; a single
#: character is an anchor as it is.
LENGTHS = ((64, 16), (16, 4), (2, 2), (1, 1))
#: Shorter texts keep anchors of all lengths that they have room for.
LONG = 128
KEPT = 64
BLOCK = 1 << 20
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)  # 2**64 divided by the golden ratio, made odd
RESULT = (
    "doc_id long, n_chars long, edited_sha256 string, fingerprint string, "
    "edited_fingerprint string, near_edited double, near_next double"
)


def _mixed(values: np.ndarray) -> np.ndarray:
    values = values * MULTIPLIER
    return (values ^ (values >> np.uint64(29))) * MULTIPLIER


def _hashes(codes: np.ndarray, size: int) -> np.ndarray:
    """A hash of every run of ``size`` code points; ``size`` is a power of 2."""
    width, found = 1, _mixed(codes.astype(np.uint64) + np.uint64(1))
    while width < size:
        found = _mixed(found[:-width] + (found[width:] >> np.uint64(7)))
        width *= 2
    return found


def anchors(codes: np.ndarray, size: int) -> np.ndarray:
    """The hashes of a text's anchors of ``size`` characters, in text order."""
    out, half = [], size // 2
    n = half + 1  # inner runs of an anchor
    for at in range(0, len(codes) - size + 1, BLOCK):
        some = codes[at : at + BLOCK + size - 1]
        inner = _hashes(some, half)
        least, width = inner, 1
        while 2 * width <= n:
            least = np.minimum(least[:-width], least[width:])
            width *= 2
        least = np.minimum(least[: len(inner) - n + 1], least[n - width :])
        edge = (inner[: len(least)] == least) | (inner[n - 1 :] == least)
        first, last = inner[: len(least)][edge], inner[half:][edge]
        out.append(_mixed(first + (last >> np.uint64(7))) >> np.uint64(32))
    return np.concatenate(out)


def fingerprint(text: str) -> str:
    """Up to KEPT anchors of a text, eight hex digits each, in text order.

    Of equal anchors the first counts. Anchors of different lengths never match. So
    that texts on either side of a limit can be compared, one of under LONG characters
    has a part for each length of anchors, longest first, with a dot between. An empty
    text has an empty fingerprint.
    """
    codes = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    parts = []
    for least, size in LENGTHS[: 1 if len(codes) >= LONG else None] if text else ():
        found = codes if size == 1 else anchors(codes, size) if len(codes) >= least else codes[:0]
        values, places = np.unique(found, return_index=True)
        parts.append("".join(f"{v:08x}" for v in found[np.sort(places[:KEPT])].tolist()))
    return ".".join(parts)


def likeness(a: str, b: str) -> float:
    """From 0 to 1: the share of anchors that two fingerprints have in common.

    The longest anchors that both have are compared. Of these only the ones below both
    cut-offs count, since above them one side may have dropped what the other kept; of the
    common ones, the longest row in the same order counts. Two empty fingerprints are equal.
    """
    if a == b:
        return 1.0
    both = next(((x, y) for x, y in zip(a.split("."), b.split(".")) if x and y), ("", ""))
    x, y = ([f[i : i + 8] for i in range(0, len(f), 8)] for f in both)
    cut = min((max(f) for f in (x, y) if len(f) == KEPT), default="g")
    x, y = [v for v in x if v <= cut], [v for v in y if v <= cut]
    place = {v: i for i, v in enumerate(y)}
    ends: list[int] = []  # the lowest end of an ascending row, by its length
    for i in (place[v] for v in x if v in place):
        at = bisect.bisect_left(ends, i)
        ends[at : at + 1] = [i]
    return len(ends) / max(1, len({*x, *y}))


def compare_with_next(docs: DataFrame, rows_per_range: int = 20_000) -> DataFrame:
    """Fingerprint every document of ``docs`` (doc_id, text), and an edited copy.

    In the copy, the last half of the code points is replaced by as many from the
    start of the next document (all of it if it is shorter). Next is by doc_id,
    then text; after the last comes the first. Null texts count as empty. Also
    returns how alike the fingerprint is to the copy's and to the next document's.

    Documents are dealt out by ranges of doc_id. Each range also gets the first
    document of the range after it, so only those travel twice.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    parallel = docs.sparkSession.sparkContext.defaultParallelism * 2
    bounds = _range_bounds(docs, max(1, min(rows_per_range, docs.count() // parallel)))

    @F.arrow_udf("int")
    def range_of(doc_ids: pa.Array) -> pa.Array:
        return pa.array(np.searchsorted(bounds, doc_ids.to_numpy(), "right"), pa.int32())

    ranged = docs.select("doc_id", range_of("doc_id").alias("range"))
    # One row a range: its first document, and the range that this document follows.
    in_turn = Window.orderBy("range")
    before = F.coalesce(F.lag("range").over(in_turn), F.max("range").over(Window.partitionBy()))
    firsts = ranged.groupBy("range").agg(F.min("doc_id").alias("doc_id")).select("doc_id", before.alias("range"))
    if len(bounds) < 1_000_000:  # a few MB at most, so that only the texts needed leave their place
        firsts = F.broadcast(firsts)
    heads = docs.join(firsts, "doc_id").groupBy("doc_id", "range").agg(F.min("text").alias("text"))
    own = docs.select("doc_id", "text", range_of("doc_id").alias("range"), F.lit(False).alias("head"))
    dealt = own.unionByName(heads.withColumn("head", F.lit(True)))
    in_order = dealt.repartitionById(len(bounds) + 1, F.col("range")).sortWithinPartitions("range", "head", "doc_id", "text")
    return in_order.mapInArrow(_compare_neighbours, RESULT)


def _range_bounds(docs: DataFrame, rows: int) -> np.ndarray:
    """Where ranges of about ``rows`` documents begin, but for the first: every so many ids in order.

    Spark sorts the ids; only one for each range comes to the driver.
    """

    def every_so_many(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = 0
        for batch in batches:
            at = pa.array(range(-seen % rows, batch.num_rows, rows), pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0).take(at)], ["doc_id"])
            seen += batch.num_rows

    ids = docs.select(F.col("doc_id").cast("long")).repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    return np.unique(np.array([r.doc_id for r in ids.mapInArrow(every_so_many, "doc_id long").collect()], np.int64))[1:]


def _compare_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [c.split()[0] for c in RESULT.split(", ")]
    last = None  # the document whose next one is still to come
    for batch in batches:
        out = []
        for row in range(batch.num_rows):
            doc_id, text, _, head = (batch.column(c)[row].as_py() for c in ("doc_id", "text", "range", "head"))
            own = fingerprint(text)
            if last:
                last_id, last_text, last_print = last
                half = len(last_text) // 2
                edited = last_text[: len(last_text) - half] + text[:half]
                changed = fingerprint(edited)
                digest = hashlib.sha256(edited.encode()).hexdigest()
                near = likeness(last_print, changed), likeness(last_print, own)
                out.append((last_id, len(last_text), digest, last_print, changed, *near))
            last = None if head else (doc_id, text, own)
        if out:
            yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*out))), names)
