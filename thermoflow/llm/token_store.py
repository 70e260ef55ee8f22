"""Token ids on disk, any of them readable without decoding its neighbours.

A corpus is stored as Parquet rows in document order, one row a segment. The
row's ``codes`` hold the segment's ids as directly addressable codes: level 0
has the low byte of every id and a bitmap that says which ids go on; level 1
has the next byte of just those ids, and so on. A directory of running bit
counts gives an id's place on the next level in constant time.

Layout of ``codes``, all little-endian: the number of ids and of levels as two
uint64; then for each level its number n of bytes as uint64, n bytes, the
bitmap in ceil(n / 64) uint64 words, and as many uint32 counts of the bits set
before each word. A level starts at a multiple of 8 bytes. The last level has
no bitmap and no counts.
"""

from __future__ import annotations

import itertools
import os
import zlib
from array import array
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import tokenizers
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from thermoflow.llm.held import held
from thermoflow.llm.pieces import Pieces, runs

CACHED_BYTES = 180 << 20
SEGMENT_IDS = 1 << 20
SEGMENTS = (
    "partition int, segment int, ids_before long, n_ids long, "
    "doc_ids array<long>, doc_starts array<long>, codes binary"
)


def pack(ids: np.ndarray) -> bytes:
    """Store ids, each from 0 to 2**32 - 1."""
    rest, levels = ids.astype(np.uint32), []
    while True:
        more = rest > 0xFF
        levels.append(np.uint64(len(rest)).tobytes() + _padded((rest & 0xFF).astype(np.uint8).tobytes()))
        if not more.any():
            return np.array([len(ids), len(levels)], np.uint64).tobytes() + b"".join(levels)
        bits = np.zeros(-(-len(rest) // 64) * 64, np.uint8)
        bits[: len(rest)] = more
        words = np.packbits(bits, bitorder="little").view(np.uint64)
        set_before = np.cumsum(np.bitwise_count(words), dtype=np.uint32) - np.bitwise_count(words)
        levels[-1] += words.tobytes() + _padded(set_before.astype(np.uint32).tobytes())
        rest = rest[more] >> 8


def _padded(data: bytes) -> bytes:
    return data + bytes(-len(data) % 8)


class Codes:
    """Reads ids at any positions of what ``pack`` returned."""

    def __init__(self, packed: bytes):
        self.n_ids, n_levels = np.frombuffer(packed, np.uint64, 2).tolist()
        self.levels, at = [], 16
        for level in range(n_levels):
            n = int(np.frombuffer(packed, np.uint64, 1, at)[0])
            values = np.frombuffer(packed, np.uint8, n, at + 8)
            at += 8 + n + -n % 8
            words = set_before = None
            if level < n_levels - 1:
                size = -(-n // 64)
                words = np.frombuffer(packed, np.uint64, size, at)
                set_before = np.frombuffer(packed, np.uint32, size, at + 8 * size)
                at += 12 * size + -4 * size % 8
            self.levels.append((values, words, set_before))

    def __getitem__(self, positions: np.ndarray) -> np.ndarray:
        ids = np.zeros(len(positions), np.uint32)
        place, open_ids = np.asarray(positions, np.int64), np.arange(len(positions))
        for level, (values, words, set_before) in enumerate(self.levels):
            ids[open_ids] |= values[place].astype(np.uint32) << np.uint32(8 * level)
            if words is None:
                break
            word, bit = words[place >> 6], (place & 63).astype(np.uint64)
            goes_on = (word >> bit) & np.uint64(1) == 1
            below = word & ((np.uint64(1) << bit) - np.uint64(1))
            place = (set_before[place >> 6] + np.bitwise_count(below))[goes_on].astype(np.int64)
            open_ids = open_ids[goes_on]
        return ids


class WordTokenizer:
    """Ids as the tokenizers library gives them, a distinct word at a time.

    For tokenizers that ignore case and white space and never join text across
    white space, or a letter and a full stop or comma after it, nor cut a word of
    small letters before the merges.
    """

    def __init__(self, definition: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks fill the cores
        own = tokenizers.Tokenizer.from_str(definition.decode())

        merges = tokenizers.Tokenizer(own.model)  # all that a word of the letters a to z needs

        def encode(words: list[bytes]) -> list[bytes]:
            texts = [w.decode().strip(" ") for w in words]
            plain = [t.isascii() and t.isalpha() and t.islower() for t in texts]
            of_letters = iter(merges.encode_batch_fast(list(itertools.compress(texts, plain)), add_special_tokens=False))
            others = iter(own.encode_batch_fast([t for t, p in zip(texts, plain) if not p], add_special_tokens=False))
            return [array("i", next(of_letters if p else others).ids).tobytes() for p in plain]

        self.words = Pieces(encode, CACHED_BYTES)

    def encode(self, texts: list[str]) -> Iterator[np.ndarray]:
        for some in runs(texts):
            data, starts = [t.encode() for t in some], []
            # Special tokens have a case. All white space is alike.
            data = [(raw if b"<|" in raw else raw.lower()).replace(b"\n", b" ") for raw in data]
            for raw in data:
                codes = np.frombuffer(raw, np.uint8)
                space, stop, letter = codes == 32, (codes == 46) | (codes == 44), (codes | 32) - 97 < 26
                # So are U+00C0 to U+00FF, but for the signs of multiplication and division.
                letter[1:] |= (codes[:-1] == 0xC3) & (codes[1:] & 0xDF != 0x97)
                begins = np.ones(len(raw), bool)
                begins[1:] = space[1:] & ~space[:-1] | stop[1:] & letter[:-1]
                starts.append(np.flatnonzero(begins))
            yield from self.words.join(data, starts)


def write_tokens(docs: DataFrame, path: str, definition: bytes, end_id: int, segment_ids: int = SEGMENT_IDS) -> None:
    """Tokenize ``docs`` (doc_id, text) and write a token store at ``path``.

    Documents are stored in ascending doc_id order, null first and equal ids by
    text. Each is followed by ``end_id``, so a null or empty text has one id.
    A segment is closed once it has ``segment_ids`` ids; documents stay whole.
    ``definition`` holds a file of the tokenizers library.
    """

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, part, number, before = held(WordTokenizer, definition), TaskContext.get().partitionId(), 0, 0
        doc_ids, parts, size = [], [], 0

        def close() -> pa.RecordBatch:
            starts = np.cumsum([0, *map(len, parts)])[:-1]
            row = [part, number, before, size, doc_ids, starts.tolist(), pack(np.concatenate(parts))]
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, types)], names)

        names = ["partition", "segment", "ids_before", "n_ids", "doc_ids", "doc_starts", "codes"]
        types = [pa.int32(), pa.int32(), pa.int64(), pa.int64(), *[pa.list_(pa.int64())] * 2, pa.binary()]
        for batch in batches:
            texts = [t or "" for t in batch.column("text").to_pylist()]
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), tokenizer.encode(texts), strict=True):
                doc_ids.append(doc_id)
                parts.append(np.append(ids, end_id))
                size += len(ids) + 1
                if size >= segment_ids:
                    yield close()
                    number, before = number + 1, before + size
                    doc_ids, parts, size = [], [], 0
        if parts:
            yield close()

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(segments, SEGMENTS).write.option("compression", "zstd").parquet(path)


def read_documents(spark: SparkSession, path: str, columns: str, function: Callable[[np.ndarray], tuple]) -> DataFrame:
    """Apply ``function`` to the ids of each stored document.

    Returns doc_id, start (how many ids the documents before it have) and the
    ``columns`` that the function's tuple fills, declared as in a schema.
    """

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                one = {n: batch.column(n)[row] for n in batch.schema.names}
                codes, starts = Codes(one["codes"].as_py()), np.array(one["doc_starts"].as_py())
                ends = np.append(starts[1:], codes.n_ids)
                found = [function(codes[np.arange(a, b)]) for a, b in zip(starts, ends)]
                first = starts + one["ids_before"].as_py()
                out = [one["doc_ids"].values, pa.array([one["partition"].as_py()] * len(starts), pa.int32()), pa.array(first)]
                yield pa.RecordBatch.from_arrays([*out, *map(pa.array, zip(*found))], names)

    stored = spark.read.schema(SEGMENTS).parquet(path)
    schema = f"doc_id long, partition int, start long, {columns}"
    names = [c.split()[0] for c in schema.split(", ")]
    # One row for each partition that was written.
    sizes = stored.groupBy("partition").agg(F.sum("n_ids").alias("n_ids"))
    upto = F.sum("n_ids").over(Window.orderBy("partition")) - F.col("n_ids")
    read = stored.select("partition", "ids_before", "doc_ids", "doc_starts", "codes").mapInArrow(documents, schema)
    return (
        read.join(sizes.select("partition", upto.alias("base")), "partition")
        .withColumn("start", F.col("start") + F.col("base"))
        .drop("partition", "base")
    )


def size_and_checksum(ids: np.ndarray) -> tuple[int, int]:
    """The number of ids and the CRC-32 of them as little-endian uint32."""
    return len(ids), zlib.crc32(ids.astype("<u4").tobytes())
