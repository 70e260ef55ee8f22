"""Which tokens of two tokenizers cover the same text.

Both cut a text's bytes into tokens, so the ends of the tokens are two ascending
lists, and merging them finds every overlap. The merge of a run of texts is a path
of one step a token. It is cut into pieces of equally many steps: on each
diagonal a binary search finds how far the path is in either list. All pieces are
then merged side by side, one step at a time. Where both tokenizers end a token, a
group of tokens closes. Groups are counted within each piece and joined over piece
borders by a running sum.

How strongly two ids belong together is a count over the whole corpus. Texts are
handled in blocks that keep each distinct pair of ids once. A pair thus occurs
once a block, so even the commonest is a small part of what is joined.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermoflow.llm.byte_bpe import LibraryBpe
from thermoflow.llm.held import held, release
from thermoflow.llm.pieces import spelled, text_runs
from thermoflow.session import scratch_path, write_stage

STEPS = 64
#: Bytes of text in a block, which many arrays go with while it is aligned.
BLOCK_BYTES = 1 << 19
GAP = "▁"
#: A pair of ids is one number: the second id times this, plus the first.
IDS = 1 << 20


class PieceBpe:
    """Token ids of a sentencepiece model that puts a space before each text."""

    def __init__(self, model: bytes):
        self.own = sentencepiece.SentencePieceProcessor(model_proto=model)
        names = [self.own.id_to_piece(i) for i in range(self.own.vocab_size())]
        self.tokens = [
            bytes([int(name[3:5], 16)]) if self.own.is_byte(i) else name.replace(GAP, " ").encode()
            for i, name in enumerate(names)
        ]
        self.lengths = np.array([*map(len, self.tokens)])

    def encode(self, texts: list[str]) -> list[np.ndarray | None]:
        """Ids of each text, None where their tokens spell another one than it, with a space before."""
        found = self.own.encode(texts, num_threads=1)
        spelled_out = (b"".join(map(self.tokens.__getitem__, ids)) for ids in found)
        return [np.array(ids, np.int32) if out == f" {t}".encode() else None for t, ids, out in zip(texts, found, spelled_out)]


def overlaps(a_ends: np.ndarray, b_ends: np.ndarray, steps: int = STEPS) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All overlaps of two lists of tokens that cut the same bytes.

    Given where tokens end, returns for each overlap, in order, the number of the
    token in either list, and for each token of either list the number of its group.
    """
    n, m = len(a_ends), len(b_ends)
    if not n:
        return (np.empty(0, np.int64),) * 4
    # Where the path crosses each diagonal; of two equal ends, that of a comes first.
    diagonal = np.arange(0, n + m, steps)
    low, high = np.maximum(diagonal - m, 0), np.minimum(diagonal, n)
    while (low < high).any():
        middle = (low + high) >> 1
        on = low < high
        first = np.zeros(len(on), bool)
        first[on] = a_ends[middle[on]] <= b_ends[diagonal[on] - 1 - middle[on]]
        low, high = np.where(on & first, middle + 1, low), np.where(on & ~first, middle, high)
    i, j = low, diagonal - low
    # Ends beyond the lists are never reached; they only let short pieces run on.
    a = np.concatenate([a_ends, [np.iinfo(np.int64).max]])
    b = np.concatenate([b_ends, [np.iinfo(np.int64).max - 1]])
    a_begins = np.concatenate([[0], a_ends])
    at_i, at_j = np.empty((2, len(i), steps), np.int64)
    meets, closes = np.zeros((2, len(i), steps), bool)
    for step in range(steps):
        at_i[:, step], at_j[:, step] = i, j
        a_end, b_end = a[i], b[j]
        live = (i < n) & (j < m)
        meets[:, step] = live & (a_begins[i] < b_end)
        closes[:, step] = live & (a_end == b_end)
        first = a_end <= b_end
        i = np.minimum(i + first, n)
        j = np.minimum(j + ~first, m)
    meets = meets.ravel()
    link_a, link_b, closes = at_i.ravel()[meets], at_j.ravel()[meets], closes.ravel()[meets]
    group = np.cumsum(closes) - closes
    a_group, b_group = np.empty(n, np.int64), np.empty(m, np.int64)
    a_group[link_a], b_group[link_b] = group, group
    return link_a, link_b, a_group, b_group


class Aligner:
    def __init__(self, ranks: bytes, model: bytes):
        self.a, self.b = LibraryBpe(ranks), PieceBpe(model)
        self.size = max(len(self.a.lengths), len(self.b.lengths))

    def align(self, texts: list[str]) -> dict[str, np.ndarray | list]:
        """Align a run of texts: ids and groups of all tokens, overlaps, and how many each text has."""
        none = np.empty(0, np.int32)
        b_ids = self.b.encode(texts)
        a_ids = [none if b is None else self.a.encode(" " + t) for t, b in zip(texts, b_ids)]
        b_ids = [none if b is None else b for b in b_ids]
        all_a, all_b = (np.concatenate([*ids, np.empty(0, np.int32)]).astype(np.int64) for ids in (a_ids, b_ids))
        link_a, link_b, a_group, b_group = overlaps(np.cumsum(self.a.lengths[all_a]), np.cumsum(self.b.lengths[all_b]))
        a_upto, b_upto = (np.cumsum([0, *map(len, ids)]) for ids in (a_ids, b_ids))
        return {
            "a": all_a, "b": all_b, "a_group": a_group, "b_group": b_group, "a_upto": a_upto, "b_upto": b_upto,
            "link_a": link_a, "link_b": link_b, "links_upto": np.searchsorted(link_a, a_upto),
        }

    def groups_text(self, found: dict) -> Iterator[bytes]:
        """The groups of each text as ``a1,a2|b1;a3|b2,b3``, in decimal ids."""
        a, b, a_group, b_group = (found[k] for k in ("a", "b", "a_group", "b_group"))
        ids, mark = np.empty((2, len(a) + len(b)), np.int64)
        # Tokens of a come before those of b of the same group.
        at_a = np.arange(len(a)) + np.searchsorted(b_group, a_group)
        at_b = np.arange(len(b)) + np.searchsorted(a_group, b_group, "right")
        ids[at_a], ids[at_b] = a, b
        mark[at_a] = np.append(a_group[1:] != a_group[:-1], True) if len(a) else 0
        mark[at_b] = 2 * np.append(b_group[1:] != b_group[:-1], True) if len(b) else 0
        upto = found["a_upto"] + found["b_upto"]
        for start, end in zip(upto, upto[1:]):
            yield spelled(ids[start:end], self.size, ",|;", mark[start:end])


def packed(batch: pa.RecordBatch) -> bytes:
    """A batch as compressed bytes, which shuffle as one small value."""
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression="lz4")) as stream:
        stream.write_batch(batch)
    return sink.getvalue().to_pybytes()


def align(docs: DataFrame, ranks: bytes, model: bytes) -> DataFrame:
    """Align the tokens that two tokenizers give for each text of ``docs`` (doc_id, text).

    ``ranks`` holds a byte-level BPE vocabulary, ``model`` a sentencepiece one of
    kind BPE with byte fallback. Both get the text after a space. Groups are cut where
    both end a token. Every overlap of two tokens is a link, and its count says how many
    links of all texts join the same two ids.

    Returns one row per input row: doc_id; n_a and n_b tokens; n_groups; n_links;
    n_best, the links whose count no other partner of their second id exceeds;
    count_sum over the links; and groups, a digest of ids and groups. Texts that
    are null or empty, or that the model doesn't give back unchanged, have no
    tokens: zeros and an empty digest. Repeated rows count as often as they occur.
    """

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for rows, texts in text_runs(batches, BLOCK_BYTES):
            aligner = held(Aligner, ranks, model)
            found = aligner.align(texts)
            pairs = pa.array(found["b"][found["link_b"]] * IDS + found["a"][found["link_a"]]).dictionary_encode()
            upto = found["a_upto"]
            ends = upto[1:] - 1
            some = upto[1:] > upto[:-1]
            n_groups = np.zeros(len(texts), np.int64)
            n_groups[some] = found["a_group"][ends[some]] - found["a_group"][upto[:-1][some]] + 1
            digests = [sha256(g).hexdigest() if g else "" for g in aligner.groups_text(found)]
            links = pa.ListArray.from_arrays(pa.array(found["links_upto"], pa.int32()), pairs.indices)
            numbers = (np.diff(upto), np.diff(found["b_upto"]), n_groups, np.diff(found["links_upto"]))
            texts_of_block = pa.RecordBatch.from_arrays([rows.column("doc_id"), *map(pa.array, numbers), pa.array(digests), links], stored)
            times = np.bincount(pairs.indices, minlength=len(pairs.dictionary)).astype(np.int32)
            row = [[number], [pairs.dictionary], [times], [packed(texts_of_block)]]
            yield pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(row, types)], ["block", "pairs", "times", "texts"])
            number += 1
        release()

    types = [pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int32()), pa.binary()]
    ids = docs.select("doc_id").limit(0).toArrow().schema.field("doc_id").type
    numbers = ["n_a", "n_b", "n_groups", "n_links"]
    stored = pa.schema([("doc_id", ids), *((n, pa.int64()) for n in numbers), ("groups", pa.string()), ("links", pa.list_(pa.int32()))])
    folder = scratch_path(docs.sparkSession, "aligned")
    aligned = write_stage(docs.select("doc_id", "text").mapInArrow(blocks, "block long, pairs array<long>, times array<int>, texts binary"), f"{folder}/blocks")

    each = aligned.select("block", F.posexplode(F.arrays_zip("pairs", "times")).alias("place", "pair")).select("block", "place", "pair.pairs", "pair.times")
    counts = each.groupBy("pairs").agg(F.sum("times").alias("count")).withColumn("b", F.floor(F.col("pairs") / IDS))
    counts = write_stage(counts, f"{folder}/counts")
    highest = counts.groupBy("b").agg(F.max("count").alias("highest"))
    judged = counts.join(highest, "b").select("pairs", "count", (F.col("count") == F.col("highest")).alias("best"))
    known = each.join(judged, "pairs").select("block", "place", "count", "best", F.lit(None).cast("binary").alias("texts"))
    # The texts of a block travel ahead of the counts of its pairs, which follow in order.
    ahead = aligned.select("block", F.lit(-1).alias("place"), F.lit(0).cast("long").alias("count"), F.lit(False).alias("best"), "texts")
    joined = ahead.unionByName(known).repartition("block").sortWithinPartitions("block", "place").drop("block", "place")

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, known = None, []

        def summed() -> pa.RecordBatch:
            some = pa.ipc.open_stream(block).read_next_batch()
            links = some.column("links")
            upto, link = links.offsets.to_numpy(), links.values.to_numpy()
            totals = []
            for values in map(np.concatenate, zip(*known)):
                running = np.concatenate([[0], np.cumsum(values[link].astype(np.int64))])
                totals.append(pa.array(running[upto[1:]] - running[upto[:-1]]))
            return pa.RecordBatch.from_arrays([*map(some.column, ["doc_id", *numbers]), *totals, some.column("groups")], result)

        for batch in batches:
            texts = batch.column("texts")
            best, count = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("best", "count"))
            begins = np.flatnonzero(texts.is_valid())
            for start, end in zip([0, *begins], [*begins, batch.num_rows]):
                if texts[start].is_valid and end > start:
                    if block is not None:
                        yield summed()
                    block, known = texts[start].as_buffer(), []
                    start += 1
                known.append((best[start:end], count[start:end]))
        if block is not None:
            yield summed()

    result = ["doc_id", *numbers, "n_best", "count_sum", "groups"]
    return joined.mapInArrow(sums, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, {', '.join(f'{n} long' for n in result[1:-1])}, groups string")
