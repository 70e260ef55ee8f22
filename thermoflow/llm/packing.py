"""Pack tokenized documents into as few sequences of one length as possible.

Only lengths matter for packing, and there are no more different ones than a
sequence has places. So the plan is made from a table of counts by length, whose size
doesn't grow with the corpus, and says how often each filling of a sequence is used.
Documents are numbered by length where they are tokenized, and the plan turns a length
and a number into a place.

The plan comes from bin completion: the largest length left is joined by one of the
fillings that no other one dominates, and so on, by branch and bound. A branch ends when
the places it has wasted rule out fewer sequences than the best plan so far. The
first plan to beat is a best-fit one.
"""

from __future__ import annotations

import bisect
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from thermoflow.llm.byte_bpe import LibraryBpe
from thermoflow.llm.held import held
from thermoflow.llm.pieces import text_runs
from thermoflow.session import scratch_path, write_stage

#: Fillings tried for the largest length, and lengths looked at to find them.
BRANCHES, LOOKS = 3, 400
#: Fillings placed in all, before the best plan so far is taken.
STEPS = 20_000
#: A filling, largest length first, and how many sequences have it.
Plan = list[tuple[tuple[int, ...], int]]


def fewest_possible(counts: dict[int, int], size: int) -> int:
    """No packing has fewer sequences than this.

    For each limit: lengths that leave less than it are alone, others above half
    never meet, and all lengths of the limit or more share what these leave.
    """
    lengths = np.array(sorted(counts), np.int64)
    n = np.array([counts[v] for v in lengths.tolist()], np.int64)
    best = -(-int((lengths * n).sum()) // size)
    for limit in lengths[lengths * 2 <= size].tolist() + [0]:
        alone, large = lengths > size - limit, (lengths * 2 > size) & (lengths <= size - limit)
        small = (lengths * 2 <= size) & (lengths >= limit)
        left = int(n[large].sum()) * size - int((lengths * n)[large].sum())
        best = max(best, int(n[alone | large].sum()) + max(0, -(-(int((lengths * n)[small].sum()) - left) // size)))
    return best


def best_fit(counts: dict[int, int], size: int) -> Plan:
    """Put lengths, largest first, where they leave least room; equal sequences move together."""
    by_room: dict[int, Counter[tuple[int, ...]]] = {}
    rooms: list[int] = []

    def add(room: int, filling: tuple[int, ...], n: int) -> None:
        if room not in by_room:
            by_room[room] = Counter()
            bisect.insort(rooms, room)
        by_room[room][filling] += n

    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            at = bisect.bisect_left(rooms, length)
            if at == len(rooms):
                fits = size // length
                n, filling, room = max(left // fits, 1), (), size
            else:
                room = rooms[at]
                filling, n = next(iter(by_room[room].items()))
                fits = room // length
                used = min(n, max(left // fits, 1))
                by_room[room][filling] -= used
                if not by_room[room][filling]:
                    del by_room[room][filling]
                if not by_room[room]:
                    del by_room[room], rooms[at]
                n = used
            each = min(fits, left)
            add(room - each * length, (*filling, *[length] * each), n)
            left -= each * n
    return [(filling, n) for some in by_room.values() for filling, n in some.items()]


def _fillings(room: int, counts: dict[int, int], lengths: list[int], waste: int) -> list[tuple[int, ...]]:
    """Fillings of ``room`` that waste ``waste`` places at most and that no other dominates.

    A filling is dominated if one of its lengths could be a larger one, or two could be
    one: what is left over would then be easier to place. Least waste comes first.
    """
    found: list[tuple[int, tuple[int, ...]]] = []
    looks = LOOKS

    def search(left: int, most: int, chosen: tuple[int, ...]) -> None:
        nonlocal looks
        if left <= waste and undominated(left, chosen):
            found.append((left, chosen))
        at = bisect.bisect_right(lengths, min(left, most)) - 1
        while at >= 0 and looks and len(found) < 4 * BRANCHES:
            length = lengths[at]
            if counts[length] > chosen.count(length):
                looks -= 1
                search(left - length, length, (*chosen, length))
            at -= 1

    def free(low: int, high: int, chosen: tuple[int, ...]) -> bool:
        """Whether a length from ``low`` to ``high`` is left."""
        at = bisect.bisect_left(lengths, low)
        while at < len(lengths) and lengths[at] <= high:
            if counts[lengths[at]] > chosen.count(lengths[at]):
                return True
            at += 1
        return False

    def undominated(left: int, chosen: tuple[int, ...]) -> bool:
        if free(1, left, chosen) or left and any(free(v + 1, v + left, chosen) for v in set(chosen)):
            return False
        pairs = {chosen[i] + v for i in range(len(chosen)) for v in chosen[i + 1 :]} if len(chosen) <= 8 else set()
        return not any(free(pair, pair + left, chosen) for pair in pairs)

    search(room, room, ())
    return [chosen for _, chosen in sorted(found, key=lambda f: (f[0], len(f[1])))[:BRANCHES]]


def plan_sequences(counts: dict[int, int], size: int, steps: int = STEPS) -> Plan:
    """The fillings to use, given how often each length from 1 to ``size`` occurs."""
    least = fewest_possible(counts, size)
    total = sum(length * n for length, n in counts.items())
    best = best_fit(counts, size)
    n_best = sum(n for _, n in best)
    # Each entry: lengths left, plan so far, its sequences, and the places they waste.
    open_plans: list[tuple[dict[int, int], Plan, int, int]] = [(dict(counts), [], 0, 0)]
    while open_plans and steps and n_best > least:
        left, plan, n_used, wasted = open_plans.pop()
        allowed = (n_best - 1) * size - total - wasted
        if allowed < 0:
            continue
        if not left:
            best, n_best = plan, n_used
            continue
        steps -= 1
        lengths = sorted(left)
        largest = lengths[-1]
        rest = left | {largest: left[largest] - 1}
        ways = _fillings(size - largest, rest, lengths, min(allowed, size - largest))
        for chosen in reversed(ways):
            filling = (largest, *chosen)
            needs = Counter(filling)
            waste = size - sum(filling)
            times = min(left[length] // n for length, n in needs.items())
            if waste:
                times = min(times, allowed // waste)
            after = {length: n - times * needs.get(length, 0) for length, n in left.items()}
            open_plans.append(({v: n for v, n in after.items() if n}, [*plan, (filling, times)], n_used + times, wasted + times * waste))
    return best


def _place(plan: Plan, length: Column, number: Column) -> Column:
    """Sequence and offset of the document that is ``number`` among those of its length."""
    rows, taken, sequence = [], Counter(), 0
    for filling, n in plan:
        offset = 0
        for value, each in sorted(Counter(filling).items(), reverse=True):
            rows.append((value, taken[value], each, sequence, offset))
            taken[value] += each * n
            offset += value * each
        sequence += n
    value, first, each, base, offset = np.array(sorted(rows) or [(0, 0, 1, 0, 0)], np.int64).T
    # Lengths are few, so those before a row's length are found first, and numbers within them.
    starts = np.rec.fromarrays([value, first])

    @F.arrow_udf("sequence_id long, offset long")
    def place_in_sequence(lengths: pa.Array, numbers: pa.Array) -> pa.Array:
        v, k = lengths.to_numpy().astype(np.int64), numbers.to_numpy().astype(np.int64)
        at = np.searchsorted(starts, np.rec.fromarrays([v, k], dtype=starts.dtype), "right") - 1
        within = k - first[at]
        found = [base[at] + within // each[at], offset[at] + within % each[at] * v]
        return pa.StructArray.from_arrays([pa.array(f) for f in found], ["sequence_id", "offset"])

    return place_in_sequence(length, number)


def pack(pieces: DataFrame, size: int) -> DataFrame:
    """Give each row a sequence and an offset in it, in as few sequences as can be found.

    ``pieces`` has a ``length`` from 1 to ``size``, the ``task`` that wrote the row, and the
    row's number ``nth`` among those of its task and length. It must be a stored table, as
    it is read twice. Returns its other columns with length, sequence_id and offset. Sequences
    are filled from 0 on without gaps.
    """
    counts = pieces.groupBy("task", "length").agg(F.count("*").alias("n"))
    by_length = counts.groupBy("length").agg(F.sum("n").alias("n")).collect()  # a row a length
    plan = plan_sequences({r.length: r.n for r in by_length}, size)
    before = F.sum("n").over(Window.partitionBy("length").orderBy("task")) - F.col("n")
    numbered = pieces.join(counts.select("task", "length", before.alias("before")), ["task", "length"])
    placed = numbered.withColumn("at", _place(plan, F.col("length"), F.col("before") + F.col("nth")))
    return placed.select(*(c for c in pieces.columns if c not in ("task", "nth")), "at.sequence_id", "at.offset")


def cut_documents(docs: DataFrame, ranks: bytes, special: dict[str, int], end_id: int, size: int, with_ids: bool = True) -> DataFrame:
    """Tokenize ``docs`` (doc_id, text), and cut those with more than ``size`` tokens.

    Every document ends with ``end_id``; a null or empty text has only that. Cut documents
    have pieces of ``size`` tokens, but for the first, which has the rest. Returns a row a piece:
    doc_id, piece (from 0), start (the document's tokens before it), length, ids_crc32 (of
    the ids as little-endian uint32), ids if asked for, and the numbering that ``pack`` needs.
    ``special`` are texts that are tokens by themselves, with their ids.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, seen = TaskContext.get().partitionId(), np.zeros(size + 1, np.int64)
        for rows, texts in text_runs(batches):
            row, start, length, crc, kept = [], [], [], [], []
            for number, text in enumerate(texts):
                ids = np.append(held(LibraryBpe, ranks, special).encode(text), end_id).astype("<u4")
                at, end = 0, (len(ids) - 1) % size + 1
                while at < len(ids):
                    row.append(number)
                    start.append(at)
                    length.append(end - at)
                    crc.append(zlib.crc32(ids[at:end]))
                    if with_ids:
                        kept.append(ids[at:end])
                    at, end = end, end + size
            row, lengths = np.array(row), np.array(length)
            piece = np.arange(len(row)) - np.searchsorted(row, row)
            order = np.argsort(lengths, kind="stable")
            nth = np.empty(len(row), np.int64)
            nth[order] = np.arange(len(row)) - np.searchsorted(lengths[order], lengths[order]) + seen[lengths[order]]
            seen += np.bincount(lengths, minlength=size + 1)
            columns = [rows.column("doc_id").take(pa.array(row)), piece.astype(np.int32), start, lengths, crc, [task] * len(row), nth]
            types = [columns[0].type, pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64()]
            arrays = [columns[0], *(pa.array(c, t) for c, t in zip(columns[1:], types[1:]))]
            yield pa.RecordBatch.from_arrays(arrays + ([pa.array(kept, pa.list_(pa.int64()))] if with_ids else []), names)

    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, piece int, start long, length long, ids_crc32 long, task int, nth long"
    schema += ", ids array<long>" if with_ids else ""
    names = [c.split()[0] for c in schema.split(", ")]
    return docs.select("doc_id", "text").mapInArrow(cut, schema)


def pack_documents(docs: DataFrame, ranks: bytes, special: dict[str, int], end_id: int, size: int, with_ids: bool = True) -> DataFrame:
    """Cut documents and pack the pieces: what ``cut_documents`` returns, with sequence_id and offset."""
    pieces = cut_documents(docs, ranks, special, end_id, size, with_ids)
    return pack(write_stage(pieces, scratch_path(docs.sparkSession, "pieces")), size)


def sequences(packed: DataFrame) -> DataFrame:
    """The token ids of each sequence in order: sequence_id, ids. Needs packed pieces with ids."""
    parts = packed.groupBy("sequence_id").agg(F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("parts"))
    return parts.select("sequence_id", F.flatten("parts.ids").alias("ids"))
