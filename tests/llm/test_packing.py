"""Packing against exhaustive search, and packed tokens against the tokenizer library."""

from __future__ import annotations

import functools
import random
import zlib
from collections import Counter

import numpy as np
import tokenizers
from pyspark.sql import functions as F

from tests.llm.test_tokens import odd_texts
from thermoflow.llm import byte_bpe, packing
from thermoflow.llm.files import vocabulary


def fewest_by_search(lengths: list[int], size: int) -> int:
    @functools.cache
    def fewest(left: tuple[int, ...], rooms: tuple[int, ...]) -> int:
        if not left:
            return len(rooms)
        first, rest = left[0], left[1:]
        ways = [fewest(rest, tuple(sorted((*rooms, size - first))))]
        for room in set(rooms):
            if room >= first:
                others = list(rooms)
                others.remove(room)
                ways.append(fewest(rest, tuple(sorted((*others, room - first)))))
        return min(ways)

    return fewest(tuple(sorted(lengths, reverse=True)), ())


def check_plan(plan, counts, size):
    used = Counter()
    for filling, n in plan:
        assert sum(filling) <= size and n > 0
        for length in filling:
            used[length] += n
    assert used == Counter(counts)
    return sum(n for _, n in plan)


def test_plans_are_as_short_as_any():
    rng = random.Random(4)
    for _ in range(150):
        size = rng.choice((10, 17, 30))
        lengths = [rng.randrange(1, size + 1) for _ in range(rng.randrange(1, 10))]
        counts = dict(Counter(lengths))
        fewest = fewest_by_search(lengths, size)
        assert packing.fewest_possible(counts, size) <= fewest
        assert check_plan(packing.best_fit(counts, size), counts, size) >= fewest
        assert check_plan(packing.plan_sequences(counts, size), counts, size) == fewest, (size, lengths)


def test_many_documents_leave_no_waste():
    rng = random.Random(5)
    counts = dict(Counter(min(1024, int(rng.lognormvariate(5, 1)) + 1) for _ in range(200_000)))
    n = check_plan(packing.plan_sequences(counts, 1024), counts, 1024)
    assert n == packing.fewest_possible(counts, 1024)


def test_packed_documents_hold_the_librarys_tokens(spark):
    definition = vocabulary("byte_bpe_50k.json")
    library = tokenizers.Tokenizer.from_str(definition.decode())
    texts = [None, *odd_texts(300), "<|endoftext|>", "same text", "same text"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("length", F.lit("clash")).repartition(3)
    packed = packing.pack_documents(docs, byte_bpe.ranks_of(definition), byte_bpe.special_tokens(definition), end_id=2, size=64).cache()
    pieces = packed.orderBy("doc_id", "piece").collect()
    for doc_id, text in enumerate(texts):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 2]
        own = [p for p in pieces if p.doc_id == doc_id]
        assert [i for p in own for i in p.ids] == ids
        assert [p.piece for p in own] == list(range(-(-len(ids) // 64))) and all(p.length == 64 for p in own[1:])
        assert all(p.start == sum(q.length for q in own[: p.piece]) for p in own)
        assert all(p.ids_crc32 == zlib.crc32(np.array(p.ids, "<u4").tobytes()) for p in own)
    whole = {r.sequence_id: r.ids for r in packing.sequences(packed).collect()}
    assert all(len(ids) <= 64 for ids in whole.values()) and sum(map(len, whole.values())) == sum(p.length for p in pieces)
    assert all(whole[p.sequence_id][p.offset : p.offset + p.length] == p.ids for p in pieces)
    assert len(whole) == packing.fewest_possible(Counter(p.length for p in pieces), 64)
    empty = packing.pack_documents(docs.limit(0), byte_bpe.ranks_of(definition), {}, end_id=2, size=64)
    assert empty.count() == 0
