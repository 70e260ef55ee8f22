"""Operators across rows: near-duplicates, vector search and mixing."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from thermoflow.llm import components, mixing, simhash, vector_search


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(10, 40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (5, 200), (200, 129)]
    found = dict(map(tuple, components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert {found[i] for i in range(11, 41)} == {10}
    assert {found[i] for i in [*range(100, 130), 200]} == {5}


def test_close_fingerprints_are_all_linked(spark):
    rng = random.Random(1)
    prints = {rng.getrandbits(64) for _ in range(30)}
    prints |= {p ^ sum(1 << b for b in rng.sample(range(64), rng.randrange(6))) for p in list(prints) for _ in range(8)}
    rows = [(i, p - (1 << 64) if p >> 63 else p) for i, p in enumerate(prints)]
    found = simhash._close_pairs(spark.createDataFrame(rows, "id long, fingerprint long"), 3).collect()
    expected = [(i, j) for i, a in rows for j, b in rows if i < j and ((a ^ b) & (2**64 - 1)).bit_count() <= 3]
    assert sorted(set(map(tuple, found))) == expected


def test_near_duplicate_groups(spark):
    text = " ".join(f"word{i}" for i in range(400))
    rows = [(4, text), (2, text.upper()), (9, "other words here"), (7, None), (8, " \n"), (9, "other words here")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("fingerprint", F.lit(1))
    found = sorted((r.doc_id, r.component_id) for r in simhash.near_duplicates(docs).collect())
    assert found == [(2, 2), (4, 2), (7, 7), (8, 7), (9, 9), (9, 9)]


def test_top_k_equals_all_scores(spark):
    rng = np.random.default_rng(2)
    vectors = rng.integers(-3, 4, (120, 6))  # few values, so many ties
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, vector array<long>")
    found = vector_search.top_k(df, F.col("vec_id") % 40 == 0, k=7).collect()
    expected = []
    for q in (0, 40, 80):
        best = sorted((-int(vectors[q] @ v), i) for i, v in enumerate(vectors) if i != q)[:7]
        expected += [(q, n + 1, i, -s) for n, (s, i) in enumerate(best)]
    assert sorted(map(tuple, found)) == expected
    assert vector_search.top_k(df.limit(0), F.lit(True)).count() == 0


def test_mix_meets_its_targets(spark):
    rows = [(i, ["a", "b", "c", None][min(i % 7, 3)], i % 50) for i in range(600)] + [(600, "b", None)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, size long")
    found = mixing.words_taken(mixing.mix(docs, block_words=16)).collect()
    assert len(found) == 601 and all(r.taken <= 2 * r.size for r in found)
    total = {s: sum(r.taken for r in found if r.source == s) for s in ("a", "b", "c", None)}
    target = {r.source: r.target for r in found}
    assert all(abs(total[s] - target[s]) <= 1 for s in total)
    assert abs(sum(target.values()) - 1.5 * sum(r.size for r in found)) < 1e-6
    assert mixing.words_taken(mixing.mix(docs.limit(0))).count() == 0


def test_any_stretch_of_a_mix_holds_all_sources(spark):
    docs = spark.createDataFrame([(i, "abc"[min(i % 10, 2)], 40) for i in range(5000)], "doc_id long, source string, size long")
    taken = mixing.words_taken(mixing.mix(docs)).collect()
    in_order = [source for _, source in sorted((slot, r.source) for r in taken for slot in r.slots)]
    share = {s: in_order.count(s) / len(in_order) for s in "abc"}
    for start in range(0, len(in_order) - 1000, 500):
        some = in_order[start : start + 1000]
        assert all(abs(some.count(s) / 1000 - share[s]) < 0.03 for s in "abc")


def test_small_sources_meet_their_targets(spark):
    sizes = [(0, "large", 4_000_000), *((i, f"small{i:03}", 20) for i in range(1, 200))]
    docs = spark.createDataFrame(sizes, "doc_id long, source string, size long")
    mixed = mixing.mix(docs).where("slot is not null")
    taken = {r.source: (r.taken, r.target) for r in mixing.words_taken(mixed).collect()}
    assert len(taken) == 200 and all(abs(n - target) <= 1 for n, target in taken.values())
    blocks = mixing.schedule(mixing.source_targets(docs), 1000)
    assert blocks.count() == blocks.select("slot").distinct().count() == blocks.select("part", "block").distinct().count()
