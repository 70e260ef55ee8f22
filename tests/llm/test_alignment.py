"""Alignment of two tokenizers against both libraries and all pairs of tokens."""

from __future__ import annotations

import random
from collections import Counter
from hashlib import sha256

import numpy as np
import sentencepiece
import tokenizers
from pyspark.sql import functions as F

from tests.llm.test_tokens import odd_texts
from thermoflow.llm import alignment, byte_bpe
from thermoflow.llm.files import vocabulary


def by_all_pairs(texts):
    """Ids, groups and links of each text, from the libraries and every pair of tokens."""
    first = tokenizers.Tokenizer.from_str(vocabulary("byte_bpe_50k.json").decode())
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_proto=vocabulary("piece_bpe_32k.model"))
    token = {i: t for t, i in byte_bpe.ByteBpe(vocabulary("byte_bpe_50k.tiktoken")).rank.items()}
    found = []
    for text in texts:
        raw = f" {text}".encode()
        a = first.encode(" " + (text or ""), add_special_tokens=False).ids
        b = second.encode(text or "")
        pieces = [bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode() for i in b for p in [second.id_to_piece(i)]]
        if not text or b"".join(pieces) != raw or b"".join(token[i] for i in a) != raw:
            found.append(([], [], [], ""))
            continue
        a_ends, b_ends = np.cumsum([len(token[i]) for i in a]).tolist(), np.cumsum(list(map(len, pieces))).tolist()
        a_spans, b_spans = list(zip([0, *a_ends], a_ends)), list(zip([0, *b_ends], b_ends))
        links = [(i, j) for i, (s, e) in zip(a, a_spans) for j, (t, f) in zip(b, b_spans) if s < f and t < e]
        cuts = sorted(set(a_ends) & set(b_ends))
        groups = [
            "|".join(",".join(str(i) for i, (s, e) in zip(ids, spans) if low <= s and e <= high) for ids, spans in ((a, a_spans), (b, b_spans)))
            for low, high in zip([0, *cuts], cuts)
        ]
        found.append((a, b, links, ";".join(groups)))
    return found


def test_alignment_equals_all_pairs(spark, monkeypatch):
    texts = [None, *(t for t in odd_texts(150) if len(t) < 1000), "twice", "twice"]
    expected = by_all_pairs(texts)
    count = Counter(link for *_, links, _ in expected for link in links)
    highest = {}
    for (_, b), n in count.items():
        highest[b] = max(n, highest.get(b, 0))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("links", F.lit("clash")).repartition(3)
    found = alignment.align(docs, byte_bpe.ranks_of(vocabulary("byte_bpe_50k.json")), vocabulary("piece_bpe_32k.model"))
    rows = sorted(map(tuple, found.collect()))
    for row, (a, b, links, groups) in zip(rows, expected, strict=True):
        n_groups = len(groups.split(";")) if groups else 0
        sums = sum(count[link] == highest[link[1]] for link in links), sum(count[link] for link in links)
        assert row[1:] == (len(a), len(b), n_groups, len(links), *sums, sha256(groups.encode()).hexdigest() if groups else "")
    empty = alignment.align(docs.limit(0), byte_bpe.ranks_of(vocabulary("byte_bpe_50k.json")), vocabulary("piece_bpe_32k.model"))
    assert empty.count() == 0


def test_pieces_of_any_size_give_the_same_overlaps():
    rng = random.Random(3)
    for size in (1, 2, 9, 300):
        ends = [sorted({*rng.sample(range(1, size + 1), rng.randrange(size) + 1), size}) for _ in "ab"]
        a, b = map(np.array, ends)
        spans = [list(zip([0, *e], e)) for e in ends]
        links = [(i, j) for i, (s, e) in enumerate(spans[0]) for j, (t, f) in enumerate(spans[1]) if s < f and t < e]
        cuts = np.array(sorted(set(ends[0]) & set(ends[1])))
        for steps in (1, 3, 64):
            link_a, link_b, a_group, b_group = alignment.overlaps(a, b, steps)
            assert list(zip(link_a.tolist(), link_b.tolist())) == sorted(links)
            assert a_group.tolist() == np.searchsorted(cuts, a).tolist() and b_group.tolist() == np.searchsorted(cuts, b).tolist()
