"""Token operators against the libraries that define their results."""

from __future__ import annotations

import random
import zlib

import numpy as np
import sentencepiece
import tiktoken
import tokenizers
from pyspark.sql import functions as F

from thermoflow.llm import byte_bpe, token_counts, token_store
from thermoflow.llm.files import vocabulary
from thermoflow.session import scratch_path

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PARTS = ["'", "'s", "re", "ll", "the", "The", " ", "  ", "\n", "\t", "1", "é", "É", "中", "ÿ", "×", "÷", "!?", ".", ",", "…", "▁", "<s>", "<|endoftext|>", "😀", "　", "x" * 70]


def odd_texts(n: int) -> list[str]:
    rng = random.Random(7)
    return ["", " ", "a" * 100_000, *("".join(rng.choices(PARTS, k=rng.randrange(25))) for _ in range(n))]


def test_byte_bpe_matches_the_library_and_decodes():
    bpe = byte_bpe.ByteBpe(vocabulary("byte_bpe_multi_50k.tiktoken"))
    library = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=bpe.rank, special_tokens={})
    texts = odd_texts(5000)
    for text, (ids, offsets) in zip(texts, bpe.encode(texts), strict=True):
        assert ids.tolist() == library.encode_ordinary(text)
        assert bpe.decode(ids, offsets) == text.encode()
        assert bpe.decode(ids[2:5], offsets[2:5]) == b"".join(bpe.tokens[i] for i in ids[2:5])


def test_every_character_is_cut_as_the_library_does():
    bpe = byte_bpe.ByteBpe(vocabulary("byte_bpe_multi_50k.tiktoken"))
    library = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=bpe.rank, special_tokens={})
    # Letters, numbers and spaces that newer Unicode versions added count as such.
    parts = [f"a{chr(c)}b {chr(c)}1{chr(c)}" for c in range(0x110000) if not 0xD800 <= c < 0xE000]
    texts = ["".join(parts[at : at + 2000]) for at in range(0, len(parts), 2000)]
    for text, (ids, _) in zip(texts, bpe.encode(texts), strict=True):
        assert ids.tolist() == library.encode_ordinary(text)


def test_round_trip_and_rows_keep_their_columns(spark):
    ranks = vocabulary("byte_bpe_multi_50k.tiktoken")
    texts = [None, "", "a b", "a b", "é" * 3000]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, ids string")
    found = byte_bpe.round_trip(docs, ranks, "n long, decoded binary", lambda ids, decoded: (len(ids), decoded)).collect()
    assert [bytes(r.decoded).decode() for r in sorted(found)] == [t or "" for t in texts]
    rows = byte_bpe.encode_rows(docs, ranks)
    column = docs.select(byte_bpe.encode(F.col("text"), ranks).alias("t")).select("t.*")
    assert rows.columns == ["doc_id", "ids", "offsets"]
    assert rows.select("ids", "offsets").collect() == column.collect()
    assert byte_bpe.encode_rows(docs.limit(0), ranks).count() == 0


def test_pieces_are_found_across_blocks(monkeypatch):
    codes = np.array(list(map(ord, "it's  we'll 12 'tis!'s\n\n x")), np.uint32)
    whole = byte_bpe.piece_starts(codes).tolist()
    for size in (1, 2, 3, 7):
        monkeypatch.setattr(byte_bpe, "BLOCK", size)
        assert byte_bpe.piece_starts(codes).tolist() == whole


def test_token_counts_match_the_library():
    model = vocabulary("piece_bpe_32k.model")
    texts = odd_texts(5000)
    expected = list(map(len, sentencepiece.SentencePieceProcessor(model_proto=model).encode(texts)))
    assert token_counts.TokenCounter(model).count(texts) == expected


def test_codes_are_read_at_any_place():
    ids = np.array([0, 255, 256, 2**32 - 1, 65536, 7] * 50, np.uint32)
    codes = token_store.Codes(token_store.pack(ids))
    places = np.array([299, 3, 3, 0, 64, 128])
    assert codes[places].tolist() == ids[places].tolist()
    assert token_store.Codes(token_store.pack(ids[:0]))[np.arange(0)].tolist() == []


def test_store_keeps_order_places_and_ids(spark):
    definition = vocabulary("word_bpe_49k.json")
    rows = [(i * 3, t) for i, t in enumerate([None, *odd_texts(200)])]
    docs = spark.createDataFrame(rows[::-1], "doc_id long, text string").withColumn("start", F.lit("clash"))
    path = scratch_path(spark, "tokens")
    token_store.write_tokens(docs, path, definition, end_id=1, segment_ids=500)
    read = token_store.read_documents(spark, path, "n_tokens long, ids_crc32 long", token_store.size_and_checksum)
    library, start, expected = tokenizers.Tokenizer.from_str(definition.decode()), 0, []
    for doc_id, text in rows:
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert sorted(map(tuple, read.select("doc_id", "start", "n_tokens", "ids_crc32").collect())) == expected


def test_the_library_encodes_any_white_space():
    ranks = vocabulary("byte_bpe_50k.tiktoken")
    own, library = byte_bpe.ByteBpe(ranks), byte_bpe.LibraryBpe(ranks, {"<end>": 60_000})
    for text in ("a" + " " * 1_200_000 + "b\n\n c", "　" * 1_100_000 + "\x1cx \n"):
        assert library.encode(text).tolist() == next(own.encode([text]))[0].tolist()
    spaces = library.encode(" " * 1_200_000 + "<end>\n a").tolist()
    assert spaces == [i for t in (" " * 1_200_000, "\n a") for i in (*next(own.encode([t]))[0].tolist(), 60_000)][:-1]
