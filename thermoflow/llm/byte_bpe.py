"""Byte-level BPE: whole texts to token ids and back.

Text is first cut into pieces, and each piece is merged on its own. The rule
for the pieces is the usual one of byte-level vocabularies::

    's|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+

Here it is an automaton over ten classes of code points instead of a regular
expression. Every code point stands for a function from state to state. There
are few such functions and composing them is associative, so a doubling scan
over whole arrays finds the state at every position at once. It ends as soon
as each composed function is constant, which for this rule is after two steps.
"""

from __future__ import annotations

import base64
import bisect
import functools
import heapq
import itertools
import json
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermoflow.llm.held import held
from thermoflow.llm.pieces import Pieces, runs, text_runs

LETTER, STMD, E, RV, EL, NUMBER, OTHER, QUOTE, SPACE, BLANK = range(10)
OPEN, IN_LETTERS, IN_NUMBERS, IN_OTHERS, AT_SPACE, AT_BLANK, AT_QUOTE, WANTS_E, WANTS_L = range(9)
CUT_HERE, CUT_BEFORE_LAST = 1, 2
BLOCK = 1 << 20
NONE = 2**31 - 1
CACHED_BYTES = 80 << 20
#: The rule for the pieces, in the form that the tokenizer library needs.
PATTERN = r"'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"
#: All white space by Unicode, as a class of a regular expression.
WHITE = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"


def _step(state: int, kind: int) -> tuple[int, int]:
    """The next state, and where reading ``kind`` shows a piece to begin."""
    letter = kind in (LETTER, STMD, E, RV, EL)
    if state == AT_QUOTE and kind in (STMD, RV, EL):
        return {STMD: OPEN, RV: WANTS_E, EL: WANTS_L}[kind], 0
    if (state, kind) in ((WANTS_E, E), (WANTS_L, EL)):
        return OPEN, 0
    cut = CUT_BEFORE_LAST if state in (WANTS_E, WANTS_L) else 0
    state = IN_LETTERS if cut else state
    if kind in (SPACE, BLANK):
        after = AT_SPACE if kind == SPACE else AT_BLANK
        return after, 0 if state in (AT_SPACE, AT_BLANK) else cut | CUT_HERE
    after = IN_LETTERS if letter else {NUMBER: IN_NUMBERS, OTHER: IN_OTHERS}.get(kind, IN_OTHERS)
    if state == AT_SPACE:  # the last space of a run belongs to what follows
        return after, CUT_BEFORE_LAST
    if state == AT_BLANK:  # any other white space before text stands alone
        return AT_QUOTE if kind == QUOTE else after, CUT_BEFORE_LAST | CUT_HERE
    if after == state or state == AT_QUOTE and after == IN_OTHERS:
        return after, cut
    return AT_QUOTE if kind == QUOTE else after, cut | CUT_HERE


@functools.cache
def _kinds() -> np.ndarray:
    """The class of every code point, by the Unicode version of the tokenizer library.

    Python's own version is older and doesn't know the newest letters. A tokenizer
    whose pattern matches one class drops all else from a text of all code points.
    """
    kinds = np.full(0x110000, OTHER, np.uint8)
    every = np.delete(np.arange(0x110000, dtype=np.uint32), np.s_[0xD800:0xE000]).tobytes().decode("utf-32-le")
    single = {bytes([i]): i for i in range(256)}
    for pattern, kind in ((r"\p{L}+", LETTER), (r"\p{N}+", NUMBER), (r"\s+", BLANK)):
        finder = tiktoken.Encoding("class", pat_str=pattern, mergeable_ranks=single, special_tokens={})
        found = bytes(finder.encode_ordinary(every)).decode()
        kinds[np.frombuffer(found.encode("utf-32-le"), np.uint32)] = kind
    for text, kind in (("stmd", STMD), ("e", E), ("rv", RV), ("l", EL), ("'", QUOTE), (" ", SPACE)):
        kinds[[ord(c) for c in text]] = kind
    return kinds


@functools.cache
def _functions() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All functions that runs of code points can stand for.

    Returns the functions as rows (the first ten are those of the classes),
    the table of their compositions, and which of them are constant.
    """
    rows = [tuple(_step(s, k)[0] for s in range(9)) for k in range(10)]
    number = {}
    for i, row in enumerate(rows):
        number.setdefault(row, i)
    table = {}
    for i, first in enumerate(rows):  # grows while it runs
        for k in range(10):
            both = tuple(rows[k][s] for s in first)
            if both not in number:
                number[both] = len(rows)
                rows.append(both)
    for (i, first), (j, second) in itertools.product(enumerate(rows), repeat=2):
        table[i, j] = number[tuple(second[s] for s in first)]
    n = len(rows)
    composed = np.array([table[i, j] for i in range(n) for j in range(n)], np.uint16)
    return np.array(rows, np.uint8), composed, np.array([len(set(r)) == 1 for r in rows])


@functools.cache
def _cuts() -> np.ndarray:
    return np.array([[_step(s, k)[1] for k in range(10)] for s in range(9)], np.uint8).ravel()


def piece_starts(codes: np.ndarray) -> np.ndarray:
    """Where the pieces of a text begin, given its code points.

    Works through blocks that hand on their last state, so that working memory
    doesn't grow with the text.
    """
    rows, composed, constant = _functions()
    cut = np.zeros(len(codes), bool)
    state = OPEN
    for at in range(0, len(codes), BLOCK):
        kinds = _kinds()[codes[at : at + BLOCK]]
        maps, width = kinds.astype(np.intp), 1
        while width < len(maps) and not constant[maps[width - 1 :]].all():
            maps[width:] = composed[maps[:-width] * len(rows) + maps[width:]]
            width *= 2
        before = np.empty(len(maps), np.intp)
        before[0], before[1:] = state, rows[maps[:-1], state]
        found = _cuts()[before * 10 + kinds]
        cut[at : at + len(maps)] |= found & CUT_HERE > 0
        early = np.flatnonzero(found & CUT_BEFORE_LAST) + at - 1
        cut[early] = True
        state = int(rows[maps[-1], state])
    return np.flatnonzero(cut)


class ByteBpe:
    """A byte-level BPE vocabulary: lines of base64 token and rank."""

    def __init__(self, ranks: bytes):
        self.rank = {base64.b64decode(t): int(r) for t, r in map(bytes.split, ranks.splitlines())}
        self.tokens = [b""] * (max(self.rank.values()) + 1)
        for token, rank in self.rank.items():
            self.tokens[rank] = token
        self.lengths = np.array([len(t) for t in self.tokens], np.int64)
        self.begins = np.cumsum(self.lengths) - self.lengths
        self.joined = np.frombuffer(b"".join(self.tokens), np.uint8)
        self.bytes = np.array([self.rank[bytes([i])] for i in range(256)], np.int32)
        splits = ((self.rank.get(t[:i]), self.rank.get(t[i:]), r) for t, r in self.rank.items() for i in range(1, len(t)))
        pairs = sorted((a * len(self.tokens) + b, r) for a, b, r in splits if a is not None and b is not None)
        self.pairs = np.array([*(p for p, _ in pairs), 1 << 62])
        self.pair_ranks = np.array([*(r for _, r in pairs), NONE], np.int32)
        self.pieces = Pieces(lambda new: [np.array(i, np.int32).tobytes() for i in self.merge(new)], CACHED_BYTES)

    def merge(self, pieces: list[bytes]) -> list[tuple[int, ...]]:
        """The ids of each piece: join the pair of lowest rank, leftmost first."""
        done: dict[bytes, tuple[int, ...]] = {p: (self.rank[p],) for p in pieces if p in self.rank}
        rest = sorted((p for p in pieces if p not in done), key=len)
        sizes = [len(p) for p in rest]
        for least, most in itertools.pairwise((0, 12, 24, 64)):
            some = rest[bisect.bisect_right(sizes, least) : bisect.bisect_right(sizes, most)]
            if some:
                done.update(zip(some, self._merge_short(some)))
        done.update((p, self._merge_long(p)) for p in rest[bisect.bisect_right(sizes, 64) :])
        return [done[p] for p in pieces]

    def _joined_rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of the token that two tokens make, NONE if they make none."""
        key = left.astype(np.int64) * len(self.tokens) + right
        at = np.searchsorted(self.pairs, key)
        return np.where(self.pairs[at] == key, self.pair_ranks[at], NONE)

    def _merge_short(self, pieces: list[bytes]) -> list[tuple[int, ...]]:
        """Merge many short pieces together: one row each, one join a step."""
        wide = max(map(len, pieces))
        text = np.frombuffer(b"".join(p.ljust(wide, b"\0") for p in pieces), np.uint8).reshape(-1, wide)
        size = np.array([len(p) for p in pieces])
        width = wide + 2  # the parts of a row are linked; NONE in column 0 and at its end
        tokens = np.full((len(pieces), width), NONE, np.int32)
        tokens[:, 1:-1] = np.where(np.arange(wide) < size[:, None], self.bytes[text], NONE)
        after = np.tile(np.arange(1, width + 1), (len(pieces), 1)).ravel()
        before = np.tile(np.arange(-1, width - 1), (len(pieces), 1)).ravel()
        ranks = np.full((len(pieces), width), NONE, np.int32)
        both = tokens[:, 2:] != NONE
        ranks[:, 1:-1][both] = self._joined_rank(tokens[:, 1:-1][both], tokens[:, 2:][both])
        live, flat_tokens, flat_ranks = np.arange(len(pieces)), tokens.ravel(), ranks.ravel()
        while len(live):
            i = live * width + ranks[live].argmin(axis=1)
            found = flat_ranks[i] != NONE
            live, i = live[found], i[found]
            row = live * width
            gone = row + after[i]
            flat_tokens[i] = flat_ranks[i]
            after[i] = after[gone]
            behind = row + after[i]
            before[behind] = i - row
            flat_tokens[gone] = flat_ranks[gone] = NONE
            for left, right in ((i, behind), (row + before[i], i)):
                a, b = flat_tokens[left], flat_tokens[right]
                flat_ranks[left] = np.where((a == NONE) | (b == NONE), NONE, self._joined_rank(a, b))
        kept = tokens != NONE
        ids, ends = tokens[kept].tolist(), np.cumsum(kept.sum(axis=1)).tolist()
        return [tuple(ids[a:b]) for a, b in zip([0, *ends], ends)]

    def _merge_long(self, piece: bytes) -> tuple[int, ...]:
        """The same with a queue of pairs, in n log n steps."""
        n, rank = len(piece), self.rank
        end = list(range(1, n + 1))  # of the part that begins here, 0 if none does
        last = list(range(-1, n))  # where the part before begins
        queue = []

        def offer(i: int) -> None:
            j = end[i]
            if j < n and (r := rank.get(piece[i : end[j]])) is not None:
                heapq.heappush(queue, (r, i, j, end[j]))

        for i in range(n - 1):
            offer(i)
        while queue:
            _, i, j, k = heapq.heappop(queue)
            if end[i] != j or end[j] != k:
                continue  # one of the two has changed since
            end[i], end[j] = k, 0
            last[k] = i
            offer(i)
            if i:
                offer(last[i])
        ids, i = [], 0
        while i < n:
            ids.append(rank[piece[i : end[i]]])
            i = end[i]
        return tuple(ids)

    def encode(self, texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Token ids of each text, and the byte at which each token begins."""
        for some in runs(texts):
            data, starts = [t.encode() for t in some], []
            for text, raw in zip(some, data):
                codes = np.frombuffer(text.encode("utf-32-le"), np.uint32)
                starts.append(piece_starts(codes))
                if len(raw) > len(text):  # from code points to bytes
                    width = 1 + (codes > 0x7F) + (codes > 0x7FF) + (codes > 0xFFFF)
                    starts[-1] = (np.cumsum(width) - width)[starts[-1]]
            for ids in self.pieces.join(data, starts):
                lengths = self.lengths[ids]
                yield ids, (np.cumsum(lengths) - lengths).astype(np.int32)

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> bytes:
        """The bytes of a run of tokens; ``offsets`` say where each one goes."""
        out = []
        for at in range(0, len(ids), BLOCK):
            some, begins = ids[at : at + BLOCK], offsets[at : at + BLOCK].astype(np.int64) - int(offsets[at])
            lengths = self.lengths[some]
            shift = np.repeat(self.begins[some] - begins, lengths)
            out.append(self.joined[shift + np.arange(len(shift))].tobytes())
        return b"".join(out)


class LibraryBpe:
    """Ids of a byte-level BPE vocabulary by the tokenizer library, for operators that work on tokens.

    ``special`` are texts that are tokens by themselves, with their ids.
    """

    def __init__(self, ranks: bytes, special: dict[str, int] | None = None):
        special = special or {}
        rank = {base64.b64decode(t): int(r) for t, r in map(bytes.split, ranks.splitlines())}
        self.own = tiktoken.Encoding("byte-bpe", pat_str=PATTERN, mergeable_ranks=rank, special_tokens=special)
        self.lengths = np.zeros(max(rank.values()) + 1, np.int64)
        self.lengths[[*rank.values()]] = [*map(len, rank)]
        names = "|".join(map(re.escape, special)) or "(?!)"
        self.breaks = re.compile(f"(?<=[{WHITE}])(?=[{WHITE}](?!{names})[^{WHITE}])")

    def encode(self, text: str) -> np.ndarray:
        try:
            return self.own.encode_to_numpy(text, allowed_special="all").astype(np.int32)
        except ValueError:
            # The library gives up on white space of about a million characters. A piece
            # begins at the last character of white space before text, so cut there.
            parts = self.breaks.split(text)
            return np.concatenate([self.own.encode_to_numpy(p, allowed_special="all") for p in parts]).astype(np.int32)


def _lists(parts: list[np.ndarray]) -> pa.ListArray:
    ends = np.cumsum([0, *map(len, parts)], dtype=np.int32)
    return pa.ListArray.from_arrays(ends, pa.array(np.concatenate([*parts, np.empty(0, np.int32)]).astype(np.int32)))


def ranks_of(definition: bytes) -> bytes:
    """The rank lines of a byte-level BPE vocabulary in the tokenizers library's format.

    There a byte is written as one printable character: itself if it is a
    printable Latin-1 character but a space, else the next one from U+0100 on.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = sorted(set(range(256)) - set(plain))
    byte = {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(others)}
    vocabulary = json.loads(definition)
    special = {t["content"] for t in vocabulary["added_tokens"]}
    return b"\n".join(
        base64.b64encode(bytes(byte[c] for c in token)) + b" %d" % rank
        for token, rank in vocabulary["model"]["vocab"].items()
        if token not in special
    )


def special_tokens(definition: bytes) -> dict[str, int]:
    """The special tokens of a vocabulary in the tokenizers library's format."""
    return {t["content"]: t["id"] for t in json.loads(definition)["added_tokens"]}


def encode(text: Column, ranks: bytes) -> Column:
    """Encode a text column: a struct of ``ids`` and ``offsets``, both arrays.

    ``ranks`` holds the vocabulary file. Special tokens are neither added nor
    recognised. A null or empty text has no tokens: two empty arrays. For tables
    of long texts, ``encode_rows`` needs less memory.
    """

    @F.arrow_udf("ids array<int>, offsets array<int>")
    def byte_bpe_encode(texts: pa.Array) -> pa.Array:
        done = list(held(ByteBpe, ranks).encode([t.as_py() or "" for t in texts]))
        return pa.StructArray.from_arrays([_lists([d[i] for d in done]) for i in (0, 1)], ["ids", "offsets"])

    return byte_bpe_encode(text)


def encode_rows(docs: DataFrame, ranks: bytes) -> DataFrame:
    """``docs`` with ``ids`` and ``offsets`` in place of ``text``.

    The same as ``encode``, but a worker hands on a few million characters at a
    time. Columns of ``docs`` that are called ids or offsets are replaced.
    """
    kept = [c for c in docs.columns if c not in ("text", "ids", "offsets")]

    def encode_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_runs(batches):
            done = list(held(ByteBpe, ranks).encode(texts))
            yield pa.RecordBatch.from_arrays(
                [*map(rows.column, kept), *(_lists([d[i] for d in done]) for i in (0, 1))], [*kept, "ids", "offsets"]
            )

    schema = docs.select(*kept, F.array(F.lit(0)).alias("ids"), F.array(F.lit(0)).alias("offsets")).schema
    return docs.select(*kept, "text").mapInArrow(encode_runs, schema)


def round_trip(docs: DataFrame, ranks: bytes, columns: str, function: Callable[[np.ndarray, bytes], tuple]) -> DataFrame:
    """Encode and decode the texts of ``docs`` (doc_id, text), and keep what ``function`` makes of it.

    ``function`` gets a text's ids and the bytes that they stand for, and returns
    the values of ``columns``, declared as in a schema. Neither ids nor bytes
    leave the worker. A null text is an empty one.
    """
    names = ["doc_id", *(c.split()[0] for c in columns.split(", "))]

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_runs(batches):
            bpe = held(ByteBpe, ranks)
            found = [function(ids, bpe.decode(ids, offsets)) for ids, offsets in bpe.encode(texts)]
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), *map(pa.array, zip(*found))], names)

    return docs.select("doc_id", "text").mapInArrow(work, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, {columns}")


def decode(ids: Column, offsets: Column, ranks: bytes) -> Column:
    """The bytes that ``encode`` was given, from its two arrays.

    A slice of both arrays gives the bytes of just those tokens. Bytes, not
    text: a slice may begin or end inside a character. Null arrays give null.
    """

    @F.arrow_udf("binary")
    def byte_bpe_decode(ids: pa.Array, offsets: pa.Array) -> pa.Array:
        bpe = held(ByteBpe, ranks)
        return pa.array(
            [None if i.values is None else bpe.decode(i.values.to_numpy(), o.values.to_numpy()) for i, o in zip(ids, offsets)],
            pa.binary(),
        )

    return byte_bpe_decode(ids, offsets)
