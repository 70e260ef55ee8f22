"""Look up the pieces of many texts, each distinct piece once a run."""

from __future__ import annotations

import functools
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Characters whose pieces are numbered together.
RUN = 1 << 22
#: What a result takes in memory beside its own bytes and those of its piece.
ENTRY_BYTES = 200


def runs(texts: list[str]) -> Iterator[list[str]]:
    """Consecutive texts of about RUN characters together; texts stay whole."""
    some, size = [], 0
    for text in texts:
        some.append(text)
        size += len(text)
        if size >= RUN:
            yield some
            some, size = [], 0
    if some:
        yield some


def text_runs(batches: Iterator[pa.RecordBatch], size: int = RUN) -> Iterator[tuple[pa.RecordBatch, list[str]]]:
    """Cut batches into runs of about ``size`` bytes of text; each comes with its texts, null as empty.

    What a run is turned into can be handed on before the next one is worked on,
    so memory follows the run, or the longest text, and not the batch.
    """
    for batch in batches:
        texts, at = batch.column("text"), 0
        sizes = np.cumsum(np.nan_to_num(pc.binary_length(texts).to_numpy(zero_copy_only=False)))
        while at < batch.num_rows:
            before = sizes[at - 1] if at else 0
            end = max(at + 1, int(np.searchsorted(sizes, before + size, "right")))
            some = batch.slice(at, end - at)
            yield some, [t or "" for t in some.column("text").to_pylist()]
            at = end


class Pieces:
    """Results by piece. ``function`` gets new pieces and returns their results.

    Once the results held take about ``limit`` bytes, all are dropped before the
    next run. That bounds the memory of a long-lived Python worker and changes no
    result.
    """

    def __init__(self, function: Callable[[list[bytes]], list], limit: int):
        self.function, self.limit, self.known, self.size = function, limit, {}, 0

    def look_up(self, texts: list[bytes], starts: list[np.ndarray]) -> tuple[list, np.ndarray, np.ndarray]:
        """Cut each text at its own starts, of which the first must be 0.

        Returns the results of the distinct pieces, for every piece in order
        the number of its result, and the number of pieces up to each text's end.
        """
        begins = np.cumsum([0, *map(len, texts)])
        bounds = np.concatenate([*(s + b for s, b in zip(starts, begins)), begins[-1:]]).astype(np.int32)
        found = pa.Array.from_buffers(
            pa.binary(), len(bounds) - 1, [None, pa.py_buffer(bounds), pa.py_buffer(b"".join(texts))]
        ).dictionary_encode()
        if self.size > self.limit:
            self.known.clear()
            self.size = 0
        distinct = found.dictionary.to_pylist()
        new = [p for p in distinct if p not in self.known]
        results = self.function(new)
        self.known.update(zip(new, results))
        self.size += sum(map(len, new)) + ENTRY_BYTES * len(new)
        self.size += sum(len(r) for r in results if isinstance(r, bytes))
        return [self.known[p] for p in distinct], found.indices.to_numpy(), np.cumsum([len(s) for s in starts])

    def join(self, texts: list[bytes], starts: list[np.ndarray]) -> list[np.ndarray]:
        """For results that are int32 ids as bytes: the ids of each text."""
        lists, piece, ends = self.look_up(texts, starts)
        sizes = np.fromiter(map(len, lists), np.int64, len(lists)) // 4
        values = np.frombuffer(b"".join(lists), np.int32)
        n_ids = sizes[piece]
        upto = np.concatenate([[0], np.cumsum(n_ids)])
        first = (np.cumsum(sizes) - sizes)[piece] - upto[:-1]
        ids = values[np.repeat(first, n_ids) + np.arange(upto[-1])]
        return np.split(ids, upto[ends])[: len(texts)]


class Memo(dict):
    """Results of a function by argument, emptied once it holds ``limit``."""

    def __init__(self, function: Callable, limit: int):
        super().__init__()
        self.function, self.limit = function, limit

    def __missing__(self, key):
        if len(self) >= self.limit:
            self.clear()
        value = self[key] = self.function(key)
        return value


@functools.lru_cache(4)
def _spellings(size: int, marks: str) -> pa.Array:
    return pa.array([f"{i}{mark}" for mark in marks for i in range(size)], pa.large_string())


def spelled(ids: np.ndarray, size: int, marks: str = ",", mark: np.ndarray | int = 0) -> bytes:
    """Decimal ids below ``size``, each followed by its mark, the last by none.

    ``mark`` says which of ``marks`` that is, for each id or for all.
    """
    if not len(ids):
        return b""
    text = _spellings(size, marks).take(pa.array(ids + size * np.asarray(mark, np.int64)))
    end = int(np.frombuffer(text.buffers()[1], np.int64)[text.offset + len(text)])
    return text.buffers()[2].slice(0, end - 1).to_pybytes()
