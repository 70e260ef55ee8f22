"""Token counts by a transducer compiled from a merge vocabulary.

Merging by score has a local test: tokens in a row are the right ones exactly
if every two neighbours stay apart when merged alone. So the last token of each
prefix of a text follows from the last tokens of shorter prefixes, and only
those matter from which a longer token could still start. That is a finite
state; each transition carries how many tokens one more character adds, which
may be none or negative when it joins earlier ones.

States are compiled when first met. No token goes on across the start of a run
of spaces or a line break, so a chunk from there on ends in a state, and adds a count, that
don't depend on what came before: the maps of chunks compose by adding counts.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column
from pyspark.sql import functions as F

from thermoflow.llm.held import held
from thermoflow.llm.pieces import Pieces, runs

CACHED_BYTES = 140 << 20
CACHED_STATES = 100_000
GAP = "▁"


class CountTransducer:
    """``order`` says when a token is made: the lowest first, then the leftmost."""

    def __init__(self, order: dict[str, float]):
        self.order = order
        self.prefixes = {t[:i] for t in order for i in range(1, len(t))}
        self.edges: dict[str, tuple[list, list]] = {}
        self.apart: dict[tuple[str, str], bool] = {}
        self.reset()

    def reset(self) -> None:
        self.apart.clear()
        #: (state, character) -> (state, tokens added)
        self.steps: dict[tuple[int, str], tuple[int, int]] = {}
        # A state holds, for each place where a longer token may have begun: the text
        # since, the last token before it, and how many tokens fewer there were.
        self.states = [(("", "", 0),)]
        self.numbers = {self.states[0]: 0}

    def edge_parts(self, token: str) -> tuple[list, list]:
        """The parts at a token's left and right edge while it is being made.

        Each comes with the order of the join that ends it. A text that joining
        doesn't turn into one token has none.
        """
        if token not in self.edges:
            parts, left, right = list(token), [], []
            while len(parts) > 1:
                orders = [self.order.get(a + b, np.inf) for a, b in zip(parts, parts[1:])]
                i = orders.index(min(orders))
                if orders[i] == np.inf:
                    break
                if i == 0:
                    left.append((parts[0], orders[i]))
                if i == len(parts) - 2:
                    right.append((parts[-1], orders[i]))
                parts[i : i + 2] = [parts[i] + parts[i + 1]]
            whole = len(parts) == 1
            self.edges[token] = ([*left, (token, np.inf)], [*right, (token, np.inf)]) if whole else ([], [])
        return self.edges[token]

    def stay_apart(self, left: str, right: str) -> bool:
        """Whether two tokens in a row are what joining makes of their text.

        They aren't if parts that meet between them would be joined before
        either part goes into its own token.
        """
        begins = self.edge_parts(right)[0]
        if not left or not begins:
            return bool(begins)
        order = self.order
        for a, a_ends in self.edge_parts(left)[1]:
            for b, b_ends in begins:
                joined = order.get(a + b)
                if joined is not None and joined < a_ends and joined <= b_ends:
                    return False
        return True

    def compile(self, state: int, char: str) -> tuple[int, int]:
        """Work out one transition and keep it."""
        begun = [(text + char, last, fewer) for text, last, fewer in self.states[state]]
        order, apart = self.order, self.apart
        for text, last, fewer in begun:
            # A character that is no token is spelled in bytes and joins nothing.
            if text in order or len(text) == 1:
                fits = apart.get((last, text))
                if fits is None:
                    fits = apart[last, text] = self.stay_apart(last, text)
                if fits:
                    break
        added = (1 if text in order else len(text.encode())) - fewer
        prefixes = self.prefixes
        after = (*[(t, before, less + added) for t, before, less in begun if t in prefixes], ("", text, 0))
        number = self.numbers.setdefault(after, len(self.states))
        if number == len(self.states):
            self.states.append(after)
        step = self.steps[state, char] = number, added
        return step

    def count(self, chunk: str) -> int:
        """Tokens of a chunk that no token enters from the left."""
        if len(self.states) > CACHED_STATES:
            self.reset()
        state, total, steps = 0, 0, self.steps
        for char in chunk:
            step = steps.get((state, char)) or self.compile(state, char)
            state = step[0]
            total += step[1]
        return total


class TokenCounter:
    """Counts as the library gives them for a sentencepiece merge model."""

    def __init__(self, model: bytes):
        own = sentencepiece.SentencePieceProcessor(model_proto=model)
        plain = (i for i in range(own.vocab_size()) if not (own.is_control(i) or own.is_unknown(i) or own.is_byte(i)))
        transducer = CountTransducer({own.id_to_piece(i): -own.get_score(i) for i in plain})
        #: Whether a line break is always a token of its own, and so a place to cut.
        self.lines = not any("\n" in t and len(t) > 1 for t in transducer.order)
        self.chunks = Pieces(lambda new: [transducer.count(c.decode().replace(" ", GAP)) for c in new], CACHED_BYTES)

    def count(self, texts: list[str]) -> list[int]:
        out = []
        for some in runs(texts):
            # The model puts a space before each text and marks spaces with GAP.
            data = [b" " + t.replace(GAP, " ").encode() if t else b"" for t in some]
            starts = []
            for raw in data:
                space = np.frombuffer(raw, np.uint8) == 32
                space[1:] &= ~space[:-1]
                if self.lines:
                    space |= np.frombuffer(raw, np.uint8) == 10
                starts.append(np.flatnonzero(space))
            counts, chunk, ends = self.chunks.look_up(data, starts)
            upto = np.concatenate([[0], np.cumsum(np.array(counts, np.int64)[chunk])])[ends]
            out += np.diff(upto, prepend=0).tolist()
        return out


def token_count(text: Column, model: bytes) -> Column:
    """How many tokens each text has, without special tokens.

    ``model`` holds a sentencepiece file of kind BPE with byte fallback, no
    text normalisation and a space put before each text. A null or empty text
    has 0 tokens.
    """

    @F.arrow_udf("long")
    def count_tokens(texts: pa.Array) -> pa.Array:
        return pa.array(held(TokenCounter, model).count([t.as_py() or "" for t in texts]), pa.int64())

    return count_tokens(text)
