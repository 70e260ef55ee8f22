"""Repair conversations at least cost: find broken turns, edit roles, drop or insert turns.

A conversation should have an optional system turn, then user and assistant in
turn. Every edit costs something, and a letter stands for it. The edits are the
cheapest path through a graph: a node is a place between turns and the role that
came last. Each path has one weight, a plain integer. Its high digits carry the cost;
its low digits carry the letters of the edits, first letter first, with zeros after
the last. So the smaller integer is the cheaper repair, or of two equally cheap ones
the repair whose letters sort first, and no other rule is needed.

The two edits that may follow a node always differ in their first letter, so a tie
never reaches further than that. Long conversations are therefore solved in blocks of
turns from the end, each with the costs of what follows it, and integers stay short.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermoflow.llm.held import held
from thermoflow.llm.pieces import Memo
from thermoflow.session import scratch_path, write_stage

WORDLESS = r"\x20\x09-\x0D"
#: The letters of the edits in the order in which ties are settled; zero is the end.
LETTERS = " DIKR"
DELETE, INSERT, KEEP, REROLE = 1, 2, 3, 4
COST = {DELETE: 4, INSERT: 3, KEEP: 0, REROLE: 3}
#: What an unfinished last sentence costs if its turn stays.
UNFINISHED = 3
BITS = 3
BLOCK_TURNS = 256
#: The role that came last: none, system, user or assistant. A repair ends at none or assistant.
STATES = " sua"
#: After each state, the roles that may follow and the state they lead to.
FOLLOWS = {0: {"s": 1, "u": 2}, 1: {"u": 2}, 2: {"a": 3}, 3: {"u": 2}}
NEVER = 1 << 60
REPORT = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"


class Repairs:
    """Cheapest edits by the kinds of a conversation's turns, one character a turn.

    ``x`` must go; ``s``, ``u``, ``a`` and ``o`` (another role) may stay; capitals have an
    unfinished last sentence.
    """

    def __init__(self):
        self.blocks = Memo(lambda key: self._solve(*key), 20_000)

    @staticmethod
    def _solve(kinds: str, after: tuple[int, ...]) -> tuple[tuple[int, str], ...]:
        """Cost and letters from each state to the end of ``kinds``.

        ``after`` is the cost from there on, by the state reached.
        """
        # No cheapest path inserts more than three turns in one place.
        width = BITS * 4 * (len(kinds) + 1)
        top = width - BITS

        def edited(rest: int, letter: int, extra: int = 0) -> int:
            """The weight of a path with one more edit before it."""
            cost, letters = rest >> width, rest & ((1 << width) - 1)
            return (cost + COST[letter] + extra) << width | letter << top | letters >> BITS

        weights = [cost << width for cost in after]
        for place in range(len(kinds), -1, -1):
            if place < len(kinds):
                kind = kinds[place]
                extra = UNFINISHED if kind.isupper() else 0
                ways = []
                for state, follows in FOLLOWS.items():
                    some = [edited(weights[state], DELETE)]
                    if kind != "x":
                        role = kind.lower()
                        if role in follows:
                            some.append(edited(weights[follows[role]], KEEP, extra))
                        some += [edited(weights[to], REROLE, extra) for r, to in follows.items() if r != "s"]
                    ways.append(min(some))
                weights = ways
            elif kinds:
                continue  # turns inserted between two blocks belong to the later one
            for _ in range(3):
                weights = [min(w, *(edited(weights[to], INSERT) for r, to in FOLLOWS[s].items() if r != "s")) for s, w in enumerate(weights)]
        found = []
        for weight in weights:
            letters = ""
            for shift in range(top, -1, -BITS):
                letters += LETTERS[weight >> shift & 7]
            found.append((weight >> width, letters.rstrip()))
        return tuple(found)

    def repair(self, kinds: str) -> tuple[int, str]:
        """The least cost and the letters of the edits."""
        solved = [self._end]
        for start in reversed(range(0, len(kinds), BLOCK_TURNS)):
            solved.append(self.blocks[kinds[start : start + BLOCK_TURNS], tuple(cost for cost, _ in solved[-1])])
        state, at, audit = 0, 0, []
        for block in reversed(solved):
            audit.append(block[state][1])
            for letter in block[state][1]:
                state, at = step(state, letter, kinds[at].lower() if letter != "I" else "", at)
        return solved[-1][0][0], "".join(audit)

    #: After the last turn only insertions are left.
    _end = property(lambda self: self.blocks["", (0, NEVER, NEVER, 0)])


def step(state: int, letter: str, role: str, at: int) -> tuple[int, int]:
    """The state after one edit, and the number of turns used up."""
    if letter == "K":
        state = FOLLOWS[state][role]
    elif letter in "RI":
        state = 3 if state == 2 else 2
    return state, at + (letter != "I")


def _turns(turns: DataFrame) -> DataFrame:
    """The columns used, with nulls in role and text as one space."""
    text, role = F.coalesce("text", F.lit(" ")), F.coalesce("role", F.lit(" "))
    return turns.where("conv_id is not null").select("conv_id", "turn", role.alias("role"), text.alias("text"))


def _in_order(turns: DataFrame, *first: str | Column) -> DataFrame:
    """Each conversation whole and in order within one partition; large ones are read as a stream."""
    return turns.repartition("conv_id").sortWithinPartitions("conv_id", *first, F.asc_nulls_first("turn"), "role", "text")


def judge(turns: DataFrame) -> DataFrame:
    """What is wrong with each conversation of ``turns`` (conv_id, turn, role, text), and how to repair it.

    Turns count in order of ``turn``, nulls first, equal ones by role and text. Nulls in
    role and text are one space; rows without conv_id are left out. The first fault of a
    turn counts: blank; duplicate (role and text came earlier in the conversation);
    truncated (it doesn't end in ``.``, ``!`` or ``?``).

    Returns one row per conv_id: gaps in the numbering of turns; blank, duplicate and
    truncated turns; illegal, the neighbours that aren't system and user or user and
    assistant in either order; the cost of the cheapest repair; and audit, its edits by
    their first letters: Keep, Rerole, Delete, Insert. Blank and duplicate turns must go.
    A task keeps a few bytes for each turn of the conversation at hand, not its texts.
    """
    fault = F.when(~F.col("text").rlike(f"[^{WORDLESS}]"), "b").when(~F.col("text").rlike(rf"[.!?][{WORDLESS}]*\z"), "t").otherwise("")

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        repairs, now, rows = held(Repairs), None, []

        def close() -> None:
            kinds = bytes(now["kinds"]).decode()
            cost, audit = repairs.repair(kinds)
            n = now["numbers"]
            gaps = n[1] - n[0] + 1 - n[2] if n else 0
            rows.append((now["conv_id"], gaps, *now["counts"], cost, audit))

        for batch in batches:
            for conv_id, turn, role, text, fault in zip(*(c.to_pylist() for c in batch.columns)):
                if now is None or now["conv_id"] != conv_id:
                    if now:
                        close()
                    now = {"conv_id": conv_id, "kinds": bytearray(), "numbers": None, "counts": [0, 0, 0, 0], "seen": set(), "last": None}
                if turn is not None:
                    first, last, different = now["numbers"] or (turn, None, 0)
                    now["numbers"] = first, turn, different + (turn != last)
                key = blake2b(f"{role}\0{text}".encode(), digest_size=16).digest()
                kind = role[:1] if role[:1] in ("s", "u", "a") else "o"
                if now["last"] is not None and now["last"] + role[:1] not in ("su", "ua", "au"):
                    now["counts"][3] += 1
                if fault == "b":
                    now["counts"][0] += 1
                elif key in now["seen"]:
                    now["counts"][1] += 1
                elif fault == "t":
                    now["counts"][2] += 1
                    kind = kind.upper()
                now["kinds"] += b"x" if fault == "b" or key in now["seen"] else kind.encode()
                now["seen"].add(key)
                now["last"] = role[:1]
            yield pa.RecordBatch.from_pylist([dict(zip(names, r)) for r in rows], schema)
            rows.clear()
        if now:
            close()
            yield pa.RecordBatch.from_pylist([dict(zip(names, r)) for r in rows], schema)

    id_type = turns.schema["conv_id"].dataType.simpleString()
    names = ["conv_id", *(c.split()[0] for c in REPORT.split(", "))]
    schema = pa.schema([turns.select("conv_id").limit(0).toArrow().schema.field("conv_id").with_nullable(True), *((n, pa.int64()) for n in names[1:-1]), ("audit", pa.string())])
    return _in_order(_turns(turns)).withColumn("fault", fault).mapInArrow(judged, f"conv_id {id_type}, {REPORT}")


def apply_audits(turns: DataFrame, audits: DataFrame) -> DataFrame:
    """The repaired conversations, given ``turns`` and the conv_id and audit that ``judge`` found.

    Returns conv_id, place (from 0), role and text. Inserted turns are empty. The turns of a
    conversation follow each other within one partition. Each conversation's audit
    travels ahead of its turns, so that a task needs no more than one audit in memory.
    """
    texts = _turns(turns).withColumn("is_turn", F.lit(1))
    ahead = audits.select("conv_id", F.lit(None).cast(turns.schema["turn"].dataType).alias("turn"), F.lit("").alias("role"), F.col("audit").alias("text"), F.lit(0).alias("is_turn"))

    def repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        audit, at, state, place, conv_id, out = "", 0, 0, 0, None, []

        def insert() -> None:
            nonlocal at, state, place
            while audit[at : at + 1] == "I":
                state, _ = step(state, "I", "", 0)
                out.append((conv_id, place, "assistant" if state == 3 else "user", ""))
                at, place = at + 1, place + 1

        for batch in batches:
            for conv_id, _, role, text, is_turn in zip(*(c.to_pylist() for c in batch.columns)):
                if not is_turn:
                    audit, at, state, place = text, 0, 0, 0
                else:
                    letter = audit[at]
                    state, _ = step(state, letter, role[:1], 0)
                    if letter != "D":
                        role = role if letter == "K" else "assistant" if state == 3 else "user"
                        out.append((conv_id, place, role, text))
                        place += 1
                    at += 1
                insert()
            yield pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(zip(*out), types)] if out else [pa.array([], t) for t in types], names)
            out.clear()

    names = ["conv_id", "place", "role", "text"]
    types = [turns.select("conv_id").limit(0).toArrow().schema.field("conv_id").type, pa.int64(), pa.string(), pa.string()]
    schema = f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, place long, role string, text string"
    return _in_order(texts.unionByName(ahead), "is_turn").select("conv_id", "turn", "role", "text", "is_turn").mapInArrow(repaired, schema)


def repair(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Judge all conversations and repair them: what ``judge`` and ``apply_audits`` return."""
    report = write_stage(judge(turns), scratch_path(turns.sparkSession, "judged-conversations"))
    return report, apply_audits(turns, report)
