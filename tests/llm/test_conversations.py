"""Conversation repair against every possible sequence of edits."""

from __future__ import annotations

import itertools
import random
import re

from pyspark.sql import functions as F

from thermoflow.llm import conversations
from thermoflow.llm.conversations import Repairs


def by_trying_all(kinds: str) -> tuple[int, str]:
    """The cheapest edits of a few turns, by search through all role sequences."""
    best = (10**9, "")
    options = []
    for kind in kinds:
        extra = 3 if kind.isupper() else 0
        own = [(4, "D", "")]
        if kind != "x":
            own += [(extra, "K", kind.lower()), *((3 + extra, "R", r) for r in "ua")]
        options.append(own)
    inserts = [(0, "", ""), *((3 * n, "I" * n, "".join(r)) for n in (1, 2) for r in itertools.product("ua", repeat=n))]
    ways = [inserts]
    for own in options:
        ways += [own, inserts]
    for path in itertools.product(*ways):
        if re.fullmatch("(s?(ua)+)?", "".join(p[2] for p in path)):
            best = min(best, (sum(p[0] for p in path), "".join(p[1] for p in path)))
    return best


def test_cheapest_repair_equals_search():
    repairs, rng = Repairs(), random.Random(5)
    for n in range(4):
        some = list(itertools.product("suaoSUAOx", repeat=n))
        for kinds in map("".join, rng.sample(some, min(len(some), 60))):
            assert repairs.repair(kinds) == by_trying_all(kinds), kinds


def test_blocks_give_the_same_repair(monkeypatch):
    rng = random.Random(6)
    for _ in range(40):
        kinds = "".join(rng.choices("suaoSUAOx", k=rng.randrange(60)))
        monkeypatch.setattr(conversations, "BLOCK_TURNS", 256)
        whole = Repairs().repair(kinds)
        for size in (1, 2, 7):
            monkeypatch.setattr(conversations, "BLOCK_TURNS", size)
            assert Repairs().repair(kinds) == whole


# Made-up turns with each fault; no real conversation.
TURNS = [
    (1, 0, "user", "Hi."), (1, 1, "assistant", "Yes?"),
    (2, 0, "user", "One."), (2, 0, "user", "One."), (2, 3, "user", "Two"), (2, 4, "assistant", " \n"),
    (3, None, None, None),
    (4, 5, "system", "Be brief."), (4, 6, "assistant", "Hello!"), (4, 9, "tool", "x = 1."),
]


def test_report_and_repaired_turns(spark):
    turns = spark.createDataFrame(TURNS[::-1], "conv_id long, turn long, role string, text string").withColumn("audit", F.lit("clash"))
    report, repaired = conversations.repair(turns)
    assert sorted(map(tuple, report.collect())) == [
        (1, 0, 0, 0, 0, 0, 0, "KK"),
        (2, 2, 1, 1, 1, 2, 14, "KDRD"),
        (3, 0, 1, 0, 0, 0, 4, "D"),
        (4, 2, 0, 0, 0, 2, 6, "KRR"),
    ]
    assert sorted(map(tuple, repaired.collect())) == [
        (1, 0, "user", "Hi."), (1, 1, "assistant", "Yes?"),
        (2, 0, "user", "One."), (2, 1, "assistant", "Two"),
        (4, 0, "system", "Be brief."), (4, 1, "user", "Hello!"), (4, 2, "assistant", "x = 1."),
    ]
    report, repaired = conversations.repair(turns.limit(0))
    assert report.count() == repaired.count() == 0


def test_one_long_conversation(spark):
    turns = spark.range(30_000).selectExpr("7L as conv_id", "id as turn", "if(id % 2 = 0, 'user', 'assistant') as role", "concat('turn ', id, '.') as text")
    report, repaired = conversations.repair(turns.where("turn != 20001"))
    found = report.first()
    assert (found.gaps, found.illegal, found.cost) == (1, 1, 3) and found.audit == "K" * 20001 + "I" + "K" * 9998
    assert repaired.count() == 30_000 and repaired.where("text = ''").first().place == 20001
