"""Cheapest repairs of conversations against all possible ones."""

from __future__ import annotations

import random
import re
from hashlib import sha256

import pytest

from starmart.llm import turn_repair

SCHEMA = "conv_id long, turn int, role string, text string, cost string"


def of_all_edits(initials, faults, inserts=2):
    """The least cost and letters among all edits with at most ``inserts`` new turns that give a sound conversation."""
    ways = [(0, "", "", 0)]
    for at in range(len(initials) + 1):
        for _ in range(inserts):
            ways += [(cost + 5, letters + "I", roles + role, new + 1) for cost, letters, roles, new in ways if new < inserts for role in "ua"]
        if at < len(initials):
            stay = faults[at] not in "bd"
            extra = 5 * (faults[at] == "t")
            ways = [way for cost, letters, roles, new in set(ways) for way in [(cost + 2, letters + "D", roles, new)] + stay * [
                (cost + extra, letters + "K", roles + initials[at], new), *((cost + 1 + extra, letters + "R", roles + role, new) for role in "ua")]]
    return min(way[:2] for way in ways if re.fullmatch("(s?(ua)+)?", way[2]))


@pytest.mark.parametrize("seed", range(40))
def test_edits_are_the_cheapest_of_all(seed, monkeypatch):
    rng = random.Random(seed)
    size = rng.randint(0, 4)
    initials, faults = "".join(rng.choices("sua ", [2, 4, 4, 1], k=size)), "".join(rng.choices(".bdt", [6, 1, 1, 1], k=size))
    assert turn_repair.cheapest_edits(initials, faults) == of_all_edits(initials, faults)


@pytest.mark.parametrize("stretch", [1, 7, 128])
def test_long_conversations_are_solved_in_stretches(stretch, monkeypatch):
    rng = random.Random(5)
    initials, faults = "".join(rng.choices("sua", [1, 9, 9], k=700)), "".join(rng.choices(".bdt", [9, 1, 1, 1], k=700))
    monkeypatch.setattr(turn_repair, "STRETCH", 1000)
    whole = turn_repair.cheapest_edits(initials, faults)
    monkeypatch.setattr(turn_repair, "STRETCH", stretch)
    assert turn_repair.cheapest_edits(initials, faults) == whole


def report(spark, rows):
    """The report by conversation, with digests replaced by the repaired lines they stand for."""
    turns = spark.createDataFrame([(*row, "own") for row in rows], SCHEMA)
    return {row.conv_id: tuple(row)[1:] for row in turn_repair.repair_report(turns).collect()}


def digest(*lines):
    return sha256("\n".join(lines).encode()).hexdigest()


def test_faults_and_repairs(spark):
    # Made-up turns with every kind of fault.
    rows = [(1, 0, "system", "Be brief."), (1, 1, "user", "Hi!"), (1, 2, "assistant", "Yes?"),
            (2, 0, "user", "One."), (2, 1, "user", "Two."), (2, 5, "assistant", " "), (2, 6, "assistant", "cut off"),
            (3, 0, "user", "Same."), (3, 0, "user", "Same."), (3, 1, "assistant", "Ok."), (3, 2, "user", "Same."),
            (4, None, None, None), (4, None, "tool", "Result."), (None, 1, "assistant", "Alone.")]
    found = report(spark, rows)
    assert found[1] == (0, 0, 0, 0, 0, 0, "KKK", digest("system:Be brief.", "user:Hi!", "assistant:Yes?"))
    assert found[2] == (3, 1, 0, 1, 2, 5, "KRDD", digest("user:One.", "assistant:Two."))
    assert found[3] == (0, 0, 2, 0, 1, 4, "KDKD", digest("user:Same.", "assistant:Ok."))
    assert found[4] == (0, 1, 0, 0, 1, 4, "DD", digest(""))
    assert found[None] == (0, 0, 0, 0, 0, 2, "D", digest(""))
    assert report(spark, []) == {}


def test_one_long_conversation_is_cut_into_pieces(spark, monkeypatch):
    rows = [(7, i, "assistant" if i % 2 else "user", f"Turn {i}.") for i in range(3500)]
    rows += [(7, 3500, "user", "Again.")] * 2500 + [(7, 3501, "assistant", "End.")]
    turns = spark.createDataFrame([(*row, "own") for row in rows], SCHEMA)
    assert turn_repair.conversation_pieces(turns).count() >= 6
    found = report(spark, rows)[7]
    assert found == (0, 0, 2499, 0, 2499, 4998, "K" * 3501 + "D" * 2499 + "K", digest(*(
        f"{role}:{text}" for _, _, role, text in [*rows[:3501], rows[-1]])))
