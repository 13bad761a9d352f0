"""Conversation repair against a search through all edits. All chat turns here are made up for the test."""

from __future__ import annotations

import hashlib
import itertools
import re

import pytest

from fxroll.llm.conversation_repair import cheapest_edits, repair_plans, repaired_digests, repaired_turns

WELL_FORMED = re.compile("(s?(ua)+)?")
INSERTS = ["", "u", "a", "ua", "au"]
WHITE = " \t\n\x0b\x0c\r"


def faults(turns):
    seen, found = set(), []
    for role, text in turns:
        solid = text.strip(WHITE)
        found.append(
            "blank" if not solid else "duplicate" if (role, text) in seen else "truncated" if solid[-1] not in ".!?" else "")
        seen.add((role, text))
    return found


def search(letters, flaws):
    """Cheapest, then ASCII-least edits and the turns they leave, by trying every combination."""
    choices = []
    for letter, flaw in zip(letters, flaws):
        own = [("D", 3, "")]
        if flaw not in ("blank", "duplicate"):
            own += [(e, cost + (flaw == "truncated"), role) for e, cost, role in (("K", 0, letter), ("R", 2, "u"), ("R", 2, "a"))]
        choices.append(own)
    best = None
    for picked in itertools.product(*choices):
        for added in itertools.product(INSERTS, repeat=len(letters) + 1):
            roles = "".join(a + p[2] for a, p in itertools.zip_longest(added, picked, fillvalue=("", 0, "")))
            if WELL_FORMED.fullmatch(roles):
                cost = sum(p[1] for p in picked) + 2 * sum(map(len, added))
                edits = "".join("I" * len(a) + p[0] for a, p in itertools.zip_longest(added, picked, fillvalue=("", 0, "")))
                best = min(best or (cost, edits), (cost, edits))
    return best


def test_cheapest_edits_equal_a_search_through_all():
    code = {"": 0, "truncated": 1, "blank": 2}
    for size in range(4):
        for letters in itertools.product("sua?", repeat=size):
            for flaws in itertools.product(code, repeat=size) if size < 3 else [("", "", ""), ("", "truncated", "blank")]:
                symbols = [("", 2) if f == "blank" else (x, code[f]) for x, f in zip(letters, flaws)]
                assert cheapest_edits(symbols) == search(letters, flaws), (letters, flaws)


def test_long_runs_give_the_same_edits_as_single_steps():
    # User turns without an answer: every other one becomes the answer, and the odd one out gets an empty answer.
    assert cheapest_edits([("u", 0)] * 5) == (6, "KIKRKR")
    assert cheapest_edits([("u", 0)] * 100_001) == (100_002, "KI" + "KR" * 50_000)
    assert cheapest_edits([("", 2)] * 70_000) == (210_000, "D" * 70_000)


CONVERSATIONS = {
    "sound": [(0, "system", "Be brief."), (1, "user", "Why?"), (2, "assistant", "So!")],
    "gap": [(0, "user", "Why?"), (5, "user", "How?"), (5, "assistant", "So.")],
    "repeats": [(1, "user", "Why?"), (1, "user", "Why?"), (2, "assistant", "So"), (3, "assistant", "So")],
    "nulls": [(None, None, None), (None, "user", "Why?"), (3, "assistant", None), (4, "assistant", "So.\n")],
    "lonely": [(7, "system", "Be brief.")],
    "blank": [(0, "user", ""), (1, "assistant", "\t\n")],
    "unknown": [(0, "tool", "x" * 300_000), (1, "", "é."), (2, "uncle", "Hm.")],
}


@pytest.fixture(scope="module")
def conversations(spark):
    # The extra column has the name of an intermediate one.
    rows = [(c, *turn, "x") for c, turns in CONVERSATIONS.items() for turn in turns]
    return spark.createDataFrame(rows[::-1], "conv_id string, turn int, role string, text string, audit string")


def test_repair_matches_the_search(conversations):
    plans = repair_plans(conversations)
    digests = {r.conv_id: r.repaired_sha256 for r in repaired_digests(conversations, plans).collect()}
    left = repaired_turns(conversations, plans).orderBy("conv_id", "position").collect()
    assert {r.conv_id for r in plans.collect()} == set(CONVERSATIONS) == set(digests)
    for plan in plans.collect():
        turns = CONVERSATIONS[plan.conv_id]
        numbers = [t for t, _, _ in turns if t is not None]
        filled = [(t is not None, t, *(" " if x is None else x for x in turn)) for t, *turn in turns]
        filled = [row[2:] for row in sorted(filled)]
        flaws = faults(filled)
        letters = [role[:1] or "?" for role, _ in filled]
        assert (plan.cost, plan.audit) == search(letters, flaws)
        assert (plan.blank, plan.duplicate, plan.truncated) == tuple(map(flaws.count, ("blank", "duplicate", "truncated")))
        assert plan.gaps == (max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0)
        assert plan.illegal == sum(a + b not in ("su", "ua", "au") for a, b in zip(letters, letters[1:]))
        own = [r for r in left if r.conv_id == plan.conv_id]
        assert WELL_FORMED.fullmatch("".join(r.role[0] for r in own))
        assert [r.edit for r in own] == [e for e in plan.audit if e != "D"]
        kept = [f for f, e in zip(filled, plan.audit.replace("I", "")) if e != "D"]
        assert [r.text for r in own if r.edit != "I"] == [text for _, text in kept]
        lines = "\n".join(f"{r.role}:{r.text}" for r in own)
        assert digests[plan.conv_id] == hashlib.sha256(lines.encode()).hexdigest()


def test_no_conversations(conversations):
    none = conversations.limit(0)
    plans = repair_plans(none)
    assert plans.count() == repaired_turns(none, plans).count() == repaired_digests(none, plans).count() == 0
