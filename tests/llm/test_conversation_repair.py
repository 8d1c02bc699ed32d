"""Made-up conversations with faults, and their repairs."""

import hashlib
import random
import re
from itertools import product

import pytest

from ledgerflow.llm import conversation_repair as repair
from ledgerflow.llm.conversation_repair import cheapest_edits, repair_conversations, summarize_repairs

TURNS = "conv_id long, turn long, role string, text string"


def brute_force(turns):
    """(cost, edits) of the best of all lists of edits with up to two inserts before each turn and the end."""
    best = (99, "")
    choices = [["".join(i) + e for i in (("",), ("I",), ("I", "I")) for e in "KRD"] for _ in turns]
    for edits in product(*choices, ["", "I", "II"]):
        # States: the roles so far, as every insert or new role may be either.
        found = [(0, "")]
        source = iter(turns)
        for edit in "".join(edits):
            role, fault = next(source) if edit != "I" else ("", None)
            late = fault == "truncated" and edit != "D"
            if fault in ("blank", "duplicate") and edit != "D":
                found = []
            new = {"K": [role[:1] or "?"], "R": "ua", "D": [""], "I": "ua"}[edit]
            found = [(cost + {"K": 0, "R": 2, "D": 3, "I": 2}[edit] + late, roles + r)
                     for cost, roles in found for r in new]
        best = min([best, *((cost, "".join(edits)) for cost, roles in found
                            if re.fullmatch("(s?(ua)+)?", roles))])
    return best


def random_turns(rng, size):
    return [(rng.choice(("user", "assistant", "system", "tool", " ", "")),
             rng.choice((None, None, None, "truncated", "blank"))) for _ in range(size)]


def edits_of(turns, block):
    parts = list(cheapest_edits(turns, block))
    assert [turn for _, part in parts for turn in part] == turns
    return "".join(edits for edits, _ in parts)


def test_edits_equal_brute_force():
    rng = random.Random(3)
    sound = [[(role, None) for role in roles] for n in range(4) for roles in product("usa ", repeat=n)]
    for turns in sound + [random_turns(rng, 3) for _ in range(60)]:
        assert edits_of(turns, 1000) == brute_force(turns)[1], turns


def test_blocks_do_not_change_the_edits():
    rng = random.Random(9)
    for size in range(60):
        turns = random_turns(rng, size)
        assert len({edits_of(turns, block) for block in (1, 2, 7, 60, 1000)}) == 1
    sound = [("user", None), ("assistant", None)] * 5000
    parts = list(cheapest_edits(sound, 100))
    assert max(len(part) for _, part in parts) <= 101  # turns leave as soon as they are settled


@pytest.mark.parametrize("block", [1000, 2])
def test_summary(table, monkeypatch, block):
    monkeypatch.setattr(repair, "BLOCK_TURNS", block)
    rows = [(1, 0, "system", "Be kind."), (1, 1, "user", "Hello!"), (1, 4, "assistant", "Hi"),
            (1, 4, "assistant", "Hi"), (2, None, None, None), (2, None, "user", " \n"),
            (3, 5, "assistant", "So."), (3, 7, "user", "Why?")]
    ids = table([(i,) for i in (1, 1, 2, 3, 4)], "conv_id long")
    found = {r.conv_id: tuple(r)[1:] for r in summarize_repairs(table(rows, TURNS), ids).collect()}

    def digest(text):
        return hashlib.sha256(text.encode()).hexdigest()

    assert found == {
        1: (2, 0, 1, 1, 1, 4, "KKKD", digest("system:Be kind.\nuser:Hello!\nassistant:Hi")),
        2: (0, 2, 0, 0, 1, 6, "DD", digest("")),
        3: (1, 0, 0, 0, 0, 4, "IKKI", digest("user:\nassistant:So.\nuser:Why?\nassistant:")),
        4: (0, 0, 0, 0, 0, 0, "", digest(""))}


def test_tables(table):
    assert repair_conversations(table([], TURNS)).count() == 0
    rows = [(None, 1, "user", "x " * 200_000 + ".", "a"), (None, 2, "assistant", "Yes.", "b")]
    found = repair_conversations(table(rows, TURNS + ", place string")).collect()
    assert [(r.place, r.edit, r.turn, r.role, len(r.text)) for r in found] == [
        (0, "K", 1, "user", 400_001), (1, "K", 2, "assistant", 4)]
