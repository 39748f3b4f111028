"""Conversation repair against trying out every possible edit."""

import itertools
import re

import pytest

from offerlake.llm.conversation_repair import cheapest_edits, repair_conversations

SCHEMA = "conv_id long, turn long, role string, text string, cost long"


def _all_repairs(initials, faults, inserts=4):
    """(cost, audit, roles) of every way to edit the turns, by brute force."""
    def options(at, left):
        if left:
            for role in "ua":
                for rest in options(at, left - 1):
                    yield [(5, "I", role), *rest]
        if at == len(initials):
            yield []
            return
        fault = faults[at]
        turn = [(2, "D", "")]
        if fault not in ("blank", "duplicate"):
            extra = 5 if fault == "truncated" else 0
            turn += [(extra, "K", initials[at]), (1 + extra, "R", "u"), (1 + extra, "R", "a")]
        for edit in turn:
            for rest in options(at + 1, left):
                yield [edit, *rest]

    for edits in options(0, inserts):
        if re.fullmatch("(s?(ua)+)?", "".join(role for _, _, role in edits)):
            yield sum(cost for cost, _, _ in edits), "".join(name for _, name, _ in edits)


def test_cheapest_edits_equal_brute_force():
    faults = ["", "blank", "truncated"]
    for size in range(4):
        for initials in itertools.product("suax", repeat=size):
            for found in itertools.product(faults, repeat=size) if size < 3 else [("",) * size, ("", "truncated", "")]:
                assert cheapest_edits(list(initials), list(found)) == min(
                    _all_repairs(initials, found, 2)), (initials, found)


def test_long_conversation_is_kept_in_full():
    cost, audit = cheapest_edits(["u", "a"] * 20_000, [""] * 40_000)
    assert (cost, len(audit), set(audit)) == (0, 40_000, {"K"})


@pytest.fixture(scope="module")
def repaired(spark):
    # Made-up turns, damaged on purpose.
    rows = [
        (1, 0, "user", "Hello there.", 7), (1, 1, "assistant", "Hello.", 7),
        (2, 0, "system", "Be kind.", 7), (2, 1, "user", "Why?", 7), (2, 1, "user", "Why?", 7),
        (2, 4, "user", "Because.", 7),
        (3, None, None, None, None),
        (4, 1, "user", "It stops in the middle of", 7), (4, 0, "assistant", " \t\n", 7),
        (5, 0, "tool", "42.", 7), (5, 1, "assistant", "It is 42.\n", 7),
    ]
    return {r.conv_id: r for r in repair_conversations(spark.createDataFrame(rows, SCHEMA)).collect()}


def _row(found):
    return (found.gaps, found.blank, found.duplicate, found.truncated, found.illegal, found.cost, found.audit,
            [tuple(t) for t in found.repaired])


def test_faults_and_repairs_by_hand(repaired):
    assert _row(repaired[1]) == (0, 0, 0, 0, 0, 0, "KK", [("user", "Hello there."), ("assistant", "Hello.")])
    # Turns 2 and 3 are missing; the repeat goes and the answer gets its role back.
    assert _row(repaired[2]) == (2, 0, 1, 0, 2, 3, "KKDR", [
        ("system", "Be kind."), ("user", "Why?"), ("assistant", "Because.")])
    assert _row(repaired[3]) == (0, 1, 0, 0, 0, 2, "D", [])
    assert _row(repaired[4]) == (0, 1, 0, 1, 0, 4, "DD", [])
    assert _row(repaired[5]) == (0, 0, 0, 0, 1, 1, "RK", [("user", "42."), ("assistant", "It is 42.\n")])


def test_empty_table(spark):
    assert repair_conversations(spark.createDataFrame([], SCHEMA)).count() == 0
