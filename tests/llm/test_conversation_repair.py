"""Conversation repair against brute force over all edits, on small conversations made up for the test."""

import hashlib
import re
from itertools import product

import pytest

from flightcast.llm.conversation_repair import (cheapest_edits, collapsed_turns, find_repairs, repaired_turns,
                                                text_digests)

SOUND = re.compile("(s?(ua)+)?")


def cheapest_by_trying_all(turns: str, most: int) -> tuple[int, str]:
    """All edit sequences with up to ``most`` insertions between two turns, the cheapest and alphabetically first one."""
    choices = []
    for i, turn in enumerate([*turns, ""]):
        inserts = [[("I", 2, r) for r in roles] for n in range(most + 1) for roles in product("ua", repeat=n)]
        extra = turn.isupper()
        edits = [[]] if not turn else [[("D", 3, "")]]
        if turn and turn != "x":
            edits += [[("K", extra, turn.lower())], [("R", 2 + extra, "u")], [("R", 2 + extra, "a")]]
        choices.append([before + edit for before in inserts for edit in edits])
    found = []
    for parts in product(*choices):
        path = [edit for part in parts for edit in part]
        if SOUND.fullmatch("".join(role for _, _, role in path)):
            found.append((sum(cost for _, cost, _ in path), "".join(letter for letter, _, _ in path)))
    return min(found)


@pytest.mark.parametrize("length", range(4))
def test_cheapest_edits_match_brute_force(length):
    for turns in map("".join, product("suaoxUA", repeat=length)):
        assert cheapest_edits(turns) == cheapest_by_trying_all(turns, 2 if length < 3 else 1), turns


def test_long_conversations_keep_their_sound_turns():
    assert cheapest_edits("s" + "ua" * 3000) == (0, "K" * 6001)
    assert cheapest_edits("ua" + "x" * 100_000 + "ua") == (300_000, "KK" + "D" * 100_000 + "KK")


def test_faults_edits_and_text_of_whole_conversations(spark):
    rows = [  # made-up chat turns
        (1, 0, "user", "Hello."), (1, 1, "assistant", "Hi!"), (1, 3, "user", "Hello."), (1, 4, "assistant", "and then"),
        (2, None, None, None), (2, None, None, None),
        (3, 5, "user", "One?"), (3, 5, "user", "One?"), (3, 6, "assistant", "Two.\n "),
        (None, 1, "system", "Rules."), (None, 2, "tool", "x."),
    ]
    turns = collapsed_turns(spark.createDataFrame(rows, "talk int, n int, who string, said string"), "talk", "n", "who", "said")
    repairs = find_repairs(turns)
    found = {r[0]: tuple(r[1:]) for r in repairs.collect()}
    assert found == {1: (1, 0, 1, 1, 0, 6, "KKDD"), 2: (0, 2, 0, 0, 1, 6, "DD"), 3: (0, 0, 1, 0, 1, 3, "KDK"),
                     None: (0, 0, 0, 0, 1, 4, "KIR")}
    repaired = repaired_turns(turns, repairs)
    assert {(r[0], r[1]): (r[2], r[3]) for r in repaired.collect()} == {
        (1, 0): ("user", "Hello."), (1, 1): ("assistant", "Hi!"),
        (3, 0): ("user", "One?"), (3, 1): ("assistant", "Two.\n "),
        (None, 0): ("system", "Rules."), (None, 1): ("user", ""), (None, 2): ("assistant", "x.")}
    digests = {r[0]: r[1] for r in text_digests(repaired).collect()}
    assert digests[3] == hashlib.sha256("user:One?\nassistant:Two.\n ".encode()).hexdigest() and set(digests) == {1, 3, None}


def test_empty_table(spark):
    turns = collapsed_turns(spark.createDataFrame([], "c int, t int, r string, x string"), "c", "t", "r", "x")
    assert repaired_turns(turns, find_repairs(turns)).count() == 0
