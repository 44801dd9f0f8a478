"""Repairs of conversations are the cheapest ones, as a search over all edits finds them."""

import heapq
import random

from retainlens.llm.turns import cheapest_edits, repair_conversations


def searched(roles, faults):
    """The cheapest edits, and the ASCII-least of them, by a search from the first turn on."""
    waiting, seen = [(0, "", 0, "")], set()
    while True:
        cost, edits, at, last = heapq.heappop(waiting)
        if at == len(roles) and last in ("", "a"):
            return cost, edits
        if (at, last) in seen:
            continue
        seen.add((at, last))
        following = "a" if last == "u" else "u"
        heapq.heappush(waiting, (cost + 2, edits + "I", at, following))
        if at == len(roles):
            continue
        heapq.heappush(waiting, (cost + 3, edits + "D", at + 1, last))
        if faults[at] != "2":
            stays = cost + (faults[at] == "1")
            keeps = roles[at] == following
            heapq.heappush(waiting, (stays + 2 * (not keeps), edits + "RK"[keeps], at + 1, following))
            if not last and roles[at] == "s":
                heapq.heappush(waiting, (stays, edits + "K", at + 1, "s"))


def test_edits_equal_a_search():
    draw = random.Random(3)
    for length in [*(draw.randrange(11) for _ in range(5000)), 200]:
        roles, faults = "".join(draw.choices("uuaas ", k=length)), "".join(draw.choices("0000012", k=length))
        assert cheapest_edits(roles, faults) == searched(roles, faults)


def test_faults_are_counted_and_repaired(spark):
    # These chat turns are made up for the test.
    turns = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hello!"), (1, 3, "assistant", "Hi"),
        (2, 0, "user", "One."), (2, 0, "user", "One."), (2, 5, "user", "\u000b "),
        (3, None, None, None), (None, 1, "user", "Alone?"), (4, 7, "assistant", "First. \n"), (4, 8, "tool", "Then."),
    ]
    rows = spark.createDataFrame([(*turn, 0) for turn in turns], "conv_id long, turn int, role string, text string, gaps int")
    known = spark.createDataFrame([(1,), (9,), (9,)], "conv_id long")
    found = {row.conv_id: row for row in repair_conversations(rows, known).collect()}
    counts = {conv_id: tuple(row)[1:8] for conv_id, row in found.items()}
    assert counts == {
        1: (1, 0, 0, 1, 0, 1, "KKK"), 2: (4, 1, 1, 0, 2, 8, "KDDI"), 3: (0, 1, 0, 0, 0, 3, "D"), None: (0, 0, 0, 0, 0, 2, "KI"),
        4: (0, 0, 0, 0, 1, 4, "RR"), 9: (0, 0, 0, 0, 0, 0, ""),
    }
    assert [tuple(turn) for turn in found[2].repaired] == [("user", "One."), ("assistant", "")]
    assert [tuple(turn) for turn in found[4].repaired] == [("user", "First. \n"), ("assistant", "Then.")]
    assert found[9].repaired == found[3].repaired == []
    assert repair_conversations(rows.where("false")).count() == 0
