"""Repairing the structure of chat conversations.

A sound conversation may start with a system turn and then alternates between user and
assistant, ending with the assistant. The turns of a conversation are aligned with such role
sequences of every feasible length by their edit distance. Sequences of one kind end alike,
so one table of costs, read from the last turn back, serves all lengths. The cheapest
alignment known so far limits how far the number of turns and roles may drift apart, and so
the band of the table that has to be filled. The edits are then read back from the table.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DELETE, INSERT, RENAME, TRUNCATED = 3, 2, 2, 1
#: How turns can be faulty; a blank or repeated one must go.
SOUND, CUT_OFF, MUST_GO = "012"
#: Conversations returned together.
RETURNED_TOGETHER = 500

_WHITE = " \t\n\x0b\x0c\r"
_NEVER = 1 << 60
_COUNTS = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
_TURN = pa.struct([("role", pa.string()), ("text", pa.string())])


def _costs(roles: str, faults: str, width: int) -> list[list[int]]:
    """What it costs to make the turns from each one on end with each number of roles.

    Row i holds n - i + k - width - 1 roles in column k; columns beyond `width` count as unreachable.
    """
    n = len(roles)
    rows = [[_NEVER] * (2 * width + 3) for _ in range(n + 1)]
    rows[n][width + 1 : -1] = range(0, INSERT * (width + 1), INSERT)
    for i in range(n - 1, -1, -1):
        row, below, keeps = rows[i], rows[i + 1], roles[i]
        stays = _NEVER if faults[i] == MUST_GO else TRUNCATED * (faults[i] == CUT_OFF)
        for k in range(max(1, width + 1 - n + i), 2 * width + 2):
            left = n - i + k - width - 1
            best = below[k + 1] + DELETE
            if left:
                best = min(best, row[k - 1] + INSERT, below[k] + stays + (keeps != "au"[left % 2 == 0]) * RENAME)
            row[k] = best
    return rows


def _edits(roles: str, faults: str, rows: list[list[int]], i: int, left: int) -> str:
    """The cheapest edits from turn i on that leave so many roles, the ASCII-least if several cost the same."""
    n, width, found = len(roles), len(rows[0]) // 2 - 1, []
    while i < n or left:
        k = left - n + i + width + 1
        if i < n and rows[i][k] == rows[i + 1][k + 1] + DELETE:
            found.append("D")
            i += 1
        elif left and rows[i][k] == rows[i][k - 1] + INSERT:
            found.append("I")
            left -= 1
        else:
            found.append("K" if roles[i] == "au"[left % 2 == 0] else "R")
            i, left = i + 1, left - 1
    return "".join(found)


@lru_cache(100_000)
def cheapest_edits(roles: str, faults: str) -> tuple[int, str]:
    """The cost and the initials of the edits that repair a conversation.

    `roles` has the initial of each turn's role and `faults` one of SOUND, CUT_OFF and MUST_GO.
    Turns are kept (K), renamed (R), deleted (D) or inserted (I).
    """
    n, width = len(roles), 2
    while True:
        rows = _costs(roles, faults, width)
        starts = [(rows[0][left - n + width + 1], 0, left) for left in range(max(0, n - width), n + width + 1) if left % 2 == 0]
        for i in range(n):
            if roles[i] == "s" and faults[i] != MUST_GO:
                before = DELETE * i + TRUNCATED * (faults[i] == CUT_OFF)
                lengths = range(max(2, n - i - 1 - width), n - i + width)
                starts += [(before + rows[i + 1][left - n + i + width + 2], i + 1, left) for left in lengths if left % 2 == 0]
        cost = min(starts)[0]
        if cost < INSERT * (width + 1):
            break
        width = cost // INSERT
    heads = {i: "D" * (i - 1) + "K" if i else "" for _, i, _ in starts}
    return cost, min(heads[i] + _edits(roles, faults, rows, i, left) for price, i, left in starts if price == cost)


def _apply(edits: str, turns: list[tuple[str, str]]) -> list[dict]:
    """The repaired turns."""
    found, left, following = [], iter(turns), {"user": "assistant", "assistant": "user"}
    role = "user"
    for edit in edits:
        kept, text = (role, "") if edit == "I" else next(left)
        if edit == "D":
            continue
        kept = role if edit == "R" else kept
        found.append({"role": kept, "text": text})
        role = role if kept[0] == "s" else following[role]
    return found


def _repaired(turns: list[tuple]) -> tuple:
    numbers = [turn for turn, _, _ in turns if turn is not None]
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    said, faults, counts = set(), [], {"blank": 0, "duplicate": 0, "truncated": 0}
    turns = [(role, text) for _, role, text in turns]
    for turn in turns:
        end = turn[1].rstrip(_WHITE)[-1:]
        fault = "blank" if not end else "duplicate" if turn in said else "truncated" if end not in ".!?" else None
        said.add(turn)
        faults.append({None: SOUND, "truncated": CUT_OFF}.get(fault, MUST_GO))
        if fault:
            counts[fault] += 1
    roles = "".join(role[:1] or " " for role, _ in turns)
    illegal = sum(pair not in ("su", "ua", "au") for pair in map(str.__add__, roles, roles[1:]))
    cost, edits = cheapest_edits(roles, "".join(faults))
    return gaps, *counts.values(), illegal, cost, edits, _apply(edits, turns)


def repair_conversations(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Report the faults of every conversation and repair it by the cheapest edits.

    `turns` has `conv_id` and `turn` (long), `role` and `text`. Returns for each conversation:
    `gaps` (turn numbers that are missing), `blank`, `duplicate` (same role and text as an
    earlier turn) and `truncated` (no `.`, `!` or `?` at the end), each turn counted for its
    first fault; `illegal` (neighbours whose roles may not follow each other), `cost`, `edits`
    (K, R, D or I for each turn kept, renamed, deleted or inserted) and `repaired`, an array
    of `role` and `text`. Blank and repeated turns always go; inserted ones are empty.

    Turns are ordered by `turn`, nulls first, then by role and text. A null role or text counts
    as a space; rows with a null `conv_id` make one conversation; other columns are ignored.
    Conversations of the table `conversations` (`conv_id`) that have no turns are returned
    with zeros and nothing to repair. A conversation is held in memory as a whole.
    """
    columns = [F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn")]
    rows = turns.select(*columns, *(F.coalesce(name, F.lit(" ")).alias(name) for name in ("role", "text")))
    if conversations is not None:
        no_turn = [F.lit(None).cast(kind).alias(name) for name, kind in (("turn", "long"), ("role", "string"), ("text", "string"))]
        rows = rows.unionByName(conversations.select(columns[0]).distinct().select("conv_id", *no_turn))

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns), strict=True))
        done: list[tuple] = []
        for conv_id, own in groupby(rows, itemgetter(0)):
            done.append((conv_id, *_repaired([row[1:] for row in own if row[2] is not None])))
            if len(done) == RETURNED_TOGETHER:
                yield _table(done)
                done = []
        if done:
            yield _table(done)

    together = rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    counts = ", ".join(f"{name} long" for name in _COUNTS)
    return together.mapInArrow(repair, f"conv_id long, {counts}, edits string, repaired array<struct<role:string,text:string>>")


def _table(done: list[tuple]) -> pa.RecordBatch:
    types = [pa.int64()] * 7 + [pa.string(), pa.list_(_TURN)]
    columns = [pa.array(column, kind) for column, kind in zip(zip(*done, strict=True), types, strict=True)]
    return pa.RecordBatch.from_arrays(columns, ["conv_id", *_COUNTS, "edits", "repaired"])
