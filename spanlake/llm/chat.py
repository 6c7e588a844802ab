"""Chat transcripts with legal turns at the lowest cost: merge, relabel or insert, then render.

An automaton says which role may follow which.  Each message either continues the turn before it, opens a turn under
its own role or another one, or opens a turn after an empty one that was missing.  Dynamic programming over the
automaton finds the cheapest sequence of such steps.

The cost of a stretch of messages between any two states is a small matrix, and matrices of neighbouring stretches
combine to that of both.  So a conversation of any length is cut into stretches of bounded size: the first pass stores
their matrices, the second walks each stretch between the states that the best whole path passes there.  Most
conversations are one stretch, whose end state is known as soon as it is cut; only the others are grouped.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spanlake.llm.storage import stored

START, SYSTEM, USER, ASSISTANT = range(4)
ROLES = {"system": SYSTEM, "user": USER, "assistant": ASSISTANT}
NAMES = {number: name for name, number in ROLES.items()}
#: Roles that may follow each state; a conversation may end anywhere.
FOLLOWING = {START: (SYSTEM, USER), SYSTEM: (USER,), USER: (ASSISTANT,), ASSISTANT: (USER,)}

MERGE_COST, NAME_COST, INSERT_COST, RELABEL_COST = 1, 1, 3, 4
STRETCH_MESSAGES, STRETCH_CHARACTERS = 1_000, 4 << 20

_NEVER = 1 << 40


def _steps() -> dict[int, list[tuple[int, int, int, str, int | None]]]:
    """For each role, or 0 for an unknown one: (state, next state, cost, action, inserted role), cheapest first."""
    steps = {}
    for role in (0, *NAMES):
        found = []
        for state, following in FOLLOWING.items():
            for target in NAMES:
                label = 0 if role == target else RELABEL_COST if role else NAME_COST
                action = "relabel" if label else "keep"
                if target == state:
                    found.append((state, target, MERGE_COST + label, "merge", None))
                if target in following:
                    found.append((state, target, label, action, None))
                for missing in following:
                    if target in FOLLOWING[missing]:
                        found.append((state, target, INSERT_COST + label, "insert", missing))
        steps[role] = sorted(found, key=lambda s: s[2])
    return steps


STEPS = _steps()


def _forward(roles: list[int], costs: list[int]) -> list[list[int]]:
    """Lowest cost to reach each state after every message, from given costs of the states before."""
    table = [costs]
    for role in roles:
        fresh = [_NEVER] * 4
        for state, target, cost, _, _ in STEPS[role]:
            fresh[target] = min(fresh[target], table[-1][state] + cost)
        table.append(fresh)
    return table


def stretch_costs(roles: list[int]) -> np.ndarray:
    """Lowest costs from each state before a stretch of messages to each state after it."""
    return np.array([_forward(roles, [0 if s == entry else _NEVER for s in range(4)])[-1] for entry in range(4)])


def repair(roles: list[int], entry: int, leave: int) -> list[tuple[int, str, int | None]]:
    """(role, action, inserted role) of every message on the cheapest path between two states."""
    table = _forward(roles, [0 if s == entry else _NEVER for s in range(4)])
    path, state = [], leave
    for at in range(len(roles), 0, -1):
        for before, target, cost, action, missing in STEPS[roles[at - 1]]:
            if target == state and table[at - 1][before] + cost == table[at][state]:
                path.append((target, action, missing))
                state = before
                break
    return path[::-1]


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Stretches of consecutive messages of one conversation, numbered in order.

    ``leave`` is the best last state of a conversation that is one stretch.  It is null for longer ones, and for the first
    and last conversation of a task, which other tasks may hold parts of.
    """
    part, number = TaskContext.get().partitionId() << 32, 0
    now, roles, texts, size = None, [], [], 0
    whole = False  # the stretch begins its conversation

    def stretch(ends: bool) -> pa.RecordBatch:
        costs = stretch_costs([ROLES.get(role or "", 0) for role in roles])
        leave = int(costs[START].argmin()) if whole and ends else None
        columns = [[now], [part + number], [costs.ravel().tolist()], [roles], [texts], [leave]]
        types = [pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.string()), pa.list_(pa.string()), pa.int64()]
        names = ["conversation", "place", "costs", "roles", "texts", "leave"]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=names)

    for batch in batches:
        for conversation, role, text in zip(*(batch[c].to_pylist() for c in ("conversation", "role", "text")), strict=True):
            if roles and (conversation != now or len(roles) >= STRETCH_MESSAGES or size >= STRETCH_CHARACTERS):
                yield stretch(ends=conversation != now)
                whole = conversation != now
                number, roles, texts, size = number + 1, [], [], 0
            now = conversation
            roles.append(role)
            texts.append(text or "")
            size += len(text or "")
    if roles:
        yield stretch(ends=False)


def _best_states(key: tuple, table: pa.Table) -> pa.Table:
    """The states at the borders of a conversation's stretches on its cheapest path."""
    table = table.sort_by("place")
    costs = np.array(table["costs"].to_pylist(), np.int64).reshape(-1, 4, 4)
    before = [np.array([0, _NEVER, _NEVER, _NEVER])]
    for matrix in costs:
        before.append((before[-1][:, None] + matrix).min(axis=0))
    states = [int(before[-1].argmin())]
    for at in range(len(costs) - 1, -1, -1):
        states.append(int((before[at] + costs[at][:, states[-1]]).argmin()))
    states.reverse()
    last = np.arange(len(costs)) == len(costs) - 1
    return pa.table(
        {"place": table["place"], "part": np.arange(len(costs)), "entry": states[:-1], "leave": states[1:], "last": last}
    )


def _render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for conversation, part, roles, texts, entry, leave, last in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            pieces, actions, state = [], {"merge": 0, "relabel": 0, "insert": 0, "keep": 0}, entry
            path = repair([ROLES.get(role or "", 0) for role in roles], entry, leave)
            for (role, action, missing), text in zip(path, texts, strict=True):
                actions[action] += 1
                if action == "merge":
                    pieces.append(f"\n{text}")
                else:
                    for turn in filter(None, (missing, role)):
                        pieces.append(("<|end|>\n" if state else "") + f"<|{NAMES[turn]}|>\n")
                        state = turn
                    pieces.append(text)
                state = role
            pieces.append("<|end|>\n" if last else "")
            counts = (actions[k] for k in ("merge", "relabel", "insert"))
            rows.append((conversation, part, len(texts), *counts, "".join(pieces)))
        columns = zip(*rows, strict=True) if rows else [[]] * 7
        types = [*[pa.int64()] * 6, pa.string()]
        names = ["conversation", "part", "n_messages", "n_merged", "n_relabelled", "n_inserted", "transcript"]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=names)


def format_conversations(
    messages: DataFrame,
    *,
    conversation_column: str = "conv_id",
    turn_column: str = "turn",
    role_column: str = "role",
    text_column: str = "text",
) -> DataFrame:
    """Repaired transcripts of all conversations: conversation, part, counts of repairs and the text.

    Messages are taken in order of turn, then role and text; exact repeats of a row count once.  Null texts are empty,
    null or unknown roles may take any role, and rows with a null conversation form one of their own.  Conversations of
    up to ``STRETCH_MESSAGES`` messages come in one part; longer ones, and those that a range of rows happens to cut,
    in several, whose texts follow each other without a gap.
    """
    order = ["conversation", "turn", "role", "text"]
    rows = messages.select(
        F.col(conversation_column).cast("long").alias("conversation"),
        F.col(turn_column).alias("turn"),
        F.lower(F.trim(role_column)).alias("role"),
        F.col(text_column).alias("text"),
    ).distinct()
    schema = "conversation long, place long, costs array<long>, roles array<string>, texts array<string>, leave long"
    stretches = stored(rows.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(_cut, schema), "stretches")
    columns = ["conversation", "part", "roles", "texts", "entry", "leave", "last"]
    single = stretches.where("leave is not null").withColumns(
        {"part": F.lit(0).cast("long"), "entry": F.lit(START).cast("long"), "last": F.lit(True)}
    )
    others = stretches.where("leave is null").drop("leave")
    states = others.select("conversation", "place", "costs").groupBy("conversation")
    borders = states.applyInArrow(_best_states, "place long, part long, entry long, leave long, last boolean")
    rendered = "conversation long, part long, n_messages long, n_merged long, n_relabelled long, n_inserted long, transcript string"
    return single.select(columns).unionByName(others.join(borders, "place").select(columns)).mapInArrow(_render, rendered)
