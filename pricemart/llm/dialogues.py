"""Repair conversations so that user and assistant take turns, at the least cost.

A sound conversation is empty, or an optional system turn followed by one or more
pairs of a user and an assistant turn. Turns may be kept, given another role,
deleted or inserted, each at a price. Equal turns that follow each other form a
run, and a run's effect on the costs is a small matrix: the cheapest way from each
state of the conversation to each other. Powers of two of that matrix under
minimum and plus are made once and kept, so the costs over a run of any length
take few steps. The choices are then unrolled into the list of edits.

Only the marks of a conversation's turns are held in memory at once, some bytes
each. Texts are sorted by Spark and stream past, however long a conversation is.
"""

from __future__ import annotations

import hashlib
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricemart.llm.storage import short_batches, stored

KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 3, 4, 3, 3  # prices; a truncated turn that stays costs extra
WHITE = " \t\n\x0b\x0c\r"

# States: nothing yet, after the system turn, after a user turn, after an assistant turn.
STATES = (0, 1, 2, 3)
SPEAKER_NEXT = (2, 2, 3, 2)  # the state after a turn of whoever must speak; 2 is the user
KEPT = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (3, "u"): 2}
COMPLETE = (0, 3)
_FAR = 1 << 40
FAULTS = ("none", "blank", "duplicate", "truncated")


def _then(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Cheapest ways through two matrices in a row."""
    return np.minimum((first[:, :, None] + second[None]).min(1), _FAR)


def _inserts() -> np.ndarray:
    one = np.full((4, 4), _FAR, np.int64)
    np.fill_diagonal(one, 0)
    for state in STATES:
        one[state, SPEAKER_NEXT[state]] = INSERT
    return _then(_then(one, one), one)


_INSERTS = _inserts()
_END = _then(_INSERTS, np.array([[0 if s in COMPLETE else _FAR] for s in STATES], np.int64))[:, 0]


def moves(symbol: tuple[str, int], state: int):
    """What can be done with a turn: edit, price and next state. A symbol is a role's initial and a fault."""
    initial, fault = symbol
    yield "D", DELETE, state
    if FAULTS[fault] in ("blank", "duplicate"):
        return
    extra = TRUNCATED if FAULTS[fault] == "truncated" else 0
    if (state, initial) in KEPT:
        yield "K", KEEP + extra, KEPT[state, initial]
    yield "R", REROLE + extra, SPEAKER_NEXT[state]


@lru_cache(maxsize=None)
def doubled(symbol: tuple[str, int], times: int) -> np.ndarray:
    """The matrix of ``2**times`` turns with one symbol, insertions before each included."""
    if times:
        half = doubled(symbol, times - 1)
        return _then(half, half)
    one = np.full((4, 4), _FAR, np.int64)
    for state in STATES:
        for _, price, after in moves(symbol, state):
            one[state, after] = min(one[state, after], price)
    return _then(_INSERTS, one)


def costs_to_go(symbol: tuple[str, int], length: int, after: np.ndarray) -> np.ndarray:
    """The cheapest completion from each state before each turn of a run, last turn first, after ``after``."""
    out, times = after[None], 0
    while len(out) <= length:
        out = np.concatenate([out, np.minimum((doubled(symbol, times)[None] + out[:, None]).min(2), _FAR)])
        times += 1
    return out[: length + 1]


def cheapest_edits(symbols: list[tuple[str, int]]) -> tuple[int, str]:
    """The least cost and its edits' initials; of several lists the first in ASCII order."""
    starts = [i for i in range(len(symbols)) if not i or symbols[i] != symbols[i - 1]] + [len(symbols)]
    ahead, costs = _END, []
    for start, end in zip(starts[-2::-1], starts[:0:-1]):
        costs.append(costs_to_go(symbols[start], end - start, ahead))
        ahead = costs[-1][-1]
    state, edits = 0, []
    for start, run in zip(starts, reversed(costs)):
        values = run[::-1].tolist()
        for here, after in zip(values, values[1:]):
            state = _through_turn(symbols[start], state, here, after, edits)
    while _END[state]:
        edits.append("I")
        state = SPEAKER_NEXT[state]
    return int(ahead[0]), "".join(edits)


def _through_turn(symbol, state: int, here: list, after: list, edits: list) -> int:
    """Append the edits up to and including one turn; returns the next state."""
    while True:
        options = [(edit, then) for edit, price, then in moves(symbol, state) if price + after[then] == here[state]]
        if INSERT + here[SPEAKER_NEXT[state]] == here[state]:
            options.append(("I", SPEAKER_NEXT[state]))
        edit, state = min(options)
        edits.append(edit)
        if edit != "I":
            return state


def _conversations(batches):
    """One table for each conversation; its rows follow each other."""
    held, current = [], None
    for batch in batches:
        ids = batch.column("conv_id").to_pylist()
        cuts = [i for i in range(len(ids)) if not i or ids[i] != ids[i - 1]] + [len(ids)]
        for start, end in zip(cuts, cuts[1:]):
            if held and ids[start] != current:
                yield pa.Table.from_batches(held)
                held = []
            current = ids[start]
            held.append(batch.slice(start, end - start))
    if held:
        yield pa.Table.from_batches(held)


_PLAN = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string")


def _plan(batches):
    for table in _conversations(batches):
        initials, faults = table.column("initial").to_pylist(), table.column("fault").to_numpy().copy()
        _, first = np.unique(table.column("same").to_numpy(), return_index=True)
        again = np.ones(len(faults), bool)
        again[first] = False
        faults[again & (faults != 1)] = 2
        turns = table.column("turn").drop_null().to_numpy()
        gaps = int(turns[-1]) - int(turns[0]) + 1 - len(np.unique(turns)) if len(turns) else 0
        illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
        cost, audit = cheapest_edits(list(zip(initials, faults.tolist())))
        counts = np.bincount(faults, minlength=4)
        row = [table.column("conv_id")[0].as_py(), gaps, *counts[1:].tolist(), illegal, cost, audit]
        yield pa.RecordBatch.from_arrays([pa.array([v], pa.string() if v is audit else pa.int64()) for v in row],
                                         ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"])


def _turns(df: DataFrame) -> DataFrame:
    return df.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), F.coalesce("role", F.lit("")).alias("role"),
                     F.coalesce("text", F.lit("")).alias("text"))


def plan_repairs(conversations: DataFrame) -> DataFrame:
    """Per conversation: what is wrong with it, and the cheapest edits that make it sound.

    ``conversations`` has ``conv_id``, ``turn``, ``role`` and ``text``; other
    columns are ignored. Rows stand by turn, null turns first, and within a turn
    by role and text; null roles and texts count as empty, and rows without a
    ``conv_id`` form one conversation. Each turn counts with its first fault:
    ``blank``, ``duplicate`` (role and text seen earlier, compared by a 64-bit
    hash) or ``truncated`` (the last visible character ends no sentence). ``gaps``
    counts the turn numbers missing between the first and the last, ``illegal``
    the neighbours whose roles may not follow each other. ``audit`` lists the
    edits: K keeps a turn, R gives it the role that is due, D deletes it and I
    inserts an empty one.
    """
    short_batches(conversations.sparkSession)
    last = F.right(F.rtrim("text", F.lit(WHITE)), F.lit(1))
    fault = F.when(last == "", 1).when(last.isin(".", "!", "?"), 0).otherwise(3)
    marked = (_turns(conversations).repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
              .select("conv_id", "turn", F.left("role", F.lit(1)).alias("initial"), fault.cast("long").alias("fault"),
                      F.xxhash64("role", "text").alias("same")))
    return marked.mapInArrow(_plan, _PLAN)


def _repair(batches):
    state, edits, conv = 0, iter(""), None

    def inserted():
        """Insertions before the next turn, and the edit of that turn; None after the last."""
        nonlocal state
        out = []
        for edit in edits:
            if edit != "I":
                return out, edit
            state = SPEAKER_NEXT[state]
            out.append((conv, "user" if state == 2 else "assistant", "", "I"))
        return out, None

    for batch in batches:
        rows = []
        for conv_id, is_turn, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "is_turn", "role", "text"))):
            if not is_turn:  # a conversation begins with its list of edits
                rows += inserted()[0]
                conv, state, edits = conv_id, 0, iter(text)
                continue
            new, edit = inserted()
            rows += new
            if edit == "K":
                state = KEPT[state, role[:1]]
                rows.append((conv, role, text, edit))
            elif edit == "R":
                state = SPEAKER_NEXT[state]
                rows.append((conv, "user" if state == 2 else "assistant", text, edit))
        if rows:
            yield _rows(rows)
    rows = inserted()[0]
    if rows:
        yield _rows(rows)


def _rows(rows: list) -> pa.RecordBatch:
    conv, role, text, edit = zip(*rows)
    return pa.RecordBatch.from_arrays([pa.array(conv, pa.int64()), *(pa.array(c, pa.string()) for c in (role, text, edit))],
                                      ["conv_id", "role", "text", "edit"])


def repaired_turns(conversations: DataFrame, plans: DataFrame) -> DataFrame:
    """The turns of the sound conversations, in order: ``conv_id``, ``role``, ``text`` and ``edit``.

    ``plans`` comes from ``plan_repairs`` over the same conversations. All turns
    of a conversation stand in one partition, one after another.
    """
    short_batches(conversations.sparkSession)
    edits = plans.select("conv_id", F.lit(False).alias("is_turn"), F.lit(None).cast("long").alias("turn"),
                         F.lit("").alias("role"), F.col("audit").alias("text"))
    turns = _turns(conversations).withColumn("is_turn", F.lit(True)).select(edits.columns)
    return (edits.unionByName(turns).repartition("conv_id")
            .sortWithinPartitions("conv_id", "is_turn", "turn", "role", "text")
            .mapInArrow(_repair, "conv_id long, role string, text string, edit string"))


def _digest(batches):
    conv, digest = None, None

    def done():
        return pa.RecordBatch.from_arrays([pa.array([conv], pa.int64()), pa.array([digest.hexdigest()])], ["conv_id", "repaired_sha256"])

    for batch in batches:
        for conv_id, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "text"))):
            line = f"{role}:{text}".encode()
            if digest is not None and conv_id == conv:
                digest.update(b"\n" + line)
                continue
            if digest is not None:
                yield done()
            conv, digest = conv_id, hashlib.sha256(line)
    if digest is not None:
        yield done()


def repair_report(conversations: DataFrame, conv_ids: DataFrame) -> DataFrame:
    """Faults, cost and edits of each conversation in ``conv_ids``, and a digest of its repaired turns.

    A conversation without turns has no faults and no edits.
    """
    plans = stored(plan_repairs(conversations), "dialogues")
    digests = repaired_turns(conversations, plans).select("conv_id", "role", "text").mapInArrow(_digest, "conv_id long, repaired_sha256 string")
    every = conv_ids.select(F.col("conv_id").cast("long")).distinct().alias("e")
    found = (every.join(plans.alias("p"), F.expr("e.conv_id <=> p.conv_id"), "left")
             .join(digests.alias("d"), F.expr("e.conv_id <=> d.conv_id"), "left"))
    counts = [F.coalesce(f"p.{c}", F.lit(0)).alias(c) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
    return found.select("e.conv_id", *counts, F.coalesce("audit", F.lit("")).alias("audit"),
                        F.coalesce("repaired_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("repaired_sha256"))
