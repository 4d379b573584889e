"""Repairs the structure of conversations with the fewest edits.

A sound conversation is empty, or an optional system turn followed by pairs of a
user's and an assistant's turn.  Turns can be kept, given to the other speaker,
deleted, or inserted without text; the cheapest edits are an edit distance to that
pattern.

A conversation is a string of symbols, one for each turn's role and faults.  The
costs of reaching the pattern's four states form a vector, of which few occur once
its smallest value is subtracted.  So the step over every block of ``BLOCK`` symbols
is tabulated for every vector beforehand, and whole blocks are processed by lookup.
The edits are then found from the last block back to the first: a block is expanded
into its turns, and of all edits on a cheapest path the first in alphabetical order
is taken.  Expanded blocks are remembered.
"""

from __future__ import annotations

from functools import cache, lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KEEP, DELETE, INSERT, REROLE = "KDIR"
RELABEL_COST, DELETE_COST, INSERT_COST, CUT_OFF_COST = 3, 4, 3, 3
#: Symbols of a block.
BLOCK = 4

#: What follows a state: nothing yet, after the system's, a user's or an assistant's turn.
START, SYSTEM, USER, ASSISTANT = range(4)
_ROLES = {"s": 0, "u": 1, "a": 2}
_SYMBOLS = 9  # 0: has to go; otherwise 1 + 2 * role (3: any other) + whether it is cut off
_NEVER = 99
_INSERTS = ((START, USER), (SYSTEM, USER), (ASSISTANT, USER), (USER, ASSISTANT))


def _edits(symbol: int) -> list[tuple[int, int, int, str]]:
    """(state before, state after, cost, edit) of a turn."""
    out = [(q, q, DELETE_COST, DELETE) for q in range(4)]
    if symbol:
        role, cut_off = divmod(symbol - 1, 2)
        extra = CUT_OFF_COST * cut_off
        spoken = [(START, USER), (SYSTEM, USER), (ASSISTANT, USER), (USER, ASSISTANT)]
        out += [(p, q, RELABEL_COST + extra, REROLE) for p, q in spoken]
        out += [(p, q, extra, KEEP) for p, q in [(START, SYSTEM), *spoken] if role == q - 1]
    return out


def _with_inserts(costs: list[int]) -> tuple[int, ...]:
    """Costs once turns may be inserted, without the states that can't be on a cheapest path."""
    for _ in range(2):
        for p, q in _INSERTS:
            costs[q] = min(costs[q], costs[p] + INSERT_COST)
    # whatever follows the start or a system turn can follow an assistant's, a system turn apart, which is then deleted
    if costs[START] > costs[ASSISTANT] + DELETE_COST:
        costs[START] = _NEVER
    if costs[SYSTEM] > costs[ASSISTANT]:
        costs[SYSTEM] = _NEVER
    return tuple(min(c, _NEVER) for c in costs)


@lru_cache(maxsize=1 << 12)
def _step(costs: tuple[int, ...], symbol: int) -> tuple[int, ...]:
    after = [_NEVER] * 4
    for p, q, cost, _ in _edits(symbol):
        after[q] = min(after[q], costs[p] + cost)
    return _with_inserts(after)


@cache
def _tables() -> tuple[list[tuple[int, ...]], list[np.ndarray], list[np.ndarray]]:
    """All normalised vectors, and for each block length the next vector's number and the cost, by vector and block."""
    vectors, number, after, cost = [_with_inserts([0, _NEVER, _NEVER, _NEVER])], {}, [], []
    number[vectors[0]] = 0
    for vector in vectors:  # grows meanwhile
        for symbol in range(_SYMBOLS):
            reached = _step(vector, symbol)
            least = min(reached)
            reached = tuple(c if c == _NEVER else c - least for c in reached)
            if reached not in number:
                number[reached] = len(vectors)
                vectors.append(reached)
            after.append(number[reached])
            cost.append(least)
    one = np.array(after).reshape(-1, _SYMBOLS), np.array(cost).reshape(-1, _SYMBOLS)
    afters, costs = [one[0]], [one[1]]
    for _ in range(BLOCK - 1):
        last = afters[-1]
        costs.append((costs[-1][:, :, None] + one[1][last]).reshape(len(vectors), -1))
        afters.append(one[0][last].reshape(len(vectors), -1))
    return vectors, afters, costs


def _choose(costs: tuple[int, ...], best: dict[int, tuple]) -> dict[int, tuple]:
    """Adds the states from which a turn is inserted on a cheapest path; of several ways the first by its edits."""
    for q in sorted(best, key=lambda q: -costs[q]):
        for p, to in _INSERTS:
            if to == q and costs[p] != _NEVER and costs[p] + INSERT_COST == costs[q]:
                edits, *rest = best[q]
                best[p] = min(best.get(p, ("~",)), (INSERT + edits, *rest))
    return best


@lru_cache(maxsize=1 << 14)
def _expanded(vector: tuple[int, ...], block: bytes, ranks: tuple[tuple[int, int], ...]) -> dict[int, tuple[str, int, int]]:
    """For each state before a block that is on a cheapest path: its edits, the rank of what follows, and the state after.

    ``ranks`` orders the states after the block by the edits that follow them.
    """
    costs = [vector]
    for symbol in block:
        costs.append(_step(costs[-1], symbol))
    best = {q: ("", rank, q) for q, rank in ranks}
    for i in range(len(block) - 1, -1, -1):
        before: dict[int, tuple] = {}
        for p, q, cost, edit in _edits(block[i]):
            if q in best and costs[i][p] != _NEVER and costs[i][p] + cost == costs[i + 1][q]:
                edits, *rest = best[q]
                before[p] = min(before.get(p, ("~",)), (edit + edits, *rest))
        best = _choose(costs[i], before)
    return best


def _ranked(best: dict[int, tuple]) -> tuple[tuple[int, int], ...]:
    order = sorted({b[:2] for b in best.values()})
    return tuple(sorted((q, order.index(b[:2])) for q, b in best.items()))


@lru_cache(maxsize=1 << 14)
def cheapest_edits(symbols: bytes) -> tuple[int, str]:
    """The least cost of repairing a string of symbols, and its edits; of equally cheap ones the first in ASCII order."""
    vectors, afters, costs = _tables()
    blocks = [symbols[i:i + BLOCK] for i in range(0, len(symbols), BLOCK)]
    at, total, before = 0, 0, []
    for block in blocks:
        before.append(at)
        index = 0
        for symbol in block:
            index = index * _SYMBOLS + symbol
        total += int(costs[len(block) - 1][at, index])
        at = int(afters[len(block) - 1][at, index])
    end = vectors[at]
    least = min(end[START], end[ASSISTANT])
    last = _choose(end, {q: ("", 0, q) for q in (START, ASSISTANT) if end[q] == least})
    steps = [last]
    for block, number in zip(reversed(blocks), reversed(before)):
        steps.append(_expanded(vectors[number], block, _ranked(steps[-1])))
    state, edits = START, []
    for step in reversed(steps):
        own, _, state = step[state]
        edits.append(own)
    return total + least, "".join(edits)


_TURNS = "struct<turn:bigint,initial:string,blank:boolean,cut_off:boolean,digest:bigint>"
_PLAN = ("struct<gaps:bigint,blank:bigint,duplicate:bigint,truncated:bigint,illegal:bigint,cost:bigint,audit:string,"
         "turns:array<struct<place:bigint,role:string,digest:bigint>>>")


def _plans(conversations: pa.Array) -> pa.Array:
    """The faults of each conversation and its cheapest repair."""
    out = []
    for turns in conversations.to_pylist():
        turns = turns or []
        seen, counts, symbols = set(), [0, 0, 0], bytearray()
        for t in turns:
            fault = 0 if t["blank"] else 1 if t["digest"] in seen else 2 if t["cut_off"] else None
            seen.add(t["digest"])
            if fault is not None:
                counts[fault] += 1
            symbols.append(0 if fault in (0, 1) else 1 + 2 * _ROLES.get(t["initial"], 3) + (fault == 2))
        roles = [t["initial"] for t in turns]
        numbers = {t["turn"] for t in turns} - {None}
        cost, audit = cheapest_edits(bytes(symbols))
        kept, state, at = [], START, 0
        for edit in audit:
            turn = None if edit == INSERT else turns[at]
            at += edit != INSERT
            if edit == DELETE:
                continue
            state = SYSTEM if edit == KEEP and turn["initial"] == "s" else ASSISTANT if state == USER else USER
            kept.append({"place": len(kept), "role": None if edit == KEEP else "user" if state == USER else "assistant",
                         "digest": turn and turn["digest"]})
        out.append({"gaps": max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
                    "blank": counts[0], "duplicate": counts[1], "truncated": counts[2],
                    "illegal": sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:])), "cost": cost, "audit": audit, "turns": kept})
    return pa.array(out, pa.struct([
        *((n, pa.int64()) for n in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")), ("audit", pa.string()),
        ("turns", pa.list_(pa.struct([("place", pa.int64()), ("role", pa.string()), ("digest", pa.int64())])))]))


def _digest(role: Column, text: Column) -> Column:
    return F.xxhash64(role, text)


def repair_plans(turns: DataFrame) -> DataFrame:
    """(conv_id, plan) of each conversation in a table of (conv_id, turn, role, text).

    A plan holds the missing turn numbers (``gaps``), the number of blank,
    repeated and cut-off turns (each turn counts for the first of these that it
    has), neighbours whose roles don't follow each other (``illegal``), the cost of
    the cheapest edits, their initials (``audit``) and the repaired turns.

    Turns are taken by number, those without one first, then by role and the
    beginning of their text.  A null role or text reads as one space.  Only a few
    bytes of each turn are gathered, so long texts don't matter.  Repeated rows are repeated turns.  A null
    conv_id is a conversation like others, and other columns are ignored.  An empty
    table gives no rows.
    """
    role, text = F.coalesce("role", F.lit(" ")), F.coalesce("text", F.lit(" "))
    last = F.right(F.rtrim(text, F.lit(" \t\n\x0b\f\r")), F.lit(1))
    own = F.struct(F.col("turn").cast("bigint").alias("turn"), role.alias("role"), F.left(text, F.lit(32)).alias("head"),
                   F.left(role, F.lit(1)).alias("initial"), (last == "").alias("blank"), (~last.isin(*".!?")).alias("cut_off"),
                   _digest(role, text).alias("digest"))
    ordered = F.transform(F.array_sort(F.collect_list(own)), lambda t: F.struct(*(t[n].alias(n) for n in ("turn", "initial", "blank", "cut_off", "digest"))))
    return turns.groupBy("conv_id").agg(ordered.cast(f"array<{_TURNS}>").alias("turns")).select("conv_id", F.arrow_udf(_plans, _PLAN)("turns").alias("plan"))


def repaired_turns(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """(conv_id, turn, role, text) of the repaired conversations, numbered from 0; inserted turns have an empty text."""
    planned = plans.select("conv_id", F.explode("plan.turns").alias("t")).select("conv_id", "t.*")
    role, text = F.coalesce("role", F.lit(" ")), F.coalesce("text", F.lit(" "))
    # equal turns of a conversation were reduced to one, so each digest names one role and text
    said = turns.select(F.col("conv_id").alias("of"), role.alias("said_by"), text.alias("text"), _digest(role, text).alias("said"))
    found = planned.join(said, F.col("conv_id").eqNullSafe(F.col("of")) & (F.col("digest") == F.col("said")), "left")
    return found.select("conv_id", F.col("place").alias("turn"), F.coalesce("role", "said_by").alias("role"), F.coalesce("text", F.lit("")).alias("text")).distinct()


def repaired_conversations(turns: DataFrame) -> DataFrame:
    """The faults and edits of each conversation, with a digest of its repaired ``role:text`` lines."""
    plans = repair_plans(turns)
    line = F.struct("turn", F.concat_ws(":", "role", "text").alias("line"))
    texts = repaired_turns(turns, plans).groupBy("conv_id").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(line)), lambda t: t["line"]), "\n").alias("joined")).withColumnRenamed("conv_id", "of")
    return plans.join(texts, F.col("conv_id").eqNullSafe(F.col("of")), "left").select(
        "conv_id", *(F.col("plan")[n].alias(n) for n in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit")),
        F.sha2(F.coalesce("joined", F.lit("")).cast("binary"), 256).alias("repaired_sha256"))
