"""Repairing conversations with the fewest edits, so that users and assistants take turns.

A repaired conversation is empty, or one system turn at most and then pairs of a user's
and an assistant's turn.  Keeping, re-roling, deleting and inserting turns have fixed
costs, so each kind of turn is a small min-plus matrix over the states "what came last".
Equal turns in a row form a run.  A run of n turns is passed with the binary powers of its
matrix, which are kept for all conversations.  Each power also holds the edits behind its
costs, so the cheapest edits are read off run by run.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import groupby

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 2, 3, 2, 1
SOUND, BLANK, DUPLICATE, TRUNCATED = range(4)
SYSTEM, USER, ASSISTANT = "system", "user", "assistant"
# What came last: nothing, a system turn, a user's turn, an assistant's turn.
_STATES = range(4)
_AFTER = [{SYSTEM: 1, USER: 2}, {USER: 2}, {ASSISTANT: 3}, {USER: 2}]
# Initials of the roles, by code; any other role has code 0.
_ROLES = [None, SYSTEM, USER, ASSISTANT]
_LAST_INSERTS = ["", INSERT * 2, INSERT, ""]
_NO_WAY = 1 << 60
_WHITE = " \t\n\v\f\r"
# Conversations of up to so many turns are likely to be met again with the same faults.
_SHORT = 64

Matrix = list[list[tuple[int, str]]]


def next_role(state: int) -> str:
    """The role that an inserted or re-roled turn takes."""
    return ASSISTANT if state == 2 else USER


@cache
def turn_matrix(role: int, fault: int) -> Matrix:
    """Cheapest edits of one turn, from each state to each: cost, and inserts before it with its own edit."""
    found: Matrix = [[(_NO_WAY, "")] * len(_STATES) for _ in _STATES]
    extra = TRUNCATED_COST if fault == TRUNCATED else 0
    for start in _STATES:
        state = start
        for inserts in range(3):
            ways = [(state, DELETE_COST, DELETE)]
            if fault not in (BLANK, DUPLICATE):
                ways.append((_AFTER[state][next_role(state)], REROLE_COST + extra, REROLE))
                if _ROLES[role] in _AFTER[state]:
                    ways.append((_AFTER[state][_ROLES[role]], extra, KEEP))
            for end, cost, edit in ways:
                way = (inserts * INSERT_COST + cost, INSERT * inserts + edit)
                found[start][end] = min(found[start][end], way)
            state = _AFTER[state][next_role(state)]
    return found


@cache
def run_power(role: int, fault: int, doublings: int) -> Matrix:
    """The matrix of ``2 ** doublings`` equal turns.  Of equal costs, the edits first in ASCII order win.

    Every entry ends with a turn's own edit, so no entry is the beginning of another, and
    the least string of the parts gives the least string of the whole.
    """
    if not doublings:
        return turn_matrix(role, fault)
    half = run_power(role, fault, doublings - 1)
    return [[min((half[a][m][0] + half[m][b][0], half[a][m][1] + half[m][b][1]) for m in _STATES)
             for b in _STATES] for a in _STATES]


def cheapest_edits(turns: bytes) -> tuple[int, str]:
    """Cost and edits of a conversation, given ``4 * role + fault`` of every turn."""
    powers = []
    for symbol, run in groupby(turns):
        length = sum(1 for _ in run)
        powers += [run_power(symbol >> 2, symbol & 3, k) for k in range(length.bit_length()) if length >> k & 1]
    to_go = [[len(inserts) * INSERT_COST for inserts in _LAST_INSERTS]]
    for power in reversed(powers):
        to_go.append([min(cost + after for (cost, _), after in zip(row, to_go[-1])) for row in power])
    state, edits, total = 0, [], to_go[-1][0]
    for power, after, best in zip(powers, reversed(to_go[:-1]), reversed(to_go)):
        chosen, state = min((power[state][end][1], end) for end in _STATES
                            if power[state][end][0] + after[end] == best[state])
        edits.append(chosen)
    return total, "".join(edits) + _LAST_INSERTS[state]


def _conversations(turns: DataFrame) -> DataFrame:
    """``_conv`` (the id as a string), ``turn``, ``role`` and ``text`` without nulls in the last two."""
    return turns.select(F.col("conv_id").cast("string").alias("_conv"), F.col("turn").cast("long").alias("turn"),
                        *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])


def _fault(copy: Column) -> Column:
    ending = F.substring(F.rtrim("text", F.lit(_WHITE)), -1, 1)
    return (F.when(ending == "", BLANK).when(copy > 1, DUPLICATE)
            .when(~ending.isin(".", "!", "?"), TRUNCATED).otherwise(SOUND))


def plan_repairs(turns: DataFrame) -> DataFrame:
    """Per conversation its faults and the cheapest edits that repair it.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; turns go by number (nulls first), role and text.
    Returns ``conv_id``; ``gaps`` (numbers missing between the first turn and the last);
    ``blank``, ``duplicate`` and ``truncated`` (turns by their first fault); ``illegal`` (neighbours out of turn);
    ``cost``; ``audit`` (a letter per edit, in order).  A null role is no role, a null
    text is blank, and null ids make up one conversation.

    Only one byte a turn is held for a conversation, as much as its audit takes; texts stay in Spark's sorts.
    """
    order = Window.partitionBy("_conv").orderBy("turn", "role", "text")
    copy = F.row_number().over(Window.partitionBy("_conv", "role", "text").orderBy("turn"))
    initial = F.substring("role", 1, 1)
    role = F.coalesce(*[F.when(initial == r[0], i) for i, r in enumerate(_ROLES) if r], F.lit(0))
    pair = F.concat(F.lag(initial).over(order), F.when(initial == "", " ").otherwise(initial))
    marked = _conversations(turns).repartition("_conv").withColumns({
        "copy": copy, "symbol": (role * 4 + _fault(copy)).cast("int"),
        "gap": F.coalesce(F.greatest(F.col("turn") - F.lag("turn").over(order) - 1, F.lit(0)), F.lit(0)),
        "illegal": F.coalesce(~pair.isin("su", "ua", "au"), F.lit(False)).cast("int")})
    marked = (marked.sortWithinPartitions("_conv", "turn", "role", "text", "copy")
              .select("_conv", "symbol", "gap", "illegal"))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known: dict[bytes, tuple[int, str]] = {}
        conv, held, gaps, illegal = None, bytearray(), 0, 0

        def planned():
            key = bytes(held)
            found = known.get(key) or cheapest_edits(key)
            if len(key) <= _SHORT and len(known) < 100_000:
                known[key] = found
            faults = np.bincount(np.frombuffer(key, np.uint8) & 3, minlength=4).tolist()
            return (conv, gaps, *faults[1:], illegal, *found)

        for batch in batches:
            ids = batch["_conv"].to_numpy(object)
            symbols = batch["symbol"].to_numpy(np.uint8).tobytes()
            starts = np.flatnonzero(np.append(True, ids[1:] != ids[:-1])) if len(ids) else np.zeros(0, int)
            sums = [np.add.reduceat(batch[c].to_numpy(np.int64), starts).tolist() if len(ids) else []
                    for c in ("gap", "illegal")]
            rows = []
            for start, end, gap, wrong in zip(starts.tolist(), [*starts[1:].tolist(), len(ids)], *sums):
                if held and ids[start] != conv:
                    rows.append(planned())
                    held, gaps, illegal = bytearray(), 0, 0
                conv, gaps, illegal = ids[start], gaps + gap, illegal + wrong
                held += symbols[start:end]
            yield pd.DataFrame(rows, columns=names)
        if held:
            yield pd.DataFrame([planned()], columns=names)

    names = ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"]
    schema = ", ".join(f"{n} {'string' if n in ('conv_id', 'audit') else 'long'}" for n in names)
    kind = turns.schema["conv_id"].dataType
    return marked.mapInPandas(run, schema).withColumn("conv_id", F.col("conv_id").cast(kind))


def repaired_turns(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """The turns of every conversation after its edits: ``conv_id``, ``number`` from 1, ``role``, ``text``, ``edit``.

    ``plans`` comes from :func:`plan_repairs`.  An inserted turn has an empty text.  Turns pass
    one by one beside their edits, and those of a conversation come out in order, one after another.
    """
    rows = _conversations(turns).withColumn("audit", F.lit(None).cast("string"))
    edits = plans.select(F.col("conv_id").cast("string").alias("_conv"), "audit")
    stream = (rows.unionByName(edits, allowMissingColumns=True).repartition("_conv")
              .sortWithinPartitions("_conv", F.col("audit").isNull(), "turn", "role", "text"))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        conv, audit, at, state, number = None, "", 0, 0, 0

        def made(role: str, text: str):
            nonlocal at, state, number
            edit, at, number = audit[at], at + 1, number + 1
            role = role if edit == KEEP else next_role(state)
            state = _AFTER[state][next(r for r in _ROLES[1:] if r[0] == role[0])]
            return conv, number, role, text, edit

        for batch in batches:
            out = []
            for name, role, text, plan in zip(batch["_conv"], batch["role"], batch["text"], batch["audit"]):
                if plan is not None:
                    out += [made("", "") for _ in audit[at:]]
                    conv, audit, at, state, number = name, plan, 0, 0, 0
                    continue
                while audit[at] == INSERT:
                    out.append(made("", ""))
                if audit[at] == DELETE:
                    at += 1
                else:
                    out.append(made(role, text))
            yield pd.DataFrame(out, columns=names)
        yield pd.DataFrame([made("", "") for _ in audit[at:]], columns=names)

    names = ["conv_id", "number", "role", "text", "edit"]
    kind = turns.schema["conv_id"].dataType
    return (stream.mapInPandas(run, "conv_id string, number long, role string, text string, edit string")
            .withColumn("conv_id", F.col("conv_id").cast(kind)))
