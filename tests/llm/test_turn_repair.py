"""Conversation repair against a search of all edits, on turns made up for the test."""

import random
import re
from itertools import product

from shelfwise.llm import turn_repair as T

NAMES = {"u": "user", "a": "assistant", "s": "system", "x": "tool"}
SCHEMA = "conv_id long, turn long, role string, text string, extra int"


def faults_of(turns):
    seen, found = set(), []
    for role, text in turns:
        shown = (text or "").strip(" \t\n\v\f\r")
        found.append("blank" if not shown else "duplicate" if (role, text) in seen
                     else "truncated" if shown[-1] not in ".!?" else "")
        seen.add((role, text))
    return found


def best_edits(turns, prune=False):
    """The cheapest of all edits with up to two inserts between turns, then the first in ASCII order.

    With ``prune``, only the best edits up to each turn are followed for each last role.
    """
    ways = {("", ""): 0}
    for (role, _), fault in zip(turns, faults_of(turns)):
        more = {}
        for (edits, roles), cost in ways.items():
            for new in ["", "u", "a", "ua", "au"]:
                base, late = cost + 2 * len(new), fault == "truncated"
                options = [("D", "", 3)]
                if fault not in ("blank", "duplicate"):
                    options += [("K", (role or "-")[0], late), ("R", "u", 2 + late), ("R", "a", 2 + late)]
                for edit, letter, extra in options:
                    key = (edits + "I" * len(new) + edit, roles + new + letter)
                    if re.fullmatch("s?(ua)*u?", key[1]):
                        more[key] = min(more.get(key, 99), base + extra)
        if prune:
            best = {roles[-1:]: min((more[k], k) for k in more if k[1][-1:] == roles[-1:]) for _, roles in more}
            more = {k: cost for cost, k in best.values()}
        ways = more
    ends = [(cost + 2 * len(new), edits + "I" * len(new)) for (edits, roles), cost in ways.items()
            for new in ["", "a", "ua"] if re.fullmatch("(s?(ua)+)?", roles + new)]
    return min(ends)


def test_edits_are_the_cheapest_of_all(spark):
    rng = random.Random(5)
    convs = {i: [(NAMES[rng.choice("uuaasx")], rng.choice(["Yes.", "No!", "and so", " ", "Why?", "b."]))
                 for _ in range(rng.randint(1, 4))] for i in range(150)}
    convs |= {200: [("user", None)], 201: [(None, "Hi.")]}
    rows = [(i, 3 * k, role, text, 0) for i, turns in convs.items() for k, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    df = spark.createDataFrame(rows, SCHEMA)
    plans = T.plan_repairs(df)
    got = {r.conv_id: r for r in plans.collect()}
    assert got.keys() == convs.keys()
    repaired = {i: [] for i in convs}
    for r in T.repaired_turns(df, plans).collect():
        repaired[r.conv_id].append((r.number, r.role, r.text))
    for i, turns in convs.items():
        cost, audit = best_edits(turns)
        assert (got[i].cost, got[i].audit) == (cost, audit), turns
        faults = faults_of(turns)
        assert [got[i][f] for f in ("blank", "duplicate", "truncated")] == [
            faults.count(f) for f in ("blank", "duplicate", "truncated")]
        assert got[i].gaps == 2 * (len(turns) - 1)
        roles = "".join(role[0] for _, role, _ in repaired[i])
        assert re.fullmatch("(s?(ua)+)?", roles) and len(roles) == len(audit) - audit.count("D")
        kept = [text for (_, text), edit in zip(turns, audit.replace("I", "")) if edit != "D"]
        assert [text for _, _, text in repaired[i] if text] == kept


def test_long_runs_equal_turn_by_turn(spark):
    for symbols in ([9] * 300, [8 + 4 * (k % 2) for k in range(301)], [0] * 37 + [9] * 70 + [13] * 5):
        steps = [[len(i) * T.INSERT_COST for i in T._LAST_INSERTS]]
        for s in reversed(symbols):
            steps.append([min(c + after for (c, _), after in zip(row, steps[-1])) for row in T.turn_matrix(s >> 2, s & 3)])
        cost, audit = T.cheapest_edits(bytes(symbols))
        assert cost == steps[-1][0] and len(audit.replace("I", "")) == len(symbols)


def test_odd_conversations(spark):
    rows = [(None, None, "user", "Hi.", 1), (None, None, "user", "Hi.", 1), (None, 2, "assistant", "Yes.", 1),
            (7, 1, "user", "word " * 200_000 + ".", 1), (7, 5, "assistant", "ok.", 1)]
    df = spark.createDataFrame(rows, SCHEMA)
    plans = T.plan_repairs(df)
    got = {r.conv_id: (r.gaps, r.duplicate, r.illegal, r.cost, r.audit) for r in plans.collect()}
    assert got == {None: (0, 1, 1, 3, "KDK"), 7: (3, 0, 0, 0, "KK")}
    assert T.repaired_turns(df, plans).count() == 4
    nothing = spark.createDataFrame([], SCHEMA)
    assert T.plan_repairs(nothing).count() == 0
    assert T.repaired_turns(nothing, T.plan_repairs(nothing)).count() == 0
