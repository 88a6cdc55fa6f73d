"""Repair of the turn order of conversations, at the least cost.

A sound conversation is empty, or an optional system turn followed by one or more pairs of a
user and an assistant turn. Logs lose turns, repeat them, cut them off or name the wrong role.
Rows can be kept, given another role or deleted, and missing turns inserted; each has a price.

Each row becomes one letter for its role and fault, so most conversations share a few letter
sequences. A grammar of frequent pairs compresses these, and the cheapest repairs of each rule
are worked out once, for all conversations.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.llm.common import whole_text
from ledgerflow.llm.grammar import Matrix, Rope, compress, learn_rules, times
from ledgerflow.session import cut_lineage

BLANKS = " \t\n\x0b\x0c\r"
SENTENCE_ENDS = (".", "!", "?")

# Prices of the edits. A truncated row that stays costs extra.
REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5

# The turn order: state -> {role: next state}. A conversation begins in state 0 and may end in
# 0 (nothing said) or 3 (answered).
ORDER = {0: {"s": 1, "u": 2}, 1: {"u": 2}, 2: {"a": 3}, 3: {"u": 2}}
ENDS = (0, 3)
INSERTED = {"u": "user", "a": "assistant"}

# Letters of rows: role (x: any other) in lower case, in upper case if truncated; "-" must go.
MUST_GO = "-"
LETTERS = "suaxSUAX" + MUST_GO


def _insertions() -> Matrix:
    """The cheapest way from each state to each other by inserted turns alone."""
    out: Matrix = {}
    for start in ORDER:
        state, cost, audit = start, 0, ""
        while (start, state) not in out:
            out[start, state] = cost, Rope.of(audit)
            state = next(end for role, end in ORDER[state].items() if role in INSERTED)
            cost, audit = cost + INSERT, audit + "I"
    return out


def _row_repairs(letter: str) -> Matrix:
    """Insert turns before a row as needed, then keep, re-role or delete it."""
    edits: Matrix = {(s, s): (DELETE, Rope.of("D")) for s in ORDER}
    if letter != MUST_GO:
        extra = TRUNCATED if letter.isupper() else 0
        for state, following in ORDER.items():
            for role, end in following.items():
                if role == letter.lower():
                    edits[state, end] = extra, Rope.of("K")
                elif role in INSERTED:
                    edits[state, end] = extra + REROLE, Rope.of("R")
    return times(_insertions(), edits)


def rule_repairs(rules: list[tuple[str, str]]) -> dict[str, Matrix]:
    """The repairs of every letter and, bottom-up, of every rule."""
    repairs = {letter: _row_repairs(letter) for letter in LETTERS}
    for pair, symbol in rules:
        repairs[symbol] = times(repairs[pair[0]], repairs[pair[1]])
    return repairs


def cheapest_repair(sequence: str, repairs: dict[str, Matrix]) -> tuple[int, str]:
    """Cost and audit (initials of Keep, Rerole, Delete, Insert) for a compressed sequence."""
    ways: Matrix = {(0, 0): (0, Rope.of(""))}
    for symbol in sequence:
        ways = times(ways, repairs[symbol])
    ways = times(ways, _insertions())
    cost, audit = min(ways[0, end] for end in ENDS if (0, end) in ways)
    return cost, str(audit)


def _plan(rows: str, audit: str) -> tuple[list[str | None], list[int]]:
    """For each entry of the repaired log: its role if it changed, and its row (0: inserted)."""
    state, row, roles, sources = 0, 0, [], []
    for edit in audit:
        row += edit != "I"
        if edit == "D":
            continue
        if edit == "K":
            role = rows[row - 1].lower()
        else:
            role = next(r for r in ORDER[state] if r in INSERTED)
        state = ORDER[state][role]
        roles.append(None if edit == "K" else INSERTED[role])
        sources.append(0 if edit == "I" else row)
    return roles, sources


def _repairer(rules: list[tuple[str, str]]) -> Callable:
    def repair(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        repairs = rule_repairs(rules)
        for batch in batches:
            distinct = list(batch.unique())
            fixes = {}
            for letters, short in zip(distinct, compress(distinct, rules)):
                cost, audit = cheapest_repair(short, repairs)
                fixes[letters] = cost, audit, *_plan(letters, audit)
            yield pd.DataFrame([fixes[x] for x in batch], columns=["cost", "audit", "roles", "sources"])

    return F.pandas_udf(repair, "cost bigint, audit string, roles array<string>, sources array<int>")


def row_faults(turns: DataFrame) -> DataFrame:
    """``turns`` with ``fault``, the first that applies: ``blank`` (no text), ``duplicate`` (role and
    text came before in the conversation), ``truncated`` (no sentence end) or NULL."""
    text = F.rtrim(F.col("text"), F.lit(BLANKS))
    same = Window.partitionBy("conv_id", "role", F.md5(F.col("text").cast("binary"))).orderBy("turn")
    fault = (
        F.when(text == "", "blank")
        .when(F.row_number().over(same) > 1, "duplicate")
        .when(~F.right(text, F.lit(1)).isin(*SENTENCE_ENDS), "truncated")
    )
    return turns.withColumn("fault", fault)


def repair_conversations(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each conversation, with what was wrong and the repaired turns.

    ``turns`` holds ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored. Turns go
    by number, missing numbers first, ties by role and text. A NULL role or text is empty. Rows
    without ``conv_id`` form one conversation. ``conversations`` names conversations in ``conv_id``
    that are returned even without turns.

    Columns: ``conv_id``; ``gaps``, the turn numbers missing between the first and the last;
    ``blank``, ``duplicate``, ``truncated``, rows by their first fault; ``illegal``, neighbours whose
    roles may not follow each other; ``cost`` and ``audit`` of the cheapest repair, the ASCII-least
    of several; ``repaired``, an array of (``role``, ``text``), inserted turns with empty texts.
    """
    rows = turns.select(
        "conv_id", "turn", whole_text("role").alias("role"), whole_text().alias("text"), F.lit(True).alias("said")
    )
    if conversations is not None:
        rows = rows.unionByName(conversations.select("conv_id").distinct(), allowMissingColumns=True)
    # One shuffle serves the search for repeated turns and the gathering of conversations.
    rows = row_faults(rows.repartition("conv_id"))
    entry = F.when(F.col("said"), F.struct("turn", "role", "text", "fault"))
    found = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list(entry)).alias("rows"))
    found = cut_lineage(found.withColumn("letters", F.array_join(F.transform("rows", _letter), "")))
    repair = _repairer(learn_rules(found.select(F.col("letters").alias("sequence"))))
    fixed = found.withColumn("fix", repair("letters"))
    repaired = F.zip_with("fix.roles", "fix.sources", _repaired_turn)
    return fixed.select(
        "conv_id",
        _gaps(F.col("rows")).alias("gaps"),
        *[_faulty(F.col("rows"), kind).alias(kind) for kind in ("blank", "duplicate", "truncated")],
        _illegal_neighbours(F.col("rows")).alias("illegal"),
        "fix.cost",
        "fix.audit",
        repaired.alias("repaired"),
    )


def _gaps(rows: Column) -> Column:
    turns = F.array_distinct(F.filter(F.transform(rows, lambda r: r["turn"]), lambda t: t.isNotNull()))
    return F.coalesce(F.array_max(turns) - F.array_min(turns) + 1 - F.size(turns), F.lit(0)).cast("bigint")


def _faulty(rows: Column, kind: str) -> Column:
    return F.size(F.filter(rows, lambda r: r["fault"] == kind)).cast("bigint")


def _letter(row: Column) -> Column:
    role = F.substring(row["role"], 1, 1)
    role = F.when(role.isin("s", "u", "a"), role).otherwise("x")
    gone = F.coalesce(row["fault"].isin("blank", "duplicate"), F.lit(False))
    return F.when(gone, MUST_GO).when(row["fault"] == "truncated", F.upper(role)).otherwise(role)


def _repaired_turn(role: Column, source: Column) -> Column:
    row = F.get("rows", source - 1)
    return F.struct(F.coalesce(role, row["role"]).alias("role"), F.coalesce(row["text"], F.lit("")).alias("text"))


def _illegal_neighbours(rows: Column) -> Column:
    initials = F.transform(rows, lambda r: F.substring(r["role"], 1, 1))
    pairs = F.greatest(F.size(rows) - 1, F.lit(0))
    neighbours = F.zip_with(F.slice(initials, 1, pairs), F.slice(initials, 2, pairs), lambda a, b: F.concat(a, b))
    return F.size(F.filter(neighbours, lambda n: ~n.isin("su", "ua", "au"))).cast("bigint")
