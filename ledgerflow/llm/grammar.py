"""A grammar of frequent pairs, and the cheapest repairs of its rules.

``learn_rules`` compresses short symbol sequences as Re-Pair does: the most frequent
neighbours become one new symbol, again and again. ``Repairs`` then works out, once for each
rule, the cheapest way to repair what the rule stands for, between any two states of the turn
order. Every sequence that contains the rule uses that result.
"""

from __future__ import annotations

from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.session import cut_lineage, drop_scratch

# New symbols come from Unicode's private use area, one character each.
FIRST_SYMBOL = 0xE000
# A rule of the last round stands for up to 2 ** ROUNDS letters.
ROUNDS, PAIRS_PER_ROUND = 8, 512


def learn_rules(sequences: DataFrame) -> list[tuple[str, str]]:
    """Rules (pair, symbol) for the strings in ``sequence``, to be applied in this order.

    In each round Spark counts neighbours over all distinct sequences, and the most frequent pairs,
    a bounded number, come to the driver. Rounds end early when no pair occurs twice. The bounds
    limit the compression alone: a sequence keeps the symbols that no rule covers.
    """
    rules: list[tuple[str, str]] = []
    current = cut_lineage(sequences.where(F.length("sequence") > 1).select("sequence").distinct())
    for _ in range(ROUNDS):
        pairs = current.select(F.explode(F.regexp_extract_all("sequence", F.lit("(?=(..))"), 1)).alias("pair"))
        top = pairs.groupBy("pair").count().where("count > 1").orderBy(F.desc("count"), "pair").limit(PAIRS_PER_ROUND)
        new = [(row["pair"], chr(FIRST_SYMBOL + len(rules) + i)) for i, row in enumerate(top.collect())]
        if not new:
            break
        rules += new
        shorter = F.pandas_udf(lambda s, new=new: pd.Series(compress(list(s), new), dtype=object), "string")
        following = cut_lineage(current.select(shorter("sequence").alias("sequence")).where(F.length("sequence") > 1))
        drop_scratch(current)
        current = following
    drop_scratch(current)
    return rules


def compress(sequences: list[str], rules: list[tuple[str, str]]) -> list[str]:
    """Replace pairs by their symbols in all sequences at once; none may hold a line break."""
    if not sequences:
        return []
    text = "\n".join(sequences)
    for pair, symbol in rules:
        text = text.replace(pair, symbol)
    return text.split("\n")


_BASE, _PRIME = 1_000_003, (1 << 61) - 1


@dataclass(frozen=True, slots=True, eq=False)
class Rope:
    """Text as a tree of shared parts, with a fingerprint that finds where two texts differ."""

    length: int
    mark: int
    power: int
    text: str = ""
    left: Rope | None = None
    right: Rope | None = None

    @classmethod
    def of(cls, text: str) -> Rope:
        mark = 0
        for letter in text:
            mark = (mark * _BASE + ord(letter)) % _PRIME
        return cls(len(text), mark, pow(_BASE, len(text), _PRIME), text)

    def __add__(self, other: Rope) -> Rope:
        if not self.length:
            return other
        if not other.length:
            return self
        mark = (self.mark * other.power + other.mark) % _PRIME
        return Rope(self.length + other.length, mark, self.power * other.power % _PRIME, "", self, other)

    def __str__(self) -> str:
        out, rest = [], [self]
        while rest:
            part = rest.pop()
            if part.left is None:
                out.append(part.text)
            else:
                rest += [part.right, part.left]
        return "".join(out)

    def __lt__(self, other: Rope) -> bool:
        mine, others = [self], [other]
        while mine and others:
            a, b = mine.pop(), others.pop()
            if a.length == b.length and a.mark == b.mark:
                continue
            if a.left is None and b.left is None:
                size = min(len(a.text), len(b.text))
                if a.text[:size] != b.text[:size]:
                    return a.text < b.text
                mine += [Rope.of(a.text[size:])] if len(a.text) > size else []
                others += [Rope.of(b.text[size:])] if len(b.text) > size else []
            elif b.left is None or (a.left is not None and a.length >= b.length):
                mine += [a.right, a.left]
                others.append(b)
            else:
                mine.append(a)
                others += [b.right, b.left]
        return bool(others)


# A transfer matrix: {(state before, state after): (cost, audit)}, without impossible pairs.
Matrix = dict[tuple[int, int], tuple[int, Rope]]


def times(a: Matrix, b: Matrix) -> Matrix:
    """The min-plus product: the cheapest way through both, the ASCII-least audit among equals.

    Equally cheap audits of the same rows never begin one another, so the choice for a part is
    right whatever follows it.
    """
    out: Matrix = {}
    for (start, middle), (cost, audit) in a.items():
        for (again, end), (more, rest) in b.items():
            if again == middle:
                best, total = out.get((start, end)), cost + more
                if best is None or total <= best[0]:
                    way = audit + rest
                    if best is None or total < best[0] or way < best[1]:
                        out[start, end] = total, way
    return out
