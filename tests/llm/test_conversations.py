"""Shared beginnings, chat formatting and repair, each against a plain version on small rows.

All conversations here are made up for the tests.
"""

import hashlib
import heapq
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from ledgerflow.llm.chat_format import fold_events, format_conversations, formatted_text, loss_text, read_turns
from ledgerflow.llm.conversation_repair import cheapest_repair, repair_conversations, rule_repairs
from ledgerflow.llm.grammar import Rope, compress, learn_rules
from ledgerflow.llm.prefix_trie import conversation_tries

TURNS = "conv_id bigint, turn bigint, role string, text string"
EVENTS = "conv_id bigint, seq bigint, message bigint, role string, kind string, text string"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


# -- shared beginnings ----------------------------------------------------------------------------


def plain_trie(conversations):
    members = defaultdict(list)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    nodes = {}
    for prefix in sorted(members, key=len, reverse=True):
        below = [p for p in members if len(p) == len(prefix) + 1 and p[: len(prefix)] == prefix]
        saved = (len(members[prefix]) - 1) * len(prefix[-1][1]) if prefix else 0
        ends = sorted(c for c in members[prefix] if len(conversations[c]) == len(prefix))
        nodes[prefix] = (
            min(members[prefix]), len(prefix), min(members[prefix[:-1]]) if prefix else None, len(members[prefix]), len(below),
            sum(nodes[p][5] for p in below) or 1, saved + sum(nodes[p][6] for p in below), sha(",".join(map(str, ends))),
        )
    return sorted(nodes.values(), key=repr)


@pytest.mark.parametrize("stretch_rows", [1, 2, 5, 100_000])
def test_tries_equal_a_plain_version_however_sequences_are_cut(spark, stretch_rows):
    draw = random.Random(4)
    conversations = {c: [(draw.choice("ua"), draw.choice(["", "a", "bb", "é\n"])) for _ in range(draw.randrange(6))] for c in range(-20, 60)}
    conversations |= {c: [("u", "hello"), ("a", "hi"), ("u", "bye")] for c in range(100, 160)}
    rows = [(c, 10 * i, *turn) for c, turns in conversations.items() for i, turn in enumerate(turns)]
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id bigint")
    found = conversation_tries(spark.createDataFrame(rows, TURNS), ids, stretch_rows)
    assert sorted(map(tuple, found.collect()), key=repr) == plain_trie(conversations)


def test_tries_of_odd_rows(spark):
    rows = [(1, None, None, None), (1, 2, "user", "x"), (2, 0, "", ""), (2, 2, "user", "x"), (None, 1, "user", "lost")]
    table = spark.createDataFrame(rows, TURNS).withColumns({"key": F.lit(1), "n": F.lit(2), "entry": F.lit(3)})
    found = {r.depth: r for r in conversation_tries(table).collect()}
    assert [found[d].n_convs for d in (0, 1, 2)] == [2, 2, 2] and found[0].saved_chars == 1
    assert conversation_tries(table.limit(0)).count() == 0


# -- chat formatting ------------------------------------------------------------------------------


def test_events_fold_into_final_messages(spark):
    log = [
        (1, 1, 0, "user", "delta", "wrong"),
        (1, 2, 0, "user", "edit", "Right"),
        (1, 3, 1, "assistant", "delta", "first try"),
        (1, 4, 1, "assistant", "regenerate", None),
        (1, 5, 1, "assistant", "delta", "Ye"),
        (1, 6, 1, "assistant", "delta", "s."),
        (1, 6, 1, "assistant", "delta", "s."),
        (1, 7, 0, "user", None, "!"),
        (2, None, None, None, "delta", None),
    ]
    draw = random.Random(1)
    draw.shuffle(log)
    found = sorted(map(tuple, fold_events(spark.createDataFrame(log, EVENTS)).collect()), key=repr)
    assert found == [(1, 0, "user", "Right!"), (1, 1, "assistant", "Yes."), (2, None, "", "")]


def test_formatted_conversations_read_back_whatever_texts_say(spark):
    marks = ["### ", "####### x", "</turn>", "<\\/turn>", "\\", "\\\\###", "</turn>\n### user: hi</turn>\n", "", "#", "a: b", "\U0001f600\r\n", "x" * 50_000]
    messages = [(0, i, i, ("user", "assistant", "odd: \\role")[i % 3], "delta", text) for i, text in enumerate(marks)]
    out = format_conversations(spark.createDataFrame(messages, EVENTS).withColumn("nth", F.lit("kept out")))
    row = out.select(formatted_text().alias("text"), loss_text().alias("loss")).withColumn("turns", read_turns(F.col("text"))).first()
    assert [tuple(t) for t in row["turns"]] == [(m[3], m[5]) for m in messages]
    assert row["loss"] == "".join(m[5] for m in messages if m[3] == "assistant")
    assert row["text"].count("###") == row["text"].count("</turn>") == len(marks)
    assert format_conversations(spark.createDataFrame([], EVENTS)).count() == 0


# -- repair ---------------------------------------------------------------------------------------

FOLLOW = {0: {"s": 1, "u": 2}, 1: {"u": 2}, 2: {"a": 3}, 3: {"u": 2}}


def plain_repair(letters):
    """Search all edits of one row after the other, cheapest first."""
    ways, seen = [(0, "", 0, 0)], set()
    while True:
        cost, audit, row, state = heapq.heappop(ways)
        if row == len(letters) and state in (0, 3):
            return cost, audit
        if (row, state) in seen:
            continue
        seen.add((row, state))
        for role, end in FOLLOW[state].items():
            if role != "s":
                heapq.heappush(ways, (cost + 5, audit + "I", row, end))
            if row < len(letters) and letters[row] != "-":
                stays = cost + 5 * letters[row].isupper()
                if letters[row].lower() == role:
                    heapq.heappush(ways, (stays, audit + "K", row + 1, end))
                elif role != "s":
                    heapq.heappush(ways, (stays + 1, audit + "R", row + 1, end))
        if row < len(letters):
            heapq.heappush(ways, (cost + 2, audit + "D", row + 1, state))


def test_grammar_repairs_equal_a_plain_search(spark):
    draw = random.Random(9)
    logs = ["".join(draw.choices("suaxSUAX-", (1, 9, 9, 1, 1, 2, 2, 1, 2), k=draw.randrange(25))) for _ in range(400)]
    rules = learn_rules(spark.createDataFrame([(x,) for x in logs], "sequence string"))
    short = compress(logs, rules)
    assert sum(map(len, short)) < sum(map(len, logs)) / 2
    repairs = rule_repairs(rules)
    assert [cheapest_repair(x, repairs) for x in short] == [plain_repair(x) for x in logs]


def test_ropes_compare_like_the_texts_they_stand_for():
    draw = random.Random(2)
    texts = ["".join(draw.choices("KR", k=draw.randrange(12))) for _ in range(60)]

    def rope(text):
        cut = draw.randrange(len(text)) if len(text) > 1 else 0
        return rope(text[:cut]) + rope(text[cut:]) if cut else Rope.of(text)

    ropes = [rope(t) for t in texts]
    assert list(map(str, ropes)) == texts
    assert all((a < b) == (s < t) for a, s in zip(ropes, texts) for b, t in zip(ropes, texts))


def test_repaired_conversations(spark):
    turns = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hi."), (1, 2, "assistant", "Hello."), (1, 2, "assistant", "Hello."), (1, 5, "user", "Bye "),
        (2, None, "user", "One."), (2, 4, "user", "Two! \n"), (2, 4, None, None),
    ]
    ids = spark.createDataFrame([(1,), (2,), (3,)], "conv_id bigint")
    table = spark.createDataFrame(turns, TURNS).withColumns({"fault": F.lit("x"), "said": F.lit("y"), "rows": F.lit(0)})
    found = {r.conv_id: r for r in repair_conversations(table, ids).collect()}
    one, two, three = found[1], found[2], found[3]
    assert (one.gaps, one.blank, one.duplicate, one.truncated, one.illegal) == (2, 0, 1, 1, 1)
    assert (one.cost, one.audit) == (4, "KKKDD")
    assert [tuple(t) for t in one.repaired] == [("system", "Be kind."), ("user", "Hi."), ("assistant", "Hello.")]
    assert (two.blank, two.cost, two.audit) == (1, 3, "KDR")
    assert [tuple(t) for t in two.repaired] == [("user", "One."), ("assistant", "Two! \n")]
    assert (three.gaps, three.cost, three.audit, three.repaired) == (0, 0, "", [])
    assert repair_conversations(table.limit(0)).count() == 0
