"""Training text from chat event logs: fold the events into messages, then render them.

A chat service logs what happened, not what the conversation came to: pieces of an answer as
they stream in, edits, and answers that were thrown away and generated again. Folding the log
in order gives the final messages, and a template writes them as one text, in which a loss
mask marks what the assistant said.

Everything runs as Spark expressions. A log that is already partitioned by conversation is not
shuffled again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.llm.common import whole_text

# Event kinds: ``delta`` appends its text to the message, ``edit`` replaces the message by its
# text, ``regenerate`` clears the message for the deltas that follow.
DELTA, EDIT, REGENERATE = "delta", "edit", "regenerate"

# A turn is written ``### role: text</turn>`` and a line break.
HEAD, HEAD_END, TURN_END = "### ", ": ", "</turn>\n"
LOSS_ROLE = "assistant"


def escape(text: Column) -> Column:
    """Text in which neither ``###`` nor ``</turn>`` occurs; ``unescape`` gives it back."""
    text = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    text = F.replace(text, F.lit("</turn>"), F.lit("<\\/turn>"))
    return F.regexp_replace(text, "#(?=##)", "#\\\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def fold_events(events: DataFrame) -> DataFrame:
    """The final messages of event logs: ``conv_id``, ``message``, ``role``, ``text``.

    ``events`` holds ``conv_id``, ``seq``, ``message`` (the message's place in the conversation),
    ``role``, ``kind`` and ``text``; other columns are ignored. Events of a message apply in the
    order of ``seq``, missing numbers first, ties by kind, role and text. Events delivered twice (equal in all these columns)
    count once. A NULL text is empty, a NULL or unknown kind is a delta. The role is that of the
    message's first event, empty if NULL. Rows without ``conv_id`` form one conversation.
    """
    log = events.select(
        "conv_id", "message", "seq", "role", F.coalesce("kind", F.lit(DELTA)).alias("kind"), whole_text().alias("text")
    )
    message = Window.partitionBy("conv_id", "message")
    in_order = message.orderBy("seq", "kind", "role", "text")
    resets = F.col("kind").isin(EDIT, REGENERATE)
    # What a reset overwrote goes first, so long histories of edits are never gathered.
    live = (
        log.withColumns({"nth": F.dense_rank().over(in_order), "role": F.first("role").over(in_order)})
        .withColumn("last_reset", F.max(F.when(resets, F.col("nth"))).over(message))
        .where("last_reset IS NULL OR nth >= last_reset")
    )
    said = F.when(F.col("kind") == REGENERATE, "").otherwise(F.col("text"))
    pieces = F.array_distinct(F.sort_array(F.collect_list(F.struct("nth", said.alias("text")))))
    return live.groupBy("conv_id", "message").agg(
        F.coalesce(F.min("role"), F.lit("")).alias("role"),
        F.array_join(F.transform(pieces, lambda e: e["text"]), "").alias("text"),
    )


def render(messages: DataFrame) -> DataFrame:
    """One row for each conversation: ``conv_id`` and ``segments``, an array of (``text``, ``loss``).

    The segments in order are the formatted conversation; those with ``loss`` are the escaped
    texts of the assistant, which a model should learn to write. Messages go by ``message``,
    missing numbers first.
    """
    learn = F.col("role") == LOSS_ROLE
    head = F.concat(F.lit(HEAD), F.replace(escape(F.col("role")), F.lit(":"), F.lit("\\:")), F.lit(HEAD_END))
    parts = F.array(
        F.struct(head.alias("text"), F.lit(False).alias("loss")),
        F.struct(escape(F.col("text")).alias("text"), learn.alias("loss")),
        F.struct(F.lit(TURN_END).alias("text"), F.lit(False).alias("loss")),
    )
    rows = messages.select("conv_id", F.struct("message", parts.alias("parts")).alias("row"))
    in_order = F.sort_array(F.collect_list("row"))
    return rows.groupBy("conv_id").agg(F.flatten(F.transform(in_order, lambda r: r["parts"])).alias("segments"))


def format_conversations(events: DataFrame) -> DataFrame:
    """Event logs as formatted conversations (see ``fold_events`` and ``render``)."""
    return render(fold_events(events))


def formatted_text(segments: Column | str = "segments") -> Column:
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def loss_text(segments: Column | str = "segments") -> Column:
    """What the loss mask covers, unescaped."""
    return unescape(F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: s["text"]), ""))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation, read from its text alone: an array of (role, text)."""
    turn = r"(?s)^### ([^\\:]*+(?:\\.[^\\:]*+)*+): (.*)"

    def parse(chunk: Column) -> Column:
        return F.struct(
            unescape(F.regexp_extract(chunk, turn, 1)).alias("role"), unescape(F.regexp_extract(chunk, turn, 2)).alias("text")
        )

    # The last piece is what follows the last turn's end: nothing.
    chunks = F.split(formatted, TURN_END)
    return F.transform(F.slice(chunks, 1, F.size(chunks) - 1), parse)
