"""Benchmark decontamination with spaced seeds.

A seed is a hash of some words of a ten-word window; a mask says which. The words that a
mask leaves out may differ, so a passage with replaced words still shares seeds with its
original. Seeds of all documents meet those of the benchmark in an equi-join. Around
each hit the two texts are aligned, and thirteen words in a row must agree but for a few
replaced ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.common import text_hash, whole_text

# Six of ten words count in each mask. Wherever two words of a stretch are replaced, one of the
# masks fits into the stretch without meeting them.
MASKS = ("1110100101", "1001110011")
SPAN = 10
STRETCH = 13
# Windows of a text that are laid out at once.
BLOCK = 10_000
# Words of a stretch that may be replaced.
REPLACED = 2
# Benchmark seeds up to this number are sent to every task; more are joined by shuffle.
BROADCAST_SEEDS = 2_000_000


def _words(text: Column) -> Column:
    """Hashes of the lower-case words of a text."""
    words = F.array_remove(F.split(F.lower(text), r"[\x20\x09-\x0D]+"), "")
    return F.transform(words, lambda w: F.xxhash64(w))


def _seeds(texts: DataFrame) -> DataFrame:
    """``at`` and ``seed`` for each window and mask, in place of the ``words`` of ``texts``."""
    others = [c for c in texts.columns if c != "words"]
    # Blocks overlap by all but one word of a window, so no window is lost between them.
    starts = F.sequence(F.lit(1), F.size("words") - SPAN + 1, F.lit(BLOCK))
    blocks = F.transform(starts, lambda start: F.slice("words", start, BLOCK + SPAN - 1))
    blocks = texts.where(F.size("words") >= SPAN).select(*others, F.posexplode(blocks).alias("_block", "_words"))
    # The block beside itself, each time one word later: one row holds the words of a window.
    later = [F.slice("_words", i + 1, F.size("_words") - SPAN + 1).alias(f"w{i}") for i in range(SPAN)]
    windows = blocks.select(*others, "_block", F.posexplode(F.arrays_zip(*later)).alias("_at", "_w"))
    masked = [[f"_w.w{i}" for i, kept in enumerate(mask) if kept == "1"] for mask in MASKS]
    seeds = F.array(*[F.xxhash64(F.lit(n), *words) for n, words in enumerate(masked)])
    return windows.select(*others, (F.col("_block") * BLOCK + F.col("_at")).alias("at"), F.explode(seeds).alias("seed"))


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, text_hash, item_id, start, words): each document and benchmark item that share a passage.

    ``start`` is the number of the document's word where the item would begin (negative if
    its beginning is missing), ``words`` how many of the item's words are found in place.
    Items shorter than thirteen words must be found whole but for the replaced words;
    those shorter than ten are too short to tell from chance and are not looked for.
    """
    items = benchmark.select("item_id", _words(whole_text()).alias("words")).where("item_id is not null").distinct()
    known = _seeds(items.withColumn("_item", F.col("words"))).withColumnsRenamed({"seed": "_seed", "at": "_at"})
    if known.count() <= BROADCAST_SEEDS:
        known = F.broadcast(known)
    texts = docs.select("doc_id", text_hash().alias("text_hash"), _words(whole_text()).alias("words"))
    start = F.col("at") - F.col("_at")
    # The document's words in place of the item's, NULL where the document has none.
    aligned = F.transform("_item", lambda w, i: F.coalesce(F.when(F.col("start") + i >= 0, F.get("words", F.col("start") + i)) == w, F.lit(False)).cast("int"))
    met = _seeds(texts).join(known, F.col("seed") == F.col("_seed"))
    met = met.select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"), "item_id", start.alias("start"), "_at", "_item").distinct()
    # The few texts with a hit are read again for their words.
    both = texts.join(met, texts["doc_id"].eqNullSafe(met["_id"]) & (texts["text_hash"] == met["_hash"]))
    hits = both.select("doc_id", "text_hash", "item_id", "start", "_at", aligned.alias("equal"))
    length = F.least(F.size("equal"), F.lit(STRETCH))
    first = F.greatest(F.col("_at") + SPAN - length, F.lit(0))
    last = F.least(F.col("_at"), F.size("equal") - length)
    fits = F.exists(
        F.sequence(F.least(first, last), F.greatest(first, last)),
        lambda s: F.aggregate(F.slice("equal", s + 1, length), F.lit(0), lambda n, e: n + e) >= length - REPLACED,
    )
    found = hits.where(fits).withColumn("words", F.aggregate("equal", F.lit(0), lambda n, e: n + e))
    best = found.groupBy("doc_id", "text_hash", "item_id").agg(F.max_by("start", F.col("words") - F.col("start") / 1e9).alias("start"), F.max("words").alias("words"))
    return best


def drop_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that share no passage with the benchmark, all columns unchanged."""
    leaks = find_leaks(docs, benchmark).select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash")).distinct()
    return docs.join(leaks, docs["doc_id"].eqNullSafe(leaks["_id"]) & (text_hash() == leaks["_hash"]), "left_anti")
