"""Exact duplicates through an extendible-hash index kept in shared files.

The index has one entry for each distinct text. A directory maps the leading bits of a
text's 64-bit hash to a bucket. It starts with one slot and doubles as long as a bucket
holds more than its share; only overfull buckets are split, so several slots may point to
the same bucket. Each bucket is a folder of Parquet files under the shared working
folder, which any executor can read again after a loss.

Entries are built by tasks that each own a range of the hash space. Texts that share a
hash are chained: the grouping that builds the entries compares their bytes, so
different texts never merge. Copies are combined before the shuffle, and a group of any
size arrives as one row per input task.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.common import keep_rows, text_hash, whole_text
from ledgerflow.session import cut_lineage, work_dir

# Distinct texts per bucket that the directory aims at, and the most times it doubles.
# The directory has at most 2**MAX_DEPTH slots; fuller buckets stay correct, only larger.
BUCKET_TEXTS = 200_000
MAX_DEPTH = 12


def directory(counts: dict[int, int], capacity: int = BUCKET_TEXTS, max_depth: int = MAX_DEPTH) -> list[int]:
    """The bucket of every slot, from the number of entries for each value of the
    leading ``max_depth`` bits."""
    full = [counts.get(slot, 0) for slot in range(2**max_depth)]
    buckets = {0: (0, 2**max_depth)}  # bucket -> its range of finest slots
    slots, depth = [0], 0
    while depth < max_depth and any(sum(full[a:b]) > capacity for a, b in buckets.values()):
        slots, depth = [b for b in slots for _ in (0, 1)], depth + 1
        for bucket, (start, end) in list(buckets.items()):
            if sum(full[start:end]) > capacity and end - start > 1:
                middle, new = (start + end) // 2, len(buckets)
                buckets[bucket], buckets[new] = (start, middle), (middle, end)
                width = 2 ** (max_depth - depth)
                for slot in range(middle // width, end // width):
                    slots[slot] = new
    return slots


@dataclass(frozen=True)
class TextIndex:
    """Entries (bucket, text_hash, text_sha256, keep_id, group_size), one per text."""

    entries: DataFrame
    slots: list[int]
    path: str


def text_keys(docs: DataFrame) -> dict[str, Column]:
    return {"text_hash": text_hash(), "text_sha256": F.sha2(whole_text(), 256)}


def build_index(docs: DataFrame, capacity: int = BUCKET_TEXTS) -> TextIndex:
    """Index every text of ``docs``. NULL counts as the empty text; the entry names the
    largest ``doc_id`` of its rows, NULL when none of them has one."""
    spark = docs.sparkSession
    texts = docs.select("doc_id", whole_text().alias("text"))
    # Equal hashes chain in one task, where the grouping compares the texts themselves.
    chained = texts.groupBy(F.xxhash64("text").alias("text_hash"), "text").agg(
        F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")
    )
    chains = cut_lineage(
        chained.select("text_hash", F.sha2("text", 256).alias("text_sha256"), "keep_id", "group_size")
    )
    finest = F.shiftrightunsigned("text_hash", 64 - MAX_DEPTH).cast("int")
    counts = {r.slot: r["count"] for r in chains.groupBy(finest.alias("slot")).count().collect()}
    slots = directory(counts, capacity)
    width = 2**MAX_DEPTH // len(slots)
    buckets = spark.createDataFrame([(i, slots[i // width]) for i in range(2**MAX_DEPTH)], "slot int, bucket int")
    path = work_dir(spark, "text_index")
    placed = chains.withColumn("slot", finest).join(F.broadcast(buckets), "slot").drop("slot")
    placed.repartition("bucket").write.partitionBy("bucket").parquet(path)
    schema = "text_hash long, text_sha256 string, keep_id long, group_size long, bucket int"
    return TextIndex(spark.read.schema(schema).parquet(path), slots, path)


def exact_groups(docs: DataFrame) -> DataFrame:
    """One row per document: (doc_id, keep_id, group_size, kept, text_sha256).

    Of equal texts, the row with the largest ``doc_id`` is kept. If that id repeats with
    the same text, all its rows say ``kept``; a group without any id says it of all.
    """
    entries = build_index(docs).entries.select(
        F.col("text_hash").alias("_hash"), F.col("text_sha256").alias("_sha"), "keep_id", "group_size"
    )
    rows = docs.select("doc_id", *[c.alias(n) for n, c in text_keys(docs).items()])
    found = rows.join(entries, (rows["text_hash"] == entries["_hash"]) & (rows["text_sha256"] == entries["_sha"]))
    return found.select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )


def drop_exact_copies(docs: DataFrame) -> DataFrame:
    """The documents with one row for each text, all columns unchanged.

    The row with the largest ``doc_id`` stays; if its id repeats with the same text, one of
    those rows does.
    """
    entries = build_index(docs).entries
    return keep_rows(docs, entries.select(F.col("keep_id").alias("doc_id"), "text_hash"))
