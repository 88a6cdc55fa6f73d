"""Near duplicates by ProbMinHash.

A text is the set of its runs of five words, weighted by how often each occurs. Every run
sends out arrivals of its own Poisson process, each to one slot of the signature, and a
slot belongs to the run that reaches it first. Two texts agree in a slot with the
probability Jaccard similarity of their weights. Runs stop sending once their next arrival
comes later than the last slot was taken.

Texts that agree in a whole band of slots are candidates, as are texts of the same groups
that share rare runs; their similarity is then computed from the whole texts, and links join
texts into classes.

Texts are known by a 64-bit hash, so equal texts are one text from the start.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow.llm.candidates import linked_components, shared_bands
from ledgerflow.llm.common import keep_rows, text_hash
from ledgerflow.llm.tokens import LOWER, WORDS, byte_arrays, mix, shingles, token_hashes
from ledgerflow.session import cut_lineage, drop_scratch

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS, ROWS = 20, 4
_STEP = np.uint64(0xD1342543DE82EF95)


def weighted_shingles(text: np.ndarray) -> np.ndarray:
    """The hash of every run of five words, repeats included, sorted."""
    return np.sort(shingles(token_hashes(text, WORDS, LOWER), SHINGLE_WORDS))


def signature(elements: np.ndarray, weights: np.ndarray, slots: int = BANDS * ROWS) -> np.ndarray:
    """The element that reaches each slot first."""
    first, owner = np.full(slots, np.inf), np.zeros(slots, dtype=np.uint64)
    times, sender = np.zeros(len(elements)), elements
    while len(elements):
        sender = sender + _STEP
        draw = mix(sender)
        times = times - np.log1p(-(draw >> np.uint64(11)).astype(float) / 2**53) / weights
        slot = (mix(draw) % np.uint64(slots)).astype(np.int64)
        np.minimum.at(first, slot, times)
        won = first[slot] == times
        owner[slot[won]] = elements[won]
        early = times < first.max()
        elements, sender, weights, times = elements[early], sender[early], weights[early], times[early]
    return owner


def band_keys(text: np.ndarray) -> np.ndarray:
    elements, weights = np.unique(weighted_shingles(text), return_counts=True)
    if not len(elements):
        return np.empty(0, dtype=np.int64)
    rows = signature(elements, weights.astype(float)).reshape(BANDS, ROWS)
    keys = np.arange(BANDS, dtype=np.uint64)
    for column in rows.T:
        keys = mix(keys * _STEP + column)
    return keys.view(np.int64)


def probability_jaccard(a: np.ndarray, b: np.ndarray) -> float:
    """Probability Jaccard similarity of two sorted arrays of shingles with repeats."""
    (ea, wa), (eb, wb) = (np.unique(x, return_counts=True) for x in (a, b))
    common, at_a, at_b = np.intersect1d(ea, eb, assume_unique=True, return_indices=True)
    if not len(common):
        return float(len(ea) == len(eb))
    x, y = wa[at_a].astype(float), wb[at_b].astype(float)
    order = np.argsort(x / y, kind="stable")
    x, y = x[order], y[order]
    # For element d: the sum over all others of max(x_i / x_d, y_i / y_d).
    above = wa.sum() - x.sum() + np.cumsum(x[::-1])[::-1]
    below = wb.sum() - y.sum() + np.concatenate(([0.0], np.cumsum(y)[:-1]))
    return float(np.sum(1 / (above / x + below / y)))


@F.arrow_udf(T.ArrayType(T.LongType()))
def _bands(texts: pa.Array) -> pa.Array:
    return pa.array([band_keys(t) for t in byte_arrays(texts)], pa.list_(pa.int64()))


@F.arrow_udf(T.BinaryType())
def _shingles(texts: pa.Array) -> pa.Array:
    # 32 bits tell the shingles of two texts apart.
    return pa.array([np.sort(weighted_shingles(t).astype(np.uint32)).tobytes() for t in byte_arrays(texts)], pa.binary())


@F.arrow_udf(T.ArrayType(T.StructType([T.StructField("element", T.IntegerType()), T.StructField("share", T.DoubleType())])))
def _shares(contents: pa.Array) -> pa.Array:
    found = [np.unique(np.frombuffer(x.as_py(), np.int32), return_counts=True) for x in contents]
    ends = np.cumsum([0, *(len(elements) for elements, _ in found)])
    elements = np.concatenate([e for e, _ in found] or [np.empty(0, np.int32)])
    shares = np.concatenate([n / max(n.sum(), 1) for _, n in found] or [np.empty(0)])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays([pa.array(elements), pa.array(shares)], ["element", "share"]))


@F.arrow_udf(T.DoubleType())
def _similarity(a: pa.Array, b: pa.Array) -> pa.Array:
    pairs = zip(*([np.frombuffer(x.as_py(), np.uint32) for x in side] for side in (a, b)))
    return pa.array([probability_jaccard(x, y) for x, y in pairs], pa.float64())


def similar_texts(docs: DataFrame, least: float = SIMILARITY) -> DataFrame:
    """(node, component): text hashes of texts that are near copies of others."""
    members = shared_bands(docs.select(text_hash().alias("item"), F.explode(_bands(F.col("text"))).alias("band")).distinct())
    # The texts of all candidates, one row each, as shingles.
    owners = docs.select("doc_id", text_hash().alias("text_hash")).groupBy("text_hash").agg(F.min("doc_id").alias("doc_id"))
    wanted = owners.join(members.select(F.col("item").alias("text_hash")).distinct(), "text_hash", "left_semi")
    texts = keep_rows(docs.select("doc_id", "text"), wanted)
    contents = cut_lineage(texts.select(text_hash().alias("item"), _shingles(F.col("text")).alias("shingles")))
    left, right = (contents.select(F.col("item").alias(f"_{end}"), F.col("shingles").alias(f"_of_{end}")) for end in ("a", "b"))

    def confirm(pairs: DataFrame) -> DataFrame:
        both = pairs.join(left, pairs["a"] == left["_a"]).join(right, pairs["b"] == right["_b"])
        return both.where(_similarity("_of_a", "_of_b") >= least).select("a", "b")

    elements = contents.select("item", F.inline(_shares("shingles")))
    found = linked_components(members, lambda _: elements, confirm, least)
    drop_scratch(members, contents)
    return found


def _classes(docs: DataFrame, least: float) -> tuple[DataFrame, DataFrame]:
    """(doc_id, text_hash, class) per document and (class, class_id, class_size, keep_hash)."""
    found = similar_texts(docs, least)
    rows = docs.select("doc_id", text_hash().alias("text_hash"))
    placed = rows.join(found, rows["text_hash"] == found["node"], "left").select(
        "doc_id", "text_hash", F.coalesce("component", "text_hash").alias("class")
    )
    placed = cut_lineage(placed)
    heads = placed.groupBy(F.col("class").alias("_class")).agg(
        F.min("doc_id").alias("class_id"),
        F.count(F.lit(1)).alias("class_size"),
        F.coalesce(F.min_by("text_hash", "doc_id"), F.min("text_hash")).alias("keep_hash"),
    )
    return placed, cut_lineage(heads)


def near_duplicate_classes(docs: DataFrame, least: float = SIMILARITY) -> DataFrame:
    """One row per document: (doc_id, class_id, class_size).

    Documents linked by similarities of at least ``least`` share a class, named by its
    smallest ``doc_id`` (NULL when none has one). NULL texts count as empty; empty texts
    are copies of one another and of nothing else.
    """
    placed, heads = _classes(docs, least)
    return placed.join(heads, placed["class"] == heads["_class"]).select("doc_id", "class_id", "class_size")


def drop_near_copies(docs: DataFrame, least: float = SIMILARITY) -> DataFrame:
    """The documents with one row for each class of near copies: the one with the smallest
    ``doc_id``, all columns unchanged."""
    _, heads = _classes(docs, least)
    return keep_rows(docs, heads.select(F.col("class_id").alias("doc_id"), F.col("keep_hash").alias("text_hash")))
