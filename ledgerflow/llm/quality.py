"""A text quality classifier: logistic regression on hashed word n-grams.

Tokens are runs of letters and digits, or runs of punctuation, in lower case. Features are
single tokens and pairs of neighbours, hashed into a fixed number of weights; a token that
repeats its predecessor adds one common feature, since the words of such runs are rarely
seen twice. Their counts are scaled to length one, so a text of any length gets a
comparable score.

Training follows the regularised leader, one document at a time, over a bounded sample of
labelled documents in one task. Scoring is a sparse dot product per document.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.common import in_fold, unit_hash
from ledgerflow.llm.tokens import LETTERS_AND_MARKS, LOWER, byte_arrays, mix, token_hashes

FEATURE_BITS = 18
# The most labelled documents that training reads.
SAMPLE_DOCS = 8_000
THRESHOLD = 0.7
_REPEAT = np.uint64(1)


def features(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(indices, values) of a text given as bytes. Index 0 is the constant."""
    tokens = token_hashes(text, LETTERS_AND_MARKS, LOWER)
    pairs = mix(tokens[:-1] * np.uint64(3) + tokens[1:])
    repeats = np.full(np.count_nonzero(tokens[:-1] == tokens[1:]), _REPEAT)
    grams = np.concatenate((tokens, pairs, mix(repeats))) >> np.uint64(64 - FEATURE_BITS)
    index, counts = np.unique(grams, return_counts=True)
    values = counts / max(np.sqrt(np.square(counts, dtype=float).sum()), 1.0)
    return np.concatenate(([0], index.astype(np.int64) + 1)), np.concatenate(([0.3], values))


def _chance(total: float) -> float:
    return 1 / (1 + np.exp(-np.clip(total, -35, 35)))


def train(texts: list[np.ndarray], labels: np.ndarray, rate: float = 0.5, l1: float = 0.02, l2: float = 0.1, passes: int = 4) -> np.ndarray:
    """Weights after ``passes`` rounds of follow-the-regularised-leader updates."""
    z, n = np.zeros(2**FEATURE_BITS + 1), np.zeros(2**FEATURE_BITS + 1)

    def weights(at):
        w = (np.sign(z[at]) * l1 - z[at]) / ((1 + np.sqrt(n[at])) / rate + l2)
        return np.where(np.abs(z[at]) <= l1, 0.0, w)

    rows = [features(t) for t in texts]
    for _ in range(passes):
        for (at, x), label in zip(rows, labels):
            w = weights(at)
            gradient = (_chance(w @ x) - label) * x
            step = (np.sqrt(n[at] + gradient**2) - np.sqrt(n[at])) / rate
            z[at] += gradient - step * w
            n[at] += gradient**2
    return weights(slice(None)).astype(np.float32)


def _train_sample(table: pa.Table) -> pa.Table:
    order = np.argsort(table["draw"].to_numpy(), kind="stable")
    table = table.take(pa.array(order))
    texts = list(byte_arrays(table["text"].combine_chunks()))
    weights = train(texts, table["label"].to_numpy())
    used = np.flatnonzero(weights)
    return pa.table({"at": pa.array(used, pa.int32()), "weight": pa.array(weights[used], pa.float32())})


def fit(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE_DOCS) -> np.ndarray:
    """Learn from the labelled documents: ``labels`` has (doc_id, label), 0 or 1.

    Labels that are NULL, that name no document or that contradict each other are left
    out. At most ``sample`` documents are read, drawn by their ids. Without any, every
    score is one half.
    """
    agreed = (
        labels.where("doc_id is not null and label is not null")
        .groupBy("doc_id")
        .agg(F.min("label").alias("label"), F.max("label").alias("_most"))
        .where("label = _most")
    )
    drawn = agreed.select("doc_id", "label", unit_hash("doc_id", 5).alias("draw")).orderBy("draw", "doc_id").limit(sample)
    drawn = drawn.withColumnRenamed("doc_id", "_id")
    # At most ``sample`` short rows, so they can be sent to every task.
    rows = docs.select("doc_id", "text").join(F.broadcast(drawn), F.col("doc_id") == F.col("_id")).select("text", "label", "draw", F.lit(0).alias("model"))
    found = rows.groupBy("model").applyInArrow(_train_sample, "at int, weight float").toArrow()
    weights = np.zeros(2**FEATURE_BITS + 1, dtype=np.float32)
    weights[found["at"].to_numpy()] = found["weight"].to_numpy()
    return weights


def scorer(docs: DataFrame, weights: np.ndarray) -> Callable[[Column], Column]:
    """A column function that scores texts from 0 to 1; NULL scores as an empty text."""
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        w = shared.value
        totals = [w[at] @ x for at, x in map(features, byte_arrays(texts))]
        return pa.array(_chance(np.array(totals, dtype=float)), pa.float64())

    return score


def quality_scores(docs: DataFrame, labels: DataFrame, folds: int = 4, fold: int = 2) -> DataFrame:
    """One row per document: (doc_id, held_out, score, predicted).

    Labels of the documents in ``fold`` are never learned from. ``predicted`` is 1 when
    the score reaches 0.7.
    """
    weights = fit(docs, labels.where(~in_fold(folds, fold)))
    scored = docs.select("doc_id", in_fold(folds, fold).alias("held_out"), scorer(docs, weights)(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def keep_good_texts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents whose score reaches the threshold, all columns unchanged."""
    weights = fit(docs, labels)
    return docs.where(scorer(docs, weights)(F.col("text")) >= THRESHOLD)
