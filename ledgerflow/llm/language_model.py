"""Log-probabilities of whole texts under a recurrent language model and word counts.

The recurrent model knows about a thousand frequent words and says how likely each of
them, or some other word, comes next. Which other word it is follows from its count in all
training texts.

The recurrent model learns from every training text. They are dealt out to a few rounds; in
each, every task goes on from the same weights with the texts it holds, and the mean of what
the tasks learned, weighted by words, begins the next round.

One pass over the texts scores them and hands out their rarer words, packed into arrays by
ranges of the word's hash. One task per range then counts its words and returns each
text's share. Frequent words, whose lists would be long, are counted in place instead.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm import gru
from ledgerflow.llm.common import in_fold, unit_hash
from ledgerflow.llm.tokens import LOWER, WORDS, byte_arrays, token_hashes
from ledgerflow.session import cut_lineage, drop_scratch

# Passes over parts of the training texts, after each of which the tasks' weights are averaged.
ROUNDS = 4
# Words that a task lays out at once to learn from, and weights that one task averages.
WORDS_AT_ONCE = 2_000_000
AVERAGED_AT_ONCE = 64
# A word is looked at for the vocabulary where it makes up this share of a batch of texts, so
# the counts that choose the vocabulary are too low by at most this share of all words.
LEAST_SHARE = 1 / 50_000
# Characters of text whose rarer words one task counts.
RANGE_CHARS = 32_000_000
TEXTS_AT_ONCE = 4_000
_UNSEEN = 0.1


def word_ids(hashes: np.ndarray, vocabulary: np.ndarray) -> np.ndarray:
    """Ids from 2 on for the words of the sorted ``vocabulary``, ``OTHER`` for the rest."""
    if not len(vocabulary):
        return np.full(len(hashes), gru.OTHER, dtype=np.int16)
    at = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
    return np.where(vocabulary[at] == hashes, at + 2, gru.OTHER).astype(np.int16)


def _frequent_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The frequent words of each batch with their counts; NULL stands for all its other words."""
    for batch in batches:
        hashes = [token_hashes(text, WORDS, LOWER) for text in byte_arrays(batch["text"])]
        words, counts = np.unique(np.concatenate(hashes or [np.empty(0, np.uint64)]), return_counts=True)
        often = counts >= counts.sum() * LEAST_SHARE
        found = pa.array([*words[often].view(np.int64), None], pa.int64())
        yield pa.RecordBatch.from_pydict({"word": found, "n": np.append(counts[often], counts[~often].sum())})


def _known_ids(shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = (word_ids(token_hashes(text, WORDS, LOWER), shared.value) for text in byte_arrays(batch["text"]))
            closed = pa.array([np.append(ids, np.int16(gru.END)).tobytes() for ids in texts], pa.binary())
            yield pa.RecordBatch.from_arrays([batch["round"], closed], names=["round", "ids"])

    return run


def _pack(model: dict[str, np.ndarray]) -> bytes:
    return b"".join(weights.tobytes() for weights in model.values())


def _unpack(data: bytes, shapes: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
    ends = np.cumsum([w.size for w in shapes.values()])
    parts = np.split(np.frombuffer(data, np.float32), ends[:-1])
    return {name: part.reshape(w.shape) for (name, w), part in zip(shapes.items(), parts)}


def _learn(shared, rate: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, texts, waiting, learned = shared.value, [], 0, 0
        for ids in (np.frombuffer(i.as_py(), np.int16) for batch in batches for i in batch["ids"]):
            texts.append(ids)
            waiting += len(ids)
            if waiting >= WORDS_AT_ONCE:
                model, texts, waiting, learned = gru.train(model, texts, rate), [], 0, learned + waiting
        if learned + waiting:
            yield pa.RecordBatch.from_pydict({"n": [learned + waiting], "weights": [_pack(gru.train(model, texts, rate))]})

    return run


def _average(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total, weights = 0, 0.0
    for n, data in ((n.as_py(), data.as_py()) for batch in batches for n, data in zip(batch["n"], batch["weights"])):
        total, weights = total + n, weights + n * np.frombuffer(data, np.float32).astype(float)
    if total:
        yield pa.RecordBatch.from_pydict({"n": [total], "weights": [(weights / total).astype(np.float32).tobytes()]})


def fit(texts: DataFrame) -> dict[str, np.ndarray]:
    """The recurrent model and its vocabulary, from all of ``texts`` (doc_id, text)."""
    broadcast, packed = texts.sparkSession.sparkContext.broadcast, "n long, weights binary"
    counts = cut_lineage(texts.select("text").mapInArrow(_frequent_words, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")))
    chosen = counts.where("word is not null").orderBy(F.desc("n"), "word").limit(gru.WORDS - 2).collect()
    found = sorted((r.word % 2**64, r.n) for r in chosen)
    vocabulary = np.array([word for word, _ in found], np.uint64)
    seen = np.zeros(gru.WORDS)
    seen[2 : len(found) + 2] = [n for _, n in found]
    seen[gru.OTHER] = (counts.agg(F.sum("n")).first()[0] or 0) - seen.sum()
    seen[gru.END] = texts.count()
    model = gru.start(seen)

    dealt = texts.select("text", F.floor(unit_hash("doc_id", 11) * ROUNDS).cast("int").alias("round"))
    known = cut_lineage(dealt.mapInArrow(_known_ids(broadcast(vocabulary)), "round int, ids binary"))
    for n in range(ROUNDS):
        learned = cut_lineage(known.where(F.col("round") == n).select("ids").mapInArrow(_learn(broadcast(model), 0.02 / (n + 1) ** 0.5), packed))
        tasks = learned.count()
        while tasks > 1:
            tasks = -(-tasks // AVERAGED_AT_ONCE)
            learned = cut_lineage(learned.repartition(tasks).mapInArrow(_average, packed))
        for row in learned.collect():  # one row, none if the round had no texts
            model = _unpack(row.weights, model)
    drop_scratch(counts, known)
    return model | {"vocabulary": vocabulary}


# A row has either the figures of one text or the rarer words of one range.
_PASS = (
    "row long, doc_id long, held_out boolean, n_tokens long, n_other long, model double, ids binary, times binary,"
    " range int, words binary, owners binary, counts binary"
)
_ARROW_PASS = pa.schema(
    [
        ("row", pa.int64()), ("doc_id", pa.int64()), ("held_out", pa.bool_()), ("n_tokens", pa.int64()), ("n_other", pa.int64()),
        ("model", pa.float64()), ("ids", pa.binary()), ("times", pa.binary()),
        ("range", pa.int32()), ("words", pa.binary()), ("owners", pa.binary()), ("counts", pa.binary()),
    ]
)


def _rows(columns: dict) -> pa.RecordBatch:
    size = len(next(iter(columns.values())))
    return pa.RecordBatch.from_arrays([pa.array(columns.get(f.name, [None] * size), f.type) for f in _ARROW_PASS], schema=_ARROW_PASS)


def _score_and_deal(shared, ranges: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, next_row = shared.value, TaskContext.get().partitionId() << 36
        # Parts of a batch, to keep the arrays of one step small.
        for batch in (b.slice(at, TEXTS_AT_ONCE) for b in batches for at in range(0, b.num_rows, TEXTS_AT_ONCE)):
            held = batch["held_out"].to_numpy(zero_copy_only=False)
            ids, figures, rare = [], {"ids": [], "times": [], "n_other": []}, []
            for i, text in enumerate(byte_arrays(batch["text"])):
                hashes = token_hashes(text, WORDS, LOWER)
                known = word_ids(hashes, model["vocabulary"])
                ids.append(np.append(known, np.int16(gru.END)))
                used, times = np.unique(ids[-1], return_counts=True)
                figures["ids"].append(used[used != gru.OTHER].tobytes())
                figures["times"].append(times[used != gru.OTHER].astype(np.int32).tobytes())
                others, times = np.unique(hashes[known == gru.OTHER], return_counts=True)
                figures["n_other"].append(int(times.sum()))
                # Words of held-out texts are looked up but not counted: their counts are negative.
                rare.append((others, np.full(len(others), i, np.int32), times * (-1 if held[i] else 1)))
            if not ids:
                continue
            rows = np.arange(next_row, next_row + len(ids))
            next_row += len(ids)
            yield _rows(
                figures | {"row": rows, "doc_id": batch["doc_id"], "held_out": held, "n_tokens": [len(t) for t in ids], "model": gru.score(model, ids)}
            )
            words, owners, counts = (np.concatenate(part) for part in zip(*rare))
            places = (words >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32)
            order = np.argsort(places, kind="stable")
            ends = np.searchsorted(places[order], np.arange(ranges + 1))
            parts = [order[a:b] for a, b in zip(ends[:-1], ends[1:])]
            filled = [i for i, part in enumerate(parts) if len(part)]
            if filled:
                yield _rows(
                    {
                        "range": filled,
                        "row": [int(rows[0])] * len(filled),
                        "words": [words[parts[i]].tobytes() for i in filled],
                        "owners": [owners[parts[i]].tobytes() for i in filled],
                        "counts": [counts[parts[i]].astype(np.int32).tobytes() for i in filled],
                    }
                )

    return run


def _whole(table: pa.Table, name: str, kind: type) -> np.ndarray:
    return np.concatenate([np.frombuffer(x.as_py(), kind) for x in table[name]])


def _count_range(table: pa.Table) -> pa.Table:
    """Of the words of one range: sums of log counts and known words for the texts of each
    batch, one row per batch. Row -1 has the range's different words and all its words."""
    words, counts, owners = _whole(table, "words", np.uint64), _whole(table, "counts", np.int32), _whole(table, "owners", np.int32)
    _, which = np.unique(words, return_inverse=True)
    seen = np.bincount(which, weights=np.maximum(counts, 0))
    times, found = np.abs(counts), seen[which]
    logs, known = times * np.log10(found + _UNSEEN), times * (found > 0)
    rows = {"row": [-1], "owners": [b""], "logs": [np.array([np.count_nonzero(seen)], float).tobytes()], "known": [np.array([seen.sum()], np.int64).tobytes()]}
    ends = np.cumsum([len(x.as_py()) // 4 for x in table["owners"]])
    for row, start, end in zip(table["row"].to_pylist(), np.concatenate(([0], ends[:-1])), ends):
        texts, at = np.unique(owners[start:end], return_inverse=True)
        rows["row"].append(row)
        rows["owners"].append(texts.tobytes())
        rows["logs"].append(np.bincount(at, weights=logs[start:end]).tobytes())
        rows["known"].append(np.bincount(at, weights=known[start:end]).astype(np.int64).tobytes())
    return pa.table(rows)


def _add_up(table: pa.Table) -> pa.Table:
    """The sums of each text of one batch over all ranges."""
    texts, at = np.unique(_whole(table, "owners", np.int32), return_inverse=True)
    logs, known = (np.bincount(at, weights=_whole(table, name, kind)) for name, kind in (("logs", np.float64), ("known", np.int64)))
    return pa.table({"_row": texts + np.int64(table["row"][0].as_py()), "_logs": logs, "_known": known.astype(np.int64)})


def _frequent_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(gru.WORDS, dtype=np.int64)
    for batch in batches:
        for ids, times in zip(batch["ids"], batch["times"]):
            total[np.frombuffer(ids.as_py(), np.int16)] += np.frombuffer(times.as_py(), np.int32)
    yield pa.RecordBatch.from_pydict({"id": np.arange(gru.WORDS), "n": total})


def score_texts(docs: DataFrame, folds: int = 10, fold: int = 0) -> DataFrame:
    """One row per document: (doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score).

    Tokens are words with A-Z in lower case and one end per text. ``base_score`` is the
    log10-probability by counts alone, ``score`` by the recurrent model. Texts in ``fold``
    are scored but never learned from. NULL counts as the empty text, which is one end.
    """
    texts = docs.select("doc_id", in_fold(folds, fold).alias("held_out"), "text")
    model = fit(texts.where("not held_out"))
    chars = docs.agg(F.sum(F.length("text"))).first()[0] or 0
    ranges = chars // RANGE_CHARS + 1
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(model)
    passed = cut_lineage(texts.mapInArrow(_score_and_deal(shared, ranges), _PASS))
    own = passed.where("range is null")
    dealt = passed.where("range is not null").select("range", "row", "words", "owners", "counts")
    shares = cut_lineage(dealt.groupBy("range").applyInArrow(_count_range, "row long, owners binary, logs binary, known binary"))

    frequent = own.where("not held_out").select("ids", "times").mapInArrow(_frequent_counts, "id long, n long").groupBy("id").sum("n")
    seen = np.zeros(gru.WORDS)
    for r in frequent.collect():  # one row for each word of the model
        seen[r[0]] = r[1]
    other_types, other_tokens = 0.0, 0
    for r in shares.where("row = -1").select("logs", "known").toLocalIterator():  # one row per range
        other_types += float(np.frombuffer(r.logs, float)[0])
        other_tokens += int(np.frombuffer(r.known, np.int64)[0])
    tokens = int(seen.sum()) + other_tokens
    types = np.count_nonzero(seen) + other_types
    whole = float(np.log10(tokens + _UNSEEN * (types + 1)))
    rest = float(np.log10(other_tokens + _UNSEEN * (other_types + 1)))

    @F.arrow_udf("logs double, known long")
    def frequent_part(ids: pa.Array, times: pa.Array) -> pa.Array:
        logs, known = [], []
        for i, t in zip(ids, times):
            i, t = np.frombuffer(i.as_py(), np.int16), np.frombuffer(t.as_py(), np.int32)
            logs.append(float(t @ np.log10(seen[i] + _UNSEEN)))
            known.append(int(t @ (seen[i] > 0)))
        return pa.StructArray.from_arrays([pa.array(logs, pa.float64()), pa.array(known, pa.int64())], ["logs", "known"])

    sums = shares.where("row >= 0").groupBy("row").applyInArrow(_add_up, "_row long, _logs double, _known long")
    scored = own.select("row", "doc_id", "held_out", "n_tokens", "n_other", "model", frequent_part("ids", "times").alias("_part"))
    joined = scored.join(sums, scored["row"] == sums["_row"], "left")
    logs = F.coalesce("_logs", F.lit(0.0))
    return joined.select(
        "doc_id",
        "held_out",
        "n_tokens",
        (F.col("_part.known") + F.coalesce("_known", F.lit(0))).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("_part.logs") + logs - F.col("n_tokens") * whole).alias("base_score"),
        (F.col("model") / float(np.log(10)) + logs - F.col("n_other") * rest).alias("score"),
    )
