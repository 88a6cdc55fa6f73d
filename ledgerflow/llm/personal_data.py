"""Personal data: rules for known forms, and contexts learned from what they find.

Rules find e-mail addresses, IP addresses, card and phone numbers. These seeds induce
lexical patterns: the two words in front of them. Patterns and the identifiers that
follow them form a graph. A pattern is as good as the share of its occurrences that lead
to good instances, an instance as good as its best pattern, seeds being certain; a few
rounds settle the scores. Patterns that score high and follow enough different seeds mark
what comes after them as personal data of the same kind, whatever its form.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow.llm.common import text_hash, whole_text
from ledgerflow.session import cut_lineage, drop_scratch

KINDS = ("email", "ip", "card", "phone")
# Different seeds a pattern must precede, the share of its occurrences that must lead to seeds
# for it to be scored at all, the score it needs and the rounds of scoring.
SUPPORT = 5
SEED_SHARE = 0.2
CONFIDENCE = 0.7
ROUNDS = 3
# The most patterns that are sent to all tasks; further ones take further passes.
PATTERNS_PER_PASS = 100_000

_LOCAL_CHARS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_BEFORE = re.compile(r"([^\x20\x09-\x0D]+)[\x20\x09-\x0D]+([^\x20\x09-\x0D]+)[\x20\x09-\x0D]*\Z")
_WORD = re.compile(r"[^\x20\x09-\x0D]+")
_EDGES = ".,;:!?()[]{}<>\"'"
_LOOK_BACK = 200


def passes_luhn(digits: str) -> bool:
    values = [int(d) for d in digits[::-1]]
    return sum(values[::2] + [2 * v - 9 * (v > 4) for v in values[1::2]]) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in _LOCAL_CHARS:
            start -= 1
        domain = _DOMAIN.match(text, at) if start < at else None
        if domain:
            end = domain.end()
            yield start, end
        at = text.find("@", max(at + 1, end))


def rule_spans(text: str) -> list[tuple[int, int, str]]:
    """(start, end, kind) of all matches, by start and then in the order of the kinds."""
    spans = [(a, b, "email") for a, b in _emails(text)]
    for m in _IP.finditer(text):
        parts = [part.lstrip("0") or "0" for part in m[0].split(".")]
        if all(len(part) <= 3 and int(part) <= 255 for part in parts):
            spans.append((*m.span(), "ip"))
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 14 <= len(digits) <= 19 and passes_luhn(digits):
            spans.append((*m.span(), "card"))
    if "+" in text:
        for m in _PHONE.finditer(text):
            if 10 <= sum(c.isdigit() for c in m[0]) <= 15:
                spans.append((*m.span(), "phone"))
    return sorted(spans, key=lambda s: (s[0], KINDS.index(s[2])))


def context(text: str, start: int) -> str | None:
    """The two words in front of a position, in lower case; None if there are fewer."""
    found = _BEFORE.search(text, max(start - _LOOK_BACK, 0), start)
    return f"{found[1]} {found[2]}".lower() if found else None


_SPAN = T.StructType(
    [
        T.StructField("start", T.IntegerType()),
        T.StructField("end", T.IntegerType()),
        T.StructField("kind", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("pattern", T.StringType()),
    ]
)
_ARROW_SPAN = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.string()), ("value", pa.string()), ("pattern", pa.string())])


@F.arrow_udf(T.ArrayType(_SPAN))
def _rule_spans(texts: pa.Array) -> pa.Array:
    found = []
    for value in texts:
        text = value.as_py() or ""
        found.append([(a, b, kind, text[a:b], context(text, a)) for a, b, kind in rule_spans(text)])
    return pa.array([[dict(zip(("start", "end", "kind", "value", "pattern"), s)) for s in spans] for spans in found], pa.list_(_ARROW_SPAN))


def pattern_hits(text: str, patterns: frozenset[str]) -> list[tuple[int, int, str]]:
    """(start, end, pattern) of each word that follows one of the patterns. Punctuation
    around the word is left out."""
    low = _WORD.findall(text.lower())
    at = [i + 2 for i, pair in enumerate(zip(low, low[1:])) if " ".join(pair) in patterns and i + 2 < len(low)]
    if not at:
        return []
    # Lower case neither adds nor removes spaces, so these are the same words.
    places = [m.span() for m in _WORD.finditer(text)]
    hits = []
    for i in at:
        start, end = places[i]
        core = text[start:end]
        start += len(core) - len(core.lstrip(_EDGES))
        core = core.strip(_EDGES)
        if core:
            hits.append((start, start + len(core), f"{low[i - 2]} {low[i - 1]}"))
    return hits


def whole_hits(text: str, patterns: frozenset[str]) -> list[tuple[int, int, str]]:
    """``pattern_hits``, where a word that begins what a rule finds stands for all of it."""
    hits = pattern_hits(text, patterns)
    ends: dict[int, int] = {}
    for start, end, _ in rule_spans(text) if hits else ():
        ends.setdefault(start, end)
    return [(start, ends.get(start, end), pattern) for start, end, pattern in hits]


def _occurrences(docs: DataFrame, patterns: list[str]) -> DataFrame:
    """(pattern, total): how often each pattern occurs in front of a word. Each task adds up its own
    texts, so word pairs as common as "of the" cost one row a task."""
    shared = docs.sparkSession.sparkContext.broadcast(frozenset(patterns))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: Counter[str] = Counter()
        for batch in batches:
            for value in batch.column(0):
                low = _WORD.findall((value.as_py() or "").lower())
                totals.update(pair for pair in map(" ".join, zip(low, low[1:])) if pair in shared.value)
        yield pa.RecordBatch.from_arrays([pa.array(totals.keys(), pa.string()), pa.array(totals.values(), pa.int64())], ["pattern", "n"])

    return docs.select("text").mapInArrow(count, "pattern string, n bigint").groupBy("pattern").agg(F.sum("n").alias("total"))


def _followers(docs: DataFrame, patterns: list[str]) -> DataFrame:
    """(doc_id, text_hash, start, end, pattern, value) of what follows the patterns."""
    shared = docs.sparkSession.sparkContext.broadcast(frozenset(patterns))
    names = ("start", "end", "pattern", "value")
    kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("pattern", pa.string()), ("value", pa.string())]))

    @F.arrow_udf("array<struct<start:int,end:int,pattern:string,value:string>>")
    def follow(texts: pa.Array) -> pa.Array:
        whole = (value.as_py() or "" for value in texts)
        return pa.array([[dict(zip(names, (*hit, text[hit[0] : hit[1]]))) for hit in whole_hits(text, shared.value)] for text in whole], kind)

    return docs.select("doc_id", text_hash().alias("text_hash"), F.inline(follow(F.col("text"))))


def score_patterns(seeds: DataFrame, followers: DataFrame, rounds: int = ROUNDS) -> DataFrame:
    """(pattern, kind, score) from ``seeds`` (pattern, kind, value) and ``followers`` (pattern, value)."""
    edges = cut_lineage(followers.groupBy("pattern", "value").count())
    totals = edges.groupBy(F.col("pattern").alias("_p")).agg(F.sum("count").alias("total"))
    kinds = seeds.select(F.col("pattern").alias("_of"), "kind").distinct()
    known = seeds.select(F.col("value").alias("_v"), F.col("kind").alias("_k")).distinct().withColumn("_sure", F.lit(1.0))
    graph = edges.join(kinds, edges["pattern"] == kinds["_of"]).join(totals, F.col("pattern") == totals["_p"])
    graph = graph.join(known, (graph["value"] == known["_v"]) & (graph["kind"] == known["_k"]), "left")
    graph = cut_lineage(graph.select("pattern", "kind", "value", "count", "total", F.coalesce("_sure", F.lit(0.0)).alias("sure")))
    scored = graph.withColumn("belief", F.col("sure"))
    for _ in range(rounds):
        patterns = scored.groupBy("pattern", "kind").agg((F.sum(F.col("belief") * F.col("count")) / F.max("total")).alias("score"))
        patterns = cut_lineage(patterns)
        rated = graph.join(patterns.withColumnsRenamed({"pattern": "_p", "kind": "_k"}), (F.col("pattern") == F.col("_p")) & (F.col("kind") == F.col("_k")))
        best = rated.groupBy(F.col("value").alias("_v"), F.col("kind").alias("_kind")).agg(F.max("score").alias("best"))
        scored = graph.join(best, (graph["value"] == best["_v"]) & (graph["kind"] == best["_kind"])).withColumn("belief", F.greatest("sure", "best"))
    drop_scratch(edges)
    return patterns


def _in_passes(docs: DataFrame, patterns: DataFrame, search: Callable[[DataFrame, list[str]], DataFrame]) -> DataFrame | None:
    """What ``search`` finds for all patterns, a bounded number of them at a time; None without any."""
    names = [r.pattern for r in patterns.orderBy("pattern").toLocalIterator()]
    passes = [search(docs, names[i : i + PATTERNS_PER_PASS]) for i in range(0, len(names), PATTERNS_PER_PASS)]
    return cut_lineage(reduce(DataFrame.unionByName, passes)) if passes else None


def find_personal_data(docs: DataFrame, support: int = SUPPORT, confidence: float = CONFIDENCE) -> DataFrame:
    """One row per document: (doc_id, text_hash, rule_spans, learned_spans).

    Spans are (start, end, kind) in characters. Learned spans never overlap those of the
    rules. NULL texts count as empty. Rows with the same id and text count as one.
    """
    found = docs.select("doc_id", text_hash().alias("text_hash"), _rule_spans(F.col("text")).alias("spans"))
    found = cut_lineage(found.dropDuplicates(["doc_id", "text_hash"]))
    seeds = found.select(F.inline("spans")).where("pattern is not null").select("pattern", "kind", "value")
    common = seeds.groupBy("pattern", "kind").agg(F.count_distinct("value").alias("n")).where(F.col("n") >= support)
    common = cut_lineage(common.select("pattern").distinct())
    totals = _in_passes(docs, common, _occurrences)
    learned, followers = None, None
    if totals is not None:
        led = seeds.groupBy(F.col("pattern").alias("_led")).agg(F.count(F.lit(1)).alias("seeds"))
        common = totals.join(led, totals["pattern"] == led["_led"]).where(F.col("seeds") >= SEED_SHARE * F.col("total"))
        common = cut_lineage(common.select("pattern"))
        followers = _in_passes(docs, common, _followers)
    if followers is not None:
        kept = seeds.join(common, "pattern", "left_semi")
        good = score_patterns(kept, followers).where(F.col("score") >= confidence).withColumnRenamed("pattern", "_p")
        hits = followers.join(good, followers["pattern"] == good["_p"])
        learned = hits.groupBy(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash")).agg(
            F.array_sort(F.collect_set(F.struct("start", "end", "kind"))).alias("_more")
        )
    plain = F.transform("spans", lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind")))
    if learned is None:
        return found.select("doc_id", "text_hash", plain.alias("rule_spans"), F.slice(plain, 1, 0).alias("learned_spans"))
    both = found.join(learned, found["doc_id"].eqNullSafe(learned["_id"]) & (found["text_hash"] == learned["_hash"]), "left")
    free = F.filter("_more", lambda m: ~F.exists("spans", lambda s: (s["start"] < m["end"]) & (m["start"] < s["end"])))
    return both.select("doc_id", "text_hash", plain.alias("rule_spans"), F.coalesce(free, F.slice(plain, 1, 0)).alias("learned_spans"))


def _listed(spans) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _count(kind: str) -> Column:
    return F.size(F.filter("rule_spans", lambda s: s["kind"] == kind)).cast("long")


def personal_data_report(docs: DataFrame) -> DataFrame:
    """One row per document: how many of each kind the rules found, a digest of these
    spans, and all spans as ``kind:start:end`` with the end exclusive."""
    found = find_personal_data(docs)
    counts = [_count(kind).alias(f"n_{kind}") for kind in KINDS]
    order = F.array(*[F.lit(k) for k in KINDS])
    ranked = F.transform(
        F.concat("rule_spans", "learned_spans"),
        lambda s: F.struct(s["start"].alias("start"), F.array_position(order, s["kind"]).alias("rank"), s["end"].alias("end"), s["kind"].alias("kind")),
    )
    return found.select(
        "doc_id", *counts, F.sha2(_listed("rule_spans"), 256).alias("base_sha256"), _listed(F.array_sort(ranked)).alias("spans"), F.size("learned_spans").alias("n_learned")
    )
