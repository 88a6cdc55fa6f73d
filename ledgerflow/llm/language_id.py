"""Language identification by compression.

For every language, a piece of its texts serves as a raw-content dictionary for zstandard.
A text is compressed with each dictionary in turn; the language that makes it smallest
wins. Only letters count: they are put in lower case, and whatever separates them becomes
one space. Long texts are compressed in blocks, so that the dictionary counts to the last
line. The margin over the runner-up tells how sure the choice is; equal sizes are told
apart by a slower compression that finds shorter matches.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.llm.common import in_fold, unit_hash, whole_text
from ledgerflow.llm.tokens import LETTER, LETTERS_AND_MARKS, LOWER, byte_arrays

# Bytes of text per language, the most bytes one document gives to them, the bytes that
# are compressed at a time and the documents per language that are looked at.
DICTIONARY_BYTES = 64 * 1024
SAMPLE_BYTES = 512
BLOCK_BYTES = 8 * 1024
SAMPLE_DOCS = 160
MIN_MARGIN = 0.01
UNKNOWN = "und"

_PLAIN = dict(window_log=17, write_checksum=False, write_content_size=False, write_dict_id=False)
_FAST = dict(chain_log=15, hash_log=15, search_log=3, min_match=4, strategy=zstandard.STRATEGY_GREEDY, **_PLAIN)
_FINE = dict(chain_log=16, hash_log=16, search_log=5, min_match=3, target_length=16, strategy=zstandard.STRATEGY_BTOPT, **_PLAIN)
_LETTERS = np.where(LETTERS_AND_MARKS == LETTER, LOWER, 32).astype(np.uint8)
_LETTERS[48:58] = 32


def letters(text: np.ndarray) -> np.ndarray:
    """Lower-case letters of a text in UTF-8 bytes, runs of anything else as one space."""
    plain = _LETTERS[text]
    blank = plain == 32
    return plain[~(blank & np.concatenate(([False], blank[:-1])))]


def learn_dictionaries(docs: DataFrame, sample: int = SAMPLE_DOCS) -> dict[str, bytes]:
    """A dictionary for each value of ``lang``, most frequent first, from at most ``sample``
    documents drawn by their ids. Texts that are NULL or have no letter teach nothing."""
    known = docs.where("lang is not null and text is not null").select(
        "lang", "text", unit_hash("doc_id", 7).alias("draw"), unit_hash("doc_id", 8).alias("place")
    )
    counts = known.groupBy("lang").count().collect()
    if not counts:
        return {}
    # A draw low enough to leave about four times the documents needed of each language.
    enough = F.create_map(*[F.lit(x) for r in counts for x in (r.lang, min(1.0, 4.0 * sample / r["count"]))])
    likely = known.where(F.col("draw") <= enough[F.col("lang")]).where(F.col("text").rlike(r"\p{L}"))
    # A piece from anywhere in the text: openings are often alike or in another language.
    start = F.floor(F.col("place") * F.greatest(F.length("text") - SAMPLE_BYTES + 1, F.lit(1))).cast("int") + 1
    pieces = likely.select("lang", F.substr("text", start, F.lit(SAMPLE_BYTES)).alias("text"), "draw")
    first = Window.partitionBy("lang").orderBy("draw", "text")
    drawn = pieces.withColumn("nth", F.row_number().over(first)).where(F.col("nth") <= sample)
    texts: dict[str, list[str]] = {r.lang: [] for r in sorted(counts, key=lambda r: (-r["count"], r.lang))}
    for row in drawn.orderBy("lang", "nth").collect():
        texts[row.lang].append(row.text)
    joined = {lang: letters(np.frombuffer("\n".join(t).encode(), np.uint8)) for lang, t in texts.items() if t}
    return {lang: data[:DICTIONARY_BYTES].tobytes() for lang, data in joined.items()}


def compressors(dictionaries: dict[str, bytes], settings: dict) -> list[zstandard.ZstdCompressor]:
    made, settings = [], zstandard.ZstdCompressionParameters(**settings)
    for data in dictionaries.values():
        own = zstandard.ZstdCompressionDict(data, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        own.precompute_compress(compression_params=settings)
        made.append(zstandard.ZstdCompressor(compression_params=settings, dict_data=own))
    return made


def compressed_sizes(text: np.ndarray, tools: list[zstandard.ZstdCompressor]) -> list[int]:
    blocks = [text[i : i + BLOCK_BYTES] for i in range(0, len(text), BLOCK_BYTES)]
    return [sum(len(tool.compress(block)) for block in blocks) for tool in tools]


def identify_languages(docs: DataFrame, dictionaries: dict[str, bytes]) -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` and ``sure`` (columns of these names are
    replaced).

    The score is the share of bytes that the best dictionary saves against the runner-up,
    scaled so that ten percent or more counts as 1. ``sure`` is false when the margin is
    narrow. Texts that are NULL or have no letter are ``und`` with score 0, as is all
    text when no dictionary was learned.
    """
    names = list(dictionaries)
    shared = docs.sparkSession.sparkContext.broadcast(dictionaries)

    @F.arrow_udf("lang string, margin double")
    def best(texts: pa.Array) -> pa.Array:
        fast, fine = (compressors(shared.value, s) for s in (_FAST, _FINE))
        langs, margins = [], []
        for text in map(letters, byte_arrays(texts)):
            sizes = compressed_sizes(text, fast)
            if sizes.count(min(sizes)) > 1:
                sizes = [size + part / 1e6 for size, part in zip(sizes, compressed_sizes(text, fine))]
            order = sorted(range(len(sizes)), key=sizes.__getitem__)
            langs.append(names[order[0]])
            margins.append(1 - sizes[order[0]] / max(sizes[order[1]], 1) if len(order) > 1 else 1.0)
        return pa.StructArray.from_arrays([pa.array(langs, pa.string()), pa.array(margins, pa.float64())], ["lang", "margin"])

    kept = [F.col(f"`{c}`") for c in docs.columns if c not in ("lang_pred", "score", "sure")]
    if not names:
        return docs.select(*kept, F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"), F.lit(False).alias("sure"))
    worded = whole_text().rlike(r"\p{L}")
    found = docs.select(*kept, worded.alias("_worded"), best(F.col("text")).alias("_best"))
    return found.select(
        *kept,
        F.when(F.col("_worded"), F.col("_best.lang")).otherwise(UNKNOWN).alias("lang_pred"),
        F.when(F.col("_worded"), F.least(F.col("_best.margin") * 10, F.lit(1.0))).otherwise(0.0).alias("score"),
        (F.col("_worded") & (F.col("_best.margin") >= MIN_MARGIN)).alias("sure"),
    )


def predicted_languages(docs: DataFrame, folds: int = 3, fold: int = 1) -> DataFrame:
    """One row per document: (doc_id, held_out, lang_pred, score, sure). Documents in
    ``fold`` are never learned from."""
    dictionaries = learn_dictionaries(docs.where(~in_fold(folds, fold)))
    found = identify_languages(docs.select("doc_id", "text"), dictionaries)
    return found.select("doc_id", in_fold(folds, fold).alias("held_out"), "lang_pred", "score", "sure")
