"""Mixing the sources of a corpus to target weights by entropy balancing.

Every source gets a target number of words. Among all document rates that reach the
targets and stay within the allowed number of copies, the ones closest to "each document
once" in relative entropy are exponentials of the document's size,
``min(most, exp(tilt * size / mean size))``, with one tilt per source. The tilts solve
the convex dual: each Newton step is one aggregation over the counts of documents per
source and size, kept within a bracket that shrinks in every step, so it always ends.

Rates become whole copies by adding a number drawn from the document's id and rounding
down. Shifting these draws along the unit interval changes what a source gets by a
little; one pass over the sizes tries a grid of shifts and keeps, for each source, the one
whose words come nearest to the target. A document's copies then depend on its own row
and its source's few figures alone, so no text is shuffled and reruns agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.llm.common import WORD, free_name, unit_hash, whole_text
from ledgerflow.session import cut_lineage, drop_scratch

WEIGHTS = (3, 1, 2)
SHARE = 1.5
MOST_COPIES = 2
TOLERANCE = 1e-4
SHIFTS = 64
_SEED = 17


def document_size() -> Column:
    return F.regexp_count(whole_text(), F.lit(WORD)).cast("long")


def source_targets(sizes: DataFrame, weights=WEIGHTS, share: float = SHARE, most: float = MOST_COPIES) -> DataFrame:
    """(source, source_size, target, mean_size, least_size) for each source of ``sizes``.

    Sources weigh ``weights`` in turn, by code point with NULL last, and share ``share``
    times all words. No target exceeds ``most`` times the source's size; what that leaves
    over is shared among the others by weight.
    """
    per_source = sizes.groupBy("source").agg(
        F.sum("size").alias("source_size"),
        F.avg(F.when(F.col("size") > 0, F.col("size"))).alias("mean_size"),
        F.min(F.when(F.col("size") > 0, F.col("size"))).alias("least_size"),
    )
    # One row per source from here on: these windows see no documents.
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place % len(weights) + 1).cast("int"))
    capped = per_source.withColumn("weight", weight).withColumn("cap", F.col("source_size") * float(most))
    by_need = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_need.rowsBetween(Window.unboundedPreceding, -1)
    onward = by_need.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.orderBy(F.lit(1)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    left = F.sum("source_size").over(everything) * share - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    levels = capped.withColumn("_level", left / F.sum("weight").over(onward))
    # From the first source that stays below its cap on, the level is the same for all.
    held = levels.withColumn("_open", F.when(F.col("_level") * F.col("weight") < F.col("cap"), F.col("_level")))
    level = F.first("_open", ignorenulls=True).over(by_need.rowsBetween(Window.unboundedPreceding, 0))
    target = F.coalesce(F.least(level * F.col("weight"), F.col("cap")), F.col("cap"))
    return held.select("source", "source_size", target.alias("target"), "mean_size", "least_size")


def _rate(size: str, most: float, figures: str = "") -> Column:
    power = F.col(f"{figures}tilt") * F.col(size) / F.coalesce(F.col(f"{figures}mean_size"), F.lit(1.0))
    return F.exp(F.least(power, F.log(F.lit(float(most)))))


def solve_tilts(sizes: DataFrame, targets: DataFrame, most: float = MOST_COPIES) -> DataFrame:
    """``targets`` with the ``tilt`` at which each source's rates reach its target."""
    counts = cut_lineage(sizes.where("size > 0").groupBy(F.col("source").alias("_s"), "size").count())
    unit = F.coalesce(F.col("mean_size") / F.col("least_size"), F.lit(1.0))
    ratio = F.col("target") / F.greatest(F.col("source_size"), F.lit(1))
    state = cut_lineage(
        targets.withColumns(
            {
                "low": F.when(ratio > 0, F.least(F.log(F.greatest(ratio, F.lit(1e-12))), F.lit(0.0)) * unit).otherwise(-50.0),
                "high": F.log(F.lit(float(most))) * unit,
            }
        ).withColumn("tilt", F.when(ratio >= most, F.col("high")).otherwise(F.lit(0.0)))
    )
    while True:
        joined = state.join(counts, state["source"].eqNullSafe(counts["_s"]), "left")
        words = F.coalesce(F.col("size") * F.col("count") * _rate("size", most), F.lit(0.0))
        free = _rate("size", most) < most
        slope = F.when(free, words * F.col("size") / F.col("mean_size")).otherwise(0.0)
        sums = joined.groupBy(*state.columns).agg(F.sum(words).alias("_got"), F.sum(slope).alias("_slope"))
        gap = F.col("_got") - F.col("target")
        low = F.when(gap < 0, F.col("tilt")).otherwise(F.col("low"))
        high = F.when(gap > 0, F.col("tilt")).otherwise(F.col("high"))
        newton = F.col("tilt") - gap / F.when(F.col("_slope") > 0, F.col("_slope"))
        inside = newton.isNotNull() & (newton > low) & (newton < high)
        off = F.abs(gap) / F.greatest(F.col("target"), F.lit(1.0))
        done = (off <= TOLERANCE) | (high - low <= 1e-12)
        keep = list(targets.columns)
        step = cut_lineage(
            sums.select(
                *keep,
                low.alias("low"),
                high.alias("high"),
                F.when(done, F.col("tilt")).when(inside, newton).otherwise((low + high) / 2).alias("tilt"),
                done.alias("_done"),
            )
        )
        settled = step.where(~F.col("_done")).isEmpty()
        drop_scratch(state)
        state = step
        if settled:
            drop_scratch(counts)
            return state.select(*keep, "tilt")


def _copies(size: str, shift: Column, most: float, figures: str = "") -> Column:
    draw = unit_hash("doc_id", _SEED) + shift
    return F.floor(_rate(size, most, figures) + draw - F.floor(draw)).cast("int")


def source_figures(sizes: DataFrame, weights=WEIGHTS, share: float = SHARE, most: float = MOST_COPIES) -> DataFrame:
    """(source, source_size, target, mean_size, tilt, shift) for each source."""
    tilts = solve_tilts(sizes, source_targets(sizes, weights, share, most), most)
    mixed = sizes.withColumnRenamed("source", "_s").join(tilts, F.col("_s").eqNullSafe(F.col("source")))
    taken = [F.sum(_copies("size", F.lit(i / SHIFTS), most) * F.col("size")).alias(f"_{i}") for i in range(SHIFTS)]
    tried = mixed.groupBy(*tilts.columns).agg(*taken)
    options = F.array(*[F.struct(F.abs(F.col(f"_{i}") - F.col("target")).alias("off"), F.lit(i / SHIFTS).alias("shift")) for i in range(SHIFTS)])
    best = tried.select(*tilts.columns, F.array_min(options)["shift"].alias("shift"))
    return cut_lineage(best.select("source", "source_size", "target", "mean_size", "tilt", "shift"))


def mixing_plan(docs: DataFrame, weights=WEIGHTS, share: float = SHARE, most: float = MOST_COPIES) -> DataFrame:
    """One row per document: (doc_id, size, source_size, target, taken, copies).

    ``size`` counts words, ``taken`` the words the mix takes from the document with
    repeats. NULL sources form one source. Empty documents take no words.
    """
    sizes = cut_lineage(docs.select("doc_id", "source", document_size().alias("size")))
    figures = source_figures(sizes, weights, share, most)
    mixed = sizes.withColumnRenamed("source", "_s").join(figures, F.col("_s").eqNullSafe(F.col("source")))
    copies = _copies("size", F.col("shift"), most)
    return mixed.select(
        "doc_id", "size", "source_size", "target", (copies * F.col("size")).alias("taken"), copies.alias("copies")
    )


def mix_sources(docs: DataFrame, weights=WEIGHTS, share: float = SHARE, most: float = MOST_COPIES) -> DataFrame:
    """The mixed corpus: every document as many times as the mix takes it.

    Columns are those of ``docs`` plus ``copy``, counting the copies of a document from 1
    (replaced if ``docs`` has it).
    """
    sizes = cut_lineage(docs.select("doc_id", "source", document_size().alias("size")))
    of_source, size, times = (free_name(docs, name) for name in ("_figures", "_size", "_copies"))
    figures = source_figures(sizes, weights, share, most).select(
        F.struct("source", "mean_size", "tilt", "shift").alias(of_source)
    )
    drop_scratch(sizes)
    joined = docs.join(figures, docs["source"].eqNullSafe(F.col(f"{of_source}.source")))
    columns = [F.col(f"`{c}`") for c in docs.columns if c != "copy"]
    sized = joined.select(*columns, of_source, document_size().alias(size))
    copies = _copies(size, F.col(f"{of_source}.shift"), most, f"{of_source}.")
    repeated = sized.withColumn(times, copies).where(F.col(times) > 0)
    return repeated.select(*columns, F.explode(F.sequence(F.lit(1), F.col(times))).alias("copy"))
