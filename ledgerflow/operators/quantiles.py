"""Exact grouped medians without holding a whole group in one buffer.

Spark's ``median`` keeps every distinct value of a group in one aggregation buffer,
which breaks on a group holding a large share of the rows. Here an approximate
quantile sketch (bounded memory, mergeable partial aggregates) brackets the middle
ranks; only the values inside the bracket, a small fraction of each group, are ranked
exactly. If a bracket misses its ranks (the sketch gives no hard guarantee) the group
widens to its whole range, so the answer stays exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.operators.rates import sized_broadcast
from ledgerflow.session import cut_lineage

# Relative rank accuracy of the bracketing sketch.
SKETCH_ACCURACY = 10_000
# Largest group whose values Spark's exact ``median`` may hold in one aggregation buffer.
EXACT_GROUP_LIMIT = 5_000_000


def grouped_median(df: DataFrame, group: str, value: str, out: str = "median") -> DataFrame:
    """(group, out): the middle value of ``value`` per group, or the mean of the two
    middle values for an even count. NULL values are ignored.

    A small job measures the largest group first: up to ``EXACT_GROUP_LIMIT`` rows,
    Spark's exact ``median`` runs in one aggregation; beyond it, the bracketing method
    below keeps memory bounded.
    """
    vals = df.select(group, value).where(F.col(value).isNotNull())
    largest = vals.groupBy(group).agg(F.count(F.lit(1)).alias("n")).agg(F.max("n")).first()[0] or 0
    if largest <= EXACT_GROUP_LIMIT:
        return vals.groupBy(group).agg(F.median(value).alias(out))
    return bracketed_median(vals, group, value, out)


def bracketed_median(vals: DataFrame, group: str, value: str, out: str = "median") -> DataFrame:
    """Exact grouped median that never holds a whole group: a quantile sketch brackets
    the middle ranks and only values inside the bracket are ranked."""
    delta = 3.0 / SKETCH_ACCURACY
    stats = vals.groupBy(group).agg(
        F.count(F.lit(1)).alias("_n"),
        F.percentile_approx(value, F.array(F.lit(max(0.0, 0.5 - delta)), F.lit(min(1.0, 0.5 + delta))), SKETCH_ACCURACY).alias("_q"),
        F.min(value).alias("_min"),
        F.max(value).alias("_max"),
    )
    bounds = cut_lineage(
        stats.select(
            group,
            ((F.col("_n") + 1) / 2).cast("long").alias("_k1"),
            ((F.col("_n") + 2) / 2).cast("long").alias("_k2"),
            F.col("_q")[0].alias("_lo"),
            F.col("_q")[1].alias("_hi"),
            "_min",
            "_max",
        )
    )
    groups = bounds.count()
    found = cut_lineage(middle_values(vals, bounds, groups, group, value, out))
    missed = bounds.join(found.where(F.col(out).isNull()), group, "left_semi").withColumns({"_lo": F.col("_min"), "_hi": F.col("_max")})
    if missed.isEmpty():
        return found
    return found.where(F.col(out).isNotNull()).unionByName(middle_values(vals, missed, groups, group, value, out))


def middle_values(vals: DataFrame, bounds: DataFrame, groups: int, group: str, value: str, out: str) -> DataFrame:
    """(group, out): the mean of the values at ranks ``_k1`` and ``_k2``, or NULL where one of them
    lies outside ``_lo`` to ``_hi``.

    The rows meet their bounds where they are and are counted there: by value inside the
    bounds, in one number below and one above. Only these counts are shuffled.
    """
    x = F.col(value)
    place = F.when(x < F.col("_lo"), -1).when(x > F.col("_hi"), 1).otherwise(0)
    placed = vals.join(sized_broadcast(bounds, groups), group).select(group, "_k1", "_k2", place.alias("_place"), F.when(place == 0, x).alias("_x"))
    counts = placed.groupBy(group, "_k1", "_k2", "_place", "_x").agg(F.count(F.lit(1)).alias("_rows"))
    upto = F.sum("_rows").over(Window.partitionBy(group).orderBy("_place", "_x"))
    middle = counts.withColumn("_upto", upto).where((F.col("_upto") >= F.col("_k1")) & (F.col("_upto") - F.col("_rows") < F.col("_k2")))
    inside = F.min("_place").eqNullSafe(0) & F.max("_place").eqNullSafe(0)
    return middle.groupBy(group).agg(F.when(inside, (F.max("_x") + F.min("_x")) / 2).alias(out))
