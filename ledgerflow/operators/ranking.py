"""Exact global ranking without a single-partition window.

``rank() OVER (ORDER BY v DESC)`` with no partition moves every row into one task. Here
rows are first collapsed to distinct values with counts (a map-side combined
aggregation, so a value shared by a third of the rows costs one row), the distinct
values are cut into buckets at approximate quantiles, each bucket is ranked in its own
task, and bucket offsets (one number per bucket) are added. Equal values always share
a bucket, so ranks are exact: 1 + the number of rows with a strictly greater value.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.operators.rates import sized_broadcast
from ledgerflow.session import cut_lineage

# Distinct values per ranking task, and the most buckets ever used.
VALUES_PER_BUCKET = 500_000
MAX_BUCKETS = 4_000


def value_ranks(df: DataFrame, value: str) -> tuple[DataFrame, int, int]:
    """Distinct values of ``value`` with ``greater`` (rows with a larger value) and ``n``.

    Also returns the total row count and the number of distinct values. ``value`` must
    not be NULL.
    """
    counts = cut_lineage(df.groupBy(value).agg(F.count(F.lit(1)).alias("n")))
    stats = counts.agg(F.count(F.lit(1)).alias("d"), F.sum("n").alias("total")).first()
    distinct, total = int(stats["d"]), int(stats["total"] or 0)
    buckets = max(1, min(MAX_BUCKETS, -(-distinct // VALUES_PER_BUCKET)))
    if buckets == 1:
        bucketed = counts.withColumn("_bucket", F.lit(0.0))
    else:
        probs = [i / buckets for i in range(1, buckets)]
        number = f"{value}_number"
        keyed = counts.withColumn(number, F.col(value).cast("double"))
        cuts = sorted(set(keyed.approxQuantile(number, probs, 1.0 / (4 * buckets))))
        splits = [float("-inf"), *cuts, float("inf")]
        bucketed = (
            Bucketizer(splits=splits, inputCol=number, outputCol="_bucket").transform(keyed).drop(number)
        )
    inside = Window.partitionBy("_bucket").orderBy(F.col(value).desc()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    ranked = bucketed.withColumn("_inside", F.coalesce(F.sum("n").over(inside), F.lit(0)))
    totals = ranked.groupBy("_bucket").agg(F.sum("n").alias("_bucket_n"))
    # One row per bucket, at most MAX_BUCKETS rows: a single-task window is fine here.
    above = Window.orderBy(F.col("_bucket").desc()).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "_bucket", F.coalesce(F.sum("_bucket_n").over(above), F.lit(0)).alias("_offset")
    )
    result = ranked.join(F.broadcast(offsets), "_bucket").select(
        value, "n", (F.col("_offset") + F.col("_inside")).alias("greater")
    )
    return result, total, distinct


def rank_desc(df: DataFrame, value: str, out: str = "rank") -> DataFrame:
    """Add ``out`` = 1 + number of rows of ``df`` whose ``value`` is strictly greater.

    ``df`` is materialized once in the checkpoint folder, since both the value counts
    and the final rows read it. The per-value ranks are joined back on the value:
    broadcast when the measured number of distinct values is small enough, otherwise a
    shuffle join in which adaptive execution splits the partition of a hot value (for
    example the many customers worth 0).
    """
    df = cut_lineage(df)
    ranks, _, distinct = value_ranks(df, value)
    side = sized_broadcast(ranks.select(value, (F.col("greater") + 1).alias(out)), distinct)
    return df.join(side, value)


def decile_desc(df: DataFrame, value: str, out: str = "decile") -> DataFrame:
    """Add ``out`` = 1 + floor(10 * g / n), g = rows with a strictly greater value."""
    df = cut_lineage(df)
    ranks, total, distinct = value_ranks(df, value)
    dec = (F.floor(F.col("greater") * 10 / F.lit(max(total, 1))) + 1).cast("int")
    return df.join(sized_broadcast(ranks.select(value, dec.alias(out)), distinct), value)
