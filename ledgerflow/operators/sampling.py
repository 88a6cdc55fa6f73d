"""Stratified Bernoulli sampling that never leaves a stratum empty."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_UNIT = float(2**63)


def uniform_hash(seed: int, columns: list[str]):
    """A value in [0, 1) derived from a row's content and the seed.

    Unlike ``rand``, it does not depend on how the input is partitioned, so the same
    seed gives the same sample on any cluster.
    """
    h = F.xxhash64(F.lit(seed), *[F.col(f"`{c}`") for c in columns])
    return h.bitwiseAND(F.lit(0x7FFFFFFFFFFFFFFF)).cast("double") / F.lit(_UNIT)


def sample_by_stratum(df: DataFrame, stratum: str, fraction: float, seed: int = 42) -> DataFrame:
    """Keep each row with probability ``fraction``; a stratum left empty keeps the row
    with the smallest draw. Output rows are input rows, unchanged.

    The fallback needs one row per stratum, found with a grouped minimum (map-side
    combined), never by ranking a whole stratum.
    """
    cols = df.columns
    drawn = df.withColumn("_u", uniform_hash(seed, cols))
    kept = drawn.where(F.col("_u") < fraction).select(*cols)
    smallest = drawn.groupBy(stratum).agg(F.min_by(F.struct(*[F.col(f"`{c}`") for c in cols]), "_u").alias("_row"), F.min("_u").alias("_min"))
    fallback = smallest.where(F.col("_min") >= fraction).select("_row.*")
    return kept.unionByName(fallback)
