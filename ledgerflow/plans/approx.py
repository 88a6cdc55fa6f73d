"""Approximate reports for large order volumes, and stratified sampling.

Each one reads the data once with bounded memory per task: HyperLogLog++ for distinct
counts, quantile sketches for percentiles and a frequent-items sketch for heavy hitters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.functions import month_text, parse_datetime
from ledgerflow.operators.sampling import sample_by_stratum
from ledgerflow.plans.star import star_at
from ledgerflow.sources import extract_source

# Relative standard error of the distinct-count sketch (5% is five standard errors).
DISTINCT_RSD = 0.01
# Rank accuracy of the quantile sketch: errors of about 1 / QUANTILE_ACCURACY in rank.
QUANTILE_ACCURACY = 10_000
# Customers that the frequent-items sketch keeps count of.
TRACKED_ITEMS = 10_000


def approx_distinct_customers_by_month(fct: DataFrame) -> DataFrame:
    """Per order month: estimated distinct customers and the exact number of facts."""
    rows = fct.where(F.col("customer_id").isNotNull()).select(
        "customer_id", month_text(parse_datetime("order_date")).alias("order_month")
    ).where(F.col("order_month").isNotNull())
    return rows.groupBy("order_month").agg(
        F.approx_count_distinct("customer_id", DISTINCT_RSD).cast("double").alias("approx_customers"),
        F.count(F.lit(1)).alias("order_count"),
    )


def approx_amount_quantiles(fct: DataFrame) -> DataFrame:
    """Per currency: exact fact count and estimated 50th, 90th and 99th percentile
    amounts, each an actual amount of that currency."""
    q = F.percentile_approx("total_amount", F.array(F.lit(0.5), F.lit(0.9), F.lit(0.99)), QUANTILE_ACCURACY)
    return (
        fct.where(F.col("currency").isNotNull())
        .groupBy("currency")
        .agg(F.count(F.lit(1)).alias("order_count"), q.alias("_q"))
        .select("currency", "order_count", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))
    )


def approx_top_customers(fct: DataFrame, support: float = 0.01, floor: float = 0.005) -> DataFrame:
    """Customers holding a large share of the facts with a non-NULL customer id.

    Every customer with at least ``support`` of them is reported and none with less
    than ``floor``. The cut-off is halfway between the two shares, so that the error of
    the sketch, about 3.5 / ``TRACKED_ITEMS`` of all facts, cannot cross either.
    """
    cut = (support + floor) / 2
    most = int(1 / floor)  # no more customers than this can reach the floor
    known = fct.where(F.col("customer_id").isNotNull())
    sketch = known.agg(F.expr(f"approx_top_k(customer_id, {most}, {TRACKED_ITEMS})").alias("_top"), F.count(F.lit(1)).alias("_total"))
    return sketch.select("_total", F.inline("_top")).where(F.col("count") >= F.lit(cut) * F.col("_total")).select(
        F.col("item").alias("customer_id"), F.col("count").cast("double").alias("approx_orders")
    )


def sample_orders_by_status(orders: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """A ``fraction`` sample of raw orders within each raw status (NULL one stratum)."""
    return sample_by_stratum(orders, "status", fraction, seed)


# -- runnable from a folder of raw tables ------------------------------------------------


def approx_distinct_customers_by_month_at(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx_distinct_customers_by_month(star_at(spark, base_dir).fct)


def approx_amount_quantiles_at(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx_amount_quantiles(star_at(spark, base_dir).fct)


def approx_top_customers_at(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx_top_customers(star_at(spark, base_dir).fct)


def sample_orders_by_status_at(spark: SparkSession, base_dir: str) -> DataFrame:
    return sample_orders_by_status(extract_source(spark, base_dir, "orders"))
