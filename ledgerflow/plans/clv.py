"""Customer lifetime value and the reports derived from it.

Per-customer totals are aggregated before any join (map-side partial sums, one shuffle
by customer id), money is summed exactly in cents, and ranks are computed with the
bucketed global rank of ``operators.ranking`` instead of a single-task window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.functions import month_text, parse_datetime
from ledgerflow.functions.money import CENTS_TYPE, cents, to_money
from ledgerflow.operators.orders import convert_usd_asof
from ledgerflow.operators.ranking import decile_desc, rank_desc
from ledgerflow.plans.star import Star, star_at
from ledgerflow.sources.schemas import FX_ASSUMED_USD

COMPLETED = "COMPLETED"


def order_totals_cents(fct: DataFrame) -> DataFrame:
    completed = F.col("status") == COMPLETED
    assumed = completed & (F.col("fx_rate_source") == FX_ASSUMED_USD)
    zero = F.lit(0).cast(CENTS_TYPE)
    return fct.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("total_orders_placed"),
        F.sum(F.when(completed, cents("usd_amount")).otherwise(zero)).alias("_ltv"),
        F.sum(F.when(assumed, cents("usd_amount")).otherwise(zero)).alias("_assumed"),
    )


def customer_order_totals(fct: DataFrame) -> DataFrame:
    """Per customer id of the facts (orphans and one NULL row included): order count,
    completed value and completed value resting on assumed rates, in US dollars."""
    t = order_totals_cents(fct)
    return t.select(
        "customer_id",
        "total_orders_placed",
        to_money("_ltv").alias("lifetime_value_usd"),
        to_money("_assumed").alias("assumed_fx_value_usd"),
    )


def customer_cohort(signup_date: str = "signup_date"):
    """'YYYY-MM' of the parsed signup date; NULL when missing or invalid."""
    return month_text(parse_datetime(signup_date))


def ranked_values(dim: DataFrame, fct: DataFrame) -> DataFrame:
    """The report's figures per dimension customer, with exact sums in ``_ltv`` and ``_assumed``."""
    joined = dim.select("customer_id", "full_name", "signup_date").join(order_totals_cents(fct), "customer_id", "left")
    zero = F.lit(0).cast(CENTS_TYPE)
    base = joined.select(
        "customer_id",
        "full_name",
        F.coalesce("total_orders_placed", F.lit(0)).cast("bigint").alias("total_orders_placed"),
        F.coalesce("_ltv", zero).alias("_ltv"),
        customer_cohort().alias("customer_cohort"),
        F.coalesce("_assumed", zero).alias("_assumed"),
    )
    return rank_desc(base, "_ltv", "clv_rank")


def report_columns(ranked: DataFrame) -> DataFrame:
    return ranked.select(
        "customer_id",
        "full_name",
        "total_orders_placed",
        to_money("_ltv").alias("lifetime_value_usd"),
        "customer_cohort",
        to_money("_assumed").alias("assumed_fx_value_usd"),
        F.col("clv_rank").cast("bigint").alias("clv_rank"),
    )


def clv_report(dim: DataFrame, fct: DataFrame) -> DataFrame:
    """One row per dimension customer, also without orders.

    Facts join on equal non-NULL ids, so orphans and NULL-id facts drop out. The rank
    is 1 + the number of customers with a strictly greater exact lifetime value.
    """
    return report_columns(ranked_values(dim, fct))


def asof_facts(star: Star) -> DataFrame:
    """The order facts re-priced with the latest rate on or before each order date."""
    return convert_usd_asof(star.raw.orders, star.book)


def top_customers_by_cohort(report: DataFrame, top: int = 3) -> DataFrame:
    """The ``top`` most valuable customers per cohort, ties at the boundary included.

    The filter on ``rank() <= top`` becomes a partial group limit before the shuffle,
    so each task sends at most a few rows per cohort.
    """
    rows = report.where(F.col("customer_cohort").isNotNull() & (F.col("lifetime_value_usd") != 0))
    value = F.col("lifetime_value_usd").cast(CENTS_TYPE)
    w = Window.partitionBy("customer_cohort").orderBy(value.desc())
    return (
        rows.withColumn("cohort_rank", F.rank().over(w).cast("bigint"))
        .where(F.col("cohort_rank") <= top)
        .select("customer_cohort", "customer_id", "lifetime_value_usd", "cohort_rank")
    )


def clv_deciles(report: DataFrame) -> DataFrame:
    """Ten value bands: decile 1 holds the most valuable customers; ties share one."""
    keyed = report.withColumn("_v", F.col("lifetime_value_usd").cast(CENTS_TYPE))
    banded = decile_desc(keyed, "_v", "decile")
    return banded.groupBy("decile").agg(
        F.count(F.lit(1)).alias("customers"),
        to_money(F.sum("_v")).alias("value_usd"),
        F.min("lifetime_value_usd").alias("min_value_usd"),
        F.max("lifetime_value_usd").alias("max_value_usd"),
    )


def _completed_by_customer_month(fct: DataFrame) -> DataFrame:
    """Completed, dated facts of non-NULL customers, aggregated per customer and month.

    Aggregating before the join with the dimension keeps a customer with a large share
    of all orders to one row per month, so the join is neither large nor skewed.
    """
    ts = parse_datetime("order_date")
    return (
        fct.where((F.col("status") == COMPLETED) & F.col("customer_id").isNotNull())
        .select("customer_id", "usd_amount", ts.alias("_ts"))
        .where(F.col("_ts").isNotNull())
        .groupBy("customer_id", F.year("_ts").alias("_y"), F.month("_ts").alias("_m"))
        .agg(
            F.count(F.lit(1)).alias("_orders"),
            F.sum(cents("usd_amount")).alias("_cents"),
            F.max(F.to_date("_ts")).alias("_last_day"),
        )
    )


def _signups(dim: DataFrame) -> DataFrame:
    return dim.where(F.col("customer_id").isNotNull()).select(
        "customer_id", parse_datetime("signup_date").alias("_signup")
    )


def cohort_revenue_matrix(dim: DataFrame, fct: DataFrame) -> DataFrame:
    """Completed revenue and active customers by signup cohort and order month."""
    rows = _completed_by_customer_month(fct).join(_signups(dim), "customer_id").where(F.col("_signup").isNotNull())
    order_month = F.format_string("%04d-%02d", F.col("_y"), F.col("_m"))
    return rows.groupBy(month_text("_signup").alias("customer_cohort"), order_month.alias("order_month")).agg(
        F.count(F.lit(1)).alias("active_customers"),
        F.sum("_orders").cast("bigint").alias("order_count"),
        to_money(F.sum("_cents")).alias("revenue_usd"),
    )


def cohort_retention(dim: DataFrame, fct: DataFrame) -> DataFrame:
    """Share of each signup cohort ordering (completed) in each month after signup."""
    signups = _signups(dim).withColumn("customer_cohort", month_text("_signup")).where(
        F.col("customer_cohort").isNotNull()
    )
    cohorts = signups.groupBy("customer_cohort").agg(F.count(F.lit(1)).alias("cohort_size"))
    months = (F.col("_y") * 12 + F.col("_m")) - (F.year("_signup") * 12 + F.month("_signup"))
    active = (
        _completed_by_customer_month(fct)
        .join(signups, "customer_id")
        .select("customer_id", "customer_cohort", months.cast("int").alias("months_since_signup"))
        .where(F.col("months_since_signup") >= 0)
        .groupBy("customer_cohort", "months_since_signup")
        .agg(F.count_distinct("customer_id").alias("active_customers"))
    )
    return active.join(cohorts, "customer_cohort").select(
        "customer_cohort",
        "months_since_signup",
        "cohort_size",
        "active_customers",
        (F.col("active_customers") / F.col("cohort_size")).alias("retention"),
    )


def customer_rfm(dim: DataFrame, fct: DataFrame, as_of: str = "2025-01-01") -> DataFrame:
    """Recency (days from the last completed order day to ``as_of``), frequency and
    monetary value of completed, dated orders per known customer."""
    per = (
        _completed_by_customer_month(fct)
        .groupBy("customer_id")
        .agg(
            F.max("_last_day").alias("last_order_day"),
            F.sum("_orders").cast("bigint").alias("frequency"),
            F.sum("_cents").alias("_cents"),
        )
        .join(dim.select("customer_id").where(F.col("customer_id").isNotNull()), "customer_id", "left_semi")
    )
    return per.select(
        "customer_id",
        "last_order_day",
        F.datediff(F.lit(as_of).cast("date"), "last_order_day").cast("int").alias("recency_days"),
        "frequency",
        to_money("_cents").alias("monetary_usd"),
    )


# -- runnable from a folder of raw tables ------------------------------------------------


def customer_order_totals_at(spark: SparkSession, base_dir: str) -> DataFrame:
    return customer_order_totals(star_at(spark, base_dir).fct)


def clv_report_at(spark: SparkSession, base_dir: str) -> DataFrame:
    star = star_at(spark, base_dir)
    return clv_report(star.dim, star.fct)


def clv_report_asof_at(spark: SparkSession, base_dir: str) -> DataFrame:
    star = star_at(spark, base_dir)
    return clv_report(star.dim, asof_facts(star))


def top_customers_by_cohort_at(spark: SparkSession, base_dir: str) -> DataFrame:
    return top_customers_by_cohort(clv_report_at(spark, base_dir))


def clv_deciles_at(spark: SparkSession, base_dir: str) -> DataFrame:
    return clv_deciles(clv_report_at(spark, base_dir))


def cohort_revenue_matrix_at(spark: SparkSession, base_dir: str) -> DataFrame:
    star = star_at(spark, base_dir)
    return cohort_revenue_matrix(star.dim, star.fct)


def cohort_retention_at(spark: SparkSession, base_dir: str) -> DataFrame:
    star = star_at(spark, base_dir)
    return cohort_retention(star.dim, star.fct)


def customer_rfm_at(spark: SparkSession, base_dir: str) -> DataFrame:
    star = star_at(spark, base_dir)
    return customer_rfm(star.dim, star.fct)
