"""Revenue reports over the order facts.

All money is summed exactly in cents. Day and month keys come from the cleaning date
rule; facts without a valid order date are left out where a date is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.functions import calendar_day, month_text, parse_datetime
from ledgerflow.functions.money import CENTS_TYPE, cents, round_cents, to_money
from ledgerflow.operators.quantiles import grouped_median
from ledgerflow.plans.clv import COMPLETED, asof_facts
from ledgerflow.plans.star import Star, star_at
from ledgerflow.session import cut_lineage
from ledgerflow.sources.schemas import FX_ASSUMED_USD, FX_EXACT, FX_PRIOR

def _zero():
    return F.lit(0).cast(CENTS_TYPE)


def _completed():
    return F.col("status") == COMPLETED


def _dated(fct: DataFrame) -> DataFrame:
    ts = parse_datetime("order_date")
    return fct.withColumn("_ts", ts).where(F.col("_ts").isNotNull())


def daily_revenue_usd(fct: DataFrame) -> DataFrame:
    """Per order day: facts, completed facts, completed revenue and its assumed-rate part."""
    done = _completed()
    assumed = done & (F.col("fx_rate_source") == FX_ASSUMED_USD)
    return (
        _dated(fct)
        .groupBy(calendar_day("_ts").alias("order_day"))
        .agg(
            F.count(F.lit(1)).alias("order_count"),
            F.count_if(done).alias("completed_orders"),
            F.sum(F.when(done, cents("usd_amount")).otherwise(_zero())).alias("_rev"),
            F.sum(F.when(assumed, cents("usd_amount")).otherwise(_zero())).alias("_assumed"),
        )
        .select(
            "order_day",
            "order_count",
            F.col("completed_orders").cast("bigint"),
            to_money("_rev").alias("revenue_usd"),
            to_money("_assumed").alias("assumed_revenue_usd"),
        )
    )


def monthly_revenue_rollup(fct: DataFrame) -> DataFrame:
    """Completed revenue by month and currency, month subtotals and a grand total.

    ``grouping_id`` separates a subtotal's NULL from a real NULL currency.
    """
    rows = _dated(fct).where(_completed()).withColumn("order_month", month_text("_ts"))
    level = (
        F.when(F.grouping_id() == 0, "month_currency").when(F.grouping_id() == 1, "month").otherwise("all")
    )
    return rows.rollup("order_month", "currency").agg(
        F.count(F.lit(1)).alias("order_count"), F.sum(cents("usd_amount")).alias("_rev"), level.alias("level")
    ).select("level", "order_month", "currency", "order_count", to_money("_rev").alias("revenue_usd"))


def revenue_cube(fct: DataFrame) -> DataFrame:
    """Counts and US-dollar totals for every subset of (currency, status, rate source).

    ``grouping_id`` bits: 4 currency, 2 status, 1 fx_rate_source left out.
    """
    return fct.cube("currency", "status", "fx_rate_source").agg(
        F.grouping_id().cast("int").alias("grouping_id"),
        F.count(F.lit(1)).alias("order_count"),
        to_money(F.sum(cents("usd_amount"))).alias("usd_total"),
    )


def currency_exposure(fct: DataFrame) -> DataFrame:
    """Per normalized currency: facts, total in the original currency and in US dollars."""
    return fct.groupBy("currency").agg(
        F.count(F.lit(1)).alias("order_count"),
        to_money(F.sum(cents("total_amount"))).alias("native_total"),
        to_money(F.sum(cents("usd_amount"))).alias("usd_total"),
    )


def daily_orders_gapfill(fct: DataFrame) -> DataFrame:
    """Every calendar day from the first to the last order day, zeros on empty days.

    The calendar holds one row per day of the span, so it is small whatever the
    order volume.
    """
    daily = (
        _dated(fct)
        .groupBy(calendar_day("_ts").alias("order_day"))
        .agg(
            F.count(F.lit(1)).alias("order_count"),
            F.sum(F.when(_completed(), cents("usd_amount")).otherwise(_zero())).alias("_done"),
        )
    )
    span = daily.agg(F.min("order_day").alias("lo"), F.max("order_day").alias("hi"))
    days = span.where(F.col("lo").isNotNull()).select(F.explode(F.sequence("lo", "hi")).alias("order_day"))
    return days.join(daily, "order_day", "left").select(
        "order_day",
        F.coalesce("order_count", F.lit(0)).cast("bigint").alias("order_count"),
        to_money("_done").alias("completed_usd"),
    )


def fx_coverage_by_month(fct: DataFrame) -> DataFrame:
    """Per month and non-USD currency: orders and how many found an exact-day rate."""
    rows = _dated(fct).where(F.col("currency").isNotNull() & (F.col("currency") != "USD"))
    return (
        rows.groupBy(month_text("_ts").alias("order_month"), "currency")
        .agg(F.count(F.lit(1)).alias("orders"), F.count_if(F.col("fx_rate_source") == FX_EXACT).alias("exact_orders"))
        .select(
            "order_month",
            "currency",
            "orders",
            F.col("exact_orders").cast("bigint"),
            (F.col("exact_orders") / F.col("orders")).alias("coverage"),
        )
    )


def assumed_fx_impact(asof: DataFrame) -> DataFrame:
    """Per currency, value booked as US dollars for lack of an exact-day rate versus the
    same orders priced at the latest earlier rate.

    Works from the as-of conversion alone: a fact is 'assumed_usd' under exact matching
    exactly when its as-of label is 'prior' or 'assumed_usd' and it is not USD.
    """
    rows = asof.where(
        F.col("currency").isNotNull() & F.col("fx_rate_source").isin(FX_PRIOR, FX_ASSUMED_USD)
    )
    booked = cents(round_cents(F.col("total_amount")))
    prior = F.col("fx_rate_source") == FX_PRIOR
    return rows.groupBy("currency").agg(
        F.count(F.lit(1)).alias("assumed_orders"),
        to_money(F.sum(booked)).alias("booked_usd"),
        F.count_if(prior).cast("bigint").alias("repriceable_orders"),
        to_money(F.sum(F.when(prior, cents("usd_amount")).otherwise(booked))).alias("repriced_usd"),
    )


def unknown_currency_codes(fct: DataFrame, valid_rates: DataFrame) -> DataFrame:
    """Per non-USD currency of the facts: facts and distinct days with a valid rate."""
    codes = (
        fct.where(F.col("currency").isNotNull() & (F.col("currency") != "USD"))
        .groupBy("currency")
        .agg(F.count(F.lit(1)).alias("order_count"))
    )
    days = valid_rates.groupBy("currency").agg(F.count_distinct(F.to_date("rate_time")).alias("rate_days"))
    return codes.join(days, "currency", "left").select(
        "currency", "order_count", F.coalesce("rate_days", F.lit(0)).cast("bigint").alias("rate_days")
    )


def amount_outliers(fct: DataFrame, threshold: float = 10.0) -> DataFrame:
    """Facts whose amount lies more than ``threshold`` median absolute deviations from
    the median amount of their currency (currencies with a zero deviation skipped)."""
    # Both medians and the scoring read these three columns several times: materialize
    # them once in the shared checkpoint folder instead of recomputing the facts.
    rows = cut_lineage(fct.where(F.col("currency").isNotNull()).select("order_id", "currency", "total_amount"))
    # One row per currency each; materialized so later steps do not recompute them.
    med = cut_lineage(grouped_median(rows, "currency", "total_amount", "median_amount"))
    dev = rows.join(med, "currency").withColumn("_dev", F.abs(F.col("total_amount") - F.col("median_amount")))
    mad = cut_lineage(grouped_median(dev, "currency", "_dev", "mad"))
    scored = dev.join(mad.where(F.col("mad") > 0), "currency").withColumn("score", F.col("_dev") / F.col("mad"))
    return scored.where(F.col("score") > threshold).select(
        "order_id", "currency", "total_amount", "median_amount", "mad", "score"
    )


# Age bands of a latest-prior rate, in days: label and smallest age.
RATE_AGE_BANDS = [("1d", 1), ("2-3d", 2), ("4-7d", 4), ("8-30d", 8), (">30d", 31)]


def asof_rate_age(asof: DataFrame) -> DataFrame:
    """How old the rate is for orders priced with an earlier rate ('prior'), per
    currency and age band: orders, value and the oldest age, to judge whether pricing
    at the latest earlier rate is safe."""
    rows = asof.where(F.col("fx_rate_source") == FX_PRIOR).withColumn(
        "age_days", F.datediff(F.to_date(parse_datetime("order_date")), F.to_date("rate_time"))
    )
    (first_label, _), *older = RATE_AGE_BANDS
    band = F.lit(first_label)
    for label, lower in older:
        band = F.when(F.col("age_days") >= lower, F.lit(label)).otherwise(band)
    return rows.groupBy("currency", band.alias("age_band")).agg(
        F.count(F.lit(1)).alias("orders"),
        to_money(F.sum(cents("usd_amount"))).alias("usd_total"),
        F.max("age_days").cast("int").alias("max_age_days"),
    )


# -- runnable from a folder of raw tables ------------------------------------------------


def daily_revenue_usd_at(spark: SparkSession, base_dir: str) -> DataFrame:
    return daily_revenue_usd(star_at(spark, base_dir).fct)


def monthly_revenue_rollup_at(spark: SparkSession, base_dir: str) -> DataFrame:
    return monthly_revenue_rollup(star_at(spark, base_dir).fct)


def revenue_cube_at(spark: SparkSession, base_dir: str) -> DataFrame:
    return revenue_cube(star_at(spark, base_dir).fct)


def currency_exposure_at(spark: SparkSession, base_dir: str) -> DataFrame:
    return currency_exposure(star_at(spark, base_dir).fct)


def daily_orders_gapfill_at(spark: SparkSession, base_dir: str) -> DataFrame:
    return daily_orders_gapfill(star_at(spark, base_dir).fct)


def fx_coverage_by_month_at(spark: SparkSession, base_dir: str) -> DataFrame:
    return fx_coverage_by_month(star_at(spark, base_dir).fct)


def assumed_fx_impact_at(spark: SparkSession, base_dir: str) -> DataFrame:
    return assumed_fx_impact(asof_facts(star_at(spark, base_dir)))


def unknown_currency_codes_at(spark: SparkSession, base_dir: str) -> DataFrame:
    star: Star = star_at(spark, base_dir)
    return unknown_currency_codes(star.fct, star.book.rates)


def amount_outliers_at(spark: SparkSession, base_dir: str) -> DataFrame:
    return amount_outliers(star_at(spark, base_dir).fct)


def convert_usd_asof_at(spark: SparkSession, base_dir: str) -> DataFrame:
    return asof_facts(star_at(spark, base_dir)).select(
        "order_id", "currency", "rate_time", "exchange_rate", "usd_amount", "fx_rate_source"
    )


def asof_rate_age_at(spark: SparkSession, base_dir: str) -> DataFrame:
    return asof_rate_age(asof_facts(star_at(spark, base_dir)))
