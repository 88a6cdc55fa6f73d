"""Run audits over the cleaned tables and rate-key guards.

Audits report; they never remove rows. Each returns a DataFrame, so no unbounded list
of ids is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.functions import UNKNOWN_EMAIL
from ledgerflow.operators.orders import filter_invalid_amounts
from ledgerflow.operators.rates import duplicate_rate_keys, prepare_exchange_rates
from ledgerflow.plans.star import Star, star_at
from ledgerflow.sources import RawTables, load_raw_tables
from ledgerflow.sources.schemas import FX_ASSUMED_USD, FX_EXACT, FX_NATIVE_USD


def one_row_join(*frames: DataFrame) -> DataFrame:
    """Put single-row aggregates side by side (each input has exactly one row)."""
    out = frames[0].withColumn("_one", F.lit(1))
    for f in frames[1:]:
        out = out.join(F.broadcast(f.withColumn("_one", F.lit(1))), "_one")
    return out.drop("_one")


def customer_audit(raw: DataFrame, dim: DataFrame) -> DataFrame:
    """One-row summary of what customer cleaning changed."""
    row = one_row_join(
        raw.agg(F.count(F.lit(1)).alias("raw_customer_rows")),
        dim.agg(
            F.count(F.lit(1)).alias("unique_customers"),
            F.count_if(F.col("email") == UNKNOWN_EMAIL).alias("placeholder_emails"),
            F.count_if(F.col("phone").isNull()).alias("missing_phones"),
        ),
    )
    removed = (F.col("raw_customer_rows") - F.col("unique_customers")).alias("duplicates_removed")
    return row.select("raw_customer_rows", "unique_customers", removed, "placeholder_emails", "missing_phones")


def order_audit(raw: DataFrame) -> DataFrame:
    """One-row summary of the orders that the amount rule removes; needs no rates."""
    row = one_row_join(
        raw.agg(F.count(F.lit(1)).alias("raw_order_rows")),
        filter_invalid_amounts(raw).agg(F.count(F.lit(1)).alias("valid_orders")),
    )
    return row.select("raw_order_rows", "valid_orders", (F.col("raw_order_rows") - F.col("valid_orders")).alias("removed_orders"))


def load_audit(raw: RawTables, dim: DataFrame, facts: DataFrame) -> DataFrame:
    """One-row summary of what cleaning changed."""
    customers = customer_audit(raw.customers, dim)
    raw_o = raw.orders.agg(F.count(F.lit(1)).alias("raw_order_rows"))
    src = F.col("fx_rate_source")
    fct = facts.agg(
        F.count(F.lit(1)).alias("valid_orders"),
        F.count_if(src == FX_NATIVE_USD).alias("native_usd_orders"),
        F.count_if(src == FX_EXACT).alias("exact_orders"),
        F.count_if(src == FX_ASSUMED_USD).alias("assumed_usd_orders"),
        F.count_if((src == FX_ASSUMED_USD) & F.col("currency").isNotNull()).alias("assumed_with_currency"),
    )
    row = one_row_join(customers, raw_o, fct)
    return row.select(
        F.col("raw_customer_rows").cast("bigint"),
        F.col("unique_customers").cast("bigint"),
        F.col("duplicates_removed").cast("bigint"),
        F.col("placeholder_emails").cast("bigint"),
        F.col("missing_phones").cast("bigint"),
        F.col("raw_order_rows").cast("bigint"),
        F.col("valid_orders").cast("bigint"),
        (F.col("raw_order_rows") - F.col("valid_orders")).cast("bigint").alias("removed_orders"),
        F.col("native_usd_orders").cast("bigint"),
        F.col("exact_orders").cast("bigint"),
        F.col("assumed_usd_orders").cast("bigint"),
        F.col("assumed_with_currency").cast("bigint"),
    )


def orphan_facts(fct: DataFrame, customers: DataFrame) -> DataFrame:
    """Facts whose customer id equals no id in ``customers``, NULL counting as equal to NULL.

    Any table of customers will do, raw records included: ids are neither counted nor made
    distinct, so that Spark can split the partition of a customer with very many orders.
    """
    ids = customers.select(F.col("customer_id").alias("_known_id"))
    return fct.join(ids, fct["customer_id"].eqNullSafe(ids["_known_id"]), "left_anti")


def orphan_audit(star: Star) -> DataFrame:
    return orphan_facts(star.fct, star.raw.customers).select("order_id", "customer_id", "status", "usd_amount")


def audit_assumed_fx(fct: DataFrame) -> DataFrame:
    """Non-USD facts that found no rate for their date and were booked as US dollars."""
    return fct.where((F.col("fx_rate_source") == FX_ASSUMED_USD) & F.col("currency").isNotNull()).select(
        "order_id", "order_date", "currency", "total_amount", "usd_amount"
    )


def repeated_keys(df: DataFrame, key: str, table: str) -> DataFrame:
    """(table_name, key_value, key_count) for non-NULL key values held by several rows."""
    return (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("key_count"))
        .where(F.col("key_count") > 1)
        .select(F.lit(table).alias("table_name"), F.col(key).cast("bigint").alias("key_value"), "key_count")
    )


def enforce_unique_keys(star: Star) -> DataFrame:
    """Repeated keys of both tables; an empty result allows the writes."""
    return repeated_keys(star.dim, "customer_id", "dim_customers").unionByName(
        repeated_keys(star.fct, "order_id", "fct_orders")
    )


def report_reconciliation(star: Star) -> DataFrame:
    """Every fact is in the CLV report, an orphan or a fact with no customer id."""
    facts = star.fct.agg(
        F.count(F.lit(1)).alias("fact_rows"),
        F.count_if(F.col("customer_id").isNull()).alias("null_customer_facts"),
    )
    # The report's order counts are per-customer fact counts joined to the dimension;
    # their sum needs neither names nor ranks.
    per_customer = star.fct.groupBy("customer_id").agg(F.count(F.lit(1)).alias("n"))
    report = (
        star.dim.select("customer_id")
        .join(per_customer, "customer_id")
        .agg(F.coalesce(F.sum("n"), F.lit(0)).alias("report_orders"))
    )
    orphans = orphan_facts(star.fct.where(F.col("customer_id").isNotNull()), star.raw.customers).agg(
        F.count(F.lit(1)).alias("orphan_facts")
    )
    row = one_row_join(facts, report, orphans)
    return row.select(
        F.col("fact_rows").cast("bigint"),
        F.col("report_orders").cast("bigint"),
        F.col("orphan_facts").cast("bigint"),
        F.col("null_customer_facts").cast("bigint"),
        (F.col("fact_rows") == F.col("report_orders") + F.col("orphan_facts") + F.col("null_customer_facts")).alias(
            "balanced"
        ),
    )


# -- runnable from a folder of raw tables ------------------------------------------------


def load_audit_at(spark: SparkSession, base_dir: str) -> DataFrame:
    star = star_at(spark, base_dir)
    return load_audit(star.raw, star.dim, star.fct)


def orphan_audit_at(spark: SparkSession, base_dir: str) -> DataFrame:
    return orphan_audit(star_at(spark, base_dir))


def audit_assumed_fx_at(spark: SparkSession, base_dir: str) -> DataFrame:
    return audit_assumed_fx(star_at(spark, base_dir).fct)


def enforce_unique_keys_at(spark: SparkSession, base_dir: str) -> DataFrame:
    return enforce_unique_keys(star_at(spark, base_dir))


def report_reconciliation_at(spark: SparkSession, base_dir: str) -> DataFrame:
    return report_reconciliation(star_at(spark, base_dir))


def prepare_exchange_rates_at(spark: SparkSession, base_dir: str) -> DataFrame:
    return prepare_exchange_rates(load_raw_tables(spark, base_dir).rates)


def validate_rate_keys_at(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid rate keys held by two or more valid rows; non-empty must stop the order load."""
    return duplicate_rate_keys(prepare_exchange_rates(load_raw_tables(spark, base_dir).rates))
