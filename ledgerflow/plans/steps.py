"""The individual cleaning, lookup and audit steps, runnable on their own.

Each function applies one step of the load to the whole raw tables of a folder, so a
step can be inspected, tested or reused without running the full job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.functions import (
    fill_missing_emails,
    normalize_currency,
    parse_datetime,
    standardize_phone,
)
from ledgerflow.operators.customers import clean_customers, deduplicate_customers
from ledgerflow.operators.orders import convert_to_usd, filter_invalid_amounts
from ledgerflow.operators.rates import RateBook
from ledgerflow.plans.audits import customer_audit, orphan_audit, order_audit
from ledgerflow.plans.clv import clv_report, customer_cohort
from ledgerflow.plans.jobs import csv_fallback_export, etl_job
from ledgerflow.plans.star import star_at
from ledgerflow.session import work_dir
from ledgerflow.sources import extract_source, require_columns
from ledgerflow.sources.schemas import CUSTOMER_COLUMNS, DIM_CUSTOMER_COLUMNS, FACT_COLUMNS
from ledgerflow.sources.sinks import assert_unique_key, clustered, write_bucketed, write_counted


def require_columns_at(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw customers after checking their required columns (extra columns pass)."""
    return require_columns(extract_source(spark, base_dir, "customers"), CUSTOMER_COLUMNS, "shop_customers")


def standardize_phone_at(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every raw phone with its digits-only form."""
    return extract_source(spark, base_dir, "customers").select(
        "customer_id", "source_seq", F.col("phone").alias("phone_raw"), standardize_phone("phone").alias("phone")
    )


def fill_missing_emails_at(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every raw email with its stripped form, the placeholder where missing or blank."""
    return extract_source(spark, base_dir, "customers").select(
        "customer_id", "source_seq", F.col("email").alias("email_raw"), fill_missing_emails("email").alias("email")
    )


def normalize_currency_at(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every raw order currency with its stripped, upper-case form (NULL when blank)."""
    return extract_source(spark, base_dir, "orders").select(
        "order_id", F.col("currency").alias("currency_raw"), normalize_currency("currency").alias("currency")
    )


def parse_iso_timestamp_at(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every raw order date with its parsed date-time (NULL when invalid)."""
    return extract_source(spark, base_dir, "orders").select(
        "order_id", "order_date", parse_datetime("order_date").alias("order_time")
    )


def filter_invalid_amounts_at(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw orders with a positive amount, every status."""
    return filter_invalid_amounts(extract_source(spark, base_dir, "orders"))


def deduplicate_customers_at(spark: SparkSession, base_dir: str) -> DataFrame:
    """The latest raw record of each customer id, all source columns unchanged."""
    return deduplicate_customers(extract_source(spark, base_dir, "customers"))


def clean_customers_at(spark: SparkSession, base_dir: str) -> DataFrame:
    """The customer dimension, not written."""
    return clean_customers(extract_source(spark, base_dir, "customers")).select(*DIM_CUSTOMER_COLUMNS)


def lookup_many_to_one_at(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each valid order with the valid rate of its normalized currency and exact
    date-time, NULL when none; every order appears once because rate keys are unique."""
    orders = filter_invalid_amounts(extract_source(spark, base_dir, "orders"))
    book = RateBook.from_raw(extract_source(spark, base_dir, "rates"))
    keyed = orders.select("order_id", normalize_currency("currency").alias("currency"), parse_datetime("order_date").alias("order_time"))
    rates = book.lookup_side().select(
        F.col("currency").alias("_c"), F.col("rate_time").alias("_t"), "rate_to_usd"
    )
    return keyed.join(rates, (keyed["currency"] == rates["_c"]) & (keyed["order_time"] == rates["_t"]), "left").select(
        "order_id", "currency", "order_time", "rate_to_usd"
    )


def convert_to_usd_at(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every raw order (valid or not) with its exchange rate, US-dollar amount and label."""
    book = RateBook.from_raw(extract_source(spark, base_dir, "rates"))
    return convert_to_usd(extract_source(spark, base_dir, "orders"), book).select(*FACT_COLUMNS)


def clean_orders_at(spark: SparkSession, base_dir: str) -> DataFrame:
    """The order facts, not written."""
    return star_at(spark, base_dir).fct.select(*FACT_COLUMNS)


def load_overwrite_at(spark: SparkSession, base_dir: str) -> DataFrame:
    """Replace the customer dimension table whole and read it back."""
    dim = clean_customers(extract_source(spark, base_dir, "customers")).select(*DIM_CUSTOMER_COLUMNS)
    path = work_dir(spark, "load_overwrite") + "/dim_customers"
    write_counted(dim, path)
    return spark.read.parquet(path)


def load_clustered_at(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the order facts laid out by customer id (after the order id guard) and
    read them back."""
    star = star_at(spark, base_dir)
    assert_unique_key(filter_invalid_amounts(star.raw.orders.select("order_id", "total_amount")), "order_id", "fct_orders")
    path = work_dir(spark, "load_clustered") + "/fct_orders"
    write_counted(clustered(star.fct.select(*FACT_COLUMNS), "customer_id", "order_id"), path)
    return spark.read.parquet(path)


def load_bucketed_at(spark: SparkSession, base_dir: str, buckets: int = 64) -> DataFrame:
    """Write the order facts as a catalog table bucketed by customer and read them back."""
    facts = star_at(spark, base_dir).fct.select(*FACT_COLUMNS)
    return write_bucketed(facts, "fct_orders_by_customer", "customer_id", buckets, work_dir(spark, "load_bucketed"))


def load_csv_fallback_at(spark: SparkSession, base_dir: str) -> DataFrame:
    """The customer dimension through the CSV export, read back."""
    return csv_fallback_export(spark, base_dir, work_dir(spark, "load_csv_fallback"))


def enforce_unique_key_at(spark: SparkSession, base_dir: str) -> DataFrame:
    """The customer dimension after checking that no non-NULL customer id repeats."""
    dim = clean_customers_at(spark, base_dir)
    assert_unique_key(dim, "customer_id", "dim_customers")
    return dim


def audit_customers_at(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row: raw customer rows, unique customers, duplicates removed, placeholder
    emails and missing phones."""
    raw = extract_source(spark, base_dir, "customers")
    return customer_audit(raw, clean_customers(raw))


def audit_orders_at(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row: raw, valid and removed orders."""
    return order_audit(extract_source(spark, base_dir, "orders"))


def audit_fx_sources_at(spark: SparkSession, base_dir: str) -> DataFrame:
    """Facts per rate source label."""
    return star_at(spark, base_dir).fct.groupBy("fx_rate_source").agg(F.count(F.lit(1)).alias("order_count"))


def audit_orphans_at(spark: SparkSession, base_dir: str) -> DataFrame:
    """Facts whose customer is missing from the dimension (NULL matching NULL)."""
    return orphan_audit(star_at(spark, base_dir))


def customer_cohort_at(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each dimension customer's signup cohort ('YYYY-MM', NULL when the date is invalid)."""
    return clean_customers_at(spark, base_dir).select("customer_id", "signup_date", customer_cohort().alias("customer_cohort"))


def clv_rank_at(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each dimension customer's lifetime value and its global rank."""
    star = star_at(spark, base_dir)
    return clv_report(star.dim, star.fct).select("customer_id", "lifetime_value_usd", "clv_rank")


def etl_pipeline_at(spark: SparkSession, base_dir: str) -> DataFrame:
    """The whole load into a fresh folder; row counts of the written tables."""
    return etl_job(spark, base_dir, work_dir(spark, "etl_pipeline"))

