"""Data-quality profiling of the raw tables.

Every check reads the raw tables as delivered, with no cleaning, and returns a
DataFrame. Checks that count use one global or grouped aggregation with map-side
partial aggregation; checks that list rows are scans with pushed-down filters.
Profiling uses its own strict date rule and trims the space character only, on
purpose: it reports what the raw text looks like.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.functions import is_strict_iso_date
from ledgerflow.sources import RawTables, extract_source, load_raw_tables
from ledgerflow.sources.sinks import write_counted

# Profiling checks submitted to Spark at the same time.
PARALLEL_CHECKS = 6

# Labels of the three raw sources in profiling output.
SOURCE_LABELS = {"customers": "customers", "orders": "orders", "rates": "exchange_rates"}


def _int(pred):
    return pred.cast("long")


def profile_columns(raw: RawTables) -> DataFrame:
    """(source, position, column_name, data_type, null_count) for every raw column."""
    parts = []
    for key, df in (("customers", raw.customers), ("orders", raw.orders), ("rates", raw.rates)):
        counts = df.agg(
            *[F.count_if(F.col(f"`{f.name}`").isNull()).alias(f"c{i}") for i, f in enumerate(df.schema.fields)]
        )
        entries = [
            F.struct(
                F.lit(i + 1).alias("position"),
                F.lit(f.name).alias("column_name"),
                F.lit(f.dataType.simpleString().lower()).alias("data_type"),
                F.col(f"c{i}").cast("bigint").alias("null_count"),
            )
            for i, f in enumerate(df.schema.fields)
        ]
        parts.append(
            counts.select(F.lit(SOURCE_LABELS[key]).alias("source"), F.explode(F.array(*entries)).alias("e")).select(
                "source", "e.position", "e.column_name", "e.data_type", "e.null_count"
            )
        )
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def profile_sample(raw: RawTables, n: int = 10) -> DataFrame:
    """A first look: ``n`` raw orders, all columns, in no set order."""
    return raw.orders.limit(n)


def profile_row_counts(raw: RawTables) -> DataFrame:
    """(view_name, row_count) for each raw source; every row counts."""
    def one(label, df):
        return df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(label).alias("view_name"), "row_count")

    return one("customers", raw.customers).unionByName(one("orders", raw.orders)).unionByName(
        one("exchange_rates", raw.rates)
    )


def profile_duplicate_customers(raw: RawTables) -> DataFrame:
    """Customer ids with two or more raw records, and their non-NULL signup dates
    joined by ' | ' in source order (NULL ids form one group)."""
    c = raw.customers
    dated = F.when(F.col("signup_date").isNotNull(), F.struct("source_seq", "signup_date"))
    dates = F.transform(F.array_sort(F.collect_list(dated)), lambda s: s["signup_date"])
    return (
        c.groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("record_count"), dates.alias("_dates"))
        .where(F.col("record_count") > 1)
        .select(
            "customer_id",
            "record_count",
            F.when(F.size("_dates") > 0, F.array_join("_dates", " | ")).alias("signup_dates"),
        )
    )


def profile_email_quality(raw: RawTables) -> DataFrame:
    """Counts of NULL, blank (spaces only) and malformed emails over all raw rows.

    Sums of predicates keep SQL semantics: NULL over no rows, and ``blank_email`` is
    NULL when every email is NULL.
    """
    e = F.col("email")
    blank = F.trim(e) == ""
    malformed = e.isNotNull() & (F.trim(e) != "") & ~e.like("%_@_%._%")
    return raw.customers.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.sum(_int(e.isNull())).alias("null_email"),
        F.sum(_int(blank)).alias("blank_email"),
        F.sum(_int(malformed)).alias("malformed_email"),
    )


def phone_pattern(phone: str = "phone"):
    p = F.col(phone)
    return (
        F.when(p.isNull() | (F.trim(p) == ""), "missing")
        .when(p.rlike("[A-Za-z]"), "contains letters")
        .when(p.rlike("[^0-9]"), "has formatting characters")
        .otherwise("digits only")
    )


def profile_phone_patterns(raw: RawTables) -> DataFrame:
    """Every raw phone with its pattern: missing, letters, formatting or digits only."""
    return raw.customers.select("customer_id", "phone", phone_pattern().alias("phone_pattern"))


def profile_invalid_signup_dates(raw: RawTables) -> DataFrame:
    """Raw customer rows whose signup date is NULL or not a strict ISO calendar date."""
    return raw.customers.where(~is_strict_iso_date("signup_date")).select("customer_id", "signup_date")


def profile_name_whitespace(raw: RawTables) -> DataFrame:
    """Raw customer rows whose name is NULL or padded with spaces, shown in brackets."""
    n = F.col("full_name")
    return raw.customers.where(n.isNull() | (n != F.trim(n))).select(
        "customer_id", F.concat(F.lit("["), n, F.lit("]")).alias("full_name_raw")
    )


def invalid_amount(amount: str = "total_amount"):
    a = F.col(amount)
    return a.isNull() | F.isnan(a) | (a <= 0)


def profile_invalid_amounts(raw: RawTables) -> DataFrame:
    """Raw orders with a NULL, NaN, zero or negative amount: what cleaning drops."""
    return raw.orders.where(invalid_amount()).select(
        "order_id", "customer_id", "total_amount", "currency", "status"
    )


def profile_status_breakdown(raw: RawTables) -> DataFrame:
    """Rows per raw status value and how many have a zero or negative amount."""
    return raw.orders.groupBy("status").agg(
        F.count(F.lit(1)).alias("order_count"),
        F.sum(_int(F.col("total_amount") <= 0)).alias("non_positive_amounts"),
    )


def profile_currency_values(raw: RawTables) -> DataFrame:
    """Every raw currency value in brackets ('[NULL]' for NULL) with its row count."""
    return raw.orders.groupBy("currency").agg(F.count(F.lit(1)).alias("order_count")).select(
        F.concat(F.lit("["), F.coalesce("currency", F.lit("NULL")), F.lit("]")).alias("currency_raw"),
        "order_count",
    )


def profile_orphan_orders(raw: RawTables) -> DataFrame:
    """Raw orders whose customer id equals no raw customer id (NULL never matches)."""
    return raw.orders.join(raw.customers.select("customer_id"), "customer_id", "left_anti").select(
        "order_id", "customer_id", "total_amount", "currency"
    )


def profile_duplicate_orders(raw: RawTables) -> DataFrame:
    """Order ids held by two or more raw rows."""
    return (
        raw.orders.groupBy("order_id")
        .agg(F.count(F.lit(1)).alias("record_count"))
        .where(F.col("record_count") > 1)
    )


def profile_invalid_order_dates(raw: RawTables) -> DataFrame:
    """Raw orders whose order date is NULL or not a strict ISO calendar date."""
    return raw.orders.where(~is_strict_iso_date("order_date")).select("order_id", "order_date")


def profile_rate_coverage(raw: RawTables) -> DataFrame:
    """Per raw currency value: first and last date text and the number of rate rows."""
    return raw.rates.groupBy("currency").agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count(F.lit(1)).alias("rate_days"),
    )


def profile_duplicate_rates(raw: RawTables) -> DataFrame:
    """Raw (currency, date) text pairs held by two or more rate rows."""
    return (
        raw.rates.groupBy("currency", "date")
        .agg(F.count(F.lit(1)).alias("rate_count"))
        .where(F.col("rate_count") > 1)
    )


def profile_missing_rates(raw: RawTables) -> DataFrame:
    """Raw non-USD orders with no rate on exactly equal currency and date texts.

    A left join, not an anti join: a matching rate row whose rate is NULL is listed too.
    """
    o = raw.orders.where(F.col("currency").isNotNull() & (F.col("currency") != "USD"))
    r = raw.rates.select(
        F.col("currency").alias("_r_currency"), F.col("date").alias("_r_date"), F.col("rate_to_usd")
    )
    return (
        o.join(r, (o["currency"] == r["_r_currency"]) & (o["order_date"] == r["_r_date"]), "left")
        .where(F.col("rate_to_usd").isNull())
        .select("order_id", "order_date", "currency", "total_amount")
    )


CHECKS: dict[str, Callable[[RawTables], DataFrame]] = {
    "profile_columns": profile_columns,
    "profile_sample": profile_sample,
    "profile_row_counts": profile_row_counts,
    "profile_duplicate_customers": profile_duplicate_customers,
    "profile_email_quality": profile_email_quality,
    "profile_phone_patterns": profile_phone_patterns,
    "profile_invalid_signup_dates": profile_invalid_signup_dates,
    "profile_name_whitespace": profile_name_whitespace,
    "profile_invalid_amounts": profile_invalid_amounts,
    "profile_status_breakdown": profile_status_breakdown,
    "profile_currency_values": profile_currency_values,
    "profile_orphan_orders": profile_orphan_orders,
    "profile_duplicate_orders": profile_duplicate_orders,
    "profile_invalid_order_dates": profile_invalid_order_dates,
    "profile_rate_coverage": profile_rate_coverage,
    "profile_duplicate_rates": profile_duplicate_rates,
    "profile_missing_rates": profile_missing_rates,
}


def run_check(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Run one profiling check on the raw tables in ``base_dir``."""
    return CHECKS[name](load_raw_tables(spark, base_dir))


def quality_profile_job(spark: SparkSession, base_dir: str, out_dir: str) -> DataFrame:
    """Run all checks, write each check's rows to ``out_dir/<check>``, and return
    (check_name, result_rows), counted while writing.

    The raw tables are read as stored: every check prunes to the few columns it needs,
    so rereading the columnar files is cheaper than caching whole tables.
    """
    raw = load_raw_tables(spark, base_dir)

    def run(item):
        name, check = item
        return name, write_counted(check(raw), f"{out_dir.rstrip('/')}/{name}")

    # The checks are independent jobs; submitting them together keeps every core busy
    # while small checks wait on scheduling.
    with ThreadPoolExecutor(max_workers=PARALLEL_CHECKS) as pool:
        counts = list(pool.map(run, CHECKS.items()))
    return spark.createDataFrame(counts, "check_name string, result_rows bigint")


# -- runnable from a folder of raw tables ------------------------------------------------


def profile_columns_at(spark: SparkSession, base_dir: str) -> DataFrame:
    return profile_columns(load_raw_tables(spark, base_dir))


def profile_sample_at(spark: SparkSession, base_dir: str) -> DataFrame:
    return profile_sample(load_raw_tables(spark, base_dir))


def profile_sample_customers_at(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ten raw customer records."""
    return extract_source(spark, base_dir, "customers").limit(10)


def profile_sample_rates_at(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ten raw exchange rates."""
    return extract_source(spark, base_dir, "rates").limit(10)


def profile_row_counts_at(spark: SparkSession, base_dir: str) -> DataFrame:
    return profile_row_counts(load_raw_tables(spark, base_dir))


def profile_duplicate_customers_at(spark: SparkSession, base_dir: str) -> DataFrame:
    return profile_duplicate_customers(load_raw_tables(spark, base_dir))


def profile_email_quality_at(spark: SparkSession, base_dir: str) -> DataFrame:
    return profile_email_quality(load_raw_tables(spark, base_dir))


def profile_phone_patterns_at(spark: SparkSession, base_dir: str) -> DataFrame:
    return profile_phone_patterns(load_raw_tables(spark, base_dir))


def profile_invalid_signup_dates_at(spark: SparkSession, base_dir: str) -> DataFrame:
    return profile_invalid_signup_dates(load_raw_tables(spark, base_dir))


def profile_name_whitespace_at(spark: SparkSession, base_dir: str) -> DataFrame:
    return profile_name_whitespace(load_raw_tables(spark, base_dir))


def profile_invalid_amounts_at(spark: SparkSession, base_dir: str) -> DataFrame:
    return profile_invalid_amounts(load_raw_tables(spark, base_dir))


def profile_status_breakdown_at(spark: SparkSession, base_dir: str) -> DataFrame:
    return profile_status_breakdown(load_raw_tables(spark, base_dir))


def profile_currency_values_at(spark: SparkSession, base_dir: str) -> DataFrame:
    return profile_currency_values(load_raw_tables(spark, base_dir))


def profile_orphan_orders_at(spark: SparkSession, base_dir: str) -> DataFrame:
    return profile_orphan_orders(load_raw_tables(spark, base_dir))


def profile_duplicate_orders_at(spark: SparkSession, base_dir: str) -> DataFrame:
    return profile_duplicate_orders(load_raw_tables(spark, base_dir))


def profile_invalid_order_dates_at(spark: SparkSession, base_dir: str) -> DataFrame:
    return profile_invalid_order_dates(load_raw_tables(spark, base_dir))


def profile_rate_coverage_at(spark: SparkSession, base_dir: str) -> DataFrame:
    return profile_rate_coverage(load_raw_tables(spark, base_dir))


def profile_duplicate_rates_at(spark: SparkSession, base_dir: str) -> DataFrame:
    return profile_duplicate_rates(load_raw_tables(spark, base_dir))


def profile_missing_rates_at(spark: SparkSession, base_dir: str) -> DataFrame:
    return profile_missing_rates(load_raw_tables(spark, base_dir))
