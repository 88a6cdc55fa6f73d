"""Streaming jobs run over the raw tables of a folder until they have caught up.

Each function streams the landing table, waits for an ``availableNow`` run to finish
and returns the sink's final content. ``max_files_per_batch`` cuts the input into
micro-batches by landed files; the result does not depend on the cut.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.functions.money import to_money
from ledgerflow.operators.customers import clean_customers
from ledgerflow.operators.rates import RateBook
from ledgerflow.plans.stored_facts import fact_table, store_first_facts
from ledgerflow.session import cut_lineage, work_dir
from ledgerflow.sources import extract_source
from ledgerflow.sources.extract import table_path
from ledgerflow.sources.keyed_table import KeyedTable
from ledgerflow.sources.schemas import DIM_CUSTOMER_COLUMNS
from ledgerflow.streaming.jobs import (
    CUSTOMER_SCHEMA,
    ORDER_SCHEMA,
    UPDATE_SCHEMA,
    landing_stream,
    run_until_caught_up,
    start_clean_orders,
    start_customer_upsert,
    start_daily_revenue,
    start_incremental_order_load,
    start_late_orders,
    start_order_upsert,
    start_orphan_alerts,
    start_quality_counts,
)


def _book(spark: SparkSession, base_dir: str) -> RateBook:
    return RateBook.from_raw(extract_source(spark, base_dir, "rates"))


def _orders(spark: SparkSession, base_dir: str, max_files: int | None) -> DataFrame:
    return landing_stream(spark, table_path(base_dir, "shop_orders"), ORDER_SCHEMA, max_files)


def stream_clean_orders(spark: SparkSession, base_dir: str, out_dir: str, max_files_per_batch=None) -> DataFrame:
    sink = f"{out_dir}/fct_orders"
    q = start_clean_orders(_orders(spark, base_dir, max_files_per_batch), _book(spark, base_dir), sink, f"{out_dir}/_checkpoint")
    run_until_caught_up(q)
    return spark.read.parquet(sink)


def incremental_order_load(spark: SparkSession, base_dir: str, out_dir: str, max_files_per_batch=None) -> DataFrame:
    table = fact_table(spark, f"{out_dir}/fct_orders")
    q = start_incremental_order_load(
        _orders(spark, base_dir, max_files_per_batch), _book(spark, base_dir), table, f"{out_dir}/_checkpoint"
    )
    run_until_caught_up(q)
    return table.read()


def stream_order_upsert(spark: SparkSession, base_dir: str, out_dir: str, max_files_per_batch=None) -> DataFrame:
    """Start from the facts of the first deliveries (written once, as batch 0), then
    stream the change feed; a restart resumes the stream."""
    book = _book(spark, base_dir)
    table = fact_table(spark, f"{out_dir}/fct_orders")
    if not table.has_batch(0):
        store_first_facts(table, extract_source(spark, base_dir, "orders"), book)
    updates = landing_stream(spark, table_path(base_dir, "order_updates"), UPDATE_SCHEMA, max_files_per_batch)
    run_until_caught_up(start_order_upsert(updates, book, table, f"{out_dir}/_checkpoint"))
    return table.read(base_batch=0)


def stream_orphan_alerts(spark: SparkSession, base_dir: str, out_dir: str, max_files_per_batch=None) -> DataFrame:
    # Written once, so that every batch of the stream meets the same customers.
    dim = cut_lineage(clean_customers(extract_source(spark, base_dir, "customers")).select("customer_id"))
    sink = f"{out_dir}/alerts"
    q = start_orphan_alerts(
        _orders(spark, base_dir, max_files_per_batch), _book(spark, base_dir), dim, sink, f"{out_dir}/_checkpoint"
    )
    run_until_caught_up(q)
    return spark.read.parquet(sink)


def stream_late_orders(spark: SparkSession, base_dir: str, out_dir: str, max_files_per_batch=None) -> DataFrame:
    sink = f"{out_dir}/late"
    run_until_caught_up(start_late_orders(_orders(spark, base_dir, max_files_per_batch), sink, f"{out_dir}/_checkpoint"))
    return spark.read.parquet(sink)


def stream_quality_counts(spark: SparkSession, base_dir: str, out_dir: str, max_files_per_batch=None) -> DataFrame:
    cols = ["load_day", "row_count", "invalid_amount", "invalid_date", "missing_currency", "unknown_status"]
    table = KeyedTable(spark, f"{out_dir}/counts", "load_day", cols)
    run_until_caught_up(start_quality_counts(_orders(spark, base_dir, max_files_per_batch), table, f"{out_dir}/_checkpoint"))
    return table.read().select("load_day", *[F.col(c).cast("bigint") for c in cols[1:]])


def stream_daily_revenue(spark: SparkSession, base_dir: str, out_dir: str, max_files_per_batch=None) -> DataFrame:
    cols = ["order_day", "completed_orders", "revenue_cents", "late_rows"]
    table = KeyedTable(spark, f"{out_dir}/daily", "order_day", cols)
    q = start_daily_revenue(
        _orders(spark, base_dir, max_files_per_batch), _book(spark, base_dir), table, f"{out_dir}/_checkpoint"
    )
    run_until_caught_up(q)
    return table.read().select(
        "order_day",
        F.col("completed_orders").cast("bigint"),
        to_money("revenue_cents").alias("revenue_usd"),
        F.col("late_rows").cast("bigint"),
    )


def stream_customer_upsert(spark: SparkSession, base_dir: str, out_dir: str, max_files_per_batch=None) -> DataFrame:
    table = KeyedTable(spark, f"{out_dir}/dim_customers", "customer_id", DIM_CUSTOMER_COLUMNS)
    customers = landing_stream(spark, table_path(base_dir, "shop_customers"), CUSTOMER_SCHEMA, max_files_per_batch)
    run_until_caught_up(start_customer_upsert(customers, table, f"{out_dir}/_checkpoint"))
    return table.read()


# -- runnable with a fresh folder under the shared checkpoint folder ----------------------


def stream_clean_orders_at(spark: SparkSession, base_dir: str) -> DataFrame:
    return stream_clean_orders(spark, base_dir, work_dir(spark, "stream_clean_orders"))


def incremental_order_load_at(spark: SparkSession, base_dir: str) -> DataFrame:
    return incremental_order_load(spark, base_dir, work_dir(spark, "incremental_order_load"))


def stream_order_upsert_at(spark: SparkSession, base_dir: str) -> DataFrame:
    return stream_order_upsert(spark, base_dir, work_dir(spark, "stream_order_upsert"))


def stream_orphan_alerts_at(spark: SparkSession, base_dir: str) -> DataFrame:
    return stream_orphan_alerts(spark, base_dir, work_dir(spark, "stream_orphan_alerts"))


def stream_late_orders_at(spark: SparkSession, base_dir: str) -> DataFrame:
    return stream_late_orders(spark, base_dir, work_dir(spark, "stream_late_orders"))


def stream_quality_counts_at(spark: SparkSession, base_dir: str) -> DataFrame:
    return stream_quality_counts(spark, base_dir, work_dir(spark, "stream_quality_counts"))


def stream_daily_revenue_at(spark: SparkSession, base_dir: str) -> DataFrame:
    return stream_daily_revenue(spark, base_dir, work_dir(spark, "stream_daily_revenue"))


def stream_customer_upsert_at(spark: SparkSession, base_dir: str) -> DataFrame:
    return stream_customer_upsert(spark, base_dir, work_dir(spark, "stream_customer_upsert"))
