"""The order facts as a stored table that changes in place.

Facts are kept by order id. Change deliveries, late exchange rates and months sent again each
add one batch with only the orders they touch; readers see a batch once it is complete. A row's
version is that of the order change behind it, so stale changes never win, whatever came between.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.functions import month_text, parse_datetime, utc_date
from ledgerflow.operators.orders import clean_orders, convert_to_usd, filter_invalid_amounts, valid_amount
from ledgerflow.operators.rates import RateBook
from ledgerflow.session import cut_lineage, drop_scratch, work_dir
from ledgerflow.sources import extract_source, read_order_updates
from ledgerflow.sources.keyed_table import DELETED, VERSION, KeyedTable
from ledgerflow.sources.schemas import FACT_COLUMNS, FX_ASSUMED_USD, FX_EXACT
from ledgerflow.sources.sinks import assert_unique_key


def fact_table(spark: SparkSession, path: str) -> KeyedTable:
    return KeyedTable(spark, path, "order_id", FACT_COLUMNS)


def change_version(is_change: Column, seq: Column) -> Column:
    """Version of an order row: first deliveries rank below every change."""
    return F.struct(is_change.alias("is_change"), seq.cast("bigint").alias("seq"))


def first_delivery() -> Column:
    return change_version(F.lit(False), F.lit(None))


def store_first_facts(table: KeyedTable, orders: DataFrame, book: RateBook) -> None:
    """Begin the table with the facts of the first deliveries; fails if an order id repeats."""
    assert_unique_key(filter_invalid_amounts(orders.select("order_id", "total_amount")), "order_id", "fct_orders")
    table.write_batch(clean_orders(orders, book), 0, first_delivery())


def changed_facts(updates: DataFrame, book: RateBook) -> DataFrame:
    """Order changes as facts with ``change_seq`` and ``is_valid``; an invalid amount deletes the order."""
    return convert_to_usd(updates, book).select(*FACT_COLUMNS, "change_seq", valid_amount().alias("is_valid"))


def apply_changes(table: KeyedTable, updates: DataFrame, book: RateBook, batch: Column | None = None) -> None:
    """Merge a delivery of the change feed into the facts. Repeated and stale changes have no effect.

    ``batch`` cuts the delivery into several batches by a number above all earlier ones.
    """
    facts, version = changed_facts(updates, book), change_version(F.lit(True), F.col("change_seq"))
    if batch is None:
        table.write_batch(facts, table.next_batch(), version, ~F.col("is_valid"))
    else:
        table.write_batches(facts, batch, version, ~F.col("is_valid"))


def backfill_rates(table: KeyedTable, rates: DataFrame) -> DataFrame:
    """Correct the facts booked as US dollars for which ``rates``, old and late ones, now have a rate.

    Fails before any change if two valid rates share a currency and date-time. Returns one row for
    each corrected fact, with its dollars before and after. Facts without a late rate stay as they
    are, so a second run corrects nothing.
    """
    book = RateBook.from_raw(rates)
    waiting = table.state().where(~F.col(DELETED) & (F.col("fx_rate_source") == FX_ASSUMED_USD) & F.col("currency").isNotNull())
    priced = convert_to_usd(waiting.withColumnRenamed("usd_amount", "assumed_usd_amount").drop("exchange_rate", "fx_rate_source"), book)
    corrected = cut_lineage(priced.where(F.col("fx_rate_source") == FX_EXACT))
    if not corrected.isEmpty():
        table.write_batch(corrected, table.next_batch(), F.col(VERSION))
    return corrected.select("order_id", "currency", "assumed_usd_amount", "exchange_rate", "usd_amount")


def reload_month(table: KeyedTable, resent: DataFrame, month: str, book: RateBook) -> None:
    """Replace the facts of ``month`` ('YYYY-MM') by the orders that the source sent again.

    Stored facts dated in the month, and those whose order is sent again, go unless a valid resent
    order takes their place. All of it is one batch: readers find the old month or the new one.
    """
    resent = cut_lineage(resent)  # read four times
    stored = table.only("order_date").state().select("order_id", VERSION, DELETED, month_text(parse_datetime("order_date")).alias("month"))
    sent = clean_orders(resent, book).withColumn("sent", F.lit(True))
    assert_unique_key(resent.select("order_id"), "order_id", "resent orders")
    again = resent.select(F.col("order_id").alias("sent_id"))
    known = stored.join(again, stored["order_id"] == again["sent_id"], "left")
    touched = known.where(F.col("sent_id").isNotNull() | ((F.col("month") == month) & ~F.col(DELETED)))
    rows = touched.select("order_id", VERSION).join(sent, "order_id", "full")
    table.write_batch(rows, table.next_batch(), F.coalesce(VERSION, first_delivery()), F.col("sent").isNull())
    drop_scratch(resent)


# -- runnable with a fresh folder under the shared checkpoint folder ----------------------


def stored_facts_at(spark: SparkSession, base_dir: str, job: str) -> tuple[KeyedTable, RateBook]:
    """A new fact table with the first deliveries of ``base_dir``."""
    table = fact_table(spark, work_dir(spark, job) + "/fct_orders")
    book = RateBook.from_raw(extract_source(spark, base_dir, "rates"))
    store_first_facts(table, extract_source(spark, base_dir, "orders"), book)
    return table, book


def fct_orders_upsert_at(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stored facts after the change feed was merged into them."""
    table, book = stored_facts_at(spark, base_dir, "fct_orders_upsert")
    apply_changes(table, read_order_updates(spark, base_dir), book)
    return table.read(base_batch=0)


def fct_orders_compaction_at(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stored facts after the change feed, landed in one batch a month, was folded into one snapshot."""
    table, book = stored_facts_at(spark, base_dir, "fct_orders_compaction")
    updates = read_order_updates(spark, base_dir)
    landed = utc_date("loaded_at")
    apply_changes(table, updates, book, F.year(landed) * 12 + F.month(landed))
    table.compact()
    return table.read()
