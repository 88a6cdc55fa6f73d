"""The order change feed: versions, current state, status history and the upsert.

An order's versions are its first delivery (the latest-landed row if the order id
repeats in the first deliveries) followed by its change-feed rows in ``change_seq``
order; replayed feed rows (equal ``change_seq``) are one version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.functions import ntz_as_utc, parse_datetime, utc_date
from ledgerflow.operators.orders import clean_orders
from ledgerflow.operators.rates import RateBook
from ledgerflow.sources import extract_source, read_order_updates
from ledgerflow.sources.schemas import FACT_COLUMNS

ORDER_STATE_COLUMNS = [
    "order_id",
    "customer_id",
    "order_date",
    "total_amount",
    "currency",
    "status",
    "loaded_at",
]


def distinct_changes(updates: DataFrame) -> DataFrame:
    """One row per (order, change_seq): replayed feed rows are equal, keep one.

    Only the feed is shuffled here; it is small next to the first deliveries.
    """
    return updates.select(*ORDER_STATE_COLUMNS, "change_seq").dropDuplicates(["order_id", "change_seq"])


def order_latest_state(orders: DataFrame, updates: DataFrame) -> DataFrame:
    """One row per order id: the columns of its last version and its number of versions.

    First deliveries are shuffled once, by order id, into an aggregation that keeps the
    running latest version per order (a change ranks above the first delivery, a larger
    ``change_seq`` above a smaller one, a later landing above an earlier duplicate).
    """
    first = orders.select(*ORDER_STATE_COLUMNS, F.lit(None).cast("bigint").alias("change_seq"))
    rows = first.unionByName(distinct_changes(updates))
    key = F.struct(
        F.col("change_seq").isNotNull().alias("is_change"),
        F.col("change_seq").alias("seq"),
        F.col("loaded_at").alias("landed"),
    )
    latest = rows.groupBy("order_id").agg(
        F.max_by(F.struct(*ORDER_STATE_COLUMNS[1:], "change_seq"), key).alias("_last"),
        F.max(F.col("change_seq").isNull().cast("int")).alias("_has_first"),
        F.count("change_seq").alias("_changes"),
    )
    return latest.select(
        "order_id",
        *[F.col(f"_last.{c}").alias(c) for c in ORDER_STATE_COLUMNS[1:]],
        F.col("_last.change_seq").alias("change_seq"),
        (F.col("_has_first") + F.col("_changes")).cast("bigint").alias("version_count"),
    )


def order_status_history(orders: DataFrame, updates: DataFrame) -> DataFrame:
    """Every version after an order's first whose raw status differs from the previous
    version's (NULL equals NULL). Only orders present in the feed can change, so first
    deliveries are semi-joined to the feed's order ids before the per-order window."""
    changed_ids = updates.select("order_id").distinct()
    first = (
        orders.select("order_id", "status", "loaded_at")
        .join(changed_ids, "order_id", "left_semi")
        .groupBy("order_id")
        .agg(F.max_by(F.struct("status", "loaded_at"), "loaded_at").alias("_v"))
        .select("order_id", "_v.status", "_v.loaded_at", F.lit(None).cast("bigint").alias("change_seq"))
    )
    later = distinct_changes(updates).select("order_id", "status", "loaded_at", "change_seq")
    rows = first.unionByName(later)
    w = Window.partitionBy("order_id").orderBy(F.col("change_seq").asc_nulls_first())
    prev = rows.withColumn("from_status", F.lag("status").over(w)).withColumn(
        "_n", F.row_number().over(w)
    )
    return prev.where((F.col("_n") > 1) & ~F.col("from_status").eqNullSafe(F.col("status"))).select(
        "order_id",
        "from_status",
        F.col("status").alias("to_status"),
        F.col("loaded_at").alias("changed_at"),
        "change_seq",
    )


def fct_orders_upsert(orders: DataFrame, updates: DataFrame, book: RateBook) -> DataFrame:
    """The order facts after applying the change feed: the cleaning of each order's
    latest version; an order whose latest amount is invalid is absent."""
    state = order_latest_state(orders, updates).select(*ORDER_STATE_COLUMNS)
    return clean_orders(state, book).select(*FACT_COLUMNS)


def profile_update_feed(orders: DataFrame, updates: DataFrame) -> DataFrame:
    """Per UTC landing day of the feed: rows, replayed rows, orders changed and orders
    never delivered in the first deliveries."""
    known = orders.select("order_id").distinct().withColumn("_known", F.lit(True))
    rows = updates.select("order_id", "change_seq", utc_date("loaded_at").alias("load_day")).join(
        known, "order_id", "left"
    )
    return rows.groupBy("load_day").agg(
        F.count(F.lit(1)).alias("change_rows"),
        (F.count(F.lit(1)) - F.count_distinct("change_seq")).alias("replayed_rows"),
        F.count_distinct("order_id").alias("orders_changed"),
        F.count_distinct(F.when(F.col("_known").isNull(), F.col("order_id"))).alias("new_orders"),
    )


# Delay bands of landing rows: label and lower bound in hours (upper bound = next one).
DELAY_BANDS = [
    ("<1h", 0),
    ("1h-6h", 1),
    ("6h-24h", 6),
    ("1d-7d", 24),
    ("7d-30d", 24 * 7),
    (">30d", 24 * 30),
]


def late_arrival_profile(orders: DataFrame) -> DataFrame:
    """Rows per landing-delay band (loaded_at minus the order time read as UTC)."""
    ts = ntz_as_utc(parse_datetime("order_date"))
    rows = orders.select(
        ((F.unix_micros("loaded_at") - F.unix_micros(ts)) / F.lit(3_600_000_000.0)).alias("_h")
    ).where(F.col("_h").isNotNull())
    band = F.when(F.col("_h") < 0, "early")
    for (label, lower), (_, upper) in zip(DELAY_BANDS, DELAY_BANDS[1:] + [(None, None)]):
        cond = F.col("_h") >= lower if upper is None else (F.col("_h") >= lower) & (F.col("_h") < upper)
        band = band.when(cond, label)
    return rows.groupBy(band.alias("band")).agg(
        F.count(F.lit(1)).alias("row_count"), F.max("_h").alias("max_delay_hours")
    )


# -- runnable from a folder of raw tables ------------------------------------------------


def order_latest_state_at(spark: SparkSession, base_dir: str) -> DataFrame:
    return order_latest_state(extract_source(spark, base_dir, "orders"), read_order_updates(spark, base_dir))


def order_status_history_at(spark: SparkSession, base_dir: str) -> DataFrame:
    return order_status_history(extract_source(spark, base_dir, "orders"), read_order_updates(spark, base_dir))


def profile_update_feed_at(spark: SparkSession, base_dir: str) -> DataFrame:
    return profile_update_feed(extract_source(spark, base_dir, "orders"), read_order_updates(spark, base_dir))


def late_arrival_profile_at(spark: SparkSession, base_dir: str) -> DataFrame:
    return late_arrival_profile(extract_source(spark, base_dir, "orders"))
