"""Every version of the order facts, with the time span in which it was current.

The plain facts only know the present. The history also answers what a report said in the
past: the facts of any moment are the versions whose span covers it.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.operators.orders import clean_orders
from ledgerflow.operators.rates import RateBook
from ledgerflow.plans.feed import ORDER_STATE_COLUMNS, distinct_changes
from ledgerflow.session import work_dir
from ledgerflow.sources import extract_source, read_order_updates
from ledgerflow.sources.schemas import FACT_COLUMNS

# Parts the stored history into versions that are still current and those that are not.
_ENDED = "ended"


def version_spans(orders: DataFrame, updates: DataFrame) -> DataFrame:
    """The raw order versions that were ever current, each with ``valid_to``.

    Versions of an order follow each other as first deliveries by landing time, then as changes
    by ``change_seq``. Each is current from its landing until any later version lands. One that
    lands after a later version never was current and is left out, though it may end earlier ones.
    """
    first = orders.select(*ORDER_STATE_COLUMNS, F.lit(None).cast("bigint").alias("change_seq"))
    versions = first.unionByName(distinct_changes(updates))
    # From the last version to the first, so that the earliest landing so far is a running minimum.
    later = Window.partitionBy("order_id").orderBy(F.col("change_seq").desc_nulls_last(), F.col("loaded_at").desc())
    spans = versions.withColumn("valid_to", F.min("loaded_at").over(later.rowsBetween(Window.unboundedPreceding, -1)))
    return spans.where(F.col("valid_to").isNull() | (F.col("valid_to") > F.col("loaded_at"))).drop("change_seq")


def fact_history(orders: DataFrame, updates: DataFrame, book: RateBook) -> DataFrame:
    """One row per order version that was ever current and has a valid amount.

    ``valid_from`` is when the version landed, ``valid_to`` when another one replaced it (NULL for
    the current one). A version with an invalid amount has no row, yet it ends the one before.
    """
    facts = clean_orders(version_spans(orders, updates), book).withColumnRenamed("loaded_at", "valid_from")
    rest = [c for c in FACT_COLUMNS if c not in ("order_id", "loaded_at")]
    return facts.select("order_id", "valid_from", "valid_to", *rest)


def write_history(history: DataFrame, path: str) -> None:
    """Store the history so that reading the current facts skips all ended versions."""
    history.withColumn(_ENDED, F.col("valid_to").isNotNull()).write.partitionBy(_ENDED).parquet(path)


def read_history(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def facts_as_of(stored: DataFrame, moment: datetime | None = None) -> DataFrame:
    """The order facts as they stood at ``moment``, or the current ones, from a stored history."""
    if moment is None:
        rows = stored.where(~F.col(_ENDED))
    else:
        at = F.lit(moment)
        rows = stored.where((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at)))
    return rows.withColumnRenamed("valid_from", "loaded_at").select(*FACT_COLUMNS)


# -- runnable with a fresh folder under the shared checkpoint folder ----------------------


def fct_orders_history_at(spark: SparkSession, base_dir: str) -> DataFrame:
    """The history of all orders of ``base_dir``, written and read back."""
    book = RateBook.from_raw(extract_source(spark, base_dir, "rates"))
    path = work_dir(spark, "fct_orders_history")
    write_history(fact_history(extract_source(spark, base_dir, "orders"), read_order_updates(spark, base_dir), book), path)
    return read_history(spark, path).drop(_ENDED)
