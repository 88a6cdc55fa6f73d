"""How later changes restated the revenue first booked for each month."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.functions import month_text, parse_datetime
from ledgerflow.functions.money import cents, to_money
from ledgerflow.operators.orders import clean_orders
from ledgerflow.operators.rates import RateBook
from ledgerflow.plans.clv import COMPLETED
from ledgerflow.plans.feed import fct_orders_upsert
from ledgerflow.sources import extract_source, read_order_updates

PARTS = ["booked", "added", "removed", "corrected"]


def monthly_restatement(booked: DataFrame, was: DataFrame, now: DataFrame) -> DataFrame:
    """Completed revenue per order month as first booked, and what changed it since.

    ``booked`` holds all facts as first booked; ``was`` and ``now`` hold the orders that changed
    since, before and after. Only those are compared order by order. An order that moved to another
    month, or is no longer completed, is removed from the one and added to the other.
    ``current_usd`` is ``booked_usd + added_usd - removed_usd + corrected_usd``.
    """
    old, new = (_completed(f).select("order_id", F.struct("month", "usd").alias(side)) for f, side in ((was, "old"), (now, "new")))
    stays = F.col("old").isNotNull() & F.col("new").isNotNull() & F.col("old.month").eqNullSafe(F.col("new.month"))
    changes = old.join(new, "order_id", "full").select(
        F.explode(
            F.when(stays, F.array(_entry("new.month", corrected=F.col("new.usd") - F.col("old.usd")))).otherwise(
                F.array(
                    F.when(F.col("old").isNotNull(), _entry("old.month", removed=F.col("old.usd"))),
                    F.when(F.col("new").isNotNull(), _entry("new.month", added=F.col("new.usd"))),
                )
            )
        ).alias("entry")
    )
    first = _completed(booked).groupBy("month").agg(F.sum("usd").alias("usd")).select(_entry("month", booked=F.col("usd")).alias("entry"))
    rows = first.unionByName(changes.where("entry IS NOT NULL")).select("entry.*")
    sums = rows.groupBy(F.col("month").alias("order_month")).agg(*[F.sum(p).alias(p) for p in PARTS])
    current = F.col("booked") + F.col("added") - F.col("removed") + F.col("corrected")
    return sums.select("order_month", *[to_money(p).alias(f"{p}_usd") for p in PARTS], to_money(current).alias("current_usd"))


def _completed(facts: DataFrame) -> DataFrame:
    month = month_text(parse_datetime("order_date"))
    return facts.where(F.col("status") == COMPLETED).select("order_id", month.alias("month"), cents("usd_amount").alias("usd"))


def _entry(month: str, **amounts):
    """What one order, or one month, adds to each part of the statement."""
    parts = [amounts.get(p, F.lit(0)).cast("decimal(38,2)").alias(p) for p in PARTS]
    return F.struct(F.col(month).alias("month"), *parts)


def monthly_revenue_restatement_at(spark: SparkSession, base_dir: str) -> DataFrame:
    """The months restated by the order change feed."""
    orders, updates = extract_source(spark, base_dir, "orders"), read_order_updates(spark, base_dir)
    book = RateBook.from_raw(extract_source(spark, base_dir, "rates"))
    changed = orders.join(updates.select("order_id").distinct(), "order_id", "left_semi")
    return monthly_restatement(clean_orders(orders, book), clean_orders(changed, book), fct_orders_upsert(changed, updates, book))
