"""Order cleaning and conversion to US dollars.

The order side is never shuffled here: orders are filtered, keyed and joined with the
(broadcast) rate side, so the plan is scan -> filter -> project -> broadcast hash join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions import normalize_currency, parse_datetime, round_cents
from ledgerflow.operators.rates import RateBook
from ledgerflow.sources.schemas import FX_ASSUMED_USD, FX_EXACT, FX_NATIVE_USD, FX_PRIOR


def valid_amount(amount: str = "total_amount"):
    """Positive and not NaN (Spark orders NaN above every number, so ``> 0`` alone fails)."""
    a = F.col(amount)
    return F.coalesce((a > 0) & ~F.isnan(a), F.lit(False))


def filter_invalid_amounts(orders: DataFrame, amount: str = "total_amount") -> DataFrame:
    """Keep orders whose amount is positive, whatever their status.

    Written as plain comparisons so that ``IsNotNull`` and ``GreaterThan`` reach the
    Parquet scan (row groups with no positive amount are skipped).
    """
    a = F.col(amount)
    return orders.where(a.isNotNull() & (a > 0) & ~F.isnan(a))


def convert_to_usd(orders: DataFrame, book: RateBook) -> DataFrame:
    """Add ``exchange_rate``, ``usd_amount`` and ``fx_rate_source``; normalize ``currency``.

    USD orders are native (rate 1.0, even if a USD rate exists). Another code takes the
    valid rate whose date-time equals the order's parsed date-time ('exact'); a time
    other than midnight matches nothing. Everything else is assumed to be US dollars.
    Each order appears exactly once because the rate keys were checked to be unique.
    """
    keyed = orders.withColumns(
        {"currency": normalize_currency("currency"), "_order_ts": parse_datetime("order_date")}
    )
    rates = book.lookup_side().select(
        F.col("currency").alias("_rate_currency"),
        F.col("rate_time").alias("_rate_time"),
        F.col("rate_to_usd").alias("_rate"),
    )
    joined = keyed.join(
        rates,
        (keyed["currency"] == rates["_rate_currency"]) & (keyed["_order_ts"] == rates["_rate_time"]),
        "left",
    )
    is_usd = F.coalesce(F.col("currency") == "USD", F.lit(False))
    has_rate = F.col("_rate").isNotNull() & ~is_usd
    rate = F.when(has_rate, F.col("_rate")).otherwise(F.lit(1.0))
    source = (
        F.when(is_usd, F.lit(FX_NATIVE_USD))
        .when(has_rate, F.lit(FX_EXACT))
        .otherwise(F.lit(FX_ASSUMED_USD))
    )
    out_cols = [c for c in orders.columns]
    return joined.select(
        *out_cols,
        rate.alias("exchange_rate"),
        round_cents(F.col("total_amount") * rate).alias("usd_amount"),
        source.alias("fx_rate_source"),
    )


def clean_orders(raw_orders: DataFrame, book: RateBook) -> DataFrame:
    """The order facts: valid amounts only, converted to US dollars.

    Orphans, undated orders and every status are kept.
    """
    return convert_to_usd(filter_invalid_amounts(raw_orders), book)


def convert_usd_asof(orders: DataFrame, book: RateBook) -> DataFrame:
    """Convert with the latest valid rate on or before each order's date-time.

    Same rows as ``clean_orders``. Labels: 'native_usd' for USD, 'exact' when the rate's
    date-time equals the order's, 'prior' when it is earlier, 'assumed_usd' (rate 1.0)
    when there is no currency, no valid date or no rate at or before it.
    """
    keyed = filter_invalid_amounts(orders).withColumns(
        {"currency": normalize_currency("currency"), "_order_ts": parse_datetime("order_date")}
    )
    looked = book.asof_lookup(keyed, "currency", "_order_ts")
    is_usd = F.coalesce(F.col("currency") == "USD", F.lit(False))
    found = F.col("_asof").isNotNull() & F.col("_order_ts").isNotNull() & ~is_usd
    rate_time = F.when(found, F.col("_asof.rate_time"))
    rate = F.when(found, F.col("_asof.rate_to_usd")).otherwise(F.lit(1.0))
    source = (
        F.when(is_usd, F.lit(FX_NATIVE_USD))
        .when(found & (F.col("_asof.rate_time") == F.col("_order_ts")), F.lit(FX_EXACT))
        .when(found, F.lit(FX_PRIOR))
        .otherwise(F.lit(FX_ASSUMED_USD))
    )
    return looked.select(
        *orders.columns,
        rate_time.alias("rate_time"),
        rate.alias("exchange_rate"),
        round_cents(F.col("total_amount") * rate).alias("usd_amount"),
        source.alias("fx_rate_source"),
    )
