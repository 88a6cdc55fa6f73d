"""Time-series reports over the valid exchange rates.

The valid-rate table is one row per currency and day, so windows partitioned by
currency stay small whatever the order volume. Reports that need one rate per key
first check key uniqueness and fail otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.functions import ntz_epoch_micros
from ledgerflow.operators.rates import RateBook, prepare_exchange_rates
from ledgerflow.sources import extract_source

_WEEK_MICROS = 7 * 86_400_000_000


def rate_validity_intervals(book: RateBook) -> DataFrame:
    """Each valid rate lasts from its time until the currency's next rate (NULL for the last)."""
    return book.intervals()


def rate_gap_days(valid_rates: DataFrame) -> DataFrame:
    """Stretches of calendar days with no valid rate between consecutive rate days."""
    days = valid_rates.select("currency", F.to_date("rate_time").alias("day")).distinct()
    w = Window.partitionBy("currency").orderBy("day")
    nxt = days.withColumn("next_rate_day", F.lead("day").over(w))
    return nxt.where(F.datediff("next_rate_day", "day") > 1).select(
        "currency",
        F.col("day").alias("last_rate_day"),
        "next_rate_day",
        (F.datediff("next_rate_day", "day") - 1).cast("int").alias("missing_days"),
    )


def rate_daily_change(book: RateBook) -> DataFrame:
    """Each valid rate with the previous rate of its currency and the relative change."""
    w = Window.partitionBy("currency").orderBy("rate_time")
    prev = F.lag("rate_to_usd").over(w)
    return book.rates.select(
        "currency",
        "rate_time",
        "rate_to_usd",
        prev.alias("prev_rate"),
    ).withColumn("pct_change", F.col("rate_to_usd") / F.col("prev_rate") - 1)


def rate_rolling_avg(book: RateBook) -> DataFrame:
    """Mean of the currency's valid rates in the seven days ending at each rate
    (later than rate_time minus 7 days, up to and including rate_time)."""
    keyed = book.rates.withColumn("_us", ntz_epoch_micros("rate_time"))
    w = Window.partitionBy("currency").orderBy("_us").rangeBetween(-(_WEEK_MICROS - 1), 0)
    return keyed.select(
        "currency",
        "rate_time",
        "rate_to_usd",
        F.count(F.lit(1)).over(w).alias("rates_in_window"),
        F.avg("rate_to_usd").over(w).alias("avg_7d"),
    )


# -- runnable from a folder of raw tables ------------------------------------------------


def _book(spark: SparkSession, base_dir: str) -> RateBook:
    return RateBook.from_raw(extract_source(spark, base_dir, "rates"))


def rate_validity_intervals_at(spark: SparkSession, base_dir: str) -> DataFrame:
    return rate_validity_intervals(_book(spark, base_dir))


def rate_gap_days_at(spark: SparkSession, base_dir: str) -> DataFrame:
    return rate_gap_days(prepare_exchange_rates(extract_source(spark, base_dir, "rates")))


def rate_daily_change_at(spark: SparkSession, base_dir: str) -> DataFrame:
    return rate_daily_change(_book(spark, base_dir))


def rate_rolling_avg_at(spark: SparkSession, base_dir: str) -> DataFrame:
    return rate_rolling_avg(_book(spark, base_dir))
