"""Exchange rates: validation, uniqueness, exact and as-of lookups.

Rates are one row per currency and day, so the valid-rate table grows with the calendar,
not with the order volume. It is broadcast to the order scan only after its row count
has been measured; above ``BROADCAST_ROW_LIMIT`` the lookup falls back to a shuffle join.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions import normalize_currency, parse_datetime

# Largest valid-rate table broadcast to every task (rows of three narrow columns).
BROADCAST_ROW_LIMIT = 2_000_000


class DuplicateRateError(ValueError):
    """Two valid rates share a currency and date-time, so a lookup would be ambiguous."""


def valid_rate_condition(currency: Column, rate_time: Column, rate: Column) -> Column:
    return currency.isNotNull() & rate_time.isNotNull() & (rate > 0) & ~F.isnan(rate)


def prepare_exchange_rates(rates: DataFrame) -> DataFrame:
    """Valid, normalized rates: ``currency``, ``rate_time`` (timestamp_ntz), ``rate_to_usd``.

    Currency is stripped and upper-cased; the date follows the cleaning date rule (a zone
    suffix is ignored); the rate must be positive and not NaN. Rows are not deduplicated
    and USD rows are kept.
    """
    cur = normalize_currency("currency")
    ts = parse_datetime("date")
    rate = F.col("rate_to_usd")
    return rates.select(
        cur.alias("currency"), ts.alias("rate_time"), rate.alias("rate_to_usd")
    ).where(valid_rate_condition(F.col("currency"), F.col("rate_time"), F.col("rate_to_usd")))


def duplicate_rate_keys(valid_rates: DataFrame) -> DataFrame:
    """(currency, rate_time, rate_count) for keys held by two or more valid rates."""
    return (
        valid_rates.groupBy("currency", "rate_time")
        .agg(F.count(F.lit(1)).alias("rate_count"))
        .where(F.col("rate_count") > 1)
    )


def check_rate_keys(valid_rates: DataFrame) -> int:
    """Fail if a valid rate key repeats; return the number of valid rates.

    This is an action on purpose: a lazy assertion inside the order plan could be skipped
    by an action that does not need the join. The job reads three rate columns only.
    """
    summary = (
        valid_rates.groupBy("currency", "rate_time")
        .agg(F.count(F.lit(1)).alias("n"))
        .agg(F.sum("n").alias("rows"), F.max("n").alias("max_n"))
        .first()
    )
    rows = int(summary["rows"] or 0)
    if (summary["max_n"] or 0) > 1:
        examples = [tuple(r) for r in duplicate_rate_keys(valid_rates).limit(5).collect()]
        raise DuplicateRateError(
            f"exchange rates repeat a (currency, date) key, e.g. {examples}; "
            "the order load cannot choose between them"
        )
    return rows


def sized_broadcast(df: DataFrame, rows: int, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Broadcast ``df`` when its measured row count is within ``limit``."""
    return F.broadcast(df) if rows <= limit else df


@dataclass(frozen=True)
class RateBook:
    """Valid rates whose keys are known to be unique, with their measured size."""

    rates: DataFrame
    rows: int

    @classmethod
    def from_raw(cls, raw_rates: DataFrame) -> "RateBook":
        valid = prepare_exchange_rates(raw_rates)
        return cls(valid, check_rate_keys(valid))

    def lookup_side(self) -> DataFrame:
        return sized_broadcast(self.rates, self.rows)

    def intervals(self) -> DataFrame:
        """Validity intervals: each rate lasts until the currency's next rate."""
        w = Window.partitionBy("currency").orderBy("rate_time")
        return self.rates.select(
            "currency",
            F.col("rate_time").alias("valid_from"),
            F.lead("rate_time").over(w).alias("valid_to"),
            "rate_to_usd",
        )

    def asof_calendar(self) -> tuple[DataFrame, DataFrame, int]:
        """Day-keyed as-of table for the latest rate on or before a time.

        One row per currency and calendar day from its first rate day to the day after
        its last: ``prior`` is the latest rate strictly before the day starts and
        ``same_day`` the day's own rates sorted by time. With it, an as-of lookup is an
        equi-join on (currency, day) plus an array filter, instead of a range join that
        would compare each order with every rate of its currency. Also returns the
        per-currency day bounds and the calendar's row count.
        """
        day_rates = self.rates.groupBy("currency", F.to_date("rate_time").alias("day")).agg(
            F.array_sort(F.collect_list(F.struct("rate_time", "rate_to_usd"))).alias("same_day")
        )
        bounds = day_rates.groupBy("currency").agg(
            F.min("day").alias("first_day"), F.max("day").alias("last_day")
        )
        days = bounds.select(
            "currency",
            F.explode(F.sequence("first_day", F.date_add("last_day", 1))).alias("day"),
        )
        w = Window.partitionBy("currency").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
        calendar = (
            days.join(day_rates, ["currency", "day"], "left")
            .withColumn("prior", F.last(F.try_element_at("same_day", F.lit(-1)), ignorenulls=True).over(w))
            .withColumn("same_day", F.coalesce("same_day", F.array().cast(day_rates.schema["same_day"].dataType)))
        )
        n = calendar.count()
        return calendar, bounds, n

    def asof_lookup(self, df: DataFrame, currency: str, ts: str) -> DataFrame:
        """Add ``_asof`` (struct rate_time, rate_to_usd): the latest rate at or before ``ts``.

        Days after a currency's last rate are clamped to the day after it, whose
        ``prior`` is that last rate, so the calendar never grows with the order dates.
        """
        calendar, bounds, n = self.asof_calendar()
        keyed = (
            df.join(sized_broadcast(bounds, n), df[currency] == bounds["currency"], "left")
            .withColumn(
                "_day",
                F.least(F.to_date(F.col(ts)), F.date_add("last_day", 1)),
            )
            .drop(bounds["currency"])
            .drop("first_day", "last_day")
        )
        cal = calendar.select(
            F.col("currency").alias("_cal_currency"), F.col("day").alias("_cal_day"), "prior", "same_day"
        )
        joined = keyed.join(
            sized_broadcast(cal, n),
            (keyed[currency] == cal["_cal_currency"]) & (keyed["_day"] == cal["_cal_day"]),
            "left",
        )
        same = F.filter("same_day", lambda r: r["rate_time"] <= F.col(ts))
        pick = F.coalesce(F.try_element_at(same, F.lit(-1)), F.col("prior"))
        return joined.withColumn("_asof", pick).drop("_cal_currency", "_cal_day", "prior", "same_day", "_day")
