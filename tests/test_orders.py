"""Order cleaning and conversion, against the pricing rule written out in plain Python."""

import itertools
import math

import pytest

from ledgerflow.operators.orders import clean_orders, convert_to_usd, convert_usd_asof, filter_invalid_amounts
from ledgerflow.operators.rates import DuplicateRateError, RateBook, prepare_exchange_rates

ORDERS = "order_id bigint, customer_id bigint, order_date string, total_amount double, currency string, status string"
RATES = "currency string, rate_to_usd double, date string"

# Made-up rates for the tests.
PRICES = {("CHF", "2031-03-10"): 1.5, ("CAD", "2031-03-10"): 0.75, ("CHF", "2031-03-14"): 2.0}
DAYS = ["2031-03-09", "2031-03-10", "2031-03-12", "2031-03-14", "2031-03-20", "20310310", "2031-03-10T08:15:00", "soon", None]
CURRENCIES = ["CHF", "\tchf ", "CAD", "USD", "usd", "QQQ", "", None]
AMOUNTS = [64.0, 0.5, 0.0, -3.0, math.nan, None]


def _book(spark, extra=()):
    return RateBook.from_raw(spark.createDataFrame([(c, p, d) for (c, d), p in PRICES.items()] + list(extra), RATES))


@pytest.fixture(scope="module")
def grid(spark):
    rows = [(i, i % 7, *row, "NEW") for i, row in enumerate(itertools.product(DAYS, AMOUNTS, CURRENCIES))]
    return rows, spark.createDataFrame(rows, ORDERS)


def _priced(day, currency, latest):
    """(label, rate) of an order; ``latest`` allows an earlier day's rate."""
    code = (currency or "").strip().upper()
    if code == "USD":
        return "native_usd", 1.0
    day = {"20310310": "2031-03-10"}.get(day, day) or ""
    if (code, day) in PRICES:
        return "exact", PRICES[code, day]
    earlier = [d for c, d in PRICES if c == code and d <= day and day[:1] == "2"]
    return ("prior", PRICES[code, max(earlier)]) if latest and earlier else ("assumed_usd", 1.0)


@pytest.mark.parametrize("convert, latest", [(convert_to_usd, False), (convert_usd_asof, True)])
def test_every_order_is_priced_by_the_rule(spark, grid, convert, latest):
    rows, orders = grid
    got = {r.order_id: r for r in convert(filter_invalid_amounts(orders), _book(spark)).collect()}
    sold = [r for r in rows if r[3] is not None and r[3] > 0]
    assert sorted(got) == [r[0] for r in sold]
    for key, _, day, amount, currency, _ in sold:
        label, rate = _priced(day, currency, latest)
        assert (got[key].fx_rate_source, got[key].exchange_rate, got[key].usd_amount) == (label, rate, round(amount * rate * 100) / 100), (day, currency)


def test_cleaning_keeps_every_valid_order_once(spark, grid):
    rows, orders = grid
    kept = [r.order_id for r in clean_orders(orders, _book(spark)).collect()]
    assert sorted(kept) == [r[0] for r in rows if r[3] is not None and r[3] > 0]


def test_two_valid_rates_for_one_day_stop_the_load(spark):
    with pytest.raises(DuplicateRateError):
        _book(spark, [(" cad", 0.8, "20310310")])


def test_rates_without_a_value_do_not_count(spark):
    placeholders = [("CAD", value, "2031-03-10") for value in (0.0, -1.0, math.nan, None)]
    raw = spark.createDataFrame(placeholders + [("CAD", 0.75, "2031-03-10")], RATES)
    assert [r.rate_to_usd for r in prepare_exchange_rates(raw).collect()] == [0.75]


def test_plan_stays_out_of_python(spark, grid):
    plan = clean_orders(grid[1], _book(spark))._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "Python" not in plan
