"""Streaming loads: results do not depend on batch cuts, arrival order, replays or stops."""

import datetime as dt
import os

from ledgerflow.operators.customers import clean_customers
from ledgerflow.operators.orders import clean_orders
from ledgerflow.operators.rates import RateBook
from ledgerflow.plans.feed import fct_orders_upsert
from ledgerflow.streaming import queries as streams
from tests.tables import CUSTOMERS, ORDERS, RATES, UPDATES

T0 = dt.datetime(2023, 5, 1, 8, 0)

# Made-up orders, rates and customer records for the tests.
ORDER_ROWS = [
    (1, 1, "2023-05-01", 100.0, "EUR", "COMPLETED", T0),
    (2, 2, "2023-05-01 10:30", 50.0, "eur", "COMPLETED", T0 + dt.timedelta(hours=3)),
    (3, None, "2023-05-02", 20.0, "USD", "PENDING", T0 + dt.timedelta(days=1)),
    (4, 9, "2023-05-02", -5.0, "USD", "SYSTEM_ERROR", T0 + dt.timedelta(days=1)),
    (5, 1, "bad", 7.0, None, "COMPLETED", T0 + dt.timedelta(days=2)),
    (6, 2, "2023-05-01", 30.0, "GBP", "COMPLETED", T0 + dt.timedelta(days=9)),
    (7, 1, "2023-05-03", 12.5, "USD", "completed", T0 + dt.timedelta(days=2)),
]
RATE_ROWS = [("EUR", 1.1, "2023-05-01"), ("GBP", 1.25, "2023-05-01"), ("EUR", 1.2, "2023-05-02")]
CUSTOMER_ROWS = [
    (1, "A", "a@example.com", "555", "2023-01-01", 0),
    (1, "A2", None, "556", "2022-01-01", 1),
    (2, "B", None, None, None, 2),
    (2, "B2", "b@example.com", "1", "2023-02-01", 3),
    (None, "N", None, None, "2023-01-01", 4),
]


def _land(spark, folder, table, schema, batches):
    """Write each batch of rows as its own file under ``folder/<table>.parquet``."""
    path = os.path.join(folder, f"{table}.parquet")
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(path)
    return path


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def _expected_facts(spark):
    book = RateBook.from_raw(spark.createDataFrame(RATE_ROWS, RATES))
    return _rows(clean_orders(spark.createDataFrame(ORDER_ROWS, ORDERS), book))


def _setup(spark, tmp_path, order_batches):
    base = str(tmp_path / "raw")
    spark.createDataFrame(RATE_ROWS, RATES).write.parquet(os.path.join(base, "fx_rates.parquet"))
    spark.createDataFrame(CUSTOMER_ROWS, CUSTOMERS).write.parquet(os.path.join(base, "shop_customers.parquet"))
    _land(spark, base, "shop_orders", ORDERS, order_batches)
    return base


def test_incremental_load_survives_stops_and_late_rows(spark, tmp_path):
    # First run sees two files, then a stop; a late file (old loaded_at) lands before the restart.
    base = _setup(spark, tmp_path, [ORDER_ROWS[:3], ORDER_ROWS[3:5]])
    out = str(tmp_path / "out")
    streams.incremental_order_load(spark, base, out, max_files_per_batch=1)
    _land(spark, base, "shop_orders", ORDERS, [ORDER_ROWS[5:]])
    got = _rows(streams.incremental_order_load(spark, base, out, max_files_per_batch=1))
    again = _rows(streams.incremental_order_load(spark, base, out, max_files_per_batch=2))
    assert got == again == _expected_facts(spark)


def test_stream_clean_orders_is_exactly_once(spark, tmp_path):
    base = _setup(spark, tmp_path, [ORDER_ROWS[5:], ORDER_ROWS[:2], ORDER_ROWS[2:5]])
    out = str(tmp_path / "out")
    streams.stream_clean_orders(spark, base, out, max_files_per_batch=2)
    got = streams.stream_clean_orders(spark, base, out, max_files_per_batch=2)
    assert _rows(got) == _expected_facts(spark)


def test_stream_daily_revenue_counts_late_rows(spark, tmp_path):
    cut_a = _setup(spark, tmp_path / "a", [ORDER_ROWS[:4], ORDER_ROWS[4:]])
    cut_b = _setup(spark, tmp_path / "b", [[r] for r in reversed(ORDER_ROWS)])
    a = streams.stream_daily_revenue(spark, cut_a, str(tmp_path / "oa"), max_files_per_batch=1)
    b = streams.stream_daily_revenue(spark, cut_b, str(tmp_path / "ob"), max_files_per_batch=3)
    assert _rows(a) == _rows(b)
    by_day = {r.order_day: r for r in a.collect()}
    assert by_day[dt.date(2023, 5, 1)].completed_orders == 2
    assert by_day[dt.date(2023, 5, 1)].revenue_usd == 110.0 + 50.0
    assert by_day[dt.date(2023, 5, 1)].late_rows == 1


def test_stream_order_upsert_ignores_stale_and_replayed_changes(spark, tmp_path):
    base = _setup(spark, tmp_path, [ORDER_ROWS])
    later = T0 + dt.timedelta(days=20)
    changes = [
        (1, 1, "2023-05-01", 100.0, "EUR", "REFUNDED", later, 10),
        (1, 1, "2023-05-01", 100.0, "EUR", "CANCELLED", later, 5),
        (2, 2, "2023-05-01", 0.0, "EUR", "CANCELLED", later, 7),
        (8, 3, "2023-05-02", 40.0, "EUR", "COMPLETED", later, 8),
    ]
    # Arrival out of order, with a replayed file.
    _land(spark, base, "order_updates", UPDATES, [[changes[0], changes[3]], [changes[1]], [changes[2]], [changes[0]]])
    out = str(tmp_path / "out")
    got = streams.stream_order_upsert(spark, base, out, max_files_per_batch=1)
    first = _rows(got)
    again = _rows(streams.stream_order_upsert(spark, base, out, max_files_per_batch=1))
    book = RateBook.from_raw(spark.createDataFrame(RATE_ROWS, RATES))
    expected = fct_orders_upsert(
        spark.createDataFrame(ORDER_ROWS, ORDERS), spark.createDataFrame(changes, UPDATES), book
    )
    assert first == again == _rows(expected)
    states = {r[0]: r[5] for r in first}
    assert states[1] == "REFUNDED" and 2 not in states and states[8] == "COMPLETED"


def test_stream_customer_upsert_equals_the_dimension(spark, tmp_path):
    base = str(tmp_path / "raw")
    rows = CUSTOMER_ROWS + [CUSTOMER_ROWS[0]]
    _land(spark, base, "shop_customers", CUSTOMERS, [[r] for r in reversed(rows)])
    got = streams.stream_customer_upsert(spark, base, str(tmp_path / "out"), max_files_per_batch=2)
    expected = clean_customers(spark.createDataFrame(CUSTOMER_ROWS, CUSTOMERS))
    assert _rows(got) == _rows(expected)


def test_monitors_do_not_depend_on_batch_cuts(spark, tmp_path):
    one = _setup(spark, tmp_path / "one", [ORDER_ROWS])
    many = _setup(spark, tmp_path / "many", [[r] for r in reversed(ORDER_ROWS)])
    for job in (streams.stream_quality_counts, streams.stream_late_orders, streams.stream_orphan_alerts):
        a = _rows(job(spark, one, str(tmp_path / f"a_{job.__name__}")))
        b = _rows(job(spark, many, str(tmp_path / f"b_{job.__name__}"), max_files_per_batch=2))
        assert a == b, job.__name__
    counts = {r.load_day: r for r in streams.stream_quality_counts(spark, many, str(tmp_path / "c")).collect()}
    first_day = counts[dt.date(2023, 5, 1)]
    assert (first_day.row_count, first_day.invalid_amount, first_day.invalid_date) == (2, 0, 0)
    late = {r.order_id for r in streams.stream_late_orders(spark, many, str(tmp_path / "d")).collect()}
    assert late == {6}
    alerts = {r.order_id for r in streams.stream_orphan_alerts(spark, many, str(tmp_path / "e")).collect()}
    assert alerts == {3}
