"""Profiling checks that look rows up in another table, against plain Python."""

from collections import Counter

from ledgerflow.plans import profiling
from tests.tables import write_tables

# Made-up orders and rates for the test; ids, currencies and dates repeat on purpose.
ORDERS = [
    (1, 10, "2031-01-01", 5.0, "NOK", "NEW", None),
    (2, 11, "2031-01-01", -1.0, " NOK", "NEW", None),
    (3, None, "2031-01-02", None, "NOK", None, None),
    (3, None, "2031-01-02", None, "NOK", None, None),
    (4, 12, None, 7.0, "SEK", "NEW", None),
    (5, 10, "2031-01-03", 7.0, None, "NEW", None),
    (6, 13, "2031-01-03", 7.0, "USD", "NEW", None),
]
RATES = [("NOK", 0.1, "2031-01-01"), ("NOK", None, "2031-01-02"), ("NOK", None, "2031-01-02"), ("SEK", 0.1, None), ("NOK", 0.0, "2031-01-01")]


def test_missing_rates(spark, tmp_path):
    found = profiling.profile_missing_rates_at(spark, write_tables(spark, tmp_path, orders=ORDERS, rates=RATES))
    wanted = Counter()
    for order_id, _, date, amount, currency, *_ in ORDERS:
        if currency not in (None, "USD"):
            rates = [rate for code, rate, day in RATES if code == currency and day is not None and day == date]
            wanted[order_id, date, currency, amount] += rates.count(None) if rates else 1
    assert Counter(map(tuple, found.collect())) == +wanted


def test_orphan_orders(spark, tmp_path):
    customers = [(10, "A", None, None, None, 1), (10, "B", None, None, None, 2), (None, "C", None, None, None, 3)]
    found = profiling.profile_orphan_orders_at(spark, write_tables(spark, tmp_path, customers=customers, orders=ORDERS))
    assert Counter(map(tuple, found.collect())) == Counter((o[0], o[1], o[3], o[4]) for o in ORDERS if o[1] != 10)


def test_samples_hold_rows_of_their_table(spark, tmp_path):
    customers = [(i % 5, "A", None, None, None, i) for i in range(30)]
    folder = write_tables(spark, tmp_path, customers=customers, rates=RATES)
    sample = list(map(tuple, profiling.profile_sample_customers_at(spark, folder).collect()))
    assert len(sample) == len(set(sample)) == 10 and set(sample) <= set(customers)
    assert Counter(map(tuple, profiling.profile_sample_rates_at(spark, folder).collect())) == Counter(RATES)
