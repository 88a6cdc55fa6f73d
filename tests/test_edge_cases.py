"""Edge cases of the reports: NULL semantics, orphan rules, ties and empty inputs."""

from ledgerflow.operators.customers import clean_customers
from ledgerflow.operators.orders import clean_orders
from ledgerflow.operators.rates import RateBook
from ledgerflow.plans import profiling
from ledgerflow.plans.audits import load_audit, orphan_facts
from ledgerflow.plans.clv import clv_report, customer_order_totals
from ledgerflow.sources import RawTables

CUSTOMERS = "customer_id bigint, full_name string, email string, phone string, signup_date string, source_seq bigint"
ORDERS = ("order_id bigint, customer_id bigint, order_date string, total_amount double, currency string, "
          "status string, loaded_at timestamp")
RATES = "currency string, rate_to_usd double, date string"


# Every row below is made up for the tests.
def _raw(spark, customers=(), orders=(), rates=()):
    return RawTables(
        spark.createDataFrame(list(customers), CUSTOMERS),
        spark.createDataFrame(list(orders), ORDERS),
        spark.createDataFrame(list(rates), RATES),
    )


def _order(i, cid, amount, status="COMPLETED", currency="USD", date="2023-05-01"):
    return (i, cid, date, amount, currency, status, None)


def test_null_id_orphan_rules_differ(spark):
    raw = _raw(
        spark,
        customers=[(None, "N", None, None, "2023-01-01", 0), (1, "A", None, None, "2023-01-01", 1)],
        orders=[_order(1, None, 10.0), _order(2, 1, 10.0), _order(3, 7, 10.0)],
    )
    assert sorted(r.order_id for r in profiling.profile_orphan_orders(raw).collect()) == [1, 3]
    book = RateBook.from_raw(raw.rates)
    fct, dim = clean_orders(raw.orders, book), clean_customers(raw.customers)
    assert sorted(r.order_id for r in orphan_facts(fct, dim).collect()) == [3]


def test_email_quality_null_semantics(spark):
    raw = _raw(spark, customers=[(1, "A", None, None, None, 0), (2, "B", None, None, None, 1)])
    row = profiling.profile_email_quality(raw).first()
    assert (row.total_rows, row.null_email, row.blank_email, row.malformed_email) == (2, 2, None, 0)
    empty = profiling.profile_email_quality(_raw(spark)).first()
    assert (empty.total_rows, empty.null_email, empty.blank_email, empty.malformed_email) == (0, None, None, None)


def test_missing_rates_lists_matching_null_rate(spark):
    raw = _raw(
        spark,
        orders=[_order(1, 1, 10.0, currency="EUR"), _order(2, 1, 10.0, currency="GBP"), _order(3, 1, 10.0, currency="usd ")],
        rates=[("EUR", None, "2023-05-01"), ("GBP", 0.0, "2023-05-01")],
    )
    assert sorted(r.order_id for r in profiling.profile_missing_rates(raw).collect()) == [1, 3]


def test_status_breakdown_null_when_all_amounts_null(spark):
    raw = _raw(spark, orders=[_order(1, 1, None, "PENDING"), _order(2, 1, -1.0, "X"), _order(3, 1, float("nan"), "X")])
    got = {r.status: (r.order_count, r.non_positive_amounts) for r in profiling.profile_status_breakdown(raw).collect()}
    assert got == {"PENDING": (1, None), "X": (2, 1)}


def test_empty_inputs_give_empty_tables_and_zero_counts(spark):
    raw = _raw(spark)
    assert {r.view_name: r.row_count for r in profiling.profile_row_counts(raw).collect()} == {
        "customers": 0, "orders": 0, "exchange_rates": 0}
    book = RateBook.from_raw(raw.rates)
    fct, dim = clean_orders(raw.orders, book), clean_customers(raw.customers)
    assert clv_report(dim, fct).count() == 0
    audit = load_audit(raw, dim, fct).first()
    assert audit.raw_customer_rows == 0 and audit.valid_orders == 0


def test_equal_cent_sums_share_a_rank(spark):
    raw = _raw(
        spark,
        customers=[(1, "A", None, None, "2023-01-01", 0), (2, "B", None, None, "2023-01-01", 1),
                   (3, "C", None, None, "2023-01-01", 2)],
        orders=[_order(1, 1, 0.10), _order(2, 1, 0.20), _order(3, 2, 0.30), _order(4, 3, 0.05, "completed")],
    )
    book = RateBook.from_raw(raw.rates)
    report = {r.customer_id: r for r in clv_report(clean_customers(raw.customers), clean_orders(raw.orders, book)).collect()}
    assert report[1].clv_rank == report[2].clv_rank == 1 and report[3].clv_rank == 3
    assert report[1].lifetime_value_usd == 0.3 and report[3].lifetime_value_usd == 0.0
    assert report[3].total_orders_placed == 1


def test_order_totals_include_orphans_and_null(spark):
    raw = _raw(spark, orders=[_order(1, None, 1.0), _order(2, None, 2.0), _order(3, 99, 3.0, "PENDING")])
    book = RateBook.from_raw(raw.rates)
    got = {r.customer_id: tuple(r)[1:] for r in customer_order_totals(clean_orders(raw.orders, book)).collect()}
    assert got == {None: (2, 3.0, 0.0), 99: (1, 0.0, 0.0)}


def test_placeholder_email_counts_real_address(spark):
    raw = _raw(spark, customers=[(1, "A", "unknown@domain.com", "1", "2023-01-01", 0), (2, "B", None, None, None, 1)])
    dim = clean_customers(raw.customers)
    fct = clean_orders(raw.orders, RateBook.from_raw(raw.rates))
    audit = load_audit(raw, dim, fct).first()
    assert audit.placeholder_emails == 2 and audit.missing_phones == 1
