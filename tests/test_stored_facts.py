"""Stored facts and the stored report: whatever changes them in place must leave what a full
computation gives, and doing it again must change nothing."""

import random

import pytest
from pyspark.sql import functions as F

from ledgerflow.operators.customers import clean_customers
from ledgerflow.operators.orders import clean_orders
from ledgerflow.operators.rates import DuplicateRateError, RateBook
from ledgerflow.plans.clv import clv_report
from ledgerflow.plans.feed import fct_orders_upsert
from ledgerflow.plans.restatement import monthly_restatement
from ledgerflow.plans.stored_facts import apply_changes, backfill_rates, fact_table, reload_month, store_first_facts
from ledgerflow.plans.stored_report import StoredReport
from ledgerflow.sources import extract_source, read_order_updates
from ledgerflow.sources.schemas import FACT_COLUMNS
from tests.tables import ORDERS, write_tables


def rows(df):
    return sorted(map(repr, df.select(*FACT_COLUMNS).collect() if "usd_amount" in df.columns else df.collect()))


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory):
    """Made-up orders of nine customers, changed at random; ids 7 and 8 are no customers."""
    draw = random.Random(3)

    def order(order_id):
        day = draw.choice(["2031-01-01", "2031-01-02", "2031-02-01", "later", None])
        amount = draw.choice([10.0, 20.5, 99.99, 0.0, None])
        return order_id, draw.choice([None, *range(9)]), day, amount, draw.choice(["USD", "NOK", "SEK", None]), draw.choice(["COMPLETED"] * 3 + ["NEW"]), None

    first = [order(i) for i in range(150)]
    changes = [(*order(draw.randrange(170)), seq) for seq in range(90)]
    rates = [("NOK", 0.1, "2031-01-01"), ("NOK", 0.2, "2031-02-01"), ("SEK", 0.3, "2031-01-02")]
    customers = [(i, f"Customer {i}", None, None, "2030-01-01", i) for i in range(7)] + [(None, "Nobody", None, None, None, 9)]
    return write_tables(spark, tmp_path_factory.mktemp("shop"), customers, first, rates, changes + changes[::7])


@pytest.fixture
def stored(spark, shop, tmp_path):
    orders, updates = extract_source(spark, shop, "orders"), read_order_updates(spark, shop)
    book = RateBook.from_raw(extract_source(spark, shop, "rates"))
    table = fact_table(spark, str(tmp_path / "facts"))
    store_first_facts(table, orders, book)
    return table, orders, updates, book


def test_changes_merge_in_any_cut_and_survive_compaction(stored):
    table, orders, updates, book = stored
    wanted = rows(fct_orders_upsert(orders, updates, book))
    old, new = updates.where("change_seq < 40"), updates.where("change_seq >= 40")
    apply_changes(table, new, book, F.col("change_seq") + 1)
    table.compact()
    snapshot = table.read()
    assert rows(snapshot) == rows(fct_orders_upsert(orders, new, book))
    assert "Aggregate" not in snapshot._jdf.queryExecution().executedPlan().toString()
    # Stale changes arrive after compaction, also for orders that newer changes removed.
    apply_changes(table, old, book)
    apply_changes(table, updates, book)
    assert rows(table.read()) == wanted
    table.compact()
    table.compact()
    assert rows(table.read()) == wanted and table.next_batch() == table.batches()[-1] + 1


def test_an_unfinished_batch_is_not_read(stored, tmp_path):
    table, orders, updates, book = stored
    before = rows(table.read())
    apply_changes(table, updates, book)
    (tmp_path / "facts" / "batch=1" / "_SUCCESS").unlink()
    assert rows(table.read()) == before


def test_late_rates_correct_the_facts_that_waited_for_them(spark, shop, tmp_path):
    orders, rates = extract_source(spark, shop, "orders"), extract_source(spark, shop, "rates")
    table = fact_table(spark, str(tmp_path / "facts"))
    store_first_facts(table, orders, RateBook.from_raw(rates.limit(0)))
    twice = rates.unionByName(rates.where("currency = 'SEK'").withColumn("rate_to_usd", F.lit(9.0)))
    with pytest.raises(DuplicateRateError):
        backfill_rates(table, twice)
    first = backfill_rates(table, rates.where("currency = 'NOK'")).collect()
    second = backfill_rates(table, rates).collect()
    assert {r.currency for r in first} == {"NOK"} and {r.currency for r in second} == {"SEK"}
    facts = clean_orders(orders, RateBook.from_raw(rates))
    assert rows(table.read()) == rows(facts)
    assert {r.order_id for r in first + second} == {r.order_id for r in facts.where("fx_rate_source = 'exact'").collect()}
    assert backfill_rates(table, rates).count() == 0 and table.batches() == [0, 1, 2]


def test_a_month_sent_again_replaces_the_old_one(spark, stored):
    table, orders, _, book = stored
    before = {r.order_id: r for r in table.read().collect()}
    in_month = {i for i, r in before.items() if (r.order_date or "")[:7] == "2031-01"}
    other = next(i for i, r in before.items() if r.order_date == "2031-02-01")
    kept, invalid = sorted(in_month)[:2]
    sent = [(kept, 1, "2031-01-05", 5.0, "USD", "NEW", None), (invalid, 1, "2031-01-05", 0.0, "USD", "NEW", None),
            (other, 1, "2031-01-06", 6.0, "USD", "NEW", None), (999, 1, "2031-01-07", 7.0, "USD", "NEW", None)]
    for _ in range(2):
        reload_month(table, spark.createDataFrame(sent, ORDERS), "2031-01", book)
        after = {r.order_id: r for r in table.read().collect()}
        assert {i: after[i].usd_amount for i in (kept, other, 999)} == {kept: 5.0, other: 6.0, 999: 7.0}
        untouched = set(before) - in_month - {other}
        assert set(after) == untouched | {kept, other, 999} and all(after[i] == before[i] for i in untouched)


def test_a_refreshed_report_equals_a_new_one(spark, shop, stored, tmp_path):
    table, orders, updates, book = stored
    dim = clean_customers(extract_source(spark, shop, "customers"))
    report = StoredReport(table, str(tmp_path / "report"))
    report.build(dim)
    old = {r.customer_id: r for r in report.read().collect()}
    assert rows(report.read()) == rows(clv_report(dim, clean_orders(orders, book)))
    apply_changes(table, updates.where("change_seq > 30"), book)
    report.refresh()
    apply_changes(table, updates, book)
    table.compact()
    report.refresh()
    assert rows(report.read()) == rows(clv_report(dim, fct_orders_upsert(orders, updates, book)))

    again = StoredReport(table, str(tmp_path / "other"))
    again.build(dim)
    assert again.refresh().count() == 0
    new = {r.customer_id: r for r in again.read().collect()}
    apply_changes(table, updates, book)
    assert again.refresh().count() == 0 and rows(again.read()) == rows(report.read())

    whole = fact_table(spark, str(tmp_path / "facts2"))
    store_first_facts(whole, orders, book)
    direct = StoredReport(whole, str(tmp_path / "direct"))
    direct.build(dim)
    apply_changes(whole, updates, book)
    figures = ("total_orders_placed", "lifetime_value_usd", "assumed_fx_value_usd", "clv_rank")
    wanted = {c: tuple(r[c][f] for r in (old, new) for f in figures) for c in new if any(old[c][f] != new[c][f] for f in figures[:3])}
    assert {r[0]: tuple(r)[1:] for r in direct.refresh().collect()} == wanted


def test_restated_months_add_up(stored):
    table, orders, updates, book = stored
    booked, current = clean_orders(orders, book), fct_orders_upsert(orders, updates, book)

    def months(facts):
        done = [r for r in facts.collect() if r.status == "COMPLETED"]
        return {r.order_id: (r.order_date[:7] if (r.order_date or "")[:1] == "2" else None, round(r.usd_amount * 100)) for r in done}

    was, now = months(booked), months(current)
    wanted = {}
    for order in {*was, *now}:
        (old_month, old), (new_month, new) = was.get(order, ("none", 0)), now.get(order, ("none", 0))
        if old_month == new_month:
            parts = [(old_month, (old, 0, 0, new - old, new))]
        else:
            parts = [(old_month, (old, 0, old, 0, 0)), (new_month, (0, new, 0, 0, new))]
        for month, part in parts:
            if month != "none":
                wanted[month] = [a + b for a, b in zip(wanted.get(month, [0] * 5), part)]
    found = {r[0]: [round(x * 100) for x in tuple(r)[1:]] for r in monthly_restatement(booked, booked, current).collect()}
    assert found == wanted
