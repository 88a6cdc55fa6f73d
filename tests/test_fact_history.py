"""The stored history of the order facts answers for any moment what the facts were then."""

import random
from datetime import datetime, timedelta

from ledgerflow.operators.rates import RateBook
from ledgerflow.plans.fact_history import fact_history, facts_as_of, read_history, write_history
from ledgerflow.plans.feed import fct_orders_upsert
from ledgerflow.sources import extract_source, read_order_updates
from tests.tables import write_tables

START = datetime(2031, 1, 1)


def test_past_facts_equal_a_load_of_what_had_landed(spark, tmp_path):
    # Made-up orders whose versions land in any order; some repeat, some are invalid.
    draw = random.Random(5)

    def version(order_id):
        landed = START + timedelta(hours=draw.randrange(60))
        return order_id, draw.randrange(9), "2031-01-01", draw.choice([10.0, 20.5, 0.0, None]), draw.choice(["USD", "NOK"]), draw.choice("AB"), landed

    orders = [version(i) for i in range(80)]
    orders += [(*o[:5], "again", START + timedelta(hours=99 + o[0])) for o in orders[:5]]
    changes = [(*version(draw.randrange(95)), seq) for seq in range(200)]
    base = write_tables(spark, tmp_path / "raw", (), orders, [("NOK", 0.1, "2031-01-01")], changes + changes[::3])
    first, updates = extract_source(spark, base, "orders"), read_order_updates(spark, base)
    book = RateBook.from_raw(extract_source(spark, base, "rates"))
    write_history(fact_history(first, updates, book), str(tmp_path / "history"))
    stored = read_history(spark, str(tmp_path / "history"))

    def rows(facts):
        return sorted(map(repr, facts.collect()))

    assert rows(facts_as_of(stored)) == rows(fct_orders_upsert(first, updates, book))
    assert "ended" in facts_as_of(stored)._jdf.queryExecution().executedPlan().toString().split("PartitionFilters")[1][:80]
    for hours in (-1, 0, 20, 41, 101):
        moment = START + timedelta(hours=hours)
        landed = [t.where(t["loaded_at"] <= moment) for t in (first, updates)]
        assert rows(facts_as_of(stored, moment)) == rows(fct_orders_upsert(*landed, book)), hours


