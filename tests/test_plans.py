"""Physical plans: no Python in the core reports, filters and pruning reach the scan."""

import os

import pytest

from ledgerflow.plans import audits, clv, feed, profiling, revenue, steps
from ledgerflow.plans.star import star_at

PYTHON_NODES = ("PythonUDF", "ArrowEvalPython", "BatchEvalPython", "MapInPandas", "FlatMapGroupsInPandas")


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "report",
    [
        clv.clv_report_at,
        clv.customer_order_totals_at,
        revenue.daily_revenue_usd_at,
        revenue.convert_usd_asof_at,
        audits.load_audit_at,
        feed.order_latest_state_at,
        profiling.profile_missing_rates_at,
    ],
)
def test_core_reports_run_without_python(spark, data_dir, report):
    plan = _plan(report(spark, os.path.join(data_dir, "sf0.001")))
    assert not any(node in plan for node in PYTHON_NODES)


def test_fact_scan_gets_pushed_filters_and_pruned_columns(spark, data_dir):
    star = star_at(spark, os.path.join(data_dir, "sf0.01"))
    plan = _plan(star.fct.select("order_id", "usd_amount"))
    assert "PushedFilters: [IsNotNull(total_amount), GreaterThan(total_amount,0.0)]" in plan
    assert "BroadcastHashJoin" in plan
    scan = [line for line in plan.splitlines() if "shop_orders" in line and "ReadSchema" in line][0]
    assert "status" not in scan and "loaded_at" not in scan


def test_totals_of_bucketed_facts_need_no_shuffle(spark, data_dir):
    facts = steps.load_bucketed_at(spark, os.path.join(data_dir, "sf0.001"), buckets=8)
    totals = clv.customer_order_totals(facts)
    wanted = clv.customer_order_totals_at(spark, os.path.join(data_dir, "sf0.001"))
    assert sorted(map(repr, totals.collect())) == sorted(map(repr, wanted.collect()))
    assert "Exchange" not in _plan(totals)
