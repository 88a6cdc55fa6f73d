"""Approximate reports, sampling, identity clusters and models against brute force."""

import math
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ledgerflow.functions import month_text, parse_datetime
from ledgerflow.plans import approx
from ledgerflow.plans.star import star_at
from ledgerflow.sources import extract_source


@pytest.fixture(scope="module")
def star(spark, data_dir):
    return star_at(spark, os.path.join(data_dir, "sf0.01"))


def test_distinct_customers_within_five_percent(star):
    got = {r.order_month: r for r in approx.approx_distinct_customers_by_month(star.fct).collect()}
    exact = (
        star.fct.where(F.col("customer_id").isNotNull())
        .select("customer_id", month_text(parse_datetime("order_date")).alias("m"))
        .where(F.col("m").isNotNull())
        .groupBy("m")
        .agg(F.count_distinct("customer_id").alias("d"), F.count(F.lit(1)).alias("n"))
        .collect()
    )
    assert len(got) == len(exact)
    for r in exact:
        assert got[r.m].order_count == r.n
        assert abs(got[r.m].approx_customers - r.d) <= 0.05 * r.d


def test_quantiles_within_rank_error(star):
    amounts = {}
    for r in star.fct.where(F.col("currency").isNotNull()).select("currency", "total_amount").collect():
        amounts.setdefault(r.currency, []).append(r.total_amount)
    for r in approx.approx_amount_quantiles(star.fct).collect():
        values = sorted(amounts[r.currency])
        n = len(values)
        assert r.order_count == n
        for target, est in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert est in values
            lo = sum(1 for v in values if v < est) / n
            hi = sum(1 for v in values if v <= est) / n
            assert lo - 0.01 <= target <= hi + 0.01


def test_top_customers_support_and_error(star):
    counts = Counter(r.customer_id for r in star.fct.select("customer_id").collect() if r.customer_id is not None)
    n = sum(counts.values())
    got = {r.customer_id: r.approx_orders for r in approx.approx_top_customers(star.fct).collect()}
    assert {c for c, k in counts.items() if k >= 0.01 * n} <= set(got)
    assert all(counts[c] >= 0.005 * n for c in got)
    assert all(abs(got[c] - counts[c]) <= 0.001 * n for c in got)


def test_top_customers_with_many_partitions(spark):
    # A hot key spread over many partitions next to a long tail of distinct keys.
    df = spark.range(0, 200_000, numPartitions=16).select(
        F.when(F.col("id") % 10 == 0, F.lit(7)).otherwise(F.col("id") + 100).alias("customer_id")
    )
    got = {r.customer_id: r.approx_orders for r in approx.approx_top_customers(df).collect()}
    assert set(got) == {7} and abs(got[7] - 20_000) <= 200


def test_sample_by_status_properties(spark, data_dir):
    orders = extract_source(spark, os.path.join(data_dir, "sf0.01"), "orders")
    first = approx.sample_orders_by_status(orders, seed=7)
    sample = first.collect()
    assert sorted(map(tuple, sample), key=repr) == sorted(map(tuple, approx.sample_orders_by_status(orders.repartition(5), seed=7).collect()), key=repr)
    population = Counter(tuple(r) for r in orders.collect())
    assert all(population[t] >= k for t, k in Counter(tuple(r) for r in sample).items())
    sizes = Counter(r.status for r in orders.select("status").collect())
    kept = Counter(r.status for r in sample)
    for status, n in sizes.items():
        assert kept[status] >= 1
        assert abs(kept[status] - 0.01 * n) <= 4 * math.sqrt(0.0099 * n) + 1


def _union_find(dim_rows):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    owners = {}
    for cid, email, phone in dim_rows:
        parent.setdefault(cid, cid)
        keys = []
        if email.lower() != "unknown@domain.com":
            keys.append(("e", email.lower()))
        if phone is not None and len(phone) >= 7:
            keys.append(("p", phone))
        for k in keys:
            if k in owners:
                a, b = find(cid), find(owners[k])
                if a != b:
                    parent[max(a, b)] = min(a, b)
            else:
                owners[k] = cid
    comps = {c: find(c) for c in parent}
    roots = {}
    for c, r in comps.items():
        roots.setdefault(r, []).append(c)
    return {c: (min(roots[r]), len(roots[r])) for c, r in comps.items()}
