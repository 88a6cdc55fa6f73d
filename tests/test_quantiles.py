"""Exact grouped medians: the in-memory path and the bracketing path agree with pandas."""

import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from ledgerflow.operators import quantiles


@pytest.mark.parametrize("limit", [quantiles.EXACT_GROUP_LIMIT, 0])
def test_grouped_median_matches_pandas(spark, monkeypatch, limit):
    monkeypatch.setattr(quantiles, "EXACT_GROUP_LIMIT", limit)
    rnd = random.Random(11)
    rows = []
    for g, n in (("a", 1), ("b", 2), ("c", 501), ("d", 2000), ("e", 7)):
        rows += [(g, float(rnd.choice([1, 2, 2, 3, 50, rnd.randint(0, 1000)]))) for _ in range(n)]
    rows += [("e", None), ("f", None)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r.g: r.m for r in quantiles.grouped_median(df, "g", "v", "m").collect()}
    expected = pd.DataFrame(rows, columns=["g", "v"]).dropna().groupby("g")["v"].median().to_dict()
    assert got == pytest.approx(expected)


def test_a_large_group_is_counted_where_its_rows_are(spark):
    rows = spark.range(1000).select(F.lit("a").alias("g"), (F.col("id") % 9).cast("double").alias("v"))
    bounds = spark.createDataFrame([("a", 500, 501, 3.0, 5.0)], "g string, _k1 long, _k2 long, _lo double, _hi double")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        middle = quantiles.middle_values(rows, bounds, 1, "g", "v", "m")
        assert "SortMergeJoin" not in middle._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert [tuple(r) for r in middle.collect()] == [("a", 4.0)]
    missed = quantiles.middle_values(rows, bounds.withColumn("_lo", F.lit(5.0)), 1, "g", "v", "m")
    assert [tuple(r) for r in missed.collect()] == [("a", None)]
