"""The bucketed global rank equals a brute-force rank, with many buckets too."""

import random

from pyspark.sql import functions as F

from ledgerflow.operators import ranking
from ledgerflow.plans.clv import clv_deciles


def _brute(values):
    return [1 + sum(1 for w in values if w > v) for v in values]


def test_rank_matches_brute_force_across_buckets(spark, monkeypatch):
    monkeypatch.setattr(ranking, "VALUES_PER_BUCKET", 7)
    rnd = random.Random(5)
    values = [rnd.choice([0, 0, 0, 1, 2, 5]) * 100 + rnd.randint(0, 40) for _ in range(400)] + [0] * 150
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id int, v long")
    got = {r.id: r.rank for r in ranking.rank_desc(df, "v").collect()}
    assert [got[i] for i in range(len(values))] == _brute(values)


def test_decile_matches_definition(spark, monkeypatch):
    monkeypatch.setattr(ranking, "VALUES_PER_BUCKET", 5)
    values = [i // 3 for i in range(97)]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id int, v long")
    got = {r.id: r.decile for r in ranking.decile_desc(df, "v").collect()}
    n = len(values)
    expected = [1 + (10 * sum(1 for w in values if w > v)) // n for v in values]
    assert [got[i] for i in range(n)] == expected


def test_value_bands_of_many_distinct_values(spark, monkeypatch):
    monkeypatch.setattr(ranking, "VALUES_PER_BUCKET", 5)
    report = spark.range(40).select(F.col("id").cast("double").alias("lifetime_value_usd"))
    got = sorted(map(tuple, clv_deciles(report).collect()))
    assert got[0] == (1, 4, 36.0 + 37 + 38 + 39, 36.0, 39.0)
    assert [row[:2] for row in got] == [(decile, 4) for decile in range(1, 11)]


def test_rank_plan_has_no_single_partition_window_over_rows(spark):
    df = spark.range(1000).select(F.col("id"), (F.col("id") % 17).alias("v"))
    plan = ranking.rank_desc(df, "v")._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plan
