"""Sinks: CSV round trip, key guards, reruns and the CSV fallback."""

import os

import pytest
from pyspark.sql import functions as F
from ledgerflow.sources import sinks
from ledgerflow.sources.csv_files import read_csv
from ledgerflow.sources.schemas import CUSTOMER_COLUMNS, struct_of
from ledgerflow.sources.sinks import DuplicateKeyError, assert_unique_key, write_csv, write_with_csv_fallback

# Made-up customer records with awkward text for the test.
ODD_CUSTOMERS = [
    (1, "  Padded Name  ", "a@example.com", "0123456", "2023-01-01", 0),
    (2, 'Quote "Q" Comma, Inc', "", None, None, 1),
    (3, "Tab\tand\nnewline", " \t ", "", "2023-02-30", 2),
    (4, "Back\\slash \\\"x\\\"", None, "+1 (555) 000-0000", "20230101", 3),
    (5, None, "X@EXAMPLE.COM", "ext", " 2023-01-01 ", 4),
    (None, "Nobody", None, None, None, 5),
]


def test_csv_round_trip_is_exact(spark, tmp_path):
    df = spark.createDataFrame([r[:5] for r in ODD_CUSTOMERS], struct_of(CUSTOMER_COLUMNS))
    path = str(tmp_path / "dim_csv")
    write_csv(df, path)
    write_csv(df, path)
    back = read_csv(spark, path, struct_of(CUSTOMER_COLUMNS))
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, df.collect()), key=repr)
    header = open([os.path.join(path, f) for f in os.listdir(path) if f.endswith(".csv")][0]).readline().strip()
    assert header == "customer_id,full_name,email,phone,signup_date"


def test_large_exports_have_many_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(sinks, "CSV_FILE_ROWS", 10)
    path = str(tmp_path / "csv")
    assert write_csv(spark.range(0, 95, 1, 1), path) == 95
    assert len([f for f in os.listdir(path) if f.endswith(".csv")]) == 10
    assert read_csv(spark, path, spark.range(1).schema).distinct().count() == 95


def test_a_frequent_key_is_written_by_several_tasks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(sinks, "BUCKET_FILE_ROWS", 100)
    rows = spark.range(2000).select("id", F.when(F.col("id") % 2 == 0, F.lit(7)).otherwise(F.col("id")).alias("k"))
    back = sinks.write_bucketed(rows, "frequent_keys", "k", 4, str(tmp_path / "t"))
    sizes = back.groupBy(F.input_file_name()).count().agg(F.max("count")).first()[0]
    assert sizes < 200
    assert sorted(map(tuple, back.select("id", "k").collect())) == sorted(map(tuple, rows.collect()))
    totals = back.groupBy("k").count()
    assert "Exchange" not in totals._jdf.queryExecution().executedPlan().toString()
    assert {r["k"]: r["count"] for r in totals.collect()}[7] == 1001


def test_unique_key_guard(spark):
    ok = spark.createDataFrame([(None,), (None,), (1,)], "k bigint")
    assert_unique_key(ok, "k", "t")
    with pytest.raises(DuplicateKeyError):
        assert_unique_key(spark.createDataFrame([(1,), (1,)], "k bigint"), "k", "t")


def test_fallback_writes_csv_when_the_table_store_fails(spark, tmp_path):
    df = spark.createDataFrame([(1, "a")], "id bigint, v string")
    where, rows = write_with_csv_fallback(df, "nosuchscheme://nowhere/table", str(tmp_path / "t_csv"))
    assert where.endswith("t_csv") and rows == 1


def test_only_a_refused_write_leads_to_csv(spark, tmp_path):
    broken = spark.range(3).select(F.when(F.col("id") == 2, F.raise_error(F.lit("bad row"))).otherwise("ok").alias("v"))
    with pytest.raises(Exception, match="bad row"):
        write_with_csv_fallback(broken, str(tmp_path / "table"), str(tmp_path / "export.csv"))
    assert not (tmp_path / "export.csv").exists()
    (tmp_path / "file").write_text("no folder")
    where, rows = write_with_csv_fallback(spark.range(3), str(tmp_path / "file" / "table"), str(tmp_path / "export.csv"))
    assert where.endswith("export.csv") and rows == 3


def _rows(df):
    return sorted(map(repr, df.collect()))
