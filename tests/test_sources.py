"""Source extraction: names, required columns, declared types and extra columns."""

import os
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from ledgerflow.sources import SourceError, extract_source
from ledgerflow.sources.sinks import write_csv
from tests.tables import write_tables


def test_unknown_source_fails_before_reading(spark, tmp_path):
    with pytest.raises(SourceError, match="Unknown source"):
        extract_source(spark, str(tmp_path / "nothing-here"), "payments")


def test_missing_columns_are_named_in_sorted_order(spark, tmp_path):
    spark.createDataFrame([(1, "x")], "order_id long, status string").write.parquet(
        os.path.join(tmp_path, "shop_orders.parquet")
    )
    with pytest.raises(SourceError) as err:
        extract_source(spark, str(tmp_path), "orders")
    assert "['currency', 'customer_id', 'order_date', 'total_amount']" in str(err.value)


def test_extra_columns_pass_and_types_are_declared(spark, tmp_path):
    spark.createDataFrame(
        [(1, 2, "1.5", "2023-01-01", "EUR", "extra")], "currency int, rate_to_usd int, x string, date string, c2 string, note string"
    ).selectExpr("'EUR' as currency", "CAST(rate_to_usd AS INT) AS rate_to_usd", "date", "note").write.parquet(
        os.path.join(tmp_path, "fx_rates.parquet")
    )
    df = extract_source(spark, str(tmp_path), "rates")
    assert df.columns == ["currency", "rate_to_usd", "date", "note"]
    assert dict(df.dtypes)["rate_to_usd"] == "double"


def test_orders_source_keeps_every_row(spark, data_dir):
    base = os.path.join(data_dir, "sf0.001")
    df = extract_source(spark, base, "orders")
    assert df.count() == spark.read.parquet(os.path.join(base, "shop_orders.parquet")).count()


# Made-up orders with awkward text, numbers and times for the test.
ODD_ORDERS = [
    (1, None, "  2023-01-01 ", 0.1 + 0.2, 'a,"b"', "", datetime(2023, 3, 26, 1, 30, 0, 123456, timezone.utc)),
    (2, 7, None, float("nan"), None, "line\r\nbreak\tand tab", datetime(1969, 12, 31, 23, 59, 59, 1, timezone.utc)),
    (2, 7, None, float("nan"), None, "line\r\nbreak\tand tab", datetime(1969, 12, 31, 23, 59, 59, 1, timezone.utc)),
    (3, 2**62, "", 1.7976931348623157e308, "\\", "'\\\"", None),
    (4, -1, "x", None, "NaN", "null", None),
]


@pytest.mark.parametrize("zone", ["UTC", "America/St_Johns"])
def test_csv_and_catalog_give_the_rows_of_the_table_files(spark, tmp_path, zone):
    folder = write_tables(spark, tmp_path, orders=ODD_ORDERS)
    wanted = extract_source(spark, folder, "orders")
    write_csv(wanted.select(*reversed(wanted.columns)), os.path.join(folder, "shop_orders.csv"))
    wanted.createOrReplaceGlobalTempView("shop_orders")
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        for location, fmt in ((folder, "csv"), ("global_temp", "catalog")):
            found = extract_source(spark, location, "orders", fmt)
            assert dict(found.dtypes) == dict(wanted.dtypes)
            assert _instants(found.select(*wanted.columns)) == _instants(wanted)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
        spark.catalog.dropGlobalTempView("shop_orders")


def _instants(orders):
    return sorted(map(repr, orders.withColumn("loaded_at", F.unix_micros("loaded_at")).collect()))


def test_csv_sources_are_checked_like_table_files(spark, tmp_path):
    (tmp_path / "fx_rates.csv").write_text("date,currency\n2023-01-01,EUR\n")
    with pytest.raises(SourceError, match="rate_to_usd"):
        extract_source(spark, str(tmp_path), "rates", "csv")
    with pytest.raises(SourceError, match="Unknown source"):
        extract_source(spark, "nowhere", "payments", "catalog")
