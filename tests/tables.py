"""Small raw tables written as Parquet for tests that read from a folder."""

from __future__ import annotations

import os

CUSTOMERS = "customer_id bigint, full_name string, email string, phone string, signup_date string, source_seq bigint"
ORDERS = ("order_id bigint, customer_id bigint, order_date string, total_amount double, currency string, "
          "status string, loaded_at timestamp")
UPDATES = ORDERS + ", change_seq bigint"
RATES = "currency string, rate_to_usd double, date string"


def write_tables(spark, folder, customers=(), orders=(), rates=(), updates=()) -> str:
    folder = str(folder)
    for name, rows, schema in (
        ("shop_customers", customers, CUSTOMERS),
        ("shop_orders", orders, ORDERS),
        ("fx_rates", rates, RATES),
        ("order_updates", updates, UPDATES),
    ):
        spark.createDataFrame(list(rows), schema).coalesce(1).write.mode("overwrite").parquet(
            os.path.join(folder, f"{name}.parquet")
        )
    return folder
