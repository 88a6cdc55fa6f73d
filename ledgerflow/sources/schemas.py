"""Declared schemas of the raw sources and the two published tables."""

from __future__ import annotations

from pyspark.sql import types as T

# Logical source name -> table stored at ``<base_dir>/<table>.parquet``.
SOURCE_TABLES = {
    "customers": "shop_customers",
    "orders": "shop_orders",
    "rates": "fx_rates",
}

# Required columns of each source with their declared types. Extra columns pass through.
CUSTOMER_COLUMNS = {
    "customer_id": T.LongType(),
    "full_name": T.StringType(),
    "email": T.StringType(),
    "phone": T.StringType(),
    "signup_date": T.StringType(),
}
ORDER_COLUMNS = {
    "order_id": T.LongType(),
    "customer_id": T.LongType(),
    "order_date": T.StringType(),
    "total_amount": T.DoubleType(),
    "currency": T.StringType(),
    "status": T.StringType(),
}
RATE_COLUMNS = {
    "currency": T.StringType(),
    "rate_to_usd": T.DoubleType(),
    "date": T.StringType(),
}
REQUIRED = {
    "customers": CUSTOMER_COLUMNS,
    "orders": ORDER_COLUMNS,
    "rates": RATE_COLUMNS,
}

# Optional columns with known types: the position of a customer record in the source,
# the landing time of an order row and the sequence number of an order change.
KNOWN_OPTIONAL = {
    "source_seq": T.LongType(),
    "loaded_at": T.TimestampType(),
    "change_seq": T.LongType(),
}

DIM_CUSTOMER_COLUMNS = ["customer_id", "full_name", "email", "phone", "signup_date"]
FACT_COLUMNS = [
    "order_id",
    "customer_id",
    "order_date",
    "total_amount",
    "currency",
    "status",
    "loaded_at",
    "exchange_rate",
    "usd_amount",
    "fx_rate_source",
]

# Labels of fct_orders.fx_rate_source.
FX_NATIVE_USD = "native_usd"
FX_EXACT = "exact"
FX_PRIOR = "prior"
FX_ASSUMED_USD = "assumed_usd"


def struct_of(columns: dict[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in columns.items()])
