"""Extraction of the raw sources.

Each source is read in full (Spark prunes columns and pushes filters into the Parquet
scan later), its required columns are checked, and those columns are cast to their
declared types. Unknown source names fail before anything is read.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.sources.csv_files import read_csv_by_header
from ledgerflow.sources.schemas import KNOWN_OPTIONAL, ORDER_COLUMNS, REQUIRED, SOURCE_TABLES


class SourceError(ValueError):
    """A source is unknown or lacks required columns."""


def require_columns(df: DataFrame, required, source: str = "source") -> DataFrame:
    """Fail, naming the missing columns in sorted order, unless all are present."""
    missing = sorted(set(required) - set(df.columns))
    if missing:
        raise SourceError(f"{source} is missing expected columns: {missing}")
    return df


def _declare(df: DataFrame, declared: dict) -> DataFrame:
    typed = {**KNOWN_OPTIONAL, **declared}
    return df.select(
        [
            F.col(f"`{c}`").cast(typed[c]).alias(c) if c in typed else F.col(f"`{c}`")
            for c in df.columns
        ]
    )


def table_path(base_dir: str, table: str) -> str:
    return f"{base_dir.rstrip('/')}/{table}.parquet"


def _read(spark: SparkSession, location: str, table: str, fmt: str) -> DataFrame:
    if fmt == "catalog":
        return spark.table(f"{location}.{table}" if location else table)
    if fmt == "csv":
        return read_csv_by_header(spark, f"{location.rstrip('/')}/{table}.csv")
    return spark.read.format(fmt).load(f"{location.rstrip('/')}/{table}.{fmt}")


def extract_source(spark: SparkSession, location: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read the source called ``name`` ('customers', 'orders' or 'rates').

    ``location`` is a folder holding ``<table>.<fmt>``, for CSV ``<table>.csv`` with a header line.
    With ``fmt`` 'catalog' it is the database of a table or view (empty: the current one). Every
    format gives the same rows with the same declared types.

    Fails on an unknown name before reading and on missing required columns after
    reading the schema. Rows are returned unchanged, repeats included.
    """
    if name not in SOURCE_TABLES:
        raise SourceError(f"Unknown source: {name!r}; expected one of {sorted(SOURCE_TABLES)}")
    df = _read(spark, location, SOURCE_TABLES[name], fmt)
    require_columns(df, REQUIRED[name], SOURCE_TABLES[name])
    return _declare(df, REQUIRED[name])


def read_order_updates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Read the order change feed: order columns plus ``loaded_at`` and ``change_seq``."""
    df = spark.read.parquet(table_path(base_dir, "order_updates"))
    require_columns(df, [*ORDER_COLUMNS, "loaded_at", "change_seq"], "order_updates")
    return _declare(df, ORDER_COLUMNS)


@dataclass(frozen=True)
class RawTables:
    customers: DataFrame
    orders: DataFrame
    rates: DataFrame


def load_raw_tables(spark: SparkSession, location: str, fmt: str = "parquet") -> RawTables:
    """The three raw sources of the order load."""
    return RawTables(*(extract_source(spark, location, name, fmt) for name in ("customers", "orders", "rates")))
