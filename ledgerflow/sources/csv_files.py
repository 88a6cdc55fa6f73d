"""CSV files that read back without loss."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Instants with microseconds and their zone offset, so that no session time zone shifts them.
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

# Options that make a CSV export read back exactly: quotes are doubled (RFC 4180),
# padding is kept, NULL is an empty unquoted field and an empty string is "". On
# reading, an unquoted empty field is mapped to a NUL-character marker, which the
# reader turns into NULL, so that a quoted "" stays an empty string.
CSV_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": TIMESTAMP_FORMAT,
    "timeZone": "UTC",
    "encoding": "UTF-8",
}
CSV_READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "\u0000",
    "emptyValue": "",
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": TIMESTAMP_FORMAT,
    "mode": "FAILFAST",
    "encoding": "UTF-8",
}


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a CSV export with its declared schema, whose columns are in the order of the file."""
    return spark.read.schema(schema).options(**CSV_READ_OPTIONS).csv(path)


def read_csv_by_header(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files as text columns named by their header line, in any order.

    Files of one folder must share a header; one that differs stops the read.
    """
    return spark.read.options(**CSV_READ_OPTIONS, enforceSchema="false").csv(path)
