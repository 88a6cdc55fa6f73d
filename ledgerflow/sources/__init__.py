"""Sources and sinks: declared schemas, extraction, table writes and a keyed table."""

from ledgerflow.sources.extract import (
    RawTables,
    SourceError,
    extract_source,
    load_raw_tables,
    read_order_updates,
    require_columns,
)
from ledgerflow.sources.schemas import (
    CUSTOMER_COLUMNS,
    DIM_CUSTOMER_COLUMNS,
    FACT_COLUMNS,
    ORDER_COLUMNS,
    RATE_COLUMNS,
    SOURCE_TABLES,
)

__all__ = [
    "CUSTOMER_COLUMNS",
    "DIM_CUSTOMER_COLUMNS",
    "FACT_COLUMNS",
    "ORDER_COLUMNS",
    "RATE_COLUMNS",
    "SOURCE_TABLES",
    "RawTables",
    "SourceError",
    "load_raw_tables",
    "read_order_updates",
    "require_columns",
]
