"""Streaming jobs over landing order, customer and order-change files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ledgerflow.functions import ntz_as_utc, parse_datetime, strip_whitespace, utc_date
from ledgerflow.functions.money import CENTS_TYPE, cents
from ledgerflow.operators.customers import clean_contacts
from ledgerflow.operators.orders import clean_orders
from ledgerflow.operators.rates import RateBook
from ledgerflow.plans.profiling import invalid_amount
from ledgerflow.plans.stored_facts import change_version, changed_facts
from ledgerflow.sources.keyed_table import KeyedTable
from ledgerflow.sources.schemas import (
    CUSTOMER_COLUMNS,
    FACT_COLUMNS,
    ORDER_COLUMNS,
    struct_of,
)

ORDER_SCHEMA = T.StructType(
    struct_of(ORDER_COLUMNS).fields + [T.StructField("loaded_at", T.TimestampType(), True)]
)
UPDATE_SCHEMA = T.StructType(ORDER_SCHEMA.fields + [T.StructField("change_seq", T.LongType(), True)])
CUSTOMER_SCHEMA = T.StructType(
    struct_of(CUSTOMER_COLUMNS).fields + [T.StructField("source_seq", T.LongType(), True)]
)

KNOWN_STATUSES = ["COMPLETED", "PENDING", "CANCELLED", "SYSTEM_ERROR"]


def _stream_path(path: str) -> str:
    """A single file becomes a one-file glob, which the file stream source accepts."""
    path = path.rstrip("/")
    return f"{path[:-1]}[{path[-1]}]" if path.endswith(".parquet") else path


def landing_stream(
    spark: SparkSession, path: str, schema: T.StructType, max_files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files landing under ``path`` with a declared schema."""
    reader = spark.readStream.schema(schema)
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_batch))
    return reader.parquet(_stream_path(path))


def run_until_caught_up(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to process everything that has landed."""
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise err


def _file_sink(df: DataFrame, sink: str, checkpoint: str) -> StreamingQuery:
    return (
        df.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start(sink)
    )


def _keyed_sink(df: DataFrame, table: KeyedTable, checkpoint: str, version, deleted=None, mode="update"):
    def merge(batch: DataFrame, batch_id: int) -> None:
        table.write_batch(batch, batch_id + 1, version, deleted)

    return (
        df.writeStream.foreachBatch(merge)
        .option("checkpointLocation", checkpoint)
        .outputMode(mode)
        .trigger(availableNow=True)
        .start()
    )


# -- order facts -------------------------------------------------------------------------


def start_clean_orders(orders: DataFrame, book: RateBook, sink: str, checkpoint: str) -> StreamingQuery:
    """Clean and convert landing orders into a fact folder, each row exactly once."""
    return _file_sink(clean_orders(orders, book).select(*FACT_COLUMNS), sink, checkpoint)


def start_incremental_order_load(
    orders: DataFrame, book: RateBook, table: KeyedTable, checkpoint: str
) -> StreamingQuery:
    """Merge each landed batch of orders, cleaned and converted, into the facts by order id.

    Progress is the stream's checkpoint: a restart resumes after the last committed batch
    and a replayed batch replaces its own output. A row that lands late (with an old
    ``loaded_at``) is still loaded, because batches follow arrival, not ``loaded_at``.
    """
    facts = clean_orders(orders, book).select(*FACT_COLUMNS)
    return _keyed_sink(facts, table, checkpoint, F.struct(F.col("loaded_at").alias("landed")), mode="append")


def start_order_upsert(updates: DataFrame, book: RateBook, table: KeyedTable, checkpoint: str) -> StreamingQuery:
    """Apply landing order changes to the facts by order id.

    Every change is written with its ``change_seq`` as version, so a stale change (a
    smaller ``change_seq`` than one already applied) never wins and replays are no-ops.
    A change with an invalid amount deletes the order.
    """
    version = change_version(F.lit(True), F.col("change_seq"))
    return _keyed_sink(changed_facts(updates, book), table, checkpoint, version, ~F.col("is_valid"), mode="append")


# -- monitors ----------------------------------------------------------------------------


def start_orphan_alerts(
    orders: DataFrame, book: RateBook, dim: DataFrame, sink: str, checkpoint: str
) -> StreamingQuery:
    """Alert once per landing fact whose customer is NULL or missing from the dimension."""
    ids = dim.select(F.col("customer_id").alias("_dim_id")).where(F.col("_dim_id").isNotNull()).distinct()
    facts = clean_orders(orders, book)
    alerts = (
        facts.join(ids, facts["customer_id"] == ids["_dim_id"], "left")
        .where(F.col("_dim_id").isNull())
        .select("order_id", "customer_id", "usd_amount", "loaded_at")
    )
    return _file_sink(alerts, sink, checkpoint)


def start_late_orders(orders: DataFrame, sink: str, checkpoint: str, limit_hours: float = 48.0) -> StreamingQuery:
    """Flag rows landing more than ``limit_hours`` after their order time (read as UTC)."""
    order_time = ntz_as_utc(parse_datetime("order_date"))
    rows = orders.select(
        "order_id",
        order_time.alias("order_time"),
        "loaded_at",
        ((F.unix_micros("loaded_at") - F.unix_micros(order_time)) / F.lit(3_600_000_000.0)).alias("delay_hours"),
    )
    return _file_sink(rows.where(F.col("delay_hours") > limit_hours), sink, checkpoint)


def start_quality_counts(orders: DataFrame, table: KeyedTable, checkpoint: str) -> StreamingQuery:
    """Per UTC landing day, running counts of rows with each data-quality problem.

    The state holds one row per landing day; each batch writes the days it changed.
    """
    cur = strip_whitespace("currency")
    counts = orders.groupBy(utc_date("loaded_at").alias("load_day")).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_if(invalid_amount()).alias("invalid_amount"),
        F.count_if(parse_datetime("order_date").isNull()).alias("invalid_date"),
        F.count_if(F.coalesce(cur == "", F.lit(True))).alias("missing_currency"),
        F.count_if(~F.coalesce(F.col("status").isin(*KNOWN_STATUSES), F.lit(False))).alias("unknown_status"),
    )
    return _keyed_sink(counts, table, checkpoint, F.struct(F.lit(0).alias("v")))


def start_daily_revenue(orders: DataFrame, book: RateBook, table: KeyedTable, checkpoint: str, close_days: int = 3):
    """Running completed revenue per order day.

    A day closes ``close_days`` days after it ends: a fact landing at or after
    ``order_day + close_days + 1`` at 00:00 UTC is late and only counted in
    ``late_rows``. Lateness depends on the row alone, so the result does not depend on
    how rows are cut into batches or in what order they land.
    """
    facts = clean_orders(orders, book).withColumn("_ts", parse_datetime("order_date")).where(
        F.col("_ts").isNotNull()
    )
    day = F.to_date("_ts")
    closes = F.timestamp_seconds(
        (F.unix_date(day) + F.lit(close_days + 1)).cast("long") * F.lit(86_400)
    )
    late = F.col("loaded_at") >= closes
    done = (F.col("status") == "COMPLETED") & ~late
    agg = facts.groupBy(day.alias("order_day")).agg(
        F.count_if(done).alias("completed_orders"),
        F.sum(F.when(done, cents("usd_amount")).otherwise(F.lit(0).cast(CENTS_TYPE))).alias("revenue_cents"),
        F.count_if(late).alias("late_rows"),
    )
    return _keyed_sink(agg, table, checkpoint, F.struct(F.lit(0).alias("v")))


def customer_version_rank():
    ts = parse_datetime("signup_date")
    return F.struct(ts.isNotNull().alias("dated"), ts.alias("signup"), F.col("source_seq").alias("seq"))


def start_customer_upsert(customers: DataFrame, table: KeyedTable, checkpoint: str) -> StreamingQuery:
    """Keep the customer dimension current: a record replaces the stored row only if
    it ranks higher (later signup, then later source position); replays change nothing."""
    rows = clean_contacts(customers).withColumn("_rank", customer_version_rank())
    return _keyed_sink(rows, table, checkpoint, F.col("_rank"), mode="append")
