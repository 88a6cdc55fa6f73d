"""Customer deduplication, cleaning and version history."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions import fill_missing_emails, parse_datetime, standardize_phone

SEQ_COL = "source_seq"


def deduplicate_customers(
    customers: DataFrame,
    key: str = "customer_id",
    date_col: str = "signup_date",
    seq_col: str = SEQ_COL,
) -> DataFrame:
    """One whole source row per customer id: the latest version.

    The latest version has the latest parsed signup date (missing or invalid dates rank
    oldest); ties go to the later source row. All NULL ids form one group. The filter on
    ``row_number() == 1`` lets Spark run a partial group limit before the shuffle, so
    only one candidate per id and input partition crosses the network.
    """
    ts = parse_datetime(date_col)
    order = [ts.desc_nulls_last()]
    if seq_col in customers.columns:
        order.append(F.col(seq_col).desc())
    else:
        order += [F.col(c).desc_nulls_last() for c in customers.columns if c != date_col]
    w = Window.partitionBy(key).orderBy(*order)
    return (
        customers.withColumn("_version_rank", F.row_number().over(w))
        .where(F.col("_version_rank") == 1)
        .drop("_version_rank")
    )


def clean_contacts(customers: DataFrame) -> DataFrame:
    """Clean phone and email in place; other columns stay unchanged."""
    return customers.withColumns(
        {"phone": standardize_phone("phone"), "email": fill_missing_emails("email")}
    )


def clean_customers(raw_customers: DataFrame, seq_col: str = SEQ_COL) -> DataFrame:
    """The customer dimension: latest record per id, cleaned contacts, no source position.

    Deduplication runs first, so only the surviving rows are cleaned, and a newer
    record's missing email is never filled from an older one.
    """
    dim = clean_contacts(deduplicate_customers(raw_customers, seq_col=seq_col))
    return dim.drop(seq_col) if seq_col in dim.columns else dim


def customer_history(raw_customers: DataFrame, seq_col: str = SEQ_COL) -> DataFrame:
    """Every distinct version of each non-NULL customer id, numbered oldest first.

    Rows with equal source position are one version. The highest version is current and
    equals the customer's row of the dimension.
    """
    versions = (
        raw_customers.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id", seq_col)
        .agg(
            F.first("full_name").alias("full_name"),
            F.first("email").alias("email"),
            F.first("phone").alias("phone"),
            F.first("signup_date").alias("signup_date"),
        )
    )
    ts = parse_datetime("signup_date")
    w = Window.partitionBy("customer_id").orderBy(ts.asc_nulls_first(), F.col(seq_col).asc())
    w_all = Window.partitionBy("customer_id")
    numbered = versions.withColumn("version_no", F.row_number().over(w)).withColumn(
        "_versions", F.count(F.lit(1)).over(w_all)
    )
    return clean_contacts(numbered).select(
        "customer_id",
        "version_no",
        seq_col,
        "full_name",
        "email",
        "phone",
        "signup_date",
        (F.col("version_no") == F.col("_versions")).alias("is_current"),
    )
