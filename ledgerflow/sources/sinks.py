"""Table sinks: guarded overwrites, clustered layout and the CSV fallback.

Guards are actions that run before any write, so a violation leaves earlier outputs as
they were. Writes replace the target whole, so a rerun, or a restart after a stop,
leaves the same table.
"""

from __future__ import annotations

import logging

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from py4j.protocol import Py4JError

from ledgerflow.sources.csv_files import CSV_WRITE_OPTIONS

log = logging.getLogger("ledgerflow")

# Rows of one file of a bucketed table, and of one CSV file.
BUCKET_FILE_ROWS = 1_000_000
CSV_FILE_ROWS = 500_000


class DuplicateKeyError(ValueError):
    """A key that must be unique repeats; nothing was written."""


def assert_unique_key(df: DataFrame, key: str, table: str) -> None:
    """Fail unless every non-NULL ``key`` value occurs once (NULL keys may repeat).

    Reads only the key column; map-side partial counts keep the shuffle small.
    """
    repeated = (
        df.select(key)
        .where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1)
        .limit(5)
        .collect()
    )
    if repeated:
        raise DuplicateKeyError(f"{table}.{key} repeats: {[tuple(r) for r in repeated]}")


def write_counted(df: DataFrame, path: str, fmt: str = "parquet", **options) -> int:
    """Overwrite ``path`` with ``df`` and return the number of rows written."""
    obs = Observation()
    df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").format(fmt).options(
        **options
    ).save(path)
    return int(obs.get["rows"])


def clustered(df: DataFrame, key: str, tiebreak: str | None = None) -> DataFrame:
    """Lay rows out by ``key``: all rows of a key value together, sorted within files.

    A rebalance by ``key`` hash-partitions the rows without the sampling pass a range
    partitioning needs (which would compute the whole input twice); adaptive execution
    splits the partition of a very frequent key over several tasks and merges small
    ones. Sorting within files lets readers filtering on ``key`` skip row groups by
    their min/max statistics.
    """
    cols = [key] + ([tiebreak] if tiebreak else [])
    return df.hint("rebalance", key).sortWithinPartitions(*cols)


def write_bucketed(df: DataFrame, table: str, key: str, buckets: int, path: str) -> DataFrame:
    """Replace the catalog table ``table``, stored in ``path``, by ``df`` in ``buckets`` buckets by ``key``.

    Totals per key, and joins of tables with the same buckets, then need no shuffle. A bucket with
    many rows, be it those of one frequent key, is written by several tasks into a file each.
    """
    bucket = F.pmod(F.hash(key), F.lit(buckets))  # where Spark looks for the key
    rows = dict(map(tuple, df.groupBy(bucket).count().collect()))
    parts = [max(1, -(-rows.get(b, 0) // BUCKET_FILE_ROWS)) for b in range(buckets)]
    first = [sum(parts[:b]) for b in range(buckets)]
    nth = F.pmod(F.xxhash64(*df.columns), F.get(F.lit(parts), bucket))
    placed = df.repartitionById(sum(parts), (F.get(F.lit(first), bucket) + nth).cast("int"))
    files = placed.write.bucketBy(buckets, key).sortBy(key)
    files.mode("overwrite").option("path", path).saveAsTable(table)
    return df.sparkSession.table(table)


def write_csv(df: DataFrame, path: str) -> int:
    """Overwrite ``path`` with a CSV export (header line, exact round trip).

    A file whose values may hold line breaks is read by one task, so large exports have many files.
    """
    return write_counted(df, path, "csv", **CSV_WRITE_OPTIONS, maxRecordsPerFile=CSV_FILE_ROWS)


def store_refused(err: Exception) -> bool:
    """True when a write failed because of its target: an I/O or database error that did not come
    from reading a source. Errors in the data, or in the job, are not the store's."""
    if isinstance(err, OSError):
        return True
    cause = getattr(err, "java_exception", None) or getattr(err, "_origin", None)
    refused = False
    while cause is not None:
        kinds = _java_types(cause)
        if "org.apache.spark.SparkThrowable" in kinds and str(cause.getCondition()).startswith("FAILED_READ_FILE"):
            return False
        refused = refused or bool(kinds & {"java.io.IOException", "java.sql.SQLException"})
        cause = cause.getCause()
    return refused


def _java_types(thing) -> set[str]:
    """The names of a Java object's classes and of the interfaces that they declare."""
    names, kind = set(), thing.getClass()
    while kind is not None:
        names |= {kind.getName(), *(i.getName() for i in kind.getInterfaces())}
        kind = kind.getSuperclass()
    return names


def write_with_csv_fallback(df: DataFrame, path: str, csv_path: str, fmt: str = "parquet") -> tuple[str, int]:
    """Write the table; if the table store refuses it, export CSV instead.

    Returns where the rows went and how many were written. Any other failure is raised, and no
    CSV is written.
    """
    try:
        return path, write_counted(df, path, fmt)
    except (PySparkException, Py4JError, OSError) as err:
        if not store_refused(err):
            raise
        log.warning("writing %s failed (%s); exporting CSV to %s", path, str(err).split("\n\tat ")[0], csv_path)
        return csv_path, write_csv(df, csv_path)
