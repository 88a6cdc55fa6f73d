"""Column helpers shared by the text operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# A word is a maximal run of characters other than space, tab and line breaks.
WORD = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def whole_text(text: Column | str = "text") -> Column:
    """The text, with NULL read as an empty text."""
    return F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))


def in_fold(folds: int, fold: int, key: Column | str = "doc_id") -> Column:
    """True for rows whose key, as text, has a CRC-32 that leaves ``fold`` when divided by
    ``folds``. A NULL key is in no fold."""
    key = F.col(key) if isinstance(key, str) else key
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % folds == fold, F.lit(False))


def unit_hash(key: Column | str, seed: int) -> Column:
    """A number in [0, 1) that depends on the key and the seed alone."""
    bits = F.xxhash64(F.lit(seed), F.col(key) if isinstance(key, str) else key)
    return F.shiftrightunsigned(bits, 11).cast("double") / F.lit(float(2**53))


def free_name(rows: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``rows`` has it."""
    taken = {c.lower() for c in rows.columns}
    while name.lower() in taken:
        name += "_"
    return name


def one_row_each(rows: DataFrame, keys: list[str]) -> DataFrame:
    """One row for each combination of ``keys``: the first by the other plain columns.

    Spark thins every key to one row before it shuffles, so a row that repeats very often
    costs no more than any other.
    """
    plain = ("string", "bigint", "int", "double", "float", "boolean", "date", "timestamp", "smallint", "tinyint")
    order = [F.col(f"`{c}`") for c, kind in rows.dtypes if c not in (*keys, "text") and kind in plain]
    window = Window.partitionBy(*keys).orderBy(*(order or [F.col(f"`{keys[0]}`")]))
    nth = free_name(rows, "_nth")
    return rows.withColumn(nth, F.row_number().over(window)).where(F.col(nth) == 1).drop(nth)


def text_hash() -> Column:
    return F.xxhash64(whole_text())


def keep_rows(docs: DataFrame, chosen: DataFrame) -> DataFrame:
    """The rows of ``docs`` that ``chosen`` names by (doc_id, text_hash), columns unchanged.

    NULL ids match NULL. Of rows that repeat with the same id and text, one stays. The texts
    are shuffled once.
    """
    key = F.coalesce(F.col("doc_id").cast("string"), F.lit(""))
    hashed, keyed = free_name(docs, "_hash"), free_name(docs, "_key")
    rows = one_row_each(docs.withColumns({hashed: text_hash(), keyed: key}), [hashed, keyed])
    names = chosen.select(F.col("text_hash").alias("_h"), key.alias("_k"))
    kept = rows.join(names, (rows[hashed] == names["_h"]) & (rows[keyed] == names["_k"]), "left_semi")
    return kept.select(*[F.col(f"`{c}`") for c in docs.columns])
