"""The star schema built from the raw tables: ``dim_customers`` and ``fct_orders``."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.operators.customers import clean_customers
from ledgerflow.operators.orders import clean_orders
from ledgerflow.operators.rates import RateBook
from ledgerflow.sources import RawTables, load_raw_tables


@dataclass
class Star:
    """Raw tables plus the cleaned dimension and facts, built lazily.

    Building the facts runs one small eager job: the uniqueness check of the valid rate
    keys, which must hold before any order is converted.
    """

    raw: RawTables

    @cached_property
    def book(self) -> RateBook:
        return RateBook.from_raw(self.raw.rates)

    @cached_property
    def dim(self) -> DataFrame:
        return clean_customers(self.raw.customers)

    @cached_property
    def fct(self) -> DataFrame:
        return clean_orders(self.raw.orders, self.book)


def star_at(spark: SparkSession, base_dir: str) -> Star:
    return Star(load_raw_tables(spark, base_dir))
