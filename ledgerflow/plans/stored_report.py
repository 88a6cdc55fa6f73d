"""The customer lifetime value report as a stored table that follows the stored facts.

A refresh reads only the orders that changed since the report's last state. What they added to
each customer before is taken off, what they add now is put on, and ranks are set anew from the
counts of equal values.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.functions.money import to_money
from ledgerflow.operators.customers import clean_customers
from ledgerflow.operators.ranking import rank_desc
from ledgerflow.plans.clv import order_totals_cents, ranked_values, report_columns
from ledgerflow.plans.stored_facts import apply_changes, stored_facts_at
from ledgerflow.session import finished_writes, work_dir
from ledgerflow.sources import extract_source, read_order_updates
from ledgerflow.sources.keyed_table import DELETED, KeyedTable

# What the figures are made of.
FACTS = ["customer_id", "status", "usd_amount", "fx_rate_source"]
FIGURES = {"total_orders_placed": "bigint", "_ltv": "decimal(38,2)", "_assumed": "decimal(38,2)"}


@dataclass(frozen=True)
class StoredReport:
    """The report on ``facts``. Each state lies in a folder named by the last batch of facts that it
    covers; readers use the newest complete one, so a stopped refresh is invisible and runs again."""

    facts: KeyedTable
    path: str

    def build(self, dim: DataFrame) -> None:
        """Compute the report from all facts. The customers of ``dim`` are those it keeps up to date."""
        self._write(ranked_values(dim, self.facts.only(*FACTS).read()), self.facts.batches()[-1])

    def read(self) -> DataFrame:
        return report_columns(self._state(self._states()[-1]))

    def refresh(self) -> DataFrame:
        """Bring the report up to date and return the customers whose figures changed, before and after.

        Customers whose rank alone moved are not returned. Without new batches nobody is.
        """
        before, now = self._states()[-1], self.facts.batches()[-1]
        orders = self.facts.keys_changed_after(before)
        old, new = (order_totals_cents(self._live(batch, orders)) for batch in (before, now))
        negated = old.select("customer_id", *[(-F.col(c)).alias(c) for c in FIGURES])
        change = new.unionByName(negated).groupBy("customer_id").agg(*[F.sum(c).alias(f"_d_{c}") for c in FIGURES])
        moved = F.greatest(*[F.abs(f"_d_{c}").cast("decimal(38,2)") for c in FIGURES]) > 0
        if now != before:
            updated = self._state(before).drop("clv_rank").join(change.where(moved), "customer_id", "left")
            figures = {c: (F.col(c) + F.coalesce(f"_d_{c}", F.lit(0))).cast(kind) for c, kind in FIGURES.items()}
            self._write(rank_desc(updated.withColumns(figures), "_ltv", "clv_rank"), now)
        return self._differences(before, now)

    def _differences(self, before: int, now: int) -> DataFrame:
        old = self._state(before).select("customer_id", *[F.col(c).alias(f"old{c}") for c in (*FIGURES, "clv_rank")])
        both = self._state(now).join(old, "customer_id")
        return both.where(" OR ".join(f"{c} <> old{c}" for c in FIGURES)).select(
            "customer_id",
            F.col("oldtotal_orders_placed").alias("previous_orders"),
            to_money("old_ltv").alias("previous_value_usd"),
            to_money("old_assumed").alias("previous_assumed_usd"),
            F.col("oldclv_rank").alias("previous_rank"),
            "total_orders_placed",
            to_money("_ltv").alias("lifetime_value_usd"),
            to_money("_assumed").alias("assumed_fx_value_usd"),
            "clv_rank",
        )

    def _live(self, batch: int, orders: DataFrame) -> DataFrame:
        return self.facts.only(*FACTS).state(batch, orders).where(~F.col(DELETED))

    def _states(self) -> list[int]:
        return finished_writes(self.facts.spark, self.path, "upto")

    def _state(self, batch: int) -> DataFrame:
        return self.facts.spark.read.parquet(f"{self.path}/upto={batch}")

    def _write(self, ranked: DataFrame, batch: int) -> None:
        kept = ["customer_id", "full_name", "customer_cohort"]
        figures = [F.col(c).cast(kind).alias(c) for c, kind in {**FIGURES, "clv_rank": "bigint"}.items()]
        ranked.select(*kept, *figures).write.mode("overwrite").parquet(f"{self.path}/upto={batch}")


def clv_report_refresh_at(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store facts and report of the first deliveries, merge the change feed, refresh the report."""
    facts, book = stored_facts_at(spark, base_dir, "clv_report_refresh")
    report = StoredReport(facts, work_dir(spark, "clv_report_refresh") + "/clv_report")
    report.build(clean_customers(extract_source(spark, base_dir, "customers")))
    apply_changes(facts, read_order_updates(spark, base_dir), book)
    return report.refresh()
