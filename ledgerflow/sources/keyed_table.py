"""A keyed table updated by idempotent batches (merge on read).

Each batch of upserts and deletions is written once into its own folder
``<path>/batch=<id>``; writing a batch again (a replay after a failure) replaces that
folder, so replays never duplicate rows. Reading keeps, per key, the row that ranks
highest by the table's version order (ties go to the later batch) and drops keys whose
winning row is a deletion. Batches whose write did not finish are not read.

``compact`` folds all batches into a snapshot, which also remembers the version of deleted
keys. Readers use the newest finished snapshot and only shuffle what came after it. Folded
batches stay on disk for readers that began earlier and for reads of an earlier state; the
storage's own retention rules may remove them.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.session import cut_lineage, finished_writes, mark_finished

DELETED = "_deleted"
VERSION = "_version"
BATCH = "batch"


@dataclass(frozen=True)
class KeyedTable:
    spark: SparkSession
    path: str
    key: str
    columns: list[str]

    def only(self, *columns: str) -> KeyedTable:
        """The same table with no more than these columns and its key, so that reads shuffle less."""
        return replace(self, columns=[self.key, *columns])

    def batch_path(self, batch_id: int) -> str:
        return f"{self.path.rstrip('/')}/{BATCH}={batch_id}"

    def _snapshot_path(self, upto: int) -> str:
        # Spark's readers skip folders whose names begin with an underscore.
        return f"{self.path.rstrip('/')}/_snapshots/upto={upto}"

    def write_batch(self, rows: DataFrame, batch_id: int, version: Column, deleted: Column | None = None) -> None:
        """Write one batch: ``rows`` with the table's columns, a version (larger wins)
        and an optional deletion flag."""
        self._stored(rows, version, deleted).write.mode("overwrite").parquet(self.batch_path(batch_id))

    def write_batches(self, rows: DataFrame, batch: Column, version: Column, deleted: Column | None = None) -> None:
        """Write many new batches in one job, by the number in ``batch``; readers see them once all
        are complete."""
        table = cut_lineage(self._stored(rows, version, deleted, batch.cast("bigint").alias(BATCH)))
        table.repartition(BATCH).write.mode("append").partitionBy(BATCH).parquet(self.path)
        mark_finished(self.spark, [self.batch_path(row[0]) for row in table.select(BATCH).distinct().collect()])

    def _stored(self, rows: DataFrame, version: Column, deleted: Column | None, *more: Column) -> DataFrame:
        gone = deleted if deleted is not None else F.lit(False)
        return rows.select(*self.columns, version.alias(VERSION), gone.alias(DELETED), *more)

    def next_batch(self) -> int:
        return max(self.batches(), default=-1) + 1

    def has_batch(self, batch_id: int) -> bool:
        """True when batch ``batch_id`` was written completely (its job committed)."""
        return batch_id in self.batches()

    def batches(self) -> list[int]:
        """The completely written batches, oldest first."""
        return finished_writes(self.spark, self.path, BATCH)

    def read(self, base_batch: int | None = None) -> DataFrame:
        """The current rows: the highest version per key, deletions removed.

        With ``base_batch``, that batch is a snapshot every later batch outranks: only
        the later (small) batches are shuffled to find each key's latest change, and the
        snapshot is anti-joined with the changed keys instead of being shuffled with
        them.
        """
        if base_batch is None:
            return self.state().where(~F.col(DELETED)).select(*self.columns)
        changes = self._latest(self._rows(b for b in self.batches() if b != base_batch))
        return self._without(self._rows([base_batch]), changes).unionByName(changes).where(~F.col(DELETED)).select(*self.columns)

    def state(self, upto: int | None = None, keys: DataFrame | None = None) -> DataFrame:
        """The latest row of every key, deleted ones included, with its version and deletion flag.

        ``upto`` reads the table as it was after that batch; ``keys`` restricts the result to the
        keys in its only column, before anything is shuffled.
        """
        batches = [b for b in self.batches() if upto is None or b <= upto]
        folded = [s for s in self._snapshots() if upto is None or s <= upto]
        later = [b for b in batches if not folded or b > folded[-1]]
        if not folded:
            return self._latest(self._among(self._rows(later), keys))
        snapshot = self.spark.read.parquet(self._snapshot_path(folded[-1])).select(*self.columns, VERSION, DELETED)
        snapshot = self._among(snapshot, keys)
        if not later:
            return snapshot
        changes = self._latest(self._among(self._rows(later), keys))
        known = self._among(snapshot, changes.select(self.key)).select(F.col(self.key).alias("_k"), F.col(VERSION).alias("_v"))
        stale = changes[self.key].eqNullSafe(known["_k"]) & (known["_v"] > changes[VERSION])
        fresh = changes.join(known, stale, "left_anti")
        return self._without(snapshot, fresh).unionByName(fresh)

    def compact(self) -> None:
        """Fold all batches into one snapshot. Readers find the same rows before, meanwhile and
        afterwards, also if the job stops midway; without new batches nothing is written."""
        batches = self.batches()
        if batches and batches[-1] not in self._snapshots():
            self.state(batches[-1]).write.mode("overwrite").parquet(self._snapshot_path(batches[-1]))

    def keys_changed_after(self, batch_id: int) -> DataFrame:
        """The distinct keys written by later batches."""
        return self._rows(b for b in self.batches() if b > batch_id).select(self.key).distinct()

    def _snapshots(self) -> list[int]:
        return finished_writes(self.spark, f"{self.path.rstrip('/')}/_snapshots", "upto")

    def _rows(self, batches) -> DataFrame:
        paths = [self.batch_path(b) for b in batches]
        if not paths:
            return self._rows(self.batches()[:1]).where("false")
        rows = self.spark.read.option("basePath", self.path).parquet(*paths)
        return rows.select(*self.columns, VERSION, DELETED, BATCH)

    def _among(self, rows: DataFrame, keys: DataFrame | None) -> DataFrame:
        if keys is None:
            return rows
        wanted = keys.select(F.col(keys.columns[0]).alias("_wanted"))
        return rows.join(wanted, rows[self.key].eqNullSafe(wanted["_wanted"]), "left_semi")

    def _without(self, base: DataFrame, changes: DataFrame) -> DataFrame:
        """The rows of ``base`` whose key is not among ``changes``."""
        changed = changes.select(F.col(self.key).alias("_changed"))
        kept = base.join(changed, base[self.key].eqNullSafe(changed["_changed"]), "left_anti")
        return kept.select(*self.columns, VERSION, DELETED)

    def _latest(self, batches: DataFrame) -> DataFrame:
        rank = F.struct(F.col(VERSION), F.col(BATCH))
        others = [c for c in self.columns if c != self.key]
        # Few keys repeat, so rows are not sorted and thinned before the shuffle but once, after it.
        latest = batches.repartition(self.key).groupBy(self.key).agg(F.max_by(F.struct(*others, VERSION, DELETED), rank).alias("_row"))
        return latest.select(
            *[F.col(self.key) if c == self.key else F.col(f"_row.{c}").alias(c) for c in self.columns],
            F.col(f"_row.{VERSION}").alias(VERSION),
            F.col(f"_row.{DELETED}").alias(DELETED),
        )
