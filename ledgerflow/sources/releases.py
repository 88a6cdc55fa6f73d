"""Several tables that change together.

A release is a folder with all tables of one run. Readers use the release named by the newest
marker, a file that is created in one step once every table is complete. So they find all tables
of one run or all of another, whenever a writer stops. Earlier releases stay on disk for readers
that began with them; the storage's own retention rules may remove them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class Releases:
    spark: SparkSession
    path: str

    def table_path(self, number: int, table: str) -> str:
        return f"{self.path.rstrip('/')}/release={number}/{table}"

    def latest(self) -> int | None:
        """The release that readers use now; None before the first."""
        fs, markers = self._markers("*")
        numbers = [int(m.getPath().getName()) for m in fs.globStatus(markers) or []]
        return max(numbers, default=None)

    def next_number(self) -> int:
        """The number for a new release. An unpublished one of that number is overwritten."""
        return (self.latest() or 0) + 1

    def publish(self, number: int) -> None:
        """Switch readers to a release whose tables are all written."""
        fs, marker = self._markers(str(number))
        if not fs.createNewFile(marker):
            raise RuntimeError(f"release {number} of {self.path} was published by another run")

    def read(self, table: str) -> DataFrame:
        number = self.latest()
        if number is None:
            raise LookupError(f"{self.path} has no published release")
        return self.spark.read.parquet(self.table_path(number, table))

    def _markers(self, name: str):
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(f"{self.path.rstrip('/')}/_published/{name}")
        return path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), path
