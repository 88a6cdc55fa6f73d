"""Session helpers: recommended settings and the shared working folder.

Jobs that write (table loads, exports, streams, lineage cuts) put their files
under the folder the cluster names in ``spark.checkpoint.dir``. It must be shared by
all executors (HDFS, object storage or a shared mount), never a machine-local folder.
"""

from __future__ import annotations

import atexit
import re
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings for large runs: adaptive execution coalesces small shuffle partitions,
# splits skewed join partitions and switches joins to broadcast only after measuring.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.parquet.filterPushdown": "true",
}


def apply_recommended_conf(spark: SparkSession) -> SparkSession:
    for k, v in RECOMMENDED_CONF.items():
        spark.conf.set(k, v)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``; fails if none is set."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:
            root = None
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a folder shared by all executors"
        )
    return root.rstrip("/")


def work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/ledgerflow/{job}/{uuid.uuid4().hex}"


# Scratch tables written by this process and not yet removed.
_scratch: set[str] = set()


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as a Parquet table in the shared checkpoint folder and read it
    back, cutting its lineage.

    The table survives lost executors, is written in one pass (a reliable RDD
    checkpoint computes its input a second time to write it) and is columnar, so later
    readers prune columns. The table is scratch space: ``drop_scratch`` removes it once
    nothing reads it any more, and what is left goes when the process ends.
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/ledgerflow/lineage/{uuid.uuid4().hex}"
    if not _scratch:
        atexit.register(_drop_all, spark)
    _scratch.add(path)
    df.write.parquet(path)
    table = spark.read.schema(df.schema).parquet(path)
    table._scratch_path = path
    return table


def drop_scratch(*tables: DataFrame) -> None:
    """Remove tables that ``cut_lineage`` wrote in this process; others are left alone."""
    for table in tables:
        path = table.__dict__.get("_scratch_path")
        if path in _scratch:
            _delete(table.sparkSession, path)
            _scratch.discard(path)


def finished_writes(spark: SparkSession, folder: str, name: str) -> list[int]:
    """The numbers n of the folders ``<folder>/<name>=<n>`` that a Spark job wrote completely, in order."""
    jvm = spark.sparkContext._jvm
    marks = jvm.org.apache.hadoop.fs.Path(f"{folder.rstrip('/')}/{name}=*/_SUCCESS")
    found = marks.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(marks)
    return sorted(int(re.search(rf"/{name}=(-?\d+)/_SUCCESS", str(status))[1]) for status in found or [])


def mark_finished(spark: SparkSession, folders: list[str]) -> None:
    """Mark folders as Spark marks the output of a finished job."""
    conf, hadoop = spark.sparkContext._jsc.hadoopConfiguration(), spark.sparkContext._jvm.org.apache.hadoop.fs
    for folder in folders:
        marker = hadoop.Path(f"{folder}/_SUCCESS")
        marker.getFileSystem(conf).createNewFile(marker)


def _delete(spark: SparkSession, path: str) -> None:
    jvm = spark.sparkContext._jvm
    folder = jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(jvm.org.apache.hadoop.conf.Configuration()).delete(folder, True)


def _drop_all(spark: SparkSession) -> None:
    for path in list(_scratch):
        try:
            _delete(spark, path)
        except Exception:  # the session may have ended already
            return
        _scratch.discard(path)
