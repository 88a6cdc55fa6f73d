"""The merge-on-read keyed table: highest version wins, deletions hide keys, replays
replace their own batch."""

from pyspark.sql import functions as F

from ledgerflow.sources.keyed_table import KeyedTable


def _write(spark, table, batch, rows, deleted=False):
    df = spark.createDataFrame(rows, "k bigint, v string, ver bigint")
    table.write_batch(df, batch, F.struct(F.col("ver").alias("ver")), F.lit(deleted))


def test_versions_deletions_and_replays(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path / "t"), "k", ["k", "v"])
    _write(spark, table, 0, [(1, "a0", 0), (2, "b0", 0), (3, "c0", 0), (None, "n0", 0)])
    _write(spark, table, 1, [(1, "a2", 2), (2, "b5", 5)])
    _write(spark, table, 2, [(1, "a1-stale", 1), (4, "d1", 1)])
    _write(spark, table, 3, [(3, "gone", 3)], deleted=True)
    _write(spark, table, 2, [(1, "a1-stale", 1), (4, "d1", 1)])  # a replay of batch 2
    expected = {1: "a2", 2: "b5", 4: "d1", None: "n0"}
    assert {r.k: r.v for r in table.read().collect()} == expected
    assert {r.k: r.v for r in table.read(base_batch=0).collect()} == expected
    assert table.has_batch(3) and not table.has_batch(9)


def test_reads_of_few_columns_leave_the_others_out(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path / "t"), "k", ["k", "a", "b"])
    for n, rows in enumerate(([(1, "x", "p"), (2, "y", "q")], [(2, "z", "r")])):
        table.write_batch(spark.createDataFrame(rows, "k int, a string, b string"), n, F.lit(n))
        some = table.only("b").read()
        plan = some._jdf.queryExecution().optimizedPlan().toString()
        assert some.columns == ["k", "b"] and " a#" not in plan.replace("[", " ").replace(",", " ").split("Relation")[0]
        table.compact()
    assert sorted(map(tuple, table.only("b").read().collect())) == [(1, "p"), (2, "r")]
