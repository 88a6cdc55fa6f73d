"""The profiling job writes every check and counts exactly what each check returns."""

import os

from ledgerflow.plans import profiling


def test_profile_job_counts_equal_single_checks(spark, data_dir, tmp_path):
    base = os.path.join(data_dir, "sf0.001")
    out = str(tmp_path / "profile")
    counts = {r.check_name: r.result_rows for r in profiling.quality_profile_job(spark, base, out).collect()}
    assert set(counts) == set(profiling.CHECKS)
    for name in profiling.CHECKS:
        assert counts[name] == profiling.run_check(spark, base, name).count(), name
        assert spark.read.parquet(os.path.join(out, name)).count() == counts[name], name
