"""Incremental loading and merged summaries: resumable, never double-loading."""

import shutil

from tests.oracle import assert_same_rows


def test_jobs_are_idempotent_across_calls(spark, data_root):
    from tripcraft import jobs

    data_dir = f"{data_root}/sf0.001"
    first = jobs.incremental_file_ingest(spark, data_dir, max_files=4).collect()
    second = jobs.incremental_file_ingest(spark, data_dir, max_files=4).collect()
    assert_same_rows(first, second)
    assert len(first) == spark.read.parquet(f"{data_dir}/trip_records.parquet").count()
    summary_first = jobs.upsert_monthly_totals(spark, data_dir).collect()
    summary_second = jobs.upsert_monthly_totals(spark, data_dir).collect()
    assert_same_rows(summary_first, summary_second)
