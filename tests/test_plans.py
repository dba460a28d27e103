"""Plan shape: scans are pruned to the columns used and month filters reach the scan."""

from __future__ import annotations

import os

from loanlens.plans import inputs, ledger


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_cohort_report_reads_only_needed_ledger_columns(spark, tiny_dir):
    plan = _plan(ledger.cohort_default_rate(inputs.silver_ledger(spark, tiny_dir)))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "ReadSchema" in scan
    read = scan.split("ReadSchema:")[1]
    assert "paid_amt" not in read and "balance" not in read and "tenure" not in read


def test_month_filter_is_pushed_to_the_scan(spark, tmp_path, tiny_dir):
    from loanlens.sources import snapshots

    labels = inputs.label_store(spark, tiny_dir)
    path = str(tmp_path / "labels")
    snapshots.write_snapshots(labels, path)
    plan = _plan(snapshots.read_month(spark, path, "2023-08-01"))
    assert "PartitionFilters: [isnotnull(snapshot_date" in plan and "2023-08-01" in plan
    assert os.path.isdir(path)
