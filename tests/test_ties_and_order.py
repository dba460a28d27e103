"""Results that hang on which delivery wins or where a row stood in its file."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from loanlens.jobs import applications as app_jobs
from loanlens.jobs import monitoring as monitor_jobs


def test_tied_deliveries_keep_financials_and_loan_types_of_one_row(spark, tiny_dir, tmp_path):
    at = F.lit(dt.datetime(2024, 3, 2))
    fin = spark.read.parquet(os.path.join(tiny_dir, "fin_feed.parquet")).where("snapshot_date = '2024-03-01'").dropDuplicates(["customer_id"])
    # Made up for the test: every row is delivered twice at one instant, with another debt and other loans.
    first = fin.withColumn("ingested_at", at).withColumn("outstanding_debt", F.lit("100.0")).withColumn("type_of_loan", F.lit("Auto Loan"))
    second = first.withColumn("outstanding_debt", F.lit("200.0")).withColumn("type_of_loan", F.lit("Payday Loan, and Payday Loan"))
    first.unionByName(second).write.parquet(str(tmp_path / "fin_feed.parquet"))
    for name in ("attr_feed", "click_feed"):
        spark.read.parquet(os.path.join(tiny_dir, f"{name}.parquet")).write.parquet(str(tmp_path / f"{name}.parquet"))
    rows = app_jobs.feature_store(spark, str(tmp_path)).select("outstanding_debt", "auto_loan", "payday_loan").collect()
    assert len(rows) > 1 and {tuple(r) for r in rows} <= {(100.0, 1, 0), (200.0, 0, 2)}


def test_row_numbers_do_not_depend_on_how_files_are_split(spark, odd_dir):
    want = sorted(map(tuple, monitor_jobs.align_to_model(spark, odd_dir).collect()))
    spark.conf.set("spark.sql.files.maxPartitionBytes", 4000)
    try:
        assert sorted(map(tuple, monitor_jobs.align_to_model(spark, odd_dir).collect())) == want
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
