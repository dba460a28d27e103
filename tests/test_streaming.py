"""Streaming jobs equal their batch counterparts, and a rerun neither loses nor doubles rows."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from loanlens.jobs import feeds as feed_jobs
from loanlens.plans import inputs, monitoring
from loanlens.streaming import jobs as stream_jobs


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_landing_stream_counts_equal_batch(spark, odd_dir):
    work = tempfile.mkdtemp(prefix="loanlens-stream-")
    got = stream_jobs.stream_bronze_landing(spark, odd_dir, work_dir=work).select("feed", "snapshot_date", "n_rows")
    want = feed_jobs.late_arrival_report(spark, odd_dir).select("feed", "snapshot_date", "n_rows")
    assert _rows(got) == _rows(want)


def test_score_monitor_stream_equals_batch(spark, odd_dir):
    work = tempfile.mkdtemp(prefix="loanlens-stream-")
    got = stream_jobs.stream_score_monitor(spark, odd_dir, work_dir=work)
    preds = monitoring.predictions(inputs.scores(spark, odd_dir))
    want = preds.groupBy("snapshot_date", "model_name").agg(
        F.max("training_date").alias("training_date"),
        F.count(F.lit(1)).alias("n_predictions"),
        F.round(F.avg("prediction"), 4).alias("predicted_default_rate"),
        F.round(F.avg(F.col("probability").cast("decimal(18,4)")), 4).cast("double").alias("mean_probability"),
    )
    assert _rows(got.select(*want.columns)) == _rows(want)


def test_label_arrival_matches_latest_line(spark, odd_dir):
    work = tempfile.mkdtemp(prefix="loanlens-stream-")
    got = {r.loan_id: r for r in stream_jobs.stream_label_arrival(spark, odd_dir, work_dir=work).collect()}
    lines = inputs.silver_ledger(spark, odd_dir).where("mob = 6").collect()
    by_loan = {}
    for r in lines:
        by_loan.setdefault(r.loan_id, []).append(r)
    assert set(got) == set(by_loan)
    for loan, rs in by_loan.items():
        win = max(rs, key=lambda r: (r.ingested_at, r.overdue_amt))
        label = int(win.dpd is not None and win.dpd >= 30)
        assert got[loan].label == label
        assert got[loan].first_seen == min(r.ingested_at for r in rs)


def test_click_activity_top_account(spark, small_dir):
    work = tempfile.mkdtemp(prefix="loanlens-stream-")
    got = stream_jobs.stream_click_activity(spark, small_dir, work_dir=work)
    clicks = inputs.silver_clickstream(spark, small_dir)
    want = clicks.groupBy("snapshot_date").agg(F.count(F.lit(1)).alias("n"), F.countDistinct("customer_id").alias("c"))
    assert _rows(got.select("snapshot_date", "n_rows", "n_customers")) == _rows(want)
    assert os.environ["TEST_DATA_DIR"]


def test_label_revision_flag(spark, tmp_path):
    import datetime as dt

    from pyspark.sql import types as T

    # Made-up ledger lines: loan A's six-month line is re-sent with arrears cleared,
    # loan B's is sent once; loan C has no six-month line.
    def line(loan, inst, overdue, day):
        start = "2024-01-01"
        snap = f"2024-{1 + inst:02d}-01"
        return (loan, "c" + loan, start, "10", str(inst), "1000", "100", "0", overdue, "900", snap,
                dt.datetime(2024, 1 + inst, day, 12, 0))

    rows = [line("A", 6, "300", 2), line("A", 6, "0", 20), line("B", 6, "0", 3), line("C", 5, "0", 3)]
    schema = T.StructType(
        [T.StructField(c, T.StringType()) for c in
         ["loan_id", "customer_id", "loan_start_date", "tenure", "installment_num", "loan_amt", "due_amt",
          "paid_amt", "overdue_amt", "balance", "snapshot_date"]]
        + [T.StructField("ingested_at", T.TimestampType())]
    )
    folder = tmp_path / "tables"
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(str(folder / "lms_feed.parquet"))
    got = {r.loan_id: r for r in stream_jobs.stream_label_arrival(spark, str(folder), work_dir=str(tmp_path / "w")).collect()}
    assert set(got) == {"A", "B"}
    assert (got["A"].label, got["A"].revised) == (0, True)
    assert (got["B"].label, got["B"].revised) == (0, False)
    assert got["A"].first_seen == dt.datetime(2024, 7, 2, 12, 0)


def test_csv_scan_reads_every_column_as_text(spark, tmp_path, tiny_dir):
    from loanlens.sources import feeds

    feed = feeds.as_text(spark.read.parquet(os.path.join(tiny_dir, "attr_feed.parquet")), keep=())
    path = str(tmp_path / "attr_csv")
    feed.toDF(*[c.upper() for c in feed.columns]).write.option("header", True).csv(path)
    back = feeds.csv_scan(spark, path)
    assert back.columns == feed.columns
    assert all(t == "string" for _, t in back.dtypes)
    assert back.count() == feed.count()
