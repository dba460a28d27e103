"""Current-state tables: deliveries merged in any order equal one full build."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from loanlens.jobs import applications
from loanlens.plans.applications import merge_current_profile


def _rows(df):
    return sorted(map(str, df.collect()))


@pytest.mark.parametrize("job, feed", [(applications.customer_current_profile, "attr_feed")])
def test_deliveries_merge_in_any_order(spark, odd_dir, tmp_path, job, feed):
    rows = spark.read.parquet(os.path.join(odd_dir, f"{feed}.parquet"))
    late = F.coalesce(F.pmod(F.unix_micros("ingested_at") / 1_000_000, F.lit(2)) >= 1, F.lit(False))
    for name, part in (("a", rows.where(late)), ("b", rows.where(~late))):
        part.write.parquet(str(tmp_path / name / f"{feed}.parquet"))
    want = _rows(job(spark, odd_dir))
    for first, second in ("ab", "ba"):
        stored = str(tmp_path / f"stored_{first}")
        job(spark, str(tmp_path / first), out_dir=stored)
        assert _rows(job(spark, str(tmp_path / second), stored=stored)) == want


def test_newer_delivery_beats_an_older_one_with_a_larger_age(spark):
    month, schema = dt.date(2024, 1, 1), "customer_id string, snapshot_date date, age int, occupation string, ingested_at timestamp"
    old = spark.createDataFrame([("c", month, 40, "Cook", dt.datetime(2024, 1, 2))], schema)
    new = spark.createDataFrame([("c", month, 30, "Cook", dt.datetime(2024, 2, 2))], schema)
    for first, second in ((old, new), (new, old)):
        row = merge_current_profile(merge_current_profile(None, first), second).first()
        assert (row["age"], row["n_rows"]) == (30, 2)
