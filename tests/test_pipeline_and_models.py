"""Range builds equal month-by-month builds; restarts redo only unfinished months; model invariants."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F
from loanlens.plans import inputs, profiling
from loanlens.sources import snapshots

MONTHS = ["2023-06-01", "2023-07-01", "2023-08-01"]


def _table(spark, root, name, cols=None):
    df = snapshots.read_all(spark, f"{root}/{name}")
    cols = cols or sorted(c for c in df.columns if c not in ("ingestion_timestamp",))
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=repr)


def test_empty_month_is_replaced(spark):
    root = tempfile.mkdtemp(prefix="loanlens-snap-")
    df = spark.createDataFrame([(1, "2024-01-01"), (2, "2024-02-01")], "x int, m string").withColumn("m", F.to_date("m"))
    snapshots.write_snapshots(df, root, month_col="m")
    snapshots.write_snapshots(df.where("x = 1"), root, months=["2024-01-01", "2024-02-01"], month_col="m")
    assert sorted(r.x for r in snapshots.read_all(spark, root).collect()) == [1]


def test_training_split_is_temporal(spark, small_dir):
    split = profiling.training_split(inputs.silver_financials(spark, small_dir), inputs.label_store(spark, small_dir), "2024-07-01")
    stats = split.groupBy("split").agg(F.min("snapshot_date").alias("lo"), F.max("snapshot_date").alias("hi"), F.count("*").alias("n"))
    s = {r.split: r for r in stats.collect()}
    assert s["test"].lo >= s["train"].hi
    total = s["train"].n + s["test"].n
    assert s["train"].n == int(total * 0.8)
