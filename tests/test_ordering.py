"""Global row numbers and the time split on frames that carry further columns."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from loanlens.operators.encode import level_counts, collect_vocabulary, fit_vocabulary
from loanlens.plans.profiling import temporal_split, temporal_split_by_month


def _rows(spark, n):
    return spark.range(n, numPartitions=7).select("id", F.xxhash64("id").alias("key"), F.repeat(F.lit("x"), 200).alias("payload"))


def test_split_puts_the_first_four_fifths_in_training(spark):
    split = temporal_split(_rows(spark, 20_003), [F.col("key")])
    sides = {r.split: r for r in split.groupBy("split").agg(F.count("*").alias("n"), F.min("key").alias("low"), F.max("key").alias("high")).collect()}
    assert (sides["train"].n, sides["test"].n) == (16_002, 4_001)
    assert sides["train"].high < sides["test"].low


@pytest.mark.parametrize("sizes", [[3, 7, 5], [4, 4, 2], [1, 1, 1, 1, 1], [5], [0], [1, 20]])
@pytest.mark.parametrize("undated", [0, 2, 40])
def test_ranking_one_month_gives_the_same_split(spark, sizes, undated):
    dates = [None] * undated + [dt.date(2024, 1 + m, 1) for m, n in enumerate(sizes) for _ in range(n)]
    rows = spark.createDataFrame([(d, i * 7 % 11) for i, d in enumerate(dates)], "snapshot_date date, x int")
    order = [F.col("snapshot_date"), F.col("x")]
    got, want = temporal_split_by_month(rows, order), temporal_split(rows, order)
    assert got.columns == want.columns
    assert sorted(map(str, got.collect())) == sorted(map(str, want.collect()))


def test_vocabulary_has_no_level_limit(spark):
    levels = spark.range(10_500).select(F.format_string("v%05d", "id").alias("c"))
    assert len(collect_vocabulary(fit_vocabulary(level_counts(levels, ["c"])))["c"]) == 10_500
