"""Property tests: PSI of a month against itself is 0, AUC ignores monotone rescaling,
and repartitioning changes no exact result."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st

from loanlens.operators import metrics, psi

SCORES = st.lists(st.integers(min_value=0, max_value=10_000), min_size=2, max_size=60)


@settings(max_examples=8, deadline=None)
@given(SCORES)
def test_psi_of_a_month_with_itself_is_zero(spark, scores):
    m1, m2 = dt.date(2024, 1, 1), dt.date(2024, 2, 1)
    rows = [(m, s / 10_000) for m in (m1, m2) for s in scores]
    df = spark.createDataFrame(rows, "snapshot_date date, probability double")
    counts = psi.score_counts(df, "snapshot_date", "probability")
    pairs = spark.createDataFrame([(m2, m1)], "current date, baseline date")
    assert psi.psi_between(counts, pairs, "snapshot_date").collect()[0]["psi"] == 0.0


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(st.integers(1, 10_000), st.integers(0, 1)), min_size=2, max_size=60))
def test_auc_survives_monotone_rescaling_and_repartitioning(spark, rows):
    df = spark.createDataFrame([(1, s / 10_000, y) for s, y in rows], "g int, s double, y int")
    base = metrics.exact_auc(df, ["g"], "y", "s").collect()[0]["auc_raw"]
    squared = metrics.exact_auc(df.selectExpr("g", "s * s AS s", "y"), ["g"], "y", "s").collect()[0]["auc_raw"]
    spread = metrics.exact_auc(df.repartition(7), ["g"], "y", "s").collect()[0]["auc_raw"]
    assert base == squared == spread
