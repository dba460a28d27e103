"""Monitoring statistics against brute-force NumPy versions and hand-checked cases."""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
import pandas as pd
import pytest
from loanlens.operators import metrics, psi
from loanlens.operators.quantiles import interpolated_percentiles
from loanlens.plans import monitoring

M1, M2 = dt.date(2024, 1, 1), dt.date(2024, 2, 1)


def _scores(spark, base, cur):
    rows = [(M1, float(s)) for s in base] + [(M2, float(s)) for s in cur]
    return spark.createDataFrame(rows, "snapshot_date date, probability double")


def _psi(spark, base, cur):
    df = _scores(spark, base, cur)
    counts = psi.score_counts(df, "snapshot_date", "probability")
    pairs = spark.createDataFrame([(M2, M1)], "current date, baseline date")
    return psi.psi_between(counts, pairs, "snapshot_date").collect()[0]["psi"]


BASE = [0.05 + 0.1 * i for i in range(10)]


@pytest.mark.parametrize(
    "cur, expected",
    [
        (BASE, 0.0),
        (BASE + [0.95, 0.95], 0.1648),
        (BASE + [0.95, 0.95, 0.95], 0.2879),
        ([0.95] * 10, 12.434),
    ],
)
def test_psi_cases(spark, cur, expected):
    assert _psi(spark, BASE, cur) == pytest.approx(expected, abs=1e-4)


def test_psi_tied_edges(spark):
    assert _psi(spark, [0.5] * 10, [0.9] * 10) == 0.0
    assert _psi(spark, [0.5] * 10, [0.1] * 10) == pytest.approx(27.631, abs=1e-3)


def test_interpolated_percentiles_match_numpy(spark):
    rng = np.random.default_rng(3)
    vals = np.round(rng.random(137), 2)
    counts = pd.Series(vals).value_counts().reset_index()
    counts.columns = ["value", "k"]
    counts["g"] = 1
    df = spark.createDataFrame(counts[["g", "value", "k"]])
    probs = [i / 10 for i in range(11)]
    got = interpolated_percentiles(df, probs, ["g"]).orderBy("p_index").collect()
    want = np.percentile(vals, np.linspace(0, 100, 11))
    assert [r["edge"] for r in got] == list(want)


def test_confusion_metrics(spark):
    rows = [(0.1, 0), (0.4, 0), (0.4, 1), (0.6, 0), (0.8, 1)]
    df = spark.createDataFrame([(1, y, int(s > 0.5), s) for s, y in rows], "g int, y int, p int, s double")
    c = metrics.confusion_counts(df, ["g"], "y", "p").join(metrics.exact_auc(df, ["g"], "y", "s"), "g")
    r = c.select(*metrics.rounded_metrics(4)).collect()[0]
    assert (r.accuracy, r.precision, r.recall, r.f1, r.auc) == (0.6, 0.5, 0.5, 0.5, 0.75)


def test_loan_id_join_only_when_present(spark):
    # Made-up scores and labels: the first month's predictions carry no loan id.
    preds = spark.createDataFrame(
        [
            ("c1", None, M1, 1, 0.9),
            ("c2", None, M1, 0, 0.2),
            ("c1", "c1_b", M2, 1, 0.7),
            ("c2", "c2_x", M2, 0, 0.3),
        ],
        "customer_id string, loan_id string, snapshot_date date, prediction int, probability double",
    )
    labels = spark.createDataFrame(
        [("c1_b", "c1", 1, "30dpd_6mob", M1), ("c2_a", "c2", 0, "30dpd_6mob", M1)],
        "loan_id string, customer_id string, label int, label_def string, snapshot_date date",
    )
    got = {r.snapshot_date: r for r in monitoring.performance_by_month(preds, labels, "2024-12-01").collect()}
    assert got[M1].n_matched == 2 and got[M1].auc == 1.0
    # In the second month loan ids must agree, so only c1 matches: one class, no row.
    assert M2 not in got


def test_score_histogram_matches_numpy(spark, small_dir):
    scores = pd.read_parquet(os.path.join(small_dir, "loan_scores.parquet")).drop(columns=["scored_at"]).drop_duplicates()
    newest = scores[scores.snapshot_date == scores.snapshot_date.max()]
    counts, edges = np.histogram(newest.probability, bins=20)
    df = spark.read.parquet(os.path.join(small_dir, "loan_scores.parquet"))
    rows = monitoring.score_histogram(monitoring.predictions(df)).orderBy("bin").collect()
    assert [r.n for r in rows] == list(counts)
    assert [r.left_edge for r in rows] == list(edges[:-1])
    assert sum(r.n for r in rows) == len(newest)


def test_approx_psi_within_tolerance(spark, small_dir):
    df = monitoring.predictions(spark.read.parquet(os.path.join(small_dir, "loan_scores.parquet")))
    exact = {r.snapshot_date: r.psi for r in monitoring.psi_by_month(df).collect()}
    approx = {r.snapshot_date: r.psi_approx for r in monitoring.approx_psi_by_month(df).collect()}
    for m, v in exact.items():
        assert (v is None) == (approx[m] is None)
        if v is not None:
            assert abs(v - approx[m]) <= 0.01


def test_approx_auc_within_tolerance(spark, small_dir):
    from loanlens.plans import inputs

    preds = monitoring.predictions(inputs.scores(spark, small_dir))
    labels = inputs.label_store(spark, small_dir)
    exact = {r.snapshot_date: r for r in monitoring.performance_by_month(preds, labels, "2024-12-01").collect()}
    approx = monitoring.approx_auc_by_month(preds, labels, "2024-12-01").collect()
    assert {r.snapshot_date for r in approx} == set(exact)
    known = monitoring.matched_outcomes(preds, labels).where("label_date <= date'2024-12-01'")
    raw = {r.snapshot_date: r.auc_raw for r in metrics.exact_auc(known, ["snapshot_date"], "label", "probability").collect()}
    for r in approx:
        assert r.n_matched == exact[r.snapshot_date].n_matched
        assert abs(r.auc_approx - raw[r.snapshot_date]) <= 0.005


def test_month_with_one_class_never_gets_an_auc_date(spark):
    # Scores and labels are made up for this test: July has only defaults.
    day = dt.date
    preds = spark.createDataFrame(
        [("a", None, day(2023, 7, 1), 1, 0.9, "m", day(2023, 7, 1)), ("b", None, day(2023, 8, 1), 0, 0.2, "m", day(2023, 7, 1))],
        "customer_id string, loan_id string, snapshot_date date, prediction int, probability double, model_name string, training_date date",
    )
    labels = spark.createDataFrame([("a", "a1", 1, day(2023, 7, 1))], "customer_id string, loan_id string, label int, snapshot_date date")
    rows = monitoring.replay_states(preds, labels).where("snapshot_date = date'2023-07-01'").orderBy("run_month").collect()
    assert [(r.run_month, r.auc, r.auc_as_of) for r in rows] == [(day(2023, m, 1), None, day(2023, m, 1)) for m in (7, 8)]


def test_model_lookup_before_the_first_version_fails(spark, tiny_dir):
    from loanlens.jobs import monitoring as jobs
    from loanlens.plans.registry import NoModelError

    with pytest.raises(NoModelError):
        jobs.model_lookup(spark, tiny_dir, "2020-01-01")
