"""Feature drift against plain joins in pandas, and score contributions of stored models."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pandas as pd
import pytest

from loanlens.jobs import applications as app_jobs
from loanlens.operators import encode
from loanlens.plans import applications, inputs, silver
from loanlens.sources import feeds

KEY = ["customer_id", "snapshot_date"]


def drift_by_hand(base: np.ndarray, now: np.ndarray, edges: np.ndarray) -> float:
    shares = [np.bincount(np.searchsorted(edges, x, side="right"), minlength=10) / (len(x) + 1e-6) + 1e-6 for x in (now, base)]
    return float(((shares[0] - shares[1]) * np.log(shares[0] / shares[1])).sum())


def test_feature_drift_matches_plain_joins(spark, odd_dir):
    feed = feeds.read_feed(spark, odd_dir, "fin")
    attr_rows, fin_rows = inputs.silver_attributes(spark, odd_dir), silver.clean_financials(feed)
    types = silver.loan_type_wide(feed, silver.loan_types_present(feed))
    vocabulary = encode.collect_vocabulary(applications.category_vocabulary(attr_rows, fin_rows))
    attr, fin, wide = (df.toPandas() for df in (attr_rows, fin_rows, types))
    wide = wide.rename(columns={c: f"loan_type_{c}" for c in wide.columns if c not in KEY})
    rows = attr.merge(fin, on=KEY).merge(wide, on=KEY)
    rows["credit_history_age_months"] = 12 * rows.pop("credit_history_age_year") + rows.pop("credit_history_age_month")
    clicks = inputs.silver_clickstream(spark, odd_dir).toPandas()
    by_customer = dict(tuple(clicks.groupby("customer_id")))
    means = []
    for customer, month in rows[KEY].itertuples(index=False):
        own = by_customer.get(customer, clicks.iloc[:0])
        means.append(own[own.snapshot_date <= month][silver.CLICK_COLS].astype(float).mean().fillna(0.0))
    for c in silver.CLICK_COLS:
        rows[f"avg_{c}"] = [m[c] for m in means]
    indicators = []
    for column, levels in vocabulary.items():
        for value, name in levels:
            rows[name] = (rows[column] == value).astype(int)
            indicators.append(name)
    rows = rows.drop(columns=list(vocabulary))
    features = [c for c in rows.columns if c not in KEY]
    for c in features:
        values = pd.to_numeric(rows[c]).astype(float)
        fill = values.groupby(rows.snapshot_date).transform("mean")
        rows[c] = values.fillna(np.trunc(fill) if c in ("age", "delay_from_due_date", "credit_history_age_months") else fill).fillna(0.0).round(6)

    trained = [dt.date(2023, 7, 1), dt.date(2024, 1, 1), dt.date(2024, 7, 1)]
    got = {(r.snapshot_date, r.feature): r for r in app_jobs.feature_drift_by_month(spark, odd_dir).collect()}
    months = [m for m in sorted(rows.snapshot_date.unique()) if m >= trained[0]]
    assert got.keys() == {(m, f) for m in months for f in features}
    for month in months:
        at = max(t for t in trained if t <= month)
        now, base = rows[rows.snapshot_date == month], rows[rows.snapshot_date == at]
        for f in features:
            r = got[month, f]
            assert r.training_date == at
            if not len(base):
                assert r.psi is None and r.psi_status is None
                continue
            edges = np.array([1.0]) if f in indicators else np.percentile(base[f], range(10, 100, 10)).round(6)
            assert r.psi == pytest.approx(drift_by_hand(base[f].values, now[f].values, edges), abs=2e-4), (month, f)
            assert month != at or r.psi == 0


def test_feature_drift_compares_stored_counts(spark, tiny_dir):
    """The feeds are read while bins are counted, not again for every side of every comparison."""
    plan = app_jobs.feature_drift_by_month(spark, tiny_dir)._jdf.queryExecution().executedPlan().toString()
    assert "FileScan" not in plan


def stump(tree: int, feature: str, threshold: float, low: float, high: float) -> list[dict]:
    leaf = lambda node, value: {"tree": tree, "node": node, "feature": None, "threshold": None, "left": None, "right": None, "value": value}
    inner = {"tree": tree, "node": 0, "feature": feature, "threshold": threshold, "left": 1, "right": 2, "value": None}
    return [inner, leaf(1, low), leaf(2, high)]
