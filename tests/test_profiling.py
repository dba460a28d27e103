"""Profiling statistics against pandas computed on the same profiling frame."""

from __future__ import annotations

import math

import numpy as np
import pytest
from loanlens.plans import inputs, profiling


@pytest.fixture(scope="module")
def frame(spark, small_dir):
    f = profiling.profiling_frame(inputs.silver_financials(spark, small_dir), inputs.label_store(spark, small_dir), "2024-07-01")
    return f, f.toPandas()


def test_one_row_per_customer(frame):
    _, pdf = frame
    assert pdf.customer_id.is_unique


def test_correlation_filter_matches_numpy(frame):
    f, pdf = frame
    cols = profiling.NUMERIC
    z = pdf[cols].astype(float).fillna(0.0)
    r = np.corrcoef(z.values.T)
    got = {row.column_name: row for row in profiling.correlation_filter(f).collect()}
    for j, c in enumerate(cols):
        prev = [abs(r[i][j]) for i in range(j) if not math.isnan(r[i][j])]
        want_max = max(prev) if prev else None
        if want_max is None:
            assert got[c].max_abs_r is None
        else:
            assert got[c].max_abs_r == pytest.approx(want_max, abs=1e-9)
        assert got[c].kept == (not prev or max(prev) <= 0.85)


def test_label_correlation_and_variance(frame):
    f, pdf = frame
    z = pdf[profiling.NUMERIC].astype(float).fillna(0.0)
    want = {c: z[c].corr(pdf.label.astype(float)) for c in profiling.NUMERIC}
    got = {r.column_name: r.r for r in profiling.label_correlation(f).collect()}
    top = sorted((c for c in want if not math.isnan(want[c])), key=lambda c: (-abs(want[c]), c))[:15]
    assert list(got) == top or set(got) == set(top)
    for c in got:
        assert got[c] == pytest.approx(want[c], abs=1e-9)
    var = {r.column_name: r.variance for r in profiling.variance_filter(f).collect()}
    for c in profiling.NUMERIC:
        assert var[c] == pytest.approx(z[c].var(ddof=1), rel=1e-9)


def test_class_histogram_densities_integrate_to_one(frame):
    f, _ = frame
    h = profiling.class_histogram(f).toPandas()
    for label, grp in h.groupby("label"):
        assert len(grp) == 40
        width = grp.right_edge - grp.left_edge
        assert (grp.density * width).sum() == pytest.approx(1.0, abs=1e-9)
