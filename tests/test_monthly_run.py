"""Monitoring rows written month by month, and the profile of a small frame."""

from __future__ import annotations

import datetime as dt
from loanlens.plans import profiling

M1, M2 = dt.date(2024, 1, 1), dt.date(2024, 2, 1)


def test_profile_report_states_every_section(spark):
    rows = [(0, 10.0, 1, None), (0, 20.0, 1, 1.0), (0, 30.0, 0, 1.0), (1, 40.0, 0, 2.0)]
    frame = spark.createDataFrame(rows, "label int, outstanding_debt double, credit_mix_good int, age double")
    got = {(r.section, r.item, r.detail): r.value for r in profiling.report(frame, ["outstanding_debt", "credit_mix_good", "age"]).collect()}
    assert got["summary", "n_total", None] == 4
    assert got["summary", "default_rate", None] == 0.25
    assert got["summary", "imbalance_ratio", None] == 3
    assert got["summary", "n_features", None] == 3
    assert ("summary", "top_feature", "age") in got
    assert got["class_balance", "1", "n"] == 1
    assert got["missingness", "age", "medium"] == 25
    assert got["rate_by_indicator", "credit_mix_good", None] == 0
    assert {s for s, _, _ in got} == {"summary", "class_balance", "missingness", "label_correlation", "class_histogram", "rate_by_indicator"}
