"""Silver cleaning, caps, fill values, vocabularies and point-in-time history."""

from __future__ import annotations

import datetime as dt
import math
import os

import pandas as pd
import pytest
from pyspark.sql import functions as F
from loanlens.operators import asof, encode
from loanlens.plans import applications, silver


def test_caps_keep_nulls_and_all_null_months(spark):
    df = spark.createDataFrame(
        [(dt.date(2024, 1, 1), float(v)) for v in range(1, 101)] + [(dt.date(2024, 1, 1), None), (dt.date(2024, 2, 1), None)],
        "snapshot_date date, num_bank_accounts double",
    )
    for c in silver.FIN_CAPPED[1:]:
        df = df.withColumn(c, F.lit(None).cast("double"))
    caps = silver.financial_caps(df)
    jan = {r.column_name: (r.cap, r.n_capped) for r in caps.where("snapshot_date = date'2024-01-01'").collect()}
    assert jan["num_bank_accounts"] == (97.0, 3)
    capped = silver.apply_caps(df, caps)
    vals = [r[0] for r in capped.where("snapshot_date = date'2024-01-01'").select("num_bank_accounts").collect()]
    assert max(v for v in vals if v is not None) == 97.0 and vals.count(None) == 1
    feb = capped.where("snapshot_date = date'2024-02-01'").collect()
    assert feb[0].num_bank_accounts is None


def test_attribute_ages(spark):
    # Made-up attribute rows, including junk ages and a placeholder occupation.
    feed = spark.createDataFrame(
        [
            ("c1", "n", "41_", "s", "Nurse", "2024-01-01"),
            ("c2", "n", "-500", "s", "_______", "2024-01-01"),
            ("c3", "n", "150", "s", None, "2024-01-01"),
            ("c4", "n", "3.7", "s", "Chef", "2024/01/01"),
            ("c5", "n", ".5", "s", "Chef", "2024-01-01"),
            ("c6", "n", "120", "s", "Chef", "2024-01-01"),
        ],
        "customer_id string, name string, age string, ssn string, occupation string, snapshot_date string",
    )
    rows = {r.customer_id: r for r in silver.clean_attributes(feed).collect()}
    assert set(rows) == {"c1", "c2", "c3", "c5", "c6"}
    assert [rows[c].age for c in ("c1", "c2", "c3", "c5", "c6")] == [41, None, None, 0, 120]
    assert rows["c2"].occupation is None and rows["c1"].occupation == "Nurse"
    assert "name" not in silver.clean_attributes(feed).columns


def test_monthly_means_truncate_integer_columns(spark):
    key = dt.date(2024, 1, 1)
    attr = spark.createDataFrame(
        [(f"c{i}", a, key) for i, a in enumerate([1, 2, 2, None, None])], "customer_id string, age int, snapshot_date date"
    )
    fin = attr.select("customer_id", "snapshot_date", *[F.lit(1.0).alias(c) for c in silver.FIN_NUMERIC])
    means = {r.column_name: (r.n_missing, r.fill) for r in applications.monthly_means(attr, fin).collect()}
    assert means["age"] == (2, 1.0)


def test_pair_weighted_means_equal_the_join(spark, odd_dir):
    from loanlens.plans import inputs

    attr = inputs.silver_attributes(spark, odd_dir)
    fin = inputs.silver_financials(spark, odd_dir)
    got = {(r.snapshot_date, r.column_name): (r.n_missing, r.fill) for r in applications.monthly_means(attr, fin).collect()}
    joined = attr.join(fin, ["customer_id", "snapshot_date"])
    for c in ["age", "annual_income", "delay_from_due_date"]:
        agg = joined.groupBy("snapshot_date").agg(F.count(F.when(F.col(c).isNull(), True)).alias("m"), F.avg(c).alias("a"))
        for r in agg.collect():
            n_missing, fill = got[(r.snapshot_date, c)]
            assert n_missing == r.m
            if r.a is None:
                assert fill is None
            elif c in applications.INT_COLUMNS:
                assert fill == float(math.trunc(r.a))
            else:
                assert fill == pytest.approx(r.a, rel=1e-12)


def test_vocabulary_order_and_case_clash(spark):
    df = spark.createDataFrame([("b",), ("a",), ("b",), (None,), ("c",)], "occupation string")
    vocab = encode.fit_vocabulary(encode.level_counts(df, ["occupation"]))
    assert [r.value for r in vocab.orderBy("position").collect()] == ["b", "a", "c"]
    clash = spark.createDataFrame([("Chef",), ("chef",)], "occupation string")
    with pytest.raises(Exception):
        encode.fit_vocabulary(encode.level_counts(clash, ["occupation"])).collect()


def test_history_as_of_is_inclusive_and_ignores_later_events(spark):
    def d(m):
        return dt.date(2024, m, 1)

    events = spark.createDataFrame(
        [("c1", d(2), 10), ("c1", d(3), 20), ("c1", d(4), 90), ("c2", d(1), 5)], "customer_id string, snapshot_date date, fe_1 int"
    )
    anchors = spark.createDataFrame([("L1", "c1", d(3)), ("L2", "c3", d(3)), ("L3", "c1", None)], "loan_id string, customer_id string, start date")
    totals = asof.daily_totals(events, "customer_id", "snapshot_date", ["fe_1"])
    hist = asof.history_as_of(anchors, totals, "customer_id", "start", "snapshot_date", ["n_rows", "sum_fe_1", "cnt_fe_1"])
    rows = {r.loan_id: r for r in hist.select("loan_id", "n_rows", *asof.means_from_totals(hist, ["fe_1"])).collect()}
    assert (rows["L1"].n_rows, rows["L1"].avg_fe_1) == (2, 15.0)
    assert (rows["L2"].n_rows, rows["L2"].avg_fe_1) == (0, None)
    assert (rows["L3"].n_rows, rows["L3"].avg_fe_1) == (0, None)


def test_events_move_to_the_anchor_they_lead_up_to(spark):
    """A key's history shrinks to its anchor dates, and events that no anchor looks back on are gone."""
    events = [("c1", 1), ("c1", 2), ("c1", 3), ("c1", 5), ("c1", 6), ("c1", None), ("c2", 1), (None, 1), ("c3", 1)]
    anchors = [("c1", 2), ("c1", 2), ("c1", 5), ("c1", None), (None, 4), ("c3", None)]
    moved = asof.moved_to_anchors(
        spark.createDataFrame(events, "customer_id string, month int"), spark.createDataFrame(anchors, "customer_id string, start int"), "customer_id", "month", "start"
    )
    got = {(r.customer_id, r.month): r["count"] for r in moved.groupBy("customer_id", "month").count().collect()}
    assert got == {("c1", 2): 3, ("c1", 5): 2, (None, 4): 1}


def test_click_history_matches_brute_force(spark, tiny_dir):
    from loanlens.plans import inputs

    led = inputs.silver_ledger(spark, tiny_dir, keep=None)
    clicks = inputs.silver_clickstream(spark, tiny_dir)
    got = {(r.loan_id, r.loan_start_date): r for r in applications.click_history_features(led, clicks).collect()}
    anchors = led.select("loan_id", "customer_id", "loan_start_date").distinct().toPandas()
    cp = clicks.toPandas()
    for a in anchors.itertuples(index=False):
        hist = cp[(cp.customer_id == a.customer_id) & (cp.snapshot_date <= a.loan_start_date)] if a.loan_start_date else cp.iloc[:0]
        r = got[(a.loan_id, a.loan_start_date)]
        assert r.n_months == len(hist)
        vals = hist.fe_3.dropna()
        assert (r.avg_fe_3 is None) == (len(vals) == 0)
        if len(vals):
            assert r.avg_fe_3 == pytest.approx(vals.mean(), rel=1e-12)


def _rank_ok(values, got, q, tol):
    vals = sorted(values)
    n = len(vals)
    target = math.ceil(q * n)
    return any(abs(i + 1 - target) <= tol * n for i, v in enumerate(vals) if v == got)
