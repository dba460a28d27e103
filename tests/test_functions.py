"""Parsing and delinquency expressions on small hand-made rows, odd values included."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from loanlens.functions import bands, delinquency, parsing


def _one(spark, values, expr, schema="s string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(expr).collect()]


def test_extract_number_as_int(spark):
    got = _one(spark, ["41_", "__10000__", "-500", "3.7", ".5", None, "abc", "99999999999"], parsing.extract_int("s"))
    assert got == [41, 10000, -500, 3, 0, None, None, None]


def test_extract_number_as_double(spark):
    got = _one(spark, ["1,234.5", "1e5", "_", None, "52312.68_", "__-333333333333333333333333333__"], parsing.extract_number("s"))
    assert got[:5] == [1.0, 1.0, None, None, 52312.68]
    assert got[5] == -3.33333333333333333333333333e26


def test_read_int_truncates_without_extraction(spark):
    got = _one(spark, ["12", "12.0", "-7", "", None, "x12", " 5 "], parsing.read_int("s"))
    assert got == [12, 12, -7, None, None, None, 5]


def test_strict_date(spark):
    got = _one(spark, ["2023-07-01", "2023/07/01", "01-07-2023", "2023-02-30", "2023-7-1", None], parsing.strict_date("s"))
    assert got == [dt.date(2023, 7, 1), None, None, None, None, None]


def test_strict_date_takes_exact_text_only(spark):
    got = _one(spark, ["2024-02-29", "2024-02-29\n", " 2024-02-29", "2024-02-29 ", "2023-02-29", "2024-13-01"], parsing.strict_date("s"))
    assert got == [dt.date(2024, 2, 29), None, None, None, None, None]


def test_duration_and_category(spark):
    df = spark.createDataFrame(
        [("10 Years and 9 Months", "High_spent_Small_value_payments"), ("10 Years", "junk"), ("NA", None)],
        "h string, p string",
    )
    rows = df.select(
        parsing.duration_years("h"),
        parsing.duration_months("h"),
        parsing.split_category("p", parsing.PAYMENT_BEHAVIOUR_PATTERN, 1),
        parsing.split_category("p", parsing.PAYMENT_BEHAVIOUR_PATTERN, 2),
    ).collect()
    assert [tuple(r) for r in rows] == [(10, 9, "High", "Small"), (10, None, None, None), (None, None, None, None)]


def test_loan_type_tokens_count_repeats(spark):
    df = spark.createDataFrame(
        [("Auto Loan, Payday Loan, and Auto Loan",), ("Credit-Builder Loan",), ("Not Specified",), (None,), (" , ,",)],
        "s string",
    )
    rows = df.select(parsing.token_counts(parsing.loan_type_tokens("s")).alias("t")).collect()
    as_dicts = [{e["loan_type"]: e["n"] for e in r["t"]} for r in rows]
    assert as_dicts == [{"auto_loan": 2, "payday_loan": 1}, {"credit-builder_loan": 1}, {"not_specified": 1}, {}, {}]


def test_days_past_due_and_label(spark):
    df = spark.createDataFrame(
        [
            (dt.date(2023, 7, 1), 1000.0, 0.0),
            (dt.date(2023, 7, 1), 1000.0, 1000.0),
            (dt.date(2023, 7, 1), 1000.0, 1001.0),
            (dt.date(2023, 3, 1), 1000.0, 1000.0),
            (dt.date(2024, 3, 1), 1000.0, 1000.0),
            (dt.date(2023, 7, 1), 0.0, 500.0),
        ],
        "d date, due double, over double",
    )
    missed = F.coalesce(delinquency.installments_missed("over", "due"), F.lit(0))
    first = delinquency.first_missed_date("d", missed)
    dpd = delinquency.days_past_due("d", first, "over")
    rows = df.select(missed.alias("m"), dpd.alias("dpd"), delinquency.default_flag(dpd).alias("label")).collect()
    assert [(r.m, r.dpd, r.label) for r in rows] == [
        (0, 0, 0),
        (1, 30, 1),
        (2, 61, 1),
        (1, 28, 0),
        (1, 29, 0),
        (0, None, 0),
    ]


def test_bands_and_governance(spark):
    df = spark.createDataFrame(
        [(0.72, 0.05), (0.68, 0.05), (0.60, None), (None, 0.30), (None, None), (0.75, 0.12)], "auc double, psi double"
    )
    rows = df.select(bands.governance_action("auc", "psi"), bands.psi_status("psi"), bands.auc_band("auc")).collect()
    assert [r[0] for r in rows] == ["no action", "review", "retrain", "retrain", "no action", "review"]
    assert [r[1] for r in rows] == ["Stable", "Stable", None, "Major Shift - Retrain Model", None, "Minor Shift - Monitor Closely"]
    assert [r[2] for r in rows] == ["on target", "below target", "below alert", None, None, "on target"]
