"""Loan ledger jobs: labels, delinquency reports, current state and quarantine.

All of them start from the silver ledger (``silver.clean_ledger``).  Where a
job needs one line per key, re-sent lines are resolved with a grouped pick
(latest ``ingested_at``, larger ``overdue_amt`` on a tie), which Spark
pre-aggregates map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanlens.functions import delinquency as dq
from loanlens.functions import parsing as pz
from loanlens.operators.versions import greatest_per_key, least_per_key

MONTH = "snapshot_date"
LABEL_MOB = 6
LABEL_DPD = 30


def _latest_line(ledger: DataFrame, keys, count_as=None) -> DataFrame:
    """Resolve re-sent lines: latest ingested_at wins, larger overdue_amt on a tie."""
    return greatest_per_key(ledger, keys, [F.col("ingested_at"), F.col("overdue_amt")], count_as=count_as)


# --- label store ----------------------------------------------------------------


def label_store(ledger: DataFrame, mob: int = LABEL_MOB, dpd: int = LABEL_DPD) -> DataFrame:
    """One label per ledger line at exactly ``mob`` months on book, dated at the observation month.

    label is 1 when dpd reaches ``dpd`` (NULL dpd gives 0).  Repeats and
    re-sent lines are kept, as every line is evidence the store records.
    """
    return ledger.where(F.col("mob") == mob).select(
        "loan_id",
        "customer_id",
        dq.default_flag("dpd", dpd).alias("label"),
        dq.label_definition(dpd, mob).alias("label_def"),
        F.col(MONTH),
    )


def label_volume_by_month(labels: DataFrame) -> DataFrame:
    """Labels and default rate per observation month."""
    return labels.groupBy(MONTH).agg(
        F.count(F.lit(1)).alias("n_labels"),
        F.sum("label").cast("long").alias("n_defaults"),
    ).select(
        MONTH,
        "n_labels",
        "n_defaults",
        F.round(F.col("n_defaults") / F.col("n_labels"), 4).alias("default_rate"),
    )


def first_label_per_customer(labels: DataFrame, as_of=None) -> DataFrame:
    """One outcome per customer: earliest observation month, then smallest loan id, then label 1 first."""
    if as_of is not None:
        labels = labels.where(F.col(MONTH) <= F.lit(as_of).cast("date"))
    slim = labels.select("customer_id", "loan_id", "label", MONTH)
    return least_per_key(slim, ["customer_id"], [F.col(MONTH), F.col("loan_id"), -F.col("label")]).select(
        "customer_id", "loan_id", "label", MONTH
    )


# --- cohort reports ---------------------------------------------------------------


def observed_loans(ledger: DataFrame, mob: int = LABEL_MOB) -> DataFrame:
    """One line per loan: the latest version of its line at ``mob`` months on book."""
    at_mob = ledger.where(F.col("mob") == mob).select("loan_id", "loan_start_date", "dpd", "ingested_at", "overdue_amt", "customer_id")
    return _latest_line(at_mob, ["loan_id"])


def cohort_default_rate(ledger: DataFrame, mob: int = LABEL_MOB, dpd: int = LABEL_DPD) -> DataFrame:
    """Default rate at ``mob`` months on book per origination month, one line per loan."""
    per_loan = observed_loans(ledger, mob)
    # One kept line per loan, so counting lines counts distinct loans.
    return (
        per_loan.groupBy(pz.month_start("loan_start_date").alias("cohort_month"))
        .agg(
            F.count(F.lit(1)).alias("n_loans"),
            F.count(F.when(F.col("dpd") >= dpd, True)).alias("n_defaults"),
        )
        .select(
            "cohort_month",
            "n_loans",
            "n_defaults",
            F.round(F.col("n_defaults") / F.col("n_loans"), 4).alias("default_rate"),
        )
    )


def vintage_curve(ledger: DataFrame, dpd: int = LABEL_DPD, max_mob: int = 10) -> DataFrame:
    """Share of loans at least ``dpd`` days past due per origination month and month on book."""
    lines = ledger.where(F.col("mob").between(1, max_mob)).select(
        "loan_id", "mob", "loan_start_date", "dpd", "ingested_at", "overdue_amt"
    )
    kept = _latest_line(lines, ["loan_id", "mob"])
    # One kept line per (loan, month on book), so counting lines counts distinct loans.
    return (
        kept.groupBy(pz.month_start("loan_start_date").alias("cohort_month"), "mob")
        .agg(
            F.count(F.lit(1)).alias("n_loans"),
            F.count(F.when(F.col("dpd") >= dpd, True)).alias("n_30plus"),
        )
        .select(
            "cohort_month",
            F.col("mob").cast("int").alias("mob"),
            "n_loans",
            "n_30plus",
            F.round(F.col("n_30plus") / F.col("n_loans"), 4).alias("share"),
        )
    )


def roll_rate_matrix(ledger: DataFrame, first_mob: int = 1, last_mob: int = 9) -> DataFrame:
    """Transitions between delinquency buckets from month on book k to k + 1."""
    lines = ledger.where(F.col("mob").between(first_mob, last_mob + 1)).select(
        "loan_id", "mob", "dpd", "ingested_at", "overdue_amt"
    )
    kept = _latest_line(lines, ["loan_id", "mob"])
    # A loan has at most a dozen lines, so this window partition is tiny.
    by_loan = Window.partitionBy("loan_id").orderBy("mob")
    pairs = kept.select(
        "mob",
        F.col("dpd").alias("dpd_from"),
        F.lead("mob").over(by_loan).alias("next_mob"),
        F.lead("dpd").over(by_loan).alias("dpd_to"),
    ).where(
        (F.col("next_mob") == F.col("mob") + 1)
        & F.col("mob").between(first_mob, last_mob)
        & F.col("dpd_from").isNotNull()
        & F.col("dpd_to").isNotNull()
    )
    counts = pairs.groupBy(
        dq.dpd_bucket("dpd_from").alias("from_bucket"), dq.dpd_bucket("dpd_to").alias("to_bucket")
    ).agg(F.count(F.lit(1)).alias("n"))
    out_of = Window.partitionBy("from_bucket")
    return counts.select(
        "from_bucket",
        "to_bucket",
        "n",
        F.round(F.col("n") / F.sum("n").over(out_of), 4).alias("share"),
    )


# --- current state ------------------------------------------------------------------

CURRENT_STATE_COLS = ["loan_id", "customer_id", MONTH, "mob", "paid_amt", "overdue_amt", "balance", "dpd"]


def merge_current_state(current: DataFrame | None, ledger: DataFrame) -> DataFrame:
    """Merge ledger lines into a stored current-state table (None: there is none yet).

    One row per loan: its newest month, of which the latest version counts;
    n_versions is the number of versions of that month.  ``ingested_at`` stays
    in the table, so deliveries may be merged in any order.
    """
    lines = ledger.select(*CURRENT_STATE_COLS, "ingested_at", F.lit(1).cast("long").alias("n_versions"))
    if current is not None:
        lines = lines.unionByName(current)
    winners = _latest_line(lines, ["loan_id", MONTH], count_as="n_versions")
    return greatest_per_key(winners, ["loan_id"], [F.col(MONTH)])


def ledger_current_state(ledger: DataFrame) -> DataFrame:
    """One current row per loan: its newest month after re-sent lines replace earlier versions."""
    return merge_current_state(None, ledger).select(*CURRENT_STATE_COLS, "n_versions")


# --- arrears and reconciliation -------------------------------------------------------


def portfolio_at_risk(ledger: DataFrame, dpd: int = LABEL_DPD) -> DataFrame:
    """Outstanding balance per month and the part owed by loans at least ``dpd`` days past due."""
    lines = ledger.select("loan_id", MONTH, "ingested_at", "overdue_amt", "balance", "dpd")
    kept = greatest_per_key(lines, ["loan_id", MONTH], [F.col(c) for c in ("ingested_at", "overdue_amt", "balance", "dpd")])
    late = F.coalesce(F.sum(F.when(F.col("dpd") >= dpd, F.col("balance"))), F.lit(0.0))
    sums = kept.groupBy(MONTH).agg(F.count(F.lit(1)).alias("n_loans"), F.sum("balance").alias("balance"), late.alias("balance_30plus"))
    return sums.withColumn("par30", F.round(F.try_divide(F.col("balance_30plus"), F.col("balance")), 4))


def arrears_watchlist(ledger: DataFrame) -> DataFrame:
    """Loans whose missed instalments grew in each of their last two ledger months."""
    lines = ledger.select("loan_id", "customer_id", MONTH, "ingested_at", "installments_missed", "overdue_amt", "dpd")
    order = [-F.unix_micros("ingested_at"), -F.col("overdue_amt"), -F.col("installments_missed"), F.col("customer_id")]
    kept = least_per_key(lines, ["loan_id", MONTH], order)
    # A loan has one kept line per month.
    by_loan = Window.partitionBy("loan_id").orderBy(F.col(MONTH).desc())
    last = kept.select(
        "*",
        F.row_number().over(by_loan).alias("place"),
        F.lead("installments_missed", 1).over(by_loan).alias("before"),
        F.lead("installments_missed", 2).over(by_loan).alias("missed_before"),
    ).where("place = 1 AND installments_missed > before AND before > missed_before")
    return last.select("loan_id", "customer_id", MONTH, "installments_missed", "missed_before", "overdue_amt", "dpd")


def ledger_reconciliation(ledger: DataFrame, tolerance: float = 0.005) -> DataFrame:
    """Ledger lines whose balance or arrears do not follow from the line a month before.

    A payment lowers the balance; arrears grow by what falls due and shrink by
    what is paid; neither falls below zero.
    """
    amounts = ["overdue_amt", "balance", "paid_amt", "due_amt"]
    lines = ledger.select("loan_id", MONTH, "ingested_at", *amounts)
    kept = greatest_per_key(lines, ["loan_id", MONTH], [F.col("ingested_at"), *map(F.col, amounts)])
    following = F.add_months(MONTH, 1)
    # The last days of a month have no counterpart in a shorter one.
    earlier = kept.where(F.dayofmonth(following) == F.dayofmonth(MONTH)).select(
        "loan_id", following.alias(MONTH), F.col("balance").alias("_balance"), F.col("overdue_amt").alias("_overdue")
    )
    checked = kept.join(earlier, ["loan_id", MONTH]).select(
        "loan_id",
        MONTH,
        "balance",
        F.greatest(F.col("_balance") - F.col("paid_amt"), F.lit(0.0)).alias("expected_balance"),
        "overdue_amt",
        F.greatest(F.col("_overdue") + F.col("due_amt") - F.col("paid_amt"), F.lit(0.0)).alias("expected_overdue"),
    )
    off = [F.abs(F.col(a) - F.col(b)) > tolerance for a, b in (("balance", "expected_balance"), ("overdue_amt", "expected_overdue"))]
    return checked.where(off[0] | off[1])


# --- quarantine -------------------------------------------------------------------------

LEDGER_AMOUNTS = ["loan_amt", "due_amt", "paid_amt", "overdue_amt", "balance"]


def ledger_rule_failure(feed: DataFrame):
    """The first failed validation rule of a raw ledger line, NULL when it passes."""
    bad_date = ~pz.is_strict_date("snapshot_date") | ~pz.is_strict_date("loan_start_date")
    inst = pz.read_number("installment_num")
    missing_inst = inst.isNull() | (inst != F.floor(inst))
    bad_amount = F.lit(False)
    for c in LEDGER_AMOUNTS:
        bad_amount = bad_amount | pz.read_number(c).isNull()
    overdue_no_due = (pz.read_number("overdue_amt") > 0) & (pz.read_number("due_amt") == 0)
    return (
        F.when(bad_date, F.lit("bad_date"))
        .when(missing_inst, F.lit("missing_installment"))
        .when(bad_amount, F.lit("bad_amount"))
        .when(overdue_no_due, F.lit("overdue_without_due"))
    )


def ledger_quarantine(feed: DataFrame) -> DataFrame:
    """Raw ledger lines that fail validation, with the first failed rule."""
    return (
        feed.select("loan_id", "customer_id", "snapshot_date", "ingested_at", ledger_rule_failure(feed).alias("reason"))
        .where(F.col("reason").isNotNull())
    )


def ledger_passing(feed: DataFrame) -> DataFrame:
    """Raw ledger lines that pass validation, passed on to silver."""
    return feed.where(ledger_rule_failure(feed).isNull())
