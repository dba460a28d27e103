"""Silver layer: typed, cleaned tables from the raw text feeds.

Each cleaner is one projection over the feed, so Catalyst fuses it into a
single codegen stage with the scan.  Only rows whose ``snapshot_date`` is
exactly a ``YYYY-MM-DD`` date enter silver; repeats and re-deliveries are
kept, since deciding between versions is the job of the consumers that need
one row per key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanlens.functions import delinquency as dq
from loanlens.functions import parsing as pz
from loanlens.operators import encode, quantiles

MONTH = "snapshot_date"

# Placeholders that stand for a missing value.
OCCUPATION_PLACEHOLDER = "_______"
CREDIT_MIX_PLACEHOLDER = "_"

AGE_RANGE = (0, 120)

# Financial columns parsed as numbers, with the type each one takes.
FIN_DOUBLE_COLS = [
    "annual_income",
    "monthly_inhand_salary",
    "changed_credit_limit",
    "num_credit_inquiries",
    "outstanding_debt",
    "credit_utilization_ratio",
    "total_emi_per_month",
    "amount_invested_monthly",
    "monthly_balance",
]
FIN_INT_COLS = [
    "num_bank_accounts",
    "num_credit_card",
    "interest_rate",
    "num_of_loan",
    "delay_from_due_date",
    "num_of_delayed_payment",
]
# Counts that cannot be negative; negatives become NULL.
FIN_NON_NEGATIVE = ["num_of_loan", "delay_from_due_date", "num_of_delayed_payment"]
# Columns capped from above at each month's 97th percentile.
FIN_CAPPED = ["num_bank_accounts", "num_credit_card", "interest_rate", "num_of_loan", "num_of_delayed_payment"]
CAP_QUANTILE = 0.97

# Output column order of silver financials.
FIN_OUTPUT = [
    "customer_id",
    "annual_income",
    "monthly_inhand_salary",
    "num_bank_accounts",
    "num_credit_card",
    "interest_rate",
    "num_of_loan",
    "delay_from_due_date",
    "num_of_delayed_payment",
    "changed_credit_limit",
    "num_credit_inquiries",
    "credit_mix",
    "outstanding_debt",
    "credit_utilization_ratio",
    "payment_of_min_amount",
    "total_emi_per_month",
    "amount_invested_monthly",
    "monthly_balance",
    "snapshot_date",
    "credit_history_age_year",
    "credit_history_age_month",
    "payment_behaviour_spent",
    "payment_behaviour_value",
]
# The 17 numeric columns of silver financials, in output order.
FIN_NUMERIC = [
    "annual_income",
    "monthly_inhand_salary",
    "num_bank_accounts",
    "num_credit_card",
    "interest_rate",
    "num_of_loan",
    "delay_from_due_date",
    "num_of_delayed_payment",
    "changed_credit_limit",
    "num_credit_inquiries",
    "outstanding_debt",
    "credit_utilization_ratio",
    "total_emi_per_month",
    "amount_invested_monthly",
    "monthly_balance",
    "credit_history_age_year",
    "credit_history_age_month",
]
FIN_CATEGORICAL = ["credit_mix", "payment_of_min_amount", "payment_behaviour_spent", "payment_behaviour_value"]

CLICK_COLS = [f"fe_{i}" for i in range(1, 21)]

LEDGER_INT_COLS = ["tenure", "installment_num"]
LEDGER_AMOUNT_COLS = ["loan_amt", "due_amt", "paid_amt", "overdue_amt", "balance"]
LEDGER_OUTPUT = [
    "loan_id",
    "customer_id",
    "loan_start_date",
    "tenure",
    "installment_num",
    "loan_amt",
    "due_amt",
    "paid_amt",
    "overdue_amt",
    "balance",
    "snapshot_date",
    "mob",
    "installments_missed",
    "first_missed_date",
    "dpd",
]


def _extra(df: DataFrame, keep) -> list[Column]:
    return [F.col(c) for c in (keep or []) if c in df.columns]


#: Lineage that tells deliveries of one key apart: when a row arrived, and a digest of its text.
DELIVERY = ["ingested_at", "delivery"]


def with_delivery(feed: DataFrame) -> DataFrame:
    """The feed with the column ``delivery``, which equal text gives the same value."""
    text = [F.col(c) for c in sorted(feed.columns) if c not in DELIVERY]
    return feed.withColumn("delivery", F.xxhash64(*text))


def valid_month_rows(feed: DataFrame) -> DataFrame:
    """Rows whose snapshot_date text is exactly a valid date; others are left out."""
    return feed.where(pz.is_strict_date("snapshot_date"))


# --- attributes ---------------------------------------------------------------


def clean_attributes(feed: DataFrame, keep=None) -> DataFrame:
    """Typed customer attributes without personal data.

    age is the first number in the text truncated to an int, NULL outside
    0 to 120; the occupation placeholder becomes NULL.  ``keep`` passes
    extra feed columns through (for example ``ingested_at``).
    """
    age = pz.null_outside(pz.extract_int("age"), *AGE_RANGE)
    return valid_month_rows(feed).select(
        F.col("customer_id"),
        age.alias("age"),
        pz.null_if_in("occupation", [OCCUPATION_PLACEHOLDER]).alias("occupation"),
        pz.strict_date("snapshot_date").alias(MONTH),
        *_extra(feed, keep),
    )


# --- clickstream --------------------------------------------------------------


def clean_clickstream(feed: DataFrame, keep=None) -> DataFrame:
    """Twenty behaviour columns read as numbers and truncated to ints; no junk extraction."""
    return valid_month_rows(feed).select(
        F.col("customer_id"),
        *[pz.read_int(c).alias(c) for c in CLICK_COLS],
        pz.strict_date("snapshot_date").alias(MONTH),
        *_extra(feed, keep),
    )


# --- financials ---------------------------------------------------------------


def parse_financials(feed: DataFrame, keep=None) -> DataFrame:
    """Financial feed parsed and range-checked, before capping.

    Numbers are the first decimal in their text (int columns truncated),
    negative counts become NULL, history age splits into years and months,
    payment behaviour splits into its spent and value levels, and the credit
    mix placeholder becomes NULL.  ``type_of_loan`` is kept for the loan-type
    side table.
    """
    cols: dict[str, Column] = {}
    for c in FIN_DOUBLE_COLS:
        cols[c] = pz.extract_number(c)
    for c in FIN_INT_COLS:
        v = pz.extract_int(c)
        if c in FIN_NON_NEGATIVE:
            v = pz.null_outside(v, lo=0)
        cols[c] = v
    cols["credit_mix"] = pz.null_if_in("credit_mix", [CREDIT_MIX_PLACEHOLDER])
    cols["customer_id"] = F.col("customer_id")
    cols["payment_of_min_amount"] = F.col("payment_of_min_amount")
    cols[MONTH] = pz.strict_date("snapshot_date")
    cols["credit_history_age_year"] = pz.duration_years("credit_history_age")
    cols["credit_history_age_month"] = pz.duration_months("credit_history_age")
    cols["payment_behaviour_spent"] = pz.split_category("payment_behaviour", pz.PAYMENT_BEHAVIOUR_PATTERN, 1)
    cols["payment_behaviour_value"] = pz.split_category("payment_behaviour", pz.PAYMENT_BEHAVIOUR_PATTERN, 2)
    return valid_month_rows(feed).select(
        *[cols[c].alias(c) for c in FIN_OUTPUT],
        F.col("type_of_loan"),
        *_extra(feed, keep),
    )


# Sketch size of the approximate caps.  Spark's sketch at accuracy 100 can be a
# full rank off on months of about fifty values, more than the 1% the caps
# allow; accuracy 1000 keeps the rank error within 0.1%.
CAP_SKETCH_ACCURACY = 1000


def financial_caps(parsed: DataFrame, exact: bool = True, by: str = MONTH) -> DataFrame:
    """Per-month cap of each capped column: (month, column_name, n_values, cap, n_capped)."""
    return quantiles.grouped_quantile(
        parsed, FIN_CAPPED, CAP_QUANTILE, by=by, exact=exact, accuracy=CAP_SKETCH_ACCURACY
    )


def apply_caps(parsed: DataFrame, caps: DataFrame, by: str = MONTH) -> DataFrame:
    """Cap each capped column from above at its month's cap; NULL stays NULL, widening to double."""
    wide = caps.groupBy(by).pivot("column_name", FIN_CAPPED).agg(F.first("cap"))
    wide = wide.select(by, *[F.col(c).alias(f"__cap_{c}") for c in FIN_CAPPED])
    # One row per month, so every task can hold them.
    joined = parsed.join(F.broadcast(wide), on=by, how="left")
    capped = {}
    for c in FIN_CAPPED:
        v, cap = F.col(c).cast("double"), F.col(f"__cap_{c}")
        capped[c] = F.when(cap.isNotNull() & (v > cap), cap).otherwise(v)
    return joined.select(*[capped.get(c, F.col(c)).alias(c) for c in parsed.columns])


def clean_financials(feed: DataFrame, keep=None, exact: bool = True) -> DataFrame:
    """Silver financials: parsed, range-checked, capped per month, categories split."""
    parsed = parse_financials(feed, keep=keep)
    caps = financial_caps(parsed, exact=exact)
    return apply_caps(parsed, caps).drop("type_of_loan")


# --- loan types ---------------------------------------------------------------


def loan_type_counts(feed: DataFrame) -> DataFrame:
    """One row per financial row and distinct loan type: (customer_id, snapshot_date, loan_type, n)."""
    rows = valid_month_rows(feed).select(
        "customer_id",
        pz.strict_date("snapshot_date").alias(MONTH),
        pz.token_counts(pz.loan_type_tokens("type_of_loan")).alias("tc"),
    )
    return rows.select("customer_id", MONTH, F.explode("tc").alias("t")).select(
        "customer_id", MONTH, F.col("t.loan_type").alias("loan_type"), F.col("t.n").cast("int").alias("n")
    )


def loan_types_present(feed: DataFrame) -> list[str]:
    """Every loan type of the valid financial rows, in code-point order (the wide table's columns)."""
    tokens = valid_month_rows(feed).select(pz.loan_type_tokens("type_of_loan").alias("t"))
    return encode.sorted_tokens(tokens, "t")


def loan_type_wide(feed: DataFrame, vocabulary: list[str], keep=None) -> DataFrame:
    """One row per financial row with one int count column per vocabulary token, 0 when absent."""
    rows = valid_month_rows(feed).select(
        "customer_id",
        pz.strict_date("snapshot_date").alias(MONTH),
        pz.token_counts(pz.loan_type_tokens("type_of_loan")).alias("tc"),
        *_extra(feed, keep),
    )
    m = F.map_from_entries(F.col("tc"))
    return rows.select(
        "customer_id",
        MONTH,
        *[F.coalesce(F.try_element_at(m, F.lit(t)), F.lit(0)).cast("int").alias(t) for t in vocabulary],
        *_extra(rows, keep),
    )


# --- loan ledger --------------------------------------------------------------


def clean_ledger(feed: DataFrame, keep=None) -> DataFrame:
    """Typed ledger with months on book, missed instalments, first missed date and dpd.

    Unreadable text becomes NULL; after the missed-instalment ratio is taken,
    every NULL numeric column becomes 0 (so a NULL instalment number reads as
    mob 0).  Overdue with nothing due has no first missed date and NULL dpd.
    """
    typed = valid_month_rows(feed).select(
        "loan_id",
        "customer_id",
        F.col("loan_start_date").try_cast("date").alias("loan_start_date"),
        *[pz.read_int(c).alias(c) for c in LEDGER_INT_COLS],
        *[pz.read_number(c).alias(c) for c in LEDGER_AMOUNT_COLS],
        pz.strict_date("snapshot_date").alias(MONTH),
        *_extra(feed, keep),
    )
    missed_raw = dq.installments_missed("overdue_amt", "due_amt")
    zero = {c: F.coalesce(F.col(c), F.lit(0)) for c in LEDGER_INT_COLS}
    zero.update({c: F.coalesce(F.col(c), F.lit(0.0)) for c in LEDGER_AMOUNT_COLS})
    filled = typed.select(
        "loan_id",
        "customer_id",
        "loan_start_date",
        *[zero[c].alias(c) for c in LEDGER_INT_COLS + LEDGER_AMOUNT_COLS],
        MONTH,
        F.coalesce(F.col("installment_num"), F.lit(0)).alias("mob"),
        F.coalesce(missed_raw, F.lit(0)).alias("installments_missed"),
        *_extra(typed, keep),
    )
    first_missed = dq.first_missed_date(MONTH, "installments_missed")
    out = filled.withColumn("first_missed_date", first_missed).withColumn(
        "dpd", dq.days_past_due(MONTH, "first_missed_date", "overdue_amt")
    )
    return out.select(*LEDGER_OUTPUT, *_extra(out, keep))
