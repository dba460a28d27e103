"""Column expressions: parsing of delivered text, delinquency arithmetic, policy bands."""

from loanlens.functions.bands import auc_band, governance_action, psi_status, score_band
from loanlens.functions.delinquency import (
    days_past_due,
    default_flag,
    dpd_bucket,
    first_missed_date,
    installments_missed,
    label_definition,
)
from loanlens.functions.parsing import (
    duration_months,
    duration_years,
    extract_int,
    extract_number,
    is_strict_date,
    loan_type_tokens,
    month_start,
    null_if_in,
    null_outside,
    read_int,
    read_number,
    split_category,
    strict_date,
    token_counts,
)

__all__ = [
    "auc_band",
    "days_past_due",
    "default_flag",
    "dpd_bucket",
    "duration_months",
    "duration_years",
    "extract_int",
    "extract_number",
    "first_missed_date",
    "governance_action",
    "installments_missed",
    "is_strict_date",
    "label_definition",
    "loan_type_tokens",
    "month_start",
    "null_if_in",
    "null_outside",
    "psi_status",
    "read_int",
    "read_number",
    "score_band",
    "split_category",
    "strict_date",
    "token_counts",
]
