"""Delinquency arithmetic on loan ledger lines.

Months on book (mob) is the instalment number, days past due (dpd) counts
calendar days back to the first missed instalment.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def installments_missed(overdue, due) -> Column:
    """Ceiling of overdue over due; NULL when the ratio is undefined (nothing due)."""
    return F.ceil(F.try_divide(_col(overdue), _col(due))).cast("int")


def first_missed_date(snapshot, missed) -> Column:
    """The snapshot moved back ``missed`` calendar months, when something is missed."""
    missed = _col(missed)
    return F.when(missed > 0, F.add_months(_col(snapshot), -missed))


def days_past_due(snapshot, first_missed, overdue) -> Column:
    """Calendar days since the first missed instalment while an amount is overdue, else 0.

    Overdue with nothing due has no first missed date and gives NULL.
    """
    return F.when(
        _col(overdue) > 0, F.datediff(_col(snapshot), _col(first_missed))
    ).otherwise(F.lit(0)).cast("int")


def default_flag(dpd, threshold: int = 30) -> Column:
    """1 when dpd reaches the threshold, else 0 (NULL dpd is not a default)."""
    return F.when(_col(dpd) >= threshold, F.lit(1)).otherwise(F.lit(0)).cast("int")


def label_definition(dpd: int = 30, mob: int = 6) -> Column:
    """Text tag of a label definition, for example ``30dpd_6mob``."""
    return F.lit(f"{dpd}dpd_{mob}mob")


# Delinquency buckets by days past due, in severity order.
DPD_BUCKETS = ["current", "1-29", "30-59", "60-89", "90+"]


def dpd_bucket(dpd) -> Column:
    """Delinquency bucket of a dpd value; NULL stays NULL."""
    d = _col(dpd)
    return (
        F.when(d.isNull(), F.lit(None).cast("string"))
        .when(d <= 0, F.lit("current"))
        .when(d < 30, F.lit("1-29"))
        .when(d < 60, F.lit("30-59"))
        .when(d < 90, F.lit("60-89"))
        .otherwise(F.lit("90+"))
    )
