"""Column expressions that turn delivered text into typed values.

All functions are lenient: text that cannot be read becomes NULL instead of
failing the job, which is what a feed full of stray underscores and junk
needs.  Everything stays inside Spark's expression engine (whole-stage
codegen), no Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# First optionally signed decimal in a text: sign, digits, optional point and
# digits.  No exponent and no thousands separator, so "1,234.5" reads as 1.
NUMBER_PATTERN = r"([-+]?\d*\.?\d+)"

# A month key delivered as text must look exactly like 2024-07-01.
ISO_DATE_PATTERN = r"^\d{4}-\d{2}-\d{2}$"

# Years and months inside a credit history text such as "10 Years and 9 Months".
YEARS_PATTERN = r"(\d+)\s+Year"
MONTHS_PATTERN = r"(\d+)\s+Month"

# Payment behaviour codes such as "High_spent_Small_value_payments".
PAYMENT_BEHAVIOUR_PATTERN = r"(Low|High)_spent_(Small|Medium|Large)_value"

# White space stripped around each loan-type piece: Unicode white space plus
# the four ASCII separator controls, the same set str.strip() removes.
_EDGE_SPACE = r"(?U)^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strict_date(c) -> Column:
    """Date for text that is exactly a valid ``YYYY-MM-DD`` date, else NULL."""
    c = _col(c)
    # A cast is faster than a date format, but alone it would take a line break at the end, as the pattern does.
    return F.when(c.rlike(ISO_DATE_PATTERN) & (F.length(c) == 10), c.try_cast("date"))


def is_strict_date(c) -> Column:
    """True when the text is exactly a valid ``YYYY-MM-DD`` date (NULL -> false)."""
    return F.coalesce(strict_date(c).isNotNull(), F.lit(False))


def extract_number(c) -> Column:
    """First optionally signed decimal in dirty text as a double, else NULL."""
    found = F.regexp_extract(_col(c), NUMBER_PATTERN, 1)
    return F.nullif(found, F.lit("")).try_cast("double")


def truncate_int(c) -> Column:
    """Double to int, truncated toward zero; NULL when out of int range."""
    return _col(c).try_cast("int")


def extract_int(c) -> Column:
    """First decimal in dirty text, truncated toward zero to an int."""
    return truncate_int(extract_number(c))


def read_number(c) -> Column:
    """Whole text read as a number (no extraction from junk), else NULL."""
    return _col(c).try_cast("double")


def read_int(c) -> Column:
    """Whole text read as a number and truncated toward zero: '12.0' -> 12."""
    return truncate_int(read_number(c))


def null_outside(c, lo=None, hi=None) -> Column:
    """Keep values inside the inclusive range, NULL otherwise; NULL stays NULL."""
    c = _col(c)
    cond = F.lit(True)
    if lo is not None:
        cond = cond & (c >= lo)
    if hi is not None:
        cond = cond & (c <= hi)
    return F.when(cond, c)


def null_if_in(c, placeholders) -> Column:
    """NULL for exact placeholder values (no trimming, case-sensitive)."""
    c = _col(c)
    return F.when(~c.isin(list(placeholders)), c)


def duration_years(c) -> Column:
    """Digits before ``Year`` in a duration text, else NULL."""
    return F.nullif(F.regexp_extract(_col(c), YEARS_PATTERN, 1), F.lit("")).try_cast("int")


def duration_months(c) -> Column:
    """Digits before ``Month`` in a duration text, else NULL."""
    return F.nullif(F.regexp_extract(_col(c), MONTHS_PATTERN, 1), F.lit("")).try_cast("int")


def split_category(c, pattern: str, group: int) -> Column:
    """One capture group of a category code, NULL when the code does not match."""
    return F.nullif(F.regexp_extract(_col(c), pattern, group), F.lit(""))


def loan_type_tokens(c) -> Column:
    """Prose list of loan types to normalised tokens, repeats kept.

    ``" and "`` becomes a comma, the text is split on commas, each piece is
    stripped, empty pieces are dropped, inner spaces become underscores and the
    token is lower-cased.  Hyphens and dots survive.  NULL gives an empty array.
    """
    pieces = F.split(F.regexp_replace(_col(c), " and ", ","), ",")
    stripped = F.transform(pieces, lambda p: F.regexp_replace(p, _EDGE_SPACE, ""))
    kept = F.filter(stripped, lambda p: p != "")
    tokens = F.transform(kept, lambda p: F.lower(F.regexp_replace(p, " ", "_")))
    return F.coalesce(tokens, F.array().cast("array<string>"))


def token_counts(tokens) -> Column:
    """Array of struct(loan_type, n): each distinct token with its repeat count."""
    tokens = _col(tokens)
    return F.transform(
        F.array_distinct(tokens),
        lambda t: F.struct(
            t.alias("loan_type"),
            F.size(F.filter(tokens, lambda x: x == t)).alias("n"),
        ),
    )


def month_start(c) -> Column:
    """First day of the month of a date."""
    return F.trunc(_col(c), "month")


def seconds_after_midnight_utc(ts, d) -> Column:
    """Seconds from a date at midnight UTC to an instant; independent of session time zone."""
    return F.unix_seconds(_col(ts)) - F.unix_date(_col(d)).cast("long") * F.lit(86400)
