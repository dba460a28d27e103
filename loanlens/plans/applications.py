"""Application-level jobs: joining the customer feeds, fill values, vocabularies,
current customer profile and the gold feature store.

Attributes, financials and loan types meet on (customer_id, snapshot_date).
Statistics "over every matching combination" are computed from per-key
aggregates weighted by the other side's row count, so the pairs themselves are
never materialised: a key delivered many times costs one row per side, not
the product of its repeats.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlens.operators import asof, encode
from loanlens.operators.quantiles import to_long
from loanlens.operators.versions import greatest_per_key, least_per_key
from loanlens.plans import silver
from loanlens.plans.ledger import LABEL_MOB

MONTH = "snapshot_date"
KEY = ["customer_id", MONTH]

# Categorical features one-hot encoded in the feature store, in encoding order.
CATEGORICALS = [
    "occupation",
    "payment_of_min_amount",
    "credit_mix",
    "payment_behaviour_spent",
    "payment_behaviour_value",
]
ATTR_NUMERIC = ["age"]
# Columns imputed with a truncated (integer) mean.
INT_COLUMNS = {"age", "delay_from_due_date", "credit_history_age_year", "credit_history_age_month"}
MEAN_COLUMNS = ATTR_NUMERIC + silver.FIN_NUMERIC


def _rows_per_key(df: DataFrame, name: str) -> DataFrame:
    return df.groupBy(*KEY).agg(F.count(F.lit(1)).alias(name))


# --- join accounting -----------------------------------------------------------------


def application_join_counts(attr: DataFrame, fin: DataFrame, loan_rows: DataFrame) -> DataFrame:
    """Per month: rows from each side, rows of the three-way inner join, and customers joined."""
    a = _rows_per_key(attr, "na")
    f = _rows_per_key(fin, "nf")
    lt = _rows_per_key(loan_rows, "nl")
    joined = a.join(f, KEY).join(lt, KEY).select(
        MONTH, (F.col("na") * F.col("nf") * F.col("nl")).alias("nj"), F.lit(1).alias("nc")
    )
    zero = F.lit(0).cast("long")
    parts = [
        a.select(MONTH, F.col("na").alias("n_attr"), zero.alias("n_fin"), zero.alias("n_joined"), zero.alias("n_cust")),
        f.select(MONTH, zero.alias("n_attr"), F.col("nf").alias("n_fin"), zero.alias("n_joined"), zero.alias("n_cust")),
        lt.select(MONTH, zero.alias("n_attr"), zero.alias("n_fin"), zero.alias("n_joined"), zero.alias("n_cust")),
        joined.select(MONTH, zero.alias("n_attr"), zero.alias("n_fin"), F.col("nj").alias("n_joined"), F.col("nc").cast("long").alias("n_cust")),
    ]
    return (
        reduce(lambda x, y: x.unionByName(y), parts)
        .groupBy(MONTH)
        .agg(
            F.sum("n_attr").cast("long").alias("n_attr"),
            F.sum("n_fin").cast("long").alias("n_fin"),
            F.sum("n_joined").cast("long").alias("n_joined"),
            F.sum("n_cust").cast("long").alias("n_customers_joined"),
        )
    )


def application_coverage(attr: DataFrame, fin: DataFrame, scores: DataFrame, ledger: DataFrame) -> DataFrame:
    """How many applications have attributes, financials, a score, a loan and a label, per month and combination.

    An application is a customer and a month found in any of the tables; a loan
    belongs to the month it started in.
    """
    flags = ["has_attributes", "has_financials", "has_score", "has_loan", "has_label"]

    def seen(df: DataFrame, date: str, **found) -> DataFrame:
        return df.select("customer_id", F.col(date).alias("application_date"), *[found.get(f, F.lit(False)).alias(f) for f in flags])

    yes = F.lit(True)
    rows = [
        seen(attr, MONTH, has_attributes=yes),
        seen(fin, MONTH, has_financials=yes),
        seen(scores, MONTH, has_score=yes),
        seen(ledger.where("loan_start_date IS NOT NULL"), "loan_start_date", has_loan=yes, has_label=F.col("mob") == LABEL_MOB),
    ]
    each = reduce(DataFrame.unionByName, rows).groupBy("customer_id", "application_date").agg(*[F.max(f).alias(f) for f in flags])
    return each.groupBy("application_date", *flags).agg(F.count(F.lit(1)).alias("n_applications"))


# --- fill values -----------------------------------------------------------------------


def _side_totals(df: DataFrame, cols: list[str], rows_name: str) -> DataFrame:
    aggs = [F.count(F.lit(1)).alias(rows_name)]
    for c in cols:
        if c in INT_COLUMNS:
            aggs.append(F.sum(F.col(c).cast("long")).alias(f"s_{c}"))
        else:
            aggs.append(F.sum(F.col(c).cast("double")).alias(f"s_{c}"))
        aggs.append(F.count(c).alias(f"c_{c}"))
    return df.groupBy(*KEY).agg(*aggs)


def monthly_means(attr: DataFrame, fin: DataFrame) -> DataFrame:
    """Per month and numeric column of the attribute-financial join: missing count and fill value.

    The fill is the mean of the non-NULL values over every matching pair,
    truncated toward zero for integer columns, NULL when all are NULL.
    """
    a = _side_totals(attr, ATTR_NUMERIC, "na")
    f = _side_totals(fin, silver.FIN_NUMERIC, "nf")
    j = a.join(f, KEY)
    aggs = []
    for c in MEAN_COLUMNS:
        other = F.col("nf") if c in ATTR_NUMERIC else F.col("na")
        own_rows = F.col("na") if c in ATTR_NUMERIC else F.col("nf")
        aggs += [
            F.sum(other * F.col(f"s_{c}")).alias(f"s_{c}"),
            F.sum(other * F.col(f"c_{c}")).alias(f"c_{c}"),
            F.sum(other * (own_rows - F.col(f"c_{c}"))).alias(f"m_{c}"),
        ]
    per_month = j.groupBy(MONTH).agg(*aggs)
    rows = []
    for c in MEAN_COLUMNS:
        s, n = F.col(f"s_{c}"), F.col(f"c_{c}")
        if c in INT_COLUMNS:
            fill = F.when(n > 0, F.expr(f"s_{c} div c_{c}").cast("double"))
        else:
            fill = F.when(n > 0, s / n)
        rows.append(F.struct(F.lit(c).alias("column_name"), F.col(f"m_{c}").cast("long").alias("n_missing"), fill.alias("fill")))
    return per_month.select(MONTH, F.inline(F.array(*rows)))


def impute_by_month(df: DataFrame, means: DataFrame, cols: list[str]) -> DataFrame:
    """Fill NULLs of ``cols`` with their month's fill value (a small per-month table)."""
    wide = means.groupBy(MONTH).pivot("column_name", cols).agg(F.first("fill"))
    wide = wide.select(MONTH, *[F.col(c).alias(f"__fill_{c}") for c in cols])
    joined = df.join(F.broadcast(wide), on=MONTH, how="left")
    out = []
    for c in df.columns:
        if c in cols:
            t = df.schema[c].dataType.simpleString()
            out.append(F.coalesce(F.col(c), F.col(f"__fill_{c}").cast(t)).alias(c))
        else:
            out.append(F.col(c))
    return joined.select(*out)


# --- vocabularies ----------------------------------------------------------------------


def category_level_counts(attr: DataFrame, fin: DataFrame) -> DataFrame:
    """Rows of the attribute-financial join holding each categorical level."""
    fin_rows = _rows_per_key(fin, "nf")
    attr_rows = _rows_per_key(attr, "na")
    attr_side = (
        attr.where(F.col("occupation").isNotNull())
        .groupBy(*KEY, F.col("occupation").alias("value"))
        .agg(F.count(F.lit(1)).alias("k"))
        .join(fin_rows, KEY)
        .select(F.lit("occupation").alias("column_name"), "value", (F.col("k") * F.col("nf")).alias("w"))
    )
    fin_cats = [c for c in CATEGORICALS if c != "occupation"]
    fin_side = (
        to_long(fin, fin_cats, KEY, value_type="string")
        .where(F.col("value").isNotNull())
        .groupBy(*KEY, "column_name", "value")
        .agg(F.count(F.lit(1)).alias("k"))
        .join(attr_rows, KEY)
        .select("column_name", "value", (F.col("k") * F.col("na")).alias("w"))
    )
    return attr_side.unionByName(fin_side).groupBy("column_name", "value").agg(F.sum("w").alias("n"))


def category_vocabulary(attr: DataFrame, fin: DataFrame) -> DataFrame:
    """One-hot vocabulary of the five categoricals over all months, most frequent level first."""
    return encode.fit_vocabulary(category_level_counts(attr, fin))


# --- current profile -------------------------------------------------------------------


PROFILE_COLS = ["customer_id", MONTH, "age", "occupation", "n_rows"]


def merge_current_profile(current: DataFrame | None, updates: DataFrame) -> DataFrame:
    """Merge attribute rows into a stored profile table (None: there is none yet).

    One row per customer: newest month, then newest delivery, then larger age,
    then smaller occupation.  Row counts add up.  ``ingested_at`` stays in the
    table, so deliveries may be merged in any order.
    """
    rows = updates.select("customer_id", MONTH, "age", "occupation", "ingested_at", F.lit(1).cast("long").alias("n_rows"))
    if current is not None:
        rows = rows.unionByName(current)
    prefs = [
        -F.unix_date(MONTH),
        -F.unix_micros("ingested_at"),
        F.col("age").isNull(),
        -F.col("age"),
        F.col("occupation"),
    ]
    return least_per_key(rows, ["customer_id"], prefs, count_as="n_rows")


# --- gold feature store ---------------------------------------------------------------


def latest_delivery(df: DataFrame) -> DataFrame:
    """One row per (customer, month): the latest delivery.

    Of deliveries that arrived at the same instant the one with the greatest
    ``delivery`` wins, where the table has that column, so that tables made from
    the same delivered rows agree on the row; else the row contents decide.
    """
    lineage = [c for c in silver.DELIVERY if c in df.columns]
    return greatest_per_key(df, KEY, [F.col(c) for c in lineage]).drop(*lineage)


def click_history_as_of(clicks: DataFrame, anchors: DataFrame, anchor_date: str, dates: DataFrame | None = None) -> DataFrame:
    """Per anchor (customer_id, anchor_date, ...): history row count and means of fe_1..fe_20 up to the anchor date.

    ``dates`` holds at least the customers and dates of the anchors, where these are costly to work out twice.
    """
    leading = asof.moved_to_anchors(clicks, anchors if dates is None else dates, "customer_id", MONTH, anchor_date)
    totals = asof.daily_totals(leading, "customer_id", MONTH, silver.CLICK_COLS)
    measures = ["n_rows"] + [f"{p}_{c}" for c in silver.CLICK_COLS for p in ("sum", "cnt")]
    hist = asof.history_as_of(anchors, totals, "customer_id", anchor_date, MONTH, measures)
    keep = [c for c in anchors.columns]
    return hist.select(
        *keep,
        F.col("n_rows").cast("long").alias("n_months"),
        *asof.means_from_totals(hist, silver.CLICK_COLS),
    )


def click_history_features(ledger: DataFrame, clicks: DataFrame) -> DataFrame:
    """Point-in-time click means per loan, using click months up to the loan start (inclusive)."""
    anchors = ledger.select("loan_id", "customer_id", "loan_start_date").distinct()
    return click_history_as_of(clicks, anchors, "loan_start_date")


def feature_store(
    attr: DataFrame,
    fin: DataFrame,
    loan_wide: DataFrame,
    clicks: DataFrame,
    vocabulary: dict | None = None,
    checkpoint: bool = False,
) -> DataFrame:
    """Point-in-time customer features per application month.

    Re-deliveries are resolved to the latest one per (customer, month) before
    joining.  Attributes, financials and loan-type counts are inner-joined;
    history age becomes total months; numeric NULLs take the month's mean
    (truncated for integer columns); the five categoricals become indicator
    columns; click behaviour means cover click months up to the application
    month, inclusive, so later activity never leaks into a row.
    """
    a = latest_delivery(attr)
    f = latest_delivery(fin)
    if "ingested_at" in loan_wide.columns:
        lt = latest_delivery(loan_wide)
    else:
        lt = greatest_per_key(loan_wide, KEY, [F.col(c) for c in loan_wide.columns if c not in KEY])
    if checkpoint:
        # Both sides feed the fill values, the vocabulary and the join; compute them once.
        a, f, lt = a.checkpoint(), f.checkpoint(), lt.checkpoint()
    means = monthly_means(a, f)
    base = a.join(f, KEY).join(lt, KEY)
    imputed = impute_by_month(base, means, MEAN_COLUMNS)
    if vocabulary is None:
        vocabulary = encode.collect_vocabulary(category_vocabulary(a, f))
    months_total = (F.col("credit_history_age_year") * 12 + F.col("credit_history_age_month")).alias(
        "credit_history_age_months"
    )
    shaped = imputed.select(
        *[c for c in imputed.columns if c not in ("credit_history_age_year", "credit_history_age_month")],
        months_total,
    )
    encoded = encode.one_hot(shaped, vocabulary)
    return click_history_as_of(clicks, encoded, MONTH, dates=a.select(*KEY)).drop("n_months")
