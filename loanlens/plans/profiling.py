"""Profiling of the labelled population at a training date.

The profiling frame pairs each customer's financial rows with their labels
known at the date and keeps one pair per customer.  The preference order
(earliest financial month, then earliest label, smallest loan id, label 1
first, smaller income with NULL last) splits into a financial part and a
label part, so each side is reduced to its best row per customer first and
the two are joined one to one — the pairs are never built.

Every statistic is one aggregate over the frame (all columns at once), and
top-k lists are taken over one row per column.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanlens.operators.correlation import correlation_matrix
from loanlens.operators.histogram import equal_width_histogram
from loanlens.operators.ordering import global_row_number
from loanlens.operators.quantiles import to_long
from loanlens.operators.versions import least_per_key, nulls_last
from loanlens.plans import silver

MONTH = "snapshot_date"
NUMERIC = silver.FIN_NUMERIC


def _on_or_before(df: DataFrame, as_of) -> DataFrame:
    return df.where(F.col(MONTH) <= F.lit(as_of).cast("date"))


def profiling_frame(fin: DataFrame, labels: DataFrame, as_of) -> DataFrame:
    """One labelled financial row per customer, both sides cut at ``as_of``."""
    fin_cut = _on_or_before(fin, as_of)
    lab_cut = _on_or_before(labels, as_of).select(
        "customer_id", "loan_id", "label", F.col(MONTH).alias("label_date")
    )
    rest = [F.col(c) for c in fin_cut.columns if c not in ("customer_id", MONTH, "annual_income")]
    best_fin = least_per_key(fin_cut, ["customer_id"], [F.col(MONTH), *nulls_last("annual_income"), *rest])
    best_label = least_per_key(lab_cut, ["customer_id"], [F.col("label_date"), F.col("loan_id"), -F.col("label")])
    return best_fin.join(best_label, "customer_id")


def class_balance(frame: DataFrame, label: str = "label") -> DataFrame:
    """Count and share per class, with the negatives-to-positives ratio on every row."""
    per = frame.groupBy(label).agg(F.count(F.lit(1)).alias("n"))
    whole = Window.partitionBy()
    total = F.sum("n").over(whole)
    neg = F.sum(F.when(F.col(label) == 0, F.col("n"))).over(whole)
    pos = F.sum(F.when(F.col(label) == 1, F.col("n"))).over(whole)
    return per.select(
        F.col(label).cast("int").alias("label"),
        "n",
        F.round(F.col("n") / total, 4).alias("share"),
        F.coalesce(F.round(F.try_divide(F.coalesce(neg, F.lit(0)).cast("double"), pos.cast("double")), 2), F.lit(0.0)).alias(
            "neg_to_pos"
        ),
    )


def _rank_top(df: DataFrame, score: Column, name: str = "column_name", k: int = 15) -> DataFrame:
    # One row per column: a global window over this table is bounded by the column count.
    order = Window.orderBy(score.desc(), F.col(name).asc())
    return df.withColumn("rank", F.row_number().over(order).cast("int")).where(F.col("rank") <= k)


def missingness(frame: DataFrame, cols: list[str] = NUMERIC, k: int = 15) -> DataFrame:
    """Percent missing per column, the ``k`` worst, banded (high above 40, medium above 10)."""
    n = F.count(F.lit(1))
    one = frame.agg(*[(F.count(F.when(F.col(c).isNull(), True)) / n * 100).alias(c) for c in cols])
    long = to_long(one, cols, [])
    pct = long.select("column_name", F.round("value", 2).alias("pct_missing"))
    top = _rank_top(pct, F.col("pct_missing"), k=k)
    band = F.when(F.col("pct_missing") > 40, "high").when(F.col("pct_missing") > 10, "medium").otherwise("low")
    return top.select("rank", "column_name", "pct_missing", band.alias("band"))


def zero_filled(frame: DataFrame, cols: list[str] = NUMERIC) -> DataFrame:
    """Numeric columns with NULL replaced by 0."""
    return frame.select(*[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in cols], "label")


def _pearson(x: str, y: str) -> Column:
    # Sample Pearson correlation; NULL (not an error) when either side is constant.
    return F.try_divide(F.covar_samp(x, y), F.stddev_samp(x) * F.stddev_samp(y))


def label_correlation(frame: DataFrame, cols: list[str] = NUMERIC, k: int = 15) -> DataFrame:
    """Pearson r of each zero-filled column with the label, the ``k`` strongest by magnitude, sign kept."""
    z = zero_filled(frame, cols).withColumn("label", F.col("label").cast("double"))
    one = z.agg(*[_pearson(c, "label").alias(c) for c in cols])
    long = to_long(one, cols, []).where(F.col("value").isNotNull() & ~F.isnan("value"))
    top = _rank_top(long, F.abs("value"), k=k)
    return top.select("rank", "column_name", F.col("value").alias("r"))


def variance_filter(frame: DataFrame, cols: list[str] = NUMERIC, threshold: float = 0.01) -> DataFrame:
    """Sample variance of each zero-filled column; kept when strictly above ``threshold``."""
    z = zero_filled(frame, cols)
    one = z.agg(*[F.var_samp(c).alias(c) for c in cols])
    long = to_long(one, cols, [])
    return long.select(
        "column_name",
        F.col("value").alias("variance"),
        F.coalesce(F.col("value") > threshold, F.lit(False)).alias("kept"),
    )


def pairwise_correlations(z: DataFrame, cols: list[str]) -> DataFrame:
    """(i, j, r) for every pair of columns i < j (1-based positions); r is NULL when undefined."""
    m = correlation_matrix(z, cols)
    rows = [(i + 1, j + 1, m[i][j]) for j in range(len(cols)) for i in range(j)]
    # k * (k - 1) / 2 rows for k columns: the matrix, not the data.
    return z.sparkSession.createDataFrame(rows, "i int, j int, r double")


def correlation_filter(frame: DataFrame, cols: list[str] = NUMERIC, threshold: float = 0.85) -> DataFrame:
    """Drop a column when any earlier column (kept or not) has |r| strictly above ``threshold``."""
    z = zero_filled(frame, cols)
    long = pairwise_correlations(z, cols).where(F.col("r").isNotNull() & ~F.isnan("r"))
    per_col = long.groupBy(F.col("j").alias("position")).agg(F.max(F.abs("r")).alias("max_abs_r"))
    names = z.sparkSession.createDataFrame(list(enumerate(cols, start=1)), "position int, column_name string")
    out = names.join(per_col, "position", "left")
    return out.select(
        "column_name",
        F.col("position").cast("int").alias("position"),
        "max_abs_r",
        (~F.coalesce(F.col("max_abs_r") > threshold, F.lit(False))).alias("kept"),
    )


def rate_by_indicator(frame: DataFrame, col: str = "credit_mix") -> DataFrame:
    """Default rate per non-NULL level against the overall rate of the frame."""
    per = frame.groupBy(col).agg(F.count(F.lit(1)).alias("n"), F.avg("label").alias("rate"), F.sum("label").alias("s"))
    # One row per level: the whole-table window only sees the handful of levels.
    whole = Window.partitionBy()
    return per.select(
        col,
        "n",
        F.round("rate", 4).alias("default_rate"),
        F.round(F.sum("s").over(whole) / F.sum("n").over(whole), 4).alias("overall_rate"),
    ).where(F.col(col).isNotNull())


def class_histogram(frame: DataFrame, col: str = "outstanding_debt", bins: int = 40) -> DataFrame:
    """Density per class over each class's own range (density times width sums to 1)."""
    h = equal_width_histogram(frame.select(F.col("label").cast("int").alias("label"), col), "label", col, bins)
    return h.select("label", "bin", "left_edge", "right_edge", "n", (F.col("n") / (F.col("cnt") * F.col("w"))).alias("density"))


def report(frame: DataFrame, cols: list[str]) -> DataFrame:
    """All figures of a profile as rows (section, item, detail, value); levels of the credit mix are 0/1 columns of the frame."""

    def rows(section: str, part: DataFrame, item: str | Column, detail: str | Column, value: str) -> DataFrame:
        texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in (item, detail)]
        return part.select(F.lit(section).alias("section"), texts[0].alias("item"), texts[1].alias("detail"), F.col(value).cast("double").alias("value"))

    balance, nothing = class_balance(frame), F.lit(None)
    n, bad = F.count(F.lit(1)), F.coalesce(F.sum("label"), F.lit(0))
    figures = {
        "n_total": n,
        "n_default": bad,
        "default_rate": F.round(F.try_divide(bad, n), 4),
        "imbalance_ratio": F.coalesce(F.round(F.try_divide(n - bad, bad), 2), F.lit(0.0)),
        "n_features": F.lit(len(cols)),
    }
    summary = to_long(frame.agg(*[v.cast("double").alias(k) for k, v in figures.items()]), list(figures), [])
    strongest = label_correlation(frame, cols).checkpoint()
    parts = [
        rows("summary", summary, "column_name", nothing, "value"),
        rows("summary", strongest.where("rank = 1"), F.lit("top_feature"), "column_name", "r"),
        rows("class_balance", balance, "label", F.lit("n"), "n"),
        rows("class_balance", balance, "label", F.lit("share"), "share"),
        rows("missingness", missingness(frame, cols), "column_name", "band", "pct_missing"),
        rows("label_correlation", strongest, "column_name", nothing, "r"),
        rows("class_histogram", class_histogram(frame), "label", "left_edge", "density"),
    ]
    levels = [c for c in cols if c.startswith("credit_mix_")]
    if levels:
        rates = frame.agg(*[F.avg(F.when(F.col(c) == 1, F.col("label"))).alias(c) for c in levels])
        parts.append(rows("rate_by_indicator", to_long(rates, levels, []), "column_name", nothing, "value"))
    return reduce(DataFrame.unionByName, parts)


def training_pairs(fin: DataFrame, labels: DataFrame, as_of) -> DataFrame:
    """Every financial row paired with every label of the same customer, both cut at ``as_of``."""
    lab = _on_or_before(labels, as_of).select("customer_id", "loan_id", "label", F.col(MONTH).alias("label_date"))
    return _on_or_before(fin, as_of).join(lab, "customer_id")


def temporal_split(rows: DataFrame, order: list[Column], train_share: float = 0.8) -> DataFrame:
    """First floor(share * n) rows in ``order`` are train, the rest test."""
    numbered = global_row_number(rows, order, name="_rn")
    # The row count is one scalar; the cut is a literal in the plan.
    return _split_at(numbered, int(numbered.count() * train_share)).drop("_rn")


def _split_at(numbered: DataFrame, cut: int) -> DataFrame:
    return numbered.withColumn("split", F.when(F.col("_rn") <= F.lit(cut), "train").otherwise("test"))


def temporal_split_by_month(rows: DataFrame, order: list[Column], train_share: float = 0.8) -> DataFrame:
    """The same split for an ``order`` that starts with the month.

    Row counts show which month holds the cut, and only its rows are ranked.
    """
    # One row per month; rows without a month come first, as in Spark's order.
    sizes = sorted(rows.groupBy(MONTH).count().collect(), key=lambda r: (r[0] is not None, r[0]))
    left = int(sum(n for _, n in sizes) * train_share)
    whole = []  # months that are train from their first row to their last
    for month, n in sizes:
        if n > left:
            break
        whole.append(month)
        left -= n
    undated = F.col(MONTH).isNull()
    in_whole = F.when(undated, F.lit(None in whole)).otherwise(F.col(MONTH).isin([m for m in whole if m is not None]))
    split = rows.withColumn("split", F.when(in_whole, "train").otherwise("test"))
    if not left:
        return split
    held = F.col(MONTH).eqNullSafe(F.lit(month))
    ranked = _split_at(global_row_number(rows.where(held), order, name="_rn"), left).drop("_rn")
    return split.where(~held).unionByName(ranked)


def training_split(fin: DataFrame, labels: DataFrame, as_of) -> DataFrame:
    """Labelled training rows up to ``as_of``, split by time (first 80 percent train)."""
    pairs = training_pairs(fin, labels, as_of).select("customer_id", "loan_id", MONTH, "label_date", "label")
    order = [F.col(MONTH), F.col("customer_id"), F.col("label_date"), F.col("loan_id"), F.col("label")]
    return temporal_split_by_month(pairs, order)
