"""Grouped quantiles, exact and sketched.

Exact quantiles never gather a group's values in one place: values are first
counted per (group, column, value) with map-side partial aggregation, then a
window over the *distinct* values of each group turns counts into ranks.  A
group with a billion rows but a few thousand distinct values (counts, rates,
4-place scores) costs a few thousand rows in that window.  The sketched
variant uses ``percentile_approx`` and needs no shuffle of raw values at all.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def to_long(df: DataFrame, cols: list[str], by: list[str], value_type: str = "double") -> DataFrame:
    """Unpivot ``cols`` into (by..., column_name, value), NULL values kept."""
    pairs = F.array(
        *[F.struct(F.lit(c).alias("column_name"), F.col(c).cast(value_type).alias("value")) for c in cols]
    )
    return df.select(*by, F.inline(pairs))


def _by(by) -> list[str]:
    return [by] if isinstance(by, str) else list(by)


def _at_least(cum: Column, n: Column, q: float) -> Column:
    """cum >= q * n in exact integer arithmetic (q as a decimal fraction)."""
    frac = Fraction(str(q))
    return cum * F.lit(frac.denominator) >= n * F.lit(frac.numerator)


def grouped_quantile(
    df: DataFrame,
    cols: list[str],
    q: float,
    by="snapshot_date",
    exact: bool = True,
    accuracy: int = 100,
) -> DataFrame:
    """Lower quantile per group and column.

    Exact: the smallest value v such that at least ``q`` of the group's
    non-NULL values are at most v.  Approximate: ``percentile_approx`` with
    rank error 1/``accuracy``.  Returns (by..., column_name, n_values, cap,
    n_capped) with one row per group present and column; cap is NULL when a
    column has no values in the group, and n_capped counts values above it.
    """
    by = _by(by)
    long = to_long(df, cols, by)
    keys = [*by, "column_name"]
    if exact:
        # NULLs count 0, but keep groups that have no values.
        counts = long.groupBy(*keys, "value").agg(F.count("value").alias("k"))
        per_group = Window.partitionBy(*keys)
        running = per_group.orderBy("value").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        ranked = counts.select(
            *keys,
            "value",
            F.sum("k").over(running).alias("cum"),
            F.sum("k").over(per_group).alias("n"),
        )
        reached = F.col("value").isNotNull() & _at_least(F.col("cum"), F.col("n"), q)
        caps = ranked.groupBy(*keys).agg(
            F.max("n").alias("n_values"),
            F.min(F.when(reached, F.col("value"))).alias("cap"),
            F.min(F.when(reached, F.col("cum"))).alias("cum_at_cap"),
        )
        n_capped = F.coalesce(F.col("n_values") - F.col("cum_at_cap"), F.lit(0)).cast("long")
        return caps.select(*keys, "n_values", "cap", n_capped.alias("n_capped"))
    agg = long.groupBy(*keys).agg(
        F.count("value").alias("n_values"),
        F.percentile_approx("value", q, accuracy).alias("cap"),
    )
    return agg.select(*keys, "n_values", "cap")


def approx_quantiles(df: DataFrame, cols: list[str], probs: list[float], by="snapshot_date", accuracy: int = 100):
    """Sketched quantiles per group and column: (by..., column_name, n_values, q array)."""
    by = _by(by)
    long = to_long(df, cols, by)
    return long.groupBy(*by, "column_name").agg(
        F.count("value").alias("n_values"),
        F.percentile_approx("value", probs, accuracy).alias("q"),
    )


def interpolated_percentiles(
    counts: DataFrame,
    probs: list[float],
    by: list[str],
    value: str = "value",
    weight: str = "k",
) -> DataFrame:
    """Linearly interpolated percentiles from per-value counts.

    ``counts`` holds (by..., value, k) with one row per distinct value.  The
    percentile at p sits at rank p * (n - 1) (0-based) between the two
    neighbouring order statistics a and b, at fraction t; it is
    ``a + (b - a) * t`` below t = 0.5 and ``b - (b - a) * (1 - t)`` from
    t = 0.5 on, so equal neighbours return the value itself, bit for bit.
    Returns (by..., n, p_index, edge) with p_index the position in ``probs``.
    """
    per_group = Window.partitionBy(*by)
    running = per_group.orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = counts.select(
        *by,
        F.col(value).alias("value"),
        (F.sum(weight).over(running) - F.col(weight)).alias("first_rank"),
        (F.sum(weight).over(running) - 1).alias("last_rank"),
        F.sum(weight).over(per_group).alias("n"),
    )
    targets = F.array(
        *[F.struct(F.lit(i).alias("p_index"), F.lit(float(p)).alias("p")) for i, p in enumerate(probs)]
    )
    # Each distinct value checks every target (a fixed, small number) and keeps
    # those whose neighbouring ranks floor/ceil(p * (n - 1)) it covers.
    pos = F.col("p") * (F.col("n") - 1)
    cand = (
        ranked.select(*by, "value", "first_rank", "last_rank", "n", F.inline(targets))
        .withColumn("lo", F.floor(pos))
        .withColumn("hi", F.ceil(pos))
        .withColumn("t", pos - F.floor(pos))
    )
    covers_lo = (F.col("lo") >= F.col("first_rank")) & (F.col("lo") <= F.col("last_rank"))
    covers_hi = (F.col("hi") >= F.col("first_rank")) & (F.col("hi") <= F.col("last_rank"))
    pairs = (
        cand.where(covers_lo | covers_hi)
        .groupBy(*by, "p_index")
        .agg(
            F.max(F.when(covers_lo, F.col("value"))).alias("a"),
            F.max(F.when(covers_hi, F.col("value"))).alias("b"),
            F.first("t").alias("t"),
            F.first("n").alias("n"),
        )
    )
    diff = F.col("b") - F.col("a")
    edge = F.when(F.col("t") >= 0.5, F.col("b") - diff * (1 - F.col("t"))).otherwise(F.col("a") + diff * F.col("t"))
    return pairs.select(*by, "n", "p_index", edge.alias("edge"))
