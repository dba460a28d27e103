"""Point-in-time history: running totals looked up as of an anchor date.

For "the mean of everything up to the anchor, inclusive" we never pair
anchors with raw events.  An event first takes the earliest anchor date of its
key on or after its own, and events after the last anchor are left out.
Events are then reduced to one row per (key, date) with sums and counts; those
rows and the anchors are merged into one date-ordered sequence per key and a
single running-sum window hands every anchor the totals of all dates on or
before it (an as-of join).  So the window holds as many rows as there are
anchors, however long the histories are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def moved_to_anchors(events: DataFrame, anchors: DataFrame, key: str, date: str, anchor_date: str) -> DataFrame:
    """Events dated at the earliest anchor of their key on or after them; those after the last anchor are left out.

    Histories up to an anchor stay the same.  Events without a date come before all others.
    """
    dates = anchors.where(F.col(anchor_date).isNotNull()).select(F.col(key).alias("_k"), F.col(anchor_date).alias("_to")).distinct()
    spans = dates.withColumn("_after", F.lag("_to").over(Window.partitionBy("_k").orderBy("_to")))
    d = F.col(date)
    first = F.col("_after").isNull() & (d.isNull() | (d <= F.col("_to")))
    # Spans of a key do not overlap, so an event meets one of them at most.  Null keys meet as well.
    met = events.join(spans, F.col(key).eqNullSafe(F.col("_k")) & (first | ((d > F.col("_after")) & (d <= F.col("_to")))))
    return met.select(*[F.col("_to").alias(c) if c == date else F.col(c) for c in events.columns])


def daily_totals(events: DataFrame, key: str, date: str, value_cols: list[str]) -> DataFrame:
    """(key, date, n_rows, sum_c, cnt_c for each value column), one row per key and date."""
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    for c in value_cols:
        aggs.append(F.sum(F.col(c).cast("long")).alias(f"sum_{c}"))
        aggs.append(F.count(c).alias(f"cnt_{c}"))
    return events.groupBy(key, date).agg(*aggs)


def history_as_of(
    anchors: DataFrame,
    totals: DataFrame,
    key: str,
    anchor_date: str,
    totals_date: str,
    measure_cols: list[str],
) -> DataFrame:
    """Attach to every anchor the totals of ``measure_cols`` over all dates up to its date (inclusive).

    Totals rows and anchors are merged into one sequence per key, ordered by
    date with totals before anchors on the same date; one running-sum window
    over that sequence gives each anchor its history.  ``anchors`` keeps all
    its columns; the measures are 0 for anchors with no history.
    """
    anchor_cols = anchors.columns
    anchor_type = anchors.select(F.struct(*anchor_cols).alias("a")).schema["a"].dataType
    events = totals.select(
        F.col(key).alias("_k"),
        F.col(totals_date).alias("_d"),
        F.lit(0).alias("_kind"),
        *[F.col(c).alias(f"_m_{c}") for c in measure_cols],
        F.lit(None).cast(anchor_type).alias("_anchor"),
    )
    marks = anchors.select(
        F.col(key).alias("_k"),
        F.col(anchor_date).alias("_d"),
        F.lit(1).alias("_kind"),
        *[F.lit(None).cast(totals.schema[c].dataType).alias(f"_m_{c}") for c in measure_cols],
        F.struct(*anchor_cols).alias("_anchor"),
    )
    upto = Window.partitionBy("_k").orderBy(F.col("_d").asc_nulls_first(), "_kind").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    merged = events.unionByName(marks).select(
        "_kind", "_d", "_anchor", *[F.sum(f"_m_{c}").over(upto).alias(f"_h_{c}") for c in measure_cols]
    )
    looked_up = merged.where(F.col("_kind") == 1)
    # An anchor with no date has no history by definition.
    has_date = F.col("_d").isNotNull()
    return looked_up.select(
        *[F.col(f"_anchor.{c}").alias(c) for c in anchor_cols],
        *[F.coalesce(F.when(has_date, F.col(f"_h_{c}")), F.lit(0)).alias(c) for c in measure_cols],
    )


def means_from_totals(df: DataFrame, value_cols: list[str], prefix: str = "avg_") -> list:
    """Mean of each value column from its running sum and count; NULL when no values."""
    return [
        F.when(F.col(f"cnt_{c}") > 0, F.col(f"sum_{c}") / F.col(f"cnt_{c}")).alias(f"{prefix}{c}") for c in value_cols
    ]
