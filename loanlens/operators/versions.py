"""Choosing one row per key among repeats and re-deliveries.

Implemented as a grouped ``max``/``min`` over a struct whose leading fields
are the preference order and whose last field is the whole row.  Spark
combines such an aggregate map-side before the shuffle, so a key delivered a
million times sends one partial winner per task, not a million rows, and no
group is held as a list.  As structs are no fixed-size values, tasks sort
their rows by key for it.

``count_as`` names a column for the number of rows per key.  Where the frame
already has that column, as a stored result has, its counts are added up, so
new rows merge into a stored table by the same pick.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _pick(df: DataFrame, keys: Sequence[str], prefs: Sequence[Column], agg, count_as: str | None):
    others = [c for c in df.columns if c not in keys and c != count_as]
    packed = F.struct(
        *[p.alias(f"_p{i}") for i, p in enumerate(prefs)],
        F.struct(*[F.col(c) for c in others]).alias("_row"),
    )
    aggs = [agg(packed).alias("_w")]
    if count_as:
        aggs.append((F.sum(count_as) if count_as in df.columns else F.count(F.lit(1))).alias(count_as))
    out = df.groupBy(*keys).agg(*aggs)
    extra = [count_as] if count_as else []
    return out.select(*keys, *[F.col(f"_w._row.{c}").alias(c) for c in others], *extra)


def greatest_per_key(
    df: DataFrame, keys: Sequence[str], prefs: Sequence[Column], count_as: str | None = None
) -> DataFrame:
    """One row per key: the row whose ``prefs`` tuple is largest (ties broken by the row itself)."""
    return _pick(df, keys, prefs, F.max, count_as)


def least_per_key(
    df: DataFrame, keys: Sequence[str], prefs: Sequence[Column], count_as: str | None = None
) -> DataFrame:
    """One row per key: the row whose ``prefs`` tuple is smallest (ties broken by the row itself)."""
    return _pick(df, keys, prefs, F.min, count_as)


def nulls_last(c) -> list[Column]:
    """Preference fields that sort NULL after every value in an ascending pick."""
    c = F.col(c) if isinstance(c, str) else c
    return [c.isNull(), c]


def distinct_apart_from(df: DataFrame, ignore: Sequence[str]) -> DataFrame:
    """Rows counted once when equal in every column except ``ignore``."""
    return df.drop(*ignore).distinct()
