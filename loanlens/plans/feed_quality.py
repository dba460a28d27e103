"""Quality reports over the raw feeds: validity, repeats, re-deliveries, lateness, reach.

Each report is computed per feed and the one-row-per-feed results are
stacked.  Counting is exact except where a report is explicitly a sketch.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanlens.functions import parsing as pz

LATE_AFTER_DAYS = 14
SECONDS_PER_DAY = 86400


def _delay_seconds(feed: DataFrame) -> Column:
    return pz.seconds_after_midnight_utc("ingested_at", pz.strict_date("snapshot_date"))


def validation_counts(feed: DataFrame, name: str) -> DataFrame:
    """Rows, bad dates, repeated deliveries, late arrivals and customers of one feed."""
    # Identical rows group together; everything past the first copy is a
    # repeat.  Every other count is a function of the grouped columns, so the
    # whole report comes out of this one aggregate.
    grouped = feed.groupBy(*feed.columns).agg(F.count(F.lit(1)).alias("k"))
    valid = pz.is_strict_date("snapshot_date")
    late = valid & (_delay_seconds(grouped) > LATE_AFTER_DAYS * SECONDS_PER_DAY)
    return grouped.agg(
        F.coalesce(F.sum("k"), F.lit(0)).cast("long").alias("n_rows"),
        F.coalesce(F.sum(F.when(~valid, F.col("k"))), F.lit(0)).cast("long").alias("n_bad_date"),
        F.coalesce(F.sum(F.col("k") - 1), F.lit(0)).cast("long").alias("n_repeats"),
        F.coalesce(F.sum(F.when(late, F.col("k"))), F.lit(0)).cast("long").alias("n_late"),
        F.countDistinct("customer_id").alias("n_customers"),
    ).select(F.lit(name).alias("feed"), "n_rows", "n_bad_date", "n_repeats", "n_late", "n_customers")


def redelivery_counts(feed: DataFrame, name: str, keys: list[str]) -> DataFrame:
    """Keys delivered more than once and keys whose deliveries disagree, for one feed."""
    content = [c for c in feed.columns if c != "ingested_at"]
    # One row per distinct delivered content of a key (NULLs compare equal in grouping).
    variants = feed.groupBy(*content).agg(F.count(F.lit(1)).alias("k"))
    per_key = variants.groupBy(*keys).agg(
        F.sum("k").alias("rows"),
        F.count(F.lit(1)).alias("variants"),
    )
    key_text = F.concat_ws("|", *[F.coalesce(F.col(k).cast("string"), F.lit("")) for k in keys])
    top = F.min(F.struct((-F.col("rows")).alias("neg_rows"), key_text.alias("key_text")))
    return per_key.agg(
        F.count(F.lit(1)).alias("n_keys"),
        F.count(F.when(F.col("rows") > 1, True)).alias("n_repeated"),
        F.count(F.when(F.col("variants") > 1, True)).alias("n_conflicting"),
        top.alias("top"),
    ).select(
        F.lit(name).alias("feed"),
        "n_keys",
        "n_repeated",
        "n_conflicting",
        F.col("top.key_text").alias("top_key"),
        (-F.col("top.neg_rows")).cast("long").alias("top_key_rows"),
    )


def late_arrivals(feed: DataFrame, name: str) -> DataFrame:
    """Per month of one feed: rows, late rows (delay above 14 whole days) and the longest delay."""
    valid = feed.where(pz.is_strict_date("snapshot_date"))
    delay_days = F.floor(_delay_seconds(valid) / SECONDS_PER_DAY)
    return (
        valid.select(pz.strict_date("snapshot_date").alias("snapshot_date"), delay_days.alias("delay"))
        .groupBy("snapshot_date")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count(F.when(F.col("delay") > LATE_AFTER_DAYS, True)).alias("n_late"),
            F.max("delay").cast("int").alias("max_delay_days"),
        )
        .select(F.lit(name).alias("feed"), "snapshot_date", "n_rows", "n_late", "max_delay_days")
    )


def approx_customers(feed: DataFrame, name: str, rsd: float = 0.01) -> DataFrame:
    """Per month of one feed: exact rows and a HyperLogLog++ estimate of distinct customers."""
    valid = feed.where(pz.is_strict_date("snapshot_date"))
    agg = valid.groupBy(pz.strict_date("snapshot_date").alias("snapshot_date")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.approx_count_distinct("customer_id", rsd).alias("approx"),
    )
    return agg.select(
        F.lit(name).alias("feed"),
        "snapshot_date",
        "n_rows",
        F.least(F.col("approx"), F.col("n_rows")).cast("long").alias("approx_customers"),
    )


def stack(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)
