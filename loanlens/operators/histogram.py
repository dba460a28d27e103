"""Equal-width histograms per group, empty bins included.

Each group's range comes from one grouped min/max; the bin edges travel as
one small array per group, and a value's bin is the number of inner edges at
or below it, so binning is a map-side expression followed by a grouped count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def equal_width_histogram(values: DataFrame, by: str, value: str, bins: int) -> DataFrame:
    """Equal-width histogram per group over the group's own range, empty bins included.

    Bin k holds lo + (k-1)w <= x < lo + kw, the last bin also holds the maximum;
    a constant group spans lo - 0.5 to hi + 0.5.  Edges are lo + k * w.
    """
    v = values.where(F.col(value).isNotNull())
    stats = v.groupBy(by).agg(F.min(value).alias("lo0"), F.max(value).alias("hi0"), F.count(F.lit(1)).alias("cnt"))
    stats = stats.select(
        by,
        "cnt",
        F.when(F.col("lo0") == F.col("hi0"), F.col("lo0") - 0.5).otherwise(F.col("lo0")).alias("lo"),
        F.when(F.col("lo0") == F.col("hi0"), F.col("hi0") + 0.5).otherwise(F.col("hi0")).alias("hi"),
    ).withColumn("w", (F.col("hi") - F.col("lo")) / bins)
    inner = F.transform(F.sequence(F.lit(1), F.lit(bins - 1)), lambda k: k * F.col("w") + F.col("lo"))
    edges = stats.select(by, inner.alias("edges"))
    counted = (
        v.join(F.broadcast(edges), by)
        .select(by, (F.size(F.filter("edges", lambda e: F.col(value) >= e)) + 1).alias("bin"))
        .groupBy(by, "bin")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    grid = stats.select(by, "cnt", "lo", "hi", "w", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    out = grid.join(counted, [by, "bin"], "left")
    left = (F.col("bin") - 1) * F.col("w") + F.col("lo")
    right = F.when(F.col("bin") == bins, F.col("hi")).otherwise(F.col("bin") * F.col("w") + F.col("lo"))
    return out.select(
        by,
        F.col("bin").cast("int").alias("bin"),
        left.alias("left_edge"),
        right.alias("right_edge"),
        F.coalesce("n", F.lit(0)).cast("long").alias("n"),
        "cnt",
        "w",
    )
