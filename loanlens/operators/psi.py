"""Population stability index between score distributions.

Edges are the baseline's 0th to 100th percentiles in steps of ten, linearly
interpolated, with the outer two replaced by minus and plus infinity.  A
score x falls in bin i when edge(i) <= x < edge(i + 1), so tied edges give
empty bins.  Each side's share of a bin is count / (n + 1e-6) + 1e-6 and
PSI = sum((current - baseline) * ln(current / baseline)) over all ten bins,
rounded to four places.

Both sides are handled as (month, score, count) tables, and each month's
nine inner edges travel as one small array, so binning is a map-side
expression and no raw score is ever shuffled to meet its edges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlens.operators.quantiles import interpolated_percentiles

N_BINS = 10
EPS = 1e-6
INNER_PROBS = [i / N_BINS for i in range(1, N_BINS)]


def score_counts(scores: DataFrame, month: str, score: str) -> DataFrame:
    """(month, value, k): rows per distinct score and month."""
    return scores.groupBy(F.col(month).alias(month), F.col(score).alias("value")).agg(F.count(F.lit(1)).alias("k"))


def exact_edges(counts: DataFrame, month: str) -> DataFrame:
    """(month, edges): the nine inner decile edges of each month, in order."""
    pct = interpolated_percentiles(counts, INNER_PROBS, [month])
    return pct.groupBy(month).agg(F.array_sort(F.collect_list(F.struct("p_index", "edge"))).alias("_e")).select(
        month, F.transform("_e", lambda s: s["edge"]).alias("edges")
    )


def approx_edges(scores: DataFrame, month: str, score: str, places: int = 4) -> DataFrame:
    """(month, edges) from scores counted on a grid of 10**-places, so a month has a bounded number of counts."""
    return exact_edges(score_counts(scores.withColumn(score, F.round(score, places)), month, score), month)


def _binned(counts: DataFrame, pairs: DataFrame, edges: DataFrame, side: str, month: str) -> DataFrame:
    """Counts of one side per (current, baseline, bin), binned by the baseline's edges."""
    rows = counts.join(pairs, counts[month] == pairs[side]).join(
        edges.withColumnRenamed(month, "_em"), F.col("baseline") == F.col("_em")
    )
    b = F.size(F.filter(F.col("edges"), lambda e: F.col("value") >= e))
    return rows.groupBy("current", "baseline", b.alias("bin")).agg(F.sum("k").alias(f"k_{side}"))


def psi_between(counts: DataFrame, pairs: DataFrame, month: str, edges: DataFrame | None = None) -> DataFrame:
    """(current, baseline, psi) for each (current, baseline) month pair with scores on both sides."""
    if edges is None:
        edges = exact_edges(counts, month)
    pairs = pairs.where(F.col("baseline").isNotNull())
    sizes = counts.groupBy(month).agg(F.sum("k").alias("n"))
    cur = _binned(counts, pairs, edges, "current", month)
    base = _binned(counts, pairs, edges, "baseline", month)
    grid = pairs.select("current", "baseline", F.explode(F.sequence(F.lit(0), F.lit(N_BINS - 1))).alias("bin"))
    nc = sizes.select(F.col(month).alias("current"), F.col("n").alias("n_current"))
    nb = sizes.select(F.col(month).alias("baseline"), F.col("n").alias("n_baseline"))
    full = (
        grid.join(nc, "current")
        .join(nb, "baseline")
        .join(cur, ["current", "baseline", "bin"], "left")
        .join(base, ["current", "baseline", "bin"], "left")
    )
    sc = F.coalesce("k_current", F.lit(0)) / (F.col("n_current") + EPS) + EPS
    sb = F.coalesce("k_baseline", F.lit(0)) / (F.col("n_baseline") + EPS) + EPS
    terms = full.select("current", "baseline", "bin", ((sc - sb) * F.log(sc / sb)).alias("term"))
    per_pair = terms.groupBy("current", "baseline").agg(
        F.array_sort(F.collect_list(F.struct("bin", "term"))).alias("_t")
    )
    t = [F.col("_t")[i]["term"] for i in range(N_BINS)]
    # Summed in NumPy's order for ten values: eight pairwise, then the rest.
    total = ((t[0] + t[1]) + (t[2] + t[3])) + ((t[4] + t[5]) + (t[6] + t[7])) + t[8] + t[9]
    return per_pair.select("current", "baseline", F.round(total, 4).alias("psi"))
