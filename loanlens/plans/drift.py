"""Drift of every gold feature against the training month of the model in force.

Feature rows are all matching combinations of attributes, financials and loan
types.  They are never built: each side's rows weigh as much as the other
sides have partners for them, and only counts per month, feature and bin go on.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanlens.functions import bands
from loanlens.operators import encode, psi
from loanlens.plans import applications, registry, silver

MONTH = "snapshot_date"
KEY = ["customer_id", MONTH]
PLACES = 6
HISTORY = "credit_history_age_months"
#: Features whose missing values take a truncated mean.
WHOLE = ["age", "delay_from_due_date", HISTORY]


def feature_values(rows: DataFrame, features: dict[str, Column], weight: str, kind: str) -> DataFrame:
    """(month, k, kind, feature, value): each row's value of each feature and its weight."""
    values = F.array(*[F.struct(F.lit(f).alias("feature"), F.round(c.cast("double"), PLACES).alias("value")) for f, c in features.items()])
    return rows.select(MONTH, F.col(weight).alias("k"), F.lit(kind).alias("kind"), F.inline(values))


def weighted_values(attr: DataFrame, fin: DataFrame, loan_wide: DataFrame, clicks: DataFrame) -> DataFrame:
    """(month, k, kind, feature, value) over all feature rows, missing values still NULL.

    Each side is stored once, one row per delivered row or key, as it is read
    for fill values, for edges and for bins.
    """
    attr, fin = attr.checkpoint(), fin.checkpoint()
    pairs = attr.groupBy(*KEY).agg(F.count(F.lit(1)).alias("na")).join(fin.groupBy(*KEY).agg(F.count(F.lit(1)).alias("nf")), KEY)
    # Every financial row has one loan-type row.
    weights = pairs.select(*KEY, (F.col("nf") * F.col("nf")).alias("of_attr"), (F.col("na") * F.col("nf")).alias("of_fin"), (F.col("na") * F.col("nf") * F.col("nf")).alias("of_key"))

    levels = encode.collect_vocabulary(applications.category_vocabulary(attr, fin))
    indicators = {name: F.coalesce((F.col(c) == F.lit(v)).cast("int"), F.lit(0)) for c, found in levels.items() for v, name in found}
    of_attr = {name: c for name, c in indicators.items() if name.startswith("occupation_")}
    of_fin = {name: c for name, c in indicators.items() if name not in of_attr}
    numbers = {c: F.col(c) for c in silver.FIN_NUMERIC if not c.startswith("credit_history_age")}
    numbers[HISTORY] = F.col("credit_history_age_year") * 12 + F.col("credit_history_age_month")
    types = {f"loan_type_{t}": F.col(f"`{t}`") for t in loan_wide.columns if t not in KEY}
    means = {f"avg_{c}": F.coalesce(F.col(f"avg_{c}"), F.lit(0.0)) for c in silver.CLICK_COLS}
    history = applications.click_history_as_of(clicks, weights.select(*KEY, "of_key"), MONTH).checkpoint()

    attr, fin, loan_wide = (df.join(weights, KEY).drop("customer_id").checkpoint() for df in (attr, fin, loan_wide))
    parts = [
        (attr, {"age": F.col("age")}, "of_attr", "filled"), (attr, of_attr, "of_attr", "indicator"),
        (fin, numbers, "of_fin", "filled"), (fin, of_fin, "of_fin", "indicator"),
        (loan_wide, types, "of_fin", "number"), (history, means, "of_key", "number"),
    ]
    return reduce(DataFrame.unionByName, [feature_values(*part) for part in parts if part[1]])


def fill_values(values: DataFrame) -> DataFrame:
    """(month, feature, fill): what missing values of a feature become in a month."""
    mean = F.sum(F.col("value") * F.col("k")) / F.sum(F.when(F.col("value").isNotNull(), F.col("k")))
    fill = F.when(F.col("feature").isin(WHOLE), F.col("mean").cast("long").cast("double")).otherwise(F.round("mean", PLACES))
    means = values.groupBy(MONTH, "feature", "kind").agg(mean.alias("mean"))
    return means.select(MONTH, "feature", "kind", F.coalesce(F.when(F.col("kind") == "filled", fill), F.lit(0.0)).alias("fill"))


def feature_drift(attr: DataFrame, fin: DataFrame, loan_wide: DataFrame, clicks: DataFrame, versions: DataFrame) -> DataFrame:
    """(month, feature, training_date, psi, psi_status) for every month with a model in force.

    Bins are the deciles of the training month; indicators have the bins 0 and
    1.  Both figures are NULL if there are no rows of the training month.  Only
    training months are counted by value; the rows of every month go straight
    into the bins of its training month, so few counts are left to compare.
    """
    group = lambda date: F.concat_ws("|", F.col(date).cast("string"), "feature")
    values = weighted_values(attr, fin, loan_wide, clicks)
    fills = fill_values(values).checkpoint()  # one row per month and feature
    in_force = registry.expected_versions(fills.select(MONTH).distinct(), versions).where("expected_training_date IS NOT NULL")
    rows = fills.join(F.broadcast(in_force.withColumnRenamed("expected_training_date", "training_date")), MONTH)
    rows = rows.withColumn("current", group(MONTH)).withColumn("baseline", group("training_date")).checkpoint()

    value = F.coalesce("value", "fill")
    trained = rows.where(F.col(MONTH) == F.col("training_date")).select(MONTH, "feature", "kind", "fill", F.col("current").alias("of"))
    base = values.where("kind <> 'indicator'").join(F.broadcast(trained.drop("kind")), [MONTH, "feature"])
    deciles = psi.exact_edges(base.groupBy("of", value.alias("value")).agg(F.sum("k").alias("k")), "of")
    deciles = deciles.select("of", F.transform("edges", lambda e: F.round(e, PLACES)).alias("edges"))
    edges = deciles.unionByName(trained.where("kind = 'indicator'").select("of", F.array(F.lit(1.0)).alias("edges")))

    bins = rows.join(edges.withColumnRenamed("of", "baseline"), "baseline").select(MONTH, "feature", "fill", "edges", F.col("current").alias("of"))
    bin_of = F.size(F.filter("edges", lambda e: value >= e))
    counts = values.join(F.broadcast(bins), [MONTH, "feature"]).groupBy("of", bin_of.alias("value")).agg(F.sum("k").alias("k")).checkpoint()
    borders = F.array(*[F.lit(i) for i in range(1, psi.N_BINS)])
    drifts = psi.psi_between(counts, rows.select("current", "baseline"), "of", counts.select("of", borders.alias("edges")).distinct())
    return rows.join(drifts, ["current", "baseline"], "left").select(
        MONTH, "feature", "training_date", "psi", bands.psi_status("psi").alias("psi_status")
    )
