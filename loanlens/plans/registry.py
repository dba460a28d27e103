"""Model registry: versions in force, importances, score audits and feature alignment.

The registry holds one row per training date: model name, ordered feature
list, holdout metrics, top importances, save time and the artifact location.
It grows by two rows a year, so the few places that bring a version to the
driver (to name feature columns) handle a bounded amount of data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from loanlens.plans import silver

MONTH = "snapshot_date"


class NoModelError(LookupError):
    """No registered model version is in force at the requested date."""


def versions_as_of(registry: DataFrame, as_of) -> DataFrame:
    """The version in force at ``as_of``: latest training date on or before it, later save on a tie."""
    eligible = registry.where(F.col("training_date") <= F.lit(as_of).cast("date"))
    top = eligible.agg(F.max(F.struct("training_date", "saved_at", *[c for c in registry.columns if c not in ("training_date", "saved_at")])).alias("v"))
    return top.where(F.col("v").isNotNull()).select("v.*")


def model_lookup(registry: DataFrame, as_of) -> DataFrame:
    """(training_date, model_name, n_features, feature_cols, auc, saved_at) of the version in force; no row when none."""
    v = versions_as_of(registry, as_of)
    return v.select("training_date", "model_name", "n_features", "feature_cols", F.col("metrics.auc").alias("auc"), "saved_at")


def require_version(registry: DataFrame, as_of) -> dict:
    """The version in force at ``as_of`` as a dict; raises ``NoModelError`` when none qualifies."""
    row = versions_as_of(registry, as_of).first()
    if row is None:
        raise NoModelError(f"no registered model version on or before {as_of}")
    return row.asDict(recursive=True)


def registry_importances(registry: DataFrame) -> DataFrame:
    """Each version's listed importances, ranked within the version, with their share of the listed total."""
    rows = registry.select("training_date", "model_name", F.explode("top_importances").alias("t")).select(
        "training_date", "model_name", F.col("t.feature").alias("feature"), F.col("t.importance").alias("importance")
    )
    # Partitioned by version: each partition holds at most a version's short list.
    by_version = Window.partitionBy("training_date")
    ranked = Window.partitionBy("training_date").orderBy(F.col("importance").desc(), F.col("feature").asc())
    return rows.select(
        "training_date",
        "model_name",
        "feature",
        "importance",
        F.row_number().over(ranked).cast("int").alias("rank"),
        (F.col("importance") / F.sum("importance").over(by_version)).alias("share"),
    )


def expected_versions(months: DataFrame, registry: DataFrame) -> DataFrame:
    """For each month row, the version in force then (as-of lookup by union and ordered window).

    Months and registry rows are merged into one date-ordered sequence and each
    month takes the last version seen so far; both inputs have one row per
    month or version, so the single ordered window stays small.
    """
    ident = F.struct(F.col("training_date").alias("expected_training_date"), F.col("model_name").alias("expected_model"))
    reg = registry.select(
        F.col("training_date").alias("_d"),
        F.lit(0).alias("_kind"),
        F.col("saved_at").alias("_saved"),
        ident.alias("_v"),
        F.lit(None).cast("date").alias(MONTH),
    )
    mon = months.select(
        F.col(MONTH).alias("_d"),
        F.lit(1).alias("_kind"),
        F.lit(None).cast("timestamp").alias("_saved"),
        F.lit(None).cast(reg.schema["_v"].dataType).alias("_v"),
        F.col(MONTH),
    )
    upto = Window.orderBy("_d", "_kind", "_saved").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    merged = reg.unionByName(mon).select(MONTH, "_kind", F.last("_v", ignorenulls=True).over(upto).alias("_v"))
    return merged.where(F.col("_kind") == 1).select(MONTH, "_v.expected_model", "_v.expected_training_date")


def score_model_audit(preds: DataFrame, registry: DataFrame) -> DataFrame:
    """Per (month, model, training date) of the scores: rows and whether it is the version then in force."""
    groups = preds.groupBy(MONTH, "model_name", "training_date").agg(F.count(F.lit(1)).alias("n_rows"))
    expected = expected_versions(groups.select(MONTH).distinct(), registry)
    out = groups.join(expected, MONTH, "left")
    matches = F.coalesce(
        (F.col("model_name") == F.col("expected_model")) & (F.col("training_date") == F.col("expected_training_date")),
        F.lit(False),
    )
    return out.select(
        MONTH, "model_name", "training_date", "n_rows", "expected_model", "expected_training_date", matches.alias("matches")
    )


#: Where a row stands in the delivered files, however these are split for reading.
INPUT_ORDER = ["_file", "_row"]


def in_input_order(feed: DataFrame) -> DataFrame:
    """A Parquet table with the place of each row in its files."""
    return feed.select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row"))
