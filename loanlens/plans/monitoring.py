"""Model monitoring: performance against late labels, score drift, monthly records,
backfills, trends and governance.

Everything is computed for all scored months in one grouped plan.  Scores
carry four decimals, so a month has at most 10,001 distinct scores: drift and
AUC run on (month, score) counts, never on raw rows, and windows only ever
span the distinct scores of one month or the one-row-per-month tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanlens.functions import bands
from loanlens.operators import metrics, psi
from loanlens.operators.histogram import equal_width_histogram
from loanlens.operators.versions import distinct_apart_from, greatest_per_key
from loanlens.plans import ledger

MONTH = "snapshot_date"
PERF_COLS = ["accuracy", "auc", "precision", "recall", "f1", "default_rate_actual", "default_rate_predicted"]
RECORD_COLS = [
    MONTH,
    "model_name",
    "training_date",
    "n_predictions",
    "predicted_default_rate",
    "psi",
    "psi_status",
    *PERF_COLS,
]


_RECORD_TYPES = [
    (MONTH, "date"),
    ("model_name", "string"),
    ("training_date", "date"),
    ("n_predictions", "bigint"),
    ("predicted_default_rate", "double"),
    ("psi", "double"),
    ("psi_status", "string"),
    *[(c, "double") for c in PERF_COLS],
]


def _date(value) -> Column:
    return F.lit(value).cast("date")


def predictions(scores: DataFrame) -> DataFrame:
    """Score rows counted once when equal apart from ``scored_at`` (reruns)."""
    return distinct_apart_from(scores, ["scored_at"])


# --- month pairing --------------------------------------------------------------------


def scored_month_pairs(preds: DataFrame) -> DataFrame:
    """Each scored month with the latest earlier scored month (NULL for the first)."""
    months = preds.select(MONTH).distinct()
    # One row per month: an unpartitioned window here is bounded by the calendar.
    w = Window.orderBy(MONTH)
    return months.select(MONTH, F.lag(MONTH).over(w).alias("previous_date"))


# --- performance -----------------------------------------------------------------------


def matched_outcomes(preds: DataFrame, labels: DataFrame) -> DataFrame:
    """Predictions matched to each customer's first label, with that label's date.

    The first label of a customer (earliest date, then smallest loan id, then
    label 1 first) never changes as later labels arrive, so the labels known
    at any date A are exactly the first labels dated on or before A.  A month
    matches on loan_id too when any of its predictions carries one.
    """
    first = ledger.first_label_per_customer(labels).select(
        "customer_id", F.col("loan_id").alias("label_loan_id"), "label", F.col(MONTH).alias("label_date")
    )
    # One flag per month from a grouped aggregate (not a month-wide window,
    # which would put a whole month in one task).
    flags = preds.groupBy(MONTH).agg(F.max(F.col("loan_id").isNotNull()).alias("_by_loan"))
    joined = preds.join(F.broadcast(flags), MONTH).join(first, "customer_id")
    return joined.where(~F.col("_by_loan") | (F.col("loan_id") == F.col("label_loan_id"))).select(
        *[c for c in preds.columns if c != "loan_id"], "label", "label_date"
    )


def performance(matched: DataFrame, cutoff: Column) -> DataFrame:
    """Holdout metrics per month over matched rows whose label date is on or before ``cutoff``.

    Months with no match or a single class give no row.
    """
    known = matched.where(F.col("label_date") <= cutoff)
    counts = metrics.confusion_counts(known, [MONTH], "label", "prediction")
    auc = metrics.exact_auc(known, [MONTH], "label", "probability")
    both = counts.join(auc, MONTH).where((F.col("pos") > 0) & (F.col("neg") > 0))
    return both.select(MONTH, F.col("n").alias("n_matched"), *metrics.rounded_metrics(4))


def performance_by_month(preds: DataFrame, labels: DataFrame, as_of) -> DataFrame:
    """Performance of each scored month against the labels known at ``as_of``."""
    return performance(matched_outcomes(preds, labels), _date(as_of))


def approx_auc_by_month(preds: DataFrame, labels: DataFrame, as_of, places: int = 4) -> DataFrame:
    """AUC per month from scores on a grid of 10**-places, with the exact match count."""
    known = matched_outcomes(preds, labels).where(F.col("label_date") <= _date(as_of))
    binned = known.withColumn("probability", F.round("probability", places))
    auc = metrics.exact_auc(binned, [MONTH], "label", "probability")
    return auc.where((F.col("pos") > 0) & (F.col("neg") > 0)).select(
        MONTH, (F.col("pos") + F.col("neg")).alias("n_matched"), F.col("auc_raw").alias("auc_approx")
    )


def score_calibration(preds: DataFrame, labels: DataFrame, as_of) -> DataFrame:
    """Predicted probabilities against actual defaults per model version and tenth of the probability.

    ``captured`` is the share of the version's defaults in this band and those above.
    """
    known = matched_outcomes(preds, labels).where((F.col("label_date") <= _date(as_of)) & F.col("probability").between(0, 1))
    band = F.least(F.floor(F.col("probability") * 10), F.lit(9)).cast("int")
    version = ["model_name", "training_date"]
    bands = known.groupBy(*version, band.alias("band")).agg(
        F.count(F.lit(1)).alias("n"), F.avg("probability").alias("mean"), F.sum("label").alias("defaults")
    )
    # A version has ten bands at most.
    above = Window.partitionBy(*version).orderBy(F.col("band").desc())
    captured = F.try_divide(F.sum("defaults").over(above), F.sum("defaults").over(Window.partitionBy(*version)))
    return bands.select(
        *version,
        "band",
        "n",
        F.round("mean", 4).alias("mean_probability"),
        F.round(F.col("defaults") / F.col("n"), 4).alias("default_rate"),
        F.round(captured, 4).alias("captured"),
    )


def score_fairness(preds: DataFrame, labels: DataFrame, attributes: DataFrame, as_of) -> DataFrame:
    """Wrong rejections and acceptances of each model version by age group and occupation.

    ``attributes`` has one row at most per customer and month.  Each matched
    prediction counts once in either dimension; a customer without the value
    there belongs to the group ``unknown``.
    """
    known = matched_outcomes(preds, labels).where(F.col("label_date") <= _date(as_of))
    decade = (F.floor(F.col("age") / 10) * 10).cast("string")
    groups = [
        F.struct(F.lit(name).alias("dimension"), F.coalesce(value, F.lit("unknown")).alias("group_value"))
        for name, value in (("age", decade), ("occupation", F.col("occupation")))
    ]
    members = known.join(attributes, ["customer_id", MONTH], "left").select(
        "model_name", "training_date", F.inline(F.array(*groups)), "prediction", "label"
    )
    return members.groupBy("model_name", "training_date", "dimension", "group_value").agg(
        F.count(F.lit(1)).alias("n"),
        F.round(F.avg("prediction"), 4).alias("predicted_rate"),
        F.round(F.avg("label"), 4).alias("default_rate"),
        F.round(F.avg(F.when(F.col("label") == 0, F.col("prediction"))), 4).alias("false_positive_rate"),
        F.round(F.avg(F.when(F.col("label") == 1, 1 - F.col("prediction"))), 4).alias("false_negative_rate"),
    )


# --- drift --------------------------------------------------------------------------------


def psi_by_month(preds: DataFrame) -> DataFrame:
    """PSI of each scored month against the previous scored month, with its band."""
    counts = psi.score_counts(preds, MONTH, "probability")
    pairs = scored_month_pairs(preds).select(F.col(MONTH).alias("current"), F.col("previous_date").alias("baseline"))
    drift = psi.psi_between(counts, pairs, MONTH)
    out = pairs.join(drift, ["current", "baseline"], "left")
    return out.select(
        F.col("current").alias(MONTH),
        F.col("baseline").alias("baseline_date"),
        F.when(F.col("baseline").isNotNull(), F.col("psi")).alias("psi"),
    ).withColumn("psi_status", bands.psi_status("psi"))


def approx_psi_by_month(preds: DataFrame) -> DataFrame:
    """PSI against the previous scored month with decile edges from scores counted on a fixed grid."""
    pairs = scored_month_pairs(preds).select(F.col(MONTH).alias("current"), F.col("previous_date").alias("baseline"))
    counts = psi.score_counts(preds, MONTH, "probability")
    edges = psi.approx_edges(preds, MONTH, "probability")
    drift = psi.psi_between(counts, pairs, MONTH, edges=edges)
    out = pairs.join(drift, ["current", "baseline"], "left")
    return out.select(
        F.col("current").alias(MONTH),
        F.col("baseline").alias("baseline_date"),
        F.when(F.col("baseline").isNotNull(), F.col("psi")).alias("psi_approx"),
    ).withColumn("psi_status", bands.psi_status("psi_approx"))


def psi_between_months(preds: DataFrame, baseline, current) -> DataFrame:
    """PSI between two chosen scored months (B's deciles as edges); NULL when a side is empty."""
    counts = psi.score_counts(preds, MONTH, "probability")
    # A one-row relation (not projected literals), so the month joins stay equi-joins.
    pair = preds.sparkSession.createDataFrame(
        [(dt.date.fromisoformat(str(current)), dt.date.fromisoformat(str(baseline)))], "current date, baseline date"
    )
    drift = psi.psi_between(counts, pair, MONTH)
    sizes = counts.groupBy(MONTH).agg(F.sum("k").alias("n"))
    nb = sizes.select(F.col(MONTH).alias("baseline"), F.col("n").alias("n_baseline"))
    nc = sizes.select(F.col(MONTH).alias("current"), F.col("n").alias("n_current"))
    out = pair.join(drift, ["current", "baseline"], "left").join(nb, "baseline", "left").join(nc, "current", "left")
    return out.select(
        F.col("baseline").alias("baseline_date"),
        F.col("current").alias("current_date"),
        F.coalesce("n_baseline", F.lit(0)).cast("long").alias("n_baseline"),
        F.coalesce("n_current", F.lit(0)).cast("long").alias("n_current"),
        "psi",
    ).withColumn("psi_status", bands.psi_status("psi"))


# --- monthly records --------------------------------------------------------------------


def volume_by_month(preds: DataFrame) -> DataFrame:
    """Model identity (latest training date if several), volume and predicted default rate per month."""
    ident = F.max(F.struct(F.col("training_date"), F.col("model_name")))
    return preds.groupBy(MONTH).agg(
        ident.alias("_id"),
        F.count(F.lit(1)).alias("n_predictions"),
        F.round(F.avg("prediction"), 4).alias("predicted_default_rate"),
    ).select(
        MONTH,
        F.col("_id.model_name").alias("model_name"),
        F.col("_id.training_date").alias("training_date"),
        "n_predictions",
        "predicted_default_rate",
    )


def _assemble(volume: DataFrame, drift: DataFrame, perf: DataFrame) -> DataFrame:
    out = volume.join(drift.select(MONTH, "psi", "psi_status"), MONTH, "left").join(
        perf.drop("n_matched"), MONTH, "left"
    )
    return out.select(*RECORD_COLS)


def monitoring_records(preds: DataFrame, labels: DataFrame, as_of) -> DataFrame:
    """One monitoring row per scored month with performance on the labels known at ``as_of``."""
    return _assemble(volume_by_month(preds), psi_by_month(preds), performance_by_month(preds, labels, as_of))


def stored_rows(monitor_log: DataFrame) -> DataFrame:
    """The current stored row of each month: its latest write."""
    return greatest_per_key(monitor_log, [MONTH], [F.col("written_at")])


def late_label_backfill(monitor_log: DataFrame, preds: DataFrame, labels: DataFrame, as_of) -> DataFrame:
    """Stored rows, with every month still lacking an AUC rebuilt from scores and current labels."""
    stored = stored_rows(monitor_log).select(*RECORD_COLS)
    fresh = monitoring_records(preds, labels, as_of)
    fresh_cols = [F.col(f"n.{c}").alias(c) for c in RECORD_COLS]
    kept_cols = [F.col(f"s.{c}").alias(c) for c in RECORD_COLS]
    joined = stored.alias("s").join(fresh.alias("n"), F.col(f"s.{MONTH}") == F.col(f"n.{MONTH}"), "left")
    rebuild = F.col("s.auc").isNull() & F.col(f"n.{MONTH}").isNotNull()
    return joined.select(
        *[F.when(rebuild, f).otherwise(k).alias(c) for f, k, c in zip(fresh_cols, kept_cols, RECORD_COLS)],
        rebuild.alias("rebuilt"),
    )


def recompute_performance(monitor_log: DataFrame, preds: DataFrame, labels: DataFrame, as_of) -> DataFrame:
    """Stored rows with the seven performance columns refreshed wherever current labels allow."""
    stored = stored_rows(monitor_log).select(*RECORD_COLS)
    perf = performance_by_month(preds, labels, as_of).drop("n_matched")
    joined = stored.alias("s").join(perf.alias("p"), F.col(f"s.{MONTH}") == F.col(f"p.{MONTH}"), "left")
    refreshed = F.col(f"p.{MONTH}").isNotNull()
    cols = []
    for c in RECORD_COLS:
        if c in PERF_COLS:
            cols.append(F.when(refreshed, F.col(f"p.{c}")).otherwise(F.col(f"s.{c}")).alias(c))
        else:
            cols.append(F.col(f"s.{c}").alias(c))
    return joined.select(*cols, refreshed.alias("refreshed"))


def replay_states(preds: DataFrame, labels: DataFrame) -> DataFrame:
    """Monitoring table after every monthly run, from the first to the last scored month.

    At run R the row of month R is added, and every earlier month still
    without an AUC is rebuilt with the labels known at R.  Labels only ever
    arrive, so a month's performance first exists at a single run month
    ``auc_as_of`` and never changes after; before that it is NULL.  Every
    state is therefore one of two rows per month, and all states come out of
    one plan: (run_month, month, record columns, auc_as_of).
    """
    # Two scalars: the span of the replay.
    bounds = preds.agg(F.max(MONTH).alias("last")).first()
    if bounds is None or bounds["last"] is None:
        schema = "run_month date, " + ", ".join(f"{c} {t}" for c, t in _RECORD_TYPES) + ", auc_as_of date"
        return preds.sparkSession.createDataFrame([], schema)
    last_run = _date(bounds["last"].isoformat())
    matched = matched_outcomes(preds, labels)
    # The first run month at which both classes of a month are known.
    ready = matched.groupBy(MONTH).agg(
        F.min(F.when(F.col("label") == 1, F.col("label_date"))).alias("pos_from"),
        F.min(F.when(F.col("label") == 0, F.col("label_date"))).alias("neg_from"),
    )
    # greatest() skips NULLs, so months with one class only are left out first.
    ready = ready.where("pos_from IS NOT NULL AND neg_from IS NOT NULL").select(MONTH, F.greatest(MONTH, "pos_from", "neg_from").alias("ready"))
    ready = ready.where(F.col("ready") <= last_run)
    perf = performance(matched.join(F.broadcast(ready), MONTH), F.col("ready"))
    final = _assemble(volume_by_month(preds), psi_by_month(preds), perf)
    with_asof = final.join(ready, MONTH, "left").select(*RECORD_COLS, F.coalesce("ready", last_run).alias("auc_as_of"))
    # Each month appears in every run from its own month to the last.
    states = with_asof.select(
        "*", F.explode(F.sequence(F.col(MONTH), last_run, F.expr("INTERVAL 1 MONTH"))).alias("run_month")
    )
    pending = F.col("run_month") < F.col("auc_as_of")
    return states.select(
        "run_month",
        *[(F.when(pending, F.lit(None)).otherwise(F.col(c)) if c in PERF_COLS else F.col(c)).alias(c) for c in RECORD_COLS],
        F.when(pending, F.col("run_month")).otherwise(F.col("auc_as_of")).alias("auc_as_of"),
    )


def latest_month(preds: DataFrame) -> DataFrame:
    """All rows of the newest scored month (semi-join with the one-row maximum)."""
    newest = preds.agg(F.max(MONTH).alias(MONTH))
    return preds.join(newest, MONTH, "left_semi")


def score_histogram(preds: DataFrame, bins: int = 20) -> DataFrame:
    """The newest month's scores in equal-width bins over its observed range, banded by left edge."""
    hist = equal_width_histogram(latest_month(preds).select(MONTH, "probability"), MONTH, "probability", bins)
    return hist.select("bin", "left_edge", "right_edge", "n", bands.score_band("left_edge").alias("band"))


# --- stored-log views ---------------------------------------------------------------------


def monitoring_trend(monitor_log: DataFrame) -> DataFrame:
    """Dashboard series: AUC band, PSI band (missing shown as 0), predicted vs last known actual rate."""
    stored = stored_rows(monitor_log)
    # One row per month: an ordered window over the whole table is bounded by the calendar.
    upto = Window.orderBy(MONTH).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    psi_shown = F.coalesce(F.col("psi"), F.lit(0.0))
    return stored.select(
        MONTH,
        "auc",
        bands.auc_band("auc").alias("auc_band"),
        psi_shown.alias("psi_shown"),
        bands.psi_status(psi_shown).alias("psi_band"),
        "predicted_default_rate",
        F.last("default_rate_actual", ignorenulls=True).over(upto).alias("actual_rate_filled"),
    )


def latest_known_auc(monitor_log: DataFrame) -> DataFrame:
    """The most recent current stored month that has an AUC (no row when none has)."""
    stored = stored_rows(monitor_log).where(F.col("auc").isNotNull())
    top = stored.agg(F.max(F.struct(MONTH, "model_name", "training_date", "auc")).alias("t"))
    return top.where(F.col("t").isNotNull()).select(
        F.col(f"t.{MONTH}").alias(MONTH), "t.model_name", "t.training_date", "t.auc"
    )


def governance_actions(monitor_log: DataFrame) -> DataFrame:
    """Retrain, review or no action for each current stored month."""
    stored = stored_rows(monitor_log)
    return stored.select(MONTH, "auc", "psi", bands.governance_action("auc", "psi").alias("action"))
