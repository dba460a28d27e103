"""Monitoring and registry jobs over stored scores, labels, the registry and the monitoring log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.functions.parsing import strict_date
from loanlens.jobs.applications import feature_store
from loanlens.operators import metrics
from loanlens.plans import applications, inputs, ledger, monitoring, registry, silver, stored_models
from loanlens.sources import feeds, snapshots, warehouse

AS_OF = "2024-12-01"


def _preds(spark, data_dir):
    return monitoring.predictions(inputs.scores(spark, data_dir))


def _labels(spark, data_dir):
    return inputs.label_store(spark, data_dir)


def performance_by_month(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Performance of each scored month against the labels known at ``as_of``."""
    return monitoring.performance_by_month(_preds(spark, data_dir), _labels(spark, data_dir), as_of)


def score_calibration(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Predicted probabilities of each model version against the defaults known at ``as_of``, per score band."""
    return monitoring.score_calibration(_preds(spark, data_dir), _labels(spark, data_dir), as_of)


def score_fairness(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    """How often each model version wrongly rejects or accepts customers, by age group and occupation."""
    attributes = applications.latest_delivery(inputs.silver_attributes(spark, data_dir, keep=inputs.LINEAGE))
    return monitoring.score_fairness(_preds(spark, data_dir), _labels(spark, data_dir), attributes, as_of)


def approx_auc_by_month(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    """AUC per scored month from binned score thresholds."""
    return monitoring.approx_auc_by_month(_preds(spark, data_dir), _labels(spark, data_dir), as_of)


def psi_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score drift of each scored month against the previous scored month."""
    return monitoring.psi_by_month(_preds(spark, data_dir))


def approx_psi_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score drift against the previous scored month from sketched decile edges."""
    return monitoring.approx_psi_by_month(_preds(spark, data_dir))


def psi_between_months(
    spark: SparkSession, data_dir: str, baseline: str = "2024-06-01", current: str = "2024-12-01"
) -> DataFrame:
    """PSI between two chosen scored months."""
    return monitoring.psi_between_months(_preds(spark, data_dir), baseline, current)


def score_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score distribution of the newest scored month in 20 equal bins, banded by risk."""
    return monitoring.score_histogram(_preds(spark, data_dir))


def scored_month_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each scored month with the previous month that has scores."""
    return monitoring.scored_month_pairs(inputs.scores(spark, data_dir))


def _monitoring_path(spark, out_dir, name="monitoring"):
    return out_dir or warehouse.join_path(warehouse.new_run_dir(spark, name), name)


def monitoring_record(spark: SparkSession, data_dir: str, as_of: str = AS_OF, out_dir: str | None = None) -> DataFrame:
    """One monitoring row per scored month, each month's row replaced in the monitoring table."""
    records = monitoring.monitoring_records(_preds(spark, data_dir), _labels(spark, data_dir), as_of)
    path = _monitoring_path(spark, out_dir)
    snapshots.write_snapshots(records, path)
    return snapshots.read_all(spark, path).select(*monitoring.RECORD_COLS)


def _stage(spark: SparkSession, df: DataFrame, job: str) -> DataFrame:
    """Materialise a result below the shared folder, so a rewrite never reads what it overwrites."""
    path = warehouse.join_path(warehouse.new_run_dir(spark, job), "staged")
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def _stored_table(spark: SparkSession, data_dir: str, out_dir: str | None, job: str) -> str:
    """A monitoring table seeded with the current stored row of every month."""
    path = _monitoring_path(spark, out_dir, job)
    if not snapshots.table_exists(spark, path):
        snapshots.write_snapshots(monitoring.stored_rows(inputs.monitor_log(spark, data_dir)), path)
    return path


def late_label_backfill(spark: SparkSession, data_dir: str, as_of: str = AS_OF, out_dir: str | None = None) -> DataFrame:
    """Rebuild stored months that still lack an AUC; upsert them into the monitoring table."""
    path = _stored_table(spark, data_dir, out_dir, "monitoring_backfill")
    stored = snapshots.read_all(spark, path).withColumn("written_at", F.lit(None).cast("timestamp"))
    result = _stage(spark, monitoring.late_label_backfill(stored, _preds(spark, data_dir), _labels(spark, data_dir), as_of), "backfill")
    snapshots.write_snapshots(result.where("rebuilt").select(*monitoring.RECORD_COLS), path)
    return result


def recompute_performance(spark: SparkSession, data_dir: str, as_of: str = AS_OF, out_dir: str | None = None) -> DataFrame:
    """Refresh the performance columns of every stored month; merge them into the monitoring table."""
    path = _stored_table(spark, data_dir, out_dir, "monitoring_recompute")
    stored = snapshots.read_all(spark, path).withColumn("written_at", F.lit(None).cast("timestamp"))
    result = _stage(spark, monitoring.recompute_performance(stored, _preds(spark, data_dir), _labels(spark, data_dir), as_of), "recompute")
    snapshots.write_snapshots(result.where("refreshed").select(*monitoring.RECORD_COLS), path)
    return result


def monitoring_replay(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Replay the monthly monitoring runs; the table after each run is kept as one version per run month."""
    states = monitoring.replay_states(_preds(spark, data_dir), _labels(spark, data_dir))
    path = _monitoring_path(spark, out_dir, "monitoring_history")
    snapshots.write_snapshots(states, path, month_col="run_month")
    history = snapshots.read_all(spark, path)
    last = history.agg(F.max("run_month").alias("m"))
    final = history.join(last, F.col("run_month") == F.col("m"))
    return final.select(*monitoring.RECORD_COLS, "auc_as_of")


def monitoring_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dashboard series per stored month."""
    return monitoring.monitoring_trend(inputs.monitor_log(spark, data_dir))


def latest_known_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most recent stored monitoring month with an AUC."""
    return monitoring.latest_known_auc(inputs.monitor_log(spark, data_dir))


def governance_action(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain, review or no action per stored monitoring month."""
    return monitoring.governance_actions(inputs.monitor_log(spark, data_dir))


def model_lookup(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    """The registered model version in force at ``as_of``; raises NoModelError when there is none."""
    versions = inputs.registry(spark, data_dir)
    registry.require_version(versions, as_of)
    return registry.model_lookup(versions, as_of)


def registry_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each registered model's listed feature importances, ranked."""
    return registry.registry_importances(inputs.registry(spark, data_dir))


def score_model_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each scored month was scored by the version then in force."""
    return registry.score_model_audit(_preds(spark, data_dir), inputs.registry(spark, data_dir))


def align_to_model(spark: SparkSession, data_dir: str, month: str = "2024-07-01") -> DataFrame:
    """A month's financial rows projected on the feature list of the model in force."""
    version = registry.require_version(inputs.registry(spark, data_dir), month)
    feed = registry.in_input_order(feeds.read_feed(spark, data_dir, "fin"))
    # Caps are per month, so cleaning the month alone gives the same rows.
    of_month = feed.where(strict_date("snapshot_date") == F.lit(month).cast("date"))
    fin = silver.clean_financials(of_month, keep=registry.INPUT_ORDER)
    return registry.align_to_features(fin, list(version["feature_cols"]))


def score_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three features that raised each application's default score most, so that a declined customer can be told why."""
    features = feature_store(spark, data_dir).checkpoint()
    models = stored_models.stored_models(features, inputs.registry(spark, data_dir), feeds.read_table(spark, data_dir, feeds.MODEL_FILES))
    return stored_models.score_reasons(features, models)


def model_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """AUC per month of every registered version over all past applications with an outcome."""
    features = feature_store(spark, data_dir).checkpoint()
    models = stored_models.stored_models(features, inputs.registry(spark, data_dir), feeds.read_table(spark, data_dir, feeds.MODEL_FILES))
    lines = ledger.observed_loans(inputs.silver_ledger(spark, data_dir))
    outcomes = lines.groupBy("customer_id", F.col("loan_start_date").alias("snapshot_date")).agg(F.max(ledger.dq.default_flag("dpd")).alias("label"))
    by = ["training_date", "model_name", "snapshot_date"]
    found = metrics.exact_auc(stored_models.backtest(features, outcomes, models), by, "label", "probability")
    return found.select(
        *by,
        (F.col("pos") + F.col("neg")).alias("n"),
        F.col("pos").alias("n_defaults"),
        F.round("auc_raw", 4).alias("auc"),
        (F.col("snapshot_date") <= F.col("training_date")).alias("seen"),
    )
