"""Application jobs: the attribute-financial join, fill values, vocabularies, profiles and features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loanlens.plans import applications, drift, inputs, silver
from loanlens.sources import feeds, warehouse

LINEAGE = ["ingested_at"]


def application_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month: attribute, financial and joined rows, and customers joined."""
    attr = inputs.silver_attributes(spark, data_dir)
    fin = inputs.parsed_financials(spark, data_dir)
    loan_rows = silver.valid_month_rows(feeds.read_feed(spark, data_dir, "fin")).select(
        "customer_id", silver.pz.strict_date("snapshot_date").alias("snapshot_date")
    )
    return applications.application_join_counts(attr, fin, loan_rows)


def application_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far applications get, from attributes to label, and where they drop out."""
    return applications.application_coverage(
        inputs.silver_attributes(spark, data_dir),
        inputs.parsed_financials(spark, data_dir),
        inputs.scores(spark, data_dir),
        inputs.silver_ledger(spark, data_dir, keep=None),
    )


def feature_drift_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drift of each gold feature against the month that the model then in force was trained at."""
    fin_feed = feeds.read_feed(spark, data_dir, "fin")
    warehouse.ensure_checkpoint_dir(spark)
    return drift.feature_drift(
        inputs.silver_attributes(spark, data_dir),
        silver.clean_financials(fin_feed),
        silver.loan_type_wide(fin_feed, silver.loan_types_present(fin_feed)),
        inputs.silver_clickstream(spark, data_dir),
        inputs.registry(spark, data_dir),
    )


def monthly_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-month fill values for missing numeric features, integer columns truncated."""
    return applications.monthly_means(
        inputs.silver_attributes(spark, data_dir), inputs.silver_financials(spark, data_dir)
    )


def category_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot vocabularies of the five categorical features, most frequent level first."""
    return applications.category_vocabulary(
        inputs.silver_attributes(spark, data_dir), inputs.parsed_financials(spark, data_dir)
    )


def customer_current_profile(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, stored: str | None = None
) -> DataFrame:
    """Merge the delivered attributes into one current row per customer and return the new table.

    ``stored`` is the table that an earlier delivery left.  It is kept, and the
    merged table is written to a folder of its own, so a failed run loses nothing.
    """
    current = spark.read.parquet(stored) if stored else None
    path = out_dir or warehouse.join_path(warehouse.new_run_dir(spark, "customer_profile"), "customer_current")
    applications.merge_current_profile(current, inputs.silver_attributes(spark, data_dir, keep=LINEAGE)).write.parquet(path)
    return spark.read.parquet(path).select(*applications.PROFILE_COLS)


def click_history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Point-in-time click behaviour means per loan, up to the loan's start month."""
    return applications.click_history_features(
        inputs.silver_ledger(spark, data_dir, keep=None), inputs.silver_clickstream(spark, data_dir)
    )


def feature_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold features per customer and application month."""
    fin_feed = silver.with_delivery(feeds.read_feed(spark, data_dir, "fin"))
    vocab = silver.loan_types_present(fin_feed)
    warehouse.ensure_checkpoint_dir(spark)
    return applications.feature_store(
        inputs.silver_attributes(spark, data_dir, keep=LINEAGE),
        silver.clean_financials(fin_feed, keep=silver.DELIVERY),
        silver.loan_type_wide(fin_feed, vocab, keep=silver.DELIVERY),
        inputs.silver_clickstream(spark, data_dir),
        checkpoint=True,
    )
