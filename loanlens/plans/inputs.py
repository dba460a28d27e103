"""Standard inputs of the jobs, built from the delivered tables in a data folder.

Each accessor returns a lazy DataFrame; nothing is read until a job runs an
action, and Catalyst prunes every scan to the columns the job uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loanlens.plans import ledger as ledger_plans
from loanlens.plans import silver
from loanlens.sources import feeds

LINEAGE = ["ingested_at"]


def silver_attributes(spark: SparkSession, data_dir: str, keep=None) -> DataFrame:
    return silver.clean_attributes(feeds.read_feed(spark, data_dir, "attr"), keep=keep)


def silver_clickstream(spark: SparkSession, data_dir: str, keep=None) -> DataFrame:
    return silver.clean_clickstream(feeds.read_feed(spark, data_dir, "click"), keep=keep)


def parsed_financials(spark: SparkSession, data_dir: str, keep=None) -> DataFrame:
    return silver.parse_financials(feeds.read_feed(spark, data_dir, "fin"), keep=keep)


def silver_financials(spark: SparkSession, data_dir: str, keep=None, exact: bool = True) -> DataFrame:
    return silver.clean_financials(feeds.read_feed(spark, data_dir, "fin"), keep=keep, exact=exact)


def silver_ledger(spark: SparkSession, data_dir: str, keep=LINEAGE) -> DataFrame:
    return silver.clean_ledger(feeds.read_feed(spark, data_dir, "lms"), keep=keep)


def label_store(spark: SparkSession, data_dir: str) -> DataFrame:
    return ledger_plans.label_store(silver_ledger(spark, data_dir, keep=None))


def scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return feeds.read_scores(spark, data_dir)


def registry(spark: SparkSession, data_dir: str) -> DataFrame:
    return feeds.read_registry(spark, data_dir)


def monitor_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return feeds.read_monitor_log(spark, data_dir)
