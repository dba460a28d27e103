"""Feed landing and quality jobs over the four raw feeds."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.plans import bronze, feed_quality
from loanlens.sources import feeds, snapshots, warehouse


def _each_feed(spark, data_dir):
    for short, table in feeds.FEEDS.items():
        yield short, table, feeds.read_feed(spark, data_dir, short)


def feed_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, bad dates, repeats, late arrivals and customers per raw feed."""
    return feed_quality.stack([feed_quality.validation_counts(df, s) for s, _, df in _each_feed(spark, data_dir)])


def redelivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys delivered more than once per feed, and those whose deliveries disagree."""
    return feed_quality.stack(
        [feed_quality.redelivery_counts(df, s, feeds.FEED_KEYS[s]) for s, _, df in _each_feed(spark, data_dir)]
    )


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed and month: rows, late rows and the longest delay in days."""
    return feed_quality.stack([feed_quality.late_arrivals(df, s) for s, _, df in _each_feed(spark, data_dir)])


def approx_customers_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed and month: exact rows and an approximate count of distinct customers."""
    return feed_quality.stack([feed_quality.approx_customers(df, s) for s, _, df in _each_feed(spark, data_dir)])


def bronze_ingest(
    spark: SparkSession, data_dir: str, month: str = "2024-01-01", bronze_dir: str | None = None
) -> DataFrame:
    """Land month ``month`` of each feed into its bronze table; report rows and customers landed."""
    root = bronze_dir or warehouse.join_path(warehouse.new_run_dir(spark, "bronze"), "bronze")
    run_ts = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    out = []
    for short, table, df in _each_feed(spark, data_dir):
        path = warehouse.join_path(root, short)
        bronze.land_month(df, month, table, path, run_ts=run_ts)
        landed = snapshots.read_as_text(spark, path).where(F.col("snapshot_date") == F.lit(month))
        out.append(
            landed.agg(F.count(F.lit(1)).alias("n_rows"), F.countDistinct("customer_id").alias("n_customers")).select(
                F.lit(short).alias("feed"), "n_rows", "n_customers"
            )
        )
    return feed_quality.stack(out)


def csv_landing(spark: SparkSession, csv_dir: str, bronze_dir: str | None = None) -> DataFrame:
    """Land the four feeds from CSV files into bronze tables, and report what text arrived per month and column.

    ``csv_dir`` holds one folder of headed CSV files per feed, named like the feed's table.
    """
    root = bronze_dir or warehouse.join_path(warehouse.new_run_dir(spark, "csv_landing"), "bronze")
    run_ts = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    out = []
    for short, table in feeds.FEEDS.items():
        path = warehouse.join_path(root, short)
        bronze.land_csv(spark, warehouse.join_path(csv_dir, table), path, run_ts)
        out.append(bronze.landed_text(snapshots.read_as_text(spark, path)).select(F.lit(short).alias("feed"), "*"))
    return feed_quality.stack(out)
