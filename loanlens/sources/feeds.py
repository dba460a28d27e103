"""Access to the delivered tables.

The four raw feeds arrive as text (every business column a string) plus an
``ingested_at`` instant.  Scores, the model registry and the stored
monitoring log arrive typed.  All of them live as Parquet under one data
directory, one ``<name>.parquet`` per table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Short feed names, as used in reports, and the table each one is read from.
FEEDS = {
    "attr": "attr_feed",
    "fin": "fin_feed",
    "click": "click_feed",
    "lms": "lms_feed",
}

# Natural key of one delivered line, per feed.
FEED_KEYS = {
    "attr": ["customer_id", "snapshot_date"],
    "fin": ["customer_id", "snapshot_date"],
    "click": ["customer_id", "snapshot_date"],
    "lms": ["loan_id", "snapshot_date"],
}

# Silver table names and the feed that fills each of them.
SILVER_SOURCES = {
    "attributes": "attr",
    "financials": "fin",
    "clickstream": "click",
    "lms": "lms",
}

SCORES = "loan_scores"
REGISTRY = "model_versions"
MONITOR_LOG = "monitor_log"
MODEL_FILES = "model_files"


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One delivered table by name."""
    return spark.read.parquet(table_path(data_dir, name))


def read_feed(spark: SparkSession, data_dir: str, feed: str) -> DataFrame:
    """A raw feed by short name (attr, fin, click, lms)."""
    return read_table(spark, data_dir, FEEDS[feed])


def read_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, SCORES)


def read_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, REGISTRY)


def read_monitor_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, MONITOR_LOG)


#: Quoted values may hold commas, doubled quotes and line breaks, and keep their outer white space.
CSV_FORMAT = {
    "header": "true", "quote": '"', "escape": '"', "multiLine": "true", "lineSep": "\n", "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
}


def csv_scan(spark: SparkSession, path: str) -> DataFrame:
    """Headed CSV files with every column as text, exactly as written, and lower-case column names.

    Lines end with a line feed.  As a value may hold one, a file cannot be cut
    and is read by one task; large deliveries should come in many files.
    """
    return normalize_names(spark.read.options(**CSV_FORMAT).option("inferSchema", "false").csv(path))


def normalize_names(df: DataFrame) -> DataFrame:
    """Lower-case every column name."""
    return df.toDF(*[c.lower() for c in df.columns])


def as_text(df: DataFrame, keep=("ingested_at",)) -> DataFrame:
    """Every column except ``keep`` cast to text, as delivered CSV would be."""
    return df.select(
        *[F.col(c) if c in keep else F.col(c).cast("string").alias(c) for c in df.columns]
    )
