"""Profiling jobs over the labelled financial population at a training date."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loanlens.plans import inputs, profiling

TRAINING_DATE = "2024-07-01"


def _frame(spark, data_dir, as_of):
    return profiling.profiling_frame(inputs.silver_financials(spark, data_dir), inputs.label_store(spark, data_dir), as_of)


def class_balance(spark: SparkSession, data_dir: str, as_of: str = TRAINING_DATE) -> DataFrame:
    """Class counts and shares of the profiling population, with the negatives-to-positives ratio."""
    return profiling.class_balance(_frame(spark, data_dir, as_of))


def missingness(spark: SparkSession, data_dir: str, as_of: str = TRAINING_DATE) -> DataFrame:
    """Percent missing per numeric profiling column, the fifteen worst, banded."""
    return profiling.missingness(_frame(spark, data_dir, as_of))


def label_correlation(spark: SparkSession, data_dir: str, as_of: str = TRAINING_DATE) -> DataFrame:
    """Pearson correlation of each numeric profiling column with the label, the fifteen strongest."""
    return profiling.label_correlation(_frame(spark, data_dir, as_of))


def class_histogram(spark: SparkSession, data_dir: str, as_of: str = TRAINING_DATE) -> DataFrame:
    """Forty-bin density of outstanding debt per class."""
    return profiling.class_histogram(_frame(spark, data_dir, as_of))


def rate_by_indicator(spark: SparkSession, data_dir: str, as_of: str = TRAINING_DATE) -> DataFrame:
    """Default rate per credit-mix level against the overall rate."""
    return profiling.rate_by_indicator(_frame(spark, data_dir, as_of))


def variance_filter(spark: SparkSession, data_dir: str, as_of: str = TRAINING_DATE) -> DataFrame:
    """Numeric profiling columns with their sample variance, kept above 0.01."""
    return profiling.variance_filter(_frame(spark, data_dir, as_of))


def correlation_filter(spark: SparkSession, data_dir: str, as_of: str = TRAINING_DATE) -> DataFrame:
    """Numeric columns dropped when strongly correlated with an earlier one."""
    return profiling.correlation_filter(_frame(spark, data_dir, as_of))


def training_split(spark: SparkSession, data_dir: str, as_of: str = TRAINING_DATE) -> DataFrame:
    """Labelled training rows up to the date, the first 80 percent by time for training."""
    return profiling.training_split(inputs.silver_financials(spark, data_dir), inputs.label_store(spark, data_dir), as_of)
