"""Privacy jobs over stored tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from loanlens.plans import erasure
from loanlens.sources import snapshots, warehouse


def erase_customers(spark: SparkSession, root: str, customers: Sequence[str]) -> DataFrame:
    """Erase customers from every month-partitioned table below ``root``; rows removed and left per table and month touched.

    Tables without a ``customer_id`` hold no customers and are left alone.
    """
    report = []
    for table in sorted(snapshots.names_in(spark, root)):
        path = warehouse.join_path(root, table)
        columns = snapshots.read_all(spark, path).columns
        if "customer_id" not in columns:
            continue
        if erasure.MONTH not in columns:
            raise ValueError(f"{path} holds customers but is not stored by {erasure.MONTH}")
        report += [(table, *row) for row in erasure.erase(snapshots.read_as_text(spark, path), path, customers)]
    return spark.createDataFrame(report, "table_name string, snapshot_date string, n_removed long, n_left long")
