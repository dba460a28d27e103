"""Removing customers from stored tables after a privacy request."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlens.sources import snapshots

MONTH = "snapshot_date"


def erase(stored: DataFrame, path: str, customers: Sequence[str]) -> list[tuple[str, int, int]]:
    """Remove all rows of the given customers from the table ``stored``, which lies at ``path``.

    Ids are compared exactly.  Only months that hold such rows are written, and
    their old files go.  Returns (month, rows removed, rows left) of each, in
    order.  After a run that broke off, the same call removes what is left.
    """
    # A row without a customer belongs to none of them and stays.
    theirs = F.coalesce(F.col("customer_id").isin(list(customers)), F.lit(False))
    # One row per month, from the column of ids alone.
    months = stored.groupBy(MONTH).agg(F.count_if(theirs).alias("removed"), F.count_if(~theirs).alias("left"))
    report = [tuple(r) for r in months.where("removed > 0").orderBy(MONTH).collect()]
    if report:
        snapshots.write_snapshots(stored.where(~theirs), path, months=[month for month, _, _ in report])
    return report
