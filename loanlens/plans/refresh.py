"""Silver tables kept up to date with deliveries that arrive bit by bit.

A run takes the rows that arrived since the last one, merges them into the
months they belong to and leaves all other months as they are.  Stored rows
carry ``ingested_at``, and a run only keeps those that arrived up to the last
recorded run, so one that broke off half-way can simply be repeated.
Financial rows are also kept before capping, as a month's caps change with its
rows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.functions import parsing as pz
from loanlens.operators import encode
from loanlens.plans import silver
from loanlens.sources import feeds, snapshots, warehouse

MONTH = "snapshot_date"
ARRIVED = ["ingested_at"]
RUNS = "_runs"

#: Tables merged row by row, with the feed and the cleaner of each.
MERGED: dict[str, tuple[str, Callable]] = {
    "attributes": ("attr", silver.clean_attributes),
    "financials_uncapped": ("fin", silver.parse_financials),
    "clickstream": ("click", silver.clean_clickstream),
    "lms": ("lms", silver.clean_ledger),
}


def instant(at: dt.datetime):
    """A UTC instant as a column, whatever the session's time zone."""
    return F.timestamp_micros(F.lit(int(at.replace(tzinfo=dt.timezone.utc).timestamp() * 1_000_000)))


def last_run(spark: SparkSession, root: str) -> dt.datetime:
    """The instant up to which earlier runs have merged deliveries."""
    path, never = warehouse.join_path(root, RUNS), dt.datetime(1, 1, 2)
    if not snapshots.table_exists(spark, path):
        return never
    micros = spark.read.parquet(path).agg(F.max(F.unix_micros("until"))).first()[0]
    return dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=micros) if micros is not None else never


def record_run(spark: SparkSession, root: str, until: dt.datetime) -> None:
    spark.range(1).select(instant(until).alias("until")).write.mode("append").parquet(warehouse.join_path(root, RUNS))


def merge_new_rows(rows: DataFrame, path: str, since: dt.datetime) -> list[tuple[dt.date, int, int]]:
    """Merge typed rows into their months of the table at ``path``: (month, rows before, new rows) of each."""
    spark = rows.sparkSession
    new = dict(rows.groupBy(MONTH).count().collect())  # one row per month
    if not new:
        return []
    before: dict = {}
    if snapshots.table_exists(spark, path):
        stored = snapshots.read_all(spark, path).where(F.col(MONTH).isin(list(new)) & (F.col("ingested_at") <= instant(since)))
        before = dict(stored.groupBy(MONTH).count().collect())
        rows = stored.unionByName(rows)
    snapshots.write_snapshots(rows, path)
    return [(month, before.get(month, 0), n) for month, n in sorted(new.items())]


def recap(spark: SparkSession, root: str, months: list[dt.date]) -> None:
    """Write the capped financials and the loan types of the given months anew from their uncapped rows."""
    parsed = snapshots.read_all(spark, warehouse.join_path(root, "financials_uncapped")).where(F.col(MONTH).isin(months))
    capped = silver.apply_caps(parsed, silver.financial_caps(parsed)).drop("type_of_loan")
    snapshots.write_snapshots(capped, warehouse.join_path(root, "financials"))
    vocabulary = encode.sorted_tokens(parsed.select(pz.loan_type_tokens("type_of_loan").alias("t")), "t")
    as_delivered = parsed.withColumn(MONTH, F.col(MONTH).cast("string"))
    snapshots.write_snapshots(silver.loan_type_wide(as_delivered, vocabulary, keep=ARRIVED), warehouse.join_path(root, "loan_type"))


def loan_types(spark: SparkSession, root: str) -> DataFrame:
    """The stored loan-type counts; a type that a month does not know counts 0 there."""
    wide = snapshots.read_all(spark, warehouse.join_path(root, "loan_type"))
    types = sorted(set(wide.columns) - {"customer_id", MONTH, *ARRIVED})
    return wide.select("customer_id", MONTH, *[F.coalesce(F.col(f"`{t}`"), F.lit(0)).alias(t) for t in types])


def refresh_silver(spark: SparkSession, data_dir: str, root: str, until: dt.datetime) -> list[tuple]:
    """Merge what arrived since the last run and up to ``until``: (table, month, rows before, new rows, rows after)."""
    since, report = last_run(spark, root), []
    for table, (feed, clean) in MERGED.items():
        arrived = feeds.read_feed(spark, data_dir, feed).where((F.col("ingested_at") > instant(since)) & (F.col("ingested_at") <= instant(until)))
        path = warehouse.join_path(root, table)
        merged = merge_new_rows(clean(arrived, keep=ARRIVED), path, since)
        if merged and table == "financials_uncapped":
            table = "financials"
            recap(spark, root, [month for month, _, _ in merged])
        if merged:
            stored = snapshots.read_all(spark, warehouse.join_path(root, table)).where(F.col(MONTH).isin([m for m, _, _ in merged]))
            after = dict(stored.groupBy(MONTH).count().collect())
            report += [(table, month, before, n, after[month]) for month, before, n in merged]
    record_run(spark, root, until)
    return report
