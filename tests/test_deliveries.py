"""CSV files, late deliveries and streams end in the same tables as one full build."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from loanlens.functions.parsing import is_strict_date
from loanlens.jobs import feeds as feed_jobs
from loanlens.sources import feeds, snapshots


def _rows(df):
    return sorted(map(str, df.collect()))


def test_csv_values_arrive_as_written(spark, odd_dir, tmp_path):
    # Values made up for the test: with commas, quotes, line breaks and outer white space.
    odd = ['a,b', 'say "hi"', '"', "two\nlines", "cr\rlf\r\n", "  outer  ", "\t", "back\\slash", "\\", "é🙂", "", None, "#x", "'"]
    for short, table in feeds.FEEDS.items():
        feed = spark.read.parquet(os.path.join(odd_dir, f"{table}.parquet")).drop("ingested_at").limit(50)
        name = "occupation" if short == "attr" else "customer_id"
        extra = feed.limit(1).withColumn("x", F.explode(F.array(*map(F.lit, odd)))).withColumn(name, F.col("x")).withColumn("snapshot_date", F.lit("2024-02-01")).drop("x")
        rows = feed.unionByName(extra)
        options = {k: v for k, v in feeds.CSV_FORMAT.items() if k != "multiLine"}
        rows.toDF(*[c.upper() for c in rows.columns]).write.options(**options, quoteAll="true").csv(str(tmp_path / "csv" / table))
        rows.write.parquet(str(tmp_path / "want" / table))
    got = feed_jobs.csv_landing(spark, str(tmp_path / "csv"), str(tmp_path / "bronze")).collect()
    want = set()
    for short, table in feeds.FEEDS.items():
        rows = spark.read.parquet(str(tmp_path / "want" / table))
        kept = [r.asDict() for r in rows.where(is_strict_date("snapshot_date")).collect()]
        for month in {r["snapshot_date"] for r in kept}:
            own = [r for r in kept if r["snapshot_date"] == month]
            for c in rows.columns:
                values = [r[c] for r in own if r[c]]
                want.add((short, month, c, len(own), len(values), sum(map(len, values))))
        landed = snapshots.read_as_text(spark, str(tmp_path / "bronze" / short))
        assert {"ingestion_timestamp", "source_file"} <= set(landed.columns) and dict(landed.dtypes)["snapshot_date"] == "string"
        text = landed.select(*rows.columns).fillna("")
        assert _rows(text) == _rows(rows.where(is_strict_date("snapshot_date")).fillna(""))
    assert {tuple(r) for r in got} == want and len(got) == len(want)
