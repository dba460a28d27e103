"""Erased customers leave no rows, and nothing else changes."""

from __future__ import annotations

import pytest

from loanlens.jobs import privacy
from loanlens.sources import snapshots


def test_erasing_customers(spark, tmp_path):
    # Customers made up for the test; one month is dated in another format, one row has no month, one no customer.
    rows = [
        ("a", 1, "2024-01-01"), ("a", 1, "2024-01-01"), ("b", 2, "2024-01-01"), (None, 3, "2024-01-01"),
        ("a", 4, "2024/02/01"), ("b", 5, "2024-03-01"), ("A", 6, "2024-03-01"), ("a", 7, None), ("b", 8, None), ("a ", 9, "01-04-2024"),
    ]
    root = str(tmp_path)
    snapshots.write_snapshots(spark.createDataFrame(rows, "customer_id string, x int, snapshot_date string"), f"{root}/clicks")
    spark.range(3).write.parquet(f"{root}/runs")
    months = lambda: {m: snapshots.names_in(spark, f"{root}/clicks/{m}") for m in snapshots.names_in(spark, f"{root}/clicks") if "=" in m}
    before = months()

    report = privacy.erase_customers(spark, root, ["a", "nobody"]).collect()
    assert sorted(map(tuple, report), key=str) == sorted(
        [("clicks", None, 1, 1), ("clicks", "2024-01-01", 2, 2), ("clicks", "2024/02/01", 1, 0)], key=str
    )
    left = snapshots.read_as_text(spark, f"{root}/clicks").select("customer_id", "x", "snapshot_date").collect()
    assert sorted(map(tuple, left), key=str) == sorted([r for r in rows if r[0] != "a"], key=str)
    after = months()
    assert set(after) == set(before)
    same = {m for m in before if before[m] == after[m]}
    assert same == {"snapshot_date=2024-03-01", "snapshot_date=01-04-2024"}
    assert all(not before[m] & {f for f in after[m] if f.endswith(".parquet")} for m in set(before) - same)
    assert privacy.erase_customers(spark, root, ["a"]).count() == 0


def test_customers_outside_months_are_reported(spark, tmp_path):
    spark.createDataFrame([("a",)], "customer_id string").write.parquet(str(tmp_path / "t"))
    with pytest.raises(ValueError, match="not stored by"):
        privacy.erase_customers(spark, str(tmp_path), ["a"])
