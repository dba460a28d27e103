"""Month-partitioned tables.

Every stored table (bronze, silver, gold, monitoring) is Parquet partitioned
by a month column.  Writing replaces only the months being written and
leaves the others alone; a month that is written with no rows ends up empty,
as a rerun that found nothing must not leave stale rows behind.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

MONTH = "snapshot_date"
#: Folder value of rows without a month.
NO_MONTH = "__HIVE_DEFAULT_PARTITION__"
#: Characters that Spark writes as % and their code in the folder names of partitions.
ESCAPED = re.compile(r"""[\x01-\x1f\x7f"#%'*/:=?\\{\[\]^]""")


def _file_system(spark: SparkSession, path: str):
    """(Hadoop file system, path object) of a path, wherever it is stored."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def names_in(spark: SparkSession, path: str) -> set[str]:
    """Names of the files and folders in a folder; none if there is no such folder."""
    fs, hpath = _file_system(spark, path)
    return {f.getPath().getName() for f in fs.listStatus(hpath)} if fs.exists(hpath) else set()


def remove_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder that the running job made itself."""
    fs, hpath = _file_system(spark, path)
    fs.delete(hpath, True)


def _month_folder(path: str, month_col: str, month: str) -> str:
    """Folder that Spark gives to one month."""
    return f"{path.rstrip('/')}/{month_col}={ESCAPED.sub(lambda c: f'%{ord(c[0]):02X}', month)}"


def _clear_months(spark: SparkSession, df: DataFrame, path: str, month_col: str, months) -> None:
    """Overwrite the given months' partition folders with no rows (Spark's own path overwrite)."""
    empty = df.where(F.lit(False)).drop(month_col)
    for m in sorted(months):
        empty.write.mode("overwrite").parquet(_month_folder(path, month_col, m))


def write_snapshots(
    df: DataFrame,
    path: str,
    months: Iterable | None = None,
    month_col: str = MONTH,
) -> None:
    """Replace the months of ``df`` in the table at ``path``; keep all other months.

    ``months`` lists months that this write is responsible for: any of them
    that has no rows in ``df`` is replaced by an empty month.  None stands for
    the rows without a month.
    """
    spark = df.sparkSession
    months = {NO_MONTH if m is None else str(m) for m in months} if months is not None else set()
    if months:
        inside = F.col(month_col).isin(sorted(months - {NO_MONTH}))
        df = df.where(inside | F.col(month_col).isNull() if NO_MONTH in months else inside)

    def files() -> dict[str, set[str]]:
        return {m: names_in(spark, _month_folder(path, month_col, m)) for m in months}

    before = files()
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(month_col)
        .parquet(path)
    )
    # Written files have new names, so a month whose files are the same got no rows.
    _clear_months(spark, df, path, month_col, {m for m, names in files().items() if names == before[m]})


def table_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _file_system(spark, path)
    return bool(fs.exists(hpath))


def _one_file_per_month(spark: SparkSession, path: str) -> list[str]:
    """One data file of each month folder; none if the table has no such folders."""
    fs, hpath = _file_system(spark, path)
    found = []
    for folder in fs.listStatus(hpath) if fs.exists(hpath) else []:
        if folder.isDirectory() and "=" in folder.getPath().getName():
            files = fs.listFiles(folder.getPath(), True)
            while files.hasNext():
                file = files.next().getPath()
                if not file.getName().startswith(("_", ".")):
                    found.append(file.toString())
                    break
    return found


def read_all(spark: SparkSession, path: str) -> DataFrame:
    """All months of a table; columns that differ between months are merged by name.

    The files of one month have the same columns, so one of each month tells
    them, however many files there are.
    """
    merged = spark.read.option("mergeSchema", True)
    files = _one_file_per_month(spark, path)
    if not files:
        return merged.parquet(path)
    return spark.read.schema(merged.option("basePath", path).parquet(*files).schema).parquet(path)


def read_as_text(spark: SparkSession, path: str, month_col: str = MONTH) -> DataFrame:
    """All months of a table with the month as text, as it was delivered, instead of the type that its folders suggest."""
    schema = read_all(spark, path).schema
    schema[month_col].dataType = StringType()
    return spark.read.schema(schema).parquet(path)


def read_month(spark: SparkSession, path: str, month, month_col: str = MONTH) -> DataFrame:
    """One month of a table, pruned to that partition."""
    return read_all(spark, path).where(F.col(month_col) == F.lit(month).cast("date"))


def read_range(spark: SparkSession, path: str, start=None, end=None, month_col: str = MONTH) -> DataFrame:
    """Months in an inclusive range; either bound may be open."""
    df = read_all(spark, path)
    if start is not None:
        df = df.where(F.col(month_col) >= F.lit(start).cast("date"))
    if end is not None:
        df = df.where(F.col(month_col) <= F.lit(end).cast("date"))
    return df
