"""Shared plumbing of the streaming jobs.

Each job reads a delivered table as a file stream and folds every micro-batch
into a current-state table.  The table is a folder of versions named by batch:
a batch merges with the newest complete version before it and writes its own,
which readers see once Spark has marked it complete.  A batch that is replayed
after a failure starts from the same version again and writes the same one, so
restarts neither lose nor double rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from loanlens.sources import snapshots, warehouse

#: Makes a new state of the stored one (None: there is none yet) and a batch.
Merge = Callable[[DataFrame | None, DataFrame], DataFrame]


def file_stream(spark: SparkSession, path: str, max_files: int | None = None) -> DataFrame:
    """A delivered Parquet table read as a stream (schema taken from the table).

    A table delivered as a single file is streamed from its folder with a
    file-name filter, since a file stream watches folders.
    """
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if _is_file(spark, path):
        folder, name = path.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.isFile(hpath))


def _version(path: str, number: int) -> str:
    return f"{path}/version={number}"


def complete_versions(spark: SparkSession, path: str) -> list[int]:
    """Versions of a state table that were written to their end, in order."""
    numbers = sorted(int(name.split("=")[1]) for name in snapshots.names_in(spark, path) if name.startswith("version="))
    return [n for n in numbers if "_SUCCESS" in snapshots.names_in(spark, _version(path, n))]


def state_folder(path: str, merge: Merge) -> Callable[[DataFrame, int], None]:
    """A foreachBatch function that folds each batch into the state table at ``path``.

    Versions that this run wrote are removed again once two newer ones exist.
    """
    own: list[int] = []

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        before = [n for n in complete_versions(spark, path) if n < batch_id]
        state = spark.read.parquet(_version(path, before[-1])) if before else None
        merge(state, batch).write.mode("overwrite").parquet(_version(path, batch_id))
        own.append(batch_id)
        while len(own) > 2:
            snapshots.remove_folder(spark, _version(path, own.pop(0)))

    return write


def current_state(spark: SparkSession, path: str, merge: Merge, stream: DataFrame) -> DataFrame:
    """The newest complete version of a state table; the state of no rows where nothing has arrived yet."""
    found = complete_versions(spark, path)
    return spark.read.parquet(_version(path, found[-1])) if found else merge(None, spark.createDataFrame([], stream.schema))


def fold_stream(spark: SparkSession, stream: DataFrame, name: str, merge: Merge, root: str | None = None) -> DataFrame:
    """Fold all that a stream has to offer into its state table below ``root``, and return that table."""
    out_dir, checkpoint = stream_dirs(spark, f"stream_{name}", root)
    run_until_drained(stream, name, state_folder(out_dir, merge), checkpoint)
    return current_state(spark, out_dir, merge, stream)


def run_until_drained(stream: DataFrame, name: str, write, checkpoint: str, output_mode: str = "append") -> None:
    """Process everything available now, then stop (resumes from ``checkpoint`` on a rerun)."""
    query = (
        stream.writeStream.queryName(name)
        .outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(write)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"streaming job {name} failed: {query.exception()}")


def append_until_drained(stream: DataFrame, name: str, path: str, checkpoint: str, by: list[str]) -> None:
    """Append everything available now to a Parquet table, each row once; batch jobs read the table as any other."""
    query = stream.writeStream.queryName(name).option("checkpointLocation", checkpoint).partitionBy(*by)
    query.trigger(availableNow=True).start(path, format="parquet", outputMode="append").awaitTermination()


def stream_dirs(spark: SparkSession, job: str, root: str | None = None) -> tuple[str, str]:
    """(output folder, checkpoint folder) of one streaming job below the shared folder."""
    base = root or warehouse.new_run_dir(spark, job)
    return warehouse.join_path(base, "out"), warehouse.join_path(base, "checkpoint")
