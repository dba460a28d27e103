"""From raw documents to a training mix, in stages that each write their result for the next.

Run all stages with ``run(spark, folder)``; the folder holds the tables
``documents``, ``labels`` and ``benchmark``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.llm import decontamination, mixing, near_dedup, quality, secret_scan
from loanlens.llm.jobs import table
from loanlens.sources.warehouse import new_run_dir

#: Documents that Spark hands to a Python worker at once in these stages; they hold whole texts, so its default of 10,000 takes much memory.
ROWS_PER_BATCH = 1000


def in_small_batches(spark: SparkSession) -> None:
    """Stages are run by whoever writes their result, so the setting has to stay."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", ROWS_PER_BATCH)


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    in_small_batches(spark)
    network = quality.train_quality(docs, table(spark, folder, "labels"))
    return docs.filter(quality.quality_score("text", network) >= quality.ACCEPTED)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-copies."""
    return near_dedup.drop_near_copies(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return decontamination.drop_leaks(docs, decontamination.index_items(table(spark, folder, "benchmark")))


def redact_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with a mark in place of each secret; n_chars follows the text where the table has it."""
    in_small_batches(spark)
    ratio = secret_scan.train_ratio(secret_scan.labelled_samples(docs))
    clean = docs.withColumn("text", secret_scan.redact("text", ratio))
    return clean.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else clean


def mix_by_source(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents of the training mix, with the number of times each is to be read."""
    return mixing.take_mix(docs, weights=[3, 1, 2], share=1.5, most=2)


STAGES = [
    ("quality classifier", keep_good_quality),
    ("near-duplicates", keep_one_of_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("secrets", redact_secrets),
    ("source mix", mix_by_source),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents; each result is written below the shared folder and read by the next stage."""
    docs, out = table(spark, folder, "documents"), new_run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES, 1):
        path = f"{out}/stage-{number}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
