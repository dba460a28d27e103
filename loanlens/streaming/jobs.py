"""Streaming jobs: landing, ledger state, label arrival, click activity and score monitoring.

Each job streams a delivered table and folds every micro-batch into a
current-state table (see ``runtime``), from which it returns the result.
Results do not depend on arrival order: where a later delivery must win, the
winner is chosen by ``ingested_at``, not by the order of batches.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.functions import delinquency as dq
from loanlens.functions import parsing as pz
from loanlens.plans import ledger, silver
from loanlens.plans.feed_quality import LATE_AFTER_DAYS, SECONDS_PER_DAY
from loanlens.sources import feeds, warehouse
from loanlens.streaming import runtime

MONTH = "snapshot_date"


# --- landing ----------------------------------------------------------------------------


def land_feed_stream(spark: SparkSession, feed_path: str, source_name: str, root: str, max_files: int | None = None) -> None:
    """Land a feed stream: valid rows in their month of the bronze table, as batches land them, other rows set aside."""
    stream = feeds.as_text(feeds.normalize_names(runtime.file_stream(spark, feed_path, max_files))).select(
        "*", F.current_timestamp().alias("ingestion_timestamp"), F.lit(source_name).alias("source_file")
    )
    valid = pz.is_strict_date(MONTH)
    for part, rows, by in (("landed", stream.where(valid), [MONTH]), ("set_aside", stream.where(~valid), [])):
        runtime.append_until_drained(rows, f"{part}_{source_name}", warehouse.join_path(root, part), warehouse.join_path(root, f"_checkpoint_{part}"), by)


def stream_bronze_landing(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Land the four feeds as streams; per feed and month, rows landed and late rows."""
    root = work_dir or warehouse.new_run_dir(spark, "stream_landing")
    out = []
    for short, table in feeds.FEEDS.items():
        out_dir = warehouse.join_path(root, short)
        land_feed_stream(spark, feeds.table_path(data_dir, table), table, out_dir)
        landed = spark.read.parquet(f"{out_dir}/landed")
        month = F.col(MONTH).cast("date")
        late = pz.seconds_after_midnight_utc("ingested_at", month) > LATE_AFTER_DAYS * SECONDS_PER_DAY
        out.append(
            landed.groupBy(month.alias(MONTH)).agg(
                F.count(F.lit(1)).alias("n_rows"), F.count(F.when(late, True)).alias("n_late")
            ).select(F.lit(short).alias("feed"), MONTH, "n_rows", "n_late")
        )
    return reduce(lambda a, b: a.unionByName(b), out)


# --- ledger state --------------------------------------------------------------------------


def ledger_stream(spark: SparkSession, data_dir: str, max_files: int | None = None) -> DataFrame:
    """Silver ledger lines as they arrive."""
    return silver.clean_ledger(runtime.file_stream(spark, feeds.table_path(data_dir, "lms_feed"), max_files), keep=["ingested_at"])


def stream_ledger_state(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Upsert ledger lines by (loan, month) as they stream in; return one current row per loan."""
    current = runtime.fold_stream(spark, ledger_stream(spark, data_dir), "ledger_state", ledger.merge_current_state, work_dir)
    return current.select(*ledger.CURRENT_STATE_COLS, "n_versions")


# --- labels ---------------------------------------------------------------------------------


def merge_labels(state: DataFrame | None, lines: DataFrame) -> DataFrame:
    """Merge six-month ledger lines into the label state: per loan its latest line and when each label first arrived."""
    label, arrived = dq.default_flag("dpd", ledger.LABEL_DPD), F.col("ingested_at")
    rows = lines.where(F.col("mob") == ledger.LABEL_MOB).select(
        "loan_id",
        F.struct("ingested_at", "overdue_amt", label.alias("label"), "customer_id", MONTH).alias("latest"),
        arrived.alias("first_seen"),
        F.when(label == 1, arrived).alias("first_one"),
        F.when(label == 0, arrived).alias("first_zero"),
    )
    if state is not None:
        rows = rows.unionByName(state)
    return rows.groupBy("loan_id").agg(
        F.max("latest").alias("latest"), *[F.min(c).alias(c) for c in ("first_seen", "first_one", "first_zero")]
    )


def stream_label_arrival(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Upsert each loan's label as its six-month line arrives, revised when a re-sent line changes it."""
    current = runtime.fold_stream(spark, ledger_stream(spark, data_dir), "label_arrival", merge_labels, work_dir)
    other_first = F.when(F.col("latest.label") == 1, F.col("first_zero")).otherwise(F.col("first_one"))
    return current.select(
        "loan_id",
        F.col("latest.customer_id").alias("customer_id"),
        F.col(f"latest.{MONTH}").alias(MONTH),
        F.col("latest.label").cast("int").alias("label"),
        "first_seen",
        F.coalesce(other_first < F.col("latest.ingested_at"), F.lit(False)).alias("revised"),
    )


# --- clickstream activity ----------------------------------------------------------------------


def merge_click_counts(state: DataFrame | None, clicks: DataFrame) -> DataFrame:
    """Merge click rows into the rows per month and customer; a hot account is one counter, combined map-side."""
    rows = clicks.where(pz.is_strict_date(MONTH)).select(pz.strict_date(MONTH).alias(MONTH), "customer_id", F.lit(1).cast("long").alias("k"))
    if state is not None:
        rows = rows.unionByName(state)
    return rows.groupBy(MONTH, "customer_id").agg(F.sum("k").alias("k"))


def stream_click_activity(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Monthly click activity kept current as rows stream in, with the busiest account's share."""
    clicks = runtime.file_stream(spark, feeds.table_path(data_dir, "click_feed"))
    current = runtime.fold_stream(spark, clicks, "click_activity", merge_click_counts, work_dir)
    per_month = current.groupBy(MONTH).agg(
        F.sum("k").alias("n_rows"),
        F.count(F.lit(1)).alias("n_customers"),
        F.min(F.struct((-F.col("k")).alias("neg_k"), F.col("customer_id"))).alias("top"),
    )
    return per_month.select(
        MONTH,
        F.col("n_rows").cast("long").alias("n_rows"),
        F.col("n_customers").cast("long").alias("n_customers"),
        F.col("top.customer_id").alias("top_customer"),
        F.round(-F.col("top.neg_k") / F.col("n_rows"), 4).alias("top_share"),
    )


# --- score monitoring -----------------------------------------------------------------------------

SCORE_IDENTITY = ["customer_id", "loan_id", MONTH, "prediction", "probability", "model_name", "training_date"]


def merge_score_totals(state: DataFrame | None, scores: DataFrame) -> DataFrame:
    """Merge scores into the totals per month and model."""
    rows = scores.select(
        MONTH,
        "model_name",
        "training_date",
        F.lit(1).cast("long").alias("n_predictions"),
        F.col("prediction").cast("long").alias("s_pred"),
        # Scores carry four decimals: summing them as decimals keeps the mean exact
        # whatever order the micro-batches arrive in.
        F.col("probability").cast("decimal(28,4)").alias("s_prob"),
    )
    if state is not None:
        rows = rows.unionByName(state)
    return rows.groupBy(MONTH, "model_name").agg(
        F.max("training_date").alias("training_date"),
        F.sum("n_predictions").alias("n_predictions"),
        F.sum("s_pred").alias("s_pred"),
        F.sum("s_prob").cast("decimal(28,4)").alias("s_prob"),
    )


def stream_score_monitor(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Volume and predicted default rate per scored month and model, reruns counted once."""
    scores = runtime.file_stream(spark, feeds.table_path(data_dir, feeds.SCORES))
    # Reruns repeat every column but scored_at; Spark's state store remembers each score.
    current = runtime.fold_stream(spark, scores.dropDuplicates(SCORE_IDENTITY), "score_monitor", merge_score_totals, work_dir)
    return current.select(
        MONTH,
        "model_name",
        "training_date",
        F.col("n_predictions").cast("long").alias("n_predictions"),
        F.round(F.col("s_pred") / F.col("n_predictions"), 4).alias("predicted_default_rate"),
        F.round(F.col("s_prob") / F.col("n_predictions"), 4).cast("double").alias("mean_probability"),
    )
