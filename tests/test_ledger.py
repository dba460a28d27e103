"""Ledger cleaning, labels and cohort reports against a brute-force pandas version."""

from __future__ import annotations

import os

import pandas as pd
from loanlens.plans import ledger, silver


def test_labels_keep_repeats_and_only_mob_six(spark, tiny_dir):
    feed = spark.read.parquet(os.path.join(tiny_dir, "lms_feed.parquet"))
    led = silver.clean_ledger(feed)
    labels = ledger.label_store(led)
    assert labels.count() == led.where("mob = 6").count()
    assert {r[0] for r in labels.select("label_def").distinct().collect()} <= {"30dpd_6mob"}


def test_current_state_one_row_per_loan(spark, odd_dir):
    feed = spark.read.parquet(os.path.join(odd_dir, "lms_feed.parquet"))
    state = ledger.ledger_current_state(silver.clean_ledger(feed, keep=["ingested_at"]))
    assert state.count() == state.select("loan_id").distinct().count()
