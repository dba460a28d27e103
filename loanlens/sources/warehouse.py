"""Where jobs keep the tables they write.

Jobs that land tables (bronze, silver, gold, monitoring) write below a shared
folder every executor can reach.  The cluster names that folder in
``spark.checkpoint.dir``; the same folder backs ``DataFrame.checkpoint()``,
which the iterative jobs use to cut lineage.  Only a session that runs on one
machine does without it; there a temporary folder serves.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder; fails loudly when none is configured."""
    sc = spark.sparkContext
    found = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)
    if not found:
        found = spark.conf.get("spark.checkpoint.dir", None)
    if not found and re.fullmatch(r"local(\[.*\])?", sc.master):
        found = tempfile.mkdtemp(prefix="run-")
        sc.setCheckpointDir(found)
    if not found:
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    return found.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` use the shared folder."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir(spark))


def join_path(root: str, *parts: str) -> str:
    return "/".join([root.rstrip("/"), *[p.strip("/") for p in parts]])


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job, below the shared folder."""
    return join_path(shared_dir(spark), "loanlens", f"{job}-{uuid.uuid4().hex[:12]}")
