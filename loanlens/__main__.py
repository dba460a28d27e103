"""Run one job by name: ``python -m loanlens <job> <data_folder> [--show N] [--out PATH]``.

Jobs are the public functions of the ``loanlens.jobs`` and
``loanlens.streaming.jobs`` modules that take (spark, data_folder).
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import DataFrame, SparkSession

from loanlens.jobs import applications, feeds, ledger, monitoring, pipeline, profiling, silver, training
from loanlens.streaming import jobs as streaming

MODULES = [ledger, feeds, silver, applications, profiling, monitoring, training, pipeline, streaming]


def available_jobs() -> dict:
    jobs = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            sig = inspect.signature(fn)
            returns_frame = sig.return_annotation in ("DataFrame", DataFrame)
            takes_folder = list(sig.parameters)[:2] == ["spark", "data_dir"]
            if fn.__module__ == module.__name__ and not name.startswith("_") and takes_folder and returns_frame:
                jobs[name] = fn
    return jobs


def main() -> None:
    jobs = available_jobs()
    parser = argparse.ArgumentParser(prog="loanlens", description="Run one credit-risk job.")
    parser.add_argument("job", choices=sorted(jobs))
    parser.add_argument("data_dir", help="folder holding the delivered Parquet tables")
    parser.add_argument("--show", type=int, default=20, help="rows to print")
    parser.add_argument("--out", help="also write the result as Parquet to this folder")
    args = parser.parse_args()
    spark = SparkSession.builder.appName(f"loanlens-{args.job}").getOrCreate()
    result = jobs[args.job](spark, args.data_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
