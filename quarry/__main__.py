"""Run one job and write its result as Parquet.

    python -m quarry JOB DATA_DIR OUTPUT [--mode overwrite|errorifexists] [--tables FOLDER]
    python -m quarry --list

DATA_DIR holds the raw tables as ``<name>.parquet``. The session comes from the
environment (spark-defaults, ``PYSPARK_SUBMIT_ARGS`` or a running context). With
``--tables``, a job keeps its tables in that folder and continues from what is there.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from quarry.plans import chess, flowers, forecast, irradiance, meters, solar, tariffs, tennis, weather
from quarry.streaming import jobs as streaming_jobs

MODULES = (solar, forecast, tariffs, meters, irradiance, tennis, chess, weather, flowers, streaming_jobs)


def available_jobs() -> dict:
    """Public functions of the job modules that need only ``(spark, data_dir)`` and
    return a DataFrame."""
    jobs = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            sig = inspect.signature(fn)
            required = [p for p in sig.parameters.values() if p.default is inspect.Parameter.empty]
            if [p.name for p in required] == ["spark", "data_dir"] and sig.return_annotation in ("DataFrame", "'DataFrame'"):
                jobs[name] = fn
    return jobs


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m quarry", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("output", nargs="?")
    parser.add_argument("--mode", default="errorifexists", choices=["overwrite", "errorifexists"])
    parser.add_argument("--tables", help="folder in which the job keeps its tables from run to run")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    jobs = available_jobs()
    if args.list:
        print("\n".join(sorted(jobs)))
        return 0
    if not (args.job and args.data_dir and args.output) or args.job not in jobs:
        parser.error(f"give JOB DATA_DIR OUTPUT; JOB is one of: {', '.join(sorted(jobs))}")
    kept = {}
    if args.tables:
        if "folder" not in inspect.signature(jobs[args.job]).parameters:
            parser.error(f"{args.job} keeps no tables between runs")
        kept["folder"] = args.tables
    spark = SparkSession.builder.appName(f"quarry-{args.job}").getOrCreate()
    result = jobs[args.job](spark, args.data_dir, **kept)
    result.write.mode(args.mode).parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
