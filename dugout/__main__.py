"""Run one job from the command line and write its result as Parquet.

    python -m dugout dugout.plans.tracking.ingest_tracking_files_job /data/raw /data/out/decisions
    python -m dugout dugout.plans.launches.widget_metrics_rollup_job /data/raw /data/out/metrics \\
        --arg as_of="2025-10-01 00:00:00"

The job is named by its import path; it receives the session and the raw
input folder, plus any ``--arg name=value`` keyword arguments.
"""

from __future__ import annotations

import argparse
import importlib

from dugout.session import build_session


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="python -m dugout", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="import path of a job function, e.g. dugout.plans.tracking.ingest_tracking_files_job")
    parser.add_argument("folder", help="folder holding the raw input tables")
    parser.add_argument("out", help="folder to write the job's result to (Parquet, replaced)")
    parser.add_argument("--arg", action="append", default=[], help="keyword argument name=value for the job")
    parser.add_argument("--master", default=None, help="Spark master (default: from the environment)")
    args = parser.parse_args(argv)
    module_name, _, func_name = args.job.rpartition(".")
    job = getattr(importlib.import_module(module_name), func_name)
    kwargs = dict(a.split("=", 1) for a in args.arg)
    spark = build_session(master=args.master, app_name=f"dugout {func_name}")
    job(spark, args.folder, **kwargs).write.mode("overwrite").parquet(args.out)


if __name__ == "__main__":
    main()
