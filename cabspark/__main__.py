"""Run one job over a data folder: ``python -m cabspark JOB DATA_DIR [--out PATH] [--show N]``.

The result is written as Parquet to ``--out`` when given, else its first rows
are printed. ``python -m cabspark --list`` names every job.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from cabspark.plans import loading, maps, run_reports, storage_reports, streams, trip_reports

MODULES = (loading, trip_reports, maps, run_reports, storage_reports, streams)


def jobs() -> dict:
    """Every public ``job(spark, data_dir, ...)`` function of the job modules, by name."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            sig = inspect.signature(fn)
            if list(sig.parameters)[:2] == ["spark", "data_dir"] and "DataFrame" in str(sig.return_annotation):
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="cabspark", description="Run a cabspark job over a data folder.")
    parser.add_argument("job", nargs="?", help="job name, for example load_and_enrich or heatmap_grid")
    parser.add_argument("data_dir", nargs="?", help="folder holding the input tables")
    parser.add_argument("--out", help="write the result as Parquet here")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    parser.add_argument("--master", default="local[*]", help="Spark master for a local run")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        print("\n".join(sorted(available)))
        return 0
    if args.job not in available or not args.data_dir:
        parser.error(f"unknown job or missing data folder; choose from: {', '.join(sorted(available))}")
    from cabspark.session import build_session

    spark = build_session(args.master)
    result = available[args.job](spark, args.data_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
