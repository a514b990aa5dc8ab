"""Command line: run one job over a folder of raw tables, or the whole batch run.

    python -m conflux job processor_summary /data/raw            # print the result
    python -m conflux job merchant_totals /data/raw --output /out/merchant_totals.parquet
    python -m conflux run /landing /warehouse                     # CSV exports to report
"""

from __future__ import annotations

import argparse
import inspect

from conflux import jobs
from conflux.plans.end_to_end import run_pipeline
from conflux.session import build_session


def job_names() -> list[str]:
    """Public jobs of :mod:`conflux.jobs` taking (spark, raw_folder)."""
    names = []
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if name.startswith("_") or fn.__module__ != jobs.__name__:
            continue
        if list(inspect.signature(fn).parameters)[:2] == ["spark", "raw_folder"]:
            names.append(name)
    return sorted(names)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="conflux", description=__doc__.splitlines()[0])
    commands = parser.add_subparsers(dest="command", required=True)
    job = commands.add_parser("job", help="run one job over a folder of raw Parquet tables")
    job.add_argument("name", choices=job_names())
    job.add_argument("raw_folder")
    job.add_argument("--output", help="write the result as Parquet here instead of printing it")
    job.add_argument("--show", type=int, default=20, help="rows to print")
    run = commands.add_parser("run", help="load CSV exports, build marts, audit and report")
    run.add_argument("landing_folder")
    run.add_argument("output_root")
    args = parser.parse_args(argv)

    spark = build_session()
    if args.command == "job":
        result = getattr(jobs, args.name)(spark, args.raw_folder)
        if args.output:
            result.write.mode("overwrite").parquet(args.output)
        else:
            result.show(args.show, truncate=False)
    else:
        run_pipeline(spark, args.landing_folder, args.output_root).show(truncate=False)


if __name__ == "__main__":
    main()
