"""Command line: ``python -m plateflow JOB SOURCE_DIR OUTPUT_DIR`` writes a job's result."""

from __future__ import annotations

import argparse

from plateflow.catalog import JOBS
from plateflow.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="plateflow")
    parser.add_argument("job", nargs="?", choices=sorted(JOBS))
    parser.add_argument("source_dir", nargs="?")
    parser.add_argument("output_dir", nargs="?")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        for name in sorted(JOBS):
            print(f"{name}: {(JOBS[name].__doc__ or '').strip().splitlines()[0]}")
        return
    if not (args.source_dir and args.output_dir):
        parser.error("JOB needs SOURCE_DIR and OUTPUT_DIR")
    spark = build_session(app_name=f"plateflow-{args.job}")
    JOBS[args.job](spark, args.source_dir).write.mode("errorifexists").parquet(args.output_dir)


if __name__ == "__main__":
    main()
