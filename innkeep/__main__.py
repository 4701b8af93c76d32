"""Command line: run one job over a folder of source tables.

    python -m innkeep <job> <source_dir> [--master local[8]] [--out folder] [--rows 20]
        [--start 2024-01-01] [--end 2024-12-31] [--property NAME]... [--top 10]
        [--mode full|incremental]

Without ``--out`` the first rows are printed; with it the result is written
as Parquet to that (new) folder. Dates, properties and ``--top`` filter the
dashboard jobs, ``--mode`` is for ``governed_run``. ``python -m innkeep --list`` names the jobs.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import sys

from innkeep import jobs
from innkeep.operators.filters import ReportFilter
from innkeep.session import build_session

_HELPERS = {"sources", "derived", "store_for", "fresh_store", "stream_store", "loaded_warehouse"}


def job_names() -> list[str]:
    return sorted(name for name, fn in vars(jobs).items()
                  if callable(fn) and not name.startswith("_") and name not in _HELPERS
                  and getattr(fn, "__module__", "") == jobs.__name__
                  and list(inspect.signature(fn).parameters)[:2] == ["spark", "source_dir"])


def job_options(job: str, args: argparse.Namespace) -> dict:
    """The chosen filter or load mode, as far as given; a job that takes none is an error."""
    given = {name: value for name, value in {
        "start_date": args.start, "end_date": args.end, "names": tuple(args.property or ()), "n": args.top,
    }.items() if value}
    options = {"chosen": ReportFilter(**given)} if given else {}
    if args.mode:
        options["mode"] = args.mode
    unknown = options.keys() - inspect.signature(getattr(jobs, job)).parameters.keys()
    if unknown:
        raise ValueError(f"{job} takes no {' or '.join('filter' if u == 'chosen' else u for u in sorted(unknown))}")
    return options


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="innkeep", description="Run one warehouse job.")
    parser.add_argument("job", nargs="?")
    parser.add_argument("source_dir", nargs="?")
    parser.add_argument("--master", default=None)
    parser.add_argument("--out", default=None)
    parser.add_argument("--rows", type=int, default=20)
    parser.add_argument("--start", type=dt.date.fromisoformat)
    parser.add_argument("--end", type=dt.date.fromisoformat)
    parser.add_argument("--property", action="append")
    parser.add_argument("--top", type=int)
    parser.add_argument("--mode", choices=["full", "incremental"])
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    names = job_names()
    if args.list or not args.job:
        print("\n".join(names))
        return 0
    if args.job not in names or not args.source_dir:
        parser.error(f"unknown job {args.job!r} or missing source_dir; see --list")
    try:
        options = job_options(args.job, args)
    except ValueError as error:
        parser.error(str(error))
    spark = build_session(args.master)
    result = getattr(jobs, args.job)(spark, args.source_dir, **options)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.rows, truncate=False)
    spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
