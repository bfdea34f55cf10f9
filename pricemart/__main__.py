"""Run one named job from the command line.

    python -m pricemart <job> <data-folder> [--out PATH] [--show N]

Without ``--out`` the first rows are printed; with it the result is written
as Parquet to PATH (which must not exist yet). ``python -m pricemart --list``
prints the job names.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pricemart.plans import jobs


def job_names() -> list[str]:
    return sorted(name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
                  if not name.startswith("_") and fn.__module__ == jobs.__name__
                  and list(inspect.signature(fn).parameters)[:2] == ["spark", "folder"])


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="pricemart", description="Run a pricemart job over a data folder.")
    parser.add_argument("job", nargs="?", help="job name, see --list")
    parser.add_argument("folder", nargs="?", help="folder holding <table>.parquet inputs")
    parser.add_argument("--out", help="write the result as Parquet to this new folder")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    parser.add_argument("--master", help="Spark master, e.g. local[8]; default: the environment's")
    parser.add_argument("--list", action="store_true", help="list the job names and exit")
    args = parser.parse_args(argv)
    names = job_names()
    if args.list:
        for name in names:
            doc = (getattr(jobs, name).__doc__ or "").strip().splitlines()
            print(f"{name:38s} {doc[0] if doc else ''}")
        return 0
    if not args.job or not args.folder:
        parser.error("a job and a data folder are required")
    if args.job not in names:
        parser.error(f"unknown job {args.job!r}; see --list")
    from pricemart.session import build_session
    spark = build_session(args.master)
    result = getattr(jobs, args.job)(spark, args.folder)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
