"""Run one job from the command line and write its result.

    python -m parcelforge JOB TABLES_DIR OUTPUT [--format parquet|csv|tsv] [--master URL] [--state DIR]
    python -m parcelforge --list
"""

from __future__ import annotations

import argparse
import inspect
import sys

from parcelforge import jobs
from parcelforge.session import STATE_SETTING, build_session
from parcelforge.sources.delimited import COMMA, TAB, write_delimited


def available_jobs() -> dict:
    """Public functions of `parcelforge.jobs` taking (spark, tables_dir)."""
    return {name: fn for name, fn in vars(jobs).items()
            if inspect.isfunction(fn) and not name.startswith("_") and fn.__module__ == jobs.__name__
            and list(inspect.signature(fn).parameters) == ["spark", "tables_dir"]}


def main(argv=None) -> int:
    """List the jobs, or run one and write its result."""
    parser = argparse.ArgumentParser(prog="python -m parcelforge", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("output", nargs="?")
    parser.add_argument("--format", choices=("parquet", "csv", "tsv"), default="parquet")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]")
    parser.add_argument("--state", default=None,
                        help="folder that keeps issued account numbers from run to run")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    known = available_jobs()
    if args.list:
        for name, fn in sorted(known.items()):
            print(f"{name}: {(inspect.getdoc(fn) or '').splitlines()[0] if inspect.getdoc(fn) else ''}")
        return 0
    if not (args.job and args.tables_dir and args.output) or args.job not in known:
        parser.error("give a known JOB (see --list), TABLES_DIR and OUTPUT")
    spark = build_session(args.master)
    if args.state:
        spark.conf.set(STATE_SETTING, args.state)
    result = known[args.job](spark, args.tables_dir)
    if args.format == "parquet":
        result.write.parquet(args.output)
    else:
        write_delimited(result, args.output, COMMA if args.format == "csv" else TAB)
    return 0


if __name__ == "__main__":
    sys.exit(main())
