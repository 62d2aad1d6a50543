"""Command line.

File-to-file jobs::

    python -m skein <job> <input folder> <output folder> [--lenient] [--rejects DIR]

Queries over a folder of parquet tables of raw lines, written as parquet or explained::

    python -m skein query <name> <tables folder> <output folder>
    python -m skein query <name> <tables folder> --explain
"""

from __future__ import annotations

import argparse
import sys

from skein.jobs import JOBS, PARSING_JOBS
from skein.operators.records import LENIENT, STRICT
from skein.plans import corpus, grades, numbers, pairs, traffic
from skein.session import build_session

PLAN_MODULES = (corpus, numbers, grades, pairs, traffic)


def plan_names() -> list[str]:
    """Names of the table queries: the public functions of ``(spark, tables_dir)`` in the plan modules."""
    names = set()
    for module in PLAN_MODULES:
        for name, value in vars(module).items():
            if callable(value) and not name.startswith("_") and getattr(value, "__module__", "") == module.__name__:
                names.add(name)
    return sorted(names)


def run_query(argv: list[str]) -> int:
    """``query <name> <tables> [<output>] [--explain]``: run one table query."""
    parser = argparse.ArgumentParser(prog="python -m skein query", description="Run a query over parquet tables.")
    parser.add_argument("name", choices=plan_names())
    parser.add_argument("tables", help="folder holding <table>.parquet")
    parser.add_argument("output", nargs="?", help="new output folder for the result as parquet")
    parser.add_argument("--explain", action="store_true", help="print the physical plan instead of running")
    parser.add_argument("--master", help="Spark master, e.g. local[8]; default from spark-submit")
    args = parser.parse_args(argv)
    if not args.explain and not args.output:
        parser.error("give an output folder, or --explain")
    spark = build_session(args.master, app_name=f"skein-{args.name}")
    fn = next(getattr(m, args.name) for m in PLAN_MODULES if hasattr(m, args.name))
    df = fn(spark, args.tables)
    if args.explain:
        df.explain("formatted")
    else:
        df.write.mode("errorifexists").parquet(args.output)
        print(args.output)
    return 0


def run_job(argv: list[str]) -> int:
    """``<job> <input> <output> [--lenient] [--rejects DIR]``: run one file-to-file job."""
    parser = argparse.ArgumentParser(prog="python -m skein", description="Run a file-to-file text job on Spark.")
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("input", help="folder (or file) of text files to read")
    parser.add_argument("output", help="new output folder; must not exist")
    parser.add_argument("--lenient", action="store_true", help="leave malformed lines out instead of failing")
    parser.add_argument("--rejects", help="folder for malformed lines in lenient mode (default <output>_rejects)")
    parser.add_argument("--master", help="Spark master, e.g. local[8]; default from spark-submit")
    args = parser.parse_args(argv)

    spark = build_session(args.master, app_name=f"skein-{args.job}")
    job = JOBS[args.job]
    if args.job in PARSING_JOBS:
        out = job(spark, args.input, args.output, on_error=LENIENT if args.lenient else STRICT, rejects=args.rejects)
    else:
        if args.lenient or args.rejects:
            parser.error(f"{args.job} does not parse numbers; --lenient and --rejects do not apply")
        out = job(spark, args.input, args.output)
    print(out)
    return 0


def main(argv: list[str] | None = None) -> int:
    """Dispatch to a table query (first word ``query``) or a file-to-file job."""
    argv = list(sys.argv[1:] if argv is None else argv)
    if argv and argv[0] == "query":
        return run_query(argv[1:])
    return run_job(argv)


if __name__ == "__main__":
    sys.exit(main())
