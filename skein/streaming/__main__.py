"""Command line for the streaming jobs.

    python -m skein.streaming word_count_stream --landing IN --output OUT --checkpoint CP
    python -m skein.streaming flow_totals_stream --landing IN --output TOTALS --rejects REJ --checkpoint CP
    python -m skein.streaming hourly_traffic_stream --landing IN --output HOURS --state ST --checkpoint CP

Without ``--trigger`` a run takes what has landed and stops; with, e.g.,
``--trigger "1 minute"`` it keeps running and starts a batch every minute.
"""

from __future__ import annotations

import argparse
import sys

from skein.session import build_session
from skein.streaming import jobs

NEEDS = {
    "word_count_stream": ("output",),
    "distinct_lines_stream": ("output",),
    "flow_totals_stream": ("output", "rejects"),
    "hourly_traffic_stream": ("output", "state"),
    "inverted_index_merge": ("output",),
    "flow_ingest_incremental": ("output", "rejects"),
}


def start(spark, args):
    """Start the streaming job named by ``args.job`` with the given folders."""
    common = {"trigger": args.trigger, "max_files_per_trigger": args.max_files_per_trigger}
    if args.job == "word_count_stream":
        return jobs.word_count_stream(spark, args.landing, args.output, args.checkpoint, fmt=args.format, **common)
    if args.job == "distinct_lines_stream":
        return jobs.distinct_lines_stream(spark, args.landing, args.output, args.checkpoint, fmt=args.format, **common)
    if args.job == "flow_totals_stream":
        return jobs.flow_totals_stream(spark, args.landing, args.output, args.rejects, args.checkpoint, **common)
    if args.job == "hourly_traffic_stream":
        return jobs.hourly_traffic_stream(spark, args.landing, args.output, args.state, args.checkpoint, **common)
    if args.job == "inverted_index_merge":
        return jobs.inverted_index_merge(spark, args.landing, args.output, args.checkpoint, **common)
    return jobs.flow_ingest_incremental(spark, args.landing, args.output, args.rejects, args.checkpoint, **common)


def main(argv: list[str] | None = None) -> int:
    """Parse the command line, run the job until it stops, and return its exit status."""
    parser = argparse.ArgumentParser(prog="python -m skein.streaming", description="Run an incremental job on Spark.")
    parser.add_argument("job", choices=sorted(NEEDS))
    parser.add_argument("--landing", required=True, help="folder that receives new files")
    parser.add_argument("--checkpoint", required=True, help="progress folder; reuse it to resume")
    parser.add_argument("--output", required=True, help="result table or folder")
    parser.add_argument("--rejects", help="table for malformed lines (traffic jobs)")
    parser.add_argument("--state", help="folder for open hours (hourly traffic)")
    parser.add_argument("--format", default="parquet", choices=["parquet", "text"], help="landing file format")
    parser.add_argument("--trigger", help='processing-time trigger such as "1 minute"; default: run once')
    parser.add_argument("--max-files-per-trigger", type=int, dest="max_files_per_trigger")
    parser.add_argument("--master", help="Spark master, e.g. local[8]; default from spark-submit")
    args = parser.parse_args(argv)
    missing = [n for n in NEEDS[args.job] if getattr(args, n) is None]
    if missing:
        parser.error(f"{args.job} needs --{' --'.join(missing)}")

    spark = build_session(args.master, app_name=f"skein-{args.job}")
    query = start(spark, args)
    query.awaitTermination()
    return 1 if query.exception() is not None else 0


if __name__ == "__main__":
    sys.exit(main())
