"""Command line: ``python -m vinrecon <command>`` (or through ``spark-submit``).

Commands:

* ``daily``      one reconciliation run with durable state, optionally with the audit report;
* ``multi-day``  every feed file of the feed table reconciled in date order;
* ``stream``     run feed files as they land under a folder, then stop when idle: ';' files give a corrected
  feed, a backup and an audit report each, Parquet files the corrected rows;
* ``job``        any job of ``vinrecon.jobs`` by name, written as Parquet or CSV.
"""

from __future__ import annotations

import argparse
from datetime import date

from . import jobs as _jobs_package
from .plans.daily import run_daily
from .plans.reconcile import DEFAULT_LOOKBACK_DAYS, reconcile_files, write_runs
from .schemas import FEED_COLUMNS
from .session import build_session
from .sources.feed_csv import read_feed
from .sources.tables import ReconcileInputs, load_master_tables, load_reconcile_inputs

_JOB_MODULES = ("backlog", "feed", "identity", "masters", "outreach", "quality", "reconcile")


def find_job(name: str):
    """The job function called ``name`` in one of the job modules."""
    import importlib

    for module_name in _JOB_MODULES:
        module = importlib.import_module(f"{_jobs_package.__name__}.{module_name}")
        job = getattr(module, name, None)
        if callable(job) and not name.startswith("_"):
            return job
    raise SystemExit(f"no job named {name!r}")


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="vinrecon")
    parser.add_argument("--master", default=None, help="Spark master; leave unset under spark-submit")
    sub = parser.add_subparsers(dest="command", required=True)

    daily = sub.add_parser("daily")
    daily.add_argument("--tables", required=True)
    daily.add_argument("--state", required=True)
    daily.add_argument("--run-id", required=True)
    daily.add_argument("--as-of", required=True, type=date.fromisoformat)
    daily.add_argument("--days", type=int, default=DEFAULT_LOOKBACK_DAYS)
    daily.add_argument("--feed", help="a ';' feed file or folder instead of the survey_feed table")
    daily.add_argument("--multi-line", action="store_true", help="the feed has line breaks inside quotes")
    daily.add_argument("--report", action="store_true", help="also build the audit report")

    multi = sub.add_parser("multi-day")
    multi.add_argument("--tables", required=True)
    multi.add_argument("--out", required=True)
    multi.add_argument("--days", type=int, default=DEFAULT_LOOKBACK_DAYS)

    stream = sub.add_parser("stream")
    stream.add_argument("--tables", required=True)
    stream.add_argument("--landing", required=True)
    stream.add_argument("--state", required=True)
    stream.add_argument("--format", choices=("csv", "parquet"), default="csv")
    stream.add_argument("--days", type=int, default=DEFAULT_LOOKBACK_DAYS)
    stream.add_argument("--max-files", type=int, default=64)
    stream.add_argument("--multi-line", action="store_true", help="the feed files have line breaks inside quotes")

    job = sub.add_parser("job")
    job.add_argument("name")
    job.add_argument("--tables", required=True)
    job.add_argument("--out", required=True)
    job.add_argument("--format", choices=("csv", "parquet"), default="parquet")

    args = parser.parse_args(argv)
    spark = build_session(f"vinrecon-{args.command}", master=args.master)

    if args.command == "daily":
        inputs = load_reconcile_inputs(spark, args.tables)
        if args.feed:
            inputs = ReconcileInputs(read_feed(spark, args.feed, FEED_COLUMNS, args.multi_line), inputs.backlog, inputs.deliveries,
                                     inputs.resend_requests)
        masters = load_master_tables(spark, args.tables) if args.report else None
        done = run_daily(spark, inputs, args.state, args.run_id, args.as_of, args.days, masters=masters)
        print(("replayed " if done.replayed else "committed ") + args.run_id)
    elif args.command == "multi-day":
        inputs = load_reconcile_inputs(spark, args.tables)
        result = reconcile_files(inputs.feed, inputs.backlog, inputs.deliveries, inputs.resend_requests, args.days)
        write_runs(result, args.out)
    elif args.command == "stream":
        inputs = load_reconcile_inputs(spark, args.tables)
        if args.format == "csv":
            from .streaming.delivery import deliver_stream

            deliver_stream(spark, args.landing, args.state, inputs.backlog, inputs.deliveries, inputs.resend_requests,
                           load_master_tables(spark, args.tables), args.days, args.max_files, args.multi_line)
        else:
            from .streaming.reconcile import reconcile_stream

            reconcile_stream(spark, args.landing, inputs.feed.schema, args.state, inputs.backlog, inputs.deliveries,
                             inputs.resend_requests, args.days, max_files_per_trigger=args.max_files)
    elif args.command == "job":
        out = find_job(args.name)(spark, args.tables)
        writer = out.write.mode("overwrite")
        if args.format == "csv":
            writer.option("header", "true").csv(args.out)
        else:
            writer.parquet(args.out)


if __name__ == "__main__":
    main()
