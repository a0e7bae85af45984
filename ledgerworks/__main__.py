"""Command line: run the staged job into a warehouse folder, or run one named job over a data folder.

    python -m ledgerworks run --raw RAW.parquet --warehouse DIR [--run-ts ISO] [--source-system NAME]
    python -m ledgerworks query NAME --data-dir DIR [--out DIR]
"""

from __future__ import annotations

import argparse
import datetime as dt
import json

from ledgerworks.config import RunContext
from ledgerworks.plans.stages import LedgerJob, StageOptions
from ledgerworks.session import build_session
from ledgerworks.sources.ledger import csv_load_typed, read_ledger
from ledgerworks.sources.tables import TableStore


def _run(args) -> None:
    spark = build_session(args.master, args.shuffle_partitions)
    run_ts = dt.datetime.fromisoformat(args.run_ts) if args.run_ts else dt.datetime.now().replace(microsecond=0)
    ctx = RunContext(run_ts=run_ts, source_system=args.source_system)
    opts = StageOptions(validation=args.validation, threshold=args.threshold, scores=args.scores)
    raw = (csv_load_typed if args.format == "csv" else read_ledger)(spark, args.raw)
    job = LedgerJob(spark, TableStore(spark, args.warehouse), ctx, opts)
    report = job.run(raw)
    counts = {r["table_name"]: r["row_count"] for r in job.row_counts(raw).collect()}
    print(json.dumps({"ran": report.ran, "skipped": report.skipped, "profiles": report.profiles,
                      "outcomes": report.reject_counts, "row_counts": counts}, default=str, indent=2))


def _query(args) -> None:
    from ledgerworks.plans import jobs
    spark = build_session(args.master, args.shuffle_partitions)
    fn = getattr(jobs, args.name, None)
    if fn is None or args.name.startswith("_"):
        raise SystemExit(f"unknown job {args.name}")
    df = fn(spark, args.data_dir)
    if args.out:
        df.write.mode("overwrite").parquet(args.out)
    else:
        df.show(args.rows, truncate=False)


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="ledgerworks")
    parser.add_argument("--master", default="local[*]")
    parser.add_argument("--shuffle-partitions", type=int, default=200)
    sub = parser.add_subparsers(dest="command", required=True)
    run = sub.add_parser("run", help="run cleaning, star schema, features and segments")
    run.add_argument("--raw", required=True)
    run.add_argument("--format", choices=("parquet", "csv"), default="parquet")
    run.add_argument("--warehouse", required=True)
    run.add_argument("--run-ts")
    run.add_argument("--source-system", default="PAYSIM")
    run.add_argument("--validation", choices=("full", "basic"), default="full")
    run.add_argument("--threshold", choices=("tile", "quantile"), default="tile")
    run.add_argument("--scores", choices=("ntile", "qcut"), default="ntile")
    run.set_defaults(func=_run)
    query = sub.add_parser("query", help="run one named job over a folder of ledger tables")
    query.add_argument("name")
    query.add_argument("--data-dir", required=True)
    query.add_argument("--out")
    query.add_argument("--rows", type=int, default=20)
    query.set_defaults(func=_query)
    args = parser.parse_args(argv)
    args.func(args)


if __name__ == "__main__":
    main()
