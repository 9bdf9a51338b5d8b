"""Command line: run the batch load, or print the department and band summaries.

    python -m recordclean load --raw PATH [--csv] --clean PATH --rejects PATH [--log PATH] [--as-of DATE] [--run-ts TS]
    python -m recordclean summary --clean PATH

``spark-submit -m``-style use works the same way; the session comes from the launcher's
configuration (master, checkpoint folder, shuffle partitions).
"""

from __future__ import annotations

import argparse
import datetime as dt
import json
import sys

from pyspark.sql import SparkSession

from recordclean.operators.reports import dept_summary, salary_band_summary
from recordclean.plans.pipeline import DEFAULT_AS_OF, load_csv_extracts, run_load
from recordclean.sources.io import read_snapshot


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="recordclean")
    sub = parser.add_subparsers(dest="command", required=True)
    load = sub.add_parser("load", help="clean raw extracts, replace the clean table, append rejects")
    load.add_argument("--raw", required=True, help="raw extract: Parquet folder, or CSV files with --csv")
    load.add_argument("--csv", action="store_true", help="read the raw extract as header CSV")
    load.add_argument("--clean", required=True, help="clean table folder (replaced)")
    load.add_argument("--rejects", required=True, help="rejects table folder (appended)")
    load.add_argument("--log", default=None, help="run log table folder (one row appended)")
    load.add_argument("--as-of", default=DEFAULT_AS_OF.isoformat(), help="reporting date, yyyy-MM-dd")
    load.add_argument("--run-ts", default=None, help="run time stamped on rejects (default: now)")
    summary = sub.add_parser("summary", help="print department and pay band summaries of a clean table")
    summary.add_argument("--clean", required=True)
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName("recordclean").getOrCreate()
    if args.command == "load":
        run_ts = args.run_ts or dt.datetime.now().replace(microsecond=0).isoformat(sep=" ")
        options = {"as_of": dt.date.fromisoformat(args.as_of), "run_ts": run_ts, "log_path": args.log}
        if args.csv:
            report = load_csv_extracts(spark, args.raw, args.clean, args.rejects, **options)
        else:
            report = run_load(spark.read.parquet(args.raw), args.clean, args.rejects, **options)
        print(json.dumps(report.__dict__))
    else:
        clean = read_snapshot(spark, args.clean)
        dept_summary(clean).show(truncate=False)
        salary_band_summary(clean).show(truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
