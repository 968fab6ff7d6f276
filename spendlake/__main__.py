"""Command line: run a load, the notice stream, or a report.

    python -m spendlake load   --tables DIR --lake DIR [--day YYYY-MM-DD | --file-id N ...]
    python -m spendlake load   --files DIR --lake DIR [--day YYYY-MM-DD]
    python -m spendlake stream --tables DIR --lake DIR --notices DIR --checkpoint DIR
    python -m spendlake report NAME --tables DIR [--out DIR] [--show N]

Spark settings come from spark-submit or the environment; set
`spark.checkpoint.dir` to a shared folder on a cluster.
"""

import argparse
import datetime as dt
import sys

from pyspark.sql import SparkSession

from spendlake.plans import files, spend, staging, summary

REPORT_MODULES = (files, spend, summary, staging)


def _report(name: str):
    for module in REPORT_MODULES:
        fn = getattr(module, name, None)
        if callable(fn) and not name.startswith("_"):
            return fn
    raise SystemExit(f"unknown report: {name}")


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="spendlake", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)

    load_p = sub.add_parser("load", help="load pending drops into a lake and publish a summary")
    drops = load_p.add_mutually_exclusive_group(required=True)
    drops.add_argument("--tables", help="folder with the landing tables")
    drops.add_argument("--files", help="folder with CSV drops in YYYY/MM/DD folders")
    load_p.add_argument("--lake", required=True, help="lake root")
    scope = load_p.add_mutually_exclusive_group()
    scope.add_argument("--day", type=dt.date.fromisoformat, help="load one ingestion day")
    scope.add_argument("--file-id", type=int, nargs="+", help="load these object versions")

    stream_p = sub.add_parser("stream", help="process every notice file now in a folder, then stop")
    stream_p.add_argument("--tables", required=True)
    stream_p.add_argument("--lake", required=True)
    stream_p.add_argument("--notices", required=True, help="folder notice files arrive in")
    stream_p.add_argument("--checkpoint", required=True)
    stream_p.add_argument("--files-per-batch", type=int, default=None)

    report_p = sub.add_parser("report", help="run one report over the landing tables")
    report_p.add_argument("name")
    report_p.add_argument("--tables", required=True)
    report_p.add_argument("--out", help="write the report as Parquet here")
    report_p.add_argument("--show", type=int, default=20, help="rows to print when not writing")

    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"spendlake-{args.command}").getOrCreate()
    try:
        if args.command == "load":
            from spendlake.plans.load import load_csv_folder, load_folder

            run, source = (load_csv_folder, args.files) if args.files else (load_folder, args.tables)
            report = run(spark, source, args.lake, day=args.day, file_ids=args.file_id)
            print(
                f"version={report.version} files_loaded={report.files_loaded} "
                f"days={len(report.days)} incremental={report.incremental} report={report.report_path}"
            )
        elif args.command == "stream":
            from spendlake.streaming.landed import run_until_caught_up

            run_until_caught_up(
                spark, args.notices, args.tables, args.lake, args.checkpoint, args.files_per_batch
            )
        else:
            df = _report(args.name)(spark, args.tables)
            if args.out:
                df.write.mode("overwrite").parquet(args.out)
            else:
                df.show(args.show, truncate=False)
    finally:
        spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
