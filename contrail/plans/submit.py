"""Run a report job or a load from the command line, for spark-submit.

    spark-submit --py-files contrail.zip contrail/plans/submit.py base --input IN --output OUT
    spark-submit --py-files contrail.zip contrail/plans/submit.py optimized --input IN --output OUT --partitions 8 --k 10
    spark-submit --py-files contrail.zip contrail/plans/submit.py full --input IN --output OUT
    spark-submit --py-files contrail.zip contrail/plans/submit.py ingest --input IN --output TABLE

Prints one JSON line with the row count, wall seconds and written folders, and
writes the same to --log when given. A failure raises, so the process exits
with an error status. Executor size and other resources are spark-submit
settings.
"""

from __future__ import annotations

import argparse
import json
import sys
import time

from pyspark.sql import SparkSession

from contrail.plans import jobs
from contrail.sources.ingest import ingest


def parse_args(argv: list[str]) -> argparse.Namespace:
    parser = argparse.ArgumentParser(prog="contrail-submit")
    parser.add_argument("job", choices=["base", "optimized", "full", "ingest"])
    parser.add_argument("--input", required=True, nargs="+", help="CSV files or folders, or a Parquet table")
    parser.add_argument("--output", required=True, help="report root, or the table to land")
    parser.add_argument("--format", default="csv", choices=["csv", "parquet", "lines"])
    parser.add_argument("--partitions", type=int, default=8, help="part files of the per-airline report; 0 for none")
    parser.add_argument("--k", type=int, default=10, help="number of busiest routes")
    parser.add_argument("--log", help="file to write the JSON summary to")
    return parser.parse_args(argv)


def run(spark: SparkSession, args: argparse.Namespace) -> dict:
    source = args.input if len(args.input) > 1 else args.input[0]
    if args.job == "ingest":
        started = time.time()
        landed = ingest(spark, source, args.output)
        return {"job": "ingest", "row_count": landed.count(), "seconds": round(time.time() - started, 3),
                "folders": {"flights": args.output}}
    partitions = args.partitions or None
    if args.job == "base":
        result = jobs.base_report(spark, source, args.output, fmt=args.format)
    elif args.job == "optimized":
        result = jobs.optimized_report(
            spark, source, args.output, partitions, args.k, fmt=args.format
        )
    else:
        result = jobs.full_report(spark, source, args.output, partitions, args.k, fmt=args.format)
    return {"job": args.job, "row_count": result.row_count, "seconds": round(result.seconds, 3),
            "folders": result.folders}


def main(argv: list[str] | None = None) -> dict:
    args = parse_args(sys.argv[1:] if argv is None else argv)
    spark = SparkSession.builder.appName(f"contrail-{args.job}").getOrCreate()
    spark.sparkContext.setLogLevel("WARN")
    summary = run(spark, args)
    line = json.dumps(summary)
    print(line)
    if args.log:
        with open(args.log, "w", encoding="utf-8") as f:
            f.write(line + "\n")
    return summary


if __name__ == "__main__":
    main()
