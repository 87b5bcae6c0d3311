"""Command line: run the daily ETL or publish the daily table.

    python -m airshed etl --input s3a://bucket/raw --output s3a://bucket/daily
    python -m airshed publish --table s3a://bucket/daily --target s3a://bucket/published
    spark-submit --py-files airshed.zip airshed/__main__.py etl --input ... --output ...

The session comes from the environment (``spark-submit`` settings or a local
default); it is not stopped here, so an embedding application keeps it.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="airshed", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    run = sub.add_parser("etl", help="raw CSV feeds -> daily table partitioned by year/month")
    run.add_argument("--input", required=True, help="raw folder holding the feed CSV files")
    run.add_argument("--output", required=True, help="daily table folder; replaced as a whole")
    run.add_argument("--rejects", help="optional folder for the lines cleaning drops")
    pub = sub.add_parser("publish", help="copy a daily table to a target prefix, replacing it")
    pub.add_argument("--table", required=True)
    pub.add_argument("--target", required=True)
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"airshed {args.command}").getOrCreate()
    if args.command == "etl":
        from airshed.plans.etl import daily_etl_from_csv

        rows = daily_etl_from_csv(spark, args.input, args.output, args.rejects).count()
        print(f"daily table written to {args.output}: {rows} rows")
    else:
        from airshed.sources.store import publish_daily, read_daily

        rows = publish_daily(spark, read_daily(spark, args.table), args.target)
        print(f"published {rows} rows to {args.target}")
    return 0


if __name__ == "__main__":
    sys.exit(main())
