"""Command-line entry point for the batch jobs, for use with ``spark-submit``.

    spark-submit -m barsight refresh --bars s3a://bucket/raw/ --format csv \\
        --database market_metrics --root s3a://bucket/results

Jobs: ``refresh`` (all three metric tables from one read), or one of
``average_daily_return``, ``highest_average_traded_value``,
``most_volatile_stock``.  ``--bars`` is a folder of CSV files with a header row
(``--format csv``; ``--infer`` guesses column types like the original jobs) or
a Parquet dataset of bars.
"""

from __future__ import annotations

import argparse
import logging
import sys

from pyspark.sql import SparkSession

from barsight.plans import metrics as M
from barsight.sources.bar_files import read_bars_csv
from barsight.sources.catalog import Workspace

JOBS = {
    "refresh": M.refresh_metrics,
    "average_daily_return": M.publish_average_daily_return,
    "highest_average_traded_value": M.publish_highest_average_traded_value,
    "most_volatile_stock": M.publish_most_volatile_stock,
}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="barsight", description="Daily bar metric jobs on Spark")
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("--bars", required=True, help="folder of bar CSV files, or a Parquet dataset")
    parser.add_argument("--format", choices=["csv", "parquet"], default="csv")
    parser.add_argument("--infer", action="store_true", help="guess CSV column types from the data")
    parser.add_argument("--date-format", default=None, help="Spark datetime pattern of the CSV Date column")
    parser.add_argument("--database", required=True)
    parser.add_argument("--root", required=True, help="folder (any Hadoop URI) for the table data")
    args = parser.parse_args(argv)

    logging.basicConfig(level=logging.INFO, format="%(asctime)s - %(levelname)s - %(message)s")
    spark = SparkSession.builder.appName(f"barsight-{args.job}").getOrCreate()
    if args.format == "csv":
        bars = read_bars_csv(spark, args.bars, infer=args.infer, date_format=args.date_format)
    else:
        bars = spark.read.parquet(args.bars)
    result = JOBS[args.job](bars, Workspace(args.database, args.root))
    result.show(truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
