"""Command line: ``spark-submit -m accesslens`` or ``python -m accesslens``.

    python -m accesslens --output OUT [--n N] [--format parquet|csv] INPUT [INPUT ...]

Reads the raw log files or folders given as INPUT (plain or gzip), writes
parsed records, the quarantine of rejected lines and the daily top-N report
under OUT, and prints the report.  Without ``--n``, N comes from the Spark
setting ``spark.accesslens.topN`` (default 10).
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from accesslens.plans.job import run_daily_top_n_job
from accesslens.session import remove_staged


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="accesslens", description="Daily top-N URLs and visitors of access logs")
    parser.add_argument("inputs", nargs="+", help="log files or folders, plain or .gz")
    parser.add_argument("--output", required=True, help="folder for records, quarantine and report")
    parser.add_argument("--n", type=int, default=None, help="ranks to keep (default: spark.accesslens.topN or 10)")
    parser.add_argument("--format", choices=["parquet", "csv"], default="parquet")
    parser.add_argument("--show", action="store_true", help="print every report row")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("accesslens-daily-top-n").getOrCreate()
    report = run_daily_top_n_job(spark, args.inputs, args.output, args.n, args.format)
    if args.show:
        report.show(report.count(), truncate=False)
    remove_staged(spark)


if __name__ == "__main__":
    main()
