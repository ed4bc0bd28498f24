"""Command line: run one report over an extract.

    python -m roadlens --extract DIR --analysis analytics_code_3 --output DIR
    python -m roadlens --config report.json
    spark-submit --py-files roadlens.zip roadlens/__main__.py --config report.json

``--config`` names a JSON file with ``input`` (``inputpath`` plus a file name
per table key: ``units``, ``person``, ``charges``, ``damages``, ``endorse``,
``restrict``), ``output_path`` and ``analytics_code``.  The report folder
``<output>/<analytics_code>`` is replaced with one header CSV file.
"""

from __future__ import annotations

import argparse
import json
import sys

from pyspark.sql import SparkSession

from roadlens.plans import reports


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="roadlens", description="Run one crash report.")
    parser.add_argument("--config", help="JSON report configuration")
    parser.add_argument("--extract", help="extract folder with one file per table")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv"], help="extract file format")
    parser.add_argument("--analysis", choices=reports.ANALYSIS_CODES, help="analysis code")
    parser.add_argument("--output", help="report output folder")
    args = parser.parse_args(argv)

    if args.config:
        with open(args.config) as fh:
            config = json.load(fh)
    elif args.extract and args.analysis and args.output:
        config = None
    else:
        parser.error("give --config, or --extract, --analysis and --output")

    spark = SparkSession.builder.appName("roadlens-report").getOrCreate()
    if config is not None:
        rows = reports.run_configured_report(spark, config)
    else:
        tables = reports.extract_tables(spark, args.extract, args.analysis, args.format)
        rows = reports.run_report(spark, tables, args.analysis, args.output)
    rows.show(truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
