"""Command line: load one day's landing files unless already loaded, then report how dirty it is.

    python -m keelson day-profile --tables DIR --date 2024-01-15 --out DIR
    spark-submit --py-files keelson.zip keelson/__main__.py day-profile --tables DIR --date 2024-01-15 --out DIR

``--tables`` holds the landing lines and the load ledger as Parquet; the
report is written to ``--out`` as Parquet and printed.
"""

from __future__ import annotations

import argparse
import datetime as dt

from pyspark.sql import SparkSession

from keelson.plans.ingest import landing_day_profile
from keelson.plans.storage import write_table
from keelson.sources import tables as T


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="keelson", description="AIS data jobs")
    sub = parser.add_subparsers(dest="command", required=True)
    day = sub.add_parser("day-profile", help="load a day's landing files unless loaded, then profile them")
    day.add_argument("--tables", required=True, help="folder of the input Parquet tables")
    day.add_argument("--date", required=True, type=dt.date.fromisoformat, help="day to load, YYYY-MM-DD")
    day.add_argument("--out", required=True, help="output folder (ledger, loaded pings, report)")
    args = parser.parse_args(argv)

    spark = (SparkSession.builder.appName("keelson-day-profile")
             .config("spark.ui.enabled", "false").getOrCreate())
    report = landing_day_profile(
        spark, T.ais_csv_lines(spark, args.tables), T.load_log(spark, args.tables), args.date.isoformat(), args.out)
    write_table(report, f"{args.out}/day_profile/ais_date={args.date.isoformat()}")
    spark.read.parquet(f"{args.out}/day_profile/ais_date={args.date.isoformat()}").orderBy(
        "section", "item").show(100, truncate=False)


if __name__ == "__main__":
    main()
