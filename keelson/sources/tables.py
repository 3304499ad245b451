"""Access to the stored Parquet tables of one data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored under ``base_dir``."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def ais_pings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Loaded position reports, one row per received report, never cleaned."""
    return read_table(spark, base_dir, "ais_pings")


def ais_csv_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Landing CSV files not yet loaded, as (path, line_no, line) rows."""
    return read_table(spark, base_dir, "ais_csv_lines")


def ports(spark: SparkSession, base_dir: str) -> DataFrame:
    """The port index."""
    return read_table(spark, base_dir, "ports")


def weather_responses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored HTTP responses of the two hourly weather hosts."""
    return read_table(spark, base_dir, "weather_responses")


def load_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ingestion ledger: one row per load attempt of a daily archive."""
    return read_table(spark, base_dir, "load_log")


def flag_reviews(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reviewers' verdicts on anomalies, each for one vessel id, anomaly type and time span."""
    return read_table(spark, base_dir, "flag_reviews")
