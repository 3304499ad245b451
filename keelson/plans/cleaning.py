"""Build the clean ping table every rule reads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from keelson.operators.clean import clean_pings, validation_report
from keelson.plans.storage import write_partitions, write_table


def clean_pings_build(spark: SparkSession, pings: DataFrame, out_dir: str) -> DataFrame:
    """Validate, then clean ``pings`` into ``{out_dir}/clean_pings`` partitioned by ais_date.

    The validation report is written first (``{out_dir}/validation_report``).
    Only the dates present in the input are replaced, so rerunning a date
    replaces it without duplicates.  Returns the clean table as stored.
    """
    write_table(validation_report(pings), f"{out_dir}/validation_report")
    clean_path = f"{out_dir}/clean_pings"
    write_partitions(clean_pings(pings), clean_path, "ais_date")
    return read_clean(spark, clean_path)


def read_clean(spark: SparkSession, path: str) -> DataFrame:
    """The stored clean table with its columns in table order."""
    df = spark.read.parquet(path)
    cols = [c for c in df.columns if c != "ais_date"]
    head, tail = cols[:17], cols[17:]
    return df.select(*head, df["ais_date"].cast("date").alias("ais_date"), *tail)
