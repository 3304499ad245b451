"""The end-to-end anomaly detection run and the dashboard extracts read from it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from keelson.operators.flags import dashboard_fact, flag_map_points, flagged_events, flags_by_day, flags_by_type
from keelson.operators.ports import prepare_ports
from keelson.plans.cleaning import clean_pings_build
from keelson.plans.storage import write_table
from keelson.plans.weather_load import weather_load


def anomaly_detection_run(
    spark: SparkSession, pings: DataFrame, ports: DataFrame, responses: DataFrame, out_dir: str
) -> DataFrame:
    """Clean pings, load weather, apply the five rules and store one flagged-events table.

    Writes the validation report, the clean ping table, the hourly weather
    table and ``{out_dir}/flagged_events``.  The rules read the stored clean
    and weather tables, which cuts the lineage between the stages.
    """
    clean = clean_pings_build(spark, pings, out_dir)
    hourly = weather_load(spark, responses, out_dir)
    flags = flagged_events(clean, prepare_ports(ports), hourly)
    write_table(flags, f"{out_dir}/flagged_events")
    return spark.read.parquet(f"{out_dir}/flagged_events")


def dashboard_extracts(spark: SparkSession, flags: DataFrame, out_dir: str) -> DataFrame:
    """Write the map, daily and type extracts; return the dashboard fact table."""
    write_table(flag_map_points(flags), f"{out_dir}/flag_map_points")
    write_table(flags_by_day(flags), f"{out_dir}/flags_by_day")
    write_table(flags_by_type(flags), f"{out_dir}/flags_by_type")
    write_table(dashboard_fact(flags), f"{out_dir}/dashboard_fact")
    return spark.read.parquet(f"{out_dir}/dashboard_fact")
