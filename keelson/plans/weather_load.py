"""Load stored weather responses into the hourly weather table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from keelson.operators.weather import rejected_responses, weather_response_load
from keelson.plans.storage import write_table


def weather_load(spark: SparkSession, responses: DataFrame, out_dir: str) -> DataFrame:
    """Quarantine rejected responses with their reason, then write the hourly table.

    Writes ``{out_dir}/weather_rejected`` and ``{out_dir}/weather_hourly``;
    returns the hourly table as stored.
    """
    write_table(rejected_responses(responses), f"{out_dir}/weather_rejected")
    write_table(weather_response_load(responses), f"{out_dir}/weather_hourly")
    return spark.read.parquet(f"{out_dir}/weather_hourly")
