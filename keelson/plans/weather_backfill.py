"""Fetching the weather that vessels met and that no stored response covers yet."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.operators.weather import pending_weather_requests
from keelson.plans.storage import is_written
from keelson.plans.weather_load import weather_load
from keelson.session import stored
from keelson.sources.weather_fetch import default_transport, fetch_weather


def weather_backfill(
    spark: SparkSession,
    clean: DataFrame,
    responses: DataFrame,
    hosts: dict[str, str],
    out_dir: str,
    transport: Callable[[str], tuple[int, str]] = default_transport,
) -> DataFrame:
    """Request all weather still missing for ``clean`` pings, and rebuild the hourly weather table.

    Each day and cell is requested once per variable, from that variable's host.
    Every answer is added to ``{out_dir}/responses`` as received; together with
    ``responses`` these are the log of what was asked, so a rerun requests only
    what failed or is new, and nothing otherwise.  Returns
    ``{out_dir}/weather_hourly`` as stored.
    """
    answers = f"{out_dir}/responses"

    def known() -> DataFrame:
        if not is_written(spark, answers):
            return responses
        return responses.unionByName(spark.read.parquet(answers).select(*responses.columns))

    before = known()
    pending = stored(pending_weather_requests(clean, before), "weather-requests")
    if not pending.isEmpty():
        last_id = before.agg(F.coalesce(F.max("response_id"), F.lit(0))).first()[0]
        numbered = fetch_weather(pending, hosts, transport).withColumn(
            "response_id", F.lit(last_id) + 1 + F.monotonically_increasing_id())
        numbered.write.mode("append").parquet(answers)
    return weather_load(spark, known(), out_dir)
