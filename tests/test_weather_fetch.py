"""Weather requests against a made-up host."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from keelson.sources.weather_fetch import SOURCES, fetch_weather


def test_requests_of_one_day_are_shared_by_all_tasks(spark):
    day, variable = dt.date(2024, 1, 15), next(iter(SOURCES))
    requests = spark.createDataFrame(
        [(day, variable, lat, lon) for lat in range(20) for lon in range(20)],
        "req_date date, variable string, req_latitude bigint, req_longitude bigint",
    )
    got = fetch_weather(requests, {variable: "http://host.invalid"}, lambda url: (200, "{}"), max_parallel=8)
    per_task = [r["count"] for r in got.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(per_task) == 400 and len(per_task) == 8 and max(per_task) < 100
