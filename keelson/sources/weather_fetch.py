"""Requesting hourly weather for the (day, cell) keys pings need, one task per batch of requests.

Wind comes from the archive host and visibility from the historical
forecast host; one request covers one day at one 0.25-degree cell centre.
Responses are returned with their status and body, in the layout of the
stored response table, so they are appended to it before any use.
"""

from __future__ import annotations

import datetime as dt
import json
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Source label of the host that serves each hourly variable (the hosts' URLs are configuration).
SOURCES = {"windspeed_10m": "archive", "visibility": "historical_forecast"}

RESPONSE_SCHEMA = (
    "source string, variable string, req_latitude double, req_longitude double, req_start_date string, "
    "req_end_date string, http_status int, fetched_at timestamp_ntz, body string"
)


def request_url(host: str, latitude: float, longitude: float, start: str, end: str, variable: str) -> str:
    """The GET URL of one hourly request."""
    query = urllib.parse.urlencode({
        "latitude": latitude, "longitude": longitude, "start_date": start, "end_date": end, "hourly": variable,
    })
    return f"{host}?{query}"


def default_transport(url: str, timeout_s: float = 60.0) -> tuple[int, str]:
    """(status, body) of a GET request; HTTP errors return their status and body."""
    try:
        with urllib.request.urlopen(url, timeout=timeout_s) as resp:
            return resp.status, resp.read().decode("utf-8")
    except urllib.error.HTTPError as exc:
        return exc.code, exc.read().decode("utf-8", errors="replace")


def _fetch(transport, hosts: dict[str, str]) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = []
            for rec in pdf.itertuples(index=False):
                source, host = SOURCES[rec.variable], hosts[rec.variable]
                day = rec.req_date.isoformat()
                url = request_url(host, rec.req_latitude, rec.req_longitude, day, day, rec.variable)
                try:
                    status, body = transport(url)
                except (urllib.error.URLError, OSError) as exc:
                    status, body = 0, json.dumps({"error": True, "reason": f"{type(exc).__name__}: {exc}"})
                out.append((source, rec.variable, rec.req_latitude, rec.req_longitude, day, day, int(status),
                            dt.datetime.now(dt.timezone.utc).replace(tzinfo=None), body))
            yield pd.DataFrame(out, columns=[c.split(" ")[0] for c in RESPONSE_SCHEMA.split(", ")])
    return run


def fetch_weather(
    requests: DataFrame,
    hosts: dict[str, str],
    transport: Callable[[str], tuple[int, str]] = default_transport,
    max_parallel: int = 8,
) -> DataFrame:
    """Issue each (req_date, cell, variable) request and return the raw responses.

    ``requests`` has the columns of the pending request list (req_date,
    variable, req_latitude, req_longitude); ``hosts`` maps each variable to
    the base URL of its host.  ``max_parallel`` tasks share the requests,
    which bounds the load on the hosts; one busy day is shared like many.
    """
    rows = requests.select("req_date", "variable", "req_latitude", "req_longitude").repartition(
        max_parallel, "req_date", "variable", "req_latitude", "req_longitude")
    return rows.mapInPandas(_fetch(transport, hosts), RESPONSE_SCHEMA).withColumn(
        "fetched_at", F.col("fetched_at").cast("timestamp_ntz"))
