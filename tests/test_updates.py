"""Weather backfill and new port editions on small made-up tables."""

from __future__ import annotations

import json
import tempfile
import urllib.parse

from keelson.operators.clean import clean_pings
from keelson.operators.flags import flagged_events, rule_flags
from keelson.operators.ports import prepare_ports
from keelson.operators.weather import VISIBILITY, WIND, pending_weather_requests, weather_response_load
from keelson.plans.port_edition import port_edition_update, start_port_flags
from keelson.plans.weather_backfill import weather_backfill
from keelson.sources import tables as T
from tests.rows import ping, pings_df, port, ports_df

HOSTS = {WIND: "http://wind.invalid", VISIBILITY: "http://visibility.invalid"}


def answer(url: str) -> tuple[int, str]:
    """A made-up host: one value for all hours; it has no visibility for the second day."""
    address = urllib.parse.urlparse(url)
    q = dict(urllib.parse.parse_qsl(address.query))
    assert address.netloc == f"{'wind' if q['hourly'] == WIND else 'visibility'}.invalid"
    if q["hourly"] == VISIBILITY and q["start_date"].endswith("16"):
        return 400, '{"error":true}'
    times = [f"{q['start_date']}T{h:02}:00" for h in range(24)]
    return 200, json.dumps({"hourly": {"time": times, q["hourly"]: [7.0] * 24}})


def refuse(url: str) -> tuple[int, str]:
    raise AssertionError(f"requested again: {url}")


def test_backfill_requests_each_day_and_cell_once(spark, sf0001):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    pings = clean_pings(pings_df(spark, [ping(t=t, lat=10.1, lon=lon) for t in (0, 60, 7200) for lon in (20.1, 30.1)] + [ping(t=86400)]))
    none = T.weather_responses(spark, sf0001).limit(0)
    hourly = weather_backfill(spark, pings, none, HOSTS, out, answer)
    assert hourly.where(f"{WIND} = 7").count() == 3 * 24 and hourly.where(f"{VISIBILITY} = 7").count() == 2 * 24
    answers = spark.read.parquet(f"{out}/responses")
    assert answers.count() == answers.select("response_id").distinct().count() == 6
    left = pending_weather_requests(pings, answers)
    assert [(r.variable, r.req_date.day) for r in left.collect()] == [(VISIBILITY, 16)]
    # Only what failed is requested again; a run without anything pending makes no request.
    n_hours = weather_backfill(spark, pings, none, HOSTS, out, lambda url: answer(url.replace("2024-01-16", "2024-01-15"))).count()
    assert spark.read.parquet(f"{out}/responses").count() == 7
    first_day = pings.where("BaseDateTime < '2024-01-16'")
    assert weather_backfill(spark, first_day, none, HOSTS, out, refuse).count() == n_hours


def test_port_rules_store_no_previous_positions(spark):
    # Made-up pings of one vessel that passes a made-up port.
    clean = clean_pings(pings_df(spark, [ping(t=600 * i, lon=19.9 + 0.02 * i) for i in range(11)]))
    ports = prepare_ports(ports_df(spark, [port(1, "TEST PORT", 10.0, 20.0)]))
    flags = rule_flags(clean, ports, None, ["loitering", "port_pass"])
    assert [(r["anomaly_type"], r["LAT"]) for r in flags.collect()] == [("port_pass", 10.0)]
    tracks = [path for path in flags.inputFiles() if "port-tracks" in path]
    assert spark.read.parquet(*tracks).schema["prev"].dataType.names == ["BaseDateTime", "port_number"]
