"""Weather response checks and flattening on made-up bodies."""

from __future__ import annotations

import datetime as dt

from keelson.operators import weather as W

SCHEMA = ("response_id bigint, source string, variable string, req_latitude double, req_longitude double, "
          "req_start_date string, req_end_date string, http_status int, fetched_at timestamp_ntz, body string")
T = dt.datetime(2024, 2, 1)


def _resp(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def _body(times, var, values, units=True):
    import json
    b = {"latitude": 1.0, "longitude": 2.0, "hourly": {"time": times, var: values}}
    if units:
        b["hourly_units"] = {"time": "iso8601", var: "km/h"}
    return json.dumps(b)


def test_checks_and_flattening(spark):
    # Bodies are made up for the test.
    day = [f"2024-01-15T{h:02d}:00" for h in range(24)]
    rows = [
        (1, "archive", "windspeed_10m", 10.125, 20.125, "2024-01-15", "2024-01-15", 200, T, _body(day, "windspeed_10m", list(range(24)))),
        (2, "archive", "windspeed_10m", 10.125, 20.125, "2024-01-15", "2024-01-15", 400, T, '{"error":true,"reason":"bad"}'),
        (3, "archive", "windspeed_10m", 10.125, 20.125, "2024-01-15", "2024-01-15", 200, T,
         _body([t.replace("2024-01-15", "2024-01-16") for t in day], "windspeed_10m", [1.0] * 24)),
        (4, "historical_forecast", "visibility", 10.125, 20.125, "2024-01-15", "2024-01-15", 200, T,
         _body(day, "windspeed_10m", [1.0] * 24)),
        (5, "historical_forecast", "visibility", 10.125, 20.125, "2024-01-15", "2024-01-15", 200, T,
         _body(day, "visibility", [None] * 23, units=False)),
        (6, "archive", "windspeed_10m", 10.125, 20.125, "2024-01-15", "2024-01-15", 200, T + dt.timedelta(hours=1),
         _body(day, "windspeed_10m", [50.0] * 24)),
    ]
    df = _resp(spark, rows)
    reasons = {r["response_id"]: r["reason"] for r in W.check_weather_dates(df).collect()}
    assert reasons == {1: None, 2: "http_error", 3: "wrong_dates", 4: "no_values", 5: None, 6: None}
    cov = {r["response_id"]: (r["n_hours"], r["n_filled"], r["populated"]) for r in W.weather_coverage(df).collect()}
    assert cov[5] == (23, 0, False) and cov[1] == (24, 24, True) and cov[2] == (0, 0, False)
    flat = W.parse_weather(df).where("response_id = 5").orderBy("position").collect()
    assert len(flat) == 24 and flat[-1]["value"] is None and flat[-1]["time"] == "2024-01-15T23:00"
    assert flat[0]["unit"] == "not returned"
    assert W.parse_weather(df).where("response_id = 2").count() == 0
    hourly = W.weather_response_load(df).orderBy("hour_ts").collect()
    assert len(hourly) == 24
    assert all(h["windspeed_10m"] == 50.0 for h in hourly)
    assert hourly[-1]["visibility"] is None and hourly[0]["cell_lat"] == 40


def test_round_to_hour_half_up(spark):
    from keelson.functions.timekeys import round_to_hour
    df = spark.createDataFrame([(dt.datetime(2024, 1, 15, 23, 29, 59),), (dt.datetime(2024, 1, 15, 23, 30, 0),)],
                               "ts timestamp_ntz")
    got = [r[0] for r in df.select(round_to_hour(df["ts"])).collect()]
    assert got == [dt.datetime(2024, 1, 15, 23, 0), dt.datetime(2024, 1, 16, 0, 0)]


def test_odd_values_spoil_only_themselves(spark):
    # A made-up response: a text entry beside the arrays, a bad value and a bad time.
    body = ('{"hourly": {"time": ["2024-01-08T00:00", "T99:00"], "windspeed_10m": ["n/a", 5.5], "model": "x"}}')
    row = (1, "archive", "windspeed_10m", 10.125, 20.125, "2024-01-08", "2024-01-08", 200, body)
    responses = spark.createDataFrame(
        [row], "response_id long, source string, variable string, req_latitude double, req_longitude double, "
               "req_start_date string, req_end_date string, http_status int, body string")
    got = [(r["time"], r["value"]) for r in W.parse_weather(responses).orderBy("position").collect()]
    assert got == [("2024-01-08T00:00", None), ("T99:00", 5.5)]
