"""Hourly weather: checking stored responses, flattening them and fusing them with pings.

Responses are stored raw (one JSON body per request for one day at one
0.25-degree cell centre).  They are parsed with ``from_json`` into a map of
arrays, checked against their own timestamps, reduced to one response per
request key and exploded to one row per (hour, cell).  Pings reach weather
through an equi-join on (rounded hour, cell); the hourly table has one row
per key, so pings are never multiplied.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelson.functions.geo import CELL_DEG, cell_centre, cell_index
from keelson.functions.timekeys import round_to_hour

# The two hourly variables and the host each comes from.
WIND = "windspeed_10m"
VISIBILITY = "visibility"
WEATHER_VARIABLES = [WIND, VISIBILITY]
# A gap is weather-explained at wind of at least this many km/h ...
HIGH_WIND_KMH = 50.0
# ... or visibility of at most this many metres.
LOW_VISIBILITY_M = 1000.0

# Each hourly entry stays JSON text at first: one that is not an array then spoils no other.
_BODY_SCHEMA = "struct<hourly: map<string, string>, hourly_units: map<string, string>>"


def parsed(responses: DataFrame) -> DataFrame:
    """Add ``times``, ``values`` (empty arrays when missing), ``has_values``, ``unit`` and ``reason``.

    The body is parsed once per response.  The result passes through a
    one-row generator so that filters on ``reason`` are applied to it rather
    than being rewritten into repeated JSON parses below it.
    """
    j = responses.select("*", F.from_json(F.col("body"), _BODY_SCHEMA).alias("_j"))
    hourly = F.col("_j.hourly")
    raw_values = F.from_json(F.try_element_at(hourly, F.col("variable")), "array<string>")
    times = F.from_json(F.try_element_at(hourly, F.lit("time")), "array<string>")
    fields = j.select(
        *responses.columns,
        F.coalesce(times, F.array().cast("array<string>")).alias("times"),
        F.coalesce(F.transform(raw_values, lambda v: v.try_cast("double")), F.array().cast("array<double>")).alias("values"),
        raw_values.isNotNull().alias("has_values"),
        F.coalesce(F.try_element_at(F.col("_j.hourly_units"), F.col("variable")), F.lit("not returned")).alias("unit"),
    )
    row = F.struct(*[F.col(c) for c in fields.columns], rejection_reason().alias("reason"))
    return fields.select(F.inline(F.array(row)))


def rejection_reason() -> Column:
    """First failing check of a parsed response, null when it is accepted."""
    wrong = F.exists(
        F.col("times"),
        lambda t: F.coalesce(
            (F.substring(t, 1, 10) < F.col("req_start_date")) | (F.substring(t, 1, 10) > F.col("req_end_date")),
            F.lit(False),
        ),
    )
    return (
        F.when(F.coalesce(F.col("http_status") != 200, F.lit(True)), F.lit("http_error"))
        .when(F.size("times") == 0, F.lit("no_times"))
        .when(wrong, F.lit("wrong_dates"))
        .when(~F.col("has_values"), F.lit("no_values"))
    )


def check_weather_dates(responses: DataFrame) -> DataFrame:
    """Accept or reject each response by its own timestamps, status and variable."""
    return parsed(responses).select("response_id", F.col("reason").isNull().alias("accepted"), "reason")


def parse_weather(responses: DataFrame) -> DataFrame:
    """One row per response and hour position: time, value and unit, with defaults."""
    p = parsed(responses)
    return p.select(
        "response_id", "variable", "unit",
        F.posexplode(F.arrays_zip(F.col("times").alias("time"), F.col("values").alias("value"))),
    ).select(
        "response_id",
        (F.col("pos") + 1).cast("int").alias("position"),
        "variable",
        F.col("col.time").alias("time"),
        F.col("col.value").alias("value"),
        "unit",
    )


def weather_coverage(responses: DataFrame) -> DataFrame:
    """Hours populated per response, with the first six values and three times."""
    p = parsed(responses)
    filled = F.array_compact(F.col("values"))
    return p.select(
        "response_id", "variable",
        F.size("values").cast("int").alias("n_hours"),
        F.size(filled).cast("int").alias("n_filled"),
        (F.size(filled) >= 1).alias("populated"),
        F.slice(filled, 1, 6).alias("sample_values"),
        F.slice(F.col("times"), 1, 3).alias("sample_times"),
    )


def accepted_responses(responses: DataFrame) -> DataFrame:
    """Accepted responses keyed by cell, one per (variable, cell, requested dates).

    Among repeats of one request the latest ``fetched_at`` wins, then the
    larger ``response_id``.
    """
    p = parsed(responses).where(F.col("reason").isNull())
    p = p.withColumn("cell_lat", cell_index(F.col("req_latitude"))).withColumn(
        "cell_lon", cell_index(F.col("req_longitude")))
    return p.groupBy("variable", "cell_lat", "cell_lon", "req_start_date", "req_end_date").agg(
        F.max_by(
            F.struct("response_id", "fetched_at", "times", "values"),
            F.struct("fetched_at", "response_id"),
        ).alias("r")
    ).select(
        "variable", "cell_lat", "cell_lon", "req_start_date", "req_end_date",
        F.col("r.response_id").alias("response_id"),
        F.col("r.fetched_at").alias("fetched_at"),
        F.col("r.times").alias("times"),
        F.col("r.values").alias("values"),
    )


def rejected_responses(responses: DataFrame) -> DataFrame:
    """Responses that fail a check, with the reason, for the quarantine table."""
    return parsed(responses).where(F.col("reason").isNotNull()).select("response_id", "source", "variable", "req_latitude", "req_longitude",
             "req_start_date", "req_end_date", "http_status", "fetched_at", "reason")


def weather_response_load(responses: DataFrame) -> DataFrame:
    """One hourly row per (hour_ts, cell) with wind (km/h) and visibility (m)."""
    kept = accepted_responses(responses)
    hours = kept.select(
        "variable", "cell_lat", "cell_lon", "fetched_at", "response_id",
        F.posexplode(F.col("times")).alias("i", "time"),
        "values",
    ).select(
        "variable", "cell_lat", "cell_lon", "fetched_at", "response_id",
        F.col("time").try_cast("timestamp_ntz").alias("hour_ts"),
        F.try_element_at(F.col("values"), (F.col("i") + 1).cast("int")).alias("value"),
    ).where(F.col("hour_ts").isNotNull())
    # Overlapping requests for one cell may cover an hour twice: the latest response wins.
    def pick(var: str) -> Column:
        mine = F.col("variable") == var
        return F.max_by(F.when(mine, F.col("value")), F.when(mine, F.struct("fetched_at", "response_id")))

    return hours.groupBy("hour_ts", "cell_lat", "cell_lon").agg(
        pick(WIND).alias(WIND), pick(VISIBILITY).alias(VISIBILITY)
    )


def weather_keys(df: DataFrame, ts: str = "BaseDateTime", lat: str = "LAT", lon: str = "LON") -> DataFrame:
    """Add the weather key: hour_ts (nearest hour, half up), cell_lat, cell_lon."""
    return df.withColumns({
        "hour_ts": round_to_hour(F.col(ts)),
        "cell_lat": cell_index(F.col(lat)),
        "cell_lon": cell_index(F.col(lon)),
    })


def weather_cells(clean: DataFrame) -> DataFrame:
    """Distinct (hour_ts, cell) keys that clean pings visit, with their ping counts."""
    return weather_keys(clean).groupBy("hour_ts", "cell_lat", "cell_lon").agg(
        F.count(F.lit(1)).alias("n_pings"))


def join_weather(clean: DataFrame, hourly: DataFrame) -> DataFrame:
    """Every clean ping with its weather key and the wind and visibility of that key.

    A left equi-join on a unique key: exactly one row per ping.  Adaptive
    execution broadcasts the hourly side when its measured size is small
    and otherwise plans a sort-merge join (skewed keys are split).
    """
    keyed = weather_keys(clean.select("MMSI", "BaseDateTime", "LAT", "LON"))
    return keyed.join(hourly, ["hour_ts", "cell_lat", "cell_lon"], "left").select(
        "MMSI", "BaseDateTime", "LAT", "LON", "hour_ts", "cell_lat", "cell_lon", WIND, VISIBILITY
    )


def weather_join_coverage(joined: DataFrame) -> DataFrame:
    """Per date of hour_ts: pings with wind, visibility, both and neither."""
    w, v = F.col(WIND).isNotNull(), F.col(VISIBILITY).isNotNull()
    return joined.groupBy(F.to_date("hour_ts").alias("hour_date")).agg(
        F.count(F.lit(1)).alias("n_pings"),
        F.count_if(w).alias("n_with_wind"),
        F.count_if(v).alias("n_with_visibility"),
        F.count_if(w & v).alias("n_with_both"),
        F.count_if(~w & ~v).alias("n_with_neither"),
    )


def weather_class() -> Column:
    """'weather_explained' in high wind or low visibility, 'unexplained' when both are known and fine."""
    w, v = F.col(WIND), F.col(VISIBILITY)
    bad = F.coalesce(w >= HIGH_WIND_KMH, F.lit(False)) | F.coalesce(v <= LOW_VISIBILITY_M, F.lit(False))
    return (
        F.when(bad, F.lit("weather_explained"))
        .when(w.isNotNull() & v.isNotNull(), F.lit("unexplained"))
        .otherwise(F.lit("weather_unknown"))
    )


def rate_by_weather(events: DataFrame, hourly: DataFrame, ts: str = "event_ts") -> DataFrame:
    """Events with wind, visibility and weather class at their position and time ``ts``; none is removed."""
    keyed = weather_keys(events, ts=ts)
    j = keyed.join(hourly, ["hour_ts", "cell_lat", "cell_lon"], "left")
    return j.drop("hour_ts", "cell_lat", "cell_lon").withColumn("weather_class", weather_class())


def dark_gaps_weather(gaps: DataFrame, hourly: DataFrame) -> DataFrame:
    """Each gap rated by the weather at its start."""
    return rate_by_weather(gaps, hourly).select(
        "MMSI", "event_ts", "end_ts", "LAT", "LON", "gap_s", WIND, VISIBILITY, "weather_class")


def port_call_weather(calls: DataFrame, hourly: DataFrame) -> DataFrame:
    """Each port call rated by the weather at arrival."""
    return rate_by_weather(calls, hourly, ts="arrival_ts").select(
        "MMSI", "arrival_ts", "LAT", "LON", "departure_ts", "port_number", "port_name", "duration_s",
        WIND, VISIBILITY, "weather_class")


def pending_weather_requests(clean: DataFrame, responses: DataFrame) -> DataFrame:
    """(day, cell, variable) requests visited by clean pings without an accepted response."""
    needed = (
        weather_keys(clean.select("BaseDateTime", "LAT", "LON"))
        .select(F.to_date("hour_ts").alias("req_date"), "cell_lat", "cell_lon")
        .distinct()
        .select("*", F.explode(F.array(*[F.lit(v) for v in WEATHER_VARIABLES])).alias("variable"))
    )
    have = accepted_responses(responses).select(
        "variable", "cell_lat", "cell_lon",
        F.to_date("req_start_date").alias("d0"), F.to_date("req_end_date").alias("d1"),
    )
    cond = (
        (needed["variable"] == have["variable"]) & (needed["cell_lat"] == have["cell_lat"])
        & (needed["cell_lon"] == have["cell_lon"])
        & (needed["req_date"] >= have["d0"]) & (needed["req_date"] <= have["d1"])
    )
    missing = needed.join(have, cond, "left_anti")
    return missing.select(
        "req_date", "cell_lat", "cell_lon", "variable",
        cell_centre(F.col("cell_lat"), CELL_DEG).alias("req_latitude"),
        cell_centre(F.col("cell_lon"), CELL_DEG).alias("req_longitude"),
    )
