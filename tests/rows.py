"""Builders for small hand-made ping, port and weather rows (all values are made up for the tests)."""

from __future__ import annotations

import datetime as dt

from keelson.schemas import AIS_COLUMNS, AIS_SCHEMA

T0 = dt.datetime(2024, 1, 15, 12, 0, 0)


def ping(mmsi=366000001, t=0, lat=10.0, lon=20.0, sog=5.0, cog=90.0, heading=90.0, name="TEST VESSEL",
         imo="IMO1234567", callsign="TEST1", vtype=70, status=0, length=100.0, width=20.0, draft=5.0,
         cargo=70, tclass="A", ts=None):
    """One ping; ``t`` is seconds after a fixed start time."""
    when = ts if ts is not None else (None if t is None else T0 + dt.timedelta(seconds=t))
    return (mmsi, when, lat, lon, sog, cog, heading, name, imo, callsign, vtype, status,
            length, width, draft, cargo, tclass)


def pings_df(spark, rows):
    return spark.createDataFrame(rows, AIS_SCHEMA)


PORT_SCHEMA = (
    "port_number bigint, region_name string, main_port_name string, alternate_port_name string, "
    "country_code string, latitude double, longitude double, harbor_size string, harbor_type string, "
    "shelter_afforded string, channel_depth_m double, max_vessel_length_m double, last_updated date"
)


def port(number, name, lat, lon, size="Medium"):
    return (number, "TEST REGION", name, None, "XX", lat, lon, size, " ", " ", None, None, None)


def ports_df(spark, rows):
    return spark.createDataFrame(rows, PORT_SCHEMA)


__all__ = ["AIS_COLUMNS", "T0", "ping", "pings_df", "port", "ports_df"]
