"""Column layouts of the AIS ping table and its companions."""

from __future__ import annotations

from pyspark.sql import types as T

# The 17 columns of a daily AIS file, in file order, with their Spark types.
AIS_FIELDS: list[tuple[str, T.DataType]] = [
    ("MMSI", T.LongType()),
    ("BaseDateTime", T.TimestampNTZType()),
    ("LAT", T.DoubleType()),
    ("LON", T.DoubleType()),
    ("SOG", T.DoubleType()),
    ("COG", T.DoubleType()),
    ("Heading", T.DoubleType()),
    ("VesselName", T.StringType()),
    ("IMO", T.StringType()),
    ("CallSign", T.StringType()),
    ("VesselType", T.IntegerType()),
    ("Status", T.IntegerType()),
    ("Length", T.DoubleType()),
    ("Width", T.DoubleType()),
    ("Draft", T.DoubleType()),
    ("Cargo", T.IntegerType()),
    ("TransceiverClass", T.StringType()),
]

AIS_COLUMNS: list[str] = [name for name, _ in AIS_FIELDS]
AIS_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in AIS_FIELDS])

# A ping is identified by vessel, time and position; two positions in the
# same second are two pings.
PING_KEY: list[str] = ["MMSI", "BaseDateTime", "LAT", "LON"]
PING_REST: list[str] = [c for c in AIS_COLUMNS if c not in PING_KEY]

# What the anomaly rules read of a clean ping.
RULE_COLUMNS: list[str] = [*PING_KEY, "SOG", "VesselType", "VesselName"]

# Track order inside one vessel: time, then position as a tie-breaker.
TRACK_ORDER: list[str] = ["BaseDateTime", "LAT", "LON"]

# Columns of the flagged-events table shared by every anomaly rule.
FLAG_COLUMNS: list[str] = [
    "anomaly_type", "MMSI", "event_ts", "end_ts", "LAT", "LON",
    "VesselType", "near_port", "port_name", "context",
]

# Anomaly type names, in rule order.
ANOMALY_TYPES: list[str] = [
    "dark_gap", "loitering", "speed_inconsistency", "identity_inconsistency", "port_pass",
]
