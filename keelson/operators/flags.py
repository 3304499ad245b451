"""The flagged-events table and everything read from it.

All five rules are mapped onto one schema (anomaly type, vessel, time,
position, vessel type, port context and a JSON context of rule-specific
columns) and unioned.  Dashboard extracts, shares and summaries are
aggregations over that table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelson.operators.ports import FLAT_RADIUS_KM, nearest_port
from keelson.operators.rules import (
    dark_gaps,
    identity_inconsistency,
    loitering,
    port_passes,
    port_tracks,
    speed_inconsistency,
)
from keelson.session import stored
from keelson.operators.weather import VISIBILITY, WIND, rate_by_weather
from keelson.schemas import ANOMALY_TYPES, FLAG_COLUMNS


def _as_flags(df: DataFrame, anomaly_type: str, context: list[str], end_ts: Column | None = None) -> DataFrame:
    return df.select(
        F.lit(anomaly_type).alias("anomaly_type"),
        "MMSI", "event_ts",
        (F.col("end_ts") if end_ts is None else end_ts).cast("timestamp_ntz").alias("end_ts"),
        "LAT", "LON", "VesselType",
        F.to_json(F.struct(*[F.col(c) for c in context])).alias("context"),
    )


def rule_flags(
    clean: DataFrame,
    prepared_ports: DataFrame,
    hourly_weather: DataFrame,
    types: list[str] | None = None,
) -> DataFrame:
    """Flags of the chosen rules (default: all five) before port context is attached."""
    types = ANOMALY_TYPES if types is None else types
    tracks = None
    if len(set(types) - {"identity_inconsistency"}) > 1:
        # These rules read the same located track neighbours: computed and stored once.
        tracks = port_tracks(clean, prepared_ports)
        # Of the next ping they read the time and the port alone.
        following = F.when(F.col("next").isNotNull(), F.struct("next.BaseDateTime", "next.port_number"))
        tracks = tracks.withColumn("next", following)
        if not {"dark_gap", "speed_inconsistency"} & set(types):
            # Only these two read where the previous ping was.
            before = F.when(F.col("prev").isNotNull(), F.struct("prev.BaseDateTime", "prev.port_number"))
            tracks = tracks.withColumn("prev", before)
        tracks = stored(tracks, "port-tracks")
    parts = []
    if "dark_gap" in types:
        gaps = rate_by_weather(dark_gaps(clean, pairs=tracks), hourly_weather)
        parts.append(_as_flags(gaps, "dark_gap", ["gap_s", WIND, VISIBILITY, "weather_class"]))
    if "loitering" in types:
        parts.append(_as_flags(loitering(clean, prepared_ports, tracks=tracks), "loitering", ["duration_s", "n_pings"]))
    if "speed_inconsistency" in types:
        parts.append(_as_flags(speed_inconsistency(clean, pairs=tracks), "speed_inconsistency",
                               ["prev_ts", "prev_lat", "prev_lon", "distance_km", "elapsed_s"], end_ts=F.lit(None)))
    if "identity_inconsistency" in types:
        parts.append(_as_flags(identity_inconsistency(clean), "identity_inconsistency", ["n_names", "names"],
                               end_ts=F.lit(None)))
    if "port_pass" in types:
        parts.append(_as_flags(port_passes(clean, prepared_ports, tracks=tracks), "port_pass",
                               ["port_number", "port_name", "min_sog"]))
    flags = parts[0]
    for p in parts[1:]:
        flags = flags.unionByName(p)
    return flags


def locate_flags(flags: DataFrame, prepared_ports: DataFrame, radius_km: float = FLAT_RADIUS_KM) -> DataFrame:
    """Attach ``near_port`` and ``port_name`` (flat-radius port test at the event position)."""
    located = nearest_port(flags, prepared_ports, F.lit(float(radius_km)))
    return located.select(
        "anomaly_type", "MMSI", "event_ts", "end_ts", "LAT", "LON", "VesselType",
        F.col("near").isNotNull().alias("near_port"),
        F.col("near.port_name").alias("port_name"),
        "context",
    )


def flagged_events(
    clean: DataFrame,
    prepared_ports: DataFrame,
    hourly_weather: DataFrame,
    radius_km: float = FLAT_RADIUS_KM,
) -> DataFrame:
    """One table of all flags from the five rules with default parameters.

    ``near_port`` and ``port_name`` come from the flat-radius port test at
    the event position; ``context`` is a JSON object of the rule's other
    output columns (and the weather class for gaps).
    """
    return locate_flags(rule_flags(clean, prepared_ports, hourly_weather), prepared_ports, radius_km)


def flag_map_points(flags: DataFrame) -> DataFrame:
    """Positions of flagged vessels for the map."""
    return flags.select("anomaly_type", "MMSI", "event_ts", "LAT", "LON", "VesselType", "near_port", "port_name")


def flags_by_day(flags: DataFrame) -> DataFrame:
    """Flag count per date of event_ts (days without flags are absent)."""
    return flags.groupBy(F.to_date("event_ts").alias("event_date")).agg(F.count(F.lit(1)).alias("n_flags"))


def flags_by_type(flags: DataFrame) -> DataFrame:
    """Count and share of flags for each of the five rules, zeros included."""
    totals = flags.agg(
        F.count(F.lit(1)).alias("_all"),
        *[F.count_if(F.col("anomaly_type") == t).alias(f"_t{i}") for i, t in enumerate(ANOMALY_TYPES)],
    )
    rows = F.array(*[
        F.struct(F.lit(t).alias("anomaly_type"), F.col(f"_t{i}").cast("bigint").alias("n_flags"))
        for i, t in enumerate(ANOMALY_TYPES)
    ])
    return totals.select("_all", F.inline(rows)).select(
        "anomaly_type", "n_flags",
        F.try_divide(F.col("n_flags").cast("double"), F.col("_all").cast("double")).alias("share"),
    )


def filter_flags(
    flags: DataFrame,
    vessel_types: list[int] | None = None,
    anomaly_types: list[str] | None = None,
    near_port: bool | None = None,
) -> DataFrame:
    """The dashboard filters; an absent parameter keeps everything."""
    cond = F.lit(True)
    if vessel_types is not None:
        cond = cond & F.coalesce(F.col("VesselType").isin(list(vessel_types)), F.lit(False))
    if anomaly_types is not None:
        cond = cond & F.coalesce(F.col("anomaly_type").isin(list(anomaly_types)), F.lit(False))
    if near_port is not None:
        cond = cond & F.coalesce(F.col("near_port") == F.lit(near_port), F.lit(False))
    return flags.where(cond)


def dashboard_fact(flags: DataFrame) -> DataFrame:
    """Flag and vessel counts by (event_date, anomaly_type, VesselType, near_port)."""
    return flags.groupBy(
        F.to_date("event_ts").alias("event_date"), "anomaly_type", "VesselType", "near_port"
    ).agg(F.count(F.lit(1)).alias("n_flags"), F.countDistinct("MMSI").alias("n_vessels"))


def vessel_anomaly_summary(flags: DataFrame) -> DataFrame:
    """Per flagged vessel: flags of each type, total, first and last event time."""
    names = ["n_dark_gap", "n_loitering", "n_speed", "n_identity", "n_port_pass"]
    return flags.groupBy("MMSI").agg(
        *[F.count_if(F.col("anomaly_type") == t).cast("bigint").alias(n) for t, n in zip(ANOMALY_TYPES, names)],
        F.count(F.lit(1)).alias("n_total"),
        F.min("event_ts").alias("first_event_ts"),
        F.max("event_ts").alias("last_event_ts"),
    )


def flagged_vessel_shares(clean: DataFrame, flags: DataFrame) -> DataFrame:
    """Share of all clean-ping vessels with at least one flag of each type."""
    total_key = "__all_vessels__"
    per_type = flags.select("anomaly_type", "MMSI").distinct().groupBy("anomaly_type").agg(
        F.count(F.lit(1)).alias("n"))
    total = clean.select("MMSI").distinct().agg(F.count(F.lit(1)).alias("n")).select(
        F.lit(total_key).alias("anomaly_type"), "n")
    wide = per_type.unionByName(total).agg(
        F.coalesce(F.max(F.when(F.col("anomaly_type") == total_key, F.col("n"))), F.lit(0)).alias("_total"),
        *[F.coalesce(F.max(F.when(F.col("anomaly_type") == t, F.col("n"))), F.lit(0)).alias(f"_t{i}")
          for i, t in enumerate(ANOMALY_TYPES)],
    )
    rows = F.array(*[
        F.struct(F.lit(t).alias("anomaly_type"), F.col(f"_t{i}").cast("bigint").alias("n_vessels_flagged"))
        for i, t in enumerate(ANOMALY_TYPES)
    ])
    return wide.select("_total", F.inline(rows)).select(
        "anomaly_type", "n_vessels_flagged",
        F.col("_total").cast("bigint").alias("n_vessels_total"),
        F.try_divide(F.col("n_vessels_flagged").cast("double"), F.col("_total").cast("double")).alias("share"),
    )


__all__ = [
    "FLAG_COLUMNS", "flagged_events", "rule_flags", "locate_flags", "flag_map_points", "flags_by_day",
    "flags_by_type", "filter_flags", "dashboard_fact", "vessel_anomaly_summary", "flagged_vessel_shares",
]


def flag_false_positive_rates(clean: DataFrame, prepared_ports: DataFrame, hourly_weather: DataFrame) -> DataFrame:
    """Estimated false-positive rate of each rule, with and without port context.

    There are no labelled flags, so a flag that the port-context test
    removes is counted as a presumed false positive.  Without context every
    rule's flags count (loitering runs ignoring ports); with context,
    loitering uses its port test and other flags near a port are dropped,
    except port passes, which are defined by their port and all stay.
    ``est_fp_rate`` is the share removed, null when the rule raised nothing.
    """
    others = [t for t in ANOMALY_TYPES if t != "loitering"]
    located = locate_flags(rule_flags(clean, prepared_ports, hourly_weather, others), prepared_ports)
    loose = loitering(clean, prepared_ports, use_ports=False).select(F.lit("loitering").alias("anomaly_type"))
    strict = loitering(clean, prepared_ports).select(F.lit("loitering").alias("anomaly_type"))
    stacked = (
        located.select(
            "anomaly_type", F.lit(True).alias("without"),
            ((F.col("anomaly_type") == F.lit("port_pass")) | ~F.col("near_port")).alias("with_ctx"),
        )
        .unionByName(loose.select("anomaly_type", F.lit(True).alias("without"), F.lit(False).alias("with_ctx")))
        .unionByName(strict.select("anomaly_type", F.lit(False).alias("without"), F.lit(True).alias("with_ctx")))
    )
    wide = stacked.agg(*[
        F.count_if((F.col("anomaly_type") == t) & F.col(v)).alias(f"_{v}{i}")
        for i, t in enumerate(ANOMALY_TYPES) for v in ("without", "with_ctx")
    ])
    rows = F.array(*[
        F.struct(
            F.lit(t).alias("anomaly_type"),
            F.col(f"_without{i}").cast("bigint").alias("n_without_port_context"),
            F.col(f"_with_ctx{i}").cast("bigint").alias("n_with_port_context"),
        )
        for i, t in enumerate(ANOMALY_TYPES)
    ])
    out = wide.select(F.inline(rows))
    removed = F.col("n_without_port_context") - F.col("n_with_port_context")
    return out.select(
        "anomaly_type", "n_without_port_context", "n_with_port_context",
        removed.alias("n_presumed_false_positive"),
        F.try_divide(removed.cast("double"), F.col("n_without_port_context").cast("double")).alias("est_fp_rate"),
    )
