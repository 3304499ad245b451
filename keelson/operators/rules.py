"""The anomaly rules and the track summaries built on the same primitives.

Every rule reads clean pings (one row per key, sentinels masked).  Track
neighbours and runs come from :mod:`keelson.operators.tracks`, so no rule
puts a whole vessel into one task.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelson.functions.geo import EARTH_RADIUS_KM, KM_PER_NAUTICAL_MILE, cell_index, haversine_km
from keelson.functions.sentinels import IMO_PLACEHOLDER
from keelson.functions.timekeys import seconds_between
from keelson.operators.ports import FLAT_RADIUS_KM, nearest_port
from keelson.operators.tracks import DEFAULT_BUCKET_S, step_s, step_to_next_s, with_neighbours, with_run_start
from keelson.session import stored

# Rule defaults.  None is tuned on real traffic; all stay parameters.
GAP_S = 3600            # a silence longer than this is a gap
SLOW_KN = 0.5           # at or below this speed a vessel is stopped
MIN_LOITER_S = 3600     # a slow run at least this long is loitering
MAX_KN = 50.0           # implied speeds above this are impossible
MIN_JUMP_KM = 1.0       # and only over more than this distance
STS_MAX_KM = 0.5        # ship-to-ship: run starts at most this far apart
STS_MIN_OVERLAP_S = 1800  # and overlapping at least this long

_BLANK = r"(?U)^\s*$"


def track_pairs(clean: DataFrame, bucket_s: int = DEFAULT_BUCKET_S) -> DataFrame:
    """Each clean ping with its predecessor and successor (position and vessel type).

    The input of both the gap and the speed rule; computing it once lets a
    run of both rules share one shuffle.
    """
    return with_neighbours(clean.select("MMSI", "BaseDateTime", "LAT", "LON", "VesselType"),
                           ["VesselType"], bucket_s=bucket_s)


def dark_gaps(clean: DataFrame, gap_s: int = GAP_S, bucket_s: int = DEFAULT_BUCKET_S,
              pairs: DataFrame | None = None) -> DataFrame:
    """Rule 1: consecutive pings of a track more than ``gap_s`` seconds apart.

    One row per gap, placed at the earlier ping; silence before the first or
    after the last ping is not a gap.  ``pairs`` may pass precomputed
    ``track_pairs``.
    """
    t = track_pairs(clean, bucket_s) if pairs is None else pairs
    gaps = t.where(F.col("prev").isNotNull() & (step_s() > F.lit(gap_s)))
    return gaps.select(
        "MMSI",
        F.col("prev.BaseDateTime").alias("event_ts"),
        F.col("BaseDateTime").alias("end_ts"),
        F.col("prev.LAT").alias("LAT"),
        F.col("prev.LON").alias("LON"),
        F.col("prev.VesselType").alias("VesselType"),
        step_s().alias("gap_s"),
    )


def speed_inconsistency(clean: DataFrame, max_kn: float = MAX_KN, bucket_s: int = DEFAULT_BUCKET_S,
                        pairs: DataFrame | None = None) -> DataFrame:
    """Rule 3: consecutive pings whose implied speed exceeds ``max_kn``.

    A pair is flagged when it is more than 1 km apart and
    ``km / 1.852 > max_kn * seconds / 3600``; the product form also flags
    two distant positions in the same second.  Placed at the later ping.
    """
    t = track_pairs(clean, bucket_s) if pairs is None else pairs
    km = haversine_km(F.col("prev.LAT"), F.col("prev.LON"), F.col("LAT"), F.col("LON"))
    t = t.where(F.col("prev").isNotNull()).withColumn("distance_km", km).withColumn("elapsed_s", step_s())
    hit = (F.col("distance_km") > F.lit(MIN_JUMP_KM)) & (
        F.col("distance_km") / F.lit(KM_PER_NAUTICAL_MILE) > F.lit(max_kn) * F.col("elapsed_s") / F.lit(3600.0)
    )
    return t.where(hit).select(
        "MMSI",
        F.col("BaseDateTime").alias("event_ts"),
        "LAT", "LON",
        F.col("prev.BaseDateTime").alias("prev_ts"),
        F.col("prev.LAT").alias("prev_lat"),
        F.col("prev.LON").alias("prev_lon"),
        "distance_km",
        F.col("elapsed_s").cast("bigint").alias("elapsed_s"),
        "VesselType",
    )


def _named(clean: DataFrame) -> DataFrame:
    name = F.col("VesselName")
    return clean.where(name.isNotNull() & ~name.rlike(_BLANK))


def identity_name_history(clean: DataFrame) -> DataFrame:
    """Every (MMSI, exact name) with first and last time seen and its ping count."""
    return _named(clean).groupBy("MMSI", "VesselName").agg(
        F.min("BaseDateTime").alias("first_ts"),
        F.max("BaseDateTime").alias("last_ts"),
        F.count(F.lit(1)).alias("n_pings"),
    )


def vessel_identity_changes(clean: DataFrame, bucket_s: int = DEFAULT_BUCKET_S) -> DataFrame:
    """Every change of a vessel id's name, call sign or IMO number, with its time and place.

    Each field is followed on its own through the pings that carry it: null,
    blank and placeholder values are skipped.  Values are compared exactly as
    stored, and a change back is a change too.
    """
    fields = ["VesselName", "CallSign", "IMO"]
    values = F.inline(F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).alias("value")) for f in fields]))
    given = clean.select("MMSI", "BaseDateTime", "LAT", "LON", values).where(
        F.col("value").isNotNull() & ~F.col("value").rlike(_BLANK)
        & ~((F.col("field") == "IMO") & (F.col("value") == IMO_PLACEHOLDER))
    )
    followed = given.withColumn("identity", F.struct("MMSI", "field"))
    t = with_neighbours(followed, ["value"], key="identity", bucket_s=bucket_s)
    return t.where(F.col("prev.value") != F.col("value")).select(
        "MMSI", "field",
        F.col("BaseDateTime").alias("event_ts"),
        "LAT", "LON",
        F.col("prev.value").alias("old_value"),
        F.col("value").alias("new_value"),
        F.col("prev.BaseDateTime").alias("last_old_ts"),
    )


def name_first_seen(clean: DataFrame, by_date: bool = False) -> DataFrame:
    """First ping (time, position, vessel type) of each (MMSI, exact name), optionally per ais_date."""
    keys = ["MMSI", "VesselName"] + (["ais_date"] if by_date else [])
    named = _named(clean)
    if by_date:
        named = named.withColumn("ais_date", F.to_date("BaseDateTime"))
    return named.groupBy(*keys).agg(F.min(F.struct("BaseDateTime", "LAT", "LON", "VesselType")).alias("first"))


def identity_from_first_seen(first_seen: DataFrame) -> DataFrame:
    """Identity flags from one row per (MMSI, name) holding the name's first ping.

    Per MMSI the second-earliest of those first pings is the first ping
    whose name differs from the first name.  Only distinct names, never
    pings, are collected per vessel.
    """
    per_vessel = first_seen.groupBy("MMSI").agg(
        F.sort_array(F.collect_list("VesselName")).alias("names"),
        F.sort_array(F.collect_list(F.struct(F.col("first"), F.col("VesselName")))).alias("_firsts"),
    ).where(F.size("names") >= 2)
    second = F.col("_firsts")[1]["first"]
    return per_vessel.select(
        "MMSI",
        second["BaseDateTime"].alias("event_ts"),
        second["LAT"].alias("LAT"),
        second["LON"].alias("LON"),
        F.size("names").cast("int").alias("n_names"),
        "names",
        second["VesselType"].alias("VesselType"),
    )


def identity_inconsistency(clean: DataFrame) -> DataFrame:
    """Rule 4: vessel ids broadcasting more than one exact name (null and blank names ignored)."""
    return identity_from_first_seen(name_first_seen(clean))


def port_tracks(clean: DataFrame, prepared_ports: DataFrame, radius_km: float = FLAT_RADIUS_KM,
                bucket_s: int = DEFAULT_BUCKET_S) -> DataFrame:
    """Each clean ping with its nearest port within the flat radius, its predecessor and its successor.

    Holds what the gap, speed, loitering and port rules read.  A run of
    several rules computes it once, with one port join and one track shuffle.
    """
    pings = clean.select("MMSI", "BaseDateTime", "LAT", "LON", "SOG", "VesselType")
    located = nearest_port(pings, prepared_ports, F.lit(float(radius_km))).select(
        *pings.columns,
        F.col("near").isNotNull().alias("near_port"),
        F.col("near.port_number").alias("port_number"),
        F.col("near.port_name").alias("port_name"),
    )
    return with_neighbours(located, ["VesselType", "port_number"], bucket_s=bucket_s)


def _loiter_runs(
    pings: DataFrame, slow: Column, min_s: int, gap_s: int, bucket_s: int
) -> DataFrame:
    pings = pings.where(F.col("SOG").isNotNull()).select("MMSI", "BaseDateTime", "LAT", "LON", "VesselType", slow.alias("slow"))
    t = with_neighbours(pings, ["slow"], bucket_s=bucket_s)
    starts = F.col("slow") & (
        F.col("prev").isNull() | ~F.col("prev.slow") | (step_s() > F.lit(gap_s))
    )
    # Stored, since the run scan reads it twice (window and per-bucket carry).  A run holds slow pings only.
    t = stored(t.where("slow").select("MMSI", "BaseDateTime", "LAT", "LON", "VesselType", starts.alias("starts")), "slow-pings")
    t = with_run_start(t, F.col("starts"), bucket_s=bucket_s)
    runs = t.groupBy("MMSI", "run_start").agg(
        F.min(F.struct("BaseDateTime", "LAT", "LON", "VesselType")).alias("first"),
        F.max("BaseDateTime").alias("end_ts"),
        F.count(F.lit(1)).alias("n_pings"),
    )
    runs = runs.withColumn("duration_s", seconds_between(F.col("first.BaseDateTime"), F.col("end_ts")))
    return runs.where(F.col("duration_s") >= F.lit(min_s)).select(
        "MMSI",
        F.col("first.BaseDateTime").alias("event_ts"),
        "end_ts",
        F.col("first.LAT").alias("LAT"),
        F.col("first.LON").alias("LON"),
        F.col("first.VesselType").alias("VesselType"),
        F.col("duration_s").cast("bigint").alias("duration_s"),
        F.col("n_pings").cast("bigint").alias("n_pings"),
    )


def loitering(
    clean: DataFrame,
    prepared_ports: DataFrame,
    slow_kn: float = SLOW_KN,
    min_s: int = MIN_LOITER_S,
    gap_s: int = GAP_S,
    radius_km: float = FLAT_RADIUS_KM,
    use_ports: bool = True,
    bucket_s: int = DEFAULT_BUCKET_S,
    tracks: DataFrame | None = None,
) -> DataFrame:
    """Rule 2: runs of slow pings away from ports lasting at least ``min_s``.

    Pings with unknown speed are removed first.  A run is a maximal
    sequence of consecutive slow pings with no step above ``gap_s``; with
    ``use_ports`` a ping within ``radius_km`` of a port is never slow.
    ``tracks`` may pass precomputed ``port_tracks`` of the same radius.
    """
    slow = F.col("SOG") <= F.lit(slow_kn)
    if not use_ports:
        return _loiter_runs(clean, slow, min_s, gap_s, bucket_s)
    if tracks is not None:
        return _loiter_runs(tracks, slow & ~F.col("near_port"), min_s, gap_s, bucket_s)
    pings = clean.select("MMSI", "BaseDateTime", "LAT", "LON", "SOG", "VesselType")
    located = nearest_port(pings, prepared_ports, F.lit(float(radius_km)))
    return _loiter_runs(located, slow & F.col("near").isNull(), min_s, gap_s, bucket_s)


def port_visits(
    clean: DataFrame,
    prepared_ports: DataFrame,
    gap_s: int = GAP_S,
    radius_km: float = FLAT_RADIUS_KM,
    bucket_s: int = DEFAULT_BUCKET_S,
    tracks: DataFrame | None = None,
) -> DataFrame:
    """Visits: maximal runs of consecutive pings with the same nearest port, no step over ``gap_s``.

    Per visit: first and last ping, ping count, lowest known SOG, and
    whether a ping lies just before and just after it within ``gap_s``.
    ``tracks`` may pass precomputed ``port_tracks`` of the same radius.
    """
    # Stored, since the run scan reads it twice (window and per-bucket carry).
    t = stored(port_tracks(clean, prepared_ports, radius_km, bucket_s), "port-tracks") if tracks is None else tracks
    in_port = F.col("port_number").isNotNull()
    same_as_prev = F.col("prev").isNotNull() & (F.col("prev.port_number") == F.col("port_number")) & (
        step_s() <= F.lit(gap_s))
    same_as_next = F.col("next").isNotNull() & (F.col("next.port_number") == F.col("port_number")) & (
        step_to_next_s() <= F.lit(gap_s))
    starts = in_port & ~F.coalesce(same_as_prev, F.lit(False))
    ends = in_port & ~F.coalesce(same_as_next, F.lit(False))
    before_ok = F.col("prev").isNotNull() & (step_s() <= F.lit(gap_s))
    after_ok = F.col("next").isNotNull() & (step_to_next_s() <= F.lit(gap_s))
    t = t.where(in_port).select(
        "MMSI", "BaseDateTime", "LAT", "LON", "SOG", "VesselType", "port_number", "port_name", starts.alias("_start"),
        F.when(starts, before_ok).alias("_before"), F.when(ends, after_ok).alias("_after"))
    t = with_run_start(t, F.col("_start"), bucket_s=bucket_s)
    visits = t.groupBy("MMSI", "run_start").agg(
        F.min(F.struct("BaseDateTime", "LAT", "LON", "VesselType")).alias("first"),
        F.max(F.struct("BaseDateTime", "LAT", "LON")).alias("last"),
        F.count(F.lit(1)).alias("n_pings"),
        F.min("SOG").alias("min_sog"),
        F.max("port_number").alias("port_number"),
        F.max("port_name").alias("port_name"),
        F.max("_before").alias("before_ok"),
        F.max("_after").alias("after_ok"),
    )
    return visits.select(
        "MMSI",
        F.col("first.BaseDateTime").alias("first_ts"),
        F.col("last.BaseDateTime").alias("last_ts"),
        "last",
        F.col("first.LAT").alias("LAT"),
        F.col("first.LON").alias("LON"),
        F.col("first.VesselType").alias("VesselType"),
        "port_number", "port_name", "min_sog",
        F.col("n_pings").cast("bigint").alias("n_pings"),
        F.coalesce("before_ok", F.lit(False)).alias("before_ok"),
        F.coalesce("after_ok", F.lit(False)).alias("after_ok"),
    )


def port_passes(clean: DataFrame, prepared_ports: DataFrame, slow_kn: float = SLOW_KN,
                gap_s: int = GAP_S, radius_km: float = FLAT_RADIUS_KM, tracks: DataFrame | None = None) -> DataFrame:
    """Rule 5: visits entered and left within ``gap_s`` whose lowest known SOG stays above ``slow_kn``."""
    v = port_visits(clean, prepared_ports, gap_s, radius_km, tracks=tracks)
    passes = v.where(F.col("before_ok") & F.col("after_ok") & (F.col("min_sog") > F.lit(slow_kn)))
    return passes.select(
        "MMSI",
        F.col("first_ts").alias("event_ts"),
        F.col("last_ts").alias("end_ts"),
        "LAT", "LON", "port_number", "port_name", "min_sog", "VesselType",
    )


def port_calls(clean: DataFrame, prepared_ports: DataFrame, slow_kn: float = SLOW_KN,
               gap_s: int = GAP_S, radius_km: float = FLAT_RADIUS_KM) -> DataFrame:
    """Visits where the vessel slowed to ``slow_kn`` or less, with arrival and departure."""
    v = port_visits(clean, prepared_ports, gap_s, radius_km)
    calls = v.where(F.col("min_sog") <= F.lit(slow_kn))
    return calls.select(
        "MMSI",
        F.col("first_ts").alias("arrival_ts"),
        "LAT", "LON",
        F.col("last_ts").alias("departure_ts"),
        "port_number", "port_name",
        seconds_between(F.col("first_ts"), F.col("last_ts")).cast("bigint").alias("duration_s"),
        "n_pings",
    )


def mmsi_position_conflicts(clean: DataFrame, min_km: float = MIN_JUMP_KM) -> DataFrame:
    """(MMSI, second) pairs reported at places more than ``min_km`` apart.

    Positions of one vessel id in one second are few; their largest
    pairwise distance is computed in place with array functions, so no
    pair rows are produced.
    """
    per_second = clean.groupBy("MMSI", "BaseDateTime").agg(
        F.collect_set(F.struct("LAT", "LON")).alias("pos")
    ).where(F.size("pos") >= 2)
    max_km = F.aggregate(
        F.col("pos"),
        F.lit(0.0),
        lambda acc, p: F.greatest(
            acc,
            F.array_max(F.transform(F.col("pos"), lambda q: haversine_km(p["LAT"], p["LON"], q["LAT"], q["LON"]))),
        ),
    )
    return per_second.select(
        "MMSI", "BaseDateTime", F.size("pos").cast("bigint").alias("n_positions"), max_km.alias("max_km")
    ).where(F.col("max_km") > F.lit(min_km))


def vessel_daily_summary(clean: DataFrame, bucket_s: int = DEFAULT_BUCKET_S) -> DataFrame:
    """Per vessel and day: pings, first/last time, distance within the day, speed stats."""
    t = with_neighbours(clean.select("MMSI", "BaseDateTime", "LAT", "LON", "SOG"), [], bucket_s=bucket_s)
    same_day = F.col("prev").isNotNull() & (F.to_date("prev.BaseDateTime") == F.to_date("BaseDateTime"))
    leg = F.when(same_day, haversine_km(F.col("prev.LAT"), F.col("prev.LON"), F.col("LAT"), F.col("LON")))
    return t.groupBy("MMSI", F.to_date("BaseDateTime").alias("ais_date")).agg(
        F.count(F.lit(1)).alias("n_pings"),
        F.min("BaseDateTime").alias("first_ts"),
        F.max("BaseDateTime").alias("last_ts"),
        F.coalesce(F.sum(leg), F.lit(0.0)).alias("distance_km"),
        F.max("SOG").alias("max_sog"),
        F.avg("SOG").alias("mean_sog"),
    )


def traffic_density_grid(clean: DataFrame) -> DataFrame:
    """Pings and distinct vessels per day and 0.25-degree cell."""
    return clean.groupBy(
        F.to_date("BaseDateTime").alias("ais_date"),
        cell_index(F.col("LAT")).alias("cell_lat"),
        cell_index(F.col("LON")).alias("cell_lon"),
    ).agg(F.count(F.lit(1)).alias("n_pings"), F.countDistinct("MMSI").alias("n_vessels"))


def approx_distinct_vessels_per_cell(clean: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact pings and estimated distinct vessels per day and cell (mergeable, one pass).

    The estimate comes from HyperLogLog sketches with a relative standard
    deviation of at most ``rsd``.  A sketch grows with the vessels it has
    seen, so the many cells with few vessels take little memory.
    """
    log2_registers = min(21, max(4, math.ceil(2 * math.log2(1.04 / rsd))))
    return clean.groupBy(
        F.to_date("BaseDateTime").alias("ais_date"),
        cell_index(F.col("LAT")).alias("cell_lat"),
        cell_index(F.col("LON")).alias("cell_lon"),
    ).agg(
        F.count(F.lit(1)).alias("n_pings"),
        F.hll_sketch_estimate(F.hll_sketch_agg("MMSI", log2_registers)).cast("bigint").alias("n_vessels_approx"),
    )


def approx_speed_quantiles(clean: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile SOG per vessel type (null type its own group)."""
    q = F.percentile_approx("SOG", [0.5, 0.9, 0.99], accuracy)
    return (
        clean.where(F.col("SOG").isNotNull())
        .groupBy("VesselType")
        .agg(F.count(F.lit(1)).alias("n_values"), q.alias("q"))
        .select(
            "VesselType", "n_values",
            F.col("q")[0].alias("p50_sog"), F.col("q")[1].alias("p90_sog"), F.col("q")[2].alias("p99_sog"),
        )
    )


def port_context_effect(clean: DataFrame, prepared_ports: DataFrame) -> DataFrame:
    """Loitering runs and vessels with and without the port-proximity test."""
    def totals(variant: str, events: DataFrame) -> DataFrame:
        # Without grouping, a variant has its row even when it has no events.
        return events.agg(F.count(F.lit(1)).alias("n_events"), F.countDistinct("MMSI").alias("n_vessels")).select(
            F.lit(variant).alias("variant"), "n_events", "n_vessels")

    return totals("with_port_test", loitering(clean, prepared_ports)).unionByName(
        totals("without_port_test", loitering(clean, prepared_ports, use_ports=False)))


__all__ = [
    "EARTH_RADIUS_KM", "dark_gaps", "speed_inconsistency", "identity_inconsistency",
    "identity_name_history", "vessel_identity_changes", "loitering", "port_passes", "port_calls", "port_visits",
    "mmsi_position_conflicts", "vessel_daily_summary", "traffic_density_grid",
    "approx_distinct_vessels_per_cell", "approx_speed_quantiles", "port_context_effect",
]
