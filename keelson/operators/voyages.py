"""Voyages: what a vessel did between one port call and the next."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelson.functions.geo import haversine_km
from keelson.functions.timekeys import seconds_between
from keelson.operators.rules import GAP_S, SLOW_KN, port_tracks, port_visits
from keelson.operators.tracks import DEFAULT_BUCKET_S, step_to_next_s, with_neighbours, with_run_start
from keelson.schemas import TRACK_ORDER
from keelson.session import stored


def port_voyages(
    clean: DataFrame, prepared_ports: DataFrame, slow_kn: float = SLOW_KN, gap_s: int = GAP_S, bucket_s: int = DEFAULT_BUCKET_S
) -> DataFrame:
    """One row for two successive calls of a vessel at different ports, with the passage between them.

    ``distance_km`` follows the pings from the last one of the earlier call to
    the first one of the later call; ``n_dark_gaps`` counts steps there of more
    than ``gap_s`` seconds.

    The first and last pings of all calls cut a track into passages and stays.
    Each step belongs to the cut before it, so steps are summed per cut, and no
    track is gathered.
    """
    tracks = stored(port_tracks(clean, prepared_ports, bucket_s=bucket_s), "port-tracks")
    visits = port_visits(clean, prepared_ports, gap_s, bucket_s=bucket_s, tracks=tracks)
    calls = stored(visits.where(F.col("min_sog") <= slow_kn).select(
        "MMSI", F.col("first_ts").alias("BaseDateTime"), "LAT", "LON", "last", "port_number", "port_name"), "port-calls")
    successive = with_neighbours(calls, ["last", "port_number", "port_name"], bucket_s=24 * bucket_s)
    voyages = successive.where(F.col("prev.port_number") != F.col("port_number"))

    cuts = F.explode(F.array_distinct(F.array(F.struct(*TRACK_ORDER), F.col("last"))))
    cuts = calls.select("MMSI", cuts.alias("cut")).select("MMSI", "cut.*", F.lit(True).alias("is_cut"))
    steps = tracks.select(
        "MMSI", *TRACK_ORDER, haversine_km("LAT", "LON", "next.LAT", "next.LON").alias("km"), step_to_next_s().alias("s"))
    cut_steps = stored(steps.join(cuts, ["MMSI", *TRACK_ORDER], "left"), "track-steps")
    passages = (
        with_run_start(cut_steps, F.col("is_cut"), bucket_s=bucket_s, name="cut")
        .where(F.col("cut").isNotNull()).groupBy("MMSI", "cut")
        .agg(F.sum("km").alias("distance_km"), F.count_if(F.col("s") > gap_s).alias("n_dark_gaps"))
    )
    return voyages.withColumn("cut", F.col("prev.last")).join(passages, ["MMSI", "cut"]).select(
        "MMSI", F.col("BaseDateTime").alias("arrival_ts"), "LAT", "LON",
        F.col("prev.last.BaseDateTime").alias("departure_ts"),
        F.col("prev.port_number").alias("from_port_number"), F.col("prev.port_name").alias("from_port_name"),
        F.col("port_number").alias("to_port_number"), F.col("port_name").alias("to_port_name"),
        seconds_between("prev.last.BaseDateTime", "BaseDateTime").cast("bigint").alias("duration_s"),
        "distance_km", "n_dark_gaps",
    )
