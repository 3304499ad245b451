"""Physically continuous tracks within one vessel id, and playback frames along them.

Several transponders may share one id, and single positions may be wrong.  Two
pings of an id belong together if no more than an hour lies between them and the
movement is possible; a segment is what such links connect.

Comparing all pings within an hour of each other would be wasteful for the many
ids that one vessel uses.  So track order comes first: where each step from one
ping to the next is possible, the pings form a run, and one vessel's track is one
run.  Only around impossible steps are pings compared beyond their neighbours, in
groups bounded in time and latitude, to find runs that continue each other.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keelson.functions.geo import EARTH_RADIUS_KM, KM_PER_NAUTICAL_MILE, haversine_km
from keelson.functions.timekeys import epoch_seconds, from_epoch_seconds, time_bucket
from keelson.operators.components import connected_components
from keelson.operators.rules import GAP_S, MAX_KN, MIN_JUMP_KM
from keelson.operators.tracks import DEFAULT_BUCKET_S, step_s, with_neighbours, with_run_start
from keelson.schemas import PING_KEY
from keelson.session import stored

# Pings are compared in groups of this length and this height, plus the reach of a link.
GROUP_S = 6 * 3600
BAND_DEG = 2.0
FRAME_S = 600


def _possible(km, seconds, max_kn: float):
    """Whether a movement is possible; for columns and for numpy arrays."""
    return (km <= MIN_JUMP_KM) | (km / KM_PER_NAUTICAL_MILE <= max_kn * seconds / 3600.0)


def _joined(group: pa.Table, gap_s: int, max_kn: float) -> pa.Table:
    """The runs that links connect among the pings (s, LAT, LON, run) of one group, each with one run that stands for all it is connected to."""
    order = np.argsort(group.column("s").to_numpy(), kind="stable")
    s, lat, lon = (group.column(c).to_numpy()[order] for c in ("s", "LAT", "LON"))
    phi, lam = np.radians(lat), np.radians(lon)
    runs = group.column("run").combine_chunks().dictionary_encode()
    part = runs.indices.to_numpy()[order].astype(np.int64)  # the runs connected so far share a number
    own, first = part.copy(), np.searchsorted(s, s - gap_s)
    for i in range(1, len(s)):
        before = slice(first[i], i)
        half = np.sin((phi[before] - phi[i]) / 2) ** 2 + np.cos(phi[before]) * math.cos(phi[i]) * np.sin((lam[before] - lam[i]) / 2) ** 2
        km = 2 * EARTH_RADIUS_KM * np.arcsin(np.sqrt(np.minimum(half, 1.0)))
        near = _possible(km, s[i] - s[before], max_kn) & (part[before] != part[i])
        if near.any():
            part[np.isin(part, part[before][near])] = part[i]
    run, at = np.unique(own, return_index=True)
    part = part[at]
    shared = np.isin(part, part[part != run])
    take = runs.dictionary.take
    return pa.table({"name": take(pa.array(run[shared])), "part": take(pa.array(part[shared]))})


def _run_parts(pings: DataFrame, gap_s: int, max_kn: float) -> DataFrame:
    """The linked runs of ``pings`` (MMSI, BaseDateTime, LAT, LON, run, jump), each with its part (name, part) in every group."""
    hour = time_bucket("BaseDateTime", gap_s)
    # A link over other pings spans an impossible step, so both its ends lie within its reach of one.
    near_jumps = pings.where("jump").select("MMSI", F.explode(F.sequence(hour - 1, hour + 1)).alias("hour")).distinct()
    compared = pings.withColumn("hour", hour).join(near_jumps, ["MMSI", "hour"], "left_semi")
    reach = 1.001 * math.degrees(max(MIN_JUMP_KM, max_kn * KM_PER_NAUTICAL_MILE * gap_s / 3600) / EARTH_RADIUS_KM)

    def places(at: Column, size: float, overlap: float) -> Column:
        """The group of a place on one axis, and the one before it where that overlaps."""
        own = F.floor(at / size)
        return F.explode(F.when(at - own * size <= overlap, F.array(own, own - 1)).otherwise(F.array(own)))

    return (
        compared.select("MMSI", epoch_seconds("BaseDateTime").alias("s"), "LAT", "LON", run_name().alias("run"))
        .select("*", places(F.col("s"), max(GROUP_S, gap_s), gap_s).alias("time"))
        .select("*", places(F.col("LAT"), max(BAND_DEG, reach), reach).alias("band"))
        .groupBy("MMSI", "time", "band")
        .applyInArrow(lambda group: _joined(group, gap_s, max_kn), "name string, part string")
    )


def _linked_runs(pings: DataFrame, gap_s: int, max_kn: float) -> DataFrame:
    """Each linked run of ``pings`` with the component of runs it belongs to (name, component).

    Parts of different groups belong together where they share a run.  There are
    far fewer parts than runs, so only parts are connected round by round.
    """
    parts = stored(_run_parts(pings, gap_s, max_kn), "run-parts")
    hubs = stored(parts.groupBy("name").agg(F.min("part").alias("hub")), "run-hubs")
    components = connected_components(parts.join(hubs, "name").select("part", "hub"), "part", "hub")
    return hubs.join(components.withColumnRenamed("node", "hub"), "hub", "left").select(
        "name", F.coalesce("component", "hub").alias("component"))


def run_name() -> Column:
    """A run named by its vessel id and first ping."""
    return F.concat_ws(" ", "MMSI", epoch_seconds("run.BaseDateTime"), "run.LAT", "run.LON")


def _numbered(segments: DataFrame) -> DataFrame:
    """Add ``segment_no``: each vessel id's segments counted by ``first``, day by day so that no id is one task."""
    dated = segments.withColumn("day", F.to_date("first.BaseDateTime"))
    days = dated.groupBy("MMSI", "day").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("MMSI").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select("MMSI", "day", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    own = F.row_number().over(Window.partitionBy("MMSI", "day").orderBy("first"))
    return dated.withColumn("own", own).join(days, ["MMSI", "day"]).withColumn("segment_no", F.col("before") + F.col("own")).drop("day", "own", "before")


def track_segments(
    clean: DataFrame, keep: list[str] | None = None, gap_s: int = GAP_S, max_kn: float = MAX_KN, bucket_s: int = DEFAULT_BUCKET_S
) -> DataFrame:
    """Each clean ping with the number of its segment and that segment's size.

    Pings of one id are linked if at most ``gap_s`` seconds lie between them and
    they are within 1 km, or the speed between them is at most ``max_kn``.
    Segments are numbered from 1 by their first ping; a ping without links is a
    segment of its own.  ``keep`` names further columns of ``clean`` to return.
    """
    keep = keep or []
    pairs = with_neighbours(clean.select(*PING_KEY, *keep), [], bucket_s=bucket_s)
    km = haversine_km("prev.LAT", "prev.LON", "LAT", "LON")
    close = F.col("prev").isNotNull() & (step_s() <= gap_s)
    stepped = stored(pairs.select(
        *PING_KEY, *keep, (close & _possible(km, step_s(), max_kn)).alias("follows"), close.alias("close")), "track-steps")
    pings = stored(
        with_run_start(stepped, ~F.col("follows"), bucket_s=bucket_s, name="run")
        .select(*PING_KEY, *keep, "run", (F.col("close") & ~F.col("follows")).alias("jump")), "track-runs")
    parts = _linked_runs(pings, gap_s, max_kn)
    runs = pings.groupBy("MMSI", "run").agg(F.count("*").alias("n")).withColumn("name", run_name())
    runs = stored(runs.join(parts, "name", "left").withColumn("segment", F.coalesce("component", "name")), "runs")
    segments = runs.groupBy("MMSI", "segment").agg(F.min("run").alias("first"), F.sum("n").alias("n_pings"))
    numbers = runs.select("MMSI", "run", "segment").join(_numbered(segments), ["MMSI", "segment"])
    return pings.join(numbers, ["MMSI", "run"]).select(*PING_KEY, *keep, "segment_no", "n_pings")


def playback_frames(segments: DataFrame, frame_s: int = FRAME_S, bucket_s: int = DEFAULT_BUCKET_S) -> DataFrame:
    """The place of every segment at each multiple of ``frame_s`` seconds from its first to its last ping.

    ``segments`` is :func:`track_segments` with ``VesselName``.  Between two
    pings, a vessel moves evenly, the shorter way round in longitude.
    """
    # Stored, since the neighbours are found in two passes over the pings.
    t = with_neighbours(stored(segments.drop("n_pings"), "segments"), [], key=["MMSI", "segment_no"], bucket_s=bucket_s)
    s, until = epoch_seconds("BaseDateTime"), epoch_seconds("next.BaseDateTime")
    first = F.ceil(s / frame_s) * frame_s
    last = F.coalesce(until - 1, s)  # a frame at the next ping's time is that ping's
    frames = t.where(first <= last).select("*", F.explode(F.sequence(first, last, F.lit(frame_s))).alias("frame"))
    passed = (F.col("frame") - s) / (until - s)
    east = F.col("next.LON") - F.col("LON")
    east = F.when(east > 180, east - 360).when(east < -180, east + 360).otherwise(east)
    lon = F.col("LON") + passed * east
    at_ping = F.col("frame") == s
    return frames.select(
        "MMSI", "segment_no", from_epoch_seconds(F.col("frame")).alias("frame_ts"),
        F.when(at_ping, F.col("LAT")).otherwise(F.col("LAT") + passed * (F.col("next.LAT") - F.col("LAT"))).alias("LAT"),
        F.when(at_ping, F.col("LON")).when(lon > 180, lon - 360).when(lon < -180, lon + 360).otherwise(lon).alias("LON"),
        "VesselName",
    )
