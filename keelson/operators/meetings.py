"""Ship-to-ship meetings and the groups of vessels they link.

Meetings pair loitering runs whose first pings lie close together and
whose time intervals overlap.  Instead of comparing every pair of runs,
the earlier-starting run of a pair is expanded over the grid cells its
distance circle touches and the time buckets its interval covers, and the
later-starting run is keyed by its own cell and start bucket.  Each pair of
runs then meets in exactly one (cell, bucket), so the equi-join finds it
once, and only runs close in space and time are ever compared.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelson.functions.geo import circle_cells, haversine_km
from keelson.functions.timekeys import seconds_between, time_bucket
from keelson.operators.components import connected_components
from keelson.operators.ports import point_cell
from keelson.operators.rules import STS_MAX_KM, STS_MIN_OVERLAP_S

# Grid and time resolution of the candidate search.  A cell about as wide as
# the meeting distance keeps candidates to runs within roughly twice that
# distance, so a busy anchorage does not compare every run in a wide cell.
MEETING_CELL_DEG = 0.005
MEETING_BUCKET_S = 6 * 3600


def ship_to_ship(
    runs: DataFrame,
    max_km: float = STS_MAX_KM,
    min_overlap_s: int = STS_MIN_OVERLAP_S,
    cell_deg: float = MEETING_CELL_DEG,
    bucket_s: int = MEETING_BUCKET_S,
) -> DataFrame:
    """Pairs of loitering runs of two vessels close at their start and overlapping in time."""
    r = runs.select("MMSI", "event_ts", "end_ts", "LAT", "LON")
    early = r.select(
        F.col("MMSI").alias("e_mmsi"), F.col("event_ts").alias("e_start"), F.col("end_ts").alias("e_end"),
        F.col("LAT").alias("e_lat"), F.col("LON").alias("e_lon"),
        F.explode(circle_cells(F.col("LAT"), F.col("LON"), F.lit(float(max_km)), cell_deg)).alias("c"),
        F.explode(F.sequence(time_bucket(F.col("event_ts"), bucket_s), time_bucket(F.col("end_ts"), bucket_s))).alias("tb"),
    ).select("*", F.col("c.cell_lat").alias("cell_lat"), F.col("c.cell_lon").alias("cell_lon")).drop("c")
    row, col = point_cell(F.col("LAT"), F.col("LON"), cell_deg)
    late = r.select(
        F.col("MMSI").alias("l_mmsi"), F.col("event_ts").alias("l_start"), F.col("end_ts").alias("l_end"),
        F.col("LAT").alias("l_lat"), F.col("LON").alias("l_lon"),
        row.alias("cell_lat"), col.alias("cell_lon"), time_bucket(F.col("event_ts"), bucket_s).alias("tb"),
    )
    later = (F.col("l_start") > F.col("e_start")) | (
        (F.col("l_start") == F.col("e_start")) & (F.col("l_mmsi") > F.col("e_mmsi")))
    j = early.join(late, ["cell_lat", "cell_lon", "tb"]).where((F.col("e_mmsi") != F.col("l_mmsi")) & later)
    j = j.withColumn("distance_km", haversine_km(F.col("e_lat"), F.col("e_lon"), F.col("l_lat"), F.col("l_lon")))
    j = j.withColumn("overlap_end", F.least("e_end", "l_end"))
    j = j.withColumn("overlap_s", seconds_between(F.col("l_start"), F.col("overlap_end")))
    j = j.where((F.col("distance_km") <= F.lit(max_km)) & (F.col("overlap_s") >= F.lit(min_overlap_s)))
    a_is_early = F.col("e_mmsi") < F.col("l_mmsi")
    return j.select(
        F.when(a_is_early, F.col("e_mmsi")).otherwise(F.col("l_mmsi")).alias("mmsi_a"),
        F.when(a_is_early, F.col("e_start")).otherwise(F.col("l_start")).alias("start_a"),
        F.when(a_is_early, F.col("l_mmsi")).otherwise(F.col("e_mmsi")).alias("mmsi_b"),
        F.when(a_is_early, F.col("l_start")).otherwise(F.col("e_start")).alias("start_b"),
        F.col("l_start").alias("overlap_start"),
        "overlap_end",
        F.col("overlap_s").cast("bigint").alias("overlap_s"),
        "distance_km",
    )


def rendezvous_groups(pairs: DataFrame) -> DataFrame:
    """Vessels linked by chains of meetings: group id (smallest MMSI), size and meetings."""
    groups = connected_components(pairs, "mmsi_a", "mmsi_b")
    sizes = groups.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    meetings = pairs.join(groups.withColumnRenamed("node", "mmsi_a"), "mmsi_a").groupBy("component").agg(
        F.count(F.lit(1)).alias("n_meetings"))
    return groups.join(sizes, "component").join(meetings, "component").select(
        F.col("node").alias("MMSI"), F.col("component").alias("group_id"), "group_size", "n_meetings",
    )
