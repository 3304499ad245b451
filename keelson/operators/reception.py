"""Whether a silent vessel's surroundings were still received."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelson.functions.geo import circle_cells, haversine_km
from keelson.functions.timekeys import seconds_between, time_bucket
from keelson.operators.ports import point_cell
from keelson.session import materialize

# Somewhat finer than the usual radius, so that few pings are compared that lie too far away.
RECEPTION_CELL_DEG = 0.1


def dark_gap_reception(gaps: DataFrame, clean: DataFrame, radius_km: float = 20.0, within_s: int = 3600) -> DataFrame:
    """Each signal gap with the other vessels heard near its start in its first ``within_s`` seconds.

    ``n_vessels_heard`` counts vessel ids with a ping within ``radius_km``, and
    ``nearest_km`` is the distance of the nearest such ping, null if there is
    none.  Many vessels heard speak against lost reception.

    A gap is expanded over the cells and time buckets that its circle and hour
    cover, a ping has one of each, and both meet in an equi-join.  Pings are
    reduced to one row per gap and vessel before they travel on, so neither a busy
    port nor an id shared by many transponders gathers in one task.
    """
    gaps = materialize(gaps.select("MMSI", "event_ts", "end_ts", "LAT", "LON", "gap_s"))
    last = F.col("event_ts") + F.make_interval(secs=F.lit(within_s))
    around = (
        gaps.select("MMSI", "event_ts", F.col("LAT").alias("gap_lat"), F.col("LON").alias("gap_lon"),
                    F.explode(circle_cells("LAT", "LON", F.lit(float(radius_km)), RECEPTION_CELL_DEG)).alias("cell"))
        .select("*", F.explode(F.sequence(time_bucket(F.col("event_ts"), within_s), time_bucket(last, within_s))).alias("bucket"))
    )
    row, col = point_cell(F.col("LAT"), F.col("LON"), RECEPTION_CELL_DEG)
    pings = clean.select(
        F.col("MMSI").alias("other"), "BaseDateTime", "LAT", "LON",
        F.struct(row.alias("cell_lat"), col.alias("cell_lon")).alias("cell"),
        time_bucket(F.col("BaseDateTime"), within_s).alias("bucket"),
    )
    since = seconds_between(F.col("event_ts"), F.col("BaseDateTime"))
    heard = (
        around.join(pings, ["cell", "bucket"])
        .where((F.col("other") != F.col("MMSI")) & (since > 0) & (since <= within_s))
        .withColumn("km", haversine_km("gap_lat", "gap_lon", "LAT", "LON"))
        .where(F.col("km") <= radius_km)
        .groupBy("MMSI", "event_ts", "other").agg(F.min("km").alias("km"))
        .groupBy("MMSI", "event_ts").agg(F.count("*").alias("n_vessels_heard"), F.min("km").alias("nearest_km"))
    )
    return gaps.join(heard, ["MMSI", "event_ts"], "left").select(
        *gaps.columns, F.coalesce("n_vessels_heard", F.lit(0)).cast("bigint").alias("n_vessels_heard"), "nearest_km")
