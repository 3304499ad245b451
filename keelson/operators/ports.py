"""Port index preparation and the ping-to-port proximity join.

A distance predicate alone plans as a nested-loop join (pings x ports).
Instead each port is expanded into the grid cells its radius touches,
ports are grouped into one array per cell, and pings join that small
table on their own cell.  Each ping matches at most one cell row, so the
nearest port is picked inside the row with array functions: no shuffle
of pings and no multiplication of rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelson.functions.geo import circle_cells, haversine_km

# Cell size of the port lookup grid, in degrees.
PORT_CELL_DEG = 0.25
# Proximity radius by harbor size, in km; any other or unknown size gets the smallest.
TIERED_RADII_KM: dict[str, float] = {"Large": 10.0, "Medium": 5.0, "Small": 2.0, "Very Small": 1.0}
DEFAULT_TIER_RADIUS_KM = 1.0
# Flat proximity radius, in km, inclusive.
FLAT_RADIUS_KM = 5.0

_BLANK = r"(?U)^\s*$"


def prepare_ports(ports: DataFrame) -> DataFrame:
    """The four columns used for proximity; whitespace-only sizes become null."""
    size = F.col("harbor_size")
    return ports.select(
        "port_number",
        "main_port_name",
        "latitude",
        "longitude",
        F.when(size.isNull() | size.rlike(_BLANK), F.lit(None).cast("string")).otherwise(size).alias("harbor_size"),
    )


def tier_radius(size: Column) -> Column:
    """Radius in km for a prepared harbor size (exact match), else the smallest."""
    lookup = F.create_map(*[x for k, v in TIERED_RADII_KM.items() for x in (F.lit(k), F.lit(v))])
    return F.coalesce(F.try_element_at(lookup, size), F.lit(DEFAULT_TIER_RADIUS_KM))


def point_cell(lat: Column, lon: Column, cell_deg: float = PORT_CELL_DEG) -> tuple[Column, Column]:
    """Grid cell of a point, with the column wrapped like ``circle_cells``."""
    n = int(round(360.0 / cell_deg))
    row = F.floor(lat / F.lit(cell_deg)).cast("bigint")
    col = (F.pmod(F.floor(lon / F.lit(cell_deg)) + F.lit(n // 2), F.lit(n)) - F.lit(n // 2)).cast("bigint")
    return row, col


def port_cell_index(prepared: DataFrame, radius: Column, cell_deg: float = PORT_CELL_DEG) -> DataFrame:
    """One row per grid cell touched by some port circle, with its ports as an array."""
    ports = prepared.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).select(
        "port_number", "main_port_name", "harbor_size", "latitude", "longitude",
        radius.cast("double").alias("radius_km"),
    )
    cells = ports.select(
        "*", F.explode(circle_cells(F.col("latitude"), F.col("longitude"), F.col("radius_km"), cell_deg)).alias("c")
    )
    return cells.groupBy(F.col("c.cell_lat").alias("cell_lat"), F.col("c.cell_lon").alias("cell_lon")).agg(
        F.collect_list(
            F.struct("port_number", "main_port_name", "harbor_size", "latitude", "longitude", "radius_km")
        ).alias("cell_ports")
    )


def nearest_port(
    points: DataFrame,
    prepared_ports: DataFrame,
    radius: Column,
    *,
    cell_deg: float = PORT_CELL_DEG,
    lat: str = "LAT",
    lon: str = "LON",
) -> DataFrame:
    """Add ``near`` (struct of the nearest port within its radius, or null) to ``points``.

    ``radius`` is evaluated per port (a constant for the flat rule, a lookup
    by size for the tiered one) and applied before the nearest is chosen,
    so a nearer port out of its own range never hides one in range.  Ties
    are broken by port name, then port number.  Rows of ``points`` are
    neither dropped nor multiplied.

    Spark broadcasts the cell table while its size is below
    ``spark.sql.autoBroadcastJoinThreshold`` and shuffles both sides beyond it.
    """
    index = port_cell_index(prepared_ports, radius, cell_deg)
    row, col = point_cell(F.col(lat), F.col(lon), cell_deg)
    keyed = points.withColumn("_pc_lat", row).withColumn("_pc_lon", col)
    joined = keyed.join(
        index.withColumnRenamed("cell_lat", "_pc_lat").withColumnRenamed("cell_lon", "_pc_lon"),
        ["_pc_lat", "_pc_lon"],
        "left",
    )
    cands = F.transform(
        F.coalesce(F.col("cell_ports"), F.array()),
        lambda p: F.struct(
            haversine_km(F.col(lat), F.col(lon), p["latitude"], p["longitude"]).alias("distance_km"),
            p["main_port_name"].alias("port_name"),
            p["port_number"].alias("port_number"),
            p["radius_km"].alias("radius_km"),
            p["harbor_size"].alias("harbor_size"),
        ),
    )
    in_range = F.filter(cands, lambda c: c["distance_km"] <= c["radius_km"])
    return joined.withColumn("near", F.array_min(in_range)).drop("_pc_lat", "_pc_lon", "cell_ports")


def port_proximity_flat(clean: DataFrame, prepared_ports: DataFrame, radius_km: float = FLAT_RADIUS_KM) -> DataFrame:
    """Each clean ping: near a port within one radius, and the nearest such port."""
    m = nearest_port(clean.select("MMSI", "BaseDateTime", "LAT", "LON"), prepared_ports, F.lit(float(radius_km)))
    return m.select(
        "MMSI", "BaseDateTime", "LAT", "LON",
        F.col("near").isNotNull().alias("near_port"),
        F.col("near.port_number").alias("port_number"),
        F.col("near.port_name").alias("port_name"),
        F.col("near.distance_km").alias("distance_km"),
    )


def port_proximity_tiered(clean: DataFrame, prepared_ports: DataFrame) -> DataFrame:
    """Each clean ping: near a port within that port's size radius, and the nearest in range."""
    m = nearest_port(
        clean.select("MMSI", "BaseDateTime", "LAT", "LON"), prepared_ports, tier_radius(F.col("harbor_size"))
    )
    return m.select(
        "MMSI", "BaseDateTime", "LAT", "LON",
        F.col("near").isNotNull().alias("near_port"),
        F.col("near.port_number").alias("port_number"),
        F.col("near.port_name").alias("port_name"),
        F.col("near.distance_km").alias("distance_km"),
        F.col("near.radius_km").alias("radius_km"),
    )


def harbor_size_radius_coverage(clean: DataFrame, prepared_ports: DataFrame) -> DataFrame:
    """Near pings and vessels under the flat and tiered radii, by matched harbor size."""
    pts = clean.select("MMSI", "BaseDateTime", "LAT", "LON")
    flat = nearest_port(pts, prepared_ports, F.lit(FLAT_RADIUS_KM)).select(
        F.lit("flat").alias("variant"), "MMSI", "near")
    tiered = nearest_port(pts, prepared_ports, tier_radius(F.col("harbor_size"))).select(
        F.lit("tiered").alias("variant"), "MMSI", "near")
    both = flat.unionByName(tiered).where(F.col("near").isNotNull())
    return both.groupBy("variant", F.col("near.harbor_size").alias("harbor_size")).agg(
        F.count(F.lit(1)).alias("n_pings"), F.countDistinct("MMSI").alias("n_vessels")
    )


def port_daily_traffic(proximity: DataFrame) -> DataFrame:
    """Per port and day: distinct vessels and pings whose nearest port it is."""
    near = proximity.where(F.col("near_port"))
    return near.groupBy("port_number", F.to_date("BaseDateTime").alias("ais_date")).agg(
        F.max("port_name").alias("port_name"),
        F.countDistinct("MMSI").alias("n_vessels"),
        F.count(F.lit(1)).alias("n_pings"),
    )
