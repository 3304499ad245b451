"""The grid port join equals a brute-force distance test, across the antimeridian and near a pole."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from keelson.functions.geo import haversine_km
from keelson.operators import ports as PO
from tests.rows import ping, pings_df, port, ports_df


def _brute_force(pts, prepared, radius):
    pairs = pts.crossJoin(prepared.where(F.col("latitude").isNotNull()))
    pairs = pairs.withColumn("d", haversine_km(F.col("LAT"), F.col("LON"), F.col("latitude"), F.col("longitude")))
    return pairs.where(F.col("d") <= radius).groupBy("MMSI", "BaseDateTime", "LAT", "LON").agg(
        F.min(F.struct("d", "main_port_name", "port_number")).alias("best"))


def test_grid_join_equals_brute_force(spark):
    rnd = random.Random(5)
    port_rows = [port(1, "DATELINE", 10.0, 179.99), port(2, "WEST", 10.0, -179.99), port(3, "POLAR", 89.99, 40.0),
                 port(4, "TWIN A", 0.0, 0.0), port(5, "TWIN B", 0.0, 0.0), port(6, "NOCOORD", None, None)]
    pts = [ping(mmsi=i, t=i, lat=lat, lon=lon) for i, (lat, lon) in enumerate(
        [(10.0 + rnd.uniform(-0.05, 0.05), rnd.choice([179.97, -179.97, 180.0, -180.0])) for _ in range(50)]
        + [(89.97 + rnd.uniform(0, 0.03), rnd.uniform(-180, 180)) for _ in range(50)]
        + [(rnd.uniform(-0.05, 0.05), rnd.uniform(-0.05, 0.05)) for _ in range(50)])]
    prepared = PO.prepare_ports(ports_df(spark, port_rows))
    p = pings_df(spark, pts).select("MMSI", "BaseDateTime", "LAT", "LON")
    got = PO.port_proximity_flat(p, prepared).where("near_port").select(
        "MMSI", "port_number", F.round("distance_km", 9).alias("d"))
    want = _brute_force(p, prepared, 5.0).select(
        "MMSI", F.col("best.port_number").alias("port_number"), F.round("best.d", 9).alias("d"))
    assert got.count() > 50
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    # Equal distances: the tie goes to the smaller name.
    twins = PO.port_proximity_flat(p, prepared).where(F.col("port_name").startswith("TWIN")).select("port_name").distinct()
    assert [r[0] for r in twins.collect()] == ["TWIN A"]


def test_tiered_radius_applies_before_nearest(spark):
    ports = PO.prepare_ports(ports_df(spark, [port(1, "SMALL NEAR", 0.0, 0.0, "Very Small"),
                                               port(2, "LARGE FAR", 0.0, 0.06, "Large"),
                                               port(3, "BLANK", 5.0, 5.0, " ")]))
    p = pings_df(spark, [ping(mmsi=1, lat=0.0, lon=0.015), ping(mmsi=2, lat=5.0, lon=5.005),
                         ping(mmsi=3, lat=5.0, lon=5.02)])
    got = {r["MMSI"]: (r["port_name"], r["radius_km"]) for r in PO.port_proximity_tiered(p, ports).collect()}
    assert got[1] == ("LARGE FAR", 10.0)
    assert got[2] == ("BLANK", 1.0)
    assert got[3] == (None, None)


def test_prepare_ports_blank_sizes(spark):
    rows = [port(i, f"P{i}", 0.0, 0.0, s) for i, s in enumerate([" ", "", "\t", "\u00a0", None, "small", "Small ", "Large"])]
    got = [r["harbor_size"] for r in PO.prepare_ports(ports_df(spark, rows)).orderBy("port_number").collect()]
    assert got == [None, None, None, None, None, "small", "Small ", "Large"]
