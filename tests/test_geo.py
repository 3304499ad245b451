"""Geodesy helpers: distances, clamping, grid wrap at the antimeridian and circles over a pole."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from keelson.functions.geo import EARTH_RADIUS_KM, cell_index, circle_cells, haversine_km
from keelson.operators.ports import point_cell


def test_haversine_values(spark):
    rows = [(0.0, 0.0, 0.0, 0.0), (0.0, 0.0, 0.0, 180.0), (0.0, 179.9999, 0.0, -179.9999),
            (89.9999999, 0.0, -89.9999999, 180.0), (None, 0.0, 1.0, 1.0)]
    df = spark.createDataFrame(rows, "a double, b double, c double, d double")
    got = [r[0] for r in df.select(haversine_km("a", "b", "c", "d")).collect()]
    assert got[0] == 0.0
    assert math.isclose(got[1], math.pi * EARTH_RADIUS_KM, rel_tol=1e-12)
    assert got[2] < 0.03
    assert not math.isnan(got[3]) and math.isclose(got[3], math.pi * EARTH_RADIUS_KM, rel_tol=1e-6)
    assert got[4] is None


def test_point_cell_wraps_antimeridian(spark):
    df = spark.createDataFrame([(10.0, 180.0), (10.0, -180.0), (10.0, 179.9)], "lat double, lon double")
    cells = [(r[0], r[1]) for r in df.select(*point_cell(F.col("lat"), F.col("lon"))).collect()]
    assert cells[0] == cells[1] == (40, -720)
    assert cells[2] == (40, 719)
    assert [r[0] for r in df.select(cell_index(F.col("lat"))).collect()] == [40, 40, 40]


def test_circle_cells_cover_pole_and_wrap(spark):
    df = spark.createDataFrame([(89.99, 0.0, 5.0), (10.0, 179.99, 5.0)], "lat double, lon double, r double")
    rows = df.select(circle_cells(F.col("lat"), F.col("lon"), F.col("r"), 0.25).alias("c")).collect()
    polar = {(c["cell_lat"], c["cell_lon"]) for c in rows[0]["c"]}
    assert {c for _, c in polar} == set(range(-720, 720))
    dateline = {(c["cell_lat"], c["cell_lon"]) for c in rows[1]["c"]}
    assert (40, 719) in dateline and (40, -720) in dateline
