"""Approximate aggregates stay within their stated error against exact answers."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from keelson import catalog
from keelson.operators.clean import clean_pings
from keelson.sources import tables as T


def test_distinct_vessels_within_tolerance(spark, sf001):
    approx = catalog.approx_distinct_vessels_per_cell(spark, sf001)
    exact = catalog.traffic_density_grid(spark, sf001)
    j = approx.join(exact, ["ais_date", "cell_lat", "cell_lon"], "full")
    assert j.where(F.col("n_vessels").isNull() | F.col("n_vessels_approx").isNull()).count() == 0
    for r in j.collect():
        assert r["n_pings"] is not None
        err = abs(r["n_vessels_approx"] - r["n_vessels"])
        assert err <= 1 if r["n_vessels"] < 20 else err <= 0.05 * r["n_vessels"]


def test_speed_quantiles_within_rank_tolerance(spark, sf001):
    got = {r["VesselType"]: r for r in catalog.approx_speed_quantiles(spark, sf001).collect()}
    values = {}
    for r in clean_pings(T.ais_pings(spark, sf001)).where("SOG IS NOT NULL").select("VesselType", "SOG").collect():
        values.setdefault(r["VesselType"], []).append(r["SOG"])
    assert set(got) == set(values)
    for vtype, vals in values.items():
        vals.sort()
        n = len(vals)
        row = got[vtype]
        assert row["n_values"] == n
        assert row["p50_sog"] <= row["p90_sog"] <= row["p99_sog"]
        for q, col in [(0.5, "p50_sog"), (0.9, "p90_sog"), (0.99, "p99_sog")]:
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == row[col]]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1e-9
