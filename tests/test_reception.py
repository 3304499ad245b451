"""Vessels heard near a signal gap, against a comparison of every gap with every ping."""

from __future__ import annotations

import random

import pytest

from keelson import catalog
from keelson.operators.clean import clean_pings
from keelson.operators.reception import dark_gap_reception
from keelson.operators.rules import dark_gaps
from keelson.sources import tables as T
from tests.rows import ping, pings_df
from tests.test_segments import km


def plain(gaps, pings, radius_km: float = 20.0) -> dict:
    out = {}
    for g in gaps:
        seen = [
            (km((0, g.LAT, g.LON), (0, p.LAT, p.LON)), p.MMSI) for p in pings
            if p.MMSI != g.MMSI and 0 < (p.BaseDateTime - g.event_ts).total_seconds() <= 3600
        ]
        seen = [x for x in seen if x[0] <= radius_km]
        out[g.MMSI, g.event_ts] = (len({m for _, m in seen}), min(seen)[0] if seen else None)
    return out


def check(rows, want: dict) -> None:
    assert len(rows) == len(want)
    for r in rows:
        n, nearest = want[r.MMSI, r.event_ts]
        assert r.n_vessels_heard == n and r.nearest_km == (None if nearest is None else pytest.approx(nearest, abs=1e-6))


def test_made_up_gaps_near_poles_and_the_antimeridian(spark):
    rng, rows = random.Random(6), []
    for place, (lat, lon) in enumerate([(10.0, 179.95), (89.9, 0.0), (-65.0, -180.0), (0.0, 0.0)]):
        for vessel in range(8):
            for t in rng.sample(range(0, 20_000, 600), 8):
                east = lon + rng.uniform(-0.2, 0.2) * (900 if lat > 89 else 1)
                rows.append(ping(mmsi=366000000 + 10 * place + vessel, t=t, lat=lat + rng.uniform(-0.09, 0.09), lon=(east + 180) % 360 - 180))
    clean = clean_pings(pings_df(spark, [*rows, ping(mmsi=399000001, t=0, lat=40.0), ping(mmsi=399000001, t=9000, lat=40.0)])).cache()
    gaps = dark_gaps(clean)
    want = plain(gaps.collect(), clean.collect())
    assert sum(n > 0 for n, _ in want.values()) > 20 and (0, None) in want.values()
    check(dark_gap_reception(gaps, clean).collect(), want)
    assert dark_gap_reception(gaps.limit(0), clean).count() == 0


def test_all_gaps_of_the_loaded_pings(spark, sf0001):
    clean = clean_pings(T.ais_pings(spark, sf0001)).cache()
    check(catalog.dark_gap_reception(spark, sf0001).collect(), plain(dark_gaps(clean).collect(), clean.collect()))
