"""Segments, playback frames and voyages against plain computations over whole tracks."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest

from keelson import catalog
from keelson.functions.geo import EARTH_RADIUS_KM
from keelson.operators.clean import clean_pings
from keelson.operators import segments
from keelson.operators.ports import prepare_ports
from keelson.operators.rules import port_calls
from keelson.operators.segments import playback_frames, track_segments
from keelson.operators.voyages import port_voyages
from keelson.schemas import PING_KEY
from keelson.sources import tables as T
from tests.rows import T0, ping, pings_df, port, ports_df


def km(a, b) -> float:
    p, q = math.radians(a[1]), math.radians(b[1])
    h = math.sin((q - p) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin(math.radians(b[2] - a[2]) / 2) ** 2
    return 2 * EARTH_RADIUS_KM * math.asin(math.sqrt(min(h, 1.0)))


def plain_segments(pings: list[tuple]) -> dict[tuple, tuple[int, int]]:
    """(segment number, size) of each (MMSI, time, lat, lon), by following all links."""
    out, tracks = {}, {}
    for mmsi, *place in pings:
        tracks.setdefault(mmsi, []).append(tuple(place))
    for mmsi, track in tracks.items():
        track.sort()
        part = list(range(len(track)))
        for j, b in enumerate(track):
            for i in range(j - 1, -1, -1):
                s = (b[0] - track[i][0]).total_seconds()
                if s > 3600:
                    break
                if part[i] != part[j] and ((d := km(track[i], b)) <= 1 or d / 1.852 <= 50 * s / 3600):
                    old, new = max(part[i], part[j]), min(part[i], part[j])
                    part = [new if p == old else p for p in part]
        number = {p: n for n, p in enumerate(dict.fromkeys(part), 1)}
        out |= {(mmsi, *place): (number[p], part.count(p)) for place, p in zip(track, part, strict=True)}
    return out


def shared_id(spark, seed: int):
    """Five ships under one id, one of them across the antimeridian, and stray positions."""
    rng, rows = random.Random(seed), []
    for ship in range(5):
        t, lat, lon = 0, rng.uniform(-60, 60), 179.9 if ship == 0 else rng.uniform(-180, 180)
        for _ in range(60):
            t += rng.choice([20, 300, 600, 1700, 3600, 3601, 9000])
            lat, lon = lat + rng.uniform(-0.02, 0.02), (lon + rng.uniform(0, 0.05) + 180) % 360 - 180
            rows.append(ping(t=t, lat=lat, lon=lon))
            if rng.random() < 0.1:
                rows.append(ping(t=t + rng.choice([0, 30]), lat=lat + rng.choice([1.9, 0.7, 0.005]), lon=lon))
    return pings_df(spark, rows)


@pytest.mark.parametrize("seed", [1, 2])
def test_ships_that_share_an_id_come_apart(spark, seed):
    pings = shared_id(spark, seed)
    want = plain_segments([tuple(r) for r in pings.select(*PING_KEY).collect()])
    got = {tuple(r)[:4]: tuple(r)[4:] for r in track_segments(pings, bucket_s=900).collect()}
    assert got == want and len({n for n, _ in want.values()}) > 5


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_segments_of_stored_pings(spark, request, sf0001, folder):
    base_dir = sf0001 if folder == "sf0001" else sf0001.replace("sf0.001", "odd")
    pings = clean_pings(T.ais_pings(spark, base_dir)).select(*PING_KEY)
    want = plain_segments([tuple(r) for r in pings.collect()])
    assert {tuple(r)[:4]: tuple(r)[4:] for r in catalog.track_segments(spark, base_dir).collect()} == want


def test_frames_match_a_walk_along_each_segment(spark):
    segments = track_segments(shared_id(spark, 3), keep=["VesselName"]).cache()
    tracks: dict[int, list] = {}
    for r in segments.collect():
        tracks.setdefault(r.segment_no, []).append((r.BaseDateTime, r.LAT, r.LON))
    want = {}
    for number, track in tracks.items():
        track.sort()
        frame = track[0][0].replace(minute=track[0][0].minute // 10 * 10, second=0)
        while frame <= track[-1][0]:
            if frame >= track[0][0]:
                p = max(x for x in track if x[0] <= frame)
                q = min((x for x in track if x[0] > frame), default=p)
                passed = 0 if p[0] == frame else (frame - p[0]) / (q[0] - p[0])
                east = (q[2] - p[2] + 540) % 360 - 180
                want[number, frame] = (p[1] + passed * (q[1] - p[1]), (p[2] + passed * east + 540) % 360 - 180)
            frame += dt.timedelta(minutes=10)
    got = {(r.segment_no, r.frame_ts): (r.LAT, r.LON) for r in playback_frames(segments).collect()}
    assert got.keys() == want.keys() and len(want) > 100
    assert all(got[k] == pytest.approx(want[k], abs=1e-7) for k in want)


def test_frames_halfway_round_the_antimeridian(spark):
    rows = [ping(t=0, lat=0.0, lon=179.95), ping(t=1200, lat=0.2, lon=-179.95, name=None), ping(t=1260, lat=0.2, lon=-179.95)]
    frames = playback_frames(track_segments(pings_df(spark, rows), keep=["VesselName"])).orderBy("frame_ts").collect()
    assert [(r.frame_ts - T0).total_seconds() for r in frames] == [0, 600, 1200]
    assert [round(r.LAT, 6) for r in frames] == [0, 0.1, 0.2] and abs(frames[1].LON) == pytest.approx(180)
    assert [r.VesselName for r in frames] == ["TEST VESSEL", "TEST VESSEL", None]


def check_voyages(clean, ports):
    """Compare with a plain walk from call to call; returns the number of voyages."""
    tracks: dict[int, list] = {}
    for r in clean.select(*PING_KEY).collect():
        tracks.setdefault(r.MMSI, []).append(tuple(r)[1:])
    calls: dict[int, list] = {}
    for r in port_calls(clean, ports).collect():
        calls.setdefault(r.MMSI, []).append(((r.arrival_ts, r.LAT, r.LON), r.n_pings, r.port_number))
    want = {}
    for mmsi, own in calls.items():
        own.sort()
        track = sorted(tracks[mmsi])
        for (a, n, port_a), (b, _, port_b) in zip(own, own[1:], strict=False):
            if port_a != port_b:
                passage = track[track.index(a) + n - 1 : track.index(b) + 1]
                steps = list(zip(passage, passage[1:], strict=False))
                gaps = sum((y[0] - x[0]).total_seconds() > 3600 for x, y in steps)
                want[mmsi, *b] = (passage[0][0], port_a, port_b, gaps, pytest.approx(sum(km(x, y) for x, y in steps), rel=1e-9))
    found = port_voyages(clean, ports).collect()
    assert {(r.MMSI, r.arrival_ts, r.LAT, r.LON): (r.departure_ts, r.from_port_number, r.to_port_number, r.n_dark_gaps, r.distance_km) for r in found} == want
    assert all(r.duration_s == (r.arrival_ts - r.departure_ts).total_seconds() for r in found)
    return len(want)


def test_voyages_match_a_plain_sum(spark, sf001):
    assert check_voyages(clean_pings(T.ais_pings(spark, sf001)), prepare_ports(T.ports(spark, sf001))) > 0


def test_voyages_with_short_calls_and_silences(spark):
    ports = prepare_ports(ports_df(spark, [port(1, "A", 0.0, 0.0), port(2, "B", 0.0, 1.0), port(3, "C", 0.0, 2.0)]))
    stops = [(0, 0.0, 0.1), (600, 0.0, 0.1), (4000, 0.3, 5.0), (9000, 1.0, 0.1), (9600, 1.3, 9.0), (13000, 1.0, 0.1), (16000, 1.5, 9.0), (19000, 2.0, 9.0), (26000, 0.0, 0.2)]
    rows = [ping(t=t, lat=0.0, lon=lon, sog=sog) for t, lon, sog in stops]
    assert check_voyages(clean_pings(pings_df(spark, rows)), ports) == 2


def test_runs_that_alternate_are_connected_by_few_links(spark, monkeypatch):
    """Two ships under one id report in turn: each ping is a run of its own, but there are two tracks only."""
    n_links, connect = [], segments.connected_components

    def counted(links, a="a", b="b"):
        n_links.append(links.where(f"{a} <> {b}").distinct().count())
        return connect(links, a, b)

    monkeypatch.setattr(segments, "connected_components", counted)
    rows = [ping(t=60 * i, lat=10.0 + 30 * (i % 2)) for i in range(600)]
    found = track_segments(clean_pings(pings_df(spark, rows))).groupBy("segment_no", "n_pings").count().collect()
    assert sorted(map(tuple, found)) == [(1, 300, 300), (2, 300, 300)]
    assert n_links[0] < 20


def test_playback_computes_the_segments_once(spark):
    rows_read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    found = track_segments(clean_pings(pings_df(spark, [ping(t=300 * i) for i in range(20)])), keep=["VesselName"])
    assert playback_frames(found.mapInArrow(counted, found.schema)).count() == 10
    assert rows_read.value == 20
