"""Rule boundaries on hand-made tracks."""

from __future__ import annotations

from pyspark.sql import functions as F

from keelson.operators import ports as PO
from keelson.operators import rules as R
from keelson.operators.clean import clean_pings
from tests.rows import ping, pings_df, port, ports_df


def test_gap_threshold_is_exclusive(spark):
    rows = [ping(t=0), ping(t=3600, lat=10.01), ping(t=7201, lat=10.02)]
    gaps = R.dark_gaps(clean_pings(pings_df(spark, rows))).collect()
    assert [g["gap_s"] for g in gaps] == [3601]


def test_single_ping_gives_no_gap(spark):
    assert R.dark_gaps(clean_pings(pings_df(spark, [ping(t=0)]))).count() == 0


def test_speed_one_bad_position_gives_two_events(spark):
    rows = [ping(t=0, lat=10.0), ping(t=600, lat=11.0), ping(t=1200, lat=10.0), ping(t=1800, lat=10.001)]
    ev = R.speed_inconsistency(clean_pings(pings_df(spark, rows))).orderBy("event_ts").collect()
    assert len(ev) == 2
    assert ev[0]["LAT"] == 11.0 and ev[1]["LAT"] == 10.0


def test_same_second_distant_positions_are_impossible(spark):
    rows = [ping(t=0, lat=10.0), ping(t=0, lat=10.5)]
    assert R.speed_inconsistency(clean_pings(pings_df(spark, rows))).count() == 1


def test_identity_ignores_blank_names_and_keeps_case(spark):
    rows = [ping(t=0, name="SEA STAR"), ping(t=60, name="   "), ping(t=120, name=None),
            ping(t=180, name="Sea Star"), ping(t=240, name="SEA STAR"), ping(t=300, name="\u00a0")]
    out = R.identity_inconsistency(clean_pings(pings_df(spark, rows))).collect()
    assert len(out) == 1
    assert out[0]["names"] == ["SEA STAR", "Sea Star"] and out[0]["n_names"] == 2
    assert out[0]["LAT"] == 10.0


def test_loitering_run_broken_by_gap_and_port(spark):
    ports = PO.prepare_ports(ports_df(spark, [port(1, "PORT A", 0.0, 0.0)]))
    slow_far = [ping(t=i * 600, lat=10.0, lon=10.0, sog=0.2) for i in range(7)]
    after_gap = [ping(t=3600 * 2 + 3601 + i * 600, lat=10.0, lon=10.0, sog=0.2) for i in range(3)]
    in_port = [ping(mmsi=366000009, t=i * 600, lat=0.001, lon=0.0, sog=0.0) for i in range(10)]
    runs = R.loitering(clean_pings(pings_df(spark, slow_far + after_gap + in_port)), ports).collect()
    assert len(runs) == 1
    assert runs[0]["duration_s"] == 3600 and runs[0]["n_pings"] == 7


def test_loitering_ignores_null_speed_pings(spark):
    ports = PO.prepare_ports(ports_df(spark, [port(1, "PORT A", 0.0, 0.0)]))
    rows = [ping(t=0, sog=0.1), ping(t=1800, sog=None), ping(t=3600, sog=0.1)]
    runs = R.loitering(clean_pings(pings_df(spark, rows)), ports).collect()
    assert len(runs) == 1 and runs[0]["n_pings"] == 2


def test_port_pass_needs_neighbours_and_speed(spark):
    ports = PO.prepare_ports(ports_df(spark, [port(1, "PORT A", 10.0, 20.0)]))
    fast = [ping(t=0, lat=9.9, sog=8.0), ping(t=600, lat=10.0, sog=8.0), ping(t=1200, lat=10.1, sog=8.0)]
    slow = [ping(mmsi=2, t=0, lat=9.9), ping(mmsi=2, t=600, lat=10.0, sog=0.3), ping(mmsi=2, t=1200, lat=10.1)]
    starts_in = [ping(mmsi=3, t=0, lat=10.0, sog=9.0), ping(mmsi=3, t=600, lat=10.1, sog=9.0)]
    df = clean_pings(pings_df(spark, fast + slow + starts_in))
    passes = R.port_passes(df, ports).collect()
    assert [p["MMSI"] for p in passes] == [366000001]
    calls = R.port_calls(df, ports).collect()
    assert [c["MMSI"] for c in calls] == [2]


def test_ship_to_ship_pairs_once(spark):
    from keelson.operators.meetings import ship_to_ship
    runs = spark.createDataFrame(
        [(1, ts(0), ts(7200), 10.0, 20.0), (2, ts(600), ts(9000), 10.001, 20.001), (3, ts(0), ts(900), 10.0, 20.0),
         (4, ts(0), ts(7200), 12.0, 20.0)],
        "MMSI bigint, event_ts timestamp_ntz, end_ts timestamp_ntz, LAT double, LON double")
    pairs = ship_to_ship(runs).collect()
    assert [(p["mmsi_a"], p["mmsi_b"]) for p in pairs] == [(1, 2)]
    assert pairs[0]["overlap_s"] == 6600


def ts(s):
    import datetime as dt
    return dt.datetime(2024, 1, 15) + dt.timedelta(seconds=s)


def test_rendezvous_groups_components(spark):
    from keelson.operators.meetings import rendezvous_groups
    pairs = spark.createDataFrame([(1, 2), (2, 3), (10, 11)], "mmsi_a bigint, mmsi_b bigint")
    got = {r["MMSI"]: (r["group_id"], r["group_size"], r["n_meetings"]) for r in rendezvous_groups(pairs).collect()}
    assert got == {1: (1, 3, 2), 2: (1, 3, 2), 3: (1, 3, 2), 10: (10, 2, 1), 11: (10, 2, 1)}
    assert F is not None


def test_only_pings_of_runs_are_stored_for_the_run_scan(spark, monkeypatch):
    sizes, stored = {}, R.stored

    def counted(df, label):
        sizes[label] = df.count()
        return stored(df, label)

    monkeypatch.setattr(R, "stored", counted)
    rows = [ping(t=600 * i, lat=10.0 + i / 1000, sog=0.1 if i < 8 else 9.0) for i in range(40)]
    runs = R.loitering(clean_pings(pings_df(spark, rows)), PO.prepare_ports(ports_df(spark, [port(1, "FAR", 50.0, 50.0)]))).collect()
    assert [(r["n_pings"], r["duration_s"]) for r in runs] == [(8, 4200)]
    assert sizes == {"slow-pings": 8}
