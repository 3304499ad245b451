"""Cleaning laws: partition of the input, idempotence, order independence, deterministic choice."""

from __future__ import annotations

from keelson.operators import clean as C
from keelson.schemas import AIS_COLUMNS
from tests.rows import ping, pings_df


def _rows():
    # Made-up rows with nulls, sentinels, repeats and out-of-range positions.
    return [
        ping(t=0), ping(t=0), ping(t=0, name="B"), ping(t=0, name=None),
        ping(t=60, sog=102.3, cog=360.0, heading=511.0), ping(t=60, lat=10.5),
        ping(t=None), ping(t=120, lat=None), ping(t=120, lat=91.0), ping(t=120, lon=181.0), ping(mmsi=None, t=5),
        ping(t=180, imo="IMO0000000", status=None, draft=None, cargo=None),
    ]


def test_quarantine_and_clean_partition_input(spark):
    df = pings_df(spark, _rows())
    q = C.invalid_ping_quarantine(df)
    assert [r["reason"] for r in q.orderBy("reason").collect()] == sorted(
        ["time_null", "position_null", "lat_out_of_range", "lon_out_of_range", "mmsi_null"])
    assert q.count() + C.valid_pings(df).count() == df.count()


def test_clean_is_idempotent_and_order_free(spark):
    df = pings_df(spark, _rows())
    once = C.clean_pings(df)
    twice = C.clean_pings(once.select(*AIS_COLUMNS))
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0
    shuffled = C.clean_pings(df.repartition(5).orderBy("IMO"))
    assert once.exceptAll(shuffled).count() == 0


def test_dedupe_keeps_least_with_nulls_last(spark):
    got = C.dedupe_pings(pings_df(spark, _rows())).where("LAT = 10.0 AND BaseDateTime = '2024-01-15 12:00:00'").collect()
    assert len(got) == 1 and got[0]["VesselName"] == "B"


def test_masking_and_flags(spark):
    got = C.clean_pings(pings_df(spark, _rows())).where("BaseDateTime = '2024-01-15 12:01:00' AND LAT = 10.0").first()
    assert got["SOG"] is None and got["COG"] is None and got["Heading"] is None
    flags = C.clean_pings(pings_df(spark, _rows())).where("BaseDateTime = '2024-01-15 12:03:00'").first()
    assert flags["imo_status"] == "placeholder" and flags["status_missing"] and flags["cargo_missing"]


def test_validation_report_counts_duplicates(spark):
    rep = {r["rule_name"]: r["n_failed"] for r in C.validation_report(pings_df(spark, _rows())).collect()}
    assert rep["exact_duplicate"] == 1 and rep["key_duplicate"] == 3
    assert rep["sog_unavailable"] == 1 and rep["mmsi_null"] == 1
