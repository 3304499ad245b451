"""Jobs that write tables: reruns replace instead of duplicating."""

from __future__ import annotations

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from keelson.plans import ingest
from keelson.plans.cleaning import clean_pings_build
from keelson.plans.incremental import raw_pings, store_raw
from keelson.plans.ports_refresh import port_index_refresh
from keelson.sources import tables as T
from tests.rows import ping, pings_df


def _fresh() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_daily_ingest_rerun_is_idempotent(spark, sf0001):
    out = _fresh()
    lines, log = T.ais_csv_lines(spark, sf0001), T.load_log(spark, sf0001)
    first = ingest.daily_ais_ingest(spark, lines, log, out)
    n1 = first.count()
    ledger1 = spark.read.parquet(f"{out}/load_log").count()
    second = ingest.daily_ais_ingest(spark, lines, log, out)
    assert second.count() == n1 > 0
    assert spark.read.parquet(f"{out}/load_log").count() == ledger1
    done = spark.read.parquet(f"{out}/load_log").where("status = 'complete'").select("ais_date").distinct()
    assert {r[0] for r in done.collect()} >= {dt.date(2024, 1, 15), dt.date(2024, 1, 16)}


def test_pending_days(spark, sf0001):
    got = ingest.pending_days(T.load_log(spark, sf0001), "2024-01-08", "2024-01-16").orderBy("ais_date").collect()
    assert [(r["ais_date"].isoformat(), r["zip_name"], r["last_status"]) for r in got] == [
        ("2024-01-15", "AIS_2024_01_15.zip", "started"), ("2024-01-16", "AIS_2024_01_16.zip", None)]


def test_clean_build_rerun_replaces_dates(spark, sf0001):
    out = _fresh()
    pings = T.ais_pings(spark, sf0001)
    a = clean_pings_build(spark, pings, out).count()
    b = clean_pings_build(spark, pings, out).count()
    assert a == b == spark.read.parquet(f"{out}/clean_pings").count()
    assert spark.read.parquet(f"{out}/validation_report").count() == 15


def test_day_profile_without_files(spark, sf0001):
    out = _fresh()
    rep = ingest.landing_day_profile(spark, T.ais_csv_lines(spark, sf0001), T.load_log(spark, sf0001), "2024-01-20", out)
    got = {(r["section"], r["item"]): r["n"] for r in rep.collect()}
    assert got[("shape", "rows")] == 0 and got[("shape", "columns")] == 17
    assert got[("duplicates", "exact_duplicates")] == 0 and got[("sentinel", "COG_360")] == 0
    assert not [k for k in got if k[0] == "nulls"]


def test_port_refresh_publishes_versions(spark, sf0001):
    out = _fresh()
    ports = T.ports(spark, sf0001)
    a = port_index_refresh(spark, ports, out)
    b = port_index_refresh(spark, ports, out)
    assert a.count() == b.count() == ports.count()
    assert spark.read.parquet(f"{out}/prepared_ports/_versions").agg(F.max("version")).first()[0] == 2


def test_ledger_rows_appended_by_a_load(spark, sf0001):
    out = _fresh()
    log = T.load_log(spark, sf0001)
    before = log.agg(F.max("load_id")).first()[0]
    ingest.daily_ais_ingest(spark, T.ais_csv_lines(spark, sf0001), log, out)
    new = spark.read.parquet(f"{out}/load_log").where(F.col("load_id") > before).orderBy("load_id").collect()
    assert [r["status"] for r in new] == ["started", "started", "complete", "complete"]
    assert [r["load_id"] for r in new] == list(range(before + 1, before + 5))
    done = [r for r in new if r["status"] == "complete"]
    assert all(r["rows_loaded"] > 0 and r["finished_at"] is not None for r in done)
    assert all(r["archive_name"] == f"AIS_{r['ais_date']:%Y_%m_%d}.zip" for r in new)


def test_raw_pings_are_read_by_date_alone(spark):
    state = _fresh()
    store_raw(pings_df(spark, [ping(t=0), ping(t=86400), ping(t=None)]), F.lit("before"), state)
    for _ in range(2):  # a rerun replaces the rows of its own load
        store_raw(pings_df(spark, [ping(t=60), ping(t=2 * 86400)]), F.lit("2024-01-16"), state)
    day = raw_pings(spark, state, [dt.date(2024, 1, 15)])
    assert sorted(r.BaseDateTime.minute for r in day.collect()) == [0, 1]
    plan = day._jdf.queryExecution().executedPlan().toString()
    assert "ping_date" in plan.split("PartitionFilters: [")[1].split("]")[0]
