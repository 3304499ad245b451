"""The daily incremental run: ingest pending days and update flags in place of a full recompute.

State kept under one folder:

* ``ingest/``  the landing load (ping table, quarantine, load ledger)
* ``raw/``     all loaded pings with a time, partitioned by the date they were
  sent and the landing day that brought them, so that a run reads the dates it
  touches alone and a rerun replaces what it wrote
* ``clean/``   the clean ping table, partitioned by ais_date
* ``flags/``   the flagged-events table as published versions; each
  version notes the landing days it has absorbed
* ``names/``   per (vessel, name, date) the name's first ping, one version
  per flags version, so identity needs no full history scan

A run loads pending landing days, rewrites the clean partitions of every
date the new pings touch, and re-evaluates the rules only where new pings
can change them.  For each vessel with new pings, the last track break (a
ping whose step from its predecessor exceeds the gap limit, or the track's
first ping) at or before its earliest new ping bounds the change: runs and
visits never span a break, so their flags before the break are final, and
gap flags are final before the ping preceding it.  The break is looked
for in a recent window first and in the whole history only when needed.
The track rules are recomputed from the ping before the break; identity
flags, which depend on a vessel's whole name history, come from the name
table, whose touched dates are rebuilt.  The flags are then upserted by key into a new
version.  A run stopped at any point is simply run again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.operators.clean import clean_pings, valid_pings
from keelson.operators.flags import flagged_events, locate_flags, rule_flags
from keelson.operators.ports import prepare_ports
from keelson.operators.rules import GAP_S, identity_from_first_seen, name_first_seen
from keelson.operators.tracks import step_s, with_neighbours
from keelson.operators.weather import weather_response_load
from keelson.plans.ingest import daily_ais_ingest
from keelson.plans.storage import (
    current_version,
    publish_version,
    read_version,
    write_partitions,
    write_table,
)
from keelson.schemas import AIS_COLUMNS, ANOMALY_TYPES

_TRACK_TYPES = [t for t in ANOMALY_TYPES if t != "identity_inconsistency"]


def store_raw(pings: DataFrame, load: Column, state_dir: str) -> None:
    """Keep pings by the date they were sent; a second call for the same ``load`` replaces the rows of its dates."""
    rows = pings.where("BaseDateTime IS NOT NULL").select(*AIS_COLUMNS, F.to_date("BaseDateTime").alias("ping_date"), load.alias("load"))
    write_partitions(rows, f"{state_dir}/raw", "ping_date", "load")


def raw_pings(spark: SparkSession, state_dir: str, dates: list[dt.date]) -> DataFrame:
    """The loaded pings sent on ``dates``; no other partition is read."""
    return spark.read.parquet(f"{state_dir}/raw").where(F.col("ping_date").isin(dates)).select(*AIS_COLUMNS)


def initialise_state(
    spark: SparkSession, pings: DataFrame, ports: DataFrame, responses: DataFrame, state_dir: str
) -> DataFrame:
    """Start state: the raw and clean tables and version 0 of the flags, from a full run over ``pings``."""
    store_raw(pings, F.lit("before"), state_dir)
    clean_path = f"{state_dir}/clean"
    write_partitions(clean_pings(pings), clean_path, "ais_date")
    clean = spark.read.parquet(clean_path)
    hourly = weather_response_load(responses)
    write_table(name_first_seen(clean, by_date=True), f"{state_dir}/names/v=0")
    flags = flagged_events(clean, prepare_ports(ports), hourly)
    return publish_version(spark, flags, f"{state_dir}/flags", 0, note="")


def _applied_days(spark: SparkSession, flags_dir: str) -> set[str]:
    log = spark.read.parquet(f"{flags_dir}/_versions")
    v = current_version(spark, flags_dir)
    row = log.where(F.col("version") == v).select("note").first()
    return {d for d in (row["note"] if row else "").split(",") if d}


def incremental_anomaly_update(
    spark: SparkSession,
    base_pings: DataFrame,
    lines: DataFrame,
    load_log: DataFrame,
    ports: DataFrame,
    responses: DataFrame,
    state_dir: str,
    gap_s: int = GAP_S,
    lookback_s: int = 2 * 86400,
) -> DataFrame:
    """Load pending landing days and upsert the flags they change; returns the stored flags.

    ``base_pings`` are the pings already loaded before the landing files.
    """
    flags_dir = f"{state_dir}/flags"
    if current_version(spark, flags_dir) is None:
        initialise_state(spark, base_pings, ports, responses, state_dir)
    ingested = daily_ais_ingest(spark, lines, load_log, f"{state_dir}/ingest")
    ledger = spark.read.parquet(f"{state_dir}/ingest/load_log")
    loaded = {r["d"] for r in ledger.where(F.col("status") == "complete")
              .select(F.date_format("ais_date", "yyyy-MM-dd").alias("d")).distinct().collect()}
    applied = _applied_days(spark, flags_dir)
    todo = sorted(loaded - applied)
    new_rows = ingested.where(F.col("ais_date").isin([dt.date.fromisoformat(d) for d in todo]))
    new_valid = valid_pings(new_rows.select(*AIS_COLUMNS))
    if not todo or new_valid.isEmpty():  # days without a valid ping change no flag
        return read_version(spark, flags_dir)

    store_raw(new_rows, F.date_format("ais_date", "yyyy-MM-dd"), state_dir)
    touched = [r[0] for r in new_valid.select(F.to_date("BaseDateTime")).distinct().collect()]
    write_partitions(clean_pings(raw_pings(spark, state_dir, touched)), f"{state_dir}/clean", "ais_date")
    stored = spark.read.parquet(f"{state_dir}/clean")
    clean = stored.select(*AIS_COLUMNS)

    first_new = new_valid.groupBy("MMSI").agg(F.min("BaseDateTime").alias("t_new")).cache()
    vessels = clean.join(first_new, "MMSI", "left_semi")
    # Date partitions that can hold a recent break: a partition filter, so only they are read.
    earliest_new = first_new.agg(F.min("t_new")).first()[0]
    recent_from = (earliest_new - dt.timedelta(seconds=lookback_s)).date()
    recent = stored.where(F.col("ais_date") >= F.lit(recent_from)).select(*AIS_COLUMNS).join(
        first_new, "MMSI", "left_semi")
    cut = _cut_points(vessels, recent, first_new, gap_s, lookback_s).cache()

    ports_p = prepare_ports(ports)
    hourly = weather_response_load(responses)
    # The recomputed stretch starts at each vessel's cut; only dates from the earliest cut are read.
    stretch_from = cut.agg(F.min(F.coalesce("a_ts", "p_ts"))).first()[0].date()
    track = stored.where(F.col("ais_date") >= F.lit(stretch_from)).select(*AIS_COLUMNS).join(cut, "MMSI").where(
        F.col("a_ts").isNull() | (F.col("BaseDateTime") >= F.col("a_ts"))).select(*AIS_COLUMNS)
    # Gaps are placed at the earlier ping, so they are final before the ping
    # preceding the break; every other track rule is final before the break.
    bound = F.when(F.col("anomaly_type") == F.lit("dark_gap"), F.col("a_ts")).otherwise(F.col("p_ts"))
    redo = rule_flags(track, ports_p, hourly, _TRACK_TYPES).join(cut, "MMSI").where(
        F.col("a_ts").isNull() | (F.col("event_ts") >= bound)).drop("a_ts", "p_ts")
    # Names: the per-date first-seen table is rebuilt for the touched dates only,
    # and identity flags of the affected vessels come from that small table.
    version = current_version(spark, flags_dir) + 1
    names_prev = spark.read.parquet(f"{state_dir}/names/v={version - 1}")
    names = names_prev.where(~F.col("ais_date").isin(touched)).unionByName(
        name_first_seen(stored.where(F.col("ais_date").isin(touched)).select(*AIS_COLUMNS), by_date=True))
    write_table(names, f"{state_dir}/names/v={version}")
    names = spark.read.parquet(f"{state_dir}/names/v={version}")
    vessel_names = names.join(first_new, "MMSI", "left_semi").groupBy("MMSI", "VesselName").agg(
        F.min("first").alias("first"))
    identity = identity_from_first_seen(vessel_names).select(
        F.lit("identity_inconsistency").alias("anomaly_type"), "MMSI", "event_ts",
        F.lit(None).cast("timestamp_ntz").alias("end_ts"), "LAT", "LON", "VesselType",
        F.to_json(F.struct("n_names", "names")).alias("context"))
    redo = locate_flags(redo.unionByName(identity), ports_p)

    old = read_version(spark, flags_dir)
    marked = old.join(cut.withColumn("_hit", F.lit(True)), "MMSI", "left")
    drop = F.coalesce(F.col("_hit"), F.lit(False)) & (
        (F.col("anomaly_type") == F.lit("identity_inconsistency"))
        | F.col("a_ts").isNull()
        | (F.col("event_ts") >= bound)
    )
    kept = marked.where(~drop).select(*old.columns)
    note = ",".join(sorted(applied | set(todo)))
    out = publish_version(spark, kept.unionByName(redo.select(*old.columns)), flags_dir, version, note=note)
    cut.unpersist()
    first_new.unpersist()
    return out


def _cut_points(vessels: DataFrame, recent_rows: DataFrame, first_new: DataFrame, gap_s: int,
                lookback_s: int) -> DataFrame:
    """Per affected vessel: ``p_ts``, its last track break at or before its first new ping, and
    ``a_ts``, the ping before that break (both null when the break is the track's first ping).

    The break is searched among ``recent_rows`` (pings of the date partitions
    that can lie within ``lookback_s`` seconds before the first new ping);
    only vessels without a break there are searched over their whole history
    in ``vessels``.
    """
    def breaks(pings: DataFrame, need_prev: bool) -> DataFrame:
        t = with_neighbours(pings.select("MMSI", "BaseDateTime", "LAT", "LON"), [], bucket_s=3600)
        t = t.join(first_new, "MMSI").where(F.col("BaseDateTime") <= F.col("t_new"))
        is_break = step_s() > F.lit(gap_s)
        if need_prev:
            is_break = F.col("prev").isNotNull() & is_break
        else:
            is_break = F.col("prev").isNull() | is_break
        return t.where(is_break).groupBy("MMSI").agg(
            F.max_by(F.struct(F.col("BaseDateTime").alias("p_ts"), F.col("prev.BaseDateTime").alias("a_ts")),
                     F.col("BaseDateTime")).alias("c"),
        ).select("MMSI", "c.p_ts", "c.a_ts")

    recent = recent_rows.join(first_new, "MMSI").where(
        F.col("BaseDateTime") >= F.col("t_new") - F.make_interval(secs=F.lit(lookback_s))
    ).select(*recent_rows.columns)
    found = breaks(recent, need_prev=True).cache()
    rest = first_new.join(found, "MMSI", "left_anti")
    full = breaks(vessels.join(rest, "MMSI", "left_semi"), need_prev=False)
    return found.unionByName(full)
