"""Going-dark alerts raised and corrected as reports stream in.

Every micro-batch is first stored as received, partitioned by report date.
For each vessel in the batch, the affected stretch of its track runs from
the last stored report before the batch's earliest report to the first
stored report after its latest one; those neighbours are found in a few
days of stored reports, and in the whole history only when the vessel's
first/last-seen record shows they lie further away.  Only that stretch is cleaned and searched for gaps, and the
alerts of the stretch are replaced in a new version of the alert table.
A report arriving late therefore retracts the alert it splits, a duplicate
that cleaning replaces updates the alert, and replaying a batch rebuilds
the same version from the same base.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from keelson.operators.clean import clean_pings, valid_pings
from keelson.operators.rules import GAP_S, dark_gaps
from keelson.plans.storage import folder_names, is_written, path_exists
from keelson.schemas import AIS_COLUMNS, AIS_SCHEMA

ALERT_SCHEMA = (
    "MMSI bigint, event_ts timestamp_ntz, end_ts timestamp_ntz, LAT double, LON double, "
    "VesselType int, gap_s bigint"
)


SEEN_SCHEMA = "MMSI bigint, first_ts timestamp_ntz, last_ts timestamp_ntz"


def _version(spark: SparkSession, root: str, version: int, schema: str) -> DataFrame:
    path = f"{root}/v={version}"
    if version < 0 or not path_exists(spark, f"{path}/_SUCCESS"):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def _neighbours(received: DataFrame, bounds: DataFrame) -> DataFrame:
    ts = F.col("BaseDateTime")
    return valid_pings(received).join(bounds, "MMSI").groupBy("MMSI").agg(
        F.max(F.when(ts < F.col("t_min"), ts)).alias("lo"),
        F.min(F.when(ts > F.col("t_max"), ts)).alias("hi"),
    )


def update_alerts(
    spark: SparkSession, batch: DataFrame, batch_id: int, out_dir: str, gap_s: int = GAP_S,
    window_days: int = 2,
) -> None:
    """Store one batch of reports and publish alert version ``batch_id``.

    Received reports are stored per batch and report date.  Each vessel's
    neighbouring stored reports are looked for within ``window_days`` of
    the batch's reports (a partition-pruned read); a per-vessel first and
    last seen table tells when a neighbour can only lie further away, and
    only those vessels are looked up in the whole history.
    """
    received_root = f"{out_dir}/received"
    (batch.select(*AIS_COLUMNS, F.to_date("BaseDateTime").alias("ais_date"))
     .write.mode("overwrite").partitionBy("ais_date").parquet(f"{received_root}/batch_id={batch_id}"))
    received = spark.read.parquet(received_root).where(F.col("batch_id") <= batch_id)
    alerts_root, seen_root = f"{out_dir}/alerts", f"{out_dir}/seen"
    base = _version(spark, alerts_root, batch_id - 1, ALERT_SCHEMA)
    seen = _version(spark, seen_root, batch_id - 1, SEEN_SCHEMA)

    bounds = valid_pings(batch.select(*AIS_COLUMNS)).groupBy("MMSI").agg(
        F.min("BaseDateTime").alias("t_min"), F.max("BaseDateTime").alias("t_max")).cache()
    span = bounds.agg(F.min("t_min").alias("a"), F.max("t_max").alias("b")).first()
    if span is None or span["a"] is None:
        base.write.mode("overwrite").parquet(f"{alerts_root}/v={batch_id}")
        seen.write.mode("overwrite").parquet(f"{seen_root}/v={batch_id}")
        bounds.unpersist()
        return
    lo_day = span["a"].date() - dt.timedelta(days=window_days)
    hi_day = span["b"].date() + dt.timedelta(days=window_days)
    in_window = received.where(F.col("ais_date").between(lo_day, hi_day)).select(*AIS_COLUMNS)
    near = bounds.join(_neighbours(in_window, bounds), "MMSI", "left").join(seen, "MMSI", "left")
    # A neighbour outside the window exists only if the vessel was seen beyond it before.
    far = (F.col("lo").isNull() & (F.col("first_ts") < F.col("t_min"))) | (
        F.col("hi").isNull() & (F.col("last_ts") > F.col("t_max")))
    resolved = near.where(~F.coalesce(far, F.lit(False))).select("MMSI", "t_min", "t_max", "lo", "hi")
    unresolved = near.where(F.coalesce(far, F.lit(False))).select("MMSI", "t_min", "t_max")
    if not unresolved.isEmpty():
        history = received.join(unresolved.select("MMSI"), "MMSI", "left_semi").select(*AIS_COLUMNS)
        resolved = resolved.unionByName(
            unresolved.join(_neighbours(history, unresolved), "MMSI", "left").select(
                "MMSI", "t_min", "t_max", "lo", "hi"))
    edges = resolved.select(
        "MMSI", F.coalesce("lo", "t_min").alias("lo"), "hi", F.coalesce("hi", "t_max").alias("hi_incl"),
    ).cache()
    reach = edges.agg(F.min("lo").alias("a"), F.max("hi_incl").alias("b")).first()
    ts = F.col("BaseDateTime")
    stretch = (
        received.where(F.col("ais_date").between(reach["a"].date(), reach["b"].date()))
        .select(*AIS_COLUMNS)
        .join(edges, "MMSI")
        .where((ts >= F.col("lo")) & (ts <= F.col("hi_incl")))
        .select(*AIS_COLUMNS)
    )
    in_range = (F.col("event_ts") >= F.col("lo")) & (F.col("hi").isNull() | (F.col("event_ts") < F.col("hi")))
    fresh = dark_gaps(clean_pings(stretch), gap_s=gap_s).join(edges, "MMSI").where(in_range).select(
        *[c.split(" ")[0] for c in ALERT_SCHEMA.split(", ")])
    kept = base.join(edges, "MMSI", "left").where(F.col("lo").isNull() | ~in_range).select(*base.columns)
    kept.unionByName(fresh).write.mode("overwrite").parquet(f"{alerts_root}/v={batch_id}")
    merged = seen.unionByName(bounds.select("MMSI", F.col("t_min").alias("first_ts"), F.col("t_max").alias("last_ts")))
    merged.groupBy("MMSI").agg(F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts")).write.mode(
        "overwrite").parquet(f"{seen_root}/v={batch_id}")
    edges.unpersist()
    bounds.unpersist()


def start_dark_gap_alerts(
    spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str,
    max_files_per_trigger: int = 1, gap_s: int = GAP_S, window_days: int = 2,
) -> StreamingQuery:
    """Start the alert stream over Parquet ping files in ``source_dir``; stop when caught up."""
    stream = spark.readStream.schema(AIS_SCHEMA).option("maxFilesPerTrigger", max_files_per_trigger).parquet(source_dir)

    def sink(batch: DataFrame, batch_id: int) -> None:
        update_alerts(spark, batch, batch_id, out_dir, gap_s, window_days)

    return (
        stream.writeStream.foreachBatch(sink)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )


def current_alerts(spark: SparkSession, out_dir: str) -> DataFrame:
    """The newest complete alert version."""
    root = f"{out_dir}/alerts"
    if not path_exists(spark, root):
        return spark.createDataFrame([], ALERT_SCHEMA)
    # From the folders' names, since the newest version may hold no alert at all.
    versions = [int(name.removeprefix("v=")) for name in folder_names(spark, root) if name.startswith("v=")]
    done = [v for v in versions if is_written(spark, f"{root}/v={v}")]
    if not done:
        return spark.createDataFrame([], ALERT_SCHEMA)
    return _version(spark, root, max(done), ALERT_SCHEMA)
