"""Measuring the rules against reviewers' verdicts.

A review covers one vessel id and one anomaly type over a time span.  Reviews
are expanded to the days they cover and joined to flags on (vessel, type, day),
so an id with many flags and many short reviews is spread over its days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelson.schemas import ANOMALY_TYPES

TRUE, FALSE = "true_positive", "false_positive"
# Candidate thresholds for the length of a gap or a loitering run, in hours.
THRESHOLD_HOURS = 24


def with_verdict(flags: DataFrame, reviews: DataFrame) -> DataFrame:
    """Flags with a column ``verdict``: that of the latest review covering them, null without one.

    Only the verdicts 'true_positive' and 'false_positive' count.  Of reviews
    filed at the same time the one with the larger id decides.  ``flags`` has
    at most one row per (anomaly_type, MMSI, event_ts, LAT, LON).
    """
    key = ["anomaly_type", "MMSI", "event_ts", "LAT", "LON"]
    days = F.sequence(F.to_date("from_ts"), F.to_date("to_ts"))
    decided = reviews.where(F.col("verdict").isin(TRUE, FALSE) & (F.col("from_ts") <= F.col("to_ts"))).select(
        "anomaly_type", "MMSI", F.explode(days).alias("day"), "from_ts", "to_ts",
        F.struct("reviewed_at", "review_id", "verdict").alias("review"),
    )
    latest = (
        flags.select(*key, F.to_date("event_ts").alias("day"))
        .join(decided, ["anomaly_type", "MMSI", "day"])
        .where(F.col("event_ts").between(F.col("from_ts"), F.col("to_ts")))
        .groupBy(*key)
        .agg(F.max("review")["verdict"].alias("verdict"))
    )
    return flags.join(latest, key, "left")


def false_positive_rates(flags: DataFrame, loitering_anywhere: DataFrame, reviews: DataFrame) -> DataFrame:
    """False-positive rate of each rule by reviewers' verdicts, with and without port context.

    With port context, flags near a port are left out; port passes always have
    it.  Without, all flags count, and loitering means ``loitering_anywhere``:
    the runs found when ports are ignored.
    """
    kind, near = F.col("anomaly_type"), F.col("near_port")
    contexts = (
        F.when(kind == "port_pass", F.array(F.lit(True)))
        .when(kind == "loitering", F.when(~near, F.array(F.lit(True))))
        .when(near, F.array(F.lit(False)))
        .otherwise(F.array(F.lit(True), F.lit(False)))
    )
    columns = ["anomaly_type", "port_context", "verdict"]
    judged = with_verdict(flags, reviews).withColumn("port_context", F.explode(contexts)).select(*columns)
    anywhere = loitering_anywhere.select(F.lit("loitering").alias("anomaly_type"), "MMSI", "event_ts", "LAT", "LON")
    judged = judged.unionByName(with_verdict(anywhere, reviews).withColumn("port_context", F.lit(False)).select(*columns))
    counts = judged.groupBy("anomaly_type", "port_context").agg(
        F.count(F.lit(1)).alias("n_flags"),
        F.count_if(F.col("verdict") == TRUE).alias("n_true"),
        F.count_if(F.col("verdict") == FALSE).alias("n_false"),
    )
    cases = [(t, c) for t in ANOMALY_TYPES for c in (True, False) if c or t != "port_pass"]
    all_cases = flags.sparkSession.createDataFrame(cases, "anomaly_type string, port_context boolean")
    return all_cases.join(counts, ["anomaly_type", "port_context"], "left").fillna(0, ["n_flags", "n_true", "n_false"]).withColumn(
        "false_positive_rate", F.try_divide(F.col("n_false").cast("double"), F.col("n_true") + F.col("n_false")))


def _f1(kept_true: Column, kept_false: Column, all_true: Column) -> Column:
    # 2t / (2t + f + m), where the missed m are the true flags not kept.
    return 2.0 * kept_true / (kept_true + kept_false + all_true)


def duration_thresholds(flags: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per anomaly and vessel type, the duration from which gaps and loitering agree best with the reviewers.

    Thresholds are whole hours up to ``THRESHOLD_HOURS``.  The best has the
    highest F1 score against the verdicts, the smallest on ties.  Types
    without a confirmed flag have no row.
    """
    group = ["anomaly_type", "VesselType"]
    timed = flags.where(F.col("anomaly_type").isin("dark_gap", "loitering"))
    length = F.timestamp_diff("SECOND", F.col("event_ts"), F.col("end_ts"))
    # A gap must exceed the threshold, a loitering run may equal it.
    hours = F.floor((length - F.when(F.col("anomaly_type") == "dark_gap", 1).otherwise(0)) / 3600)
    judged = with_verdict(timed, reviews).where(F.col("verdict").isNotNull()).select(
        *group, (F.col("verdict") == TRUE).alias("real"), F.least(hours, F.lit(THRESHOLD_HOURS)).alias("hours"))
    # Few rows remain per type; each counts for every threshold up to its hours.
    lengths = judged.groupBy(*group, "real", "hours").agg(F.count(F.lit(1)).alias("n"))
    tried = lengths.withColumn("threshold_h", F.explode(F.sequence(F.lit(1), F.lit(THRESHOLD_HOURS))))
    kept = F.col("hours") >= F.col("threshold_h")
    scores = tried.groupBy(*group, "threshold_h").agg(
        F.sum(F.when(kept & F.col("real"), F.col("n")).otherwise(0)).alias("n_true"),
        F.sum(F.when(kept & ~F.col("real"), F.col("n")).otherwise(0)).alias("n_false"),
        F.sum(F.when(F.col("real"), F.col("n")).otherwise(0)).alias("all_true"),
    ).where(F.col("all_true") > 0).withColumn("f1", _f1(F.col("n_true"), F.col("n_false"), F.col("all_true")))
    best = F.max_by(F.struct("threshold_h", "n_true", "n_false", "f1"), F.struct("f1", -F.col("threshold_h")))
    return scores.groupBy(*group).agg(
        best.alias("best"), F.max(F.when(F.col("threshold_h") == 1, F.col("f1"))).alias("f1_default")
    ).select(*group, "best.*", "f1_default")
