"""Track primitives: neighbours and runs across time buckets equal a plain per-vessel window."""

from __future__ import annotations

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from keelson.operators.tracks import with_neighbours, with_run_start
from tests.rows import ping, pings_df


def _track_rows(seed=7, n=300):
    rnd = random.Random(seed)
    rows = []
    for mmsi in (366000001, 366000002, 369990001):
        t = 0
        for _ in range(n):
            t += rnd.choice([1, 30, 600, 3599, 3600, 3601, 7200, 86400])
            rows.append(ping(mmsi=mmsi, t=t, lat=rnd.uniform(-1, 1), lon=rnd.uniform(-1, 1), sog=rnd.choice([0.1, 5.0])))
    # Two positions in the same second.
    rows.append(ping(mmsi=366000001, t=5, lat=0.5, lon=0.5))
    rows.append(ping(mmsi=366000001, t=5, lat=0.6, lon=0.5))
    return rows


def test_neighbours_match_plain_window(spark):
    df = pings_df(spark, _track_rows())
    got = with_neighbours(df.select("MMSI", "BaseDateTime", "LAT", "LON"), [], bucket_s=600)
    w = Window.partitionBy("MMSI").orderBy("BaseDateTime", "LAT", "LON")
    want = df.select(
        "MMSI", "BaseDateTime", "LAT", "LON",
        F.lag(F.struct("BaseDateTime", "LAT", "LON")).over(w).alias("prev"),
        F.lead(F.struct("BaseDateTime", "LAT", "LON")).over(w).alias("next"),
    )
    got = got.select("MMSI", "BaseDateTime", "LAT", "LON", "prev", "next")
    assert got.exceptAll(want).count() == 0
    assert want.exceptAll(got).count() == 0


def test_run_start_matches_running_count(spark):
    df = pings_df(spark, _track_rows(seed=11)).select("MMSI", "BaseDateTime", "LAT", "LON", "SOG")
    is_start = F.col("SOG") < 1.0
    got = with_run_start(df, is_start, bucket_s=3600)
    w = Window.partitionBy("MMSI").orderBy("BaseDateTime", "LAT", "LON").rowsBetween(Window.unboundedPreceding, 0)
    want = df.withColumn(
        "run_start", F.max(F.when(is_start, F.struct("BaseDateTime", "LAT", "LON"))).over(w))
    assert got.exceptAll(want).count() == 0
    assert want.exceptAll(got).count() == 0


def test_results_do_not_depend_on_partitioning(spark):
    df = pings_df(spark, _track_rows(seed=3))
    a = with_neighbours(df.repartition(1), [], bucket_s=900)
    b = with_neighbours(df.repartition(7, "LAT"), [], bucket_s=900)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
