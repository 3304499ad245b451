"""Track-order primitives that stay balanced when one vessel id is huge.

A vessel track is one MMSI's pings ordered by (BaseDateTime, LAT, LON);
days never cut it.  A window partitioned by MMSI alone would send a whole
track to one task, and one default id can hold a large share of all rows.
So every track computation here is a two-level scan:

1. Pings are windowed by (MMSI, time bucket): lag, lead and running values
   inside a bucket.
2. Only the first and last ping of each bucket (or one summary per bucket)
   go into a small edge table, windowed by MMSI over bucket order.  The
   edge table holds one row per (vessel, bucket), so even the largest
   vessel contributes only its number of buckets.
3. The edge results are joined back on (MMSI, bucket), which reuses the
   partitioning of step 1: the large side is shuffled once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keelson.functions.timekeys import seconds_between, time_bucket
from keelson.schemas import TRACK_ORDER

# Default bucket length: one hour of reports per (vessel, bucket) task slice.
DEFAULT_BUCKET_S = 3600

_BKT = "_trk_bucket"


def _bucketed(df: DataFrame, bucket_s: int) -> DataFrame:
    return df.withColumn(_BKT, time_bucket(TRACK_ORDER[0], bucket_s))


def with_neighbours(
    df: DataFrame,
    payload: list[str],
    *,
    key: str | list[str] = "MMSI",
    bucket_s: int = DEFAULT_BUCKET_S,
    prev_name: str = "prev",
    next_name: str = "next",
) -> DataFrame:
    """Add ``prev`` and ``next``: the neighbouring pings of each ping's track.

    Each is a struct of the track-order columns (BaseDateTime, LAT, LON) and
    ``payload``, null at the ends of the track.  Track order must be total
    (true for clean pings, whose key is unique).  The input is shuffled once,
    on (vessel, bucket); each bucket's first and last ping come from a
    map-side partial aggregate of the input, so only one small row per
    (vessel, bucket) and task crosses the network for the edge table.
    ``key`` names the column, or the columns, that tell tracks apart.
    """
    keys = [key] if isinstance(key, str) else key
    fields = TRACK_ORDER + [c for c in payload if c not in TRACK_ORDER]
    base, record = _bucketed(df, bucket_s), F.struct(*fields)
    edges = base.groupBy(*keys, _BKT).agg(F.min(record).alias("_trk_first"), F.max(record).alias("_trk_last"))
    wb = Window.partitionBy(*keys).orderBy(_BKT)
    edges = edges.select(
        *keys,
        _BKT,
        F.lag("_trk_last").over(wb).alias("_trk_prev_edge"),
        F.lead("_trk_first").over(wb).alias("_trk_next_edge"),
    )
    w = Window.partitionBy(*keys, _BKT).orderBy(*TRACK_ORDER)
    # Field by field: a struct made before the window would be shuffled besides the columns it repeats.
    inside = {f"_trk_{side}_{c}": move(c).over(w) for side, move in (("prev", F.lag), ("next", F.lead)) for c in fields}
    out = base.withColumns(inside).join(edges, [*keys, _BKT], "left")

    def neighbour(side: str) -> Column:
        within = F.struct(*[F.col(f"_trk_{side}_{c}").alias(c) for c in fields])
        return F.when(F.col(f"_trk_{side}_{TRACK_ORDER[0]}").isNotNull(), within).otherwise(F.col(f"_trk_{side}_edge"))

    return out.withColumns({prev_name: neighbour("prev"), next_name: neighbour("next")}).drop(
        *inside, "_trk_prev_edge", "_trk_next_edge", _BKT)


def with_run_start(
    df: DataFrame,
    is_start: Column,
    *,
    key: str = "MMSI",
    bucket_s: int = DEFAULT_BUCKET_S,
    name: str = "run_start",
) -> DataFrame:
    """Add ``run_start``: the (BaseDateTime, LAT, LON) of the latest start at or before each ping.

    ``is_start`` marks pings that open a run.  For a ping inside a run the
    value identifies its run; pings before the track's first start get null.
    Starts grow with track order, so the carry across buckets is a running
    ``max`` over the per-bucket latest start.
    """
    start_key = F.struct(*[F.col(c) for c in TRACK_ORDER])
    base = _bucketed(df, bucket_s).withColumn("_trk_start", F.when(is_start, start_key))
    per_bucket = base.groupBy(key, _BKT).agg(F.max("_trk_start").alias("_trk_bucket_start"))
    w = Window.partitionBy(key, _BKT).orderBy(*TRACK_ORDER).rowsBetween(Window.unboundedPreceding, 0)
    d = base.withColumn("_trk_run_in", F.max("_trk_start").over(w))
    wb = Window.partitionBy(key).orderBy(_BKT).rowsBetween(Window.unboundedPreceding, -1)
    carry = per_bucket.select(key, _BKT, F.max("_trk_bucket_start").over(wb).alias("_trk_carry"))
    out = d.join(carry, [key, _BKT], "left")
    return out.withColumn(name, F.coalesce("_trk_run_in", "_trk_carry")).drop(
        "_trk_start", "_trk_run_in", "_trk_carry", _BKT
    )


def step_s(prev: str = "prev") -> Column:
    """Seconds from the previous ping to this one (null at a track's start)."""
    return seconds_between(F.col(f"{prev}.BaseDateTime"), F.col("BaseDateTime"))


def step_to_next_s(nxt: str = "next") -> Column:
    """Seconds from this ping to the next one (null at a track's end)."""
    return seconds_between(F.col("BaseDateTime"), F.col(f"{nxt}.BaseDateTime"))
