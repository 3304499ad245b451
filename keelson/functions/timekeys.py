"""Time keys on TIMESTAMP_NTZ values, computed without any time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def epoch_seconds(ts) -> Column:
    """Whole seconds since 1970-01-01 of a TIMESTAMP_NTZ value."""
    return F.timestamp_diff("SECOND", F.expr(_EPOCH), _c(ts))


def from_epoch_seconds(secs) -> Column:
    """TIMESTAMP_NTZ of whole seconds since 1970-01-01."""
    return F.timestamp_add("SECOND", _c(secs), F.expr(_EPOCH))


def seconds_between(start, end) -> Column:
    """Whole seconds from ``start`` to ``end`` (negative when end is earlier)."""
    return F.timestamp_diff("SECOND", _c(start), _c(end))


def round_to_hour(ts) -> Column:
    """Nearest whole hour, half up: hh:30:00 goes to the next hour."""
    s = epoch_seconds(ts)
    return from_epoch_seconds(F.floor((s + F.lit(1800)) / F.lit(3600)) * F.lit(3600))


def time_bucket(ts, bucket_s: int) -> Column:
    """Index of the fixed-length time bucket holding ``ts``."""
    return F.floor(epoch_seconds(ts) / F.lit(bucket_s)).cast("bigint")


def ntz_date(ts) -> Column:
    """Calendar date of a TIMESTAMP_NTZ value."""
    return F.to_date(_c(ts))
