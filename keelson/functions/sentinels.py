"""In-band "unavailable" markers of the AIS feed and expressions over them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sentinel values meaning "unavailable": course 360.0, speed 102.3, heading 511.0.
COG_UNAVAILABLE = 360.0
SOG_UNAVAILABLE = 102.3
HEADING_UNAVAILABLE = 511.0
# Placeholder IMO number meaning "fake or missing".
IMO_PLACEHOLDER = "IMO0000000"

# Column name -> sentinel value, for the three navigation fields.
NAV_SENTINELS: dict[str, float] = {
    "COG": COG_UNAVAILABLE,
    "SOG": SOG_UNAVAILABLE,
    "Heading": HEADING_UNAVAILABLE,
}


def is_sentinel(column: str) -> Column:
    """True when ``column`` holds its sentinel; false for null."""
    return F.coalesce(F.col(column) == F.lit(NAV_SENTINELS[column]), F.lit(False))


def masked(column: str) -> Column:
    """The column with its sentinel turned into null."""
    return F.when(is_sentinel(column), F.lit(None).cast("double")).otherwise(F.col(column))


def imo_status(column: str = "IMO") -> Column:
    """'missing' for null, 'placeholder' for the fake IMO, else 'present'."""
    c = F.col(column)
    return (
        F.when(c.isNull(), F.lit("missing"))
        .when(c == F.lit(IMO_PLACEHOLDER), F.lit("placeholder"))
        .otherwise(F.lit("present"))
    )
