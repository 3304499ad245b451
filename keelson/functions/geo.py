"""Great-circle distance and the 0.25-degree grid used for spatial keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Mean Earth radius in km (IUGG), used for every distance.
EARTH_RADIUS_KM = 6371.0088
# One knot is 1.852 km/h.
KM_PER_NAUTICAL_MILE = 1.852
# Size of a grid cell in degrees for weather and density keys.
CELL_DEG = 0.25


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def haversine_km(lat1, lon1, lat2, lon2) -> Column:
    """Great-circle distance in km; null when any input is null.

    The haversine term is clamped to 1 so rounding can never produce NaN; a
    ``when`` is used instead of ``least`` so a null stays null.
    """
    p1, p2 = F.radians(_c(lat1)), F.radians(_c(lat2))
    dlat = p2 - p1
    dlon = F.radians(_c(lon2)) - F.radians(_c(lon1))
    a = F.pow(F.sin(dlat / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlon / 2), 2)
    a = F.when(a > 1.0, F.lit(1.0)).otherwise(a)
    return F.lit(2.0 * EARTH_RADIUS_KM) * F.asin(F.sqrt(a))


def cell_index(coord, cell_deg: float = CELL_DEG) -> Column:
    """Grid row or column of a coordinate: floor(coord / cell_deg) as bigint."""
    return F.floor(_c(coord) / F.lit(cell_deg)).cast("bigint")


def cell_centre(index, cell_deg: float = CELL_DEG) -> Column:
    """Centre coordinate of a grid row or column."""
    return _c(index).cast("double") * F.lit(cell_deg) + F.lit(cell_deg / 2)


def circle_cells(lat, lon, radius_km, cell_deg: float) -> Column:
    """Array of (cell_lat, cell_lon) structs of every grid cell a circle touches.

    The circle of ``radius_km`` around (lat, lon) spans ``degrees(r / R)`` in
    latitude and ``degrees(asin(sin(r / R) / cos(lat)))`` in longitude.  When
    the circle reaches a pole, or the longitude span would exceed a half turn,
    every column of the touched rows is used.  Columns wrap at the
    antimeridian, so the result joins on exact cell equality with points
    keyed by ``cell_index``.
    """
    lat_c, lon_c, r = _c(lat), _c(lon), _c(radius_km)
    n_cols = int(round(360.0 / cell_deg))
    ang = r / F.lit(EARTH_RADIUS_KM)
    dlat = F.degrees(ang)
    sin_ratio = F.sin(ang) / F.cos(F.radians(lat_c))
    reaches_pole = (F.abs(lat_c) + dlat >= F.lit(90.0)) | (sin_ratio >= F.lit(1.0))
    dlon = F.when(reaches_pole, F.lit(180.0)).otherwise(F.degrees(F.asin(sin_ratio)))
    row_lo = F.floor(F.greatest(lat_c - dlat, F.lit(-90.0)) / F.lit(cell_deg))
    row_hi = F.floor(F.least(lat_c + dlat, F.lit(90.0)) / F.lit(cell_deg))
    col_lo = F.when(reaches_pole, F.lit(0)).otherwise(F.floor((lon_c - dlon) / F.lit(cell_deg)))
    col_hi = F.when(reaches_pole, F.lit(n_cols - 1)).otherwise(F.floor((lon_c + dlon) / F.lit(cell_deg)))
    rows = F.sequence(row_lo.cast("bigint"), row_hi.cast("bigint"))
    cols = F.sequence(col_lo.cast("bigint"), col_hi.cast("bigint"))
    half = n_cols // 2
    # Wrap column indices into [-half, half) so they match floor(lon / cell).
    wrapped = F.array_distinct(
        F.transform(cols, lambda c: F.pmod(c + F.lit(half), F.lit(n_cols)) - F.lit(half))
    )
    return F.flatten(
        F.transform(
            rows,
            lambda rr: F.transform(
                wrapped, lambda cc: F.named_struct(F.lit("cell_lat"), rr, F.lit("cell_lon"), cc)
            ),
        )
    )
