"""Geospatial column expressions: coordinate validation, grid indexing and distances."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    coalesce,
    col,
    concat,
    cos,
    length,
    lit,
    nanvl,
    pi,
    radians,
    rpad,
    rtrim,
    sin,
    sqrt,
    substr,
    substring_index,
)

from tierscope.functions.numbers import matches_whole

EARTH_RADIUS_M = 6_371_000.0

# Plain decimals in [-90, 90] and [-180, 180]. Matching on the string keeps the bounds exact.
_LATITUDE = r"[+-]?0*(?:[0-8]?[0-9](?:\.[0-9]+)?|90(?:\.0+)?)"
_LONGITUDE = r"[+-]?0*(?:(?:1[0-7]|[0-9])?[0-9](?:\.[0-9]+)?|180(?:\.0+)?)"


def is_valid_position(lat_col: str = "latitude", lon_col: str = "longitude") -> Column:
    """Check that the coordinate strings are plain decimals, in range and not both zero. Never returns null."""
    position = concat(lat_col, lit(" "), lon_col)
    return coalesce(
        matches_whole(position, f"(?=.*?[1-9]){_LATITUDE} {_LONGITUDE}"), lit(False)
    )


def degrees(coordinate: str) -> Column:
    """Cast a valid coordinate string to double."""
    return col(coordinate).try_cast("double")


def to_grid_index(coordinate: str) -> Column:
    """Return a valid coordinate's cell index on the finest map grid: ``floor(coordinate * 100)``.

    The digits are extracted from the string because in binary floating point 40.73 * 100 is just
    below 4073, which would assign customers on a grid line to the wrong cell.
    """
    text = col(coordinate)
    integer_part = substring_index(text, ".", 1)
    fractional_part = substr(text, length(integer_part) + 2)
    truncated = concat(integer_part, rpad(fractional_part, 2, "0")).try_cast("int")
    has_remainder = rtrim(substr(fractional_part, lit(3)), lit("0")) != ""
    return truncated - (text.startswith("-") & has_remainder).cast("int")


def great_circle_m(
    lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column
) -> Column:
    """Compute the haversine distance in metres between two points given in degrees."""
    lat_term = F.pow(sin(radians(lat_b - lat_a) / 2), 2)
    lon_term = F.pow(sin(radians(lon_b - lon_a) / 2), 2)
    haversine = lat_term + cos(radians(lat_a)) * cos(radians(lat_b)) * lon_term
    # For antipodal points, rounding error can push the haversine above 1, where arcsine is undefined.
    return 2 * EARTH_RADIUS_M * nanvl(asin(sqrt(haversine)), pi() / 2)


def cartesian_m(latitude: Column, longitude: Column) -> dict[str, Column]:
    """Convert latitude and longitude to Earth-centred ``x``, ``y`` and ``z`` columns in metres."""
    xy_radius = EARTH_RADIUS_M * cos(radians(latitude))
    return {
        "x": xy_radius * cos(radians(longitude)),
        "y": xy_radius * sin(radians(longitude)),
        "z": EARTH_RADIUS_M * sin(radians(latitude)),
    }


def arc_m(chord: Column) -> Column:
    """Convert a chord length to a great-circle distance, both in metres."""
    return 2 * EARTH_RADIUS_M * asin(chord / (2 * EARTH_RADIUS_M))
