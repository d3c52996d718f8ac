"""Validation and parsing of address coordinate strings.

There are three checks, in increasing order of strictness:

* ``coords_present``: both values are non-empty. Used by the report and statistics.
* ``coords_nonblank``: both values are non-empty after trimming spaces. Used by the ranking.
* ``has_valid_coords``: both are decimal degrees in the country's bounds. Used by spatial jobs.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from doorplate.functions.text import normalize_blank
from doorplate.schemas import COORDINATE_COLUMNS

X, Y = COORDINATE_COLUMNS

# The country's bounding box in whole degrees (inclusive).
LONGITUDE_RANGE = (6, 19)
LATITUDE_RANGE = (35, 48)

EARTH_RADIUS_M = 6_371_000.0
METRES_PER_DEGREE = math.radians(EARTH_RADIUS_M)


def coords_present(x: str = X, y: str = Y) -> Column:
    """Check that both coordinates are non-empty, even if blank or invalid. Never returns null."""
    return (
        F.col(x).isNotNull()
        & F.col(y).isNotNull()
        & (F.col(x) != "")
        & (F.col(y) != "")
    )


def coords_nonblank(x: str = X, y: str = Y) -> Column:
    """Check that both coordinates are non-empty after trimming spaces. Never returns null.

    The presence check is redundant, but unlike a trim it supports Parquet predicate pushdown.
    """
    return (
        coords_present(x, y) & (normalize_blank(x) != "") & (normalize_blank(y) != "")
    )


def is_number(coordinate: str) -> Column:
    """Check that the string is an unsigned number with an optional decimal comma or point."""
    return F.col(coordinate).rlike(r"\A *[0-9]+(?:[.,][0-9]+)? *\z")


def _is_between(coordinate: str, low: int, high: int) -> Column:
    """Check that the string is a number in ``[low, high]``, using a regex to avoid rounding."""
    below_high = "|".join(str(degrees) for degrees in range(low, high))
    pattern = rf"\A *0*(?:(?:{below_high})(?:[.,][0-9]+)?|{high}(?:[.,]0+)?) *\z"
    return F.col(coordinate).isNotNull() & F.col(coordinate).rlike(pattern)


def has_valid_coords(x: str = X, y: str = Y) -> Column:
    """Check that longitude ``x`` and latitude ``y`` are in the bounding box. Never returns null."""
    return _is_between(x, *LONGITUDE_RANGE) & _is_between(y, *LATITUDE_RANGE)


def _normalize_decimal_separator(coordinate: str) -> Column:
    return F.replace(F.trim(coordinate), F.lit(","), F.lit("."))


def parse_coordinate(coordinate: str) -> Column:
    """Parse a coordinate string, assumed to be numeric, as a double."""
    return _normalize_decimal_separator(coordinate).try_cast("double")


def lon_lat() -> list[Column]:
    """Return the parsed ``lon`` and ``lat`` columns for rows with valid coordinates."""
    return [parse_coordinate(X).alias("lon"), parse_coordinate(Y).alias("lat")]


def scaled_floor(coordinate: str, decimals: int) -> Column:
    """Return ``floor(coordinate * 10**decimals)``.

    The decimal point is shifted in the string because floating-point error could assign a point
    that lies exactly on a grid line to the cell below.
    """
    text = _normalize_decimal_separator(coordinate)
    integer_part = F.substring_index(text, ".", 1)
    fractional_part = F.substr(text, F.length(integer_part) + 2)
    return F.concat(integer_part, F.rpad(fractional_part, decimals, "0")).try_cast(
        "bigint"
    )


def coordinate_status() -> Column:
    """Return ``valid`` for usable coordinates, or the first validation failure reason."""
    blank_x = normalize_blank(X) == ""
    blank_y = normalize_blank(Y) == ""
    return (
        F.when(blank_x & blank_y, "missing")
        .when(blank_x | blank_y, "partial")
        .when(has_valid_coords(X, Y), "valid")
        .when(~(is_number(X) & is_number(Y)), "not_numeric")
        .when(~(F.col(X).rlike("[1-9]") & F.col(Y).rlike("[1-9]")), "zero")
        .when(has_valid_coords(Y, X), "swapped")
        .otherwise("out_of_range")
    )


def distance_m(lon_a: Column, lat_a: Column, lon_b: Column, lat_b: Column) -> Column:
    """Return the great-circle (haversine) distance between two points in metres."""
    lat_term = F.sin(F.radians(lat_b - lat_a) / 2)
    lon_term = F.sin(F.radians(lon_b - lon_a) / 2)
    haversine = (
        lat_term**2 + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * lon_term**2
    )
    return 2 * EARTH_RADIUS_M * F.asin(F.sqrt(haversine))
