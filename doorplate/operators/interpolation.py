"""Interpolate missing address coordinates from neighbouring house numbers."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from doorplate.functions.coordinates import X, Y, parse_coordinate, has_valid_coords
from doorplate.functions.text import parse_house_number
from doorplate.operators.joins import join_lookup
from doorplate.operators.spreading import transform_by_key
from doorplate.schemas import STREET_ID
from doorplate.sources.scratch import materialize

_STREET_KEYS = (STREET_ID, "release_id")
_HOUSE_NUMBER_KEYS = (*_STREET_KEYS, "house_number")
_STREET_SIDE_KEYS = (*_STREET_KEYS, "parity")

# Roughly sqrt(10^9), which balances block count and block size for nine-digit house numbers.
_NUMBERS_PER_BLOCK = 32_768


def interpolate_positions(addresses: DataFrame) -> DataFrame:
    """Estimate missing coordinates for rows with georeferenced house numbers below and above.

    Odd and even numbers are the two sides of a street. A number's anchor is its first row with
    valid coordinates. Estimates are linear in the house number between the two nearest anchors.

    Each street is shuffled and sorted once. Streets too large for one task are first aggregated
    by house number, and the estimates are then joined back to their rows.
    """
    rows = addresses.withColumns(
        {"house_number": parse_house_number(), "located": has_valid_coords()}
    )
    rows = rows.filter(F.col(STREET_ID).isNotNull() & F.col("house_number").isNotNull())
    is_located = F.col("located")
    number = F.col("house_number")
    has_usable_coords = is_located & F.col("row_ord").isNotNull()
    lon, lat = (F.when(has_usable_coords, parse_coordinate(c)) for c in (X, Y))
    rows = rows.filter(F.col("release_id").isNotNull()).select(
        "row_ord", *_HOUSE_NUMBER_KEYS, is_located, lon.alias("lon"), lat.alias("lat")
    )
    lower = F.col("lower")
    upper = F.col("upper")
    is_shared = F.col("is_shared")
    fraction = F.zeroifnull(
        F.try_divide(number - lower["number"], upper["number"] - lower["number"])
    )
    estimates = materialize(
        transform_by_key(
            rows,
            _STREET_KEYS,
            _find_anchors_by_window,
            _find_anchors_by_block,
            sorts_once=True,
        )
        .filter(~is_located & lower.isNotNull() & upper.isNotNull())
        .select(
            "row_ord",
            *_HOUSE_NUMBER_KEYS,
            is_shared,
            lower["number"].alias("lower_number"),
            upper["number"].alias("upper_number"),
            *(
                (lower[c] + fraction * (upper[c] - lower[c])).alias(c)
                for c in ("lon", "lat")
            ),
        )
    )
    shared_estimates = estimates.filter(is_shared).drop("row_ord")
    return (
        join_lookup(
            rows.filter(~is_located).select("row_ord", *_HOUSE_NUMBER_KEYS),
            shared_estimates,
            _HOUSE_NUMBER_KEYS,
        )
        .unionByName(estimates.filter(~is_shared))
        .select(
            "row_ord",
            "release_id",
            number,
            "lower_number",
            "upper_number",
            "lon",
            "lat",
        )
    )


def _find_anchors_by_window(rows: DataFrame) -> DataFrame:
    """Find the anchors for each row of streets that fit in one task."""
    rows = rows.withColumn("parity", F.col("house_number") % 2)
    return _with_enclosing_anchors(rows, _STREET_SIDE_KEYS).withColumn(
        "is_shared", F.lit(False)
    )


def _find_anchors_by_block(rows: DataFrame) -> DataFrame:
    """Find anchors per house number, keeping its first row with coordinates and first without.

    The search runs within blocks of numbers and then across blocks, so no window partition has to
    hold an entire street, regardless of its size.
    """

    def build_preceding_window(order_by: Column) -> WindowSpec:
        return (
            Window.partitionBy(*_STREET_SIDE_KEYS)
            .orderBy(order_by)
            .rowsBetween(Window.unboundedPreceding, -1)
        )

    number = F.col("house_number")
    block_keys = (*_STREET_SIDE_KEYS, "block")
    first_row_aggs = (
        F.min_by(c, "row_ord").alias(c) for c in ("row_ord", "lon", "lat")
    )
    numbers = materialize(
        rows.groupBy(*_HOUSE_NUMBER_KEYS, "located").agg(*first_row_aggs)
    )
    numbers = numbers.withColumns(
        {"parity": number % 2, "block": F.floor(number / _NUMBERS_PER_BLOCK)}
    )
    cross_block_anchors = (
        numbers.groupBy(*block_keys)
        .agg(
            F.min(_anchor_struct()).alias("first"),
            F.max(_anchor_struct()).alias("last"),
        )
        .select(
            *block_keys,
            F.max("last").over(build_preceding_window(F.asc("block"))).alias("below"),
            F.min("first").over(build_preceding_window(F.desc("block"))).alias("above"),
        )
        .dropna(how="all", subset=["below", "above"])
    )
    return (
        _with_enclosing_anchors(
            numbers.join(cross_block_anchors, list(block_keys), "left"), block_keys
        )
        .withColumns(
            {
                "lower": F.coalesce("lower", "below"),
                "upper": F.coalesce("upper", "above"),
            }
        )
        .withColumn("is_shared", F.lit(True))
        .drop("block", "below", "above")
    )


def _anchor_struct() -> Column:
    return F.when(
        F.col("located"), F.struct(F.col("house_number").alias("number"), "lon", "lat")
    )


def _with_enclosing_anchors(
    rows: DataFrame, partition_keys: Sequence[str]
) -> DataFrame:
    """Add the partition's nearest anchors: ``lower`` at or below each row, ``upper`` at or above.

    One sort serves both directions, since it orders each number's anchor before its other rows.
    """
    number = F.col("house_number")
    lower = F.col("lower")
    order_by = number, F.desc("located"), F.asc_nulls_last("row_ord")
    window = Window.partitionBy(*partition_keys).orderBy(*order_by)
    running_window = window.rowsBetween(Window.unboundedPreceding, 0)
    anchor_priority = F.when(
        F.col("located"), F.struct(number, F.bitwise_not("row_ord"))
    )
    anchors = {
        "lower": F.max_by("anchor", anchor_priority).over(running_window),
        "upper": F.expr("lead(anchor) IGNORE NULLS").over(window),
    }
    return (
        rows.withColumn("anchor", _anchor_struct())
        .withColumns(anchors)
        .withColumn(
            "upper", F.when(lower["number"] == number, lower).otherwise(F.col("upper"))
        )
    )
