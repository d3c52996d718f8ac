"""Exact nearest-neighbour search for addresses, avoiding all-pairs comparison in dense areas.

1. Deduplicate addresses by position, keeping the two smallest ids at each.
2. Sort positions along a Z-order curve. The distance to the previous or next position is an upper
   bound on the nearest-neighbour distance, and it is small wherever positions are dense.
3. Use that bound as each position's search radius, on a grid with cells of about the same size.
   This limits the number of positions that search any one cell, regardless of density.

Points are shuffled once, into map areas that overlap by the maximum search radius, and each task
runs all three steps for its areas. Only areas too large for one task are shuffled at every step.
"""

import math
from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from doorplate.functions.coordinates import (
    LATITUDE_RANGE,
    LONGITUDE_RANGE,
    METRES_PER_DEGREE,
    distance_m,
)
from doorplate.operators.history import address_points
from doorplate.operators.joins import join_lookup
from doorplate.operators.ordering import top_n_per_group
from doorplate.operators.spreading import transform_by_key
from doorplate.schemas import ADDRESS_ID
from doorplate.sources.scratch import materialize

TIE_TOLERANCE_M = 1e-6

_POSITION_KEYS = ("lon", "lat", "release_id")
_AREA_KEYS = ("area_lon", "area_lat", "release_id")
_CELL_KEYS = ("cell_lon", "cell_lat", "grid", *_AREA_KEYS)
_Z_ORDER_COLUMNS = ("z", "lon", "lat")
_Z_ORDER_RANGE_ROWS = 65_536
_GRID_BITS = 3
_GRID_RATIO = 2**_GRID_BITS

# An area is a cell at this grid level, 16 search radii wide. The overlap adds about 25% more rows.
_AREA_GRID_LEVEL = -1

# Ten grid levels span the default search radius down to a micrometre. A position lies in one cell
# per level and searches up to three more.
_ROWS_PER_POSITION = 13

# Upper bound on degrees per metre within the country, with a margin for rounding errors.
_DEGREES_PER_METRE = {
    "lon": 1.001 / (METRES_PER_DEGREE * math.cos(math.radians(LATITUDE_RANGE[1]))),
    "lat": 1.001 / METRES_PER_DEGREE,
}


def find_nearest_addresses(
    addresses_df: DataFrame, within_m: float = 250.0
) -> DataFrame:
    """Return the nearest ``neighbour_id`` and its ``distance_m`` for each located address.

    Both are null if no address is within ``within_m``. Distances within a micrometre of the
    minimum count as ties, which are broken by the smallest id.
    """
    points = materialize(address_points(addresses_df))
    search_fns = (
        partial(fn, within_m=within_m)
        for fn in (_find_neighbours, _find_neighbours_skewed)
    )
    neighbours_df = materialize(
        transform_by_key(
            _replicate_to_areas(points, within_m),
            _AREA_KEYS,
            *search_fns,
            growth=_ROWS_PER_POSITION,
        )
    )
    # At a shared position, the first address is the others' neighbour unless a smaller id ties.
    # Addresses with a null release were not searched and are kept with a null neighbour.
    first_id = F.col("first_id")
    is_first_nearest = first_id < F.col("neighbour_id")
    return (
        join_lookup(
            points,
            neighbours_df.filter("is_shared"),
            _POSITION_KEYS,
            "left",
            spread_by=[ADDRESS_ID],
        )
        .filter((F.col(ADDRESS_ID) != first_id) | F.col("release_id").isNull())
        .select(
            "release_id",
            ADDRESS_ID,
            F.when(is_first_nearest, first_id)
            .otherwise(F.col("neighbour_id"))
            .alias("neighbour_id"),
            F.when(is_first_nearest, 0.0)
            .otherwise(F.col("distance_m"))
            .alias("distance_m"),
        )
        .union(
            neighbours_df.select("release_id", first_id, "neighbour_id", "distance_m")
        )
    )


def _replicate_to_areas(points: DataFrame, within_m: float) -> DataFrame:
    """Replicate each point with a non-null release to every area where it could be a neighbour."""
    for axis in _DEGREES_PER_METRE:
        bounds = (
            _cell_index(axis, offset, within_m, _AREA_GRID_LEVEL)
            for offset in (-within_m, within_m)
        )
        points = points.withColumn(f"area_{axis}", F.explode(F.sequence(*bounds)))
    return points.filter(F.col("release_id").isNotNull())


def _find_neighbours(points: DataFrame, within_m: float) -> DataFrame:
    """Find neighbours in areas that fit in one task, using windows that need no extra shuffle."""
    positions_df = _with_search_radius(
        _distinct_positions(points), _AREA_KEYS, within_m
    )
    is_own_grid = F.col("grid") == F.col("own_grid")
    replicated_df = (
        positions_df.withColumnRenamed("grid", "own_grid")
        .withColumn(
            "grids", F.collect_set("own_grid").over(Window.partitionBy(*_AREA_KEYS))
        )
        .withColumn("grid", F.explode("grids"))
        .withColumn("reach_m", F.when(is_own_grid, F.col("reach_m")).otherwise(0.0))
    )
    query = F.struct("lon", "lat", "first_id", "second_id", "reach_m")
    cell_queries = F.collect_list(F.when(F.col("reach_m") > 0, query)).over(
        Window.partitionBy(*_CELL_KEYS)
    )
    pairs_df = (
        _explode_search_cells(replicated_df, within_m)
        .withColumn("searches", cell_queries)
        .filter(_is_in_cell("cell", within_m, F.col("grid")))
        .select(*_AREA_KEYS, *_other_side_columns(), F.inline("searches"))
    )
    return _nearest_to_first_id(pairs_df, within_m)


def _find_neighbours_skewed(points: DataFrame, within_m: float) -> DataFrame:
    """Find neighbours in areas of any size by range partitioning on Z-order and joining on cell."""
    z_ranges_df = (
        _distinct_positions(points)
        .repartitionByRange(*_AREA_KEYS, *_Z_ORDER_COLUMNS)
        .sortWithinPartitions(*_AREA_KEYS, *_Z_ORDER_COLUMNS)
        .withColumn(
            "stretch", F.floor(F.monotonically_increasing_id() / _Z_ORDER_RANGE_ROWS)
        )
    )
    positions_df = materialize(
        _with_search_radius(z_ranges_df, ("stretch", *_AREA_KEYS), within_m).drop(
            "stretch"
        )
    )
    queries_df = _explode_search_cells(positions_df, within_m)
    candidates_df = _explode_candidate_cells(positions_df, queries_df, within_m)
    pairs_df = join_lookup(
        candidates_df,
        queries_df,
        _CELL_KEYS,
        spread_by=["other_first_id"],
        is_stored=True,
    )
    return _nearest_to_first_id(pairs_df, within_m)


def _distinct_positions(points: DataFrame) -> DataFrame:
    """Return each area's distinct positions with their Z-order value and two smallest ids."""
    position_keys = (*_AREA_KEYS, *_Z_ORDER_COLUMNS)
    second_id = F.lead(ADDRESS_ID).over(
        Window.partitionBy(*position_keys).orderBy(ADDRESS_ID)
    )
    return (
        top_n_per_group(
            points.withColumn("z", _z_order()), position_keys, [ADDRESS_ID], 2
        )
        .withColumn("second_id", second_id)
        .filter(F.col("place") == 1)
        .select(*position_keys, F.col(ADDRESS_ID).alias("first_id"), "second_id")
    )


def _z_order() -> Column:
    def spread_bits(axis: str, low: int, high: int) -> Column:
        """Quantize a coordinate and interleave its bits with zeros by parsing them in base 4."""
        quantized = F.floor((F.col(axis) - low) / (high - low) * (2**31 - 1))
        return F.conv(F.bin(quantized), 4, 10).cast("bigint")

    return 2 * spread_bits("lon", *LONGITUDE_RANGE) + spread_bits(
        "lat", *LATITUDE_RANGE
    )


def _with_search_radius(
    positions_df: DataFrame, partition_keys: Sequence[str], within_m: float
) -> DataFrame:
    """Add each position's search radius, ``reach_m``, and the matching ``grid`` level.

    Positions are Z-ordered within ``partition_keys``. ``grid`` is null outside their own area.
    """
    window = Window.partitionBy(*partition_keys).orderBy(*_Z_ORDER_COLUMNS)
    lon, lat = F.col("lon"), F.col("lat")
    adjacent_distances = [
        distance_m(
            lon, lat, F.lead(lon, offset).over(window), F.lead(lat, offset).over(window)
        )
        for offset in (-1, 1)
    ]
    upper_bound = F.when(F.col("second_id").isNotNull(), 0.0).otherwise(
        F.least(*adjacent_distances)
    )
    grid_level = F.floor(F.log(float(_GRID_RATIO), within_m / F.col("reach_m")))
    return (
        positions_df.withColumn(
            "reach_m", F.least(upper_bound + TIE_TOLERANCE_M, F.lit(within_m))
        )
        .withColumn(
            "grid",
            F.when(
                _is_in_cell("area", within_m, _AREA_GRID_LEVEL), grid_level.cast("int")
            ),
        )
        .drop("z")
    )


def _cell_index(
    axis: str, offset_m: Column | float, within_m: float, grid_level: Column | int
) -> Column:
    """Derive the cell index from the finest grid, so that cells nest without rounding errors."""
    finest_level = math.ceil(math.log(within_m / TIE_TOLERANCE_M, _GRID_RATIO))
    cell_size_m = 2 * within_m / _GRID_RATIO**finest_level
    finest_index = F.floor(
        (F.col(axis) / _DEGREES_PER_METRE[axis] + offset_m) / cell_size_m
    )
    return F.call_function(
        "shiftright", finest_index, _GRID_BITS * (finest_level - F.lit(grid_level))
    )


def _is_in_cell(prefix: str, within_m: float, grid_level: Column | int) -> Column:
    """Check that the position is inside, not just near, the cell or area given by ``prefix``."""
    in_lon, in_lat = (
        F.col(f"{prefix}_{a}") == _cell_index(a, 0.0, within_m, grid_level)
        for a in _DEGREES_PER_METRE
    )
    return in_lon & in_lat


def _other_side_columns() -> list[Column]:
    return [F.col(c).alias(f"other_{c}") for c in ("lon", "lat", "first_id")]


def _explode_search_cells(positions_df: DataFrame, within_m: float) -> DataFrame:
    """Explode each position into one row per cell within its search radius, at its grid level."""
    radius = F.col("reach_m")
    grid_level = F.col("grid")
    for axis in _DEGREES_PER_METRE:
        cells = F.sequence(
            *(
                _cell_index(axis, offset, within_m, grid_level)
                for offset in (-radius, radius)
            )
        )
        positions_df = positions_df.withColumn(f"cell_{axis}", F.explode(cells))
    return positions_df


def _explode_candidate_cells(
    positions_df: DataFrame, queries_df: DataFrame, within_m: float
) -> DataFrame:
    """Explode each position into one row per grid level at which its cell may be searched.

    Cells are pruned with a Bloom-style bitmask per tile of the coarsest grid and per grid level,
    in which each searched cell sets one hashed bit.
    """
    tile_keys = ["tile_lon", "tile_lat", *_AREA_KEYS]
    cell_bit = F.expr("shiftleft(1L, hash(cell_lon, cell_lat))")
    axes = list(_DEGREES_PER_METRE)
    tile_indices = {
        f"tile_{a}": F.expr(f"shiftright(cell_{a}, {_GRID_BITS} * grid)") for a in axes
    }
    masks_df = (
        queries_df.withColumns(tile_indices)
        .groupBy(*tile_keys, "grid")
        .agg(F.bit_or(cell_bit).alias("mask"))
        .groupBy(*tile_keys)
        .agg(F.collect_list(F.struct("grid", "mask")).alias("grids"))
    )
    tiled_df = positions_df.select(*_AREA_KEYS, "lon", "lat", "first_id").withColumns(
        {f"tile_{axis}": _cell_index(axis, 0.0, within_m, 0) for axis in axes}
    )
    return (
        join_lookup(tiled_df, masks_df, tile_keys, spread_by=["first_id"])
        .select("*", F.inline("grids"))
        .withColumns(
            {
                f"cell_{axis}": _cell_index(axis, 0.0, within_m, F.col("grid"))
                for axis in axes
            }
        )
        .filter(F.col("mask").bitwiseAND(cell_bit) != 0)
        .select(*_CELL_KEYS, *_other_side_columns())
    )


def _nearest_to_first_id(pairs_df: DataFrame, within_m: float) -> DataFrame:
    """Select the nearest neighbour of each position's first address from its candidate pairs."""
    radius = F.col("reach_m")
    distance = F.col("distance_m")
    neighbour_id = F.col("neighbour_id")
    in_bbox = [
        F.abs(F.col(f"other_{axis}") - F.col(axis)) <= radius * degrees_per_metre
        for axis, degrees_per_metre in _DEGREES_PER_METRE.items()
    ]
    other_id = F.col("other_first_id")
    second_id = F.col("second_id")
    pair_distance = distance_m(*map(F.col, ("lon", "lat", "other_lon", "other_lat")))
    # Keep the self-pair of a position that may have no neighbour, so it still gets an output row.
    may_be_isolated = neighbour_id.isNull() & (radius == within_m)
    candidates_df = (
        pairs_df.filter(in_bbox[0] & in_bbox[1])
        .withColumn(
            "neighbour_id",
            F.when(other_id == F.col("first_id"), second_id).otherwise(other_id),
        )
        .withColumn("distance_m", F.when(neighbour_id.isNotNull(), pair_distance))
        .filter((distance <= radius) | may_be_isolated)
        .withColumn("is_shared", second_id.isNotNull())
        .select(
            *_AREA_KEYS, "lon", "lat", "first_id", "is_shared", neighbour_id, distance
        )
    )
    # All ties fall in the two nearest micrometre buckets. Spark applies this limit before shuffling.
    window = Window.partitionBy("first_id", *_AREA_KEYS)
    bucket_rank = F.dense_rank().over(
        window.orderBy(F.floor(distance / TIE_TOLERANCE_M).asc_nulls_last())
    )
    tied_id = F.when(distance <= F.col("least_m") + TIE_TOLERANCE_M, neighbour_id)
    return (
        candidates_df.withColumn("band", bucket_rank)
        .filter(F.col("band") <= 2)
        .withColumn("least_m", F.min(distance).over(window))
        .withColumn("least_id", F.min(tied_id).over(window))
        .filter(neighbour_id.eqNullSafe(F.col("least_id")))
        .select(*_POSITION_KEYS, "first_id", "is_shared", neighbour_id, distance)
    )
