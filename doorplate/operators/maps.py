"""Layers for coverage maps: density grids, settlements, and municipality centres and outlines."""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from doorplate.functions.coordinates import (
    METRES_PER_DEGREE,
    X,
    Y,
    has_valid_coords,
    scaled_floor,
)
from doorplate.kernels.geometry import convex_rings, geometric_median
from doorplate.operators.components import grid_clusters
from doorplate.operators.joins import join_lookup
from doorplate.operators.positions import select_municipality_points
from doorplate.operators.report import drop_null_keys
from doorplate.schemas import MUNICIPALITY_KEY
from doorplate.settings import shuffle_partitions
from doorplate.sources.scratch import materialize

_CELL_KEYS = ("release_id", "cell_x", "cell_y")

# Outlines are snapped to a lattice of 0.0001 degrees, about 10 m.
_LATTICE_DECIMALS = 4

_MAX_CENTRE_PASSES = 20


def _count_by_cell(addresses_df: DataFrame, decimals: int) -> DataFrame:
    """Count addresses per release, municipality and grid cell of ``10**-decimals`` degrees."""
    return (
        addresses_df.filter(has_valid_coords())
        .withColumn("cell_x", scaled_floor(X, decimals).try_cast("int"))
        .withColumn("cell_y", scaled_floor(Y, decimals).try_cast("int"))
        .groupBy(*_CELL_KEYS, "codice_comune")
        .agg(F.count("*").alias("address_rows"))
    )


def density_grid(addresses_df: DataFrame) -> DataFrame:
    """Return each cell's address count and top municipality at 10, 100 and 1000 cells per degree.

    The coarser grids are rolled up from the finest grid rather than from the addresses.
    """
    code = F.col("codice_comune")
    cell_keys = ["cell_x", "cell_y", "cells_per_degree", "release_id"]
    rescaled_indices = {
        axis: F.floor(F.col(axis) * F.col("cells_per_degree") / 1000).cast("int")
        for axis in ("cell_x", "cell_y")
    }
    main_code = F.min(F.when(code.isNotNull(), F.struct(-F.col("rows"), code)))[
        "codice_comune"
    ]
    return (
        _count_by_cell(addresses_df, decimals=3)
        .withColumn("cells_per_degree", F.explode(F.lit([10, 100, 1000])))
        .withColumns(rescaled_indices)
        .groupBy(*cell_keys, code)
        .agg(F.sum("address_rows").alias("rows"))
        .groupBy(*cell_keys)
        .agg(F.sum("rows").alias("address_rows"), main_code.alias("main_code"))
        .select(
            "release_id",
            "cells_per_degree",
            "cell_x",
            "cell_y",
            "address_rows",
            "main_code",
        )
    )


def settlement_clusters(addresses_df: DataFrame) -> DataFrame:
    """Cluster adjacent 0.001-degree cells into settlements, each identified by its minimum cell."""
    cell_counts_df = materialize(_count_by_cell(addresses_df, decimals=3))
    clusters_df = grid_clusters(cell_counts_df, ["release_id"])
    packed_cell = F.shiftleft(F.col("cell_x").cast("bigint"), 32) + F.col("cell_y")
    return (
        cell_counts_df.join(clusters_df, list(_CELL_KEYS))
        .groupBy("release_id", "cluster")
        .agg(
            F.min("cell_x").alias("anchor_x"),
            F.min_by("cell_y", packed_cell).alias("anchor_y"),
            F.count_distinct(packed_cell).alias("cells"),
            F.sum("address_rows").alias("address_rows"),
            F.count_distinct("codice_comune").alias("municipalities"),
        )
        .drop("cluster")
    )


def municipality_centres(addresses_df: DataFrame) -> DataFrame:
    """Compute each municipality's geometric median, within 0.1% of the minimum mean distance.

    To avoid scanning the points at every solver step, each pass aggregates them on a grid around
    the current estimate and runs the solver on that summary. Municipalities whose error bound is
    not yet guaranteed take another pass from the new estimate; most converge in the first.
    """
    points_df = materialize(select_municipality_points(addresses_df))
    estimates_df = points_df.groupBy(*MUNICIPALITY_KEY).agg(
        F.count("*").alias("points"),
        F.avg("lon").alias("centre_lon"),
        F.avg("lat").alias("centre_lat"),
        F.cos(F.radians(F.avg("lat"))).alias("lon_scale"),
    )
    has_converged = F.col("cost") <= 1.001 * F.col("least_cost") + 1e-8
    converged_dfs = []
    for _ in range(_MAX_CENTRE_PASSES):
        refined_df = materialize(_refine_centres(points_df, estimates_df))
        converged_dfs.append(refined_df.filter(has_converged))
        estimates_df = refined_df.filter(~has_converged).select(*estimates_df.columns)
        if estimates_df.isEmpty():
            centre = [F.col(f"centre_{axis}").alias(axis) for axis in ("lon", "lat")]
            return reduce(DataFrame.union, converged_dfs).select(
                *MUNICIPALITY_KEY, "points", *centre
            )
    raise RuntimeError(
        f"some centres were not settled after {_MAX_CENTRE_PASSES} passes"
    )


def _refine_centres(points_df: DataFrame, estimates_df: DataFrame) -> DataFrame:
    """Update each estimate to the geometric median of its points aggregated on an adaptive grid.

    Cells grow with distance from the estimate. Each doubling of the distance adds about 12,000
    cells, so a summary has under half a million. Summaries are small but slow to solve, so they
    are explicitly repartitioned to prevent partition coalescing.
    """
    dx, dy = F.col("dx"), F.col("dy")
    grid_level = F.ceil(F.log2(F.greatest(F.abs(dx), F.abs(dy), F.lit(1e-8))))
    cell_size = F.pow(F.lit(2.0), grid_level) / 64
    result_columns = dict.fromkeys(("dx", "dy", "cost", "least_cost"), F.lit(0.0))
    return (
        join_lookup(points_df, estimates_df, MUNICIPALITY_KEY)
        .withColumn("dx", (F.col("lon") - F.col("centre_lon")) * F.col("lon_scale"))
        .withColumn("dy", F.col("lat") - F.col("centre_lat"))
        .groupBy(
            *estimates_df.columns,
            grid_level,
            F.floor(dx / cell_size),
            F.floor(dy / cell_size),
        )
        .agg(
            F.count("*").alias("weight"),
            F.avg(dx).alias("dx"),
            F.avg(dy).alias("dy"),
            (F.var_pop(dx) + F.var_pop(dy)).alias("variance"),
        )
        .select(*estimates_df.columns, "weight", dx, dy, "variance")
        .repartition(shuffle_partitions(points_df.sparkSession), *MUNICIPALITY_KEY)
        .groupBy(*MUNICIPALITY_KEY)
        .applyInArrow(
            geometric_median,
            estimates_df.withColumns(result_columns).schema.toNullable(),
        )
        .withColumn("centre_lon", F.col("centre_lon") + dx / F.col("lon_scale"))
        .withColumn("centre_lat", F.col("centre_lat") + dy)
    )


def municipality_outlines(
    addresses_df: DataFrame, link_degrees: float = 0.005, min_positions: int = 5
) -> DataFrame:
    """Return the convex hull, as WKT, of each cluster of a municipality's points.

    Clusters are connected components of adjacent cells of size ``link_degrees``. A cluster with
    fewer than ``min_positions`` distinct positions is an outlier and is only counted, unless it is
    the municipality's largest. ``part`` numbers the polygons from largest to smallest cluster.
    """
    steps_per_cell = round(link_degrees * 10**_LATTICE_DECIMALS)
    lattice_df = (
        _count_by_cell(drop_null_keys(addresses_df), _LATTICE_DECIMALS)
        .withColumnsRenamed({"cell_x": "x", "cell_y": "y"})
        .withColumns(
            {f"cell_{axis}": F.floor(F.col(axis) / steps_per_cell) for axis in "xy"}
        )
    )
    cell_keys = [*MUNICIPALITY_KEY, "cell_x", "cell_y"]
    y_ranges_df = materialize(
        lattice_df.groupBy(*cell_keys, "x").agg(
            F.min("y").alias("low"),
            F.max("y").alias("high"),
            F.count("*").alias("positions"),
            F.sum("address_rows").alias("points"),
        )
    )
    # Only the min and max y at each x can be hull vertices, and the country spans 130,000 x values.
    size_aggs = [F.sum(name).alias(name) for name in ("positions", "points")]
    clusters_df = (
        y_ranges_df.join(grid_clusters(y_ranges_df, MUNICIPALITY_KEY), cell_keys)
        .groupBy(*MUNICIPALITY_KEY, "cluster", "x")
        .agg(F.min("low").alias("low"), F.max("high").alias("high"), *size_aggs)
        .groupBy(*MUNICIPALITY_KEY, "cluster")
        .agg(F.collect_list(F.struct("x", "low", "high")).alias("columns"), *size_aggs)
    )
    municipality_window = Window.partitionBy(*MUNICIPALITY_KEY)
    size_window = municipality_window.orderBy(
        F.desc("positions"), F.desc("points"), F.array_min("columns")
    )
    is_outlier = (F.col("part") > 1) & (F.col("positions") < min_positions)
    outlier_count = F.sum(F.when(is_outlier, F.col("points")).otherwise(0)).over(
        municipality_window
    )
    convex_hull_udf = F.arrow_udf(convex_rings, "array<struct<x: bigint, y: bigint>>")
    return (
        clusters_df.withColumn("part", F.row_number().over(size_window))
        .withColumn("stray_points", outlier_count)
        .filter(~is_outlier)
        .withColumn("ring", convex_hull_udf("columns"))
        .select(
            *MUNICIPALITY_KEY,
            "part",
            "points",
            "stray_points",
            _area_km2(F.col("ring")).alias("area_km2"),
            _polygon_wkt(F.col("ring")).alias("outline_wkt"),
        )
    )


def _area_km2(ring: Column) -> Column:
    """Compute the shoelace area of a closed lattice ring, scaled at its first vertex's latitude."""
    num_edges = F.size(ring) - 1
    cross_products = F.zip_with(
        F.slice(ring, 1, num_edges),
        F.slice(ring, 2, num_edges),
        lambda a, b: a.x * b.y - b.x * a.y,
    )
    lattice_area = (
        F.aggregate(cross_products, F.lit(0).cast("bigint"), lambda acc, x: acc + x) / 2
    )
    step_degrees = 10.0**-_LATTICE_DECIMALS
    step_km = step_degrees * METRES_PER_DEGREE / 1000
    return lattice_area * step_km**2 * F.cos(F.radians(ring[0].y * step_degrees))


def _polygon_wkt(ring: Column) -> Column:
    def to_degrees(steps: Column) -> Column:
        return (steps / 10**_LATTICE_DECIMALS).cast(f"decimal(9, {_LATTICE_DECIMALS})")

    vertices = F.transform(
        ring, lambda v: F.concat_ws(" ", to_degrees(v.x), to_degrees(v.y))
    )
    return F.concat(F.lit("POLYGON (("), F.array_join(vertices, ", "), F.lit("))"))
