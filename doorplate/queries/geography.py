"""Geospatial queries: coordinate validation, coordinate repair and map layers."""

from pyspark.sql import DataFrame, SparkSession

from doorplate.operators import (
    coordinate_systems,
    interpolation,
    maps,
    neighbours,
    positions,
)
from doorplate.plans import extracts
from doorplate.sources.scratch import new_scratch_path
from doorplate.sources.tables import read_table, read_tables


def coordinate_validity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize how much of each municipality's reported coverage has valid coordinates."""
    return positions.summarize_coordinate_validity(
        read_table(spark, data_dir, "addresses")
    )


def stacked_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find placeholder coordinates shared by five or more addresses."""
    return positions.stacked_coordinates(read_table(spark, data_dir, "addresses"))


def coordinate_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find addresses located far from the rest of their municipality."""
    return positions.coordinate_outliers(read_table(spark, data_dir, "addresses"))


def nearest_address(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each georeferenced address's nearest neighbour within 250 metres."""
    return neighbours.find_nearest_addresses(read_table(spark, data_dir, "addresses"))


def interpolate_missing_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate missing coordinates from nearby house numbers on the same side of the street."""
    return interpolation.interpolate_positions(read_table(spark, data_dir, "addresses"))


def repair_coordinate_systems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert municipalities' swapped or projected coordinates to longitude and latitude."""
    control_points = read_table(spark, data_dir, "control_points", missing_ok=True)
    addresses = read_table(spark, data_dir, "addresses")
    return coordinate_systems.repair_coordinate_systems(addresses, control_points)


def export_address_points(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export valid coordinates as numeric columns, partitioned by release and province."""
    tables = read_tables(spark, data_dir, "addresses", "registry")
    return extracts.export_address_points(
        *tables, output_dir or new_scratch_path(spark, "points")
    )


def address_density_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count georeferenced addresses per grid cell at three resolutions."""
    return maps.density_grid(read_table(spark, data_dir, "addresses"))


def settlement_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster each release's address points into contiguous settlements, across municipal borders."""
    return maps.settlement_clusters(read_table(spark, data_dir, "addresses"))


def municipality_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a centre point for each municipality that is robust to outliers."""
    return maps.municipality_centres(read_table(spark, data_dir, "addresses"))


def municipality_outlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build polygons of each municipality's georeferenced area, excluding outliers."""
    return maps.municipality_outlines(read_table(spark, data_dir, "addresses"))
