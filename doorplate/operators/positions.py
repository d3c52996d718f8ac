"""Data quality checks for address coordinates."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from doorplate.functions.arithmetic import percent
from doorplate.functions.coordinates import (
    X,
    Y,
    coordinate_status,
    distance_m,
    has_valid_coords,
    lon_lat,
    scaled_floor,
)
from doorplate.operators.joins import join_lookup
from doorplate.operators.medians import exact_medians
from doorplate.operators.report import drop_null_keys
from doorplate.schemas import ADDRESS_ID, MUNICIPALITY_KEY, STREET_ID
from doorplate.sources.scratch import materialize


def select_municipality_points(addresses_df: DataFrame) -> DataFrame:
    """Select ``row_ord``, municipality key, ``lon`` and ``lat`` where key and point are valid."""
    return (
        drop_null_keys(addresses_df)
        .filter(has_valid_coords())
        .select("row_ord", *MUNICIPALITY_KEY, *lon_lat())
    )


def summarize_coordinate_validity(addresses_df: DataFrame) -> DataFrame:
    """Return the count and percentage of each municipality's rows by coordinate status."""
    row_count = F.col("address_rows")
    return (
        drop_null_keys(addresses_df)
        .groupBy(*MUNICIPALITY_KEY, coordinate_status().alias("verdict"))
        .agg(F.count("*").alias("address_rows"))
        .withColumn(
            "share_pct",
            percent(
                row_count, F.sum(row_count).over(Window.partitionBy(*MUNICIPALITY_KEY))
            ),
        )
    )


def stacked_coordinates(addresses_df: DataFrame, min_addresses: int = 5) -> DataFrame:
    """Find likely placeholders: seven-decimal positions shared by ``min_addresses`` or more ids."""
    position_keys = ["release_id", "x_e7", "y_e7"]
    columns_to_count = {
        "address_ids": ADDRESS_ID,
        "street_ids": STREET_ID,
        "municipalities": "codice_comune",
    }
    points_df = (
        addresses_df.filter(has_valid_coords())
        .withColumns({"x_e7": scaled_floor(X, 7), "y_e7": scaled_floor(Y, 7)})
        .select("row_ord", *position_keys, *columns_to_count.values())
    )
    # Nearly all positions have too few rows to qualify, so drop them before the distinct counts.
    candidates_df = (
        points_df.groupBy(*position_keys)
        .count()
        .filter(F.col("count") >= min_addresses)
    )
    return (
        join_lookup(
            points_df, candidates_df.select(*position_keys), position_keys, "semi"
        )
        .groupBy(*position_keys)
        .agg(
            *(
                F.count_distinct(column).alias(name)
                for name, column in columns_to_count.items()
            )
        )
        .filter(F.col("address_ids") >= min_addresses)
    )


def coordinate_outliers(
    addresses_df: DataFrame, threshold_m: float = 5000.0, median_multiplier: float = 5.0
) -> DataFrame:
    """Find addresses that are unusually far from their municipality's median position.

    The distance must exceed both ``threshold_m`` and ``median_multiplier`` times the
    municipality's median distance.
    """
    points_df = materialize(select_municipality_points(addresses_df))
    centres_df = exact_medians(points_df, MUNICIPALITY_KEY, ["lon", "lat"])
    distance = distance_m(*map(F.col, ("median_lon", "median_lat", "lon", "lat")))
    joined_df = join_lookup(points_df, centres_df, MUNICIPALITY_KEY)
    distances_df = materialize(
        joined_df.select("row_ord", *MUNICIPALITY_KEY, distance.alias("distance_m"))
    )
    median_distances_df = exact_medians(distances_df, MUNICIPALITY_KEY, ["distance_m"])
    return (
        join_lookup(
            distances_df.filter(F.col("distance_m") > threshold_m),
            median_distances_df,
            MUNICIPALITY_KEY,
        )
        .select(*distances_df.columns, F.col("median_distance_m").alias("typical_m"))
        .filter(F.col("distance_m") > median_multiplier * F.col("typical_m"))
    )
