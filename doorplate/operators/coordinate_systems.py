"""Recover longitude and latitude where municipalities deliver swapped or projected coordinates.

Each municipality's delivery in a release is classified by majority vote over its parseable
coordinates, so one outlier is not mistaken for a coordinate system. Swapped axes are swapped back.

Projected coordinates do not identify their grid. Control points take precedence where a
municipality has them. Otherwise it is assigned an anchor, a reference location derived from its
own points in degrees in any release, falling back to the other municipalities in its province.
The known grid that maps closest to the anchor is used if it fits both this municipality and, on
average, all municipalities matched to it. If not, the grid is treated as unnamed, and its origin
and scale are estimated from the anchors of all municipalities on it.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from doorplate.functions.coordinates import (
    METRES_PER_DEGREE,
    X,
    Y,
    parse_coordinate,
    coords_present,
    has_valid_coords,
)
from doorplate.functions.projections import known_grids, unproject
from doorplate.functions.text import normalize_code, empty_to_null
from doorplate.operators.control_points import fit_grids, surveyed_position
from doorplate.operators.joins import join_lookup
from doorplate.operators.ordering import top_n_per_group
from doorplate.schemas import CONTROL_POINTS_SCHEMA, MUNICIPALITY_KEY
from doorplate.sources.scratch import materialize
from doorplate.sources.tables import literal_table

_DELIVERY_KEYS = ("release_id", "municipality", "kind")

# Plausible projected coordinates for Italy, in metres: eastings of 100 to 10,000 km
# and northings of 3,500 to 5,600 km.
_EASTING_PATTERN = r"\A *[1-9][0-9]{5,6}(?:[.,][0-9]+)? *\z"
_NORTHING_PATTERN = r"\A *(?:3[5-9]|4[0-9]|5[0-5])[0-9]{5}(?:[.,][0-9]+)? *\z"

# Standard errors in degrees: of a municipality's centre across releases, of a province's
# centre as a proxy for one of its municipalities, and of the linear model of an unnamed grid.
_MUNICIPALITY_ERROR = 0.02
_PROVINCE_ERROR = 0.3
_MODEL_ERROR = 0.05

# Relative scale uncertainty of an unnamed grid, per axis.
_SCALE_ERROR = {"lon": 0.1, "lat": 0.003}

_ERROR_TOLERANCE_FACTOR = 3.0

# A delivery farther than this from its municipality's control points is on a different grid.
_MAX_SURVEY_DISTANCE_M = 100_000
# Above this uncertainty, a position cannot distinguish adjacent buildings.
_ESTIMATE_M = 10


def repair_coordinate_systems(
    addresses: DataFrame, control_points: DataFrame | None = None
) -> DataFrame:
    """Return the rows of swapped or projected deliveries, with corrected ``lon`` and ``lat``.

    ``coordinate_system`` is ``swapped``, ``surveyed_grid``, the name of a known grid,
    ``unnamed_grid``, or ``unidentified`` if there is no anchor; only then is the position null.
    ``uncertainty_m`` is the expected error. ``is_estimate`` flags positions based on anchors alone
    or on too few control points to constrain the grid there; they locate the area, not the address.
    """
    if control_points is None:
        control_points = literal_table(
            addresses.sparkSession, [], CONTROL_POINTS_SCHEMA
        )
    classified = _classify_coordinates(addresses)
    x = F.col("x")
    y = F.col("y")
    fit = F.col("fit")
    system = F.col("coordinate_system")
    survey = F.col("survey")
    is_near_survey = F.hypot(x - survey["x"], y - survey["y"]) <= _MAX_SURVEY_DISTANCE_M
    deliveries = materialize(
        _summarize_deliveries(classified)
        .join(fit_grids(control_points), "municipality", "left")
        .withColumn("survey", F.when(is_near_survey, survey))
    )
    transforms = (
        deliveries.filter(F.col("kind") != "degrees")
        .select(*_DELIVERY_KEYS, "zone", survey)
        .join(_infer_grids(deliveries), ["municipality", "zone"], "left")
    )
    surveyed = surveyed_position(survey, x, y)
    unprojected = dict(zip(("lon", "lat"), unproject(x, y, F.col("grid")), strict=True))

    def to_degrees(axis: str, coord: Column, swapped_coord: Column) -> Column:
        return (
            F.when(system == "swapped", swapped_coord)
            .when(system == "surveyed_grid", surveyed[axis])
            .when(
                system == "unnamed_grid",
                fit[axis]["origin"] + fit[axis]["scale"] * coord,
            )
            .otherwise(unprojected[axis])
            .alias(axis)
        )

    system_name = (
        F.when(F.col("kind") == "swapped", "swapped")
        .when(survey.isNotNull(), "surveyed_grid")
        .otherwise(F.coalesce(system, F.lit("unidentified")))
    )
    uncertainty = (
        F.when(system == "swapped", 0.0)
        .when(system == "surveyed_grid", surveyed["error_m"])
        .otherwise(F.col("uncertainty_m"))
    )
    is_estimate = system.isin("surveyed_grid", "unnamed_grid") & (
        uncertainty > _ESTIMATE_M
    )
    return (
        join_lookup(
            classified.filter(F.col("kind") != "degrees"), transforms, _DELIVERY_KEYS
        )
        .withColumn("coordinate_system", system_name)
        .select(
            "row_ord",
            *MUNICIPALITY_KEY,
            X,
            Y,
            system,
            to_degrees("lon", x, y),
            to_degrees("lat", y, x),
            uncertainty.alias("uncertainty_m"),
            is_estimate.alias("is_estimate"),
        )
    )


def _classify_coordinates(addresses: DataFrame) -> DataFrame:
    """Add the coordinate ``kind`` (degrees or metres, swapped or not), dropping unmatched rows."""
    kind = (
        F.when(has_valid_coords(X, Y), "degrees")
        .when(has_valid_coords(Y, X), "swapped")
        .when(
            F.col(X).rlike(_EASTING_PATTERN) & F.col(Y).rlike(_NORTHING_PATTERN),
            "metres",
        )
        .when(
            F.col(Y).rlike(_EASTING_PATTERN) & F.col(X).rlike(_NORTHING_PATTERN),
            "swapped_metres",
        )
    )
    province = F.regexp_extract("codice_istat", r"\A([0-9]{3})[0-9]{3}\z", 1)
    return (
        addresses.filter(coords_present())
        .select(
            "row_ord",
            *MUNICIPALITY_KEY,
            X,
            Y,
            normalize_code("codice_comune").alias("municipality"),
            empty_to_null(province).alias("province"),
            parse_coordinate(X).alias("x"),
            parse_coordinate(Y).alias("y"),
            # The explode blocks predicate pushdown, so later filters don't re-evaluate the regexes.
            F.explode(F.array(kind)).alias("kind"),
        )
        .dropna(subset=["kind", "municipality"])
    )


def _summarize_deliveries(classified: DataFrame) -> DataFrame:
    """Return the majority kind, province and median coordinates per municipality and release.

    Coordinates are pre-aggregated into cells of about 200 m. For projected coordinates, ``zone``
    distinguishes the grids that a municipality has used over time.
    """
    delivery_window = Window.partitionBy("release_id", "municipality")
    is_projected = F.col("kind").endswith("metres")
    row_count = F.col("rows")
    cell_size = F.when(is_projected, 200.0).otherwise(0.002)
    medians = [F.percentile(axis, 0.5, row_count).alias(axis) for axis in "xy"]
    return (
        classified.groupBy(
            *_DELIVERY_KEYS, "province", *(F.floor(F.col(a) / cell_size) for a in "xy")
        )
        .agg(F.count("*").alias("rows"), *(F.avg(axis).alias(axis) for axis in "xy"))
        .groupBy(*_DELIVERY_KEYS, "province")
        .agg(F.sum(row_count).alias("rows"), *medians)
        .groupBy(*_DELIVERY_KEYS)
        .agg(
            F.sum(row_count).alias("rows"),
            F.max(
                F.struct(F.isnotnull("province"), row_count, "province", "x", "y")
            ).alias("main"),
        )
        .withColumn("prevails", 2 * row_count > F.sum(row_count).over(delivery_window))
        .filter("prevails")
        .select(*_DELIVERY_KEYS, "main.province", "main.x", "main.y")
        .withColumn("zone", F.when(is_projected, F.floor(F.col("x") / 100_000)))
    )


def _with_anchors(deliveries: DataFrame) -> DataFrame:
    """Return the anchor ``lon``, ``lat`` and ``error`` per municipality and projected zone."""

    def build_anchor(x: Column | str, y: Column | str, error: float) -> Column:
        lon = F.median(x).alias("lon")
        lat = F.median(y).alias("lat")
        return F.struct(lon, lat, F.lit(error).alias("error"))

    province = F.mode("province", deterministic=True).alias("province")
    municipality_anchors = (
        deliveries.filter(~F.col("kind").endswith("metres"))
        .groupBy("municipality")
        .agg(
            province,
            build_anchor(
                F.least("x", "y"), F.greatest("x", "y"), _MUNICIPALITY_ERROR
            ).alias("own"),
        )
    )
    province_anchors = municipality_anchors.groupBy("province").agg(
        build_anchor("own.lon", "own.lat", _PROVINCE_ERROR).alias("around")
    )
    return (
        deliveries.filter(F.col("kind") == "metres")
        .groupBy("municipality", "zone")
        .agg(province, F.median("x").alias("x"), F.median("y").alias("y"))
        .join(municipality_anchors.drop("province"), "municipality", "left")
        .join(province_anchors, "province", "left")
        .withColumn("anchor", F.coalesce("own", "around"))
        .dropna(subset="anchor")
        .select("municipality", "zone", "x", "y", "anchor.*")
    )


def _infer_grids(deliveries: DataFrame) -> DataFrame:
    """Infer a known ``grid``, or an unnamed grid's ``fit``, per anchored municipality and zone."""
    lon, lat = unproject(F.col("x"), F.col("y"), F.col("grid"))
    east = F.col("east_miss")
    north = F.col("north_miss")
    candidates = (
        _with_anchors(deliveries)
        .withColumn("grid", F.explode(known_grids()))
        .withColumn("east_miss", (lon - F.col("lon")) / F.col("error"))
        .withColumn("north_miss", (lat - F.col("lat")) / F.col("error"))
    )
    nearest = top_n_per_group(
        candidates, ["municipality", "zone"], [F.hypot(east, north)], 1
    )
    grid_window = Window.partitionBy("grid.name")
    grid_bias = F.hypot(
        F.median(east).over(grid_window), F.median(north).over(grid_window)
    )
    residual = F.greatest(
        F.hypot(east, north), grid_bias * F.sqrt(F.count("*").over(grid_window))
    )
    is_known, fit = F.col("is_known"), F.col("fit")
    fit_error_m = METRES_PER_DEGREE * F.hypot(fit["lon"]["error"], fit["lat"]["error"])
    return _with_linear_fit(
        nearest.withColumn("is_known", residual <= _ERROR_TOLERANCE_FACTOR)
    ).select(
        "municipality",
        "zone",
        "grid",
        fit,
        F.when(is_known, F.col("grid.name"))
        .otherwise("unnamed_grid")
        .alias("coordinate_system"),
        F.when(is_known, F.col("grid.error_m"))
        .otherwise(fit_error_m)
        .alias("uncertainty_m"),
    )


def _with_linear_fit(anchored: DataFrame) -> DataFrame:
    """Add a per-axis linear ``fit`` from metres to degrees, using the anchors that share a grid.

    The least-squares slope is regularized towards true scale, which stabilizes it with few anchors.
    Each municipality's estimate is then blended with its own anchor, weighted by its reliability.
    """
    grid_window = Window.partitionBy("grid.name", "is_known")
    weight = 1 / (F.col("error") ** 2 + _MODEL_ERROR**2)
    reliability = weight * _MODEL_ERROR**2

    def weighted_sum(value: Column | float) -> Column:
        return F.sum(weight * value).over(grid_window)

    def fit_axis(axis: str, grid_axis: str, prior_scale: Column) -> Column:
        dx, dy = (F.col(name) - F.col(f"mean_{name}") for name in (grid_axis, axis))
        prior_precision = 1 / (prior_scale * _SCALE_ERROR[axis]) ** 2
        precision = weighted_sum(dx * dx) + prior_precision
        scale = (weighted_sum(dx * dy) + prior_precision * prior_scale) / precision
        estimate = reliability * F.col(axis) + (1 - reliability) * (
            F.col(f"mean_{axis}") + scale * dx
        )
        prediction_error = F.sqrt(
            1 / weighted_sum(1.0) + dx * dx / precision + _MODEL_ERROR**2
        )
        return F.struct(
            (estimate - scale * F.col(grid_axis)).alias("origin"),
            scale.alias("scale"),
            F.least(prediction_error, "error").alias("error"),
        ).alias(axis)

    means = {
        f"mean_{name}": weighted_sum(F.col(name)) / weighted_sum(1.0)
        for name in ("x", "y", "lon", "lat")
    }
    lat_scale = F.lit(1 / METRES_PER_DEGREE)
    lon_scale = lat_scale / F.cos(F.radians("mean_lat"))
    fit = F.struct(fit_axis("lon", "x", lon_scale), fit_axis("lat", "y", lat_scale))
    return anchored.withColumns(means).withColumn("fit", fit)
