"""Convert a municipality's local grid to degrees using control points known in both systems.

The transform is affine and fitted by least squares. It is weakly regularized towards a similarity
transform (rotation and uniform scale), so two points or collinear points still give a unique fit.
That in turn is regularized towards unit scale and no rotation, which handles a single point.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from doorplate.functions.coordinates import (
    LATITUDE_RANGE,
    LONGITUDE_RANGE,
    METRES_PER_DEGREE,
)
from doorplate.functions.text import normalize_code

_MARK_ERROR_M = 0.05
# Relative scale uncertainty in a direction that the control points do not constrain.
_SHAPE_ERROR = 0.1
# Control points dominate the prior in a direction once their squared spread is well above this.
_MIN_SPREAD_M2 = 25.0


def fit_grids(control_points: DataFrame) -> DataFrame:
    """Fit a ``survey`` transform per ``municipality``, ignoring incomplete and duplicate points."""
    points = control_points.select(
        normalize_code("codice_comune").alias("municipality"),
        "grid_x",
        "grid_y",
        "lon",
        "lat",
    ).toDF("municipality", "x", "y", "lon", "lat")
    in_bounds = F.col("lon").between(*LONGITUDE_RANGE) & F.col("lat").between(
        *LATITUDE_RANGE
    )
    points = points.dropna().filter(in_bounds & (F.hypot("x", "y") < 1e8)).distinct()
    count = F.count("*")
    metres_per_unit = {
        "x": 1,
        "y": 1,
        "lon": _metres_per_lon_degree(F.avg("lat")),
        "lat": METRES_PER_DEGREE,
    }

    def moment(a: str, b: str) -> Column:
        return count * F.covar_pop(a, b) * metres_per_unit[a] * metres_per_unit[b]

    spread = moment("x", "x") + moment("y", "y") + _MIN_SPREAD_M2
    scaled_cos = (moment("x", "lon") + moment("y", "lat") + _MIN_SPREAD_M2) / spread
    scaled_sin = (moment("x", "lat") - moment("y", "lon")) / spread
    xx, yy = (moment(axis, axis) + _MIN_SPREAD_M2 for axis in "xy")
    xy = moment("x", "y")
    determinant = xx * yy - xy * xy

    def fit_axis(axis: str, prior_x: Column, prior_y: Column) -> Column:
        rhs_x = moment("x", axis) + _MIN_SPREAD_M2 * prior_x
        rhs_y = moment("y", axis) + _MIN_SPREAD_M2 * prior_y
        x = (yy * rhs_x - xy * rhs_y) / determinant
        y = (xx * rhs_y - xy * rhs_x) / determinant
        cross_term = x * moment("x", axis) + y * moment("y", axis)
        fitted_sum_sq = (
            x * x * moment("x", "x") + 2 * x * y * xy + y * y * moment("y", "y")
        )
        mse = (moment(axis, axis) - 2 * cross_term + fitted_sum_sq) / count
        return F.struct(x.alias("x"), y.alias("y"), mse.alias("misfit")).alias(
            f"to_{axis}"
        )

    survey = F.struct(
        *(F.avg(name).alias(name) for name in metres_per_unit),
        fit_axis("lon", scaled_cos, -scaled_sin),
        fit_axis("lat", scaled_sin, scaled_cos),
        F.array(yy / determinant, -xy / determinant, xx / determinant).alias("slack"),
    )
    return points.groupBy("municipality").agg(survey.alias("survey"))


def surveyed_position(survey: Column, x: Column, y: Column) -> Column:
    """Return ``lon``, ``lat`` and ``error_m``, which grows with distance from control points."""
    dx, dy = x - survey["x"], y - survey["y"]
    metres_per_degree = {
        "lon": _metres_per_lon_degree(survey["lat"]),
        "lat": METRES_PER_DEGREE,
    }

    def to_degrees(axis: str) -> Column:
        slopes = survey[f"to_{axis}"]
        return (
            survey[axis]
            + (slopes["x"] * dx + slopes["y"] * dy) / metres_per_degree[axis]
        ).alias(axis)

    inverse_gram = survey["slack"]
    leverage = (
        inverse_gram[0] * dx * dx
        + 2 * inverse_gram[1] * dx * dy
        + inverse_gram[2] * dy * dy
    )
    mse = F.abs(survey["to_lon"]["misfit"] + survey["to_lat"]["misfit"])
    variance = _MARK_ERROR_M**2 + mse + _SHAPE_ERROR**2 * _MIN_SPREAD_M2 * leverage
    return F.struct(
        *map(to_degrees, metres_per_degree), F.sqrt(variance).alias("error_m")
    )


def _metres_per_lon_degree(lat: Column) -> Column:
    return METRES_PER_DEGREE * F.cos(F.radians(lat))
