"""The country's projected coordinate systems and inverse projection from metres to degrees."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Ellipsoids: equatorial radius in metres, and flattening.
_WGS84 = (6_378_137.0, 1 / 298.257223563)
_HAYFORD = (6_378_388.0, 1 / 297.0)

# Transverse Mercator grids: ellipsoid, central meridian, false easting, and the residual error
# in metres from not applying a datum shift.
_GRIDS = {
    "utm_32n": (_WGS84, 9.0, 500_000.0, 1.0),
    "utm_33n": (_WGS84, 15.0, 500_000.0, 1.0),
    "utm_34n": (_WGS84, 21.0, 500_000.0, 1.0),
    "gauss_boaga_west": (_HAYFORD, 9.0, 1_500_000.0, 100.0),
    "gauss_boaga_east": (_HAYFORD, 15.0, 2_520_000.0, 100.0),
}
_CENTRAL_MERIDIAN_SCALE = 0.9996


def known_grids() -> Column:
    """Return an array with one struct of projection parameters per supported grid."""
    grids = []
    for name, (
        (radius, flattening),
        meridian,
        false_easting,
        error_m,
    ) in _GRIDS.items():
        n = flattening / (2 - flattening)
        parameters = {
            "name": name,
            "n": n,
            "radius": _CENTRAL_MERIDIAN_SCALE * radius / (1 + n) * (1 + n**2 / 4),
            "meridian": meridian,
            "false_easting": false_easting,
            "error_m": error_m,
        }
        grids.append(
            F.struct(*(F.lit(value).alias(key) for key, value in parameters.items()))
        )
    return F.array(*grids)


def unproject(easting: Column, northing: Column, grid: Column) -> tuple[Column, Column]:
    """Return longitude and latitude via the second-order Krueger series (decimetre accuracy)."""
    n = grid["n"]
    xi = northing / grid["radius"]
    eta = (easting - grid["false_easting"]) / grid["radius"]
    xi_prime, eta_prime = xi, eta
    for order, beta in ((2, n / 2 - 2 * n * n / 3), (4, n * n / 48)):
        xi_prime -= beta * F.sin(order * xi) * F.cosh(order * eta)
        eta_prime -= beta * F.cos(order * xi) * F.sinh(order * eta)
    conformal_lat = F.asin(F.sin(xi_prime) / F.cosh(eta_prime))
    lat = conformal_lat
    for order, delta in ((2, 2 * n - 2 * n * n / 3), (4, 7 * n * n / 3)):
        lat += delta * F.sin(order * conformal_lat)
    return grid["meridian"] + F.degrees(
        F.atan2(F.sinh(eta_prime), F.cos(xi_prime))
    ), F.degrees(lat)
