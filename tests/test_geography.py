"""Tests of nearest neighbours, centres, outlines and coordinate repair against reference results."""

import math
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from doorplate.functions.coordinates import METRES_PER_DEGREE
from doorplate.functions.projections import known_grids, unproject
from doorplate.operators.coordinate_systems import repair_coordinate_systems
from doorplate.operators.maps import municipality_centres, municipality_outlines
from doorplate.operators.neighbours import find_nearest_addresses
from doorplate.operators.positions import select_municipality_points
from doorplate.sources.tables import read_table
from tests.builders import make_coordinates, collect_sorted_rows, table


def make_municipality_addresses(code, points, **columns):
    return [
        {"codice_comune": code, **make_coordinates(*point), **columns}
        for point in points
    ]


def make_gaussian_points(rng, lon, lat, stddev, count):
    return [
        (lon + rng.gauss(0, stddev), lat + rng.gauss(0, stddev)) for _ in range(count)
    ]


def haversine_metres(a, b):
    (lon_a, lat_a), (lon_b, lat_b) = np.radians(a).T, np.radians(b).T
    lon_term = np.cos(lat_a) * np.cos(lat_b) * np.sin((lon_b - lon_a) / 2) ** 2
    return (
        2 * 6_371_000 * np.arcsin(np.sqrt(np.sin((lat_b - lat_a) / 2) ** 2 + lon_term))
    )


def test_nearest_neighbours_match_brute_force_across_densities(spark):
    rng = random.Random(1)
    points = [(12.5, 41.5)] * 40 + [
        (9 + n % 9 * 1e-4, 45 + n // 9 * 1e-4) for n in range(81)
    ]
    for stddev in (3e-7, 1e-5, 3e-4, 1e-2):
        points += make_gaussian_points(
            rng, 12.5, 41.5, stddev, 200
        ) + make_gaussian_points(rng, 7, 47.9, stddev, 100)
    points = np.round(rng.sample(points, len(points)), 7)
    rows = [
        {"progressivo_accesso": id_, **make_coordinates(*point)}
        for id_, point in enumerate(points)
    ]
    actual = collect_sorted_rows(
        find_nearest_addresses(table(spark, "addresses", rows))
    )
    assert len(actual) == len(points)
    for _, id_, neighbour, distance in actual:
        distances = haversine_metres(points[id_], points)
        distances[id_] = math.inf
        nearest_id = np.flatnonzero(distances <= distances.min() + 1e-6)[0]
        expected = (nearest_id, pytest.approx(distances[nearest_id], abs=1e-7))
        assert (neighbour, distance) == (
            expected if distances[nearest_id] <= 250 else (None, None)
        )


def grid_search_min_mean_distance(points):
    """Find the minimum mean distance from a centre to the points by coarse-to-fine grid search."""
    centre = points.mean()
    radius = np.abs(points - points.mean()).max()
    offsets = np.add.outer(np.linspace(-1, 1, 11), 1j * np.linspace(-1, 1, 11)).ravel()
    for _ in range(45):
        costs = np.abs((centre + radius * offsets)[:, None] - points).mean(axis=1)
        centre = centre + radius * offsets[costs.argmin()]
        radius = radius * 0.6
    return costs.min()


def test_centres_minimise_mean_distance_within_tolerance(spark, odd_dir):
    rng = random.Random(2)
    rows = [
        *make_municipality_addresses("single", [(12, 42)]),
        *make_municipality_addresses("stacked", [(12.3456789, 42)] * 30),
        *make_municipality_addresses(
            "nearly even", [(12, 42)] * 251 + [(13, 43)] * 249
        ),
        *make_municipality_addresses(
            "in line", [(12 + n * n * 1e-4, 42) for n in range(40)]
        ),
        *make_municipality_addresses(
            "strays", make_gaussian_points(rng, 7, 45, 1e-5, 400) + [(18, 36)] * 3
        ),
        *make_municipality_addresses(
            "many strays",
            make_gaussian_points(rng, 7, 45, 1e-3, 110)
            + make_gaussian_points(rng, 18, 40, 1e-3, 90),
        ),
        *make_municipality_addresses(
            "mean on a point", [(12, 42), (11, 42), (11, 42), (11, 42), (15, 42)]
        ),
    ]
    addresses_df = table(spark, "addresses", rows).union(
        read_table(spark, odd_dir, "addresses")
    )
    points_by_key = {}
    for _, release, code, lon, lat in select_municipality_points(
        addresses_df
    ).collect():
        points_by_key.setdefault((release, code), []).append((lon, lat))
    for release, code, count, lon, lat in municipality_centres(addresses_df).collect():
        lons, lats = np.array(points_by_key.pop((release, code))).T
        offsets = (lons - lon) * math.cos(math.radians(lats.mean())) + 1j * (lats - lat)
        assert count == len(offsets)
        assert (
            np.abs(offsets).mean()
            <= 1.001 * grid_search_min_mean_distance(offsets) + 1e-7
        )
    assert not points_by_key


def polygon_contains(wkt, point):
    ring = np.array(
        [complex(float(x), float(y)) for x, y in re.findall(r"([\d.]+) ([\d.]+)", wkt)]
    )
    is_left_of_edge = (
        np.diff(ring).conjugate() * (complex(*point) - ring[:-1])
    ).imag >= -1e-12
    return ring[0] == ring[-1] and is_left_of_edge.all()


def test_outlines_enclose_each_cluster_and_exclude_outliers(spark):
    square = [
        (12.795 + x * 0.001, 42 + y * 0.001) for x in range(11) for y in range(11)
    ]
    small_cluster = np.round(
        make_gaussian_points(random.Random(3), 12.9, 42.1, 5e-4, 20), 7
    ).tolist()
    outliers = [(15, 38), *[(9, 45)] * 30]
    rows = (
        make_municipality_addresses("A", square + small_cluster + outliers)
        + make_municipality_addresses("B", [(6, 48)])
        + make_municipality_addresses(None, square)
    )
    outlines_df = municipality_outlines(
        table(spark, "addresses", [*rows, {"codice_comune": "C"}])
    )
    main_part, second_part, single_point_part = outlines_df.orderBy(
        "codice_comune", "part"
    ).collect()
    assert [row[1:5] for row in (main_part, second_part, single_point_part)] == [
        ("A", 1, 121, 31),
        ("A", 2, 20, 31),
        ("B", 1, 1, 0),
    ]
    assert all(polygon_contains(main_part.outline_wkt, point) for point in square)
    assert all(
        polygon_contains(second_part.outline_wkt, point) for point in small_cluster
    )
    assert not any(
        polygon_contains(main_part.outline_wkt, point)
        for point in small_cluster + outliers
    )
    assert main_part.area_km2 == pytest.approx(
        1.112**2 * math.cos(math.radians(42)), rel=0.03
    )
    assert (
        polygon_contains(single_point_part.outline_wkt, (6, 48))
        and single_point_part.area_km2 > 0
    )


def test_outlines_account_for_every_point_in_edge_case_data(spark, odd_dir):
    addresses_df = read_table(spark, odd_dir, "addresses")
    points = {}
    outlines = {}
    for row in select_municipality_points(addresses_df).collect():
        points.setdefault(row[1:3], []).append((row.lon, row.lat))
    for row in municipality_outlines(addresses_df).collect():
        outlines.setdefault(row[:2], []).append(row)
    assert outlines.keys() == points.keys()
    for key, parts in outlines.items():
        inlier_count = sum(part.points for part in parts)
        is_inside = [
            any(polygon_contains(part.outline_wkt, point) for part in parts)
            for point in points[key]
        ]
        assert (
            inlier_count + parts[0].stray_points == len(is_inside)
            and sum(is_inside) >= inlier_count
        )


def transverse_mercator(
    lon,
    lat,
    meridian,
    false_easting,
    semi_major_axis=6378137,
    flattening=1 / 298.257223563,
):
    """Compute the forward projection with the classical power series, independently of the library."""
    e2 = flattening * (2 - flattening)
    phi = math.radians(lat)
    t = math.tan(phi) ** 2
    c = e2 / (1 - e2) * math.cos(phi) ** 2
    a = math.radians(lon - meridian) * math.cos(phi)
    normal_radius = semi_major_axis / math.sqrt(1 - e2 * math.sin(phi) ** 2)
    angles = np.linspace(0, phi, 2001)
    meridian_arc = np.trapezoid(
        semi_major_axis * (1 - e2) / (1 - e2 * np.sin(angles) ** 2) ** 1.5, angles
    )
    easting = normal_radius * (
        a + (1 - t + c) * a**3 / 6 + (5 - 18 * t + t * t) * a**5 / 120
    )
    northing = meridian_arc + normal_radius * math.tan(phi) * (
        a * a / 2 + (5 - t + 9 * c) * a**4 / 24
    )
    return false_easting + 0.9996 * easting, 0.9996 * float(northing)


def test_unproject_inverts_forward_projection(spark):
    easting, northing = transverse_mercator(12.4, 46.5, 9, 500_000)
    position = unproject(F.lit(easting), F.lit(northing), known_grids()[0])
    assert (
        haversine_metres(tuple(spark.range(1).select(*position).first()), (12.4, 46.5))
        < 0.5
    )


def test_repairs_swapped_and_projected_coordinates(spark):
    rng, rows, expected = random.Random(4), [], {}
    systems = {
        "swapped": (11, 44, lambda lon, lat: (lat, lon)),
        "utm_32n": (8, 45, lambda lon, lat: transverse_mercator(lon, lat, 9, 500_000)),
        "utm_33n": (
            14,
            45,
            lambda lon, lat: transverse_mercator(lon, lat, 15, 500_000),
        ),
        "gauss_boaga_east": (
            16,
            41,
            lambda lon, lat: transverse_mercator(
                lon, lat, 15, 2_520_000, 6378388, 1 / 297
            ),
        ),
    }
    for province, (name, (lon, lat, convert)) in enumerate(systems.items()):
        expected[name] = make_gaussian_points(rng, lon, lat, 0.003, 10)
        istat_code = {"codice_istat": f"00{province}001"}
        rows += make_municipality_addresses(
            name, [convert(*point) for point in expected[name]] + [(0, 0)], **istat_code
        )
        neighbour_points = make_gaussian_points(rng, lon + 0.2, lat - 0.1, 0.003, 10)
        rows += make_municipality_addresses(
            f"next to {name}", [*neighbour_points, (lat, lon)], **istat_code
        )
    for invalid_coord in (None, "", " ", "NaN", "1,2E+01"):
        rows.append(
            {
                "codice_comune": "swapped",
                "coord_x_comune": invalid_coord,
                "coord_y_comune": "11",
            }
        )
    rows += make_municipality_addresses(None, [(44, 11)])
    rows += make_municipality_addresses(
        "unidentified", [(600_000, 4_500_000)], codice_istat="099001"
    )

    repaired = sorted(
        repair_coordinate_systems(table(spark, "addresses", rows)).collect()
    )
    assert all(row.coordinate_system == row.codice_comune for row in repaired)
    assert (repaired[-1].lon, repaired[-1].lat) == (None, None)
    actual = [(row.lon, row.lat) for row in repaired[:-1]]
    assert haversine_metres(actual, sum(expected.values(), [])).max() < 0.5


def test_unnamed_grid_is_estimated_from_municipalities_using_it(spark):
    def project_to_grid(lon, lat):
        return 3_000_000 + 82_000 * lon, METRES_PER_DEGREE * lat - 40_000

    rng, rows, expected = random.Random(5), [], []
    for i in range(8):
        lon, lat = 7 + 1.4 * i, 37 + 3 * i % 8
        points, istat_code = make_gaussian_points(rng, lon, lat, 0.003, 9), {
            "codice_istat": f"00{i}001"
        }
        expected += points
        rows += make_municipality_addresses(
            f"M{i}", [project_to_grid(*point) for point in points], **istat_code
        )
        if i % 2:
            rows += make_municipality_addresses(
                f"M{i}", points, release_id="20230101", **istat_code
            )
        else:
            rows += make_municipality_addresses(
                f"N{i}",
                make_gaussian_points(rng, lon + 0.3, lat + 0.2, 0.003, 9),
                **istat_code,
            )

    repaired = sorted(
        repair_coordinate_systems(table(spark, "addresses", rows)).collect()
    )
    errors = haversine_metres([(row.lon, row.lat) for row in repaired], expected)
    assert {row.coordinate_system for row in repaired} == {"unnamed_grid"}
    assert errors.max() < 3000
    assert all(errors <= [row.uncertainty_m for row in repaired])


def test_province_only_repair_is_flagged_as_estimate_with_bounded_error(spark):
    rng, rows, expected = random.Random(6), [], []
    for i in range(10):
        lon, lat = 7 + 1.1 * i, 37 + 3 * i % 8
        points, istat_code = make_gaussian_points(rng, lon, lat, 0.003, 5), {
            "codice_istat": f"00{i}001"
        }
        expected += points
        projected_points = [
            (3_000_000 + 82_000 * x, METRES_PER_DEGREE * y - 40_000) for x, y in points
        ]
        rows += make_municipality_addresses(f"M{i}", projected_points, **istat_code)
        rows += make_municipality_addresses(
            f"N{i}", make_gaussian_points(rng, lon, lat, 0.3, 1), **istat_code
        )

    repaired = sorted(
        repair_coordinate_systems(table(spark, "addresses", rows)).collect()
    )
    errors = haversine_metres([(row.lon, row.lat) for row in repaired], expected)
    assert all(row.is_estimate for row in repaired) and errors.max() > 1000
    assert all(errors <= [2 * row.uncertainty_m for row in repaired])


def test_grid_fit_accuracy_depends_on_available_control_points(spark):
    def to_lon_lat(east, north):
        metres_per_lon_degree = METRES_PER_DEGREE * math.cos(math.radians(44))
        return 11 + east / metres_per_lon_degree, 44 + north / METRES_PER_DEGREE

    def project_to_grid(east, north, stretch=1.0, order=1):
        rotated = complex(east * stretch, north) * 1.001 * np.exp(0.04j)
        return (1_700_000 + float(rotated.real), 4_800_000 + float(rotated.imag))[
            ::order
        ]

    corners = [(-4000, -3000), (4000, -3000), (4000, 3000), (-4000, 3000)]
    cases = {
        "AROUND": (corners, {"stretch": 1.08}),
        "NORTHING FIRST": (corners, {"order": -1}),
        "TWO": (corners[::2], {}),
        "IN LINE": ([(-4000, -3000), (0, 0.04), (4000, 3000)], {}),
        "ONE": ([(0, 0)], {}),
    }
    address_offsets, rows, control_points = [(500, -900), (-200, 1500)], [], []
    for code, (control_offsets, grid_params) in cases.items():
        rows += make_municipality_addresses(
            code,
            [project_to_grid(*offset, **grid_params) for offset in address_offsets],
        )
        control_points += [
            (code, *project_to_grid(*offset, **grid_params), *to_lon_lat(*offset))
            for offset in control_offsets * 2
        ]
        control_points += [
            (code, None, 1.0, 11.0, 44.0),
            (code, math.nan, 1.0, 11.0, 44.0),
        ]
    columns = ("codice_comune", "grid_x", "grid_y", "lon", "lat")
    control_points = table(
        spark, "control_points", [dict(zip(columns, point)) for point in control_points]
    )

    repaired = sorted(
        repair_coordinate_systems(
            table(spark, "addresses", rows), control_points
        ).collect()
    )
    for row, offset in zip(repaired, address_offsets * len(cases), strict=True):
        error = haversine_metres((row.lon, row.lat), to_lon_lat(*offset))
        assert row.coordinate_system == "surveyed_grid" and error <= row.uncertainty_m
        assert error < 0.05 or row.codice_comune == "ONE"
        assert row.is_estimate == (row.codice_comune in ("TWO", "IN LINE", "ONE"))
