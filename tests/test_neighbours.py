"""Tests for nearest-neighbour search across areas of any size. All addresses are synthetic."""

import random

import numpy as np
import pytest

from doorplate.operators.neighbours import find_nearest_addresses
from doorplate.settings import MAX_BROADCAST_BYTES, MAX_TASK_ROWS
from tests.builders import RELEASE, make_coordinates, collect_sorted_rows, table
from tests.event_log import measured
from tests.test_geography import make_gaussian_points, haversine_metres


def make_address(id_, *point, **columns):
    return {
        "progressivo_accesso": id_,
        **(make_coordinates(*point) if point else {}),
        **columns,
    }


@pytest.mark.parametrize("task_rows", [20, 100, 1_000])
def test_handles_duplicates_nulls_and_coincident_points(spark, configure, task_rows):
    configure(MAX_TASK_ROWS, task_rows)
    rows = [
        *(make_address(id_, 12, 42) for id_ in (4, 3, 2, 2, None)),
        make_address(1, 12, 42.001),
        make_address(1, 12, 42),
        make_address(5),
        make_address(5, 12, 42),
        make_address(6, 15, 40),
        make_address(7, 12, 42, release_id="20240201"),
        *(make_address(id_, 12, 42, release_id=None) for id_ in (8, 9, 9)),
    ]
    assert collect_sorted_rows(
        find_nearest_addresses(table(spark, "addresses", rows))
    ) == [
        (None, 8, None, None),
        (None, 9, None, None),
        (RELEASE, 1, 2, pytest.approx(111.195, abs=1e-3)),
        (RELEASE, 2, 3, 0),
        (RELEASE, 3, 2, 0),
        (RELEASE, 4, 2, 0),
        (RELEASE, 6, None, None),
        ("20240201", 7, None, None),
    ]


@pytest.mark.parametrize("rows", [[], [make_address(1)]])
def test_input_without_coordinates_returns_no_rows(spark, rows):
    assert (
        collect_sorted_rows(find_nearest_addresses(table(spark, "addresses", rows)))
        == []
    )


@pytest.fixture
def work_of(spark, configure, tmp_path):
    """Provide a runner that checks neighbours against a brute-force search and returns metrics."""
    configure(MAX_TASK_ROWS, 13_000)
    configure(MAX_BROADCAST_BYTES, 10_000)

    def run(points):
        points = np.round(points, 7)
        addresses_df = table(
            spark, "addresses", [make_address(n, *p) for n, p in enumerate(points)]
        )
        with measured(spark, tmp_path) as metrics:
            actual = collect_sorted_rows(find_nearest_addresses(addresses_df))
        assert [row[1] for row in actual] == list(range(len(points)))
        for _, id_, neighbour, distance in actual:
            distances = haversine_metres(points[id_], points)
            distances[id_] = np.inf
            nearest_id = np.flatnonzero(distances <= distances.min() + 1e-6)[0]
            expected = (nearest_id, pytest.approx(distances[nearest_id], abs=1e-7))
            assert (neighbour, distance) == (
                expected if distances[nearest_id] <= 250 else (None, None)
            )
        return metrics

    return run


def make_sparse_points(rng, count):
    """Generate points over about 30 areas, so sparse that many neighbours lie across a boundary."""
    return [(rng.uniform(12, 12.3), rng.uniform(42, 42.2)) for _ in range(count)]


def test_points_are_shuffled_once_by_id_and_once_by_area(work_of):
    points = make_sparse_points(random.Random(5), 4_000)
    assert work_of(points)["shuffled"] <= 2.5 * len(points)


def test_skewed_area_is_split_across_tasks(work_of, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rng = random.Random(6)
    dense_points = [(12.15, 42.1)] * 4_000 + make_gaussian_points(
        rng, 12.15, 42.1, 0.01, 1_000
    )
    assert (
        work_of(make_sparse_points(rng, 2_000) + dense_points)["most_received"]
        <= len(dense_points) / 2
    )
