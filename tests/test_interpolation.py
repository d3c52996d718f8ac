"""Tests for interpolating coordinates between house numbers. All addresses are synthetic."""

import pytest

from doorplate.operators.interpolation import interpolate_positions
from doorplate.queries.definitions import load_sql_definition
from doorplate.queries.geography import interpolate_missing_coordinates
from doorplate.settings import MAX_BROADCAST_BYTES, MAX_TASK_ROWS
from tests.builders import (
    RELEASE,
    add_file,
    make_coordinates,
    collect_sorted_rows,
    table,
)
from tests.event_log import measured
from tests.sql_check import assert_matches_sql

ROWS = 24_000
TASK_ROWS = 2_000


def make_address(house_number, point=None, street_id=1, **columns):
    coordinates = make_coordinates(*point) if point else {}
    return {
        "progressivo_nazionale": street_id,
        "civico": house_number,
        **coordinates,
        **columns,
    }


@pytest.mark.parametrize("task_rows", [4, 20, 1_000])
def test_handles_duplicates_nulls_and_large_house_number_gaps(
    spark, configure, task_rows
):
    configure(MAX_TASK_ROWS, task_rows)
    street_rows = [
        make_address("2", (10, 40)),
        make_address("4"),
        make_address("6", (12, 42)),
    ]
    rows = [
        make_address("6"),
        *street_rows,
        make_address("2", (18, 47)),
        make_address("6", (7, 36)),
        make_address(" 04 "),
        make_address("40006"),
        make_address("80006", (14, 44)),
        make_address("4", row_ord=3),
        *(
            make_address(house_number)
            for house_number in ("0", "3", "80008", "", "4A", None)
        ),
        *(
            row | {key: None}
            for key in ("progressivo_nazionale", "release_id")
            for row in street_rows
        ),
    ]
    assert collect_sorted_rows(
        interpolate_positions(table(spark, "addresses", rows))
    ) == [
        (1, RELEASE, 6, 6, 6, 12, 42),
        (3, RELEASE, 4, 2, 6, 11, 41),
        (3, RELEASE, 4, 2, 6, 11, 41),
        (7, RELEASE, 4, 2, 6, 11, 41),
        (8, RELEASE, 40006, 6, 80006, 13, 43),
    ]


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_sorted_rows(interpolate_positions(table(spark, "addresses", []))) == []
    )


@pytest.fixture
def work_of(spark, configure, tmp_path):
    """Provide a runner that checks (street, number) estimates against SQL and returns metrics."""
    configure(MAX_TASK_ROWS, TASK_ROWS)

    def run(street_number_pairs):
        rows = [
            make_address(
                str(house_number), None if n % 7 else (12 + n / 1e5, 42), street_id
            )
            for n, (street_id, house_number) in enumerate(street_number_pairs)
        ]
        add_file(tmp_path, "addresses", rows)
        reference_sql = load_sql_definition("interpolate_missing_coordinates")
        data_dir = str(tmp_path)
        with measured(spark, tmp_path) as metrics:
            result_df = interpolate_missing_coordinates(spark, data_dir)
            assert assert_matches_sql(result_df, reference_sql, data_dir) > 0
        return metrics

    return run


def test_streets_are_shuffled_once_into_bounded_tasks(work_of, configure):
    configure(MAX_BROADCAST_BYTES, 0)
    metrics = work_of(divmod(n, 40) for n in range(ROWS))
    assert metrics["shuffled"] <= 1.1 * ROWS and metrics["most_received"] <= TASK_ROWS


def test_skewed_house_number_is_aggregated_before_shuffle(work_of):
    metrics = work_of(divmod(n, 40) if n % 5 else (0, 20) for n in range(ROWS))
    assert metrics["shuffled"] <= ROWS and metrics["most_received"] <= TASK_ROWS
