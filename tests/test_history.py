"""Tests for address history across any number of releases and diffs between any two."""

import pytest

from doorplate.errors import InvalidReleaseError
from doorplate.operators import timeline
from doorplate.queries import history
from doorplate.queries.definitions import load_sql_definition
from tests.builders import add_file, collect_sorted_rows
from tests.sql_check import assert_matches_sql

QUERIES = [
    history.address_release_diff,
    history.address_version_history,
    history.coordinate_shifts,
    history.georef_cohorts,
    history.recover_lost_coordinates,
]


@pytest.mark.parametrize("query", QUERIES)
def test_fallback_plan_for_many_releases_matches_sql(
    spark, odd_dir, monkeypatch, query
):
    monkeypatch.setattr(timeline, "_MAX_AGGREGATES", 2)
    assert (
        assert_matches_sql(
            query(spark, odd_dir), load_sql_definition(query.__name__), odd_dir
        )
        > 0
    )


@pytest.mark.parametrize("query", QUERIES)
def test_empty_input_returns_no_rows(spark, tmp_path, query):
    add_file(tmp_path, "addresses", [])
    assert query(spark, str(tmp_path)).isEmpty()


def test_diff_compares_any_two_releases_directly(spark, tmp_path):
    numbers_by_release = {
        "20240101": ["7", "8", "9"],
        "20240201": ["1"],
        "20240301": ["7", "2"],
    }
    rows = [
        {"release_id": release, "progressivo_accesso": id_, "civico": number}
        for release, numbers in numbers_by_release.items()
        for id_, number in enumerate(numbers, start=1)
    ]
    add_file(tmp_path, "addresses", rows)
    assert collect_sorted_rows(
        history.address_release_diff(spark, str(tmp_path), "20240301", "20240101")
    ) == [
        ("20240301", "20240101", 2, "changed", "civico"),
        ("20240301", "20240101", 3, "added", None),
    ]
    with pytest.raises(InvalidReleaseError):
        history.address_release_diff(spark, str(tmp_path), old="20240101")
