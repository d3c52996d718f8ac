"""Tests that every query with a SQL definition returns the same result as that definition."""

from concurrent.futures import ThreadPoolExecutor
from functools import partial

import pytest

from doorplate.queries.definitions import list_sql_queries, load_sql_definition
from doorplate.queries.index import all_queries
from tests.builders import LARGE_SCALE_SETTINGS
from tests.sql_check import assert_matches_sql

QUERIES = all_queries()

# On the sample data, individual release job steps are covered by the queries built from them.
END_TO_END_QUERIES = [
    name
    for name in list_sql_queries()
    if not QUERIES[name].__module__.endswith("steps")
]

# Queries whose execution plan depends on the size of a table or group.
SIZE_DEPENDENT_QUERIES = [
    "address_identity_groups",
    "address_street_integrity",
    "coordinate_outliers",
    "deduplicate_addresses",
    "export_address_points",
    "interpolate_missing_coordinates",
    "municipality_lineage",
    "nearest_address",
    "publish_clean_release",
    "refresh_changed_municipalities",
    "repair_municipality_codes",
    "reprocess_late_rows",
    "settlement_clusters",
    "stacked_coordinates",
    "stream_address_street_join",
    "stream_dump_ingest",
    "validate_dumps",
]

CASES = [
    *(("odd_rows", name) for name in list_sql_queries()),
    *(("sample", name) for name in END_TO_END_QUERIES),
    *(("large_scale", name) for name in SIZE_DEPENDENT_QUERIES),
]


def check(spark, data_dir, name):
    result = QUERIES[name](spark, data_dir)
    if name == "release_stats":
        result = result.drop("data_elaborazione")
    return assert_matches_sql(result, load_sql_definition(name), data_dir)


@pytest.fixture(scope="module")
def checks(request, spark, odd_dir, sample_dir):
    """Map each selected case to a result getter. Batch queries are small, so they run concurrently."""
    large_scale_session = spark.newSession()
    for setting in LARGE_SCALE_SETTINGS.items():
        large_scale_session.conf.set(*setting)
    setups = {
        "odd_rows": (spark, odd_dir),
        "sample": (spark, sample_dir),
        "large_scale": (large_scale_session, odd_dir),
    }
    pool = ThreadPoolExecutor(max_workers=5)
    result_getters = {}
    for item in request.session.items:
        if item.module is request.module:
            setup = item.callspec.params["setup"]
            name = item.callspec.params["name"]
            run_check = partial(check, *setups[setup], name)
            result_getters[setup, name] = (
                run_check
                if name.startswith("stream_")
                else pool.submit(run_check).result
            )
    yield result_getters
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("setup", "name"), CASES)
def test_query_matches_sql_definition(checks, setup, name):
    matching_row_count = checks[setup, name]()
    assert matching_row_count > 0 or setup == "sample"
