"""Test that full-release jobs shuffle each row about once and keep task sizes bounded."""

import pytest
from pyspark.sql import functions as F

from doorplate.operators.history import recover_coordinates
from doorplate.queries.definitions import load_sql_definition
from doorplate.queries.index import all_queries
from doorplate.settings import MAX_BROADCAST_BYTES, MAX_TASK_ROWS
from tests.builders import add_file, make_coordinates, collect_sorted_rows
from tests.event_log import measured
from tests.sql_check import assert_matches_sql

RELEASES = ["20240101", "20240201", "20240301"]
ID_COUNT = 12_000
DUPLICATE_COUNT = 2_000
ROWS = len(RELEASES) * (ID_COUNT + 2 * DUPLICATE_COUNT)
TASK_ROWS = 5_000


@pytest.fixture(scope="module")
def register(tmp_path_factory):
    """Write synthetic addresses that gain and lose coordinates, skewed on one ID and on null."""
    address_ids = [*range(0, 16 * ID_COUNT, 16), *[32, None] * DUPLICATE_COUNT]
    rows = [
        {
            "release_id": release,
            "progressivo_accesso": address_id,
            "codice_comune": f"A{n // 500}",
        }
        | (
            make_coordinates(12 + n / 1e5, 42 + release_index)
            if (n + release_index) % 3
            else {}
        )
        | ({} if (n + release_index) % 100 else {"codice_comune": None})
        for release_index, release in enumerate(RELEASES)
        for n, address_id in enumerate(address_ids)
    ]
    data_dir = tmp_path_factory.mktemp("register")
    add_file(data_dir, "addresses", rows)
    add_file(data_dir, "streets", [])
    return str(data_dir)


@pytest.fixture
def work_of(spark, register, configure, tmp_path):
    """Yield a function that validates a query against its SQL definition and returns its metrics.

    The session is deliberately configured with too few shuffle partitions.
    """
    configure(MAX_TASK_ROWS, TASK_ROWS)
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", 1)

    def measure_query(query_name):
        with measured(spark, tmp_path) as metrics:
            result_df = all_queries()[query_name](spark, register)
            assert (
                assert_matches_sql(result_df, load_sql_definition(query_name), register)
                > 0
            )
        return metrics

    yield measure_query
    spark.conf.set("spark.sql.shuffle.partitions", original_partitions)


def test_cleaning_shuffles_each_row_at_most_once(work_of, configure):
    configure(MAX_BROADCAST_BYTES, 100_000)
    metrics = work_of("publish_clean_release")
    assert metrics["shuffled"] <= ROWS and metrics["most_received"] <= TASK_ROWS


def test_merge_respects_max_task_rows(work_of):
    assert work_of("merge_current_addresses")["most_received"] <= TASK_ROWS


def test_refresh_limits_shuffled_rows_and_writes_without_sorting(spark, work_of):
    config_key = "spark.sql.maxConcurrentOutputFileWriters"
    original_value = spark.conf.get(config_key)
    spark.conf.set(config_key, 0)
    try:
        metrics = work_of("refresh_changed_municipalities")
        assert spark.conf.get(config_key) == "0"
    finally:
        spark.conf.set(config_key, original_value)
    assert metrics["shuffled"] <= 1.5 * ROWS and metrics["sorted_to_write"] == 0


def test_cohorts_respect_max_task_rows(work_of):
    assert work_of("georef_cohorts")["most_received"] <= TASK_ROWS


@pytest.mark.parametrize(
    "query",
    [
        "recover_lost_coordinates",
        "address_release_diff",
        "address_version_history",
        "coordinate_shifts",
    ],
)
def test_history_queries_respect_max_task_rows(work_of, query):
    metrics = work_of(query)
    assert metrics["shuffled"] <= ROWS and metrics["most_received"] <= TASK_ROWS


def test_history_with_many_releases_respects_max_task_rows(work_of, monkeypatch):
    monkeypatch.setattr("doorplate.operators.timeline._MAX_AGGREGATES", 2)
    assert work_of("recover_lost_coordinates")["most_received"] <= TASK_ROWS


@pytest.fixture
def work_of_recovery(spark, configure, tmp_path):
    """Return a function that validates coordinate recovery and returns its metrics.

    The synthetic input has enough rows for 600 tasks.
    """
    configure(MAX_TASK_ROWS, 80)
    row_id = F.col("id")
    address_id = row_id % ID_COUNT
    is_first_release = row_id < ID_COUNT

    def measure_recovery(splits):
        addresses_df = spark.range(2 * ID_COUNT, numPartitions=splits).select(
            row_id.alias("row_ord"),
            F.when(is_first_release, RELEASES[0])
            .otherwise(RELEASES[1])
            .alias("release_id"),
            address_id.alias("progressivo_accesso"),
            F.when(is_first_release, address_id.cast("string")).alias("coord_x_comune"),
            F.lit("42").alias("coord_y_comune"),
        )
        result_df = recover_coordinates(addresses_df)
        with measured(spark, tmp_path) as metrics:
            recovered_rows = sorted(collect_sorted_rows(result_df))
        assert recovered_rows == [
            (RELEASES[1], n, RELEASES[0], str(n), "42", 31) for n in range(ID_COUNT)
        ]
        return metrics

    return measure_recovery


def test_large_input_splits_are_not_buffered_during_shuffle_write(work_of_recovery):
    metrics = work_of_recovery(splits=2)
    assert metrics["held_to_send"] == 0
    assert metrics["shuffled"] == 2 * ID_COUNT and metrics["most_received"] <= 200


def test_recovery_with_small_input_splits_respects_max_task_rows(work_of_recovery):
    assert work_of_recovery(splits=300)["most_received"] <= 80
