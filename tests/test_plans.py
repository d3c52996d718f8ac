"""Tests for the physical plan properties that the jobs rely on at scale."""

import re
from types import SimpleNamespace

import pytest

from doorplate.operators import history
from doorplate.operators.report import count_addresses
from doorplate.queries.index import all_queries
from doorplate.schemas import ADDRESSES_SCHEMA
from doorplate.sources.scratch import get_scratch_folder
from doorplate.sources.tables import (
    filter_releases,
    read_stored,
    read_table,
    write_releases,
)


@pytest.fixture
def plan_of(spark, sample_dir, configure, capsys):
    configure("spark.sql.maxMetadataStringLength", 2000)

    def explain(query):
        result_df = (
            all_queries()[query](spark, sample_dir) if isinstance(query, str) else query
        )
        result_df.explain()
        return capsys.readouterr().out

    return explain


def find_address_scans(plan):
    return re.findall(r"FileScan parquet .*addresses\.parquet.*", plan)


def test_report_scans_four_address_columns_once_without_sorting(plan_of):
    plan = plan_of("fill_defaults")
    [scan] = find_address_scans(plan)
    assert scan.partition("ReadSchema")[2].count(":string") == 4
    assert "partial_count" in plan and "Python" not in plan
    assert not re.search(r"Sort \[.*\n.*\n.*FileScan", plan)


def test_ranking_pushes_down_filters_and_aggregates_before_join(plan_of):
    plan = plan_of("ranking_columns")
    [scan] = find_address_scans(plan)
    assert (
        "IsNotNull(coord_x_comune)" in scan and "Not(EqualTo(coord_y_comune,))" in scan
    )
    assert plan.index("Join") < plan.index("HashAggregate") < plan.index(scan)


@pytest.mark.parametrize("query", ["audit_sample", "top_georef_movers"])
def test_window_group_limit_is_applied_before_shuffle(plan_of, query):
    assert re.search(r"WindowGroupLimit .* Partial", plan_of(query))


@pytest.mark.parametrize(
    "operator",
    [history.address_changes, history.version_history, history.recover_coordinates],
)
def test_history_shuffles_once_after_map_side_deduplication(
    spark, sample_dir, plan_of, operator
):
    plan = plan_of(operator(read_table(spark, sample_dir, "addresses")))
    assert plan.count("Exchange") == 1 and plan.index("Exchange") < plan.index(
        "partial_min_by"
    )


def test_release_filter_prunes_partitions(spark, odd_dir, tmp_path, plan_of):
    write_releases(
        read_table(spark, odd_dir, "addresses"), str(tmp_path), ["20230110", "20230615"]
    )
    release_df = filter_releases(
        read_stored(spark, str(tmp_path), ADDRESSES_SCHEMA), ["20230615"]
    )
    assert re.search(
        r"PartitionFilters: .*release_id#\d+ = 20230615",
        plan_of(count_addresses(release_df)),
    )


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_folder(SimpleNamespace(sparkContext=context, conf={}))
