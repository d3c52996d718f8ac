"""Tests that operators for skewed keys and long graph paths match reference implementations."""

import random
import statistics
from itertools import chain

import pytest
from pyspark.sql import functions as F

from doorplate.operators.components import connected_components, grid_clusters
from doorplate.operators.joins import join_lookup, join_skewed_many_to_many
from doorplate.operators.medians import exact_medians
from doorplate.queries import geography, quality
from doorplate.settings import MAX_TASK_ROWS
from doorplate.sources.tables import literal_table
from tests.builders import collect_sorted_rows


def collect_components(labeled_nodes):
    """Group ``(node, label)`` pairs into one set of nodes per label."""
    nodes_by_label = {}
    for node, label in labeled_nodes:
        nodes_by_label.setdefault(label, set()).add(node)
    return {frozenset(component) for component in nodes_by_label.values()}


def reference_connected_components(edges):
    component_by_node = {}
    for src, dst in edges:
        component = component_by_node.get(src, {src}) | component_by_node.get(
            dst, {dst}
        )
        component_by_node |= dict.fromkeys(component, component)
    return {frozenset(component) for component in component_by_node.values()}


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_skewed_lookup_join_matches_standard_join(spark, large_scale, how):
    keys = [1] * 60 + [None] * 40 + [2, 3, 3]
    df = literal_table(spark, enumerate(keys), "row_ord bigint, key int")
    lookup = literal_table(
        spark, [(1, "a"), (1, "b"), (3, "c"), (None, "d")], "key int, v string"
    )
    expected = df.join(lookup, "key", how)
    assert collect_sorted_rows(
        join_lookup(df, lookup, ["key"], how)
    ) == collect_sorted_rows(expected)


def test_lookup_join_distributes_hot_key_across_partitions(
    spark, large_scale, configure
):
    configure("spark.sql.adaptive.enabled", False)
    df = spark.range(1200).selectExpr("id AS row_ord", "id div 1190 AS key")
    joined = join_lookup(df, spark.range(2).toDF("key"), ["key"])
    partition_sizes = [
        row["count"] for row in joined.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 1200 and max(partition_sizes) < 400


def test_many_to_many_join_distributes_keys_skewed_on_both_sides(
    spark, large_scale, configure
):
    configure("spark.sql.adaptive.enabled", False)
    left = literal_table(
        spark, enumerate([1] * 200 + [2, 3, None] + [4] * 90), "a int, key int"
    )
    right = literal_table(
        spark, enumerate([1] * 100 + [2] * 300 + [4, None]), "b int, key int"
    )
    joined = join_skewed_many_to_many(left, right, ["key"], ("a", "b"))
    assert collect_sorted_rows(joined) == collect_sorted_rows(left.join(right, "key"))
    counts_by_key = joined.groupBy("key", F.spark_partition_id()).count().groupBy("key")
    assert all(
        max_share < 0.4
        for _, max_share in counts_by_key.agg(F.max("count") / F.sum("count")).collect()
    )


@pytest.mark.parametrize(
    "query",
    [
        geography.municipality_outlines,
        geography.municipality_centres,
        geography.repair_coordinate_systems,
        quality.resolve_street_entities,
    ],
)
def test_size_thresholds_do_not_affect_results(spark, samples, request, query):
    data_dir = str(samples / "sf0.01")
    expected_rows = collect_sorted_rows(query(spark, data_dir))
    request.getfixturevalue("large_scale")
    actual_rows = collect_sorted_rows(query(spark, data_dir))
    assert len(actual_rows) == len(expected_rows) > 0
    for actual, expected in zip(
        chain(*actual_rows), chain(*expected_rows), strict=True
    ):
        assert actual == (
            pytest.approx(expected, rel=1e-7)
            if isinstance(expected, float)
            else expected
        )


def test_medians_of_large_groups_are_exact(spark, configure):
    configure(MAX_TASK_ROWS, 3)
    rng = random.Random(5)
    series = {
        "odd": [rng.gauss(0, 1) for _ in range(2001)],
        "even": [rng.expovariate(1) for _ in range(2000)],
        "two far halves": [rng.random() + 1e6 * (n % 2) for n in range(400)],
        "far stray": [1 + rng.random() * 1e-4 for _ in range(300)] + [1e4],
        "mostly equal": [7.0] * 200 + [1.0, 9.0],
        "single": [3.0],
    }
    rows = [
        (name, n, value, -value)
        for name in series
        for n, value in enumerate(series[name])
    ]
    df = literal_table(spark, rows, "name string, row_ord bigint, a double, b double")
    medians = {name: statistics.median(values) for name, values in series.items()}
    expected = sorted((name, median, -median) for name, median in medians.items())
    assert collect_sorted_rows(exact_medians(df, ["name"], ["a", "b"])) == expected


@pytest.mark.parametrize("task_rows", [10**6, 100])
def test_connected_components_match_reference_on_path_star_and_random_graphs(
    spark, configure, task_rows
):
    configure(MAX_TASK_ROWS, task_rows)
    rng = random.Random(7)
    edges = [(n, n + 1) for n in range(400)] + [(-1, -n) for n in range(2, 300)]
    edges += [tuple(rng.sample(range(1000, 1300), 2)) for _ in range(150)]
    actual = connected_components(
        literal_table(spark, edges + edges[:9], "src bigint, dst bigint")
    )
    assert collect_components(actual.collect()) == reference_connected_components(edges)


def test_grid_clusters_span_tile_boundaries_and_corners(spark):
    rng = random.Random(9)
    cells = {(rng.randrange(490, 535), rng.randrange(1000, 1045)) for _ in range(800)}
    cells |= {(n, 4095 - n) for n in range(1400, 2100)} | {
        (n, n) for n in range(3000, 3600)
    }
    offsets = [(dx, dy) for dx in (0, 1) for dy in (-1, 0, 1)]
    edges = [((x, y), (x + dx, y + dy)) for x, y in cells for dx, dy in offsets]
    df = literal_table(
        spark, [(1, *cell) for cell in cells], "k int, cell_x int, cell_y int"
    )
    labeled_cells = [
        ((x, y), cluster) for _, x, y, cluster in grid_clusters(df, ["k"]).collect()
    ]
    assert len(labeled_cells) == len(cells)
    assert collect_components(labeled_cells) == reference_connected_components(
        edge for edge in edges if edge[1] in cells
    )
