"""Accuracy tests for sketches, sampling and models, checked against exact results."""

import json
import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from doorplate.operators.estimates import audit_sample, frequent_street_names
from doorplate.operators.gain_model import predict_gains
from doorplate.queries import coverage, estimates
from doorplate.queries.definitions import with_shared_views
from doorplate.sources.tables import read_table
from tests.builders import collect_sorted_rows, table
from tests.sql_check import run_sql


@pytest.fixture(params=["odd", "sample"])
def data_dir(request, odd_dir, samples):
    return odd_dir if request.param == "odd" else str(samples / "sf0.01")


def run_exact_query(statement, data_dir):
    rows = run_sql(with_shared_views(statement), data_dir).to_pylist()
    return [tuple(row.values()) for row in rows]


def collect_values_by_release(expr, data_dir):
    """Collect the values of a SQL expression over the addresses per release, oldest first."""
    return run_exact_query(
        f"SELECT release_id, list({expr}) FROM addresses GROUP BY 1 ORDER BY 1",
        data_dir,
    )


def test_approx_distinct_counts_are_within_five_percent(spark, data_dir):
    actual = collect_sorted_rows(estimates.approx_distinct_addresses(spark, data_dir))
    cumulative_ids = set()
    for row, (release, ids) in zip(
        actual, collect_values_by_release("progressivo_accesso", data_dir), strict=True
    ):
        distinct_ids = set(ids) - {None}
        cumulative_ids |= distinct_ids
        assert row[:2] == (release, len(ids))
        assert row[2:] == pytest.approx(
            (len(distinct_ids), len(cumulative_ids)), rel=0.05
        )


def test_street_size_quantile_rank_error_is_within_half_a_percent(spark, data_dir):
    actual = collect_sorted_rows(
        estimates.approx_street_size_quantiles(spark, data_dir)
    )
    for release, ids in collect_values_by_release("progressivo_nazionale", data_dir):
        sizes = np.array(list(Counter(id_ for id_ in ids if id_ is not None).values()))
        rows = [row[1:] for row in actual if row[0] == release]
        assert [percentile for percentile, _, _ in rows] == (
            [25, 50, 75, 90, 99] if len(sizes) else []
        )
        for percentile, street_count, size in rows:
            assert street_count == len(sizes) and size in sizes
            assert 100 * (sizes < size).mean() <= percentile + 0.5
            assert 100 * (sizes <= size).mean() >= percentile - 0.5


def test_frequent_names_are_complete_and_within_error_bounds(spark, data_dir):
    actual = collect_sorted_rows(
        estimates.approx_frequent_street_names(spark, data_dir)
    )
    name = "regexp_replace(upper(trim(odonimo, ' ')), ' +', ' ', 'g')"
    for release, names in collect_values_by_release(name, data_dir):
        counts = Counter(filter(None, names))
        total, approx_counts = counts.total(), {
            row[1]: row[2] for row in actual if row[0] == release
        }
        assert {
            name for name in counts if counts[name] >= 0.005 * total
        } <= approx_counts.keys()
        for name, estimate in approx_counts.items():
            assert (
                counts[name] >= 0.004 * total
                and abs(estimate - counts[name]) <= 0.001 * total
            )


def test_frequent_names_when_cardinality_exceeds_sketch_capacity(spark):
    name_expr = "CASE WHEN id % 200 = 0 THEN 'in' WHEN id % 252 = 1 THEN 'out' ELSE string(id) END"
    df = spark.range(400_000).selectExpr(
        "'20240101' AS release_id", f"{name_expr} AS odonimo"
    )
    [(_, street_name, estimate)] = frequent_street_names(df).collect()
    assert street_name == "IN" and abs(estimate - 2000) <= 400


def test_audit_sample_is_complete_uniform_and_deterministic(spark, data_dir):
    addresses_df = read_table(spark, data_dir, "addresses")
    sample = collect_sorted_rows(audit_sample(addresses_df))
    assert collect_sorted_rows(audit_sample(addresses_df.repartition(7))) == sample

    strata_sql = """SELECT release_id, codice_comune, list(row_ord ORDER BY row_ord) FROM address_rows
        WHERE solid AND codice_comune IS NOT NULL GROUP BY ALL"""
    strata = {
        (release, code): rows
        for release, code, rows in run_exact_query(strata_sql, data_dir)
    }
    sample_counts = Counter(row[1:3] for row in set(sample))
    assert sample_counts == {
        key: min(len(stratum), 20) for key, stratum in strata.items()
    }
    relative_ranks = []
    for row_ord, release, code, _, _, size, weight in sample:
        stratum = strata[release, code]
        assert (size, weight) == (len(stratum), size / min(size, 20))
        relative_ranks += [(stratum.index(row_ord) + 0.5) / size] * (size > 20)
    assert abs(np.mean(relative_ranks) - 0.5) <= 1.5 / math.sqrt(len(relative_ranks))


def test_clustering_converges_and_is_no_worse_than_fixed_bins(spark, data_dir):
    coverage_sql = """SELECT codice_comune, list(coalesce(located / num_civici, 0) ORDER BY release_id)
        FROM (SELECT DISTINCT codice_comune, unnest((SELECT list(release_id) FROM address_releases))
              AS release_id FROM address_tally)
        LEFT JOIN address_tally USING (release_id, codice_comune) GROUP BY 1 ORDER BY 1"""
    codes, profiles = zip(*run_exact_query(coverage_sql, data_dir))
    actual_codes, segments, means, distances = zip(
        *collect_sorted_rows(coverage.municipality_segments(spark, data_dir))
    )
    profiles = np.array(profiles)

    def compute_centroid_distances(labels):
        """Return each profile's squared distance to its assigned and nearest centroids."""
        _, labels = np.unique(labels, return_inverse=True)
        centroids = np.array(
            [profiles[labels == n].mean(axis=0) for n in range(labels.max() + 1)]
        )
        squared_distances = ((profiles[:, None] - centroids) ** 2).sum(axis=2)
        return squared_distances[np.arange(len(labels)), labels], squared_distances.min(
            axis=1
        )

    assigned_distances, nearest_distances = compute_centroid_distances(segments)
    assert actual_codes == codes and set(segments) <= set(range(5))
    assert np.allclose(means, profiles.mean(axis=1)) and np.allclose(
        distances, assigned_distances
    )
    assert (
        assigned_distances.sum()
        <= compute_centroid_distances(np.digitize(means, [0.2, 0.4, 0.6, 0.8]))[0].sum()
    )
    assert (assigned_distances <= nearest_distances + 1e-12).mean() >= 0.95


def test_gain_model_meets_auc_threshold_on_holdout_release(spark, samples, tmp_path):
    rows = coverage.georef_gain_model(
        spark, str(samples / "sf0.1"), str(tmp_path)
    ).collect()
    positive_scores, negative_scores = (
        np.array([row.gain_probability for row in rows if row.gained == label])
        for label in (True, False)
    )
    auc = (np.sign(positive_scores[:, None] - negative_scores).mean() + 1) / 2
    assert min(len(positive_scores), len(negative_scores)) >= 100 and auc >= 0.75
    [report_path] = (tmp_path / "gain_model_quality").glob("*.json")
    assert json.loads(report_path.read_text())["auc"] == pytest.approx(auc)


def test_latest_release_sets_labels_without_leaking_into_predictions(spark, odd_dir):
    addresses_df = read_table(spark, odd_dir, "addresses")
    previous_release, latest_release = max(
        run_exact_query("SELECT * FROM address_release_pairs", odd_dir)
    )
    labels_sql = f"""SELECT codice_comune, sum(if(release_id = '{latest_release}', located, -located)) > 0
        FROM address_tally WHERE release_id >= '{previous_release}' GROUP BY 1
        HAVING min(release_id) = '{previous_release}' ORDER BY 1"""
    predictions = collect_sorted_rows(predict_gains(addresses_df))
    assert [row[:2] for row in predictions] == run_exact_query(labels_sql, odd_dir)

    masked_coord_x = F.when(
        F.col("release_id") != latest_release, F.col("coord_x_comune")
    )
    masked_predictions_df = predict_gains(
        addresses_df.withColumn("coord_x_comune", masked_coord_x)
    )
    assert collect_sorted_rows(masked_predictions_df) == [
        (code, False, probability) for code, _, probability in predictions
    ]


@pytest.mark.parametrize(
    ("releases", "expected"), [(2, []), (3, [("A001", False, 0.333333)])]
)
def test_gain_model_handles_minimal_history(spark, releases, expected):
    rows = [
        {"release_id": f"2024010{n + 1}", "codice_comune": "A001"}
        for n in range(releases)
    ]
    assert (
        collect_sorted_rows(predict_gains(table(spark, "addresses", rows))) == expected
    )
