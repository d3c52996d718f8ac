"""K-means clustering of municipalities by coordinate coverage over time."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from doorplate.operators.progress import LOCATED, ROWS
from doorplate.operators.report import count_addresses, drop_null_keys
from doorplate.operators.timeline import collect_release_ids
from doorplate.sources.scratch import materialize

Centroids = dict[int, list[float]]


def build_coverage_profiles(addresses: DataFrame) -> DataFrame:
    """Build each municipality's ``profile``: its coverage per release, or 0 where it is absent."""
    counts = materialize(count_addresses(addresses))
    releases = F.lit(collect_release_ids(counts)).cast("array<string>")
    coverage = F.col(LOCATED) / F.col(ROWS)
    by_release = F.map_from_entries(F.collect_list(F.struct("release_id", coverage)))
    profile = F.transform(
        releases, lambda release: F.zeroifnull(F.col("by_release")[release])
    )
    return (
        drop_null_keys(counts)
        .groupBy("codice_comune")
        .agg(by_release.alias("by_release"))
        .select("codice_comune", profile.alias("profile"))
    )


def cluster_municipalities(
    addresses: DataFrame, k: int = 5, tolerance: float = 0.005
) -> DataFrame:
    """Return each municipality's ``segment``, mean coverage and squared distance to its centroid.

    Lloyd's algorithm is initialized from ``k`` equal-width bins of mean coverage. The result is
    deterministic and never worse than those bins, which the random initialization of Spark's
    KMeans cannot guarantee. It converges when the fraction of municipalities closer to another
    centroid is at most ``tolerance``.
    """
    mean = _array_sum(F.col("profile")) / F.size("profile")
    profiles = materialize(
        build_coverage_profiles(addresses).withColumn("mean_coverage", mean)
    )
    segment = F.least(F.floor(F.col("mean_coverage") * k), F.lit(k - 1)).cast("int")
    centroids, _ = _update_centroids(profiles, segment, F.lit(False))
    while True:
        distances = _squared_distances(centroids, k)
        min_distance = F.array_min(distances)
        nearest = (F.array_position(distances, min_distance) - 1).cast("int")
        is_reassigned = distances[segment] > min_distance * (1 + 1e-12) + 1e-24
        next_centroids, reassigned_fraction = _update_centroids(
            profiles, nearest, is_reassigned
        )
        if reassigned_fraction <= tolerance:
            return profiles.select(
                "codice_comune",
                segment.alias("segment"),
                "mean_coverage",
                distances[segment].alias("squared_distance"),
            )
        segment, centroids = nearest, next_centroids


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda total, value: total + value)


def _squared_distances(centroids: Centroids, k: int) -> Column:
    """Return the squared distance from a profile to each centroid, or null for an empty segment."""
    centroid_array = F.lit([centroids.get(segment) for segment in range(k)])
    return F.transform(
        centroid_array.cast("array<array<double>>"),
        lambda centroid: _array_sum(
            F.zip_with("profile", centroid, lambda a, b: (a - b) * (a - b))
        ),
    )


def _update_centroids(
    profiles: DataFrame, segment: Column, is_reassigned: Column
) -> tuple[Centroids, float]:
    """Compute each segment's centroid and the fraction of municipalities that were reassigned."""
    stats = (
        profiles.select(
            segment.alias("segment"), is_reassigned.alias("moves"), "profile"
        )
        .select(
            "segment", "moves", F.posexplode("profile").alias("position", "coverage")
        )
        .groupBy("segment", "position")
        .agg(F.avg("coverage"), F.count_if("moves"), F.count("*"))
        .collect()
    )
    centroids: Centroids = {}
    reassigned = total = 0
    for segment_id, _, coverage, segment_reassigned, segment_size in sorted(stats):
        centroids.setdefault(segment_id, []).append(coverage)
        reassigned = reassigned + segment_reassigned
        total = total + segment_size
    return centroids, reassigned / max(total, 1)
