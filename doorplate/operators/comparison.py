"""Comparisons of national statistics between releases.

The inputs have one row per release, so window partitions hold at most one row per calendar day.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from doorplate.functions.arithmetic import metric_delta, percent
from doorplate.functions.release_ids import days_between
from doorplate.operators.timeline import RELEASE_PAIR
from doorplate.schemas import DISTRIBUTIONS, METRICS
from doorplate.sources.tables import literal_table


def unpivot_metrics(stats: DataFrame) -> DataFrame:
    """Unpivot each release's five totals into rows of ``metrica`` and ``valore``."""
    return stats.unpivot("release_id", list(METRICS), "metrica", "valore")


def unpivot_means(stats: DataFrame) -> DataFrame:
    """Unpivot the mean street and address counts per municipality into two rows per release."""
    means = [
        F.col(f"{prefix}_media").alias(key) for prefix, key in DISTRIBUTIONS.items()
    ]
    return stats.unpivot("release_id", means, "metrica", "valore")


def pair_releases(metrics: DataFrame, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """Return each metric's old (``vecchia``) and new (``nuova``) value for each release pair."""
    old = metrics.withColumnsRenamed({"release_id": "old_release", "valore": "vecchia"})
    new = metrics.withColumnsRenamed({"release_id": "new_release", "valore": "nuova"})
    return (
        literal_table(
            metrics.sparkSession, pairs, "old_release string, new_release string"
        )
        .join(old, "old_release")
        .join(new, ["new_release", "metrica"])
        .select(*RELEASE_PAIR, "metrica", "vecchia", "nuova")
    )


def pair_with_previous(metrics: DataFrame) -> DataFrame:
    """Pair each metric with its value in the previous release, or null for the first release."""
    history_window = Window.partitionBy("metrica").orderBy("release_id")
    return metrics.select(
        F.lag("release_id").over(history_window).alias("old_release"),
        F.col("release_id").alias("new_release"),
        "metrica",
        F.lag("valore").over(history_window).alias("vecchia"),
        F.col("valore").alias("nuova"),
    )


def _with_delta(paired: DataFrame) -> DataFrame:
    return paired.withColumn("delta", metric_delta(F.col("vecchia"), F.col("nuova")))


def release_diff(stats: DataFrame, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """Return the five totals and their deltas for each given (old, new) release pair."""
    return _with_delta(pair_releases(unpivot_metrics(stats), pairs))


def consecutive_diffs(stats: DataFrame) -> DataFrame:
    """Return each release's five totals and their deltas from the previous release, if any."""
    return _with_delta(pair_with_previous(unpivot_metrics(stats)))


def diff_order() -> list[Column]:
    """Return the sort keys for a published diff, matching the metric order in an archive."""
    return [F.array_position(F.lit(list(METRICS)), F.col("metrica"))]


def release_history(stats: DataFrame) -> DataFrame:
    """Return the absolute, percentage and per-day deltas between consecutive releases."""
    delta = F.col("delta")
    return (
        consecutive_diffs(stats)
        .dropna(subset="old_release")
        .withColumn("delta_pct", percent(delta.cast("double"), F.col("vecchia")))
        .withColumn("delta_per_day", F.try_divide(delta, days_between(*RELEASE_PAIR)))
    )


def mean_comparison(
    stats: DataFrame, pairs: Sequence[tuple[str, str]] | None = None
) -> DataFrame:
    """Compare per-municipality means for the given pairs, defaulting to consecutive releases."""
    means = unpivot_means(stats)
    if pairs is None:
        return pair_with_previous(means).dropna(subset="old_release")
    return pair_releases(means, pairs)
