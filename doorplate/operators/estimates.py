"""Fixed-size sketches with known error bounds, and stratified sampling for field audits."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from doorplate.functions.coordinates import coords_nonblank
from doorplate.functions.text import normalize_street_name
from doorplate.operators.ordering import top_n_per_group
from doorplate.operators.report import drop_null_keys
from doorplate.schemas import (
    ADDRESS_ID,
    COORDINATE_COLUMNS,
    MUNICIPALITY_KEY,
    STREET_ID,
)

# A HyperLogLog sketch of 2^14 registers has a standard error of 0.8% and takes about 8 KB.
_REGISTER_BITS = 14


def id_sketches(addresses: DataFrame, *extra_aggregates: Column) -> DataFrame:
    """Compute each release's ``address_rows`` and a mergeable HLL ``sketch`` of its address ids."""
    return addresses.groupBy("release_id").agg(
        F.count("*").alias("address_rows"),
        F.hll_sketch_agg(ADDRESS_ID, _REGISTER_BITS).alias("sketch"),
        *extra_aggregates,
    )


def distinct_ids(sketches: DataFrame) -> DataFrame:
    """Estimate per-release and cumulative distinct id counts from one sketch per release."""
    running_window = Window.orderBy("release_id").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return sketches.select(
        "release_id",
        "address_rows",
        F.hll_sketch_estimate("sketch").alias("distinct_ids"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch").over(running_window)).alias(
            "distinct_ids_so_far"
        ),
    )


def street_size_quantiles(
    addresses: DataFrame,
    percentiles: Sequence[int] = (25, 50, 75, 90, 99),
    accuracy: int = 2000,
) -> DataFrame:
    """Estimate quantiles of addresses per street, with relative rank error of 1 / ``accuracy``."""
    quantiles = F.percentile_approx("count", [p / 100 for p in percentiles], accuracy)
    size_by_percentile = F.map_from_arrays(F.lit(list(percentiles)), "sizes")
    return (
        addresses.filter(F.col(STREET_ID).isNotNull())
        .groupBy("release_id", STREET_ID)
        .count()
        .groupBy("release_id")
        .agg(F.count("*").alias("street_count"), quantiles.alias("sizes"))
        .select("*", F.explode(size_by_percentile).alias("percent", "street_size"))
        .select("release_id", "percent", "street_count", "street_size")
    )


def frequent_street_names(
    addresses: DataFrame, min_support: float = 0.005, error: float = 0.001
) -> DataFrame:
    """Find street names that occur in at least ``min_support`` of a release's named rows.

    The frequent-items sketch has no false negatives and returns no name below
    ``min_support - error``. Counts are off by at most ``error`` times the row count. Tasks shuffle
    one sketch per release instead of all their names.
    """
    # With m counters the sketch error is at most 3.5 / m of the row count; half the error is
    # allowed on either side of the threshold.
    num_counters = int(3.5 / (error / 2))
    top_k = int(1 / (min_support - error)) + 1
    return (
        addresses.filter(F.trim("odonimo") != "")
        .select("release_id", normalize_street_name().alias("name"))
        .groupBy("release_id")
        .agg(
            F.count("*").alias("rows"),
            F.expr(f"approx_top_k(name, {top_k}, {num_counters})").alias("top"),
        )
        .select(
            "release_id", "rows", F.inline("top").alias("street_name", "estimated_rows")
        )
        .filter(F.col("estimated_rows") >= (min_support - error / 2) * F.col("rows"))
        .drop("rows")
    )


def audit_sample(addresses: DataFrame, size: int = 20, seed: int = 0) -> DataFrame:
    """Sample up to ``size`` georeferenced rows per municipality and release, with sampling weights.

    Selecting the rows with the smallest hashes makes the sample uniform and deterministic.
    """
    population = drop_null_keys(addresses).filter(coords_nonblank())
    population = population.select("row_ord", *MUNICIPALITY_KEY, *COORDINATE_COLUMNS)
    sample_hash = F.xxhash64(F.lit(seed), "release_id", "row_ord")
    strata = population.groupBy(*MUNICIPALITY_KEY).agg(
        F.count("*").alias("stratum_rows")
    )
    weight = F.col("stratum_rows") / F.least("stratum_rows", F.lit(size))
    return (
        top_n_per_group(population, MUNICIPALITY_KEY, [sample_hash, "row_ord"], size)
        .join(strata, list(MUNICIPALITY_KEY))
        .select(*population.columns, "stratum_rows", weight.alias("weight"))
    )
