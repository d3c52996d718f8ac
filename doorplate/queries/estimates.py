"""Approximate aggregations with bounded error, and sampling for field audits."""

from pyspark.sql import DataFrame, SparkSession

from doorplate.operators import estimates
from doorplate.plans import extracts
from doorplate.sources.scratch import new_scratch_path
from doorplate.sources.tables import read_table


def approx_distinct_addresses(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate per-release and cumulative distinct address counts from stored sketches."""
    addresses = read_table(spark, data_dir, "addresses")
    output_dir = output_dir or new_scratch_path(spark, "sketches")
    return extracts.estimate_distinct_addresses(addresses, output_dir)


def approx_street_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of the address count per street in each release."""
    return estimates.street_size_quantiles(read_table(spark, data_dir, "addresses"))


def approx_frequent_street_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find street names that account for at least 0.5% of a release's addresses."""
    return estimates.frequent_street_names(read_table(spark, data_dir, "addresses"))


def audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly sample 20 georeferenced addresses per municipality, with sampling weights."""
    return estimates.audit_sample(read_table(spark, data_dir, "addresses"))
