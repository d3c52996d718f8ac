"""The municipality report: streets, addresses and addresses with coordinates per municipality.

Each table is scanned once and aggregated map-side, so only a few rows per task and municipality
are shuffled, regardless of data skew.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from doorplate.functions.arithmetic import sum_if
from doorplate.functions.coordinates import coords_present
from doorplate.schemas import MUNICIPALITY_KEY, REPORT_COUNT_COLUMNS


def drop_null_keys(rows: DataFrame, key: str = "codice_comune") -> DataFrame:
    """Drop rows where ``key``, by default the municipality code, is null."""
    return rows.filter(F.col(key).isNotNull())


def count_streets(streets: DataFrame) -> DataFrame:
    """Count streets per release and code, keeping the ``codice_istat`` of the first street row.

    Grouping by both codes first keeps the full scan a hash aggregation. A string-valued
    aggregate would force a sort aggregation.
    """
    return (
        streets.groupBy(*MUNICIPALITY_KEY, "codice_istat")
        .agg(F.count("*").alias("streets"), F.min("row_ord").alias("first_row"))
        .groupBy(*MUNICIPALITY_KEY)
        .agg(
            F.sum("streets").alias("num_strade"),
            F.min_by("codice_istat", "first_row").alias("codice_istat"),
        )
    )


def count_addresses(addresses: DataFrame) -> DataFrame:
    """Count all addresses and those with coordinates per release and code, including null codes."""
    return addresses.groupBy(*MUNICIPALITY_KEY).agg(
        F.count("*").alias("num_civici"),
        F.count_if(coords_present()).alias("num_civici_con_coord"),
    )


def merge_counts(street_counts: DataFrame, address_counts: DataFrame) -> DataFrame:
    """Full outer join the counts, leaving nulls where a municipality is in only one table."""
    return street_counts.join(address_counts, list(MUNICIPALITY_KEY), "full")


def fill_defaults(merged: DataFrame) -> DataFrame:
    """Select the report columns, filling in 0 for null counts and "" for null statistical codes."""
    return merged.select(
        *MUNICIPALITY_KEY,
        *(F.zeroifnull(column).alias(column) for column in REPORT_COUNT_COLUMNS),
        F.coalesce("codice_istat", F.lit("")).alias("codice_istat"),
    )


def count_by_municipality(streets: DataFrame, addresses: DataFrame) -> DataFrame:
    """Compute the report counts, including the null-code rows that the report excludes.

    Those rows ensure that every release appears, even one with no municipality codes.
    """
    return fill_defaults(
        merge_counts(count_streets(streets), count_addresses(addresses))
    )


def build_municipality_report(streets: DataFrame, addresses: DataFrame) -> DataFrame:
    """Return one row per release and municipality in either table. Counts include duplicates."""
    return count_by_municipality(drop_null_keys(streets), drop_null_keys(addresses))


def report_order() -> list[Column]:
    """Return the sort order of the published report."""
    return [F.asc("codice_comune")]


def build_municipality_universe(streets: DataFrame, addresses: DataFrame) -> DataFrame:
    """List each release's municipalities and flag which of the two tables they appear in."""
    return build_municipality_report(streets, addresses).select(
        *MUNICIPALITY_KEY,
        (F.col("num_strade") > 0).alias("in_streets"),
        (F.col("num_civici") > 0).alias("in_addresses"),
    )


def release_row_counts(streets: DataFrame, addresses: DataFrame) -> DataFrame:
    """Count each release's raw rows and those with a null municipality code."""
    is_code_null = F.col("codice_comune").isNull()
    return (
        count_by_municipality(streets, addresses)
        .groupBy("release_id")
        .agg(
            F.sum("num_strade").alias("street_rows"),
            F.sum("num_civici").alias("address_rows"),
            sum_if(is_code_null, "num_strade").alias("uncoded_streets"),
            sum_if(is_code_null, "num_civici").alias("uncoded_addresses"),
        )
    )
