"""National statistics of a release, computed from its municipality report."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from doorplate.functions.arithmetic import percent


def positive_count(column: str) -> Column:
    """Return the count if it is positive and the municipality code is not null, otherwise null."""
    return F.when(
        F.col("codice_comune").isNotNull() & (F.col(column) > 0), F.col(column)
    )


def _total_aggregates() -> list[Column]:
    georeferenced = positive_count("num_civici_con_coord")
    return [
        F.count("codice_comune").alias("tot_comuni"),
        F.zeroifnull(F.sum(positive_count("num_strade"))).alias("tot_strade"),
        F.zeroifnull(F.sum(positive_count("num_civici"))).alias("tot_civici"),
        F.zeroifnull(F.sum(georeferenced)).alias("tot_civici_con_coord"),
        F.count(georeferenced).alias("comuni_con_civici_georef"),
    ]


def _distribution_aggregates(prefix: str) -> list[Column]:
    # The exact median keeps one entry per distinct count: at most sqrt(2n) for n counted rows.
    count = positive_count(f"num_{prefix}")
    agg_funcs = {"media": F.avg, "mediana": F.median, "min": F.min, "max": F.max}
    return [
        F.zeroifnull(func(count)).alias(f"{prefix}_{name}")
        for name, func in agg_funcs.items()
    ]


def compute_release_totals(report: DataFrame) -> DataFrame:
    """Compute the five national totals for each release."""
    return report.groupBy("release_id").agg(*_total_aggregates())


def release_stats(report: DataFrame) -> DataFrame:
    """Compute each release's totals and the distribution of streets and addresses per municipality.

    Municipalities without streets are excluded from the street statistics, and likewise for
    addresses. A statistic defaults to 0 when there are no values to aggregate.
    """
    return report.groupBy("release_id").agg(
        *_total_aggregates(),
        *_distribution_aggregates("strade"),
        *_distribution_aggregates("civici"),
    )


def coverage_percent(totals: DataFrame) -> DataFrame:
    """Compute the percentage of addresses, and of municipalities, that have any coordinates."""
    return totals.select(
        "release_id",
        percent(F.col("tot_civici_con_coord"), F.col("tot_civici")).alias("perc_coord"),
        percent(F.col("comuni_con_civici_georef"), F.col("tot_comuni")).alias(
            "perc_comuni_geo"
        ),
    )
