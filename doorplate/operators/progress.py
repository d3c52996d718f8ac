"""Trends in municipality counts across releases.

All operators start from counts per release and municipality, so a window partitioned by
municipality holds one row per release.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from doorplate.functions.arithmetic import metric_delta, percent
from doorplate.functions.release_ids import days_between
from doorplate.operators.ordering import top_n_per_group
from doorplate.operators.report import (
    count_addresses,
    drop_null_keys,
    count_by_municipality,
)
from doorplate.operators.timeline import (
    RELEASE_PAIR,
    pair_consecutive,
    build_release_calendar,
)
from doorplate.schemas import MUNICIPALITY_KEY, REPORT_COUNT_COLUMNS
from doorplate.sources.scratch import materialize

ROWS = "num_civici"
LOCATED = "num_civici_con_coord"


def _delta(column: str) -> Column:
    return metric_delta(F.zeroifnull(f"old.{column}"), F.zeroifnull(f"new.{column}"))


def build_counts_and_calendar(counts_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the counts with non-null keys and the calendar of all releases, from a single scan."""
    counts_df = materialize(counts_df)
    return drop_null_keys(counts_df), build_release_calendar(counts_df)


def _pair_address_counts(addresses_df: DataFrame) -> DataFrame:
    counts_df, calendar_df = build_counts_and_calendar(count_addresses(addresses_df))
    return pair_consecutive(counts_df, ["codice_comune"], [ROWS, LOCATED], calendar_df)


def diff_municipality_counts(
    streets_df: DataFrame, addresses_df: DataFrame
) -> DataFrame:
    """Return municipalities whose counts differ between consecutive releases, with the deltas."""
    counts_df, calendar_df = build_counts_and_calendar(
        count_by_municipality(streets_df, addresses_df)
    )
    old, new = F.col("old"), F.col("new")
    change_type = (
        F.when(old.isNull(), "new").when(new.isNull(), "gone").otherwise("changed")
    )
    return (
        pair_consecutive(
            counts_df, ["codice_comune"], REPORT_COUNT_COLUMNS, calendar_df
        )
        .filter(~old.eqNullSafe(new))
        .select(
            *RELEASE_PAIR,
            "codice_comune",
            change_type.alias("change_type"),
            _delta("num_strade").alias("delta_strade"),
            _delta(ROWS).alias("delta_civici"),
            _delta(LOCATED).alias("delta_con_coord"),
        )
    )


def count_status_transitions(addresses_df: DataFrame) -> DataFrame:
    """Count municipalities by coverage status transition (absent, none, partial or full)."""

    def coverage_status(side: str) -> Column:
        counts = F.col(side)
        return (
            F.when(counts.isNull(), "absent")
            .when(counts[LOCATED] == 0, "none")
            .when(counts[LOCATED] == counts[ROWS], "full")
            .otherwise("partial")
            .alias(f"{side}_status")
        )

    return (
        _pair_address_counts(addresses_df)
        .groupBy(*RELEASE_PAIR, coverage_status("old"), coverage_status("new"))
        .agg(
            F.count("*").alias("municipalities"),
            F.sum(_delta(LOCATED)).alias("delta_located"),
        )
    )


def find_top_movers(addresses_df: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the top gains and losses in located addresses, as shares of total gains or losses."""
    delta = F.col("delta_located")
    keys = [*RELEASE_PAIR, "direction"]
    deltas_df = (
        _pair_address_counts(addresses_df)
        .select(*RELEASE_PAIR, "codice_comune", _delta(LOCATED).alias("delta_located"))
        .filter(delta != 0)
        .withColumn("direction", F.when(delta > 0, "gain").otherwise("loss"))
    )
    totals_df = deltas_df.groupBy(*keys).agg(F.sum(delta).alias("total"))
    share_pct = percent(delta, F.col("total")).alias("share_pct")
    return (
        top_n_per_group(deltas_df, keys, [F.abs(delta).desc(), "codice_comune"], top_n)
        .join(totals_df, keys)
        .select(*keys, "place", "codice_comune", delta, share_pct)
    )


def compute_coverage_milestones(addresses_df: DataFrame) -> DataFrame:
    """Find the first release in which each municipality reached non-zero, 50% and 90% coverage."""
    row_count = F.col(ROWS)
    located_count = F.col(LOCATED)
    window = Window.partitionBy("codice_comune").orderBy("release_id")

    def first_release(condition: Column) -> Column:
        return F.min(F.when(condition, F.col("release_id")))

    first_located = first_release(located_count > 0)
    first_ninety = first_release(10 * located_count >= 9 * row_count)
    return (
        count_addresses(drop_null_keys(addresses_df))
        .withColumn(
            "withdrew", (located_count == 0) & (F.lag(located_count).over(window) > 0)
        )
        .groupBy("codice_comune")
        .agg(
            F.min("release_id").alias("first_seen"),
            first_located.alias("first_located"),
            first_release(2 * located_count >= row_count).alias("first_half"),
            first_ninety.alias("first_ninety"),
            days_between(first_located, first_ninety).alias("days_to_ninety"),
            F.count_if("withdrew").alias("withdrawals"),
        )
    )


def detect_delivery_anomalies(
    addresses_df: DataFrame, min_ratio: float = 0.5, max_ratio: float = 1.5
) -> DataFrame:
    """Flag releases where a municipality's row count is zero, or far below or above its median."""
    counts_df, calendar_df = build_counts_and_calendar(count_addresses(addresses_df))
    calendar_df = calendar_df.select("release_id", "position")
    window = Window.partitionBy("codice_comune")
    release_index = F.col("sent_at")
    gap_end = F.coalesce(
        F.lead(release_index).over(window.orderBy(release_index)) - 1, release_index
    )
    row_count = F.col(ROWS)
    median_count = F.col("usual_civici")
    anomaly = (
        F.when(row_count == 0, "missing")
        .when(row_count < min_ratio * median_count, "short")
        .when(row_count > max_ratio * median_count, "inflated")
    )
    return (
        counts_df.join(
            calendar_df.withColumnRenamed("position", "sent_at"), "release_id"
        )
        .select(
            "codice_comune",
            row_count,
            release_index,
            F.sequence(release_index, gap_end).alias("span"),
        )
        .withColumn("position", F.explode("span"))
        .withColumn(
            ROWS, F.when(F.col("position") == release_index, row_count).otherwise(0)
        )
        .withColumn("usual_civici", F.median(row_count).over(window))
        .filter(anomaly.isNotNull())
        .join(calendar_df, "position")
        .select(*MUNICIPALITY_KEY, anomaly.alias("anomaly"), row_count, median_count)
    )


def forecast_coverage(addresses_df: DataFrame, days_ahead: int = 180) -> DataFrame:
    """Forecast each municipality's coverage ``days_ahead`` days after the latest release.

    Fits a linear regression on days relative to the forecast date, so the intercept is the forecast.
    """

    def zero_if_negligible(value: Column) -> Column:
        return F.when(F.abs(value) < 1e-6, 0.0).otherwise(value)

    coverage = percent(F.col(LOCATED), F.col(ROWS))
    day_offset = days_between("newest_id", "release_id") - days_ahead
    forecast = F.least(
        F.greatest(F.regr_intercept(coverage, day_offset), F.lit(0.0)), F.lit(100.0)
    )
    counts_df, calendar_df = build_counts_and_calendar(count_addresses(addresses_df))
    return (
        counts_df.join(calendar_df, "release_id")
        .groupBy("codice_comune")
        .agg(
            F.count("*").cast("int").alias("observations"),
            zero_if_negligible(365 * F.regr_slope(coverage, day_offset)).alias(
                "points_per_year"
            ),
            zero_if_negligible(forecast).alias("forecast_pct"),
        )
        .filter(F.col("observations") >= 3)
    )
