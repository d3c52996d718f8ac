"""Update published reports and statistics with late-arriving rows."""

from collections.abc import Sequence
from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doorplate.operators.joins import join_lookup
from doorplate.operators.report import drop_null_keys, build_municipality_report
from doorplate.operators.timeline import collect_release_ids, get_release_start_times
from doorplate.plans.publish import (
    publish_archives,
    publish_reports,
    read_published_reports,
)
from doorplate.schemas import MUNICIPALITY_KEY, REPORT_COUNT_COLUMNS
from doorplate.sources.scratch import materialize
from doorplate.sources.tables import filter_releases

_OLD_COUNT_COLUMNS = ("old_strade", "old_civici", "old_con_coord")


def mark_late_rows(
    streets: DataFrame,
    addresses: DataFrame,
    grace_period: timedelta = timedelta(hours=48),
) -> list[DataFrame]:
    """Set ``is_late`` on rows loaded more than ``grace_period`` after their release's first row."""
    # One row per release, so it can be broadcast.
    start_times = F.broadcast(materialize(get_release_start_times(streets, addresses)))
    delay_micros = F.unix_micros("loaded_at") - F.unix_micros("started_at")
    is_late = (delay_micros > grace_period // timedelta(microseconds=1)).alias(
        "is_late"
    )
    return [
        df.join(start_times, "release_id").select(*df.columns, is_late)
        for df in (streets, addresses)
    ]


def apply_late_rows(
    streets: DataFrame,
    addresses: DataFrame,
    late_dfs: Sequence[DataFrame],
    output_dir: str,
) -> DataFrame:
    """Upsert the report rows affected by ``late_dfs`` and return their old and new counts.

    The tables must already contain the late rows. Affected municipalities are recomputed rather
    than incremented, so the operation is idempotent. Only releases with late rows are read, and
    only their reports and archives are overwritten.
    """
    late_keys = reduce(
        DataFrame.union, (df.select(*MUNICIPALITY_KEY) for df in late_dfs)
    )
    affected_keys = materialize(drop_null_keys(late_keys).distinct())
    releases = collect_release_ids(affected_keys)
    join_keys = list(MUNICIPALITY_KEY)
    tables = (filter_releases(df, releases) for df in (streets, addresses))
    affected_dfs = [
        join_lookup(df, affected_keys, join_keys, "semi", is_stored=True)
        for df in tables
    ]
    new_counts = materialize(build_municipality_report(*affected_dfs))
    published = read_published_reports(streets.sparkSession, output_dir)
    existing = materialize(filter_releases(published, releases))

    updated = materialize(
        existing.join(affected_keys, join_keys, "anti").unionByName(new_counts)
    )
    publish_reports(updated, output_dir)
    publish_archives(updated, output_dir)

    old_counts = existing.select(*join_keys, *REPORT_COUNT_COLUMNS).toDF(
        *join_keys, *_OLD_COUNT_COLUMNS
    )
    return (
        new_counts.join(old_counts, join_keys, "left")
        .fillna(0)
        .select(*old_counts.columns, *REPORT_COUNT_COLUMNS)
    )
