"""Release ordering, per-id state history and change detection across releases."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from doorplate.operators.ordering import deduplicate_by_id
from doorplate.operators.spreading import transform_by_key
from doorplate.sources.tables import filter_releases

RELEASE_PAIR = ("old_release", "new_release")

_MAX_AGGREGATES = 24


def distinct_releases(*tables: DataFrame) -> DataFrame:
    """Return the distinct ``release_id`` values across the tables."""
    return reduce(
        DataFrame.union, (table.select("release_id") for table in tables)
    ).distinct()


def collect_release_ids(*tables: DataFrame) -> list[str]:
    """Collect the release ids, oldest first. Ids are dates, so there is at most one per day."""
    return sorted(row.release_id for row in distinct_releases(*tables).collect())


def get_release_start_times(*tables: DataFrame) -> DataFrame:
    """Return the earliest load timestamp of each ``release_id`` as ``started_at``."""
    loads = reduce(
        DataFrame.union, (table.select("release_id", "loaded_at") for table in tables)
    )
    return loads.groupBy("release_id").agg(F.min("loaded_at").alias("started_at"))


def collect_arrival_order(*tables: DataFrame) -> list[str]:
    """Collect the release ids, ordered by load start time."""
    start_times = get_release_start_times(*tables).select(
        F.unix_micros("started_at"), "release_id"
    )
    return [row.release_id for row in sorted(start_times.collect())]


def build_release_calendar(*tables: DataFrame) -> DataFrame:
    """Build one row per release with ``position``, ``previous_id``, ``next_id`` and ``newest_id``.

    The result has at most one row per calendar day, so it carries a broadcast hint.
    """
    ids = distinct_releases(*tables).agg(
        F.sort_array(F.collect_list("release_id")).alias("ids")
    )
    indexed = ids.select("ids", F.posexplode("ids").alias("position", "release_id"))
    return F.broadcast(
        indexed.select(
            "release_id",
            "position",
            F.get("ids", F.col("position") - 1).alias("previous_id"),
            F.get("ids", F.col("position") + 1).alias("next_id"),
            F.array_max("ids").alias("newest_id"),
        )
    )


def pair_consecutive(
    df: DataFrame,
    keys: Sequence[str],
    value_columns: Sequence[str],
    calendar: DataFrame,
) -> DataFrame:
    """Pair each key's values across consecutive releases in the calendar.

    ``df`` must have one row per release and key. The result has ``old_release``, ``new_release``,
    the keys, and the structs ``old`` and ``new``, one of which is null if that release lacks the
    key. A single window over each key's few releases replaces a full outer self-join.
    """
    window = Window.partitionBy(*keys).orderBy("position")
    position = F.col("position")
    state = F.col("state")
    in_previous_release = F.lag(position).over(window) == position - 1
    history = (
        df.select("release_id", *keys, F.struct(*value_columns).alias("state"))
        .join(calendar, "release_id")
        .withColumn("before", F.when(in_previous_release, F.lag(state).over(window)))
        .withColumn("stays", F.lead(position).over(window).eqNullSafe(position + 1))
    )
    current_pair = F.struct(
        F.col("previous_id").alias("old_release"),
        F.col("release_id").alias("new_release"),
        F.col("before").alias("old"),
        state.alias("new"),
    )
    deletion_pair = F.struct(
        F.col("release_id").alias("old_release"),
        F.col("next_id").alias("new_release"),
        state.alias("old"),
        F.lit(None).alias("new"),
    )
    pairs = F.when(F.col("stays"), F.array(current_pair)).otherwise(
        F.array(current_pair, deletion_pair)
    )
    return history.select(*keys, F.inline(pairs)).dropna(subset=RELEASE_PAIR)


def build_timelines(
    df: DataFrame,
    id_column: str,
    columns: Sequence[Column | str],
    releases: Sequence[str],
) -> DataFrame:
    """Build each id's ``states`` array: the ``columns`` of its first row per release, or null.

    One aggregate expression per release selects an id's first rows in a single shuffle. With many
    releases, a two-stage aggregation is cheaper than updating that many aggregates.
    """
    state = F.col("state")
    release = F.col("release_id")

    def aggregate_states(subset: DataFrame) -> DataFrame:
        if 0 < len(releases) <= _MAX_AGGREGATES:
            first_states = (
                F.min_by(state, F.when(release == r, F.col("row_ord")))
                for r in releases
            )
            return subset.groupBy(id_column).agg(F.array(*first_states).alias("states"))
        state_map = F.map_from_entries(F.collect_list(F.struct(release, state))).alias(
            "held"
        )
        states = F.transform(release_array(releases), lambda r: F.col("held")[r])
        by_id = deduplicate_by_id(subset, id_column, ["state"]).groupBy(id_column)
        return by_id.agg(state_map).select(id_column, states.alias("states"))

    df = filter_releases(df, releases).filter(F.col(id_column).isNotNull())
    df = df.select(
        id_column, "release_id", "row_ord", F.struct(*columns).alias("state")
    )
    return transform_by_key(df, [id_column], aggregate_states, sorts_once=True)


def release_array(releases: Sequence[str]) -> Column:
    """Return the release ids as an array literal, aligned by index with a timeline's ``states``."""
    return F.lit(list(releases)).cast("array<string>")


def detect_state_changes(
    df: DataFrame,
    id_column: str,
    columns: Sequence[str],
    releases: Sequence[str] | None = None,
) -> DataFrame:
    """Detect changes to each id's ``columns`` between consecutive ``releases`` (all by default).

    The result has ``old_release``, ``new_release``, the id, and the structs ``old`` and ``new``,
    one of which is null if that release lacks the id.
    """
    releases = collect_release_ids(df) if releases is None else releases
    release_ids = release_array(releases)
    position = F.col("position")
    return (
        build_timelines(df, id_column, columns, releases)
        .select("*", F.posexplode("states").alias("position", "new"))
        .filter(position > 0)
        .select(
            F.get(release_ids, position - 1).alias("old_release"),
            F.get(release_ids, position).alias("new_release"),
            id_column,
            F.get("states", position - 1).alias("old"),
            "new",
        )
        .filter(~F.equal_null("old", "new"))
    )
