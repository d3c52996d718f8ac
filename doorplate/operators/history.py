"""Change detection and version history for addresses and streets across releases.

Each operator first deduplicates a release, keeping the first row per id. An id then has one state
per release regardless of duplicates, so its full history stays small.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from doorplate.functions.coordinates import (
    coords_nonblank,
    distance_m,
    has_valid_coords,
    lon_lat,
)
from doorplate.functions.fingerprints import FINGERPRINT, fingerprint
from doorplate.functions.release_ids import days_between
from doorplate.functions.text import normalize_street_name
from doorplate.operators.ordering import deduplicate_by_id
from doorplate.operators.report import drop_null_keys
from doorplate.operators.spreading import ID_BLOCK, id_block, transform_by_key
from doorplate.operators.timeline import (
    RELEASE_PAIR,
    detect_state_changes,
    release_array,
    build_release_calendar,
    collect_release_ids,
    build_timelines,
)
from doorplate.schemas import (
    ADDRESS_CONTENT_COLUMNS,
    ADDRESS_ID,
    ADDRESS_STATE_COLUMNS,
    COORDINATE_COLUMNS,
    STREET_ID,
)


def _has_changed(column: str) -> Column:
    return ~F.equal_null(f"old.{column}", f"new.{column}")


def _added_or_removed() -> Column:
    return F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed")


def address_changes(
    addresses: DataFrame, releases: Sequence[str] | None = None
) -> DataFrame:
    """Find addresses added, removed or changed between consecutive ``releases`` (default: all)."""
    compare_columns = [name for name in ADDRESS_CONTENT_COLUMNS if name != ADDRESS_ID]
    changed_columns = F.concat_ws(
        ",", *(F.when(_has_changed(name), name) for name in compare_columns)
    )
    return (
        detect_state_changes(addresses, ADDRESS_ID, compare_columns, releases)
        .withColumn("change_type", _added_or_removed().otherwise("changed"))
        .withColumn(
            "changed_columns",
            F.when(F.col("change_type") == "changed", changed_columns),
        )
        .select(*RELEASE_PAIR, ADDRESS_ID, "change_type", "changed_columns")
    )


def street_changes(streets: DataFrame) -> DataFrame:
    """Find streets added, removed, moved, renamed or respelled between releases."""
    compare_columns = ["codice_comune", "odonimo"]
    change_type = (
        _added_or_removed()
        .when(_has_changed("codice_comune"), "moved")
        .when(
            ~F.equal_null(
                normalize_street_name("old.odonimo"),
                normalize_street_name("new.odonimo"),
            ),
            "renamed",
        )
        .otherwise("respelled")
    )
    return detect_state_changes(streets, STREET_ID, compare_columns).select(
        *RELEASE_PAIR,
        STREET_ID,
        change_type.alias("change_type"),
        F.col("old.codice_comune").alias("old_code"),
        F.col("new.codice_comune").alias("new_code"),
        F.col("old.odonimo").alias("old_name"),
        F.col("new.odonimo").alias("new_name"),
    )


def version_history(addresses: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history: one row per run of releases in which an address is unchanged.

    ``valid_from`` is the version's first release and ``valid_to`` the release after its last, or
    null if the version is current.
    """
    releases = collect_release_ids(addresses)
    release_ids = release_array(releases)
    states = F.col("states")

    def find_boundaries(offset: int) -> Column:
        def index_if_boundary(state: Column, index: Column) -> Column:
            is_boundary = state.isNotNull() & ~state.eqNullSafe(
                F.get(states, index + offset)
            )
            return F.when(is_boundary, index)

        return F.array_compact(F.transform(states, index_if_boundary))

    return (
        build_timelines(addresses, ADDRESS_ID, ADDRESS_STATE_COLUMNS, releases)
        .select(
            "*",
            F.inline(F.arrays_zip(find_boundaries(-1), find_boundaries(1))).alias(
                "first", "last"
            ),
        )
        .select(
            ADDRESS_ID,
            F.get(release_ids, "first").alias("valid_from"),
            F.get(release_ids, F.col("last") + 1).alias("valid_to"),
            *(
                F.get(states, "first")[name].alias(name)
                for name in ADDRESS_STATE_COLUMNS
            ),
        )
    )


def recover_coordinates(addresses: DataFrame) -> DataFrame:
    """Return the last known coordinates from earlier releases for addresses missing them."""
    known_coords = F.when(
        coords_nonblank(), F.struct("release_id", *COORDINATE_COLUMNS)
    ).alias("located")
    previous_coords = F.array_compact(F.slice("states.located", 1, F.col("position")))
    return (
        build_timelines(
            addresses,
            ADDRESS_ID,
            ["release_id", known_coords],
            collect_release_ids(addresses),
        )
        .filter(F.exists("states.located", F.isnotnull))
        .select("*", F.posexplode("states").alias("position", "state"))
        .filter(F.col("state").isNotNull() & F.col("state.located").isNull())
        .withColumn("source", F.try_element_at(previous_coords, F.lit(-1)))
        .filter(F.col("source").isNotNull())
        .select(
            "state.release_id",
            ADDRESS_ID,
            F.col("source.release_id").alias("source_release"),
            *(f"source.{coordinate}" for coordinate in COORDINATE_COLUMNS),
            days_between("source.release_id", "state.release_id").alias("age_days"),
        )
    )


def address_points(addresses: DataFrame, *columns: str) -> DataFrame:
    """Return ``lon``, ``lat`` and ``columns`` for addresses whose first row has valid coordinates.

    Most rows have none. They still take part in deduplication, but their values are nulled out
    to reduce shuffle size.
    """
    rows = addresses.select("*", *lon_lat(), has_valid_coords().alias("has_point"))
    values = [
        F.when(F.col("has_point"), F.col(c)).alias(c) for c in (*columns, "lon", "lat")
    ]
    return deduplicate_by_id(rows, ADDRESS_ID, values).filter(F.col("lon").isNotNull())


def coordinate_shifts(addresses: DataFrame, threshold_m: float = 10.0) -> DataFrame:
    """Return address shifts of more than ``threshold_m`` metres between consecutive releases."""
    point = F.when(has_valid_coords(), F.struct("codice_comune", *lon_lat()))
    endpoint_coords = (
        F.col(f"{side}.point.{axis}")
        for side in ("old", "new")
        for axis in ("lon", "lat")
    )
    return (
        detect_state_changes(
            addresses.withColumn("point", point), ADDRESS_ID, ["point"]
        )
        .withColumn("shift_m", distance_m(*endpoint_coords))
        .filter(F.col("shift_m") > threshold_m)
        .select(*RELEASE_PAIR, ADDRESS_ID, "new.point.codice_comune", "shift_m")
    )


def georef_cohorts(addresses: DataFrame) -> DataFrame:
    """Compute coordinate retention per release, grouping addresses by when first georeferenced."""
    releases = collect_release_ids(addresses)
    is_located = F.col("located")
    release_ids = release_array(releases)
    return (
        build_timelines(
            addresses, ADDRESS_ID, [coords_nonblank().alias("located")], releases
        )
        .withColumn(
            "cohort", (F.array_position("states.located", True) - 1).cast("int")
        )
        .filter(F.col("cohort") >= 0)
        .select("cohort", F.posexplode("states.located").alias("position", "located"))
        .filter(F.col("position") >= F.col("cohort"))
        .withColumns(
            {
                "cohort_release": F.get(release_ids, "cohort"),
                "release_id": F.get(release_ids, "position"),
            }
        )
        .groupBy("cohort_release", "release_id")
        .agg(
            F.count("*").alias("cohort_size"),
            F.count_if(is_located).alias("still_located"),
            F.count_if(~is_located).alias("lost"),
            F.count_if(is_located.isNull()).alias("absent"),
        )
    )


def changed_municipalities(addresses: DataFrame) -> DataFrame:
    """Find municipalities whose address rows, as a multiset, differ from the previous release.

    Each row is counted twice by its fingerprint: as new in its release, and as old in the next.
    It is shuffled only once, by municipality and id block, which co-locates identical rows.
    """
    group_keys = [*RELEASE_PAIR, "codice_comune"]
    partition_keys = ["codice_comune", ID_BLOCK]
    diff_sides = F.stack(
        F.lit(2),
        "previous_id",
        "release_id",
        F.lit(True),
        "release_id",
        "next_id",
        F.lit(False),
    )
    old_count, new_count = F.col("old"), F.col("new")
    unchanged_count = F.least(old_count, new_count)
    refresh_action = (
        F.when(F.sum(old_count) == 0, "create")
        .when(F.sum(new_count) == 0, "delete")
        .otherwise("replace")
    )

    def count_by_fingerprint(rows: DataFrame) -> DataFrame:
        return (
            rows.join(build_release_calendar(addresses), "release_id")
            .select(
                *partition_keys, *FINGERPRINT, diff_sides.alias(*RELEASE_PAIR, "is_new")
            )
            .dropna(subset=RELEASE_PAIR)
            .groupBy(*RELEASE_PAIR, *partition_keys, *FINGERPRINT)
            .agg(
                F.count_if(~F.col("is_new")).alias("old"),
                F.count_if("is_new").alias("new"),
            )
        )

    fingerprinted = (
        drop_null_keys(addresses)
        .withColumns(fingerprint(ADDRESS_CONTENT_COLUMNS))
        .select("release_id", "codice_comune", id_block(ADDRESS_ID), *FINGERPRINT)
    )
    return (
        transform_by_key(fingerprinted, partition_keys, count_by_fingerprint)
        .groupBy(*group_keys)
        .agg(
            refresh_action.alias("refresh"),
            F.sum(new_count - unchanged_count).alias("rows_added"),
            F.sum(old_count - unchanged_count).alias("rows_removed"),
            F.sum(unchanged_count).alias("rows_kept"),
        )
        .filter(F.col("rows_added") + F.col("rows_removed") > 0)
    )
