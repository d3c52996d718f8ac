"""Deduplicate raw addresses and resolve their municipality codes and best known positions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from doorplate.functions.coordinates import X, Y, parse_coordinate, has_valid_coords
from doorplate.functions.text import normalize_code
from doorplate.operators.joins import join_lookup
from doorplate.operators.quality import get_unambiguous_codes
from doorplate.operators.spreading import ID_BLOCK, id_block, transform_by_key
from doorplate.schemas import ADDRESS_ID, STREET_ID
from doorplate.sources.tables import filter_releases


def clean_addresses(
    addresses: DataFrame, streets: DataFrame, releases: Sequence[str]
) -> DataFrame:
    """Return every row of the given releases, with its position or a quarantine ``reason``.

    The reasons are ``repeated_id``, for all but an id's first row, and ``no_municipality``, if
    neither the row nor its street has a code. Quarantined rows keep their original code.
    ``position_source`` is ``delivered``, ``swapped``, ``earlier`` (forward-filled from the id's
    last valid point in an earlier release) or ``none``. Rows are shuffled once, by id; for other
    releases, columns not needed for the forward fill are nulled before the shuffle.
    """
    is_within_cutoff = F.col("release_id") <= max(releases, default="")
    is_requested = F.col("release_id").isin(list(releases))
    payload_cols = addresses.drop("row_ord", "release_id", ADDRESS_ID, X, Y).columns
    rows = (
        _with_municipality_code(
            addresses.filter(is_within_cutoff), streets.filter(is_within_cutoff)
        )
        .withColumns({name: F.when(is_requested, F.col(name)) for name in payload_cols})
        .select("*", id_block(ADDRESS_ID))
    )
    reason = F.when(F.col("row_ord") != F.col("first_row"), "repeated_id").when(
        F.col("code").isNull(), "no_municipality"
    )
    is_clean = reason.isNull()
    fallback = F.when(F.col("earlier").isNotNull(), "earlier").otherwise("none")
    return (
        filter_releases(
            transform_by_key(
                rows, [ID_BLOCK], _with_history_by_window, _with_history_by_join
            ),
            releases,
        )
        .withColumn(
            "codice_comune",
            F.coalesce(F.when(is_clean, F.col("code")), "codice_comune"),
        )
        .select(
            *addresses.columns,
            F.when(is_clean, F.coalesce("source", fallback)).alias("position_source"),
            *(
                F.when(is_clean, F.coalesce(a, f"earlier.{a}")).alias(a)
                for a in ("lon", "lat")
            ),
            reason.alias("reason"),
        )
    )


def _with_municipality_code(addresses: DataFrame, streets: DataFrame) -> DataFrame:
    """Add the normalized municipality ``code``. Only rows missing one are joined to the streets."""
    code = normalize_code("codice_comune")
    street_codes = get_unambiguous_codes(streets, STREET_ID, "code")
    imputed = join_lookup(
        addresses.filter(code.isNull()), street_codes, ["release_id", STREET_ID], "left"
    )
    return (
        addresses.filter(code.isNotNull()).withColumn("code", code).unionByName(imputed)
    )


def _with_source_coords(rows: DataFrame) -> DataFrame:
    source = F.when(has_valid_coords(X, Y), "delivered").when(
        has_valid_coords(Y, X), "swapped"
    )
    # In Italy, longitude is always less than latitude, so least/greatest fixes swapped axes.
    coords = (parse_coordinate(X), parse_coordinate(Y))
    has_source = F.col("source").isNotNull()
    return rows.withColumn("source", source).withColumns(
        {
            "lon": F.when(has_source, F.least(*coords)),
            "lat": F.when(has_source, F.greatest(*coords)),
        }
    )


def _with_history_by_window(rows: DataFrame) -> DataFrame:
    """Add each row's parsed coordinates, and its id's ``first_row`` and ``earlier`` point."""
    id_cols = (ID_BLOCK, ADDRESS_ID)
    has_id = F.col(ADDRESS_ID).isNotNull()
    dedup_window = Window.partitionBy(*id_cols, "release_id").orderBy("row_ord")
    history_window = Window.partitionBy(*id_cols).orderBy("release_id", "row_ord")
    history_window = history_window.rowsBetween(Window.unboundedPreceding, -1)
    is_clean = (F.col("row_ord") == F.col("first_row")) & F.col("code").isNotNull()
    point = F.when(is_clean & F.col("lon").isNotNull(), F.struct("lon", "lat"))
    return (
        _with_source_coords(rows)
        .withColumn("first_row", F.when(has_id, F.min("row_ord").over(dedup_window)))
        .withColumn(
            "earlier",
            F.when(has_id, F.last(point, ignorenulls=True).over(history_window)),
        )
    )


def _with_history_by_join(rows: DataFrame) -> DataFrame:
    """Add the history columns with a join, for ids (including null) too skewed for a window."""
    rows = _with_source_coords(rows)
    return join_lookup(
        rows,
        _find_duplicate_or_recoverable_ids(rows),
        ["release_id", ADDRESS_ID],
        "left",
    )


def _find_duplicate_or_recoverable_ids(rows: DataFrame) -> DataFrame:
    """Return ``first_row`` and ``earlier`` for ids that are duplicated or can be forward-filled."""
    has_code = F.col("code").isNotNull()
    history_window = Window.partitionBy(ADDRESS_ID).orderBy("release_id")
    history_window = history_window.rowsBetween(Window.unboundedPreceding, -1)
    point = F.when(F.col("lon").isNotNull(), F.struct("lon", "lat"))
    return (
        rows.filter(F.col(ADDRESS_ID).isNotNull())
        .groupBy(ADDRESS_ID, "release_id")
        .agg(
            F.min("row_ord").alias("first_row"),
            F.count("*").alias("copies"),
            *(
                F.min_by(F.when(has_code, F.col(a)), "row_ord").alias(a)
                for a in ("lon", "lat")
            ),
        )
        .withColumn(
            "earlier",
            F.when(
                point.isNull(), F.last(point, ignorenulls=True).over(history_window)
            ),
        )
        .filter((F.col("copies") > 1) | F.col("earlier").isNotNull())
        .select("release_id", ADDRESS_ID, "first_row", "earlier")
    )
