"""Rankings of municipalities by georeferenced addresses, with names from the registry.

Addresses are always aggregated first, so the registry is joined to one row per municipality and
release and never to the raw addresses.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from doorplate.functions.arithmetic import percent, sum_if
from doorplate.functions.coordinates import coords_nonblank, coords_present
from doorplate.functions.release_ids import release_date
from doorplate.operators.ordering import top_n_per_group, with_running_totals
from doorplate.operators.registry import (
    get_current_provinces,
    get_latest_entries,
    count_rows_per_code,
)

GEOREFERENCED = "civici_georeferenziati"


def count_georeferenced(addresses: DataFrame, *keys: str) -> DataFrame:
    """Count addresses with non-blank coordinates per release and ``keys``, including null keys."""
    return (
        addresses.filter(coords_nonblank())
        .groupBy("release_id", *keys)
        .agg(F.count("*").alias(GEOREFERENCED))
    )


def join_registry(counts: DataFrame, registry: DataFrame) -> DataFrame:
    """Inner join counts to the registry on statistical code, giving one row per registry match."""
    names = registry.select("codistat", "denominazione_it", "siglaprovincia")
    return counts.join(names, F.col("codice_istat") == F.col("codistat"))


def ranking_columns(joined: DataFrame) -> DataFrame:
    """Select the columns of the published ranking."""
    return joined.select(
        "release_id",
        F.col("denominazione_it").alias("comune"),
        F.col("siglaprovincia").alias("provincia"),
        "codistat",
        "codice_istat",
        GEOREFERENCED,
    )


def georef_ranking(addresses: DataFrame, registry: DataFrame) -> DataFrame:
    """Build the published ranking: one row per release, code pair and matching registry row."""
    counts = count_georeferenced(addresses, "codice_comune", "codice_istat")
    return ranking_columns(join_registry(counts, registry))


def ranking_order() -> list[Column]:
    """Return the ranking's sort order: count descending, with deterministic tie-breakers."""
    return [
        F.desc(GEOREFERENCED),
        F.asc("codistat"),
        F.asc("comune"),
        F.asc("provincia"),
    ]


def _count_by_stat_code(addresses: DataFrame) -> DataFrame:
    return count_georeferenced(
        addresses.filter(F.col("codice_istat").isNotNull()), "codice_istat"
    )


def build_ranking_as_of(addresses: DataFrame, registry: DataFrame) -> DataFrame:
    """Rank each statistical code once per release, using its name as of the release date."""
    counts = with_running_totals(
        _count_by_stat_code(addresses), ["release_id"], GEOREFERENCED
    )
    as_of = release_date()
    is_active = as_of.between(
        F.coalesce("dataistituzione", as_of), F.coalesce("datacessazione", as_of)
    )
    joined = counts.join(
        registry, (F.col("codice_istat") == F.col("codistat")) & is_active, "left"
    )
    dedup_order = [
        F.desc_nulls_last("dataistituzione"),
        F.asc_nulls_last("denominazione_it"),
        F.asc_nulls_last("siglaprovincia"),
    ]
    return top_n_per_group(
        joined, ["release_id", "codice_istat"], dedup_order, 1
    ).select(
        "release_id",
        "codice_istat",
        F.col("denominazione_it").alias("comune"),
        F.col("siglaprovincia").alias("provincia"),
        GEOREFERENCED,
        (F.col("rows_ahead") + 1).alias("place"),
    )


def top_n_national(counts: DataFrame, registry: DataFrame, n: int = 20) -> DataFrame:
    """Return each release's top ``n`` statistical codes by count, among those in the registry."""
    joined = counts.join(
        get_latest_entries(registry, "denominazione_it"), "codice_istat"
    )
    ranked = top_n_per_group(
        joined, ["release_id"], [F.desc(GEOREFERENCED), "codice_istat"], n
    )
    comune = F.col("denominazione_it").alias("comune")
    return ranked.select("release_id", "place", "codice_istat", comune, GEOREFERENCED)


def top_n_per_province(
    addresses: DataFrame, registry: DataFrame, n: int = 3
) -> DataFrame:
    """Return the top ``n`` municipalities per province and release. Ties share a rank."""
    window = Window.partitionBy("release_id", "provincia")
    return (
        _count_by_stat_code(addresses)
        .join(get_current_provinces(registry), "codice_istat")
        .select(
            "release_id",
            "provincia",
            "codice_istat",
            F.rank().over(window.orderBy(F.desc(GEOREFERENCED))).alias("place"),
            GEOREFERENCED,
            percent(F.col(GEOREFERENCED), F.sum(GEOREFERENCED).over(window)).alias(
                "share_pct"
            ),
        )
        .filter(F.col("place") <= n)
    )


def reconcile_with_report(addresses: DataFrame, registry: DataFrame) -> DataFrame:
    """Reconcile the georeferenced address totals of the report and the ranking.

    ``ranking_total = report_total - blank_rows + uncoded_rows - unmatched_rows + extra_matches``
    """
    counts = addresses.groupBy(
        "release_id",
        "codice_istat",
        F.col("codice_comune").isNotNull().alias("coded"),
        coords_present().alias("present"),
        coords_nonblank().alias("solid"),
    ).agg(F.count("*").alias("rows"))
    has_code = F.col("coded")
    has_coords = F.col("present")
    has_nonblank_coords = F.col("solid")
    row_count = F.col("rows")
    match_count = F.col("registry_rows")
    return (
        counts.join(count_rows_per_code(registry), "codice_istat", "left")
        .groupBy("release_id")
        .agg(
            sum_if(has_code & has_coords, row_count).alias("report_total"),
            sum_if(has_code & has_coords & ~has_nonblank_coords, row_count).alias(
                "blank_rows"
            ),
            sum_if(has_nonblank_coords & ~has_code, row_count).alias("uncoded_rows"),
            sum_if(has_nonblank_coords & match_count.isNull(), row_count).alias(
                "unmatched_rows"
            ),
            sum_if(has_nonblank_coords, row_count * (match_count - 1)).alias(
                "extra_matches"
            ),
            sum_if(has_nonblank_coords, row_count * match_count).alias("ranking_total"),
        )
    )
