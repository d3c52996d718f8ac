"""Coordinate coverage metrics by territory, municipality size and street."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from doorplate.functions.arithmetic import percent
from doorplate.functions.coordinates import coords_present
from doorplate.operators.ordering import deduplicate_by_id, with_running_totals
from doorplate.operators.registry import get_latest_entries
from doorplate.operators.report import count_addresses, drop_null_keys
from doorplate.schemas import MUNICIPALITY_KEY, STREET_ID
from doorplate.sources.scratch import materialize

UNKNOWN_AREA = "?"
ALL_AREAS = "*"


def _aggregate_coverage(addresses: DataFrame, *keys: str) -> DataFrame:
    return addresses.groupBy("release_id", *keys).agg(
        F.count("*").alias("num_civici"), F.count_if(coords_present()).alias("located")
    )


def territory_rollup(addresses: DataFrame, registry: DataFrame) -> DataFrame:
    """Roll up coverage by province, region and nation, counting each address once per level."""
    nation_keys = ["release_id"]
    region_keys = [*nation_keys, "idregione"]
    province_keys = [*region_keys, "siglaprovincia"]
    area_level = (
        F.when(F.col("idregione").isNull(), "nation")
        .when(F.col("siglaprovincia").isNull(), "region")
        .otherwise("province")
    )
    return (
        _aggregate_coverage(addresses, "codice_istat", "codice_comune")
        .join(
            get_latest_entries(registry, "idregione", "siglaprovincia"),
            "codice_istat",
            "left",
        )
        .fillna(UNKNOWN_AREA, ["idregione", "siglaprovincia"])
        .groupingSets([province_keys, region_keys, nation_keys], *province_keys)
        .agg(
            F.count_distinct("codice_comune").alias("municipalities"),
            F.sum("num_civici").alias("num_civici"),
            F.sum("located").alias("located"),
        )
        .select(
            "release_id",
            area_level.alias("area_level"),
            F.coalesce("idregione", F.lit(ALL_AREAS)).alias("idregione"),
            F.coalesce("siglaprovincia", F.lit(ALL_AREAS)).alias("siglaprovincia"),
            "municipalities",
            "num_civici",
            "located",
            percent(F.col("located"), F.col("num_civici")).alias("coverage_pct"),
        )
    )


def geocoding_backlog(addresses: DataFrame) -> DataFrame:
    """Rank municipalities by missing coordinates, with the coverage reached if fixed in order."""
    missing_count = F.col("num_civici") - F.col("num_civici_con_coord")
    counts = materialize(
        count_addresses(drop_null_keys(addresses)).withColumn("missing", missing_count)
    )
    # One row per release, so it can be broadcast.
    national_totals = counts.groupBy("release_id").agg(
        F.sum("num_civici").alias("all_rows"),
        F.sum("num_civici_con_coord").alias("all_located"),
    )
    tie_rank = F.row_number().over(
        Window.partitionBy("release_id", "missing").orderBy("codice_comune")
    )
    reachable_count = F.col("all_located") + F.col("running_missing")
    return (
        with_running_totals(
            counts.filter(F.col("missing") > 0), ["release_id"], "missing"
        )
        .withColumn("place", F.col("rows_ahead") + tie_rank)
        .withColumn(
            "running_missing", F.col("total_ahead") + tie_rank * F.col("missing")
        )
        .join(F.broadcast(national_totals), "release_id")
        .select(
            *MUNICIPALITY_KEY,
            "place",
            "missing",
            "running_missing",
            percent(reachable_count, F.col("all_rows")).alias("reachable_pct"),
        )
    )


def by_size_class(addresses: DataFrame) -> DataFrame:
    """Aggregate coverage by municipality size bucket: 1-9 addresses, 10-99, 100-999 and so on."""
    address_count = F.col("num_civici")
    located_count = F.col("num_civici_con_coord")
    size_bucket = F.rpad(
        F.lit("1"), F.length(address_count.cast("string")), F.lit("0")
    ).cast("bigint")
    return (
        count_addresses(drop_null_keys(addresses))
        .groupBy("release_id", size_bucket.alias("size_from"))
        .agg(
            F.count("*").alias("municipalities"),
            F.count_if(located_count > 0).alias("with_any"),
            F.sum(address_count).alias("num_civici"),
            F.sum(located_count).alias("located"),
            F.median(percent(located_count, address_count)).alias(
                "median_coverage_pct"
            ),
        )
    )


def coverage_by_street(streets: DataFrame, addresses: DataFrame) -> DataFrame:
    """Return each street's address count, coverage and difference from its declared count."""
    counts = _aggregate_coverage(
        addresses.filter(F.col(STREET_ID).isNotNull()), STREET_ID
    )
    return (
        deduplicate_by_id(
            streets, STREET_ID, ["codice_comune", "odonimo", "totale_accessi"]
        )
        .join(counts, ["release_id", STREET_ID], "left")
        .fillna(0, ["num_civici", "located"])
        .withColumn("coverage_pct", percent(F.col("located"), F.col("num_civici")))
        .withColumn("declared_gap", F.try_subtract("num_civici", "totale_accessi"))
        .drop("totale_accessi")
    )
