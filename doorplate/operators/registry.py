"""Registry views with one row per statistical code, which is not unique in the raw registry."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doorplate.operators.ordering import top_n_per_group


def _with_stat_code(registry: DataFrame) -> DataFrame:
    return registry.dropna(subset="codistat").withColumnRenamed(
        "codistat", "codice_istat"
    )


def count_rows_per_code(registry: DataFrame) -> DataFrame:
    """Count the rows per ``codice_istat`` as ``registry_rows``."""
    return (
        _with_stat_code(registry)
        .groupBy("codice_istat")
        .agg(F.count("*").alias("registry_rows"))
    )


def get_current_provinces(registry: DataFrame) -> DataFrame:
    """Return the ``provincia`` of each active ``codice_istat``, taking the minimum on conflict."""
    return (
        _with_stat_code(registry)
        .filter(F.col("datacessazione").isNull() & F.col("siglaprovincia").isNotNull())
        .groupBy("codice_istat")
        .agg(F.min("siglaprovincia").alias("provincia"))
    )


def get_latest_entries(registry: DataFrame, *columns: str) -> DataFrame:
    """Return ``columns`` from each code's latest row by establishment date.

    Ties are broken by ``columns`` in ascending order.
    """
    order = [F.desc_nulls_last("dataistituzione"), *map(F.asc_nulls_last, columns)]
    return top_n_per_group(
        _with_stat_code(registry), ["codice_istat"], order, 1
    ).select("codice_istat", *columns)


def audit_registry_matches(addresses: DataFrame, registry: DataFrame) -> DataFrame:
    """Report the join match status of every statistical code in the addresses or the registry."""
    address_counts = (
        addresses.filter(F.col("codice_istat").isNotNull())
        .groupBy("codice_istat")
        .agg(F.count("*").alias("address_rows"))
    )
    unpadded = F.ltrim("codice_istat", F.lit("0"))
    registry_codes = (
        _with_stat_code(registry).select(unpadded.alias("unpadded")).distinct()
    )
    status = (
        F.when(F.col("address_rows") == 0, "unused")
        .when(F.col("registry_rows") == 1, "matched")
        .when(F.col("registry_rows") > 1, "ambiguous")
        .when(F.col("unpadded").isNotNull(), "padding")
        .otherwise("unknown")
    )
    return (
        address_counts.join(count_rows_per_code(registry), "codice_istat", "full")
        .fillna(0)
        .join(registry_codes, unpadded == F.col("unpadded"), "left")
        .select(
            F.col("codice_istat").alias("stat_code"),
            "address_rows",
            "registry_rows",
            status.alias("status"),
        )
    )
