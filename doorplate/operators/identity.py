"""Entity resolution for municipalities and addresses whose codes and ids change over time."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doorplate.operators.components import connected_components
from doorplate.operators.joins import join_lookup
from doorplate.operators.ordering import top_n_per_group
from doorplate.operators.quality import HOUSE_NUMBER_KEY, select_house_number_keys
from doorplate.operators.timeline import build_release_calendar
from doorplate.schemas import ADDRESS_ID, MUNICIPALITY_KEY, STREET_ID
from doorplate.sources.scratch import materialize


def _find_successors(streets: DataFrame) -> DataFrame:
    """Find each retired code's ``last_release`` and the ``successor`` inheriting most streets."""
    municipality_streets = streets.select(
        "row_ord", *MUNICIPALITY_KEY, STREET_ID
    ).dropna()
    municipality_releases = materialize(
        municipality_streets.select(*MUNICIPALITY_KEY).distinct()
    )
    retired_codes = (
        municipality_releases.groupBy("codice_comune")
        .agg(F.max("release_id").alias("release_id"))
        .join(build_release_calendar(municipality_releases), "release_id")
        .select(*MUNICIPALITY_KEY, "next_id")
        .dropna()
    )
    transferred_streets = (
        join_lookup(municipality_streets, retired_codes, MUNICIPALITY_KEY)
        .select("codice_comune", F.col("next_id").alias("release_id"), STREET_ID)
        .distinct()
    )
    join_keys = ["release_id", STREET_ID]
    candidates = municipality_streets.select(
        *join_keys, F.col("codice_comune").alias("successor")
    ).distinct()
    overlap_counts = (
        join_lookup(candidates, transferred_streets, join_keys, spread_by=["successor"])
        .groupBy("codice_comune", "successor")
        .count()
    )
    successors = top_n_per_group(
        overlap_counts, ["codice_comune"], [F.desc("count"), "successor"], 1
    )
    return retired_codes.join(successors, "codice_comune", "left").select(
        "codice_comune", F.col("release_id").alias("last_release"), "successor"
    )


def municipality_lineage(streets: DataFrame) -> DataFrame:
    """Resolve each retired municipality code to the final code in its successor chain.

    Each iteration self-joins the paths, doubling their length (pointer jumping). A successor's
    last release is always later than its predecessor's, so there are no cycles.
    """
    has_successor = F.col("successor").isNotNull()
    paths = materialize(
        _find_successors(streets).select(
            "*",
            F.coalesce("successor", "codice_comune").alias("final_code"),
            has_successor.cast("int").alias("hops"),
        )
    )
    while True:
        next_paths = paths.select("codice_comune", "final_code", "hops")
        joined = paths.join(
            next_paths.toDF("final_code", "further", "more_hops"), "final_code", "left"
        )
        if joined.filter(F.col("more_hops") > 0).isEmpty():
            return joined.select(
                *paths.columns, F.col("further").isNull().alias("is_current")
            )
        paths = materialize(
            joined.withColumn("final_code", F.coalesce("further", "final_code"))
            .withColumn("hops", F.col("hops") + F.zeroifnull("more_hops"))
            .select(*paths.columns)
        )


def address_identity_groups(addresses: DataFrame) -> DataFrame:
    """Map each address id to the minimum id and size of its group of ids for the same address.

    Ids are linked, directly or transitively, if they ever shared a house number key. Each id gets
    an edge only to the key's minimum id, which avoids generating all pairs.
    """
    id_key_pairs = materialize(
        select_house_number_keys(addresses).drop("release_id").distinct()
    )
    valid_pairs = id_key_pairs.dropna()
    shared_keys = (
        valid_pairs.groupBy(*HOUSE_NUMBER_KEY)
        .agg(F.min(ADDRESS_ID).alias("src"), F.count("*").alias("tenants"))
        .filter(F.col("tenants") > 1)
    )
    edges = join_lookup(
        valid_pairs, shared_keys, HOUSE_NUMBER_KEY, spread_by=[ADDRESS_ID]
    )
    components = materialize(
        connected_components(edges.withColumnRenamed(ADDRESS_ID, "dst"))
    )
    component_stats = components.groupBy("component").agg(
        F.min("node").alias("lasting_id"), F.count("*").alias("group_size")
    )
    id_mapping = join_lookup(
        components, component_stats, ["component"], spread_by=["node"]
    )
    return (
        id_key_pairs.select(ADDRESS_ID)
        .distinct()
        .join(id_mapping.withColumnRenamed("node", ADDRESS_ID), ADDRESS_ID, "left")
        .select(
            ADDRESS_ID,
            F.coalesce("lasting_id", ADDRESS_ID).alias("lasting_id"),
            F.coalesce("group_size", F.lit(1)).alias("group_size"),
        )
    )
