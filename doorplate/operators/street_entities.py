"""Entity resolution for street records within a municipality and release.

Records match exactly if their full names have the same words after normalizing case, accents,
punctuation, abbreviations and word order. Each such word set is a graph node, connected by:

* a typo edge, if two names are one edit or transposition apart, unless both are established names
  elsewhere in the country;
* an alias edge, if one name is a single-language form of the other or abbreviates its given names
  to initials, and no other street in the municipality has that alias.

Neither edge type connects names that are numbered differently or whose addresses are far apart.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from doorplate.functions.coordinates import X, Y, parse_coordinate, has_valid_coords
from doorplate.functions.street_names import (
    split_multilingual_name,
    extract_numbering,
    spelling,
    initial_variants,
    sort_words,
)
from doorplate.functions.text import normalize_code, empty_to_null
from doorplate.operators.components import connected_components
from doorplate.operators.joins import join_lookup
from doorplate.operators.typos import find_one_edit_pairs, find_transposition_pairs
from doorplate.schemas import MUNICIPALITY_KEY, STREET_ID
from doorplate.sources.scratch import materialize

_BLOCKING_KEYS = ("release_id", "municipality")

# A spelling is established, rather than a typo of a more common one, if at least this many
# municipalities use it and they amount to at least this fraction of those using the common one.
_ESTABLISHED_MIN_MUNICIPALITIES = 3
_ESTABLISHED_MIN_SHARE = 0.05

# Two streets are far apart if each has at least this many points and the gap between their
# bounding boxes exceeds this threshold (about 3 km).
_MIN_EXTENT_POINTS = 3
_MAX_GAP_DEGREES = 0.03


def resolve_street_entities(streets: DataFrame, addresses: DataFrame) -> DataFrame:
    """Assign every street record to a street entity.

    An entity's representative is the record whose spelling is used by the most municipalities,
    with ties broken by address count. ``entity_row_ord`` and ``entity_name`` come from that record.
    ``entity_records`` counts the entity's records, and ``matched_by`` says how a record matched
    the representative. A record without a municipality or a name forms its own entity.
    """
    records = materialize(_enrich_street_records(streets, addresses))
    spellings = materialize(
        records.dropna(subset=["municipality", "spelling"])
        .groupBy(*_BLOCKING_KEYS, "node", "spelling", "parts")
        .agg(
            F.sum("points").alias("points"),
            *_bounding_box("west", "east", "south", "north"),
        )
    )
    edges = _build_typo_edges(spellings).unionByName(_build_alias_edges(spellings))
    frequencies = spellings.groupBy("spelling").agg(
        F.count_distinct("municipality").alias("spread")
    )
    records = join_lookup(
        records, frequencies.filter("spread > 1"), ["spelling"], "left"
    )
    clustered = join_lookup(
        records, connected_components(edges), ["node"], "left"
    ).withColumn("component", F.coalesce("component", "node"))
    sort_keys = (-F.zeroifnull("spread"), -F.col("addresses"))
    representative = F.struct(*sort_keys, "row_ord", "name", "node")
    entities = clustered.groupBy("component").agg(
        F.min(representative).alias("entity"), F.count("*").alias("entity_records")
    )
    matched_by = (
        F.when(F.col("row_ord") == F.col("entity.row_ord"), "representative")
        .when(F.col("node") == F.col("entity.node"), "same_words")
        .otherwise("typo_or_alias")
    )
    return join_lookup(clustered, entities, ["component"]).select(
        "row_ord",
        *MUNICIPALITY_KEY,
        STREET_ID,
        "odonimo",
        F.col("entity.row_ord").alias("entity_row_ord"),
        F.col("entity.name").alias("entity_name"),
        "entity_records",
        matched_by.alias("matched_by"),
    )


def _node_id(name_column: str) -> Column:
    return F.concat_ws("|", *_BLOCKING_KEYS, sort_words(name_column))


def _bounding_box(west: str, east: str, south: str, north: str) -> list[Column]:
    return [
        F.min(west).alias("west"),
        F.max(east).alias("east"),
        F.min(south).alias("south"),
        F.max(north).alias("north"),
    ]


def _enrich_street_records(streets: DataFrame, addresses: DataFrame) -> DataFrame:
    """Add the normalized spelling, node id, address counts and bounding box to each street record.

    A missing name falls back to the most common street name among the record's addresses.
    """
    coords = {
        axis: F.when(has_valid_coords(), parse_coordinate(c))
        for axis, c in (("lon", X), ("lat", Y))
    }
    address_stats = (
        addresses.filter(F.col(STREET_ID).isNotNull())
        .withColumns(coords)
        .groupBy(
            STREET_ID, "release_id", empty_to_null(F.trim("odonimo")).alias("name")
        )
        .agg(
            F.count("*").alias("addresses"),
            F.count("lon").alias("points"),
            *_bounding_box("lon", "lon", "lat", "lat"),
        )
        .groupBy(STREET_ID, "release_id")
        .agg(
            F.max(F.struct(F.isnotnull("name"), "addresses", "name"))["name"].alias(
                "address_name"
            ),
            F.sum("addresses").alias("addresses"),
            F.sum("points").alias("points"),
            *_bounding_box("west", "east", "south", "north"),
        )
    )
    records = streets.select("row_ord", *MUNICIPALITY_KEY, STREET_ID, "odonimo")
    parts = F.array_remove(
        F.transform(split_multilingual_name(F.col("name")), spelling), ""
    )
    is_matchable = F.col("municipality").isNotNull() & F.col("spelling").isNotNull()
    singleton_id = F.concat_ws("#", "release_id", "row_ord")
    return (
        join_lookup(records, address_stats, [STREET_ID, "release_id"], "left")
        .fillna(0, ["addresses", "points"])
        .withColumn("municipality", normalize_code("codice_comune"))
        .withColumn(
            "name", F.coalesce(empty_to_null(F.trim("odonimo")), "address_name")
        )
        .withColumn("parts", F.array_distinct(parts))
        .withColumn("spelling", empty_to_null(F.array_join("parts", " ")))
        .drop("address_name")
        .withColumn(
            "node", F.when(is_matchable, _node_id("spelling")).otherwise(singleton_id)
        )
    )


def _build_typo_edges(spellings: DataFrame) -> DataFrame:
    # A typo can change where a word sorts, so compare both the original and the sorted word order.
    variants = F.array_distinct(F.array("spelling", sort_words("spelling")))
    names = spellings.withColumn("name", F.explode(variants))
    pairs = find_one_edit_pairs(names, ["municipality"]).union(
        find_transposition_pairs(names, ["municipality"])
    )
    pairs = materialize(
        pairs.filter(extract_numbering("name_a") == extract_numbering("name_b"))
    )
    candidates = pairs.select(
        F.explode(F.array("name_a", "name_b")).alias("name")
    ).distinct()
    name_stats = materialize(
        join_lookup(names, candidates, ["name"], "semi", spread_by=["node", "parts"])
        .groupBy(*_BLOCKING_KEYS, "name")
        .agg(
            F.sum("points").alias("points"),
            *_bounding_box("west", "east", "south", "north"),
        )
    )
    frequencies = name_stats.groupBy("name").agg(
        F.count_distinct("municipality").alias("spread")
    )
    features = F.struct("spread", "points", "west", "east", "south", "north")
    name_features = name_stats.join(frequencies, "name").select(
        *_BLOCKING_KEYS, "name", features
    )

    a, b = F.col("a"), F.col("b")
    min_freq = F.least(a.spread, b.spread)
    max_freq = F.greatest(a.spread, b.spread)
    both_established = (min_freq >= _ESTABLISHED_MIN_MUNICIPALITIES) & (
        min_freq >= _ESTABLISHED_MIN_SHARE * max_freq
    )
    return (
        pairs.join(
            name_features.toDF(*_BLOCKING_KEYS, "name_a", "a"),
            ["municipality", "name_a"],
        )
        .join(
            name_features.toDF(*_BLOCKING_KEYS, "name_b", "b"),
            [*_BLOCKING_KEYS, "name_b"],
        )
        .filter(~both_established & ~_are_far_apart(a, b))
        .select(_node_id("name_a").alias("src"), _node_id("name_b").alias("dst"))
    )


def _build_alias_edges(spellings: DataFrame) -> DataFrame:
    numberings = [
        F.array_distinct(extract_numbering(column)) for column in ("part", "spelling")
    ]
    aliases = F.array_append(initial_variants(F.col("words")), F.col("part"))
    candidates = materialize(
        spellings.withColumn(
            "part", F.explode(F.array_union("parts", F.array("spelling")))
        )
        .filter(numberings[0] == numberings[1])
        .withColumn("words", F.split("part", " "))
        .withColumn("alias", F.explode(aliases))
        .select(_node_id("alias").alias("src"), F.col("node").alias("owner"))
        .filter(F.col("src") != F.col("owner"))
        .join(spellings.select(F.col("node").alias("src")), "src", "semi")
    )
    # Exclude names that are themselves aliases, so they do not make a shorter alias ambiguous.
    edges = (
        candidates.join(
            candidates.select(F.col("src").alias("owner")).distinct(), "owner", "anti"
        )
        .groupBy("src")
        .agg(F.min("owner").alias("dst"), F.max("owner").alias("last_owner"))
        .filter(F.col("dst") == F.col("last_owner"))
    )
    features = F.struct(
        F.sum("points").alias("points"),
        *_bounding_box("west", "east", "south", "north"),
    )
    nodes = spellings.groupBy("node").agg(features)
    return (
        edges.join(nodes.toDF("src", "a"), "src")
        .join(nodes.toDF("dst", "b"), "dst")
        .filter(~_are_far_apart(F.col("a"), F.col("b")))
        .select("src", "dst")
    )


def _are_far_apart(a: Column, b: Column) -> Column:
    gap = F.greatest(
        a.west - b.east, b.west - a.east, a.south - b.north, b.south - a.north
    )
    return (F.least(a.points, b.points) >= _MIN_EXTENT_POINTS) & (
        gap > _MAX_GAP_DEGREES
    )
