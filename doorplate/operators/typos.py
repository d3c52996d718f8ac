"""Fuzzy matching of names that are one typo apart, without pairwise comparison within a group."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doorplate.functions.text import normalize_street_name
from doorplate.operators.report import drop_null_keys
from doorplate.schemas import MUNICIPALITY_KEY
from doorplate.sources.scratch import materialize


def find_one_edit_pairs(names: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Find all pairs ``name_a`` < ``name_b`` in a group with a Levenshtein distance of 1.

    Each name is expanded into patterns with one wildcard, either replacing a character or
    inserted. Two names are one edit apart if and only if they share a pattern in which at least
    one of them has a character replaced. Joining on patterns therefore yields no false positives,
    and a name has at most one match per pattern and letter of the alphabet. Patterns are hashed to
    keep the shuffle size linear in the name length; a final check rules out hash collisions.
    """
    name, pos = F.col("name"), F.col("at")
    hashed_names = materialize(
        names.select(*keys, name).distinct().withColumn("tag", F.xxhash64(*keys, name))
    )

    def build_patterns(num_replaced: int) -> DataFrame:
        positions = F.sequence(F.lit(0), F.length(name) - num_replaced)
        pattern = F.xxhash64(
            *keys, F.left(name, pos), pos, F.substr(name, pos + 1 + num_replaced)
        )
        return hashed_names.withColumn("at", F.explode(positions)).select(
            pattern.alias("pattern"), "tag"
        )

    # Force a sort-merge join: Spark underestimates the exploded patterns and might broadcast them.
    substitution_patterns = build_patterns(num_replaced=1).hint("merge")
    all_patterns = (
        build_patterns(num_replaced=1)
        .union(build_patterns(num_replaced=0))
        .toDF("pattern", "other")
    )
    matches = (
        substitution_patterns.join(all_patterns, "pattern")
        .filter(F.col("tag") != F.col("other"))
        .select(
            F.least("tag", "other").alias("tag"),
            F.greatest("tag", "other").alias("other"),
        )
        .distinct()
    )
    other_names = hashed_names.withColumnsRenamed(
        {"tag": "other", "name": "other_name"}
    )
    pair = (name, F.col("other_name"))
    return (
        matches.join(hashed_names, "tag")
        .join(other_names, [*keys, "other"])
        .filter(F.levenshtein(*pair, threshold=1) == 1)
        .select(
            *keys, F.least(*pair).alias("name_a"), F.greatest(*pair).alias("name_b")
        )
    )


def find_transposition_pairs(names: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Find all pairs ``name_a`` < ``name_b`` in a group that differ by one adjacent transposition."""
    name, pos = F.col("name"), F.col("at")
    left_char = F.substr(name, pos, F.lit(1))
    right_char = F.substr(name, pos + 1, F.lit(1))
    swapped = F.concat(
        F.left(name, pos - 1), right_char, left_char, F.substr(name, pos + 2)
    )
    distinct_names = names.select(*keys, name).distinct()
    candidates = (
        distinct_names.withColumn("at", F.explode(F.sequence(F.lit(1), F.length(name))))
        .filter(left_char < right_char)
        .select(*keys, pos, F.md5(swapped).alias("digest"))
    )
    return (
        distinct_names.withColumn("digest", F.md5(name))
        .join(candidates.hint("merge"), [*keys, "digest"])
        .select(*keys, swapped.alias("name_a"), name.alias("name_b"))
    )


def find_similar_street_names(streets: DataFrame) -> DataFrame:
    """Find street name pairs one edit apart in a municipality and release, with their row counts.

    Names rarely change between releases, so pairs are computed once across all releases.
    """
    counts = materialize(
        drop_null_keys(streets)
        .filter(F.trim("odonimo") != "")
        .groupBy(*MUNICIPALITY_KEY, normalize_street_name().alias("name"))
        .count()
    )
    pairs = find_one_edit_pairs(counts, ["codice_comune"])
    return (
        pairs.join(
            counts.toDF(*MUNICIPALITY_KEY, "name_a", "rows_a"),
            ["codice_comune", "name_a"],
        )
        .join(
            counts.toDF(*MUNICIPALITY_KEY, "name_b", "rows_b"),
            [*MUNICIPALITY_KEY, "name_b"],
        )
        .select(*MUNICIPALITY_KEY, "name_a", "name_b", "rows_a", "rows_b")
    )
