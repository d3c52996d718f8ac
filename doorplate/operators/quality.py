"""Data quality checks within a release: invalid codes, referential integrity and duplicates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doorplate.functions.arithmetic import sum_if
from doorplate.functions.fingerprints import FINGERPRINT, fingerprint
from doorplate.functions.text import (
    normalize_code,
    parse_house_number,
    normalize_house_suffix,
)
from doorplate.operators.joins import join_lookup
from doorplate.operators.ordering import deduplicate_by_id
from doorplate.operators.report import drop_null_keys
from doorplate.schemas import (
    ADDRESS_CONTENT_COLUMNS,
    ADDRESS_ID,
    MUNICIPALITY_KEY,
    STREET_ID,
)

TEXT_COLUMNS = tuple(
    name for name in ADDRESS_CONTENT_COLUMNS if name not in (ADDRESS_ID, STREET_ID)
)

# Composite key that identifies a house number on a street.
HOUSE_NUMBER_KEY = (STREET_ID, "house_number", "suffix")


def profile_columns(addresses: DataFrame) -> DataFrame:
    """Profile each text column per release: nulls, blanks, padding, cardinality and max length.

    Rows are pre-aggregated by value, so each distinct value is evaluated once.
    """
    value, row_count = F.col("value"), F.col("rows")
    trimmed = F.trim(value)
    return (
        addresses.unpivot("release_id", list(TEXT_COLUMNS), "column_name", "value")
        .groupBy("release_id", "column_name", "value")
        .agg(F.count("*").alias("rows"))
        .groupBy("release_id", "column_name")
        .agg(
            F.sum(row_count).alias("total_rows"),
            sum_if(value.isNull(), row_count).alias("null_rows"),
            sum_if(value == "", row_count).alias("empty_rows"),
            sum_if((trimmed == "") & (value != ""), row_count).alias("blank_rows"),
            sum_if((trimmed != "") & (value != trimmed), row_count).alias(
                "padded_rows"
            ),
            F.count(value).alias("distinct_values"),
            F.max(F.length(value)).alias("max_length"),
        )
    )


def find_stat_code_conflicts(streets: DataFrame, addresses: DataFrame) -> DataFrame:
    """Find municipalities with multiple statistical codes, or one their first street row lacks."""
    code = F.col("codice_istat")
    combined = streets.select(*MUNICIPALITY_KEY, code, "row_ord").unionByName(
        addresses.select(*MUNICIPALITY_KEY, code), allowMissingColumns=True
    )
    frequency = F.when(code.isNotNull(), F.col("rows"))
    main_code = F.min(F.when(code.isNotNull(), F.struct(-frequency, code)))[
        "codice_istat"
    ]
    num_codes = F.col("distinct_codes")
    return (
        drop_null_keys(combined)
        .groupBy(*MUNICIPALITY_KEY, code)
        .agg(F.count("*").alias("rows"), F.min("row_ord").alias("first_street_row"))
        .groupBy(*MUNICIPALITY_KEY)
        .agg(
            F.min_by(code, "first_street_row").alias("first_street_code"),
            main_code.alias("main_code"),
            F.count(code).alias("distinct_codes"),
            (F.sum(frequency) - F.max(frequency)).alias("dissenting_rows"),
        )
        .filter(
            (num_codes > 1) | ((num_codes == 1) & F.col("first_street_code").isNull())
        )
    )


def get_unambiguous_codes(
    streets: DataFrame, key: str, output_column: str
) -> DataFrame:
    """Map each release and ``key`` to its normalized municipality code if its street rows agree."""
    return (
        streets.select("release_id", key, normalize_code("codice_comune").alias("code"))
        .dropna()
        .groupBy(key, "release_id")
        .agg(F.min("code").alias(output_column), F.max("code").alias("greatest"))
        .filter(F.col(output_column) == F.col("greatest"))
        .drop("greatest")
    )


def repair_municipality_codes(addresses: DataFrame, streets: DataFrame) -> DataFrame:
    """Return a repaired code and the rule used for each address with a missing or malformed code.

    The row's own normalized code takes precedence, then the code looked up by street id, then
    the code looked up by statistical code.
    """
    code = F.col("codice_comune")
    cleaned = F.col("cleaned")
    invalid = (
        addresses.select("row_ord", *MUNICIPALITY_KEY, "codice_istat", STREET_ID)
        .withColumn("cleaned", normalize_code(code))
        .filter(cleaned.isNull() | (cleaned != code))
    )
    for key, output_column in ((STREET_ID, "street"), ("codice_istat", "stat_code")):
        code_lookup = get_unambiguous_codes(streets, key, output_column)
        invalid = join_lookup(invalid, code_lookup, ["release_id", key], "left")
    rules = ("cleaned", "street", "stat_code")
    rule_labels = [F.when(F.col(rule).isNotNull(), rule) for rule in rules]
    return invalid.select(
        "row_ord",
        *MUNICIPALITY_KEY,
        F.coalesce(*rules).alias("repaired_code"),
        F.coalesce(*rule_labels, F.lit("unresolved")).alias("basis"),
    )


def check_street_integrity(addresses: DataFrame, streets: DataFrame) -> DataFrame:
    """Return addresses inconsistent with their release's streets, with the first failed check."""
    columns = ("row_ord", "codice_comune", "odonimo")
    street_lookup = deduplicate_by_id(
        streets, STREET_ID, [F.col(c).alias(f"street_{c}") for c in columns]
    )
    address_rows = addresses.select("release_id", STREET_ID, *columns)
    violation = (
        F.when(F.col(STREET_ID).isNull(), "no_street_id")
        .when(F.col("street_row_ord").isNull(), "unknown_street")
        .when(
            ~F.equal_null("codice_comune", "street_codice_comune"), "other_municipality"
        )
        .when(~F.equal_null("odonimo", "street_odonimo"), "other_name")
    )
    return (
        join_lookup(address_rows, street_lookup, ["release_id", STREET_ID], "left")
        .select(
            "row_ord",
            "release_id",
            STREET_ID,
            violation.alias("fault"),
            "street_row_ord",
        )
        .filter(F.col("fault").isNotNull())
    )


def select_house_number_keys(addresses: DataFrame) -> DataFrame:
    """Select the release, id and ``HOUSE_NUMBER_KEY`` of rows with an address id.

    A key that contains a null does not identify a house number.
    """
    return addresses.filter(F.col(ADDRESS_ID).isNotNull()).select(
        "release_id",
        ADDRESS_ID,
        STREET_ID,
        parse_house_number().alias("house_number"),
        normalize_house_suffix().alias("suffix"),
    )


def find_duplicate_house_numbers(addresses: DataFrame) -> DataFrame:
    """Find house numbers that appear under more than one address id in a release."""
    return (
        select_house_number_keys(addresses)
        .dropna(subset=[STREET_ID, "house_number"])
        .groupBy("release_id", *HOUSE_NUMBER_KEY)
        .agg(
            F.count_distinct(ADDRESS_ID).alias("address_ids"),
            F.min(ADDRESS_ID).alias("first_id"),
            F.max(ADDRESS_ID).alias("last_id"),
        )
        .filter(F.col("address_ids") > 1)
    )


def flag_duplicates(addresses: DataFrame) -> DataFrame:
    """Flag duplicate address ids by adding ``kept_row_ord``, ``copies`` and ``conflicting``.

    ``kept_row_ord`` refers to the id's first row in the release; rows with a null id are treated
    as unique. Detection uses only ids and fingerprints, and only the few duplicate ids are joined
    back.
    """
    keys = ["release_id", ADDRESS_ID]
    high_differs, low_differs = (F.min(half) != F.max(half) for half in FINGERPRINT)
    duplicates = (
        addresses.filter(F.col(ADDRESS_ID).isNotNull())
        .withColumns(fingerprint(addresses.drop("row_ord", "loaded_at").columns))
        .groupBy(*keys)
        .agg(
            F.min("row_ord").alias("kept_row_ord"),
            F.count("*").alias("copies"),
            (high_differs | low_differs).alias("conflicting"),
        )
        .filter(F.col("copies") > 1)
    )
    return join_lookup(addresses, duplicates, keys, "left").select(
        *addresses.columns,
        F.coalesce("kept_row_ord", "row_ord").alias("kept_row_ord"),
        F.coalesce("copies", F.lit(1)).alias("copies"),
        F.coalesce("conflicting", F.lit(False)).alias("conflicting"),
    )
