"""Normalization of names, codes and house numbers. A space always means U+0020."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalize_blank(text: Column | str) -> Column:
    """Trim surrounding spaces and convert null to an empty string."""
    return F.trim(F.coalesce(text, F.lit("")))


def empty_to_null(text: Column) -> Column:
    """Convert an empty string to null."""
    return F.nullif(text, F.lit(""))


def normalize_code(code: Column | str) -> Column:
    """Trim and uppercase a code, returning null if it is blank."""
    return empty_to_null(F.upper(F.trim(code)))


def normalize_street_name(name: Column | str = "odonimo") -> Column:
    """Trim and uppercase a name and collapse repeated spaces, keeping accents and punctuation."""
    return F.regexp_replace(F.upper(F.trim(name)), " {2,}", " ")


def parse_house_number(number_col: str = "civico") -> Column:
    """Parse a house number as an integer, returning null unless it is one to nine digits."""
    digits = F.trim(number_col)
    return F.when(digits.rlike(r"\A[0-9]{1,9}\z"), digits.try_cast("int"))


def normalize_house_suffix(suffix_col: str = "esponente") -> Column:
    """Trim and uppercase a house number suffix, returning an empty string if it is missing."""
    return F.upper(normalize_blank(suffix_col))


def parse_integer(text: Column) -> Column:
    """Parse an optionally signed 64-bit integer, returning null for any other input."""
    return F.when(text.rlike(r"\A[+-]?[0-9]+\z"), text.try_cast("bigint"))
