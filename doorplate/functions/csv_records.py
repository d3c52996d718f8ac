"""Strict CSV record parsing.

Spark's CSV reader accepts unclosed and stray quotes, so a line truncated in its last field would
be read as valid. These expressions enforce RFC 4180 so malformed lines can be quarantined.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

SEPARATORS = (";", ",", "\t", "|")

_QUOTED_TEXT_PATTERN = '(?:[^"]++|"")*+'
_FIELD_PATTERN = f'(?:"{_QUOTED_TEXT_PATTERN}"|[^"%1$s]*+)'


def parse_fields(line: Column, separator: Column) -> Column:
    """Split a record into fields and strip enclosing quotes. Return null for malformed quoting.

    Most records contain no quotes and take a fast path that uses a plain split.
    """
    sep = F.regexp_replace(separator, r"[\\^$.|?*+()\[\]{}-]", r"\\$0")
    record_regex = F.format_string(
        rf"\A{_FIELD_PATTERN}(?:%1$s{_FIELD_PATTERN})*+\z", sep
    )
    value_regex = F.format_string(
        f'"?+((?<="){_QUOTED_TEXT_PATTERN}|[^"%1$s]*+)"?+%1$s', sep
    )
    return F.when(~line.contains('"'), F.split(line, sep)).when(
        F.rlike(line, record_regex),
        F.regexp_extract_all(F.concat(line, separator), value_regex),
    )


def field_value(fields: str, index: int | str) -> Column:
    """Return the unescaped field at ``index`` (literal or column), or null if empty or missing."""
    return F.expr(f"""replace(nullif(get({fields}, {index}), ''), '""', '"')""")


def header_names(header: Column, separator: Column) -> Column:
    """Parse column names from a header line using the same rules as data records."""
    names = parse_fields(header, separator)
    return F.transform(names, lambda name: F.replace(name, F.lit('""'), F.lit('"')))
