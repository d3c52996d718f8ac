"""Parsing and validation of release ids (YYYYMMDD dates) and release file names."""

import re
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from doorplate.errors import InvalidReleaseError
from doorplate.functions.text import empty_to_null

RELEASE_ID_PATTERN = "[0-9]{8}"


@dataclass(frozen=True)
class ReleaseFile:
    """A file naming convention of the form ``<prefix><release_id><suffix>``."""

    prefix: str
    suffix: str

    @property
    def pattern(self) -> str:
        return f"{re.escape(self.prefix)}({RELEASE_ID_PATTERN}){re.escape(self.suffix)}"

    def name(self, release_id: str) -> str:
        """Return the file name for a release."""
        return f"{self.prefix}{release_id}{self.suffix}"

    def name_column(self) -> Column:
        """Build a file name column from each row's ``release_id``."""
        return F.concat(F.lit(self.prefix), F.col("release_id"), F.lit(self.suffix))

    def release(self, file_name: str) -> str | None:
        """Extract the release id from a file name, or return None if the name does not match."""
        match = re.fullmatch(self.pattern, file_name)
        return match[1] if match else None


# Naming conventions for the register's delivered and archived files.
ADDRESS_DUMP = ReleaseFile("INDIR_ITA_", ".csv")
STREET_DUMP = ReleaseFile("STRAD_ITA_", ".csv")
ADDRESS_TABLE = ReleaseFile("INDIR_ITA_", ".parquet")
STREET_TABLE = ReleaseFile("STRAD_ITA_", ".parquet")
ARCHIVE_FILE = ReleaseFile("stats_", ".json")


def release_from_filename(kind: ReleaseFile, file_name: str = "file_name") -> Column:
    """Extract the eight-digit id from a file name, or return null if it does not match ``kind``."""
    return empty_to_null(F.regexp_extract(file_name, rf"\A{kind.pattern}\z", 1))


def release_date(release_id: Column | str = "release_id") -> Column:
    """Parse a release id as a date, returning null if the date is invalid."""
    parsed_date = F.try_to_date(release_id, "yyyyMMdd")
    return F.when(F.year(parsed_date) > 0, parsed_date)


def days_between(old_release: Column | str, new_release: Column | str) -> Column:
    """Return the number of days between two releases, or null if either date is invalid."""
    return F.datediff(release_date(new_release), release_date(old_release))


def is_release_id(text: str) -> bool:
    """Check whether the string is a valid YYYYMMDD date."""
    try:
        return bool(re.fullmatch(RELEASE_ID_PATTERN, text) and date.fromisoformat(text))
    except ValueError:
        return False


def require_release_id(text: str) -> str:
    """Return ``text`` if it is a valid release id, otherwise raise ``InvalidReleaseError``."""
    if not is_release_id(text):
        raise InvalidReleaseError(
            f"release id {text!r} is not a date written as YYYYMMDD"
        )
    return text
