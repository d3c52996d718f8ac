"""Output directory layout for the release jobs."""

from dataclasses import dataclass


@dataclass(frozen=True)
class OutputLayout:
    """Subdirectory paths under an output root."""

    root: str

    def table(self, name: str) -> str:
        """Return the path of ingested ``addresses`` or ``streets`` (Parquet, by release)."""
        return f"{self.root}/tables/{name}"

    def rejected(self, name: str) -> str:
        """Return the path of a table's malformed input lines (Parquet, by release)."""
        return f"{self.root}/rejected/{name}"

    @property
    def reports(self) -> str:
        """Directory for each release's municipality report and ranking (CSV)."""
        return f"{self.root}/report"

    @property
    def archives(self) -> str:
        """Directory for each release's statistics (JSON)."""
        return f"{self.root}/metadata"

    @property
    def comparisons(self) -> str:
        """Directory for each release's diff against the previous release (CSV)."""
        return f"{self.root}/comparisons"

    @property
    def receipts(self) -> str:
        """Directory for the records of which run completed each release (JSON)."""
        return f"{self.root}/receipts"
