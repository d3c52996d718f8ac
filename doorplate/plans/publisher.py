"""Publish all outputs for a sequence of releases, in order.

A release's outputs are its report, statistics archive, ranking and diff. Each kind is computed
for a batch of releases and written to a staging directory. The files are then renamed to their
final paths one at a time, so a failure leaves earlier outputs intact and never exposes a
partially written file.
"""

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import cache, cached_property, reduce
from itertools import batched, groupby
from typing import Literal

from pyspark.sql import DataFrame

from doorplate.functions.release_ids import ARCHIVE_FILE
from doorplate.operators.comparison import diff_order, release_diff
from doorplate.operators.documents import with_provenance, serialize_stats
from doorplate.operators.ranking import georef_ranking, ranking_order
from doorplate.operators.report import drop_null_keys, report_order
from doorplate.operators.summary import release_stats, compute_release_totals
from doorplate.plans.compare import load_archives
from doorplate.plans.layout import OutputLayout
from doorplate.plans.publish import count_releases
from doorplate.schemas import METRICS
from doorplate.sources.archives import stage_documents
from doorplate.sources.csv_output import DIFF_CSV, RANKING_CSV, REPORT_CSV, stage_csv
from doorplate.sources.filesystem import FileSystem
from doorplate.sources.tables import filter_releases


@dataclass(frozen=True)
class Output:
    """One output file of a release. For a diff, ``old_release`` is the baseline release."""

    kind: Literal["report", "archive", "ranking", "diff"]
    release_id: str
    old_release: str | None = None

    @property
    def name(self) -> str:
        if self.kind == "diff":
            return DIFF_CSV.name(self.release_id, self.old_release)
        file_specs = {
            "report": REPORT_CSV,
            "archive": ARCHIVE_FILE,
            "ranking": RANKING_CSV,
        }
        return file_specs[self.kind].name(self.release_id)

    def path(self, layout: OutputLayout) -> str:
        dirs_by_kind = {"archive": layout.archives, "diff": layout.comparisons}
        return f"{dirs_by_kind.get(self.kind, layout.reports)}/{self.name}"


@dataclass(frozen=True)
class Publisher:
    """Builds release outputs from the source tables and publishes them to an output directory.

    ``releases_per_scan`` is the number of releases batched into one table scan, which also bounds
    the work lost if a run is interrupted.
    """

    streets: DataFrame
    addresses: DataFrame
    layout: OutputLayout
    registry: DataFrame | None = None
    processed_at: datetime | None = None
    chunk_size: int | None = None
    releases_per_scan: int = 12

    def outputs_of(self, release_id: str, old_release: str | None) -> list[Output]:
        """List a release's outputs in order. A ranking needs a registry; a diff, a baseline."""
        outputs = [Output("report", release_id), Output("archive", release_id)]
        if self.registry is not None:
            outputs.append(Output("ranking", release_id))
        if old_release is not None:
            outputs.append(Output("diff", release_id, old_release))
        return outputs

    def publish(
        self,
        outputs: Sequence[Output],
        on_published: Callable[[Output], None] | None = None,
    ) -> None:
        """Publish the outputs in the given order, calling ``on_published`` after each."""
        by_release = [
            list(group) for _, group in groupby(outputs, lambda out: out.release_id)
        ]
        for batch in batched(by_release, self.releases_per_scan):
            self._publish_together(
                [out for group in batch for out in group], on_published
            )

    def _publish_together(
        self, outputs: list[Output], on_published: Callable[[Output], None] | None
    ) -> None:
        fs = FileSystem(self.streets.sparkSession, self.layout.root)
        with fs.staging(self.layout.root) as staging:
            stage_once = cache(_OutputStager(self, outputs, staging).stage)
            for output in outputs:
                fs.publish(
                    stage_once(output.kind)[output.name], output.path(self.layout)
                )
                if output.kind == "diff":
                    self.supersede_other_diffs(output)
                if on_published:
                    on_published(output)

    def supersede_other_diffs(self, diff: Output) -> None:
        """Mark the release's diffs against any other baseline as superseded."""
        fs = FileSystem(self.streets.sparkSession, self.layout.root)
        for entry in fs.entries(self.layout.comparisons):
            match = re.fullmatch(DIFF_CSV.pattern, entry.name)
            if match and match[1] == diff.release_id and entry.name != diff.name:
                fs.supersede(entry.path)


@dataclass
class _OutputStager:
    """Writes a batch of outputs to a staging directory, computing each kind on demand."""

    source: Publisher
    outputs: list[Output]
    staging: str

    def stage(self, kind: str) -> dict[str, str]:
        """Stage all files of one kind and return their paths keyed by file name."""
        publisher = self.source
        staging_dir = f"{self.staging}/{kind}"
        releases = self._releases(kind)
        filenames = [output.name for output in self.outputs if output.kind == kind]
        if kind == "report":
            report = drop_null_keys(filter_releases(self._counts, releases))
            return stage_csv(report, REPORT_CSV, report_order(), filenames, staging_dir)
        if kind == "archive":
            stats = release_stats(filter_releases(self._counts, releases))
            annotated_stats = with_provenance(
                stats, publisher.processed_at, publisher.chunk_size
            )
            return stage_documents(serialize_stats(annotated_stats), staging_dir)
        if kind == "ranking":
            ranking = georef_ranking(
                filter_releases(publisher.addresses, releases), publisher.registry
            )
            return stage_csv(
                ranking, RANKING_CSV, ranking_order(), filenames, staging_dir
            )
        return stage_csv(self._diffs(), DIFF_CSV, diff_order(), filenames, staging_dir)

    def _releases(self, *kinds: str) -> list[str]:
        return sorted(
            {output.release_id for output in self.outputs if output.kind in kinds}
        )

    @cached_property
    def _counts(self) -> DataFrame:
        releases = self._releases("report", "archive")
        return count_releases(self.source.streets, self.source.addresses, releases)

    def _diffs(self) -> DataFrame:
        """Build diffs from the totals this batch archives, loading any others from the archive."""
        pairs = [
            (out.old_release, out.release_id)
            for out in self.outputs
            if out.kind == "diff"
        ]
        batch_releases = self._releases("archive")
        totals_dfs = (
            [compute_release_totals(filter_releases(self._counts, batch_releases))]
            if batch_releases
            else []
        )
        if archived_releases := {
            release for pair in pairs for release in pair
        }.difference(batch_releases):
            spark = self.source.streets.sparkSession
            archive_dir = self.source.layout.archives
            totals_dfs.append(
                load_archives(spark, archive_dir, archived_releases).select(
                    "release_id", *METRICS
                )
            )
        return release_diff(reduce(DataFrame.unionByName, totals_dfs), pairs)
