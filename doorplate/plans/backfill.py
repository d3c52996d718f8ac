"""Backfill releases in arrival order, which may differ from release date order."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from doorplate.operators.catalog import previous_release
from doorplate.operators.timeline import collect_arrival_order
from doorplate.plans.compare import read_stored_diffs
from doorplate.plans.layout import OutputLayout
from doorplate.plans.publisher import Output, Publisher
from doorplate.sources.archives import list_archived_releases


def backfill_releases(
    streets: DataFrame,
    addresses: DataFrame,
    output_dir: str,
    registry: DataFrame | None = None,
    arrivals: Sequence[str] | None = None,
) -> DataFrame:
    """Publish ``arrivals`` (default: all releases in load order) and return all stored diffs.

    A release that arrives out of order also replaces its successor's diff, so every release ends
    up compared with its immediate predecessor. Other outputs are left unchanged.
    """
    spark = streets.sparkSession
    layout = OutputLayout(output_dir)
    publisher = Publisher(streets, addresses, layout, registry)
    known_releases = set(list_archived_releases(spark, layout.archives))
    outputs: list[Output] = []
    for release in (
        collect_arrival_order(streets, addresses) if arrivals is None else arrivals
    ):
        outputs += publisher.outputs_of(
            release, previous_release(known_releases, release)
        )
        if successor := min(
            (other for other in known_releases if other > release), default=None
        ):
            outputs.append(Output("diff", successor, release))
        known_releases.add(release)
    # Republishing two adjacent releases schedules their diff twice; keep only the last occurrence.
    last_index = {output: index for index, output in enumerate(outputs)}
    publisher.publish(sorted(last_index, key=last_index.get))
    return read_stored_diffs(spark, output_dir)
