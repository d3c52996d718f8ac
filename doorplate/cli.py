"""Command-line interface with one subcommand per manual or scheduled job."""

import argparse
import inspect
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from doorplate.errors import InputError
from doorplate.operators.geocoding import geocode
from doorplate.operators.summary import coverage_percent
from doorplate.plans import inventory, publish
from doorplate.plans.compare import publish_comparison
from doorplate.plans.ingest import count_ingested_lines
from doorplate.plans.layout import OutputLayout
from doorplate.plans.load import load_release
from doorplate.plans.release import process_delivery, process_release
from doorplate.queries.index import all_queries
from doorplate.session import build_session
from doorplate.sources.converted import read_converted
from doorplate.sources.csv_input import Dialect
from doorplate.sources.delivery import read_registry
from doorplate.sources.tables import read_table

_MAX_DISPLAY_ROWS = 200


def _show_results(*results: DataFrame) -> None:
    for result in results:
        result.show(_MAX_DISPLAY_ROWS, truncate=False)


def _show_stats(stats: DataFrame) -> None:
    stats.join(coverage_percent(stats), "release_id").show(
        truncate=False, vertical=True
    )


def _save_or_show(result: DataFrame, args: argparse.Namespace) -> None:
    if args.save:
        result.write.parquet(args.save)
    else:
        _show_results(result)


def _get_dialect(args: argparse.Namespace) -> Dialect:
    return Dialect(args.separator, args.encoding, args.multiline)


def _get_registry_dialect(args: argparse.Namespace) -> Dialect:
    return Dialect(args.registry_separator, args.registry_encoding)


def _process(spark: SparkSession, args: argparse.Namespace) -> None:
    """Take one delivered release, or every complete one, from CSV dumps to all its outputs."""
    paths = (args.input, args.output, args.registry)
    options = {
        "dialect": _get_dialect(args),
        "compression": args.compression,
        "registry_dialect": _get_registry_dialect(args),
        "registry_code_width": args.code_width,
    }
    if args.release is None:
        _save_or_show(process_delivery(spark, *paths, **options), args)
        _show_results(
            count_ingested_lines(spark, args.output).orderBy(
                "release_id", "kind", ascending=False
            )
        )
        return
    processed = process_release(spark, args.release, *paths, **options)
    _show_stats(processed.stats)
    _show_results(processed.lines, *processed.comparison or ())
    if args.save:
        _save_or_show(processed.stats, args)


def _load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Add a processed release to the loaded tables that the queries read."""
    load_release(spark, args.release, args.output, args.data, replace=args.replace)


def _report(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the report, statistics and ranking of a release whose dumps are already Parquet."""
    streets, addresses = read_converted(spark, args.input, args.release)
    if args.registry:
        registry = read_registry(
            spark, args.registry, _get_registry_dialect(args), args.code_width
        )
        publish.publish_rankings(addresses, registry, args.output, [args.release])
    counts = publish.count_releases(streets, addresses, [args.release])
    if args.report_file:
        publish.save_report(counts, args.release, args.report_file)
    else:
        publish.publish_reports(counts, args.output)
    _show_stats(publish.publish_archives(counts, args.output))


def _compare(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compare any two releases archived in an output folder."""
    layout = OutputLayout(args.output)
    _show_results(
        *publish_comparison(
            spark, args.old, args.new, layout.archives, layout.comparisons
        )
    )


def _validate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Check a delivery folder without ingesting it."""
    files = inventory.validate_delivery(spark, args.input, _get_dialect(args))
    _save_or_show(files.orderBy("file_name"), args)


def _catalog(spark: SparkSession, args: argparse.Namespace) -> None:
    """List the releases that are delivered, ingested or archived."""
    _save_or_show(
        inventory.catalog_folders(spark, args.input, args.output).orderBy("release_id"),
        args,
    )


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a ready-made query on a folder of loaded tables."""
    query = all_queries()[args.name]
    query_params = inspect.signature(query).parameters
    options = {"output_dir": args.output} if "output_dir" in query_params else {}
    for flag, parameter in _QUERY_OPTIONS.items():
        if value := getattr(args, flag):
            if parameter not in query_params:
                raise InputError(f"the query {args.name} takes no --{flag}")
            options[parameter] = value
    _save_or_show(query(spark, args.data, **options), args)


def _geocode(spark: SparkSession, args: argparse.Namespace) -> None:
    """Find the positions of one-line addresses in a loaded release, by default the newest."""
    addresses = read_table(spark, args.data, "addresses")
    _save_or_show(
        geocode(spark.read.parquet(args.requests), addresses, args.release), args
    )


_QUERY_OPTIONS = {
    "release": "release_id",
    "registry": "registry_path",
    "old": "old",
    "new": "new",
}
_ARGUMENTS = {
    "release": {"help": "release id, YYYYMMDD"},
    "old": {"help": "id of the old release"},
    "new": {"help": "id of the new release"},
    "name": {
        "choices": sorted(all_queries()),
        "metavar": "name",
        "help": "one of: %(choices)s",
    },
    "requests": {"help": "Parquet table of request_id, codice_comune and line"},
    "--release": {"help": "only this release, YYYYMMDD"},
    "--old": {"help": "id of the old release of the one pair to compare"},
    "--new": {"help": "id of the new release of that pair"},
    "--input": {"required": True, "help": "folder of the delivered dumps"},
    "--data": {"required": True, "help": "folder of the loaded tables"},
    "--output": {
        "default": "output",
        "help": "folder of the outputs (default: %(default)s)",
    },
    "--registry": {
        "help": "registry of municipalities, CSV or Parquet; needed for the ranking"
    },
    "--code-width": {
        "type": int,
        "help": "pad the registry's codes with zeros to this width",
    },
    "--separator": {"help": "field separator; by default taken from each header"},
    "--encoding": {"default": "UTF-8", "help": "of the dumps (default: %(default)s)"},
    "--multiline": {
        "action": "store_true",
        "help": "quoted fields may hold line breaks",
    },
    "--registry-separator": {"help": "by default taken from the registry's header"},
    "--registry-encoding": {
        "default": "UTF-8",
        "help": "of the registry (default: %(default)s)",
    },
    "--report-file": {
        "help": "path of the report; by default it goes to the output folder"
    },
    "--replace": {
        "action": "store_true",
        "help": "load it again; streams must then start anew",
    },
    "--compression": {"default": "snappy", "help": "Parquet codec, or 'uncompressed'"},
    "--save": {
        "help": "new folder for the result as Parquet, instead of showing its first rows"
    },
}
_DIALECT_OPTIONS = "--separator --encoding --multiline"
_REGISTRY_OPTIONS = "--registry --registry-separator --registry-encoding --code-width"
_COMMANDS: dict[str, tuple[Callable[[SparkSession, argparse.Namespace], None], str]] = {
    "process": (
        _process,
        f"--release --input --output {_REGISTRY_OPTIONS} {_DIALECT_OPTIONS} --compression --save",
    ),
    "load": (_load, "release --output --data --replace"),
    "report": (_report, f"release --input --output --report-file {_REGISTRY_OPTIONS}"),
    "compare": (_compare, "old new --output"),
    "validate": (_validate, f"--input {_DIALECT_OPTIONS} --save"),
    "catalog": (_catalog, "--input --output --save"),
    "query": (_query, "name --data --output --release --registry --old --new --save"),
    "geocode": (_geocode, "requests --data --release --save"),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one subcommand and return the exit status."""
    parser = argparse.ArgumentParser(prog="doorplate")
    subparsers = parser.add_subparsers(required=True)
    for name, (handler, arguments) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for argument in arguments.split():
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    args = parser.parse_args(argv)
    try:
        args.run(SparkSession.getActiveSession() or build_session(), args)
    except InputError as error:
        print(f"doorplate: {error}", file=sys.stderr)
        return 1
    return 0
