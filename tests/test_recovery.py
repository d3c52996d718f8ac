"""Tests for how late-arriving data, reruns and failures affect stored outputs."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from doorplate.plans import extracts, master, publish
from doorplate.plans.backfill import backfill_releases
from doorplate.plans.compare import read_stored_diffs
from doorplate.plans.layout import OutputLayout
from doorplate.plans.publisher import Publisher
from doorplate.plans.resume import publish_missing_outputs, read_finished_releases
from doorplate.queries.definitions import load_sql_definition
from doorplate.queries.estimates import approx_distinct_addresses
from doorplate.sources.filesystem import FileSystem
from doorplate.sources.tables import (
    filter_releases,
    list_stored_releases,
    write_release,
)
from doorplate.sources.versioned import SnapshotTable
from tests.builders import (
    add_file,
    make_coordinates,
    collect_sorted_rows,
    table,
    list_visible_files,
)

JANUARY, FEBRUARY, MARCH = RELEASES = ("20240101", "20240201", "20240301")


class SimulatedCrash(Exception):
    pass


@pytest.fixture
def tables(spark):
    """Return the streets, addresses and registry DataFrames. Each release adds one address."""
    rows = [
        {"release_id": release, "codice_comune": "A001", "codice_istat": "001001"}
        | {
            "progressivo_accesso": address_id,
            "civico": release,
            **make_coordinates(12, 42),
        }
        for address_count, release in enumerate(RELEASES, start=1)
        for address_id in range(address_count)
    ]
    registry_df = table(
        spark, "registry", [{"codistat": "001001", "siglaprovincia": "NA"}]
    )
    return table(spark, "streets", rows), table(spark, "addresses", rows), registry_df


def list_changed_files(files_before, directory):
    """Return the files added, replaced or removed since the ``files_before`` snapshot."""
    return {
        path for path, _ in list_visible_files(directory).items() ^ files_before.items()
    }


def with_failing_column(df, column):
    return df.repartition(2).withColumn(
        column, F.raise_error(F.col(column)).cast("string")
    )


def test_late_release_replaces_only_next_release_diff(tables, tmp_path):
    streets_df, addresses_df, _ = tables
    backfill_releases(
        streets_df, addresses_df, str(tmp_path), arrivals=[JANUARY, MARCH]
    )
    files_before = list_visible_files(tmp_path)
    diffs_df = backfill_releases(
        streets_df, addresses_df, str(tmp_path), arrivals=[FEBRUARY]
    )
    assert collect_sorted_rows(
        diffs_df.filter("metrica = 'tot_civici'").drop("metrica")
    ) == [
        (JANUARY, FEBRUARY, 1, 2, 1),
        (FEBRUARY, MARCH, 2, 3, 1),
    ]
    assert list_changed_files(files_before, tmp_path) == {
        f"report/report_comuni_{FEBRUARY}.csv",
        f"metadata/stats_{FEBRUARY}.json",
        f"comparisons/diff_{FEBRUARY}_vs_{JANUARY}.csv",
        f"comparisons/diff_{MARCH}_vs_{FEBRUARY}.csv",
        f"comparisons/diff_{MARCH}_vs_{JANUARY}.csv",
    }


def test_compares_releases_across_scans_using_archive(spark, tables, tmp_path):
    publisher = Publisher(*tables[:2], OutputLayout(str(tmp_path)), releases_per_scan=2)
    outputs_per_release = map(publisher.outputs_of, RELEASES, [None, JANUARY, FEBRUARY])
    publisher.publish([output for outputs in outputs_per_release for output in outputs])
    diffs_df = read_stored_diffs(spark, str(tmp_path)).filter("metrica = 'tot_civici'")
    assert collect_sorted_rows(diffs_df, "vecchia", "nuova") == [(1, 2), (2, 3)]


@pytest.mark.parametrize("last_output", ["report", "ranking"])
def test_restart_writes_only_missing_outputs(spark, tables, tmp_path, last_output):
    def crash_after_last_output(output):
        if (output.release_id, output.kind) == (FEBRUARY, last_output):
            raise SimulatedCrash

    with pytest.raises(SimulatedCrash):
        publish_missing_outputs(
            *tables, str(tmp_path), "first", crash_after_last_output
        )
    files_before = list_visible_files(tmp_path)
    publish_missing_outputs(*tables, str(tmp_path), "second")
    assert list_changed_files(files_before, tmp_path).isdisjoint(files_before)
    assert collect_sorted_rows(read_finished_releases(spark, str(tmp_path))) == [
        (JANUARY, 1, 1, 1, 0, "first"),
        (FEBRUARY, 1, 2, 1, 5, "second"),
        (MARCH, 1, 3, 1, 5, "second"),
    ]


def test_failed_stage_and_truncated_archive_do_not_count_as_finished(
    spark, tables, tmp_path
):
    streets_df, addresses_df, registry_df = tables
    with pytest.raises(Exception, match="USER_RAISED"):
        failing_df = with_failing_column(registry_df, "siglaprovincia")
        publish_missing_outputs(
            streets_df, addresses_df, failing_df, str(tmp_path), "first"
        )
    archive = f"metadata/stats_{JANUARY}.json"
    assert sorted(list_visible_files(tmp_path)) == [
        archive,
        f"report/report_comuni_{JANUARY}.csv",
    ]

    # Simulate a partial write with a truncated copy of January's archive.
    (tmp_path / f"metadata/stats_{FEBRUARY}.json").write_text(
        (tmp_path / archive).read_text()[:99]
    )
    publish_missing_outputs(*tables, str(tmp_path), "second")
    finished_df = read_finished_releases(spark, str(tmp_path))
    assert collect_sorted_rows(finished_df, "archived_civici", "finished_by") == [
        (n, "second") for n in (1, 2, 3)
    ]


def test_master_merge_handles_failure_rerun_and_late_release(spark, tables, tmp_path):
    addresses_df = tables[1]
    output_dir = str(tmp_path)

    def read_master_rows():
        master_df = master.get_master_table(spark, output_dir).read()
        return collect_sorted_rows(
            master_df, "progressivo_accesso", "civico", "first_release", "releases_seen"
        )

    master.merge_release(addresses_df, FEBRUARY, output_dir)
    with pytest.raises(PySparkException):
        master.merge_release(
            with_failing_column(addresses_df, "civico"), JANUARY, output_dir
        )
    assert read_master_rows() == [
        (0, FEBRUARY, FEBRUARY, 1),
        (1, FEBRUARY, FEBRUARY, 1),
    ]

    for release in (JANUARY, FEBRUARY, JANUARY):
        master.merge_release(addresses_df, release, output_dir)
    assert read_master_rows() == [(0, FEBRUARY, JANUARY, 2), (1, FEBRUARY, FEBRUARY, 1)]


def test_run_removes_only_its_own_old_snapshots(spark, tmp_path):
    for run in range(2):
        snapshot_table = SnapshotTable(spark, str(tmp_path), "id bigint")
        for _ in range(3):
            snapshot_table.replace(spark.range(run, run + 1))
    assert collect_sorted_rows(snapshot_table.read()) == [(1,)]
    assert sorted(int(path.stem[1:11]) for path in tmp_path.rglob("v0*")) == [
        2,
        3,
        5,
        6,
    ]


def test_reexport_overwrites_only_input_release_partitions(tables, tmp_path):
    _, addresses_df, registry_df = tables
    exported_df = extracts.export_address_points(
        addresses_df, registry_df, str(tmp_path)
    )
    first_row = collect_sorted_rows(
        exported_df, "release_id", "provincia", "codice_istat"
    )[0]
    assert first_row == (JANUARY, "NA", "001001")
    files_before = list_visible_files(tmp_path)

    no_coords_df = filter_releases(addresses_df, [MARCH]).withColumn(
        "coord_x_comune", F.lit("")
    )
    reexport_df = filter_releases(addresses_df, [FEBRUARY]).union(no_coords_df)
    extracts.export_address_points(reexport_df, registry_df.limit(0), str(tmp_path))
    assert not any(
        JANUARY in path for path in list_changed_files(files_before, tmp_path)
    )
    assert {path.rpartition("/")[0] for path in list_visible_files(tmp_path)} == {
        f"address_points/release_id={JANUARY}/provincia=NA",
        f"address_points/release_id={FEBRUARY}/provincia=unknown",
    }


def test_dropped_duplicates_reference_retained_row(spark, tmp_path):
    rows = [
        {"progressivo_accesso": id_, "odonimo": "VIA"}
        for id_ in (5, 6, 5, None, None, 5)
    ]
    deduplicated_df = extracts.deduplicate_addresses(
        table(spark, "addresses", rows), str(tmp_path)
    )
    assert collect_sorted_rows(deduplicated_df, "row_ord", "copies", "odonimo") == [
        (1, 3, "VIA"),
        *((row_ord, 1, "VIA") for row_ord in (2, 4, 5)),
    ]
    dropped_df = spark.read.parquet(str(tmp_path / "dropped_addresses"))
    assert collect_sorted_rows(dropped_df, "row_ord", "kept_row_ord") == [
        (3, 1),
        (6, 1),
    ]


def test_refreshes_only_changed_municipalities(spark, tmp_path):
    release_codes = {
        JANUARY: ["same", "grown", "gone"],
        FEBRUARY: ["same", "grown", "grown", "new"],
    }
    rows = [
        {"release_id": id_, "codice_comune": code}
        for id_ in release_codes
        for code in release_codes[id_]
    ]
    extracts.refresh_municipalities(table(spark, "addresses", rows), str(tmp_path))

    def read_municipality_codes(table_name):
        partition_dir = tmp_path / table_name / f"release_id={FEBRUARY}"
        return [
            code
            for (code,) in collect_sorted_rows(
                spark.read.parquet(str(partition_dir)), "codice_comune"
            )
        ]

    assert read_municipality_codes("refreshed_addresses") == ["grown", "grown", "new"]
    assert read_municipality_codes("deleted_municipalities") == ["gone"]


def test_recomputes_sketches_only_for_releases_with_changed_files(spark, tmp_path):
    def append_and_estimate(release, address_ids):
        rows = [
            {"release_id": release, "progressivo_accesso": id_} for id_ in address_ids
        ]
        add_file(tmp_path, "addresses", rows)
        return collect_sorted_rows(
            approx_distinct_addresses(spark, str(tmp_path), str(tmp_path / "out"))
        )

    append_and_estimate(JANUARY, range(10))
    files_before = list_visible_files(tmp_path / "out")
    assert append_and_estimate(MARCH, range(5, 15)) == [
        (JANUARY, 10, 10, 10),
        (MARCH, 10, 10, 15),
    ]
    assert append_and_estimate(MARCH, range(10, 20)) == [
        (JANUARY, 10, 10, 10),
        (MARCH, 20, 15, 20),
    ]
    (tmp_path / "addresses.parquet" / "3.parquet").unlink()
    assert append_and_estimate(FEBRUARY, [])[-1] == (MARCH, 10, 10, 15)
    assert not any(
        JANUARY in path for path in list_changed_files(files_before, tmp_path / "out")
    )


def test_failed_overwrite_preserves_existing_outputs(
    spark, tables, tmp_path, monkeypatch
):
    streets_df, addresses_df, _ = tables
    publisher = Publisher(streets_df, addresses_df, OutputLayout(str(tmp_path)))
    table_path = str(tmp_path / "table")
    backfill_releases(
        streets_df, addresses_df, str(tmp_path), arrivals=[JANUARY, FEBRUARY, MARCH]
    )
    write_release(streets_df, table_path, MARCH)
    files_before = list_visible_files(tmp_path)
    original_move = FileSystem._move

    def fail_on_staging_move(filesystem, source, destination):
        if "_staging" in source:
            raise SimulatedCrash
        original_move(filesystem, source, destination)

    monkeypatch.setattr(FileSystem, "_move", fail_on_staging_move)
    for output in publisher.outputs_of(MARCH, JANUARY):
        with pytest.raises(SimulatedCrash):
            publisher.publish([output])
    with pytest.raises(SimulatedCrash):
        write_release(addresses_df, table_path, MARCH)
    assert list_visible_files(tmp_path) == files_before


def test_restores_partition_backup_after_interrupted_overwrite(spark, tables, tmp_path):
    write_release(tables[0], str(tmp_path / "_replacing"), JANUARY)
    write_release(tables[0], str(tmp_path), MARCH)
    assert list_stored_releases(spark, str(tmp_path)) == [JANUARY, MARCH]


def test_clean_and_quarantined_rows_reconcile_and_are_overwritten_on_rerun(
    spark, tmp_path
):
    def build_input_row(release, id_, code="a001 ", **fields):
        return {
            "release_id": release,
            "progressivo_accesso": id_,
            "codice_comune": code,
            **fields,
        }

    rows = [
        build_input_row(JANUARY, 1, **make_coordinates(42, 12)),
        build_input_row(MARCH, 1, odonimo="VIA"),
    ]
    streets_df = table(spark, "streets", [])
    output_dir = str(tmp_path)
    dirty_df = table(
        spark,
        "addresses",
        [*rows, build_input_row(MARCH, 1), build_input_row(MARCH, 2, " ")],
    )
    assert extracts.publish_clean_release(dirty_df, streets_df, output_dir).count() == 2
    quarantine_df = spark.read.parquet(f"{output_dir}/quarantined_addresses")
    assert collect_sorted_rows(quarantine_df, "row_ord", "codice_comune", "reason") == [
        (3, "a001 ", "repeated_id"),
        (4, " ", "no_municipality"),
    ]

    files_before = list_visible_files(tmp_path)
    clean_df = extracts.publish_clean_release(
        table(spark, "addresses", rows), streets_df, output_dir, MARCH
    )
    clean_rows = collect_sorted_rows(
        clean_df, "codice_comune", "odonimo", "position_source", "lon"
    )
    assert clean_rows == [("A001", "VIA", "earlier", 12)]
    assert list_stored_releases(spark, f"{output_dir}/quarantined_addresses") == []
    assert not any(
        JANUARY in path for path in list_changed_files(files_before, tmp_path)
    )
