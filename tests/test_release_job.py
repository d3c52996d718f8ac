"""End-to-end tests for the release job, from synthetic CSV dumps to published outputs."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from doorplate.cli import main
from doorplate.errors import DeliveryError, InvalidReleaseError
from doorplate.plans.ingest import ingest_release, read_ingested_rows
from doorplate.plans.inventory import catalog_folders, validate_delivery
from doorplate.plans.load import load_release
from doorplate.plans.release import process_delivery, process_release
from doorplate.queries import streams
from doorplate.sources.csv_input import Dialect
from doorplate.sources.delivery import ADDRESSES, STREETS, list_complete_releases
from doorplate.sources.tables import read_release, read_table
from tests.builders import collect_sorted_rows, list_visible_files
from tests.event_log import measured

OLD, NEW = "20240101", "20240201"
ADDRESS_HEADER = "CODICE_COMUNE;CODICE_ISTAT;COORD_X_COMUNE;COORD_Y_COMUNE"
FILES = {
    f"INDIR_ITA_{OLD}.csv": f'{ADDRESS_HEADER};PIANO\nA001;001001;7,1;45,1;02\nA001;"cut',
    f"STRAD_ITA_{OLD}.csv": (
        "CODICE_COMUNE;CODICE_ISTAT;TOTALE_ACCESSI;METRI\nA001;001001;+4;12.5\nA001;000001;4.0;7\n"
    ),
    f"INDIR_ITA_{NEW}.csv": (
        'COORD_Y_COMUNE,COORD_X_COMUNE,CODICE_ISTAT,CODICE_COMUNE\n"45,1","7,1",001001,A001\n'
        '\n"","",002002,B002\n,,002002,B002\n'
    ),
    f"STRAD_ITA_{NEW}.csv": "CODICE_ISTAT,CODICE_COMUNE\n001001,A001\n",
    "INDIR_ITA_20240301.csv": ADDRESS_HEADER,
    "INDIR_ITA_20240401.csv": "CODICE_COMUNE;CODICE_ISTAT;COORD_X_COMUNE",
    "STRAD_ITA_20240401.csv": "CODICE_COMUNE;CODICE_ISTAT",
    "INDIR_ITA_20240501.csv": ADDRESS_HEADER,
    "STRAD_ITA_20240501.csv": "",
    "registry.csv": "CODISTAT,DENOMINAZIONE_IT,SIGLAPROVINCIA\n001001,Alfa,NA\n",
}


@pytest.fixture
def delivery(tmp_path):
    folder = tmp_path / "delivery"
    folder.mkdir()
    for name, text in FILES.items():
        (folder / name).write_text(text)
    return folder


@pytest.fixture
def output(tmp_path):
    return tmp_path / "output"


def list_published_files(output_dir):
    return sorted(
        name for name in list_visible_files(output_dir) if not name.endswith(".parquet")
    )


def test_processes_two_releases_and_reruns_one_in_isolation(spark, delivery, output):
    folders = (str(delivery), str(output))
    assert process_release(spark, OLD, *folders).comparison is None
    assert list_published_files(output) == [
        f"metadata/stats_{OLD}.json",
        f"report/report_comuni_{OLD}.csv",
    ]

    result = process_release(spark, NEW, *folders, str(delivery / "registry.csv"))
    assert collect_sorted_rows(
        result.stats, "tot_comuni", "tot_civici", "tot_civici_con_coord"
    ) == [(2, 3, 1)]
    assert collect_sorted_rows(result.comparison.means, "vecchia", "nuova") == [
        (1.0, 1.5),
        (2.0, 1.0),
    ]
    assert (
        "tot_strade,2,1,-1"
        in (output / f"comparisons/diff_{NEW}_vs_{OLD}.csv").read_text()
    )
    ranking_path = output / f"report/comuni_con_civici_georeferenziati_{NEW}.csv"
    assert ranking_path.read_text().splitlines()[1:] == ["Alfa,NA,001001,001001,1"]

    files_before = list_visible_files(output)
    (delivery / f"INDIR_ITA_{OLD}.csv").write_text(ADDRESS_HEADER)
    assert collect_sorted_rows(
        process_release(spark, OLD, *folders).stats, "tot_civici"
    ) == [(0,)]
    changed_files = {
        name for name, _ in list_visible_files(output).items() ^ files_before.items()
    }
    assert changed_files and not any(NEW in name for name in changed_files)
    assert set(
        collect_sorted_rows(
            read_ingested_rows(spark, str(output), ADDRESSES), "release_id"
        )
    ) == {(NEW,)}


def test_processes_full_delivery_and_compares_with_later_release(
    spark, delivery, output
):
    totals = process_delivery(spark, str(delivery), str(output)).filter(
        "metrica = 'tot_civici'"
    )
    assert collect_sorted_rows(totals.drop("metrica")) == [
        (None, OLD, None, 1, None),
        (OLD, NEW, 1, 3, 2),
    ]
    process_release(spark, OLD, str(delivery), str(output), earlier_only=False)
    assert f"comparisons/diff_{OLD}_vs_{NEW}.csv" in list_published_files(output)


@pytest.mark.parametrize(
    ("release", "registry", "error", "message"),
    [
        ("20240230", None, InvalidReleaseError, "not a date"),
        ("../../x", None, InvalidReleaseError, "not a date"),
        ("20240301", None, DeliveryError, "STRAD_ITA_20240301.csv is missing"),
        ("20240401", None, DeliveryError, "lacks the columns COORD_Y_COMUNE"),
        ("20240501", None, DeliveryError, "is empty"),
        (OLD, "absent.csv", DeliveryError, "absent.csv is missing"),
    ],
)
def test_invalid_input_raises_without_writing_output(
    spark, delivery, output, release, registry, error, message
):
    with pytest.raises(error, match=message):
        process_release(spark, release, str(delivery), str(output), registry)
    assert not output.exists()


def test_ingestion_writes_tables_and_rejected_lines(spark, delivery, output):
    ingest_release(spark, OLD, str(delivery), str(output), compression="uncompressed")

    def read_output(relative_path):
        return read_release(spark, str(output / relative_path), OLD)

    assert collect_sorted_rows(read_output("tables/addresses").drop("row_ord")) == [
        (OLD, "A001", "001001", "7,1", "45,1", "02")
    ]
    street_rows = [
        row[3:] for row in collect_sorted_rows(read_output("tables/streets"))
    ]
    assert street_rows == [("001001", 4, 12.5), ("000001", None, 7.0)]
    assert collect_sorted_rows(
        read_ingested_rows(spark, str(output), STREETS), "odonimo"
    ) == [(None,), (None,)]
    rejected_rows = collect_sorted_rows(
        read_output("rejected/addresses"), "file_name", "line_text"
    )
    assert rejected_rows == [(f"INDIR_ITA_{OLD}.csv", 'A001;"cut')]
    for path in (output / "tables").rglob("*.parquet"):
        assert (
            pq.read_metadata(path).row_group(0).column(0).compression == "UNCOMPRESSED"
        )


def test_each_dump_is_read_once(spark, delivery, output, tmp_path):
    with measured(spark, tmp_path) as metrics:
        result = process_release(spark, OLD, str(delivery), str(output))
    assert metrics["text_lines"] == sum(
        len(FILES[name].splitlines()) for name in FILES if OLD in name
    )
    assert collect_sorted_rows(result.lines) == [
        (OLD, "addresses", 1, 1),
        (OLD, "streets", 2, 0),
    ]


def test_validation_and_ingestion_counts_match_for_custom_dialect(
    spark, delivery, output
):
    (delivery / f"INDIR_ITA_{OLD}.csv").write_text(
        ADDRESS_HEADER.replace(";", ":") + "\nA:::\nA:"
    )
    (delivery / f"STRAD_ITA_{OLD}.csv").write_text(
        'CODICE_COMUNE:"CODICE_ISTAT":"NOTE:VARIE"\nA:001001:"two\r\nlines"\n'
    )
    dialect = Dialect(":", multiline=True)
    validation = validate_delivery(spark, str(delivery), dialect).filter(
        f"release_id = '{OLD}'"
    )
    line_counts = process_release(
        spark, OLD, str(delivery), str(output), dialect=dialect
    ).lines
    expected = [(OLD, "addresses", 1, 1), (OLD, "streets", 1, 0)]
    assert (
        collect_sorted_rows(line_counts)
        == collect_sorted_rows(validation, *line_counts.columns)
        == expected
    )
    street = read_release(spark, str(output / "tables/streets"), OLD).first()
    assert street["note:varie"] == "two\r\nlines"


def test_reloading_release_does_not_duplicate_streamed_rows(
    spark, delivery, output, tmp_path
):
    data_dir = str(tmp_path / "data")
    job_dir = str(tmp_path / "job")
    ingest_release(spark, OLD, str(delivery), str(output))
    load_release(spark, OLD, str(output), data_dir)
    initial_rows = collect_sorted_rows(
        streams.stream_municipality_report(spark, data_dir, job_dir)
    )
    with pytest.raises(DeliveryError, match="already loaded"):
        load_release(spark, OLD, str(output), data_dir)
    assert (
        collect_sorted_rows(
            streams.stream_municipality_report(spark, data_dir, job_dir)
        )
        == initial_rows
    )
    assert (
        main(["load", OLD, "--output", str(output), "--data", data_dir, "--replace"])
        == 0
    )
    assert read_table(spark, data_dir, "streets").count() == 2


def test_loaded_releases_can_be_queried_and_streamed(spark, delivery, output, tmp_path):
    data_dir = str(tmp_path / "data")
    job_dir = str(tmp_path / "job")
    with pytest.raises(DeliveryError, match="not been ingested"):
        load_release(spark, OLD, str(output), data_dir)
    (delivery / f"INDIR_ITA_{OLD}.csv").write_text(
        f"{ADDRESS_HEADER};PROGRESSIVO_ACCESSO\nA001;;;;07\nA001;;;;x"
    )
    for release_id in (OLD, NEW):
        ingest_release(spark, release_id, str(delivery), str(output))
        load_release(spark, release_id, str(output), data_dir)
        report = streams.stream_municipality_report(spark, data_dir, job_dir)
    addresses = read_table(spark, data_dir, "addresses")
    assert collect_sorted_rows(addresses, "progressivo_accesso") == [(None,)] * 4 + [
        (7,)
    ]
    assert collect_sorted_rows(report) == [
        (OLD, "A001", 2, 2, 0, "001001"),
        (NEW, "A001", 1, 1, 1, "001001"),
        (NEW, "B002", 0, 2, 0, ""),
    ]


def test_inventory_reports_file_and_release_status(spark, delivery, output):
    assert list_complete_releases(spark, str(delivery)) == [OLD, NEW]
    results_by_file = {
        row[0]: row[3:]
        for row in collect_sorted_rows(validate_delivery(spark, str(delivery)))
    }
    assert results_by_file[f"INDIR_ITA_{OLD}.csv"] == ("ready", 1, 0, 1)
    assert results_by_file[f"INDIR_ITA_{NEW}.csv"] == ("ready", 3, 1, 0)
    assert results_by_file["INDIR_ITA_20240501.csv"] == ("unpaired", 0, 0, 0)
    assert results_by_file["STRAD_ITA_20240501.csv"] == ("empty", None, None, None)
    assert results_by_file["registry.csv"] == ("ignored", None, None, None)

    assert catalog_folders(spark, str(output), str(output)).isEmpty()
    ingest_release(spark, OLD, str(delivery), str(output), kinds=[STREETS])
    assert collect_sorted_rows(catalog_folders(spark, str(delivery), str(output)))[
        :3
    ] == [
        (OLD, False, True, True, True),
        (NEW, False, True, True, False),
        ("20240301", False, True, False, False),
    ]


def test_cli_runs_process_report_compare_and_query(
    spark, delivery, output, sample_dir, capsys
):
    io_args = ["--input", str(delivery), "--output", str(output)]
    assert main(["process", "--release", "20240301", *io_args]) == 1
    assert "is missing" in capsys.readouterr().err
    assert main(["process", "--release", OLD, *io_args]) == 0

    codes = {"CODICE_COMUNE": ["A001", "A001"], "CODICE_ISTAT": [2002, 1001]}
    pq.write_table(pa.table(codes), delivery / f"STRAD_ITA_{NEW}.parquet")
    addresses = pa.table(
        codes | {"COORD_X_COMUNE": ["7", ""], "COORD_Y_COMUNE": ["45", "45"]}
    )
    pq.write_table(addresses, delivery / f"INDIR_ITA_{NEW}.parquet")
    assert main(["report", NEW, *io_args]) == 0
    assert (
        (output / f"report/report_comuni_{NEW}.csv")
        .read_text()
        .endswith("A001,2,2,1,2002\n")
    )

    registry_path = delivery / "latin.csv"
    report_path = output / "mine.csv"
    registry_path.write_text(
        FILES["registry.csv"].replace("Alfa", "Agliè"), encoding="latin-1"
    )
    registry_args = [
        "--registry",
        str(registry_path),
        "--registry-encoding",
        "ISO-8859-1",
    ]
    assert (
        main(
            ["report", NEW, *io_args, *registry_args, "--report-file", str(report_path)]
        )
        == 0
    )
    assert (
        main(["process", "--release", OLD, *io_args, *registry_args, "--multiline"])
        == 0
    )
    assert (
        "rejected_lines" in capsys.readouterr().out
        and "A001,2,2,1" in report_path.read_text()
    )
    for release_id in (OLD, NEW):
        ranking_path = (
            output / f"report/comuni_con_civici_georeferenziati_{release_id}.csv"
        )
        assert ranking_path.read_text().startswith("comune,")
    assert (
        "Agliè"
        in (output / f"report/comuni_con_civici_georeferenziati_{OLD}.csv").read_text()
    )

    assert main(["compare", OLD, NEW, "--output", str(output)]) == 0
    assert (
        "tot_civici,1,2,1"
        in (output / f"comparisons/diff_{NEW}_vs_{OLD}.csv").read_text()
    )
    assert main(["query", "release_row_counts", "--data", sample_dir]) == 0
    assert "uncoded_streets" in capsys.readouterr().out


def test_cli_handles_options_and_saves_results(
    spark, delivery, output, odd_dir, tmp_path
):
    def run_and_read_result(*args):
        save_dir = str(tmp_path / f"saved-{len(args)}-{args[0]}")
        assert main([*args, "--save", save_dir]) == 0
        return spark.read.parquet(save_dir)

    assert run_and_read_result("validate", "--input", str(delivery)).count() == len(
        FILES
    )
    data_args = ["--data", odd_dir, "--release", "20230615"]
    ranking = run_and_read_result(
        "query", "georef_ranking", "--output", str(output), *data_args
    )
    assert (
        set(collect_sorted_rows(ranking, "release_id")) == {("20230615",)}
        and len(list_published_files(output)) == 1
    )
    assert main(["query", "coverage_percent", *data_args]) == 1

    requests = {
        "request_id": [1, 2],
        "codice_comune": ["A001", None],
        "line": [None, "VIA ROMA"],
    }
    pq.write_table(pa.table(requests), tmp_path / "requests.parquet")
    geocoded = run_and_read_result(
        "geocode", str(tmp_path / "requests.parquet"), *data_args
    )
    assert collect_sorted_rows(geocoded, "request_id", "match_level") == [
        (1, "municipality"),
        (2, "none"),
    ]
