"""Tests for the municipality report, statistics and ranking of a handwritten release."""

import json
from datetime import datetime

import pytest

from doorplate.operators.ranking import georef_ranking
from doorplate.operators.report import build_municipality_report
from doorplate.operators.summary import coverage_percent, release_stats
from doorplate.plans.publish import (
    count_releases,
    publish_archives,
    publish_rankings,
    publish_reports,
    read_published_reports,
)
from doorplate.queries import reports, steps
from doorplate.queries import steps
from doorplate.sources.delivery import read_registry
from tests.builders import RELEASE, collect_sorted_rows, table, list_visible_files

CODE_COLUMNS = ("codice_comune", "codice_istat")
STREETS = [
    ("A001", "001001"),
    ("A001", "001001"),
    ("A001", "000999"),
    ("B002", None),
    ("B002", "002002"),
    ("C003", "003003"),
    (None, "009009"),
    ("E005", "005005"),
]
ADDRESSES = [
    ("A001", "001001", "7,1", "45,1"),
    ("A001", "001001", "7,1", "45,1"),
    ("A001", "001001", " ", "45,2"),
    ("A001", "001001", "", "45,3"),
    ("A001", "000999", "7,4", "45,4"),
    ("B002", "002002", "abc", "0"),
    ("B002", "002002", "8,0", None),
    ("D004", "004004", "9,0", "44,0"),
    ("E005", "005005", None, None),
    (None, "001001", "7,5", "45,5"),
]


@pytest.fixture
def streets(spark):
    return table(spark, "streets", [dict(zip(CODE_COLUMNS, row)) for row in STREETS])


@pytest.fixture
def addresses(spark):
    columns = (*CODE_COLUMNS, "coord_x_comune", "coord_y_comune")
    return table(spark, "addresses", [dict(zip(columns, row)) for row in ADDRESSES])


def test_writes_municipality_report_csv(streets, addresses, tmp_path):
    publish_reports(
        count_releases(streets.repartition(5), addresses.repartition(3)), str(tmp_path)
    )
    assert (tmp_path / f"report/report_comuni_{RELEASE}.csv").read_bytes() == (
        b"CODICE_COMUNE,num_strade,num_civici,num_civici_con_coord,CODICE_ISTAT\n"
        b"A001,3,5,4,001001\n"
        b"B002,2,2,1,\n"
        b"C003,1,0,0,003003\n"
        b"D004,0,1,1,\n"
        b"E005,1,1,0,005005\n"
    )


def test_report_csv_round_trips_edge_case_codes(spark, addresses, tmp_path):
    codes = [
        "",
        " ",
        "a,b",
        'q"q',
        '"',
        "two\nlines",
        "cr\rcr",
        "crlf\r\nx",
        "\\",
        "#1",
        "NA",
        "È",
    ]
    streets = table(
        spark, "streets", [dict.fromkeys(CODE_COLUMNS, code) for code in codes]
    )
    report = publish_reports(count_releases(streets, addresses), str(tmp_path))
    assert collect_sorted_rows(
        read_published_reports(spark, str(tmp_path))
    ) == collect_sorted_rows(report)


def test_writes_stats_archive_json(streets, addresses, tmp_path):
    publish_archives(
        count_releases(streets, addresses), str(tmp_path), datetime(2024, 2, 3), 500
    )
    document = json.loads((tmp_path / f"metadata/stats_{RELEASE}.json").read_text())
    expected = {
        "data_rilascio": RELEASE,
        "data_elaborazione": "2024-02-03T00:00:00.000000",
        "chunk_size_usato": 500,
        "file_input": {
            "indirizzi": f"INDIR_ITA_{RELEASE}.parquet",
            "strade": f"STRAD_ITA_{RELEASE}.parquet",
        },
        "statistiche": {
            "tot_comuni": 5,
            "tot_strade": 7,
            "tot_civici": 9,
            "tot_civici_con_coord": 6,
            "comuni_con_civici_georef": 3,
            "strade_per_comune": {"media": 1.75, "mediana": 1.5, "min": 1, "max": 3},
            "civici_per_comune": {"media": 2.25, "mediana": 1.5, "min": 1, "max": 5},
        },
    }
    assert json.dumps(document) == json.dumps(expected)


def test_release_without_addresses_has_zero_address_stats_and_null_coverage(
    streets, addresses
):
    stats = release_stats(build_municipality_report(streets, addresses.limit(0)))
    metric_columns = (
        "tot_comuni",
        "civici_media",
        "civici_mediana",
        "civici_min",
        "civici_max",
    )
    assert collect_sorted_rows(stats, *metric_columns) == [(4, 0.0, 0.0, 0, 0)]
    assert collect_sorted_rows(coverage_percent(stats)) == [(RELEASE, None, 0.0)]


def test_empty_release_has_header_only_report_and_zero_stats(
    streets, addresses, tmp_path
):
    counts = count_releases(streets, addresses, ["20200202"])
    publish_reports(counts, str(tmp_path))
    assert list(list_visible_files(tmp_path)) == ["report/report_comuni_20200202.csv"]
    assert (tmp_path / "report/report_comuni_20200202.csv").read_text().count("\n") == 1
    assert collect_sorted_rows(release_stats(counts)) == [("20200202", *[0] * 13)]


def test_writes_ranking_from_csv_registry(spark, addresses, tmp_path):
    registry_path = tmp_path / "registry.csv"
    registry_path.write_text(
        '"CODISTAT","DENOMINAZIONE_IT","SIGLAPROVINCIA"\n'
        "001001,Alfa,AA\n"
        "002002,Città Beta,NA\n"
        '002002,"Beta, ""vecchia""",BB\n'
        "003003,Gamma,CC\n"
    )
    publish_rankings(addresses, read_registry(spark, str(registry_path)), str(tmp_path))
    assert (
        tmp_path / f"report/comuni_con_civici_georeferenziati_{RELEASE}.csv"
    ).read_text() == (
        "comune,provincia,CODISTAT,CODICE_ISTAT,civici_georeferenziati\n"
        "Alfa,AA,001001,001001,2\n"
        "Alfa,AA,001001,001001,1\n"
        '"Beta, ""vecchia""",BB,002002,002002,1\n'
        "Città Beta,NA,002002,002002,1\n"
    )


def test_ranking_join_key_preserves_leading_zeros(spark, addresses):
    assert georef_ranking(
        addresses, table(spark, "registry", [{"codistat": "1001"}])
    ).isEmpty()


def test_output_files_are_sorted_for_every_release(spark, samples, tmp_path):
    data_dir = str(samples / "sf0.01")
    reports.municipality_report(spark, data_dir, str(tmp_path))
    reports.georef_ranking(spark, data_dir, str(tmp_path))
    files = list_visible_files(tmp_path)
    assert len(files) == 2 * steps.release_totals(spark, data_dir).count()
    for name in files:
        rows = [
            line.split(",") for line in (tmp_path / name).read_text().splitlines()[1:]
        ]
        sort_keys = [
            row[0] if "report_comuni" in name else -int(row[-1]) for row in rows
        ]
        assert len(sort_keys) > 1 and sort_keys == sorted(sort_keys)


def test_rearchiving_release_updates_only_its_processing_timestamp(
    spark, odd_dir, tmp_path
):
    initial_stats = reports.release_stats(spark, odd_dir, str(tmp_path)).filter(
        "release_id = '20230615'"
    )
    old_row = initial_stats.first().asDict()
    files_before = list_visible_files(tmp_path)
    [new_row] = reports.release_stats(
        spark, odd_dir, str(tmp_path), "20230615"
    ).collect()
    assert [column for column in old_row if old_row[column] != new_row[column]] == [
        "data_elaborazione"
    ]
    changed_files = {
        name for name, _ in list_visible_files(tmp_path).items() ^ files_before.items()
    }
    assert changed_files == {"metadata/stats_20230615.json"}


def test_json_documents_match_release_stats(spark, odd_dir):
    stats_by_release = {
        row.release_id: row for row in steps.stamp_provenance(spark, odd_dir).collect()
    }
    for name, text in steps.stats_document(spark, odd_dir).collect():
        document = json.loads(text)
        row = stats_by_release.pop(document["data_rilascio"])
        assert name == f"stats_{row.release_id}.json"
        assert document["statistiche"]["tot_civici"] == row.tot_civici
        assert document["chunk_size_usato"] is None
        assert datetime.fromisoformat(document["data_elaborazione"])
    assert not stats_by_release


def test_reports_and_rankings_use_published_sort_order(spark, odd_dir):
    report_keys = [
        (row.release_id, row.codice_comune)
        for row in steps.sort_report(spark, odd_dir).collect()
    ]
    assert len(report_keys) > 50 and report_keys == sorted(report_keys)
    ranking_rows = steps.sort_ranking(spark, odd_dir).collect()
    ranking_keys = [
        (row.release_id, -row.civici_georeferenziati) for row in ranking_rows
    ]
    assert len(ranking_keys) > 50 and ranking_keys == sorted(ranking_keys)
