"""Tests for comparing archived releases."""

import json

import pytest

from doorplate.errors import ArchiveError
from doorplate.operators.catalog import previous_release
from doorplate.operators.comparison import release_history
from doorplate.operators.documents import parse_stats, parse_valid_stats
from doorplate.plans.compare import (
    compare_releases,
    publish_comparison,
    publish_latest_diff,
)
from doorplate.schemas import METRICS
from doorplate.sources.archives import read_documents
from tests.builders import collect_sorted_rows, table
from tests.odd_tables import generate_edge_case_tables

# National totals for four real releases, in METRICS order, and the deltas between them.
EXPECTED_TOTALS = {
    "20250128": (7891, 1212812, 26713472, 1107125, 1377),
    "20251010": (7893, 1214312, 27949315, 1518371, 1564),
    "20251104": (7893, 1214421, 27956698, 1725758, 1436),
    "20251202": (7893, 1214574, 27964626, 3007979, 1733),
}
EXPECTED_DELTAS = {
    "20251010": (2, 1500, 1235843, 411246, 187),
    "20251104": (0, 109, 7383, 207387, -128),
    "20251202": (0, 153, 7928, 1282221, 297),
}


@pytest.fixture
def archive(tmp_path):
    archive_dir = tmp_path / "metadata"
    archive_dir.mkdir()
    for index, (release, totals) in enumerate(EXPECTED_TOTALS.items()):
        stats = dict(zip(METRICS, totals), strade_per_comune={"media": index + 0.5})
        text = json.dumps({"statistiche": stats}, indent=2 if index % 2 else None)
        (archive_dir / f"stats_{release}.json").write_text(text)
    return archive_dir


def test_comparison_writes_diff_csv(spark, archive, tmp_path):
    comparison = publish_comparison(
        spark, "20251010", "20251104", str(archive), str(tmp_path)
    )
    assert (tmp_path / "diff_20251104_vs_20251010.csv").read_bytes() == (
        b"metrica,vecchia,nuova,delta\r\n"
        b"tot_comuni,7893,7893,0\r\n"
        b"tot_strade,1214312,1214421,109\r\n"
        b"tot_civici,27949315,27956698,7383\r\n"
        b"tot_civici_con_coord,1518371,1725758,207387\r\n"
        b"comuni_con_civici_georef,1564,1436,-128\r\n"
    )
    assert collect_sorted_rows(comparison.means, "metrica", "vecchia", "nuova") == [
        ("civici_per_comune", None, None),
        ("strade_per_comune", 1.5, 2.5),
    ]


def test_history_contains_deltas_for_all_consecutive_releases(spark, archive):
    history = release_history(parse_valid_stats(read_documents(spark, str(archive))))
    expected = [
        (new, *change)
        for new, deltas in EXPECTED_DELTAS.items()
        for change in zip(METRICS, deltas)
    ]
    assert collect_sorted_rows(history, "new_release", "metrica", "delta") == sorted(
        expected
    )


def test_swapping_releases_negates_deltas(spark, archive):
    def collect_deltas(old, new):
        return collect_sorted_rows(
            compare_releases(spark, old, new, str(archive)).diff, "metrica", "delta"
        )

    forward = collect_deltas("20250128", "20251202")
    assert collect_deltas("20251202", "20250128") == [
        (metric, -delta) for metric, delta in forward
    ]
    assert collect_deltas("20251202", "20251202") == [
        (metric, 0) for metric in sorted(METRICS)
    ]


# The malformed documents are synthetic.
@pytest.mark.parametrize(
    ("text", "fault"),
    [
        (None, "missing"),
        ("", "unreadable"),
        ('{"statistiche"', "unreadable"),
        ("{}", "incomplete"),
    ],
)
def test_comparison_raises_on_invalid_archive(spark, archive, tmp_path, text, fault):
    if text is not None:
        (archive / "stats_20260101.json").write_text(text)
    with pytest.raises(ArchiveError, match=f"20260101.*{fault}"):
        publish_comparison(
            spark, "20251202", "20260101", str(archive), str(tmp_path / "out")
        )
    assert not (tmp_path / "out").exists()


def test_latest_diff_skips_corrupt_archives(spark, archive, tmp_path):
    (archive / "stats_20260101.json").touch()
    diff = publish_latest_diff(spark, str(archive), str(tmp_path))
    assert set(collect_sorted_rows(diff, "old_release", "new_release")) == {
        ("20251104", "20251202")
    }
    assert publish_latest_diff(spark, str(tmp_path / "none"), str(tmp_path)).isEmpty()


def test_file_and_table_sources_parse_identically(spark, tmp_path):
    documents = generate_edge_case_tables()["stats_archives"]
    for document in documents:
        (tmp_path / document["file_name"]).write_text(document["doc_text"])
    from_files = parse_stats(read_documents(spark, str(tmp_path)))
    assert collect_sorted_rows(from_files) == collect_sorted_rows(
        parse_stats(table(spark, "stats_archives", documents))
    )


@pytest.mark.parametrize(
    ("current", "earlier", "other"),
    [
        ("20251202", "20251104", "20251104"),
        ("20251010", "20250128", "20251202"),
        ("20250128", None, "20251202"),
    ],
)
def test_previous_release(current, earlier, other):
    assert previous_release(EXPECTED_TOTALS, current) == earlier
    assert previous_release(EXPECTED_TOTALS, current, earlier_only=False) == other
