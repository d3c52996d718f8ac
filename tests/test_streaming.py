"""The streaming jobs give the batch result for any order and batching, and across stops."""

from datetime import timedelta

import pytest

from doorplate.queries import streams
from doorplate.queries.definitions import load_sql_definition
from doorplate.queries.index import all_queries
from doorplate.sources.tables import TABLE_SCHEMAS
from doorplate.streaming.base import stream_table
from doorplate.streaming.counts import HourlyLoadMetricsJob
from doorplate.streaming.georef_changes import GeorefChangesJob
from doorplate.streaming.ingest import DumpIngestJob
from doorplate.streaming.matching import AddressDeduplicationJob
from tests.builders import LOADED_AT, add_file, make_coordinates, collect_sorted_rows
from tests.event_log import measured
from tests.odd_tables import generate_edge_case_tables
from tests.sql_check import assert_matches_sql

STREAMED_TABLES = ("addresses", "streets", "dump_lines")
STREAMING_JOBS = [name for name in all_queries() if name.startswith("stream_")]


def delete_last_commit(job_folder):
    """Leaves the job as after a stop between storing a batch and noting that it was stored."""
    commits = job_folder / "progress" / "commits"
    last = max(int(path.name) for path in commits.glob("[0-9]*"))
    (commits / str(last)).unlink()
    (commits / f".{last}.crc").unlink(missing_ok=True)


def test_an_earlier_row_can_take_back_a_gain(spark, tmp_path):
    def deliver(row_ord, release, position):
        row = {
            "row_ord": row_ord,
            "release_id": release,
            "progressivo_accesso": 1,
            **position,
        }
        add_file(tmp_path, "addresses", [row])

    def changes():
        return collect_sorted_rows(
            streams.stream_georef_changes(spark, str(tmp_path), str(tmp_path / "job"))
        )

    deliver(1, "20240101", {})
    deliver(9, "20240301", make_coordinates(12, 42))
    assert changes() == [(1, 1, 0, "20240301", True)]
    deliver(8, "20240301", {})
    assert changes() == []
    deliver(20, "20240201", make_coordinates(12, 42))
    assert changes() == [(1, 1, 1, "20240301", False)]


def test_a_row_delivered_again_is_stored_once_even_without_a_code(spark, tmp_path):
    for _ in range(2):
        add_file(
            tmp_path,
            "addresses",
            [{"civico": "1"}, {"civico": "1"}, {"esponente": "1"}],
        )
    job = AddressDeduplicationJob(spark, str(tmp_path / "job"))
    assert job.result().isEmpty()
    job.catch_up(stream_table(spark, str(tmp_path), "addresses", max_files_per_batch=1))
    assert collect_sorted_rows(job.rows.read(), "civico", "esponente") == [
        (None, "1"),
        ("1", None),
    ]


def test_the_ranking_keeps_counting_while_the_registry_is_empty(spark, tmp_path):
    row = {"codice_istat": "001001", **make_coordinates(12, 42)}
    for registry, expected in (([], []), ([{"codistat": "001001"}], [(2,)])):
        add_file(tmp_path, "registry", registry)
        add_file(tmp_path, "addresses", [row])
        ranking = streams.stream_georef_ranking(
            spark, str(tmp_path), str(tmp_path / "job")
        )
        assert collect_sorted_rows(ranking, "civici_georeferenziati") == expected


def test_the_quarantine_keeps_the_text_of_malformed_lines(spark, odd_dir, tmp_path):
    lines = streams.stream_dump_ingest(spark, odd_dir, str(tmp_path))
    rejected = {
        line_ord
        for (line_ord,) in collect_sorted_rows(lines.filter("NOT accepted"), "line_ord")
    }
    expected = [
        row
        for row in generate_edge_case_tables()["dump_lines"]
        if row["line_ord"] in rejected
    ]
    quarantined = collect_sorted_rows(DumpIngestJob(spark, str(tmp_path)).quarantine())
    assert rejected and quarantined == sorted(tuple(row.values()) for row in expected)


def test_a_running_job_picks_up_new_files(spark, tmp_path):
    add_file(tmp_path, "addresses", [{}])
    job = HourlyLoadMetricsJob(spark, str(tmp_path / "job"))
    running = job.start(
        stream_table(spark, str(tmp_path), "addresses"), every="100 milliseconds"
    )
    try:
        running.processAllAvailable()
        assert collect_sorted_rows(job.result(), "address_rows") == [(1,)]
        add_file(tmp_path, "addresses", [{}, {}])
        running.processAllAvailable()
        assert collect_sorted_rows(job.result(), "address_rows") == [(3,)]
    finally:
        running.stop()


@pytest.mark.parametrize(
    "query",
    [
        streams.stream_georef_changes,
        streams.stream_distinct_addresses,
        streams.stream_address_street_join,
        streams.stream_load_windows,
    ],
)
def test_a_small_batch_after_a_long_history_costs_little(spark, tmp_path, query):
    def deliver(ids, **columns):
        rows = [
            {
                "row_ord": n + len(ids) * 10**6,
                "progressivo_accesso": n,
                "progressivo_nazionale": n,
            }
            | {"loaded_at": LOADED_AT + timedelta(minutes=n), **columns}
            for n in ids
        ]
        for table in ("addresses", "streets"):
            add_file(tmp_path, table, rows)

    deliver(range(200_000))
    query(spark, str(tmp_path), str(tmp_path / "job"))
    deliver([150_000, 150_001], **make_coordinates(12, 42))
    with measured(spark, tmp_path) as rows:
        result = query(spark, str(tmp_path), str(tmp_path / "job"))
    assert 0 < rows["read"] < 20_000 and 0 < rows["written"] <= 10
    for table in TABLE_SCHEMAS.keys() - {"addresses", "streets"}:
        add_file(tmp_path, table, [])
    assert_matches_sql(result, load_sql_definition(query.__name__), str(tmp_path))


def test_tracking_changes_keeps_one_fixed_row_per_address_and_release(spark, tmp_path):
    ids = [7] * 3000 + list(range(1000))
    add_file(tmp_path, "addresses", [{"progressivo_accesso": id_} for id_ in ids])
    job = GeorefChangesJob(spark, str(tmp_path / "job"))
    job.catch_up(stream_table(spark, str(tmp_path), "addresses"))
    assert collect_sorted_rows(job.sightings.read(), "progressivo_accesso") == [
        (n,) for n in range(1000)
    ]
    assert not (tmp_path / "job" / "progress" / "state").exists()
