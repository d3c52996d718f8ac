"""Tests that the geocoder matches a brute-force search and shuffles each request only once."""

import random
from statistics import median

import pytest

from doorplate.operators.geocoding import geocode
from doorplate.settings import MAX_BROADCAST_BYTES, MAX_TASK_ROWS
from doorplate.sources.tables import literal_table
from tests.builders import make_coordinates, collect_sorted_rows, table
from tests.event_log import measured


def run_geocoding(spark, addresses, queries):
    rows = [
        {
            "codice_comune": code,
            "odonimo": street,
            "civico": number,
            **make_coordinates(lon, 42),
        }
        for code, street, number, lon in addresses
    ]
    requests = [(id_, *query) for id_, query in enumerate(queries)]
    requests = literal_table(
        spark, requests, "request_id int, codice_comune string, line string"
    )
    result_df = geocode(requests, table(spark, "addresses", rows))
    return [
        row[1:]
        for row in collect_sorted_rows(
            result_df, "request_id", "match_level", "matches", "lon"
        )
    ]


def reference_geocode(addresses, code, line):
    candidates = [address[1:] for address in addresses if address[0] == code]
    prefix_matches = [
        street for street, _, _ in candidates if f"{line} ".startswith(f"{street} ")
    ]
    longest_match = max(prefix_matches, key=len, default=None)
    lons_by_level = {
        "address": [
            lon for street, number, lon in candidates if f"{street} {number}" == line
        ],
        "street": [lon for street, _, lon in candidates if street == longest_match],
        "municipality": [lon for _, _, lon in candidates],
    }
    matches = (
        (level, len(lons), median(lons))
        for level, lons in lons_by_level.items()
        if lons
    )
    return next(matches, ("none", 0, None))


@pytest.mark.parametrize("task_rows", [60, 1_000_000])
def test_handles_overlapping_name_prefixes_and_skewed_requests(
    spark, configure, task_rows
):
    configure(MAX_TASK_ROWS, task_rows)
    rng = random.Random(0)

    def make_random_text(max_words):
        # Synthetic words with characters that sort just before and just after the space.
        words = ["A", "B", "A!", "A\tB", "È", "1"]
        return " ".join(
            rng.choices(words, [8, 3, 1, 1, 1, 1], k=rng.randint(1, max_words))
        )

    addresses = [
        (rng.choice("XY"), make_random_text(5), make_random_text(1), 8 + n / 64)
        for n in range(120)
    ]
    queries = [
        (rng.choice(["X", "Y", "Z", None]), make_random_text(7)) for _ in range(800)
    ]
    queries += [("X", "A A B"), (None, "A")] * 100 + [("X", ""), ("X", None)]
    assert run_geocoding(spark, addresses, queries) == [
        reference_geocode(addresses, *query) for query in queries
    ]


def test_requests_are_shuffled_once_regardless_of_word_count(
    spark, configure, tmp_path
):
    configure(MAX_BROADCAST_BYTES, 0)
    configure(MAX_TASK_ROWS, 2_000)
    addresses = [("X", "VIA DEL VECCHIO MULINO", str(n), 12) for n in range(20)]
    queries = [("X", f"VIA DEL VECCHIO MULINO {n}") for n in range(5_000)]
    with measured(spark, tmp_path) as metrics:
        assert run_geocoding(spark, addresses, queries) == [
            reference_geocode(addresses, *query) for query in queries
        ]
    assert metrics["shuffled"] < 1.2 * len(queries)
    assert metrics["most_received"] < len(queries) / 2
