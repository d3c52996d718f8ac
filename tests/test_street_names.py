"""Tests for typo detection and street entity resolution. All street names are synthetic."""

from itertools import combinations, product

from doorplate.operators.street_entities import resolve_street_entities
from doorplate.operators.typos import find_one_edit_pairs, find_transposition_pairs
from doorplate.queries import quality
from doorplate.sources.tables import literal_table, read_table
from tests.builders import make_coordinates, collect_sorted_rows, table

# Each inner list holds the name variants expected to resolve to one distinct street entity.
STREETS = [
    [
        *("VIA ALDO MORETTI", "V. Aldo  Moretti ", "VIA MORETTI ALDO"),
        *("VIA A. MORETTI", "VIA ALDO MORETI"),
    ],
    ["PIAZZA ALDO MORETTI", "P.ZZA ALDO MORETTI", "P.za Aldo Moretti"],
    ["LOCALITÀ DELL'ARGINE", "LOCALITA' DELL ARGINE", "Loc. dell'Argine"],
    ["VIA FINA LENGESE", "VIA FINA ENGESE", "VIA FINA ENGESI", "VIA FIAN LENGESE"],
    ["VIA LUNGA / LANGGASSE", "VIA LUNGA", "Langgasse", "LANGGASSE - VIA LUNGA"],
    ["VIA DEI PRATI / FELDWEG"],
    ["VIA DEI CAMPI / FELDWEG", "VIA DEI CAMPI"],
    ["FELDWEG"],
    [
        "STREDA REZIA / REZIASTRASSE / VIA REZIA",
        "VIA REZIA",
        "Reziastraße",
        "STREDA REZIA",
    ],
    ["VIA ROMA"],
    ["VIA ROMA - TRAVERSA I", "VIA ROMA, TRAV. I"],
    ["VIA ROMA - TRAVERSA II"],
    ["VIA MILANO"],
    ["VIA MILANO / TRAVERSA IV"],
    ["VIA MILANO - LATO NORD"],
    ["STRADA PROVINCIALE BARI - MODUGNO", "STR. PROV.LE BARI-MODUGNO"],
    ["STRADA PROVINCIALE BARI - BITRITTO"],
    ["VIA FRATELLI BANDIERA", "VIA F.LLI BANDIERA"],
    [
        "VIA GIOVANNI BATTISTA VICO",
        "VIA G. B. VICO",
        "VIA VICO G.B.",
        "VIA G. BATTISTA VICO",
    ],
    ["VIA 25 APRILE"],
    ["VIA 2 APRILE"],
    ["VIA DEL FORNO, TRAVERSA II"],
    ["VIA DEL FORNO, TRAVERSA III"],
    ["VIA DEL FORNO"],
    ["STRADA 12/A"],
    ["STRADA 12/B"],
    ["STRADA 13/A"],
    ["VIA CARLO NERI"],
    ["VIA CESARE NERI"],
    ["VIA C. NERI"],
    ["VIA DEL PONTE"],
    ["VIA DEL MONTE"],
    [None],
    [None],
    ["..."],
]


def collect_entity_members(resolved_df):
    members = {}
    for entity, row_ord in collect_sorted_rows(
        resolved_df, "entity_row_ord", "row_ord"
    ):
        members.setdefault(entity, []).append(row_ord)
    return members


def is_single_edit(a, b):
    shorter, longer = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))


def is_adjacent_transposition(a, b):
    return any(a[:i] + a[i + 1] + a[i] + a[i + 2 :] == b for i in range(len(a) - 1))


def test_finds_all_single_edit_and_transposition_pairs(spark):
    names = [
        "".join(chars)
        for length in range(1, 5)
        for chars in product("aè𝔸", repeat=length)
    ]
    names += ["x" * 3000 + suffix for suffix in ("", "y", "z", "yzz")]
    rows = [("one", name) for name in names] + [("two", "b")]
    names_df = literal_table(spark, rows, "k string, name string")
    expected_edits = [
        ("one", a, b) for a, b in combinations(sorted(names), 2) if is_single_edit(a, b)
    ]
    assert collect_sorted_rows(find_one_edit_pairs(names_df, ["k"])) == expected_edits
    expected_transpositions = [
        ("one", a, b)
        for a, b in combinations(sorted(names), 2)
        if is_adjacent_transposition(a, b)
    ]
    assert (
        collect_sorted_rows(find_transposition_pairs(names_df, ["k"]))
        == expected_transpositions
    )


def test_groups_name_variants_without_merging_distinct_streets(spark):
    rows, expected = [], []
    for names in STREETS:
        expected.append(list(range(len(rows) + 1, len(rows) + 1 + len(names))))
        rows += [{"codice_comune": "A001", "odonimo": name} for name in names]
    for municipality_code, name in product(
        ["B002", "C003", None, None], ["VIA DEL PONTE", "VIA DEL MONTE"]
    ):
        rows.append({"codice_comune": municipality_code, "odonimo": name})
        expected.append([len(rows)])
    resolved_df = resolve_street_entities(
        table(spark, "streets", rows), table(spark, "addresses", [])
    )
    assert sorted(collect_entity_members(resolved_df).values()) == expected


def test_uses_addresses_to_fill_names_split_entities_and_select_representatives(spark):
    names_by_id = {1: "VIA ORTOLANI", 2: "VIA ORTOLANO", 3: "VIA ORTOLINI", 4: None}
    streets = [
        {"codice_comune": "A001", "progressivo_nazionale": street_id, "odonimo": name}
        for street_id, name in names_by_id.items()
    ]
    addresses = [
        *[{"progressivo_nazionale": 1, **make_coordinates(12, 42)}] * 3,
        *[{"progressivo_nazionale": 2, **make_coordinates(12.001, 42)}] * 4,
        *[{"progressivo_nazionale": 3, **make_coordinates(12.2, 42)}] * 3,
        *[
            {"progressivo_nazionale": 4, "odonimo": name}
            for name in ("Via Ortolani", None, None)
        ],
    ]
    resolved_df = resolve_street_entities(
        table(spark, "streets", streets), table(spark, "addresses", addresses)
    )
    assert collect_entity_members(resolved_df) == {2: [1, 2, 4], 3: [3]}


def test_entity_name_uses_most_common_spelling_across_municipalities(spark):
    names = [
        ("A001", "VIA DEGLI OETI"),
        ("A001", "VIA DEGLI ORTI"),
        ("B002", "VIA DEGLI ORTI"),
    ]
    streets_df = table(
        spark,
        "streets",
        [{"codice_comune": code, "odonimo": name} for code, name in names],
    )
    resolved_df = resolve_street_entities(streets_df, table(spark, "addresses", []))
    assert collect_sorted_rows(resolved_df, "entity_name") == [("VIA DEGLI ORTI",)] * 3


def test_alias_match_does_not_merge_distant_streets(spark):
    names = [
        "VIA LUNGA / LANGGASSE",
        "VIA LUNGA",
        "LANGGASSE",
        "VIA ADA NERI",
        "VIA A. NERI",
    ]
    streets = [
        {"codice_comune": "A001", "progressivo_nazionale": street_id, "odonimo": name}
        for street_id, name in enumerate(names)
    ]
    street_longitudes = enumerate([12, 12.001, 12.3, 12, 12.3])
    addresses = [
        {"progressivo_nazionale": street_id, **make_coordinates(lon, 42)}
        for street_id, lon in street_longitudes
    ] * 3
    resolved_df = resolve_street_entities(
        table(spark, "streets", streets), table(spark, "addresses", addresses)
    )
    assert sorted(collect_entity_members(resolved_df).values()) == [
        [1, 2],
        [3],
        [4],
        [5],
    ]


def test_each_record_resolves_to_one_entity_in_same_release(
    spark, odd_dir, large_scale
):
    rows = quality.resolve_street_entities(spark, odd_dir).collect()
    rows_by_ord = {row.row_ord: row for row in rows}
    assert (
        len(rows) == len(rows_by_ord) == read_table(spark, odd_dir, "streets").count()
    )
    representatives = [
        row for row in rows_by_ord.values() if row.matched_by == "representative"
    ]
    assert sum(row.entity_records for row in representatives) == len(rows_by_ord)
    assert all(
        rows_by_ord[row.entity_row_ord].release_id == row.release_id for row in rows
    )
