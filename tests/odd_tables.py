"""Small edge-case tables with nulls, duplicates, ties and boundary values.

All data is synthetic, including the malformed CSV lines and JSON documents.
"""

import json
import random
from datetime import UTC, datetime, timedelta

from doorplate.schemas import METRICS

RELEASES = ["20230110", "20230228", "20230615", "20231001", "20240229", "20240301"]

_CODES = [
    "A001",
    "A001",
    "A001",
    "B002",
    "C003",
    "a001",
    "B002 ",
    "",
    " ",
    'É,"5',
    "#9",
    None,
]
_ISTAT_CODES = [
    "001001",
    "001001",
    "002002",
    "003003",
    "1001",
    "004004",
    "000",
    "",
    None,
]
_STREET_NAMES = [
    *(
        "VIA ROMA",
        "via  roma ",
        "VIA ROSA",
        "VIA ROM",
        "VIA RROMA",
        "VIA ROMÀ",
        "VIA ROM𝔸",
    ),
    *("VIA ORMA", "A", "B", "AB", 'VIA "X"; Y, Z', "", "  ", None),
]
_HOUSE_NUMBERS = [
    "1",
    "2",
    "3",
    "003",
    " 5 ",
    "6",
    "9",
    "40001",
    "99999",
    "999999999",
    "1234567890",
]
_COORDINATES = [
    ("12,5", "42"),
    ("12.50", " 42,0 "),
    ("012,5000000", "42.0000000"),
    ("12,50000009", "42"),
    ("12,501", "42"),
    ("12,499", "42"),
    ("12,5", "42,001"),
    ("12,5000000000001", "42"),
    ("8,191", "40,959"),
    ("8,192", "40,960"),
    ("8,193", "40,959"),
    ("16,001", "38,003"),
    ("6", "35"),
    ("19,0", "48.00"),
    ("19,0000001", "40"),
    ("5,9999999", "40"),
    ("42", "12,5"),
    ("0", "42"),
    ("0,0", "0"),
    ("-1", "-1"),
    ("NaN", "NaN"),
    ("1,2E+01", "42"),
    ("12,", "42"),
    ("12,5\n", "42"),
    ("\t12,5", "42"),
    ("1500000,5", "4650000"),
    ("12,5", None),
    ("", "42"),
    (" ", " "),
    ("", ""),
    (None, None),
    (None, None),
    (None, None),
    (None, None),
]
_DELAYS = [timedelta(hours=hours) for hours in (0, 0, 0, 0.5, 1, 24, 25, 48, 200)]


def _generate_load_timestamp(rng: random.Random, release_id: str) -> datetime:
    """Return a load time, sometimes at or just past a threshold. The second release loads last."""
    start = datetime.strptime(
        "20240501" if release_id == RELEASES[1] else release_id, "%Y%m%d"
    )
    jitter = timedelta(microseconds=rng.choice([0, 0, 1]))
    return start.replace(tzinfo=UTC) + rng.choice(_DELAYS) + jitter


def _common(rng: random.Random, row_ord: int, releases: list[str]) -> dict:
    release_id = rng.choice(releases)
    return {
        "row_ord": 3 * row_ord,
        "release_id": release_id,
        "codice_comune": rng.choice(
            [*_CODES, f"R{rng.randrange(12)}", f"M{release_id}"]
        ),
        "codice_istat": rng.choice(_ISTAT_CODES),
        "progressivo_nazionale": rng.choice([1, 1, 2, rng.randrange(3, 12), None]),
        "odonimo": rng.choice(_STREET_NAMES),
        "localita": rng.choice([None, None, None, "", "NOTA " * 400]),
        "loaded_at": _generate_load_timestamp(rng, release_id),
    }


def _generate_addresses(rng: random.Random) -> list[dict]:
    rows = []
    for row_ord in range(900):
        random_point = (
            f"12,{500_000 + rng.randrange(6000)}",
            f"42.00{rng.randrange(1000, 6000)}",
        )
        x, y = rng.choice(
            [random_point, rng.choice(_COORDINATES), rng.choice(_COORDINATES)]
        )
        row = _common(rng, row_ord, RELEASES) | {
            "progressivo_accesso": rng.choice(
                [*range(-2, 70), 2**62 + 1, 7, 7, 7, None, None]
            ),
            "civico": rng.choice([*_HOUSE_NUMBERS, "SNC", "", None]),
            "esponente": rng.choice([None, None, "", "a", " A", "BIS"]),
            "coord_x_comune": x,
            "coord_y_comune": y,
        }
        if rows and rng.random() < 0.3:
            load_metadata = {
                key: row[key] for key in ("row_ord", "release_id", "loaded_at")
            }
            row = rng.choice(rows) | load_metadata
        rows.append(row)
    for address_id in range(100, 130):
        base_row = rng.choice(rows) | {"progressivo_accesso": address_id}
        for release_id in rng.sample(RELEASES, 5) * rng.choice([1, 2]):
            load_metadata = {
                "release_id": release_id,
                "loaded_at": _generate_load_timestamp(rng, release_id),
            }
            overrides = {"row_ord": 3 * len(rows), "civico": str(address_id // 2)}
            rows.append(base_row | load_metadata | overrides)
    null_row = {
        "row_ord": -1,
        "release_id": "20231225",
        "loaded_at": _generate_load_timestamp(rng, "20231225"),
    }
    return [*rows, null_row]


def _generate_registry(rng: random.Random) -> list[dict]:
    dates = [
        None,
        None,
        *(datetime.strptime(day, "%Y%m%d").date() for day in RELEASES[1:4]),
    ]
    return [
        {
            "codistat": rng.choice(
                ["001001", "002002", "3003", "009009", "0", "", None]
            ),
            "denominazione_it": rng.choice(
                ["Città", 'Beta, "vecchia"', " Zeta ", "", None]
            ),
            "siglaprovincia": rng.choice(["NA", "01", "A/B", "", None]),
            "idregione": rng.choice(["01", "02", None]),
            "dataistituzione": rng.choice(dates),
            "datacessazione": rng.choice(dates),
        }
        for _ in range(18)
    ]


def _generate_dump_files_and_lines(rng: random.Random) -> tuple[list[dict], list[dict]]:
    address_header = "CODICE_COMUNE;CODICE_ISTAT;ODONIMO;COORD_X_COMUNE;COORD_Y_COMUNE"
    street_header = (
        "CODICE_COMUNE;CODICE_ISTAT;PROGRESSIVO_NAZIONALE;TOTALE_ACCESSI;EXTRA"
    )
    headers = {
        "INDIR_ITA_20240401.csv": address_header,
        "STRAD_ITA_20240401.csv": street_header,
        "INDIR_ITA_20240501.csv": "COORD_Y_COMUNE,QUOTA,COORD_X_COMUNE,CODICE_ISTAT,CODICE_COMUNE",
        "STRAD_ITA_20240501.csv": "CODICE_ISTAT,ODONIMO,CODICE_COMUNE",
        "INDIR_ITA_20240601.csv": address_header,
        "INDIR_ITA_20240701.csv": address_header.replace("COORD_Y_COMUNE", "COORD_Y"),
        "STRAD_ITA_20240701.csv": street_header,
        "INDIR_ITA_20240230.csv": address_header,
        "STRAD_ITA_20240230.csv": street_header,
        "STRAD_ITA_20240601.csv": None,
        "indir_ita_20240801.csv": address_header,
        "INDIR_ITA_20240401.csv.bak": address_header,
    }
    header_only_files = {
        "INDIR_ITA_20240415.csv": address_header,
        "STRAD_ITA_20240415.csv": street_header,
    }
    files = [
        {
            "file_name": name,
            "field_sep": "," if "," in (text or "") else ";",
            "header_text": text,
        }
        for name, text in (headers | header_only_files).items()
    ]
    valid_fields = [
        "",
        '""',
        " ",
        "A001",
        "B002",
        "007",
        "+7",
        "-3",
        " 4",
        "1.0",
        "9" * 20,
        "NA",
        "È\\",
    ]
    valid_fields += [
        '"a;b,c"',
        '"say ""x"""',
        '""""',
        "#",
        "x" * 3000,
        '"' + 'y""' * 3000 + '"',
    ]
    malformed_fields = ['"open', 'in"side', '"closed"early', ' "spaced"']
    lines = []
    for line_ord in range(1, 1200, 2):
        file = rng.choice(files[: len(headers)])
        sep = file["field_sep"]
        header = file["header_text"] or "A;B"
        num_fields = header.count(sep) + rng.choice([1] * 8 + [0, 2])
        record = sep.join(
            rng.choice(valid_fields * 5 + malformed_fields) for _ in range(num_fields)
        )
        text = rng.choice([record] * 20 + ["", " ", header])
        name = rng.choice([file["file_name"]] * 50 + ["INDIR_ITA_20250101.csv"])
        lines.append({"line_ord": line_ord, "file_name": name, "line_text": text})
    return files, lines


def _generate_archives(rng: random.Random) -> list[dict]:
    def make_stats_json(indent: int | None = None, **overrides: object) -> str:
        summary = {"media": rng.random(), "mediana": 2, "min": 1, "max": 9}
        stats = {name: rng.randrange(4) for name in METRICS}
        stats |= {
            "strade_per_comune": summary,
            "civici_per_comune": summary,
        } | overrides
        provenance = {
            "data_elaborazione": "2020-01-01T10:00:00",
            "file_input": {"strade": "è"},
        }
        return json.dumps(
            {"statistiche": stats, **provenance}, indent=indent, ensure_ascii=False
        )

    texts = {
        "stats_20200101.json": make_stats_json(),
        "stats_20200201.json": make_stats_json(indent=2, extra=[1, {"a": None}]),
        "stats_20200230.json": make_stats_json(),
        "stats_20200301.json": make_stats_json(tot_civici="7"),
        "stats_20200401.json": make_stats_json(tot_civici=1.5),
        "stats_20200501.json": make_stats_json(tot_comuni=None),
        "stats_20200601.json": make_stats_json(
            strade_per_comune={"media": "NaN", "max": 4}
        ),
        "stats_20200701.json": make_stats_json(civici_per_comune=[]),
        "stats_20200801.json": make_stats_json()[:-1],
        "stats_20200901.json": make_stats_json() + make_stats_json(),
        "stats_20201001.json": f"[{make_stats_json()}]",
        "stats_20201101.json": make_stats_json().replace('"', "'"),
        "stats_20201201.json": "",
        "stats_20210101.json": "null",
        "stats_20210201.json": "{}",
        "stats_20210301.json.bak": make_stats_json(),
        "STATS_20210401.json": make_stats_json(),
        "stats_202105.json": make_stats_json(),
    }
    return [{"file_name": name, "doc_text": text} for name, text in texts.items()]


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate shuffled rows for all six tables, keyed by table name."""
    rng = random.Random(seed)
    files, lines = _generate_dump_files_and_lines(rng)
    tables = {
        "addresses": _generate_addresses(rng),
        "streets": [
            _common(rng, row_ord, [*RELEASES[1:], "20230720"]) for row_ord in range(260)
        ],
        "registry": _generate_registry(rng),
        "dump_files": files,
        "dump_lines": lines,
        "stats_archives": _generate_archives(rng),
    }
    for rows in tables.values():
        rng.shuffle(rows)
    return tables
