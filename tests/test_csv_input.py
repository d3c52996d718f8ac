"""Tests for reading delivered CSV files. Malformed lines are synthetic test data."""

import csv
import random
from datetime import date
from itertools import batched

import pytest

from doorplate.errors import DeliveryError
from doorplate.functions.csv_records import SEPARATORS
from doorplate.sources.csv_input import Dialect, infer_types, open_csv
from doorplate.sources.delivery import read_registry
from tests.builders import collect_sorted_rows
from tests.event_log import measured


def records(spark, path, dialect=Dialect()):
    """Return the parsed records ordered by ``row_ord``, asserting that it is unique."""
    rows = collect_sorted_rows(open_csv(spark, str(path), dialect).records())
    assert len({row[0] for row in rows}) == len(rows)
    return [row[1:] for row in rows]


@pytest.mark.parametrize("separator", [";", ",", "\t", "|", "^", "\\", "]", "."])
def test_csv_writer_output_round_trips(spark, tmp_path, separator):
    rng = random.Random(3)
    alphabet = '"" ;,|\t\\#aè0\u2028𝔸'
    fields = ["".join(rng.choices(alphabet, k=rng.randrange(5))) for _ in range(2700)]
    rows = list(batched(fields, 3))
    with (tmp_path / "file.csv").open("w", newline="") as file:
        csv.writer(file, delimiter=separator).writerows([list("ABC"), *rows[:600]])
        csv.writer(file, delimiter=separator, quoting=csv.QUOTE_ALL).writerows(
            rows[600:]
        )
    expected = [tuple(field or None for field in row) for row in rows]
    dialect = Dialect(None if separator in SEPARATORS else separator)
    assert records(spark, tmp_path / "file.csv", dialect) == expected


def test_malformed_lines_are_rejected(spark, tmp_path):
    malformed = ["1", "1;2;3", '1;"open', '1;in"side', '1;"a"b', " ", '"a";"b";']
    path = tmp_path / "file.csv"
    path.write_text("\n".join(["A;B", "", "NA;NaN", *malformed, "A;B"]))
    assert records(spark, path) == [("NA", "NaN"), ("A", "B")]
    rejected = collect_sorted_rows(open_csv(spark, str(path)).rejected())
    assert [row[::2] for row in rejected] == [("file.csv", line) for line in malformed]


@pytest.mark.parametrize("most_tasks", [3, 1000])
def test_row_order_is_preserved_across_splits(spark, tmp_path, configure, most_tasks):
    configure("spark.sql.files.maxPartitionBytes", 700)
    configure("spark.sql.files.maxPartitionNum", most_tasks)
    numbers = [str(number) for number in range(3000)]
    (tmp_path / "file.csv").write_text("\n".join(["N", *numbers]))
    assert records(spark, tmp_path / "file.csv") == [(number,) for number in numbers]


def test_reads_part_files_in_order(spark, tmp_path, configure):
    configure("spark.sql.files.maxPartitionBytes", 500)
    configure("spark.sql.files.openCostInBytes", 10)
    folder = tmp_path / "file.csv"
    lines = ["N", *map(str, range(1727))]
    folder.mkdir()
    for part in range(12):
        (folder / f"piece {part}+%").write_text(
            "\n".join(lines[part**3 : (part + 1) ** 3])
        )
    assert records(spark, folder) == [(line,) for line in lines[1:]]


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_reads_multiline_records_across_splits(spark, tmp_path, configure, line_end):
    configure("spark.sql.files.maxPartitionBytes", 300)
    configure("spark.sql.files.maxPartitionNum", 12)
    rng = random.Random(4)
    alphabet = ["\n", "\r\n", "\r", '"', ";", "a", "è"]
    fields = ["".join(rng.choices(alphabet, k=rng.randrange(6))) for _ in range(1500)]
    rows = [("long", "line\n" * 400, ""), *batched(fields, 3)]
    with (tmp_path / "file.csv").open("w", newline="") as file:
        csv.writer(file, delimiter=";", lineterminator=line_end).writerows(
            [list("ABC"), *rows]
        )
    expected = [tuple(field or None for field in row) for row in rows]
    assert records(spark, tmp_path / "file.csv", Dialect(multiline=True)) == expected


def test_unbalanced_quote_rejects_only_one_record_in_large_multiline_file(
    spark, tmp_path
):
    (tmp_path / "file.csv").write_text(
        "\n".join(["A;B", '1;in"side', *["2;b"] * 11_000])
    )
    csv_file = open_csv(spark, str(tmp_path / "file.csv"), Dialect(multiline=True))
    assert (csv_file.records().count(), csv_file.rejected().count()) == (11_000, 1)


def test_multiline_read_uses_one_scan_and_two_shuffles(spark, tmp_path, configure):
    configure("spark.sql.files.maxPartitionBytes", 500)
    (tmp_path / "file.csv").write_text(
        "A;B\n" + '1;"two\nlines"\n' * 100 + "2;plain\n" * 200
    )
    with measured(spark, tmp_path) as metrics:
        actual = records(spark, tmp_path / "file.csv", Dialect(multiline=True))
    assert actual == [("1", "two\nlines")] * 100 + [("2", "plain")] * 200
    assert (metrics["text_lines"], metrics["shuffles"]) == (401, 2)


@pytest.mark.parametrize(
    ("body", "accepted", "rejected"),
    [
        ("", [], []),
        (
            '\n;\n"";"\n\n"\n\n1;a\n1;a',
            [(None, None), (None, "\n\n"), *[("1", "a")] * 2],
            [],
        ),
        ('1;a\n2;"open\n3;b\n', [("1", "a")], ['2;"open\n3;b']),
    ],
)
def test_handles_empty_duplicate_and_unterminated_multiline_records(
    spark, tmp_path, body, accepted, rejected
):
    path = tmp_path / "file.csv"
    dialect = Dialect(multiline=True)
    path.write_text(f"A;B\n{body}")
    assert records(spark, path, dialect) == accepted
    assert [
        row[2]
        for row in collect_sorted_rows(open_csv(spark, str(path), dialect).rejected())
    ] == rejected


def test_reads_utf8_bom_and_latin1_encodings(spark, tmp_path):
    (tmp_path / "marked.csv").write_text("A;B\nCittà;1", encoding="utf-8-sig")
    (tmp_path / "latin.csv").write_text("A;B\nCittà;1", encoding="latin-1")
    assert open_csv(spark, str(tmp_path / "marked.csv")).header_names == ["A", "B"]
    latin1_dialect = Dialect(encoding="ISO-8859-1")
    assert records(spark, tmp_path / "latin.csv", latin1_dialect) == [("Città", "1")]


def test_infers_types_and_deduplicates_column_names(spark, tmp_path):
    (tmp_path / "file.csv").write_text(
        "N;N;;ROW_ORD;A.B;CODE;HUGE;NO_DAY;VOID\n"
        "1;1.5;2024-02-29;true;2024-01-01 10:00:00;007;99999999999999999999;2023-02-29;\n"
        "-2;3;;False;2024-01-02;8;1;2023-02-28;\n"
    )
    typed_df = infer_types(
        open_csv(spark, str(tmp_path / "file.csv")).records(), keep=[]
    )
    assert typed_df.dtypes[1:] == [
        ("n", "bigint"),
        ("n_2", "double"),
        ("column_3", "date"),
        ("row_ord_4", "boolean"),
        ("a.b", "timestamp_ntz"),
        *((name, "string") for name in ("code", "huge", "no_day", "void")),
    ]
    assert [row[1:3] for row in collect_sorted_rows(typed_df)] == [(1, 1.5), (-2, 3.0)]


def test_registry_codes_can_be_zero_padded(spark, tmp_path):
    path = tmp_path / "registry.csv"
    path.write_text(
        "CODISTAT,DENOMINAZIONE_IT,SIGLAPROVINCIA\n1001,A,\n1234567,B,\n,C,\n"
    )
    padded_df = read_registry(spark, str(path), code_width=6)
    assert collect_sorted_rows(padded_df, "codistat") == [
        (None,),
        ("001001",),
        ("1234567",),
    ]


def test_registry_supports_multiline_names(spark, tmp_path):
    path = tmp_path / "registry.csv"
    header = "CODISTAT;DENOMINAZIONE_IT;SIGLAPROVINCIA;DATAISTITUZIONE"
    path.write_text(f'{header}\n001001;"Alfa\n""di sopra""";NA;1861-03-17\n')
    registry_df = read_registry(spark, str(path))
    assert collect_sorted_rows(registry_df) == [
        ("001001", 'Alfa\n"di sopra"', "NA", date(1861, 3, 17))
    ]


def test_malformed_registry_raises_delivery_error(spark, tmp_path):
    path = tmp_path / "registry.csv"
    path.write_text(
        "CODISTAT,DENOMINAZIONE_IT,SIGLAPROVINCIA\n001001,Beta, vecchia,BB\n"
    )
    with pytest.raises(DeliveryError, match="malformed"):
        read_registry(spark, str(path))
