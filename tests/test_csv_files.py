"""Tests for writing report files and parsing CSV leniently. All edge-case data is synthetic."""

import csv
import io
import random
import re

import pytest
from routebook.service.headways import departure_sheets, write_departure_sheets
from routebook.sinks.report_files import CsvFormat, write_csv_files
from routebook.sources.csv_blocks import stream_blocks
from tests import mini_feed
from tests.builders import to_csv_text, make_dataframe

FIELD_VALUES = [
    "007",
    " pad ",
    'a "b"',
    "a,b",
    "two\nlines",
    "cr\r\nlf",
    "\\",
    "é\U0001f68c",
    "#",
    '"',
]
CSV_FRAGMENTS = [
    "a",
    "я",
    " ",
    ",",
    ",",
    '"',
    '""',
    ',"',
    "\n",
    "\n\ufeff",
    "\r\n",
    "\r",
    "\0",
]


def write(path, text):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(text.encode())


def split_header_and_blocks(stream):
    (header, _), *blocks = stream_blocks(stream)
    return header, [block for _, block in blocks]


@pytest.mark.parametrize("block_bytes", [1, 9, 1000])
def test_block_records_match_stdlib_csv_reader(monkeypatch, block_bytes):
    monkeypatch.setattr("routebook.sources.csv_blocks.BLOCK_BYTES", block_bytes)
    rng = random.Random(block_bytes)
    for _ in range(1500):
        num_columns = rng.randint(1, 3)
        valid_rows = [
            ["".join(rng.choices(CSV_FRAGMENTS, k=2)) for _ in range(num_columns)]
            for _ in range(4)
        ]
        text = to_csv_text(valid_rows[: rng.randint(0, 4)])
        text += "".join(rng.choices(CSV_FRAGMENTS, k=rng.randint(0, 9)))
        expected_header, *expected = list(
            filter(None, csv.reader(io.StringIO(text, newline="")))
        ) or [[]]
        header, blocks = split_header_and_blocks(
            io.BytesIO(text.encode(rng.choice(["utf-8", "utf-8-sig"])))
        )
        columns = [[block.row_numbers(), *block.fields([0, 1, 2])] for block in blocks]
        actual = [
            row
            for block in columns
            for row in zip(*(values.to_pylist() for values in block))
        ]
        assert header == expected_header, repr(text)
        assert actual == [
            (n, *row, "", "")[:4] for n, row in enumerate(expected, 1)
        ], repr(text)
        assert sum(block.ragged for block in blocks) == sum(
            len(row) != len(expected_header) for row in expected
        )


def test_ragged_record_is_counted_only_in_its_own_block(monkeypatch):
    monkeypatch.setattr("routebook.sources.csv_blocks.BLOCK_BYTES", 100)
    _, (first_block, *other_blocks) = split_header_and_blocks(
        io.BytesIO(b"a,b\nshort\n" + b"1,2\n" * 200)
    )
    assert (
        first_block.ragged == 1
        and other_blocks
        and not any(block.ragged for block in other_blocks)
    )


def written(report_df, output_dir, spelling):
    """Write ``report_df`` as feed 1 and return the output bytes, keyed by file name."""
    files_df = report_df.sparkSession.createDataFrame(
        [(1, "r")], "feed_id bigint, file string"
    )
    write_csv_files(
        report_df.selectExpr("1L feed_id", "*"),
        files_df,
        str(output_dir),
        spelling.header,
        spelling,
    )
    return {
        path.name: path.read_bytes()
        for path in output_dir.iterdir()
        if "SUCCESS" not in path.name
    }


@pytest.mark.parametrize("session", ["spark", "cramped"])
def test_multi_partition_report_writes_single_file_and_overwrites_on_rerun(
    request, session, tmp_path
):
    for num_rows in (30_000, 1, 0):
        range_df = request.getfixturevalue(session).range(num_rows, numPartitions=7)
        expected = "".join(f"{line}\n" for line in ["id", *reversed(range(num_rows))])
        report_df = range_df.selectExpr("-10 * id AS row_no", "id")
        assert written(report_df, tmp_path, CsvFormat(["id"])) == {
            "r.csv": expected.encode()
        }


def test_numbers_are_written_without_scientific_notation(spark, tmp_path):
    formatted = {
        1e-5: "0.00001",
        -1.5e-10: "-0.00000000015",
        12345678.91: "12345678.91",
        2.0: "2.0",
    }
    formatted |= {
        1e21: f"1{'0' * 21}.0",
        0.0: "0.0",
        float("nan"): "",
        float("inf"): "",
        None: "",
    }
    report_df = spark.createDataFrame(
        list(enumerate(formatted)), "row_no long, x double"
    )
    expected = to_csv_text([("x",), *zip(formatted.values())], lineterminator="\n")
    assert written(report_df, tmp_path, CsvFormat(["x"])) == {
        "r.csv": expected.encode()
    }


@pytest.mark.parametrize("dialect", [(",", "\n", "utf-8"), (";", "\r\n", "cp1251")])
def test_quoting_and_encoding_match_stdlib_csv_writer(spark, tmp_path, dialect):
    rows = list(
        enumerate([*FIELD_VALUES, *CSV_FRAGMENTS, "a;b", "Маршрут №5", "", None])
    )
    report_df = spark.createDataFrame(rows, ["row_no", "имя;"])
    header = ["row_no", "имя;"]
    expected = to_csv_text(
        [header, *rows], delimiter=dialect[0], lineterminator=dialect[1]
    )
    actual = written(report_df, tmp_path, CsvFormat(header, *dialect))
    assert actual == {"r.csv": expected.encode(dialect[2], "replace")}


def test_departure_sheets_are_written_in_sorted_order(spark, tmp_path):
    table_names = ("trips", "calendar", "stop_times")
    tables = [make_dataframe(spark, name, mini_feed.rows(name)) for name in table_names]
    write_departure_sheets(departure_sheets(*tables), str(tmp_path / "sheets"))
    part_files = sorted((tmp_path / "sheets").glob("*.csv"))
    lines = [
        line
        for part_file in part_files
        for line in part_file.read_text().splitlines()[1:]
    ]
    assert lines[:2] == ["1,1,0,monday,9,39 49 59,3", "1,1,0,monday,10,00,1"]
    sort_keys = [(*line.split(",")[:4], int(line.split(",")[4])) for line in lines]
    assert sort_keys == sorted(sort_keys)
