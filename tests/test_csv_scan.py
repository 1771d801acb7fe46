"""Tests for scanning CSV with mixed line endings and rejecting invalid files, on synthetic data."""

import csv
import gzip
import io
import random
import zipfile

import pytest
from routebook.sources.csv_blocks import read_header
from routebook.sources.csv_records import NamedLayout, PositionalLayout
from routebook.sources.csv_scan import MAX_HEADER_BYTES, SPLIT_SETTING, CsvFiles
from tests.builders import to_csv_text
from tests.compare import assert_same_rows

CSV_FRAGMENTS = [
    "a",
    "я",
    "7",
    "7",
    "-1.5",
    " ",
    ",",
    '"',
    "\n",
    "\r\n",
    "\r",
    "\r",
    "\ufffd",
]
LINE_ENDS = ["\n", "\n", "\r\n", "\r\n", "\r\r\n", "\n\r\n", "\r\n\n"]
LAYOUTS = [
    NamedLayout({"x": "string", "y": "int", "z": "double"}),
    PositionalLayout({"first": 0}),
    PositionalLayout({"third": 2, "second": 1}),
]


@pytest.fixture(scope="module")
def splitting(spark):
    """Return a session that reads all but the smallest files in 301-byte input splits."""
    session = spark.newSession()
    session.conf.set(SPLIT_SETTING, "8")
    session.conf.set("spark.sql.files.maxPartitionBytes", "301")
    session.conf.set("spark.sql.files.openCostInBytes", "1")
    return session


def generate_mixed_csv(rng, fragments=CSV_FRAGMENTS):
    """Generate CSV text with a random field count, quoting mode and line ending per record."""
    records = [rng.sample(["x", "y", "z", "other"], rng.randint(1, 4))] + [
        [
            "".join(rng.choices(fragments, k=rng.randrange(3)))
            for _ in range(rng.randint(1, 6))
        ]
        for _ in range(rng.randrange(60))
    ]
    quoting_modes = rng.choices(
        [csv.QUOTE_MINIMAL] * 2 + [csv.QUOTE_ALL], k=len(records)
    )
    text = rng.choice(["", "\ufeff", "\ufeff\r\n", "\n"])
    for record, quoting in zip(records, quoting_modes):
        text += to_csv_text([record], quoting=quoting).removesuffix(
            "\r\n"
        ) + rng.choice(LINE_ENDS)
    return rng.choice([text, text[:-1]])


def bytes_read_by_spark(spark):
    statistics = spark._jvm.org.apache.hadoop.fs.FileSystem.getAllStatistics()
    return sum(fs_stats.getBytesRead() for fs_stats in statistics)


@pytest.mark.parametrize("layout", LAYOUTS[:2])
@pytest.mark.parametrize(
    ("data", "complaint"),
    [
        (b"x,y\r1,2\r3,4\r", "ends a record with a bare CR"),
        (b"x,y\r" * 30_000, "ends a record with a bare CR"),
        (b'x\n"1"\r2,\n', "ends a record with a bare CR"),
        (b"x,y,note\n1,2,\xff\n", "is not UTF-8"),
    ],
    ids=["returns", "many returns", "return after quote", "foreign"],
)
def test_malformed_file_raises_with_file_name(spark, tmp_path, layout, data, complaint):
    (tmp_path / "a.csv").write_bytes('x,y\n"1\r2",\ufffd\n'.encode())
    (tmp_path / "bad.csv").write_bytes(data)
    with pytest.raises(ValueError, match=f"bad.csv {complaint}"):
        CsvFiles(spark, str(tmp_path)).scan(layout)


def test_missing_required_columns_raise_with_file_name(spark, tmp_path):
    (tmp_path / "a.csv").write_text("y\n1\n")
    with pytest.raises(ValueError, match="a.csv has no column x, z"):
        CsvFiles(spark, str(tmp_path)).scan(
            NamedLayout(LAYOUTS[0].types, needed=["z", "y", "x"])
        )


def test_read_header_does_not_consume_entire_stream():
    stream = io.BytesIO(
        b'\xef\xbb\xbf\r\n"a\n' + b"b" * 20_000 + b'",c\r\n' + b"1,2\n" * 100_000
    )
    assert read_header(stream, MAX_HEADER_BYTES) == ["a\n" + "b" * 20_000, "c"]
    assert stream.tell() < 40_000


@pytest.mark.parametrize("layout", LAYOUTS)
def test_split_scan_matches_whole_file_scan(spark, splitting, tmp_path, layout):
    rng = random.Random(6)
    input_dir = tmp_path / "гор 100%"
    input_dir.mkdir()
    single_line_fragments = [
        fragment for fragment in CSV_FRAGMENTS if "\n" not in fragment
    ] + ["\u2028", "\\", "#"]
    texts = [
        generate_mixed_csv(rng, fragments)
        for fragments in [single_line_fragments] * 14 + [CSV_FRAGMENTS] * 4
    ]
    texts += ["", "x\n1\n", "\r\n" * 400 + "x,y\n1,2", 'x,y\n5" nail,7\n"a"b,7\n']
    texts += ['x,y\n"' + "1,2\n" * 200 + '",3\n']
    for index, text in enumerate(texts):
        (input_dir / f"{index}.csv").write_bytes(text.encode())
    (input_dir / "packed.csv.gz").write_bytes(gzip.compress(texts[0].encode()))
    expected = CsvFiles(spark, str(input_dir)).scan(layout).collect()
    assert_same_rows(CsvFiles(splitting, str(input_dir)).scan(layout), expected)
    assert len(expected) > 400


@pytest.mark.parametrize(
    ("line", "complaint"),
    [
        (b"1,2\r3,4\n", "ends a record with a bare CR"),
        (b"1,2,\xf0\r\n", "is not UTF-8"),
    ],
)
def test_malformed_record_in_middle_of_split_file_raises(
    splitting, tmp_path, line, complaint
):
    (tmp_path / "bad.csv").write_bytes(b"x,y\n" * 200 + line + b"5,6\n" * 200)
    with pytest.raises(ValueError, match=f"bad.csv {complaint}"):
        CsvFiles(splitting, str(tmp_path)).scan(LAYOUTS[1])
