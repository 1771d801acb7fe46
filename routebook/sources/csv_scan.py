"""Read many standalone CSV files in a single scan with Spark's native reader.

Quoted fields may contain line breaks, so the reader assigns each file to one task. Records are
split on LF, and a preceding CR is classified per record as data or part of the line ending. A file
may therefore mix LF and CRLF, and parses the same as it would inside an archive.

Large files are split across tasks by ``csv_splits``, with the same result. They fall back to the
native reader only if their lines turn out not to map one-to-one to records.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property, partial

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    col,
    concat,
    lit,
    struct,
    when,
)

from routebook.functions.expressions import aliased_columns
from routebook.operators.generators import generate_rows
from routebook.operators.skew import lookup, estimate_task_count
from routebook.schemas import to_ddl
from routebook.sources.csv_blocks import has_bare_cr, read_header
from routebook.sources.csv_records import NamedLayout, Layout
from routebook.sources.csv_splits import line_records
from routebook.task_files import ListedFileOpener
from routebook.workspace import materialize, new_temp_path, write_table

MAX_COLUMNS = 1000
MAX_HEADER_BYTES = 1 << 20
SPLIT_SETTING = "spark.routebook.splitCsvBytes"
DEFAULT_SPLIT_BYTES = 32 << 20

_CSV_OPTIONS = {
    "multiLine": True,
    "lineSep": "\n",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
}
_NOT_UTF8_MESSAGE = "is not UTF-8 text"

# Matches the replacement character Spark substitutes for invalid UTF-8, or a CR within a record.
_SUSPECT_TEXT_PATTERN = r"r'\uFFFD|\r[^\r\n]'"


def get_split_bytes(spark: SparkSession) -> int:
    """Return the size in bytes above which a file is split across tasks."""
    return int(spark.conf.get(SPLIT_SETTING, str(DEFAULT_SPLIT_BYTES)))


@dataclass(frozen=True)
class CsvFiles:
    """The CSV files found recursively under ``path`` whose names match the glob ``file_name``."""

    spark: SparkSession
    path: str | list[str]
    file_name: str = "*"

    @cached_property
    def headers(self) -> DataFrame:
        """The ``path`` and ``header`` of each file. Only the start of each file is read.

        Raises:
            ValueError: if a header is not UTF-8, or exceeds ``MAX_COLUMNS`` or ``MAX_HEADER_BYTES``.
        """
        schema = "path string, header array<string>, fault string"
        headers = self._stored(generate_rows(self._listed(), _read_headers, schema))
        _raise_on_invalid_files(headers)
        return headers.drop("fault")

    def scan(self, layout: Layout) -> DataFrame:
        """Return the ``path``, 1-based ``row_no`` and ``layout`` columns of every record.

        Files are read eagerly and only those columns are kept. A positional layout does not need
        ``headers``. A file is reread only if it contains U+FFFD or a bare CR, to distinguish valid
        data from corruption, or if it is large and has a stray quote or a multiline field.

        Raises:
            ValueError: if a file is not UTF-8, ends a record with a bare CR, is missing a required
                column, or has an invalid header.
        """
        try:
            records = self._kept(*self._binding(layout))
        except Py4JJavaError as error:
            # Bare CRs make a file look like one line with too many fields, which Spark rejects.
            if "TextParsingException" in str(error):
                self._examine(self._listed())
            raise
        blocks = self._stored(_blocks(records))
        if not (suspect_blocks := blocks.filter("doubtful")).isEmpty():
            self._examine(suspect_blocks.select("path").distinct())
        return (
            lookup(records, blocks.drop("doubtful"), ["block", "path"])
            .filter("place > header_place")
            .selectExpr("path", "place - header_place AS row_no", "record.*")
        )

    @property
    def _choice(self) -> dict:
        return {"recursiveFileLookup": True, "pathGlobFilter": self.file_name}

    def _listed(self) -> DataFrame:
        files = self.spark.read.load(self.path, "binaryFile", **self._choice)
        return files.select(*aliased_columns(path="_metadata.file_path"))

    def _examine(self, files: DataFrame) -> None:
        paths_df = files.select("path").repartition(estimate_task_count(files), "path")
        _raise_on_invalid_files(
            generate_rows(paths_df, _validate_files, "path string, fault string")
        )

    def _stored(self, metadata_df: DataFrame) -> DataFrame:
        """Materialize with a known size, so Spark can broadcast it and not shuffle the records."""
        return write_table(
            metadata_df.hint("rebalance"), new_temp_path(self.spark, "csv-files")
        )

    def _binding(self, layout: Layout) -> tuple[int, Callable[[DataFrame], DataFrame]]:
        """Return how many leading fields the layout needs and a function that applies it."""
        if not isinstance(layout, NamedLayout):
            return max(layout.locate([])) + 1, partial(_apply_layout, layout=layout)
        if layout.needed:
            missing_columns = array_join(
                array_except(lit(sorted(layout.needed)), "header"), ", "
            )
            error_message = when(
                missing_columns != "", concat(lit("has no column "), missing_columns)
            )
            _raise_on_invalid_files(self.headers.withColumn("fault", error_message))
        files = self.headers.select(
            "path", array(layout.locate_in("header")).alias("positions")
        )
        (width,) = files.selectExpr(
            "greatest(max(array_max(positions)), 0) + 1"
        ).first()
        return width, partial(_apply_layout, layout=layout, files=files)

    def _kept(
        self, width: int, layout_fn: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Parse and materialize all records, including headers. Spark prunes files by metadata."""
        schema = to_ddl(
            dict.fromkeys([*(f"text_{i}" for i in range(width + 1)), "raw"], "string")
        )
        csv_df = self.spark.read.csv(
            self.path,
            schema,
            columnNameOfCorruptRecord="raw",
            **self._choice,
            **_CSV_OPTIONS,
        )

        def read_unsplit(file_filter: Column) -> DataFrame:
            return materialize(layout_fn(_extract_records(csv_df.filter(file_filter))))

        split_bytes = get_split_bytes(self.spark)
        is_large = col("_metadata.file_size") > split_bytes
        file_path = col("_metadata.file_path")
        if not csv_df.filter(is_large).select(file_path).first():
            return read_unsplit(~is_large)
        lines_df = self.spark.read.text(self.path, lineSep="\n", **self._choice).filter(
            is_large
        )
        split_df = materialize(
            layout_fn(line_records(lines_df, width).withColumn("ends_line", lit(None)))
        )
        # Safe to collect: these are a subset of the paths Spark has already listed on the driver.
        fallback_paths = [
            row.path
            for row in split_df.filter("irregular").select("path").distinct().collect()
        ]
        return split_df.filter(~col("path").isin(fallback_paths)).union(
            read_unsplit(~is_large | file_path.isin(fallback_paths))
        )


def _extract_records(csv_df: DataFrame) -> DataFrame:
    """Extract each row's leading ``fields`` and its ``place``, a sequential index in its file.

    For a record with fewer fields than the schema, Spark also provides the ``raw`` text without
    its line ending. If the fields contain more CRs than that text, the extra CR belongs to the
    line ending, and ``ends_line`` holds the index of the last field, which contains it.
    """
    field_names = csv_df.drop("raw").columns
    fields_sql = f"array({', '.join(field_names)})"
    last_index_sql = f"greatest({', '.join(f'nvl2({name}, {i}, 0)' for i, name in enumerate(field_names))})"
    return (
        csv_df.filter(r"raw IS NULL OR btrim(raw, '\r') != ''")
        .select(
            "raw",
            *aliased_columns(
                path="_metadata.file_path", place="monotonically_increasing_id()"
            ),
            *aliased_columns(
                fields=fields_sql,
                joined=f"array_join({fields_sql}, ',', '')",
                last=last_index_sql,
            ),
        )
        .select(
            "path",
            "place",
            "fields",
            *aliased_columns(
                block="0L",
                irregular="false",
                ends_line=f"if({_count_cr_sql('joined')} > {_count_cr_sql('raw')}, last, NULL)",
                doubtful=f"coalesce(raw, joined) RLIKE {_SUSPECT_TEXT_PATTERN}",
            ),
        )
    )


def _apply_layout(
    records: DataFrame, layout: Layout, files: DataFrame | None = None
) -> DataFrame:
    """Build the ``record`` struct from the layout's positions, or per-file ones from ``files``."""
    layout_positions = layout.locate([])
    if files is None:
        records = records.withColumn("positions", lit(layout_positions))
    else:
        records = lookup(records, files, ["path"])
    field_cols = aliased_columns(
        **{
            f"field_{i}": _field_text_sql(f"positions[{i}]")
            for i in range(len(layout_positions))
        }
    )
    metadata_cols = "path", "block", "place", "doubtful", "irregular"
    return records.select(*metadata_cols, *field_cols).select(
        *metadata_cols, struct(layout.columns()).alias("record")
    )


def _blocks(records: DataFrame) -> DataFrame:
    """Compute each block's ``header_place``, the offset that converts ``place`` to a row number."""
    aggregations = aliased_columns(
        first="min(place)", size="count(*)", doubtful="any(doubtful)"
    )
    header_offset_sql = (
        "first + size - sum(size) OVER (PARTITION BY path ORDER BY block)"
    )
    blocks = records.groupBy("path", "block").agg(*aggregations)
    return blocks.select(
        "path", "block", "doubtful", *aliased_columns(header_place=header_offset_sql)
    )


def _count_cr_sql(text_sql: str) -> str:
    return rf"octet_length({text_sql}) - octet_length(replace({text_sql}, '\r'))"


def _field_text_sql(position: str) -> str:
    """Return SQL for the exact text of a field, or an empty string if the field is missing."""
    text_sql = f"coalesce(get(fields, {position}), '')"
    return (
        rf"if({position} = ends_line, trim(TRAILING '\r' FROM {text_sql}), {text_sql})"
    )


def _raise_on_invalid_files(files: DataFrame) -> None:
    if (
        invalid_file := files.filter("fault IS NOT NULL")
        .select("path", "fault")
        .orderBy("path")
        .first()
    ):
        raise ValueError(" ".join(invalid_file))


def _read_headers(paths: Iterator[tuple]) -> Iterator[tuple]:
    opener = ListedFileOpener()
    for (path,) in paths:
        try:
            with opener.stream(path) as stream:
                header = read_header(stream, MAX_HEADER_BYTES)
        except UnicodeDecodeError:
            yield path, None, _NOT_UTF8_MESSAGE
            continue
        if header is None:
            yield path, None, f"has a header of more than {MAX_HEADER_BYTES} bytes"
        elif len(header) > MAX_COLUMNS:
            yield path, None, f"has a header of more than {MAX_COLUMNS} columns"
        else:
            yield path, header, None


def _validate_files(paths: Iterator[tuple]) -> Iterator[tuple]:
    opener = ListedFileOpener()
    for (path,) in paths:
        try:
            with opener.stream(path) as stream:
                if has_bare_cr(stream):
                    yield path, "ends a record with a bare CR instead of LF or CRLF"
        except UnicodeDecodeError:
            yield path, _NOT_UTF8_MESSAGE
