"""Run a Python generator inside tasks, exchanging rows with the JVM in Arrow batches.

Only one batch of input and one of output is in memory at a time, however many rows a single
input row expands to.
"""

from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

BATCH_ROWS = 10_000

# Rows by column name. A value that is no Arrow array holds for all rows; an absent one is null.
Block = Mapping[str, object]


def generate_rows(
    frame: DataFrame,
    generate: Callable[[Iterator[tuple]], Iterable[tuple]],
    schema: str,
    batch_rows: int = BATCH_ROWS,
) -> DataFrame:
    """Stream each partition's rows through ``generate``, as tuples, in their stored order."""
    struct = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(struct)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        output = iter(generate(_iter_tuples(batches)))
        while chunk := list(islice(output, batch_rows)):
            yield pa.record_batch(list(zip(*chunk)), schema=arrow_schema)

    return frame.mapInArrow(run, struct)


def generate_blocks(
    frame: DataFrame,
    generate: Callable[[Iterator[tuple]], Iterable[Block]],
    schema: str,
) -> DataFrame:
    """Like ``generate_rows``, for a generator that makes a whole ``Block`` of rows at a time."""
    struct = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(struct)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gathered, rows = [], 0
        for block in generate(_iter_tuples(batches)):
            gathered.append(_to_record_batch(block, arrow_schema))
            rows += gathered[-1].num_rows
            if rows >= BATCH_ROWS:
                yield pa.concat_batches(gathered)
                gathered, rows = [], 0
        if rows:
            yield pa.concat_batches(gathered)

    return frame.mapInArrow(run, struct)


def _iter_tuples(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(values.to_pylist() for values in batch))


def _to_record_batch(block: Block, schema: pa.Schema) -> pa.RecordBatch:
    rows = next(
        (len(value) for value in block.values() if isinstance(value, pa.Array)), 1
    )
    columns = [
        (
            value
            if isinstance(value, pa.Array)
            else pa.repeat(pa.scalar(value, kind), rows)
        )
        for value, kind in zip(map(block.get, schema.names), schema.types)
    ]
    return pa.RecordBatch.from_arrays(columns, schema=schema)
