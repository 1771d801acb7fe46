"""Adding columns to a caller's table, whatever its other columns are called."""

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from routebook.operators.columns import alias_by_position

Batches = Iterator[pa.RecordBatch]

# Array work on this much text stays within the processor's caches.
SLICE_SIZE = 1 << 19


def slices(batches: Batches, column: str, size: int = SLICE_SIZE) -> Batches:
    """``batches`` in runs of whole rows with about ``size`` bytes or list items in ``column``."""
    for batch in batches:
        values = batch[column]
        length = (
            pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
        )
        run = np.cumsum(length(values).fill_null(0).to_numpy(), dtype=np.int64) // size
        for start, end in pairwise(
            [*np.flatnonzero(np.diff(run, prepend=-1)), len(run)]
        ):
            yield batch.slice(start, end - start)


def map_batches(
    frame: DataFrame, compute: Callable[[Batches], Iterator[Sequence]], schema: str
) -> DataFrame:
    """``mapInArrow`` for a function that yields plain sequences of columns in schema order."""
    struct = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(struct)

    def run(batches):
        for columns in compute(batches):
            yield pa.record_batch(
                _to_arrow_arrays(columns, arrow_schema), schema=arrow_schema
            )

    return frame.mapInArrow(run, struct)


def map_groups(grouped, compute: Callable[..., Sequence], schema: str) -> DataFrame:
    """``applyInArrow``, on groups or cogroups, for a function that returns columns in order."""
    struct = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(struct)

    def run(*tables):
        return pa.table(
            _to_arrow_arrays(compute(*tables), arrow_schema), schema=arrow_schema
        )

    if isinstance(grouped, GroupedData):
        return grouped.applyInArrow(lambda rows: run(rows), struct)
    return grouped.applyInArrow(lambda left, right: run(left, right), struct)


def add_columns(
    frame: DataFrame,
    sources: Sequence[str],
    compute: Callable[..., Sequence],
    schema: str,
) -> DataFrame:
    """Add the columns of ``schema``, computed from slices of ``sources``, the largest first.

    They replace any columns of the same names.
    """
    added = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(added)
    frame = frame.drop(*added.names)
    numbered, alias = alias_by_position(frame)
    names = [*numbered.columns, *added.names]

    def run(batches):
        for part in slices(batches, alias[sources[0]]):
            computed = _to_arrow_arrays(
                compute(*(part[alias[name]] for name in sources)), arrow_schema
            )
            yield pa.record_batch([*part.columns, *computed], names)

    widened = numbered.mapInArrow(run, StructType([*numbered.schema, *added]))
    return widened.toDF(*frame.columns, *added.names)


def pack_rows(frame: DataFrame, **working: Column) -> DataFrame:
    """Put each row into one column ``row``, out of the way of the ``working`` columns."""
    return frame.select(
        F.struct("*").alias("row"),
        *(column.alias(name) for name, column in working.items())
    )


def unpack_rows(frame: DataFrame, *added: str) -> DataFrame:
    """The packed rows, followed by the ``added`` columns, which replace any of the same names."""
    own = [
        name for name in frame.schema["row"].dataType.names if name.lower() not in added
    ]
    return frame.select(*(col("row")[name].alias(name) for name in own), *added)


def _to_arrow_arrays(columns: Sequence, schema: pa.Schema) -> list[pa.Array]:
    return [
        pa.array(values, kind)
        for values, kind in zip(columns, schema.types, strict=True)
    ]
