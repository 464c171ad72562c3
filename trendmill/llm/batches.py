"""Apply an Arrow function to a column in slices of bounded size."""

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

# Bounds memory use: the applied functions need tens of bytes for each byte of text.
SLICE_SIZE = 1 << 20


def with_computed_columns(
    rows: DataFrame,
    input_col: str,
    compute_fn: Callable[[pa.Array], Sequence[pa.Array]],
    schema_ddl: str,
    slice_size: int = SLICE_SIZE,
) -> DataFrame:
    """Add the columns in ``schema_ddl`` by applying ``compute_fn`` to a string or array column.

    This does not shuffle. Existing columns with the same name as a new column are replaced.
    """
    added_schema = StructType.fromDDL(schema_ddl)
    passthrough_indices = [
        index
        for index, name in enumerate(rows.columns)
        if name.lower() not in added_schema.names
    ]
    input_index = rows.columns.index(input_col)
    positional_df = rows.toDF(*(f"_{index}" for index in range(len(rows.columns))))
    output_schema = StructType(
        [positional_df.schema[index] for index in passthrough_indices]
        + added_schema.fields
    )

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, input_index, slice_size):
            columns = [
                *(batch.column(index) for index in passthrough_indices),
                *compute_fn(batch.column(input_index)),
            ]
            yield pa.RecordBatch.from_arrays(columns, names=output_schema.names)

    output_names = [
        rows.columns[index] for index in passthrough_indices
    ] + added_schema.names
    return positional_df.mapInArrow(map_batches, output_schema).toDF(*output_names)


def slice_batches(
    batches: Iterator[pa.RecordBatch], column_index: int, slice_size: int = SLICE_SIZE
) -> Iterator[pa.RecordBatch]:
    """Split batches so the given column has at most ``slice_size`` bytes or items, plus one row."""
    for batch in batches:
        column = batch.column(column_index)
        length_fn = (
            pc.list_value_length if pa.types.is_list(column.type) else pc.binary_length
        )
        slice_ids = (
            np.cumsum(length_fn(column).fill_null(0).to_numpy(), dtype=np.int64)
            // slice_size
        )
        slice_starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
        for start, end in pairwise([*slice_starts, len(batch)]):
            yield batch.slice(start, end - start)


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert lengths to Arrow-style offsets: the start of each element, then the final end."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def to_list_array(values: pa.Array | np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Build a list array from flat values and their offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data buffer and offsets of an unsliced large string or large binary array."""
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1)
    return np.frombuffer(data or b"", np.uint8, offsets[-1]), offsets
