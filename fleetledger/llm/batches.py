"""Utilities for running vectorized Arrow and NumPy code over a DataFrame in bounded-size batches."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructField, StructType

# Maximum text bytes or list elements a task processes at once. A single larger value gets its own chunk.
PIECE_SIZE = 1 << 20
# Lower than Spark's 64 MB default, since the JVM and every Python worker hold several copies of a batch.
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 << 20


def map_batches(
    df: DataFrame, func: Callable, schema: pa.Schema | StructType | str
) -> DataFrame:
    """Run `mapInArrow` with small batches. Sets the session's Arrow batch size unless it is already configured."""
    if df.sparkSession.conf.get(BATCH_BYTES_SETTING, None) is None:
        df.sparkSession.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)
    return df.mapInArrow(
        func, from_arrow_schema(schema) if isinstance(schema, pa.Schema) else schema
    )


def split_batches(
    batches: Iterable[pa.RecordBatch], column: int | str
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks of consecutive rows whose text or list sizes in `column` total about PIECE_SIZE."""
    for batch in batches:
        values = batch.column(column)
        length_fn = (
            pc.list_value_length
            if pa.types.is_nested(values.type)
            else pc.binary_length
        )
        cumulative_sizes = np.cumsum(
            length_fn(values).fill_null(0).to_numpy() + 1, dtype=np.int64
        )
        start = 0
        while start < len(batch):
            consumed = cumulative_sizes[start - 1] if start else 0
            stop = max(
                start + 1,
                int(np.searchsorted(cumulative_sizes, consumed + PIECE_SIZE, "right")),
            )
            yield batch.slice(start, stop - start)
            start = stop


def iter_groups(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Yield one batch per run of rows with equal non-null integer keys. The caller must bound the group size."""
    buffered, current_key = [], None
    for batch in batches:
        key_columns = [batch.column(name).to_numpy() for name in keys]
        starts = np.flatnonzero(mark_run_starts(*key_columns))
        for start, stop in zip(starts, [*starts[1:], len(batch)]):
            key = [column[start] for column in key_columns]
            if buffered and key != current_key:
                yield pa.concat_batches(buffered)
                buffered = []
            buffered.append(batch.slice(start, stop - start))
            current_key = key
    if buffered:
        yield pa.concat_batches(buffered)


def to_positional_columns(
    df: DataFrame, names: Sequence[str]
) -> tuple[DataFrame, list[int]]:
    """Return the DataFrame with its columns renamed to c0, c1, ..., and the indices of the columns in `names`."""
    column_names = [name.lower() for name in df.columns]
    return df.toDF(*(f"c{i}" for i in range(len(column_names)))), [
        column_names.index(name.lower()) for name in names
    ]


def append_columns(
    df: DataFrame,
    input_cols: Sequence[str],
    func: Callable[..., Sequence],
    output_ddl: str,
    drop: Sequence[str] = (),
) -> DataFrame:
    """Append the columns that `func` computes from `input_cols`, the first of which must be a text or list column.

    `func` takes one Arrow array per input column and returns one array per column in `output_ddl`.
    Existing columns with the same name as an output are replaced, and columns in `drop` are removed.
    """
    new_fields = StructType.fromDDL(output_ddl).fields
    excluded_names = {
        name.lower() for name in (*drop, *(field.name for field in new_fields))
    }
    passthrough_indices = [
        i for i, name in enumerate(df.columns) if name.lower() not in excluded_names
    ]
    fields = [*(df.schema[i] for i in passthrough_indices), *new_fields]
    schema = StructType(
        [StructField(f"c{i}", field.dataType) for i, field in enumerate(fields)]
    )
    positional_df, input_indices = to_positional_columns(df, input_cols)

    def append_to_batches(batches):
        for chunk in split_batches(batches, input_indices[0]):
            new_columns = func(*(chunk.column(i) for i in input_indices))
            yield pa.record_batch(
                [*(chunk.column(i) for i in passthrough_indices), *new_columns],
                names=schema.names,
            )

    return map_batches(positional_df, append_to_batches, schema).toDF(
        *(field.name for field in fields)
    )


def flat_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all values and their n + 1 offsets. Nulls are treated as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    if not len(values):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from flat bytes and offsets. This is the inverse of `flat_bytes`."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int32)),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build a list array from flat values and offsets."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert the sizes of n contiguous segments to their n + 1 offsets."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment that each element belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def mark_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return a mask that is true for the first row and for every row that differs from the previous one."""
    is_start = np.ones(len(columns[0]), bool)
    is_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return is_start
