"""Helpers for passing a partition's rows to vectorized code in size-bounded Arrow batches."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rosterloom.llm.arrays import counts_to_offsets, run_start_mask

Batches = Iterable[pa.RecordBatch]
# Small enough that the arrays derived from one batch of text fit in the CPU cache.
MAX_BATCH_BYTES = 1 << 19


def map_batches(
    df: DataFrame,
    func: Callable[[Batches], Iterable[Sequence]],
    schema: StructType | str,
) -> DataFrame:
    """Like ``mapInArrow``, but ``func`` yields lists of columns in schema order."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    schema = schema.toNullable()
    arrow_schema = to_arrow_schema(schema)

    def cast_column(column, field: pa.Field) -> pa.Array:
        if isinstance(column, pa.Array):
            return column.cast(field.type)
        return pa.array(column, field.type)

    def process_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        for columns in func(batch for batch in batches if batch.num_rows):
            yield pa.record_batch(
                list(map(cast_column, columns, arrow_schema)), schema=arrow_schema
            )
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_partition, schema)


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split items into slices of total size at most ``limit``, excluding each slice's last item."""
    starts = np.flatnonzero(run_start_mask(counts_to_offsets(sizes)[:-1] // limit))
    return (
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(sizes)])
    )


def byte_lengths(column: pa.Array) -> np.ndarray:
    """Return the byte length of each string or binary value, or 0 for nulls."""
    return pc.binary_length(column).fill_null(0).to_numpy().astype(np.int64)


def split_batches(
    batches: Batches, column: str, target_bytes: int = MAX_BATCH_BYTES
) -> Batches:
    """Split batches so that each holds up to roughly ``target_bytes`` bytes of ``column``."""
    for batch in batches:
        for row_slice in slice_by_size(byte_lengths(batch[column]), target_bytes):
            yield batch[row_slice]


def split_batches_by_key(
    batches: Batches, key: str, column: str, target_bytes: int
) -> Batches:
    """Like :func:`split_batches`, but keep adjacent rows with the same integer ``key`` together."""
    buffered = []
    for batch in split_batches(batches, column, target_bytes):
        keys = batch[key].to_numpy()
        last_group_start = np.flatnonzero(run_start_mask(keys))[-1]
        if last_group_start or (buffered and buffered[-1][key][-1].as_py() != keys[0]):
            yield pa.concat_batches([*buffered, batch[:last_group_start]])
            buffered = []
        buffered.append(batch[last_group_start:])
    if buffered:
        yield pa.concat_batches(buffered)


def to_int64_arrays(batch: pa.RecordBatch, *names: str) -> list[np.ndarray]:
    """Convert the named integer columns, which must not contain nulls, to int64 arrays."""
    return [batch[name].to_numpy().astype(np.int64, copy=False) for name in names]
