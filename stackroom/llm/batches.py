"""Utilities for processing Arrow batches in bounded chunks to limit Python worker memory."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from stackroom.frames import repartition_for_compute

Batches = Iterable[pa.RecordBatch]
Kernel = Callable[[pa.RecordBatch], pa.RecordBatch]
GroupReader = Callable[[Batches], Batches]

SLICE_BYTES = 2**19
_BATCH_BYTES = 2**22
_MAX_BUFFERED_BATCHES = 8
_BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the size of Arrow batches sent to Python workers, unless a limit is already configured.

    Spark's default batch of 10,000 texts is copied several times off-heap. The setting is only read at
    execution time, so it is left set on the session.
    """
    if spark.conf.get(_BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF_KEY, _BATCH_BYTES)


def release_memory() -> None:
    """Return memory freed by this worker's earlier tasks to the OS. Allocators otherwise retain their peak usage."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def map_slices(
    df: DataFrame,
    kernel: Kernel,
    schema: StructType | str,
    column: str = "text",
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply `kernel` to slices of whole rows, each with about `slice_bytes` of text in `column`."""
    limit_arrow_batch_size(df.sparkSession)
    return df.mapInArrow(partial(_apply_to_slices, kernel, column, slice_bytes), schema)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    kernel: Kernel,
    schema: str,
    shrink: Kernel | None = None,
) -> DataFrame:
    """Group rows by the integer columns `keys` and apply `kernel` to each group.

    The caller must bound the group size or provide `shrink` to compact a group's buffered rows.
    Unlike `applyInArrow`, this sends many small groups to Python in one batch.
    """
    return stream_groups(
        df,
        keys,
        lambda batches: [kernel(_concat_group_batches(batches, shrink))],
        schema,
    )


def stream_groups(
    df: DataFrame,
    keys: Sequence[str],
    reader: GroupReader,
    schema: str,
    order_by: Sequence[Column] = (),
) -> DataFrame:
    """Group rows by the integer columns `keys` and stream each group's batches to `reader`, sorted by `order_by`."""
    limit_arrow_batch_size(df.sparkSession)
    sorted_df = repartition_for_compute(df, *keys).sortWithinPartitions(
        *keys, *order_by
    )
    return sorted_df.mapInArrow(partial(_apply_to_groups, keys, reader), schema)


def slice_batches(batches: Batches, column: str, slice_bytes: int) -> Batches:
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        num_slices = max(round(sizes.sum() / slice_bytes), 1)
        for start, stop in pairwise(
            [
                *find_run_starts(np.cumsum(sizes) * num_slices // (sizes.sum() + 1)),
                len(sizes),
            ]
        ):
            yield batch.slice(start, stop - start)


def coalesce_batches(batches: Batches) -> Batches:
    """Combine consecutive small batches into larger ones."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        if batch.num_rows:
            buffer.append(batch)
            buffered_bytes += batch.nbytes
        if buffered_bytes >= _BATCH_BYTES or len(buffer) == 1024:
            yield pa.concat_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.concat_batches(buffer)


def flatten_utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of non-null `texts` and the offsets delimiting each text."""
    texts = texts.cast(pa.large_binary())
    offsets = np.frombuffer(
        texts.buffers()[1], np.int64, len(texts) + 1, 8 * texts.offset
    )
    return (
        np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def flatten_lists(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values of a list column and the offsets delimiting each list."""
    offsets = column.offsets.to_numpy()
    return column.flatten().to_numpy(), offsets - offsets[0]


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of identical rows across the equal-length `columns`."""
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_run_start)


def concat_aranges(sizes: np.ndarray) -> np.ndarray:
    """Concatenate `arange(size)` for each of `sizes`: [2, 3] gives [0, 1, 0, 1, 2]."""
    return np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)


def _apply_to_slices(
    kernel: Kernel, column: str, slice_bytes: int, batches: Batches
) -> Batches:
    release_memory()
    return coalesce_batches(map(kernel, slice_batches(batches, column, slice_bytes)))


def _apply_to_groups(
    keys: Sequence[str], reader: GroupReader, batches: Batches
) -> Batches:
    release_memory()
    groups = groupby(_iter_key_runs(keys, batches), key=itemgetter(0))
    return coalesce_batches(
        result for _, runs in groups for result in reader(map(itemgetter(1), runs))
    )


def _concat_group_batches(batches: Batches, shrink: Kernel | None) -> pa.RecordBatch:
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if shrink and len(buffer) == _MAX_BUFFERED_BATCHES:
            buffer = [shrink(pa.concat_batches(buffer))]
    return pa.concat_batches(buffer)


def _iter_key_runs(
    keys: Sequence[str], batches: Batches
) -> Iterator[tuple[list[int], pa.RecordBatch]]:
    for batch in batches:
        columns = [batch[key].to_numpy() for key in keys]
        for start, stop in pairwise([*find_run_starts(*columns), batch.num_rows]):
            yield [column[start] for column in columns], batch.slice(
                start, stop - start
            )
