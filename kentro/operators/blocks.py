"""Numeric rows cached as dense blocks, for jobs that make many passes over the same data."""

from __future__ import annotations

import math
import pickle
from collections.abc import Callable, Iterator, Sequence
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kentro import limits
from kentro.arrow import arrow_schema, group_batches
from kentro.storage import measure

Kernel = Callable[[np.ndarray], np.ndarray]

# Bounds on the number of values that each task processes in one pass.
_MIN_VALUES_PER_TASK = 1 << 17
_MAX_VALUES_PER_TASK = 1 << 24


def encode(block: np.ndarray) -> bytes:
    """Serialise a matrix, downcasting each integer row to the narrowest type for its range."""
    if block.dtype != np.int64:
        return pickle.dumps((np.ascontiguousarray(block), None))
    row_mins = block.min(axis=1, keepdims=True)
    offsets = (block - row_mins).astype(np.uint64)
    return pickle.dumps(
        ([row.astype(np.min_scalar_type(row.max())) for row in offsets], row_mins)
    )


def decode(data: pa.Buffer) -> np.ndarray:
    rows, row_mins = pickle.loads(data)
    if row_mins is None:
        return rows
    block = np.array(rows, dtype=np.int64)
    block += row_mins
    return block


class Blocks:
    """A DataFrame cached as matrices of bounded size, with one matrix column per input row.

    Each block is sent to Python as one binary value, which avoids per-row serialisation overhead.
    The blocks are checkpointed, so they are reloaded after executor loss without rescanning the
    input. Use it as a context manager to unpersist the cache on exit.
    """

    def __init__(
        self,
        rows: DataFrame,
        to_matrix: Callable[[pa.RecordBatch], np.ndarray],
        height: int,
    ) -> None:
        rows_per_block = max(limits.BLOCK_VALUES // height, 1)

        def encode_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for group in group_batches(batches, rows_per_block):
                matrix = to_matrix(pa.concat_batches(group))
                for start in range(0, matrix.shape[1], rows_per_block):
                    block = matrix[:, start : start + rows_per_block]
                    yield pa.record_batch(
                        {"block": [encode(block)], "size": [block.size]}
                    )

        encoded_df, size = measure(
            rows.mapInArrow(encode_batches, "block binary, size bigint"), F.col("size")
        )
        parallelism = rows.sparkSession.sparkContext.defaultParallelism
        self.size = size
        self.is_empty = size == 0
        self._tasks = max(
            min(parallelism, size // _MIN_VALUES_PER_TASK),
            size // _MAX_VALUES_PER_TASK,
            1,
        )
        self._stored = encoded_df.select("block")
        self._blocks = self._stored.coalesce(self._tasks).persist()

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._blocks.unpersist()

    def map(
        self,
        kernel: Callable[[np.ndarray], Sequence],
        schema: str,
        *,
        cached: bool = True,
    ) -> DataFrame:
        """Apply ``kernel`` to each block. It must return one array per column of ``schema``.

        With ``cached=False``, blocks are read from the checkpoint, which keeps the input's
        partitioning.
        """
        output_schema = arrow_schema(schema)

        def apply_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for block in _decode_blocks(batches):
                yield pa.record_batch(list(kernel(block)), schema=output_schema)

        return (self._blocks if cached else self._stored).mapInArrow(
            apply_kernel, schema
        )

    def total(
        self, kernel: Kernel, shape: tuple[int, ...], *, exact: bool
    ) -> np.ndarray:
        """Sum the arrays that ``kernel`` returns for all blocks, in one Spark job."""
        merge_on_driver = self._tasks * math.prod(shape) <= limits.FETCHED_VALUES
        return sum_partition_arrays(
            self._blocks,
            lambda batches: map(kernel, _decode_blocks(batches)),
            shape,
            exact,
            merge_on_driver,
        )


def sum_partition_arrays(
    df: DataFrame,
    compute_arrays: Callable[[Iterator[pa.RecordBatch]], Iterator[np.ndarray]],
    shape: tuple[int, ...],
    exact: bool = False,
    merge_on_driver: bool = False,
) -> np.ndarray:
    """Sum the arrays that ``compute_arrays`` yields from the batches of each partition.

    With ``exact`` the entries are integers of up to 38 digits; otherwise they are doubles. Each
    task computes a partial sum. These are merged with a shuffle unless ``merge_on_driver`` is set,
    which is only suitable when they are known to be small enough to collect.
    """
    dtype, python_type = (object, int) if exact else (float, float)
    sql_type = "decimal(38,0)" if exact else "double"
    arrow_type = pa.list_(pa.decimal128(38) if exact else pa.float64())

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = sum(compute_arrays(batches), np.zeros(shape, dtype))
        yield pa.record_batch({"sums": pa.array([sums.ravel().tolist()], arrow_type)})

    partial_sums_df = df.mapInArrow(sum_partition, f"sums array<{sql_type}>")
    total = np.zeros(math.prod(shape), dtype)
    if merge_on_driver:
        for (sums,) in partial_sums_df.collect():
            total += np.array(list(map(python_type, sums)), dtype)
    else:
        entries_df = partial_sums_df.select(F.posexplode("sums")).filter(
            F.col("col") != 0
        )
        for position, value in entries_df.groupBy("pos").agg(F.sum("col")).collect():
            total[position] = python_type(value)
    return total.reshape(shape)


def _decode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    return (decode(block.as_buffer()) for batch in batches for block in batch["block"])
