"""Conversions between Python values, Arrow batches, NumPy arrays and DataFrames."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Columnar form of an array of structs: one NumPy array per field. A vector field is a matrix with
# one column per vector.
Records = dict[str, np.ndarray]

_OUTPUT_BATCH_ROWS = 1 << 15


def arrow_schema(schema: str) -> pa.Schema:
    """Convert a DDL string such as ``"x bigint, y bigint"`` to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(schema))


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small (model-sized) DataFrame via Arrow, so reading it needs no Python worker."""
    pa_schema = arrow_schema(schema)
    records = [dict(zip(pa_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, pa_schema), schema)


def vectors_to_matrix(vectors: pa.Array) -> np.ndarray:
    """Convert equal-length numeric lists to a matrix with one column per list."""
    values = vectors.flatten().to_numpy(zero_copy_only=False)
    return np.ascontiguousarray(values.reshape(len(vectors), -1).T)


def stack_fields(records: Records, fields: Sequence[str], dtype: type) -> np.ndarray:
    """Stack numeric fields, or a single vector field, into a matrix with one column per record."""
    return np.vstack([records[field] for field in fields], dtype=dtype)


def group_batches(batches: Iterable, min_rows: int) -> Iterator[list]:
    """Yield groups of consecutive batches with at least ``min_rows`` rows, then any remainder."""
    group, row_count = [], 0
    for batch in batches:
        group.append(batch)
        row_count += len(batch)
        if row_count >= min_rows:
            yield group
            group, row_count = [], 0
    if row_count:
        yield group


def map_blocks(
    df: DataFrame,
    key_cols: Sequence[str],
    input_cols: Sequence[str],
    kernel: Callable[..., Iterator[Sequence]],
    schema: str,
) -> DataFrame:
    """Apply a NumPy kernel to each row of a DataFrame whose rows hold size-bounded data blocks.

    The kernel receives one argument per column in ``input_cols``: ``Records`` for an array of
    structs (empty if null) and a buffer for a binary value. It yields result chunks, each with one
    array per column of ``schema``. The input row's ``key_cols`` are prepended to the output.
    """
    pa_schema = arrow_schema(schema)

    def process_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for row_index, kernel_args in enumerate(
            zip(*(_decode_column(batch[name]) for name in input_cols))
        ):
            for chunk in kernel(*kernel_args):
                yield _append_result_columns(
                    batch.select(key_cols),
                    np.full(len(chunk[0]), row_index),
                    chunk,
                    pa_schema,
                )

    key_fields = [df.schema[key] for key in key_cols]
    return _map_batches(
        df.select(*key_cols, *input_cols), process_batch, key_fields, schema
    )


def explode_blocks_with_columns(
    df: DataFrame,
    input_cols: Sequence[str],
    kernel_fields: Sequence[str],
    kernel: Callable[..., Iterator[Sequence]],
    schema: str,
) -> DataFrame:
    """Explode blocks of rows and append the columns computed by a NumPy kernel.

    The first of ``input_cols`` holds the rows; only their ``kernel_fields`` are passed to the
    kernel. Each chunk it yields contains row indices into that block, followed by one array per
    column of ``schema``.
    """
    pa_schema, (block_col, *other_cols) = arrow_schema(schema), input_cols

    def process_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        decoded = zip(
            _decode_column(batch[block_col], kernel_fields),
            *(_decode_column(batch[name]) for name in other_cols),
        )
        for block, kernel_args in zip(batch[block_col], decoded):
            rows = pa.RecordBatch.from_struct_array(block.values)
            for indices, *chunk in kernel(*kernel_args):
                yield _append_result_columns(rows, indices, chunk, pa_schema)

    passthrough_fields = df.schema[block_col].dataType.elementType.fields
    return _map_batches(
        df.select(*input_cols), process_batch, passthrough_fields, schema
    )


def _map_batches(
    df: DataFrame, process_batch: Callable, passthrough_fields: list, schema: str
) -> DataFrame:
    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunks = (chunk for batch in batches for chunk in process_batch(batch))
        return map(pa.concat_batches, group_batches(chunks, _OUTPUT_BATCH_ROWS))

    return df.mapInArrow(
        process_partition,
        StructType([*passthrough_fields, *StructType.fromDDL(schema)]).toNullable(),
    )


def _append_result_columns(
    rows: pa.RecordBatch, indices: np.ndarray, chunk: Sequence, pa_schema: pa.Schema
) -> pa.RecordBatch:
    result_columns = [
        pa.array(values, field.type)
        for values, field in zip(chunk, pa_schema, strict=True)
    ]
    return pa.record_batch(
        rows.take(indices).columns + result_columns, rows.schema.names + pa_schema.names
    )


def _decode_column(
    column: pa.Array, field_names: Sequence[str] | None = None
) -> Iterator[Records | pa.Buffer]:
    if not pa.types.is_list(column.type):
        yield from (value.as_buffer() for value in column)
        return
    records = column.flatten()
    field_arrays = {
        field.name: (
            vectors_to_matrix(values)
            if pa.types.is_list(field.type)
            else values.to_numpy()
        )
        for field, values in zip(records.type, records.flatten())
        if len(values) and (field_names is None or field.name in field_names)
    }
    offset = 0
    for length in column.value_lengths().fill_null(0).to_pylist():
        block_slice = slice(offset, offset + length)
        yield (
            {name: values[..., block_slice] for name, values in field_arrays.items()}
            if length
            else {}
        )
        offset += length
