"""Shared corpus helpers for id deduplication, tokenisation, row mapping and per-group offsets."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import AbstractContextManager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kentro.arrow import arrow_schema
from kentro.operators.skew import get_task_count, top_n_per_group
from kentro.storage import materialize, preferring

# Words are delimited by ASCII whitespace, the same six characters that ``bytes.split`` uses.
SPACE = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]+"

# Using several lanes (range buckets of a group) per task reduces skew from hash collisions.
_LANES_PER_TASK = 2

# With Spark's default Arrow batch size, copies of the text use hundreds of megabytes in Python.
_SMALL_BATCHES = {"spark.sql.execution.arrow.maxBytesPerBatch": "2m"}

# Maximum number of words cached per worker (about 80 MB), and maximum length of a cached word.
_CACHED_WORDS = 600_000
_CACHED_WORD_LENGTH = 64


class WordCache(dict):
    """Memoises a per-word function. The cache is cleared when it is full."""

    def __init__(self, function: Callable):
        self.function = function

    def compute(self, word):
        return self.function(word)

    def __missing__(self, word):
        value = self.compute(word)
        if len(self) >= _CACHED_WORDS:
            self.clear()
        if len(word) <= _CACHED_WORD_LENGTH:
            self[word] = value
        return value


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row and pass it to ``func``.

    Spark may re-evaluate an expression for every element if a lambda references it directly.
    """
    return F.transform(F.array(value), func)[0]


def deduplicate_by_key(df: DataFrame, key: str = "doc_id") -> DataFrame:
    """Drop rows with a null key and deterministically keep one row per key.

    If the keys are already unique, the rows are not shuffled. That check reads only the key column.
    """
    df = df.filter(F.col(key).isNotNull())
    if not df.groupBy(key).count().filter(F.col("count") > 1).count():
        return df
    keyed_rows = df.select(key, F.struct("*").alias("row"))
    return top_n_per_group(keyed_rows, [key], [F.to_json("row")], 1).select("row.*")


def select_text_bytes(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` as bigint and ``text`` as UTF-8 bytes."""
    return docs.select(
        F.col("doc_id").cast("bigint"), text_or_empty().cast("binary").alias("text")
    )


def rows_of(batch: pa.RecordBatch) -> Iterator[tuple]:
    return zip(*(column.to_pylist() for column in batch.columns))


def rows_to_record_batch(rows: Iterable[Sequence], fields: pa.Schema) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [()] * len(fields)
    return pa.record_batch(
        [pa.array(c, f.type) for c, f in zip(columns, fields)], schema=fields
    )


def flat_map_rows(
    df: DataFrame, func: Callable[..., Iterable[Sequence]], schema: str
) -> DataFrame:
    """Map each row to zero or more rows. Intended for expensive per-row work, such as parsing."""
    output_schema = arrow_schema(schema)

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield rows_to_record_batch(
                (result for row in rows_of(batch) for result in func(*row)),
                output_schema,
            )

    return df.mapInArrow(map_batches, schema)


def use_small_arrow_batches(spark: SparkSession) -> AbstractContextManager:
    """Return a context manager that reduces the Arrow batch size for jobs passing text to Python."""
    return preferring(spark, _SMALL_BATCHES)


def materialize_with_small_batches(df: DataFrame) -> DataFrame:
    with use_small_arrow_batches(df.sparkSession):
        return materialize(df)


def broadcast_cached_model[T](
    spark: SparkSession, build: Callable[..., T], *arguments
) -> Callable[[], T]:
    """Broadcast ``arguments`` and return a getter that builds the model once per Python worker."""
    broadcast_state = spark.sparkContext.broadcast({"arguments": arguments})

    def get_model():
        state = broadcast_state.value
        if "built" not in state:
            state["built"] = build(*state["arguments"])
        return state["built"]

    return get_model


def add_shuffled_offsets(
    rows: DataFrame,
    group_col: str,
    id_cols: Sequence[str],
    amount: Column,
    name: str,
    seed: int = 0,
) -> DataFrame:
    """Add column ``name``, the exclusive prefix sum of ``amount`` per group in seeded random order.

    Each group is range-partitioned into lanes along that order, so even a heavily skewed group is
    spread across all tasks. The result is independent of the lane count. ``rows`` is scanned twice.
    """
    lane_bits = (_LANES_PER_TASK * get_task_count(rows.sparkSession)).bit_length()
    sort_key = F.xxhash64(F.lit(seed), *id_cols)
    rows = rows.withColumns(
        {"_lane": F.shiftright(sort_key, 64 - lane_bits), "_amount": amount}
    )

    def exclusive_prefix_sum(window: Window) -> Column:
        running_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return F.sum("_amount").over(running_window) - F.col("_amount")

    lane_totals = rows.groupBy(group_col, "_lane").agg(
        F.sum("_amount").alias("_amount")
    )
    lane_start = exclusive_prefix_sum(
        Window.partitionBy(group_col).orderBy("_lane")
    ).alias("_lane_start")
    offset_in_lane = exclusive_prefix_sum(
        Window.partitionBy(group_col, "_lane").orderBy(sort_key, *id_cols)
    )
    return (
        rows.join(
            lane_totals.select(group_col, "_lane", lane_start), [group_col, "_lane"]
        )
        .withColumn(name, F.col("_lane_start") + offset_in_lane)
        .drop("_lane", "_amount", "_lane_start")
    )
