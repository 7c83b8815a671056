"""Joins, row numbering and grouping that stay parallel on skewed keys."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, StringType, StructField, StructType

from kentro import limits
from kentro.functions.geometry import ColumnOrName, nested_literal, truncated_divide
from kentro.storage import materialize, measure

# Expected number of sampled rows for a key at the salting threshold.
_SAMPLES_PER_TASK = 100


def get_task_count(spark: SparkSession) -> int:
    """Return the partition count for compute-heavy stages on small data, which Spark would coalesce."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def collect_rows_by_key(
    df: DataFrame, keys: Sequence[str], *fields: ColumnOrName
) -> DataFrame:
    """Return one row per key, with ``fields`` collected into the array-of-structs column ``rows``.

    Group sizes must be bounded, e.g. by ``split_by_group_size`` or ``split_groups_into_blocks``.
    """
    grouped = df.repartition(get_task_count(df.sparkSession), *keys).groupBy(*keys)
    return grouped.agg(F.collect_list(F.struct(*fields)).alias("rows"))


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition only if there are fewer partitions than cores, as with a few small input files."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() < cores else df


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join two DataFrames, treating null keys as equal, as ``groupBy`` does."""
    aliases = {key: f"_other_{key}" for key in keys}
    conditions = [F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def skew_safe_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    row_weight: int = 1,
) -> DataFrame:
    """Join ``df`` to a lookup table with few rows per key. ``how`` is inner, left, semi or anti.

    ``lookup`` is eagerly materialized and measured. If it is small, it is broadcast to avoid
    shuffling ``df``. Otherwise hot keys are salted to spread their rows over several tasks.
    If each row packs a block of records, ``row_weight`` is the number of records per row.
    """
    lookup, size_bytes = measure(lookup, estimate_row_bytes(lookup))
    return skew_safe_join_with_size(df, lookup, size_bytes, keys, how, row_weight)


def skew_safe_join_with_size(
    df: DataFrame,
    lookup: DataFrame,
    size_bytes: int,
    keys: Sequence[str],
    how: str,
    row_weight: int,
) -> DataFrame:
    """Like ``skew_safe_join``, for an already materialized ``lookup`` of at most ``size_bytes``."""
    if size_bytes <= limits.BROADCAST_BYTES:
        return null_safe_join(df, F.broadcast(lookup), keys, how)
    return _salted_join(df, lookup, keys, how, max(limits.TASK_ROWS // row_weight, 1))


def estimate_row_bytes(df: DataFrame) -> Column:
    """Estimate the in-memory size of each row in bytes."""
    return reduce(operator.add, map(_estimate_field_bytes, df.schema))


def _estimate_field_bytes(field: StructField) -> Column:
    data_type = field.dataType
    if isinstance(data_type, (StringType, BinaryType)):
        return F.coalesce(F.octet_length(field.name), F.lit(0)).cast("bigint") + 8
    if isinstance(data_type, ArrayType):
        element_words = (
            len(data_type.elementType) + 2
            if isinstance(data_type.elementType, StructType)
            else 1
        )
        return (
            F.coalesce(F.array_size(field.name), F.lit(0)).cast("bigint")
            * 8
            * element_words
            + 16
        )
    return F.lit(8 * (len(data_type) + 2 if isinstance(data_type, StructType) else 1))


def _salted_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str, rows_per_task: int
) -> DataFrame:
    """Join with hot keys salted. Sampling only sets the salt count per key; every row is joined."""
    fraction = min(_SAMPLES_PER_TASK / rows_per_task, 1.0)
    hot_keys = materialize(
        df.sample(fraction, seed=0)
        .groupBy(*keys)
        .agg(F.ceil(F.count("*") / (fraction * rows_per_task)).alias("_salts"))
        .filter(F.col("_salts") > 1)
        .orderBy(F.desc("_salts"))
        .limit(limits.SALTED_KEYS)
    )
    salt_count = F.coalesce("_salts", F.lit(1))

    def add_salt(table: DataFrame, salt: Column) -> DataFrame:
        with_salt_counts = null_safe_join(table, F.broadcast(hot_keys), keys, "left")
        return with_salt_counts.withColumn("_salt", salt).drop("_salts")

    salted_df = add_salt(df, F.pmod(_salt_hash(df), salt_count))
    replicated_lookup = add_salt(
        lookup, F.explode(F.sequence(F.lit(0), salt_count - 1))
    )
    return null_safe_join(
        salted_df, replicated_lookup.hint("merge"), [*keys, "_salt"], how
    ).drop("_salt")


def _salt_hash(df: DataFrame) -> Column:
    """Hash each row with its partition id to spread duplicates. Unlike ``rand``, it is stable on retry."""
    return F.xxhash64(F.spark_partition_id(), *df.columns)


def with_group_aggregates(
    df: DataFrame, by: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Add group-level aggregates to each row. Avoids a window, which sends each group to one task."""
    df = materialize(df)
    aggregated = df.groupBy(*by).agg(*aggregates)
    if by:
        return skew_safe_join(df, aggregated, by)
    field_values = zip(aggregated.schema, aggregated.first())
    return df.withColumns(
        {field.name: F.lit(v).cast(field.dataType) for field, v in field_values}
    )


def split_by_group_size(
    df: DataFrame, by: Sequence[str], max_rows: int
) -> tuple[DataFrame, DataFrame | None]:
    """Split into rows of groups with at most ``max_rows`` rows and rows of larger groups (or None)."""
    large_groups = _find_large_groups(df, by, max_rows)
    if large_groups is None:
        return df, None
    with_sizes = skew_safe_join(df, large_groups, by, "left")
    is_small = F.col("_size").isNull()
    return with_sizes.filter(is_small).drop("_size"), with_sizes.filter(~is_small).drop(
        "_size"
    )


def _find_large_groups(
    df: DataFrame, by: Sequence[str], max_rows: int
) -> DataFrame | None:
    group_sizes = df.groupBy(*by).agg(F.count("*").alias("_size"))
    large_groups, count = measure(
        group_sizes.filter(F.col("_size") > max_rows), F.lit(1)
    )
    return large_groups if count else None


def with_row_index(
    df: DataFrame, order_by: Sequence[str], output_column: str
) -> DataFrame:
    """Sort the rows and add a zero-based index, using one shuffle and no global window."""
    partitioned = _range_partition(df, order_by)
    partition_stats = partitioned.groupBy("_range").agg(F.count("*"), F.min("_row"))
    return partitioned.withColumn(
        output_column, F.col("_row") + _partition_offset(partition_stats)
    ).drop("_range", "_row")


def with_running_total(
    df: DataFrame, order_by: Sequence[str], value_column: str, output_column: str
) -> DataFrame:
    """Add the sum of ``value_column`` over all preceding rows, without a global window."""
    partitioned = _range_partition(df, order_by)
    partition_stats = partitioned.groupBy("_range").agg(F.sum(value_column), F.lit(0))
    local_total = F.sum(value_column).over(
        Window.partitionBy("_range").orderBy("_row")
    ) - F.col(value_column)
    return partitioned.withColumn(
        output_column, local_total + _partition_offset(partition_stats)
    ).drop("_range", "_row")


def _range_partition(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Range-partition and sort, then materialize to fix the sampled boundaries before any counting."""
    # Using the hash as the last key lets rows with equal sort keys be split across partitions.
    partitioned = df.repartitionByRange(*order_by, _salt_hash(df)).sortWithinPartitions(
        *order_by
    )
    id_columns = {
        "_range": F.spark_partition_id(),
        "_row": F.monotonically_increasing_id(),
    }
    return materialize(partitioned.withColumns(id_columns))


def _partition_offset(partition_stats: DataFrame) -> Column:
    """Return each partition's offset: the total size of preceding partitions minus its origin.

    ``partition_stats`` has one ``(range, size, origin)`` row per partition.
    """
    stats = {index: (size, origin) for index, size, origin in partition_stats.collect()}
    sizes, origins = zip(
        *(stats.get(index, (0, 0)) for index in range(max(stats, default=0) + 1))
    )
    offsets = [
        prefix_sum - origin
        for prefix_sum, origin in zip(accumulate(sizes, initial=0), origins)
    ]
    return nested_literal(offsets, "array<bigint>")[F.col("_range")]


def split_groups_into_blocks(
    df: DataFrame, by: Sequence[str], order_by: Sequence[str], max_rows: int
) -> DataFrame:
    """Split each group into consecutive blocks of at most ``max_rows`` rows.

    Adds ``block`` (zero-based, following ``order_by``) and ``blocks`` (the group's block count).
    Only groups that exceed one block are sorted.
    """
    large_groups = _find_large_groups(df, by, max_rows)
    single_block_columns = {
        "block": F.lit(0).cast("bigint"),
        "blocks": F.lit(1).cast("bigint"),
    }
    if large_groups is None:
        return df.withColumns(single_block_columns)

    with_sizes = skew_safe_join(
        df, with_running_total(large_groups, by, "_size", "_first"), by, "left"
    )
    small_df = with_sizes.filter(F.col("_size").isNull()).withColumns(
        single_block_columns
    )
    large_df = with_row_index(
        with_sizes.filter(F.col("_size").isNotNull()), [*by, *order_by], "_position"
    )
    large_df = large_df.withColumns(
        {
            "block": truncated_divide(
                F.col("_position") - F.col("_first"), F.lit(max_rows)
            ),
            "blocks": truncated_divide(F.col("_size") + max_rows - 1, F.lit(max_rows)),
        }
    )
    return small_df.unionByName(large_df.drop("_position")).drop("_size", "_first")


def with_group_row_index(
    df: DataFrame, by: Sequence[str], order_by: Sequence[str], output_column: str
) -> DataFrame:
    """Add a zero-based row index within each group. Each window partition is limited to one block."""
    if not by:
        return with_row_index(df, order_by, output_column)
    index_in_block = (
        F.row_number().over(Window.partitionBy(*by, "block").orderBy(*order_by)) - 1
    )
    return (
        split_groups_into_blocks(df, by, order_by, limits.TASK_ROWS)
        .withColumn(output_column, F.col("block") * limits.TASK_ROWS + index_in_block)
        .drop("block", "blocks")
    )


def top_n_per_group(
    df: DataFrame, by: Sequence[str], order_by: Sequence[ColumnOrName], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, with their one-based rank in ``place``.

    Spark limits each input partition to ``n`` rows per group before the shuffle, but only up to
    ``windowGroupLimitThreshold``. Above that, a salted ranking pre-filters the rows instead.
    """

    def rank_and_limit(table: DataFrame, *salt: Column) -> DataFrame:
        rank = F.row_number().over(Window.partitionBy(*by, *salt).orderBy(*order_by))
        return table.withColumn("place", rank).filter(F.col("place") <= n)

    spark = df.sparkSession
    if not by:
        df = df.orderBy(*order_by).limit(n)
    elif n > int(spark.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")):
        df = rank_and_limit(df, F.pmod(_salt_hash(df), F.lit(get_task_count(spark))))
    return rank_and_limit(df).withColumn("place", F.col("place").cast("bigint"))
