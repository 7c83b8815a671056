"""Tiled computation of metrics that depend on all pairwise distances within a group.

These metrics take time quadratic in the group size, but do not need a row per pair. Each group is
split into bounded blocks, and each pair of blocks forms a tile that one task reduces to sums,
minima or maxima. A small group is a single tile, while a large one is distributed across executors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kentro import limits
from kentro.arrow import Records, map_blocks
from kentro.functions.geometry import ColumnOrName
from kentro.operators.skew import (
    collect_rows_by_key,
    split_groups_into_blocks,
    get_task_count,
)

TileKernel = Callable[[Records, Records], Iterator[Sequence]]

_TILE_SIDES = ("own", "other")


def reduce_tiles(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    fields: Sequence[ColumnOrName],
    kernel: TileKernel,
    schema: str,
) -> DataFrame:
    """Apply ``kernel(block, other_block)`` to each tile and return its output with the ``by`` columns.

    Blocks follow ``order`` and contain the given ``fields``; rows within a block are unordered.
    Each block is paired once with every block in its group, including itself.
    """
    blocks = split_groups_into_blocks(df, by, order, limits.TILE_ROWS)
    blocks = collect_rows_by_key(blocks, [*by, "block", "blocks"], *fields)
    single_block_tiles = blocks.filter(F.col("blocks") == 1).select(
        *by, F.col("rows").alias("own")
    )

    # Replicate each block of a multi-block group across its row and column of the tile grid.
    sides = F.array(
        F.struct(F.array("block", "partner").alias("tile"), F.lit("own").alias("side")),
        F.struct(
            F.array("partner", "block").alias("tile"), F.lit("other").alias("side")
        ),
    )
    num_partitions = get_task_count(df.sparkSession)
    paired_tiles = (
        blocks.filter(F.col("blocks") > 1)
        .repartition(num_partitions, *by, "block")
        .withColumn("partner", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select(*by, "rows", F.inline(sides))
        .repartition(num_partitions, *by, "tile")
        .groupBy(*by, "tile")
        .agg(*(_first_rows_for_side(side) for side in _TILE_SIDES))
    )
    tiles = paired_tiles.unionByName(single_block_tiles, allowMissingColumns=True)
    return map_blocks(
        tiles, by, _TILE_SIDES, lambda own, other: kernel(own, other or own), schema
    )


def _first_rows_for_side(side: str) -> Column:
    return F.first(
        F.when(F.col("side") == side, F.col("rows")), ignorenulls=True
    ).alias(side)
