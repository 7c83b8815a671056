"""Column expressions for distances, sums and means of points with 32-bit coordinates."""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# A quadtree cell at level n has side length 2**n, so one cell at this level covers the plane.
PLANE_LEVEL = 32


def as_long(value: ColumnOrName) -> Column:
    return (F.col(value) if isinstance(value, str) else value).cast("bigint")


def nested_literal(value: list | dict, data_type: str) -> Column:
    """Build a nested literal as one expression, keeping the query plan small even for large values."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def has_location() -> Column:
    return F.col("x").isNotNull() & F.col("y").isNotNull()


def squared_distance(
    x: ColumnOrName = "x",
    y: ColumnOrName = "y",
    cx: ColumnOrName = "cx",
    cy: ColumnOrName = "cy",
) -> Column:
    """Return the squared Euclidean distance as a double, as the exact value can overflow 64 bits."""
    dx = (as_long(x) - as_long(cx)).cast("double")
    dy = (as_long(y) - as_long(cy)).cast("double")
    return dx * dx + dy * dy


def distance(
    x: ColumnOrName = "x",
    y: ColumnOrName = "y",
    cx: ColumnOrName = "cx",
    cy: ColumnOrName = "cy",
) -> Column:
    return F.sqrt(squared_distance(x, y, cx, cy))


def distance_sort_keys(
    x: ColumnOrName = "x",
    y: ColumnOrName = "y",
    cx: ColumnOrName = "cx",
    cy: ColumnOrName = "cy",
) -> list[Column]:
    """Return two bigint sort keys that rank distances exactly, avoiding false floating-point ties.

    The keys are the quotient and remainder of the squared distance divided by four.
    """
    dx = as_long(x) - as_long(cx)
    dy = as_long(y) - as_long(cy)
    quotient_x, quotient_y = (
        F.shiftright(d, 1) * F.shiftright(d + 1, 1) for d in (dx, dy)
    )
    return [quotient_x + quotient_y, dx.bitwiseAND(1) + dy.bitwiseAND(1)]


def bit_length(value: Column) -> Column:
    """Return the number of binary digits in a non-negative integer. Zero has length 1."""
    return F.length(F.bin(value))


def quadtree_cell(
    level: Column, x: ColumnOrName = "x", y: ColumnOrName = "y"
) -> Column:
    """Return the quadtree cell containing a point as a ``(level, column, line)`` struct."""
    cell_x, cell_y = (
        F.call_function("shiftright", as_long(axis) + 2**31, level) for axis in (x, y)
    )
    return F.struct(level.alias("level"), cell_x.alias("column"), cell_y.alias("line"))


def z_value() -> Column:
    """Return the Z-order (Morton) code of ``x``, ``y``, a sort key that preserves spatial locality.

    Parsing binary digits as base 4 spreads the bits so that the two axes can be interleaved.
    """
    x, y = (
        F.conv(F.bin(F.shiftright(as_long(axis) + 2**31, 1)), 4, 10) for axis in "xy"
    )
    return 2 * as_long(x) + as_long(y)


def format_pair(first: ColumnOrName = "cx", second: ColumnOrName = "cy") -> Column:
    """Format two values as a comma-separated string, which is the sort key for centroid lists."""
    return F.concat_ws(",", first, second)


def bounding_box_aggregates() -> list[Column]:
    """Return the aggregate expressions ``min_x``, ``max_x``, ``min_y`` and ``max_y``."""
    agg_funcs = {"min": F.min, "max": F.max}
    return [
        agg_func(axis).alias(f"{name}_{axis}")
        for axis in "xy"
        for name, agg_func in agg_funcs.items()
    ]


def least(values: Sequence[Column]) -> Column:
    """Return the smallest non-null value. Unlike ``F.least``, accepts fewer than two columns."""
    return F.least(*values) if len(values) > 1 else next(iter(values), F.lit(None))


def exact_coordinate_sum(coordinate: ColumnOrName) -> Column:
    """Aggregate a coordinate into an exact decimal sum, which may exceed 64 bits.

    Summing the high and low 16 bits separately keeps per-row work in fast bigint arithmetic.
    """
    high_sum = F.sum(F.shiftright(as_long(coordinate), 16))
    low_sum = F.sum(as_long(coordinate).bitwiseAND(0xFFFF))
    return high_sum.cast("decimal(20,0)") * 0x10000 + low_sum


def exact_sum_of_squares(coordinate: ColumnOrName) -> Column:
    """Aggregate a coordinate's squares into an exact decimal, summing high and low bits separately."""
    square = as_long(coordinate) * as_long(coordinate)
    high_sum = exact_coordinate_sum(F.shiftright(square, 31)).cast("decimal(26,0)")
    return high_sum * F.lit(1 << 31).cast("decimal(10,0)") + exact_coordinate_sum(
        square % (1 << 31)
    )


def truncated_divide(dividend: ColumnOrName, divisor: ColumnOrName) -> Column:
    """Return the exact quotient truncated toward zero, as a bigint. Integer means use this rule."""
    return F.call_function("div", dividend, divisor)
