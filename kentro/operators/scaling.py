"""Min-max scaling of numeric columns to [0, 1], so that no column's units dominate distances."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kentro.functions.vectors import is_finite


class ColumnRange(NamedTuple):
    """The minimum and maximum values of a column."""

    name: str
    low: float
    high: float

    def scaled(self) -> Column:
        """Return the column scaled to [0, 1]. A constant column scales to 0."""
        if self.high == self.low:
            return F.lit(0.0)
        return (F.col(self.name).cast("double") - self.low) / (self.high - self.low)


def filter_finite_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Keep the rows in which all the given columns are non-null and finite."""
    return df.filter(
        reduce(operator.and_, (is_finite(F.col(name)) for name in columns))
    )


def compute_column_ranges(df: DataFrame, columns: Sequence[str]) -> list[ColumnRange]:
    """Compute each column's range in a single pass. For empty input, both bounds are 0."""
    min_max_exprs = (
        F.array(F.min(name), F.max(name)).cast("array<double>") for name in columns
    )
    column_bounds = zip(columns, df.agg(*min_max_exprs).first())
    return [
        ColumnRange(name, low or 0.0, high or 0.0)
        for name, (low, high) in column_bounds
    ]


def scaled_vector(ranges: Sequence[ColumnRange]) -> Column:
    return F.array(*(column_range.scaled() for column_range in ranges))


def restore(ranges: Sequence[ColumnRange], vector: Sequence[float]) -> list[float]:
    """Convert a scaled vector back to the columns' original units."""
    return [low + value * (high - low) for (_, low, high), value in zip(ranges, vector)]
