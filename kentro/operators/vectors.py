"""K-means on real-valued vectors of any width. Means are not truncated; centre ids are stable."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from itertools import count
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kentro import limits
from kentro.arrow import vectors_to_matrix
from kentro.errors import EmptyModelError, ModelTooLargeError
from kentro.functions.geometry import nested_literal
from kentro.functions.kernels import centre_totals, find_nearest_centres
from kentro.functions.vectors import all_finite, nearest_centre, vector_validation_error
from kentro.model import StopRule
from kentro.operators.blocks import Blocks
from kentro.operators.skew import ensure_parallelism

VECTOR_STOP_RULE = StopRule(max_steps=30, threshold=0.0001)


class Centres(NamedTuple):
    """Real-valued centres, one per row of ``values``. Distance ties go to the first centre."""

    ids: list
    values: np.ndarray

    @classmethod
    def numbered(cls, values: Sequence[Sequence[float]]) -> Centres:
        return cls(list(range(len(values))), np.array(values, dtype=float))

    @property
    def width(self) -> int:
        return self.values.shape[-1]

    def id_at(self, position: Column) -> Column:
        has_str_ids = any(isinstance(centre_id, str) for centre_id in self.ids)
        return nested_literal(
            self.ids, "array<string>" if has_str_ids else "array<bigint>"
        )[position]


class VectorTotals:
    """Per-centre aggregates from one pass: vector count, squared error and vector sum."""

    def __init__(self, centres: Centres, stats: np.ndarray) -> None:
        self.centres = centres
        self.n = stats[:, 0].astype(np.int64)
        self.errors = stats[:, 1]
        self.sums = stats[:, 2:]

    @property
    def sizes(self) -> list[int]:
        """The sizes of the non-empty clusters, in the same order as ``means``."""
        return self.n[self.n > 0].tolist()

    @property
    def means(self) -> Centres:
        """The mean of each centre's assigned vectors. Empty clusters are dropped."""
        active = np.flatnonzero(self.n)
        return Centres(
            [self.centres.ids[i] for i in active],
            self.sums[active] / self.n[active, None],
        )


class VectorFit(NamedTuple):
    centres: Centres
    sizes: list[int]
    iterations: int
    converged: bool


class CachedVectorSet(Blocks):
    """A column of finite, fixed-width vectors, cached for repeated passes."""

    def __init__(self, rows: DataFrame, column: str, width: int) -> None:
        vectors = rows.select(F.col(column).cast("array<double>"))
        super().__init__(
            ensure_parallelism(vectors),
            lambda batch: vectors_to_matrix(batch[0]),
            width,
        )

    def totals(self, centres: Centres) -> VectorTotals:
        """Assign each vector to its nearest centre and aggregate per centre in a single pass."""
        kernel = partial(centre_totals, centres=np.ascontiguousarray(centres.values.T))
        shape = (len(centres.ids), centres.width + 2)
        return VectorTotals(centres, self.total(kernel, shape, exact=False))


def filter_valid_vectors(rows: DataFrame, column: str, width: int) -> DataFrame:
    """Cast the array column to doubles and keep rows with exactly ``width`` finite values."""
    rows = rows.withColumn(column, F.col(column).cast("array<double>"))
    return rows.filter(vector_validation_error(F.col(column), width).isNull())


def infer_vector_width(rows: DataFrame, column: str) -> int | None:
    """Return the most common width of the non-empty, finite arrays. Ties go to the smallest."""
    valid_rows = rows.filter((F.size(column) > 0) & all_finite(F.col(column)))
    width_counts = valid_rows.groupBy(F.size(column).alias("width")).count()
    most_common = width_counts.orderBy(F.desc("count"), "width").first()
    return most_common["width"] if most_common else None


def collect_centres(df: DataFrame, id_column: str, column: str, width: int) -> Centres:
    """Collect centres to the driver in id order, raising if they exceed the model size limit."""
    max_centres = limits.MODEL_VALUES // width
    rows = df.select(id_column, column).orderBy(id_column).take(max_centres + 1)
    if len(rows) > max_centres:
        raise ModelTooLargeError(f"more than {max_centres} centres of width {width}")
    values = np.array([row[1] for row in rows], dtype=float).reshape(len(rows), width)
    return Centres([row[0] for row in rows], values)


def assign_vectors(rows: DataFrame, column: str, centres: Centres) -> DataFrame:
    """Add the ``cluster_id`` of the nearest centre and the ``distance`` to it, without a shuffle.

    Both are null if the row's array is not a finite vector of the same width as the centres.
    """
    if not centres.ids and not rows.isEmpty():
        raise EmptyModelError("there are vectors but no centres")
    vector = F.col(column).cast("array<double>")
    valid_vector = F.when(
        vector_validation_error(vector, centres.width).isNull(), vector
    )
    nearest = F.col("_nearest")
    labels = {
        "cluster_id": centres.id_at(nearest["position"]),
        "distance": nearest["distance"],
    }
    with_nearest = rows.withColumn(
        "_nearest", nearest_centre(valid_vector, centres.values)
    )
    return with_nearest.withColumns(labels).drop("_nearest")


def fit_vectors(
    rows: DataFrame,
    column: str,
    initial_centres: Centres,
    rule: StopRule = VECTOR_STOP_RULE,
) -> VectorFit:
    """Run Lloyd's algorithm from the initial centres, using only valid vectors of their width."""
    if not initial_centres.ids:
        raise EmptyModelError("there are no start centres")
    width = initial_centres.width
    centres = initial_centres
    with CachedVectorSet(
        filter_valid_vectors(rows, column, width), column, width
    ) as vectors:
        for iteration in count(1):
            totals = vectors.totals(centres)
            _, sq_shifts = find_nearest_centres(totals.means.values.T, centres.values.T)
            centres, converged = totals.means, bool(
                (np.sqrt(sq_shifts) <= rule.threshold).all()
            )
            if vectors.is_empty or rule.stops(iteration, converged):
                return VectorFit(centres, totals.sizes, iteration, converged)


def seed_from_first_vectors(
    rows: DataFrame, column: str, order_by: str, k: int
) -> Centres:
    """Return the first ``k`` vectors sorted by ``order_by`` as initial centres, with ids from 0."""
    return Centres.numbered(
        [row[0] for row in rows.orderBy(order_by).select(column).take(k)]
    )
