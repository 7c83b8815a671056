"""Column expressions for real-valued vectors held in ``array<double>`` columns."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from kentro.arrow import vectors_to_matrix
from kentro.functions.kernels import find_nearest_centres

MISSING = "missing"
WRONG_WIDTH = "wrong_width"
NOT_FINITE = "not_finite"


def is_finite(value: Column) -> Column:
    """Return false for infinities and NaN (which Spark sorts above infinity), and null for null."""
    return F.abs(value) < math.inf


def all_finite(vector: Column) -> Column:
    """Return whether every element of the array is finite.

    A null element also gives false, because ``array_contains`` returns null when the array contains
    a null and no match.
    """
    has_nan, has_pos_inf, has_neg_inf = (
        F.array_contains(vector, value) for value in (math.nan, math.inf, -math.inf)
    )
    return (has_nan | has_pos_inf | has_neg_inf).eqNullSafe(False)


def vector_validation_error(vector: Column, width: int) -> Column:
    """Return an error code, or null if the array holds exactly ``width`` finite values."""
    return (
        F.when(vector.isNull(), MISSING)
        .when(F.size(vector) != width, WRONG_WIDTH)
        .when(~all_finite(vector), NOT_FINITE)
    )


def nearest_centre(vector: Column, centres: np.ndarray) -> Column:
    """Return a ``(position, distance)`` struct for the nearest row of ``centres``.

    Ties resolve to the lowest position. A null vector returns null.
    """
    transposed_centres = np.ascontiguousarray(centres.T)

    @F.arrow_udf("struct<position:int,distance:double>")
    def search_centres(vectors: pa.Array) -> pa.Array:
        is_valid = vectors.is_valid().to_numpy(zero_copy_only=False)
        positions = np.zeros(len(vectors), dtype=np.int32)
        squared_distances = np.zeros(len(vectors))
        if is_valid.any():
            matrix = vectors_to_matrix(vectors.drop_null())
            positions[is_valid], squared_distances[is_valid] = find_nearest_centres(
                matrix, transposed_centres
            )
        return pa.StructArray.from_arrays(
            [positions, np.sqrt(squared_distances)],
            ["position", "distance"],
            mask=vectors.is_null(),
        )

    return search_centres(vector)
