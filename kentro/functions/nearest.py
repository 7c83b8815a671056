"""Nearest-centroid column expressions that label points without a join or shuffle."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from kentro import limits
from kentro.arrow import group_batches
from kentro.functions.geometry import as_long, distance_sort_keys, least, nested_literal
from kentro.functions.kernels import find_nearest_indices_unsorted
from kentro.model import Centroid

CENTROID_TYPE = "struct<ord:bigint,cx:bigint,cy:bigint>"

# With six bits for the centroid index, ranking keys fit in 64 bits for coordinates below the limit.
_MAX_INLINE_POSITIONS = 1 << 6
_INLINE_COORDINATE_LIMIT = 1 << 23
# Points per search batch. Denser batches let the search prune more centroids.
_SEARCH_BATCH_ROWS = 1 << 17


def nearest_centroid(centroids: Sequence[Centroid]) -> Column:
    """Return the exact nearest centroid to columns ``x``, ``y`` as an ``(ord, cx, cy)`` struct.

    Small centroid lists are inlined for JVM code generation; large ones use an Arrow UDF. The
    result is undefined for rows with a null coordinate.
    """
    centroids = sorted(centroids)
    if not centroids:
        return F.raise_error("there are points but no centroids").cast(CENTROID_TYPE)
    if not _can_inline(centroids):
        coords = (F.coalesce(F.col(axis).cast("int"), F.lit(0)) for axis in ("x", "y"))
        return _make_search_udf(centroids)(F.struct(*coords))
    return _centroid_from_key(least(_ranking_keys(centroids)), centroids)


def two_nearest_centroids(centroids: Sequence[Centroid]) -> tuple[Column, Column]:
    """Return the nearest and second-nearest centroids. The second is null if there is only one."""
    centroids = sorted(centroids)
    if len(centroids) < 2:
        return nearest_centroid(centroids), F.lit(None).cast(CENTROID_TYPE)
    if _can_inline(centroids):
        keys = F.sort_array(F.array(*_ranking_keys(centroids)))
        return _centroid_from_key(keys[0], centroids), _centroid_from_key(
            keys[1], centroids
        )
    candidates = F.transform(
        centroid_array(centroids),
        lambda c: F.struct(
            *distance_sort_keys(cx=c["cx"], cy=c["cy"]), c.alias("centroid")
        ),
    )
    ranked = F.sort_array(candidates)
    return ranked[0]["centroid"], ranked[1]["centroid"]


def centroid_array(centroids: Sequence[Centroid]) -> Column:
    return nested_literal(
        [centroid._asdict() for centroid in centroids], f"array<{CENTROID_TYPE}>"
    )


def _can_inline(centroids: Sequence[Centroid]) -> bool:
    return len(centroids) <= min(
        limits.INLINE_CENTROIDS, _MAX_INLINE_POSITIONS
    ) and all(
        max(abs(cx), abs(cy)) < _INLINE_COORDINATE_LIMIT for _, cx, cy in centroids
    )


def _ranking_keys(centroids: Sequence[Centroid]) -> list[Column]:
    """Return one bigint sort key per centroid, ordering by distance and then by list index.

    Subtracting the point's squared norm from the squared distance preserves the centroid ranking.
    The result is linear in x and y, so it stays exact for every 32-bit point.
    """
    x, y = as_long("x"), as_long("y")
    return [
        x * (-2 * cx * _MAX_INLINE_POSITIONS)
        + y * (-2 * cy * _MAX_INLINE_POSITIONS)
        + ((cx * cx + cy * cy) * _MAX_INLINE_POSITIONS + index)
        for index, (_, cx, cy) in enumerate(centroids)
    ]


def _centroid_from_key(key: Column, centroids: Sequence[Centroid]) -> Column:
    return centroid_array(centroids)[
        key.bitwiseAND(_MAX_INLINE_POSITIONS - 1).cast("int")
    ]


def _make_search_udf(centroids: Sequence[Centroid]):
    centroid_matrix = np.array(centroids, dtype=np.int64).T

    @F.arrow_udf(CENTROID_TYPE)
    def search_centroids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for group in group_batches(batches, _SEARCH_BATCH_ROWS):
            coords = pa.concat_arrays(group).flatten()
            points = np.array([axis.to_numpy() for axis in coords], dtype=np.int64)
            nearest = centroid_matrix.take(
                find_nearest_indices_unsorted(points, centroid_matrix[1:]), axis=1
            )
            yield pa.StructArray.from_arrays(list(nearest), ["ord", "cx", "cy"])

    return search_centroids
