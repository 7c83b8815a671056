"""The state of an integer k-means fit: centroid lists, steps and stopping criteria.

These objects hold one entry per centroid and are built from sums aggregated in Spark.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, field
from functools import cached_property
from typing import NamedTuple

from kentro.errors import EmptyModelError, ConvergenceError

Location = tuple[int, int]
CentroidList = tuple[Location, ...]

# K-means with real-valued means always converges. Only rounding could make it reach this limit.
_ENDLESS_STEPS = 10_000


class Centroid(NamedTuple):
    """A centroid with its id. Ties between equidistant centroids go to the lowest ``ord``."""

    ord: int
    cx: int
    cy: int


class Cluster(NamedTuple):
    """The exact count and sums of the points assigned to the centroid at index ``source``."""

    source: int
    n: int
    sum_x: int
    sum_y: int

    @property
    def mean(self) -> Location:
        return truncated_divide_int(self.sum_x, self.n), truncated_divide_int(
            self.sum_y, self.n
        )


def truncated_divide_int(total: int, n: int) -> int:
    """Divide, truncating toward zero, so that -7 divided by 2 is -3."""
    return total // n if total >= 0 else -(-total // n)


def format_location(location: Location) -> str:
    return f"{location[0]},{location[1]}"


def get_centroid_locations(centroids: Iterable[Centroid]) -> CentroidList:
    return tuple((centroid.cx, centroid.cy) for centroid in sorted(centroids))


def numbered(centroids: CentroidList) -> list[Centroid]:
    return [Centroid(index, cx, cy) for index, (cx, cy) in enumerate(centroids)]


def bounded_iterations(description: str) -> Iterator[int]:
    """Yield step numbers for a convergence loop, raising ``ConvergenceError`` at the limit."""
    yield from range(_ENDLESS_STEPS)
    raise ConvergenceError(f"{description} did not settle in {_ENDLESS_STEPS} steps")


@dataclass(frozen=True)
class StopRule:
    """Stopping criteria for a fit. Reaching ``max_steps`` is not an error.

    A step has converged if each new centroid lies within ``threshold`` of some input centroid.
    With ``stop_early``, the fit ends as soon as a step other than the first converges.
    """

    max_steps: int = 30
    threshold: float = 0.5
    stop_early: bool = True

    def __post_init__(self) -> None:
        if not isinstance(self.max_steps, int) or self.max_steps < 1:
            raise ValueError(
                f"max_steps must be a whole number from 1, not {self.max_steps!r}"
            )
        if not 0 <= self.threshold < math.inf:
            raise ValueError(
                f"threshold must be finite and not negative, not {self.threshold!r}"
            )

    @classmethod
    def exactly(cls, n_steps: int) -> StopRule:
        return cls(n_steps, stop_early=False)

    def stops(self, n_steps: int, converged: bool) -> bool:
        return n_steps >= self.max_steps or (
            self.stop_early and n_steps >= 2 and converged
        )


@dataclass(frozen=True)
class KMeansStep:
    """One k-means step: its input centroids and the resulting clusters in their new order."""

    start: CentroidList
    clusters: tuple[Cluster, ...]

    @classmethod
    def from_totals(
        cls, start: CentroidList, totals: Iterable[Sequence[int]]
    ) -> KMeansStep:
        """Build a step from the ``(n, sum_x, sum_y)`` of each input centroid.

        Empty clusters are dropped. The rest are sorted lexicographically by their formatted input
        centroid, which puts "10,0" before "3,0" and determines tie-breaking in the next step.
        """
        clusters = [
            Cluster(source, *map(int, row))
            for source, row in enumerate(totals)
            if row[0]
        ]
        clusters.sort(key=lambda cluster: format_location(start[cluster.source]))
        return cls(start, tuple(clusters))

    @cached_property
    def centroids(self) -> CentroidList:
        return tuple(cluster.mean for cluster in self.clusters)

    def converged(self, threshold: float) -> bool:
        previous = sorted(self.start)

        def is_within_threshold(centroid: Location) -> bool:
            lo = bisect_left(previous, (centroid[0] - threshold,))
            hi = bisect_left(previous, (centroid[0] + threshold, math.inf))
            return any(
                math.dist(centroid, candidate) <= threshold
                for candidate in previous[lo:hi]
            )

        return all(map(is_within_threshold, self.centroids))


@dataclass
class Fit:
    """A running or finished fit, with its full step history."""

    start: CentroidList
    rule: StopRule = StopRule()
    steps: list[KMeansStep] = field(default_factory=list)

    def __post_init__(self) -> None:
        self.start = tuple((cx, cy) for cx, cy in self.start)
        if not self.start:
            raise EmptyModelError("the start list has no centroids")

    @property
    def iterations(self) -> int:
        return len(self.steps)

    @property
    def centroids(self) -> CentroidList:
        """The latest centroids. Empty if the last step found no points."""
        return self.steps[-1].centroids if self.steps else self.start

    @property
    def converged(self) -> bool:
        return bool(self.steps) and self.steps[-1].converged(self.rule.threshold)

    @property
    def finished(self) -> bool:
        if self.steps and not self.steps[-1].clusters:
            return True
        return self.rule.stops(self.iterations, self.converged)
