"""Nearest-neighbour joins that avoid materialising a full cross join."""

from gristwork.operators.neighbours.distances import (
    CHEBYSHEV,
    EUCLIDEAN,
    MANHATTAN,
    METRICS,
    PARTIAL_EUCLIDEAN,
)
from gristwork.operators.neighbours.join import (
    SearchSizes,
    nearest_neighbours,
    nearest_others,
)

__all__ = [
    "CHEBYSHEV",
    "EUCLIDEAN",
    "MANHATTAN",
    "METRICS",
    "PARTIAL_EUCLIDEAN",
    "SearchSizes",
    "nearest_neighbours",
    "nearest_others",
]
