"""Brute-force reference implementations of algorithms that cannot be expressed in SQL."""

import math
from collections.abc import Hashable, Iterable, Mapping, Sequence

import numpy as np


def find_connected_components(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> set[frozenset]:
    """Return the connected components of an undirected graph."""
    components = {node: frozenset([node]) for node in nodes}
    for left, right in edges:
        if right not in components.get(left, ()):
            merged = components.get(left, frozenset([left])) | components.get(
                right, frozenset([right])
            )
            components.update(dict.fromkeys(merged, merged))
    return set(components.values())


def find_nearest_neighbours(points: Mapping[int, Sequence[int]], k: int) -> list[tuple]:
    """Return ``(id, rank, neighbour id, squared distance)`` for each point's k nearest neighbours, excluding itself."""
    ids = sorted(points)
    vectors = np.array([points[point_id] for point_id in ids], dtype=np.int64)
    neighbours = []
    for index, point_id in enumerate(ids):
        distances = ((vectors - vectors[index]) ** 2).sum(axis=1)
        nearest = [
            other
            for other in np.argsort(distances, kind="stable")[: k + 1]
            if other != index
        ][:k]
        neighbours += [
            (point_id, rank, ids[other], int(distances[other]))
            for rank, other in enumerate(nearest, 1)
        ]
    return neighbours


def haversine_km(
    origin: tuple[float, float], destination: tuple[float, float]
) -> float:
    """Return the haversine distance in kilometres between two (latitude, longitude) pairs."""
    lat1, lon1, lat2, lon2 = map(math.radians, (*origin, *destination))
    lon_term = math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    return (
        2
        * 6371
        * math.asin(min(1.0, math.sqrt(math.sin((lat2 - lat1) / 2) ** 2 + lon_term)))
    )
