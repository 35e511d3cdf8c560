"""Small-scale reference implementations for results that SQL cannot express."""

import math

import numpy as np


def great_circle_metres(a: tuple[float, float], b: tuple[float, float]) -> float:
    """Compute the great-circle distance in metres from the chord length between two points."""

    def to_unit_vector(lat: float, lon: float) -> tuple[float, float, float]:
        lat, lon = math.radians(lat), math.radians(lon)
        return (
            math.cos(lat) * math.cos(lon),
            math.cos(lat) * math.sin(lon),
            math.sin(lat),
        )

    return (
        2 * 6_371_000 * math.asin(math.dist(to_unit_vector(*a), to_unit_vector(*b)) / 2)
    )


def stationary_distribution(weights: dict[tuple, int], damping: float) -> dict:
    """Compute a random walk's stationary distribution from a high power of its transition matrix."""
    index = {
        node: i
        for i, node in enumerate(sorted({node for edge in weights for node in edge}))
    }
    adjacency = np.zeros((len(index), len(index)))
    for (source, target), weight in weights.items():
        adjacency[index[source], index[target]] = weight
    adjacency[adjacency.sum(axis=1) == 0] = 1
    transition = damping * adjacency / adjacency.sum(axis=1, keepdims=True) + (
        1 - damping
    ) / len(index)
    return dict(zip(index, np.linalg.matrix_power(transition, 512)[0]))


def ridge_effects(rows: list[tuple], penalty: float) -> tuple[float, dict, dict]:
    """Return the mean and both factors' effects for (first, second, value) rows via a dense ridge solve."""
    levels = sorted({(factor, row[factor]) for row in rows for factor in (0, 1)})
    design = np.array(
        [[row[factor] == level for factor, level in levels] for row in rows], float
    )
    values = np.array([row[2] for row in rows])
    normal_matrix = design.T @ design + penalty * np.eye(len(levels))
    effects = dict(
        zip(levels, np.linalg.solve(normal_matrix, design.T @ (values - values.mean())))
    )
    factor_effects = (
        {level: x for (f, level), x in effects.items() if f == factor}
        for factor in (0, 1)
    )
    return values.mean(), *factor_effects
