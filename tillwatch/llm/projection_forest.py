"""A forest of random-projection spill trees for cosine similarity (Dasgupta and Sinha, 2013).

Each node splits its vectors with its own random hyperplane, and vectors near the hyperplane go to both
children. Hyperplanes pass through the origin and are generated from a seed, independently of the data. Any
task can therefore route any vector, and the collision probability of two vectors depends only on their angle.
It is unaffected by cluster density, so it can be used to derive the required number of trees.
"""

import math
from dataclasses import dataclass, replace
from functools import lru_cache
from statistics import NormalDist, fmean

import numpy as np

_MIN_TREES = 8
_DIRECTION_BITS = 12
_QUADRATURE_POINTS = 2000
_NORMAL = NormalDist()


@dataclass(frozen=True)
class Forest:
    """A forest of ``trees`` spill trees of equal ``depth`` over ``width``-dimensional vectors.

    ``spill`` is the expected fraction of a node's vectors routed to both children.
    """

    width: int
    trees: int
    depth: int
    spill: float
    seed: int = 0
    chosen_trees: range | None = None

    @classmethod
    def plan(
        cls,
        n_vectors: int,
        width: int,
        leaf_size: int,
        spill: float,
        cosine: float,
        recall: float,
    ) -> "Forest":
        """Choose the depth for an average ``leaf_size``, and the tree count for ``recall`` at similarity ``cosine``."""
        depth = max(
            1, math.ceil(math.log(max(1, n_vectors) / leaf_size, 2 / (1 + spill)))
        )
        tree_miss_prob = (
            1 - (1 - _separation_probability(cosine, _spill_margin(spill))) ** depth
        )
        n_trees = (
            math.ceil(math.log(1 - recall, tree_miss_prob)) if tree_miss_prob else 1
        )
        return cls(width, max(_MIN_TREES, n_trees), depth, spill)

    @property
    def leaves_per_vector(self) -> float:
        """The expected number of leaves that a vector reaches."""
        return len(self._roots()) * (1 + self.spill) ** self.depth

    def groves(self, leaves_per_vector: float) -> list["Forest"]:
        """Split into sub-forests of at least one tree, each with a fan-out of roughly ``leaves_per_vector`` at most."""
        size = max(1, int(self.trees * leaves_per_vector / self.leaves_per_vector))
        return [
            replace(self, chosen_trees=range(self.trees)[start:][:size])
            for start in range(0, self.trees, size)
        ]

    def route(self, unit_vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Route vectors to leaves and return the row index and leaf id of every assignment.

        The children of node ``n`` are ``2n`` and ``2n + 1``. Roots are numbered so node ids are unique across trees.
        """
        directions = _generate_directions(self.width, self.seed)
        margin = _spill_margin(self.spill)
        rows = np.repeat(np.arange(len(unit_vectors)), len(self._roots()))
        nodes = np.tile(self._roots(), len(unit_vectors))
        for _ in range(self.depth):
            projections = np.einsum(
                "ij,ij->i", unit_vectors[rows], directions[_direction_indices(nodes)]
            )
            left = projections <= margin
            right = projections >= -margin
            rows = np.concatenate([rows[left], rows[right]])
            nodes = np.concatenate([2 * nodes[left], 2 * nodes[right] + 1])
        return rows, nodes

    def _roots(self) -> np.ndarray:
        return self.trees + np.array(self.chosen_trees or range(self.trees))


def _spill_margin(spill: float) -> float:
    """Return the margin around a hyperplane that contains a fraction ``spill`` of the vectors.

    A unit vector's projection onto a Gaussian direction is standard normal in any dimension.
    """
    return _NORMAL.inv_cdf((1 + spill) / 2)


def _separation_probability(cosine: float, margin: float) -> float:
    """Return the probability that a split puts two vectors on opposite sides, both outside the margin."""
    if cosine >= 1:
        return 0.0
    tail_prob = _NORMAL.cdf(-margin)
    noise_std = math.sqrt(1 - cosine**2)
    projections = (
        -_NORMAL.inv_cdf(tail_prob * (i + 0.5) / _QUADRATURE_POINTS)
        for i in range(_QUADRATURE_POINTS)
    )
    return (
        2
        * tail_prob
        * fmean(_NORMAL.cdf((-margin - cosine * x) / noise_std) for x in projections)
    )


@lru_cache(maxsize=2)
def _generate_directions(width: int, seed: int) -> np.ndarray:
    """Generate the pool of random projection directions shared by all nodes."""
    return np.random.default_rng(seed).standard_normal((1 << _DIRECTION_BITS, width))


def _direction_indices(nodes: np.ndarray) -> np.ndarray:
    # Hash the node ids using the SplitMix64 multipliers.
    hashes = nodes.astype(np.uint64) * np.uint64(0xBF58476D1CE4E5B9)
    return (hashes ^ hashes >> 27) * np.uint64(
        0x94D049BB133111EB
    ) >> 64 - _DIRECTION_BITS
