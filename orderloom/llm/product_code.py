"""Spherical-cap filters from a random product code (Becker, Ducas, Gama and Laarhoven, 2016).

A filter is a direction; a vector passes it if their dot product exceeds a threshold (``height``).
Each direction concatenates one codeword per block of coordinates. This gives a very large number of
filters, yet those that a vector passes can be found from a few short lists of scores.
"""

from dataclasses import dataclass
from statistics import NormalDist

import numpy as np

BLOCKS = 3
# Shorter vectors are rotated into this many dimensions, so that all blocks have similar norms.
MIN_DIMENSIONS = 96
# Filters per (vector, filter) assignment, so that unrelated vectors rarely collide.
SPARSITY = 16
MIN_CODEWORDS = 128


@dataclass(frozen=True)
class ProductCode:
    """``codebooks[block]`` has one column per codeword, with the random rotation applied."""

    codebooks: np.ndarray
    height: float
    min_filters: int

    @classmethod
    def draw(
        cls, dimensions: int, vectors: int, filters: int, seed: int
    ) -> "ProductCode":
        """Sample a code for ``vectors`` vectors that pass at least ``filters`` filters on average.

        A larger code has narrower caps, so filters per vector grow slowly to keep recall constant.
        """
        rng = np.random.default_rng([seed, dimensions])
        codewords = max(
            MIN_CODEWORDS, round((SPARSITY * filters * vectors) ** (1 / BLOCKS))
        )
        filters = round(filters * (codewords / MIN_CODEWORDS) ** 0.25)
        block_size = -(-max(dimensions, MIN_DIMENSIONS) // BLOCKS)
        rotation, _ = np.linalg.qr(
            rng.standard_normal((BLOCKS * block_size, dimensions))
        )
        blocks = rotation.reshape(BLOCKS, block_size, dimensions).transpose(0, 2, 1)
        codebooks = blocks @ rng.standard_normal((BLOCKS, block_size, codewords))
        # The dot product of a unit vector and a standard Gaussian vector is standard normal.
        return cls(
            codebooks, -NormalDist().inv_cdf(filters / codewords**BLOCKS), filters
        )

    def decode(self, unit_vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the row index and filter id for every filter that each unit vector passes.

        If a vector would pass fewer than ``min_filters``, its threshold is lowered until it passes
        that many. Otherwise it might not collide with any vector, even a near duplicate.
        """
        scores = unit_vectors @ self.codebooks
        thresholds = np.minimum(self.height, self._last_of_the_best(scores) - 1e-9)
        # Upper bound on the total score from each block onwards, used for pruning.
        max_suffix_scores = np.cumsum(scores.max(axis=2)[::-1], axis=0)[::-1]

        rows = np.arange(len(unit_vectors))
        filters = np.zeros(len(unit_vectors), np.int64)
        residual = thresholds
        for block, block_scores in enumerate(scores):
            upper_bound = (
                max_suffix_scores[block + 1, rows] if block + 1 < BLOCKS else 0
            )
            branch, codeword = np.nonzero(
                block_scores[rows] >= (residual - upper_bound)[:, None]
            )
            rows = rows[branch]
            filters = filters[branch] * block_scores.shape[1] + codeword
            residual = residual[branch] - block_scores[rows, codeword]
        return rows, filters

    def _last_of_the_best(self, scores: np.ndarray) -> np.ndarray:
        def top_k(values: np.ndarray) -> np.ndarray:
            k = min(self.min_filters, values.shape[1])
            return np.partition(values, -k, axis=1)[:, -k:]

        sums = top_k(scores[0])
        for block_scores in scores[1:]:
            sums = top_k(
                (sums[:, :, None] + top_k(block_scores)[:, None, :]).reshape(
                    len(sums), -1
                )
            )
        return sums.min(axis=1)
