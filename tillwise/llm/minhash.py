"""MinHash signatures: LSH banding for paragraphs and minimum hashes for sliding windows."""

import math
from dataclasses import dataclass

import numpy as np

from tillwise.llm.words import mix64


@dataclass(frozen=True)
class Banding:
    """LSH banding parameters. Two sets collide if all ``rows`` MinHash values match in any of the ``bands``."""

    bands: int
    rows: int

    def collision_chance(self, similarity: float | np.ndarray) -> float | np.ndarray:
        return 1 - (1 - similarity**self.rows) ** self.bands

    def signatures(self, shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return one row of band hashes for each non-empty segment of ``shingles`` delimited by ``offsets``."""
        hashes = shingles.astype(np.uint32)
        # The shingles are already hashed, so multiplying by an odd number is a sufficient permutation.
        multipliers = mix64(
            np.arange(1, self.bands * self.rows + 1, dtype=np.uint64)
        ).astype(np.uint32) | np.uint32(1)
        signatures = np.empty((len(offsets) - 1, self.bands), np.uint64)
        for band, band_multipliers in enumerate(
            multipliers.reshape(self.bands, self.rows)
        ):
            signature = np.full(len(signatures), band + 1, np.uint64)
            for multiplier in band_multipliers:
                signature = mix64(signature) + np.minimum.reduceat(
                    hashes * multiplier, offsets[:-1]
                )
            signatures[:, band] = signature
        return signatures


def tune_bands(threshold: float, recall: float, max_permutations: int) -> Banding:
    """Return the banding that minimizes false positives while achieving ``recall`` for pairs at ``threshold``."""
    candidates = [
        banding
        for rows in range(1, max_permutations + 1)
        for bands in range(1, max_permutations // rows + 1)
        if (banding := Banding(bands, rows)).collision_chance(threshold) >= recall
    ]
    if not candidates:
        raise ValueError(
            f"{max_permutations} permutations cannot reach a recall of {recall} at {threshold}"
        )
    similarity_grid = np.linspace(0, threshold, 100)
    return min(
        candidates,
        key=lambda candidate: math.fsum(candidate.collision_chance(similarity_grid)),
    )


def sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the minimum of ``hashes`` in each sliding window of size ``width``.

    Only the upper 32 bits are compared, and ties resolve to the first index.
    """
    window_minima = hashes >> np.uint64(32) << np.uint64(32) | np.arange(
        len(hashes), dtype=np.uint64
    )
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        window_minima = np.minimum(window_minima[:-step], window_minima[step:])
        current_width += step
    return window_minima.astype(np.uint32)
