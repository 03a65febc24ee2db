"""Sliding-window SimHash fingerprints and Hamming radius search."""

import numpy as np

from tillwise.llm.words import lengths_to_offsets

# A window's count for each bit must fit in one byte.
MAX_FEATURES = 255

_NUM_BLOCKS = 4
_BLOCK_VALUES = 1 << 16


class SlidingSimHash:
    """Computes the 64-bit SimHash of every window of hashed ``features``, in constant time per window."""

    def __init__(self, features: np.ndarray):
        bits = (
            np.unpackbits(np.ascontiguousarray(features).view(np.uint8))
            .view(np.uint64)
            .reshape(-1, 8)
        )
        # Eight counters are packed into each uint64. Carries cancel out when two prefix sums are subtracted.
        self._sums = np.zeros((len(features) + 1, 8), np.uint64)
        np.cumsum(bits, axis=0, out=self._sums[1:])

    def fingerprints(self, width: int) -> np.ndarray:
        """Return the fingerprint (bitwise majority) of each window of ``width`` features."""
        bit_counts = (self._sums[width:] - self._sums[:-width]).view(np.uint8)
        return np.packbits(bit_counts > width // 2).view(np.uint64)


class HammingIndex:
    """Finds every stored fingerprint within ``radius`` bits of a query (Norouzi et al., 2012, multi-index hashing).

    Fingerprints are split into four blocks. Any two within the radius differ by at most ``radius // 4`` bits in at
    least one block, so each block's table indexes a fingerprint under every value within that distance of its own.
    """

    def __init__(self, fingerprints: np.ndarray, radius: int):
        self._fingerprints = fingerprints
        self._radius = radius
        values = np.arange(_BLOCK_VALUES, dtype=np.uint16)
        flip_masks = values[np.bitwise_count(values) <= radius // _NUM_BLOCKS]
        keys = (_keys(fingerprints)[:, None] ^ flip_masks).ravel()
        counts = np.bincount(keys, minlength=_NUM_BLOCKS * _BLOCK_VALUES)
        self._is_filled = counts > 0
        self._bounds = lengths_to_offsets(counts).astype(np.int32)
        entries = np.argsort(keys, kind="stable") // (_NUM_BLOCKS * len(flip_masks))
        self._entries = entries.astype(np.min_scalar_type(len(fingerprints)))

    def search(self, queries: np.ndarray) -> np.ndarray:
        """Return (query index, stored fingerprint index) pairs within the radius. The result may contain duplicates."""
        keys = _keys(queries)
        active = np.flatnonzero(self._is_filled[keys])
        keys = keys[active]
        active = active // _NUM_BLOCKS
        offsets = self._bounds[keys].astype(np.intp)
        ends = self._bounds[1:][keys]
        pairs = [np.empty((0, 2), np.intp)]
        # Scan all posting lists in lockstep. Most are short, so few queries remain active after the first iteration.
        while len(active):
            candidates = self._entries[offsets].astype(np.intp)
            matches = np.flatnonzero(
                np.bitwise_count(queries[active] ^ self._fingerprints[candidates])
                <= self._radius
            )
            if len(matches):
                pairs.append(np.column_stack([active[matches], candidates[matches]]))
            offsets += 1
            remaining = np.flatnonzero(offsets < ends)
            active = active[remaining]
            offsets = offsets[remaining]
            ends = ends[remaining]
        return np.concatenate(pairs)


def _keys(fingerprints: np.ndarray) -> np.ndarray:
    """Return each fingerprint's blocks, in order, as keys into a single table with a separate key range per block."""
    keys = fingerprints.view(np.uint16).astype(np.intp)
    for block in range(1, _NUM_BLOCKS):
        keys[block::_NUM_BLOCKS] += block * _BLOCK_VALUES
    return keys
