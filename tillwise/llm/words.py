"""Task-local tokenization and shingle hashing for the texts in an Arrow batch."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Bytes of text per chunk, exceeded by at most one text. This bounds task memory regardless of batch size.
CHUNK_BYTES = 2 << 20

# Hashing is vectorized, eight bytes at a time, for words up to this length. Rare longer words are hashed individually.
_SHORT_WORD_BYTES = 64
_BYTE_MASKS = np.array([(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64)

_HASH_BASE = 0x9E3779B97F4A7C15
_HASH_BASE_INVERSE = pow(_HASH_BASE, -1, 1 << 64)


def iter_chunk_slices(texts: pa.Array) -> Iterator[slice]:
    """Yield slices that split ``texts`` into chunks of about ``CHUNK_BYTES``."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    for start, end in pairwise(
        find_run_offsets(lengths_to_offsets(sizes)[:-1] // CHUNK_BYTES).tolist()
    ):
        yield slice(start, end)


def iter_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split ``batches`` into chunks with about ``CHUNK_BYTES`` in the ``text`` column."""
    for batch in batches:
        for chunk_slice in iter_chunk_slices(batch["text"]):
            yield batch[chunk_slice]


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def find_run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal ``values``, followed by the final end offset."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[starts[i], starts[i] + lengths[i])``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat ``values`` and list ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def get_list_offsets(lists: pa.ListArray) -> np.ndarray:
    """Return the offsets of each list in ``lists.flatten()``, treating null lists as empty."""
    return lengths_to_offsets(pc.list_value_length(lists).fill_null(0).to_numpy())


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to unsigned 64-bit ``values``."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(_HASH_BASE)
    return values ^ (values >> np.uint64(29))


@dataclass
class TokenizedTexts:
    """The words of several texts in flat arrays. Text ``i`` covers word indices ``bounds[i]:bounds[i + 1]``.

    Each word is stored as a 64-bit hash, with start and end byte offsets into the UTF-8 ``content``.
    """

    hashes: np.ndarray
    bounds: np.ndarray
    content: bytes
    starts: np.ndarray
    ends: np.ndarray

    def spellings(self, indices: np.ndarray) -> list[str]:
        spans = zip(self.starts[indices].tolist(), self.ends[indices].tolist())
        return [self.content[start:end].decode() for start, end in spans]

    @cached_property
    def _polynomial(self) -> tuple[np.ndarray, np.ndarray]:
        """Prefix sums for the polynomial rolling hash, and the inverse powers that normalize each position."""
        num_words = len(self.hashes)
        prefix_sums = np.zeros(num_words + 1, np.uint64)
        np.cumsum(
            self.hashes * np.full(num_words, _HASH_BASE, np.uint64).cumprod(),
            out=prefix_sums[1:],
        )
        return prefix_sums, np.full(num_words, _HASH_BASE_INVERSE, np.uint64).cumprod()

    def span_hashes(
        self, starts: np.ndarray | slice, ends: np.ndarray | slice
    ) -> np.ndarray:
        """Return a 64-bit hash of each word span ``[start, end)``, in constant time per span."""
        prefix_sums, inverse_powers = self._polynomial
        return mix64((prefix_sums[ends] - prefix_sums[starts]) * inverse_powers[starts])

    def window_hashes(self, width: int) -> np.ndarray:
        """Hash every sliding window of ``width`` words, including windows that cross text boundaries."""
        num_windows = max(len(self.hashes) - width + 1, 0)
        return self.span_hashes(
            slice(0, num_windows), slice(width, width + num_windows)
        )

    def shingles(
        self, starts: np.ndarray, ends: np.ndarray, width: int | np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes of each span's ``width``-word shingles, in order, and their offsets per span.

        A span shorter than ``width`` yields one shingle, and an empty span yields none.
        """
        widths = np.minimum(ends - starts, width)
        counts = np.where(widths > 0, ends - starts - widths + 1, 0)
        shingle_starts = concat_ranges(starts, counts)
        return self.span_hashes(
            shingle_starts, shingle_starts + np.repeat(widths, counts)
        ), lengths_to_offsets(counts)

    def shingle_sets(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's sorted, deduplicated shingle hashes and their offsets per text."""
        hashes, offsets = self.shingles(self.bounds[:-1], self.bounds[1:], width)
        for start, end in pairwise(offsets.tolist()):
            hashes[start:end].sort()
        is_first = np.ones(len(hashes) + 1, bool)
        is_first[1:-1] = hashes[1:] != hashes[:-1]
        is_first[offsets] = True
        return hashes[is_first[:-1]], lengths_to_offsets(is_first[:-1])[offsets]


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Tokenize ``texts`` on ASCII whitespace, treating nulls as empty."""
    encoded = texts.cast(pa.large_binary()).fill_null(b"")
    # Spaces separate the texts. Trailing padding keeps eight-byte reads from within any word in bounds.
    content = b" ".join([b"", *encoded.to_numpy(zero_copy_only=False), b" " * 8])
    data = np.frombuffer(content, np.uint8)
    is_space = (data == ord(" ")) | ((data >= ord("\t")) & (data <= ord("\r")))
    starts, ends = (
        (np.flatnonzero(is_space[1:] != is_space[:-1]) + 1).reshape(-1, 2).T.copy()
    )
    offsets = np.searchsorted(
        starts, lengths_to_offsets(pc.binary_length(encoded).to_numpy() + 1)
    )
    return TokenizedTexts(
        _hash_words(content, starts, ends - starts), offsets, content, starts, ends
    )


def _hash_words(content: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    blocks = np.ndarray(len(content) - 7, "<u8", content, strides=(1,))
    first_blocks = blocks[starts] & _BYTE_MASKS[lengths.clip(max=8)]
    hashes = mix64(lengths.view(np.uint64) * np.uint64(_HASH_BASE) ^ first_blocks)
    pending = np.flatnonzero(lengths > 8)
    for offset in range(8, _SHORT_WORD_BYTES, 8):
        remaining = lengths[pending] - offset
        hashes[pending] = mix64(
            hashes[pending]
            ^ blocks[starts[pending] + offset] & _BYTE_MASKS[remaining.clip(max=8)]
        )
        pending = pending[remaining > 8]
    for index in pending.tolist():
        hashes[index] = xxhash.xxh3_64_intdigest(
            content[starts[index] : starts[index] + lengths[index]]
        )
    return hashes
