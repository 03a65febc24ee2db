"""Encode a task's texts as token ids using a tokenizer file from the ``tokenizers`` library."""

from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
from tokenizers import Tokenizer

from tillwise.llm.words import (
    TokenizedTexts,
    lengths_to_offsets,
    concat_ranges,
    split_words,
)

ID_TYPE = np.dtype("<u4")

# A worker clears its word cache once it exceeds this many token ids, which keeps its memory under about 100 MB.
_REMEMBERED_IDS = 10_000_000

# Uncached words are encoded in batches with a separator after each word, which is twice as fast as one at a time.
_WORDS_PER_RUN = 256
_SEPARATOR = "\x07"

_PROBE_TEXT = "  It's  one\tsmall\r\nstep, isn't it ?\x0b12 345\x0cÉtude \u0301x 日本 語 . . a-\nb "


class TextEncoder:
    """Encodes texts without adding special tokens. Broadcast it so that each worker reuses one instance across tasks.

    Many tokenizers drop whitespace and tokenize each word independently. For those, a text's ids are the concatenated
    ids of its words, so a worker encodes each distinct word once and caches it. Other tokenizers encode whole texts.
    """

    def __init__(self, tokenizer_file: str):
        self._definition = Path(tokenizer_file).read_text(encoding="utf-8")
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all ``texts`` and the offsets that delimit each text."""
        if not self.works_by_word:
            return self._encode_each(texts.to_pylist())
        words = split_words(texts)
        starts, counts = self._remember(words)
        return (
            self._ids[concat_ranges(starts, counts)],
            lengths_to_offsets(counts)[words.bounds],
        )

    @cached_property
    def works_by_word(self) -> bool:
        if any(
            len(token.content.split()) != 1
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ):
            return False
        return np.array_equal(
            self._encode_each([_PROBE_TEXT])[0],
            self._encode_each(_PROBE_TEXT.split())[0],
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def _forget(self) -> None:
        self._hashes, self._ids = np.empty(0, np.uint64), np.empty(0, ID_TYPE)
        self._starts, self._counts = np.empty(0, np.int32), np.empty(0, np.int32)

    def _remember(self, words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
        """Encode and cache new words, then return every word's start offset in the cache and its token count."""
        if not 0 < len(self._ids) <= _REMEMBERED_IDS:
            self._forget()
        codes, unique_hashes = pd.factorize(words.hashes, sort=True)
        word_indices = np.empty(len(unique_hashes), np.intp)
        word_indices[codes] = np.arange(len(codes))
        positions = np.searchsorted(self._hashes, unique_hashes)
        is_new = (
            self._hashes.take(positions, mode="clip") != unique_hashes
            if len(self._hashes)
            else positions == 0
        )
        ids, offsets = self._encode_words(words.spellings(word_indices[is_new]))
        self._hashes = np.insert(self._hashes, positions[is_new], unique_hashes[is_new])
        self._starts = np.insert(
            self._starts, positions[is_new], len(self._ids) + offsets[:-1]
        )
        self._counts = np.insert(self._counts, positions[is_new], np.diff(offsets))
        # Resize in place to avoid a second copy of the largest array.
        self._ids.resize(len(self._ids) + len(ids), refcheck=False)
        self._ids[len(self._ids) - len(ids) :] = ids
        cache_indices = positions + lengths_to_offsets(is_new)[:-1]
        return self._starts[cache_indices][codes], self._counts[cache_indices][codes]

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        batches = [
            f" {_SEPARATOR} ".join([*words[start : start + _WORDS_PER_RUN], ""])
            for start in range(0, len(words), _WORDS_PER_RUN)
        ]
        ids, _ = self._encode_each(batches)
        is_separator = np.isin(ids, self._encode_each([_SEPARATOR])[0])
        if is_separator.sum() != len(words):
            # Fall back to per-word encoding: the separator is not a single token, or its token also occurs in a word.
            return self._encode_each(words)
        return ids[~is_separator], np.append(
            0, np.flatnonzero(is_separator) - np.arange(len(words))
        )

    def _encode_each(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        # Use batches of one to stay on the task's own core; the library parallelizes larger batches across all cores.
        encoded = [
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
            for text in texts
        ]
        return np.fromiter(chain.from_iterable(encoded), ID_TYPE), lengths_to_offsets(
            [len(ids) for ids in encoded]
        )
