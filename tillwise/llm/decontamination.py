"""Detect benchmark items in documents so that a model is not trained on its test data.

Windows sized to the items slide over every document, one word at a time. A window whose SimHash is within a Hamming
radius of an item's SimHash is a candidate, and is verified by exact weighted shingle similarity.

An edited or truncated item can meet the threshold while falling outside any practical radius. Prefix filtering
covers this case: a match must contain one of the item's *prefix* shingles, the highest-weight shingles without which
the rest cannot reach the threshold. The best window around those is also a candidate, so no leak is missed.

The benchmark index is broadcast, so the search does not shuffle the documents. A large benchmark is split into
blocks of bounded size, with one pass over the documents per block.
"""

import math
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    flatten,
    lit,
    log1p,
    pmod,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tillwise.llm.expressions import text_digest, sanitize_text
from tillwise.llm.shipping import broadcast_model, limit_arrow_batch_size
from tillwise.llm.simhash import MAX_FEATURES, HammingIndex, SlidingSimHash
from tillwise.llm.words import (
    TokenizedTexts,
    iter_chunks,
    to_list_array,
    get_list_offsets,
    concat_ranges,
    find_run_offsets,
    split_words,
)
from tillwise.operators.joins import lookup_join, union_all
from tillwise.sources.workspace import materialize, materialize_with_cleanup

# Fingerprints use word bigrams. Unigrams are too similar across texts, and longer n-grams are too sensitive to edits.
_FEATURE_WORDS = 2

# Number of windows fingerprinted at a time, chosen so that their counters fit in the CPU cache.
_SCAN_CHUNK_SIZE = 16_384

# Size of the bitmap prefilter that rejects most shingles before the prefix shingle lookup.
_SHINGLE_FILTER_SIZE = 1 << 20

_LOWER_CASE = bytes(range(256)).lower()
_ASCII_PUNCTUATION = bytes(
    code
    for code in range(128)
    if not (bytes([code]).isalnum() or bytes([code]).isspace())
)
_NON_ASCII_PUNCTUATION = re.compile(r"[^\x00-\x7f\w]")
_MATCH_TYPE = pa.struct(
    {
        "item_id": pa.int64(),
        "similarity": pa.float64(),
        "first_word": pa.int64(),
        "n_words": pa.int64(),
    }
)
_SCAN_SCHEMA = pa.schema({"text": pa.string(), "leaks": pa.list_(_MATCH_TYPE)})


@dataclass(frozen=True)
class LeakRules:
    """Leak detection settings. An item leaks if a window of its length has at least ``threshold`` of its shingle weight.

    Shingles have ``shingle_words`` words and are IDF-weighted across items, so shared templates contribute little.
    Every window within a Hamming distance of ``radius`` is verified: a verbatim item is at distance 0, and one with
    one word in twenty changed is at about 9. Leaks beyond the radius are found by prefix filtering. Each index holds
    items totalling about ``block_words`` words.
    """

    shingle_words: int = 5
    threshold: float = 0.75
    radius: int = 11
    block_words: int = 500_000


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, rules: LeakRules = LeakRules()
) -> DataFrame:
    """Return ``doc_id`` and ``leaks`` for each row of ``docs``, matched against ``benchmark`` (``item_id``, ``text``).

    Each leak has the ``item_id``, its best ``similarity``, and the ``first_word`` and ``n_words`` of that window. Ties
    go to the first window. Words are split on ASCII whitespace. Case and non-alphanumeric characters are ignored.

    Documents and items are not truncated. Null and empty documents have no leaks, and items shorter than one shingle
    never match. Items are deduplicated. A row's result depends only on its text, so null ids and duplicate rows are
    allowed. Other columns are ignored. Empty ``docs`` yields no rows, and an empty ``benchmark`` yields no leaks.
    """
    doc_digests = docs.select("doc_id", text_digest(sanitize_text()).alias("digest"))
    doc_leaks = lookup_join(
        doc_digests,
        materialize_with_cleanup(_find_leaks_by_text, docs, benchmark, rules),
        "digest",
    )
    return doc_leaks.select("doc_id", coalesce("leaks", array()).alias("leaks"))


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rules: LeakRules = LeakRules()
) -> DataFrame:
    """Return the rows of ``docs`` for which :func:`find_leaks` finds no leaks, preserving all columns."""
    contaminated_digests = materialize_with_cleanup(
        _find_leaks_by_text, docs, benchmark, rules
    ).select("digest")
    keyed_docs = docs.select(
        struct("*").alias("row"), text_digest(sanitize_text()).alias("digest")
    )
    return lookup_join(keyed_docs, contaminated_digests, "digest", how="anti").select(
        "row.*"
    )


def _find_leaks_by_text(
    docs: DataFrame, benchmark: DataFrame, rules: LeakRules
) -> DataFrame:
    limit_arrow_batch_size(docs.sparkSession)
    items = _compute_item_weights(benchmark, rules.shingle_words)
    num_blocks = max(
        1, math.ceil((items.agg(F.sum("n_words")).first()[0] or 0) / rules.block_words)
    )
    texts = docs.select(sanitize_text().alias("text"))
    leaks = union_all(
        _scan_for_leaks(
            texts, items.where(pmod("item", lit(num_blocks)) == block).toArrow(), rules
        )
        for block in range(num_blocks)
    )
    return (
        leaks.distinct()
        .groupBy("digest")
        .agg(sort_array(flatten(collect_list("leaks"))).alias("leaks"))
    )


def _normalize_words(texts: pa.Array) -> TokenizedTexts:
    """Case-fold ``texts``, strip punctuation and tokenize into words."""

    def normalize(text: bytes) -> bytes:
        if not text.isascii():
            text = _NON_ASCII_PUNCTUATION.sub("", text.decode().casefold()).encode()
        return text.translate(_LOWER_CASE, _ASCII_PUNCTUATION)

    return split_words(
        pa.array(
            map(normalize, texts.cast(pa.large_binary()).to_pylist()), pa.large_binary()
        )
    )


def _compute_item_weights(benchmark: DataFrame, shingle_words: int) -> DataFrame:
    """Return each distinct ``item`` with its ordered ``features`` and its distinct, IDF-weighted ``shingles``."""
    items = materialize(
        benchmark.select(col("item_id").cast("long"), sanitize_text().alias("text"))
        .distinct()
        .withColumn("item", xxhash64("item_id", "text"))
        .mapInArrow(
            partial(_hash_items, shingle_words=shingle_words),
            "item long, item_id long, n_words long, features array<long>, shingles array<long>",
        )
        .where(col("n_words") >= max(shingle_words, _FEATURE_WORDS))
    )
    item_shingles = items.select(
        "item", explode(array_distinct("shingles")).alias("shingle")
    )
    # Integer weights sum exactly, so rounding error cannot push an item that is exactly at the threshold below it.
    idf_weight = F.round(1000 * log1p(items.count() / count("*"))).cast("long")
    weighted_shingles = item_shingles.join(
        item_shingles.groupBy("shingle").agg(idf_weight.alias("weight")), "shingle"
    )
    shingles_by_item = weighted_shingles.groupBy("item").agg(
        collect_list(struct("shingle", "weight")).alias("shingles")
    )
    return materialize(items.drop("shingles").join(shingles_by_item, "item"))


def _hash_items(
    batches: Iterable[pa.RecordBatch], shingle_words: int
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        words = _normalize_words(chunk["text"])
        columns = {
            "item": chunk["item"],
            "item_id": chunk["item_id"],
            "n_words": np.diff(words.bounds),
        }
        for name, width in (("features", _FEATURE_WORDS), ("shingles", shingle_words)):
            hashes, offsets = words.shingles(words.bounds[:-1], words.bounds[1:], width)
            columns[name] = to_list_array(hashes.view(np.int64), offsets)
        yield pa.record_batch(columns)


def window_size(num_features: int) -> int:
    """Round an item's feature count, capped at ``MAX_FEATURES``, down by less than 20% to a shared window size."""
    size = 1
    while (next_size := max(size + 1, size * 5 // 4)) <= min(
        num_features, MAX_FEATURES
    ):
        size = next_size
    return size


class _ItemIndex:
    """Index of one benchmark block: fingerprints of the windows covering each item, by size, and its prefix shingles."""

    def __init__(self, items: pa.Table, rules: LeakRules):
        self._rules = rules
        self._item_ids = items["item_id"].to_pylist()
        self._lengths = items["n_words"].to_pylist()
        shingles = items["shingles"].combine_chunks()
        features = items["features"].combine_chunks()
        self._shingle_bounds = get_list_offsets(shingles)
        self._shingles, self._weights = (
            field.to_numpy() for field in shingles.flatten().flatten()
        )

        windows_by_size = defaultdict(list)
        all_features = features.flatten().to_numpy()
        for item_idx, (start, end) in enumerate(
            pairwise(get_list_offsets(features).tolist())
        ):
            size = window_size(end - start)
            fingerprints = (
                SlidingSimHash(all_features[start:end])
                .fingerprints(size)
                .view(np.int64)
            )
            for offset in {*range(0, len(fingerprints), size), len(fingerprints) - 1}:
                windows_by_size[size].append((fingerprints[offset], item_idx, offset))
        self._by_size = {}
        for size, entries in windows_by_size.items():
            fingerprints, item_indices, offsets = np.array(entries, np.int64).T.copy()
            self._by_size[size] = (
                HammingIndex(fingerprints.view(np.uint64), rules.radius),
                item_indices,
                offsets,
            )

        prefix_indices = np.concatenate(
            [np.empty(0, np.int64), *map(self._telling_places, range(len(items)))]
        )
        prefix_indices = prefix_indices[np.argsort(self._shingles[prefix_indices])]
        self._telling = self._shingles[prefix_indices]
        self._telling_items = (
            np.searchsorted(self._shingle_bounds, prefix_indices, side="right") - 1
        )
        self._is_marked = np.zeros(_SHINGLE_FILTER_SIZE, bool)
        self._is_marked[self._telling & (_SHINGLE_FILTER_SIZE - 1)] = True

    def leaks(
        self, words: TokenizedTexts
    ) -> dict[int, list[tuple[int | None, float, int, int]]]:
        """Return the best match for each leaked item, keyed by text index."""
        width = self._rules.shingle_words
        best_matches = {}
        for text_idx, item_idx, start in self._candidates(words).tolist():
            text_start = words.bounds[text_idx]
            text_end = words.bounds[text_idx + 1]
            start = max(text_start, min(start, text_end - self._lengths[item_idx]))
            end = min(start + self._lengths[item_idx], text_end)
            similarity = self._similarity(
                item_idx, words.shingles(np.array([start]), np.array([end]), width)[0]
            )
            if (
                similarity >= self._rules.threshold
                and similarity > best_matches.get((text_idx, item_idx), (0.0,))[0]
            ):
                best_matches[text_idx, item_idx] = (
                    similarity,
                    int(start - text_start),
                    int(end - start),
                )
        leaks_by_text = defaultdict(list)
        for (text_idx, item_idx), match in best_matches.items():
            leaks_by_text[text_idx].append((self._item_ids[item_idx], *match))
        return leaks_by_text

    def _candidates(self, words: TokenizedTexts) -> np.ndarray:
        """Return sorted, distinct candidates as rows of (text index, item index, starting word offset)."""
        features = words.window_hashes(_FEATURE_WORDS)
        candidates = [
            np.array(list(self._telling_candidates(words)), np.int64).reshape(-1, 3)
        ]
        for chunk_start in range(0, len(features), _SCAN_CHUNK_SIZE):
            chunk_simhash = SlidingSimHash(
                features[chunk_start : chunk_start + _SCAN_CHUNK_SIZE + MAX_FEATURES]
            )
            for size, (index, item_indices, offsets) in self._by_size.items():
                positions, entries = index.search(
                    chunk_simhash.fingerprints(size)[:_SCAN_CHUNK_SIZE]
                ).T
                starts = chunk_start + positions
                text_indices = np.searchsorted(words.bounds, starts, side="right") - 1
                is_within_text = (
                    starts + size + _FEATURE_WORDS - 1 <= words.bounds[text_indices + 1]
                )
                candidates.append(
                    np.column_stack(
                        [text_indices, item_indices[entries], starts - offsets[entries]]
                    )[is_within_text]
                )
        return np.unique(np.concatenate(candidates), axis=0)

    def _telling_places(self, item_idx: int) -> np.ndarray:
        """Return the indices of the item's prefix shingles. A window needs at least one to reach the threshold."""
        start, end = self._shingle_bounds[item_idx : item_idx + 2]
        indices_by_weight = start + np.argsort(self._weights[start:end])
        cumulative_weights = np.cumsum(self._weights[indices_by_weight])
        return indices_by_weight[
            cumulative_weights / cumulative_weights[-1] >= self._rules.threshold
        ]

    def _telling_candidates(
        self, words: TokenizedTexts
    ) -> Iterator[tuple[int, int, int]]:
        """Yield (text index, item index, best window start) for each text containing a prefix shingle of an item."""
        width = self._rules.shingle_words
        shingles = words.window_hashes(width).view(np.int64)
        positions = np.flatnonzero(
            self._is_marked[shingles & (_SHINGLE_FILTER_SIZE - 1)]
        )
        lows, highs = (
            np.searchsorted(self._telling, shingles[positions], side)
            for side in ("left", "right")
        )
        positions, item_indices = (
            np.repeat(positions, highs - lows),
            self._telling_items[concat_ranges(lows, highs - lows)],
        )
        text_indices = np.searchsorted(words.bounds, positions, side="right") - 1
        hits = np.column_stack([text_indices, item_indices, positions])[
            positions + width <= words.bounds[text_indices + 1]
        ]
        hits = hits[np.lexsort(hits.T[::-1])]
        for run_start, run_end in pairwise(
            find_run_offsets(hits[:, 0] * len(self._lengths) + hits[:, 1]).tolist()
        ):
            text_idx, item_idx, position = hits[run_start].tolist()
            size = self._lengths[item_idx] - width + 1
            start = max(words.bounds[text_idx], position - size + 1)
            end = min(
                words.bounds[text_idx + 1] - width + 1, hits[run_end - 1, 2] + size
            )
            yield text_idx, item_idx, start + self._best_start(
                item_idx, shingles[start:end], size
            )

    def _best_start(self, item_idx: int, shingles: np.ndarray, size: int) -> int:
        """Return the offset of the first window of ``size`` shingles that maximizes the matched weight of the item."""
        item_slice = slice(*self._shingle_bounds[item_idx : item_idx + 2])
        order = np.argsort(self._shingles[item_slice])
        item_shingles = self._shingles[item_slice][order]
        weights = self._weights[item_slice][order]
        shingle_ids = np.searchsorted(item_shingles, shingles)
        positions = np.flatnonzero(
            item_shingles.take(shingle_ids, mode="clip") == shingles
        )
        positions = positions[np.argsort(shingle_ids[positions], kind="stable")]
        shingle_ids = shingle_ids[positions]
        # A shingle counts once per window, so a repeat only counts in windows that start after its previous occurrence.
        prev_positions = np.where(
            np.diff(shingle_ids, prepend=-1) == 0, np.roll(positions, 1), -1
        )
        weight_deltas = np.zeros(len(shingles) + 1, np.int64)
        np.add.at(
            weight_deltas,
            np.maximum(prev_positions, positions - size) + 1,
            weights[shingle_ids],
        )
        weight_deltas[positions + 1] -= weights[shingle_ids]
        return int(weight_deltas[: max(len(shingles) - size, 0) + 1].cumsum().argmax())

    def _similarity(self, item_idx: int, window: np.ndarray) -> float:
        item_slice = slice(*self._shingle_bounds[item_idx : item_idx + 2])
        shingles = self._shingles[item_slice]
        weights = self._weights[item_slice]
        window = np.sort(window.view(np.int64))
        is_in_window = (
            window.take(np.searchsorted(window, shingles), mode="clip") == shingles
        )
        return float(weights[is_in_window].sum() / weights.sum())


def _scan_for_leaks(texts: DataFrame, items: pa.Table, rules: LeakRules) -> DataFrame:
    """Return the ``digest`` and ``leaks`` of each text that contains any of ``items``."""
    broadcast_index = broadcast_model(texts.sparkSession, _ItemIndex(items, rules))

    def scan_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            if leaks_by_text := broadcast_index.value.leaks(
                _normalize_words(chunk["text"])
            ):
                yield chunk.take(list(leaks_by_text)).append_column(
                    "leaks", pa.array(leaks_by_text.values(), pa.list_(_MATCH_TYPE))
                )

    contaminated_texts = texts.mapInArrow(scan_batches, from_arrow_schema(_SCAN_SCHEMA))
    leaks = materialize(
        contaminated_texts.select(text_digest(col("text")).alias("digest"), "leaks")
    )
    broadcast_index.destroy()
    return leaks
