"""Document-level language identification using a nearest-centroid classifier with several centroids per language.

Each text is represented as an L2-normalized TF-IDF vector of hashed character n-grams, with square-root term
frequency. Each language's texts are clustered so that its different scripts and styles get separate centroids.
"""

import unicodedata
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, count, xxhash64

from tillwise.llm.expressions import expand_struct, sanitize_text
from tillwise.llm.shipping import (
    broadcast_model,
    release_memory,
    limit_arrow_batch_size,
)
from tillwise.llm.words import (
    lengths_to_offsets,
    iter_chunk_slices,
    iter_chunks,
    get_list_offsets,
)
from tillwise.operators.ranking import exact_percentiles, top_per_group
from tillwise.sources.workspace import materialize, short_lived_scratch

UNDETERMINED = "und"

# The model takes 128 KB per centroid and is broadcast to every executor. A column with more distinct labels than
# this is not a language column.
MAX_LANGUAGES = 500

_BUCKET_BITS = 15
_NUM_BUCKETS = 1 << _BUCKET_BITS
_MAX_NGRAM_LENGTH = 3
_HASH_FACTOR = np.uint32(0x9E3779B1)
_SPACE = ord(" ")
_CLUSTERING_ROUNDS = 25

# Noise is quantized to this many steps per character, so the median does not need a single task per language.
_NOISE_STEPS = 1000

# A cluster is pruned if it has less than this share of its language's sample and its nearest cluster belongs to
# another language, with at least this cosine similarity.
_SUSPECT_SHARE = 0.15
_NEIGHBOURING_COSINE = 0.5


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model: n-gram ``idf`` weights and one ``centroids`` column per entry of ``languages`` and ``noise``.

    Sampling noise alone puts short texts far from every centroid. The expected cosine similarity between a text of
    n characters and its language is ``sqrt(n / (n + noise))``.
    """

    idf: np.ndarray
    centroids: np.ndarray
    languages: tuple[str, ...]
    noise: np.ndarray

    def verdict(self, docs: DataFrame, min_score_ratio: float = 0.5) -> Column:
        """Return a struct column of ``lang_pred``, ``score`` and ``rejected``; see :func:`identify_languages`."""
        limit_arrow_batch_size(docs.sparkSession)
        model_broadcast = broadcast_model(docs.sparkSession, self)

        @arrow_udf("lang_pred string, score double, rejected boolean")
        def predict_language(texts: pa.Array) -> pa.Array:
            model = model_broadcast.value
            nearest, scores, lengths = model.nearest(texts)
            # An index of -1 (no nearest centroid) selects the appended fallback value.
            expected_scores = np.sqrt(
                lengths / (lengths + np.append(model.noise, np.inf)[nearest])
            )
            languages = pa.array(
                np.array([*model.languages, UNDETERMINED], object)[nearest], pa.string()
            )
            rejected = (lengths == 0) | (scores < min_score_ratio * expected_scores)
            return pa.StructArray.from_arrays(
                [languages, scores, rejected], ["lang_pred", "score", "rejected"]
            )

        return predict_language(sanitize_text())

    def nearest(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each text's nearest centroid index (or -1), cosine similarity, and length in letters and spaces."""
        nearest = np.full(len(texts), -1)
        scores = np.zeros(len(texts))
        lengths = np.zeros(len(texts), np.int64)
        for row, (buckets, counts, length) in enumerate(_count_ngrams(texts)):
            lengths[row] = length
            if length and self.languages:
                similarities = _normalized_tfidf(
                    buckets, counts, self.idf
                ) @ self.centroids.take(buckets, axis=0)
                nearest[row] = similarities.argmax()
                scores[row] = min(similarities[nearest[row]], 1.0)
        return nearest, scores, lengths


def fit_language_model(
    docs: DataFrame, sample_per_language: int = 1000, n_clusters: int = 4
) -> LanguageModel:
    """Fit a model on the rows of ``docs`` that have a ``lang`` label and at least one letter in ``text``.

    Document frequencies are computed over all of these rows. Up to ``n_clusters`` centroids per language are fitted
    on its ``sample_per_language`` distinct texts with the lowest hashes, so duplicates carry no extra weight and the
    fit is deterministic. A small cluster close to another language's is treated as mislabelled and dropped.
    Each language's ``noise``, which sets the rejection threshold, is the median over all its distinct texts.
    """
    limit_arrow_batch_size(docs.sparkSession)
    labelled = docs.select(col("lang").cast("string"), sanitize_text().alias("text"))
    labelled = labelled.filter(col("lang").isNotNull() & col("text").rlike(r"\p{L}"))
    idf = _inverse_document_frequencies(labelled.select("text"))
    with short_lived_scratch():
        sample = _sample_by_language(labelled, sample_per_language)
        clusters = (
            sample.mapInArrow(
                partial(_vectorize_batches, idf=idf),
                "lang string, buckets array<int>, weights array<float>",
            )
            .groupBy("lang")
            .applyInArrow(
                lambda vectors: _fit_spherical_kmeans(vectors, n_clusters),
                "lang string, share double, centroid binary",
            )
            .collect()
        )
        clusters.sort(key=lambda row: (row.lang, -row.share))
        centroids = np.frombuffer(
            b"".join(row.centroid for row in clusters), np.float32
        ).reshape(-1, _NUM_BUCKETS)
        valid_indices = _prune_clusters(clusters, centroids)
        languages = tuple(clusters[idx].lang for idx in valid_indices)
        return _calibrate_model(
            LanguageModel(
                idf,
                centroids[valid_indices].T.copy(),
                languages,
                np.zeros(len(valid_indices)),
            ),
            labelled,
        )


def identify_languages(
    docs: DataFrame, model: LanguageModel, min_score_ratio: float = 0.5
) -> DataFrame:
    """Return each row's ``doc_id``, nearest centroid's language (``lang_pred``) and cosine similarity (``score``).

    A text is ``rejected`` if its score is below ``min_score_ratio`` times the expected score for its length, which
    suggests a language the model was not trained on. Texts that are null, empty or contain no letters are labelled
    ``und`` with score 0 and rejected. An empty model labels every text ``und`` but rejects only those texts.

    Only ``text`` is used, without truncation. Ties are broken by language name. Rows are classified independently,
    so null ids and duplicate rows are allowed. Other columns are ignored, and empty input produces empty output.
    """
    return docs.select("doc_id", expand_struct(model.verdict(docs, min_score_ratio)))


def drop_rejected(
    docs: DataFrame, model: LanguageModel, min_score_ratio: float = 0.5
) -> DataFrame:
    """Filter out the rows of ``docs`` that :func:`identify_languages` rejects, preserving all columns."""
    return docs.filter(~model.verdict(docs, min_score_ratio)["rejected"])


def _normalize_code_points(
    texts: list[str],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return lowercased code points with single spaces around words, text offsets, and a mask of texts with letters."""
    offsets = lengths_to_offsets([len(text) + 2 for text in texts])
    code_points = np.frombuffer(
        "".join(f" {text} " for text in texts).encode("utf-32-le"), np.int32
    )
    char_map = np.full(code_points.max() + 1, _SPACE, np.uint32)
    is_letter = np.zeros(code_points.max() + 1, bool)
    for code_point in np.flatnonzero(np.bincount(code_points)).tolist():
        category = unicodedata.category(chr(code_point))[0]
        if category in "LM":
            char_map[code_point], is_letter[code_point] = (
                ord(chr(code_point).lower()[0]),
                category == "L",
            )
    has_letter = np.logical_or.reduceat(is_letter.take(code_points), offsets[:-1])
    code_points = char_map.take(code_points)
    keep_mask = code_points != _SPACE
    keep_mask[1:] |= code_points[:-1] != _SPACE
    keep_mask[offsets[:-1]] = True
    return (
        code_points[keep_mask],
        lengths_to_offsets(np.add.reduceat(keep_mask, offsets[:-1], dtype=np.int64)),
        has_letter,
    )


def _count_ngrams(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """Yield each text's n-gram hash buckets, their counts and its length, or empty arrays and 0 if it has no letter."""
    for chunk_slice in iter_chunk_slices(texts):
        code_points, offsets, has_letter = _normalize_code_points(
            texts[chunk_slice].to_pylist()
        )
        hashes, buckets = np.zeros(len(code_points) + 1, np.uint32), []
        for shift in range(_MAX_NGRAM_LENGTH):
            hashes = (hashes[:-1] ^ code_points[shift:]) * _HASH_FACTOR
            buckets.append(hashes >> np.uint32(32 - _BUCKET_BITS))
        for (start, end), text_has_letter in zip(
            pairwise(offsets.tolist()), has_letter
        ):
            if text_has_letter:
                counts = np.bincount(
                    np.concatenate(
                        [ids[start : end - shift] for shift, ids in enumerate(buckets)]
                    )
                )
                nonzero_buckets = np.flatnonzero(counts > 0)
                yield nonzero_buckets, counts[nonzero_buckets], end - start
            else:
                yield np.empty(0, np.int64), np.empty(0, np.int64), 0


def _normalized_tfidf(
    buckets: np.ndarray, counts: np.ndarray, idf: np.ndarray
) -> np.ndarray:
    weights = np.sqrt(counts, dtype=np.float32) * idf[buckets]
    return weights / np.linalg.norm(weights)


def _inverse_document_frequencies(texts: DataFrame) -> np.ndarray:
    def count_documents(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The extra last entry holds the total document count.
        doc_counts = np.zeros(_NUM_BUCKETS + 1, np.int64)
        for batch in batches:
            doc_counts[-1] += len(batch)
            for buckets, _, _ in _count_ngrams(batch["text"]):
                doc_counts[buckets] += 1
        yield pa.record_batch(
            {"bucket": np.arange(len(doc_counts)), "documents": doc_counts}
        )

    totals = (
        texts.mapInArrow(count_documents, "bucket long, documents long")
        .groupBy("bucket")
        .sum("documents")
        .toArrow()
    )
    doc_counts = np.zeros(_NUM_BUCKETS + 1)
    doc_counts[totals.column(0).to_numpy()] = totals.column(1).to_numpy()
    return (1 + np.log((1 + doc_counts[-1]) / (1 + doc_counts[:-1]))).astype(np.float32)


def _sample_by_language(labelled: DataFrame, sample_per_language: int) -> DataFrame:
    """Compute each language's hash cutoff without shuffling the texts, then select the texts at or below it."""
    hashed = labelled.withColumn("draw", xxhash64("text"))
    lowest_hashes = top_per_group(
        hashed.select("lang", "draw").distinct(),
        ["lang"],
        ["draw"],
        sample_per_language,
    )
    cutoffs = materialize(
        lowest_hashes.groupBy("lang").agg(F.max("draw").alias("highest"))
    )
    if (n_languages := cutoffs.count()) > MAX_LANGUAGES:
        raise ValueError(
            f"lang has {n_languages} different values; at most {MAX_LANGUAGES} can be learned"
        )
    sampled = hashed.join(broadcast(cutoffs), "lang").filter(
        col("draw") <= col("highest")
    )
    return materialize(sampled.select("lang", "text").distinct())


def _vectorize_batches(
    batches: Iterable[pa.RecordBatch], idf: np.ndarray
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        ngrams = list(_count_ngrams(chunk["text"]))
        buckets = pa.array(
            [ids.astype(np.int32) for ids, _, _ in ngrams], pa.list_(pa.int32())
        )
        weights = pa.array(
            [_normalized_tfidf(ids, counts, idf) for ids, counts, _ in ngrams],
            pa.list_(pa.float32()),
        )
        has_letter = [length > 0 for _, _, length in ngrams]
        yield pa.record_batch(
            {"lang": chunk["lang"], "buckets": buckets, "weights": weights}
        ).filter(has_letter)


def _to_dense_matrix(
    vectors: pa.Table, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Return the buckets used by ``vectors`` and a dense weight matrix over them, with one row per vector.

    Only one copy of the matrix is held in memory.
    """
    pairs = zip(vectors["buckets"], vectors["weights"])
    sparse_vectors = [
        (buckets.values.to_numpy(), weights.values.to_numpy())
        for buckets, weights in pairs
    ]
    is_used = np.zeros(_NUM_BUCKETS, bool)
    for buckets, _ in sparse_vectors:
        is_used[buckets] = True
    used_buckets = np.flatnonzero(is_used)
    bucket_to_column = np.cumsum(is_used) - 1
    matrix = np.zeros((len(sparse_vectors), len(used_buckets)), np.float32)

    def fill_matrix(order: Iterable[int]) -> None:
        for row, idx in zip(matrix, order):
            buckets, weights = sparse_vectors[idx]
            row[:] = 0
            row[bucket_to_column[buckets]] = weights

    # Input order is not guaranteed. Sort rows by a projection of their content to make the result deterministic.
    fill_matrix(range(len(sparse_vectors)))
    projection = rng.random(len(used_buckets), np.float32)
    fill_matrix(np.argsort([(row * projection).sum() for row in matrix], kind="stable"))
    return used_buckets, matrix


def _fit_spherical_kmeans(vectors: pa.Table, n_clusters: int) -> pa.Table:
    """Run spherical k-means on one language's sample and return each centroid with its ``share`` of the sample."""
    release_memory()
    rng = np.random.default_rng(0)
    used_buckets, points = _to_dense_matrix(vectors, rng)

    centres = points[[rng.integers(len(points))]]
    while (
        len(centres) < n_clusters
        and (distances := 1 - (points @ centres.T).max(axis=1).astype(float)).max()
        > 1e-4
    ):
        distances = distances.clip(min=0)
        centres = np.vstack(
            [centres, points[rng.choice(len(points), p=distances / distances.sum())]]
        )
    for _ in range(_CLUSTERING_ROUNDS):
        assignments = (points @ centres.T).argmax(axis=1)
        cluster_ids, sizes = np.unique(assignments, return_counts=True)
        sums = (assignments == cluster_ids[:, None]).astype(np.float32) @ points
        previous_centres = centres
        centres = sums / np.linalg.norm(sums, axis=1, keepdims=True)
        if np.array_equal(previous_centres, centres):
            break

    centroids = np.zeros((len(centres), _NUM_BUCKETS), np.float32)
    centroids[:, used_buckets] = centres
    return pa.table(
        {
            "lang": pa.repeat(vectors["lang"][0], len(centroids)),
            "share": sizes / len(points),
            "centroid": [centroid.tobytes() for centroid in centroids],
        }
    )


def _prune_clusters(clusters: list[Row], centroids: np.ndarray) -> list[int]:
    """Return the cluster indices left after dropping small clusters close to another language, smallest first."""
    similarities, valid_indices = centroids @ centroids.T, list(range(len(clusters)))
    for idx in sorted(valid_indices, key=lambda idx: clusters[idx].share):
        cluster, other_indices = clusters[idx], [
            other for other in valid_indices if other != idx
        ]
        if cluster.share < _SUSPECT_SHARE and any(
            clusters[other].lang == cluster.lang for other in other_indices
        ):
            nearest = other_indices[similarities[idx, other_indices].argmax()]
            if (
                clusters[nearest].lang != cluster.lang
                and similarities[idx, nearest] >= _NEIGHBOURING_COSINE
            ):
                valid_indices = other_indices
    return valid_indices


def _calibrate_model(model: LanguageModel, labelled: DataFrame) -> LanguageModel:
    """Estimate each language's ``noise`` by scoring all labelled texts. Duplicate texts are counted once."""
    model_broadcast = broadcast_model(labelled.sparkSession, model)

    def estimate_noise(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, scores, lengths = model_broadcast.value.nearest(batch["text"])
            steps = np.rint(
                _NOISE_STEPS * lengths * (1 / np.maximum(scores, 1e-6) ** 2 - 1)
            )
            yield batch.drop_columns("text").append_column(
                "value", pa.array(steps.clip(max=2**62).astype(np.int64))
            )

    histogram = materialize(
        labelled.withColumn("digest", xxhash64("text"))
        .mapInArrow(estimate_noise, "lang string, digest long, value long")
        .groupBy("lang", "digest")
        .agg(F.min("value").alias("value"))
        .groupBy("lang", "value")
        .agg(count("*").alias("weight"))
    )
    medians = exact_percentiles(histogram, ["lang"], {"median": 0.5})
    noise_by_language = dict(
        medians.select("lang", col("median") / _NOISE_STEPS).collect()
    )
    model_broadcast.unpersist()
    return replace(
        model,
        noise=np.array([noise_by_language[language] for language in model.languages]),
    )
