"""Paragraph- and passage-level corpus deduplication using MinHash.

*Paragraphs* are bucketed by their LSH band signatures. Candidate pairs are verified by the exact Jaccard similarity
of their shingles and grouped into connected components. Only the first paragraph of each component is kept.

Paragraph similarity misses a passage embedded in otherwise different paragraphs, so every minimum-length sliding
*window* also gets a MinHash, called its anchor. Consecutive windows usually share an anchor and are shuffled as a
single row, called a *stretch*. Individual windows are compared only when distinct stretches collide on an anchor. A
text shorter than one window forms a single stretch, so its exact duplicates are matched by fingerprint.

Fingerprints and positions are shuffled instead of words, and identical paragraphs and stretches are processed once.
All groupings use map-side partial aggregation, and the joins back keep skewed keys spread across partitions.
"""

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    collect_list,
    count,
    first,
    lit,
    make_valid_utf8,
    posexplode,
    size,
    sort_array,
    struct,
    xxhash64,
)

from tillwise.llm.collisions import (
    BLOCK_ITEMS,
    threshold_to_fraction,
    find_collisions,
    find_similar_groups,
)
from tillwise.llm.minhash import Banding, sliding_argmin, tune_bands
from tillwise.llm.shipping import limit_arrow_batch_size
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
from tillwise.operators.ranking import top_per_group
from tillwise.session import run_concurrently
from tillwise.sources.workspace import discard, materialize, materialize_with_cleanup

# Sentinel for null ids, chosen so that those rows sort last.
_NO_ID = 2**63 - 1

_UNIT_SCHEMA = "doc long, variant long, start long, end long, fingerprint long, anchor long, bands array<long>"
_REMOVED_SPANS_TYPE = pa.list_(
    pa.struct({"start": pa.int64(), "end": pa.int64(), "first_seen_in": pa.int64()})
)
_WORD_PATTERN = re.compile(r"\S+", re.ASCII)


@dataclass(frozen=True)
class PassageRules:
    """Deduplication settings. Passages need at least ``min_words`` words, paragraphs only ``min_paragraph_words``.

    Anything shorter is deduplicated only as a whole text, which preserves headings and common phrases.

    Paragraphs are duplicates if the Jaccard similarity of their ``shingle_words``-word shingles is at least
    ``threshold``. The LSH bands use at most ``max_permutations`` and are tuned to reach ``recall`` at the threshold;
    recall is higher for more similar pairs. Each task compares two blocks of ``block_items`` paragraphs.
    """

    min_words: int = 50
    shingle_words: int = 5
    threshold: float = 0.75
    recall: float = 0.99
    max_permutations: int = 64
    block_items: int = BLOCK_ITEMS
    min_paragraph_words: int = 20

    @property
    def anchor_words(self) -> int:
        """Length of the n-grams whose minimum hash is a window's anchor. Shorter ones cause more chance collisions."""
        return max(1, self.min_words * 2 // 5)


def remove_repeated_passages(
    docs: DataFrame, rules: PassageRules = PassageRules()
) -> DataFrame:
    """Return ``doc_id``, the deduplicated ``text``, the ``removed`` spans and ``removed_words`` for each input row.

    A paragraph (one line) is removed if it is transitively similar to an earlier one. Any ``min_words`` consecutive
    words are removed if they occurred earlier, at any offset. Earlier means in a document with a lower id, or at a
    lower offset in the same document. Words are split on ASCII whitespace, case is ignored, and word sequences are
    compared as 64-bit hashes. Each span has ``start`` and ``end`` code point offsets into the original text and
    includes the whitespace on one side. Its ``first_seen_in`` is the document where its beginning first occurred.

    A text with exactly the same words as an earlier one is removed regardless of length. Null and blank texts are
    unchanged, and long texts are not truncated. Rows with the same id and text count as one document, and each row
    gets that document's result. Null ids sort last, and different texts with the same id are ordered by hash. Other
    columns are ignored, and empty input produces empty output.
    """
    limit_arrow_batch_size(docs.sparkSession)
    rows = docs.select(
        col("doc_id").cast("long"),
        make_valid_utf8("text").alias("text"),
        coalesce(col("doc_id").cast("long"), lit(_NO_ID)).alias("doc"),
        xxhash64("text").alias("variant"),
    )
    duplicate_spans = materialize_with_cleanup(_find_duplicate_spans, rows, rules)
    return (
        rows.join(duplicate_spans.hint("merge"), ["doc", "variant"], "left")
        .select("doc_id", "text", "cuts")
        .mapInArrow(
            _remove_duplicate_spans,
            "doc_id long, text string, removed array<struct<start: long, end: long, first_seen_in: long>>, "
            "removed_words long",
        )
    )


def _position_key() -> Column:
    """Return a word span's position as a sort key that defines which occurrence is earlier."""
    return struct("doc", "variant", "start", "end")


def _find_duplicate_spans(rows: DataFrame, rules: PassageRules) -> DataFrame:
    """Find the word spans to remove from each document. Spans may overlap."""
    banding = tune_bands(rules.threshold, rules.recall, rules.max_permutations)
    texts = rows.select("doc", "variant", "text")
    units = materialize(
        texts.mapInArrow(
            partial(_split_into_units, rules=rules, banding=banding), _UNIT_SCHEMA
        )
    )
    paragraphs = units.filter(col("anchor").isNull())
    (distinct_paragraphs, collisions), (stretches, distinct_stretches) = (
        run_concurrently(
            rows.sparkSession,
            [
                partial(_find_paragraph_collisions, paragraphs),
                partial(
                    _find_anchor_collisions,
                    units.filter(col("anchor").isNotNull()).drop("bands"),
                ),
            ],
        )
    )
    candidates = distinct_paragraphs.join(
        collisions.select(col("item").alias("fingerprint")), "fingerprint", "semi"
    )
    hashed = _with_hashes(
        texts, candidates, distinct_stretches.filter("has_rivals"), rules
    )
    windows = _explode_windows(hashed.filter(~col("is_paragraph")), rules.min_words)
    window_counts = windows.groupBy("fingerprint").agg(
        F.min(_position_key()).alias("first"), count("*").alias("copies")
    )
    first_paragraphs, first_windows = run_concurrently(
        rows.sparkSession,
        [
            partial(
                _find_first_occurrences,
                distinct_paragraphs,
                collisions,
                hashed.filter("is_paragraph"),
                rules,
            ),
            partial(materialize, window_counts.filter("copies > 1")),
        ],
    )
    duplicates = [
        _exclude_first_occurrences(paragraphs, first_paragraphs),
        _exclude_first_occurrences(stretches, distinct_stretches),
        _exclude_first_occurrences(windows, first_windows),
    ]
    span = struct("start", "end", "first_seen_in")
    return (
        union_all(duplicates)
        .groupBy("doc", "variant")
        .agg(sort_array(collect_list(span)).alias("cuts"))
    )


def _find_paragraph_collisions(paragraphs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the distinct paragraphs, with ``first`` position and number of ``copies``, and their band collisions."""
    distinct = materialize(
        paragraphs.groupBy("fingerprint").agg(
            F.min(_position_key()).alias("first"),
            count("*").alias("copies"),
            first("bands").alias("bands"),
        )
    )
    return distinct, find_collisions(
        distinct.selectExpr("fingerprint AS item", "explode(bands) AS signature")
    )


def _find_anchor_collisions(stretches: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the stretches with a repeated anchor, both in full and deduplicated by fingerprint.

    ``has_rivals`` is true if a stretch with a different fingerprint shares the anchor.
    """
    anchors = materialize(
        stretches.groupBy("anchor")
        .agg(
            count("*").alias("crowd"),
            (F.min("fingerprint") != F.max("fingerprint")).alias("has_rivals"),
        )
        .filter("crowd > 1")
        .drop("crowd")
    )
    candidates = materialize(stretches.join(anchors, "anchor").drop("anchor"))
    discard(anchors)
    return candidates, materialize(
        candidates.groupBy("fingerprint", "has_rivals").agg(
            F.min(_position_key()).alias("first")
        )
    )


def _with_hashes(
    texts: DataFrame, paragraphs: DataFrame, stretches: DataFrame, rules: PassageRules
) -> DataFrame:
    """Join back to ``texts`` to compute shingle ``hashes`` for ``paragraphs`` and window hashes for ``stretches``."""
    units_to_hash = union_all(
        units.select("first.*", "fingerprint", lit(is_paragraph).alias("is_paragraph"))
        for units, is_paragraph in ((paragraphs, True), (stretches, False))
    )
    unit = struct("start", "end", "fingerprint", "is_paragraph")
    units_by_doc = units_to_hash.groupBy("doc", "variant").agg(
        collect_list(unit).alias("units")
    )
    return materialize(
        top_per_group(texts, ["doc", "variant"], ["doc"])
        .join(units_by_doc.hint("merge"), ["doc", "variant"])
        .mapInArrow(
            partial(_hash_units, rules=rules),
            "doc long, variant long, start long, fingerprint long, is_paragraph boolean, hashes array<long>",
        )
    )


def _find_first_occurrences(
    paragraphs: DataFrame, collisions: DataFrame, hashed: DataFrame, rules: PassageRules
) -> DataFrame:
    """Map each exact or near-duplicate paragraph's ``fingerprint`` to the ``first`` position in its component."""
    shingle_sets = hashed.select(
        col("fingerprint").alias("item"),
        array_distinct("hashes").alias("tokens"),
        lit(1).alias("copies"),
    ).withColumn("size", size("tokens"))
    groups = find_similar_groups(
        collisions,
        shingle_sets,
        threshold_to_fraction(rules.threshold),
        block_items=rules.block_items,
    )
    labelled = materialize(
        paragraphs.join(
            groups.withColumnRenamed("item", "fingerprint"), "fingerprint", "left"
        )
        .filter(col("component").isNotNull() | (col("copies") > 1))
        .select(
            "fingerprint",
            "first",
            coalesce("component", "fingerprint").alias("component"),
        )
    )
    first_occurrences = labelled.groupBy("component").agg(F.min("first").alias("first"))
    return materialize(
        lookup_join(labelled.drop("first"), materialize(first_occurrences), "component")
    )


def _explode_windows(stretches: DataFrame, width: int) -> DataFrame:
    exploded = stretches.select(
        "doc", "variant", "start", posexplode("hashes").alias("shift", "fingerprint")
    )
    start = col("start") + col("shift")
    return exploded.select(
        "doc",
        "variant",
        start.alias("start"),
        (start + width).alias("end"),
        "fingerprint",
    )


def _exclude_first_occurrences(
    units: DataFrame, first_occurrences: DataFrame
) -> DataFrame:
    """Return the ``units`` whose position differs from the ``first`` position recorded for their ``fingerprint``."""
    return (
        units.join(first_occurrences.select("fingerprint", "first"), "fingerprint")
        .filter(_position_key() != col("first"))
        .select(
            "doc", "variant", "start", "end", col("first.doc").alias("first_seen_in")
        )
    )


def _split_into_units(
    batches: Iterable[pa.RecordBatch], rules: PassageRules, banding: Banding
) -> Iterator[pa.RecordBatch]:
    """Split each text into paragraphs with their LSH ``bands`` and stretches with their ``anchor``."""
    for chunk in iter_chunks(batches):
        lines = pc.split_pattern(pc.utf8_lower(chunk["text"]), "\n")
        words = split_words(lines.flatten())
        text_offsets = words.bounds[get_list_offsets(lines)]

        is_long = np.diff(words.bounds) >= min(
            rules.min_paragraph_words, rules.min_words
        )
        starts = words.bounds[:-1][is_long]
        ends = words.bounds[1:][is_long]
        signatures = banding.signatures(
            *words.shingles(starts, ends, rules.shingle_words)
        )
        bands = to_list_array(
            signatures.ravel().view(np.int64),
            np.arange(len(starts) + 1) * banding.bands,
        )
        yield _build_unit_batch(
            chunk,
            words,
            text_offsets,
            starts,
            ends,
            pa.nulls(len(starts), pa.int64()),
            bands,
        )

        ngram_hashes = words.window_hashes(rules.anchor_words)
        window_starts = concat_ranges(
            text_offsets[:-1],
            np.maximum(np.diff(text_offsets) - rules.min_words + 1, 0),
        )
        anchor_positions = sliding_argmin(
            ngram_hashes, rules.min_words - rules.anchor_words + 1
        )[window_starts]
        run_offsets = find_run_offsets(anchor_positions)
        starts = window_starts[run_offsets[:-1]]
        ends = window_starts[run_offsets[1:] - 1] + rules.min_words
        anchors = pa.array(
            ngram_hashes[anchor_positions[run_offsets[:-1]]].view(np.int64)
        )
        yield _build_unit_batch(
            chunk,
            words,
            text_offsets,
            starts,
            ends,
            anchors,
            pa.nulls(len(starts), bands.type),
        )

        is_short = (np.diff(text_offsets) > 0) & (
            np.diff(text_offsets) < rules.min_words
        )
        starts = text_offsets[:-1][is_short]
        ends = text_offsets[1:][is_short]
        # Invert the hash so that a text of exactly anchor_words words does not collide with windows containing it.
        anchors = pa.array(~words.span_hashes(starts, ends).view(np.int64))
        yield _build_unit_batch(
            chunk,
            words,
            text_offsets,
            starts,
            ends,
            anchors,
            pa.nulls(len(starts), bands.type),
        )


def _build_unit_batch(
    chunk: pa.RecordBatch,
    words: TokenizedTexts,
    text_offsets: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    anchors: pa.Array,
    bands: pa.Array,
) -> pa.RecordBatch:
    row_indices = np.searchsorted(text_offsets, starts, side="right") - 1
    return pa.record_batch(
        {
            "doc": chunk["doc"].take(row_indices),
            "variant": chunk["variant"].take(row_indices),
            "start": starts - text_offsets[row_indices],
            "end": ends - text_offsets[row_indices],
            "fingerprint": words.span_hashes(starts, ends).view(np.int64),
            "anchor": anchors,
            "bands": bands,
        }
    )


def _hash_units(
    batches: Iterable[pa.RecordBatch], rules: PassageRules
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        words = split_words(pc.utf8_lower(chunk["text"]))
        units = chunk["units"].flatten()
        row_indices = np.repeat(
            np.arange(len(chunk)), np.diff(get_list_offsets(chunk["units"]))
        )
        starts, ends = (
            words.bounds[row_indices] + units.field(name).to_numpy()
            for name in ("start", "end")
        )
        is_paragraph = units.field("is_paragraph").to_numpy(zero_copy_only=False)
        hashes, offsets = words.shingles(
            starts, ends, np.where(is_paragraph, rules.shingle_words, rules.min_words)
        )
        yield pa.record_batch(
            {
                **{name: chunk[name].take(row_indices) for name in ("doc", "variant")},
                **{
                    name: units.field(name)
                    for name in ("start", "fingerprint", "is_paragraph")
                },
                "hashes": to_list_array(hashes.view(np.int64), offsets),
            }
        )


def _remove_duplicate_spans(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        texts = chunk["text"].to_pylist()
        removed = [[]] * len(chunk)
        removed_words = np.zeros(len(chunk), np.int64)
        spans = np.column_stack(
            [field.to_numpy() for field in chunk["cuts"].flatten().flatten()]
        )
        for row, (start, end) in enumerate(
            pairwise(get_list_offsets(chunk["cuts"]).tolist())
        ):
            if start < end:
                merged = _merge_spans(spans[start:end])
                texts[row], removed[row] = _remove_word_spans(
                    texts[row], merged.tolist()
                )
                removed_words[row] = (merged[:, 1] - merged[:, 0]).sum()
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "text": pa.array(texts, pa.string()),
                "removed": pa.array(removed, _REMOVED_SPANS_TYPE),
                "removed_words": removed_words,
            }
        )


def _merge_spans(spans: np.ndarray) -> np.ndarray:
    """Merge overlapping or adjacent spans, given as sorted (start, end, source) rows."""
    running_max_end = np.maximum.accumulate(spans[:, 1])
    has_gap = spans[1:, 0] > running_max_end[:-1]
    merged = spans[np.append(True, has_gap)]
    merged[:, 1] = running_max_end[np.append(has_gap, True)]
    return merged


def _remove_word_spans(
    text: str, word_spans: list[list[int]]
) -> tuple[str, list[tuple[int, int, int | None]]]:
    """Remove each word span from ``text``, along with the whitespace on whichever side has fewer line breaks."""
    word_offsets = [word.span() for word in _WORD_PATTERN.finditer(text)]
    removed_spans = []
    retained_parts = []
    position = 0
    for start_word, end_word, source_id in word_spans:
        start = word_offsets[start_word][0]
        end = word_offsets[end_word - 1][1]
        gap_start = word_offsets[start_word - 1][1] if start_word else 0
        gap_end = (
            word_offsets[end_word][0] if end_word < len(word_offsets) else len(text)
        )
        if start_word == 0 or end_word == len(word_offsets):
            start, end = gap_start, gap_end
        elif text.count("\n", gap_start, start) < text.count("\n", end, gap_end):
            start = gap_start
        else:
            end = gap_end
        removed_spans.append((start, end, None if source_id == _NO_ID else source_id))
        retained_parts.append(text[position:start])
        position = end
    return "".join(retained_parts) + text[position:], removed_spans
