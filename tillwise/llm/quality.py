"""Document quality filtering using count-based heuristics and similarity to trusted text versus the raw corpus.

Unigrams and bigrams are hashed into buckets. Their frequencies in trusted documents and in the whole corpus
give each bucket a log-likelihood ratio (Xie et al., 2023, "Data Selection for Language Models via Importance
Resampling"). A document's score is the mean ratio of its n-grams. A single threshold is used instead of resampling.

Implemented entirely in Spark SQL. The fixed-size model is embedded in the query plan as a literal, avoiding a join.
"""

import math
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    col,
    concat,
    explode,
    get,
    greatest,
    least,
    length,
    lit,
    percentile,
    pmod,
    regexp_count,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from tillwise.llm.expressions import WORD_PATTERN, let, expand_struct, sanitize_text
from tillwise.operators.joins import lookup_join

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
SYMBOL_PATTERN = "[#*$%&|<>]"

# Repetition is measured over eight-word windows. Each window's hash combines the hashes of its two halves.
_WINDOW_HALVES = (1, 2, 4)
_WINDOW_WORDS = 8

# Store ratios as integer thousandths so that scores do not depend on summation order.
_SCORE_SCALE = 1000

# One in this many trusted texts is held out of the target distribution to calibrate on unseen trusted text.
_CALIBRATION_FOLDS = 5


@dataclass(frozen=True)
class QualityModel:
    """Per-bucket log-likelihood ratios in thousandths, and the minimum score required to keep a document."""

    log_ratios: tuple[int, ...]
    threshold: float

    def score(self, words: Column) -> Column:
        """Return the mean log-likelihood ratio of the n-grams in ``words``, or null if there are none."""
        lookup_table = split(lit(",".join(map(str, self.log_ratios))), ",").cast(
            "array<long>"
        )

        def compute_mean_ratio(buckets: Column) -> Column:
            total = aggregate(
                buckets,
                lit(0).cast("long"),
                lambda acc, bucket: acc + lookup_table[bucket],
            )
            return try_divide(total / _SCORE_SCALE, size(buckets))

        return let(_ngram_buckets(words, len(self.log_ratios)), compute_mean_ratio)


def fit_quality_model(
    docs: DataFrame, trusted: DataFrame, buckets: int = 1 << 16, margin: float = 0.25
) -> QualityModel:
    """Fit the model on n-gram counts from ``docs``, using those whose ``doc_id`` is in ``trusted`` as the target.

    A fifth of the trusted texts is held out of the target, deduplicated and scored for calibration. The threshold is
    their first percentile minus ``margin`` times its distance from their median. If there are no such texts, no
    threshold is applied. Null and duplicate trusted ids have no effect.
    """
    trusted_ids = trusted.select("doc_id").distinct()
    rows = docs.select("doc_id", sanitize_text().alias("text"))
    trusted_rows = lookup_join(rows, trusted_ids, "doc_id", how="semi")
    is_held_out = pmod(xxhash64("text"), lit(_CALIBRATION_FOLDS)) == 0
    corpus_counts = _count_buckets(rows, buckets)
    target_counts = _count_buckets(trusted_rows.filter(~is_held_out), buckets)

    # Scale the corpus counts down to the target's size so that add-one smoothing affects both equally.
    scale = sum(target_counts) / max(sum(corpus_counts), 1)
    ratios = [
        (n_target + 1) / (scale * n_corpus + 1)
        for n_target, n_corpus in zip(target_counts, corpus_counts)
    ]
    model = QualityModel(
        tuple(round(_SCORE_SCALE * math.log(ratio)) for ratio in ratios), -math.inf
    )

    assessed = assess_quality(
        trusted_rows.filter(is_held_out).withColumn("doc_id", xxhash64("text")), model
    )
    held_out = assessed.filter(~col("base_failed")).select("doc_id", "score").distinct()
    # Rounding keeps cardinality low, so exact percentiles need little memory at any scale.
    p01, median = held_out.agg(percentile(F.round("score", 4), [0.01, 0.5])).first()[
        0
    ] or (None, None)
    return (
        model
        if median is None
        else replace(model, threshold=p01 - margin * (median - p01))
    )


def assess_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return ``doc_id``, the metrics below, ``base_failed``, the model ``score`` and ``kept`` for each input row.

    ``n_words`` counts words split on ASCII whitespace, and ``word_chars`` their code points. ``n_symbols`` counts
    ``#*$%&|<>``, ``n_dup_lines`` counts non-blank lines that duplicate an earlier line, and ``n_repeat_words`` counts
    words covered by an 8-gram that repeats within the text. A text fails the heuristics if it has fewer than 20 words
    or more than 30% repeated words. Any other text is kept if its score is at or above the threshold.

    Null text is treated as empty: its counts are 0, its score is null, and it fails. Long texts are not truncated.
    Rows are evaluated independently, so null ids and duplicate rows are allowed. Other columns are ignored, and
    empty input produces empty output.
    """
    text = col("text")

    def compute_metrics(words: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": length(array_join(words, "")),
            "n_symbols": regexp_count(text, lit(SYMBOL_PATTERN)),
            "n_dup_lines": let(
                F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)),
                lambda lines: size(lines) - size(array_distinct(lines)),
            ),
            "n_repeat_words": _count_repeated_words(words),
        }
        count_columns = (
            count.cast("long").alias(name) for name, count in counts.items()
        )
        return struct(*count_columns, model.score(words).alias("score"))

    failed = (col("n_words") < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEATED_PERCENT * col("n_words")
    )
    return (
        docs.select("doc_id", sanitize_text().alias("text"))
        .select("doc_id", expand_struct(let(_extract_words(text), compute_metrics)))
        .select(
            *(
                "doc_id",
                "n_words",
                "word_chars",
                "n_symbols",
                "n_dup_lines",
                "n_repeat_words",
            ),
            failed.alias("base_failed"),
            (~failed & (col("score") >= model.threshold)).alias("kept"),
            "score",
        )
    )


def _extract_words(text: Column) -> Column:
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def _hash_pairs(values: Column, offset: int) -> Column:
    """Hash each element of ``values`` together with the element ``offset`` positions after it."""

    def zip_and_hash(array: Column) -> Column:
        count = greatest(size(array) - offset, lit(0))
        return zip_with(
            F.slice(array, 1, count),
            F.slice(array, 1 + offset, count),
            lambda a, b: xxhash64(a, b),
        )

    return let(values, zip_and_hash)


def _ngram_buckets(words: Column, buckets: int) -> Column:
    """Return the hash bucket of every unigram and bigram. Case is preserved because all-caps text is a quality signal.

    Unigrams and bigrams each get half of the buckets, so the many rare bigrams do not dilute informative unigrams.
    """
    half = lit(buckets // 2)
    return concat(
        transform(words, lambda word: pmod(xxhash64(word), half).cast("int")),
        transform(
            _hash_pairs(words, 1),
            lambda bigram_hash: half + pmod(bigram_hash, half).cast("int"),
        ),
    )


def _count_buckets(docs: DataFrame, buckets: int) -> list[int]:
    exploded = docs.select(
        explode(
            let(
                _extract_words(col("text")),
                lambda words: _ngram_buckets(words, buckets),
            )
        ).alias("bucket")
    )
    counts = dict(exploded.groupBy("bucket").count().collect())
    return [counts.get(bucket, 0) for bucket in range(buckets)]


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated windows. The sort is skipped for texts with no repeated window."""
    windows = words
    for half_width in _WINDOW_HALVES:
        windows = _hash_pairs(windows, half_width)

    def find_repeated_starts(sorted_windows: Column) -> Column:
        def is_repeated(window: Column, index: Column) -> Column:
            prev_hash = get(sorted_windows, index - 1)["hash"]
            next_hash = get(sorted_windows, index + 1)["hash"]
            return window["hash"].eqNullSafe(prev_hash) | window["hash"].eqNullSafe(
                next_hash
            )

        return sort_array(F.filter(sorted_windows, is_repeated)["start"])

    def count_covered_words(starts: Column) -> Column:
        deltas = transform(starts, lambda start, index: start - get(starts, index - 1))
        return aggregate(
            deltas, lit(0), lambda acc, delta: acc + least(delta, lit(_WINDOW_WORDS))
        )

    def count_from_hashes(hashes: Column) -> Column:
        indexed = transform(
            hashes,
            lambda value, start: struct(value.alias("hash"), start.alias("start")),
        )
        total = let(let(sort_array(indexed), find_repeated_starts), count_covered_words)
        return when(size(array_distinct(hashes)) < size(hashes), total).otherwise(0)

    return let(windows, count_from_hashes)
