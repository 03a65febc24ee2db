import math
import random
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpora import (
    NO_BROADCASTS,
    documents,
    replace_random_words,
    generate_text,
    shingles,
    add_conflicting_columns,
)
from tests.support import rows
from tillwise.llm.decontamination import LeakRules, drop_contaminated, find_leaks
from tillwise.llm.simhash import HammingIndex, SlidingSimHash
from tillwise.session import session_options


def benchmark(spark, items):
    return documents(spark, items).withColumnRenamed("doc_id", "item_id")


@pytest.mark.parametrize("width", [1, 2, 9, 255])
def test_sliding_simhash_matches_bitwise_majority(width):
    features = np.random.default_rng(1).integers(
        0, 2**64, 700, np.uint64
    ) | np.uint64(0xFF)
    bits = (features[:, None] >> np.arange(64, dtype=np.uint64)) & np.uint64(1)
    majorities = [
        2 * bits[start : start + width].sum(axis=0) > width
        for start in range(701 - width)
    ]
    expected = [
        sum(1 << int(bit) for bit in np.flatnonzero(majority))
        for majority in majorities
    ]
    assert SlidingSimHash(features).fingerprints(width).tolist() == expected


@pytest.mark.parametrize("radius", [0, 3, 7, 11])
def test_hamming_index_search_matches_brute_force(radius):
    rng = random.Random(radius)
    stored = [rng.getrandbits(64) for _ in range(100)] * 2
    queries = [
        rng.choice(stored) ^ sum(1 << bit for bit in rng.sample(range(64), n % 15))
        for n in range(1500)
    ]
    actual = HammingIndex(np.array(stored, np.uint64), radius).search(
        np.array(queries, np.uint64)
    )
    distances = {
        (q, s): (query ^ fp).bit_count()
        for q, query in enumerate(queries)
        for s, fp in enumerate(stored)
    }
    expected = {pair for pair, distance in distances.items() if distance <= radius}
    assert set(map(tuple, actual.tolist())) == expected


@pytest.mark.parametrize(
    ("rules", "options"),
    [(LeakRules(), {}), (LeakRules(block_words=900), NO_BROADCASTS)],
)
def test_leaks_match_brute_force_window_scan(spark, rules, options):
    rng = random.Random(8)
    template = generate_text(rng, 30)
    items = [
        generate_text(rng, size) for size in (5, 6, 13, 27, 40, 41, 59, 80, 130, 600)
    ]
    items += [f"{template} {generate_text(rng, 7)}" for _ in range(20)]
    injected = [
        replace_random_words(rng, item, rate * (item.count(" ") // 35))
        for item in items[:12]
        for rate in (0, 1, 1, 5)
    ]
    texts = [
        f"{generate_text(rng, rng.randint(0, 40))} {leak} {generate_text(rng, rng.randint(0, 40))}"
        for leak in injected
    ]
    texts += [f"{template} {generate_text(rng, 40)}", generate_text(rng, 200)]

    shingle_sets = [shingles(item.split()) for item in items]
    doc_freqs = Counter(
        shingle for shingle_set in shingle_sets for shingle in shingle_set
    )
    idf = {
        shingle: round(1000 * math.log1p(len(items) / count))
        for shingle, count in doc_freqs.items()
    }

    def similarity(item, window):
        return sum(map(idf.get, shingle_sets[item] & shingles(window))) / sum(
            map(idf.get, shingle_sets[item])
        )

    expected = {
        (doc_id, item)
        for doc_id, words in enumerate(map(str.split, texts))
        for item, size in enumerate(len(item.split()) for item in items)
        if similarity(item, words) >= 0.75
        and any(
            similarity(item, words[start : start + size]) >= 0.75
            for start in range(len(words))
        )
    }
    with session_options(spark, options):
        actual = rows(
            find_leaks(documents(spark, texts), benchmark(spark, items), rules)
        )
    assert {
        (doc_id, leak.item_id) for doc_id, leaks in actual for leak in leaks
    } == expected and len(expected) > 35
    for doc_id, leaks in actual:
        for item, score, start, size in leaks:
            assert score == pytest.approx(
                similarity(item, texts[doc_id].split()[start : start + size])
            )


def test_finds_best_window_for_edited_and_truncated_items_near_threshold(spark):
    rng = random.Random(9)
    # No two items share a word, so all shingles have equal weight. The last items contain repeated shingles.
    items = [
        [f"i{size}w{pos}" for pos in range(size)] for size in (*range(15, 60), 300)
    ]
    items += [rng.choices([f"a{i}", f"b{i}"], k=40) for i in range(10)]
    texts, expected = [], []
    for item_id, item in enumerate(items):
        size, item_shingles, trim = len(item), shingles(item), len(item) // 5
        for leak in (
            item[:-trim],
            item[trim:],
            replace_random_words(rng, " ".join(item), 2).split(),
            item[:9] + item[2:-2],
        ):
            words = (
                ["before"] * rng.choice([0, 3, 70])
                + leak
                + ["after"] * rng.choice([0, 3, 70])
            )
            windows = [
                words[start : start + size]
                for start in range(max(len(words) - size, 0) + 1)
            ]
            scores = [
                len(item_shingles & shingles(window)) / len(item_shingles)
                for window in windows
            ]
            if (best_score := max(scores)) >= 0.75:
                expected.append(
                    (
                        len(texts),
                        item_id,
                        best_score,
                        scores.index(best_score),
                        len(windows[0]),
                    )
                )
            texts.append(" ".join(words))
    actual = rows(
        find_leaks(documents(spark, texts), benchmark(spark, map(" ".join, items)))
    )
    assert (
        sorted((doc_id, *leak) for doc_id, leaks in actual for leak in leaks)
        == expected
    )
    assert 150 < len(expected) < len(texts)


def test_handles_edge_case_rows(spark):
    question = "Wie groß ist die Fläche eines Kreises, dessen Radius 3 ist?"
    reformatted = question.upper().replace(" ", " | ").replace(",", "")
    filler = "some filler " * 100_000
    items = [
        (1, question),
        (1, question),
        (None, "one two three four five"),
        (3, None),
        (4, ""),
        (5, "some filler"),
    ]
    texts = [
        (1, None),
        (2, ""),
        (3, "? !"),
        (4, reformatted),
        (4, reformatted),
        (None, f"{filler}{question} {question}"),
    ]
    texts += [(6, "One two three four five."), (7, "one two three"), (8, "four five")]
    docs = add_conflicting_columns(documents(spark, texts))
    actual = rows(find_leaks(docs, add_conflicting_columns(benchmark(spark, items))))
    contaminated = [
        (4, (1, 1.0, 0, 11)),
        (4, (1, 1.0, 0, 11)),
        (None, (1, 1.0, 200_000, 11)),
        (6, (None, 1.0, 0, 5)),
    ]
    clean = [(1,), (2,), (3,), (7,), (8,)]
    assert Counter((doc_id, *map(tuple, leaks)) for doc_id, leaks in actual) == Counter(
        contaminated + clean
    )
    clean_df = drop_contaminated(docs, benchmark(spark, items))
    assert clean_df.dtypes == docs.dtypes and sorted(rows(clean_df, "doc_id")) == clean


def test_empty_benchmark_yields_no_leaks(spark):
    assert rows(
        find_leaks(documents(spark, ["a b c d e f"]), benchmark(spark, []))
    ) == [(0, [])]
