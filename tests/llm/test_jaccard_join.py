import random
import re
from collections import Counter
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    NO_BROADCASTS,
    documents,
    replace_random_words,
    find_connected_components,
    generate_text,
    shingles,
    add_conflicting_columns,
)
from tests.support import assert_same_rows, rows
from tillwise.llm import jaccard_join
from tillwise.llm.expressions import WORD_PATTERN
from tillwise.llm.jaccard_join import (
    JoinRules,
    drop_near_duplicates,
    find_near_duplicate_groups,
    prefix_signatures,
)
from tillwise.session import session_options


def brute_force_groups(texts: list[str], threshold: float) -> list[tuple]:
    sets = [
        shingles(re.findall(WORD_PATTERN, text.encode().lower().decode()))
        for text in texts
    ]
    neighbors = {
        a: [
            b
            for b, right in enumerate(sets)
            if a != b and left and len(left & right) >= threshold * len(left | right)
        ]
        for a, left in enumerate(sets)
    }
    components = find_connected_components(neighbors)
    return [
        (a, len(shingle_set), components[a], len(neighbors[a]))
        for a, shingle_set in enumerate(sets)
    ]


def make_overlapping_texts() -> list[str]:
    """Generate a cluster and a chain of near duplicates, texts built from boilerplate, and very short texts."""
    rng = random.Random(1)
    original = generate_text(rng, 120)
    chain = [generate_text(rng, 100)]
    boilerplate = [generate_text(rng, 25) for _ in range(5)]
    for _ in range(15):
        chain.append(replace_random_words(rng, chain[-1], 2))
    texts = [
        replace_random_words(rng, original, rng.randint(0, 6)) for _ in range(90)
    ] + chain
    texts += [" ".join(rng.sample(boilerplate, rng.randint(1, 4))) for _ in range(50)]
    texts += [
        " ".join(rng.choices(["a", "A", "é", "É"], k=rng.randint(0, 9)))
        for _ in range(60)
    ]
    texts += [generate_text(rng, 60) for _ in range(20)]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    ("rules", "count_links", "options"),
    [
        (
            JoinRules(threshold=0.5, class_limits=(2, 20), block_items=8),
            True,
            NO_BROADCASTS,
        ),
        (JoinRules(block_items=8), False, {}),
    ],
    ids=["small blocks and combinations", "components only"],
)
def test_groups_match_brute_force(spark, rules, count_links, options):
    texts = make_overlapping_texts()
    with session_options(spark, options):
        actual = rows(
            find_near_duplicate_groups(documents(spark, texts), rules, count_links)
        )
    assert_same_rows(
        actual,
        [
            row if count_links else row[:3]
            for row in brute_force_groups(texts, rules.threshold)
        ],
    )


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.integers(1, 200),
    st.sampled_from(["1/2", "3/4", "9/10", "1"]),
    st.integers(0, 10**6),
)
def test_similar_sets_always_share_a_signature(n_shared, threshold, seed):
    rng, threshold = random.Random(seed), Fraction(threshold)
    n_differing = int(n_shared / threshold) - n_shared
    tokens = np.array(rng.sample(range(-(10**12), 10**12), n_shared + n_differing))
    # Worst case: the differing shingles are the rarest, so they fill the prefixes.
    frequencies = np.sort(
        rng.choices(rng.choice([[2, 5, 50], [5, 6], [50, 60], [5, 50]]), k=len(tokens))
    )
    tokens = tokens[np.lexsort((tokens, frequencies))]
    is_left = np.array([rng.random() < seed % 3 / 2 for _ in range(n_differing)], bool)
    left, right = (
        set(
            prefix_signatures(
                tokens[mask], frequencies[mask], int(mask.sum()), (3, 20), threshold
            )
        )
        for mask in (np.append(side, [True] * n_shared) for side in (is_left, ~is_left))
    )
    assert left & right


def test_frequent_shingles_combine_into_bounded_number_of_signatures():
    tokens = np.random.default_rng(0).integers(0, 2**62, 20_000)
    signatures = prefix_signatures(
        tokens, np.full(len(tokens), 10**6), len(tokens), (16, 512), Fraction(3, 4)
    )
    assert not set(signatures) & set(tokens) and len(signatures) < 5 * len(tokens)


@pytest.mark.parametrize("rows_per_task", [7, 1000])
def test_first_pass_counts_shared_shingles_exactly(rows_per_task):
    texts = list(dict.fromkeys(make_overlapping_texts()))
    owners = np.random.default_rng(0).integers(1, 2**63, len(texts))
    table = pa.table({"owner": owners, "text": texts})
    tasks = [
        table[start : start + rows_per_task].to_batches(5)
        for start in range(0, len(texts), rows_per_task)
    ]
    packed = pa.Table.from_batches(
        batch for task in tasks for batch in jaccard_join._pack_shingles(task * 2, 5, 3)
    )
    counts = [
        jaccard_join._count_shared(
            packed.filter(packed["hash_range"].to_numpy() == i), 3
        )
        for i in range(3)
    ]
    actual = dict(
        zip(
            *jaccard_join._sum_shared_counts(pa.concat_tables(counts))
            .to_pydict()
            .values()
        )
    )
    sets = [shingles(text.encode().lower().decode().split()) for text in texts]
    doc_freqs = Counter(shingle for doc in sets for shingle in doc)
    assert [actual.get(owner, 0) for owner in owners] == [
        sum(doc_freqs[s] > 1 for s in doc) for doc in sets
    ]


def make_edge_case_rows() -> list[tuple]:
    rng = random.Random(2)
    long_text = " ".join(f"w{i}" for i in range(100_000))
    # Seven words give three shingles and eight give four, so their Jaccard similarity is exactly 0.75.
    boundary = [
        (10, "a b c d e f g"),
        (11, "A b c d e f g h"),
        (12, "a b c d e f g i j"),
    ]
    blank = [(1, None), (2, ""), (3, " \n"), (None, None)]
    return [
        *blank,
        (5, "twice"),
        (5, "twice"),
        (None, "Twice"),
        *boundary,
        (20, long_text),
        (21, replace_random_words(rng, long_text, 50)),
    ]


def test_handles_edge_case_rows(spark):
    actual = rows(
        find_near_duplicate_groups(
            add_conflicting_columns(documents(spark, make_edge_case_rows())),
            count_links=True,
        )
    )
    blank = [(1, 0, 1, 0), (2, 0, 2, 0), (3, 0, 3, 0), (None, 0, None, 0)]
    duplicates = [(5, 1, 5, 2), (5, 1, 5, 2), (None, 1, 5, 2)]
    boundary = [(10, 3, 10, 1), (11, 4, 10, 1), (12, 5, 12, 0)]
    long = [(20, 99_996, 20, 1), (21, 99_996, 20, 1)]
    assert Counter(actual) == Counter(blank + duplicates + boundary + long)


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    docs = add_conflicting_columns(documents(spark, make_edge_case_rows()))
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.dtypes == docs.dtypes
    assert Counter(rows(deduped_df, "doc_id", "digest")) == Counter(
        (n, "digest") for n in (1, 2, 3, None, 5, 10, 12, 20)
    )


def test_rejects_invalid_threshold(spark):
    with pytest.raises(ValueError, match="threshold"):
        find_near_duplicate_groups(documents(spark, []), JoinRules(threshold=0))
