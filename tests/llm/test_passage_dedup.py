import random
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpora import (
    NO_BROADCASTS,
    documents,
    replace_random_words,
    find_connected_components,
    generate_text,
    shingles,
    add_conflicting_columns,
)
from tests.support import rows
from tillwise.llm.minhash import sliding_argmin, tune_bands
from tillwise.llm.passage_dedup import PassageRules, remove_repeated_passages
from tillwise.session import session_options


def brute_force_deduplicate(texts: list[str], rules: PassageRules) -> list[list[str]]:
    """Return the words remaining in each text after passage deduplication."""
    removed = set()
    seen_windows = set()
    seen_texts = set()
    paragraphs = {}
    for doc_id, text in enumerate(texts):
        words, start = text.lower().split(), 0
        if tuple(words) in seen_texts:
            removed.update((doc_id, pos) for pos in range(len(words)))
        seen_texts.add(tuple(words))
        for offset in range(len(words) - rules.min_words + 1):
            if (
                window := tuple(words[offset : offset + rules.min_words])
            ) in seen_windows:
                removed.update(
                    (doc_id, pos) for pos in range(offset, offset + rules.min_words)
                )
            seen_windows.add(window)
        for line in map(str.split, text.lower().split("\n")):
            if len(line) >= min(rules.min_paragraph_words, rules.min_words):
                paragraphs[doc_id, start, start + len(line)] = shingles(line)
            start += len(line)
    neighbors = {
        span: [
            other
            for other, right in paragraphs.items()
            if len(left & right) >= rules.threshold * len(left | right)
        ]
        for span, left in paragraphs.items()
    }
    for (doc_id, start, end), root in find_connected_components(neighbors).items():
        if (doc_id, start, end) != root:
            removed.update((doc_id, pos) for pos in range(start, end))
    return [
        [w for pos, w in enumerate(text.split()) if (n, pos) not in removed]
        for n, text in enumerate(texts)
    ]


def make_repetitive_texts() -> list[str]:
    rng = random.Random(3)
    paragraph = generate_text(rng, 140)
    passage = generate_text(rng, 54).split()
    chain = [generate_text(rng, 90)]
    for _ in range(8):
        chain.append(replace_random_words(rng, chain[-1], 2))
    parts = [
        replace_random_words(rng, paragraph, rng.randint(0, 8)) for _ in range(50)
    ] + [paragraph.upper(), *chain]
    parts += [
        " ".join(
            [
                generate_text(rng, 30),
                *passage[rng.randint(0, 6) :],
                generate_text(rng, 30),
            ]
        )
        for _ in range(20)
    ]
    parts += [
        "la " * 70,
        "one two three " * 40,
        *(generate_text(rng, rng.randint(1, 80)) for _ in range(60)),
    ]
    rng.shuffle(parts)
    texts = ["\n".join(parts[start : start + 3]) for start in range(0, len(parts), 3)]
    return texts + texts[:3]


@pytest.mark.parametrize(
    ("rules", "options"),
    [(PassageRules(), {}), (PassageRules(min_words=12, block_items=4), NO_BROADCASTS)],
)
def test_deduplication_matches_brute_force(spark, rules, options):
    texts = make_repetitive_texts()
    with session_options(spark, options):
        actual = sorted(
            remove_repeated_passages(documents(spark, texts), rules).collect()
        )
    assert [row.text.split() for row in actual] == brute_force_deduplicate(texts, rules)
    for row, text in zip(actual, texts):
        assert row.removed_words == len(text.split()) - len(row.text.split())
        for span in reversed(row.removed):
            assert span.first_seen_in <= row.doc_id
            text = text[: span.start] + text[span.end :]
        assert text == row.text


def test_removes_short_near_duplicate_paragraphs_but_keeps_common_phrases(spark):
    rng = random.Random(5)
    phrase = generate_text(rng, 19)
    paragraphs = [generate_text(rng, size) for size in (20, 21, 25, 29, 38, 49)]
    # Changing the last word of each paragraph ensures that no 50-word window matches exactly.
    edited = [f"{paragraph.rpartition(' ')[0]} changed" for paragraph in paragraphs]
    texts = [
        "\n".join([phrase, *paragraphs]),
        "\n".join([phrase, *edited]),
        f"quoted\n{paragraphs[0]}",
    ]
    actual = rows(
        remove_repeated_passages(documents(spark, texts)),
        "doc_id",
        "text",
        "removed_words",
    )
    assert sorted(actual) == [(0, texts[0], 0), (1, phrase, 182), (2, "quoted", 20)]


def test_removes_full_text_duplicates_regardless_of_length(spark):
    rng = random.Random(6)
    originals = [
        generate_text(rng, size).replace(" ", "\n") for size in (1, 4, 19, 20, 49, 50)
    ]
    texts = [*originals, *map(str.upper, originals), f"{originals[1]} more"]
    actual = sorted(remove_repeated_passages(documents(spark, texts)).collect())
    assert [row.text for row in actual] == [*originals, *[""] * 6, texts[-1]]
    assert [span.first_seen_in for row in actual for span in row.removed] == list(
        range(6)
    )


def test_handles_edge_case_rows(spark):
    rng = random.Random(4)
    prefix = generate_text(rng, 30)
    passage = generate_text(rng, 50)
    long_text = " ".join(f"w{i}" for i in range(150_000))
    changed = {
        (
            7,
            f"\U0001f375 title\n\n{prefix} {passage}\n\nlast",
        ): f"\U0001f375 title\n\n{prefix}\n\nlast",
        (9, f"title\n\nnearly {passage}\n\nend"): "title\n\nend",
        (8, f"{long_text} {passage}"): long_text,
        (None, f" {passage} "): "",
        (4, "short"): "",
        (6, passage.partition(" ")[2]): "",
    }
    unchanged = [
        (1, None),
        (2, ""),
        (3, "short"),
        (3, "short"),
        (5, passage),
        (5, passage),
        (10, " "),
        (11, " "),
    ]
    unchanged += [(12, "\n".join(passage.split()[:-1]))]
    deduped_df = remove_repeated_passages(
        add_conflicting_columns(documents(spark, [*unchanged, *changed]))
    )
    expected = unchanged + [
        (doc_id, remaining) for (doc_id, _), remaining in changed.items()
    ]
    assert Counter(rows(deduped_df, "doc_id", "text")) == Counter(expected)


def test_lsh_bands_meet_target_recall_at_threshold():
    banding = tune_bands(0.75, 0.99, 64)
    # Each pair has 60 of its 80 shingles in common.
    unions = np.random.default_rng(0).integers(0, 2**64, (5000, 80), np.uint64)
    left, right = (
        banding.signatures(side.ravel(), np.arange(5001) * 70)
        for side in (unions[:, :70], unions[:, 10:])
    )
    assert (left == right).any(axis=1).mean() > 0.985
    assert banding.collision_chance(0.2) < 0.05
    with pytest.raises(ValueError, match="recall"):
        tune_bands(0.1, 0.999, 4)


@pytest.mark.parametrize("width", [1, 2, 5, 31])
def test_sliding_argmin_returns_first_index_on_ties(width):
    values = np.random.default_rng(width).integers(0, 9, 200).astype(
        np.uint64
    ) << np.uint64(40)
    expected = [
        start + values[start : start + width].argmin() for start in range(201 - width)
    ]
    assert sliding_argmin(values, width).tolist() == expected
