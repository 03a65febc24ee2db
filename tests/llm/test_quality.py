import math
import random
import re
from collections import Counter

from tests.llm.corpora import documents, generate_text, add_conflicting_columns
from tests.support import get_physical_plan, rows
from tillwise.llm.expressions import WORD_PATTERN
from tillwise.llm.quality import QualityModel, assess_quality, fit_quality_model


def brute_force_metrics(text: str) -> tuple:
    words = re.findall(WORD_PATTERN, text)
    lines = [line for line in text.split("\n") if re.search(WORD_PATTERN, line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(8)
        }
    )
    symbols = sum(char in "#*$%&|<>" for char in text)
    failed = len(words) < 20 or 100 * repeated > 30 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        symbols,
        len(lines) - len(set(lines)),
        repeated,
        failed,
    )


def test_rule_metrics_match_brute_force_on_random_and_edge_case_rows(spark):
    rng = random.Random(14)
    fragments = [
        "a ",
        "a ",
        "a ",
        "b ",
        "a\n",
        "\n",
        "\r\n",
        " \t",
        "<#> ",
        "\U0001f375\xa0é ",
    ]
    texts = list(
        enumerate(
            "".join(rng.choices(fragments, k=rng.randrange(120))) for _ in range(200)
        )
    )
    vocab = [f"w{i}" for i in range(100_000)]
    # 18 of 60 words is exactly the maximum allowed repetition ratio.
    edge_cases = [
        vocab[:19],
        vocab[:20],
        vocab[:51] + vocab[:9],
        vocab[:50] + vocab[:9],
        vocab * 2,
    ]
    texts += [(None, " ".join(words)) for words in edge_cases] + [
        (1, None),
        (2, ""),
        texts[5],
    ]
    # Every text scores 0.25, which is exactly the threshold.
    result = assess_quality(
        add_conflicting_columns(documents(spark, texts)), QualityModel((250, 250), 0.25)
    )
    expected_metrics = [
        (doc_id, *brute_force_metrics(text or "")) for doc_id, text in texts
    ]
    assert Counter(rows(result)) == Counter(
        (*row, not row[-1], 0.25 if row[1] else None) for row in expected_metrics
    )
    assert not re.search("Python|Arrow|Pandas|Join", get_physical_plan(result))


def test_model_separates_unlabelled_low_quality_text_from_prose(spark):
    rng = random.Random(15)
    texts = [generate_text(rng, rng.randint(100, 300)) for _ in range(900)]
    # Synthetic low-quality texts that still pass the heuristic rules.
    for doc_id in range(800, 900):
        texts[doc_id] = (
            texts[doc_id].upper() if doc_id % 2 else texts[doc_id].replace(" ", " | ")
        )
    trusted_df = documents(
        spark, [(doc_id, None) for doc_id in [*range(400), 0, None, 5000]]
    )
    docs = add_conflicting_columns(documents(spark, texts))
    is_kept = dict(
        rows(
            assess_quality(docs, fit_quality_model(docs, trusted_df, buckets=8192)),
            "doc_id",
            "kept",
        )
    )
    assert sum(is_kept[doc_id] for doc_id in range(400, 800)) >= 396
    assert not any(is_kept[doc_id] for doc_id in range(800, 900))


def test_falls_back_to_rules_without_trusted_documents(spark):
    docs = documents(spark, [generate_text(random.Random(16), 30), "too short"])
    model = fit_quality_model(docs, docs.limit(0), buckets=16)
    assert model == QualityModel((0,) * 16, -math.inf)
    assert sorted(rows(assess_quality(docs, model), "doc_id", "kept")) == [
        (0, True),
        (1, False),
    ]
