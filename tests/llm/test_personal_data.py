"""Tests for personal data (PII) detection. All addresses and numbers are synthetic."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import col

from tests.llm.corpora import NO_BROADCASTS, documents, add_conflicting_columns
from tests.support import get_physical_plan, rows
from tillwise.llm.personal_data import (
    BootstrapRules,
    find_rule_based_spans,
    find_personal_data,
)
from tillwise.session import session_options


def digits(value: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", value)]


def passes_luhn(card_digits: list[int]) -> bool:
    return (
        sum(
            sum(divmod(digit * (1 + pos % 2), 10))
            for pos, digit in enumerate(reversed(card_digits))
        )
        % 10
        == 0
    )


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda value: True),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda value: 13 <= len(digits(value)) <= 19 and passes_luhn(digits(value)),
    ),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda value: 9 <= len(digits(value)) <= 15),
}


def test_rule_based_spans_match_reference_regexes(spark):
    rng = random.Random(19)
    fragments = [
        *"..@@+-_  (a1\n\U0001f375",
        "a@b.c",
        "255.",
        "256.",
        "0001.",
        "1.2.3.4",
    ]
    fragments += ["+49 30", "4111 1111 1111 1111", "5550"]
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(3000)
    ] + ["a@b.c_d@e.f"]
    kind_counts = Counter()
    for text, spans in rows(
        documents(spark, texts).select("text", find_rule_based_spans(col("text")))
    ):
        assert list(map(tuple, spans)) == [
            (kind, *match.span())
            for kind, (pattern, is_valid) in REFERENCE_RULES.items()
            for match in re.finditer(pattern, text)
            if is_valid(match[0])
        ]
        kind_counts.update(span.kind for span in spans)
    assert min(kind_counts[kind] for kind in REFERENCE_RULES) > 50


@pytest.mark.parametrize(("rounds", "options"), [(1, {}), (2, NO_BROADCASTS)])
def test_bootstraps_patterns_and_new_identifiers_from_seeds(spark, rounds, options):
    expected = {
        f"Reach me at user{n}@example.com": "Reach me at <EMAIL>" for n in range(90)
    }
    expected |= {
        f"reach me at HX-{n:05}": "reach me at <IDENTIFIER>" for n in range(12)
    }
    # Seeds alone are not enough to trust this pattern; it also needs the identifiers found in the first round.
    expected |= {
        f"logged in as user{n}@example.com": "logged in as <EMAIL>" for n in range(12)
    }
    expected |= {
        f"logged in as hx-{n:05}": "logged in as <IDENTIFIER>" for n in range(12)
    }
    expected["logged in as @night_owl"] = "logged in as " + (
        "<IDENTIFIER>" if rounds > 1 else "@night_owl"
    )
    expected |= {f"order part ZK-{n:05}": f"order part ZK-{n:05}" for n in range(20)}
    expected |= {
        "order part 10.0.0.1": "order part <IP>",
        "reach me at home in 2024": "reach me at home in 2024",
    }
    # A single seed is not enough support for a pattern, however often it is duplicated.
    texts = [*expected, *["order part 10.0.0.1"] * 200]
    with session_options(spark, options):
        result = find_personal_data(
            documents(spark, texts), BootstrapRules(rounds=rounds)
        )
        assert {
            texts[doc_id]: text for doc_id, text in rows(result, "doc_id", "text")
        } == expected
    assert not re.search("Python|Arrow|Pandas|UDF", get_physical_plan(result))


def test_handles_edge_case_rows(spark):
    long_texts = [
        "x" * 300_000 + " 1",
        "1 " * 150_000,
        "+" + "1" * 300_000,
        "a." * 150_000 + "@",
    ]
    unchanged = [(1, None), (2, ""), *((3, text) for text in long_texts)]
    changed = {
        (4, "\U0001f375 +1 (555) 010-0199."): "\U0001f375 <PHONE>.",
        (None, "1.2.3.4@example.com"): "<IP>",
        (5, "é a@example.org, " * 5000): "é <EMAIL>, " * 5000,
    }
    texts = [*unchanged, *changed, next(iter(changed))]
    actual = rows(
        find_personal_data(
            add_conflicting_columns(documents(spark, texts)), BootstrapRules(rounds=1)
        ),
        "doc_id",
        "text",
    )
    assert Counter(actual) == Counter(
        (doc_id, changed.get((doc_id, text), text)) for doc_id, text in texts
    )
