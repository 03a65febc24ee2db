"""Tests for secret scanning. All credentials are synthetic, generated from random characters."""

import random
import re
import string
from collections import Counter

import pytest
from pyspark.sql.functions import col

from tests.llm.corpora import documents, generate_text, add_conflicting_columns
from tests.support import get_physical_plan, rows
from tillwise.llm.secret_examples import generate_synthetic_findings
from tillwise.llm.secret_scan import (
    SecretModel,
    find_candidates,
    mask_secrets,
    scan_secrets,
    train_secret_model,
)

HEX = "0123456789abcdef"
MIXED = string.ascii_letters + string.digits


def test_starter_model_distinguishes_secrets_from_lookalikes(spark):
    rng = random.Random(17)

    def random_string(alphabet, length):
        return "".join(rng.choices(alphabet, k=length))

    def generate_cases():
        key = f"-----BEGIN RSA PRIVATE KEY-----\n{random_string(MIXED, 64)}\n{random_string(MIXED, 64)}\n-----END RSA PRIVATE KEY-----"
        secrets = [
            ('token = "{}"', random_string(HEX, 40)),
            ('TOKEN = "{}"!!', random_string(HEX.upper(), 32)),
            ("STRIPE_SECRET={}", "sk_live_" + random_string(MIXED, 24)),
            (
                "use {} to log in",
                "AKIA" + random_string(string.ascii_uppercase + "234567", 16),
            ),
            ("pushed with {}", "ghp_" + random_string(MIXED, 36)),
            ("Authorization: Bearer {}", random_string(MIXED, 48)),
            ("mysql://root:{}@host/db", random_string(MIXED, 12) + "7x"),
            ("smtp_password: '{}'", random_string(MIXED, 10) + "#4"),
            ("my key\n{}\n", key),
        ]
        non_secrets = [
            f"fixed in commit {random_string(HEX, 40)}",
            f'sha256 = "{random_string(HEX, 64)}"',
            f"card {random_string(string.digits, 16)}",
            'api_key = "insert_your_api_key_here"',
            "password: required",
            "see https://example.com/docs/getting-started",
            "AbstractConnectionFactoryProvider",
            "Donaudampfschifffahrtsgesellschaft",
            "date: 2024-05-06",
        ]
        return [
            (template.format(value), template.format("<SECRET>"))
            for template, value in secrets
        ] + [(t, t) for t in non_secrets]

    def embed_in_prose(pair):
        prefix = generate_text(rng, 9)
        return [f"{prefix} {text} and so on" for text in pair]

    pairs = [embed_in_prose(pair) for _ in range(30) for pair in generate_cases()]
    result = scan_secrets(
        documents(spark, [text for text, _ in pairs]),
        train_secret_model(generate_synthetic_findings(spark)),
    )
    mismatches = [
        text
        for doc_id, text in rows(result, "doc_id", "text")
        if text != pairs[doc_id][1]
    ]
    assert len(mismatches) <= 0.01 * len(pairs), mismatches
    assert not re.search("Python|Arrow|Pandas|UDF|Join", get_physical_plan(result))


def test_model_learns_from_labeled_candidates(spark):
    rng = random.Random(18)
    texts = [f'key = "{"".join(rng.choices(HEX, k=32))}"' for _ in range(200)]
    docs = documents(spark, texts, file=["tests/keys.py", "app/main.py"] * 100)
    labeled = find_candidates(docs.where("doc_id < 100"), "file").withColumn(
        "is_secret", col("doc_id") % 2 == 1
    )
    result = scan_secrets(
        docs.where("doc_id >= 100"),
        train_secret_model(labeled, max_findings=80),
        "file",
    )
    assert all(
        len(secrets) == doc_id % 2
        for doc_id, secrets in rows(result, "doc_id", "secrets")
    )
    with pytest.raises(ValueError, match="both"):
        train_secret_model(labeled.where("is_secret"))


def test_handles_edge_case_rows(spark):
    # Ten-character values score exactly at the threshold; shorter values score below it.
    model = SecretModel(
        "CASE WHEN features[0] <= 9.5D THEN 0.49D ELSE 0.5D END", ("word",)
    )
    expected_masked = {
        (3, "\U0001f375 a=0123456789 b=012345678"): "\U0001f375 a=<SECRET> b=012345678",
        (None, "x" * 500_000): "<SECRET>",
        (4, "é k: 0123456789\n" * 10_000): "é k: <SECRET>\n" * 10_000,
    }
    records = [(1, None), (2, ""), *expected_masked, next(iter(expected_masked))]
    docs = add_conflicting_columns(
        documents(spark, records, source=[None] * len(records))
    )
    masked = mask_secrets(docs, model, "source")
    assert masked.dtypes == docs.dtypes
    assert Counter(rows(masked, "doc_id", "text", "secrets")) == Counter(
        (doc_id, expected_masked.get((doc_id, text), text), "secrets")
        for doc_id, text in records
    )
    scanned = scan_secrets(docs.where("doc_id <= 3"), model)
    actual = rows(
        scanned.select("doc_id", "n_candidates", "secrets.start", "secrets.end")
    )
    assert sorted(actual) == [
        (1, 0, [], []),
        (2, 0, [], []),
        (3, 2, [4], [14]),
        (3, 2, [4], [14]),
    ]
