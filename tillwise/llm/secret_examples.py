"""Synthetic labelled findings for training a secret scanner before any real findings have been reviewed.

All values are generated deterministically from hashes. Secrets and non-secrets share formats and contexts, so
only the combination distinguishes them: 40 hexadecimal digits are a secret after ``token =`` but not after
``commit``, and ``token = "your_token_here"`` is not a secret.
"""

import string
from collections.abc import Sequence
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    concat_ws,
    elt,
    initcap,
    lit,
    pmod,
    printf,
    sequence,
    split,
    transform,
    upper,
    xxhash64,
)

from tillwise.llm.secret_scan import DICTIONARY

_HEX = "0123456789abcdef"
_ALPHANUMERIC = string.ascii_letters + string.digits

# Publicly documented credential formats: (prefix, alphabet, min length, max length). Lengths exclude the prefix.
_VENDOR_FORMATS = (
    ("AKIA", string.ascii_uppercase + "234567", 16, 16),
    ("AIza", _ALPHANUMERIC + "_-", 35, 35),
    ("ghp_", _ALPHANUMERIC, 36, 36),
    ("glpat-", _ALPHANUMERIC, 20, 20),
    ("hf_", string.ascii_letters, 34, 34),
    ("sk-", _ALPHANUMERIC, 32, 48),
    ("sk_live_", _ALPHANUMERIC, 24, 24),
    ("xoxb-", _ALPHANUMERIC + string.digits * 4 + "--", 40, 56),
    ("eyJ", _ALPHANUMERIC + "_-.", 80, 200),
    ("-----BEGIN PRIVATE KEY-----\n", _ALPHANUMERIC + "+/\n", 60, 600),
)

_CREDENTIAL_NAMES = """token api_key apiKey API_KEY secret client_secret SECRET_KEY access_token auth_token TOKEN
    password PASSWORD passwd pwd db_password private_key aws_secret_access_key credentials""".split()
_NON_SECRET_NAMES = """commit sha sha1 sha256 md5 checksum digest hash etag id uuid request_id revision version build
    order name file path url color date email integrity serial""".split()
_ASSIGNMENT_TEMPLATES = (
    '%s = "|"',
    "%s=|",
    "%s = |",
    "%s: |",
    '"%s": "|",',
    "%s='|'",
    "export %s=|\n",
    "?%s=|&page=2",
)
_MENTION_TEMPLATES = ("%s |", "the %s is |.", "with %s | ")
_HEADER_TEMPLATES = ("Authorization: Bearer |\n", "Authorization: Basic |\n")
_URL_TEMPLATES = (
    "postgres://admin:|@db.example.com/shop",
    "https://deploy:|@example.org/",
)
_PROSE_TEMPLATES = ("|", "|.", "(|)", "see: |", "\n|\n")
_PLACEHOLDERS = """changeme your_token_here YOUR_API_KEY xxxxxxxxxxxx ******** REDACTED example-key required
    $SECRET""".split()
_SYLLABLES = "an ar be ch de ein en er es ge ing la le lich ment on ou que re sch st ta th tion ung ver".split()

_LIVE_PATHS = (
    "",
    "web",
    "crawl/page.html",
    ".env",
    "config/prod.yaml",
    "src/app/settings.py",
    "deploy.sh",
)
_SAMPLE_PATHS = ("tests/fixtures/data.json", "docs/example.md", "package-lock.json")


class _DeterministicSampler:
    """Builds pseudo-random column expressions that are deterministic for a given ``id``."""

    def __init__(self):
        self._salts = count()

    def number(self, upper_bound: int, *seed_columns: Column) -> Column:
        return pmod(
            xxhash64("id", lit(next(self._salts)), *seed_columns), lit(upper_bound)
        ).cast("int")

    def piece(self, choices: Sequence[str], *seed_columns: Column) -> Column:
        return split(lit("\0".join(choices)), "\0")[
            self.number(len(choices), *seed_columns)
        ]

    def joined(
        self,
        choices: Sequence[str],
        min_count: int,
        max_count: int,
        separator: str = "",
    ) -> Column:
        positions = sequence(lit(1), min_count + self.number(max_count - min_count + 1))
        return array_join(
            transform(positions, lambda position: self.piece(choices, position)),
            separator,
        )

    def either(self, *options: Column) -> Column:
        return elt(self.number(len(options)) + 1, *options)


def generate_synthetic_findings(
    spark: SparkSession, rows_per_category: int = 500
) -> DataFrame:
    """Generate findings with a ``value``, ``before`` and ``after`` context, a ``path`` and an ``is_secret`` label."""
    sampler = _DeterministicSampler()
    hexadecimal = sampler.either(
        sampler.joined(_HEX, 24, 64), sampler.joined(_HEX.upper(), 24, 64)
    )
    mixed_case = sampler.either(
        sampler.joined(_ALPHANUMERIC, 24, 64),
        sampler.joined(_ALPHANUMERIC + "+/", 32, 88),
    )
    random_token = sampler.either(
        hexadecimal,
        mixed_case,
        sampler.joined(string.ascii_lowercase + string.digits, 16, 40),
    )
    vendor_token = sampler.either(
        *(
            concat(lit(prefix), sampler.joined(*body_spec))
            for prefix, *body_spec in _VENDOR_FORMATS
        )
    )
    password = sampler.either(
        sampler.joined(_ALPHANUMERIC + "!#$%^*", 8, 20),
        concat(
            initcap(sampler.joined(_SYLLABLES, 2, 4)),
            sampler.joined(string.digits + "!", 2, 4),
        ),
    )
    word_like = sampler.either(
        sampler.piece(_PLACEHOLDERS),
        sampler.joined(_SYLLABLES, 3, 12),
        upper(sampler.joined(_SYLLABLES, 3, 12)),
        upper(sampler.joined(DICTIONARY, 2, 4, "_")),
        sampler.joined([word.title() for word in DICTIONARY] + ["2", "64"], 2, 6),
        *(sampler.joined(DICTIONARY, 2, 5, separator) for separator in "_-./"),
    )
    uuid = concat_ws(
        "-", *(sampler.joined(_HEX, length, length) for length in (8, 4, 4, 4, 12))
    )
    numeric = sampler.either(
        uuid,
        sampler.joined(string.digits, 6, 24),
        sampler.joined(string.digits * 2 + ".-/", 8, 20),
    )

    def sample_context(templates: Sequence[str], names: Sequence[str]) -> Column:
        return printf(sampler.piece(templates), sampler.piece(names))

    credential_assignment = sample_context(_ASSIGNMENT_TEMPLATES, _CREDENTIAL_NAMES)
    non_secret_context = sample_context(
        _ASSIGNMENT_TEMPLATES + _MENTION_TEMPLATES, _NON_SECRET_NAMES
    )
    credential_mention = sample_context(
        _MENTION_TEMPLATES + _HEADER_TEMPLATES + _URL_TEMPLATES, _CREDENTIAL_NAMES
    )
    prose = sampler.piece(_PROSE_TEMPLATES)
    all_paths = _LIVE_PATHS + _SAMPLE_PATHS
    categories = [
        (True, random_token, credential_assignment, all_paths),
        (True, random_token, credential_mention, all_paths),
        (
            True,
            sampler.either(password, password, uuid),
            sampler.either(credential_assignment, sampler.piece(_URL_TEMPLATES)),
            all_paths,
        ),
        (
            True,
            vendor_token,
            sampler.either(credential_assignment, non_secret_context, prose),
            all_paths,
        ),
        (True, mixed_case, prose, _LIVE_PATHS),
        (False, mixed_case, prose, _SAMPLE_PATHS),
        (False, hexadecimal, prose, all_paths),
        (
            False,
            sampler.either(random_token, random_token, password),
            non_secret_context,
            all_paths,
        ),
        (False, numeric, sampler.either(non_secret_context, prose), all_paths),
        (
            False,
            word_like,
            sampler.either(credential_assignment, credential_mention),
            all_paths,
        ),
        (False, word_like, sampler.either(non_secret_context, prose), all_paths),
    ]
    category_index = (col("id") % len(categories)).cast("int")
    labels, values, contexts, paths = zip(*categories)
    context_parts = split(elt(category_index + 1, *contexts), r"\|")
    return spark.range(rows_per_category * len(categories), numPartitions=1).select(
        elt(category_index + 1, *values).alias("value"),
        concat_ws(" ", sampler.joined(_SYLLABLES, 2, 8, " "), context_parts[0]).alias(
            "before"
        ),
        concat_ws(" ", context_parts[1], sampler.joined(_SYLLABLES, 2, 8, " ")).alias(
            "after"
        ),
        elt(category_index + 1, *map(sampler.piece, paths)).alias("path"),
        lit(list(labels))[category_index].alias("is_secret"),
    )
