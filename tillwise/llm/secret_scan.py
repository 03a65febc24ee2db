"""Detect credentials in text: a high-recall regex finds candidates, and a random forest filters out false positives.

The forest is trained with MLlib on labelled findings and then compiled to a single SQL expression. A scan is therefore
a plain projection on the JVM, with no shuffle or UDF.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    expr,
    inline,
    lit,
    lower,
    make_valid_utf8,
    regexp_count,
    regexp_replace,
    size,
    split,
    struct,
    transform,
    xxhash64,
    zip_with,
)

from tillwise.llm.expressions import (
    let,
    mask_spans,
    regex_match_spans,
    expand_struct,
    sanitize_text,
    with_context,
)

# Words common in identifiers and placeholders. Values that consist mostly of these are rarely secrets.
DICTIONARY = tuple(
    """access account add admin all and api app application auth back base bearer bucket build cache call change
    check class client cloud code config connection content context controller count create current data database
    date default delete demo dev document domain dummy element empty enter env environ error event example factory
    false field file find first for form from function get global group handler header here home host html http
    image index info input insert instance interface item json key last length link list load local location log
    login main manager map message method model module name new next none not null number object option order
    output page param pass password path placeholder port private prod project property provider public query read
    redacted remove replace request required resource response result return sample secret server service session
    set setting source state static status store string system table template test text the this time token true
    type undefined update user util value version view web with word write your""".split()
)

# Publicly documented credential prefixes.
_VENDOR_PREFIX = "^(?:AKIA|ASIA|AIza|gh[opsur]_|github_pat_|glpat-|hf_|npm_|pypi-|[rs]k_live_|sk-|xox[abprs]-|eyJ|-----BEGIN )"

# Keywords that precede a credential, and keywords that precede a non-secret value in a similar format.
_CREDENTIAL_WORD = (
    "(?:token|secret|key|passw(?:or)?d|passphrase|pwd|credentials?|auth|bearer|basic)"
)
_NON_SECRET_WORD = "(?:commit|sha[0-9]*|md5|checksum|digest|hash|etag|id|revision|version|build|integrity|serial)"

_TOKEN_CHARACTER = "[A-Za-z0-9+/_-]"
_ASSIGNMENT_PATTERN = r"[=:][ \t]{0,2}"
CANDIDATE_PATTERN = (
    rf"(?<!{_TOKEN_CHARACTER})(?=\S{{6}})(?:"
    r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\s\\]++-----END [A-Z ]{0,20}PRIVATE KEY-----"
    rf"""|(?<={_ASSIGNMENT_PATTERN}["'])[^\s"']{{6,}}+"""
    rf"""|(?<={_ASSIGNMENT_PATTERN})(?!//)[^\s"'`,;:&@=<>(){{}}\[\]]{{6,}}+={{0,2}}"""
    rf"|(?:{_TOKEN_CHARACTER}{{20,}}+|(?=[A-Za-z+/_-]*+[0-9]){_TOKEN_CHARACTER}{{16,}}+)"
    rf"(?:\.{_TOKEN_CHARACTER}{{8,}}+)*+={{0,2}})"
)

CONTEXT_CHARACTERS = 48


@dataclass(frozen=True)
class SecretModel:
    """A random forest compiled to a ``sql`` expression over a ``features`` array, and its training ``dictionary``."""

    sql: str
    dictionary: tuple[str, ...]


def train_secret_model(
    findings: DataFrame,
    dictionary: Sequence[str] = DICTIONARY,
    num_trees: int = 24,
    max_depth: int = 10,
    max_findings: int = 100_000,
) -> SecretModel:
    """Train the forest on ``findings`` with columns ``value``, ``before``, ``after``, ``path`` and ``is_secret``.

    Labelled output of :func:`find_candidates` has these columns. Training samples up to ``max_findings`` distinct
    findings, taking those with the lowest hashes. Findings without a value or label are dropped, and both classes
    must be present.
    """
    fields = [
        coalesce(F.col(name), lit("")).alias(name)
        for name in ("value", "before", "after", "path")
    ]
    sample = (
        findings.filter((F.length("value") > 0) & F.col("is_secret").isNotNull())
        .select(
            struct(*fields).alias("finding"),
            F.col("is_secret").cast("int").alias("label"),
        )
        .distinct()
        .orderBy(xxhash64("finding", "label"))
        .limit(max_findings)
    )
    features = _extract_features(F.col("finding"), F.col("finding.path"), dictionary)
    assembler = VectorAssembler(inputCols=list(features), outputCol="features")
    train_df = (
        assembler.transform(sample.withColumns(features))
        .select("features", "label")
        .persist()
    )
    try:
        if train_df.agg(F.min("label"), F.max("label")).first() != (0, 1):
            raise ValueError(
                "training needs both findings that are secrets and findings that are not"
            )
        # With 0/1 labels, regression trees split like classification trees, and their leaf values are probabilities.
        forest = RandomForestRegressor(
            numTrees=num_trees, maxDepth=max_depth, minInstancesPerNode=3, seed=0
        ).fit(train_df)
    finally:
        train_df.unpersist()
    tree_exprs = [
        _tree_to_sql(iter(tree.toDebugString.splitlines()[1:])) for tree in forest.trees
    ]
    return SecretModel(
        f"({' + '.join(tree_exprs)}) / {len(tree_exprs)}", tuple(dictionary)
    )


def find_candidates(docs: DataFrame, path_column: str | None = None) -> DataFrame:
    """List candidates for review: ``doc_id``, ``path``, ``start``, ``end``, ``value``, ``before`` and ``after``."""
    return docs.select(
        "doc_id",
        _path_or_empty(path_column).alias("path"),
        inline(_candidates(sanitize_text())),
    )


def scan_secrets(
    docs: DataFrame,
    model: SecretModel,
    path_column: str | None = None,
    threshold: float = 0.5,
) -> DataFrame:
    """Return ``doc_id``, ``n_candidates``, the detected ``secrets`` and the masked ``text`` for each row of ``docs``.

    Each secret has ``start`` and ``end`` offsets in code points and a ``probability`` of at least ``threshold``.
    The optional ``path_column`` holds each text's file path or source.

    Null or empty text has no candidates and is returned unchanged, and a null path is treated as empty. Long texts
    are not truncated. Rows are scanned independently, so null ids and duplicate rows are allowed. Other columns are
    ignored, and empty input gives an empty result.
    """
    scanned = _scan_and_mask(docs, model, path_column, threshold)
    return scanned.select("row.doc_id", "n_candidates", "secrets", "row.text")


def mask_secrets(
    docs: DataFrame,
    model: SecretModel,
    path_column: str | None = None,
    threshold: float = 0.5,
) -> DataFrame:
    """Replace each secret found by :func:`scan_secrets` with ``<SECRET>``, keeping all rows and columns of ``docs``."""
    return _scan_and_mask(docs, model, path_column, threshold).select("row.*")


def _path_or_empty(column: str | None) -> Column:
    return sanitize_text(column) if column else lit("")


def _candidates(text: Column) -> Column:
    return let(
        text,
        lambda col: with_context(
            col, regex_match_spans(col, CANDIDATE_PATTERN), CONTEXT_CHARACTERS
        ),
    )


def _scan_and_mask(
    docs: DataFrame, model: SecretModel, path_column: str | None, threshold: float
) -> DataFrame:
    def featurize(candidate: Column) -> Column:
        features = array(
            *_extract_features(
                candidate, _path_or_empty(path_column), model.dictionary
            ).values()
        )
        return struct(
            candidate["start"].alias("start"),
            candidate["end"].alias("end"),
            features.alias("features"),
        )

    def to_scored_span(candidate: Column, probability: Column) -> Column:
        return (
            candidate.dropFields("features")
            .withField("kind", lit("secret"))
            .withField("probability", probability)
        )

    probabilities = expr(f"transform(candidates.features, features -> {model.sql})")
    secrets = F.filter(
        zip_with("candidates", probabilities, to_scored_span),
        lambda x: x["probability"] >= threshold,
    )
    candidates = struct(
        transform(_candidates(sanitize_text()), featurize).alias("candidates")
    )
    scan_result = struct(
        size("candidates").cast("long").alias("n_candidates"), secrets.alias("secrets")
    )
    return (
        docs.select(struct("*").alias("row"), expand_struct(candidates))
        .select("row", expand_struct(scan_result))
        .withColumn(
            "row",
            F.col("row").withField(
                "text", mask_spans(make_valid_utf8("row.text"), F.col("secrets"))
            ),
        )
    )


def _extract_features(
    candidate: Column, path: Column, dictionary: Sequence[str]
) -> dict[str, Column]:
    """Build feature columns from a candidate's ``value``, its ``before`` and ``after`` context, and its ``path``."""
    value = candidate["value"]
    before = lower(candidate["before"])
    after = candidate["after"]
    length = F.length(value)

    def char_fraction(pattern: str, text: Column = value) -> Column:
        return 1 - F.length(regexp_replace(text, pattern, "")) / F.length(text)

    def match_rate(pattern: str) -> Column:
        return regexp_count(value, lit(pattern)) / length

    dictionary_pattern = "|".join(
        re.escape(word.lower()) for word in sorted(dictionary, key=len, reverse=True)
    )
    features = {
        "length": length,
        "digit_share": char_fraction("[0-9]"),
        "upper_share": char_fraction("[A-Z]"),
        "symbol_share": char_fraction("[^A-Za-z0-9]"),
        "hex_share": char_fraction("[0-9A-Fa-f]"),
        "distinct_characters": size(array_distinct(split(value, ""))),
        "class_transitions": match_rate("[a-z]+|[A-Z]+|[0-9]+|[^A-Za-z0-9]+")
        - 1 / length,
        "digit_transitions": match_rate("[0-9](?=[A-Za-z])|[A-Za-z](?=[0-9])"),
        "case_transitions": match_rate("[a-z](?=[A-Z])"),
        "dictionary_coverage": char_fraction(dictionary_pattern, lower(value)),
        "has_vendor_prefix": value.rlike(_VENDOR_PREFIX),
        "follows_credential_word": before.rlike(
            rf"{_CREDENTIAL_WORD}(?: is)?\W{{1,6}}\z"
        ),
        "follows_harmless_word": before.rlike(
            rf"{_NON_SECRET_WORD}(?: is)?\W{{1,6}}\z"
        ),
        "is_assigned": before.rlike(rf"""{_ASSIGNMENT_PATTERN}["']?\z"""),
        "is_password_in_url": before.rlike(r"://[^\s/:]+:\z") & after.startswith("@"),
        "is_sample_path": lower(path).rlike(
            r"test|fixture|example|sample|docs?/|lock\b"
        ),
        "is_settings_path": lower(path).rlike(
            r"\.env|config|settings|credential|\.ya?ml|\.ini"
        ),
    }
    return {name: feature.cast("double") for name, feature in features.items()}


def _tree_to_sql(lines: Iterator[str]) -> str:
    """Recursively convert the next node of an MLlib tree's debug string to a SQL CASE expression."""
    line = next(lines).strip()
    if line.startswith("Predict: "):
        return f"{line.removeprefix('Predict: ')}D"
    feature, threshold = re.fullmatch(r"If \(feature (\d+) <= (\S+)\)", line).groups()
    left_sql = _tree_to_sql(lines)
    _ = next(lines)
    right_sql = _tree_to_sql(lines)
    return f"CASE WHEN features[{feature}] <= {threshold}D THEN {left_sql} ELSE {right_sql} END"
