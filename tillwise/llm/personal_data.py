"""Personal data (PII) detection: fixed rules for four kinds, plus other identifiers learned from their context.

Rule matches are the *seeds*. Every identifier-like token is an *instance*, and the words before and after it form
its *patterns*. In the bipartite graph between them, a pattern is scored from its instances, and an instance from its
best pattern (as in Agichtein and Gravano, 2000, "Snowball"). For example, if "reach me at" mostly precedes email
addresses and phone numbers, a handle that follows it is flagged even though no rule matches it. In the next round,
that handle raises the confidence of the other patterns it appears in.

Implemented entirely in Spark SQL. Texts are never shuffled, and (pattern, instance) pairs are deduplicated, so
neither duplicate documents nor a very common address can bias the scores.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    count_if,
    explode,
    forall,
    get,
    inline,
    length,
    lit,
    lower,
    make_valid_utf8,
    regexp_extract_all,
    regexp_replace,
    reverse,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    try_element_at,
    when,
    zeroifnull,
)

from tillwise.llm.expressions import (
    let,
    mask_spans,
    regex_match_spans,
    text_digest,
    expand_struct,
    sanitize_text,
    with_context,
)
from tillwise.operators.joins import lookup_join
from tillwise.sources.workspace import discard, materialize

LEARNED_KIND = "identifier"

# Prefilter: every kind of PII contains a digit or "@". Most texts have neither and are skipped after a single scan.
_DIGIT_OR_AT_PATTERN = "[0-9@]"

_PHONE_PATTERN = r"\+[0-9][ ().0-9-]+[0-9]"

# Matches a phone number, digit groups, or punctuation-joined alphanumerics that contain a digit or "@".
_MENTION_PATTERN = (
    rf"(?<![\p{{L}}\p{{N}}])(?<![\p{{L}}\p{{N}}][._%+@/-])(?=[\p{{L}}._%+/-]{{0,256}}+{_DIGIT_OR_AT_PATTERN})(?:{_PHONE_PATTERN}"
    r"|[0-9]++(?: [0-9]++(?![._%+@/-]?[\p{L}\p{N}]))++"
    r"|@?[\p{L}\p{N}]++(?:[._%+@/-][\p{L}\p{N}]++)*+)"
)

# Plain numbers under six digits, such as years and amounts, are not personal identifiers.
_IDENTIFIER_PATTERN = (
    r"^(?=.{6})(?:[^@]*+@|(?:[^0-9]*+[0-9]){6}|(?=\P{L}*+\p{L})(?:[^0-9]*+[0-9]){2})"
)

_CONTEXT_CHARACTERS = 64


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_ip_address(value: Column) -> Column:
    return forall(
        split(value, r"\."),
        lambda octet: octet.rlike("^0*+(?:1?[0-9]{0,2}|2[0-4][0-9]|25[0-5])$"),
    )


def _is_card_number(value: Column) -> Column:
    def luhn_term(digit: Column, index: Column) -> Column:
        return (
            when(index % 2 == 1, translate(digit, "0123456789", "0246813579"))
            .otherwise(digit)
            .cast("int")
        )

    terms = transform(split(reverse(_extract_digits(value)), ""), luhn_term)
    return length(_extract_digits(value)).between(13, 19) & (
        aggregate(terms, lit(0), lambda acc, x: acc + x) % 10 == 0
    )


# Maps each kind to its regex and match validator. The guards and possessive quantifiers do not affect the matches;
# they prevent quadratic backtracking and stack overflows on long runs of letters or digits.
BASE_RULES: dict[str, tuple[str, Callable[[Column], Column]]] = {
    "email": (
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda _: lit(True),
    ),
    "ip": (r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", _is_ip_address),
    "card": (r"[0-9](?:[ -]?[0-9])++", _is_card_number),
    "phone": (
        _PHONE_PATTERN,
        lambda value: length(_extract_digits(value)).between(9, 15),
    ),
}


@dataclass(frozen=True)
class BootstrapRules:
    """Settings for bootstrapping patterns and instances over ``rounds`` iterations.

    A pattern's confidence is the mean score of its instances, smoothed with ``doubt`` pseudo-instances of score 0.
    Patterns with at least ``min_confidence`` are accepted. Seeds score 1, and other instances score ``decay`` times
    the confidence of their best accepted pattern.
    """

    rounds: int = 3
    min_confidence: float = 0.7
    doubt: float = 2.0
    decay: float = 0.9


@dataclass(frozen=True)
class BootstrapResult:
    """The accepted ``patterns``, the ``instances`` learned from them, and all ``mentions`` keyed by text digest."""

    patterns: DataFrame
    instances: DataFrame
    mentions: DataFrame


def find_rule_based_spans(text: Column) -> Column:
    """Return the ``kind``, ``start`` and ``end`` of each rule match, ordered by kind and then by start.

    Each kind uses leftmost non-overlapping matches. A match that fails validation is dropped without trying a
    shorter one.
    """

    def match_rule(bound_text: Column, kind: str) -> Column:
        pattern, is_valid = BASE_RULES[kind]
        valid_matches = F.filter(
            regex_match_spans(bound_text, pattern),
            lambda match: is_valid(match["value"]),
        )
        return transform(
            valid_matches, lambda match: _make_span(kind, match["start"], match["end"])
        )

    def match_all_rules(bound_text: Column) -> Column:
        return when(
            bound_text.rlike(_DIGIT_OR_AT_PATTERN),
            concat(*(match_rule(bound_text, kind) for kind in BASE_RULES)),
        ).otherwise(array())

    return let(text, match_all_rules)


def bootstrap(
    docs: DataFrame, rules: BootstrapRules = BootstrapRules()
) -> BootstrapResult:
    """Learn the context patterns that indicate personal data in ``docs``, and the instances they match."""
    if rules.rounds < 1:
        raise ValueError("bootstrapping takes at least one round")
    mentions = materialize(_extract_mentions(docs))
    edges = materialize(
        mentions.select(
            "instance", "is_seed", explode("patterns").alias("pattern")
        ).distinct()
    )
    score = when(col("is_seed"), 1.0).otherwise(zeroifnull("score"))
    scored_edges = edges.withColumn("score", lit(0.0))
    previous_results = ()
    for _ in range(rules.rounds):
        # Decimal sums are exact, which keeps the result deterministic for patterns right at the threshold.
        confidence = F.sum(score.cast("decimal(7, 6)")).cast("double") / (
            count("*") + rules.doubt
        )
        patterns = materialize(
            scored_edges.groupBy("pattern")
            .agg(
                confidence.alias("confidence"),
                count_if("is_seed").alias("seeds"),
                count("*").alias("instances"),
            )
            .filter(col("confidence") >= rules.min_confidence)
        )
        instances = materialize(
            edges.filter(~col("is_seed"))
            .join(patterns, "pattern")
            .groupBy("instance")
            .agg((F.max("confidence") * rules.decay).alias("score"))
        )
        discard(*previous_results)
        scored_edges = edges.join(instances, "instance", "left")
        previous_results = (patterns, instances)
    discard(edges)
    return BootstrapResult(patterns, instances, mentions)


def find_personal_data(
    docs: DataFrame, rules: BootstrapRules = BootstrapRules()
) -> DataFrame:
    """Return ``doc_id``, the personal data ``spans`` and the masked ``text`` for each input row.

    The spans from :func:`find_rule_based_spans` come first, followed by an ``identifier`` span for every mention of
    a learned instance. Offsets are in code points. Spans of different kinds may overlap and are merged for masking.
    Texts are shuffled only if the masked ``text`` is selected and the learned spans are too large to broadcast.

    Null and empty texts have no spans and are unchanged, and long texts are not truncated. The confidence threshold
    is inclusive. Identical texts get identical results, so null ids and duplicate rows are allowed. Other columns
    are ignored, and empty input produces empty output.
    """
    learned = bootstrap(docs, rules)
    learned_spans = materialize(
        learned.mentions.join(learned.instances, "instance", "semi")
        .groupBy("digest")
        .agg(
            sort_array(
                collect_set(_make_span(LEARNED_KIND, col("start"), col("end")))
            ).alias("learned")
        )
    )
    discard(learned.mentions, learned.patterns, learned.instances)
    rule_matches = struct(
        text_digest(sanitize_text()).alias("digest"),
        find_rule_based_spans(sanitize_text()).alias("base"),
    )
    return (
        lookup_join(
            docs.select(
                "doc_id",
                make_valid_utf8("text").alias("text"),
                expand_struct(rule_matches),
            ),
            learned_spans,
            "digest",
        )
        .withColumn("spans", concat("base", coalesce("learned", array())))
        .select("doc_id", "spans", mask_spans(col("text"), col("spans")).alias("text"))
    )


def _make_span(kind: str, start: Column, end: Column) -> Column:
    return struct(lit(kind).alias("kind"), start.alias("start"), end.alias("end"))


def _extract_mentions(docs: DataFrame) -> DataFrame:
    """Return one row per occurrence of an ``instance``, with its ``is_seed`` flag and context ``patterns``."""
    text = col("text")
    tokens = F.filter(
        regex_match_spans(text, _MENTION_PATTERN),
        lambda match: match["value"].rlike(_IDENTIFIER_PATTERN),
    )

    def tokenize_context(column: str) -> Column:
        return regexp_extract_all(
            regexp_replace(lower(column), "[0-9]+", "0"), lit(r"[\p{L}0]+"), 0
        )

    def build_pattern(words_before: int, words_after: int) -> Column:
        """Build a context pattern such as ``me at _``, or null if there are too few surrounding words."""
        before = [
            concat(try_element_at("left", lit(index)), lit(" "))
            for index in range(-words_before, 0)
        ]
        after = [concat(lit(" "), get("right", index)) for index in range(words_after)]
        return concat(*before, lit("_"), *after)

    tokens_with_context = with_context(text, tokens, _CONTEXT_CHARACTERS)
    return (
        docs.select(sanitize_text().alias("text"))
        .filter(text.rlike(_DIGIT_OR_AT_PATTERN))
        .select(
            expand_struct(
                struct(
                    text_digest(text).alias("digest"),
                    tokens_with_context.alias("tokens"),
                )
            )
        )
        .select("digest", inline("tokens"))
        .withColumns(
            {"left": tokenize_context("before"), "right": tokenize_context("after")}
        )
        .select(
            "digest",
            "start",
            "end",
            lower("value").alias("instance"),
            (size(find_rule_based_spans(col("value"))) > 0).alias("is_seed"),
            array_compact(
                array(
                    build_pattern(1, 0),
                    build_pattern(2, 0),
                    build_pattern(1, 1),
                    build_pattern(0, 2),
                )
            ).alias("patterns"),
        )
    )
