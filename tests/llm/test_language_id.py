import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import documents, generate_text, add_conflicting_columns
from tests.support import rows
from tillwise.llm.language_id import (
    drop_rejected,
    fit_language_model,
    identify_languages,
)


def training_documents(spark):
    """Build a two-language corpus (``b`` has two scripts) with wrong and null labels and a heavily duplicated text."""
    rng = random.Random(5)
    styles = (
        [("north", "a")] * 60
        + [("south", "b")] * 40
        + [("script", "b")] * 20
        + [("south", "a")] * 6
    )
    labelled = [
        (generate_text(rng, rng.randint(20, 300), style), lang)
        for style, lang in styles
    ]
    labelled += [labelled[0]] * 60 + [
        (generate_text(rng, 99, "east"), None),
        (None, "a"),
        ("123", "digits"),
    ]
    return documents(
        spark, [text for text, _ in labelled], lang=[lang for _, lang in labelled]
    )


def test_classifies_unseen_texts_and_rejects_unknown_languages(spark):
    rng = random.Random(6)
    model = fit_language_model(add_conflicting_columns(training_documents(spark)))
    assert set(model.languages) == {"a", "b"} and len(model.languages) > 2
    styles = ["north", "south", "script", "east"] * 30
    texts = [
        generate_text(
            rng, rng.choice([30, 500] if style == "east" else [3, 30, 500]), style
        )
        for style in styles
    ]
    for doc_id, lang, score, rejected in rows(
        identify_languages(documents(spark, texts), model)
    ):
        assert 0 <= score <= 1 and rejected == (styles[doc_id] == "east")
        assert rejected or lang == ("a" if styles[doc_id] == "north" else "b")


def test_sampled_fit_is_independent_of_partitioning(spark):
    docs = training_documents(spark)
    first, second = (
        fit_language_model(docs.repartition(partitions), sample_per_language=25)
        for partitions in (1, 3)
    )
    assert first.languages == second.languages and np.array_equal(
        first.centroids, second.centroids
    )


def test_noise_uses_all_distinct_texts_regardless_of_sample_size(spark):
    docs = training_documents(spark)
    model = fit_language_model(docs, sample_per_language=10)
    labelled = set(rows(docs, "lang", "text"))
    for language, noise in zip(model.languages, model.noise):
        _, cosines, lengths = model.nearest(
            pa.array([text for lang, text in labelled if lang == language and text])
        )
        assert noise == pytest.approx(
            np.median(lengths * (1 / cosines**2 - 1)), abs=1e-3
        )


def test_handles_edge_case_rows(spark):
    rng = random.Random(7)
    # The long text starts in the first language but is mostly in the second, so truncation would misclassify it.
    text = generate_text(rng, 50)
    long_text = f"{generate_text(rng, 20_000)} {generate_text(rng, 300_000, 'south')}"
    docs = add_conflicting_columns(
        documents(
            spark,
            [
                (1, None),
                (2, ""),
                (3, "4 + ² \u0301"),
                (4, text),
                (4, text),
                (None, long_text),
            ],
        )
    )
    model = fit_language_model(training_documents(spark))
    actual = identify_languages(docs, model).collect()
    expected = [
        *((doc_id, "und", True) for doc_id in (1, 2, 3)),
        (4, "a", False),
        (4, "a", False),
        (None, "b", False),
    ]
    assert Counter(
        (row.doc_id, row.lang_pred, row.rejected) for row in actual
    ) == Counter(expected)
    assert all((row.score == 0) == (row.lang_pred == "und") for row in actual)
    accepted_df = drop_rejected(docs, model)
    assert accepted_df.dtypes == docs.dtypes and accepted_df.count() == 3


def test_breaks_ties_by_language_order(spark):
    docs = documents(spark, ["same words"] * 2, lang=["z", "y"])
    assert rows(identify_languages(docs, fit_language_model(docs)), "lang_pred") == [
        ("y",),
        ("y",),
    ]


def test_predicts_undetermined_without_training_labels(spark):
    docs = documents(spark, ["words", "1"], lang=[None, None])
    actual = rows(identify_languages(docs, fit_language_model(docs)))
    assert sorted(actual) == [(0, "und", 0, False), (1, "und", 0, True)]
