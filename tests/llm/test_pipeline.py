"""End-to-end tests for the corpus pipeline. The credential in the test data is synthetic."""

import random
from collections import Counter

import pyarrow.parquet as pq

import corpus_pipeline
from tests.llm.corpora import (
    documents,
    replace_random_words,
    generate_text,
    add_conflicting_columns,
)
from tests.support import rows
from tillwise.sources.workspace import materialize


def test_each_stage_affects_only_its_target_rows(spark, tmp_path):
    rng = random.Random(20)
    clean = [
        *((doc_id, generate_text(rng, 150)) for doc_id in range(30)),
        (None, generate_text(rng, 100_000)),
    ]
    item = generate_text(rng, 30)
    secret = "".join(rng.choices("0123456789abcdef", k=40))
    unknown_lang = [
        (40, None),
        (41, ""),
        (42, "12 34"),
        (43, generate_text(rng, 150, "script")),
    ]
    duplicates = [
        clean[0],
        (50, clean[1][1]),
        (51, replace_random_words(rng, clean[2][1], 2)),
    ]
    contaminated = [(60, f"{generate_text(rng, 50)} {item} {generate_text(rng, 50)}")]
    with_secret = [(70, f'{generate_text(rng, 150)} token = "{secret}"')]
    texts = unknown_lang + clean + duplicates + contaminated + with_secret
    labels = [None] * len(unknown_lang) + ["north"] * (len(texts) - len(unknown_lang))
    input_df = documents(spark, texts, lang=labels, source=[None] * len(texts))
    input_df = add_conflicting_columns(input_df.selectExpr("*", "0L AS n_chars"))
    documents(spark, [item]).toDF("item_id", "text").write.parquet(
        str(tmp_path / "benchmark.parquet")
    )

    docs, expected_ids = input_df, Counter(doc_id for doc_id, _ in texts)
    for (_, stage), dropped in zip(
        corpus_pipeline.STAGES, [unknown_lang, duplicates, contaminated, []]
    ):
        docs = materialize(stage(spark, docs, str(tmp_path)))
        expected_ids -= Counter(doc_id for doc_id, _ in dropped)
        assert (
            docs.dtypes == input_df.dtypes
            and Counter(doc_id for (doc_id,) in rows(docs, "doc_id")) == expected_ids
        )
    expected = {
        doc_id: text.replace(secret, "<SECRET>") for doc_id, text in clean + with_secret
    }
    assert set(rows(docs, "doc_id", "text", "n_chars")) == {
        (n, text, len(text)) for n, text in expected.items()
    }

    chunks_df = corpus_pipeline.pack_sequences(spark, docs, str(tmp_path))
    totals = rows(chunks_df.groupBy("doc_id", "doc_tokens").sum("length"))
    assert {
        doc_id
        for doc_id, doc_tokens, packed_tokens in totals
        if doc_tokens == packed_tokens
    } == set(expected)


def test_empty_input_yields_no_sequences(spark, data_root, tmp_path):
    for name in ("documents.parquet", "benchmark.parquet"):
        pq.write_table(
            pq.read_schema(data_root / "sf0.001" / name).empty_table(), tmp_path / name
        )
    assert rows(corpus_pipeline.run(spark, str(tmp_path))) == []
