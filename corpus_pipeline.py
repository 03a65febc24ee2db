"""Preprocess raw documents into packed training sequences.

Each stage consumes the full output of the previous one. Results are materialized as Parquet in shared storage, so
losing an executor does not recompute completed stages. Every stage but the last preserves its input columns,
regardless of their names, and empty input produces empty output. Texts are never truncated.

Run it with ``python corpus_pipeline.py DATA_DIR OUTPUT_DIR``.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from tillwise.llm import (
    decontamination,
    jaccard_join,
    language_id,
    packing,
    secret_scan,
)
from tillwise.llm.queries import default_tokenizer_file
from tillwise.llm.secret_examples import generate_synthetic_findings
from tillwise.session import build_session
from tillwise.sources.tables import read_table
from tillwise.sources.workspace import discard, materialize_with_cleanup


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language classifier on documents with a ``lang`` label, and drop documents that match no known language.

    Null texts and texts with no letters are also dropped. Unlabelled documents are classified like any other.
    """
    return language_id.drop_rejected(docs, language_id.fit_language_model(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-id document in each group of exact and near duplicates, collapsing repeated rows to one.

    Null ids sort last within a group. Texts with no words are never treated as duplicates and are kept.
    """
    return jaccard_join.drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows whose text contains an item from the ``benchmark`` table. Null and empty texts never match."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with ``<SECRET>`` and recompute ``n_chars``. No rows are dropped; null texts stay null."""
    model = secret_scan.train_secret_model(generate_synthetic_findings(spark))
    return secret_scan.mask_secrets(docs, model, "source").withColumn(
        "n_chars", length("text").cast("long")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row and return its chunks with token ids and positions. Null or empty text yields only EOS."""
    return packing.pack_documents(docs, default_tokenizer_file())


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("secret_scan", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table and return the packed chunks."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        previous_docs = docs
        docs = materialize_with_cleanup(stage, spark, docs, sf_dir)
        discard(previous_docs)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="From raw documents to packed training sequences."
    )
    parser.add_argument(
        "data_dir", help="the folder of the tables documents and benchmark"
    )
    parser.add_argument(
        "output_dir", help="a new folder for the padded sequences, as Parquet"
    )
    args = parser.parse_args()
    packing.assemble_sequences(run(build_session(), args.data_dir)).write.parquet(
        args.output_dir
    )


if __name__ == "__main__":
    main()
