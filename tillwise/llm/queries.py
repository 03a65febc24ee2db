"""Query entry points that run each corpus operator given a Spark session and a directory of tables.

The tables are ``documents`` (``doc_id``, ``text``, ``lang``, ``source``), ``labels`` (``doc_id``, ``quality``),
``benchmark`` (``item_id``, ``text``) and ``pages`` (``page_id``, ``url``, ``html``).
"""

import os
from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    coalesce,
    col,
    crc32,
    length,
    lit,
    sha2,
    size,
)

from tillwise.llm import (
    decontamination,
    jaccard_join,
    language_id,
    packing,
    passage_dedup,
    personal_data,
    quality,
    secret_scan,
    sharding,
    warc,
)
from tillwise.llm.expressions import listed, text_digest
from tillwise.llm.secret_examples import generate_synthetic_findings
from tillwise.sources.tables import read_table
from tillwise.sources.workspace import discard, materialize, create_scratch_folder

TOKENIZER_NAME = "word_bpe_49k.json"


def sql_definition(name: str) -> str:
    """Return the reference DuckDB SQL that independently defines the result of the query ``name``."""
    return (
        resources.files(__package__)
        .joinpath("sql", f"{name}.sql")
        .read_text(encoding="utf-8")
    )


def default_tokenizer_file() -> str:
    """Return the default tokenizer's path in the directory set by the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_NAME)


def _array_size(values: Column | str) -> Column:
    return size(values).cast("long")


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate paragraphs and passages from each document and report the removed spans."""
    return passage_dedup.remove_repeated_passages(
        read_table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        (col("removed_words") > 0).alias("has_repeats"),
        _array_size("removed").alias("n_removed_spans"),
        "removed_words",
        listed(col("removed"), "start", "end").alias("removed_spans"),
        "text",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A fifth of the documents is ``held_out`` from training for evaluation."""
    is_held_out = coalesce(crc32(col("doc_id").cast("string")) % 5 == 0, lit(True))
    docs = read_table(spark, data_dir, "documents")
    model = language_id.fit_language_model(docs.filter(~is_held_out))
    predictions = language_id.identify_languages(docs, model)
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score", "rejected"
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect credentials in each document and return their spans with the masked text."""
    model = secret_scan.train_secret_model(generate_synthetic_findings(spark))
    return secret_scan.scan_secrets(
        read_table(spark, data_dir, "documents"), model, "source"
    ).select(
        "doc_id",
        "n_candidates",
        _array_size("secrets").alias("n_secrets"),
        listed(col("secrets"), "start", "end").alias("spans"),
        "text",
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 16 shards of nearly equal byte size, co-locating identical texts where balance allows."""
    content = coalesce("text", lit("")).cast("binary")
    docs = materialize(
        read_table(spark, data_dir, "documents").select(
            "doc_id",
            (length(content).cast("long") + 1).alias("size"),
            crc32(content).alias("text_crc32"),
            text_digest(col("text")).alias("digest"),
        )
    )
    assignments = sharding.assign_shards(
        docs.drop("digest"), sharding.link_equal_values(docs, "digest"), shards=16
    )
    discard(docs)
    return assignments.select(
        *("doc_id", "size", "text_crc32"),
        lit("bytes").alias("law"),
        *("shard", "slot"),
        lit(None).cast("int").alias("grown_shard"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag benchmark contamination in each document, listing every leak's item id, word offset and word count."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.find_leaks(docs, benchmark).select(
        "doc_id",
        (size("leaks") > 0).alias("contaminated"),
        _array_size("leaks").alias("n_items"),
        coalesce(array_max("leaks.similarity"), lit(0.0)).alias("similarity"),
        listed(col("leaks"), "item_id", "first_word", "n_words").alias("leaks"),
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, read them back and return an index of the records."""
    folder = create_scratch_folder(spark)
    warc.write_archives(read_table(spark, data_dir, "pages"), folder.path)
    index = warc.index_pages(warc.read_records(spark, folder.path))
    folder.discard()
    return index.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shingle count, near-duplicate group and link count."""
    return jaccard_join.find_near_duplicate_groups(
        read_table(spark, data_dir, "documents"), count_links=True
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and filter decision, using those labelled good as the trusted set."""
    docs = read_table(spark, data_dir, "documents")
    trusted = read_table(spark, data_dir, "labels").filter(col("quality") == 1)
    return quality.assess_quality(docs, quality.fit_quality_model(docs, trusted))


def packed_documents(
    spark: SparkSession, data_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Pack documents into 4096-token sequences and return the position of each document's tokens."""
    docs = read_table(spark, data_dir, "documents")
    return packing.pack_documents(
        docs, tokenizer_file or default_tokenizer_file(), with_ids=False
    )


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all personal data spans in each document, plus counts and a digest of the rule-based matches."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    return personal_data.find_personal_data(
        read_table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        *(
            _array_size(filter_spans(kind)).alias(f"n_{kind}")
            for kind in personal_data.BASE_RULES
        ),
        sha2(
            listed(filter_spans(*personal_data.BASE_RULES), "kind", "start", "end"), 256
        ).alias("base_sha256"),
        listed(col("spans"), "kind", "start", "end").alias("spans"),
    )


QUERIES = (
    deduplicated_passages,
    document_languages,
    document_secrets,
    document_shards,
    benchmark_leaks,
    archived_pages,
    near_duplicate_groups,
    document_quality,
    packed_documents,
    document_personal_data,
)
