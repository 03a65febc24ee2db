"""Tests for the named queries, run against the sample corpus and empty tables."""

import zlib

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.support import assert_same_rows, rows
from tillwise.llm import queries
from tillwise.llm.__main__ import main

TABLES = ("documents", "labels", "benchmark", "pages")


def join_result_with_documents(spark, data_root, query):
    data_dir = data_root / "sf0.01"
    docs = pq.read_table(data_dir / "documents.parquet").to_pandas()
    result = query(spark, str(data_dir)).toPandas()
    assert sorted(result.doc_id) == sorted(docs.doc_id)
    return docs.merge(result, on="doc_id", suffixes=("", "_after"))


@pytest.mark.parametrize(
    "query", [queries.archived_pages, queries.near_duplicate_groups]
)
def test_query_matches_sql_definition(spark, data_root, query):
    data_dir = data_root / "sf0.01"
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.sql(
                f"CREATE VIEW {name} AS FROM read_parquet('{data_dir}/{name}.parquet')"
            )
        expected = connection.sql(queries.sql_definition(query.__name__)).fetchall()
    assert_same_rows(rows(query(spark, str(data_dir))), expected)


def test_near_duplicate_groups_counts_links_per_document(spark, tmp_path):
    # The third text matches the first two (exact duplicates) and the fourth, which is too dissimilar to match those two.
    texts = [" ".join("abcdefghi"[:size]) for size in (7, 7, 8, 9)] + ["something else"]
    pq.write_table(
        pa.table({"doc_id": range(5), "text": texts}), tmp_path / "documents.parquet"
    )
    actual = rows(
        queries.near_duplicate_groups(spark, str(tmp_path)),
        "doc_id",
        "component_id",
        "n_links",
    )
    assert sorted(actual) == [(0, 0, 2), (1, 0, 2), (2, 0, 3), (3, 0, 1), (4, 4, 0)]


def test_predicts_language_of_held_out_documents(spark, data_root):
    result = join_result_with_documents(spark, data_root, queries.document_languages)
    assert list(result.held_out) == [
        zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in result.doc_id
    ]
    assert (result.lang == result.lang_pred)[
        result.held_out
    ].mean() > 0.98 and result.rejected.mean() < 0.01


def test_shards_are_balanced_and_colocate_duplicate_texts(spark, data_root):
    result = join_result_with_documents(spark, data_root, queries.document_shards)
    expected = [
        (len(content) + 1, zlib.crc32(content))
        for content in map(str.encode, result.text)
    ]
    assert list(zip(result["size"], result.text_crc32)) == expected
    shard_sizes = result.groupby("shard")["size"].sum()
    assert (
        list(shard_sizes.index) == list(range(16))
        and shard_sizes.max() < 1.01 * shard_sizes.min()
    )
    assert result.groupby("text").shard.nunique().max() == 1


def test_quality_predictions_match_labels(spark, data_root):
    result = join_result_with_documents(spark, data_root, queries.document_quality)
    labeled = result[~result.base_failed].merge(
        pq.read_table(data_root / "sf0.01" / "labels.parquet").to_pandas()
    )
    assert (
        labeled.kept[labeled.quality == 1].mean() > 0.98
        and labeled.kept[labeled.quality == 0].mean() < 0.1
    )


@pytest.mark.parametrize("query", queries.QUERIES)
def test_empty_input_returns_no_rows(spark, data_root, tmp_path, query):
    for name in TABLES:
        schema = pq.read_schema(data_root / "sf0.001" / f"{name}.parquet")
        pq.write_table(schema.empty_table(), tmp_path / f"{name}.parquet")
    assert rows(query(spark, str(tmp_path))) == []


def test_cli_writes_complete_result(spark, data_root, tmp_path):
    main(["packed_documents", str(data_root / "sf0.001"), str(tmp_path / "pieces")])
    docs = pq.read_table(data_root / "sf0.001" / "documents.parquet")
    assert set(pq.read_table(tmp_path / "pieces")["doc_id"].to_pylist()) == set(
        docs["doc_id"].to_pylist()
    )
