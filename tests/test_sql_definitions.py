"""Tests that each query expressible in SQL matches the schema, rows and ordering of its SQL definition."""

import re

import pyarrow.parquet as pq
import pytest

from tests import shops
from tests.support import assert_same_rows, connect_duckdb, get_expected_rows, rows
from tillwise.plans.analyses import standard_analyses
from tillwise.queries import discover_queries, load_sql_definitions
from tillwise.session import session_options

QUERIES = discover_queries()
DEFINITIONS = load_sql_definitions()
SPARK_TYPES = {
    "VARCHAR": "string",
    "VARCHAR[]": "array<string>",
    "TIMESTAMP": "timestamp_ntz",
}

# Run the edge-case dataset with automatic broadcast joins disabled, in a time zone with daylight saving time.
SESSION_OPTIONS = {
    "awkward": {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.session.timeZone": "Europe/Warsaw",
    }
}


@pytest.mark.parametrize("query", DEFINITIONS)
@pytest.mark.parametrize("shop", ["sample", "awkward", "blank", "empty"])
def test_query_matches_sql_definition(spark, data_dirs, query, shop):
    with session_options(spark, SESSION_OPTIONS.get(shop, {})):
        result_df = QUERIES[query](spark, data_dirs[shop])
        actual_dtypes = result_df.dtypes
        actual_rows = rows(result_df)
    with connect_duckdb(data_dirs[shop]) as connection:
        expected = connection.sql(DEFINITIONS[query])
        expected_types = [
            SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
        ]
        assert actual_dtypes == list(zip(expected.columns, expected_types))
        is_ordered = (
            re.search(r"\nORDER BY .*(\nLIMIT \d+)?\n$", DEFINITIONS[query]) is not None
        )
        assert_same_rows(actual_rows, expected.fetchall(), is_ordered)


@pytest.mark.parametrize(
    "query",
    [
        *(spec.name for spec in standard_analyses()),
        "category_pair_affinity",
        "frequent_category_sets",
        "sales_cube",
    ],
)
def test_extra_columns_named_like_aggregates_do_not_affect_results(
    spark, data_dirs, tmp_path, query
):
    for name in shops.SCHEMAS:
        table = pq.read_table(f"{data_dirs['awkward']}/{name}.parquet")
        for extra_column in (
            "categories",
            "sale_rows",
            "units",
            "block",
            "members",
            "revenue_cents",
        ):
            table = table.append_column(extra_column, [[["extra"]] * len(table)])
        pq.write_table(table, tmp_path / f"{name}.parquet")
    assert_same_rows(
        rows(QUERIES[query](spark, str(tmp_path))),
        get_expected_rows(query, data_dirs["awkward"]),
    )


def test_every_sql_definition_has_a_query():
    assert set(DEFINITIONS) <= set(QUERIES)
