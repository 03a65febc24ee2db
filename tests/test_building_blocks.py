"""Check the distributed join, ranking, series and graph operators against plain Python results."""

import random
from collections import Counter
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, desc, lit, spark_partition_id

from tests.support import assert_same_rows, create_df, get_physical_plan, rows
from tillwise.operators.graphs import connected_components, flow_along
from tillwise.operators.joins import Lookup, fits_broadcast, lookup_join
from tillwise.operators.ranking import (
    exact_percentiles,
    top_per_group,
    with_running_totals,
)
from tillwise.operators.series import fill_gaps, repeat_rows
from tillwise.operators.totals import rollup_by, totals_by, totals_with_customers
from tillwise.session import get_option_bytes, session_options

NO_PARTITION_COALESCING = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def table(spark, **columns):
    return spark.createDataFrame(pa.table(columns))


@pytest.mark.parametrize("small", [True, False])
@pytest.mark.parametrize("match_nulls", [True, False])
def test_lookup_matches_plain_join(spark, small, match_nulls):
    keys = [0] * 1500 + [None] * 500 + list(range(1, 3000))
    names = {key: f"name {key}" for key in [None, *range(0, 3000, 2)]}
    dim_df = table(spark, key=list(names), name=list(names.values()))
    lookup = Lookup(table(spark, key=keys), ["key"], small, match_nulls)
    expected = [
        (key, names.get(key) if match_nulls or key is not None else None)
        for key in keys
    ]
    assert_same_rows(rows(lookup.join(dim_df)), expected)
    assert_same_rows(
        rows(lookup.join(dim_df, "anti")),
        [(key,) for key, name in expected if name is None],
    )


def test_lookup_spreads_hot_key_across_partitions(spark):
    fact_df = spark.range(0, 90_000, numPartitions=9).selectExpr(
        "if(id % 3 = 0, 0, id) AS id"
    )
    with session_options(spark, NO_PARTITION_COALESCING):
        joined = Lookup(fact_df, ["id"], small=False).join(
            spark.range(90_000).withColumn("twice", col("id") * 2)
        )
        partition_sizes = [
            count
            for _, count in rows(
                joined.groupBy(spark_partition_id()).agg(F.count("twice"))
            )
        ]
    assert sum(partition_sizes) == 90_000
    assert max(partition_sizes) < 10_000


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
@pytest.mark.parametrize(("match_nulls", "tasks"), [(False, None), (True, 3)])
def test_lookup_join_returns_same_rows_with_and_without_origin(
    spark, how, match_nulls, tasks
):
    keys = [0] * 300 + [1] * 200 + [None] * 100 + list(range(2, 400))
    fact_df = table(spark, key=keys, id=[i % 50 or None for i in range(len(keys))])
    dim_df = table(spark, key=[None, 0, 0, 2, 2, 4, 999], name=list("abcdefg"))
    options = {"how": how, "match_nulls": match_nulls, "tasks": tasks}
    with session_options(spark, NO_BROADCAST):
        for df in (fact_df, fact_df.limit(0)):
            expected = rows(lookup_join(df, dim_df, "key", **options))
            assert_same_rows(
                rows(lookup_join(df, dim_df, "key", origin=df, **options)), expected
            )


def test_lookup_join_salts_hot_key_by_origin_columns(spark):
    fact_df = spark.range(0, 90_000, numPartitions=9).selectExpr(
        "id", "if(id % 3 = 0, 0, id) AS key"
    )
    with session_options(spark, NO_PARTITION_COALESCING | NO_BROADCAST):
        joined = lookup_join(
            fact_df,
            spark.range(90_000).selectExpr("id AS key", "id * 2 AS twice"),
            "key",
            origin=fact_df,
        )
        partition_sizes = [
            count
            for _, count in rows(
                joined.groupBy(spark_partition_id()).agg(F.count("twice"))
            )
        ]
    assert sum(partition_sizes) == 90_000
    assert max(partition_sizes) < 1.5 * 90_000 / 8


def test_fits_broadcast_uses_byte_size_not_row_count(spark):
    with session_options(spark, {"spark.sql.autoBroadcastJoinThreshold": "1k"}):
        assert fits_broadcast(table(spark, name=["short", None] * 50))
        assert not fits_broadcast(table(spark, name=["long" * 2000]))


@pytest.mark.parametrize(
    ("text", "size"),
    [("-1", -1), ("77", 77), ("77b", 77), ("10MB", 10 << 20), ("2g", 2 << 30)],
)
def test_get_option_bytes_parses_size_units(spark, text, size):
    with session_options(spark, {"spark.sql.autoBroadcastJoinThreshold": text}):
        assert get_option_bytes(spark, "spark.sql.autoBroadcastJoinThreshold") == size


def test_distinct_customer_count_is_exact_across_blocks(spark):
    ids = [None, -(2**63), -65, -64, -1, 0, 31, 32, 63, 64, 127, 2**63 - 1]
    sales = [
        {"category": "Tea", "customer_id": customer_id} for customer_id in ids * 2
    ] + [{"category": "Ink"}]
    actual = totals_with_customers(create_df(spark, sales), "category")
    assert sorted(rows(actual, "category", "sale_rows", "unique_customers")) == [
        ("Ink", 1, 0),
        ("Tea", 24, 11),
    ]


def test_rollup_skips_reaggregation_only_for_same_keys(spark):
    sales = create_df(
        spark, [{"category": "Tea", "age": 30}, {"category": "Tea"}, {}] * 2
    )
    rollup = rollup_by(sales, "category", "age")
    assert rollup_by(rollup, "category", "age") is rollup
    assert_same_rows(
        rows(rollup_by(rollup, "category"), "category", "sale_rows"),
        [("Tea", 4), (None, 2)],
    )
    doubled_rollup = rollup_by(
        totals_by(rollup.union(rollup), "category", "age"), "category", "age"
    )
    assert rows(doubled_rollup, "sale_rows") == [(4,)] * 3


def test_exact_percentiles_match_numpy(spark):
    rng = random.Random(3)
    groups = {
        "wide": [
            round(rng.choice([-1, 1]) * 10 ** rng.uniform(0, 14)) for _ in range(500)
        ],
        "one band": [10**9 + rng.randrange(1000) for _ in range(200)],
        "ties": [0] * 70 + [1] * 29 + [7],
        None: [5],
    }
    counts = Counter(
        (name, value) for name, values in groups.items() for value in values
    )
    names, values = zip(*counts)
    quantiles = {"low": 0, "third": 0.33, "median": 0.5, "p70": 0.7, "high": 1}
    actual = exact_percentiles(
        table(spark, name=names, value=values, weight=list(counts.values())),
        ["name"],
        quantiles,
    )
    expected = [
        (name, len(group), *np.quantile(group, list(quantiles.values())))
        for name, group in groups.items()
    ]
    assert_same_rows(rows(actual), expected)


def test_running_totals_accumulate_across_partitions(spark):
    rng = random.Random(4)
    records = [
        (rng.choice(["a", "a", "a", None]), rng.randrange(5), row_id)
        for row_id in range(600)
    ]
    names, values, row_ids = zip(*records)
    with session_options(spark, NO_PARTITION_COALESCING):
        actual = with_running_totals(
            table(spark, name=names, value=values, number=row_ids),
            [desc("value"), asc("number")],
            {"place": lit(1), "total": col("value")},
            ["name"],
        )
    expected = []
    for name in ("a", None):
        sorted_rows = sorted(
            (-value, row_id) for group, value, row_id in records if group == name
        )
        totals = list(accumulate(-value for value, _ in sorted_rows))
        expected += [
            (row_id, i + 1, totals[i], totals[-1])
            for i, (_, row_id) in enumerate(sorted_rows)
        ]
    assert_same_rows(
        rows(actual, "number", "place", "total", "total_overall"), expected
    )


def test_top_per_group_applies_partial_limit_before_shuffle(spark):
    top_df = top_per_group(
        spark.range(100).withColumn("odd", col("id") % 2),
        ["odd"],
        [desc("id")],
        2,
        "place",
    )
    assert sorted(rows(top_df, "id", "place")) == [(96, 2), (97, 2), (98, 1), (99, 1)]
    assert "row_number(), 2, Partial" in get_physical_plan(top_df)


def test_fills_leading_interior_and_trailing_gaps(spark):
    sparse = table(spark, name=["a", "a", None], step=[2, 4, 1], n=[7, 8, 9])
    filled = fill_gaps(sparse, ["name"], "step", lit(1), lit(5))
    assert rows(filled.orderBy("name", "step"), "n") == [
        (n,) for n in (9, 0, 0, 0, 0, 0, 7, 0, 8, 0)
    ]


def test_repeats_rows_across_blocks(spark):
    repeat_counts = [-1, 0, 1, 3, 4, 10]
    repeated = repeat_rows(
        table(spark, times=repeat_counts), col("times"), "copy", block_size=3
    )
    assert sorted(rows(repeated)) == [
        (n, copy_number) for n in repeat_counts for copy_number in range(1, n + 1)
    ]


@pytest.mark.parametrize("few_sources", [True, False])
def test_propagates_values_without_reshuffling_edges(spark, few_sources):
    edges = [(0 if i % 3 == 0 else i, i % 7, i % 5) for i in range(3000)]
    sources, targets, weights = zip(*edges)
    expected = Counter()
    for source, target, weight in edges:
        expected[target] += (source + 1) * weight
    with flow_along(
        table(spark, source=sources, target=targets, weight=weights), few_sources
    ) as propagate:
        actual = propagate(
            spark.range(3000).selectExpr("id AS node", "id + 1 AS value")
        )
        join_to_cache_plan = (
            get_physical_plan(actual)
            .partition("InMemoryTableScan")[0]
            .rpartition("Join")[2]
        )
        assert "Exchange" not in join_to_cache_plan
        assert dict(rows(actual)) == expected


def test_connected_components_on_chain_star_and_random_edges(spark):
    rng = random.Random(5)
    edges = (
        [(node, node + 1) for node in range(150)]
        + [(400, leaf) for leaf in range(200, 300)]
        + [(-1, -1)]
    )
    edges += [
        (rng.randrange(1000, 1200), rng.randrange(1000, 1200)) for _ in range(110)
    ]
    labels = {node: node for edge in edges for node in edge}
    while any(labels[a] != labels[b] for a, b in edges):
        for a, b in edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    sources, targets = zip(*edges)
    actual = connected_components(table(spark, a=sources, b=targets))
    assert_same_rows(
        rows(actual), [(node, label) for node, label in labels.items() if node != label]
    )
