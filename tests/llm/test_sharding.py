import random
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from pyspark.sql import Row

from tests.llm.corpora import NO_BROADCASTS, add_conflicting_columns
from tests.support import rows
from tillwise.llm.sharding import assign_shards, select_moves
from tillwise.session import session_options


def table(spark, records, *column_names):
    columns = {
        name: pa.array([record[i] for record in records], pa.int64())
        for i, name in enumerate(column_names)
    }
    return spark.createDataFrame(pa.table(columns))


def shard_and_validate(spark, doc_sizes, links, **options):
    """Assign shards, check that rows are preserved and slots are contiguous, and return (shard by doc ID, shard sizes)."""
    docs = add_conflicting_columns(
        table(spark, doc_sizes, "doc_id", "size")
    ).selectExpr("*", "'old' AS shard", "'old' AS slot")
    assignments = assign_shards(
        docs, table(spark, links, "doc_id", "linked_id"), **options
    ).collect()
    assert Counter((row.doc_id, row.size, row.node) for row in assignments) == Counter(
        (*record, "node") for record in doc_sizes
    )
    shard_sizes = Counter()
    slots_by_shard = defaultdict(list)
    for row in assignments:
        shard_sizes[row.shard] += row.size or 0
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    return {row.doc_id: row.shard for row in assignments}, shard_sizes


def test_colocates_communities_when_all_shards_are_full(spark):
    rng = random.Random(9)
    doc_sizes = [(doc_id, rng.randint(50, 150)) for doc_id in range(800)]
    links = [
        (doc_id, doc_id // 10 * 10 + rng.randrange(10))
        for doc_id in range(800)
        for _ in range(5)
    ]
    shard_by_doc, shard_sizes = shard_and_validate(
        spark, doc_sizes, links, shards=4, max_rounds=8
    )
    # With random assignment, 75% of the links would cross shards.
    assert sum(shard_by_doc[a] != shard_by_doc[b] for a, b in links) < 0.1 * len(links)
    assert max(shard_sizes.values()) <= 1.02 * shard_sizes.total() / 4


def test_splits_oversized_group_and_keeps_small_groups_together(spark):
    doc_sizes = [(doc_id, 100) for doc_id in range(1500)]
    star_links = [(doc_id, 0) for doc_id in range(500)]
    pair_links = [(doc_id, doc_id + 1) for doc_id in range(500, 540, 2)]
    with session_options(spark, NO_BROADCASTS):
        shard_by_doc, shard_sizes = shard_and_validate(
            spark, doc_sizes, star_links + pair_links, shards=8, max_rounds=5
        )
    assert (
        max(shard_sizes.values()) <= 1.02 * shard_sizes.total() / 8
        and min(shard_sizes.values()) >= 0.98 * shard_sizes.total() / 8
    )
    assert all(shard_by_doc[a] == shard_by_doc[b] for a, b in pair_links)


def test_handles_edge_case_rows(spark):
    doc_sizes = [
        (1, 10),
        (1, 10),
        (2, None),
        (None, 5),
        (3, 0),
        (4, 10**12),
        (5, 10),
        (6, 10),
    ]
    links = [(1, 1), (1, None), (None, None), (1, 99), (5, 6), (5, 6), (6, 5)]
    shard_by_doc, shard_sizes = shard_and_validate(spark, doc_sizes, links, shards=3)
    assert shard_by_doc[5] == shard_by_doc[6] and shard_sizes[shard_by_doc[4]] == 10**12


def test_assignment_is_independent_of_input_partitioning(spark):
    docs = table(spark, [(doc_id, 7) for doc_id in range(60)], "doc_id", "size")
    links = table(
        spark, [(doc_id, doc_id // 4) for doc_id in range(30)], "doc_id", "linked_id"
    )
    first, second = (
        sorted(rows(assign_shards(docs.repartition(n), links, 3, max_rounds=2)))
        for n in (1, 4)
    )
    assert first == second


def test_full_shards_swap_highest_gain_cells():
    candidate_moves = [(0, 1, 5, 9), (0, 1, 5, 1), (1, 0, 5, 2), (2, 0, 5, 1)]
    cells = [
        Row(cell=n, shard=a, target=b, size=size, gain=gain)
        for n, (a, b, size, gain) in enumerate(candidate_moves)
    ]
    shard_sizes = [10, 10, 10]
    assert sorted(cell.cell for cell in select_moves(cells, shard_sizes, 10)) == [
        0,
        2,
    ] and shard_sizes == [10, 10, 10]


def test_rejects_invalid_shard_count(spark):
    with pytest.raises(ValueError, match="between 1 and"):
        shard_and_validate(spark, [], [], shards=0)
