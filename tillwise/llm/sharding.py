"""Partition documents into evenly sized shards that co-locate linked documents, using balanced label propagation.

Linked documents start in random shards. In each round, every document proposes a move to the shard with the most of
its neighbours, and moves are accepted as far as shard capacity allows (Ugander and Backstrom, 2013). Unlinked
documents do not affect the edge cut, so they skip propagation and are assigned last to balance the shards.

Only histograms are collected to the driver, and their size depends only on the number of shards.
"""

import heapq
from collections import defaultdict
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    floor,
    least,
    lit,
    log2,
    max_by,
    pmod,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from tillwise.operators.joins import Lookup, fits_broadcast, lookup_join
from tillwise.operators.ranking import with_running_totals
from tillwise.sources.workspace import discard, materialize

# The shard count is capped because the histogram of proposed moves has buckets for every pair of shards.
MAX_SHARDS = 256

# Hash buckets per shard for the initial assignment, enough to balance shard sizes to about 0.1%.
_BUCKETS_PER_SHARD = 1024

# Proposed moves are accepted or rejected by bucket. Each gain class has about this many buckets in total.
_MOVE_BUCKETS = 8192
_GAIN_CLASSES = 4


def assign_shards(
    docs: DataFrame,
    links: DataFrame,
    shards: int = 16,
    tolerance: float = 0.02,
    max_rounds: int = 20,
) -> DataFrame:
    """Assign each document a zero-based ``shard`` and a consecutive ``slot`` within it, ordered by id.

    ``docs`` must have ``doc_id`` and ``size``. ``links`` holds pairs of ``doc_id`` and ``linked_id`` to co-locate.
    No move takes a shard more than ``tolerance`` above the mean size, so a group larger than a shard is split.
    Iteration stops when no document can move, or after ``max_rounds``; either way the assignment is valid and
    deterministic.

    A null size is treated as 0, and a single row larger than the mean shard size gets a shard that other rows avoid.
    Rows with the same id and size share a shard, with slots ordered by their other columns. Rows with a null id are
    unlinked. Links are deduplicated, and self-links and links with a null or unknown endpoint are ignored. Existing
    ``shard`` and ``slot`` columns are replaced, and all others are preserved. Empty input gives an empty result.
    """
    if not 1 <= shards <= MAX_SHARDS:
        raise ValueError(
            f"the number of shards must be between 1 and {MAX_SHARDS}, not {shards}"
        )
    rows = docs.drop("shard", "slot").select(
        struct("*").alias("row"),
        col("doc_id").alias("node"),
        zeroifnull("size").cast("long").alias("size"),
    )
    valid_links = links.filter(col("doc_id") != col("linked_id"))
    symmetric_links = valid_links.select("doc_id", "linked_id").union(
        valid_links.select("linked_id", "doc_id")
    )
    edges = materialize(symmetric_links.toDF("node", "neighbour").distinct())
    neighbourhoods = edges.groupBy("node").agg(
        F.min(least("node", "neighbour")).alias("circle")
    )
    nodes = materialize(
        rows.groupBy("node")
        .agg(F.sum("size").alias("size"))
        .join(neighbourhoods, "node")
    )

    capacity = (1 + tolerance) * (rows.agg(F.sum("size")).first()[0] or 0) / shards
    loads = [0] * shards
    node_shards = _propagate_labels(
        _assign_initial_shards(nodes, loads), edges, loads, capacity, max_rounds
    )
    discard(edges, nodes)

    joined = materialize(lookup_join(rows, node_shards, "node"))
    unlinked = _assign_initial_shards(
        joined.filter(col("shard").isNull()).drop("shard"), loads
    )
    assigned = joined.filter(col("shard").isNotNull()).unionByName(unlinked)
    sort_keys = [col("node"), col("row").cast("string")]
    ranked = with_running_totals(assigned, sort_keys, {"rank": lit(1)}, ["shard"])
    discard(node_shards, joined)
    return ranked.select(
        "row.*", col("shard").cast("int"), (col("rank") - 1).alias("slot")
    )


def link_equal_values(docs: DataFrame, column: str) -> DataFrame:
    """Link documents that share a value in ``column`` to their group's lowest ``doc_id``. Nulls never match."""
    groups = docs.groupBy(column).agg(
        F.min("doc_id").alias("linked_id"), count("*").alias("members")
    )
    link_targets = materialize(groups.filter("members > 1").drop("members"))
    return lookup_join(
        docs.select("doc_id", column), link_targets, column, how="inner"
    ).select("doc_id", "linked_id")


def _assign_initial_shards(df: DataFrame, loads: list[int]) -> DataFrame:
    """Hash rows into buckets and assign each, largest first, to the least loaded ``shard``, updating ``loads``."""
    bucketed = df.withColumn(
        "lot", pmod(xxhash64("node", "size"), lit(_BUCKETS_PER_SHARD * len(loads)))
    )
    buckets = sorted(
        bucketed.groupBy("lot").sum("size").collect(),
        key=lambda bucket: (-bucket[1], bucket[0]),
    )
    load_heap = sorted((load, shard) for shard, load in enumerate(loads))
    shard_ids = []
    for _, size in buckets:
        shard = load_heap[0][1]
        loads[shard] += size
        heapq.heapreplace(load_heap, (loads[shard], shard))
        shard_ids.append(shard)
    bucket_shards = _create_broadcast_df(
        df, lot=[bucket for bucket, _ in buckets], shard=shard_ids
    )
    return bucketed.join(bucket_shards, "lot").drop("lot")


def _create_broadcast_df(df: DataFrame, **columns: list[int]) -> DataFrame:
    table = pa.table(
        {name: pa.array(values, pa.int64()) for name, values in columns.items()}
    )
    return broadcast(df.sparkSession.createDataFrame(table))


def _propagate_labels(
    nodes: DataFrame,
    edges: DataFrame,
    loads: list[int],
    capacity: float,
    max_rounds: int,
) -> DataFrame:
    """Run label propagation and return each node's final ``shard``, updating ``loads`` in place."""
    edge_lookup = Lookup(
        edges, ["neighbour"], fits_broadcast(nodes.select("node", "shard"))
    )
    materialized = nodes
    for round_index in range(max_rounds):
        proposals = materialize(
            _propose_moves(nodes, edge_lookup).withColumn(
                "cell", _move_bucket(len(loads), round_index)
            )
        )
        discard(materialized)
        nodes = materialized = proposals
        # Neighbours moving to each other's shard at the same time would just swap. To prevent this, each
        # neighbourhood moves only to higher shards in one phase and only to lower shards in the other.
        phase = (col("target") > col("shard")) == (
            pmod(xxhash64("circle"), lit(2)) == round_index % 2
        )
        buckets = (
            proposals.filter("gain > 0")
            .groupBy("shard", "target", "cell", phase.alias("turn"))
            .agg(F.sum("size").alias("size"), F.sum("gain").alias("gain"))
            .collect()
        )
        for active_phase in (True, False):
            if accepted := select_moves(
                [bucket for bucket in buckets if bucket.turn == active_phase],
                loads,
                capacity,
            ):
                break
        else:
            break
        accepted_df = _create_broadcast_df(
            nodes, cell=[bucket.cell for bucket in accepted]
        ).withColumn("is_granted", lit(True))
        should_move = col("is_granted") & (col("gain") > 0) & (phase == active_phase)
        nodes = proposals.join(accepted_df, "cell", "left").select(
            "node",
            "size",
            "circle",
            when(should_move, col("target")).otherwise(col("shard")).alias("shard"),
        )
    node_shards = materialize(nodes.select("node", "shard"))
    discard(materialized)
    return node_shards


def _propose_moves(nodes: DataFrame, edge_lookup: Lookup) -> DataFrame:
    """Add each node's ``target`` (its neighbours' most common shard) and ``gain`` (cut edges saved by moving there)."""
    neighbour_shards = nodes.select(
        col("node").alias("neighbour"), col("shard").alias("target")
    )
    votes = (
        edge_lookup.join(neighbour_shards, "inner")
        .groupBy("node", "target")
        .agg(count("*").alias("votes"))
    )
    current_shard_votes = zeroifnull(
        F.max(when(col("target") == col("shard"), col("votes")))
    )
    return (
        nodes.join(votes, "node", "left")
        .groupBy("node", "size", "circle", "shard")
        .agg(
            max_by("target", struct("votes", xxhash64("circle", "target"))).alias(
                "target"
            ),
            (F.max("votes") - current_shard_votes).alias("gain"),
        )
    )


def _move_bucket(shards: int, round_index: int) -> Column:
    """Bucket moves by source shard, target shard and gain class, salted so that a group can be partially accepted."""
    num_salts = max(1, _MOVE_BUCKETS // shards**2)
    gain_class = least(floor(log2("gain")), lit(_GAIN_CLASSES - 1))
    group_id = (col("shard") * shards + col("target")) * _GAIN_CLASSES + gain_class
    return group_id * num_salts + pmod(
        xxhash64("node", lit(round_index)), lit(num_salts)
    )


def select_moves(
    buckets: Sequence[Row], loads: list[int], capacity: float
) -> list[Row]:
    """Select the ``buckets`` that may move from their ``shard`` to their ``target``, updating ``loads`` in place.

    All moves are accepted at first, so that full shards can exchange documents. A shard over capacity then rejects
    the incoming moves with the lowest ratio of ``gain`` to ``size``. This may overload their source shards, which
    are rechecked in the same way.
    """
    limits = [max(capacity, load) for load in loads]
    incoming = defaultdict(list)
    for bucket in sorted(
        buckets, key=lambda bucket: (bucket.size / bucket.gain, bucket.cell)
    ):
        incoming[bucket.target].append(bucket)
        loads[bucket.shard] -= bucket.size
        loads[bucket.target] += bucket.size
    pending_shards = list(range(len(loads)))
    while pending_shards:
        shard = pending_shards.pop()
        while loads[shard] > limits[shard]:
            rejected = incoming[shard].pop()
            loads[shard] -= rejected.size
            loads[rejected.shard] += rejected.size
            pending_shards.append(rejected.shard)
    return [bucket for accepted in incoming.values() for bucket in accepted]
