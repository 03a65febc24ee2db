"""Cluster similar sets from signature collisions without enumerating the pairs in each bucket.

Colliding sets are assigned to *home buckets*, and each home bucket is split into *blocks* of bounded size. The
colliding sets of two blocks form a *tile*, which a single task verifies with a matrix product. Each pair of sets is
compared at most once, and a tile returns one row per set regardless of how many of its pairs are similar.

Aggregations by signature or home bucket use map-side partial aggregation. Joins back to those aggregates keep hot
keys spread across partitions to avoid skew.
"""

from collections.abc import Iterable, Iterator
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from tillwise.llm.words import get_list_offsets
from tillwise.operators.graphs import connected_components
from tillwise.operators.joins import lookup_join, union_all
from tillwise.sources.workspace import discard, materialize, materialize_with_cleanup

BLOCK_ITEMS = 1024

# Number of tokens per block slot. Every set occupies at least one slot.
_TOKENS_PER_SLOT = 512

# If a block has at most this many members in a bucket, only those members are replicated to other home buckets.
_SMALL_BUCKET_MEMBERS = 4

# A tile's incidence matrices are built in chunks of this many columns.
_MATRIX_COLUMNS = 2048


def find_collisions(postings: DataFrame) -> DataFrame:
    """Filter distinct (``item``, ``signature``) postings to those whose bucket size (``crowd``) is greater than one.

    Near-duplicates share many signatures. Signatures with identical items are redundant, so only one of them is kept.
    """
    buckets = materialize(
        postings.groupBy("signature")
        .agg(count("*").alias("crowd"), bit_xor(xxhash64("item")).alias("items"))
        .filter(col("crowd") > 1)
        .groupBy("crowd", "items")
        .agg(F.min("signature").alias("signature"))
        .drop("items")
    )
    collisions = materialize(lookup_join(postings, buckets, "signature", how="inner"))
    discard(buckets)
    return collisions


def find_similar_groups(
    collisions: DataFrame,
    sets: DataFrame,
    threshold: Fraction,
    count_links: bool = False,
    block_items: int = BLOCK_ITEMS,
) -> DataFrame:
    """Link colliding sets with exact Jaccard similarity of at least ``threshold`` and find the connected components.

    ``sets`` holds each ``item``'s ``size``, the number of ``copies`` it represents, and its distinct ``tokens``.
    Tokens unique to one set may be omitted. Each linked ``item`` is labelled with the minimum item of its
    ``component``. With ``count_links``, the result also includes ``n_links``, the total copies of the item's neighbours.

    Counting links requires comparing every pair of blocks in a home bucket. Finding components does not: a large home
    bucket is first compared against its first block only, and the large components found that way skip further
    internal comparisons.
    """
    return materialize_with_cleanup(
        _find_similar_groups, collisions, sets, threshold, count_links, block_items
    )


def _find_similar_groups(
    collisions: DataFrame,
    sets: DataFrame,
    threshold: Fraction,
    count_links: bool,
    block_items: int,
) -> DataFrame:
    item_slots = sets.select(
        "item", greatest(col("size") / _TOKENS_PER_SLOT, lit(1.0)).alias("places")
    )
    members = _assign_blocks(
        _assign_home_buckets(collisions)
        .join(item_slots, "item")
        .withColumn("connected", lit(False)),
        block_items,
    )
    link_dfs = []
    large_bucket_members = members.filter(col("parts") > 2)
    if not count_links and not large_bucket_members.isEmpty():
        num_target_blocks = when(col("part") == 0, col("parts")).otherwise(1)
        initial_links = _verify_candidates(
            _build_intra_bucket_comparisons(large_bucket_members, num_target_blocks),
            sets,
            threshold,
        )
        labelled_members = materialize(
            members.join(_label_components(initial_links), "item", "left")
        )
        # Link each item directly to its component's minimum so the final components pass does not repeat those iterations.
        root_links = labelled_members.select(
            "item", col("component").alias("linked_to"), "n_links"
        )
        link_dfs.append(root_links.filter(col("linked_to").isNotNull()))
        members = _assign_blocks(
            _reassign_large_components(labelled_members, block_items), block_items
        )
    comparisons = _build_intra_bucket_comparisons(
        members.filter(~col("connected")), col("parts")
    )
    link_dfs.append(
        _verify_candidates(
            comparisons.unionByName(
                _build_cross_bucket_comparisons(collisions, members)
            ),
            sets,
            threshold,
        )
    )
    components = _label_components(union_all(link_dfs))
    return components if count_links else components.drop("n_links")


def _assign_home_buckets(collisions: DataFrame) -> DataFrame:
    """Assign each item a ``home``: the largest bucket containing the item or any item it collides with."""
    # Partitioning by item avoids skew: an item has at most one row per signature, regardless of bucket size.
    largest_item_bucket = F.max(struct("crowd", "signature")).over(
        Window.partitionBy("item")
    )
    best_by_signature = (
        collisions.withColumn("best", largest_item_bucket)
        .groupBy("signature")
        .agg(F.max("best").alias("best"))
    )
    candidate_buckets = lookup_join(
        collisions, materialize(best_by_signature), "signature"
    )
    return candidate_buckets.groupBy("item").agg(
        F.max("best")["signature"].alias("home")
    )


def _assign_blocks(assignments: DataFrame, block_items: int) -> DataFrame:
    assignments = materialize(assignments)
    block_counts = assignments.groupBy("home").agg(
        ceil(F.sum("places") / block_items).alias("parts")
    )
    members = lookup_join(assignments, materialize(block_counts), "home").withColumn(
        "part", pmod(xxhash64("item"), col("parts"))
    )
    return materialize(members.withColumn("block", xxhash64("home", "part")))


def _reassign_large_components(
    labelled_members: DataFrame, block_items: int
) -> DataFrame:
    """Move each ``component`` that fills at least one block to its own home bucket and flag it as ``connected``."""
    component_sizes = (
        labelled_members.filter(col("component").isNotNull())
        .groupBy("component")
        .agg(F.sum("places").alias("filled"))
    )
    is_large = col("filled").isNotNull()
    return lookup_join(
        labelled_members,
        materialize(component_sizes.filter(col("filled") >= block_items)),
        "component",
    ).select(
        "item",
        "places",
        when(is_large, xxhash64("component")).otherwise(col("home")).alias("home"),
        is_large.alias("connected"),
    )


def _build_intra_bucket_comparisons(
    members: DataFrame, num_target_blocks: Column
) -> DataFrame:
    """Pair each member with the first ``num_target_blocks`` blocks of its home bucket."""
    target_blocks = transform(
        sequence(lit(0).cast("long"), num_target_blocks - 1),
        lambda part: xxhash64("home", part),
    )
    return members.select("item", "block", explode(target_blocks).alias("other"))


def _build_cross_bucket_comparisons(
    collisions: DataFrame, members: DataFrame
) -> DataFrame:
    """Pair each member with the blocks of other home buckets that share a signature with it.

    A block with more than ``_SMALL_BUCKET_MEMBERS`` members in the shared bucket is paired as a whole. Near-duplicates
    share many such buckets and would otherwise produce a row for each one.
    """
    block_postings = materialize(
        collisions.join(members, "item").select("signature", "item", "home", "block")
    )
    member_counts = block_postings.groupBy("signature", "home", "block").count()
    other_blocks = member_counts.select(
        "signature", col("home").alias("other_home"), col("block").alias("other")
    )
    block_pairs = materialize(
        member_counts.join(other_blocks, "signature").filter(
            col("home") != col("other_home")
        )
    )
    has_few_members = col("count") <= _SMALL_BUCKET_MEMBERS
    item_comparisons = block_postings.join(
        block_pairs.filter(has_few_members), ["signature", "block"]
    ).select("item", "block", "other")
    block_comparisons = members.join(
        block_pairs.filter(~has_few_members).select("block", "other").distinct(),
        "block",
    )
    return item_comparisons.union(
        block_comparisons.select("item", "block", "other")
    ).distinct()


def _label_components(links: DataFrame) -> DataFrame:
    components = connected_components(
        links.select("item", "linked_to")
    ).withColumnRenamed("node", "item")
    link_counts = links.groupBy("item").agg(F.sum("n_links").alias("n_links"))
    return link_counts.join(components, "item", "left").withColumn(
        "component", coalesce("component", "item")
    )


def _verify_candidates(
    comparisons: DataFrame, sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return, per tile and matched ``item``, its neighbours' total copies and minimum reachable item (``linked_to``)."""
    member = struct(
        (col("block") > col("other")).alias("is_right"),
        "item",
        "size",
        "copies",
        "tokens",
    )
    tiles = (
        comparisons.join(sets, "item")
        .groupBy(
            least("block", "other").alias("left"),
            greatest("block", "other").alias("right"),
        )
        .agg(sort_array(collect_list(member)).alias("members"))
        .select((col("left") == col("right")).alias("is_one_block"), "members")
    )
    verify = partial(_verify_tiles, threshold=threshold)
    return materialize(
        tiles.mapInArrow(verify, "item long, linked_to long, n_links long")
    )


def _verify_tiles(
    batches: Iterable[pa.RecordBatch], threshold: Fraction
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        members = batch["members"].flatten()
        is_right, items, sizes, copies = (
            members.field(name).to_numpy(zero_copy_only=False)
            for name in ("is_right", "item", "size", "copies")
        )
        tokens = members.field("tokens").flatten().to_numpy()
        token_offsets = get_list_offsets(members.field("tokens"))
        linked_to = items.copy()
        n_links = np.zeros(len(items), np.int64)
        tile_bounds = pairwise(get_list_offsets(batch["members"]).tolist())
        for (start, end), is_same_block in zip(
            tile_bounds, batch["is_one_block"].to_pylist()
        ):
            left_end = end - int(is_right[start:end].sum())
            left = slice(start, left_end)
            right = slice(start if is_same_block else left_end, end)
            intersection_sizes = _count_shared_tokens(
                tokens,
                token_offsets[start : left_end + 1],
                token_offsets[right.start : end + 1],
            )
            union_sizes = sizes[left, None] + sizes[right] - intersection_sizes
            is_similar = (
                intersection_sizes * threshold.denominator
                >= union_sizes * threshold.numerator
            )
            if is_same_block:
                np.fill_diagonal(is_similar, False)
            n_links[left], n_links[right] = (
                is_similar @ copies[right],
                copies[left] @ is_similar,
            )
            adjacency = np.zeros((end - start, end - start), bool)
            adjacency[: left_end - start, right.start - start :] = is_similar
            linked_to[start:end] = _find_min_reachable(
                adjacency | adjacency.T, items[start:end]
            )
        yield pa.record_batch(
            {"item": items, "linked_to": linked_to, "n_links": n_links}
        ).filter(n_links > 0)


def _count_shared_tokens(
    tokens: np.ndarray, left_offsets: np.ndarray, right_offsets: np.ndarray
) -> np.ndarray:
    """Return the intersection size of each left set with each right set. Counts for self-pairs are not meaningful."""
    base_offset = left_offsets[0]
    _, token_ids, token_counts = np.unique(
        tokens[base_offset : right_offsets[-1]], return_inverse=True, return_counts=True
    )
    columns = np.where(token_counts > 1, np.cumsum(token_counts > 1) - 1, -1)[token_ids]
    column_count = int(columns.max(initial=-1)) + 1

    def build_incidence_matrix(offsets: np.ndarray, column_start: int) -> np.ndarray:
        matrix = np.zeros(
            (len(offsets) - 1, min(_MATRIX_COLUMNS, column_count - column_start)),
            np.float32,
        )
        local_columns = (
            columns[offsets[0] - base_offset : offsets[-1] - base_offset] - column_start
        )
        in_chunk = (local_columns >= 0) & (local_columns < _MATRIX_COLUMNS)
        matrix[
            np.repeat(np.arange(len(matrix)), np.diff(offsets))[in_chunk],
            local_columns[in_chunk],
        ] = 1
        return matrix

    intersection_sizes = np.zeros(
        (len(left_offsets) - 1, len(right_offsets) - 1), np.int64
    )
    for start in range(0, column_count, _MATRIX_COLUMNS):
        intersection_sizes += (
            build_incidence_matrix(left_offsets, start)
            @ build_incidence_matrix(right_offsets, start).T
        ).astype(np.int64)
    return intersection_sizes


def _find_min_reachable(adjacency: np.ndarray, items: np.ndarray) -> np.ndarray:
    min_reachable = items.copy()
    unvisited = adjacency.any(axis=1)
    for root in np.argsort(items):
        frontier = [root] if unvisited[root] else []
        while len(frontier):
            min_reachable[frontier], unvisited[frontier] = items[root], False
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & unvisited)
    return min_reachable


def threshold_to_fraction(threshold: float) -> Fraction:
    """Convert a similarity threshold to a fraction so that boundary cases are decided with exact integer arithmetic."""
    if not 0 < threshold <= 1:
        raise ValueError(
            f"the threshold must be above 0 and at most 1, not {threshold}"
        )
    return Fraction(threshold).limit_denominator(1_000_000)
