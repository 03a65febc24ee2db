"""Exact Jaccard self-join of documents on word shingles, using prefix filtering with token combinations.

With shingles sorted by ascending frequency, two similar sets must have a shingle in common in their prefixes.
Frequent shingles would generate many candidate pairs, so a prefix that contains them is extended and indexed by
pairs or triples of them instead (Wang et al., 2016, "Local Similarity Search for Unstructured Text"). There are no
false negatives.

1. A single pass counts how many of each text's shingles occur in any other text. Most texts have too few, meaning
   that their prefix contains only unique shingles, and are pruned.
2. Exact shingle frequencies and prefix signatures are computed for the remaining distinct texts.
3. Candidates that share a signature are verified block by block, and matches are merged into connected components.
"""

import math
import operator
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import partial, reduce
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    collect_list,
    count,
    explode,
    first,
    monotonically_increasing_id,
    struct,
    xxhash64,
    zeroifnull,
)

from tillwise.llm.collisions import (
    BLOCK_ITEMS,
    threshold_to_fraction,
    find_collisions,
    find_similar_groups,
)
from tillwise.llm.expressions import (
    WORD_PATTERN,
    estimate_text_bytes,
    text_digest,
    sanitize_text,
)
from tillwise.llm.shipping import limit_arrow_batch_size
from tillwise.llm.words import (
    lengths_to_offsets,
    iter_chunks,
    to_list_array,
    get_list_offsets,
    find_run_offsets,
    split_words,
)
from tillwise.operators.joins import Lookup, lookup_join
from tillwise.operators.ranking import top_per_group
from tillwise.session import get_shuffle_partitions
from tillwise.sources.workspace import discard, materialize, materialize_with_cleanup

# Shingles are partitioned into hash ranges for counting. Each range covers this much text, about a million shingles.
_TEXT_BYTES_PER_RANGE = 8 << 20

# Sentinel value. As a shingle, it means "known to be shared". As an owner, it means "multiple texts".
_SHARED_OWNER = 0

# Frequent shingles are combined only within a lane (hash bucket). Scaling the lane count with the set size keeps
# the number of combinations linear.
_SHINGLES_PER_LANE = 8


@dataclass(frozen=True)
class JoinRules:
    """Join settings. Documents match if their ``shingle_words``-word shingles have Jaccard similarity >= ``threshold``.

    The other two fields affect only performance. Shingles with a document frequency above the first of
    ``class_limits`` are indexed in pairs, those above the second in triples, and so on. Each task compares two
    blocks of ``block_items`` texts.
    """

    shingle_words: int = 5
    threshold: float = 0.75
    class_limits: tuple[int, ...] = (16, 512)
    block_items: int = BLOCK_ITEMS


def find_near_duplicate_groups(
    docs: DataFrame, rules: JoinRules = JoinRules(), count_links: bool = False
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id``, the lowest id in its connected component.

    ``count_links`` adds ``n_links``, the number of other rows that match it, including exact duplicates. This
    requires a blocked all-pairs comparison of near duplicates. Without it, the cost of a group of highly similar
    texts is linear.

    Words are split on ASCII whitespace, and only ASCII letters are lowercased. Shingles are compared as 64-bit
    hashes. A text shorter than the shingle width forms a single shingle, and long texts are never truncated. Null
    or blank texts match nothing. The threshold is inclusive. Repeated rows are treated as ordinary duplicates. A
    row with a null id matches as usual but never supplies the component id. Other columns are ignored, and empty
    input produces empty output.
    """
    return materialize_with_cleanup(_assign_row_groups, docs, rules, count_links)


def drop_near_duplicates(docs: DataFrame, rules: JoinRules = JoinRules()) -> DataFrame:
    """Keep the row with the lowest id in each group from :func:`find_near_duplicate_groups`, with all its columns.

    Null ids sort last, and ties are broken by row content. Rows without words are always kept.
    """
    duplicate_digests = materialize_with_cleanup(_find_duplicate_digests, docs, rules)
    has_words = sanitize_text().rlike(WORD_PATTERN)
    rows = docs.filter(has_words).select(
        struct("*").alias("row"), text_digest(sanitize_text()).alias("digest")
    )
    order = [
        F.col("row.doc_id").asc_nulls_last(),
        F.col("row").dropFields("text").cast("string"),
    ]
    deduplicated = top_per_group(rows, ["digest"], order).join(
        duplicate_digests, "digest", "anti"
    )
    return deduplicated.select("row.*").union(docs.filter(~has_words))


def _assign_row_groups(
    docs: DataFrame, rules: JoinRules, count_links: bool
) -> DataFrame:
    rows = _build_shingle_rows(docs, rules)
    link_count = (zeroifnull("n_links") + zeroifnull(F.col("copies") - 1)).alias(
        "n_links"
    )
    return lookup_join(
        rows.drop("tokens"),
        materialize(_assign_group_leaders(rows, rules, count_links)),
        "digest",
    ).select(
        "doc_id",
        F.col("size").alias("n_shingles"),
        coalesce("leader.first_id", "doc_id").alias("component_id"),
        *([link_count] if count_links else []),
    )


def _find_duplicate_digests(docs: DataFrame, rules: JoinRules) -> DataFrame:
    texts = _assign_group_leaders(
        _build_shingle_rows(docs, rules), rules, count_links=False
    )
    return texts.filter(F.col("digest") != F.col("leader.digest")).select("digest")


def _assign_group_leaders(
    rows: DataFrame, rules: JoinRules, count_links: bool
) -> DataFrame:
    """Return each distinct non-blank text with its row count (``copies``) and group representative (``leader``)."""
    threshold = threshold_to_fraction(rules.threshold)
    texts = materialize(
        rows.filter(F.col("size") > 0)
        .groupBy("digest", "size")
        .agg(
            count("*").alias("copies"),
            F.min("doc_id").alias("first_id"),
            first("tokens").alias("tokens"),
        )
        .withColumn("item", monotonically_increasing_id())
    )
    token_sets = _with_signatures(texts, rules.class_limits, threshold)
    collisions = find_collisions(
        token_sets.select("item", explode("signatures").alias("signature"))
    )
    groups = find_similar_groups(
        collisions, token_sets, threshold, count_links, rules.block_items
    )

    sort_key = struct(
        F.col("first_id").isNull().alias("is_nameless"), "first_id", "digest"
    )
    leaders = materialize(
        texts.join(groups, "item")
        .groupBy("component")
        .agg(F.min(sort_key).alias("leader"))
    )
    with_leaders = texts.drop("tokens", "size").join(
        lookup_join(groups, leaders, "component"), "item", "left"
    )
    return with_leaders.withColumn("leader", coalesce("leader", sort_key))


def _build_shingle_rows(docs: DataFrame, rules: JoinRules) -> DataFrame:
    """Return each row's ``digest`` and shingle set ``size``, plus its ``tokens`` if enough occur in other texts."""
    limit_arrow_batch_size(docs.sparkSession)
    threshold = threshold_to_fraction(rules.threshold)
    range_count = max(
        get_shuffle_partitions(docs.sparkSession),
        math.ceil(estimate_text_bytes(docs) / _TEXT_BYTES_PER_RANGE),
    )
    hashed_docs = docs.select(
        F.col("doc_id").cast("long"),
        sanitize_text().alias("text"),
        xxhash64("text").alias("owner"),
    )
    pack_shingles = partial(
        _pack_shingles, width=rules.shingle_words, range_count=range_count
    )
    shared_counts = materialize(
        hashed_docs.select("owner", "text")
        .mapInArrow(pack_shingles, "hash_range long, shingles binary, owners binary")
        .groupBy("hash_range")
        .applyInArrow(
            lambda packs: _count_shared(packs, range_count),
            "hash_range long, owners binary, counts binary",
        )
        .groupBy("hash_range")
        .applyInArrow(_sum_shared_counts, "owner long, shared long")
    )
    build_candidates = partial(
        _build_candidate_sets, width=rules.shingle_words, threshold=threshold
    )
    # Nearly every text has a count, so skip the size check for a broadcast join.
    rows = materialize(
        Lookup(hashed_docs, ["owner"], small=False)
        .join(shared_counts)
        .select(
            "doc_id",
            text_digest(F.col("text")).alias("digest"),
            "text",
            zeroifnull("shared").alias("shared"),
        )
        .mapInArrow(
            build_candidates,
            "doc_id long, digest binary, size long, tokens array<long>",
        )
    )
    discard(shared_counts)
    return rows


def _shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    return split_words(pc.ascii_lower(texts)).shingle_sets(width)


def _pack_shingles(
    batches: Iterable[pa.RecordBatch], width: int, range_count: int
) -> Iterator[pa.RecordBatch]:
    """Pack each chunk's shingles and their owners (source text hashes) into one row per hash range.

    Texts are deduplicated within a task. A shingle seen twice in a chunk is known to be shared and is not emitted
    again; its owners get sentinel entries instead, salted across ranges so that frequent shingles cause no skew.
    32-bit hashes are sufficient within a range, because a collision can only produce a false positive candidate.
    """
    seen_owners = np.empty(0, np.uint64)
    frequent = np.array([_SHARED_OWNER], np.uint64)
    for chunk in iter_chunks(batches):
        owners, first_indices = np.unique(
            chunk["owner"].to_numpy().view(np.uint64), return_index=True
        )
        is_new = ~np.isin(owners, seen_owners, assume_unique=True)
        seen_owners = np.append(seen_owners, owners[is_new])
        hashes, offsets = _shingle_sets(
            chunk["text"].take(first_indices[is_new]), width
        )
        owners = np.repeat(owners[is_new], np.diff(offsets))

        distinct, inverse, doc_counts = np.unique(
            hashes, return_inverse=True, return_counts=True
        )
        is_known = (
            frequent.take(np.searchsorted(frequent, distinct), mode="clip") == distinct
        )
        is_shared = (is_known | (doc_counts > 1))[inverse]
        newly_shared = distinct[~is_known & (doc_counts > 1)]
        frequent = np.insert(
            frequent, np.searchsorted(frequent, newly_shared), newly_shared
        )

        emitted_hashes = np.concatenate([hashes[~is_shared], newly_shared])
        shared_owners = owners[is_shared]
        yield _pack_by_hash_range(
            np.concatenate([emitted_hashes, shared_owners ^ hashes[is_shared]]),
            range_count,
            shingles=np.concatenate(
                [emitted_hashes, np.full_like(shared_owners, _SHARED_OWNER)]
            ).astype(np.uint32),
            owners=np.concatenate(
                [
                    owners[~is_shared],
                    np.full_like(newly_shared, _SHARED_OWNER),
                    shared_owners,
                ]
            ),
        )


def _pack_by_hash_range(
    hashes: np.ndarray, range_count: int, **columns: np.ndarray
) -> pa.RecordBatch:
    """Partition ``columns`` by ``hashes`` into one row per ``hash_range``, with the values serialized as bytes."""
    range_ids = ((hashes >> np.uint64(32)) % np.uint64(range_count)).astype(
        np.min_scalar_type(range_count)
    )
    order = np.argsort(range_ids, kind="stable")
    offsets = find_run_offsets(range_ids[order])
    partitions = [order[start:end] for start, end in pairwise(offsets.tolist())]
    packs = {
        name: pa.array([col[idx].tobytes() for idx in partitions], pa.binary())
        for name, col in columns.items()
    }
    return pa.record_batch(
        {"hash_range": range_ids[order[offsets[:-1]]].astype(np.int64), **packs}
    )


def _unpack_array(packs: pa.ChunkedArray, dtype: type) -> np.ndarray:
    return np.frombuffer(b"".join(packs.to_pylist()), dtype)


def _count_shared(packs: pa.Table, range_count: int) -> pa.Table:
    """Count shared shingles per owner in one hash range and repack by owner. Duplicate texts may be double-counted."""
    shingles = _unpack_array(packs["shingles"], np.uint32)
    owners = _unpack_array(packs["owners"], np.uint64)
    # Sorting values with their indices in the low bits is several times faster than argsort.
    sorted_keys = np.sort(
        shingles.astype(np.uint64) << np.uint64(32)
        | np.arange(len(shingles), dtype=np.uint64)
    )
    shingles = sorted_keys >> np.uint64(32)
    owners = owners[sorted_keys.astype(np.uint32)]
    same_as_previous = shingles[1:] == shingles[:-1]
    run_ids = lengths_to_offsets(~same_as_previous)
    is_shared_run = np.zeros(run_ids[-1] + 1, bool)
    is_shared_run[run_ids[1:][same_as_previous & (owners[1:] != owners[:-1])]] = True
    shared_owners = owners[
        (is_shared_run[run_ids] | (shingles == _SHARED_OWNER))
        & (owners != _SHARED_OWNER)
    ]
    owners, counts = np.unique(shared_owners, return_counts=True)
    return pa.table(
        _pack_by_hash_range(
            owners, range_count, owners=owners, counts=counts.astype(np.uint32)
        )
    )


def _sum_shared_counts(packs: pa.Table) -> pa.Table:
    owners, inverse = np.unique(
        _unpack_array(packs["owners"], np.int64), return_inverse=True
    )
    shared_counts = np.bincount(inverse, _unpack_array(packs["counts"], np.uint32))
    return pa.table({"owner": owners, "shared": shared_counts.astype(np.int64)})


def _build_candidate_sets(
    batches: Iterable[pa.RecordBatch], width: int, threshold: Fraction
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        hashes, offsets = _shingle_sets(chunk["text"], width)
        sizes = np.diff(offsets)
        can_match = (
            chunk["shared"].to_numpy() * threshold.denominator
            >= sizes * threshold.numerator
        )
        tokens = to_list_array(
            hashes[np.repeat(can_match, sizes)].view(np.int64),
            lengths_to_offsets(sizes * can_match),
        )
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "digest": chunk["digest"],
                "size": sizes,
                "tokens": tokens,
            }
        )


def _with_signatures(
    texts: DataFrame, class_limits: Sequence[int], threshold: Fraction
) -> DataFrame:
    """Filter each set to the ``tokens`` that also occur in other sets, and add its prefix ``signatures``."""
    item_tokens = texts.select("item", explode("tokens").alias("token"))
    frequencies = materialize(
        item_tokens.groupBy("token")
        .agg(count("*").alias("frequency"))
        .filter("frequency > 1")
    )
    token_sets = materialize(
        lookup_join(item_tokens, frequencies, "token", how="inner")
        .groupBy("item")
        .agg(collect_list(struct("frequency", "token")).alias("held"))
        .join(texts.select("item", "size", "copies"), "item")
        .mapInArrow(
            partial(
                _compute_signatures, class_limits=class_limits, threshold=threshold
            ),
            "item long, size long, copies long, tokens array<long>, signatures array<long>",
        )
    )
    discard(frequencies)
    return token_sets


def _compute_signatures(
    batches: Iterable[pa.RecordBatch], class_limits: Sequence[int], threshold: Fraction
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        entries, offsets = batch["held"].flatten(), get_list_offsets(batch["held"])
        tokens, frequencies = (
            entries.field("token").to_numpy(),
            entries.field("frequency").to_numpy(),
        )
        signatures = [
            prefix_signatures(
                tokens[start:end], frequencies[start:end], size, class_limits, threshold
            )
            for (start, end), size in zip(
                pairwise(offsets.tolist()), batch["size"].to_pylist()
            )
        ]
        yield (
            batch.select(["item", "size", "copies"])
            .append_column("tokens", to_list_array(tokens, offsets))
            .append_column("signatures", pa.array(signatures, pa.list_(pa.int64())))
        )


def prefix_signatures(
    tokens: np.ndarray,
    frequencies: np.ndarray,
    size: int,
    class_limits: Sequence[int],
    threshold: Fraction,
) -> np.ndarray:
    """Return the prefix signatures of a set of ``size`` shingles, of which only ``tokens`` occur in other sets.

    The prefix is extended until a set that shares none of its signatures cannot reach the minimum overlap.
    Both sets in a pair must use the same lanes, so the lane count depends on the smaller set's size rounded down to
    a power of two. Signatures are generated for every such power that a smaller matching set could have.
    """
    min_overlap = math.ceil(threshold * size)
    prefix_len = max(len(tokens) - min_overlap + 1, 0)
    order = np.lexsort((tokens, frequencies))
    tokens = tokens[order]
    classes = np.searchsorted(class_limits, frequencies[order]) + 1
    n_rare = int((classes == 1).sum())
    if prefix_len <= n_rare:
        return tokens[:prefix_len]
    frequent = list(zip(tokens[n_rare:].tolist(), classes[n_rare:].tolist()))
    # In each lane, two sets can share k - 1 shingles of class k without sharing a signature.
    slack_per_lane = sum(range(len(class_limits) + 1))
    signatures = tokens[:n_rare].tolist()
    for power in range(min_overlap.bit_length() - 1, size.bit_length()):
        n_lanes = min(
            2**power // _SHINGLES_PER_LANE,
            (math.ceil(threshold * 2**power) - 1) // slack_per_lane,
        )
        signatures.extend(
            _combine_shingles(frequent, prefix_len - n_rare, n_lanes)
            if n_lanes
            else tokens[n_rare:prefix_len].tolist()
        )
    return np.unique(np.array(signatures, np.int64))


def _combine_shingles(
    frequent: Iterable[tuple[int, int]], remaining: int, n_lanes: int
) -> Iterator[int]:
    """XOR each shingle of class k with every combination of k - 1 earlier shingles in the same class and lane.

    Stop once ``remaining`` shingles have produced signatures.
    """
    seen_by_lane = defaultdict(list)
    for token, k in frequent:
        lane_tokens = seen_by_lane[k, token % n_lanes]
        if len(lane_tokens) >= k - 1:
            yield from (
                reduce(operator.xor, others, token)
                for others in combinations(lane_tokens, k - 1)
            )
            remaining -= 1
            if not remaining:
                return
        lane_tokens.append(token)
