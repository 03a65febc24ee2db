"""Pack tokenized documents into fixed-length sequences using first-fit decreasing bin packing within random groups.

A document is split only if it exceeds the sequence length. The segments are randomly partitioned into groups of
bounded size, and each group is packed by a single task. A group fills about a thousand sequences, so its last,
partially filled sequence adds little padding.

Token ids are serialized as binary values of little-endian unsigned 32-bit integers.
"""

import math
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    crc32,
    lit,
    pmod,
    rpad,
    sort_array,
    struct,
)
from pyspark.sql.types import LongType, StructField, StructType

from tillwise.llm.expressions import estimate_text_bytes, sanitize_text
from tillwise.llm.shipping import (
    broadcast_model,
    release_memory,
    limit_arrow_batch_size,
)
from tillwise.llm.tokens import ID_TYPE, TextEncoder
from tillwise.llm.words import CHUNK_BYTES, iter_chunks

SEQUENCE_TOKENS = 4096
END_ID = 2

# Approximate amount of input text per packing group.
GROUP_BYTES = 12 << 20

_PIECE_TYPE = pa.struct(
    {name: pa.int64() for name in ("doc_id", "start", "length", "doc_tokens", "draw")}
    | {"ids": pa.binary()}
)


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    sequence_length: int = SEQUENCE_TOKENS,
    eos_id: int = END_ID,
    group_bytes: int = GROUP_BYTES,
    seed: int = 0,
    with_ids: bool = True,
) -> DataFrame:
    """Tokenize ``docs``, append ``eos_id`` to each, and assign every token to exactly one sequence.

    Returns one row per segment: ``doc_id``, its ``start`` and ``length`` within the document's ``doc_tokens``, the
    checksum ``ids_crc32``, its ``sequence_id`` and its ``offset`` in that sequence, where segments are contiguous.
    ``with_ids`` adds the token ``ids``; otherwise only the layout is shuffled. ``seed`` controls group assignment.

    A null or empty text produces only the EOS token, and a long text is split into full sequences plus a remainder.
    Segments of equal length are packed in a deterministic pseudorandom order. Every row is packed, including
    duplicates and rows with a null id. Other columns are ignored, and empty input produces empty output.
    """
    limit_arrow_batch_size(docs.sparkSession)
    texts = docs.select(col("doc_id").cast("long"), sanitize_text().alias("text"))
    n_groups = max(1, math.ceil(estimate_text_bytes(docs) / group_bytes))
    segments = _tokenize_and_split(
        texts, tokenizer_file, sequence_length, eos_id, seed
    ).select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "draw",
        pmod("draw", lit(n_groups)).alias("group"),
        *(["ids"] if with_ids else []),
    )
    schema = StructType(
        [
            *segments.schema,
            StructField("sequence_id", LongType()),
            StructField("offset", LongType()),
        ]
    )
    layout_columns = [
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
    ]
    packed = segments.groupBy("group").applyInArrow(
        lambda group: _pack_group(group, sequence_length), schema
    )
    return packed.select(*layout_columns, *(["ids"] if with_ids else []))


def assemble_sequences(
    segments: DataFrame, sequence_length: int = SEQUENCE_TOKENS, pad_id: int = 0
) -> DataFrame:
    """Concatenate the ``segments`` from :func:`pack_documents` into padded ``ids`` for each ``sequence_id``.

    ``n_tokens`` excludes padding. ``offsets`` and ``doc_ids`` mark where each document starts, so that
    cross-document attention can be masked.
    """
    padding = np.array([pad_id], ID_TYPE).tobytes()
    sequences = segments.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("parts"),
    )
    concatenated_ids = aggregate(
        "parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    return sequences.select(
        "sequence_id",
        rpad(
            concatenated_ids, lit(sequence_length * ID_TYPE.itemsize), lit(padding)
        ).alias("ids"),
        "n_tokens",
        col("parts.offset").alias("offsets"),
        col("parts.doc_id").alias("doc_ids"),
    )


def first_fit(lengths: Sequence[int], capacity: int) -> tuple[list[int], list[int]]:
    """Assign each length, in order, to the first bin it fits in, and return the bin indices and in-bin offsets.

    The bins are the leaves of a tournament tree whose nodes store the maximum free space in their subtree. Finding
    a bin and updating the tree each take O(log n) time for n bins.
    """
    n_leaves = 1 << max(len(lengths) - 1, 0).bit_length()
    free = [capacity] * (2 * n_leaves)
    bins, offsets = [], []
    for length in lengths:
        node = 1
        while node < n_leaves:
            node = 2 * node + (free[2 * node] < length)
        bins.append(node - n_leaves)
        offsets.append(capacity - free[node])
        free[node] -= length
        while (node := node // 2) and free[node] != (
            max_free := max(free[2 * node], free[2 * node + 1])
        ):
            free[node] = max_free
    return bins, offsets


def _pack_group(group: pa.Table, sequence_length: int) -> pa.Table:
    """Add each segment's ``sequence_id`` and ``offset``. Row order is preserved to avoid copying the token ids."""
    release_memory()
    lengths = group["length"].to_numpy()
    order = np.lexsort((group["draw"].to_numpy(), -lengths))
    bins, offsets = np.empty((2, len(group)), np.int64)
    bins[order], offsets[order] = first_fit(lengths[order].tolist(), sequence_length)
    sequence_ids = (group["group"].to_numpy() << 32) + bins
    packed = group.append_column("sequence_id", [sequence_ids]).append_column(
        "offset", [offsets]
    )
    return pa.Table.from_batches(
        packed.to_batches(math.ceil(len(packed) * CHUNK_BYTES / packed.nbytes))
    )


def _tokenize_and_split(
    texts: DataFrame, tokenizer_file: str, sequence_length: int, eos_id: int, seed: int
) -> DataFrame:
    """Split texts into segments of token ``ids``, each with a random key (``draw``) that is stable on task retry."""
    encoder = broadcast_model(texts.sparkSession, TextEncoder(tokenizer_file))

    def split_documents(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_memory()
        occurrences = Counter()
        for chunk in iter_chunks(batches):
            ids, offsets = encoder.value.encode(chunk["text"])
            ids_with_eos = np.split(
                np.insert(ids, offsets[1:], eos_id),
                offsets[1:-1] + np.arange(1, len(chunk)),
            )
            segments = []
            for doc_id, token_ids in zip(chunk["doc_id"].to_pylist(), ids_with_eos):
                doc_key = doc_id, xxhash.xxh3_64_intdigest(token_ids)
                # Salt duplicate rows to avoid skew; otherwise they would all hash to the same group.
                salt = occurrences[doc_key] and (
                    TaskContext.get().partitionId(),
                    occurrences[doc_key],
                )
                occurrences[doc_key] += 1
                for start in range(0, len(token_ids), sequence_length):
                    segment = token_ids[start : start + sequence_length]
                    shuffle_key = (
                        xxhash.xxh3_64_intdigest(
                            repr((doc_key, salt, start)).encode(), seed
                        )
                        >> 1
                    )
                    segments.append(
                        (
                            doc_id,
                            start,
                            len(segment),
                            len(token_ids),
                            shuffle_key,
                            segment.tobytes(),
                        )
                    )
            yield pa.RecordBatch.from_struct_array(pa.array(segments, _PIECE_TYPE))
        release_memory()

    return texts.mapInArrow(
        split_documents,
        "doc_id long, start long, length long, doc_tokens long, draw long, ids binary",
    )
