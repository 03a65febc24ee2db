import os
import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpora import documents, generate_text, add_conflicting_columns
from tests.support import rows
from tillwise.llm.packing import assemble_sequences, first_fit, pack_documents
from tillwise.llm.queries import default_tokenizer_file
from tillwise.llm.tokens import TextEncoder


@settings(max_examples=200, deadline=None, database=None)
@given(st.lists(st.integers(1, 20), max_size=70))
def test_first_fit_matches_linear_scan(lengths):
    bin_loads, expected = [0] * len(lengths), []
    for length in lengths:
        bin_index = next(i for i, load in enumerate(bin_loads) if load + length <= 20)
        expected.append((bin_index, bin_loads[bin_index]))
        bin_loads[bin_index] += length
    assert list(zip(*first_fit(lengths, 20))) == expected


@pytest.mark.parametrize(
    ("name", "by_word"), [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
def test_encoder_matches_full_text_tokenization(monkeypatch, name, by_word):
    monkeypatch.setattr("tillwise.llm.tokens._REMEMBERED_IDS", 5000)
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    rng = random.Random(10)
    encoder = TextEncoder(path)
    tokenizer = Tokenizer.from_file(path)
    assert encoder.works_by_word == by_word
    fragments = [
        *"    \n\t\x0b\x1c\x85\xa0 aAΣİße.,!'12",
        "'s",
        "\u0301",
        "\U0001f375",
        "<|endoftext|>",
        "the",
        "\0",
    ]
    for i in range(40):
        texts = [
            "".join(rng.choices(fragments + ["\x07"] * (i % 2), k=rng.randrange(80)))
            for _ in range(30)
        ]
        ids, offsets = encoder.encode(pa.array(texts))
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == expected


def pack_and_validate(spark, texts, **options):
    """Pack the texts, assert that the sequences contain exactly their tokens, and return token counts per sequence."""
    tokenizer = Tokenizer.from_file(default_tokenizer_file())
    chunks_df = pack_documents(
        add_conflicting_columns(documents(spark, texts)),
        default_tokenizer_file(),
        256,
        **options,
    )
    sequences = {
        row.sequence_id: row
        for row in assemble_sequences(chunks_df, 256, pad_id=9).collect()
    }
    actual, spans = Counter(), defaultdict(list)
    for chunk in chunks_df.collect():
        ids = np.frombuffer(sequences[chunk.sequence_id].ids, "<u4")[
            chunk.offset : chunk.offset + chunk.length
        ]
        assert zlib.crc32(ids) == chunk.ids_crc32
        actual[chunk.doc_id, chunk.start, chunk.doc_tokens, tuple(ids)] += 1
        spans[chunk.sequence_id].append((chunk.offset, chunk.length))
    encoded = [
        (n, [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2])
        for n, text in texts
    ]
    assert actual == Counter(
        (n, start, len(ids), tuple(ids[start : start + 256]))
        for n, ids in encoded
        for start in range(0, len(ids), 256)
    )
    for sequence_id, row in sequences.items():
        assert [*row.offsets, row.n_tokens] == [
            0,
            *accumulate(length for _, length in sorted(spans[sequence_id])),
        ]
        assert np.frombuffer(row.ids, "<u4")[row.n_tokens :].tolist() == [9] * (
            256 - row.n_tokens
        )
    return {sequence_id: row.n_tokens for sequence_id, row in sequences.items()}


def test_packs_groups_with_low_padding_overhead(spark):
    rng = random.Random(11)
    texts = [
        (doc_id, generate_text(rng, rng.randint(1, 150))) for doc_id in range(1500)
    ]
    token_counts = pack_and_validate(spark, texts, group_bytes=300_000)
    assert len({sequence_id >> 32 for sequence_id in token_counts}) > 1
    assert sum(token_counts.values()) > 0.98 * 256 * len(token_counts)


def test_handles_edge_case_rows(spark):
    boundary = [(3, "a " * 255), (4, "a " * 256)]
    texts = [
        (1, None),
        (2, ""),
        *boundary,
        (5, "same"),
        (5, "same"),
        (None, "long text " * 50_000),
    ]
    pack_and_validate(spark, texts)


def test_heavily_duplicated_row_does_not_skew_groups(spark):
    chunks_df = pack_documents(
        documents(spark, [(1, "same")] * 2000),
        default_tokenizer_file(),
        group_bytes=5000,
    )
    assert (
        max(
            Counter(
                sequence_id >> 32 for (sequence_id,) in rows(chunks_df, "sequence_id")
            ).values()
        )
        < 400
    )
