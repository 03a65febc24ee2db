import re
from itertools import pairwise

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array, col, lit, struct

from tests.llm.corpora import documents, shingles
from tests.support import rows
from tillwise.llm import expressions
from tillwise.llm.words import CHUNK_BYTES, iter_chunk_slices, split_words


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(
        st.none() | st.text("ab é\t\n\x0b\x1c\xa0\U0001f375", max_size=40), max_size=8
    )
)
def test_shingle_hashing_preserves_set_and_intersection_sizes(texts):
    hashes, offsets = split_words(
        pa.array(["ignored", *texts], pa.string())[1:]
    ).shingle_sets(3)
    actual = [hashes[start:end].tolist() for start, end in pairwise(offsets)]
    expected = [
        shingles(re.findall(expressions.WORD_PATTERN, text or ""), 3) for text in texts
    ]
    assert [len(doc_hashes) for doc_hashes in actual] == [
        len(doc_shingles) for doc_shingles in expected
    ]
    assert [len(set(a) & set(b)) for a in actual for b in actual] == [
        len(a & b) for a in expected for b in expected
    ]


def test_chunk_exceeds_size_limit_by_at_most_one_text():
    texts = pa.array(["x" * (CHUNK_BYTES // 2), None, "x" * 3 * CHUNK_BYTES, "", "x"])
    assert list(iter_chunk_slices(texts)) == [slice(0, 3), slice(3, 5)]
    assert list(iter_chunk_slices(texts[:0])) == []


def test_match_spans_use_code_point_offsets(spark):
    texts = ["", "none", "1", "\U0001f375 12 é3\ufeff4", "\U0001f375a7" * 1000]
    spans_col = expressions.with_context(
        col("text"), expressions.regex_match_spans(col("text"), "[0-9]+"), 2
    )
    for text, spans in rows(documents(spark, texts).select("text", spans_col)):
        expected = [
            (*m.span(), m[0], text[: m.start()][-2:], text[m.end() :][:2])
            for m in re.finditer("[0-9]+", text)
        ]
        assert list(map(tuple, spans)) == expected


def test_mask_spans_merges_overlapping_spans(spark):
    spans = [("b", 6, 8), ("a", 1, 5), ("c", 2, 3), ("d", 4, 6)]
    spans_col = array(
        *(
            struct(*map(lit, span)).cast("struct<kind:string,start:int,end:int>")
            for span in spans
        )
    )
    assert rows(
        documents(spark, ["\U0001f375abcdefg\ufeffh"]).select(
            expressions.mask_spans(col("text"), spans_col)
        )
    ) == [("\U0001f375<A><B>\ufeffh",)]
