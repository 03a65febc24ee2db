"""Column expressions for full document text. Offsets are zero-based code points, and end offsets are exclusive."""

import codecs
import operator
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_join,
    array_max,
    coalesce,
    col,
    concat,
    concat_ws,
    decode,
    element_at,
    encode,
    flatten,
    greatest,
    inline,
    length,
    lit,
    make_valid_utf8,
    octet_length,
    regexp_extract_all,
    sequence,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    unhex,
    upper,
    when,
    zip_with,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_SCAN_BLOCK_SIZE = 128


def sanitize_text(column: str = "text") -> Column:
    """Return the text column with nulls converted to empty strings and invalid UTF-8 bytes replaced."""
    return make_valid_utf8(coalesce(col(column), lit("")))


def text_digest(text: Column) -> Column:
    """Return a 16-byte hash of ``text`` for use as a join or grouping key."""
    return unhex(substring(sha2(text, 256), 1, 32))


def estimate_text_bytes(docs: DataFrame) -> int:
    """Estimate the total size of ``text`` in bytes, adding a per-row overhead so that empty rows also count."""
    return docs.agg(F.sum(coalesce(octet_length("text"), lit(0)) + 16)).first()[0] or 0


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once even if ``body`` uses it for every element of an array."""
    return transform(F.array(value), lambda bound: body(bound))[0]


def expand_struct(struct_col: Column) -> Column:
    """Expand an expensive struct into columns so that downstream filters and projections cannot re-evaluate it."""
    return inline(F.array(struct_col))


def exclusive_scan(
    values: Column, combine: Callable[[Column, Column], Column]
) -> Column:
    """Compute an exclusive prefix scan of the non-negative integer ``values`` with ``combine``, starting from 0.

    Appending to an array copies it, so the values are scanned in blocks, with a second scan over the block totals.
    """

    def scan(block: Column, initial: Column) -> Column:
        running_totals = aggregate(
            block,
            F.array(initial),
            lambda acc, value: array_append(acc, combine(element_at(acc, -1), value)),
        )
        return F.slice(running_totals, 1, size(block))

    def split_into_blocks(array: Column) -> Column:
        starts = sequence(lit(1), size(array) + 1, lit(_SCAN_BLOCK_SIZE))
        return transform(starts, lambda start: F.slice(array, start, _SCAN_BLOCK_SIZE))

    def scan_blocks(blocks: Column) -> Column:
        block_totals = transform(
            blocks,
            lambda block: aggregate(
                block, lit(0), lambda acc, value: combine(acc, value)
            ),
        )
        return flatten(
            zip_with(blocks, let(block_totals, lambda bound: scan(bound, lit(0))), scan)
        )

    return let(let(values, split_into_blocks), scan_blocks)


def _apply_if_nonempty(elements: Column, body: Callable[[Column], Column]) -> Column:
    return let(
        elements, lambda bound: when(size(bound) > 0, body(bound)).otherwise(F.array())
    )


def regex_match_spans(text: Column, pattern: str) -> Column:
    """Return ``start``, ``end`` and ``value`` for each leftmost, non-overlapping match of ``pattern``, in linear time."""

    def build_spans(matches: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(matches))
        steps = zip_with(gaps, matches, lambda gap, value: length(gap) + length(value))
        ends = let(
            steps,
            lambda bound: zip_with(
                exclusive_scan(bound, operator.add),
                bound,
                lambda offset, step: offset + step,
            ),
        )
        return zip_with(
            matches,
            ends,
            lambda value, end: struct(
                (end - length(value)).alias("start"),
                end.alias("end"),
                value.alias("value"),
            ),
        )

    return _apply_if_nonempty(regexp_extract_all(text, lit(pattern), 0), build_spans)


def _with_text_slicer(
    text: Column, body: Callable[[Callable[[Column, Column], Column]], Column]
) -> Column:
    """Call ``body`` with a function that slices ``text`` between two offsets without scanning from the start."""

    def apply_with_slicer(utf32_bytes: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            slice_bytes = utf32_bytes.substr(start * 4 + 1, (end - start) * 4)
            return decode(concat(lit(codecs.BOM_UTF32_BE), slice_bytes), "UTF-32")

        return body(slice_text)

    return let(encode(text, "UTF-32"), apply_with_slicer)


def with_context(text: Column, spans: Column, width: int) -> Column:
    """Add ``before`` and ``after`` fields to each span, holding up to ``width`` characters of context on either side."""

    def add_context(
        span: Column, slice_text: Callable[[Column, Column], Column]
    ) -> Column:
        before = slice_text(greatest(span["start"] - width, lit(0)), span["start"])
        return span.withField("before", before).withField(
            "after", slice_text(span["end"], span["end"] + width)
        )

    return _apply_if_nonempty(
        spans,
        lambda bound: _with_text_slicer(
            text,
            lambda slice_text: transform(bound, lambda s: add_context(s, slice_text)),
        ),
    )


def mask_spans(text: Column, spans: Column) -> Column:
    """Replace each span in ``text`` with a placeholder for its ``kind``, e.g. ``<EMAIL>``. Overlapping spans are merged."""

    def apply_masks(
        sorted_spans: Column, slice_text: Callable[[Column, Column], Column]
    ) -> Column:
        ends = sorted_spans["end"]
        segments = zip_with(
            sorted_spans,
            exclusive_scan(ends, greatest),
            lambda span, prev_max_end: when(
                span["start"] >= prev_max_end,
                concat(
                    slice_text(prev_max_end, span["start"]),
                    lit("<"),
                    upper(span["kind"]),
                    lit(">"),
                ),
            ),
        )
        return concat(
            array_join(segments, ""), slice_text(array_max(ends), length(text))
        )

    sortable_spans = transform(
        spans,
        lambda span: struct(
            *(span[name].alias(name) for name in ("start", "end", "kind"))
        ),
    )
    return let(
        sort_array(sortable_spans),
        lambda sorted_spans: when(
            size(sorted_spans) > 0,
            _with_text_slicer(
                text, lambda slice_text: apply_masks(sorted_spans, slice_text)
            ),
        ).otherwise(text),
    )


def listed(records: Column, *fields: str) -> Column:
    """Format an array of structs as a string, joining each struct's ``fields`` with colons and structs with commas."""
    return array_join(
        transform(
            records, lambda record: concat_ws(":", *(record[name] for name in fields))
        ),
        ",",
    )
