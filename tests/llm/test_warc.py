"""Tests for reading and writing WARC archives. All pages and corrupt archives are synthetic."""

import base64
import hashlib
import random
import struct
from collections import Counter

import pytest
import zstandard
from pyspark.errors import PythonException

from tests.llm.corpora import (
    NO_BROADCASTS,
    documents,
    generate_text,
    add_conflicting_columns,
)
from tests.support import rows
from tillwise.llm.warc import index_pages, read_records, write_archives
from tillwise.llm.warc_format import decode_archive, encode_record
from tillwise.session import session_options

HEADERS = {
    "WARC-Type": "resource",
    "WARC-Record-ID": "<urn:uuid:1>",
    "WARC-Date": "2024-05-06T07:08:09Z",
    "WARC-Target-URI": "https://example.com/",
}
VALID_RECORD = encode_record(HEADERS, b"body")


def pages(spark, records, urls=None):
    docs = documents(
        spark,
        records,
        url=urls or [f"https://example.com/{page_id}" for page_id, _ in records],
    )
    return add_conflicting_columns(
        docs.withColumnsRenamed({"doc_id": "page_id", "text": "html"})
    )


def compress_record(record: bytes, **options) -> bytes:
    return zstandard.ZstdCompressor(write_checksum=True, **options).compress(record)


def test_pages_round_trip_and_decode_with_standard_zstd(spark, tmp_path):
    rng = random.Random(12)
    records = [
        (page_id, f"<html><p>{generate_text(rng, 80, 'south')}\r\n\r\n</p></html>")
        for page_id in range(400)
    ]
    output_dir = tmp_path / "web archives"
    manifest = write_archives(
        pages(spark, records), str(output_dir), archive_bytes=100_000
    )
    assert sorted(rows(manifest, "archive", "bytes")) == sorted(
        (p.name, p.stat().st_size) for p in output_dir.iterdir()
    )
    actual = read_records(spark, str(output_dir)).collect()
    assert (
        sorted((int(row.headers["page-id"]), row.payload.decode()) for row in actual)
        == records
    )

    archive_name = max(manifest.collect(), key=lambda row: row.records).archive
    content = (output_dir / archive_name).read_bytes()
    magic, size = struct.unpack_from("<II", content)
    assert magic == 0x184D2A5D and manifest.count() > 2
    decoder = zstandard.ZstdDecompressor(
        zstandard.ZstdCompressionDict(zstandard.decompress(content[8 : 8 + size]))
    )
    for row in (row for row in actual if row.archive.endswith(archive_name)):
        record = decoder.decompress(content[row.offset : row.offset + row.frame_bytes])
        assert record.startswith(b"WARC/1.1\r\n") and record.endswith(
            row.payload + b"\r\n\r\n"
        )


def test_handles_edge_case_rows(spark, tmp_path):
    dedupable_html, short_html = "é" * 50, "x" * 99
    responses = [
        (1, None),
        (2, ""),
        (3, short_html),
        (4, short_html),
        (5, dedupable_html),
        (5, dedupable_html),
        (9, "long " * 1_000_000),
    ]
    revisits = [(6, dedupable_html), (6, dedupable_html), (None, dedupable_html)]
    urls = [
        None,
        "",
        "https://example.com/a b\r\nWARC-Type: forged",
        *["https://example.com/é"] * 7,
    ]
    with session_options(spark, NO_BROADCASTS):
        write_archives(pages(spark, responses + revisits, urls), str(tmp_path / "odd"))
        index = index_pages(read_records(spark, str(tmp_path / "odd")))
        actual = rows(
            index,
            "page_id",
            "payload_bytes",
            "payload_digest",
            "record_type",
            "refers_to",
        )
    assert Counter(actual) == Counter(
        (
            page_id,
            len(payload := (html or "").encode()),
            hashlib.sha256(payload).hexdigest(),
            *type_and_ref,
        )
        for records, type_and_ref in (
            (responses, ("response", None)),
            (revisits, ("revisit", 5)),
        )
        for page_id, html in records
    )
    assert {
        ("about:blank",),
        ("https://example.com/a%20b%0D%0AWARC-Type:%20forged",),
    } < set(rows(index, "url"))


def test_write_rejects_non_empty_directory_and_read_raises_or_reports_corruption(
    spark, tmp_path
):
    (tmp_path / "cut.warc.zst").write_bytes(
        compress_record(VALID_RECORD) + compress_record(VALID_RECORD)[:-9]
    )
    (tmp_path / "empty.warc.zst").write_bytes(b"")
    with pytest.raises(FileExistsError):
        write_archives(pages(spark, [(1, "page")]), str(tmp_path))
    with pytest.raises(
        PythonException,
        match=f"cut.warc.zst at byte {len(compress_record(VALID_RECORD))}",
    ):
        read_records(spark, str(tmp_path)).collect()
    actual = rows(
        read_records(spark, str(tmp_path), keep_damaged=True), "payload", "error"
    )
    assert actual == [(b"body", None), (None, "a frame is cut short")]


@pytest.mark.parametrize(
    "pack", [bytes, zstandard.compress], ids=["plain", "compressed"]
)
def test_reads_archives_from_other_writers(pack):
    rng = random.Random(13)
    dictionary = zstandard.train_dictionary(
        2000, [VALID_RECORD + generate_text(rng, 50).encode() for _ in range(100)]
    )
    block = bytes(300_000)
    digest = "sha1:" + base64.b32encode(hashlib.sha1(block).digest()).decode()
    record = encode_record(
        {**HEADERS, "warc-block-digest": digest, "Note": "two\r\n\tlines"}, block
    )
    skippable_frames = [
        (0x184D2A5D, pack(dictionary.as_bytes())),
        (0x184D2A50, b"an extension"),
    ]
    content = b"".join(
        struct.pack("<II", magic, len(data)) + data for magic, data in skippable_frames
    )
    content += compress_record(
        record.replace(b"WARC/1.1", b"WARC/1.0"),
        dict_data=dictionary,
        write_content_size=False,
    )
    (decoded,) = decode_archive(content, 10**6)
    assert (decoded.error, decoded.payload, decoded.headers["note"]) == (
        None,
        block,
        "two lines",
    )


CORRUPT_FRAMES = {
    "stated length": compress_record(VALID_RECORD.replace(b"Length: 4", b"Length: 3")),
    "does not have its stated": compress_record(VALID_RECORD + VALID_RECORD),
    "not a number": compress_record(VALID_RECORD.replace(b"Length: 4", b"Length: -4")),
    "WARC header": compress_record(VALID_RECORD.replace(b"WARC/1.1", b"HTTP/1.1")),
    "warc-record-id is missing": compress_record(
        encode_record({**HEADERS, "WARC-Record-ID": None}, b"")
    ),
    "warc-target-uri is missing": compress_record(
        encode_record({**HEADERS, "WARC-Target-URI": None}, b"")
    ),
    "date": compress_record(encode_record({**HEADERS, "WARC-Date": "yesterday"}, b"")),
    "no name": compress_record(VALID_RECORD.replace(b"WARC-Type:", b"WARC-Type")),
    "digest": compress_record(
        encode_record({**HEADERS, "WARC-Payload-Digest": "sha256:00"}, b"")
    ),
    "checksum": compress_record(VALID_RECORD)[:-4] + b"0000",
    "more than 1000 bytes": compress_record(encode_record(HEADERS, bytes(10**6))),
    "no Zstandard frame": b"rubbish",
}


@pytest.mark.parametrize("complaint", CORRUPT_FRAMES)
def test_reports_corrupt_frame_and_preserves_adjacent_records(complaint):
    before, corrupt, after = decode_archive(
        compress_record(VALID_RECORD)
        + CORRUPT_FRAMES[complaint]
        + compress_record(VALID_RECORD),
        1000,
    )
    assert before.payload == after.payload == b"body" and complaint in corrupt.error
