"""Write pages to Zstandard-compressed WARC archives, and read and validate them, one file per task."""

import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from typing import TypeVar
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    length,
    lit,
    make_valid_utf8,
    sha2,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tillwise.llm.shipping import limit_arrow_batch_size
from tillwise.llm.warc_format import (
    CorruptArchiveError,
    decode_archive,
    encode_archive,
    encode_record,
)
from tillwise.operators.joins import lookup_join
from tillwise.sources import files
from tillwise.sources.workspace import discard, materialize

SUFFIX = ".warc.zst"

# The standard WARC profile for a revisit whose payload is identical to an earlier record's.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_HTTP_HEADER = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_URL_PUNCTUATION = "!#$%&'()*+,/:;=?@[]"
_NO_URL = "about:blank"
_BATCH_BYTES = 8 << 20

_RECORD_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "offset": pa.int64(),
        "frame_bytes": pa.int64(),
        "headers": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
        "error": pa.string(),
    }
)

_Item = TypeVar("_Item")


def write_archives(
    pages: DataFrame,
    output_dir: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 100,
    archive_bytes: int = 64 << 20,
    level: int = 3,
) -> DataFrame:
    """Write one WARC record per row of ``pages`` (``page_id``, ``url``, ``html``) to a new or empty ``output_dir``.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the lowest id is written as
    a ``response``, and the rest as ``revisit`` records that refer to it and have no payload. Each file holds about
    ``archive_bytes`` of uncompressed records. Files are committed atomically, and task retries are idempotent. All
    executors must be able to access the directory through PyArrow. Returns one row per ``archive`` with its
    ``records`` and ``bytes``.

    Null HTML is treated as empty, and long pages are not split. A null or empty URL becomes ``about:blank``, and
    characters not allowed in a header are percent-encoded. Duplicate rows produce duplicate records, and a page with
    a null id becomes a revisit of an identical page that has an id, if any. Other columns are ignored, and empty
    input produces an empty directory.
    """
    spark = pages.sparkSession
    if files.list_names(spark, output_dir):
        raise FileExistsError(f"{output_dir} is not empty")
    limit_arrow_batch_size(spark)
    payload = coalesce(col("html"), lit("")).cast("binary")
    hashed_pages = pages.select(
        col("page_id").cast("long"),
        make_valid_utf8("url").alias("url"),
        payload.alias("payload"),
        sha2(payload, 256).alias("digest"),
    )
    originals = materialize(
        hashed_pages.where(length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.min("page_id").alias("original_id"), count("*").alias("copies"))
        .where("copies > 1")
        .drop("copies")
    )
    date = f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    write = partial(
        _write_part,
        uri=files.make_folder(spark, output_dir),
        date=date,
        limit=archive_bytes,
        level=level,
    )
    sorted_pages = lookup_join(hashed_pages, originals, "digest").sortWithinPartitions(
        "page_id", "digest", "url"
    )
    manifest = materialize(
        sorted_pages.mapInArrow(write, "archive string, records long, bytes long")
    )
    discard(originals)
    return manifest


def read_records(
    spark: SparkSession,
    path: str,
    keep_damaged: bool = False,
    max_record_bytes: int = 256 << 20,
) -> DataFrame:
    """Read the ``.warc.zst`` files at ``path``. Each must be under 2 GB and may have a raw or compressed dictionary.

    Returns one row per frame with its ``archive``, ``offset``, ``frame_bytes``, ``headers`` (keyed by lowercase
    name) and ``payload`` (the body, for HTTP records). Checksums, required headers, lengths and digests are
    validated, and a frame may decompress to at most ``max_record_bytes``. A corrupt frame fails the job unless
    ``keep_damaged`` is set, in which case it yields a row with an ``error`` and the other frames are still read.
    An empty file or directory yields no rows.
    """
    limit_arrow_batch_size(spark)
    archives = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", f"*{SUFFIX}")
        .load(path)
    )
    decode = partial(
        _read_part, keep_damaged=keep_damaged, max_record_bytes=max_record_bytes
    )
    return archives.select("path", "content").mapInArrow(
        decode, from_arrow_schema(_RECORD_SCHEMA)
    )


def index_pages(records: DataFrame) -> DataFrame:
    """Build an index of the response and revisit ``records`` with their ``page_id``, ``url`` and ``record_type``.

    ``payload_bytes`` and the SHA-256 ``payload_digest`` are computed from the payload as read, and ``archive`` and
    ``offset`` give its location. For a revisit, these describe the payload of the page it ``refers_to``, and are
    all null if that page is missing from ``records``.
    """
    headers = col("headers")
    payload_info = struct(
        length("payload").cast("long").alias("payload_bytes"),
        sha2("payload", 256).alias("payload_digest"),
        "archive",
        "offset",
    )
    pages = materialize(
        records.where(headers["warc-type"].isin("response", "revisit")).select(
            headers["page-id"].try_cast("long").alias("page_id"),
            headers["warc-target-uri"].alias("url"),
            headers["warc-type"].alias("record_type"),
            coalesce(headers["warc-refers-to"], headers["warc-record-id"]).alias(
                "holder"
            ),
            payload_info.alias("located"),
        )
    )
    responses = pages.where("record_type = 'response'")
    originals = responses.groupBy("holder").agg(
        F.min("page_id").alias("refers_to"), F.min("located").alias("located")
    )
    revisits = lookup_join(
        pages.where("record_type = 'revisit'").drop("located"), originals, "holder"
    )
    page_index = responses.unionByName(revisits, allowMissingColumns=True)
    return page_index.select("page_id", "url", "record_type", "refers_to", "located.*")


def _record_id(page_id: int | None, digest: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{page_id}:{digest}').urn}>"


def _encode_page_record(page: dict, date: str) -> bytes:
    is_revisit = page["original_id"] not in (None, page["page_id"])
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(page["page_id"], page["digest"]),
        "WARC-Date": date,
        "WARC-Target-URI": quote(page["url"] or _NO_URL, safe=_URL_PUNCTUATION),
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "WARC-Profile": _REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": (
            _record_id(page["original_id"], page["digest"]) if is_revisit else None
        ),
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    http_header = _HTTP_HEADER % len(page["payload"])
    return encode_record(
        headers, http_header if is_revisit else http_header + page["payload"]
    )


def _batch_by_size(
    items: Iterable[tuple[_Item, int]], limit: int
) -> Iterator[list[_Item]]:
    """Batch the items of ``(item, size)`` pairs, yielding each batch once its total size reaches ``limit``."""
    batch, total_size = [], 0
    for item, size in items:
        batch.append(item)
        total_size += size
        if total_size >= limit:
            yield batch
            batch, total_size = [], 0
    if batch:
        yield batch


def _write_part(
    batches: Iterable[pa.RecordBatch], uri: str, date: str, limit: int, level: int
) -> Iterator[pa.RecordBatch]:
    fs, output_dir = FileSystem.from_uri(uri)
    task = TaskContext.get()
    encoded = (
        _encode_page_record(page, date)
        for batch in batches
        for page in batch.to_pylist()
    )
    for file_index, records in enumerate(
        _batch_by_size(((record, len(record)) for record in encoded), limit)
    ):
        name = f"pages-{task.partitionId():05d}-{file_index:03d}{SUFFIX}"
        temp_path = f"{output_dir}/.{name}.attempt-{task.taskAttemptId()}"
        with fs.open_output_stream(
            temp_path, compression=None, buffer_size=_BATCH_BYTES
        ) as stream:
            size = sum(stream.write(frame) for frame in encode_archive(records, level))
        fs.move(temp_path, f"{output_dir}/{name}")
        yield pa.record_batch(
            {"archive": [name], "records": [len(records)], "bytes": [size]}
        )


def _read_part(
    batches: Iterable[pa.RecordBatch], keep_damaged: bool, max_record_bytes: int
) -> Iterator[pa.RecordBatch]:
    def iter_rows() -> Iterator[tuple[dict, int]]:
        for batch in batches:
            for path, content in zip(batch["path"].to_pylist(), batch["content"]):
                for record in decode_archive(content.as_py(), max_record_bytes):
                    if record.error and not keep_damaged:
                        raise CorruptArchiveError(
                            f"{path} at byte {record.offset}: {record.error}"
                        )
                    yield {"archive": path, **vars(record)}, 1024 + len(
                        record.payload or b""
                    )

    for rows in _batch_by_size(iter_rows(), _BATCH_BYTES):
        yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
