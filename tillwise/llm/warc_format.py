"""Encode and decode ``.warc.zst`` files: a dictionary in a skippable frame, then one Zstandard frame per record."""

import base64
import hashlib
import re
import struct
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field

import zstandard

# Magic numbers for Zstandard frames, skippable frames, and the skippable frame that stores a WARC file's dictionary.
_FRAME_MAGIC = b"\x28\xb5\x2f\xfd"
_SKIPPABLE_MAGIC_RANGE = range(0x184D2A50, 0x184D2A60)
_DICTIONARY_MAGIC = 0x184D2A5D

# From the WARC specification: versions, required headers, and the record types that require a target URI.
_VERSIONS = (b"WARC/1.0", b"WARC/1.1")
_REQUIRED_HEADERS = ("warc-record-id", "warc-type", "warc-date", "content-length")
_TYPES_WITH_TARGET = (
    "response",
    "resource",
    "request",
    "revisit",
    "conversion",
    "continuation",
)
_DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")

_BLANK_LINE = b"\r\n\r\n"
_RLE_BLOCK_TYPE = 1

_DICTIONARY_BYTES = 32 << 10
_TRAINING_RECORDS = 256
_TRAINING_RECORD_BYTES = 8 << 10


class CorruptArchiveError(ValueError):
    """Raised when part of an archive does not conform to the format."""


@dataclass(frozen=True)
class Record:
    """The decoded frame at ``offset``: its ``headers`` (keyed by lowercase name) and ``payload``, or an ``error``."""

    offset: int
    frame_bytes: int
    headers: dict[str, str] = field(default_factory=dict)
    payload: bytes | None = None
    error: str | None = None


def encode_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a WARC record, omitting headers whose value is None and adding ``Content-Length``."""
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in headers.items() if value is not None),
    ]
    return (
        "\r\n".join([*lines, f"Content-Length: {len(block)}"]).encode()
        + _BLANK_LINE
        + block
        + _BLANK_LINE
    )


def encode_archive(records: Sequence[bytes], level: int) -> Iterator[bytes]:
    """Yield an archive's frames, training a dictionary on evenly sampled ``records`` unless there are too few."""
    samples = [
        record[:_TRAINING_RECORD_BYTES]
        for record in records[:: len(records) // _TRAINING_RECORDS + 1]
    ]
    try:
        dictionary = zstandard.train_dictionary(
            _DICTIONARY_BYTES, samples, k=256, d=8, f=18, level=level
        )
    except zstandard.ZstdError:
        dictionary = None
    else:
        compressed = zstandard.ZstdCompressor(level, write_checksum=True).compress(
            dictionary.as_bytes()
        )
        yield struct.pack("<II", _DICTIONARY_MAGIC, len(compressed)) + compressed
    yield from map(
        zstandard.ZstdCompressor(
            level, dict_data=dictionary, write_checksum=True
        ).compress,
        records,
    )


def decode_archive(content: bytes, max_record_bytes: int) -> Iterator[Record]:
    """Decode and validate records in order. A corrupt frame yields an error record, and reading resumes at the next."""
    decompressor = zstandard.ZstdDecompressor()
    offset = 0
    while offset < len(content):
        try:
            magic = int.from_bytes(content[offset : offset + 4], "little")
            if magic in _SKIPPABLE_MAGIC_RANGE:
                start = offset + 8
                end = start + int.from_bytes(content[offset + 4 : start], "little")
                _require(end <= len(content), "a skippable frame is cut short")
                if magic == _DICTIONARY_MAGIC:
                    decompressor = _build_decompressor(
                        content[start:end], max_record_bytes
                    )
            else:
                end = _find_frame_end(content, offset)
                record = _decompress(
                    decompressor, content[offset:end], max_record_bytes
                )
                yield Record(offset, end - offset, *_parse_record(record))
        except (CorruptArchiveError, zstandard.ZstdError) as exc:
            next_offset = content.find(_FRAME_MAGIC, offset + 1)
            end = next_offset if next_offset > 0 else len(content)
            yield Record(offset, end - offset, error=str(exc))
        offset = end


def _require(condition: object, message: str) -> None:
    if not condition:
        raise CorruptArchiveError(message)


def _build_decompressor(
    dictionary: bytes, max_bytes: int
) -> zstandard.ZstdDecompressor:
    if dictionary.startswith(_FRAME_MAGIC):
        dictionary = _decompress(zstandard.ZstdDecompressor(), dictionary, max_bytes)
    return zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(dictionary))


def _decompress(
    decompressor: zstandard.ZstdDecompressor, frame: bytes, max_bytes: int
) -> bytes:
    _require(
        zstandard.frame_content_size(frame) <= max_bytes,
        f"a frame holds more than {max_bytes} bytes",
    )
    return decompressor.decompress(frame, max_output_size=max_bytes)


def _find_frame_end(content: bytes, offset: int) -> int:
    """Return the end offset of the frame at ``offset``, using the size in each block header to skip its blocks."""
    header = content[offset : offset + 18]
    _require(header.startswith(_FRAME_MAGIC), "no Zstandard frame begins here")
    end = offset + zstandard.frame_header_size(header)
    is_last = False
    while not is_last and end <= len(content):
        block_header = int.from_bytes(content[end : end + 3], "little")
        is_last = block_header & 1
        block_type = block_header >> 1 & 3
        size = block_header >> 3
        end += 3 + (1 if block_type == _RLE_BLOCK_TYPE else size)
    end += 4 * zstandard.get_frame_parameters(header).has_checksum
    _require(end <= len(content), "a frame is cut short")
    return end


def _parse_record(record: bytes) -> tuple[dict[str, str], bytes]:
    raw_header, blank_line, rest = record.partition(_BLANK_LINE)
    version, _, lines = raw_header.partition(b"\r\n")
    _require(
        version in _VERSIONS and blank_line,
        "the frame does not begin with a WARC header",
    )
    headers = {}
    for line in re.sub(r"\r\n[ \t]+", " ", lines.decode(errors="replace")).split(
        "\r\n"
    ):
        name, colon, value = line.partition(":")
        _require(name and colon, "a header line has no name")
        name, value = name.lower(), value.strip(" \t")
        headers[name] = f"{headers[name]}, {value}" if name in headers else value

    needs_target = headers.get("warc-type") in _TYPES_WITH_TARGET
    for name in (*_REQUIRED_HEADERS, *["warc-target-uri"] * needs_target):
        _require(headers.get(name), f"the header {name} is missing")
    _require(
        re.fullmatch(r"\d{4}(-\d\d(-\d\d(T[\d:.]+Z)?)?)?", headers["warc-date"]),
        "the date is not valid",
    )
    _require(
        re.fullmatch(r"[0-9]{1,18}", headers["content-length"]),
        "the length is not a number",
    )
    length = int(headers["content-length"])
    _require(rest[length:] == _BLANK_LINE, "the record does not have its stated length")

    block = rest[:length]
    is_http = headers.get("content-type", "").lower().startswith("application/http")
    payload = block.partition(_BLANK_LINE)[2] if is_http else block
    _require(
        _matches_digest(block, headers.get("warc-block-digest", "")),
        "the block does not match its digest",
    )
    if (
        headers["warc-type"] != "revisit"
        and not {"warc-truncated", "warc-segment-number"} & headers.keys()
    ):
        _require(
            _matches_digest(payload, headers.get("warc-payload-digest", "")),
            "the payload does not match its digest",
        )
    return headers, payload


def _matches_digest(data: bytes, expected_digest: str) -> bool:
    """Check ``data`` against a hex or Base32 digest such as ``sha1:VALUE``. Unknown algorithms pass unchecked."""
    algorithm, _, value = expected_digest.lower().partition(":")
    if algorithm not in _DIGEST_ALGORITHMS:
        return True
    digest = hashlib.new(algorithm, data, usedforsecurity=False).digest()
    return value == digest.hex() or value.rstrip("=") == base64.b32encode(
        digest
    ).decode().lower().rstrip("=")
