"""Parse and serialize Zstandard WARC files according to the IIPC specifications.

A file may begin with a skippable frame containing an optionally compressed dictionary, followed by
one Zstandard frame per record. A record consists of a version line, header fields, a blank line, a
block of Content-Length bytes, and two CRLFs.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

import zstandard

# Magic numbers in on-disk byte order. The low four bits of a skippable frame's magic may vary.
_RECORD_MAGIC = b"\x28\xb5\x2f\xfd"
_DICTIONARY_FRAME_MAGIC = b"\x5d\x2a\x4d\x18"
_SKIPPABLE_MAGIC = re.compile(rb"[\x50-\x5f]\x2a\x4d\x18")

_REQUIRED_FIELDS = ("warc-record-id", "content-length", "warc-date", "warc-type")
_DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")
_FIELD = re.compile(r"([!#-'*+.0-9A-Z^-z|~-]+):(.*)")
_DATE = re.compile(
    r"\d{4}(-\d\d(-\d\d(T\d\d:\d\d(:\d\d(\.\d+)?)?(Z|[+-]\d\d:\d\d))?)?)?"
)
_BLANK_LINE = b"\r\n\r\n"

# A chunk of this many compressed bytes cannot expand to more than 128 MiB.
_READ_CHUNK_BYTES = 4096


class WarcError(ValueError):
    """Raised when an archive is malformed."""


class Record(NamedTuple):
    """A parsed record: headers keyed by lower-case name, and the block without any HTTP headers."""

    headers: dict[str, str]
    payload: bytes


def sha1_base32(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def format_record(headers: Mapping[str, str], block: bytes) -> bytes:
    """Serialize a record with the given headers, adding the block's Content-Length."""
    fields = "".join(f"{name}: {value}\r\n" for name, value in headers.items())
    header_bytes = f"WARC/1.1\r\n{fields}Content-Length: {len(block)}".encode()
    return b"".join([header_bytes, _BLANK_LINE, block, _BLANK_LINE])


def parse_record(raw: bytes) -> Record:
    """Parse one record, validating its version, fields, length and digests."""
    header_bytes, _, body = raw.partition(_BLANK_LINE)
    version, *lines = re.sub(
        r"\r\n[ \t]+", " ", header_bytes.decode(errors="replace")
    ).split("\r\n")
    if version not in ("WARC/1.0", "WARC/1.1"):
        raise WarcError(f"unknown version line {version[:40]!r}")
    headers: dict[str, str] = {}
    for line in lines:
        if not (field := _FIELD.fullmatch(line)):
            raise WarcError(f"malformed header line {line[:40]!r}")
        name, value = field[1].lower(), field[2].strip()
        if name in headers and name in _REQUIRED_FIELDS:
            raise WarcError(f"repeated field {name}")
        headers[name] = f"{headers[name]}, {value}" if name in headers else value
    if missing := [name for name in _REQUIRED_FIELDS if not headers.get(name)]:
        raise WarcError(f"missing field {', '.join(missing)}")
    if not _DATE.fullmatch(headers["warc-date"]):
        raise WarcError("malformed warc-date")

    block = body.removesuffix(_BLANK_LINE)
    if len(block) == len(body):
        raise WarcError("the record does not end with two line ends")
    if headers["content-length"].lstrip("0") != str(len(block)).lstrip("0"):
        raise WarcError(
            f"content-length {headers['content-length']} for {len(block)} bytes"
        )
    payload = block
    if headers.get("content-type", "").lower().startswith("application/http"):
        http_separator = re.search(rb"\n\r?\n", block)
        payload = block[http_separator.end() :] if http_separator else b""

    _check_digest(headers, "warc-block-digest", block)
    is_partial = "warc-truncated" in headers or "warc-segment-number" in headers
    if headers["warc-type"] != "revisit" and not is_partial:
        _check_digest(headers, "warc-payload-digest", payload)
    return Record(headers, payload)


def build_dictionary_frame(dictionary: zstandard.ZstdCompressionDict) -> bytes:
    """Build the skippable frame that embeds the compression dictionary in an archive."""
    compressed = zstandard.ZstdCompressor(write_checksum=True).compress(
        dictionary.as_bytes()
    )
    return _DICTIONARY_FRAME_MAGIC + len(compressed).to_bytes(4, "little") + compressed


def read_records(
    file: BinaryIO, max_bytes: int
) -> Iterator[tuple[int, Record | WarcError]]:
    """Yield each frame's offset with its record or error, keeping one record in memory at a time.

    After a frame that cannot be decoded, reading resumes at the next magic number.
    """
    try:
        decompressor = _read_dictionary(file, max_bytes)
    except WarcError as error:
        yield 0, WarcError(f"dictionary: {error}")
        return
    while magic := file.read(4):
        offset = file.tell() - len(magic)
        try:
            if _SKIPPABLE_MAGIC.fullmatch(magic):
                file.seek(_skippable_end(file))
                continue
            file.seek(offset)
            raw = _read_frame(file, decompressor, max_bytes)
        except WarcError as error:
            yield offset, error
            _seek_next_frame(file, offset + 1)
            continue
        try:
            yield offset, parse_record(raw)
        except WarcError as error:
            yield offset, error


def _read_dictionary(file: BinaryIO, max_bytes: int) -> zstandard.ZstdDecompressor:
    if file.read(4) != _DICTIONARY_FRAME_MAGIC:
        file.seek(0)
        return zstandard.ZstdDecompressor()
    end = _skippable_end(file)
    if end > max_bytes:
        raise WarcError(f"larger than {max_bytes} bytes")
    start = file.tell()
    content = file.read(end - start)
    if content.startswith(_RECORD_MAGIC):
        file.seek(start)
        content = _read_frame(file, zstandard.ZstdDecompressor(), max_bytes)
        file.seek(end)
    try:
        return zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(content))
    except zstandard.ZstdError as error:
        raise WarcError(str(error)) from error


def _skippable_end(file: BinaryIO) -> int:
    """Read a skippable frame's size field and return the frame's end offset."""
    start = file.tell() + 4
    end = start + int.from_bytes(file.read(4), "little")
    if end > file.seek(0, 2):
        raise WarcError("the file ends inside a skippable frame")
    file.seek(start)
    return end


def _read_frame(
    file: BinaryIO, decompressor: zstandard.ZstdDecompressor, max_bytes: int
) -> bytes:
    """Decompress the frame at the current position and leave the file positioned just after it."""
    decoder = decompressor.decompressobj()
    content = bytearray()
    while not decoder.eof:
        if not (chunk := file.read(_READ_CHUNK_BYTES)):
            raise WarcError("the file ends inside a frame")
        try:
            content += decoder.decompress(chunk)
        except zstandard.ZstdError as error:
            raise WarcError(str(error)) from error
        if len(content) > max_bytes:
            raise WarcError(f"larger than {max_bytes} bytes")
    file.seek(-len(decoder.unused_data), 1)
    return bytes(content)


def _seek_next_frame(file: BinaryIO, offset: int) -> None:
    while True:
        file.seek(offset)
        chunk = file.read(_READ_CHUNK_BYTES)
        if (magic_index := chunk.find(_RECORD_MAGIC)) >= 0:
            file.seek(offset + magic_index)
        if magic_index >= 0 or len(chunk) < _READ_CHUNK_BYTES:
            return
        offset += _READ_CHUNK_BYTES - len(_RECORD_MAGIC)


def _check_digest(headers: Mapping[str, str], header_name: str, data: bytes) -> None:
    algorithm, _, expected_digest = headers.get(header_name, "").lower().partition(":")
    if algorithm in _DIGEST_ALGORITHMS:
        digest = hashlib.new(algorithm, data).digest()
        encoded_digests = (
            base64.b32encode(digest).decode().lower().rstrip("="),
            digest.hex(),
        )
        if expected_digest.rstrip("=") not in encoded_digests:
            raise WarcError(f"{header_name} does not match")
