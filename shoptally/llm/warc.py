"""Read and write web archives as Zstandard-compressed WARC files."""

from __future__ import annotations

import io
import uuid
from collections.abc import Iterable, Iterator
from datetime import datetime
from itertools import chain
from string import punctuation
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shoptally.llm import warc_format
from shoptally.llm.frames import save
from shoptally.llm.warc_format import Record, WarcError
from shoptally.sources.files import Files

_RECORD_SCHEMA = (
    "archive string, offset long, record_type string, record_id string, target_uri string,"
    " headers map<string, string>, payload binary, payload_digest string, error string"
)
_PAGE_ID_HEADER = "X-Page-Id"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"

_BATCH_BYTES = 2 << 20
_DICTIONARY_BYTES = 32 << 10
_TRAINING_BYTES = 1 << 20


def read_archives(
    spark: SparkSession,
    path: str,
    strict: bool = True,
    max_record_bytes: int = 256 << 20,
    stream_above: int = 32 << 20,
) -> DataFrame:
    """Read *.warc.zst files recursively from `path`, one row per record; empty if there are no files.

    The columns are `archive`, `offset`, `record_type`, `record_id`, `target_uri`, `headers` (keyed
    by lower-case name), `payload`, `payload_digest` (base32 SHA-1 of the payload) and `error`.

    A corrupt frame, a record above `max_record_bytes`, or an invalid header, length or digest fails
    the job. If `strict` is false, it produces a row with `error` set and reading continues.

    Spark loads files of up to `stream_above` bytes into memory. Larger files are streamed through
    Arrow file systems, so task memory does not depend on file size.
    """
    schema = StructType.fromDDL(_RECORD_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def read_rows(archive: str, content: bytes | None) -> Iterator[dict]:
        with _open(archive) if content is None else io.BytesIO(content) as file:
            for offset, result in warc_format.read_records(file, max_record_bytes):
                if strict and isinstance(result, WarcError):
                    raise WarcError(f"{archive} at byte {offset}: {result}")
                yield {"archive": archive, "offset": offset, **_record_to_row(result)}

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive, content in zip(batch["path"], batch["content"]):
                for rows in _batch_by_size(read_rows(archive.as_py(), content.as_py())):
                    yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    reader = spark.read.format("binaryFile")
    files = reader.load(path, pathGlobFilter="*.warc.zst", recursiveFileLookup=True)
    small_files = files.where(F.col("length") <= stream_above).select("path", "content")
    large_files = files.where(F.col("length") > stream_above).select("path")
    return small_files.unionByName(large_files, allowMissingColumns=True).mapInArrow(
        decode_partition, schema
    )


def write_archives(
    pages: DataFrame, output_dir: str, captured_at: datetime
) -> DataFrame:
    """Write one record per page (`page_id`, `url`, `html`) and return `archive` and `n_records`.

    Payloads are deduplicated: the lowest page id gets a response record, and the rest get revisits.
    Each task writes one file, with a dictionary trained on its first records. `captured_at` is UTC.
    `output_dir` must not exist, and must be an absolute path or URI that Arrow can write to from
    the executors. The result is written there last, as manifest.parquet, to mark completion.

    A null html becomes an empty payload, and a null url becomes about:blank. Duplicate rows produce
    duplicate records. A page with a null id is always written as a response.
    """
    if Files(pages.sparkSession, output_dir).exists(""):
        raise FileExistsError(output_dir)
    warc_date = f"{captured_at:%Y-%m-%dT%H:%M:%SZ}"

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch[offset : offset + 256]
            for batch in batches
            for offset in range(0, len(batch), 256)
        )
        records = (
            _format_page_record(warc_date, **page)
            for chunk in chunks
            for page in chunk.to_pylist()
        )
        filename = f"part-{TaskContext.get().partitionId():06d}.warc.zst"
        if n_records := _write_file(output_dir, filename, records):
            yield pa.record_batch(
                {"archive": [f"{output_dir}/{filename}"], "n_records": [n_records]}
            )

    payloads = pages.selectExpr(
        "bigint(page_id) AS page_id",
        "string(url) AS url",
        "binary(coalesce(string(html), '')) AS payload",
    ).withColumn("content", F.unhex(F.sha2("payload", 256)))
    payload_groups = payloads.groupBy("content").agg(
        F.expr("min(page_id) first"), F.expr("count(*) n")
    )
    pages_with_refs = payloads.join(
        save(payload_groups.where("n > 1")), "content", "left"
    ).selectExpr(
        "page_id", "url", "payload", "if(page_id > first, first, NULL) AS refers_to"
    )
    manifest_path = f"{output_dir}/manifest.parquet"
    pages_with_refs.mapInArrow(
        write_partition, "archive string, n_records long"
    ).write.parquet(manifest_path)
    return pages.sparkSession.read.parquet(manifest_path)


def index_pages(records: DataFrame) -> DataFrame:
    """Build a page index from records written by `write_archives`, resolving revisits.

    Returns `page_id`, `payload_bytes`, `payload_digest`, `record_type` and `refers_to`. A revisit
    gets its payload columns and `refers_to` from its response; they are null if that is missing.
    """
    entries = save(
        records.where("record_type IN ('response', 'revisit')").selectExpr(
            f"try_cast(headers['{_PAGE_ID_HEADER.lower()}'] AS bigint) AS page_id",
            "bigint(octet_length(payload)) AS payload_bytes",
            "payload_digest",
            "record_type",
            "if(record_type = 'revisit', headers['warc-refers-to'], record_id) AS response_id",
        )
    )
    responses = entries.where("record_type = 'response'")
    response_lookup = responses.selectExpr(
        "response_id", "payload_bytes", "payload_digest", "page_id AS refers_to"
    ).distinct()
    revisits = entries.where("record_type = 'revisit'").drop(
        "payload_bytes", "payload_digest"
    )
    resolved_revisits = revisits.join(response_lookup, "response_id", "left")
    return responses.unionByName(resolved_revisits, allowMissingColumns=True).drop(
        "response_id"
    )


def _resolve_filesystem(location: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop-style path or URI to an Arrow file system and path."""
    uri = (
        f"file:{location}"
        if location.startswith("/")
        else location.replace("s3a://", "s3://", 1)
    )
    return FileSystem.from_uri(quote(uri, safe=":/@"))


def _open(archive: str) -> io.BufferedReader:
    fs, path = _resolve_filesystem(archive)
    return io.BufferedReader(fs.open_input_file(path), _BATCH_BYTES)


def _record_to_row(result: Record | WarcError) -> dict:
    if isinstance(result, WarcError):
        return {"error": str(result)}
    return {
        "record_type": result.headers["warc-type"],
        "record_id": result.headers["warc-record-id"],
        "target_uri": result.headers.get("warc-target-uri"),
        "headers": result.headers,
        "payload": result.payload,
        "payload_digest": warc_format.sha1_base32(result.payload),
    }


def _batch_by_size(rows: Iterable[dict]) -> Iterator[list[dict]]:
    """Yield batches of roughly `_BATCH_BYTES`, estimating 1 KiB for each row's headers."""
    batch, batch_bytes = [], 0
    for row in rows:
        batch.append(row)
        batch_bytes += 1024 + len(row.get("payload", b""))
        if batch_bytes >= _BATCH_BYTES:
            yield batch
            batch, batch_bytes = [], 0
    if batch:
        yield batch


def _format_page_record(
    warc_date: str,
    page_id: int | None,
    url: str | None,
    payload: bytes,
    refers_to: int | None,
) -> bytes:
    digest = warc_format.sha1_base32(payload)

    def make_record_id(record_page_id: int | None) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{warc_date}/{record_page_id}/{digest}').urn}>"

    headers = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": make_record_id(page_id),
        "WARC-Date": warc_date,
        "WARC-Target-URI": quote(url or "about:blank", safe=punctuation),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
    }
    if page_id is not None:
        headers[_PAGE_ID_HEADER] = str(page_id)
    if refers_to is None:
        return warc_format.format_record(
            headers, _HTTP_HEADER_TEMPLATE % len(payload) + payload
        )
    headers |= {
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": make_record_id(refers_to),
    }
    return warc_format.format_record(headers, _HTTP_HEADER_TEMPLATE % len(payload))


def _write_file(output_dir: str, filename: str, records: Iterator[bytes]) -> int:
    """Write to a hidden temporary file and rename it, so a retried task replaces the whole file."""
    training_records, training_bytes = [], 0
    while training_bytes < _TRAINING_BYTES and (record := next(records, None)):
        training_records.append(record)
        training_bytes += len(record)
    if not training_records:
        return 0
    dictionary = _train_dictionary(training_records)
    compressor = zstandard.ZstdCompressor(dict_data=dictionary, write_checksum=True)

    fs, root = _resolve_filesystem(output_dir)
    fs.create_dir(root)
    temp_path = f"{root}/.{uuid.uuid4().hex}.tmp"
    n_records = 0
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=_BATCH_BYTES
    ) as file:
        if dictionary:
            file.write(warc_format.build_dictionary_frame(dictionary))
        for record in chain(training_records, records):
            file.write(compressor.compress(record))
            n_records += 1
    fs.move(temp_path, f"{root}/{filename}")
    return n_records


def _train_dictionary(records: list[bytes]) -> zstandard.ZstdCompressionDict | None:
    """Train a compression dictionary, or return None if there are too few records."""
    try:
        return zstandard.train_dictionary(_DICTIONARY_BYTES, records, k=256, d=8)
    except zstandard.ZstdError:
        return None
