"""Tests for Zstandard WARC files: lossless round trips and handling of corrupt archives."""

import base64
import hashlib
import io
from pathlib import Path

import pytest
import zstandard
from pyspark.errors import PythonException

from shoptally.llm import queries, warc, warc_format
from shoptally.llm.warc_format import Record
from tests.llm.corpus import make_document_rows, generate_prose
from tests.llm.models import to_multiset

PAGES_SCHEMA = "page_id long, url string, html string"
RECORD = (
    b"WARC/1.0\r\nwarc-type: resource\r\nWARC-Record-ID: <urn:test:1>\r\n"
    b"WARC-Date: 2020-01-01T00:00:00Z\r\nNote: folded\r\n  line\r\nContent-Length: 5\r\n"
    b"\r\nhello\r\n\r\n"
)


def expected_index(pages):
    first_id_by_payload, rows = {}, []
    for page_id, html in sorted(pages, key=lambda page: page[0]):
        payload = (html or "").encode()
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        original_id = first_id_by_payload.setdefault(payload, page_id)
        type_and_reference = (
            ("response", None) if original_id == page_id else ("revisit", original_id)
        )
        rows.append((page_id, len(payload), digest, *type_and_reference))
    return rows


def frame(content, **options):
    return zstandard.ZstdCompressor(write_checksum=True, **options).compress(content)


def collect_parse_results(archive, max_bytes=1 << 20):
    results = warc_format.read_records(io.BytesIO(archive), max_bytes)
    return [
        item.payload if isinstance(item, Record) else str(item) for _, item in results
    ]


def test_sample_matches_reference(spark, sample_dir, sample_rows):
    expected = expected_index(sample_rows("pages", "page_id", "html"))
    assert to_multiset(queries.warc_round_trip(spark, sample_dir)) == to_multiset(
        expected
    )


def test_edge_case_pages_round_trip_with_whole_file_and_streaming_reads(
    spark, table, out
):
    pages = make_document_rows(
        [
            *(generate_prose(200, n) for n in range(200)),
            *["copy"] * 100,
            RECORD.decode(),
        ]
    )
    pages += pages[:2]
    urls = [None, "", "http://a.test/é\r\nWARC-Type: x", "http://a.test/?q=1"]
    rows = [(page_id, urls[n % 4], html) for n, (page_id, html) in enumerate(pages)]
    out, pages_df = f"{out}/a 100% odd name", table(
        [*rows, (None, None, "copy")], PAGES_SCHEMA
    )
    manifest = warc.write_archives(pages_df, out, queries.CAPTURED_AT)
    assert sum(row.n_records for row in manifest.collect()) == len(rows) + 1
    assert all(
        file.read_bytes()[:4] == b"\x5d\x2a\x4d\x18" for file in Path(out).glob("*.zst")
    )

    records = warc.read_archives(spark, out)
    null_id_row = (None, *expected_index([(0, "copy")])[0][1:])
    assert to_multiset(warc.index_pages(records)) == to_multiset(
        [*expected_index(pages), null_id_row]
    )
    payloads = {row.payload for row in records.collect()}
    assert payloads == {(html or "").encode() for _, html in pages}
    streamed = warc.read_archives(spark, out, stream_above=0)
    assert to_multiset(streamed.drop("headers")) == to_multiset(records.drop("headers"))
    with pytest.raises(FileExistsError):
        warc.write_archives(table(rows[:1], PAGES_SCHEMA), out, queries.CAPTURED_AT)


def test_empty_input(spark, table, out):
    warc.write_archives(table([], PAGES_SCHEMA), out, queries.CAPTURED_AT)
    assert warc.index_pages(warc.read_archives(spark, out)).count() == 0


@pytest.mark.parametrize("compressed", [False, True])
def test_loads_dictionary_from_first_frame(compressed):
    samples = [RECORD + generate_prose(30, n).encode() for n in range(99)]
    dictionary = zstandard.train_dictionary(2048, samples)
    content = frame(dictionary.as_bytes()) if compressed else dictionary.as_bytes()
    dictionary_frame = (
        b"\x5d\x2a\x4d\x18" + len(content).to_bytes(4, "little") + content
    )
    extension_frame = b"\x50\x2a\x4d\x18\x02\x00\x00\x00hi"
    record = frame(RECORD, dict_data=dictionary)
    assert collect_parse_results(
        dictionary_frame + record + extension_frame + record
    ) == [b"hello", b"hello"]
    assert "ictionary" in collect_parse_results(record)[0]
    assert collect_parse_results(dictionary_frame[:-1]) == [
        "dictionary: the file ends inside a skippable frame"
    ]


@pytest.mark.parametrize(
    ("damaged", "fault"),
    [
        (frame(RECORD.replace(b"1.0", b"9.9")), "version"),
        (frame(RECORD.replace(b"warc-type", b"other")), "missing field warc-type"),
        (frame(RECORD.replace(b"Note:", b"Note")), "malformed header"),
        (frame(RECORD.replace(b"Note", b"WARC-Date")), "repeated field"),
        (frame(RECORD.replace(b"2020-", b"late ")), "warc-date"),
        (frame(RECORD.replace(b"Length: 5", b"Length: 4")), "content-length 4"),
        (frame(RECORD.replace(b"Note: ", b"WARC-Block-Digest: sha1:")), "digest"),
        (frame(RECORD[:-2]), "line ends"),
        (frame(RECORD + RECORD), "content-length 5"),
        (frame(RECORD)[:-4] + b"oops", "checksum"),
        (frame(bytes(2 << 20)), "larger than"),
        (b"junk" * 5000, "frame"),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_reports_corrupt_record_and_continues_reading(damaged, fault):
    before, error, after = collect_parse_results(
        frame(RECORD) + damaged + frame(RECORD)
    )
    assert before == after == b"hello" and fault in error


def test_truncated_archive_fails_only_in_strict_mode(spark, tmp_path):
    (tmp_path / "cut.warc.zst").write_bytes(frame(RECORD) + frame(RECORD)[:-9])
    with pytest.raises(PythonException, match="ends inside a frame"):
        warc.read_archives(spark, str(tmp_path)).collect()
    valid_row, error_row = (
        warc.read_archives(spark, str(tmp_path), strict=False)
        .orderBy("offset")
        .collect()
    )
    assert (valid_row.headers["note"], valid_row.error) == ("folded line", None)
    assert (error_row.offset, error_row.payload) == (len(frame(RECORD)), None)
