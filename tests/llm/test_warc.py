"""Tests that WARC archives round-trip and any byte-range split reads each record exactly once.

The corrupt and nested archives are synthetic test data.
"""

import gzip
import hashlib
import random
from base64 import b32encode
from datetime import datetime
from itertools import accumulate

import pyarrow as pa
import pytest

from spokehouse.llm.warc import build_capture_index, read_warc, write_warc
from spokehouse.llm.warc_records import Archive, gzip_record
from tests.llm.support import prose
from tests.support import sort_rows, collect_sorted_tuples

CAPTURE_TIME = datetime(2024, 5, 6, 7, 8, 9)


def resource(block: bytes, level: int = 6) -> bytes:
    return gzip_record({"WARC-Type": "resource"}, block, level)


def read_in_ranges(content: bytes, split_bytes: int) -> list[tuple]:
    archive = Archive(pa.BufferReader(content))
    ranges = (
        (start, min(start + split_bytes, len(content)))
        for start in range(0, len(content), split_bytes)
    )
    members = (member for bounds in ranges for member in archive.members(*bounds))
    return [
        (member.start, [record.block for record in member.records])
        for member in members
    ]


def test_deduplicates_payloads_keeping_highest_page_id(spark, cluttered, tmp_path):
    rows = [(page_id, f"http://a/{page_id}", "<p>é🚲</p>") for page_id in (1, 7, None)]
    rows += [
        (2, None, None),
        (3, "http://a/\r\nWARC-Type: x", ""),
        (4, "u", "WARC/1.1\r\n\r\n"),
    ]
    rows += [
        (5, "long", prose(5, 300_000)),
        (6, "twice", "same row"),
        (6, "twice", "same row"),
    ]
    pages_df = cluttered("page_id long, url string, html string", rows)
    assert write_warc(pages_df, str(tmp_path / "a b"), CAPTURE_TIME) == len(rows)

    def build_expected_row(page_id, _, html) -> tuple:
        payload = (html or "").encode()
        original_id = {None: 7, 1: 7, 2: 3}.get(page_id)
        digest = b32encode(hashlib.sha1(payload).digest()).decode()
        return (
            page_id,
            len(payload),
            digest,
            "revisit" if original_id else "response",
            original_id,
        )

    records_df = read_warc(spark, str(tmp_path), split_bytes=50_000)
    assert collect_sorted_tuples(
        build_capture_index(records_df).drop("url")
    ) == sort_rows(build_expected_row(*row) for row in rows)
    revisits_df = records_df.filter("record_type = 'revisit'")
    assert (
        collect_sorted_tuples(revisits_df, "http_status", "payload") == [(200, b"")] * 3
    )


def test_writes_standard_gzipped_warc_records(frame, tmp_path):
    pages_df = frame(
        "page_id long, url string, html string", [(1, "http://a/", "hello")]
    )
    write_warc(pages_df, str(tmp_path), CAPTURE_TIME)
    (file,) = tmp_path.iterdir()
    header, _, block = gzip.decompress(file.read_bytes()).partition(b"\r\n\r\n")
    assert header.startswith(
        b"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:uuid:"
    )
    assert (
        b"WARC-Date: 2024-05-06T07:08:09Z\r\nWARC-Target-URI: http://a/\r\n" in header
    )
    assert header.endswith(b"Content-Length: %d" % (len(block) - 4))
    assert block.startswith(b"HTTP/1.1 200 OK") and block.endswith(
        b"\r\n\r\nhello\r\n\r\n"
    )


def test_empty_input_produces_empty_archive(spark, frame, tmp_path):
    write_warc(
        frame("page_id long, url string, html string", []),
        str(tmp_path / "new"),
        CAPTURE_TIME,
    )
    assert build_capture_index(read_warc(spark, str(tmp_path / "new"))).isEmpty()


@pytest.mark.parametrize("step", [1, 2, 61, 10_000])
def test_handles_arbitrary_split_boundaries(step):
    blocks = [
        b"",
        b"\x1f\x8b\x08 is no member",
        gzip.compress(b"nor this"),
        resource(b"nor this"),
    ]
    members = [resource(block, level=0) for block in blocks]
    offsets = accumulate(map(len, members), initial=0)
    assert read_in_ranges(b"".join(members), step) == [
        (offset, [b]) for offset, b in zip(offsets, blocks)
    ]


@pytest.mark.parametrize("step", [5_000, 70_000])
def test_large_nested_archive_is_read_as_single_record(step):
    rng = random.Random(1)
    nested_archive = b"".join(resource(rng.randbytes(700)) for _ in range(300))
    content = resource(b"first") + resource(nested_archive, level=0) + resource(b"last")
    actual = [blocks for _, blocks in read_in_ranges(content, step)]
    assert actual == [[b"first"], [nested_archive], [b"last"]]


@pytest.mark.parametrize("step", [7, 10_000])
def test_reports_corruption_once_and_continues_reading(step):
    parts = [
        resource(b"one"),
        resource(b"two")[:-9],
        resource(b"three"),
        b"trailing bytes",
    ]
    actual = [blocks for _, blocks in read_in_ranges(b"".join(parts), step)]
    assert actual == [[b"one"], [], [b"three"], []]


def test_handles_single_member_gzip_non_warc_and_empty_files(spark, tmp_path):
    uncompressed = b"".join(
        gzip.decompress(resource(block)) for block in (b"one", b"two")
    )
    (tmp_path / "whole.warc.gz").write_bytes(gzip.compress(uncompressed))
    (tmp_path / "foreign.warc.gz").write_bytes(b"no archive")
    (tmp_path / "empty.warc.gz").touch()
    assert collect_sorted_tuples(
        read_warc(spark, str(tmp_path), split_bytes=16), "record_type", "payload"
    ) == [
        ("damaged", None),
        ("resource", b"one"),
        ("resource", b"two"),
    ]
