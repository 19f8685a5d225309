from __future__ import annotations

import io
import re
from datetime import datetime, timezone
from pathlib import Path

import duckdb
import pytest
import zstandard
from pyspark.errors import AnalysisException

from drawledger.llm import warc
from drawledger.llm.duckdb_sql import ARCHIVED_PAGES
from drawledger.llm.queries import archived_pages
from drawledger.llm.seekable import SeekableReader, SeekableWriter
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    TABLE_SCHEMAS,
    generate_text,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import to_multiset, frame

SMALL_BUNDLE_LAYOUT = warc.BundleLayout(frame_bytes=4000, bundle_bytes=10_000)

# Synthetic page content that mimics a boundary between two WARC records.
FORGED_WARC_HEADER = "\r\n\r\nWARC/1.1\r\nWARC-Type: revisit\r\nPage-ID: 0\r\n\r\n"


def make_pages_df(spark, rows):
    return with_conflicting_columns(frame(spark, TABLE_SCHEMAS["pages"], rows))


def test_archive_round_trip_matches_sql(spark, tmp_path):
    payloads = [
        *EDGE_CASE_TEXTS,
        FORGED_WARC_HEADER,
        "é" * 500,
        "x" * 999,
        generate_text(1, 300),
    ] * 3 + [generate_text(2, 200_000)]
    corpus = write_corpus(
        tmp_path, pages=[(n, None, html) for n, html in enumerate(payloads)]
    )
    connection = duckdb.connect()
    connection.read_parquet(f"{corpus}/pages.parquet").create_view("pages")
    actual_df = archived_pages(spark, corpus)
    assert to_multiset(actual_df, *actual_df.columns[:5]) == to_multiset(
        connection.execute(ARCHIVED_PAGES).fetchall()
    )


def test_bundles_are_valid_zstandard_files_with_well_formed_records(spark, tmp_path):
    archive = str(tmp_path / "an archive%41")
    rows = [(n, f"http://example.org/{n}", generate_text(n, 200)) for n in range(60)]
    date = datetime(2020, 1, 2, tzinfo=timezone.utc)
    warc.write_archive(
        make_pages_df(spark, rows).coalesce(1),
        archive,
        date,
        layout=SMALL_BUNDLE_LAYOUT,
    )
    bundles = list(Path(archive, "bundles").glob("*.warc.zst"))
    payloads = []
    for bundle in bundles:
        reader = zstandard.ZstdDecompressor().stream_reader(
            bundle.read_bytes(), 4096, True
        )
        remaining = reader.read()
        while remaining:
            header, remaining = remaining.split(b"\r\n\r\n", 1)
            assert (
                header.startswith(b"WARC/1.1\r\n") and b"2020-01-02T00:00:00Z" in header
            )
            content_length = int(re.search(rb"Content-Length: (\d+)", header)[1])
            assert remaining[content_length : content_length + 4] == b"\r\n\r\n"
            payloads.append(
                remaining[:content_length].split(b"\r\n\r\n", 1)[1].decode()
            )
            remaining = remaining[content_length + 4 :]
    assert len(bundles) > 2 and sorted(payloads) == sorted(html for _, _, html in rows)

    index_df = warc.read_archive_index(spark, archive).filter("page_id = 33")
    for bundle in bundles:
        if bundle.name != index_df.first().bundle:
            bundle.write_bytes(b"deliberately corrupted for the test")
    record = warc.read_archive(spark, archive, index_df).first()
    assert (record.page_id, record.url, bytes(record.payload).decode()) == rows[33]


def test_resolves_revisit_payloads_with_ties_nulls_and_malformed_urls(spark, target):
    html = generate_text(0, 300)
    rows = [(5, "a b\r\nX: é", html)] * 2 + [
        (5, "", html),
        (3, None, html),
        (None, "u", html),
    ]
    warc.write_archive(make_pages_df(spark, rows), target)
    Path(target, "bundles", "left-by-a-lost-task.warc.zst").write_bytes(b"half")
    records = warc.resolve_revisits(
        warc.read_archive(spark, target), "payload"
    ).collect()
    assert {bytes(record.payload).decode() for record in records} == {html}
    assert to_multiset(
        (r.page_id, r.url, r.record_type, r.refers_to) for r in records
    ) == to_multiset(
        [(5, "a%20b%0D%0AX:%20é", "response", None)] * 2
        + [
            (5, "", "response", None),
            (3, None, "revisit", 5),
            (None, "u", "revisit", 5),
        ]
    )
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        warc.write_archive(make_pages_df(spark, rows), target)


def test_converts_object_store_uris_for_pyarrow():
    # The bucket and host names are placeholders.
    assert warc.to_arrow_uri("s3a://bucket/s3a:a%20b") == "s3://bucket/s3a:a%20b"
    assert warc.to_arrow_uri("hdfs://host:8020/archive") == "hdfs://host:8020/archive"


def test_reader_locates_frames_by_seek_table_and_detects_corruption():
    file = io.BytesIO()
    writer = SeekableWriter(file, frame_bytes=5, level=1)
    positions = [
        writer.append(record) for record in (b"abc", b"defg", b"0123456789", b"z")
    ]
    writer.finish()
    assert positions == [(0, 0), (0, 3), (1, 0), (2, 0)]
    reader = SeekableReader(file)
    content = file.getvalue()
    assert [reader.frame(index) for index in (2, 0, 1)] == [
        b"z",
        b"abcdefg",
        b"0123456789",
    ]
    assert content.endswith(bytes.fromhex("03000000 00 b1ea928f"))
    # Simulate file corruption.
    for corrupted in (content[:-1], content[1:], b""):
        with pytest.raises(ValueError, match="seek table"):
            SeekableReader(io.BytesIO(corrupted))
    with pytest.raises(zstandard.ZstdError):
        SeekableReader(io.BytesIO(content.replace(b"defg", b"DEFG"))).frame(0)
