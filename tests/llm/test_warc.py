"""Test archive writes, reads and record lookups, and that a standard Zstandard decoder yields plain WARC."""

from __future__ import annotations

import hashlib
import io
from datetime import UTC, datetime
from random import Random

import pytest
import zstandard

from bidslate.llm import jobs, jobs_sql
from bidslate.llm.seekable import BundleReader, BundleWriter
from bidslate.llm.warc import WarcArchive, ArchiveLayout, to_arrow_uri
from bidslate.sources.files import Files
from tests.llm.corpora import assert_leading_columns_match_sql, to_multiset, random_text

SCHEMA = "page_id bigint, url string, html string, payload int"
CAPTURED_AT = datetime(2024, 5, 6, 7, 8, 9, tzinfo=UTC)


def test_round_trip_across_multiple_frames_and_bundles(frame, tmp_path):
    rng = Random(1)
    archive_dir = tmp_path / "with a blank"
    pages = {
        n: "<p>é</p>" * 20 if n % 3 == 1 else random_text(rng, 60) for n in range(600)
    }
    rows = [(n, f"https://site.example/{n}", html, 0) for n, html in pages.items()]
    archive = WarcArchive.write(
        frame(SCHEMA, rows),
        f"file://{archive_dir}",
        CAPTURED_AT,
        ArchiveLayout(4096, 40_000),
    )
    records = {row.page_id: row for row in archive.read().collect()}
    for n, html in pages.items():
        is_revisit = n % 3 == 1 and n > 1
        assert records[n].payload == (None if is_revisit else html.encode())
        assert records[n].payload_digest == hashlib.sha256(html.encode()).hexdigest()
        assert records[n].refers_to_record == (
            records[1].record_id if is_revisit else None
        )

    bundles = sorted(archive_dir.glob("bundles/*"))
    stream_reader = zstandard.ZstdDecompressor().stream_reader
    decompressed = b"".join(
        stream_reader(bundle.read_bytes(), read_across_frames=True).read()
        for bundle in bundles
    )
    assert (
        len(bundles) > 1
        and decompressed.count(b"WARC/1.1\r\n")
        == decompressed.count(b"\nWARC-Date: 2024-05-06T07:08:09Z")
        == 600
    )

    (archive_dir / "bundles" / "left-by-a-failed-task.warc.zst").write_bytes(
        bundles[0].read_bytes()
    )
    assert archive.read().count() == 600
    record_ids_df = frame(
        "record_id string",
        zip([records[4].record_id, records[599].record_id, "urn:uuid:unknown", None]),
    )
    assert {row.page_id: row for row in archive.fetch(record_ids_df).collect()} == {
        4: records[4],
        599: records[599],
    }


def test_frames_decompress_independently_and_corruption_is_detected():
    writer = BundleWriter(frame_bytes=10, level=1)
    assert [writer.append(record) for record in (b"first", b"second", b"third")] == [
        (0, 0),
        (0, 5),
        (1, 0),
    ]
    bundle_bytes = writer.finish()
    # Deliberately corrupt one byte of the first frame.
    bundle_bytes[12] ^= 1
    reader = BundleReader(io.BytesIO(bundle_bytes))
    assert reader.frame(1) == b"third"
    with pytest.raises(zstandard.ZstdError):
        reader.frame(0)
    with pytest.raises(ValueError, match="seek table"):
        BundleReader(io.BytesIO(bundle_bytes[:-1]))


def test_handles_edge_case_pages(frame, tmp_path):
    # Synthetic content that mimics WARC record boundaries and headers.
    warc_like_html = "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n"
    long_html = "<p>long</p>" * 300_000
    cases = [
        (1, None, None, "response", None),
        (2, "", "", "response", None),
        (3, "http://a.example/\r\nWARC-Type: x é", warc_like_html, "response", None),
        (4, "u", "x" * 99, "response", None),
        (5, "u", "x" * 99, "response", None),
        (6, "u", "é" * 50, "response", None),
        (6, "u", "é" * 50, "response", None),
        (7, None, "é" * 50, "revisit", 6),
        (None, "u", "é" * 50, "revisit", 6),
        (8, "u", long_html, "response", None),
    ]
    records_df = WarcArchive.write(
        frame(SCHEMA, [(*case[:3], 0) for case in cases]), str(tmp_path / "odd")
    ).read()
    assert to_multiset(
        records_df.selectExpr(
            "page_id", "payload_bytes", "string(payload)", "record_type", "refers_to"
        )
    ) == to_multiset(
        (
            page_id,
            len((html or "").encode()),
            None if refers_to else html or "",
            record_type,
            refers_to,
        )
        for page_id, _, html, record_type, refers_to in cases
    )
    assert (
        WarcArchive.write(frame(SCHEMA, []), str(tmp_path / "empty")).read().isEmpty()
    )


def test_job_matches_reference_sql(spark, sample_dir):
    assert_leading_columns_match_sql(
        jobs.archived_pages(spark, sample_dir), sample_dir, jobs_sql.PAGE_RECORDS
    )


def test_translates_hadoop_schemes_and_fails_fast_on_unknown_filesystems(
    spark, tmp_path, monkeypatch
):
    assert (
        to_arrow_uri("s3a://bucket/a b") == "s3://bucket/a%20b"
        and to_arrow_uri("hdfs://n:8020/a") == "hdfs://n:8020/a"
    )
    monkeypatch.setattr(
        Files, "qualified", lambda self, location: f"elsewhere://{location}"
    )
    unreadable_df = spark.range(1).selectExpr(
        "id AS page_id", "'' AS url", "string(raise_error('read')) AS html"
    )
    with pytest.raises(ValueError, match="Unrecognized filesystem"):
        WarcArchive.write(unreadable_df, str(tmp_path))
