"""All pages and records in these tests are synthetic, and some are deliberately malformed."""

import base64
import gzip
import hashlib

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import concat

from skytally.llm.web.archive import ContentArchive
from skytally.llm.web.warc import (
    archive_pages,
    read_archived_pages,
    read_warc_files,
    write_warc_files,
)
from tests.building import make_df
from tests.comparing import assert_rows_equal, assert_tables_equal, collect_sorted_rows
from tests.llm.corpus import with_conflicting_columns

RECORD_LIKE_PAYLOAD = (
    "é\r\n\r\nWARC/1.1\r\nWARC-Type: revisit\r\nContent-Length: 3\r\n\r\n\x00"
)

PAGES = [
    (1, "http://a.example/1", "<p>same</p>"),
    (9, "http://a.example/9", "<p>same</p>"),
    (9, "http://a.example/9", "<p>same</p>"),
    (None, "http://a.example/0", "<p>same</p>"),
    (-2, None, None),
    (-1, "http://a.example/ \r\nWARC-Type: forged", ""),
    (4, "http://a.example/ü", RECORD_LIKE_PAYLOAD),
    (5, "http://a.example/5", "long " * 1_000_000),
]


def pages(spark, rows=PAGES):
    return with_conflicting_columns(
        make_df(spark, "page_id long, url string, html string", rows), "payload", "size"
    )


@pytest.fixture
def archive(spark, tmp_path):
    return ContentArchive(spark, str(tmp_path / "archive"))


def test_pages_round_trip_and_payloads_are_deduplicated(spark, archive, no_broadcasts):
    archive_pages(pages(spark), archive)
    original_ids = {1: 9, None: 9, -2: -1}
    expected = [
        (
            page_id,
            "revisit" if page_id in original_ids else "response",
            original_ids.get(page_id),
            (html or "").encode(),
        )
        for page_id, _, html in PAGES
    ]
    assert_rows_equal(read_archived_pages(archive).drop("url"), expected)
    assert archive.table("payloads").count() == 4
    for header, payload, _ in collect_sorted_rows(archive.records()):
        assert (
            b"\r\nWARC-Payload-Digest: sha1:%s\r\n"
            % base64.b32encode(hashlib.sha1(payload).digest())
            in header
        )


def test_payloads_below_min_revisit_bytes_are_not_stored_as_revisits(spark, archive):
    archive_pages(pages(spark, PAGES[:6]), archive, min_revisit_bytes=1)
    assert_rows_equal(
        read_archived_pages(archive)
        .filter("record_type = 'revisit'")
        .select("page_id"),
        [(1,), (None,)],
    )


def test_records_round_trip_through_warc_files(spark, archive, tmp_path):
    archive_pages(pages(spark), archive)
    write_warc_files(archive.records(), str(tmp_path / "files"), records_per_file=2)
    restored_archive = ContentArchive(spark, str(tmp_path / "copy"))
    restored_archive.add_records(read_warc_files(spark, str(tmp_path / "files")))
    assert_tables_equal(
        restored_archive.records().select("record"), archive.records().select("record")
    )


def test_external_records_round_trip_exactly_and_share_payloads_across_appends(
    spark, archive, tmp_path
):
    def make_record(headers: bytes, block: bytes) -> bytes:
        return b"WARC/1.0\r\n%scontent-length:  %d\r\n\r\n%s" % (
            headers,
            len(block),
            block,
        )

    image = bytes(range(256))
    records = [
        make_record(b"WARC-Type: resource\r\nX-Odd:\tfolded\r\n line\r\n", image),
        make_record(
            b"WARC-Type: response\r\nContent-Type: application/http\r\n",
            b"HTTP/1.0 200 \xff\n\n" + image,
        ),
    ]
    (tmp_path / "one.warc").write_bytes(
        b"".join(record + b"\r\n\r\n" for record in records)
    )
    (tmp_path / "two.warc.gz").write_bytes(
        b"".join(gzip.compress(record + b"\r\n\r\n") for record in records)
    )
    for name in ("one.warc", "two.warc.gz"):
        archive.add_records(read_warc_files(spark, str(tmp_path / name)))
    assert_rows_equal(
        archive.records().select("record"), [(record,) for record in records * 2]
    )
    assert_rows_equal(archive.table("payloads").select("payload"), [(image,)])

    write_warc_files(archive.records(), str(tmp_path / "files"))
    exported_df = read_warc_files(spark, str(tmp_path / "files")).select(
        concat("header", "payload").alias("record")
    )
    assert_rows_equal(exported_df, [(record,) for record in records * 2])


def test_reading_truncated_file_raises(spark, tmp_path):
    (tmp_path / "cut.warc").write_bytes(b"WARC/1.1\r\nContent-Length: 10\r\n\r\nshort")
    with pytest.raises(Exception, match="ends inside"):
        read_warc_files(spark, str(tmp_path / "cut.warc")).collect()


def test_reading_corrupt_payload_raises(spark, archive, tmp_path):
    (tmp_path / "archive" / "payloads").mkdir(parents=True)
    corrupt_table = pa.table(
        {
            "address": [hashlib.sha256(b"<p>same</p>").digest()],
            "payload": [b"<p>sane</p>"],
        }
    )
    pq.write_table(corrupt_table, tmp_path / "archive" / "payloads" / "damaged.parquet")
    archive_pages(pages(spark, PAGES[:1]), archive)
    with pytest.raises(Exception, match="missing or damaged"):
        read_archived_pages(archive).collect()


def test_empty_archive_returns_no_records(spark, archive):
    assert read_archived_pages(archive).collect() == []
    archive_pages(pages(spark, []), archive)
    assert read_archived_pages(archive).collect() == []
