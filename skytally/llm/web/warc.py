"""Build WARC 1.1 (ISO 28500) records from pages, store them in a content-addressed archive, and read and write files.

A record's *header* is everything before its payload: the WARC fields and any HTTP fields.
"""

import gzip
import io
import re
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    count,
    length,
    lit,
    lpad,
    octet_length,
    regexp_extract,
    replace,
    struct,
    substring,
    substring_index,
    transform,
    translate,
    when,
)

from skytally.llm.tasks import CHUNK_BYTES, Columns, to_byte_strings, map_partitions
from skytally.llm.web.archive import ContentArchive, content_address
from skytally.operators.lookup import join_lookup
from skytally.storage import materialize

UNKNOWN_DATE = "1970-01-01T00:00:00Z"

_BLANK_LINE = "\r\n\r\n"
_RECORD_ID_PREFIX = "<urn:skytally:page:"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_GZIP_MAGIC = b"\x1f\x8b"

# The base-32 alphabets used by Spark's conv() and by RFC 4648, respectively.
_RADIX_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def archive_pages(
    pages: DataFrame,
    archive: ContentArchive,
    min_revisit_bytes: int = 0,
    crawl_date: str = UNKNOWN_DATE,
) -> None:
    """Archive one record per row of ``page_id``, ``url`` and ``html``. The payload is the UTF-8 encoded HTML.

    Among rows with identical payloads of at least ``min_revisit_bytes``, the one with the largest id becomes a
    response record and the rest become revisit records. Rows tied for that id are all responses, and null ids sort
    lowest. Null HTML becomes an empty payload, a null URL becomes ``about:blank``, and whitespace in a URL is
    percent-encoded. Other columns are ignored. Headers are built from digests, so each payload is shuffled at most
    once.
    """
    payload = coalesce(col("html").cast("binary"), lit(b"")).alias("payload")
    captures = materialize(
        pages.select(
            col("page_id").cast("long").alias("page_id"),
            _target_uri(col("url")).alias("uri"),
            length(payload).alias("size"),
            F.sha1(payload).alias("sha1"),
            content_address(payload).alias("address"),
        )
    )
    originals = (
        captures.filter(col("size") >= min_revisit_bytes)
        .groupBy("address")
        .agg(
            F.max(struct("page_id", "uri")).alias("original"),
            count("*").alias("captures"),
        )
        .filter(col("captures") > 1)
    )
    is_revisit = col("original").isNotNull() & ~col("original.page_id").eqNullSafe(
        col("page_id")
    )
    headers = join_lookup(captures, originals, ["address"], "left").select(
        _build_header(is_revisit, crawl_date).alias("header"),
        "address",
        (~is_revisit).alias("holds_payload"),
    )
    archive.add(headers, pages.select(payload))


def read_archived_pages(archive: ContentArchive) -> DataFrame:
    """Read each archived record's ``page_id``, ``url``, ``record_type``, ``refers_to`` and full ``payload``.

    ``refers_to`` is the id of a revisit's original page. Both ids are null for records written by other tools.
    """
    warc_header = substring_index(col("header").cast("string"), _BLANK_LINE, 1)

    def extract_field(name: str, value_pattern: str = r"([^\r\n]*)") -> Column:
        return regexp_extract(warc_header, rf"(?i)\n{name}:[ \t]*{value_pattern}", 1)

    page_id_pattern = _RECORD_ID_PREFIX + r"(-?\d+):"
    return archive.records().select(
        extract_field("WARC-Record-ID", page_id_pattern)
        .try_cast("long")
        .alias("page_id"),
        extract_field("WARC-Target-URI").alias("url"),
        extract_field("WARC-Type").alias("record_type"),
        extract_field("WARC-Refers-To", page_id_pattern)
        .try_cast("long")
        .alias("refers_to"),
        "payload",
    )


def sha1_to_base32(sha1: Column) -> Column:
    """Convert a hexadecimal SHA-1 to the uppercase Base32 encoding used for WARC digests."""

    def hex_to_base32(hex_digest: Column) -> Column:
        groups = [
            lpad(conv(substring(hex_digest, start, 10), 16, 32), 8, "0")
            for start in range(1, 40, 10)
        ]
        return translate(concat(*groups), _RADIX_DIGITS, _BASE32_DIGITS)

    return transform(array(sha1), hex_to_base32)[0]


def write_warc_files(
    records: DataFrame, output_dir: str, records_per_file: int = 10_000
) -> None:
    """Write the binary ``record`` column to gzipped WARC files in a new directory."""
    writer = records.select(col("record").cast("string")).write.option(
        "maxRecordsPerFile", records_per_file
    )
    writer.text(output_dir, compression="gzip", lineSep=_BLANK_LINE)


def read_warc_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each record's ``header`` and ``payload`` from plain or gzipped WARC files. A malformed file fails the job.

    Each task holds one file in memory at a time (up to 2 GB on disk) and decompresses it record by record.
    """

    def parse_files(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        headers, payloads, buffered_bytes = [], [], 0
        for content in (
            content for batch in batches for content in to_byte_strings(batch["text"])
        ):
            stream = io.BytesIO(content)
            for header, payload in _parse_records(
                gzip.open(stream) if content.startswith(_GZIP_MAGIC) else stream
            ):
                headers.append(header)
                payloads.append(payload)
                if (
                    buffered_bytes := buffered_bytes + len(header) + len(payload)
                ) >= CHUNK_BYTES:
                    yield {"header": headers, "payload": payloads}
                    headers, payloads, buffered_bytes = [], [], 0
        yield {"header": headers, "payload": payloads}

    files = (
        spark.read.format("binaryFile").load(path).select(col("content").alias("text"))
    )
    return map_partitions(files, parse_files, "header binary, payload binary")


def _parse_records(stream: BinaryIO) -> Iterator[tuple[bytes, bytes]]:
    while warc_header := stream.readline():
        if warc_header.isspace():
            continue
        while (line := stream.readline()).strip():
            warc_header += line
        length_match = re.search(rb"(?im)^Content-Length:[ \t]*(\d+)", warc_header)
        if not warc_header.startswith(b"WARC/") or not length_match:
            raise ValueError(
                f"This is not the start of a WARC record: {warc_header[:80]!r}"
            )
        block = stream.read(int(length_match[1]))
        if len(block) < int(length_match[1]):
            raise ValueError(
                f"The file ends inside this WARC record: {warc_header[:400]!r}"
            )
        is_http = re.search(rb"(?im)^Content-Type:[ \t]*application/http", warc_header)
        payload_start = re.search(rb"\r?\n\r?\n|\Z", block).end() if is_http else 0
        yield warc_header + line + block[:payload_start], block[payload_start:]


def _build_header(is_revisit: Column, crawl_date: str) -> Column:
    def build_record_id(page_id_col: str) -> Column:
        page_id = coalesce(col(page_id_col).cast("string"), lit("unknown"))
        return concat(
            lit(_RECORD_ID_PREFIX),
            page_id,
            lit(f":{crawl_date}:"),
            col("sha1"),
            lit(">"),
        )

    http_header = _format_header_section(
        "HTTP/1.1 200 OK",
        {
            "Content-Type": lit("text/html; charset=utf-8"),
            "Content-Length": col("size"),
        },
    )
    warc_fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": build_record_id("page_id"),
        "WARC-Date": lit(crawl_date),
        "WARC-Target-URI": col("uri"),
        "WARC-Payload-Digest": concat(lit("sha1:"), sha1_to_base32(col("sha1"))),
        "WARC-Profile": when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": when(is_revisit, build_record_id("original.page_id")),
        "WARC-Refers-To-Target-URI": when(is_revisit, col("original.uri")),
        "WARC-Refers-To-Date": when(is_revisit, crawl_date),
        "Content-Type": lit("application/http; msgtype=response"),
        "Content-Length": octet_length(http_header)
        + when(is_revisit, 0).otherwise(col("size")),
    }
    return concat(_format_header_section("WARC/1.1", warc_fields), http_header).cast(
        "binary"
    )


def _format_header_section(start_line: str, fields: dict[str, Column]) -> Column:
    """Format a header section as the start line, the non-null fields and a terminating blank line."""
    lines = [
        concat(lit(f"{name}: "), value.cast("string")) for name, value in fields.items()
    ]
    return concat(concat_ws("\r\n", lit(start_line), *lines), lit(_BLANK_LINE))


def _target_uri(url: Column) -> Column:
    uri = coalesce(url, lit("about:blank"))
    for char in " \t\r\n":
        uri = replace(uri, lit(char), lit(f"%{ord(char):02X}"))
    return uri
