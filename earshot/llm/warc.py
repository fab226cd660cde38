"""Build WARC 1.1 (ISO 28500) records from web pages, and read and write WARC files. See ``archive`` for the schema."""

import gzip
import io
import re
from collections.abc import Iterator, Mapping
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    count,
    format_string,
    length,
    lit,
    lpad,
    make_valid_utf8,
    md5,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    sha1,
    struct,
    substring_index,
    to_json,
    transform,
    translate,
    when,
)

from earshot.llm.archive import RECORD_END, content_address, serialize_record
from earshot.llm.frames import id_column, text_column
from earshot.operators.skew import lookup_join
from earshot.sources.scratch import settled

HTTP_HEADER_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

# The base-32 alphabets used by Spark's conv() and by RFC 4648, respectively.
SPARK_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"

GZIP_MAGIC = b"\x1f\x8b"
RECORDS_PER_BATCH = 200


def build_page_records(
    pages: DataFrame,
    *,
    min_shared_bytes: int = 0,
    captured_at: str = "1970-01-01T00:00:00Z",
) -> DataFrame:
    """Build one WARC record per page, with the UTF-8 encoded HTML as its payload.

    Identical payloads of at least ``min_shared_bytes`` are deduplicated: the page with the smallest ``page_id``
    (nulls last, ties broken by URL) becomes a response record and the others become revisit records. Duplicate
    rows produce identical records. Missing URLs default to ``about:blank``, and URL whitespace is percent-encoded.
    """
    payload = text_column("html").cast("binary")
    payloads_df = pages.select(
        id_column("page_id"),
        _target_uri(col("url")).alias("uri"),
        payload.alias("payload"),
    )
    page_key = struct(col("page_id").isNull().alias("has_no_id"), "page_id", "uri")
    payloads_df = payloads_df.select(
        page_key.alias("own"),
        "payload",
        content_address(col("payload")).alias("address"),
    )
    payload_groups = payloads_df.filter(length("payload") >= min_shared_bytes).groupBy(
        "address"
    )
    duplicate_payloads_df = (
        payload_groups.agg(F.min("own").alias("first"), count("*").alias("n"))
        .filter("n > 1")
        .drop("n")
    )
    joined_df = lookup_join(
        payloads_df, settled(duplicate_payloads_df), "address", "left"
    )
    is_revisit = coalesce(col("first") != col("own"), lit(False))
    http_header = format_string(HTTP_HEADER_TEMPLATE, length("payload"))
    fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _record_id(col("own")),
        "WARC-Date": lit(captured_at),
        "WARC-Target-URI": col("own.uri"),
        "WARC-Payload-Digest": concat(lit("sha1:"), sha1_base32(col("payload"))),
        "WARC-Profile": when(is_revisit, REVISIT_PROFILE),
        "WARC-Refers-To": when(is_revisit, _record_id(col("first"))),
        "WARC-Refers-To-Target-URI": when(is_revisit, col("first.uri")),
        "WARC-Refers-To-Date": when(is_revisit, captured_at),
        "Page-ID": col("own.page_id"),
        "Refers-To-Page-ID": when(is_revisit, col("first.page_id")),
        "Content-Type": lit("application/http; msgtype=response"),
        "Content-Length": length(http_header)
        + when(is_revisit, 0).otherwise(length("payload")),
    }
    record_header = concat(_format_warc_header(fields), http_header).cast("binary")
    return joined_df.select(
        record_header.alias("head"),
        (~is_revisit).alias("has_body"),
        "address",
        "payload",
    )


def header(name: str) -> Column:
    """Extract a WARC header field by case-insensitive name, returning null if it is missing."""
    warc_header = substring_index(
        make_valid_utf8(col("head").cast("string")), "\r\n\r\n", 1
    )
    return nullif(
        regexp_extract(warc_header, rf"(?i)\r\n{re.escape(name)}:[ \t]*([^\r\n]*)", 1),
        lit(""),
    )


def sha1_base32(payload: Column) -> Column:
    """Compute a payload's SHA-1 digest in WARC format: 32 uppercase base32 characters."""
    hex_chunks = regexp_extract_all(sha1(payload), lit(".{10}"), 0)
    digits = array_join(
        transform(hex_chunks, lambda chunk: lpad(conv(chunk, 16, 32), 8, "0")), ""
    )
    return translate(digits, SPARK_DIGITS, BASE32_DIGITS)


def write_files(
    records: DataFrame,
    path: str,
    *,
    compression: str = "gzip",
    records_per_file: int = 10_000,
) -> None:
    """Write records to a new directory of WARC files, compressed per file unless ``compression`` is "none"."""
    writer = records.select(serialize_record(end=b"").cast("string")).write.option(
        "maxRecordsPerFile", records_per_file
    )
    writer.text(path, compression=compression, lineSep=RECORD_END.decode())


def read_files(spark: SparkSession, path: str) -> DataFrame:
    """Read records of all types from plain or gzipped WARC files. A malformed file raises an error.

    Each task holds one raw file in memory and decompresses it record by record. Revisit records have empty payloads.
    """
    files_df = spark.read.format("binaryFile").load(path).select("content")
    records_df = files_df.mapInArrow(_parse_file_batches, "head binary, payload binary")
    address = content_address(col("payload")).alias("address")
    return records_df.select("head", lit(True).alias("has_body"), address, "payload")


def _target_uri(url: Column) -> Column:
    for char in " \t\r\n":
        url = replace(url, lit(char), lit(f"%{ord(char):02X}"))
    return coalesce(nullif(url, lit("")), lit("about:blank"))


def _record_id(page_key: Column) -> Column:
    """Derive a name-based UUID from the page key and payload address, so that retries write the same record."""
    hex_digest = md5(concat(to_json(page_key), F.hex("address")))
    return regexp_replace(
        hex_digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _format_warc_header(fields: Mapping[str, Column]) -> Column:
    lines = (
        concat(lit(f"{name}: "), value.cast("string")) for name, value in fields.items()
    )
    return concat_ws("\r\n", lit("WARC/1.1"), *lines, lit("\r\n"))


def _parse_file_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    records = (
        record
        for batch in batches
        for content in batch["content"]
        for record in _parse_records(content.as_py())
    )
    while batch_records := list(islice(records, RECORDS_PER_BATCH)):
        yield pa.record_batch(
            [pa.array(column, pa.binary()) for column in zip(*batch_records)],
            names=["head", "payload"],
        )


def _parse_records(content: bytes) -> Iterator[tuple[bytes, bytes]]:
    stream = (
        gzip.open(io.BytesIO(content))
        if content.startswith(GZIP_MAGIC)
        else io.BytesIO(content)
    )
    while record_header := stream.readline():
        while not record_header.endswith(RECORD_END) and (line := stream.readline()):
            record_header += line
        length_match = re.search(
            rb"\r\ncontent-length:[ \t]*(\d+)", record_header, re.IGNORECASE
        )
        block = stream.read(int(length_match[1])) if length_match else b""
        if not (
            record_header.startswith(b"WARC/")
            and length_match
            and stream.read(len(RECORD_END)) == RECORD_END
        ):
            raise ValueError(f"Malformed WARC record: {record_header[:200]!r}")
        if re.search(
            rb"\r\ncontent-type:[ \t]*application/http", record_header, re.IGNORECASE
        ):
            http_header, separator, block = block.partition(RECORD_END)
            record_header += http_header + separator
        yield record_header, block
