"""Byte-exact round-trip tests for the archive and WARC files, using synthetic pages and corruption."""

import base64
import gzip
import hashlib
from collections import Counter

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit

from earshot.llm import archive, warc
from tests.llm.corpus import collect_row_counts, generate_text, table

EMBEDDED_WARC_HEADER_TEXT = (
    "é\r\n\r\nWARC/1.1\r\nWARC-Type: revisit\r\nContent-Length: 0\r\n\r\n\x00"
)

# Each entry is (input page, (expected WARC record type, id of the page that a revisit refers to)).
PAGES = [
    ((5, "http://a.example/5", "same"), ("revisit", "3")),
    ((3, "http://a.example/3", "same"), ("response", None)),
    ((None, "http://a.example/", "same"), ("revisit", "3")),
    ((7, None, None), ("response", None)),
    ((8, "", ""), ("revisit", "7")),
    (
        (9, "http://a.example/a b\r\nPage-ID: 1", EMBEDDED_WARC_HEADER_TEXT),
        ("response", None),
    ),
    *[((10, "http://é.example/", generate_text("long", 60_000)), ("response", None))]
    * 2,
]


@pytest.fixture(scope="module")
def pages(spark):
    return table(spark, [page for page, _ in PAGES], "page_id url html")


@pytest.fixture(scope="module")
def records(pages):
    return warc.build_page_records(pages)


def test_archive_round_trips_records_and_deduplicates_payloads(
    spark, records, tmp_path
):
    archive.store(records, str(tmp_path))
    restored = archive.restore_records(spark, str(tmp_path))
    assert collect_row_counts(
        restored, archive.serialize_record()
    ) == collect_row_counts(records, archive.serialize_record())
    assert spark.read.parquet(str(tmp_path / "payloads")).count() == 4
    expected = Counter()
    for (page_id, _, html), record in PAGES:
        digest = base64.b32encode(
            hashlib.sha1(payload := (html or "").encode()).digest()
        ).decode()
        expected[page_id and str(page_id), *record, f"sha1:{digest}", payload] += 1
    fields = map(
        warc.header,
        ["Page-ID", "warc-type", "Refers-To-Page-ID", "WARC-Payload-Digest"],
    )
    assert collect_row_counts(restored, *fields, "payload") == expected
    ids, references = zip(
        *collect_row_counts(
            restored, warc.header("WARC-Record-ID"), warc.header("WARC-Refers-To")
        )
    )
    assert len(set(ids)) == 7 and set(references) - {None} < set(ids)


def test_small_payloads_do_not_produce_revisit_records(pages):
    type_counts = collect_row_counts(
        warc.build_page_records(pages, min_shared_bytes=1), warc.header("WARC-Type")
    )
    assert type_counts == {("response",): 6, ("revisit",): 2}


@pytest.mark.parametrize("compression", ["gzip", "none"])
def test_warc_files_round_trip(spark, records, tmp_path, compression):
    warc.write_files(
        records, str(tmp_path / "files"), compression=compression, records_per_file=2
    )
    actual = warc.read_files(spark, str(tmp_path / "files"))
    assert collect_row_counts(
        actual, "head", archive.serialize_record()
    ) == collect_row_counts(records, "head", archive.serialize_record())


def test_preserves_external_records_and_rejects_truncated_files(spark, tmp_path):
    record = b"WARC/1.0\r\nwarc-type:resource\r\ncontent-length:  3\r\nX-Odd: \xff\r\n\r\n\xfe\x00\n\r\n\r\n"
    (tmp_path / "whole.warc.gz").write_bytes(gzip.compress(record) * 2)
    archive.store(
        warc.read_files(spark, str(tmp_path / "whole.warc.gz")),
        str(tmp_path / "archive"),
    )
    restored = archive.restore_records(spark, str(tmp_path / "archive"))
    assert collect_row_counts(
        restored, warc.header("WARC-Type"), archive.serialize_record()
    ) == {("resource", record): 2}
    (tmp_path / "cut.warc").write_bytes(record[:-6])
    with pytest.raises(PySparkException, match="Malformed WARC record"):
        warc.read_files(spark, str(tmp_path / "cut.warc")).collect()


def test_detects_corrupt_payloads_and_content_address_collisions(
    spark, records, tmp_path
):
    archive.store(
        records.withColumn("payload", lit(b"damaged")), str(tmp_path / "damaged")
    )
    with pytest.raises(PySparkException, match="damaged payload"):
        archive.restore_records(spark, str(tmp_path / "damaged")).collect()
    with pytest.raises(ValueError, match="Different payloads"):
        archive.store(
            records.withColumn("address", lit(b"\1")), str(tmp_path / "clashing")
        )
