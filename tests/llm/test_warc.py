"""Tests for WARC archives. The pages are synthetic, and some files are deliberately corrupted."""

import gzip
import hashlib
import io
import random

import pytest

from tallyhouse.llm.queries import archived_pages
from tallyhouse.llm.warc_records import CorruptArchiveError, encode_record, scan_records
from tallyhouse.llm.web_archives import archive_pages, read_page_inventory, read_warc
from tests.llm.corpus import table
from tests.support import to_multiset, make_df

PAGES_SCHEMA = "page_id long, url string, html string"
RANDOM_BYTES = random.Random(0).randbytes(200_000)


def make_record(record_type, block, uri=None, level=0):
    headers = {"WARC-Type": record_type} | ({"WARC-Target-URI": uri} if uri else {})
    return encode_record(headers, block, level)


def get_size_and_digest(html):
    payload = (html or "").encode()
    return len(payload), hashlib.sha1(payload).hexdigest()


@pytest.mark.parametrize("level, wrap", [(0, bytes), (6, bytes), (0, gzip.compress)])
def test_blocks_can_be_read_or_skipped_with_any_compression(level, wrap):
    blocks = [b"", RANDOM_BYTES, b"\r\n\r\nWARC/1.1\r\n", b"a" * 3_000_000, b"end"]
    archive = b"".join(
        wrap(make_record("resource", block, level=level)) for block in blocks
    )
    for parity in (0, 1):
        records = enumerate(scan_records(io.BytesIO(archive)))
        assert [read() for n, (_, _, read) in records if n % 2 == parity] == blocks[
            parity::2
        ]
    with pytest.raises(CorruptArchiveError):
        list(scan_records(io.BytesIO(archive[:-3])))


def test_compressed_records_are_standard_gzip_members():
    assert gzip.decompress(
        2 * make_record("resource", b"x", level=1)
    ) == 2 * make_record("resource", b"x")


def test_filtered_or_pruned_payloads_are_not_decoded(spark, tmp_path):
    corrupt_record = bytearray(make_record("request", RANDOM_BYTES, level=1))
    corrupt_record[100_000] ^= 1
    (tmp_path / "a.warc.gz").write_bytes(
        corrupt_record + make_record("response", b"fine", level=1)
    )
    responses = read_warc(spark, str(tmp_path)).filter("record_type = 'response'")
    assert [row.payload for row in responses.collect()] == [b"fine"]
    assert read_warc(spark, str(tmp_path), ["content_length"]).count() == 2
    with pytest.raises(Exception, match="a.warc.gz: The record at byte 0"):
        read_warc(spark, str(tmp_path)).collect()


def test_any_header_can_be_selected_and_pushed_down(spark, tmp_path):
    corrupt_record = bytearray(
        encode_record({"WARC-Truncated": "length"}, RANDOM_BYTES, 1)
    )
    corrupt_record[100_000] ^= 1
    (tmp_path / "a.warc.gz").write_bytes(
        corrupt_record + make_record("response", b"fine", level=1)
    )
    assert to_multiset(
        read_warc(spark, str(tmp_path), ["warc-truncated"])
    ) == to_multiset([("length",), (None,)])
    records = read_warc(spark, str(tmp_path), ["WARC-Truncated", "payload"])
    assert to_multiset(records.filter("`WARC-Truncated` IS NULL")) == to_multiset(
        [(None, b"fine")]
    )


def test_pruned_files_are_not_opened(spark, tmp_path):
    (tmp_path / "good.warc").write_bytes(make_record("response", b"fine"))
    (tmp_path / "bad.warc").write_bytes(b"no archive")
    records = read_warc(spark, str(tmp_path), ["file", "payload"])
    assert [
        row.payload for row in records.filter("file LIKE '%/good.warc'").collect()
    ] == [b"fine"]
    assert records.filter("file = 'neither'").isEmpty()
    with pytest.raises(Exception, match="bad.warc: The record at byte 0"):
        records.collect()


def test_predicate_pushdown_preserves_sql_semantics(spark, tmp_path):
    for n in range(6):
        uri = [None, f"http://site{n}.example/"][n % 2]
        record_type = "response" if n < 4 else "request"
        (tmp_path / f"{n}.warc").write_bytes(make_record(record_type, b"x" * n, uri))
    columns = ["record_type", "target_uri", "content_length"]
    records = read_warc(spark, str(tmp_path), columns, partition_bytes=200)
    assert (
        records.filter("record_type = 'request'").count() == 2 and records.count() == 6
    )
    assert 1 < records.rdd.getNumPartitions() < 6
    in_memory_df = spark.createDataFrame(records.toArrow())
    for condition in (
        "NOT contains(target_uri, '3') AND content_length >= 1",
        "target_uri IS NULL AND record_type IN ('response', 'revisit')",
        "target_uri LIKE 'http://%' AND (content_length = 1 OR record_type = 'request')",
    ):
        pushdown_df = read_warc(spark, str(tmp_path), columns).filter(condition)
        expected = to_multiset(in_memory_df.filter(condition))
        assert to_multiset(pushdown_df) == expected and expected.total() == 2


def test_deduplicates_large_payloads(spark, tmp_path):
    large = "é" * 500
    small = "x" * 999
    huge = "<p>\r\n\r\n" * 2_000_000
    responses = [
        *2 * [(9, "u", large)],
        (3, "u", small),
        (4, None, small),
        (5, "u", None),
    ]
    responses += [(6, "a\r\nWARC-Type: request", ""), (7, "u", huge)]
    revisits = [(1, "u", large), (None, "u", large)]
    pages = make_df(
        spark, f"{PAGES_SCHEMA}, sha1 int", responses + revisits
    ).repartition(2)
    archive_pages(pages, str(tmp_path), file_bytes=500)
    assert len(list(tmp_path.glob("*.warc.gz"))) == len(list(tmp_path.iterdir())) > 2
    assert to_multiset(read_page_inventory(spark, str(tmp_path))) == to_multiset(
        [
            (page_id, *get_size_and_digest(html), "response", None)
            for page_id, _, html in responses
        ]
        + [
            (page_id, *get_size_and_digest(html), "revisit", 9)
            for page_id, _, html in revisits
        ]
    )


def test_archived_pages_round_trip(spark, data_dir):
    expected = [
        (page["page_id"], *get_size_and_digest(page["html"]))
        for page in table(data_dir, "pages")
    ]
    assert to_multiset(
        archived_pages(spark, data_dir).drop("record_type", "refers_to")
    ) == to_multiset(expected)


def test_handles_empty_input(spark, tmp_path):
    archive_pages(make_df(spark, PAGES_SCHEMA, []), str(tmp_path / "new"))
    assert read_page_inventory(spark, str(tmp_path / "new")).isEmpty()
