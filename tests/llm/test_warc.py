"""Tests for WARC archive I/O. All pages, forged records and corrupt files are synthetic."""

import gzip
import random
from datetime import datetime, timezone
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from cohortwatch.errors import StoreError
from cohortwatch.llm import queries
from cohortwatch.llm.shared_files import locate
from cohortwatch.llm.warc_format import ArchiveRange
from cohortwatch.llm.warc_reader import read_archives
from cohortwatch.llm.warc_writer import extract_page_id, write_archives
from cohortwatch.operators.reshaping import create_literal_df
from tests.llm.support import EDGE_CASE_TEXTS, with_conflicting_columns
from tests.support import assert_matches_sql, assert_same_rows

PAGES_SCHEMA = "page_id bigint, url string, html string"


def build_warc_record(block, declared=None):
    header = b"WARC/1.0\r\nWARC-Type: resource\r\ncontent-length: %d\r\n\r\n"
    return header % (len(block) if declared is None else declared) + block + b"\r\n\r\n"


def stored_member(data):
    """Wrap data in an uncompressed gzip member, so that nested members remain detectable."""
    return gzip.compress(data, compresslevel=0)


def build_adversarial_blocks():
    embedded_records = build_warc_record(b"quoted") * 12
    return [
        embedded_records,
        b"",
        stored_member(build_warc_record(b"nested")) * 12,
        # This forged record ends at the same offset as the real one, so their record chains merge.
        b"x" * 300 + build_warc_record(b"joins")[:-4],
        build_warc_record(b"endless", declared=10**15) + b"WARC/1.1\r\n\x1f\x8b\x08",
        random.Random(4).randbytes(3_000),
    ] * 3


@pytest.mark.parametrize("range_bytes", [211, 1 << 20])
def test_reads_only_records_reachable_from_file_start(spark, tmp_path, range_bytes):
    expected = []
    for name, encode in (("a b%20.warc", bytes), ("b.warc.gz", stored_member)):
        archive = b""
        for block in build_adversarial_blocks():
            expected.append((name, len(archive), block, None))
            archive += encode(build_warc_record(block))
        (tmp_path / name).write_bytes(archive)
        filesystem, path = locate(f"file:{tmp_path / name}")
        with filesystem.open_input_file(path) as file:
            assert (
                len(list(ArchiveRange(file, 0, len(archive)).candidates())) >= 18 + 36
            )

    records_df = read_archives(spark, str(tmp_path), range_bytes)
    name = F.substring_index("path", "/", -1)
    assert_same_rows(records_df.select(name, "offset", "payload", "error"), expected)


@pytest.mark.parametrize("range_bytes", [61, 1 << 20])
def test_corruption_is_reported_at_first_invalid_record_offset(
    spark, tmp_path, range_bytes
):
    valid_record = build_warc_record(b"good")
    gzipped_record = gzip.compress(build_warc_record(b"good"))
    files = {
        "cut.warc": (valid_record * 3)[:-9],
        "gap.warc": valid_record + b"junk" + valid_record * 3,
        "cut.warc.gz": (gzipped_record * 2)[:-3],
        "whole.warc.gz": gzip.compress(valid_record * 2),
        "empty.warc": b"",
    }
    for name, content in files.items():
        (tmp_path / name).write_bytes(content)
    records_df = read_archives(spark, str(tmp_path), range_bytes)
    assert_same_rows(
        records_df.select(
            F.substring_index("path", "/", -1), "offset", F.isnull("error")
        ),
        [
            *(("cut.warc", n * len(valid_record), n < 2) for n in range(3)),
            *(("gap.warc", n * len(valid_record), n < 1) for n in range(2)),
            *(("cut.warc.gz", n * len(gzipped_record), n < 1) for n in range(2)),
            ("whole.warc.gz", 0, False),
        ],
    )


def test_archives_are_standard_gzip_and_are_never_overwritten(spark, output_dir):
    rows = [(1, "http://example.com/é x\r\nForged: 1", "hi"), (2, None, "hi")]
    pages_df = create_literal_df(spark, rows, PAGES_SCHEMA)
    captured_at = datetime(2024, 5, 6, 12, tzinfo=timezone.utc)
    assert (
        write_archives(pages_df, output_dir, captured_at=captured_at, archive_bytes=1)
        == 2
    )
    files = Path(output_dir).glob("*.warc.gz")
    response, revisit = sorted(
        gzip.decompress(path.read_bytes()).decode() for path in files
    )
    digest = "YIVV7ELYGQTASQUNN5I3FRNPJQF542SC"
    assert response.split("\r\n") == [
        "WARC/1.1",
        "WARC-Type: response",
        f"WARC-Record-ID: <urn:page:1:{digest}>",
        "WARC-Date: 2024-05-06T12:00:00Z",
        "WARC-Target-URI: http://example.com/%C3%A9%20x%0D%0AForged:%201",
        f"WARC-Payload-Digest: sha1:{digest}",
        "Content-Type: application/http;msgtype=response",
        "Content-Length: 80",
        "",
        *(
            "HTTP/1.1 200 OK",
            "Content-Type: text/html; charset=utf-8",
            "Content-Length: 2",
            "",
        ),
        *("hi", "", ""),
    ]
    assert (
        f"WARC-Refers-To: <urn:page:1:{digest}>" in revisit and "\r\nhi" not in revisit
    )
    with pytest.raises(StoreError, match="not empty"):
        write_archives(pages_df, output_dir)


@pytest.mark.parametrize("compress", [True, False])
def test_write_archives_handles_null_and_duplicate_ids(spark, output_dir, compress):
    rows = [
        (None, "u", "a"),
        (-5, "u", "a"),
        (-5, "u", "a"),
        (7, "u", "a"),
        (7, "u", "b"),
    ]
    pages_df = with_conflicting_columns(
        create_literal_df(spark, [*rows, (None, None, None)], PAGES_SCHEMA)
    )
    write_archives(pages_df, output_dir, compress=compress)
    id_cols = (
        extract_page_id(F.col("headers")[name])
        for name in ("warc-record-id", "warc-refers-to")
    )
    expected_responses = [
        (-5, None, b"a"),
        (-5, None, b"a"),
        (7, None, b"b"),
        (None, None, b""),
    ]
    records_df = read_archives(spark, output_dir).select(*id_cols, "payload")
    assert_same_rows(records_df, [*expected_responses, (None, -5, b""), (7, -5, b"")])


@pytest.mark.parametrize("size", [0, 600])
def test_query_matches_sql_on_edge_case_and_heavily_duplicated_pages(
    spark, tmp_path, as_if_large, size
):
    texts = [
        *EDGE_CASE_TEXTS,
        build_warc_record(b"quoted").decode(),
        *(f"p{n % 3 and n}" for n in range(600)),
    ]
    rows = [(900 - i, None, text) for i, text in enumerate(texts[:size])]
    create_literal_df(spark, rows, PAGES_SCHEMA).write.parquet(
        f"{tmp_path}/pages.parquet"
    )
    result_df = queries.archived_pages(spark, str(tmp_path))
    assert_matches_sql(result_df, queries.archived_pages, str(tmp_path))


def test_query_matches_sql_on_stored_pages(spark, larger_dir):
    result_df = queries.archived_pages(spark, larger_dir)
    assert_matches_sql(result_df, queries.archived_pages, larger_dir)
