"""Write web pages to WARC archives, storing duplicate payloads as revisit records."""

import base64
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortwatch.errors import StoreError
from cohortwatch.functions.text import column_named
from cohortwatch.llm.frames import limit_arrow_batches, materialise, sanitise_text
from cohortwatch.llm.shared_files import locate
from cohortwatch.llm.warc_format import encode_record, encode_http_headers
from cohortwatch.operators.joins import skew_lookup_join
from cohortwatch.sources.storage import list_names, qualify_path, write_text

MAX_ARCHIVE_BYTES = 1 << 30

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_URI_SAFE_CHARS = "%/:?#[]@!$&'()*+,;="


def extract_page_id(record_id: Column) -> Column:
    """Extract the page id from a record id generated by ``write_archives``, or null otherwise."""
    return F.regexp_extract(record_id, r"^<urn:page:(-?\d+):", 1).try_cast("bigint")


def _build_record_id(page: dict, digest: str) -> str:
    return f"<urn:page:{'' if page['id'] is None else page['id']}:{digest}>"


def _build_target_uri(page: dict) -> str:
    return quote(page["url"], safe=_URI_SAFE_CHARS) or "about:blank"


def _encode_row(row: dict, date: str, content_type: str, compress: bool) -> bytes:
    digest = base64.b32encode(row["digest"]).decode()
    headers = {
        "WARC-Type": "revisit" if row["original"] else "response",
        "WARC-Record-ID": _build_record_id(row["page"], digest),
        "WARC-Date": date,
        "WARC-Target-URI": _build_target_uri(row["page"]),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http;msgtype=response",
    }
    if row["original"]:
        headers |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _build_record_id(row["original"], digest),
            "WARC-Refers-To-Target-URI": _build_target_uri(row["original"]),
            "WARC-Refers-To-Date": date,
        }
    block = encode_http_headers(content_type, row["size"]) + (row["payload"] or b"")
    return encode_record(headers, block, compress)


def _write_partition(
    records: Iterator[bytes], folder: str, suffix: str, max_bytes: int
) -> int:
    """Write a partition's records to numbered archives and return the record count.

    Each archive is written to a hidden temporary file and then moved into place, so a failed task
    attempt leaves no partial archive visible, and a retry overwrites the earlier attempt's output.
    """
    filesystem, root = locate(folder)
    filesystem.create_dir(root)
    record_count = 0
    for file_index, first_record in enumerate(records):
        temp_path = f"{root}/.{uuid.uuid4().hex}.open"
        size = 0
        with filesystem.open_output_stream(
            temp_path, compression=None, buffer_size=1 << 20
        ) as archive:
            for record in chain([first_record], records):
                archive.write(record)
                record_count, size = record_count + 1, size + len(record)
                if size >= max_bytes:
                    break
        filename = (
            f"part-{TaskContext.get().partitionId():05d}-{file_index:03d}{suffix}"
        )
        filesystem.move(temp_path, f"{root}/{filename}")
    return record_count


def _deduplicate_payloads(pages: DataFrame) -> DataFrame:
    """Return responses with their payload and revisits with a reference to the ``original`` page.

    Duplicates are detected by digest alone. Payloads are only joined by page, so a frequently
    repeated payload does not become a hot key.
    """
    digests = materialise(pages.drop("payload"), "warc-digests")
    originals = (
        digests.groupBy("digest")
        .agg(F.min("page").alias("original"), F.count("*").alias("copies"))
        .filter(F.col("copies") > 1)
        .drop("copies")
    )
    duplicates = skew_lookup_join(digests, originals, ["digest"], ["page"], "inner")
    revisits = materialise(
        duplicates.filter(~F.equal_null("page.id", "original.id")), "warc-revisits"
    )

    join_key = F.struct("page.id", "digest").alias("identity")
    responses = pages.select("*", join_key).join(
        revisits.select(join_key), "identity", "left_anti"
    )
    return responses.drop("identity").unionByName(revisits, allowMissingColumns=True)


def write_archives(
    pages: DataFrame,
    folder: str,
    id_column: str = "page_id",
    url_column: str = "url",
    payload_column: str = "html",
    content_type: str = "text/html; charset=utf-8",
    captured_at: datetime | None = None,
    compress: bool = True,
    archive_bytes: int = MAX_ARCHIVE_BYTES,
) -> int:
    """Write one WARC record per row to a new or empty shared folder and return the record count.

    Among pages with identical payloads, the one with the lowest id is written as a response and the
    rest as revisits of it. Null ids sort last. The payload may be text or binary; null is written
    as empty. A null or empty URL becomes 'about:blank', and characters not allowed in a URI are
    percent-encoded. Duplicate rows produce duplicate records. Other columns are ignored. The
    ``_SUCCESS`` marker is written last.
    """
    spark = pages.sparkSession
    if list_names(spark, folder):
        raise StoreError(f"{folder} is not empty; archives are never overwritten")
    output_dir = qualify_path(spark, folder)
    suffix = ".warc.gz" if compress else ".warc"
    date = (
        f"{(captured_at or datetime.now()).astimezone(timezone.utc):%Y-%m-%dT%H:%M:%SZ}"
    )

    def write_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(batch.to_pylist() for batch in batches)
        records = (_encode_row(row, date, content_type, compress) for row in rows)
        yield pa.record_batch(
            {"n": [_write_partition(records, output_dir, suffix, archive_bytes)]}
        )

    page_id = column_named(id_column).cast("bigint")
    payload = F.coalesce(column_named(payload_column).cast("binary"), F.lit(b""))
    hashed = pages.select(
        F.struct(
            page_id.isNull().alias("unnamed"),
            page_id.alias("id"),
            sanitise_text(url_column).alias("url"),
        ).alias("page"),
        F.unhex(F.sha1(payload)).alias("digest"),
        F.length(payload).alias("size"),
        payload.alias("payload"),
    )
    limit_arrow_batches(spark)
    (total,) = (
        _deduplicate_payloads(hashed)
        .mapInArrow(write_batches, "n bigint")
        .agg(F.sum("n"))
        .first()
    )
    write_text(spark, f"{folder}/_SUCCESS", "")
    return total or 0
