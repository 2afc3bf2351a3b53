"""Write WARC 1.1 archives on the executors and read them back by byte range.

Each record is a separate gzip member, so it can be read without the rest of its file.
"""

import base64
import hashlib
import string
import uuid
from collections.abc import Mapping
from datetime import UTC, datetime
from urllib.parse import quote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, length, lit, shiftright, struct, when

from termjury.functions.common import null_to_empty
from termjury.llm.batches import Records, map_records
from termjury.llm.members import LOCATION_TYPE, MemberReader, MemberWriter
from termjury.operators.skew import shuffle_partitions, spread_join
from termjury.sources import files
from termjury.sources.scratch import materialize

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def write_archives(
    pages_df: DataFrame,
    output_dir: str,
    *,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 1_000,
    file_bytes: int = 1 << 30,
) -> DataFrame:
    """Write a WARC record per row of ``page_id``, ``url`` and ``html``; return the capture index.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest
    id is stored as a response and the others as revisits of it. A null ``html`` is an empty
    payload, a null id sorts lowest, and a missing ``url`` is recorded as "about:blank". Duplicate
    rows each get a record, and extra columns are ignored. Files roll over after ``file_bytes``.

    A capture has ``page_id``, ``url``, ``captured_at``, ``payload_digest``, its record's location
    in ``place`` and, for a revisit, the response's location in ``original``. ``read_records`` uses
    both locations. A rerun task writes new files, and only those from the attempt Spark accepts
    are indexed, so the capture index is the source of truth rather than the directory listing.
    """
    output_dir = files.qualify_path(pages_df.sparkSession, output_dir)
    warc_date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    payload = null_to_empty("html").cast("binary")
    pages_df = pages_df.select(
        col("page_id").cast("long"),
        col("url").cast("string"),
        payload.alias("payload"),
        F.sha1(payload).alias("payload_digest"),
    )
    duplicates_df = (
        pages_df.filter(length("payload") >= min_revisit_bytes)
        .groupBy("payload_digest")
        .agg(
            F.max(struct("page_id", "url")).alias("response"),
            count("*").alias("copies"),
        )
        .filter("copies > 1")
        .drop("copies")
    )

    def write_partition(rows: Records) -> Records:
        with MemberWriter(output_dir, ".warc.gz", file_bytes) as writer:
            for page in rows:
                response = page["response"]
                is_revisit = (
                    response is not None and response["page_id"] != page["page_id"]
                )
                yield {
                    **{key: page[key] for key in ("page_id", "url", "payload_digest")},
                    "place": writer.add(
                        _serialize_record(
                            page, response if is_revisit else None, warc_date
                        )
                    ),
                    "revisits": is_revisit if response else None,
                }

    captures_df = map_records(
        spread_join(
            pages_df,
            materialize(duplicates_df, "repeated_payloads"),
            ["payload_digest"],
            "left",
        ),
        write_partition,
        f"page_id long, url string, payload_digest string, place {LOCATION_TYPE}, revisits boolean",
    )
    captures_df = materialize(captures_df, "captures")
    originals_df = (
        captures_df.filter(~col("revisits"))
        .groupBy("payload_digest")
        .agg(F.min("place").alias("at"))
    )
    return spread_join(captures_df, originals_df, ["payload_digest"], "left").select(
        "page_id",
        "url",
        lit(warc_date).alias("captured_at"),
        "payload_digest",
        "place",
        when(col("revisits"), col("at")).alias("original"),
    )


def read_records(captures_df: DataFrame) -> DataFrame:
    """Return ``page_id``, ``url``, ``record_type``, ``refers_to`` and ``payload`` per capture.

    Everything except ``url`` is read from the archives. A revisit resolves to its original
    response's payload, with that page id in ``refers_to``. A digest mismatch raises an error.
    """

    def read_partition(rows: Records) -> Records:
        with MemberReader() as reader:
            for capture in rows:
                headers, payload = _parse_record(reader.read(**capture["place"]))
                original_headers = {}
                if headers["WARC-Type"] == "revisit":
                    original_headers, payload = _parse_record(
                        reader.read(**capture["original"])
                    )
                if (
                    _format_digest(hashlib.sha1(payload).digest())
                    != headers["WARC-Payload-Digest"]
                ):
                    raise ValueError(
                        f"The payload of the record at {capture['place']} is damaged."
                    )
                yield {
                    "page_id": _page_id(headers),
                    "url": capture["url"],
                    "record_type": headers["WARC-Type"],
                    "refers_to": _page_id(original_headers),
                    "payload": payload,
                }

    # Partition by file and 64 KB offset range so that one task reads nearby records sequentially.
    partition_keys = [col("place.file"), shiftright("place.offset", 16)]
    sorted_df = (
        captures_df.select("url", "place", "original")
        .repartition(shuffle_partitions(captures_df.sparkSession), *partition_keys)
        .sortWithinPartitions("place")
    )
    schema = (
        "page_id long, url string, record_type string, refers_to long, payload binary"
    )
    return map_records(sorted_df, read_partition, schema)


def _serialize_record(page: Mapping, original: Mapping | None, warc_date: str) -> bytes:
    digest = page["payload_digest"]
    block = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % len(page["payload"])
    )
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(page, digest, warc_date),
        "WARC-Date": warc_date,
        "WARC-Target-URI": _escape_target_uri(page["url"]),
        "WARC-Payload-Digest": _format_digest(bytes.fromhex(digest)),
        "Page-ID": page["page_id"],
    }
    if original:
        headers["WARC-Profile"] = REVISIT_PROFILE
        headers["WARC-Refers-To"] = _record_id(original, digest, warc_date)
        headers["WARC-Refers-To-Target-URI"] = _escape_target_uri(original["url"])
        headers["WARC-Refers-To-Date"] = warc_date
    else:
        block += page["payload"]
    headers["Content-Type"] = "application/http; msgtype=response"
    headers["Content-Length"] = len(block)
    header_lines = "".join(
        f"{name}: {value}\r\n" for name, value in headers.items() if value is not None
    )
    return b"WARC/1.1\r\n%b\r\n%b\r\n\r\n" % (header_lines.encode(), block)


def _parse_record(record: bytes) -> tuple[dict[str, str], bytes]:
    raw_headers, _, body = record.partition(b"\r\n\r\n")
    headers = dict(
        line.split(": ", 1) for line in raw_headers.decode().split("\r\n")[1:]
    )
    return headers, body[: int(headers["Content-Length"])].partition(b"\r\n\r\n")[2]


def _record_id(page: Mapping, digest: str, warc_date: str) -> str:
    name = f"{page['page_id']} {page['url']} {digest} {warc_date}"
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _escape_target_uri(url: str | None) -> str:
    """Percent-encode whitespace and non-ASCII characters so the URL stays on one header line."""
    return quote(url or "about:blank", safe=string.punctuation)


def _format_digest(sha1: bytes) -> str:
    return f"sha1:{base64.b32encode(sha1).decode()}"


def _page_id(headers: Mapping[str, str]) -> int | None:
    return int(headers["Page-ID"]) if "Page-ID" in headers else None
