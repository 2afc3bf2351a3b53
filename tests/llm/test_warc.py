"""Round-trip tests for WARC archives and the capture index. URLs and pages are synthetic."""

import gzip
import re
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.errors import PythonException

from termjury.llm.capture_index import CaptureIndex, url_key
from termjury.llm.members import MemberWriter
from termjury.llm.warc import read_records, write_archives
from tests.llm.corpus import table

PAGES_SCHEMA = pa.schema(
    {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
)

PAGE_ROWS = [
    *(
        (n, f"http://site{n % 3}.example.org/{n}", f"<p>page {n}</p>")
        for n in range(100, 250)
    ),
    *((n, "http://hot.example.com/", "é" * 500) for n in range(300, 400)),
    (None, "http://hot.example.com/copy", "é" * 500),
    (1, "http://small.example.com/a", "x" * 999),
    (2, "http://small.example.com/b", "x" * 999),
    (3, None, None),
    (4, "", ""),
    (
        5,
        "http://ü.example.com/a b\r\nWARC-Type: revisit ",
        "\r\n\r\nWARC/1.1\r\n\r\n\x00",
    ),
    (6, "http://long.example.com/", "long " * 600_000),
    *[(7, "http://twice.example.com/", "y" * 2_000)] * 2,
]


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return tmp_path_factory.mktemp("crawl") / "a 100% #1 crawl"


@pytest.fixture(scope="module")
def index(spark, folder):
    captures_df = write_archives(
        table(spark, PAGE_ROWS, PAGES_SCHEMA), f"{folder}/warc", file_bytes=10_000
    )
    CaptureIndex.build(captures_df, f"{folder}/index", block_lines=8)
    return CaptureIndex.open(spark, f"{folder}/index")


def create_urls_df(spark, *urls):
    return spark.createDataFrame([(url,) for url in urls], "url string")


def test_all_pages_round_trip_through_index(spark, index):
    records = read_records(index.find(table(spark, PAGE_ROWS, PAGES_SCHEMA))).collect()
    revisit_ids = {None, *range(300, 399)}
    expected_fields = {True: ("revisit", 399), False: ("response", None)}
    assert Counter(map(tuple, records)) == Counter(
        (page_id, url, *expected_fields[page_id in revisit_ids], (html or "").encode())
        for page_id, url, html in PAGE_ROWS
    )


def test_writes_standard_warc_files_with_deduplicated_payloads(folder, index):
    data = b"".join(
        gzip.decompress(path.read_bytes()) for path in Path(folder, "warc").iterdir()
    )
    assert data.count("é".encode() * 500) == 1
    headers = []
    while data:
        header, _, data = data.partition(b"\r\n\r\n")
        version, *lines = header.decode("ascii").split("\r\n")
        headers.append(dict(line.split(": ", 1) for line in lines))
        length = int(headers[-1]["Content-Length"])
        assert (version, data[length : length + 4]) == ("WARC/1.1", b"\r\n\r\n")
        data = data[length + 4 :]
    assert len(headers) == len(PAGE_ROWS)
    assert all(
        re.fullmatch("sha1:[A-Z2-7]{32}", header["WARC-Payload-Digest"])
        for header in headers
    )
    assert {
        header["WARC-Refers-To"]
        for header in headers
        if header["WARC-Type"] == "revisit"
    } == {
        header["WARC-Record-ID"] for header in headers if header.get("Page-ID") == "399"
    }


def test_finds_all_captures_of_hot_key_across_shards(spark, index):
    key = "com,example,hot)/"
    assert sum(shard["first"] <= key <= shard["last"] for shard in index.shards) > 1
    urls_df = create_urls_df(
        spark,
        "HTTPS://www.hot.example.com:443#top",
        "http://absent.example.com/",
        "zzz",
    )
    assert sorted(row.page_id for row in index.find(urls_df).collect()) == list(
        range(300, 400)
    )


def test_prefix_lookup_returns_all_captures_for_site(spark, index):
    captures = index.find_under(create_urls_df(spark, "site1.example.org")).collect()
    assert sorted(row.page_id for row in captures) == list(range(100, 250, 3))


def test_url_key_reverses_host_and_canonicalizes_url(spark):
    expected_keys = {
        "https://user@www.Example.com/a?y=2&x=1#top": "com,example)/a?x=1&y=2",
        "http://a.b.example.org:8080": "org,example,b,a:8080)/",
        "example.org:80/a b": "org,example)/a%20b",
        "http://[::1]:81/": "[::1]:81)/",
        None: ")/",
    }
    assert (
        dict(
            create_urls_df(spark, *expected_keys)
            .select("url", url_key("url"))
            .collect()
        )
        == expected_keys
    )


def test_payload_mismatch_raises_error(spark, index):
    other_capture = index.find(
        create_urls_df(spark, "http://small.example.com/a")
    ).first()
    revisit_df = index.find(create_urls_df(spark, "http://hot.example.com/copy"))
    mismatched_df = spark.createDataFrame(
        [(*revisit_df.first()[:-1], other_capture.place)], revisit_df.schema
    )
    with pytest.raises(PythonException, match="damaged"):
        read_records(mismatched_df).collect()


def test_failed_task_does_not_commit_files(tmp_path):
    with pytest.raises(OSError), MemberWriter(
        tmp_path.as_uri(), ".warc.gz", 1
    ) as writer:
        writer.add(b"one")
        writer.add(b"two")
        raise OSError
    assert [path.suffix for path in tmp_path.iterdir()] == [".open", ".open"]


def test_empty_crawl_returns_no_records(spark, tmp_path):
    captures_df = write_archives(table(spark, [], PAGES_SCHEMA), f"{tmp_path}/warc")
    index = CaptureIndex.build(captures_df, f"{tmp_path}/index")
    assert (
        read_records(index.find(create_urls_df(spark, "example.org"))).collect() == []
    )
