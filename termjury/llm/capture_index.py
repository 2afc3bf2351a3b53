"""A two-level index from URLs to archive records.

Captures are sorted by a reversed-host key, which keeps a site's pages adjacent, and stored in
compressed blocks of lines. Each shard ends with a sparse block index that has one entry per block.
A lookup binary-searches the shards' key ranges, then the block index, and reads only the blocks
that may contain the requested keys.
"""

import bisect
import functools
import itertools
import json
from dataclasses import dataclass
from operator import itemgetter

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    reverse,
    rtrim,
    sort_array,
    split,
    struct,
    to_json,
    trim,
)

from termjury.functions.common import let, null_to_empty
from termjury.llm.batches import Records, map_records
from termjury.llm.members import LOCATION_TYPE, MemberReader, MemberWriter
from termjury.operators.skew import shuffle_partitions
from termjury.sources import files

_CAPTURE_SCHEMA = (
    "page_id long, url string, captured_at string, payload_digest string, "
    f"place {LOCATION_TYPE}, original {LOCATION_TYPE}"
)
_RANGE_SCHEMA = f"first string, last string, place {LOCATION_TYPE}"
_URL_PATTERN = (
    r"(?s)^(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#@]*@)?(?:www\d*\.)?"
    r"(\[[^\]]*\]|[^/?#:]*)(?::(?:80|443)(?!\d))?([^/?#]*)/?([^?#]*)\??([^#]*)"
)
_MAX_UNICODE_CHAR = "\U0010ffff"


def url_key(url: Column | str) -> Column:
    """The sort key of an address: "com,example)/a?x=1&y=2" for "https://www.Example.com/a?y=2&x=1".

    Case, scheme, user, "www", default ports, the order of parameters and the fragment make no
    difference. Any text has a key, and null has that of the empty text.
    """

    def build_key(clean_url: Column) -> Column:
        host, port, path, query = (
            regexp_extract(clean_url, _URL_PATTERN, group) for group in (1, 2, 3, 4)
        )
        sorted_query = array_join(sort_array(split(query, "&")), "&")
        reversed_host = array_join(reverse(split(host, r"\.")), ",")
        return rtrim(
            concat(reversed_host, port, lit(")/"), path, lit("?"), sorted_query),
            lit("?"),
        )

    return let(
        regexp_replace(lower(trim(null_to_empty(url))), r"[\x00-\x20]", "%20"),
        build_key,
    )


@dataclass(frozen=True)
class CaptureIndex:
    """A persisted index. ``shards`` holds each shard's key range and block index location."""

    shards: list[dict]

    @classmethod
    def build(
        cls, captures: DataFrame, index_dir: str, *, block_lines: int = 512
    ) -> "CaptureIndex":
        """Index the output of ``write_archives`` into the new directory ``index_dir``.

        Writes one shard per shuffle partition. Record locations break ties between equal keys, so
        the captures of a skewed host, or even a single URL, can span multiple shards.
        """
        spark = captures.sparkSession
        index_dir = files.qualify_path(spark, index_dir)

        def write_shard(rows: Records) -> Records:
            block_index = []
            with MemberWriter(f"{index_dir}/blocks", ".cdx.gz") as writer:
                for block in itertools.batched(rows, block_lines):
                    lines = "".join(f"{row['key']} {row['capture']}\n" for row in block)
                    location = writer.add(lines.encode())
                    block_index.append(
                        _make_key_range(block[0]["key"], block[-1]["key"], location)
                    )
                if not block_index:
                    return
                location = writer.add(json.dumps(block_index).encode())
            yield _make_key_range(
                block_index[0]["first"], block_index[-1]["last"], location
            )

        fields = [
            "place",
            "original",
            "page_id",
            "url",
            "captured_at",
            "payload_digest",
        ]
        sorted_df = (
            captures.select(url_key("url").alias("key"), to_json(struct(*fields)))
            .toDF("key", "capture")
            .repartitionByRange(shuffle_partitions(spark), "key", "capture")
            .sortWithinPartitions("key", "capture")
        )
        map_records(sorted_df, write_shard, _RANGE_SCHEMA).write.parquet(
            f"{index_dir}/shards"
        )
        return cls.open(spark, index_dir)

    @classmethod
    def open(cls, spark: SparkSession, index_dir: str) -> "CaptureIndex":
        """Load the index that ``build`` wrote to ``index_dir``."""
        rows = spark.read.schema(_RANGE_SCHEMA).parquet(f"{index_dir}/shards").collect()
        return cls(
            sorted((row.asDict(True) for row in rows), key=itemgetter("first", "last"))
        )

    def find(self, urls: DataFrame) -> DataFrame:
        """Return all captures that match the key of any ``url``. Lookup keys are deduplicated."""
        keys_df = urls.select(url_key("url").alias("first")).distinct()
        return self._between(keys_df.withColumn("last", col("first")))

    def find_under(self, urls: DataFrame) -> DataFrame:
        """For each distinct ``url`` key, return all captures with that key as a prefix."""
        keys_df = urls.select(url_key("url").alias("first")).distinct()
        return self._between(
            keys_df.withColumn("last", concat("first", lit(_MAX_UNICODE_CHAR)))
        )

    def _between(self, ranges_df: DataFrame) -> DataFrame:
        shards = self.shards

        def find_blocks(ranges: Records) -> Records:
            with MemberReader() as reader:
                read_index = functools.lru_cache(2)(
                    lambda **location: json.loads(reader.read(**location))
                )
                for bounds in ranges:
                    for shard in _find_overlapping_ranges(shards, **bounds):
                        for block in _find_overlapping_ranges(
                            read_index(**shard["place"]), **bounds
                        ):
                            yield {**bounds, "place": block["place"]}

        def search_blocks(ranges: Records) -> Records:
            with MemberReader() as reader:
                for location, lookups in itertools.groupby(ranges, itemgetter("place")):
                    lines = reader.read(**location).decode().split("\n")[:-1]
                    keys, captures = zip(
                        *(line.split(" ", 1) for line in lines), strict=True
                    )
                    for lookup in lookups:
                        start = bisect.bisect_left(keys, lookup["first"])
                        stop = bisect.bisect_right(keys, lookup["last"])
                        yield from map(json.loads, captures[start:stop])

        # Sort by key to avoid rereading block indexes, then partition by block so that each block
        # is read once, by a single task.
        n_partitions = shuffle_partitions(ranges_df.sparkSession)
        sorted_df = ranges_df.repartitionByRange(
            n_partitions, "first"
        ).sortWithinPartitions("first")
        blocks_df = map_records(sorted_df, find_blocks, _RANGE_SCHEMA)
        by_block_df = blocks_df.repartition(n_partitions, "place").sortWithinPartitions(
            "place"
        )
        return map_records(by_block_df, search_blocks, _CAPTURE_SCHEMA)


def _make_key_range(first: str, last: str, location: dict) -> dict:
    return {"first": first, "last": last, "place": location}


def _find_overlapping_ranges(ranges: list[dict], first: str, last: str) -> list[dict]:
    start = bisect.bisect_left(ranges, first, key=itemgetter("last"))
    return ranges[start : bisect.bisect_right(ranges, last, key=itemgetter("first"))]
