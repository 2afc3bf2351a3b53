"""Look up the words of many rows in a table of any size, without exploding to one row per word.

Adjacent rows are grouped into blocks. Each block's distinct words are hash-partitioned into one
array per table bucket, and the lookup results are cogrouped with the block's rows. A task holds
one table bucket or one block's results at a time, and each word is looked up once per block
regardless of its frequency.
"""

import itertools
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from termjury.llm.batches import Batches, find_run_boundaries
from termjury.llm.packing import (
    bucket_count,
    cogroup_by_key,
    partition_by_hash,
    pack_array,
    packed_sizes,
    coalesce_arrays,
    read_groups,
    unpack_column,
)
from termjury.llm.words import sizes_to_offsets, distinct
from termjury.sources.scratch import materialize

WORDS_PER_BLOCK = 1 << 18
WORDS_PER_BUCKET = 1 << 16


def lookup_words(
    source: DataFrame,
    transform: Callable[[Batches], Batches],
    schema: str,
    table: DataFrame,
    n_words: int,
) -> DataFrame:
    """Return the transformed ``source`` rows cogrouped with their lookup results, for ``read_values``.

    ``transform`` maps ``source`` to rows of ``schema`` with packed hashes in ``words``. ``table``
    has up to ``n_words`` distinct hashes in its first column and their integer values in its second.
    """
    n_buckets = bucket_count(table, n_words, WORDS_PER_BUCKET)
    block_size = WORDS_PER_BLOCK

    def assign_block_ids(batches: Batches) -> Batches:
        first_block_id = TaskContext.get().partitionId() << 32
        base_offset = 0
        for batch in transform(batches):
            offsets = base_offset + sizes_to_offsets(packed_sizes(batch["words"]) + 1)
            yield batch.append_column(
                "block", pa.array(first_block_id + offsets[:-1] // block_size)
            )
            base_offset = offsets[-1]

    def partition_table(batches: Batches) -> Batches:
        for words, values in coalesce_arrays(
            (batch[0].to_numpy(), batch[1].to_numpy()) for batch in batches
        ):
            yield from partition_by_hash(
                n_buckets, words=words, values=values.astype(np.int64)
            )

    def build_requests(batches: Batches) -> Batches:
        for words, block_ids in coalesce_arrays(map(_words_and_blocks, batches)):
            for start, stop in itertools.pairwise(find_run_boundaries(block_ids)):
                for batch in partition_by_hash(
                    n_buckets, words=distinct(words[start:stop])
                ):
                    yield batch.append_column(
                        "block", pa.array(np.full(len(batch), block_ids[start]))
                    )

    def resolve_requests(batches: Batches) -> Batches:
        for table_batches, request_batches in read_groups(batches, "bucket"):
            index = pd.Index(unpack_column(table_batches, "words"))
            values = unpack_column(table_batches, "values")
            for batch in request_batches:
                words = unpack_column([batch], "words")
                positions = index.get_indexer(words)
                found = positions >= 0
                offsets = sizes_to_offsets(found)[
                    sizes_to_offsets(packed_sizes(batch["words"]))
                ]
                columns = pack_array(words[found], offsets), pack_array(
                    values[positions[found]], offsets
                )
                yield pa.record_batch(
                    [batch["block"], *columns], ["block", "words", "values"]
                )

    blocks_df = materialize(
        source.mapInArrow(assign_block_ids, f"{schema}, block long"), "word_blocks"
    )
    buckets_df = table.mapInArrow(
        partition_table, "bucket long, words binary, values binary"
    )
    requests_df = blocks_df.select("words", "block").mapInArrow(
        build_requests, "bucket long, words binary, block long"
    )
    cogrouped_df = cogroup_by_key(buckets_df, requests_df, "bucket")
    return cogroup_by_key(
        cogrouped_df.mapInArrow(
            resolve_requests, "block long, words binary, values binary"
        ),
        blocks_df,
        "block",
    )


def read_values(
    batches: Batches, default: int
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield each batch with a flat array of its words' values, using ``default`` for unmatched words."""
    for result_batches, block_batches in read_groups(batches, "block"):
        value_by_word = pd.Series(
            unpack_column(result_batches, "values"),
            unpack_column(result_batches, "words"),
        )
        # Deduplicate: a block read in several chunks may have requested a word more than once.
        if not value_by_word.index.is_unique:
            value_by_word = value_by_word[~value_by_word.index.duplicated()]
        values = np.append(value_by_word.to_numpy(), default)
        for batch in block_batches:
            yield batch, values[
                value_by_word.index.get_indexer(unpack_column([batch], "words"))
            ]


def _words_and_blocks(rows: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    return unpack_column([rows], "words"), rows["block"].to_numpy().repeat(
        packed_sizes(rows["words"])
    )
