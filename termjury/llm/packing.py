"""Pack arrays into binary values for shuffles, avoiding per-element overhead in Spark."""

import itertools
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from termjury.llm.batches import Batches, release_memory, find_run_boundaries
from termjury.operators.skew import shuffle_partitions

_BUCKETS_PER_TASK = 4
_ITEMS_PER_CHUNK = 1_500_000
_ITEMS_PER_BATCH = 200_000


def pack_array(items: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Pack each slice ``items[bounds[i]:bounds[i + 1]]`` into one binary value."""
    offsets = pa.array(np.asarray(bounds) * items.itemsize, pa.int32()).buffers()[1]
    buffers = [None, offsets, pa.py_buffer(np.ascontiguousarray(items))]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)


def unpack_column(
    batches: Iterable[pa.RecordBatch], name: str, dtype: type = np.int64
) -> np.ndarray:
    """Unpack a binary column from all batches into one flat array."""
    values = (
        value
        for batch in batches
        for value in batch[name].to_numpy(zero_copy_only=False)
    )
    return np.frombuffer(b"".join(values), dtype)


def packed_sizes(column: pa.Array, dtype: type = np.int64) -> np.ndarray:
    """Return the number of items in each value of a packed column."""
    return pc.binary_length(column).to_numpy() // np.dtype(dtype).itemsize


def coalesce_arrays(
    chunks: Iterable[tuple[np.ndarray, ...]],
) -> Iterator[list[np.ndarray]]:
    """Concatenate tuples of equal-length arrays into chunks of about 1-2 million items."""
    buffer, buffered_items = [], 0
    for chunk in chunks:
        buffer.append(chunk)
        buffered_items += len(chunk[0])
        if buffered_items >= _ITEMS_PER_CHUNK:
            yield [*map(np.concatenate, zip(*buffer, strict=True))]
            buffer, buffered_items = [], 0
    if buffered_items:
        yield [*map(np.concatenate, zip(*buffer, strict=True))]
    release_memory()


def bucket_count(table: DataFrame, n_words: int, words_per_bucket: int) -> int:
    """Return the bucket count for about ``words_per_bucket`` words each, or more to use all tasks."""
    return max(
        n_words // words_per_bucket + 1,
        _BUCKETS_PER_TASK * shuffle_partitions(table.sparkSession),
    )


def partition_by_hash(n_buckets: int, **columns: np.ndarray) -> Batches:
    """Partition all columns by the hash in ``words``, emitting one packed row per ``bucket``."""
    bucket_ids = columns["words"] % n_buckets
    order = bucket_ids.astype(np.min_scalar_type(n_buckets)).argsort(kind="stable")
    bounds = find_run_boundaries(bucket_ids[order])
    packed_columns = {
        name: pack_array(items[order], bounds) for name, items in columns.items()
    }
    batch = pa.record_batch(
        {"bucket": bucket_ids[order[bounds[:-1]]], **packed_columns}
    )
    for start, stop in itertools.pairwise(
        find_run_boundaries(bounds[:-1] // _ITEMS_PER_BATCH)
    ):
        yield batch[start:stop]


def cogroup_by_key(build_df: DataFrame, stream_df: DataFrame, key: str) -> DataFrame:
    """Co-partition and sort both DataFrames by ``key`` for ``read_groups``, build side first."""
    build_df = build_df.withColumn("follows", lit(False))
    stream_df = stream_df.withColumn("follows", lit(True))
    combined_df = build_df.unionByName(stream_df, allowMissingColumns=True)
    combined_df = combined_df.repartition(
        shuffle_partitions(combined_df.sparkSession), key
    )
    return combined_df.sortWithinPartitions(key, "follows")


def read_groups(
    batches: Batches, key: str
) -> Iterator[tuple[list[pa.RecordBatch], Batches]]:
    """Yield each key's build-side batches, which must fit in memory, and its stream-side iterator."""
    runs = (
        batch[start:stop]
        for batch in batches
        for start, stop in itertools.pairwise(
            find_run_boundaries(np.asarray(batch[key]), np.asarray(batch["follows"]))
        )
    )
    for _, group in itertools.groupby(runs, lambda run: run[key][0].as_py()):
        build_batches, stream_batches = [], iter(())
        for run in group:
            if run["follows"][0].as_py():
                stream_batches = itertools.chain([run], group)
                break
            build_batches.append(run)
        yield build_batches, stream_batches
