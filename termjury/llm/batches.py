"""Utilities for vectorized processing of DataFrame partitions in size-bounded Arrow batches."""

import itertools
import math
import sys
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from termjury.functions.common import null_to_empty

Batches = Iterator[pa.RecordBatch]
Records = Iterator[dict]

# Replaces Spark's 64 MB Arrow batch size, since both the JVM and Python hold each batch in memory.
BATCH_BYTES = 3 << 20
_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

# Small enough that the arrays derived from one chunk of text fit in the CPU cache.
CHUNK_BYTES = 1 << 19
COUNT_BUFFER_SIZE = 5_000_000

# Partial sums are shuffled in slices of SLICE_SIZE elements and merged FAN_IN partitions at a time.
SLICE_SIZE = 2_048
FAN_IN = 1_024

_SLICE_SCHEMA = "sender int, slice int, numbers binary"


def configure_arrow_batch_size(df: DataFrame) -> DataFrame:
    """Set the session's Arrow batch size unless already configured, and return ``df`` unchanged."""
    conf = df.sparkSession.conf
    if conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        conf.set(_BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)
    return df


def release_memory() -> None:
    """Release unused Arrow pool memory, since Python workers are reused across tasks."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def select_texts(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and ``text`` to avoid name collisions; null text becomes empty."""
    columns = col("doc_id").cast("long"), null_to_empty("text").alias("text")
    return configure_arrow_batch_size(docs.select(*columns))


def portions(
    batches: Iterable[pa.RecordBatch], column: str = "text", size: int = CHUNK_BYTES
) -> Batches:
    """Split batches between rows into chunks of ~``size`` bytes (or list items) of ``column``."""
    for batch in batches:
        values = batch[column]
        length_fn = (
            pc.list_value_length
            if pa.types.is_nested(values.type)
            else pc.binary_length
        )
        # A fixed per-row overhead caps the row count when texts are very short.
        row_sizes = length_fn(values).fill_null(0).to_numpy() + 64
        bounds = find_run_boundaries(np.cumsum(row_sizes, dtype=np.int64) // size)
        yield from (
            batch[start:stop] for start, stop in itertools.pairwise(bounds) if stop
        )
    release_memory()


def rebatch_by_group(batches: Iterable[pa.RecordBatch], keys: Sequence[str]) -> Batches:
    """Rebatch input sorted by ``keys`` so that no group spans batches. Groups must be small."""
    pending = None
    for batch in batches:
        batch = batch if pending is None else pa.concat_batches([pending, batch])
        last_group_start = find_run_boundaries(
            *(batch[key].to_numpy() for key in keys)
        )[-2]
        if last_group_start:
            yield batch.slice(0, last_group_start)
        pending = batch.slice(last_group_start)
    if pending is not None:
        yield pending


def find_run_boundaries(*keys: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal keys, followed by the final end offset."""
    changes = np.any([key[1:] != key[:-1] for key in keys], axis=0)
    return np.concatenate([[0], np.flatnonzero(changes) + 1, [len(keys[0])]])


def iter_value_counts(
    arrays: Iterable[np.ndarray],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield distinct values and their counts per buffer of about ``COUNT_BUFFER_SIZE`` values."""
    buffer, size = [], 0
    for values in arrays:
        buffer.append(values)
        size += len(values)
        if size >= COUNT_BUFFER_SIZE:
            yield np.unique(np.concatenate(buffer), return_counts=True)
            buffer, size = [], 0
    if size:
        yield np.unique(np.concatenate(buffer), return_counts=True)


def map_records(
    df: DataFrame, func: Callable[[Records], Records], schema: str
) -> DataFrame:
    """Stream each partition through ``func`` as dictionaries, for steps that perform file I/O."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(batches: Batches) -> Batches:
        slices = (
            batch.slice(i, 128) for batch in batches for i in range(0, len(batch), 128)
        )
        buffer, size = [], 0
        for record in func(record for chunk in slices for record in chunk.to_pylist()):
            buffer.append(record)
            size += sum(map(sys.getsizeof, record.values()))
            if size >= CHUNK_BYTES:
                yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
                buffer, size = [], 0
        if buffer:
            yield pa.RecordBatch.from_pylist(buffer, arrow_schema)

    return configure_arrow_batch_size(df).mapInArrow(process_partition, schema)


def sum_arrays(
    df: DataFrame,
    partial_sum: Callable[[Batches], np.ndarray],
    shape: tuple[int, ...],
    dtype: type = np.int64,
) -> np.ndarray:
    """Sum the arrays that ``partial_sum`` computes per partition; return zeros for empty input.

    Executors run a two-level tree aggregation over array slices, so the driver receives one array
    of ``shape`` regardless of the number of partitions.
    """

    def compute_partial_sums(batches: Batches) -> Batches:
        if (first := next(batches, None)) is not None:
            flat = (
                partial_sum(itertools.chain([first], batches))
                .astype(dtype, copy=False)
                .ravel()
            )
            split_points = range(SLICE_SIZE, len(flat), SLICE_SIZE)
            yield from serialize_slices(dict(enumerate(np.split(flat, split_points))))

    def merge_slices(batches: Batches) -> Batches:
        sums = {}
        for batch in batches:
            for index, packed in zip(
                batch["slice"].to_pylist(), batch["numbers"], strict=True
            ):
                sums[index] = sums.get(index, False) + np.frombuffer(
                    packed.as_buffer(), dtype
                )
        yield from serialize_slices(sums)

    def serialize_slices(sums: dict[int, np.ndarray]) -> Batches:
        if nonzero := {
            index: part.tobytes() for index, part in sums.items() if part.any()
        }:
            group_ids = np.full(
                len(nonzero), TaskContext.get().partitionId() // FAN_IN, np.int32
            )
            columns = [
                group_ids,
                np.fromiter(nonzero, np.int32),
                list(nonzero.values()),
            ]
            yield pa.record_batch(columns, ["sender", "slice", "numbers"])

    sums_df = df.mapInArrow(compute_partial_sums, _SLICE_SCHEMA)
    for keys in (["sender", "slice"], ["slice"]):
        sums_df = sums_df.repartition(*keys).mapInArrow(merge_slices, _SLICE_SCHEMA)
    total = np.zeros(math.prod(shape), dtype)
    for row in sums_df.collect():
        total[row.slice * SLICE_SIZE :][:SLICE_SIZE] = np.frombuffer(row.numbers, dtype)
    return total.reshape(shape)
