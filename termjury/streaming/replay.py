"""Replay a stored table as a stream, to backfill history or to test a streaming job."""

import math
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from termjury.operators.skew import shuffle_partitions
from termjury.sources.scratch import scratch_path
from termjury.streaming.sinks import StreamRun

# Limits the rows reprocessed after a failure. Large tables get more batches than requested.
MAX_ROWS_PER_BATCH = 200_000_000

_MIN_FILES_PER_BATCH = 4
_ROWS_PER_STATE_PARTITION = 250_000


def replay(df: DataFrame, batches: int = 3) -> tuple[DataFrame, StreamRun]:
    """Return a stream of all rows, unchanged and unordered, and a ``StreamRun`` sized for it.

    Streams cannot coalesce small partitions at runtime, so small tables get fewer partitions.
    """
    spark = df.sparkSession
    staging_path = scratch_path(spark, "inbox")
    n_rows = df.count()
    batches = max(batches, math.ceil(n_rows / MAX_ROWS_PER_BATCH))
    rows_per_file = math.ceil(n_rows / batches / _MIN_FILES_PER_BATCH)
    df.write.option("maxRecordsPerFile", rows_per_file).parquet(staging_path)
    n_files = len(spark.read.schema(df.schema).parquet(staging_path).inputFiles())
    reader = spark.readStream.schema(df.schema)
    stream = reader.option("maxFilesPerTrigger", math.ceil(n_files / batches)).parquet(
        staging_path
    )
    target_partitions = max(
        spark.sparkContext.defaultParallelism, n_rows // _ROWS_PER_STATE_PARTITION
    )
    partitions = min(target_partitions, shuffle_partitions(spark))
    return stream, StreamRun(scratch_path(spark, "checkpoint"), partitions=partitions)


def replay_in_order(
    df: DataFrame, column: str, batches: int = 3
) -> Iterator[DataFrame]:
    """Stage the rows in ascending ranges of a numeric column, yielding the stream after each.

    The file source orders files only by modification time. To preserve order, the caller must
    process each range before requesting the next.
    """
    spark = df.sparkSession
    staging_path = scratch_path(spark, "inbox")
    boundaries = df.approxQuantile(
        column, [i / batches for i in range(1, batches)], 0.01
    )
    range_index = sum(
        ((col(column) > boundary).cast("int") for boundary in boundaries), lit(0)
    )
    for index in range(len(boundaries) + 1):
        df.filter(range_index == index).write.mode("append").parquet(staging_path)
        yield spark.readStream.schema(df.schema).parquet(staging_path)
