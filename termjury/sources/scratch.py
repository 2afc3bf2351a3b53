"""Materialize intermediate results to storage shared by all executors."""

import functools
import tempfile
import uuid
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession


def unique_name(prefix: str) -> str:
    """Return a folder or table name that is unique across runs."""
    return f"{prefix}_{uuid.uuid4().hex}"


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """A fresh path in this application's part of ``spark.checkpoint.dir``."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        root = Path(_local_temp_dir().name).as_uri()
    return f"{root.rstrip('/')}/termjury-{sc.applicationId}/{unique_name(prefix)}"


def compressed_writer(df: DataFrame) -> DataFrameWriter:
    """Return a writer using the session's codec if set, else zstd, which suits long repeated text."""
    codec = df.sparkSession.conf.get("spark.sql.parquet.compression.codec", None)
    return df.write.option("compression", codec or "zstd")


def materialize(
    df: DataFrame, prefix: str, spark: SparkSession | None = None
) -> DataFrame:
    """Write ``df`` to shared scratch storage and read it back, using ``spark`` if given.

    Unlike a cache, the copy survives executor loss, so recovery never repeats a paid model call.
    It also truncates the lineage and gives the optimizer accurate size statistics.
    """
    spark = spark or df.sparkSession
    path = scratch_path(spark, prefix)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_bucketed(
    df: DataFrame, prefix: str, num_buckets: int, keys: Sequence[str]
) -> DataFrame:
    """Like ``materialize``, but bucketed so that joins on ``keys`` avoid shuffling the result.

    Bucketing metadata requires a catalog, so the copy is saved as a uniquely named table.
    """
    spark = df.sparkSession
    table_name = unique_name(prefix)
    writer = (
        df.repartition(num_buckets, *keys)
        .write.bucketBy(num_buckets, *keys)
        .sortBy(*keys)
    )
    writer.saveAsTable(table_name, "parquet", path=scratch_path(spark, prefix))
    return spark.table(table_name)


@functools.cache
def _local_temp_dir() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="termjury-", ignore_cleanup_errors=True)
