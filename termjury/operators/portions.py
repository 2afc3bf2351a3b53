"""Split a long run into portions of whole concept sets, each committed before the next starts."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from time import monotonic

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, zeroifnull

from termjury.operators.skew import running_total
from termjury.sources import files
from termjury.sources.scratch import compressed_writer, materialize, scratch_path
from termjury.sources.tables import empty_frame

# Cap the growth between batches, because a short batch gives a poor throughput estimate.
_MAX_GROWTH_FACTOR = 4

# Maximum output files per task. More would produce small files, and each needs a write buffer.
_MAX_OPEN_FILES = 8


def assign_portions(
    sets: DataFrame, weight: Column, size: int | None, min_portions: int = 1
) -> DataFrame:
    """Add ``portion`` by bucketing cumulative ``weight``, in ``ordinal`` order, by ``size``.

    The size is reduced if needed to produce roughly ``min_portions`` portions. Sets are never
    split, so a large set can produce an oversized portion and leave gaps in the numbering.
    """
    weighted = sets.withColumn("_weight", weight)
    totals = materialize(
        running_total(weighted, col("_weight"), "_reached", ["ordinal"]), "sets"
    )
    max_size = max((totals.agg(F.max("_reached")).first()[0] or 0) / min_portions, 1)
    portion = floor(
        (col("_reached") - col("_weight")) / min(size or max_size, max_size)
    )
    return totals.select(*sets.columns, portion.alias("portion"))


def count_portions(sets: DataFrame) -> int:
    """Return the number of portions from ``assign_portions``, including gaps in the numbering."""
    return sets.agg(zeroifnull(F.max("portion") + 1)).first()[0]


def adaptive_batches(
    portions: list[int], seconds: float, min_batches: int
) -> Iterator[list[int]]:
    """Yield batches of consecutive portions, sized to take ``seconds`` at the latest throughput.

    If a single portion takes that long, portions are yielded one at a time. At least
    ``min_batches`` batches are yielded, provided there are that many portions.
    """
    offset, size = 0, 1
    while offset < len(portions):
        start_time = monotonic()
        yield portions[offset : offset + size]
        growth = seconds / max(monotonic() - start_time, seconds / _MAX_GROWTH_FACTOR)
        offset = offset + size
        size = max(min(int(size * growth), len(portions) // min_batches), 1)


@dataclass(frozen=True)
class FiledRows:
    """Rows staged in scratch storage, partitioned by ``portion`` to avoid rescanning the input."""

    folder: str
    portions: list[int]
    empty: DataFrame

    @classmethod
    def of(cls, rows: DataFrame, label: str, n_portions: int) -> "FiledRows":
        """Write ``rows`` partitioned by ``portion``, which has at most ``n_portions`` values.

        With few portions, each task writes directly to the partition directories. With many,
        rows are first rebalanced by portion to avoid the small files problem.
        """
        spark = rows.sparkSession
        path = scratch_path(spark, label)
        if n_portions <= _MAX_OPEN_FILES:
            with _concurrent_output_writers(spark):
                compressed_writer(rows).partitionBy("portion").parquet(path)
        else:
            compressed_writer(rows.hint("rebalance", "portion")).partitionBy(
                "portion"
            ).parquet(path)
        partition_values = (
            name.partition("portion=")[2] for name in files.list_directory(spark, path)
        )
        empty_df = empty_frame(spark, rows.drop("portion").schema)
        return cls(
            path, sorted(int(value) for value in partition_values if value), empty_df
        )

    def read(self, *portions: int) -> DataFrame:
        """Read the given portions, without the ``portion`` column."""
        existing = sorted({*portions} & {*self.portions})
        if not existing:
            return self.empty
        reader = self.empty.sparkSession.read.schema(self.empty.schema)
        return reader.parquet(
            *(f"{self.folder}/portion={portion}" for portion in existing)
        )


@contextmanager
def _concurrent_output_writers(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable concurrent output writers to avoid a sort, unless already configured."""
    conf_key = "spark.sql.maxConcurrentOutputFileWriters"
    if spark.conf.get(conf_key, None) is not None:
        yield
        return
    # Add one because Spark falls back to sorting as soon as the limit is reached.
    spark.conf.set(conf_key, _MAX_OPEN_FILES + 1)
    try:
        yield
    finally:
        spark.conf.unset(conf_key)
