"""Joins, running totals and top-k for skewed data, where one key may hold a third of all rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    pmod,
    row_number,
    sequence,
    spark_partition_id,
    struct,
    xxhash64,
)

from termjury.sources.scratch import materialize

TOP_K_SALTS = 1_024

# Approximate number of rows from each side in one grid join cell.
GRID_CELL_SIZE = 512


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def spread_join(
    rows: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    nulls_match: bool = False,
) -> DataFrame:
    """Run an inner, left, semi or anti join whose hot keys adaptive execution (AQE) can split.

    Spark splits a skewed join partition only if both sides come directly from a shuffle and
    nothing downstream relies on their partitioning. The common "aggregate by key, then join back"
    pattern does not qualify and leaves the hot key in one task. Adding a hash of the keys to the
    join condition forces dedicated shuffles that nothing else can reuse. No join hint is set:
    Spark broadcasts ``other`` only when its measured size allows.
    """
    # Equal numbers of different widths hash differently, so cast to the left side's key types.
    cast_keys = [col(key).try_cast(rows.schema[key].dataType) for key in keys]
    key_aliases = {key: f"_other_{key}" for key in keys}
    left = rows.withColumn("_hash", xxhash64(*keys))
    right = other.withColumn("_other_hash", xxhash64(*cast_keys)).withColumnsRenamed(
        key_aliases
    )
    eq_op = "<=>" if nulls_match else "="
    keys_match = " AND ".join(
        f"`{key}` {eq_op} `{alias}`" for key, alias in key_aliases.items()
    )
    joined = left.join(right, expr(f"{keys_match} AND _hash = _other_hash"), how)
    return joined.drop("_hash", "_other_hash", *key_aliases.values())


def grid_join(rows: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Run a salted inner join on keys that may be skewed on both sides.

    AQE detects skew from task input size, so it misses a key with a modest input and a huge
    output. Each side of such a key is salted and replicated across the other side's salts, so
    every pair of salts is joined in its own grid cell.
    """
    left_counts = rows.groupBy(*keys).agg(count("*").alias("_row"))
    right_counts = other.groupBy(*keys).agg(count("*").alias("_column"))
    salt_cols = ["_row", "_column"]
    salt_counts = (
        left_counts.join(right_counts, list(keys), "full")
        .fillna(1, salt_cols)
        .filter(col("_row") > GRID_CELL_SIZE**2 / col("_column"))
        .withColumns({name: ceil(col(name) / GRID_CELL_SIZE) for name in salt_cols})
    )
    salt_counts = materialize(salt_counts, "grids")
    if salt_counts.isEmpty():
        return spread_join(rows, other, keys)

    def add_salts(df: DataFrame, salt_col: str, replica_col: str) -> DataFrame:
        return (
            spread_join(df.dropna(subset=list(keys)), salt_counts, keys, "left")
            .fillna(1, salt_cols)
            .withColumn(salt_col, pmod(xxhash64(*df.columns), salt_col))
            .withColumn(replica_col, explode(sequence(lit(0), col(replica_col) - 1)))
            .repartition(shuffle_partitions(df.sparkSession), *keys, *salt_cols)
        )

    joined = add_salts(rows, *salt_cols).join(
        add_salts(other, *reversed(salt_cols)), [*keys, *salt_cols]
    )
    return joined.drop(*salt_cols)


def running_total(
    rows: DataFrame,
    value: Column,
    output_col: str,
    order: Sequence[Column | str],
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Add ``output_col``: the cumulative sum of ``value`` per group, including the current row.

    A window over the group would sort all of it in one task. Instead, rows are range-partitioned
    evenly, each partition is summed separately, and a group that spans several partitions is
    offset by its earlier subtotals. ``order`` must be unique within each group.
    """
    partitioned = rows.repartitionByRange(*group_cols, *order).withColumns(
        {
            "_range": spark_partition_id(),
            "_group": struct(*group_cols) if group_cols else lit(0),
        }
    )
    # Range bounds are sampled, so materialize to keep them consistent across both reads.
    partitioned = materialize(partitioned, "ranges")
    offset_window = (
        Window.partitionBy("_group")
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # Only a partition's first group can start in an earlier one: at most one row per partition.
    offsets = (
        partitioned.groupBy("_group", "_range")
        .agg(F.sum(value).alias("_subtotal"))
        .select(
            "_group", "_range", F.sum("_subtotal").over(offset_window).alias("_carried")
        )
        .filter(col("_carried").isNotNull())
    )
    partition_window = (
        Window.partitionBy("_range", *group_cols)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    total = F.sum(value).over(partition_window) + coalesce("_carried", lit(0))
    # Hash partitioning would put several ranges in one task and leave others idle.
    return (
        partitioned.repartitionById(shuffle_partitions(rows.sparkSession), "_range")
        .join(broadcast(offsets), ["_range", "_group"], "left")
        .select(*rows.columns, total.alias(output_col))
    )


def top_k_per_group(
    rows: DataFrame, group_cols: Sequence[str], order: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group, ranked from 1 in ``place``.

    Each group is salted and reduced to the top ``k`` rows per salt first, so the final ranking
    handles at most ``k * TOP_K_SALTS`` rows per group.
    """

    def take_top_k(df: DataFrame, *partition_cols: Column | str) -> DataFrame:
        rank = row_number().over(Window.partitionBy(*partition_cols).orderBy(*order))
        return df.withColumn("place", rank).filter(col("place") <= k)

    salt = pmod(xxhash64(*rows.columns), lit(TOP_K_SALTS))
    return take_top_k(take_top_k(rows, *group_cols, salt), *group_cols)
