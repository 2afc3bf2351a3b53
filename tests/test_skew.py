"""Tests that skew-handling operators match standard Spark results and split hot keys across tasks."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, spark_partition_id

from termjury.operators.skew import (
    grid_join,
    running_total,
    spread_join,
    top_k_per_group,
)
from termjury.streaming.dedup import deduplicate_within_batches
from tests.support import collect_row_counts, get_executed_plan, create_df


@pytest.fixture
def lopsided(spark, configure):
    """Lower AQE size thresholds to kilobytes and return a DataFrame with key 0 in a third of its rows."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.shuffle.partitions": 24,
            "spark.sql.adaptive.forceOptimizeSkewedJoin": False,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
        }
    )
    return spark.range(30_000, numPartitions=8).selectExpr(
        "id", "nullif(if(id % 3 = 0, 0, id % 500), 7) AS key", "hash(id) AS value"
    )


def max_partition_size(df) -> int:
    sizes_df = df.withColumn("part", spark_partition_id()).groupBy("part").count()
    return max(row["count"] for row in sizes_df.collect())


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_spread_join_with_aggregate_splits_skewed_partition(lopsided, how):
    key_counts_df = lopsided.groupBy("key").count()

    def get_aggregation_plan(joined_df):
        return get_executed_plan(
            joined_df.groupBy("key").agg(F.max(F.hash(*joined_df.columns)))
        )

    assert "skew=true" not in get_aggregation_plan(
        lopsided.join(key_counts_df, "key", how)
    )
    assert "skew=true" in get_aggregation_plan(
        spread_join(lopsided, key_counts_df, ["key"], how)
    )


def test_spread_join_supports_optional_null_safe_matching_and_mixed_key_types(spark):
    left_df = create_df(spark, [(1,), (None,), (2,)], "key int")
    right_df = create_df(
        spark, [(1, "one"), (None, "none"), (2**40, "far")], "key long, word string"
    )
    assert collect_row_counts(spread_join(left_df, right_df, ["key"])) == {
        (1, "one"): 1
    }
    assert set(
        collect_row_counts(spread_join(left_df, right_df, ["key"], nulls_match=True))
    ) == {
        (1, "one"),
        (None, "none"),
    }


def test_grid_join_distributes_key_skewed_on_both_sides(lopsided):
    left_df = lopsided.filter("id < 9000").select("key", "id")
    right_df = lopsided.filter("id >= 21000").select("key", "value")
    joined_df = grid_join(left_df, right_df, ["key"])

    def compute_checksum(df):
        return df.agg(count("*"), F.sum(F.hash("key", "id", "value"))).first()

    assert compute_checksum(joined_df) == compute_checksum(
        left_df.join(right_df, "key")
    )
    assert max_partition_size(joined_df) < compute_checksum(joined_df)[0] / 5


@pytest.mark.parametrize("group", [[], ["key"]], ids=str)
def test_running_total_matches_window_sum_without_partition_skew(lopsided, group):
    order_by = [desc("value"), "id"]
    totals_df = running_total(lopsided, col("value"), "total", order_by, group)
    window = Window.partitionBy(*group).orderBy(*order_by)
    assert collect_row_counts(totals_df) == collect_row_counts(
        lopsided.withColumn("total", F.sum("value").over(window))
    )
    assert max_partition_size(totals_df.filter("total IS NOT NULL")) < 3_000


def test_top_k_per_group_matches_row_number_window(lopsided):
    row_number = F.row_number().over(Window.partitionBy("key").orderBy("value", "id"))
    expected_df = lopsided.withColumn("place", row_number).filter("place <= 3")
    assert collect_row_counts(
        top_k_per_group(lopsided, ["key"], ["value", "id"], 3)
    ) == collect_row_counts(expected_df)


def test_batch_deduplication_preserves_all_keys_and_passes_only_keys_to_udf(lopsided):
    deduplicated_df = deduplicate_within_batches(lopsided, ["key"])
    key_counts = collect_row_counts(deduplicated_df, "key")
    assert (
        key_counts.keys() == collect_row_counts(lopsided, "key").keys()
        and max(key_counts.values()) == 8
    )
    udf_plan_lines = [
        line
        for line in get_executed_plan(deduplicated_df).splitlines()
        if "is_first(" in line
    ]
    assert udf_plan_lines and not any(
        "value" in line.partition("is_first(")[2] for line in udf_plan_lines
    )
