"""Jobs that compute operational metrics for the model service from the call log."""

from pyspark.sql import DataFrame, SparkSession

from termjury.jobs.study import JobContext
from termjury.reports import traffic


def retry_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report successes per model and attempt number to show the benefit of each retry."""
    return traffic.attempt_funnel(JobContext(spark, data_dir).calls)


def call_error_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each model's call errors by pattern to distinguish rate limits from outages."""
    return traffic.error_patterns(JobContext(spark, data_dir).calls)


def call_usage_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up usage by concept set and model so that cost can be attributed to conditions."""
    ctx = JobContext(spark, data_dir)
    return traffic.usage_rollup(ctx.calls, ctx.conditions)


def peak_concurrent_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the peak number of concurrent calls per model and day."""
    return traffic.daily_peak_concurrency(JobContext(spark, data_dir).calls)


def model_outage_episodes(
    spark: SparkSession, data_dir: str, *, min_calls: int = 10
) -> DataFrame:
    """Find periods in which a model had at least ``min_calls`` consecutive failed calls."""
    return traffic.outages(JobContext(spark, data_dir).calls, min_calls)


def approx_latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles for typical and tail latency per model and day."""
    return traffic.latency_quantiles(JobContext(spark, data_dir).calls)
