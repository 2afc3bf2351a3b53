"""Jobs that parse and validate logged model replies."""

from pyspark.sql import DataFrame, SparkSession

from termjury.jobs.study import JobContext
from termjury.operators import replies
from termjury.operators.panels import recorded_outcomes


def extract_reply_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the first Markdown table from each logged reply."""
    return replies.reply_tables(JobContext(spark, data_dir).calls)


def validate_reply_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark each logged reply as a valid one-row table or assign one of four rejection reasons."""
    return replies.reply_statuses(JobContext(spark, data_dir).calls)


def parse_reply_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each valid reply into header and cell pairs."""
    return replies.reply_cells(JobContext(spark, data_dir).calls)


def extract_review_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the four review fields from each logged reply."""
    return replies.reply_fields(JobContext(spark, data_dir).calls)


def retry_evaluations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate logged calls into one outcome per task, applying the five-attempt limit."""
    return recorded_outcomes(JobContext(spark, data_dir).calls)


def salvage_rejected_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover scores from rejected replies with the lenient parser to avoid new model calls."""
    return replies.salvaged_replies(JobContext(spark, data_dir).calls)


def reply_header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the headers each model returns, with their frequency and first and last seen times."""
    return replies.header_drift(JobContext(spark, data_dir).calls)


def reparse_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reparse the ledger's raw replies and list the fields that differ from the stored values."""
    return replies.stored_field_differences(JobContext(spark, data_dir).ledger)
