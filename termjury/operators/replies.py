"""Reparse stored replies without calling a model.

Deduplicating the call log requires a shuffle. It runs after parsing when the parsed result is
much smaller than the raw reply, and before parsing otherwise.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    col,
    concat,
    count,
    element_at,
    explode,
    inline,
    lit,
    reverse,
    size,
    split,
    struct,
    transform,
    when,
)

from termjury.functions import replies
from termjury.operators.skew import spread_join
from termjury.schemas import REVIEW_FIELDS, TASK_KEYS
from termjury.sources.scratch import materialize


def deduplicate_calls(calls: DataFrame, *columns: Column | str) -> DataFrame:
    """Select ``call_id`` and ``columns`` once per call, as the log can contain duplicate rows."""
    return calls.select("call_id", *columns).distinct()


def filter_answered_calls(calls: DataFrame) -> DataFrame:
    """Keep calls with no ``call_error``; a reply logged with an error is unreliable."""
    return calls.filter(col("call_error").isNull())


def distinct_replies(calls: DataFrame) -> DataFrame:
    """Return the deduplicated ``call_id`` and reply of each answered call."""
    return deduplicate_calls(filter_answered_calls(calls), "raw_llm_output")


def with_pushdown_barrier(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column, blocking the predicate pushdown that would evaluate it twice."""
    return df.withColumn(name, explode(array(expr)))


def with_parsed_reply(df: DataFrame) -> DataFrame:
    """Add ``parsed`` by applying ``parse_reply`` to ``raw_llm_output``."""
    return with_pushdown_barrier(
        df, "parsed", replies.parse_reply(col("raw_llm_output"))
    )


def reply_tables(calls: DataFrame) -> DataFrame:
    """Extract the first Markdown table from each reply, along with its line count."""
    table = replies.first_table(col("raw_llm_output"))
    tables = distinct_replies(calls).select("call_id", table.alias("table_text"))
    n_lines = when(col("table_text") == "", 0).otherwise(
        size(split("table_text", "\n"))
    )
    return tables.withColumn("n_lines", n_lines)


def reply_statuses(calls: DataFrame) -> DataFrame:
    """Return each reply's parse status: a valid one-row table, or the reason for rejection."""
    return deduplicate_calls(
        with_parsed_reply(filter_answered_calls(calls)), "llm_model", "parsed.status"
    )


def reply_cells(calls: DataFrame) -> DataFrame:
    """Return one row per valid reply and header, expected or not, keeping the last duplicate."""
    tables = with_parsed_reply(distinct_replies(calls)).select(
        "call_id",
        transform("parsed.headers", replies.strip).alias("headers"),
        "parsed.cells",
    )
    reverse_position = array_position(reverse("headers"), col("header")).cast("int")
    return (
        tables.withColumn("header", explode(array_distinct("headers")))
        .withColumn("position", size("headers") + 1 - reverse_position)
        .withColumn("cell", replies.strip(element_at("cells", col("position"))))
        .select("call_id", "header", "position", "cell")
    )


def reply_fields(calls: DataFrame) -> DataFrame:
    """Extract the four review fields from each reply; they are empty for rejected replies."""
    status = col("parsed.status")
    parsed = with_parsed_reply(distinct_replies(calls))
    return parsed.withColumn(
        "fields", replies.extract_review_fields(col("parsed"))
    ).select(
        "call_id",
        "fields.*",
        when(status == replies.VALID, "").otherwise(status).alias("parse_error"),
        (status == replies.VALID).alias("parse_success"),
    )


def salvaged_replies(calls: DataFrame) -> DataFrame:
    """Recover review fields from replies that fail strict parsing but are valid Markdown."""
    rejected = with_parsed_reply(filter_answered_calls(calls)).filter(
        col("parsed.status") != replies.VALID
    )
    lenient = replies.parse_table_leniently(replies.first_table(col("raw_llm_output")))
    return (
        with_pushdown_barrier(rejected, "lenient", lenient)
        .filter(col("lenient").isNotNull())
        .withColumn("fields", replies.extract_review_fields(col("lenient")))
        .select("call_id", col("parsed.status").alias("strict_status"), "fields.*")
        .distinct()
    )


def header_drift(calls: DataFrame) -> DataFrame:
    """Compute header frequencies per model. A renamed header parses, but its value is lost."""
    valid = with_parsed_reply(filter_answered_calls(calls)).filter(
        col("parsed.status") == replies.VALID
    )
    headers = array_distinct(transform("headers", replies.strip))
    # Append a null header to every reply to get per-model totals from the same aggregation.
    counts = (
        deduplicate_calls(valid, "llm_model", "started_at", "parsed.headers")
        .withColumn("header", explode(concat(headers, array(lit(None)))))
        .groupBy("llm_model", "header")
        .agg(
            count("*").alias("n_replies"),
            F.min("started_at").alias("first_seen"),
            F.max("started_at").alias("last_seen"),
        )
    )
    counts = materialize(counts, "headers")
    totals = counts.filter("header IS NULL").selectExpr(
        "llm_model", "n_replies AS n_valid"
    )
    return spread_join(
        counts.filter("header IS NOT NULL"), totals, ["llm_model"]
    ).select(
        "llm_model",
        "header",
        col("header").isin(*REVIEW_FIELDS).alias("expected"),
        "n_replies",
        (col("n_replies") / col("n_valid")).alias("share"),
        "first_seen",
        "last_seen",
    )


def stored_field_differences(ledger: DataFrame) -> DataFrame:
    """Return one row per stored field that differs from the value reparsed from its reply."""
    parsed = with_parsed_reply(ledger).withColumn(
        "fields", replies.extract_review_fields(col("parsed"))
    )
    reparsed_fields = {name: col("fields")[name] for name in REVIEW_FIELDS}
    reparsed_fields["parse_success"] = col("parsed.status") == replies.VALID
    comparisons = [
        struct(
            lit(name).alias("field"),
            col(name).cast("string").alias("stored_value"),
            value.cast("string").alias("parsed_value"),
        )
        for name, value in reparsed_fields.items()
    ]
    compared = parsed.select(*TASK_KEYS, inline(array(*comparisons)))
    return compared.filter(col("stored_value") != col("parsed_value"))
