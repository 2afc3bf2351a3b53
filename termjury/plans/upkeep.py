"""Maintenance workflows that keep a results table in sync with its sources.

A resumed review skips every stored set, even if it is failed, incomplete or stale. These
workflows repair such sets. Each calls the models only for the rows it needs, commits once, and
is idempotent.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    explode_outer,
    first,
    lit,
    size,
    struct,
    transform,
    when,
)

from termjury.functions.common import digest
from termjury.functions.prompts import extract_concept_suffixes, build_full_prompt
from termjury.functions.replies import (
    first_table,
    parse_table_leniently,
    extract_review_fields,
)
from termjury.operators.concepts import with_concept_text, filter_listings
from termjury.operators.conditions import (
    get_set_candidates,
    deduplicate_conditions,
    reviewed_sets,
)
from termjury.operators.evaluation import evaluate, fan_out
from termjury.operators.panels import Panel
from termjury.operators.results import union_results
from termjury.operators.skew import spread_join
from termjury.operators.staleness import outdated_sets
from termjury.schemas import (
    LEDGER,
    MEMBER_TYPES,
    OUTCOME_COLUMNS,
    PAIR_KEYS,
    REVIEW_FIELDS,
    TASK_KEYS,
)
from termjury.sources.scratch import materialize
from termjury.sources.tables import Table


def retry_failed(table: Table, panel: Panel) -> DataFrame:
    """Retry each failed row with its stored prompt and model, and return the table.

    A row is updated only if the retry succeeds.
    """
    stored = table.read()
    is_failed = col("parse_success").eqNullSafe(False)
    tasks = (
        stored.filter(is_failed)
        .withColumns(
            {"before": struct(*OUTCOME_COLUMNS), "prompt": col("raw_llm_input")}
        )
        .drop(*OUTCOME_COLUMNS, "raw_llm_input")
    )
    outcome_updates = {
        name: when(col("parse_success"), col(name)).otherwise(col("before")[name])
        for name in OUTCOME_COLUMNS
    }
    responses = panel.for_sets(tasks).answer(tasks, col("prompt"))
    retried = materialize(
        responses.withColumns(outcome_updates).select(stored.columns), "retried"
    )
    if retried.filter("parse_success").isEmpty():
        return stored
    return table.replace(stored.filter(~is_failed).unionByName(retried))


def salvage_failed(table: Table) -> DataFrame:
    """Reparse each failed row's last response leniently, without model calls; return the table.

    Rows with a valid Markdown table are marked successful. ``parse_error`` is kept for auditing.
    """
    stored = table.read()
    parsed_table = parse_table_leniently(first_table(col("raw_llm_output")))
    reparsed = stored.withColumn("lenient", when(~col("parse_success"), parsed_table))
    is_recovered = col("lenient").isNotNull()
    if reparsed.filter(is_recovered).isEmpty():
        return stored
    field_updates = {
        name: coalesce(col("fields")[name], name) for name in REVIEW_FIELDS
    }
    updated = reparsed.withColumn(
        "fields", when(is_recovered, extract_review_fields(col("lenient")))
    )
    updated = updated.withColumns(
        {**field_updates, "parse_success": col("parse_success") | is_recovered}
    )
    return table.replace(updated.select(stored.columns))


def complete_partial_sets(
    table: Table,
    conditions: DataFrame,
    concepts: DataFrame,
    panel: Panel,
    rubric: str,
    types: Sequence[str] = MEMBER_TYPES,
) -> DataFrame:
    """Evaluate the concept and model pairs missing from stored sets; return the appended rows."""
    stored = table.read()
    candidates = get_set_candidates(reviewed_sets(conditions, stored), concepts, types)
    completed_tasks = stored.select(*TASK_KEYS).distinct()
    missing_tasks = spread_join(
        fan_out(candidates, panel.models),
        completed_tasks,
        TASK_KEYS,
        "left_anti",
        nulls_match=True,
    )
    return table.append(_evaluate_sparse_tasks(missing_tasks, panel, rubric))


def backfill_models(table: Table, panel: Panel) -> DataFrame:
    """Send each stored prompt to the panel models with no result for it; return the new rows."""
    missing_models = [
        when(~bool_or(col("llm_model") == alias), lit(alias)) for alias in panel.models
    ]
    prompts = (
        table.read()
        .groupBy(*PAIR_KEYS, digest("raw_llm_input").alias("prompt_digest"))
        .agg(
            first("raw_llm_input").alias("prompt"),
            F.min("condition").alias("condition"),
            F.min("concept_name").alias("concept_name"),
            array(*missing_models).cast("array<string>").alias("llm_model"),
        )
    )
    tasks = prompts.withColumn("llm_model", explode("llm_model"))
    tasks = tasks.dropna(subset=["llm_model", "prompt"])
    return table.append(panel.answer(tasks, col("prompt")).select(LEDGER.names))


def refresh_stale_sets(
    table: Table,
    conditions: DataFrame,
    concepts: DataFrame,
    panel: Panel,
    rubric: str,
    types: Sequence[str] = MEMBER_TYPES,
) -> DataFrame:
    """Re-evaluate and replace sets whose rubric or description changed, and return the table."""
    stored = table.read()
    stale_sets = materialize(outdated_sets(stored, conditions, rubric), "stale_sets")
    if stale_sets.isEmpty():
        return stored
    refreshed = evaluate(
        get_set_candidates(stale_sets, concepts, types),
        panel.for_sets(stale_sets),
        rubric,
    )
    unchanged = spread_join(stored, stale_sets, ["concept_set_id"], "left_anti")
    return table.replace(union_results(unchanged, refreshed))


def sync_concept_changes(
    table: Table,
    conditions: DataFrame,
    concepts: DataFrame,
    panel: Panel,
    rubric: str,
    types: Sequence[str] = MEMBER_TYPES,
) -> DataFrame:
    """Merge a new concept export into the stored sets referenced by ``conditions``.

    A row is retained if its prompt ends with a current description of its concept, of any type.
    Candidates with no retained row are evaluated. Deletes and inserts are applied in one commit.
    Returns the counts of kept, deleted, inserted and parsed rows per set.
    """
    stored = table.read()
    sets = deduplicate_conditions(conditions)
    prompts = materialize(_match_prompts(stored, sets, concepts), "prompts")
    is_current = size("texts") > 0

    target_sets = sets.join(
        prompts.select("concept_set_id").distinct(), "concept_set_id", "left_semi"
    )
    candidates = get_set_candidates(target_sets, concepts, types).withColumn(
        "text_digest", digest("text")
    )
    completed = prompts.select(
        *TASK_KEYS, explode("texts").alias("text_digest")
    ).distinct()
    missing_tasks = spread_join(
        fan_out(candidates, panel.models),
        completed,
        completed.columns,
        "left_anti",
        nulls_match=True,
    )
    inserted = materialize(
        _evaluate_sparse_tasks(missing_tasks, panel, rubric), "inserted"
    )

    # Materialize so Spark knows this side is small and can broadcast it, avoiding a table shuffle.
    obsolete = materialize(
        prompts.filter(~is_current).select(*TASK_KEYS, "prompt_digest"), "obsolete"
    )
    if not (inserted.isEmpty() and obsolete.isEmpty()):
        hashed = stored.withColumn("prompt_digest", digest("raw_llm_input"))
        retained = spread_join(
            hashed, obsolete, obsolete.columns, "left_anti", nulls_match=True
        )
        table.replace(union_results(retained.drop("prompt_digest"), inserted))

    existing_counts = prompts.select(
        "concept_set_id",
        when(is_current, col("n_rows")).alias("n_kept"),
        when(~is_current, col("n_rows")).alias("n_deleted"),
        when(is_current, col("n_parsed")).alias("n_parsed"),
    )
    inserted_counts = inserted.selectExpr(
        "concept_set_id",
        "1L AS n_inserted",
        "CAST(parse_success AS bigint) AS n_parsed",
    )
    count_columns = ("n_kept", "n_deleted", "n_inserted", "n_parsed")
    sum_exprs = [coalesce(F.sum(name), lit(0)).alias(name) for name in count_columns]
    return (
        union_results(existing_counts, inserted_counts)
        .groupBy("concept_set_id")
        .agg(*sum_exprs)
    )


def compact(table: Table) -> DataFrame:
    """Deduplicate the table by task and prompt, keeping one whole row and preferring a success.

    Rows with a null prompt come from a custom grader and are all retained. Returns the retained
    rows with ``n_copies``, the number of stored rows that each represents.
    """
    stored = table.read()
    dedup_keys = [*TASK_KEYS, "raw_llm_input"]
    value_columns = [
        name for name in stored.columns if name not in (*dedup_keys, "parse_success")
    ]
    has_prompt = col("raw_llm_input").isNotNull()
    deduplicated = (
        stored.filter(has_prompt)
        .groupBy(*dedup_keys)
        .agg(
            F.max(struct("parse_success", *value_columns)).alias("best"),
            count("*").alias("n_copies"),
        )
        .select(*dedup_keys, "best.*", "n_copies")
    )
    custom_grader_rows = stored.filter(~has_prompt).withColumn("n_copies", lit(1))
    compacted = materialize(custom_grader_rows.unionByName(deduplicated), "compacted")
    table.replace(compacted.drop("n_copies"))
    return compacted


def _evaluate_sparse_tasks(tasks: DataFrame, panel: Panel, rubric: str) -> DataFrame:
    """Materialize and evaluate tasks that are costly to compute but cover a fraction of the sets."""
    tasks = materialize(tasks, "tasks")
    return (
        panel.for_sets(tasks)
        .answer(tasks, build_full_prompt(rubric))
        .select(LEDGER.names)
    )


def _match_prompts(
    stored: DataFrame, sets: DataFrame, concepts: DataFrame
) -> DataFrame:
    """Match the suffixes of stored prompts in ``sets`` against the current concept texts.

    Returns row counts and the digests of the matching texts per task and prompt.
    """
    prompt = col("raw_llm_input")
    prompts = (
        stored.filter(prompt.isNotNull())
        .groupBy(
            *TASK_KEYS,
            digest(prompt).alias("prompt_digest"),
            transform(extract_concept_suffixes(prompt), digest).alias("endings"),
        )
        .agg(count("*").alias("n_rows"), count_if("parse_success").alias("n_parsed"))
    )
    suffixes = spread_join(prompts, sets, ["concept_set_id"], "left_semi").withColumn(
        "ending", explode_outer("endings")
    )
    texts = (
        with_concept_text(filter_listings(concepts))
        .select(*PAIR_KEYS, digest("text").alias("ending"))
        .distinct()
    )
    matched = spread_join(
        suffixes,
        texts.withColumn("text", col("ending")),
        texts.columns,
        "left",
        nulls_match=True,
    )
    return matched.groupBy(*TASK_KEYS, "prompt_digest", "n_rows", "n_parsed").agg(
        collect_list("text").alias("texts")
    )
