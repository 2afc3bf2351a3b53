"""Incrementally refresh an entire results table in one run."""

from collections.abc import Callable, Sequence
from dataclasses import replace
from hashlib import sha256

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    bool_or,
    coalesce,
    col,
    collect_set,
    count_if,
    isnull,
    lit,
    size,
    struct,
    when,
)

from termjury.functions.common import digest
from termjury.functions.prompts import build_full_prompt
from termjury.operators.conditions import get_set_candidates, deduplicate_conditions
from termjury.operators.evaluation import fan_out
from termjury.operators.panels import LivePanel, Panel
from termjury.operators.portions import FiledRows, assign_portions
from termjury.operators.results import union_results
from termjury.operators.skew import spread_join
from termjury.schemas import ALL_TYPES, LEDGER, MEMBER_TYPES, PAIR_KEYS
from termjury.sources.tables import Part, Table, read_parts

_PROMPT_KEYS = [*PAIR_KEYS, "_prompt"]


def bring_up_to_date(
    table: Table,
    archive: Table,
    conditions: DataFrame,
    concepts: DataFrame,
    panel: Panel,
    rubric: str,
    *,
    commits: int = 3,
    on_commit: Callable[[int, int], None] | None = None,
) -> DataFrame:
    """Refresh all tasks of the sets in ``conditions`` to the current prompt, and return the table.

    Only tasks with no up-to-date row, or only failed ones, are sent to the panel. Those failed
    rows and all rows with a stale prompt move to ``archive``, where ``removed_from`` identifies
    the source table snapshot. Sets not in ``conditions`` and rows without a prompt are retained.

    Sets are updated in about ``commits`` batches, and no set spans batches. A batch that removes
    rows rewrites the table, so ``commits`` trades storage I/O against the calls lost if the run is
    interrupted. Sets with removals are therefore processed first, and later batches only append.
    """
    if commits < 1:
        raise ValueError("commits must be at least 1")
    stored = table.read(if_absent=LEDGER)
    hashed = stored.withColumn("_prompt", digest("raw_llm_input"))
    sets = deduplicate_conditions(conditions)
    models = list(panel.models)
    is_panel_model = col("llm_model").isin(models)
    is_failed = col("parse_success").eqNullSafe(False)
    if isinstance(panel, LivePanel):
        panel = replace(panel, by_candidate=True)

    def get_hashed_candidates(types: Sequence[str]) -> DataFrame:
        candidates = get_set_candidates(sets, concepts, types)
        return candidates.withColumn("_prompt", digest(build_full_prompt(rubric)))

    def get_pending_tasks(candidates: DataFrame) -> DataFrame:
        tasks = fan_out(candidates, models)
        return tasks.filter(array_contains("_due", col("llm_model"))).drop("_due")

    # Plan with one row per prompt rather than per model, and drop set-level columns.
    stored_prompts = hashed.dropna(subset="raw_llm_input").groupBy(*_PROMPT_KEYS)
    stored_prompts = stored_prompts.agg(
        collect_set(when(is_panel_model & ~is_failed, col("llm_model"))).alias(
            "_answered"
        ),
        (count_if(is_panel_model & is_failed) > 0).alias("_failed"),
    )
    required = get_hashed_candidates(MEMBER_TYPES).drop("condition", "clinical_prompt")
    other_types = [name for name in ALL_TYPES if name not in MEMBER_TYPES]
    changes = _materialize_to_scratch(
        _changes(stored_prompts, required, get_hashed_candidates(other_types), models)
    )

    set_stats = changes.groupBy("concept_set_id").agg(
        F.sum(size("_due")).alias("count"), bool_or("_removes").alias("_removes")
    )
    sets_with_stats = sets.join(set_stats, "concept_set_id", "left").fillna(
        {"count": 0, "_removes": False}
    )
    removals_first = sets_with_stats.withColumn(
        "ordinal", struct(~col("_removes"), "ordinal")
    )
    schedule = assign_portions(removals_first, col("count") + 1, None, commits)
    removal_batches = schedule.filter("_removes").agg(collect_set("portion")).first()[0]
    pending = changes.filter(size("_due") > 0).drop("_prompt", "_outdated", "_removes")
    pending = spread_join(
        pending, schedule.drop("ordinal", "count", "_removes"), ["concept_set_id"]
    )
    staged_tasks = FiledRows.of(pending, "tasks", commits)
    batch_ids = sorted({*staged_tasks.portions, *removal_batches})
    if not batch_ids:
        return stored

    removals = changes.filter("_removes").select(*_PROMPT_KEYS, "_outdated").distinct()
    removals = spread_join(
        removals, schedule.select("concept_set_id", "portion"), ["concept_set_id"]
    )
    # Accurate size statistics let Spark avoid shuffling the table when few rows are removed.
    removals = _materialize_to_scratch(removals)

    # Partition stored rows by the batch that removes them; retained rows go after the last batch.
    rows = spread_join(hashed, removals, _PROMPT_KEYS, "left", nulls_match=True)
    removal_batch_id = when(
        col("_outdated") | (is_panel_model & is_failed), col("portion")
    )
    rows = rows.withColumn("portion", coalesce(removal_batch_id, lit(commits)))
    existing = FiledRows.of(
        rows.drop("_prompt", "_outdated"), "rows", len(removal_batches) + 1
    )
    new_parts = []
    for n_completed, batch_id in enumerate(batch_ids, 1):
        results = panel.answer(
            get_pending_tasks(staged_tasks.read(batch_id)), build_full_prompt(rubric)
        )
        results = results.select(LEDGER.names)
        # The first batch always overwrites, so the table's format and types support later appends.
        if n_completed == 1 or batch_id in removal_batches:
            new_parts.append(Part.in_scratch(results))
            _archive_removed_rows(existing.read(batch_id), table, archive)
            retained = existing.read(
                *(portion for portion in existing.portions if portion > batch_id)
            )
            table.replace(union_results(retained, read_parts(table.spark, new_parts)))
        else:
            table.add(results)
        if on_commit:
            on_commit(n_completed, len(batch_ids))
    return table.read()


def _changes(
    stored: DataFrame, required: DataFrame, optional: DataFrame, models: list[str]
) -> DataFrame:
    """Return prompts that have pending models (``_due``) or rows to remove (``_removes``).

    A stored prompt is ``_outdated`` unless it is in ``required`` or ``optional``. The join has no
    hot key, as stored rows are grouped by their prompt and candidates are distinct.
    """
    current = union_results(
        required.withColumn("_wanted", lit(True)),
        optional.select(*_PROMPT_KEYS, lit(False).alias("_wanted")),
    )
    stored = stored.withColumns({f"_stored_{key}": col(key) for key in _PROMPT_KEYS})
    joined = spread_join(current, stored, _PROMPT_KEYS, "full", nulls_match=True)
    pending_models = array_except(lit(models), coalesce("_answered", array()))
    is_outdated = isnull("_wanted")
    has_failures = col("_wanted") & col("_failed").eqNullSafe(True)
    return joined.select(
        *(coalesce(key, f"_stored_{key}").alias(key) for key in _PROMPT_KEYS),
        *required.drop(*_PROMPT_KEYS).columns,
        when(col("_wanted"), pending_models).otherwise(array()).alias("_due"),
        is_outdated.alias("_outdated"),
        (is_outdated | has_failures).alias("_removes"),
    ).filter(col("_removes") | (size("_due") > 0))


def _materialize_to_scratch(df: DataFrame) -> DataFrame:
    return read_parts(df.sparkSession, [Part.in_scratch(df)])


def _archive_removed_rows(removed: DataFrame, table: Table, archive: Table) -> None:
    """Archive rows, skipping sets that an interrupted run archived from the same table snapshot."""
    stored_files = "\n".join(sorted(table.read(if_absent=LEDGER).inputFiles()))
    snapshot_id = sha256(stored_files.encode()).hexdigest()[:16]
    removed = removed.withColumn("removed_from", lit(snapshot_id))
    archived = archive.read(if_absent=removed.schema).filter(
        col("removed_from") == snapshot_id
    )
    archived_set_ids = archived.select("concept_set_id").distinct()
    if not archived_set_ids.isEmpty():
        removed = spread_join(
            removed, archived_set_ids, ["concept_set_id"], "left_anti"
        )
    archive.append(removed)
