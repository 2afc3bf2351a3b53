"""Tests that maintenance operations reprocess only the affected rows and are idempotent."""

from collections import Counter
from functools import partial
from unittest.mock import patch
from urllib.parse import unquote

import pytest
from pyspark.sql.functions import col, concat, explode, expr, lit, sha2

from termjury import RecordedPanel, Table, review_conditions
from termjury.operators.conditions import as_conditions
from termjury.plans import upkeep
from termjury.plans.publishing import publish_scores, release_sets
from termjury.plans.renewal import bring_up_to_date
from termjury.schemas import MODEL_CALLS
from tests.clients import table_reply
from tests.support import (
    collect_row_counts,
    create_concepts_df,
    create_df,
    create_ledger_df,
    traffic,
)

CONCEPT_SETS = {1: [1, 2], 2: [3]}


def collect_scores(results) -> list[tuple]:
    return sorted(
        collect_row_counts(results, "concept_id", "relevance_score").elements()
    )


def count_calls_by_model_and_term(calls) -> Counter:
    return Counter(
        (call["model"], call["prompt"].split('"')[1]) for call in calls.take()
    )


@pytest.fixture
def conditions(spark):
    return as_conditions(
        spark, [{"concept_set_id": n, "clinical_prompt": "p"} for n in (1, 2, 3)]
    )


@pytest.fixture
def stored(spark, table):
    """Ledger table with sets 1 and 2 graded by model ``a`` under rubric ``R``; concept 2 failed."""
    prompt_template = (
        'R\n\np\n\nconcept_name: "{0}"; concept_synonym: "{0}"; concept_ancestor: "{0}"'
    )
    rows = [
        {
            "concept_set_id": set_id,
            "concept_id": concept_id,
            "llm_model": "a",
            "relevance_score": "" if concept_id == 2 else "1",
            "raw_llm_input": prompt_template.format(f"term {concept_id}"),
            "parse_success": concept_id != 2,
        }
        for set_id, concept_ids in CONCEPT_SETS.items()
        for concept_id in concept_ids
    ]
    table.append(create_ledger_df(spark, rows))
    return table


def test_only_failed_rows_are_retried(stored, calls):
    failing_panel = calls.panel(script=lambda prompt, attempt: "No.", max_attempts=1)
    before = collect_row_counts(stored.read())
    assert collect_row_counts(upkeep.retry_failed(stored, failing_panel)) == before
    assert count_calls_by_model_and_term(calls) == {("a", "term 2"): 1}

    for expected_calls in ({("a", "term 2"): 1}, {}):
        result_df = upkeep.retry_failed(stored, calls.panel())
        assert collect_scores(result_df) == [(1, "1"), (2, "5"), (3, "1")]
        assert count_calls_by_model_and_term(calls) == expected_calls


def test_only_missing_tasks_of_stored_sets_are_completed(
    spark, stored, conditions, calls
):
    concepts = create_concepts_df(spark, {1: [1, 2, 4], 2: [3], 3: [5]})
    for expected_count in (1, 0):
        added_df = upkeep.complete_partial_sets(
            stored, conditions, concepts, calls.panel(), "R"
        )
        assert added_df.count() == expected_count
        assert count_calls_by_model_and_term(calls) == Counter(
            {("a", "term 4"): expected_count}
        )
        assert stored.read().count() == 4


def test_backfill_reuses_stored_prompts_for_new_model(stored, calls):
    prompts = collect_row_counts(stored.read(), "raw_llm_input")
    assert upkeep.backfill_models(stored, calls.panel("ab")).count() == 3
    assert (
        Counter((call["prompt"],) for call in calls.take() if call["model"] == "b")
        == prompts
    )
    assert upkeep.backfill_models(stored, calls.panel("ab")).isEmpty()
    assert stored.read().count() == 6 and not calls.take()


def test_backfill_with_empty_panel_adds_no_rows(spark, stored):
    empty_panel = RecordedPanel(create_df(spark, [], MODEL_CALLS))
    assert upkeep.backfill_models(stored, empty_panel).isEmpty()


def test_only_sets_with_changed_description_are_refreshed(
    spark, stored, conditions, calls
):
    updated_conditions = conditions.withColumn(
        "clinical_prompt", expr("if(concept_set_id = 1, 'q', 'p')")
    )
    for expected_calls in ({("a", "term 1"): 1, ("a", "term 2"): 1}, {}):
        concepts = create_concepts_df(spark, CONCEPT_SETS)
        result_df = upkeep.refresh_stale_sets(
            stored, updated_conditions, concepts, calls.panel(), "R"
        )
        assert collect_scores(result_df) == [(1, "5"), (2, "5"), (3, "1")]
        assert count_calls_by_model_and_term(calls) == expected_calls


def test_interrupted_refresh_leaves_table_unchanged(spark, stored, conditions, calls):
    def crash_on_term_2(prompt, attempt):
        if "term 2" in prompt:
            raise SystemExit("worker lost")
        return table_reply()

    before = collect_row_counts(stored.read())
    panel = calls.panel(script=crash_on_term_2)
    with pytest.raises(Exception, match="worker lost"):
        upkeep.refresh_stale_sets(
            stored, conditions, create_concepts_df(spark, CONCEPT_SETS), panel, "New"
        )
    assert collect_row_counts(stored.read()) == before


def test_sync_grades_only_new_and_changed_concepts(spark, stored, conditions, calls):
    concepts = create_concepts_df(spark, {1: [2, 4], 2: [3], 3: [5]}).replace(
        "term 3", "reworded"
    )

    def sync():
        return collect_row_counts(
            upkeep.sync_concept_changes(
                stored, conditions, concepts, calls.panel(), "R"
            )
        )

    assert sync() == Counter([(1, 1, 1, 1, 1), (2, 0, 1, 1, 1)])
    assert count_calls_by_model_and_term(calls) == {
        ("a", "term 4"): 1,
        ("a", "reworded"): 1,
    }
    assert sync() == Counter([(1, 2, 0, 0, 1), (2, 1, 0, 0, 1)])
    assert not calls.take()
    assert collect_scores(stored.read()) == [(2, ""), (3, "5"), (4, "5")]


def test_compaction_prefers_successful_rows_and_is_idempotent(stored):
    retried_df = stored.read().withColumns(
        {"parse_success": lit(True), "reasoning": lit("again")}
    )
    stored.append(retried_df.filter("concept_set_id = 1"))
    deduplicated_rows = collect_row_counts(
        upkeep.compact(stored), "concept_id", "parse_success", "n_copies"
    )
    assert deduplicated_rows == Counter([(1, True, 2), (2, True, 2), (3, True, 1)])
    assert collect_row_counts(upkeep.compact(stored), "n_copies") == {(1,): 3}
    assert "n_copies" not in stored.read().columns


def test_maintenance_preserves_custom_grader_rows(spark, stored, conditions, calls):
    concepts = create_concepts_df(spark, {1: [1, 2], 3: [5]})

    def grade_with_two_notes(candidates):
        return candidates.select("ticket", explode(lit(["x", "y"])).alias("note"))

    custom_rows = collect_row_counts(
        review_conditions(
            conditions, concepts, grader=grade_with_two_notes, table=stored
        ).added
    )
    upkeep.retry_failed(stored, calls.panel())
    upkeep.sync_concept_changes(stored, conditions, concepts, calls.panel(), "R")
    upkeep.refresh_stale_sets(stored, conditions, concepts, calls.panel(), "New")
    upkeep.compact(stored)
    assert (
        len(custom_rows) == 2
        and collect_row_counts(stored.read().filter("note IS NOT NULL")) == custom_rows
    )


def test_republishing_overwrites_scores_and_quarantine(stored, new_table):
    scores = new_table("scores")
    quarantine = new_table("quarantine")
    for _ in range(2):
        assert publish_scores(stored.read(), scores, quarantine).count() == 3
    assert collect_row_counts(scores.read(), "concept_id", "score") == {
        (1, 1): 1,
        (3, 1): 1,
    }
    assert collect_row_counts(quarantine.read(), "reject_reason", "raw_llm_output") == {
        ("failed", ""): 1
    }


def test_update_grades_missing_failed_and_stale_rows_in_one_run(
    spark, stored, conditions, calls, new_table
):
    stored.replace(stored.read().withColumn("note", lit("mine")))
    concepts = create_concepts_df(spark, {1: [1, 2], 2: [3], 3: [5]}).replace(
        "term 3", "reworded"
    )
    archive = new_table("archive")
    for expected_terms in (["term 2", "reworded", "term 5"], []):
        result_df = bring_up_to_date(
            stored, archive, conditions, concepts, calls.panel(), "R"
        )
        assert count_calls_by_model_and_term(calls) == Counter(
            ("a", term) for term in expected_terms
        )
        assert collect_scores(result_df) == [(1, "1"), (2, "5"), (3, "5"), (5, "5")]
        assert collect_row_counts(result_df.dropna(subset="note"), "concept_id") == {
            (1,): 1
        }
        assert collect_row_counts(archive.read(), "concept_id", "note") == {
            (2, "mine"): 1,
            (3, "mine"): 1,
        }


def test_interrupted_update_is_atomic_per_set_and_archives_rows_once(
    spark, stored, conditions, calls, new_table
):
    archive = new_table("archive")
    original_replace = Table.replace
    completed_writes = []
    concepts = create_concepts_df(spark, CONCEPT_SETS)
    run_update = partial(
        bring_up_to_date, stored, archive, conditions, concepts, calls.panel(), "New"
    )

    def fail_on_second_replace(table, rows):
        if completed_writes:
            raise OSError("power cut")
        completed_writes.append(original_replace(table, rows))

    with patch.object(Table, "replace", fail_on_second_replace), pytest.raises(OSError):
        run_update()
    assert collect_scores(stored.read()) == [(1, "5"), (2, "5"), (3, "1")]
    calls.take()
    assert collect_scores(run_update()) == [(1, "5"), (2, "5"), (3, "5")]
    assert count_calls_by_model_and_term(calls) == {("a", "term 3"): 1}
    assert collect_scores(archive.read()) == [(1, "1"), (2, ""), (3, "1")]


def test_update_does_not_shuffle_or_write_prompts_per_model(
    spark, conditions, calls, new_table
):
    high_entropy_text = concat(
        *(sha2(concat("concept_name", lit(n)), 512) for n in range(8))
    )
    concepts = create_concepts_df(spark, {1: [*range(300)]}).withColumn(
        "synonyms", high_entropy_text
    )

    def measure_io_bytes(models):
        tables = new_table(), new_table("archive")
        with traffic(spark) as io_metrics:
            result_df = bring_up_to_date(
                *tables, conditions, concepts, calls.panel(models), "R"
            )
        assert result_df.count() == len(calls.take()) == 300 * len(models)
        return io_metrics["shuffled_bytes"] + io_metrics["written_bytes"]

    assert measure_io_bytes("abcd") < 1.3 * measure_io_bytes("a")


def test_update_keeps_non_stale_failures_without_matching_task(
    spark, stored, conditions, calls, new_table
):
    stored.append(stored.read().withColumn("llm_model", lit("retired")))
    archive = new_table("archive")
    concepts = create_concepts_df(spark, CONCEPT_SETS)
    before = collect_row_counts(stored.read())
    run_update = partial(
        bring_up_to_date, stored, archive, conditions, panel=calls.panel(), rubric="R"
    )
    assert (
        collect_row_counts(run_update(concepts.withColumn("type", lit("recommended"))))
        == before
    )
    assert not calls.take()
    same_prompt_concepts = concepts.union(
        concepts.withColumn("synonyms", col("concept_name"))
    )
    concept_2_df = run_update(same_prompt_concepts).filter("concept_id = 2")
    assert collect_row_counts(concept_2_df, "llm_model", "parse_success") == {
        ("a", True): 2,
        ("retired", False): 1,
    }
    assert collect_row_counts(archive.read(), "concept_id", "llm_model") == {
        (2, "a"): 1
    }


def test_update_rewrites_table_only_for_batches_that_remove_rows(
    spark, table, calls, new_table
):
    unrelated_rows = 2_000 * [{"concept_set_id": 99}]
    stale_rows = [{"concept_set_id": n, "raw_llm_input": "old"} for n in (2, 5)]
    table.append(create_ledger_df(spark, unrelated_rows + stale_rows))
    conditions = as_conditions(spark, [{"concept_set_id": n} for n in range(6)])
    concepts = create_concepts_df(spark, {n: [n] for n in range(6)})
    archive = new_table("archive")
    run_update = partial(
        bring_up_to_date, table, archive, conditions, concepts, calls.panel(), "R"
    )
    snapshots = []
    with traffic(spark) as io_metrics:
        run_update(
            on_commit=lambda done, total: snapshots.append(table.read().inputFiles())
        )
    # Expect three table scans: planning, selecting the rows to archive, and a single rewrite.
    assert io_metrics["read_rows"] < 3.5 * len(unrelated_rows)
    for files, committed_set_ids in zip(
        snapshots, ([2, 5], [2, 5, 0, 1], range(6)), strict=True
    ):
        rows = collect_row_counts(
            spark.read.parquet(*map(unquote, files)),
            "concept_set_id",
            "relevance_score",
        )
        assert rows == {(99, ""): len(unrelated_rows)} | {
            (n, "5"): 1 for n in committed_set_ids
        }
    assert collect_row_counts(archive.read(), "concept_set_id") == {(2,): 1, (5,): 1}


def test_update_handles_nulls_and_duplicates(
    spark, stored, conditions, calls, new_table
):
    base_row = stored.read().filter("concept_id = 1").first().asDict()
    retained_rows = [
        base_row,
        base_row | {"parse_success": None},
        base_row | {"concept_id": None},
        base_row | {"llm_model": None, "parse_success": False},
        base_row | {"raw_llm_input": None},
        base_row | {"concept_set_id": None, "raw_llm_input": "old"},
    ]
    archived_rows = 2 * [
        base_row | {"parse_success": False},
        base_row | {"concept_id": None, "parse_success": False},
        base_row | {"concept_id": None, "raw_llm_input": ""},
        base_row | {"concept_set_id": 3},
    ]
    stored.replace(create_ledger_df(spark, 2 * retained_rows + archived_rows))
    concepts = create_concepts_df(spark, {1: [1, 1, None], None: [1]}).replace(
        "term None", "term 1"
    )
    concepts = concepts.union(concepts.withColumn("type", lit("recommended")))
    archive = new_table("archive")
    result_df = bring_up_to_date(
        stored, archive, conditions, concepts, calls.panel(), "R"
    )
    assert collect_row_counts(result_df) == collect_row_counts(
        create_ledger_df(spark, 2 * retained_rows)
    )
    assert collect_row_counts(
        archive.read().drop("removed_from")
    ) == collect_row_counts(create_ledger_df(spark, archived_rows))
    assert not calls.take()


def test_insert_only_update_accepts_different_table_format_and_schema(
    spark, table, conditions, calls, new_table
):
    int_id_df = create_ledger_df(spark, [{"concept_set_id": 99}]).withColumns(
        {"concept_id": lit(7), "note": lit("mine")}
    )
    int_id_df.write.saveAsTable(table.name, "orc")
    concepts = create_concepts_df(spark, {1: [1], 2: [2], 3: [2**40]})
    archive = new_table("archive")
    result_df = bring_up_to_date(
        table, archive, conditions, concepts, calls.panel(), "R"
    )
    expected = [(7, "mine"), (1, None), (2, None), (2**40, None)]
    assert collect_row_counts(result_df, "concept_id", "note") == Counter(expected)
    assert archive.read().isEmpty()


def test_repeated_release_overwrites_sets_and_change_log(spark, new_table):
    released = new_table("released")
    changes = new_table("changes")
    decisions = [
        (True, True, "source"),
        (True, False, "expert"),
        (False, True, "panel"),
    ]
    rows = [
        (1, concept_id, *decision) for concept_id, decision in enumerate(decisions, 1)
    ]
    schema = "concept_set_id int, concept_id int, was_member boolean, included boolean, basis string"
    for _ in range(2):
        release_sets(create_df(spark, rows, schema), released, changes)
    assert collect_row_counts(released.read(), "concept_id") == {(1,): 1, (3,): 1}
    assert collect_row_counts(changes.read()) == Counter(rows[1:])
