"""Tests for resumable reviews: model calls, persistence and failure recovery."""

import os
import re
from collections import Counter

import pandas as pd
import pytest
from pyspark.sql.functions import col, expr, length, lit, raise_error, when

from termjury import (
    DEFAULT_RUBRIC,
    TICKET,
    RecordedPanel,
    evaluate,
    review_concept_set,
    review_condition,
    review_conditions,
)
from termjury.operators import panels, portions
from termjury.operators.conditions import (
    as_conditions,
    get_set_candidates,
    deduplicate_conditions,
)
from termjury.schemas import (
    EVALUATION_COLUMNS,
    LEDGER,
    MODEL_CALLS,
    REVIEW_FIELDS,
    TASK_KEYS,
)
from termjury.sources.dataset import Dataset
from termjury.sources.scratch import unique_name
from tests.clients import table_reply
from tests.support import (
    collect_row_counts,
    create_concepts_df,
    get_executed_plan,
    create_df,
    create_ledger_df,
    traffic,
)


def make_condition_rows(*set_ids):
    return [
        {"concept_set_id": n, "name": f"c{n}", "clinical_prompt": f"p{n}"}
        for n in set_ids
    ]


def count_calls_by_set(calls) -> Counter:
    return Counter(call["prompt"].split("\n\n")[-2] for call in calls.take())


@pytest.fixture(scope="module")
def concepts(spark):
    return create_concepts_df(spark, {1: [1, 2], 2: [2], 3: [3, 4, 5], 4: [6]})


def test_review_calls_models_only_for_unprocessed_sets(concepts, calls, table):
    panel = calls.panel("ab")
    initial_run = review_conditions(
        make_condition_rows(1, 2, 99), concepts, panel, table=table
    )
    assert initial_run.results.columns == LEDGER.names
    assert collect_row_counts(initial_run.results, "condition", "concept_set_id") == {
        ("c1", 1): 4,
        ("c2", 2): 2,
    }
    assert count_calls_by_set(calls) == {"p1": 4, "p2": 2}
    initial_counts = collect_row_counts(initial_run.results)

    rerun = review_conditions(
        make_condition_rows(1, 2, 99), concepts, panel, table=table
    )
    assert collect_row_counts(rerun.results) == initial_counts
    assert rerun.added.isEmpty() and not calls.take()

    incremental_run = review_conditions(
        make_condition_rows(1, 4), concepts, panel, table=table
    )
    assert (
        collect_row_counts(incremental_run.results)
        == initial_counts + collect_row_counts(incremental_run.added)
        == collect_row_counts(table.read())
    )
    assert count_calls_by_set(calls) == {"p4": 2}


def test_set_with_only_failed_rows_from_another_model_is_skipped(
    spark, concepts, calls, table
):
    table.append(
        create_ledger_df(spark, [{"llm_model": "old", "parse_success": False}])
    )
    assert (
        review_condition(
            make_condition_rows(1)[0], concepts, calls.panel(), table=table
        ).results.count()
        == 1
    )
    assert not calls.take()


def test_review_accepts_table_name(spark, concepts, calls):
    table_name = unique_name("results")
    review_conditions(make_condition_rows(2), concepts, calls.panel(), table=table_name)
    assert (
        spark.table(table_name)
        .first()
        .raw_llm_input.startswith(f"{DEFAULT_RUBRIC}\n\np2\n\n")
    )
    assert " | ".join(REVIEW_FIELDS) in DEFAULT_RUBRIC


def test_review_without_table_returns_rows_and_does_not_repeat_calls(
    spark, concepts, calls
):
    n_tables = spark.sql("SHOW TABLES").count()
    results_df = review_conditions(
        make_condition_rows(3), concepts, calls.panel()
    ).results
    assert (
        len(results_df.collect()) == len(results_df.orderBy("reasoning").collect()) == 3
    )
    assert len(calls.take()) == 3
    assert spark.sql("SHOW TABLES").count() == n_tables


def test_restart_after_failed_write_preserves_committed_sets(concepts, calls, table):
    panel = calls.panel()

    def grade_with_failure(candidates):
        graded_df = evaluate(candidates, panel, DEFAULT_RUBRIC)
        error_expr = when(col("concept_id") == 5, raise_error("disk full"))
        return graded_df.withColumn("reasoning", error_expr.otherwise(col("reasoning")))

    condition_rows = make_condition_rows(4, 99, 1, 3, 2)
    with pytest.raises(Exception, match="disk full"):
        review_conditions(
            condition_rows,
            concepts,
            grader=grade_with_failure,
            table=table,
            sets_per_commit=1,
        )
    assert collect_row_counts(table.read(), "concept_set_id") == {(4,): 1, (1,): 2}
    calls.take()

    progress = []
    resumed_run = review_conditions(
        condition_rows,
        concepts,
        panel,
        table=table,
        sets_per_commit=1,
        on_commit=lambda done, total: progress.append((done, total)),
    )
    assert count_calls_by_set(calls) == {"p3": 3, "p2": 1}
    assert progress == [(1, 2), (2, 2)]
    assert collect_row_counts(resumed_run.added, "concept_set_id") == {(3,): 3, (2,): 1}
    assert collect_row_counts(resumed_run.results) == collect_row_counts(
        review_conditions(condition_rows, concepts, panel).results
    )


def test_worker_crash_does_not_lose_or_duplicate_rows(spark, calls, table, tmp_path):
    crash_marker = tmp_path / "died"

    def crash_once(prompt, attempt):
        if '"term 30"' in prompt and not crash_marker.exists():
            crash_marker.touch()
            os._exit(1)
        return table_reply()

    concepts_df = create_concepts_df(spark, {1: list(range(60))})
    review = review_conditions(
        make_condition_rows(1), concepts_df, calls.panel(script=crash_once), table=table
    )
    assert crash_marker.exists()
    assert collect_row_counts(review.results, "concept_id") == Counter(zip(range(60)))


def test_grader_receives_only_pending_sets_and_cannot_override_condition_columns(
    spark, concepts, table
):
    table.append(create_ledger_df(spark, [{"condition": "old"}]))

    def count_candidates(candidates):
        assert collect_row_counts(candidates, "concept_set_id", "clinical_prompt") == {
            (3, "p3"): 3
        }
        counts_df = candidates.groupBy(TICKET).count()
        return counts_df.withColumns(
            {"condition": lit("mine"), "concept_set_id": lit(0)}
        )

    results_df = review_conditions(
        make_condition_rows(1, 3), concepts, grader=count_candidates, table=table
    ).results
    assert results_df.columns == [*LEDGER.names, "count"]
    assert collect_row_counts(
        results_df, "condition", "concept_set_id", "parse_success", "count"
    ) == Counter([("old", 1, True, None), ("c3", 3, None, 3)])


def test_invalid_arguments_are_rejected_before_any_model_call(concepts, calls, table):
    panel = calls.panel()
    invalid_cases = {
        "synonyms": {"concepts": concepts.drop("synonyms"), "panel": panel},
        "either a panel or a grader": {"concepts": concepts},
        "no models": {"concepts": concepts, "panel": RecordedPanel(concepts)},
        "sets_per_commit": {"concepts": concepts, "panel": panel, "sets_per_commit": 0},
        TICKET: {"concepts": concepts, "grader": lambda df: df.groupBy("text").count()},
        "live panel": {"concepts": concepts, "grader": lambda df: df, "log": "calls"},
    }
    for message, kwargs in invalid_cases.items():
        with pytest.raises(ValueError, match=message):
            review_conditions(make_condition_rows(1), table=table, **kwargs)
    assert not table.exists() and not calls.take()


def noted(candidates):
    return [candidates["concept_id"], length("clinical_prompt").alias("note")]


GRADERS = {
    "columns": noted,
    "plain rows": lambda df: df.where("concept_id > 0").select(noted(df)),
    "wrong tags": lambda df: df.select(*noted(df), lit(0).alias("concept_set_id")),
    "grouped by set": lambda df: df.groupBy("concept_set_id", *noted(df)).agg({}),
}


@pytest.mark.parametrize("form", GRADERS)
def test_grader_output_may_omit_ticket_column(concepts, form):
    results_df = review_conditions(
        make_condition_rows(1, 2), concepts, grader=GRADERS[form]
    ).results
    assert results_df.columns == ["condition", "concept_set_id", "concept_id", "note"]
    assert collect_row_counts(results_df) == Counter(
        [("c1", 1, 1, 2), ("c1", 1, 2, 2), ("c2", 2, 2, 2)]
    )


def test_call_log_is_filtered_lazily_for_any_number_of_sets(spark, awkward_study):
    panel = RecordedPanel(Dataset(spark, awkward_study).calls)
    sets_df = spark.range(5, 200_000).toDF("concept_set_id")
    assert set(collect_row_counts(panel.for_sets(sets_df).calls, "concept_set_id")) == {
        (5,),
        (6,),
    }
    panel.for_sets(sets_df.where("raise_error('no row may be read yet') IS NULL"))


def test_shuffle_keys_exclude_condition_name_and_prompt(spark, concepts):
    plan = get_executed_plan(
        get_set_candidates(
            deduplicate_conditions(as_conditions(spark, make_condition_rows(1, 2))),
            concepts,
        )
    )
    shuffle_keys = re.findall(r"hashpartitioning\(.*", plan)
    assert shuffle_keys and not any(
        "clinical_prompt" in key or "condition" in key for key in shuffle_keys
    )


def test_fast_partitions_are_batched_into_fewer_commits(
    spark, table, calls, monkeypatch
):
    monkeypatch.setattr(panels, "TASKS_PER_THREAD", 1)
    concepts_df = create_concepts_df(spark, {n: [n] for n in range(24)})
    progress = []

    def record_progress(done, total):
        assert collect_row_counts(table.read(), "concept_set_id") == Counter(
            zip(range(done))
        )
        progress.append((done, total))

    panel = calls.panel(max_concurrent_calls=1)
    review_conditions(
        make_condition_rows(*range(24)),
        concepts_df,
        panel,
        table=table,
        on_commit=record_progress,
    )
    assert 3 <= len(progress) <= 10 and progress[-1] == (24, 24)
    assert len(calls.take()) == 24


@pytest.mark.parametrize(
    ("seconds_each", "sizes"),
    [(0, [1, 4, 10, 10, 5]), (10, [1, 4, 6, 6, 6, 6, 1]), (900, [1] * 30)],
)
def test_batch_size_adapts_to_target_commit_interval(monkeypatch, seconds_each, sizes):
    batches = []
    monkeypatch.setattr(
        portions, "monotonic", lambda: seconds_each * sum(map(len, batches))
    )
    for batch in portions.adaptive_batches([*range(30)], 60, 3):
        batches.append(batch)
    assert [*map(len, batches)] == sizes
    assert [partition for batch in batches for partition in batch] == [*range(30)]


def test_call_log_is_scanned_once_across_commits(spark, awkward_study, table):
    study = Dataset(spark, awkward_study)
    rows_scanned = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_scanned.add(len(batch))
            yield batch

    panel = RecordedPanel(
        study.calls.mapInArrow(count_rows, study.calls.schema), ["alder_chat"]
    )
    review = review_conditions(
        study.conditions, study.concepts, panel, table=table, tasks_per_commit=40
    )
    assert len(review.commits) > 2 and rows_scanned.value == study.calls.count()
    assert get_executed_plan(review.added).count("FileScan") == 1


def test_partitioning_call_log_shuffles_only_panel_calls_once(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    log_df = create_df(
        spark, [(n, n % 3, n, "ab"[n % 2], 1) for n in range(600)], MODEL_CALLS
    )
    sets_df = spark.range(3, numPartitions=1).selectExpr(
        "id AS concept_set_id", "id AS portion"
    )
    with traffic(spark) as metrics:
        get_panel = RecordedPanel(log_df, ["a"]).by_portion(sets_df)
    assert metrics["shuffled_rows"] < 310
    assert collect_row_counts(get_panel(1).calls, "concept_set_id", "llm_model") == {
        (1, "a"): 100
    }
    assert RecordedPanel(log_df).by_portion(sets_df)(1).calls.count() == 200


def test_writing_few_partitions_avoids_shuffle_and_sort(spark):
    df = spark.range(80).withColumn("portion", col("id") % 8)
    original_conf = spark.conf.getAll
    with traffic(spark) as metrics:
        partitioned_rows = portions.FiledRows.of(df, "rows", 8)
    assert metrics["shuffled_rows"] == metrics["memory_bytes"] == 0
    assert collect_row_counts(partitioned_rows.read(3)) == Counter(zip(range(3, 80, 8)))
    assert spark.conf.getAll == original_conf


def test_writing_many_partitions_creates_one_file_per_partition(spark):
    df = spark.range(400, numPartitions=4).withColumn("portion", col("id") % 20)
    partitioned_rows = portions.FiledRows.of(df, "rows", portions.count_portions(df))
    assert len(partitioned_rows.read(*partitioned_rows.portions).inputFiles()) == 20
    assert collect_row_counts(partitioned_rows.read(3)) == Counter(
        zip(range(3, 400, 20))
    )


def test_partitioned_call_log_handles_nulls_and_duplicates(spark, table):
    # The calls, replies and error are synthetic.
    call_rows = [
        (1, 1, 1, "a", 1, None, None, table_reply(4), None),
        (1, 1, 1, "a", 1, None, None, table_reply(4), None),
        (2, 2, 2, "a", 1, None, None, None, "busy"),
        (3, 2, 2, "a", 2, None, None, None, None),
        (4, 2, 2, "a", 3, None, None, table_reply(2), None),
        (5, 3, 3, "b", 1, None, None, table_reply(), None),
        (6, 1, None, "a", 1, None, None, table_reply(), None),
        (7, None, 3, None, 1, None, None, "", None),
    ]
    panel = RecordedPanel(create_df(spark, call_rows, MODEL_CALLS), ["a"])
    concepts_df = create_concepts_df(
        spark, {1: [1, 1, None], 2: [2], 3: [3], None: [3]}
    )
    expected = [
        (1, 1, "a", "4", ""),
        (1, None, "a", "", "not recorded"),
        (2, 2, "a", "2", "busy"),
        (3, 3, "a", "", "not recorded"),
    ]
    for n_commits in (2, 0):
        condition_rows = make_condition_rows(1, None, 2, 1, 3)
        review = review_conditions(
            condition_rows, concepts_df, panel, table=table, sets_per_commit=2
        )
        assert len(review.commits) == n_commits
        actual = collect_row_counts(
            review.results, *TASK_KEYS, "relevance_score", "processing_error"
        )
        assert actual == Counter(expected)


def test_live_review_commits_incrementally_by_default(concepts, calls, table):
    def exit_on_last_set(prompt, attempt):
        if "p4" in prompt:
            raise SystemExit("power cut")
        return table_reply()

    with pytest.raises(Exception, match="power cut"):
        panel = calls.panel(script=exit_on_last_set)
        review_conditions(make_condition_rows(1, 2, 3, 4), concepts, panel, table=table)
    assert collect_row_counts(table.read(), "concept_set_id") == {
        (1,): 2,
        (2,): 1,
        (3,): 3,
    }


def test_review_accepts_concepts_as_pandas_dataframe(spark, calls):
    concepts_pdf = pd.DataFrame(
        {"concept_id": [7, None], "concept_name": ["seven", None], "concept_set_id": 1}
    ).assign(
        synonyms=None, ancestors=float("nan"), type="resolved_source", extra=object()
    )
    results_df = review_conditions(
        make_condition_rows(1), concepts_pdf, calls.panel(), "R"
    ).results
    assert results_df.dtypes == [
        (field.name, field.dataType.simpleString()) for field in LEDGER
    ]
    assert collect_row_counts(results_df, "concept_id", "concept_name") == {
        (7, "seven"): 1,
        (None, None): 1,
    }
    assert sorted(call["prompt"].count("seven") for call in calls.take()) == [0, 3]


def test_id_columns_preserve_input_types(concepts, calls):
    retyped_df = concepts.withColumns(
        {
            "concept_set_id": expr("int(concept_set_id)"),
            "concept_id": expr("'C' || concept_id"),
        }
    )
    results_df = review_conditions(
        make_condition_rows(2), retyped_df, calls.panel()
    ).results
    assert collect_row_counts(results_df, "concept_set_id", "concept_id") == {
        (2, "C2"): 1
    }


def test_snapshot_overwrites_rows_and_schema(spark, concepts, calls, table):
    table.append(create_df(spark, [(1.5,)], "other double"))
    snapshot_df = review_concept_set(concepts, 1, calls.panel(), "R", None, table=table)
    assert tuple(table.read().columns) == EVALUATION_COLUMNS
    assert collect_row_counts(snapshot_df, "concept_id", "concept_name") == {
        (1, "term 1"): 1,
        (2, "term 2"): 1,
    }
    assert count_calls_by_set(calls) == {"": 2}


@pytest.mark.parametrize("set_id", [99, None])
def test_snapshot_is_not_written_for_set_without_candidates(
    concepts, calls, table, set_id
):
    snapshot_df = review_concept_set(concepts, set_id, calls.panel(), table=table)
    assert snapshot_df.isEmpty() and tuple(snapshot_df.columns) == EVALUATION_COLUMNS
    assert not table.exists() and not calls.take()
