"""Tests that a live review's call log is consistent with its results, including after a crash."""

from collections import Counter
from functools import partial
from unittest.mock import patch

import pytest

from termjury import Table, review_conditions
from termjury.jobs.review import log_review_attempts
from termjury.jobs.review_sql import SIMULATED_CALLS
from termjury.operators.panels import recorded_outcomes
from termjury.schemas import CALL_LOG, OUTCOME_COLUMNS, TASK_KEYS
from termjury.sources.scratch import unique_name
from tests.support import (
    assert_same_rows,
    collect_row_counts,
    create_concepts_df,
    run_sql,
)

RUN_SPECIFIC_COLUMNS = ["call_id", "started_at", "elapsed_ms"]


def test_replaying_call_log_reproduces_stored_outcomes(spark, any_study):
    table_names = {"table": unique_name("results"), "log": unique_name("calls")}
    log_df = log_review_attempts(spark, any_study, **table_names)
    assert log_df.schema == CALL_LOG
    assert_same_rows(
        log_df.drop(*RUN_SPECIFIC_COLUMNS), run_sql(any_study, SIMULATED_CALLS)
    )
    valid_timing_df = log_df.filter(
        "elapsed_ms >= 0 AND started_at BETWEEN now() - INTERVAL 1 HOUR AND now()"
    )
    assert (
        len(collect_row_counts(valid_timing_df.dropna(subset="call_id"), "call_id"))
        == log_df.count()
    )

    results_df = spark.table(table_names["table"])
    single_row_tasks_df = results_df.groupBy(*TASK_KEYS).count().filter("count = 1")
    stored_df, replayed_df = (
        df.join(single_row_tasks_df, list(TASK_KEYS))
        for df in (results_df, recorded_outcomes(log_df))
    )
    assert collect_row_counts(
        replayed_df, *TASK_KEYS, *OUTCOME_COLUMNS
    ) == collect_row_counts(stored_df, *TASK_KEYS, *OUTCOME_COLUMNS)
    assert collect_row_counts(log_df) == collect_row_counts(
        log_review_attempts(spark, any_study, **table_names)
    )


@pytest.mark.parametrize("failing", ["calls", "results"])
def test_crash_between_table_writes_does_not_lose_or_duplicate_calls(
    spark, calls, new_table, failing
):
    results_table = new_table("results")
    log_table = new_table("calls")
    original_add = Table.add
    conditions = [{"concept_set_id": set_id} for set_id in (1, 2, 3)]
    concepts_df = create_concepts_df(spark, {1: [1, 2], 2: [3, 4], 3: [5, 6]})
    run_review = partial(
        review_conditions,
        conditions,
        concepts_df,
        calls.panel(),
        table=results_table,
        log=log_table,
    )

    def fail_on_second_write(target, *args):
        if target.name.startswith(failing) and target.exists():
            raise OSError("power cut")
        return original_add(target, *args)

    with patch.object(Table, "add", fail_on_second_write), pytest.raises(OSError):
        run_review()
    assert collect_row_counts(results_table.read(), "concept_set_id") == {(1,): 2}
    expected_counts = Counter(zip(range(1, 7)))
    assert (
        collect_row_counts(run_review().results, "concept_id")
        == collect_row_counts(log_table.read(), "concept_id")
        == expected_counts
    )
    assert (
        len(calls.take()) == len(collect_row_counts(log_table.read(), "call_id")) == 6
    )
