"""Tests for LLM calls made on Spark executors. All replies and errors are synthetic."""

from collections import Counter
from types import SimpleNamespace

import pytest

from termjury import LivePanel, ThriftyPanel, evaluate
from termjury.schemas import EVALUATION_COLUMNS
from tests.clients import table_reply
from tests.support import collect_row_counts, create_df, create_ledger_df

PROSE_REPLY = "No table today."


def create_texts_df(spark, *texts):
    return create_df(spark, list(enumerate(texts)), "concept_id long, text string")


class ConnectionResetResponse:
    @property
    def content(self):
        raise ConnectionError("reset")


def follow_plan(prompt: str, attempt: int) -> object:
    """Simulate a model call, using the concept text as a list of outcomes, one per attempt."""
    outcome = prompt.rpartition("\n")[2].split()[attempt - 1]
    if outcome == "fail":
        raise TimeoutError(f"down {attempt}")
    return {
        "prose": PROSE_REPLY,
        "rows": table_reply() + "\n| 1 | a | b | c |",
        "text": table_reply(),
        "object": SimpleNamespace(content=table_reply()),
        "dropped": ConnectionResetResponse(),
        "none": SimpleNamespace(content=None),
        "broken": "half " + chr(0xD83D),
    }[outcome]


def test_errors_and_invalid_replies_share_five_attempt_limit(spark, calls):
    expected = {
        "text": (1, True, "5", table_reply(), "", ""),
        "object": (1, True, "5", table_reply(), "", ""),
        "fail text": (2, True, "5", table_reply(), "down 1", ""),
        "dropped text": (2, True, "5", table_reply(), "reset", ""),
        "prose none broken rows text": (
            5,
            True,
            "5",
            table_reply(),
            "",
            "multiple_data_rows",
        ),
        "fail fail fail fail fail text": (5, False, "", "", "down 5", ""),
        "fail prose fail fail fail text": (
            5,
            False,
            "",
            PROSE_REPLY,
            "down 5",
            "too_few_lines",
        ),
    }
    rows = evaluate(
        create_texts_df(spark, *expected), calls.panel(script=follow_plan), "R"
    ).collect()
    call_counts = Counter(call["prompt"] for call in calls.take())
    columns = ("parse_success", "relevance_score", "raw_llm_output", "processing_error")
    outcomes = {
        row.raw_llm_input: (
            call_counts[row.raw_llm_input],
            *(row[c] for c in columns),
            row.parse_error,
        )
        for row in rows
    }
    assert outcomes == {
        f"R\n\n\n\n{scenario}": outcome for scenario, outcome in expected.items()
    }


def test_missing_name_and_text_columns_default_to_empty_strings(spark, calls):
    evaluated_df = evaluate(
        create_df(spark, [("C-1",)], "concept_id string"), calls.panel("ab"), "R"
    )
    assert tuple(evaluated_df.columns) == EVALUATION_COLUMNS
    assert collect_row_counts(
        evaluated_df, "concept_id", "concept_name", "llm_model", "raw_llm_input"
    ) == Counter([("C-1", "", "a", "R\n\n\n\n"), ("C-1", "", "b", "R\n\n\n\n")])


def test_filtering_results_does_not_repeat_calls(spark, calls):
    evaluated_df = evaluate(create_texts_df(spark, *"abcde"), calls.panel(), "R")
    assert (
        len(evaluated_df.filter("parse_success AND relevance_score = '5'").collect())
        == 5
    )
    assert len(calls.take()) == 5


@pytest.mark.parametrize("limit", [1, 5])
def test_concurrent_calls_do_not_exceed_limit(spark, calls, limit):
    panel = calls.panel(pause=0.02, max_concurrent_calls=limit, threads_per_task=2)
    evaluate(create_texts_df(spark, *map(str, range(30))), panel, "R").collect()
    recorded_calls = calls.take()
    peak_concurrency = max(
        sum(c["start"] <= call["start"] < c["end"] for c in recorded_calls)
        for call in recorded_calls
    )
    assert len(recorded_calls) == 30
    assert min(limit, 2) <= peak_concurrency <= limit


@pytest.mark.parametrize(
    "limit, expected", [(1, (1, 1)), (7, (7, 1)), (15, (5, 3)), (32, (8, 4))]
)
def test_concurrency_limit_is_distributed_across_tasks(calls, limit, expected):
    mock_spark = SimpleNamespace(sparkContext=SimpleNamespace(defaultParallelism=8))
    assert calls.panel(max_concurrent_calls=limit)._parallelism(mock_spark) == expected


def test_call_errors_are_retried_with_exponential_backoff(spark, calls):
    panel = calls.panel(script=follow_plan, backoff_seconds=0.1)
    evaluate(create_texts_df(spark, "fail fail text"), panel, "R").collect()
    first, second, third = calls.take()
    assert second["start"] - first["end"] >= 0.1
    assert third["start"] - second["end"] >= 0.2


def test_panel_accepts_client_instance_or_class(spark):
    class StubClient:
        def __init__(self, score=1):
            self.score = score

        def invoke(self, prompt):
            return table_reply(self.score)

    evaluated_df = evaluate(
        create_texts_df(spark, "x"),
        LivePanel({"a": StubClient(4), "b": StubClient}),
        "R",
    )
    assert collect_row_counts(evaluated_df, "llm_model", "relevance_score") == {
        ("a", "4"): 1,
        ("b", "1"): 1,
    }


def test_client_initialization_error_fails_job(spark):
    def create_misconfigured_client():
        raise KeyError("no such deployment")

    with pytest.raises(Exception, match="no such deployment"):
        evaluate(
            create_texts_df(spark, "x"),
            LivePanel({"a": create_misconfigured_client}),
            "R",
        ).collect()


def test_invalid_panel_config_is_rejected(calls):
    with pytest.raises(ValueError, match="no models"):
        LivePanel({})
    with pytest.raises(ValueError, match="at least 1"):
        calls.panel(max_concurrent_calls=0)


def test_model_is_called_once_per_distinct_uncached_prompt(spark, calls):
    cached_result = {"llm_model": "a", "raw_llm_output": "kept", "relevance_score": "3"}
    ledger_df = create_ledger_df(
        spark,
        [
            {**cached_result, "raw_llm_input": "R\n\n\n\nknown"},
            {**cached_result, "raw_llm_input": "R\n\n\n\nnew", "parse_success": False},
        ],
    )
    rows = [(1, 1, "known"), (2, None, "new"), (2, 9, "new"), (3, 1, "new")]
    tasks_df = create_df(
        spark, rows, "concept_set_id long, concept_id long, text string"
    )
    evaluated_df = evaluate(tasks_df, ThriftyPanel(calls.panel(), ledger_df), "R")
    assert collect_row_counts(
        evaluated_df, "concept_set_id", "concept_id", "source", "relevance_score"
    ) == {
        (1, 1, "stored", "3"): 1,
        (2, 9, "called", "5"): 1,
        (2, None, "shared", "5"): 1,
        (3, 1, "shared", "5"): 1,
    }
    assert [call["prompt"] for call in calls.take()] == ["R\n\n\n\nnew"]
