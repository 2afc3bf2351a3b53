"""Tests for reports on small synthetic studies, against results computed by hand or with NumPy."""

from collections import Counter
from datetime import UTC, date, datetime, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import unix_seconds

from termjury import schemas
from termjury.jobs import learning, planning, quality, traffic, vocabulary
from tests.support import (
    collect_row_counts,
    create_concepts_df,
    create_df,
    create_ledger_df,
)

MIDNIGHT = datetime(2025, 3, 4, tzinfo=UTC)


@pytest.fixture
def study(tmp_path):
    def write_tables(**tables) -> str:
        for name, df in tables.items():
            df.write.parquet(f"{tmp_path}/{name}.parquet")
        return str(tmp_path)

    return write_tables


def create_scored_ledger_df(spark, **scores_by_model: str):
    """Create a ledger for set 1 from one string per model, where character i scores concept i."""
    rows = [
        {"concept_id": concept_id, "llm_model": model, "relevance_score": score}
        for model, scores in scores_by_model.items()
        for concept_id, score in enumerate(scores)
    ]
    return create_ledger_df(spark, rows)


def create_call_log_df(spark, calls: list[tuple]):
    """Create one model's call log from (seconds since midnight, duration, error), duplicating each row."""
    rows = [
        (
            call_id,
            call_id % 2,
            1,
            "a",
            1,
            MIDNIGHT + timedelta(seconds=start),
            elapsed,
            "",
            error,
        )
        for call_id, (start, elapsed, error) in enumerate(calls)
    ]
    return create_df(spark, rows * 2, schemas.MODEL_CALLS)


def seconds_since_midnight(column: str):
    return unix_seconds(column) - int(MIDNIGHT.timestamp())


def test_model_pair_agreement(spark, study):
    # Squared differences are 0, 0, 4, so O = 4/3; all nine combinations sum to 36, so E = 4.
    study_dir = study(review_ledger=create_scored_ledger_df(spark, a="1355", b="133x"))
    (row,) = quality.model_pair_agreement(spark, study_dir).collect()
    assert row[:3] == ("a", "b", 3)
    assert row[3:] == pytest.approx((2 / 3, 2 / 3, 1 - (4 / 3) / 4))


def test_panel_reliability(spark, study):
    # Scores 1, 1, 2, 5 have ranks 1.5, 1.5, 3, 4. O = 2/4, and E = 2 (2 * 2.25 + 2 * 6.25 + 1) / 12 = 3.
    study_dir = study(review_ledger=create_scored_ledger_df(spark, a="124", b="15"))
    (row,) = quality.panel_reliability(spark, study_dir).collect()
    assert tuple(row) == pytest.approx((1, 2, 4, 1 - 0.5 / 3))


def test_latent_relevance_matches_numpy_reference(spark, study):
    scores_by_model = {"a": "115534", "b": "1255x4", "c": "5154"}
    votes = np.zeros((6, 3, 5))
    for model_index, scores in enumerate(scores_by_model.values()):
        for concept_id, score in enumerate(scores):
            votes[concept_id, model_index] = [score == grade for grade in "12345"]
    posterior = votes.sum(axis=1) / votes.sum(axis=(1, 2))[:, None]
    for _ in range(10):
        prior = (1 + posterior.sum(axis=0)) / (5 + 6)
        counts = 1 + np.einsum("ck,cms->mks", posterior, votes)
        confusion = counts / counts.sum(axis=2, keepdims=True)
        posterior = prior * np.exp(np.einsum("cms,mks->ck", votes, np.log(confusion)))
        posterior /= posterior.sum(axis=1, keepdims=True)
    result = learning.latent_relevance(
        spark, study(review_ledger=create_scored_ledger_df(spark, **scores_by_model))
    )
    result = result.orderBy("concept_id").toPandas()
    assert result.expected_score.tolist() == pytest.approx(posterior @ np.arange(1, 6))
    assert result.p_relevant.tolist() == pytest.approx(posterior[:, 3:].sum(axis=1))


def test_expert_threshold_sweep(spark, study):
    labels = [(0, False), (0, True), (1, True), (1, None), (2, False), (3, False)]
    decisions = [
        (decision_id, 1, *label, MIDNIGHT) for decision_id, label in enumerate(labels)
    ]
    study_dir = study(
        review_ledger=create_scored_ledger_df(spark, a="5341", b="4211"),
        expert_decisions=create_df(spark, decisions, schemas.EXPERT_DECISIONS),
    )
    metrics = {
        row[:2]: row[2:]
        for row in quality.expert_threshold_sweep(spark, study_dir).collect()
    }
    assert len(metrics) == 12
    assert metrics["a", 3] == (2, 1, 0, 1, 1, 0.5, 2 / 3)
    assert metrics["b", 5] == (0, 0, 2, 2, 0, 1, None)
    # The medians are 4.5, 2.5, 2.5 and 1.
    assert metrics[None, 3] == (1, 0, 1, 2, 0.5, 1, 1)


def test_peak_concurrent_calls(spark, study):
    # The previous day's call ends exactly when the last two calls start.
    intervals = [
        (-10, 15_000),
        (1, 9_000),
        (2, 1_000),
        (2, None),
        (2, 0),
        (5, 1_000),
        (5, 1_000),
    ]
    study_dir = study(
        model_calls=create_call_log_df(
            spark, [(*interval, None) for interval in intervals]
        )
    )
    peaks = traffic.peak_concurrent_calls(spark, study_dir)
    assert collect_row_counts(
        peaks, "day", "n_calls", "peak_calls", seconds_since_midnight("peak_at")
    ) == Counter([(date(2025, 3, 3), 1, 1, -10), (date(2025, 3, 4), 4, 3, 2)])


def test_outage_requires_ten_consecutive_failures(spark, study):
    errors = ["down"] * 9 + [None] + [""] * 10 + [None]
    calls = [(index - 15, 1, error) for index, error in enumerate(errors)]
    study_dir = study(model_calls=create_call_log_df(spark, calls))
    episodes = traffic.model_outage_episodes(spark, study_dir)
    columns = [
        "first_call_id",
        seconds_since_midnight("first_at"),
        seconds_since_midnight("last_at"),
        "n_calls",
        "n_sets",
    ]
    assert collect_row_counts(episodes, *columns) == {(10, -5, 4, 10, 2): 1}


def test_review_progress_ignores_duplicate_and_out_of_scope_rows(spark, study):
    study_dir = study(
        concepts=create_concepts_df(spark, {1: [0, 1], 2: [0], 3: [0]}),
        conditions=create_df(
            spark, [(n, n, "", "") for n in (1, 2, 4)], schemas.CONDITIONS
        ),
        model_panel=create_df(
            spark, [(m, m, m != "c", 0.0) for m in "abc"], schemas.MODEL_PANEL
        ),
        review_ledger=create_scored_ledger_df(spark, a="5x5", b="5", c="55").union(
            create_scored_ledger_df(spark, b="4")
        ),
    )
    assert collect_row_counts(planning.review_progress(spark, study_dir)) == Counter(
        [(1, 4, 3, 75, "incomplete"), (2, 2, 0, 0, "pending")]
    )


def test_missing_descendants_traverses_rejected_concepts_and_cycles(spark, study):
    links = [(1, 0), (10, 1), (11, 10), (11, 2), (12, 0), (12, 2), (10, 11), (20, 21)]
    study_dir = study(
        concepts=create_concepts_df(spark, {1: [0, 1, 2]}),
        review_ledger=create_scored_ledger_df(spark, a="514"),
        concept_links=create_df(spark, links, schemas.CONCEPT_LINKS),
    )
    assert collect_row_counts(
        vocabulary.missing_descendants(spark, study_dir)
    ) == Counter([(1, 10, 0, 2), (1, 11, 2, 1), (1, 12, 0, 1)])
