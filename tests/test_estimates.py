"""Tests that sketch, sampling and bootstrap estimates are within tolerance of exact results."""

from bisect import bisect_left, bisect_right
from collections import defaultdict

import numpy as np
import pytest

from termjury.jobs import (
    quality,
    quality_sql,
    traffic,
    traffic_sql,
    vocabulary,
    vocabulary_sql,
)
from termjury.reports.experts import audit_sample
from termjury.sources.dataset import Dataset
from tests.support import collect_row_counts, run_sql


def test_latency_quantiles_are_observed_values_within_rank_tolerance(spark, any_study):
    exact_rows = run_sql(any_study, traffic_sql.SORTED_LATENCIES).to_pylist()
    latencies = {(row["llm_model"], row["day"]): row["latencies"] for row in exact_rows}
    for row in traffic.approx_latency_quantiles(spark, any_study).collect():
        values = latencies.pop((row.llm_model, row.day))
        assert (row.n_calls, row.max_ms) == (len(values), values[-1])
        tolerance = 0.001 * len(values) + 1
        for quantile, estimate in (
            (0.5, row.p50_ms),
            (0.9, row.p90_ms),
            (0.99, row.p99_ms),
        ):
            min_rank = bisect_left(values, estimate) + 1
            max_rank = bisect_right(values, estimate)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= quantile * len(values)
                <= max_rank + tolerance
            )
    assert not latencies


def test_coverage_estimates_are_within_three_percent(spark, any_study):
    exact_by_model = {
        r["llm_model"]: r
        for r in run_sql(any_study, quality_sql.EXACT_COVERAGE).to_pylist()
    }
    for row in quality.approx_review_coverage(spark, any_study).collect():
        expected = exact_by_model.pop(row.llm_model)
        assert row.n_rows == expected["n_rows"]
        for metric in ("sets", "concepts", "prompts", "replies"):
            assert row[f"approx_{metric}"] == pytest.approx(expected[metric], rel=0.03)
    assert not exact_by_model


def test_audit_sample_is_balanced_and_uniform_within_strata(spark, any_study):
    strata = defaultdict(list)
    samples_by_stratum = defaultdict(list)
    for vote in run_sql(any_study, quality_sql.ALL_VOTES).to_pylist():
        set_id, concept_id, model, score = vote.values()
        strata[model, score].append((set_id, concept_id))
    for row in quality.expert_audit_sample(spark, any_study).collect():
        size = len(strata[row.llm_model, row.score])
        assert (row.stratum_size, row.weight) == (size, size / min(size, 50))
        samples_by_stratum[row.llm_model, row.score].append(row[:2])
    for stratum, pairs in strata.items():
        sample = set(samples_by_stratum[stratum])
        assert len(sample) == len(samples_by_stratum[stratum]) == min(
            50, len(pairs)
        ) and sample <= set(pairs)
        if len(pairs) >= 100:
            assert 10 <= len(sample & set(sorted(pairs)[: len(pairs) // 2])) <= 40


def test_audit_sample_depends_on_seed_but_not_row_order(spark, sample_study):
    ledger_df = Dataset(spark, sample_study).ledger
    sample = collect_row_counts(audit_sample(ledger_df))
    assert (
        collect_row_counts(audit_sample(ledger_df.repartition(5)))
        == sample
        != collect_row_counts(audit_sample(ledger_df, seed=1))
    )


def test_confidence_intervals_match_reference_bootstrap(spark, any_study):
    per_set_pdf = run_sql(any_study, quality_sql.CORRECT_VOTES_PER_SET).to_pandas()
    rows = quality.accuracy_confidence_intervals(spark, any_study).collect()
    assert sorted(row.llm_model for row in rows) == sorted(set(per_set_pdf.llm_model))
    for row in rows:
        n_pairs, n_correct = per_set_pdf[per_set_pdf.llm_model == row.llm_model][
            ["n_pairs", "n_right"]
        ].values.T
        assert row[1:4] == (
            n_pairs.sum(),
            len(n_pairs),
            n_correct.sum() / n_pairs.sum(),
        )
        resample_indices = np.random.default_rng(0).integers(
            len(n_pairs), size=(50_000, len(n_pairs))
        )
        accuracies = n_correct[resample_indices].sum(axis=1) / n_pairs[
            resample_indices
        ].sum(axis=1)
        bounds = np.quantile(accuracies, [0.01, 0.045, 0.955, 0.99])
        assert (
            bounds[0] <= row.ci_low <= bounds[1]
            and bounds[2] <= row.ci_high <= bounds[3]
        )


def test_nearest_reviewed_set_has_exact_jaccard_and_is_near_optimal(spark, any_study):
    exact_rows = run_sql(
        any_study, vocabulary_sql.SIMILARITIES_TO_REVIEWED_SETS
    ).to_pylist()
    rows = vocabulary.nearest_reviewed_set(spark, any_study).collect()
    jaccard_by_set = {row.concept_set_id: row.jaccard for row in rows}
    assert len(jaccard_by_set) == len(rows) and all(
        row.asDict() in exact_rows for row in rows
    )
    similar_pairs = [pair for pair in exact_rows if pair["jaccard"] >= 0.5]
    assert similar_pairs and all(
        jaccard_by_set[pair["concept_set_id"]] >= pair["jaccard"] - 0.1
        for pair in similar_pairs
    )
