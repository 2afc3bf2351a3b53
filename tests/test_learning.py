"""Tests for the machine learning jobs, evaluated on held-out data."""

import math
import random
from collections import Counter

import pandas as pd
import pytest
from pyspark.sql.functions import col, expr, translate, when

from termjury.jobs import learning
from termjury.learning.inclusion import predict_inclusion_probabilities
from termjury.learning.prescreen import apply_prescreen, train_prescreen
from termjury.learning.recommend import recommend_concepts
from termjury.learning.themes import find_themes
from termjury.operators.concepts import set_members
from termjury.operators.votes import median_scores
from termjury.schemas import PAIR_KEYS
from termjury.sources.dataset import Dataset
from tests.support import (
    collect_row_counts,
    create_concepts_df,
    create_df,
    create_ledger_df,
)


def assert_quarter_of_sets_held_out(
    predictions_pdf: pd.DataFrame, eligible_pdf: pd.DataFrame
):
    assert predictions_pdf.groupby("concept_set_id").held_out.nunique().max() == 1
    held_out_ids = set(predictions_pdf[predictions_pdf.held_out].concept_set_id)
    eligible_ids = set(eligible_pdf.concept_set_id)
    assert held_out_ids <= eligible_ids and len(held_out_ids) == math.ceil(
        len(eligible_ids) / 4
    )


def compute_roc_auc(predictions_pdf: pd.DataFrame) -> float:
    is_positive = predictions_pdf.label.astype(bool)
    return (
        predictions_pdf.p_accept.rank()[is_positive].mean()
        - (is_positive.sum() + 1) / 2
    ) / (~is_positive).sum()


def test_inclusion_model_meets_median_baseline_without_label_leakage(
    spark, sample_study
):
    study = Dataset(spark, sample_study)
    predictions_df = learning.learn_inclusion_from_votes(spark, sample_study)
    predictions_pdf = predictions_df.join(
        median_scores(study.ledger), list(PAIR_KEYS), "full"
    ).toPandas()
    assert (
        predictions_pdf.p_include.between(0, 1).all()
        and predictions_pdf.median_score.notna().all()
    )
    assert_quarter_of_sets_held_out(predictions_pdf, predictions_pdf)

    labelled_pdf = predictions_pdf.dropna().astype({"label": float})
    train_pdf = labelled_pdf[~labelled_pdf.held_out]
    test_pdf = labelled_pdf[labelled_pdf.held_out]
    baseline_predictions = test_pdf.median_score.map(
        train_pdf.groupby("median_score").label.mean()
    )
    baseline_mse = (
        (baseline_predictions.fillna(train_pdf.label.mean()) - test_pdf.label) ** 2
    ).mean()
    assert ((test_pdf.p_include - test_pdf.label) ** 2).mean() <= baseline_mse + 0.01

    is_held_out = col("concept_set_id").isin(test_pdf.concept_set_id.unique().tolist())
    flipped_decisions_df = study.decisions.withColumn(
        "included", col("included") != is_held_out
    ).repartition(3)
    retrained_df = predict_inclusion_probabilities(
        study.ledger.repartition(5), flipped_decisions_df
    )
    assert collect_row_counts(retrained_df.drop("label")) == collect_row_counts(
        predictions_df.drop("label")
    )


def test_inclusion_probability_defaults_to_half_without_labels(spark, awkward_study):
    study = Dataset(spark, awkward_study)
    predictions_df = predict_inclusion_probabilities(
        study.ledger, study.decisions.limit(0)
    )
    assert set(collect_row_counts(predictions_df, "label", "p_include")) == {
        (None, 0.5)
    }


def test_prescreen_generalizes_to_held_out_sets_and_can_be_reloaded(
    spark, sample_study, tmp_path
):
    study = Dataset(spark, sample_study)
    model_path = str(tmp_path / "scorer")
    predictions_df = learning.learn_score_prescreen(
        spark, sample_study, scorer_path=model_path
    )
    predictions_pdf = predictions_df.toPandas()
    assert (
        predictions_pdf.p_accept.between(0, 1).all()
        and not predictions_pdf.duplicated(list(PAIR_KEYS)).any()
    )
    assert_quarter_of_sets_held_out(predictions_pdf, predictions_pdf.dropna())
    assert compute_roc_auc(predictions_pdf[predictions_pdf.held_out].dropna()) >= 0.85
    assert collect_row_counts(
        apply_prescreen(study.concepts, study.conditions, model_path)
    ) == collect_row_counts(predictions_df, *PAIR_KEYS, "p_accept")

    is_held_out = col("concept_set_id").isin(
        predictions_pdf[predictions_pdf.held_out].concept_set_id.unique().tolist()
    )
    score = col("relevance_score")
    flipped_score = when(is_held_out, translate(score, "12345", "54321")).otherwise(
        score
    )
    flipped_ledger_df = study.ledger.withColumn("relevance_score", flipped_score)
    retrained_df = train_prescreen(
        study.concepts, study.conditions, flipped_ledger_df, f"{model_path}_flipped"
    )
    assert collect_row_counts(retrained_df) != collect_row_counts(
        predictions_df
    ) and collect_row_counts(retrained_df.drop("label")) == collect_row_counts(
        predictions_df.drop("label")
    )


def test_prescreen_scores_every_pair_despite_null_text(spark, awkward_study):
    study = Dataset(spark, awkward_study)
    listings_df = study.concepts.where(
        "type IN ('recommended', 'resolved_standard', 'resolved_source')"
    )
    pairs_df = (
        listings_df.join(study.conditions, "concept_set_id")
        .select(*PAIR_KEYS)
        .dropna()
        .distinct()
    )
    predictions_df = learning.learn_score_prescreen(spark, awkward_study)
    assert collect_row_counts(
        predictions_df.where("p_accept BETWEEN 0 AND 1"), *PAIR_KEYS
    ) == collect_row_counts(pairs_df)


def test_recommendation_recall_exceeds_popularity_baseline(spark, sample_study):
    concepts_df = Dataset(spark, sample_study).concepts
    members = sorted(collect_row_counts(set_members(concepts_df)))
    popularity = Counter(concept_id for _, concept_id in members)
    shared_pairs = [pair for pair in members if popularity[pair[1]] > 1]
    held_out_pairs = set(
        dict(random.Random(0).sample(shared_pairs, len(shared_pairs))).items()
    )
    held_out_df = create_df(
        spark, list(held_out_pairs), "concept_set_id long, concept_id long"
    )

    recommended_pairs = set(
        collect_row_counts(
            recommend_concepts(
                concepts_df.join(held_out_df, list(PAIR_KEYS), "left_anti")
            ),
            *PAIR_KEYS,
        )
    )
    top_concepts = dict(popularity.most_common(10))
    baseline_hits = sum(concept_id in top_concepts for _, concept_id in held_out_pairs)
    assert len(held_out_pairs & recommended_pairs) >= max(
        0.6 * len(held_out_pairs), 3 * baseline_hits
    )


def test_recommendations_exclude_already_listed_concepts_of_any_type(spark):
    concepts_df = create_concepts_df(
        spark, {1: [1, 2, 3, 4, 5], 2: [1, 2, 3, 4], 3: [9, None]}
    )
    type_with_exclusion = expr(
        "if(concept_set_id = 2 AND concept_id = 4, 'excluded', type)"
    )
    recommendations_df = recommend_concepts(
        concepts_df.withColumn("type", type_with_exclusion)
    )
    assert collect_row_counts(recommendations_df.drop("score")) == {
        (2, 5, "term 5", 1): 1
    }


def test_themes_cluster_by_reason_not_concept_name(spark):
    # Synthetic model remarks: three reasons, each with several phrasings across many diseases.
    reason_templates = {
        "broader": "the label {} is {} broader than intended",
        "relatives": "{} could {} count relatives by mistake",
        "screening": "screening visits {} would {} dilute any cohort",
    }
    rows = [
        {
            "concept_set_id": i % 4,
            "concept_id": i,
            "concept_name": f"Disease{i % 5} Of Site{i % 5}",
            "relevance_score": "5" if i >= 60 else "3",
            "reasoning": template.format(f"disease{i % 5} of site{i % 5}", adverb)
            + ".",
            "commentary": "N/A",
            "llm_model": adverb,
        }
        for i, template in enumerate(list(reason_templates.values()) * 25)
        for adverb in ("often", "perhaps", "clearly")
    ]
    themes = find_themes(create_ledger_df(spark, rows), n_themes=3)
    overview_rows = themes.overview().collect()
    assert sorted(
        key for row in overview_rows for key in reason_templates if key in row.example
    ) == [*reason_templates]
    assert {(row.n_remarks, row.n_concepts, row.n_sets) for row in overview_rows} == {
        (60, 20, 4)
    }
    assert all(
        set(row.keywords.split(", ")[:3]) <= set(row.example.split())
        for row in overview_rows
    )
    assert collect_row_counts(themes.by_set(), "n_concepts") == {(5,): 12}


def test_find_themes_assigns_every_remark_with_large_vocabulary(spark):
    # Synthetic remarks with no words in common, plus one that is a single short word.
    remarks = [" ".join(f"w{i}x{j}" for j in range(50)) for i in range(500)]
    rows = [
        {"concept_id": i, "relevance_score": "3", "reasoning": remark}
        for i, remark in enumerate([*remarks, "no"])
    ]
    themes = find_themes(create_ledger_df(spark, rows), n_themes=4)
    assert themes.remarks.where("theme BETWEEN 0 AND 3").count() == len(rows)


@pytest.mark.parametrize(
    "remarks", [[], ["unique"], ["same words", "same words"]], ids=len
)
def test_find_themes_handles_empty_and_minimal_input(spark, remarks):
    rows = [
        {
            "concept_id": i,
            "relevance_score": "2",
            "reasoning": remark,
            "condition": None,
        }
        for i, remark in enumerate(remarks)
    ]
    overview_df = find_themes(create_ledger_df(spark, rows)).overview()
    assert sum(row.n_remarks for row in overview_df.collect()) == len(remarks)


def test_themes_cover_all_borderline_concepts_without_dominant_cluster(
    spark, sample_study
):
    ledger_df = Dataset(spark, sample_study).ledger
    borderline_df = ledger_df.where("parse_success AND relevance_score IN ('2', '3')")
    with_remarks_df = borderline_df.where(
        "reasoning || ' ' || commentary RLIKE '[a-z]{3}'"
    )
    n_concepts = collect_row_counts(
        with_remarks_df.select(*PAIR_KEYS).dropna().distinct(), "concept_set_id"
    )

    themes_by_set_pdf = learning.commentary_themes_by_set(
        spark, sample_study
    ).toPandas()
    counts_by_set = themes_by_set_pdf.groupby("concept_set_id").n_concepts
    assert set(zip(counts_by_set.groups)) == set(n_concepts)
    assert all(
        counts.max() <= n_concepts[(set_id,)] <= counts.sum()
        for set_id, counts in counts_by_set
    )

    overview_pdf = learning.commentary_themes(spark, sample_study).toPandas()
    assert (
        overview_pdf.n_remarks.sum()
        == themes_by_set_pdf.n_remarks.sum()
        > 5 * overview_pdf.n_remarks.max()
    )
