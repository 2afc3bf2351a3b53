"""Tests for preparing concepts, conditions and settings before any model is called."""

from collections import Counter

import pytest

from termjury import MEMBER_TYPES, Model, prepare_concepts, schemas, select_models
from termjury.operators.concepts import attach_names
from termjury.operators.conditions import as_conditions, deduplicate_conditions
from termjury.reports.inventory import source_profile
from termjury.reports.progress import condition_plan
from termjury.sources.settings import MAX_SETTINGS_ROWS, current_rubric, extra_models
from tests.support import (
    collect_row_counts,
    create_concepts_df,
    get_executed_plan,
    create_df,
    create_ledger_df,
)


def text(name, synonym, ancestor):
    return f'concept_name: "{name}"; concept_synonym: "{synonym}"; concept_ancestor: "{ancestor}"'


@pytest.fixture(scope="module")
def concepts(spark):
    rows = [
        (1, "Asthma", "Wheeze", "Lung disease", "resolved_standard", 10),
        (1, "Asthma", "Wheeze", "Lung disease", "resolved_source", 10),
        (1, "Asthma", 'The "wheeze"', "Lung disease", "resolved_source", 10),
        (2, "Cough", None, None, "resolved_standard", 10),
        (2, "Cough", "Cough", None, "resolved_standard", 10),
        (3, "Croup", "", None, "recommended", 10),
        (None, None, None, "Finding", "resolved_source", 10),
        (5, "Fever", None, None, "Resolved_Source", 10),
        (6, "Rash", None, None, None, 10),
        (7, "Gout", None, None, "resolved_source", 20),
        (8, "Stray", None, None, "resolved_source", None),
    ]
    return create_df(spark, rows, schemas.CONCEPTS)


def test_prepare_concepts_filters_deduplicates_and_builds_text(concepts):
    assert collect_row_counts(prepare_concepts(concepts, concept_set_id=10)) == {
        (10, 1, "Asthma", text("Asthma", "Wheeze", "Lung disease")): 1,
        (10, 1, "Asthma", text("Asthma", 'The "wheeze"', "Lung disease")): 1,
        (10, 2, "Cough", text("Cough", "Cough", "Cough")): 2,
        (10, 3, "Croup", text("Croup", "", "Croup")): 1,
        (10, None, None, text("", "", "Finding")): 1,
    }


def test_prepare_concepts_filters_by_type_list(concepts):
    assert collect_row_counts(
        prepare_concepts(concepts, MEMBER_TYPES), "concept_set_id"
    ) == {(10,): 5, (20,): 1}
    assert prepare_concepts(concepts, []).isEmpty()
    with pytest.raises(TypeError):
        prepare_concepts(concepts, "recommended")


@pytest.mark.parametrize("step", [prepare_concepts, source_profile])
def test_error_lists_all_missing_columns(concepts, step):
    with pytest.raises(ValueError, match="ancestors, type"):
        step(concepts.drop("type", "ancestors"))


def test_scan_uses_predicate_pushdown_and_column_pruning(
    spark, sample_study, configure
):
    configure({"spark.sql.maxMetadataStringLength": 1000})
    concepts_df = spark.read.parquet(f"{sample_study}/concepts.parquet")
    prepared_df = prepare_concepts(
        concepts_df, concept_set_id=concepts_df.dropna().first().concept_set_id
    )
    scan_metadata = get_executed_plan(prepared_df).partition("PushedFilters")[2]
    assert "EqualTo(concept_set_id" in scan_metadata and "In(type" in scan_metadata
    assert "record_count" not in scan_metadata


def test_conditions_accept_dicts_with_missing_fields(spark):
    condition_rows = [
        {"concept_set_id": 2},
        {"concept_set_id": 2, "name": "later"},
        {"concept_set_id": 1, "name": "", "clinical_prompt": "p", "owner": "ignored"},
        {"name": "no set"},
    ]
    assert collect_row_counts(
        deduplicate_conditions(as_conditions(spark, condition_rows))
    ) == Counter([(0, 2, "Unknown", ""), (2, 1, "", "p")])
    assert as_conditions(spark, []).isEmpty()


def test_condition_is_pending_when_ledger_lacks_set_id_column(spark):
    conditions_df = as_conditions(spark, [{"concept_set_id": 1}])
    concepts_df = create_concepts_df(spark, {1: [1]})
    ledger_df = create_ledger_df(spark, [{}])
    for stored_df, status in (
        (ledger_df, "stored"),
        (ledger_df.drop("concept_set_id"), "pending"),
    ):
        assert (
            condition_plan(conditions_df, concepts_df, stored_df).first().status
            == status
        )


def test_models_are_matched_by_selector_and_named_by_alias(spark):
    rows = [("b", "b", True, 0.0), ("a_chat", "a", True, None), ("c", "c", False, 0.7)]
    models_df = create_df(spark, rows, schemas.MODEL_PANEL)
    assert select_models(models_df) == [Model("a_chat", 0.0), Model("b", 0.0)]
    assert select_models(models_df, "c") == extra_models(models_df) == [Model("c", 0.7)]
    with pytest.raises(ValueError, match="a_chat"):
        select_models(models_df, "a_chat")


def test_empty_or_oversized_settings_tables_are_rejected(spark):
    with pytest.raises(ValueError, match="empty"):
        current_rubric(create_df(spark, [], schemas.RUBRICS))
    oversized_df = spark.range(MAX_SETTINGS_ROWS + 1).selectExpr(
        "string(id) AS llm_model", "true AS in_default", "0D AS temperature"
    )
    with pytest.raises(ValueError, match="at most"):
        select_models(oversized_df)


def test_names_are_preserved_when_source_lacks_name_column(spark, concepts):
    results_df = create_df(
        spark, [("m", "Old", 1)], "m string, concept_name string, concept_id int"
    )
    with pytest.warns(UserWarning, match="concept_name"):
        unchanged_df = attach_names(results_df, concepts.drop("concept_name"))
    assert collect_row_counts(unchanged_df) == {(1, "Old", "m", "Old", False): 1}
    assert collect_row_counts(attach_names(results_df, concepts)) == {
        (1, "Asthma", "m", "Old", True): 1
    }
